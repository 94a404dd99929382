from __future__ import annotations

from datetime import date
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockval.functions.money import as_ledger_cost, money_value, unit_cost
from stockval.functions.parsing import parse_amount, parse_date, parse_guid
from stockval.schema import COST
from tests.compare import collect_rows

GUID = "0a1b2c3d-0000-4000-8000-00000000abcd"


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def session(request, spark):
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.ansi.enabled", request.param)
    return isolated_session


def assert_parses(session, parsed_col, valid, invalid):
    # The invalid inputs are synthetic, deliberately malformed values.
    expected = {**valid, **dict.fromkeys([*invalid, "", " ", None])}
    input_df = session.createDataFrame(pa.table({"text": list(expected)}))
    assert dict(collect_rows(input_df.select("text", parsed_col))) == expected


def test_parse_guid(session):
    valid = {GUID: GUID, f"  {GUID.upper()} ": GUID}
    invalid = [f"{{{GUID}}}", GUID[:-1], GUID + "0", GUID.replace("-", "")]
    invalid += [GUID + "\n", "\t" + GUID]
    assert_parses(session, parse_guid("text"), valid, invalid)


def test_parse_date(session):
    valid = {
        " 2024-02-29 ": date(2024, 2, 29),
        "0001-01-01": date.min,
        "1582-10-10": date(1582, 10, 10),
        "9999-12-31": date.max,
    }
    invalid = [
        "2023-02-29",
        "2024-13-01",
        "2024-1-5",
        "2024-01",
        "20240105",
        "0000-01-01",
    ]
    invalid += ["2024-01-05T00:00:00", "2024-01-05\n", "01/05/2024", "２０２４-01-05"]
    assert_parses(session, parse_date("text"), valid, invalid)


def test_parse_amount(session):
    valid = {
        " 0007 ": "7",
        "2.005": "2.01",
        "-2.005": "-2.01",
        "-0.004": "0",
        "2.004" + "9" * 3000: "2",
        "0" * 3000 + "1.5": "1.5",
        "0." + "0" * 3000 + "1": "0",
        "999999.994": "999999.99",
    }
    invalid = [
        "999999.995",
        "9" * 3000,
        "1e2",
        "1,5",
        "1.",
        ".5",
        "+1",
        "- 1",
        "NaN",
        "1\t",
        "５",
    ]
    amounts = {text: Decimal(amount) for text, amount in valid.items()}
    assert_parses(session, parse_amount("text", COST), amounts, invalid)


def test_money_is_rounded_once_and_away_from_zero(session):
    price_sql = "CAST({} AS decimal(38,6))".format
    cases = [
        (unit_cost("20000.02", "20000.01"), "1"),
        (unit_cost("0.0001", "200"), "0.000001"),
        (unit_cost("-0.0001", "200"), "-0.000001"),
        (unit_cost("1", "0"), None),
        (money_value("0.01", price_sql("0.499999")), "0"),
        (money_value("-0.01", price_sql("0.5")), "-0.01"),
        (money_value("9999999999.99", price_sql("999999.999999")), "9999999999980000"),
        (as_ledger_cost(F.expr(price_sql("1.005"))), "1.01"),
        (as_ledger_cost(F.expr(price_sql("999999.995"))), "0"),
        (as_ledger_cost(F.expr(price_sql("NULL"))), "0"),
    ]
    actual = session.range(1).select(*(column for column, _ in cases)).first()
    assert list(actual) == [expected and Decimal(expected) for _, expected in cases]
