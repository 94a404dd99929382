"""Stock level models that estimate missed inventory counts and score anomalous ones.

Sales are not recorded, so stock cannot be computed directly. It is predicted on a
``ln(1 + quantity)`` scale from the adjacent count, the receipts in between and the history's mean
stock level and purchase rate.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockval.ledger import Ledger
from stockval.models.linear import fit_linear
from stockval.operators.lookups import (
    inventory_to_counts,
    get_counts_as_of,
    build_timeline,
)
from stockval.operators.ordered import RunningSum, rank_overall
from stockval.operators.purchase_reports import aggregate_daily_purchases
from stockval.operators.valuation import value_new_counts
from stockval.schema import COUNT_KEY, HISTORY_KEY
from stockval.sources.scratch import materialize

# Cap predictions so that they fit the ledger's quantity type.
MAX_QUANTITY = 9_999_999_999
# Clip features to this far above the history's mean log level, a factor of about 20. Otherwise
# a linear model would extrapolate without bound from a single outlier receipt.
MAX_EXCESS = 3


def _to_log_level(quantity: str) -> str:
    return f"log1p(greatest(double({quantity}), 0))"


def _from_log_level(level: str) -> str:
    return f"least(expm1(greatest({level}, 0)), {MAX_QUANTITY})"


def _near(mean_level: str, **quantities: str) -> dict[str, str]:
    upper_bound = f"{mean_level} + {MAX_EXCESS}"
    return {
        name: f"least({_to_log_level(quantity)}, {upper_bound})"
        for name, quantity in quantities.items()
    }


# Features available before a count is taken.
_LAG_FEATURES: Mapping[str, str] = {
    "previous_level": _to_log_level("previous_quantity"),
    "usual_level": "mean_level",
    "newness": "try_divide(1, earlier_counts)",
    "usual_level_if_new": "try_divide(mean_level, earlier_counts)",
    "gap": _to_log_level("days_since"),
    "idleness": _to_log_level("idle_days"),
    **_near(
        "mean_level",
        received_level="received",
        unused_level="previous_quantity + received",
        projected_level="previous_quantity + received - pace * days_since",
        last_receipt_level="last_receipt",
        last_receipt_left="last_receipt - pace * idle_days",
        pace_level="pace",
    ),
}
# Features derived from subsequent counts.
_LEAD_FEATURES: Mapping[str, str] = {
    "next_level": _to_log_level("next_quantity"),
    "later_level": "mean_later_level",
    "next_gap": _to_log_level("days_until"),
    **_near(
        "mean_later_level",
        next_received_level="next_received",
        implied_level="next_quantity - next_received + pace * days_until",
    ),
}


def _compute_stock_movements(ledger: Ledger, counts: DataFrame) -> DataFrame:
    """Add the feature inputs to ``counts``. Windows are at daily grain, so bounded by the date range."""
    daily_window = Window.partitionBy(*HISTORY_KEY).orderBy(
        "business_date", F.desc("is_count")
    )
    prior_days_window = daily_window.rowsBetween(Window.unboundedPreceding, -1)
    count_window = Window.partitionBy(*HISTORY_KEY).orderBy("business_date")
    prior_counts_window = count_window.rowsBetween(Window.unboundedPreceding, -1)
    receipts = aggregate_daily_purchases(ledger.receipts_only().purchases)
    return (
        build_timeline(
            receipts.withColumn("quantity", F.expr("double(quantity)")), counts
        )
        .withColumns(
            {
                "bought": F.sum(F.zeroifnull("quantity")).over(daily_window),
                "first_day": F.min("business_date").over(daily_window),
                "last_receipt": F.last("quantity", ignorenulls=True).over(
                    prior_days_window
                ),
                "last_day": F.expr("max(IF(is_count, NULL, business_date))").over(
                    prior_days_window
                ),
                "level": F.expr(
                    f"IF(base_quantity IS NULL, NULL, {_to_log_level('base_quantity')})"
                ),
            }
        )
        .filter("is_count")
        .withColumns(
            {
                "before": F.expr("lag(struct(count_date, base_quantity, bought))").over(
                    count_window
                ),
                "after": F.expr("lead(struct(count_date, base_quantity, bought))").over(
                    count_window
                ),
                "earlier_counts": F.count("level").over(prior_counts_window),
                "mean_level": F.avg("level").over(prior_counts_window),
                "mean_later_level": F.avg("level").over(count_window.rowsBetween(1, 4)),
            }
        )
        .selectExpr(
            "*",
            "before.base_quantity AS previous_quantity",
            "after.base_quantity AS next_quantity",
            "bought - before.bought AS received",
            "after.bought - bought AS next_received",
            "datediff(count_date, before.count_date) AS days_since",
            "datediff(after.count_date, count_date) AS days_until",
            "datediff(count_date, coalesce(last_day, first_day)) AS idle_days",
            "bought / greatest(datediff(count_date, first_day), 1) AS pace",
        )
    )


def _with_features(movements: DataFrame, features: Mapping[str, str]) -> DataFrame:
    base_columns = (
        *COUNT_KEY,
        "base_quantity",
        "previous_quantity",
        "next_quantity",
        "level",
    )
    return materialize(
        movements.selectExpr(
            *base_columns, *(f"{expr} AS {name}" for name, expr in features.items())
        )
    )


def estimate_stock(ledger: Ledger, count_date: date) -> DataFrame:
    """Return the ``predicted_quantity`` on ``count_date`` for every history with an earlier count.

    Any actual count on that date is returned as ``counted_quantity`` and does not affect predictions.
    """
    ledger = ledger.at_start_of(count_date)
    columns = (*COUNT_KEY, "base_quantity")
    is_past = F.col("count_date") < count_date
    past_counts = inventory_to_counts(ledger.inventory).filter(is_past).select(*columns)
    as_of_counts = get_counts_as_of(ledger.inventory, count_date)
    target_counts = as_of_counts.filter("previous_date IS NOT NULL").select(*columns)
    features = _with_features(
        _compute_stock_movements(ledger, past_counts.unionByName(target_counts)),
        _LAG_FEATURES,
    )
    model = fit_linear(
        features.filter(is_past), _LAG_FEATURES, "level - previous_level"
    )
    return features.filter(~is_past).selectExpr(
        "unit_id",
        "item_id",
        "previous_quantity",
        "base_quantity AS counted_quantity",
        f"{_from_log_level(f'previous_level + {model.prediction}')} AS predicted_quantity",
    )


def value_missed_stock(ledger: Ledger, count_date: date) -> DataFrame:
    """Value the histories that were not counted on ``count_date`` using their estimated quantity."""
    estimated_counts = (
        estimate_stock(ledger, count_date)
        .filter("counted_quantity IS NULL")
        .selectExpr(
            *HISTORY_KEY, "CAST(predicted_quantity AS decimal(12,2)) AS base_quantity"
        )
        .withColumn("count_date", F.lit(count_date))
    )
    return value_new_counts(ledger.at_start_of(count_date), estimated_counts)


def estimate_error(estimates: DataFrame) -> DataFrame:
    """Return one row with the root mean squared log error of the model and a previous-count baseline."""

    def rmsle_sql(prediction: str) -> str:
        return f"sqrt(avg(pow({_to_log_level(prediction)} - {_to_log_level('counted_quantity')}, 2)))"

    return estimates.filter("counted_quantity IS NOT NULL").selectExpr(
        "count(*) AS scored_rows",
        f"{rmsle_sql('predicted_quantity')} AS model_error",
        f"{rmsle_sql('previous_quantity')} AS baseline_error",
    )


def score_miscounts(ledger: Ledger) -> DataFrame:
    """Return each count's ``expected_quantity``, ``risk_score`` and ``risk_rank`` (1 is riskiest).

    One model predicts a count from lag features and another from lead features. A real change in
    stock deviates from only one prediction, as does a correct count next to an incorrect one. The
    score is therefore the smaller absolute residual, in standard errors, and 0 if the count lies
    between the two predictions or is the only one in its history. A negative count's distance below
    zero adds to its residual.
    """
    movements = _compute_stock_movements(ledger, inventory_to_counts(ledger.inventory))
    features = _with_features(movements, {**_LAG_FEATURES, **_LEAD_FEATURES})
    lag_model = fit_linear(features, _LAG_FEATURES, "level - previous_level")
    lead_model = fit_linear(features, _LEAD_FEATURES, "level - next_level")
    standard_error = max(lag_model.error, lead_model.error) or 1.0
    predictions = features.selectExpr(
        *COUNT_KEY,
        "base_quantity AS quantity",
        f"sign(base_quantity) * {_to_log_level('abs(base_quantity)')} AS found",
        f"IF(previous_quantity IS NULL, NULL, previous_level + {lag_model.prediction}) AS from_past",
        f"IF(next_quantity IS NULL, NULL, next_level + {lead_model.prediction}) AS from_future",
    )
    expected_level = (
        "coalesce((from_past + from_future) / 2, from_past, from_future, found)"
    )
    residuals = "found - greatest(from_past, from_future), least(from_past, from_future) - found"
    scored = predictions.selectExpr(
        *COUNT_KEY,
        "quantity",
        f"{_from_log_level(expected_level)} AS expected_quantity",
        f"greatest({residuals}, -found, 0) / {standard_error!r}D AS risk_score",
    )
    return rank_overall(scored, "risk_score", COUNT_KEY, risk_rank=RunningSum("1"))
