"""Evaluate the models on held-out data and check for data leakage."""

from __future__ import annotations

import math
from dataclasses import replace
from datetime import date, timedelta
from random import Random
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockval import Warehouse
from stockval.models.prices import forecast_costs
from stockval.models.stock import estimate_stock, score_miscounts
from stockval.plans import models
from stockval.plans.inputs import STOCKTAKE_DATE, open_ledger
from stockval.schema import INVENTORY
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_same_rows, run_reference_sql, collect_rows
from tests.tables import LedgerBuilder, append_file, write_tables

pytestmark = pytest.mark.side_by_side

DECEMBER = date(2023, 12, 1)


def index_by_unit_and_item(rows, column):
    return {(row.unit_id, row.item_id): row[column] for row in rows}


def test_price_forecast_beats_baseline_without_leakage(spark, sample_dir, tmp_path):
    forecast = models.purchase_cost_forecast(
        spark, sample_dir, warehouse=str(tmp_path)
    ).collect()
    predicted = index_by_unit_and_item(forecast, "predicted_cost")
    receipts = open_ledger(spark, sample_dir).priced_receipts
    train, holdout = {}, []
    for row in receipts.collect():
        key, log_cost = (row.unit_id, row.item_id), math.log(row.cost)
        if row.business_date < DECEMBER:
            train.setdefault(key, []).append(log_cost)
        else:
            holdout.append((key, log_cost))
    holdout = [(key, log_cost) for key, log_cost in holdout if key in train]
    model_error = median(abs(math.log(predicted[key]) - cost) for key, cost in holdout)
    baseline_error = median(abs(fmean(train[key]) - cost) for key, cost in holdout)

    line_counts = {key: len(costs) for key, costs in train.items()}
    assert index_by_unit_and_item(forecast, "history_lines") == line_counts
    assert model_error < 0.5 * baseline_error
    metrics = Warehouse(spark, str(tmp_path)).read("cost_forecast_error").first()
    assert tuple(metrics) == pytest.approx(
        (len(holdout), model_error, baseline_error), rel=0.02
    )

    perturbed_df = receipts.withColumn(
        "cost", F.expr(f"IF(business_date < '{DECEMBER}', cost, 1)")
    )
    rerun_forecast = forecast_costs(perturbed_df, DECEMBER).collect()
    assert index_by_unit_and_item(rerun_forecast, "predicted_cost") == pytest.approx(
        predicted, rel=1e-9
    )


def test_stock_estimate_beats_baseline_without_leakage(spark, sample_dir, tmp_path):
    estimates = models.count_quantity_estimate(
        spark, sample_dir, warehouse=str(tmp_path)
    ).collect()
    labeled = np.array(
        [row[2:] for row in estimates if row.counted_quantity is not None], float
    )
    previous, actual, predicted = np.log1p(np.maximum(labeled, 0)).T
    model_rmsle, baseline_rmsle = (
        np.sqrt(np.mean((estimate - actual) ** 2)) for estimate in (predicted, previous)
    )

    assert len(labeled) < len(estimates)
    assert model_rmsle < 0.8 * baseline_rmsle
    metrics = Warehouse(spark, str(tmp_path)).read("stock_estimate_error").first()
    assert tuple(metrics) == pytest.approx((len(labeled), model_rmsle, baseline_rmsle))

    ledger = open_ledger(spark, sample_dir)
    before_cutoff = f"business_date < '{STOCKTAKE_DATE}'"
    prior_counts = (
        ledger.inventory.where(before_cutoff).orderBy("business_date").collect()
    )
    assert index_by_unit_and_item(
        estimates, "previous_quantity"
    ) == index_by_unit_and_item(prior_counts, "quantity")
    train_ledger = replace(
        ledger,
        headers=ledger.headers.where(before_cutoff),
        inventory=ledger.inventory.where(before_cutoff),
    )
    rerun_predictions = index_by_unit_and_item(
        estimate_stock(train_ledger, STOCKTAKE_DATE).collect(), "predicted_quantity"
    )
    assert rerun_predictions == pytest.approx(
        index_by_unit_and_item(estimates, "predicted_quantity"), rel=1e-9
    )


def test_missed_stock_is_valued_as_if_counted(spark, tmp_path):
    tables = generate_edge_case_tables(seed=3)
    missed_rows = collect_rows(
        models.missed_stock_valuation(spark, write_tables(tmp_path, tables))
    )

    prior_keys = {
        (unit, item)
        for unit, day, item, *_ in tables[INVENTORY]
        if day < STOCKTAKE_DATE
    }
    counted_keys = {
        (unit, item)
        for unit, day, item, *_ in tables[INVENTORY]
        if day == STOCKTAKE_DATE
    }
    append_file(
        tmp_path,
        INVENTORY,
        [(row[0], STOCKTAKE_DATE, *row[1:3], 0) for row in missed_rows],
    )
    _, reference_rows = run_reference_sql("count_valuation", str(tmp_path))
    stocktake_rows = [
        (unit, *rest) for unit, day, *rest in reference_rows if day == STOCKTAKE_DATE
    ]
    assert len(missed_rows) == len(prior_keys - counted_keys) > 0
    assert_same_rows(
        missed_rows,
        [row for row in stocktake_rows if row[:2] in prior_keys - counted_keys],
    )


def test_injected_miscounts_rank_first(slicing_spark):
    rng = Random(11)
    builder = LedgerBuilder()
    injected_keys = set()
    for item in range(40):
        stock = weekly_quantity = rng.randint(30, 300)
        for week in range(25):
            day = date(2023, 1, 2) + timedelta(weeks=week)
            error_factor = (
                rng.choice([0, 0.1, 10, -1]) if (item * 7 + week) % 97 == 5 else 1
            )
            builder.count(item, day, round(stock * error_factor))
            if error_factor != 1:
                injected_keys.add((item, day))
            purchase_quantity = weekly_quantity * rng.choice([1, 1, 1, 2, 12])
            builder.buy(item, day + timedelta(days=2), purchase_quantity, 1)
            stock = (stock + purchase_quantity) * rng.uniform(0.5, 0.7)
    builder.count(99, date(2023, 1, 2), 5)

    ranked = (
        score_miscounts(builder.ledger(slicing_spark)).orderBy("risk_rank").collect()
    )
    assert [row.risk_rank for row in ranked] == list(range(1, 40 * 25 + 2))
    assert {
        (row.item_id, row.count_date) for row in ranked[: len(injected_keys)]
    } == injected_keys


def test_audited_miscounts_rank_near_top(spark, sample_dir):
    audits = spark.read.parquet(f"{sample_dir}/count_audit.parquet")
    scores = models.miscount_risk_scores(spark, sample_dir)
    join_keys = ["unit_id", "count_date", "item_id"]
    audited_df = scores.join(
        audits.withColumnRenamed("business_date", "count_date"), join_keys
    )
    is_large_error = "abs(quantity - audited_quantity) > greatest(abs(quantity), abs(audited_quantity)) / 2"
    relative_ranks = (
        np.array([row.risk_rank for row in audited_df.where(is_large_error).collect()])
        / scores.count()
    )
    assert len(relative_ranks) >= 10 and np.mean(relative_ranks <= 0.05) >= 0.9


def test_segments_are_compact_and_well_separated(spark, sample_dir):
    segments = models.purchase_pattern_segments(spark, sample_dir).toPandas()
    receipts = open_ledger(spark, sample_dir).priced_receipts.toPandas()
    grouped = receipts.astype({"quantity": float, "cost": float}).groupby(
        ["unit_id", "item_id"]
    )
    features = grouped[["quantity", "cost"]].mean().assign(lines=grouped.size())
    segments = segments.set_index(["unit_id", "item_id"]).sort_index()
    log_features = np.log(features)
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(segments.segment).mean()
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(scaled_features)), segments.segment
    ]

    assert segments.line_count.to_dict() == features.lines.to_dict()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert assigned_sq_distances.sum() < 0.6 * (scaled_features**2).sum().sum()
    assert np.mean(assigned_sq_distances == sq_distances.min(axis=1)) > 0.95


@pytest.mark.parametrize(
    ("job", "column", "expected"),
    [
        (models.purchase_cost_forecast, "predicted_cost", 2.5),
        (models.count_quantity_estimate, "predicted_quantity", 4),
        (models.miscount_risk_scores, "risk_score", 0),
        (models.purchase_pattern_segments, "segment", 0),
    ],
)
def test_insufficient_training_data_falls_back_to_baseline(
    spark, tmp_path, job, column, expected
):
    builder = LedgerBuilder()
    builder.buy(1, date(2023, 5, 1), 10, 2.5)
    builder.buy(1, date(2023, 5, 2), -3, 0)
    builder.count(1, date(2023, 6, 1), 4)
    (row,) = job(spark, write_tables(tmp_path, builder.tables)).collect()
    assert row[column] == pytest.approx(expected)
