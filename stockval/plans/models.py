"""Jobs that fit and apply models on ledger data."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockval.models import prices, stock
from stockval.models.segments import segment_histories
from stockval.plans.inputs import STOCKTAKE_DATE, open_ledger, open_warehouse, publish

log = logging.getLogger(__name__)


def _publish_error_metrics(
    metrics: DataFrame, warehouse: str | None, table_name: str
) -> None:
    store = open_warehouse(metrics.sparkSession, warehouse)
    log.info(
        "%s in %s: %s",
        table_name,
        store.root,
        publish(store, table_name, metrics).first().asDict(),
    )


def purchase_cost_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    month: date = date(2023, 12, 1),
    warehouse: str | None = None,
) -> DataFrame:
    """Forecast the purchase price per unit and item for ``month`` from earlier purchases.

    The month's model and baseline error metrics are logged and written to ``cost_forecast_error``.
    """
    month = month.replace(day=1)
    receipts = open_ledger(spark, data_dir).priced_receipts
    forecast = prices.forecast_costs(receipts, month)
    _publish_error_metrics(
        prices.forecast_error(forecast, receipts, month),
        warehouse,
        "cost_forecast_error",
    )
    return forecast.drop("baseline_cost")


def count_quantity_estimate(
    spark: SparkSession,
    data_dir: str,
    *,
    count_date: date = STOCKTAKE_DATE,
    warehouse: str | None = None,
) -> DataFrame:
    """Estimate stock quantities on the stocktake date, so uncounted items can still be valued.

    That date's model and baseline error metrics are logged and written to ``stock_estimate_error``.
    """
    estimates = stock.estimate_stock(open_ledger(spark, data_dir), count_date)
    _publish_error_metrics(
        stock.estimate_error(estimates), warehouse, "stock_estimate_error"
    )
    return estimates


def missed_stock_valuation(
    spark: SparkSession, data_dir: str, *, count_date: date = STOCKTAKE_DATE
) -> DataFrame:
    """Compute the FIFO value of items missing from a stocktake, using estimated quantities."""
    return stock.value_missed_stock(
        open_ledger(spark, data_dir), count_date
    ).selectExpr(
        "unit_id",
        "item_id",
        "base_quantity AS estimated_quantity",
        "method",
        "fifo",
        "stock_value",
    )


def miscount_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all counts by their deviation from normal stock movement, to prioritise recounts."""
    return stock.score_miscounts(open_ledger(spark, data_dir))


def purchase_pattern_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster unit-item pairs by purchase frequency, quantity and price, to plan cycle counts."""
    return segment_histories(
        open_ledger(spark, data_dir).priced_receipts, segments, seed
    )
