"""Forecast next month's purchase price for each unit and item.

Prices are piecewise constant, with noise from spot prices and data entry errors. Each history is
therefore aggregated to its monthly median log price, and a single regression across all histories
predicts the change from the latest month to the next.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockval.models.linear import fit_linear
from stockval.operators.purchase_reports import MONTH_START
from stockval.schema import HISTORY_KEY
from stockval.sources.scratch import materialize

# A monthly price that differs from its history's median by this factor counts as a data entry error.
ERROR_FACTOR = 8
# Clamp log price changes to this magnitude so that outliers do not dominate the fit.
MAX_PRICE_CHANGE = 0.25
MAX_GAP_MONTHS = 12

_FEATURES = ("reversion", "momentum", "gap")


def _clamp_price_change(change_expr: str) -> str:
    return f"greatest(-{MAX_PRICE_CHANGE}D, least({MAX_PRICE_CHANGE}D, coalesce({change_expr}, 0)))"


def _monthly_prices(receipts: DataFrame, month: date) -> DataFrame:
    """Build features per history and month with receipts, targeting the next one or ``month``."""
    history_window = Window.partitionBy(*HISTORY_KEY)
    running_window = history_window.orderBy("month_start")
    cleaned_level_expr = (
        f"IF(abs(level - usual) < {math.log(ERROR_FACTOR)}D, level, usual)"
    )
    return (
        receipts.groupBy(*HISTORY_KEY, F.expr(MONTH_START))
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("sum(ln(cost)) AS log_costs"),
            # Fixed-size quantile sketch. For small groups it returns the two middle values exactly.
            F.expr(
                "approx_percentile(ln(cost), array(0.499D, 0.501D), 10000) AS middle"
            ),
        )
        .withColumn("level", F.expr("(middle[0] + middle[1]) / 2"))
        .withColumn("usual", F.median("level").over(history_window))
        .withColumn("level", F.expr(cleaned_level_expr))
        .withColumns(
            {
                "history_lines": F.sum("lines").over(running_window),
                "log_costs": F.sum("log_costs").over(running_window),
                "mean_level": F.avg("level").over(running_window),
                "earlier_level": F.lag("level").over(running_window),
                "next_level": F.lead("level").over(running_window),
                "next_month": F.coalesce(
                    F.lead("month_start").over(running_window), F.lit(month)
                ),
            }
        )
        .selectExpr(
            *HISTORY_KEY,
            "history_lines",
            "exp(log_costs / history_lines) AS baseline_cost",
            "level",
            "next_level",
            f"{_clamp_price_change('mean_level - level')} AS reversion",
            f"{_clamp_price_change('level - earlier_level')} AS momentum",
            f"least(months_between(next_month, month_start), {MAX_GAP_MONTHS}) AS gap",
        )
    )


def forecast_costs(priced_receipts: DataFrame, month: date) -> DataFrame:
    """Forecast each history's ``predicted_cost`` for the month starting on ``month``.

    Only earlier receipts are used. ``baseline_cost`` is the geometric mean of their costs.
    """
    prior_receipts = priced_receipts.filter(F.col("business_date") < month)
    prices = materialize(_monthly_prices(prior_receipts, month))
    model = fit_linear(
        prices.filter("next_level IS NOT NULL"),
        _FEATURES,
        _clamp_price_change("next_level - level"),
    )
    return prices.filter("next_level IS NULL").selectExpr(
        "unit_id",
        "item_id",
        "history_lines",
        f"exp(level + {_clamp_price_change(model.prediction)}) AS predicted_cost",
        "baseline_cost",
    )


def forecast_error(
    forecast: DataFrame, priced_receipts: DataFrame, month: date
) -> DataFrame:
    """Return one row of model and baseline median absolute log errors on the month's receipts."""
    business_date = F.col("business_date")
    actuals = priced_receipts.filter(
        (business_date >= month) & (business_date < F.add_months(F.lit(month), 1))
    )
    return actuals.join(forecast, list(HISTORY_KEY)).selectExpr(
        "count(*) AS scored_rows",
        "approx_percentile(abs(ln(predicted_cost / cost)), 0.5) AS model_error",
        "approx_percentile(abs(ln(baseline_cost / cost)), 0.5) AS baseline_error",
    )
