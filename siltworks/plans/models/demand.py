"""Top-down forecast of daily order lines per product category.

A single category's daily series is too noisy to estimate trend or weekly seasonality, but the
aggregate shows both. The total is therefore forecast and allocated by each category's recent share.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import date, timedelta
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from siltworks.functions.sql import exprs, literal
from siltworks.functions.times import truncate_to_day
from siltworks.operators.joins import lookup_join
from siltworks.plans.reports.products import join_order_dates
from siltworks.retail import LINE, ORDER, PRODUCT
from siltworks.session import checkpoint_to_storage
from siltworks.sources.extracts import Extracts

_FIT_ITERATIONS = 8


class ForecastParams(NamedTuple):
    """Half-lives in days for the trend, weekly seasonality (``rhythm``) and category share.

    Residuals above ``robustness`` times the mean absolute residual are penalised linearly rather
    than quadratically, as in Huber loss, so that a single bulk order does not skew the trend.
    """

    trend: float = 42
    rhythm: float = 180
    share: float = 120
    robustness: float = 2


def daily_demand(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Count the lines from ``join_order_dates`` per category and day, omitting days with none."""
    product_categories = products.select("product_id", "product_category_id").dropna()
    return (
        lookup_join(lines, product_categories, "product_id", "inner")
        .groupBy(
            *exprs(
                "product_category_id", f"{truncate_to_day('order_date')} AS sales_day"
            )
        )
        .agg(*exprs("count(*) AS lines"))
    )


def forecast_demand(
    demand: DataFrame, start: date, days: int, params: ForecastParams = ForecastParams()
) -> DataFrame:
    """Return ``forecast_lines`` for ``days`` days from ``start``, fitted on all earlier days."""
    history = demand.filter(f"sales_day < {literal(start)}").selectExpr(
        "*", f"datediff({literal(start)}, sales_day) AS age"
    )
    # The lower bound keeps the weight of very old sales above zero.
    weight_sql = f"lines * greatest(pow(0.5, age / {params.share}), 1E-9)"
    daily_totals = (
        history.groupBy("age").agg(*exprs("sum(lines)", f"sum({weight_sql})")).collect()
    )
    total_forecast = forecast_series(
        {age: lines for age, lines, _ in daily_totals}, days, params
    )
    total_weight = sum(day_weight for *_, day_weight in daily_totals) or 1.0

    horizon_sql = ", ".join(
        f"struct({literal(start + timedelta(days=offset))} AS sales_day, {lines!r}D AS all_lines)"
        for offset, lines in enumerate(total_forecast)
    )
    shares = history.groupBy("product_category_id").agg(
        *exprs(f"sum({weight_sql}) / {total_weight!r}D AS share")
    )
    return shares.selectExpr("*", f"inline(array({horizon_sql}))").selectExpr(
        "product_category_id", "sales_day", "share * all_lines AS forecast_lines"
    )


def forecast_series(
    totals: Mapping[int, int], days: int, params: ForecastParams = ForecastParams()
) -> list[float]:
    """Forecast the next ``days`` days using a linear trend with multiplicative weekly seasonality.

    ``totals`` maps age in days (1 is the last observed day) to that day's value; missing days are 0.
    Trend and seasonality are fitted alternately by iteratively reweighted least squares.
    """
    if not any(totals.values()):
        return [0.0] * days
    # Days are indexed from the first forecast day, so the last observed day is -1.
    past_days = np.arange(-7 * math.ceil(max(totals) / 7), 0)
    series = np.zeros(len(past_days))
    series[-np.array(list(totals))] = list(totals.values())
    weekday = past_days % 7
    basis = np.column_stack([np.ones(len(past_days)), past_days / params.trend])

    level = np.ones(len(past_days))
    huber_weights = np.ones(len(past_days))
    for _ in range(_FIT_ITERATIONS):
        weights = huber_weights * 0.5 ** (-past_days / params.rhythm)
        seasonality = np.bincount(weekday, weights * series) / np.bincount(
            weekday, weights * level
        )
        weights = huber_weights * 0.5 ** (-past_days / params.trend)
        design_matrix = basis * (seasonality[weekday] * np.sqrt(weights))[:, None]
        trend = np.linalg.lstsq(design_matrix, series * np.sqrt(weights), rcond=1e-6)[0]
        level = np.maximum(basis @ trend, 1e-3)
        residuals = np.abs(series - level * seasonality[weekday]) + 1e-9
        huber_weights = np.minimum(
            1, params.robustness * np.average(residuals, weights=weights) / residuals
        )
    future_days = np.arange(days)
    return (
        np.maximum(trend[0] + trend[1] * future_days / params.trend, 0)
        * seasonality[future_days % 7]
    ).tolist()


def category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = date(2024, 6, 1),
    days: int = 28,
) -> DataFrame:
    """Return forecast and actual daily order line counts for each category."""
    read_current = Extracts(spark, data_dir).current
    demand = checkpoint_to_storage(
        daily_demand(
            join_order_dates(read_current(ORDER), read_current(LINE)),
            read_current(PRODUCT),
        )
    )
    join_keys = ["product_category_id", "sales_day"]
    return (
        forecast_demand(demand, start, days)
        .join(demand, join_keys, "left")
        .selectExpr(*join_keys, "coalesce(lines, 0) AS actual_lines", "forecast_lines")
    )
