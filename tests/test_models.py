"""Evaluate the models on held-out data."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from siltworks import Extracts
from siltworks.plans.models.demand import (
    category_demand_forecast,
    forecast_series,
    daily_demand,
    forecast_demand,
)
from siltworks.plans.models.late_shipments import FEATURES, late_shipment_model
from siltworks.plans.models.load_durations import load_duration_model, get_timed_loads
from siltworks.plans.models.segments import customer_segments
from siltworks.plans.reports.products import join_order_dates
from siltworks.retail import LINE, ORDER, PRODUCT


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(request, data_root):
    return str(data_root / request.param)


def test_duration_model_halves_median_baseline_error(spark, data_dir):
    loads = get_timed_loads(Extracts(spark, data_dir).table("run_reports")).toPandas()
    is_train = loads.job_start_date < "2024-06-21"
    scored = load_duration_model(spark, data_dir).toPandas()
    assert sorted(scored.report_id) == sorted(loads[~is_train].report_id)
    assert (
        scored.is_slow == (scored.actual_seconds > 3 * scored.expected_seconds)
    ).all()

    def median_log_error(predicted):
        return np.log(predicted / scored.actual_seconds).abs().median()

    assert (
        median_log_error(scored.expected_seconds)
        <= median_log_error(loads[is_train].actual_seconds.median()) / 2
    )


def test_late_shipment_model_meets_auc_threshold(spark, data_dir):
    scored = late_shipment_model(spark, data_dir).toPandas()
    num_late = scored.is_late.sum()
    num_on_time = (~scored.is_late).sum()
    rank_sum = scored.late_probability.rank()[scored.is_late].sum()
    assert (rank_sum - num_late * (num_late + 1) / 2) / (num_late * num_on_time) >= 0.72


def test_late_shipment_features_have_no_target_leakage():
    leaky_columns = (
        "ship_date",
        "status",
        "revision_number",
        "modified_date",
        "batch_ts",
    )
    assert not any(
        name in feature for name in leaky_columns for feature in FEATURES.values()
    )


def test_segments_are_compact_and_converged(spark, data_dir):
    customers = customer_segments(spark, data_dir).toPandas()
    points = np.log1p(
        customers[["recency_days", "order_count", "spend"]].astype(float).clip(lower=0)
    )
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(customers.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]

    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (sq_distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assigned_sq_distances = sq_distances[np.arange(len(points)), customers.segment]
    assert assigned_sq_distances.sum() <= 0.38 * (points.to_numpy() ** 2).sum()


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    current = Extracts(spark, data_dir).current
    demand_df = daily_demand(
        join_order_dates(current(ORDER), current(LINE)), current(PRODUCT)
    )
    demand = Counter(
        {(category, day): lines for category, day, lines in demand_df.collect()}
    )
    forecast = category_demand_forecast(spark, data_dir).collect()
    assert len(forecast) == 28 * len(
        {category for category, day in demand if day < date(2024, 6, 1)}
    )

    model_sse = baseline_sse = 0
    for category, day, actual, predicted in forecast:
        assert actual == demand[category, day]
        model_sse += (predicted - actual) ** 2
        baseline_sse += (
            demand[category, date(2024, 5, 25 + (day.day - 1) % 7)] - actual
        ) ** 2
    assert model_sse < baseline_sse


def test_forecast_continues_weekly_seasonality_and_ignores_future_data(frame):
    start = date(2024, 6, 1)
    days = [start + timedelta(days=n) for n in range(-70, 5)]
    rows = [
        (c, day, 999 if day >= start else c * (1 + day.weekday()))
        for c in (1, 3)
        for day in days
    ]
    demand_df = frame("product_category_id bigint, sales_day date, lines bigint", *rows)
    for category, day, predicted in forecast_demand(demand_df, start, 14).collect():
        assert predicted == pytest.approx(category * (1 + day.weekday()))


def test_forecast_uses_full_history_and_is_robust_to_outliers():
    history = {age: 100 + age * 37 % 11 for age in range(1, 701)}
    assert forecast_series(history | {600: 108}, 7) != forecast_series(history, 7)
    assert forecast_series(history | {3: 50_000}, 7) == pytest.approx(
        forecast_series(history, 7), rel=0.02
    )


@pytest.mark.parametrize(
    "job, sane",
    [
        (load_duration_model, "expected_seconds BETWEEN 1E-6 AND 1E12"),
        (late_shipment_model, "late_probability BETWEEN 0 AND 1"),
        (customer_segments, "segment BETWEEN 0 AND 4"),
        (category_demand_forecast, "forecast_lines BETWEEN 0 AND 1E12"),
    ],
)
def test_models_handle_edge_case_and_empty_tables(spark, odd_dir, empty_dir, job, sane):
    assert {row[0] for row in job(spark, odd_dir).selectExpr(sane).collect()} == {True}
    assert job(spark, empty_dir).isEmpty()
