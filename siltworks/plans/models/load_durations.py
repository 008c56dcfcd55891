"""Predict load durations and flag abnormally slow loads."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from siltworks.functions.sql import literal
from siltworks.functions.text import normalize_key
from siltworks.plans.control.reports import (
    IS_TABLE_REPORT,
    LOAD_SUCCEEDED,
    deduplicate_reports,
)
from siltworks.session import checkpoint_to_storage
from siltworks.sources.extracts import Extracts

SLOW_FACTOR = 3

# Duration is a start-up overhead plus a power of the load size, which is slightly curved in
# log-log space. File and table loads are fitted with separate curves.
_FEATURES = {
    "size_1": "size",
    "size_2": "size * size",
    "file_0": "is_file",
    "file_1": "is_file * size",
    "file_2": "is_file * size * size",
}


def get_timed_loads(reports: DataFrame) -> DataFrame:
    """Return deduplicated successful loads with positive bytes read and duration."""
    is_file = (
        f"{normalize_key('source_type')} = 'file' OR {normalize_key('file_name')} != ''"
    )
    is_measurable = "data_read > 0 AND job_end_date > job_start_date"
    return deduplicate_reports(
        reports,
        f"{IS_TABLE_REPORT} AND {LOAD_SUCCEEDED} AND {is_measurable}",
        "job_start_date",
        "CAST(CAST(job_end_date - job_start_date AS decimal(20,6)) AS double) AS actual_seconds",
        "ln(data_read / 1E7) AS log_size",
        f"IF({is_file}, 1D, 0D) AS is_file",
    )


def with_expected_seconds(train_df: DataFrame, loads: DataFrame) -> DataFrame:
    """Add ``expected_seconds`` to ``loads`` using a log-duration regression fitted on ``train_df``.

    Sizes and predictions are clamped to the training range to avoid extreme or infinite values.
    If the training data is empty, the prediction defaults to one second.
    """
    train_df = train_df.selectExpr("*", "ln(actual_seconds) AS label")
    bounds = train_df.selectExpr(
        "min(log_size)", "max(log_size)", "min(label)", "max(label)"
    ).first()
    min_size, max_size, min_label, max_label = (
        f"{value or 0.0!r}D" for value in bounds
    )
    if min_label == max_label:
        return loads.selectExpr("*", f"exp({min_label}) AS expected_seconds")

    def with_features(df: DataFrame) -> DataFrame:
        clamped = df.selectExpr(
            "*", f"least(greatest(log_size, {min_size}), {max_size}) AS size"
        )
        features = clamped.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in _FEATURES.items())
        )
        return VectorAssembler(
            inputCols=list(_FEATURES), outputCol="features"
        ).transform(features)

    model = LinearRegression(solver="normal", regParam=1e-4).fit(
        with_features(train_df)
    )
    expected_sql = f"exp(least(greatest(prediction, {min_label}), {max_label})) AS expected_seconds"
    return model.transform(with_features(loads)).selectExpr(
        *loads.columns, expected_sql
    )


def load_duration_model(
    spark: SparkSession,
    data_dir: str,
    *,
    learn_before: datetime = datetime(2024, 6, 21),
) -> DataFrame:
    """Train on loads before ``learn_before`` and flag later ones over 3x their expected duration."""
    loads = checkpoint_to_storage(
        get_timed_loads(Extracts(spark, data_dir).table("run_reports"))
    )
    train_filter = f"job_start_date < {literal(learn_before)}"
    scored = with_expected_seconds(
        loads.filter(train_filter), loads.filter(f"NOT {train_filter}")
    )
    return scored.selectExpr(
        "report_id",
        "actual_seconds",
        "expected_seconds",
        f"actual_seconds > {SLOW_FACTOR} * expected_seconds AS is_slow",
    )
