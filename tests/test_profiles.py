"""Compare approximate profiles with exact statistics computed in plain Python."""

import statistics
from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from siltworks import Extracts
from siltworks.operators.profile import profile_columns, profile_numeric_columns
from siltworks.plans.profiling import sketches
from siltworks.plans.profiling.columns import table_profile
from siltworks.retail import LINE, ORDER
from tests.compare import assert_same_rows
from tests.helpers import june


@pytest.fixture(params=["odd", "sf0.01"])
def data_dir(request, odd_dir, data_root):
    return odd_dir if request.param == "odd" else str(data_root / request.param)


def test_order_profiles_match_exact_statistics(spark, lake, data_dir):
    table = pq.read_table(f"{data_dir}/bronze_order_header.parquet")
    defaults = {
        "string": "NA",
        "int64": -1,
        "decimal128(19, 4)": Decimal("-1.0000"),
        "timestamp[us]": datetime(1900, 1, 1),
    }
    batch_columns = defaultdict(list)
    for *row, batch_ts in {tuple(row.values()) for row in table.to_pylist()}:
        for field, value in zip(table.schema, row):
            value = defaults.get(str(field.type)) if value is None else value
            value = value.date() if isinstance(value, datetime) else value
            batch_columns[batch_ts, f"soh_{field.name}"].append(value)

    profile = table_profile(spark, data_dir, lake=lake).collect()
    assert sorted((row.batch_ts, row.column_name) for row in profile) == sorted(
        batch_columns
    )
    for row in profile:
        column = batch_columns[row.batch_ts, row.column_name]
        values = sorted(value for value in column if value is not None)
        strings = [
            str(v).lower() if isinstance(v, bool) else str(v) for v in values
        ] or [None]
        assert (row.min_value, row.max_value) == (strings[0], strings[-1])
        assert row.null_count == len(column) - len(values)
        assert row.distinct_count == pytest.approx(len(set(values)), rel=0.06, abs=1)

        numbers = [float(v) for v in values if type(v) in (int, Decimal)]
        assert row.sum_value == pytest.approx(sum(numbers) if numbers else None)
        assert row.mean_value == pytest.approx(
            statistics.fmean(numbers) if numbers else None
        )
        assert row.std_dev == pytest.approx(
            statistics.stdev(numbers) if numbers[1:] else None
        )


def test_profiles_are_written_to_dated_folders_and_overwritten_on_rerun(
    spark, lake, odd_dir
):
    first_run_rows = table_profile(spark, odd_dir, lake=lake).collect()
    assert_same_rows(table_profile(spark, odd_dir, lake=lake), first_run_rows)
    assert spark.read.parquet(lake.profile_folder(ORDER, june(7, 2))).count() == 22


def test_nested_column_profiles_report_only_null_counts(spark):
    df = spark.range(3).selectExpr("IF(id = 0, NULL, map('k', id)) AS pairs")
    assert_same_rows(
        profile_columns(df), [("pairs", None, None, 0, 1, None, None, None)]
    )


def test_sums_do_not_overflow(frame):
    df = frame("n bigint, d decimal(38,6)", *[(2**63 - 1, Decimal("9e31"))] * 3)
    sums_df = profile_numeric_columns(df).select("column_name", "sum_value")
    assert_same_rows(sums_df, [("n", 3 * 2.0**63), ("d", 2.7e32)])


def test_cumulative_distinct_counts_are_within_tolerance(spark, data_dir):
    batches = defaultdict(list)
    for row in pq.read_table(f"{data_dir}/bronze_order_detail.parquet").to_pylist():
        batches[row["batch_ts"]].append(row)

    estimates = (
        sketches.cumulative_distinct_profile(spark, data_dir)
        .orderBy("batch_ts")
        .collect()
    )
    assert len(estimates) == 3 * len(batches)
    seen = defaultdict(set)
    for row in estimates:
        values = {line[row.column_name] for line in batches[row.batch_ts]} - {None}
        seen[row.column_name] |= values
        assert row.batch_rows == len(batches[row.batch_ts])
        assert row.batch_distinct == pytest.approx(len(values), rel=0.03, abs=1)
        assert row.total_distinct == pytest.approx(
            len(seen[row.column_name]), rel=0.03, abs=1
        )


def test_estimates_are_unaffected_by_duplicates_order_and_partitioning(spark, lake):
    ids_df = spark.range(60_000, numPartitions=1).selectExpr(
        "id", "make_timestamp_ntz(2024, 6, int(1 + log10(id + 1)), 0, 0, 0) AS batch_ts"
    )

    def estimate_distinct(table_name, df):
        table = sketches.add_sketches(lake.table("control", table_name), df, ["id"])
        return sketches.cumulative_distinct_counts(table.read()).drop("batch_rows")

    shuffled_df = (
        ids_df.union(ids_df.filter("id > 500"))
        .repartition(5)
        .sortWithinPartitions(F.hash("id"))
    )
    assert_same_rows(
        estimate_distinct("mixed", shuffled_df), estimate_distinct("plain", ids_df)
    )


def test_add_sketches_skips_processed_batches(lake, frame):
    table = lake.table("control", "sketches")
    schema = "id bigint, batch_ts timestamp_ntz"
    sketches.add_sketches(table, frame(schema, (1, june(1)), (2, june(1))), ["id"])
    incoming_df = frame(
        schema, (9, june(1)), (2, june(2)), (3, june(2)), (None, june(3))
    )
    counts_df = sketches.cumulative_distinct_counts(
        sketches.add_sketches(table, incoming_df, ["id"]).read()
    )
    expected = [(june(1), 2, 2, 2), (june(2), 2, 2, 3), (june(3), 1, 0, 3)]
    assert_same_rows(counts_df.drop("column_name"), expected)


def test_quantiles_are_within_rank_error(spark, data_dir):
    lines = Extracts(spark, data_dir).current(LINE).collect()
    values_by_column = {
        name: [float(line[name]) for line in lines if line[name] is not None]
        for name in sketches.LINE_MEASURES
    }
    profile = sketches.numeric_quantile_profile(spark, data_dir).collect()
    assert len(profile) == 28
    for name, percentile, quantile, count in profile:
        values = values_by_column[name]
        assert count == len(values) and quantile in values
        assert (
            sum(v < quantile for v in values) <= (percentile / 100 + 0.002) * count + 1
        )
        assert (
            sum(v <= quantile for v in values) >= (percentile / 100 - 0.002) * count - 1
        )


def test_quantiles_are_null_for_empty_input(spark, empty_dir):
    profile_df = sketches.numeric_quantile_profile(spark, empty_dir)
    assert_same_rows(
        profile_df.select("quantile_value", "value_count"), [(None, 0)] * 28
    )
