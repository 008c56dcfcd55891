"""Approximate profiles whose memory use and shuffle size do not grow with the row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from siltworks.functions.sql import exprs, literal, in_list_sql, quoted
from siltworks.model import Source
from siltworks.operators.joins import union_by_name
from siltworks.operators.profile import distinct_estimate, aggregate_per_column
from siltworks.operators.versions import get_batch_times
from siltworks.retail import INPUT_TABLE, LINE, ORDER
from siltworks.session import map_concurrently
from siltworks.sources.extracts import Extracts
from siltworks.sources.lake import Lake
from siltworks.sources.tables import StoredTable

# 2^14 registers: at most 16 KiB per sketch and a standard error under 1%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

PERCENT_LEVELS = (1, 5, 25, 50, 75, 95, 99)
LINE_MEASURES = ("order_qty", "unit_price", "unit_price_discount", "line_total")
LINE_IDS = ("sales_order_id", "sales_order_detail_id", "product_id")
JOIN_KEYS = {LINE: ("product_id",), ORDER: ("customer_id", "ship_to_address_id")}


def add_sketches(
    table: StoredTable, batches: DataFrame, columns: Sequence[str]
) -> StoredTable:
    """Store a HyperLogLog sketch per column and batch, skipping batches already sketched."""

    def build_aggregates(field: StructField) -> dict[str, str]:
        return {
            "batch_rows": "count(*)",
            "sketch": f"hll_sketch_agg({quoted(field.name)}, {SKETCH_BITS})",
        }

    existing = [table.read()] if table.exists() else []
    if existing:
        batches = batches.filter(
            f"NOT ({in_list_sql('batch_ts', get_batch_times(existing[0]))})"
        )
    new_sketches = aggregate_per_column(
        batches,
        [batches.schema[name] for name in columns],
        build_aggregates,
        ["batch_ts"],
    )
    return table.replace(union_by_name([*existing, new_sketches]))


def cumulative_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate per-batch and cumulative distinct counts using only the sketches."""
    cumulative_sketch_sql = (
        "hll_union_agg(sketch) OVER (PARTITION BY column_name ORDER BY batch_ts)"
    )
    return sketches.selectExpr(
        "batch_ts",
        "column_name",
        "batch_rows",
        f"{distinct_estimate('sketch')} AS batch_distinct",
        f"{distinct_estimate(cumulative_sketch_sql)} AS total_distinct",
    )


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], percent_levels: Sequence[int]
) -> DataFrame:
    """Return approximate quantiles, with one row per column and percentile."""
    probabilities_sql = ", ".join(f"{level / 100}D" for level in percent_levels)

    def build_aggregates(field: StructField) -> dict[str, str]:
        value_sql = f"CAST({quoted(field.name)} AS double)"
        return {
            "found": f"percentile_approx({value_sql}, array({probabilities_sql}), {QUANTILE_ACCURACY})",
            "value_count": f"count({quoted(field.name)})",
        }

    summary = aggregate_per_column(
        df, [df.schema[name] for name in columns], build_aggregates
    )
    levels_sql = f"posexplode(array({', '.join(map(str, percent_levels))})) AS (place, percent_level)"
    return summary.selectExpr("*", levels_sql).selectExpr(
        "column_name", "percent_level", "found[place] AS quantile_value", "value_count"
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return the values that make up at least ``min_share`` of each integer column, with counts.

    The first pass finds a bounded list of candidates with the Misra-Gries algorithm. The second
    counts those and puts all other values in one group, so neither shuffles the distinct values.
    """

    def find_candidates(name: str) -> list[int]:
        # Drop nulls per column, since they would lower every value's relative frequency.
        return (
            df.select(quoted(name)).dropna().freqItems([name], min_share / 2).first()[0]
        )

    struct_exprs = [
        f"IF({quoted(name)} IS NULL, NULL, struct({literal(name)} AS column_name, "
        f"IF({in_list_sql(quoted(name), candidates)}, {quoted(name)}, NULL) AS key_value))"
        for name, candidates in zip(
            columns, map_concurrently(df.sparkSession, find_candidates, columns)
        )
    ]
    counts = (
        df.selectExpr(f"inline(array({', '.join(struct_exprs)}))")
        .groupBy("column_name", "key_value")
        .agg(*exprs("count(*) AS estimated_rows"))
    )
    return counts.selectExpr(
        "*", "sum(estimated_rows) OVER (PARTITION BY column_name) AS value_count"
    ).filter(
        f"key_value IS NOT NULL AND estimated_rows >= {min_share:.12f} * value_count"
    )


def cumulative_distinct_profile(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Update the per-batch order line sketches and estimate cumulative distinct counts."""
    table = (lake or Lake.scratch(spark)).table("control", "order_line_sketches")
    add_sketches(table, Extracts(spark, data_dir).batches(LINE), LINE_IDS)
    return cumulative_distinct_counts(table.read())


def numeric_quantile_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    percent_levels: Sequence[int] = PERCENT_LEVELS,
) -> DataFrame:
    """Estimate quantiles of the current order lines' measures, for setting outlier thresholds."""
    return approx_quantiles(
        Extracts(spark, data_dir).current(LINE), LINE_MEASURES, percent_levels
    )


def frequent_key_values(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters among the customer, address and product join keys of the order tables."""
    extracts = Extracts(spark, data_dir)

    def profile_source(source: Source) -> DataFrame:
        heavy_hitters = find_heavy_hitters(
            extracts.batches(source), JOIN_KEYS[source], share
        )
        qualified_name_sql = (
            f"concat('{INPUT_TABLE[source.name]}.', column_name) AS column_name"
        )
        return heavy_hitters.selectExpr(qualified_name_sql, "* EXCEPT (column_name)")

    return union_by_name(map_concurrently(spark, profile_source, JOIN_KEYS))
