"""Summary tables maintained by streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from siltworks.functions.sql import REVENUE_TYPE, exprs, literal, total
from siltworks.functions.times import truncate_to_hour
from siltworks.operators.joins import lookup_join, union_by_name
from siltworks.plans.control.reports import IS_TABLE_REPORT, LOAD_SUCCEEDED
from siltworks.retail import LINE, PRODUCT
from siltworks.session import checkpoint_to_storage
from siltworks.sources.extracts import Extracts
from siltworks.sources.inline import inline_frame
from siltworks.sources.lake import Lake
from siltworks.sources.listing import bronze_files, get_latest_batches
from siltworks.sources.tables import StoredTable
from siltworks.streaming import sinks
from siltworks.streaming.replay import StreamReplay, play

# Alert when an hour has at least this many failed loads and a failure rate of at least 25%.
FAILURE_ALERT_THRESHOLD = 3

# In a streaming query this is constant per micro-batch, even across retries, so it distinguishes
# newly arrived rows from those already in the state store.
_MICRO_BATCH_TIMESTAMP = "current_timestamp()"

_HOURS_SCHEMA = """
    adf_name string, hour_start timestamp_ntz, load_count bigint, failed_loads bigint,
    data_written bigint, alert boolean, portion bigint"""
_SALES_SCHEMA = f"""
    product_category_id bigint, line_count bigint, units bigint, revenue {REVENUE_TYPE},
    portion bigint"""


def start_latest_batches(
    lake: Lake, file_events_df: DataFrame, table: StoredTable
) -> StreamingQuery:
    """Track each table's latest bronze batch in ``table`` from a stream of file listing rows."""
    keys = ["schema_name", "table_name"]
    latest_df = get_latest_batches(bronze_files(file_events_df), keys).drop("file_size")
    return sinks.start_summary(lake, "latest_batches", latest_df, table, keys)


def deduplicate_stream(rows: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Unlike ``dropDuplicates``, an aggregation collapses heavily duplicated rows before the shuffle.
    """
    timestamped_df = rows.selectExpr("*", f"{_MICRO_BATCH_TIMESTAMP} AS arrived")
    first_seen_df = timestamped_df.groupBy(*rows.columns).agg(
        *exprs("min(arrived) AS arrived")
    )
    return first_seen_df.filter(f"arrived = {_MICRO_BATCH_TIMESTAMP}").drop("arrived")


def start_load_monitor(
    lake: Lake, reports_df: DataFrame, table: StoredTable
) -> StreamingQuery:
    """Maintain hourly load metrics and alerts per factory in ``table`` from deduplicated reports."""
    loads_df = reports_df.filter(
        f"{IS_TABLE_REPORT} AND job_end_date IS NOT NULL"
    ).selectExpr(
        "report_id",
        "adf_name",
        f"{truncate_to_hour('job_end_date')} AS hour_start",
        f"IF({LOAD_SUCCEEDED}, 0, 1) AS failed_loads",
        "data_written",
    )
    if not table.exists():
        table.replace(inline_frame(lake.spark, [], _HOURS_SCHEMA))

    def merge_totals(totals_df: DataFrame, new_loads_df: DataFrame) -> DataFrame:
        sum_exprs = [
            f"{total(name)} AS {name}"
            for name in ("load_count", "failed_loads", "data_written")
        ]
        combined_df = union_by_name(
            [totals_df, new_loads_df.selectExpr("*", "1 AS load_count")]
        )
        alert_expr = f"failed_loads >= {FAILURE_ALERT_THRESHOLD} AND 4 * failed_loads >= load_count AS alert"
        return (
            combined_df.groupBy("adf_name", "hour_start")
            .agg(*exprs(*sum_exprs))
            .selectExpr("*", alert_expr)
        )

    return sinks.start_totals(
        lake, "load_monitor", deduplicate_stream(loads_df), table, merge_totals
    )


def get_line_updates(micro_batch_df: DataFrame, counted_df: DataFrame) -> DataFrame:
    """Return new or updated order lines with their ``new`` and previously counted ``old`` versions.

    The micro-batch's order ID range is pushed down to the scan to skip files outside that range.
    """
    version_expr = "struct(batch_ts, product_id, order_qty, line_total)"
    min_id, max_id = micro_batch_df.selectExpr(
        "min(sales_order_id)", "max(sales_order_id)"
    ).first()
    in_range_df = counted_df.filter(
        f"sales_order_id BETWEEN {literal(min_id)} AND {literal(max_id)}"
    )
    latest_df = micro_batch_df.groupBy(*LINE.keys).agg(
        *exprs(f"max({version_expr}) AS new")
    )
    joined_df = latest_df.join(
        in_range_df.selectExpr(*LINE.keys, f"{version_expr} AS old"),
        [*LINE.keys],
        "left",
    )
    return joined_df.filter("old IS NULL OR new.batch_ts > old.batch_ts")


def start_category_sales(
    lake: Lake, lines: DataFrame, products: DataFrame, table: StoredTable
) -> StreamingQuery:
    """Maintain sales per category in ``table``, using the latest version of each order line.

    ``control.counted_lines`` holds the version of each line included in the totals. A micro-batch
    applies its signed deltas to the totals before upserting its lines, so on retry either the totals
    are already updated or nothing was written. Duplicates and stale versions are ignored.
    """
    lines = lines.select(
        *LINE.keys, "batch_ts", "product_id", "order_qty", "line_total"
    )
    counted_table = lake.table("control", "counted_lines", LINE.keys)
    if not counted_table.exists():
        counted_table.replace(lake.storage.read([], lines))
    categories_df = checkpoint_to_storage(
        products.select("product_id", "product_category_id")
    )
    if not table.exists():
        table.replace(inline_frame(lake.spark, [], _SALES_SCHEMA))

    def merge_totals(totals_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
        product_deltas_df = deltas_df.groupBy("product_id").agg(
            *exprs(
                "sum(sign) AS line_count",
                "sum(sign * order_qty) AS units",
                "sum(IF(sign > 0, line_total, -line_total)) AS revenue",
            )
        )
        combined_df = union_by_name(
            [totals_df, lookup_join(product_deltas_df, categories_df, "product_id")]
        )
        new_totals_df = combined_df.groupBy("product_category_id").agg(
            *exprs(
                "sum(line_count) AS line_count",
                f"{total('units')} AS units",
                f"{total('revenue', REVENUE_TYPE)} AS revenue",
            )
        )
        return new_totals_df.filter("line_count > 0")

    def process_micro_batch(micro_batch_df: DataFrame, batch_id: int) -> None:
        updates_df = checkpoint_to_storage(
            get_line_updates(micro_batch_df, counted_table.read())
        )
        deltas_df = updates_df.selectExpr(
            "stack(2, 1, new, -1, old) AS (sign, version)"
        ).dropna()
        sinks.update_totals_once(
            table, deltas_df.select("sign", "version.*"), batch_id, merge_totals
        )
        counted_table.swap(updates_df.select(*LINE.keys, "new.*"))

    return sinks.start_stream(lake, "category_sales", lines, process_micro_batch)


def stream_latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each table's latest bronze batch from file events, without relisting directories."""
    lake = Lake.scratch(spark)
    replay = StreamReplay.shuffled(Extracts(spark, data_dir).table("lake_files"))
    table = lake.table("control", "latest_batches")
    play(lambda: start_latest_batches(lake, replay.stream, table), replay)
    return table.read()


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor load reports and flag hours in which a factory has repeated load failures."""
    lake = Lake.scratch(spark)
    replay = StreamReplay.shuffled(Extracts(spark, data_dir).table("run_reports"))
    table = lake.table("control", "hourly_loads")
    play(lambda: start_load_monitor(lake, replay.stream, table), replay)
    return table.read().drop("portion")


def stream_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running sales totals per category from the stream of order lines."""
    lake = Lake.scratch(spark)
    extracts = Extracts(spark, data_dir)
    replay = StreamReplay.shuffled(extracts.batches(LINE))
    products_df = extracts.current(PRODUCT)
    table = lake.table("gold", "live_category_sales")
    play(lambda: start_category_sales(lake, replay.stream, products_df, table), replay)
    return table.read().drop("portion")
