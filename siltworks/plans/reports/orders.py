"""Order reports by location, day and shipping method."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siltworks.functions.sql import AMOUNT_TYPE, exprs, total
from siltworks.functions.text import normalize_label
from siltworks.functions.times import truncate_to_day, truncate_to_month
from siltworks.operators.joins import lookup_join, union_by_name
from siltworks.retail import ADDRESS, ORDER
from siltworks.session import checkpoint_to_storage
from siltworks.sources.extracts import Extracts
from siltworks.sources.lake import Lake

LOCATION_COLUMNS = ("country_region", "state_province", "city")
CHANNEL = """CASE WHEN online_order_flag THEN 'online'
                  WHEN NOT online_order_flag THEN 'offline' ELSE 'unknown' END"""


def sales_by_location(orders: DataFrame, addresses: DataFrame) -> DataFrame:
    """Roll up orders, exact distinct customers and sales by ship-to city, state, country and total.

    Orders are pre-aggregated by address and customer, so the rollup expands fewer rows.
    """
    address_totals = orders.groupBy(
        *exprs("ship_to_address_id AS address_id", "customer_id")
    ).agg(*exprs("count(*) AS orders", "sum(total_due) AS amount"))
    with_location = lookup_join(address_totals, addresses, "address_id").selectExpr(
        *(f"{normalize_label(name)} AS {name}" for name in LOCATION_COLUMNS),
        "customer_id",
        "orders",
        "amount",
    )
    # A zero-order placeholder guarantees a grand total row even when the input is empty.
    placeholder = orders.sparkSession.sql("SELECT 0L AS orders")
    level = "elt(bit_count(grouping_id()) + 1, 'city', 'state', 'country', 'total')"
    rollup_totals = (
        union_by_name([with_location, placeholder])
        .rollup(*LOCATION_COLUMNS)
        .agg(
            *exprs(
                f"{level} AS rollup_level",
                "sum(orders) AS order_count",
                "count(DISTINCT customer_id) AS customer_count",
                f"{total('amount', AMOUNT_TYPE)} AS total_due",
            )
        )
    )
    return rollup_totals.filter("order_count > 0 OR rollup_level = 'total'").selectExpr(
        "rollup_level", "* EXCEPT (rollup_level)"
    )


def sales_by_day(orders: DataFrame) -> DataFrame:
    """Compute gap-filled daily orders and sales per channel, with 28-day and year-to-date sums.

    The first aggregation leaves at most one row per channel and day, regardless of order volume.
    """
    daily = checkpoint_to_storage(
        orders.filter("order_date IS NOT NULL")
        .groupBy(
            *exprs(
                f"{CHANNEL} AS channel", f"{truncate_to_day('order_date')} AS sales_day"
            )
        )
        .agg(*exprs("count(*) AS orders", "sum(total_due) AS due"))
    )
    date_range = daily.selectExpr(
        "collect_set(channel) AS channels",
        "min(sales_day) AS first",
        "max(sales_day) AS last",
    )
    date_spine = date_range.selectExpr(
        "explode(channels) AS channel", "first", "last"
    ).selectExpr("channel", "explode(sequence(first, last)) AS sales_day")
    filled = date_spine.join(daily, ["channel", "sales_day"], "left").selectExpr(
        "channel",
        "sales_day",
        "coalesce(orders, 0) AS order_count",
        f"CAST(coalesce(due, 0) AS {AMOUNT_TYPE}) AS amount",
    )
    return filled.selectExpr(
        "*",
        """sum(amount) OVER (PARTITION BY channel ORDER BY sales_day
                             ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS amount_28_days""",
        """sum(amount) OVER (PARTITION BY channel, year(sales_day) ORDER BY sales_day)
           AS amount_year_to_date""",
    )


def shipping_by_month(orders: DataFrame) -> DataFrame:
    """Compute shipped and late order counts and lead times per month and shipping method."""
    lead_times = orders.filter("order_date IS NOT NULL").selectExpr(
        f"{truncate_to_month('order_date')} AS order_month",
        f"{normalize_label('ship_method')} AS ship_method",
        f"datediff({truncate_to_day('ship_date')}, {truncate_to_day('order_date')}) AS wait",
        "ship_date > due_date AS late",
    )
    return lead_times.groupBy("order_month", "ship_method").agg(
        *exprs(
            "count(*) AS order_count",
            "count_if(wait >= 0) AS shipped_orders",
            "count_if(wait < 0) AS misdated_orders",
            "count_if(wait >= 0 AND late) AS late_orders",
            "avg(IF(wait >= 0, wait, NULL)) AS mean_wait_days",
            "max(IF(wait >= 0, wait, NULL)) AS max_wait_days",
        )
    )


def regional_sales_rollup(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Write the gold summary of sales by ship-to city, with subtotals and a grand total."""
    read_current = Extracts(spark, data_dir).current
    summary = sales_by_location(read_current(ORDER), read_current(ADDRESS))
    table = (lake or Lake.scratch(spark)).table("gold", "regional_sales")
    return table.replace(summary).read()


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gap-filled daily sales per channel, with trailing and year-to-date totals."""
    return sales_by_day(Extracts(spark, data_dir).current(ORDER))


def shipping_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shipping lead times and late shipments per month and shipping method."""
    return shipping_by_month(Extracts(spark, data_dir).current(ORDER))
