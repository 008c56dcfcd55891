"""Audit dropped order lines and join fan-out in the wide fact table without building it."""

from pyspark.sql import DataFrame, SparkSession

from siltworks.functions.sql import AMOUNT_TYPE, exprs, total
from siltworks.functions.times import truncate_to_month
from siltworks.operators.joins import lookup_join
from siltworks.retail import BRIDGE, CUSTOMER, CUSTOMER_ADDRESS, LINE, ORDER, PRODUCT
from siltworks.sources.extracts import Extracts


def count_dimension_rows(
    parents: DataFrame, parent_id: str, children: DataFrame, on: str
) -> DataFrame:
    """Count each parent's dimension rows as ``copies``: one per child, with a minimum of one."""
    counts = children.groupBy(on).agg(*exprs("count(*) AS children"))
    return lookup_join(parents, counts, on).selectExpr(
        parent_id, "coalesce(children, 1) AS copies"
    )


def monthly_fanout(
    orders: DataFrame,
    lines: DataFrame,
    customer_counts: DataFrame,
    product_counts: DataFrame,
) -> DataFrame:
    """Compute monthly line counts, fact row counts and sales amounts for lines that have an order.

    A line's fan-out is its customer's dimension row count times its product's. Only counts are
    multiplied, and lines are pre-aggregated per order before the join to orders.
    """
    order_stats = (
        lookup_join(lines, product_counts, "product_id")
        .groupBy("sales_order_id")
        .agg(
            *exprs(
                "count(*) AS lines",
                "count(copies) AS known_lines",
                f"{total('copies')} AS product_copies",
                "coalesce(max(copies), 0) AS most_copies",
            )
        )
    )
    joined = lookup_join(
        orders.join(order_stats, "sales_order_id"), customer_counts, "customer_id"
    )
    return joined.groupBy(
        *exprs(f"{truncate_to_month('order_date')} AS order_month")
    ).agg(
        *exprs(
            "sum(lines) AS line_count",
            "sum(lines - IF(copies IS NULL, 0, known_lines)) AS dropped_lines",
            f"{total('copies * product_copies')} AS fact_rows",
            "coalesce(max(copies * most_copies), 0) AS max_fanout",
            f"{total('copies * product_copies * total_due', AMOUNT_TYPE)} AS summed_sales_amount",
            f"{total('total_due', AMOUNT_TYPE)} AS true_sales_amount",
        )
    )


def fact_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the wide fact table's dropped lines, fan-out and overcounted sales per month."""
    read_current = Extracts(spark, data_dir).current
    return monthly_fanout(
        read_current(ORDER),
        read_current(LINE),
        count_dimension_rows(
            read_current(CUSTOMER),
            "customer_id",
            read_current(CUSTOMER_ADDRESS),
            "customer_id",
        ),
        count_dimension_rows(
            read_current(PRODUCT),
            "product_id",
            read_current(BRIDGE),
            "product_model_id",
        ),
    )
