"""Customer lifetime value and cohort retention reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siltworks.functions.sql import AMOUNT_TYPE, exprs, total
from siltworks.functions.times import truncate_to_month
from siltworks.operators.joins import lookup_join
from siltworks.operators.ordered import Running, with_preceding
from siltworks.retail import CUSTOMER, ORDER
from siltworks.session import checkpoint_to_storage
from siltworks.sources.extracts import Extracts


def order_totals(orders: DataFrame) -> DataFrame:
    """Compute ``order_count``, ``first_order``, ``last_order`` and ``spend`` per customer."""
    return orders.groupBy("customer_id").agg(
        *exprs(
            "count(*) AS order_count",
            "min(order_date) AS first_order",
            "max(order_date) AS last_order",
            f"{total('total_due', AMOUNT_TYPE)} AS spend",
        )
    )


def rank_by_spend(customer_ids: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each customer's order totals, spend rank and cumulative share of total spend.

    The share covers all customers who spend at least as much. Distinct spend values are ranked in
    parallel range partitions, which avoids a global window and collapses the many customers tied
    at zero into one row.
    """
    totals = checkpoint_to_storage(
        customer_ids.join(order_totals(orders), "customer_id", "left").selectExpr(
            "customer_id",
            "coalesce(order_count, 0) AS order_count",
            "first_order",
            "last_order",
            "coalesce(spend, 0) AS spend",
        )
    )
    by_spend = totals.groupBy("spend").agg(
        *exprs("count(*) AS customers", "sum(spend) AS amount")
    )
    ranked = with_preceding(
        by_spend,
        group=[],
        order=["spend"],
        descending=True,
        customers_above=Running("sum", "customers"),
        amount_above=Running("sum", "amount"),
    )
    total_spend = float(totals.selectExpr(total("spend", AMOUNT_TYPE)).first()[0])
    return lookup_join(totals, ranked, "spend", "inner").selectExpr(
        *totals.columns,
        "coalesce(customers_above, 0) + 1 AS spend_rank",
        f"try_divide(CAST(coalesce(amount_above, 0) + amount AS double), {total_spend!r}D)"
        " AS cumulative_share",
    )


def build_cohorts(orders: DataFrame) -> DataFrame:
    """Compute active customers, retention and sales by first-order month and months elapsed.

    Orders are pre-aggregated to one row per customer and month before cohorts are assigned.
    """
    activity = (
        orders.filter("customer_id IS NOT NULL AND order_date IS NOT NULL")
        .groupBy(
            *exprs("customer_id", f"{truncate_to_month('order_date')} AS order_month")
        )
        .agg(*exprs("sum(total_due) AS due"))
        .selectExpr(
            "*", "min(order_month) OVER (PARTITION BY customer_id) AS cohort_month"
        )
    )
    age = "12 * (year(order_month) - year(cohort_month)) + month(order_month) - month(cohort_month)"
    cohort_metrics = activity.groupBy(
        *exprs("cohort_month", f"{age} AS months_since")
    ).agg(
        *exprs("count(*) AS active_customers", f"{total('due', AMOUNT_TYPE)} AS amount")
    )
    cohort_size = (
        "first(active_customers) OVER (PARTITION BY cohort_month ORDER BY months_since)"
    )
    return cohort_metrics.selectExpr(
        "* EXCEPT (amount)",
        f"{cohort_size} AS cohort_size",
        f"active_customers / {cohort_size} AS retention",
        "amount",
    )


def customer_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by lifetime spend, with order date range and cumulative share of sales."""
    extracts = Extracts(spark, data_dir)
    customer_ids = extracts.batches(CUSTOMER).select("customer_id").distinct()
    return rank_by_spend(customer_ids, extracts.current(ORDER))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly customer retention for cohorts defined by first-order month."""
    return build_cohorts(Extracts(spark, data_dir).current(ORDER))
