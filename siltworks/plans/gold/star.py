"""A star schema with a fact table at order line grain, so that its amounts are additive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siltworks.functions.sql import exprs
from siltworks.functions.times import truncate_to_day
from siltworks.operators.joins import lookup_join, union_by_name
from siltworks.retail import ADDRESS, CUSTOMER, LINE, ORDER, PRODUCT
from siltworks.session import map_concurrently
from siltworks.sources.extracts import Extracts
from siltworks.sources.lake import Lake

UNKNOWN_KEY = -1
SENSITIVE_COLUMNS = ("password_hash", "password_salt")


def build_dimension(df: DataFrame, id_column: str, key_column: str) -> DataFrame:
    """Build a dimension from one row per ID, dropping sensitive columns.

    Adds an unknown member row for missing references to point to.
    """
    members = df.drop(*SENSITIVE_COLUMNS).withColumnRenamed(id_column, key_column)
    unknown_member = df.sparkSession.sql(
        f"SELECT CAST({UNKNOWN_KEY} AS bigint) AS {key_column}"
    )
    return union_by_name(
        [members.filter(f"{key_column} != {UNKNOWN_KEY}"), unknown_member]
    )


def build_line_fact(
    orders: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    addresses: DataFrame,
) -> DataFrame:
    """Inner join lines to orders, look up dimension keys and allocate each order's total pro rata.

    Only the IDs of ``customers``, ``products`` and ``addresses`` are read. Order sums are
    aggregated and joined back, because a window would put a very large order in a single task.
    """
    order_sums = lines.groupBy("sales_order_id").agg(
        *exprs("sum(line_total) AS order_sum")
    )
    headers = orders.select(
        "sales_order_id", "order_date", "customer_id", "ship_to_address_id", "total_due"
    ).join(order_sums, "sales_order_id")
    headers = _with_dimension_key(
        headers, "customer_id", customers.select("customer_id"), "customer_key"
    )
    headers = _with_dimension_key(
        headers, "ship_to_address_id", addresses.select("address_id"), "ship_to_key"
    )
    keyed_lines = _with_dimension_key(
        lines, "product_id", products.select("product_id"), "product_key"
    )
    allocation_ratio = (
        "try_divide(CAST(line_total AS double), CAST(order_sum AS double))"
    )
    return lookup_join(keyed_lines, headers, "sales_order_id", "inner").selectExpr(
        "sales_order_id",
        "sales_order_detail_id",
        f"{truncate_to_day('order_date')} AS order_day",
        "customer_key",
        "product_key",
        "ship_to_key",
        "order_qty",
        "line_total",
        f"CAST(total_due AS double) * {allocation_ratio} AS sales_amount",
    )


def _with_dimension_key(
    df: DataFrame, foreign_key: str, dim_ids: DataFrame, key_column: str
) -> DataFrame:
    joined = lookup_join(df, dim_ids.distinct().toDF("_id"), {foreign_key: "_id"})
    return joined.selectExpr(
        "* EXCEPT (_id)", f"coalesce(_id, {UNKNOWN_KEY}) AS {key_column}"
    )


def gold_line_star(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Write the customer, product and address dimensions and the fact table; return the fact."""
    lake, extracts = lake or Lake.scratch(spark), Extracts(spark, data_dir)
    tables = {
        "fact_order_line": build_line_fact(
            orders=extracts.current(ORDER),
            lines=extracts.current(LINE),
            customers=extracts.batches(CUSTOMER),
            products=extracts.batches(PRODUCT),
            addresses=extracts.batches(ADDRESS),
        ),
        "dim_customer": build_dimension(
            extracts.current(CUSTOMER), "customer_id", "customer_key"
        ),
        "dim_product": build_dimension(
            extracts.current(PRODUCT), "product_id", "product_key"
        ),
        "dim_address": build_dimension(
            extracts.current(ADDRESS), "address_id", "address_key"
        ),
    }
    fact, *_ = map_concurrently(
        spark, lambda name: lake.table("gold", name).replace(tables[name]), tables
    )
    return fact.read()
