"""Sales reports by product and category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siltworks.functions.sql import REVENUE_TYPE, exprs, total
from siltworks.functions.times import truncate_to_month
from siltworks.operators.baskets import find_frequent_pairs
from siltworks.operators.graphs import ancestor_paths
from siltworks.operators.joins import lookup_join
from siltworks.retail import CATEGORY, LINE, ORDER, PRODUCT
from siltworks.sources.extracts import Extracts
from siltworks.sources.lake import Lake

_LINE_SUMS = (
    f"{total('order_qty')} AS units",
    f"{total('line_total', REVENUE_TYPE)} AS revenue",
)


def product_sales(lines: DataFrame) -> DataFrame:
    """Pre-aggregate ``units`` and ``revenue`` per product so best sellers do not skew joins."""
    return lines.groupBy("product_id").agg(*exprs(*_LINE_SUMS))


def join_order_dates(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``order_date`` to order lines, dropping those whose order is missing or has no date."""
    dates = orders.filter("order_date IS NOT NULL").select(
        "sales_order_id", "order_date"
    )
    return lookup_join(lines, dates, "sales_order_id", "inner")


def sales_by_month(
    lines: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Sum ``join_order_dates`` output by month and category; uncategorized lines group as null."""
    names = categories.selectExpr("product_category_id", "name AS category_name")
    categorized = lookup_join(products, names, "product_category_id", "left_semi")
    totals = (
        lookup_join(
            lines, categorized.select("product_id", "product_category_id"), "product_id"
        )
        .groupBy(
            *exprs(
                f"{truncate_to_month('order_date')} AS order_month",
                "product_category_id",
            )
        )
        .agg(*exprs("count(DISTINCT sales_order_id) AS order_count", *_LINE_SUMS))
    )
    month_revenue = "sum(revenue) OVER (PARTITION BY order_month)"
    prior_year_window = """OVER (PARTITION BY product_category_id, month(order_month)
                           ORDER BY year(order_month) RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"""
    return lookup_join(totals, names, "product_category_id").selectExpr(
        "order_month",
        "product_category_id",
        "category_name",
        "order_count",
        "units",
        "revenue",
        f"try_divide(CAST(revenue AS double), CAST({month_revenue} AS double)) AS month_share",
        f"max(revenue) {prior_year_window} AS revenue_year_before",
    )


def cost_periods(product_batches: DataFrame) -> DataFrame:
    """Return each product's cost history with effective date ranges; open-ended bounds are null."""
    costs = (
        product_batches.filter(
            "standard_cost IS NOT NULL AND modified_date IS NOT NULL"
        )
        .groupBy("product_id", "modified_date")
        .agg(*exprs("max_by(standard_cost, batch_ts) AS standard_cost"))
    )
    window = "OVER (PARTITION BY product_id ORDER BY modified_date)"
    return costs.selectExpr(
        "product_id",
        "standard_cost",
        f"IF(row_number() {window} = 1, NULL, modified_date) AS cost_from",
        f"lead(modified_date) {window} AS cost_until",
    )


def historic_margins(lines: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute revenue, point-in-time cost and margin per product from ``join_order_dates`` rows."""
    in_period = "coalesce(order_date >= cost_from, true) AND coalesce(order_date < cost_until, true)"
    valid_lines = lines.filter("order_qty IS NOT NULL AND line_total IS NOT NULL")
    totals = (
        lookup_join(valid_lines, periods, "product_id", "inner", where=in_period)
        .groupBy("product_id")
        .agg(
            *exprs(
                "count(*) AS line_count",
                f"{total('line_total', REVENUE_TYPE)} AS revenue",
                f"{total('order_qty * standard_cost', REVENUE_TYPE)} AS cost_amount",
            )
        )
    )
    return totals.selectExpr("*", "revenue - cost_amount AS margin")


def subtree_sales(
    categories: DataFrame, products: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return each category's root, depth and subtree totals of categories, products and revenue.

    Root and depth are null for a category whose ancestor path contains a cycle.
    """
    paths = ancestor_paths(
        categories.select("product_category_id", "parent_product_category_id")
    )
    category_totals = (
        products.join(product_sales(lines), "product_id", "left")
        .groupBy(*exprs("product_category_id AS node"))
        .agg(*exprs("count(*) AS products", "sum(revenue) AS revenue"))
    )
    subtree_totals = (
        paths.join(category_totals, "node", "left")
        .selectExpr("explode(path) AS node", "products", "revenue")
        .groupBy("node")
        .agg(
            *exprs(
                "count(*) AS subtree_categories",
                f"{total('products')} AS subtree_products",
                f"{total('revenue', REVENUE_TYPE)} AS subtree_revenue",
            )
        )
    )
    return paths.join(subtree_totals, "node").selectExpr(
        "node AS product_category_id",
        "IF(loops, NULL, element_at(path, -1)) AS root_category_id",
        "IF(loops, NULL, size(path) - 1) AS tree_depth",
        "subtree_categories",
        "subtree_products",
        "subtree_revenue",
    )


def monthly_category_sales(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Write the gold summary of monthly category sales, with share and prior-year revenue."""
    read_current = Extracts(spark, data_dir).current
    lines = join_order_dates(read_current(ORDER), read_current(LINE))
    summary = sales_by_month(lines, read_current(PRODUCT), read_current(CATEGORY))
    table = (lake or Lake.scratch(spark)).table("gold", "monthly_category_sales")
    return table.replace(summary).read()


def top_products_per_category(
    spark: SparkSession, data_dir: str, *, top: int = 5
) -> DataFrame:
    """Return the top products by revenue in each category, breaking ties by lowest product id."""
    read_current = Extracts(spark, data_dir).current
    products = read_current(PRODUCT).filter("product_category_id IS NOT NULL")
    rank = "row_number() OVER (PARTITION BY product_category_id ORDER BY revenue DESC, product_id)"
    ranked = products.join(product_sales(read_current(LINE)), "product_id").selectExpr(
        "product_category_id",
        f"{rank} AS sales_rank",
        "product_id",
        "name AS product_name",
        "units",
        "revenue",
    )
    return ranked.filter(f"sales_rank <= {top:d}")


def margin_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's margin using the cost in effect when each order was placed."""
    extracts = Extracts(spark, data_dir)
    lines = join_order_dates(extracts.current(ORDER), extracts.current(LINE))
    return historic_margins(lines, cost_periods(extracts.batches(PRODUCT)))


def category_tree_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the category hierarchy and roll sales up to every ancestor, at any depth."""
    read_current = Extracts(spark, data_dir).current
    return subtree_sales(
        read_current(CATEGORY), read_current(PRODUCT), read_current(LINE)
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, *, min_orders: int = 3
) -> DataFrame:
    """Return product pairs that are frequently ordered together, with their lift."""
    order_items = (
        Extracts(spark, data_dir).current(LINE).select("sales_order_id", "product_id")
    )
    return find_frequent_pairs(order_items, min_orders).toDF(
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b", "lift"
    )
