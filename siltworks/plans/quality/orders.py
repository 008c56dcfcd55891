"""Data quality checks for orders and order lines before they are loaded into gold."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from siltworks.functions.sql import REVENUE_TYPE, exprs, literal, total
from siltworks.model import Source
from siltworks.operators.joins import lookup_join
from siltworks.operators.versions import deduplicate_versions
from siltworks.retail import LINE, ORDER, PRODUCT
from siltworks.sources.extracts import Extracts
from siltworks.sources.lake import Lake
from siltworks.sources.storage import overwrite_partitioned

TOLERANCE = "0.01"


def _line_total_mismatch() -> str:
    """Build a SQL predicate that is true when ``line_total`` is off by more than the tolerance.

    The expected total, quantity x price x (1 - discount), has scale 8, which Spark would round to
    6 to fit precision 38. To avoid that, the integer and fractional parts of the discount factor
    are multiplied and subtracted separately. An intermediate overflow yields null and can only
    mean a large mismatch. Lines of ordinary magnitude skip this slow decimal arithmetic when a
    floating-point estimate is well within the tolerance.
    """
    gross = "CAST(order_qty * unit_price AS decimal(24,4))"
    factor = "(1 - unit_price_discount)"
    integer_term = f"try_multiply({gross}, floor({factor}))"
    fraction_term = f"{gross} * CAST({factor} - floor({factor}) AS decimal(4,4))"
    diff = f"try_cast(try_subtract(line_total, {integer_term}) AS decimal(28,6)) - {fraction_term}"
    not_null = "isnotnull(order_qty) AND isnotnull(unit_price) AND isnotnull(unit_price_discount)"
    estimate = "order_qty * double(unit_price) * (1 - double(unit_price_discount))"
    approx_match = "abs(double(unit_price)) < 1E7 AND abs(double(line_total)) < 1E9"
    approx_match += f" AND abs(double(line_total) - {estimate}) < {TOLERANCE}D / 2"
    return f"{not_null} AND NOT ({approx_match}) AND coalesce(abs({diff}) > {TOLERANCE}, true)"


# Maps each rule name to the SQL condition under which an order line fails it.
LINE_RULES = {
    "discount": "unit_price_discount IS NULL OR unit_price_discount NOT BETWEEN 0 AND 1",
    "price": "unit_price IS NULL OR unit_price < 0",
    "product": "product_known IS NULL",
    "quantity": "order_qty IS NULL OR order_qty < 1",
    "total": f"line_total IS NULL OR {_line_total_mismatch()}",
}


def with_failed_rules(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add ``failed_rules``: the comma-separated names of the rules a row fails, or '' if none."""
    rule_exprs = ", ".join(
        f"IF({condition}, {literal(name)}, NULL)" for name, condition in rules.items()
    )
    return df.selectExpr("*", f"concat_ws(',', {rule_exprs}) AS failed_rules")


def apply_quality_gate(lake: Lake, source: Source, checked: DataFrame) -> DataFrame:
    """Write valid rows, quarantined rows with their reasons, and failure counts per batch and rule.

    ``checked`` is the output of ``with_failed_rules``. A single write partitions it into
    ``verdict=accepted`` and ``verdict=quarantined``. Returns the stored quarantined rows.
    """
    folder = lake.checked_folder(source)
    verdict = "IF(failed_rules = '', 'accepted', 'quarantined') AS verdict"
    classified = checked.selectExpr("*", verdict)
    overwrite_partitioned(classified, folder, "verdict")

    quarantined = lake.storage.read([folder], classified).filter(
        "verdict = 'quarantined'"
    )
    by_rule = quarantined.selectExpr(
        "batch_ts", "explode(split(failed_rules, ',')) AS rule"
    )
    failures = by_rule.groupBy("batch_ts", "rule").agg(
        *exprs("count(*) AS failed_rows")
    )
    lake.table("quality", f"{source.name}_failures").replace(failures)
    return quarantined.drop("verdict")


def find_amount_mismatches(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per order and type of mismatch between its stated and computed amounts."""
    header_totals = orders.selectExpr(
        "sales_order_id",
        "coalesce(sub_total, 0) AS sub_total",
        "coalesce(total_due, 0) AS total_due",
        "coalesce(sub_total, 0) + coalesce(tax_amt, 0) + coalesce(freight, 0) AS parts",
    )
    line_totals = lines.groupBy("sales_order_id").agg(
        *exprs(f"{total('line_total', REVENUE_TYPE)} AS line_sum")
    )
    subtotal_check = f"""CASE WHEN line_sum IS NULL THEN 'no_lines'
                             WHEN sub_total IS NULL THEN 'no_header'
                             WHEN abs(sub_total - line_sum) > {TOLERANCE} THEN 'sub_total' END"""
    total_due_check = f"IF(abs(total_due - parts) > {TOLERANCE}, 'total_due', NULL)"

    def build_mismatch_struct(
        problem: str, stated_amount: str, computed_amount: str
    ) -> str:
        return f"""struct({problem} AS problem,
                          CAST(coalesce({stated_amount}, 0) AS {REVENUE_TYPE}) AS stated_amount,
                          CAST(coalesce({computed_amount}, 0) AS {REVENUE_TYPE}) AS computed_amount)"""

    mismatch_structs = [
        build_mismatch_struct(subtotal_check, "sub_total", "line_sum"),
        build_mismatch_struct(total_due_check, "total_due", "parts"),
    ]
    return (
        header_totals.join(line_totals, "sales_order_id", "full")
        .selectExpr("sales_order_id", f"inline(array({', '.join(mismatch_structs)}))")
        .filter("problem IS NOT NULL")
    )


def order_line_quality_gate(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Validate the order lines of every batch, write the results and return quarantined rows."""
    extracts = Extracts(spark, data_dir)
    products = extracts.batches(PRODUCT).selectExpr(
        "product_id", "true AS product_known"
    )
    lines = lookup_join(
        deduplicate_versions(extracts.batches(LINE), LINE.keys),
        products.distinct(),
        "product_id",
    )
    checked = with_failed_rules(lines, LINE_RULES).drop("product_known")
    quarantined = apply_quality_gate(lake or Lake.scratch(spark), LINE, checked)
    return quarantined.select(*LINE.keys, "batch_ts", "failed_rules")


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose header amounts do not reconcile with their lines or with each other."""
    extracts = Extracts(spark, data_dir)
    return find_amount_mismatches(extracts.current(ORDER), extracts.current(LINE))
