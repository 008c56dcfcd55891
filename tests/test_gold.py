"""Tests for the gold tables and their upstream quality gate."""

from siltworks import Extracts
from siltworks.plans.gold.fanout import fact_fanout_audit
from siltworks.plans.gold.refresh import gold_incremental_refresh
from siltworks.plans.gold.star import gold_line_star
from siltworks.plans.quality.orders import (
    LINE_RULES,
    order_line_quality_gate,
    with_failed_rules,
)
from siltworks.retail import LINE
from tests.compare import assert_same_rows


def test_incremental_refresh_is_idempotent(spark, lake, odd_dir):
    first_run = gold_incremental_refresh(spark, odd_dir, lake=lake)
    assert_same_rows(gold_incremental_refresh(spark, odd_dir, lake=lake), first_run)
    base_dir, *change_dirs = lake.table("gold", "order_lines").folders()
    assert (
        "/v000001-" in base_dir
        and spark.read.parquet(*change_dirs).filter("NOT refreshed").isEmpty()
    )


def test_each_foreign_key_matches_exactly_one_dimension_row(spark, lake, odd_dir):
    fact_rows = gold_line_star(spark, odd_dir, lake=lake).collect()
    foreign_keys = {
        "customer": "customer_key",
        "product": "product_key",
        "address": "ship_to_key",
    }
    for name, fact_key in foreign_keys.items():
        dimension = lake.table("gold", f"dim_{name}").read()
        keys = [row[f"{name}_key"] for row in dimension.collect()]
        assert len(keys) == len(set(keys))
        assert {-1, *(row[fact_key] for row in fact_rows)} <= set(keys)
        assert not any("password" in column for column in dimension.columns)


def test_quality_gate_either_accepts_or_quarantines_each_line(spark, lake, sample_dir):
    order_line_quality_gate(spark, sample_dir, lake=lake)
    accepted, quarantined = (
        spark.read.parquet(f"{lake.checked_folder(LINE)}/verdict={verdict}")
        for verdict in ("accepted", "quarantined")
    )
    source_df = Extracts(spark, sample_dir).batches(LINE).distinct()
    assert_same_rows(accepted.union(quarantined).drop("failed_rules"), source_df)
    assert accepted.filter("failed_rules != ''").isEmpty()
    failures = lake.table("quality", "SalesOrderDetail_failures").read()
    violation_count = sum(
        len(row.failed_rules.split(",")) for row in quarantined.collect()
    )
    assert sum(row.failed_rows for row in failures.collect()) == violation_count


def test_line_totals_are_validated_at_full_precision(frame):
    max_decimal = "999999999999999.9999"
    cases = {
        ("1", "0.0001", "0.0001", "0.010099"): "",
        ("1", "0.0001", "0.0001", "0.010100"): "total",
        ("1", "1", "0", "1.01"): "",
        ("10000", max_decimal, "0.5", "4999999999999999999.51"): "",
        ("10000", max_decimal, "0.5", "4999999999999999999.510001"): "total",
        ("32767", max_decimal, "-" + max_decimal, "1"): "total",
        ("0", max_decimal, "-" + max_decimal, "0"): "",
    }
    lines = frame("q string, p string, d string, t string", *cases).selectExpr(
        "smallint(q) AS order_qty",
        "CAST(p AS decimal(19,4)) AS unit_price",
        "CAST(d AS decimal(19,4)) AS unit_price_discount",
        "CAST(t AS decimal(38,6)) AS line_total",
    )
    validated_df = with_failed_rules(lines, {"total": LINE_RULES["total"]})
    assert [row.failed_rules for row in validated_df.collect()] == list(cases.values())
