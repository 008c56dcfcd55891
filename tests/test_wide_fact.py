"""Test that the wide fact table is joined without shuffling wide rows. All data is synthetic."""

import pytest

from siltworks.operators.joins import star_join
from tests.compare import assert_same_rows
from tests.helpers import get_physical_plan


@pytest.mark.parametrize("slice_bytes", [1_000, 1 << 28])
def test_star_join_matches_two_inner_joins(spark, slice_bytes):
    fact_df = spark.range(3_000).selectExpr(
        "id % 2500 AS id",
        "nullif(greatest(id % 50, 20), 30) AS a",
        "nullif(id % 20, 3) AS b",
    )
    dim_a_df = spark.range(60).selectExpr(
        "nullif(id % 45, 25) AS x", "string(id) AS first"
    )
    dim_b_df = spark.range(30).selectExpr(
        "int(nullif(id % 18, 5)) AS y", "id AS second"
    )
    joined_df = star_join(
        fact_df, (dim_a_df, "a", "x"), (dim_b_df, "b", "y"), slice_bytes
    )
    assert_same_rows(
        joined_df,
        fact_df.join(dim_a_df, fact_df.a == dim_a_df.x).join(
            dim_b_df, fact_df.b == dim_b_df.y
        ),
    )
    assert get_physical_plan(joined_df).count(
        "Exchange"
    ) == 3 and "Sort" not in get_physical_plan(joined_df)


def test_star_join_distributes_skewed_key_pair_across_partitions(spark):
    fact_df = spark.range(8_000).selectExpr(
        "id", "IF(id % 9 = 0, id % 40, 7) AS a", "7L AS b"
    )
    dim_a_df = spark.range(40).toDF("x")
    dim_b_df = spark.range(40).toDF("y")
    joined_df = star_join(
        fact_df, (dim_a_df, "a", "x"), (dim_b_df, "b", "y"), slice_bytes=1_000
    )
    rows_per_partition = dict(
        joined_df.selectExpr("spark_partition_id() AS t").groupBy("t").count().collect()
    )
    assert (
        sum(rows_per_partition.values()) == 8_000
        and max(rows_per_partition.values()) < 1_000
    )
