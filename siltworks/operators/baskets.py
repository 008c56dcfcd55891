"""Exact co-occurrence counts for frequent item pairs, without enumerating each basket's pairs.

Three optimisations bound the work for a minimum support of ``n`` baskets:

* A frequent pair occurs in at least one basket outside either item's ``n - 1`` largest, so each
  item skips those when generating candidates, however many large baskets there are. A pair is
  counted by the item whose smallest skipped basket is larger. If the other item is in one of those
  skipped baskets, it skips that basket too, so intersecting the two short lists completes the count.
* Items in fewer than ``n`` baskets are pruned first, as they cannot be part of a frequent pair.
* Each item's co-occurring items (partners) are collected and counted in arrays, so only those that
  can reach ``n`` are exploded into rows. Large baskets are sliced and hot items are salted, which
  limits the number of partners any one task collects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from siltworks.functions.sql import exprs
from siltworks.operators.joins import lookup_join
from siltworks.session import run_concurrently, checkpoint_to_storage

SLICE_ITEMS = 1_000
PARTNERS_PER_SALT = 250_000


def find_frequent_pairs(
    basket_items: DataFrame,
    min_baskets: int,
    slice_items: int = SLICE_ITEMS,
    partners_per_salt: int = PARTNERS_PER_SALT,
) -> DataFrame:
    """Find item pairs that share at least ``min_baskets`` baskets, given (basket, item) rows.

    Returns ``item_a`` < ``item_b``, the basket counts for the pair (``both``) and for each item
    (``baskets_a``, ``baskets_b``), and the ``lift`` relative to independence.
    """
    basket_items = checkpoint_to_storage(
        basket_items.toDF("basket", "item").dropna().distinct()
    )
    basket_sizes = basket_items.groupBy("basket").agg(*exprs("count(*) AS size"))
    with_sizes = lookup_join(basket_items, basket_sizes, "basket", "inner")
    basket_count, frequent_items = run_concurrently(
        basket_items.sparkSession,
        basket_sizes.count,
        lambda: checkpoint_to_storage(
            _find_frequent_items(with_sizes, min_baskets, partners_per_salt)
        ),
    )
    counts = _count_cooccurrences(
        lookup_join(with_sizes, frequent_items, "item", "inner"),
        min_baskets,
        slice_items,
    )

    for side in "ab":
        item_stats = frequent_items.selectExpr(
            *(f"{c} AS {c}_{side}" for c in ("item", "baskets", "largest"))
        )
        counts = lookup_join(counts, item_stats, f"item_{side}", "inner")
    pairs = counts.selectExpr(
        "*", "met + size(array_intersect(largest_a, largest_b)) AS both"
    )
    lift_expr = (
        f"both * {basket_count}D / (CAST(baskets_a AS double) * baskets_b) AS lift"
    )
    return pairs.filter(f"both >= {min_baskets}").selectExpr(
        "item_a", "item_b", "both", "baskets_a", "baskets_b", lift_expr
    )


def _find_frequent_items(
    basket_items: DataFrame, min_baskets: int, partners_per_salt: int
) -> DataFrame:
    """Return the items that occur in at least ``min_baskets`` baskets.

    Each row has the item's basket count (``baskets``), its ``largest`` baskets, the sort key that
    decides which item counts a pair (``standing``) and its number of salt buckets (``salts``).
    """
    rank_expr = (
        "row_number() OVER (PARTITION BY item ORDER BY size DESC, basket DESC) AS place"
    )
    top_baskets = (
        basket_items.selectExpr("*", rank_expr)
        .filter(f"place < {min_baskets}")
        .groupBy("item")
    )
    top_baskets = top_baskets.agg(
        *exprs("collect_list(struct(size, basket)) AS top", "sum(size) AS spared")
    )
    totals = basket_items.groupBy("item").agg(
        *exprs("count(*) AS baskets", "sum(size) AS partners")
    )
    return (
        totals.filter(f"baskets >= {min_baskets}")
        .join(top_baskets, "item", "left")
        .selectExpr(
            "item",
            "baskets",
            "coalesce(top.basket, array()) AS largest",
            "struct(array_min(top) AS least, item) AS standing",
            f"1 + (partners - coalesce(spared, 0)) DIV {partners_per_salt} AS salts",
        )
    )


def _count_cooccurrences(
    basket_items: DataFrame, min_baskets: int, slice_items: int
) -> DataFrame:
    """Count co-occurrences (``met``) outside the counting item's largest baskets.

    Pairs already known to fall short of ``min_baskets`` are omitted.
    """
    slices = basket_items.groupBy(
        *exprs("basket", f"pmod(xxhash64(item), 1 + size DIV {slice_items}) AS slice")
    ).agg(*exprs("collect_list(struct(item, largest, standing, salts)) AS members"))
    slices = checkpoint_to_storage(slices)
    probe_slices = slices.selectExpr(
        "basket",
        "filter(members, m -> NOT array_contains(m.largest, basket)) AS seekers",
    ).filter("size(seekers) > 0")
    other_slices = slices.selectExpr(
        "basket", "slice AS other_slice", "members AS others"
    )
    # Partners that share one of the item's largest baskets may qualify with a single co-occurrence.
    partner_chunks = (
        lookup_join(probe_slices, other_slices, "basket", "inner")
        .selectExpr("xxhash64(basket, other_slice) AS lot", "others", "inline(seekers)")
        .selectExpr("*", "filter(others, o -> o.standing < standing) AS lower")
        .selectExpr(
            "item",
            "pmod(lot, salts) AS salt",
            f"""stack(2,
                1, filter(lower, o -> arrays_overlap(o.largest, largest)).item,
                IF(salts = 1, {min_baskets}, 1),
                filter(lower, o -> NOT arrays_overlap(o.largest, largest)).item) AS (needed, stripe)""",
        )
        .filter("size(stripe) > 0")
    )
    sorted_partners = partner_chunks.groupBy("item", "salt", "needed").agg(
        *exprs("sort_array(flatten(collect_list(stripe))) AS partners")
    )

    # Sorting groups equal partners into runs. Find the bounds of runs of length `needed` or more.
    is_run_start = (
        "NOT p <=> get(partners, i - 1) AND p <=> get(partners, i + needed - 1)"
    )
    is_run_end = (
        "NOT p <=> get(partners, i + 1) AND p <=> get(partners, i - needed + 1)"
    )
    starts, ends = (
        f"array_compact(transform(partners, (p, i) -> IF({condition}, i, NULL)))"
        for condition in (is_run_start, is_run_end)
    )
    runs_expr = f"zip_with({starts}, {ends}, (s, e) -> struct(partners[s] AS other, e - s + 1 AS met))"
    partial_counts = sorted_partners.selectExpr("item", f"inline({runs_expr})")
    pair_keys = exprs("least(item, other) AS item_a", "greatest(item, other) AS item_b")
    return partial_counts.groupBy(*pair_keys).agg(*exprs("sum(met) AS met"))
