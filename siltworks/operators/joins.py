"""Skew-tolerant joins for data in which one key holds a large share of the rows.

Nothing here forces a broadcast: Spark broadcasts a side whose measured size allows it and
shuffles otherwise. These helpers structure the shuffle join so that adaptive query execution (AQE)
can split a hot key across tasks, an optimization it silently skips for the equivalent plain joins.
``star_join`` always shuffles, and salts hot keys based on row counts collected up front.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate, chain, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from siltworks.functions.sql import quoted
from siltworks.session import run_concurrently

# Target in-memory size of each dimension slice held by a ``star_join`` task.
SLICE_BYTES = 256 << 20


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str] | Mapping[str, str],
    how: str = "left",
    where: str = "true",
) -> DataFrame:
    """Join ``df``, whose join key may be skewed, to ``lookup_df``. Null keys never match.

    ``on`` lists shared key columns or maps key columns of ``df`` to those of ``lookup_df``, and
    ``where`` is an additional join condition. Keys with the same name appear once in the result.

    AQE only splits a skewed partition if both join inputs come directly from a shuffle and no later
    step relies on the join's partitioning. That fails if ``lookup_df`` was just deduplicated on the
    join key. A null-safe comparison partitions on a separate expression, so these requirements
    hold regardless of the surrounding plan.
    """
    if not isinstance(on, Mapping):
        on = {key: key for key in ([on] if isinstance(on, str) else on)}
    aliases = {right: f"_other_{right}" for left, right in on.items() if left == right}
    right_df = lookup_df.filter(
        " AND ".join(f"{quoted(key)} IS NOT NULL" for key in on.values())
    )
    if how in ("inner", "left_semi"):
        df = df.filter(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in on))
    key_conditions = [
        f"{quoted(left)} <=> {quoted(aliases.get(right, right))}"
        for left, right in on.items()
    ]
    condition = expr(" AND ".join([*key_conditions, f"({where})"]))
    return df.join(right_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def left_join_children(
    parents: DataFrame, children: DataFrame, parent_key: str, child_key: str
) -> DataFrame:
    """Left join ``parents`` to ``children``, whose join key may be skewed.

    Spark cannot split a skewed right side of a left outer join, so this unions an inner join with
    the unmatched parents. Those are found using full parent rows: keys alone compress so well
    that Spark would assign millions to one task. ``child_key`` is dropped from the result.
    """
    children = children.withColumnRenamed(child_key, "_parent").filter(
        "_parent IS NOT NULL"
    )
    key = quoted(parent_key)
    # Both joins reuse one shuffle of the parents; Spark would push down an anti join and lose that.
    keyed_parents = parents.filter(f"{key} IS NOT NULL")
    condition = expr(f"{key} <=> _parent")
    joined = keyed_parents.join(
        children.select("_parent").distinct(), condition, "left"
    )
    unmatched_dfs = [joined.filter("_parent IS NULL"), parents.filter(f"{key} IS NULL")]
    return union_by_name(
        [keyed_parents.join(children, condition), *unmatched_dfs]
    ).drop("_parent")


def star_join(
    facts: DataFrame,
    first_dim: tuple[DataFrame, str, str],
    second_dim: tuple[DataFrame, str, str],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Inner join ``facts`` to two dimensions, each given as (DataFrame, fact key, dimension key).

    Two consecutive joins would shuffle the first dimension's columns once per fact row. Instead,
    both dimensions are hash-partitioned into slices of at most about ``slice_bytes``. Each pair of
    slices forms a grid cell, and a task receives one such pair with the facts that reference both.
    Facts are shuffled once and never sorted, and joined rows are not reshuffled. Skewed cells are
    salted across several tasks.

    The inputs are scanned for their sizes first, so they should be materialized. Adjacent facts
    with the same ``first_dim`` key mostly stay adjacent, which keeps the result compressible.
    """
    spark = facts.sparkSession
    dims = (first_dim, second_dim)
    facts = facts.filter(
        " AND ".join(f"{quoted(key)} IS NOT NULL" for _, key, _ in dims)
    )
    dim_bytes = run_concurrently(
        spark,
        lambda: _estimate_hash_table_bytes(first_dim[0]),
        lambda: _estimate_hash_table_bytes(second_dim[0]),
    )
    cores = spark.sparkContext.defaultParallelism
    grid_cols = max(math.ceil(dim_bytes[1] / slice_bytes), math.isqrt(cores // 2), 1)
    grid_rows = max(math.ceil(dim_bytes[0] / slice_bytes), cores // grid_cols, 1)

    def slice_id_sql(key: str, fact_key: str, num_slices: int) -> str:
        value = f"try_cast({quoted(key)} AS {facts.schema[fact_key].dataType.simpleString()})"
        return f"int(pmod(xxhash64({value}), {num_slices}))"

    row_sql = slice_id_sql(first_dim[1], first_dim[1], grid_rows)
    col_sql = slice_id_sql(second_dim[1], second_dim[1], grid_cols)
    facts = facts.selectExpr("*", f"{row_sql} * {grid_cols} + {col_sql} AS _cell")
    tasks = _allocate_tasks_to_cells(
        dict(facts.groupBy("_cell").count().collect()), grid_rows * grid_cols
    )

    def repartition_by_task(df: DataFrame, task_sql: str, alias: str) -> DataFrame:
        return df.selectExpr("*", f"{task_sql} AS {alias}").repartitionById(
            tasks[-1].stop, alias
        )

    starts = _array_sql(task_ids.start for task_ids in tasks)
    counts = _array_sql(map(len, tasks))
    result = repartition_by_task(
        facts, f"{starts}[_cell] + int(pmod(xxhash64(*), {counts}[_cell]))", "_task"
    )
    tasks_by_dim = (
        [tasks[i * grid_cols : (i + 1) * grid_cols] for i in range(grid_rows)],
        [tasks[i::grid_cols] for i in range(grid_cols)],
    )
    # Spark preserves this partitioning only through an outer join, so the second join drops the
    # facts that had no match in the first.
    is_matched = "true"
    for (dim_df, fact_key, dim_key), tasks_by_slice, how in zip(
        dims, tasks_by_dim, ("left", "inner")
    ):
        task_ids_sql = _array_sql(
            _array_sql(chain(*task_ranges)) for task_ranges in tasks_by_slice
        )
        explode_sql = f"explode({task_ids_sql}[{slice_id_sql(dim_key, fact_key, len(tasks_by_slice))}])"
        replicated_dim = repartition_by_task(dim_df, explode_sql, "_reader").hint(
            "shuffle_hash"
        )
        on = f"_task = _reader AND IF({is_matched}, {quoted(fact_key)}, NULL) = {quoted(dim_key)}"
        result = result.join(replicated_dim, expr(on), how).drop("_reader")
        is_matched = f"{quoted(dim_key)} IS NOT NULL"
    return result.drop("_cell", "_task")


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    result, *rest = dfs
    for df in rest:
        result = result.unionByName(df, allowMissingColumns=True)
    return result


def _estimate_hash_table_bytes(df: DataFrame) -> int:
    """Estimate the size in bytes of a hash table built from ``df``."""
    var_length_columns = [
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    lengths = [
        f"coalesce(octet_length({quoted(name)}) + 4, 0)" for name in var_length_columns
    ]
    fixed_bytes = f"{64 + 8 * len(df.columns)}L"
    return df.selectExpr(f"sum({' + '.join([fixed_bytes, *lengths])})").first()[0] or 0


def _allocate_tasks_to_cells(counts: Mapping[int, int], num_cells: int) -> list[range]:
    """Assign each cell a non-empty range of task IDs, sized in proportion to its row count."""
    rows_per_task = max(sum(counts.values()) / num_cells, 1)
    task_counts = (
        max(round(counts.get(cell, 0) / rows_per_task), 1) for cell in range(num_cells)
    )
    return [range(*bounds) for bounds in pairwise(accumulate(task_counts, initial=0))]


def _array_sql(values: Iterable[object]) -> str:
    return f"array({', '.join(map(str, values))})"
