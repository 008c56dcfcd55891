"""Key-based merges: validate changes and build the query that applies them to a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StringType, StructField, StructType

from siltworks.functions.sql import exprs, fingerprint, quoted, struct_sql
from siltworks.operators.cleanse import AUDIT_COLUMNS
from siltworks.operators.versions import deduplicate_by

# Column holding each change row's operation type. Its metadata lists the merge keys.
CHANGE_KIND = "_change"

_CREATION_AUDIT_COLUMNS = ("created_by", "created_date")


class MissingKeyError(ValueError):
    """Raised when a merge is requested without any key columns."""


class DuplicateKeyError(ValueError):
    """Raised when the changes contain a duplicate key, making the merge result ambiguous."""


def require_keys(keys: Sequence[str], table_name: str) -> None:
    """Raise ``MissingKeyError`` if there are no merge keys."""
    if not keys:
        raise MissingKeyError(f"{table_name} has no key columns")


def require_unique_keys(changes: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` with an example key if any key occurs more than once."""
    counts = changes.groupBy(*map(quoted, keys)).agg(expr("count(*) AS _rows"))
    if duplicate_key := counts.filter("_rows > 1").drop("_rows").first():
        raise DuplicateKeyError(
            f"the changes hold the key {duplicate_key.asDict()} more than once"
        )


def deduplicate_batch(batch: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, int]:
    """Return the deduplicated batch and its distinct key count.

    Raises ``DuplicateKeyError`` if rows with the same key differ. The check shuffles only keys
    and fingerprints. Full rows are shuffled only if there are duplicates.
    """
    row_hash = fingerprint(batch.columns)
    key_stats = batch.groupBy(*map(quoted, keys)).agg(
        *exprs("count(*) AS _rows", f"min({row_hash}) != max({row_hash}) AS _differ")
    )
    key_count, has_duplicates, conflicting_key = key_stats.selectExpr(
        "count(*)",
        "bool_or(_rows > 1)",
        f"min({struct_sql(keys)}) FILTER (WHERE _differ)",
    ).first()
    if conflicting_key:
        raise DuplicateKeyError(
            f"the batch holds different rows for the key {conflicting_key.asDict()}"
        )
    return (deduplicate_by(batch, keys) if has_duplicates else batch), key_count


def as_upserts(changes: DataFrame, keys: Sequence[str], newest_wins: bool) -> DataFrame:
    """Mark rows as upserts for ``apply_changes_sql``. They need audit columns and unique keys.

    An existing key takes all incoming values, including nulls, but keeps its ``created_by`` and
    ``created_date``. New keys are inserted and other rows are unchanged.

    With ``newest_wins``, conflicts are resolved by audit dates instead of arrival order: the later
    ``last_updated_date`` supplies the values and the earlier ``created_date`` the creation audit
    columns. Merges are then idempotent and order-independent.
    """
    return _with_change_kind(changes, "newest" if newest_wins else "upsert", keys)


def as_replacements(
    df: DataFrame, keys: Sequence[str], affected_keys: DataFrame | None
) -> DataFrame:
    """Build changes that delete rows with a key in ``df`` or ``affected_keys`` and insert ``df``."""
    replacements = _with_change_kind(df, "swap", keys)
    if affected_keys is None:
        return replacements
    return replacements.unionByName(
        _with_change_kind(affected_keys, "remove", keys), allowMissingColumns=True
    )


def change_kind_field(keys: Sequence[str]) -> StructField:
    """Return the ``CHANGE_KIND`` field with ``keys`` recorded in its metadata."""
    return StructField(CHANGE_KIND, StringType(), metadata={"keys": list(keys)})


def get_merge_keys(changes_schema: StructType) -> list[str]:
    """Return the merge keys recorded in the ``CHANGE_KIND`` field's metadata."""
    return changes_schema[CHANGE_KIND].metadata["keys"]


def apply_changes_sql(
    base_sql: str, base_schema: StructType, changes_sql: str, schema: StructType
) -> str:
    """Build a query that applies the rows of ``changes_sql`` to ``base_sql`` in ``_turn`` order.

    Only changed keys go through conflict resolution. If they are few enough for Spark to
    broadcast, the base is not shuffled at all. Key comparison is null-safe.
    """
    names = [name for name in schema.names if name != CHANGE_KIND]
    keys = get_merge_keys(schema)
    columns = ", ".join(map(quoted, names))
    by_key = f"PARTITION BY {', '.join(map(quoted, keys))}"
    base_columns = set(base_schema.names)
    aligned_columns = ", ".join(
        (
            quoted(name)
            if name in base_columns
            else f"CAST(NULL AS {schema[name].dataType.simpleString()}) AS {quoted(name)}"
        )
        for name in names
    )
    join_condition = " AND ".join(
        f"base.{key} <=> changes.{key}" for key in map(quoted, keys)
    )
    merged_sql = f"SELECT {columns} FROM live"
    # A replacement may have many rows per key, all of which a join would hold in each task's memory.
    changed_keys = (
        f"(SELECT DISTINCT {', '.join(map(quoted, keys))} FROM changes) changes"
    )
    if set(AUDIT_COLUMNS) <= set(names):
        changed_keys = "changes"
        is_creation_candidate = f"_turn = _first OR {CHANGE_KIND} = 'newest'"
        output_columns = (
            f"_creation.{name}" if name in _CREATION_AUDIT_COLUMNS else quoted(name)
            for name in names
        )
        merged_sql = f"""
            SELECT {", ".join(output_columns)} FROM (
                SELECT *,
                    min(IF({is_creation_candidate}, struct(created_date, _turn, created_by), NULL))
                        OVER ({by_key}) AS _creation,
                    max(IF(_turn >= _forced, struct(last_updated_date, _turn), NULL))
                        OVER ({by_key}) AS _winner
                FROM (SELECT *, min(_turn) OVER ({by_key}) AS _first,
                          max(IF({CHANGE_KIND} = 'newest', 0, _turn)) OVER ({by_key}) AS _forced
                      FROM live))
            WHERE _turn = _winner._turn"""
    return f"""
        WITH base AS (SELECT {aligned_columns} FROM ({base_sql})),
        changes AS (SELECT {columns}, {CHANGE_KIND}, _turn FROM ({changes_sql})),
        touched AS (
            SELECT * FROM changes
            UNION ALL SELECT *, 'swap', 0 FROM base LEFT SEMI JOIN {changed_keys} ON {join_condition}),
        live AS (
            SELECT * FROM (
                SELECT *, max(IF({CHANGE_KIND} IN ('swap', 'remove'), _turn, 0))
                    OVER ({by_key}) AS _restart
                FROM touched)
            WHERE _turn >= _restart AND {CHANGE_KIND} != 'remove')
        SELECT * FROM base LEFT ANTI JOIN {changed_keys} ON {join_condition}
        UNION ALL {merged_sql}"""


def exclude_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti join ``df`` to ``keys_df`` on all columns of ``keys_df``, using null-safe equality."""
    join_condition = " AND ".join(
        f"kept.{key} <=> gone.{key}" for key in map(quoted, keys_df.columns)
    )
    return df.alias("kept").join(
        keys_df.alias("gone"), expr(join_condition), "left_anti"
    )


def _with_change_kind(df: DataFrame, kind: str, keys: Sequence[str]) -> DataFrame:
    return df.select("*", lit(kind).alias(CHANGE_KIND, metadata={"keys": list(keys)}))
