"""Track the values that upserts overwrite: SCD Type 2 history and a column-level change feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import TimestampNTZType

from siltworks.functions.sql import literal, quoted, struct_sql
from siltworks.functions.times import microsecond_text
from siltworks.functions.typed import shown
from siltworks.operators.versions import version_window_sql, deduplicate_versions


def extend_scd2_history(
    history: DataFrame | None,
    batches: DataFrame,
    keys: Sequence[str],
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Add an SCD Type 2 version for each row of ``batches`` whose ``tracked_columns`` changed.

    The result has ``version_no``, ``valid_from``, ``valid_to`` (exclusive) and ``is_current``.
    Only each key's current version is compared, so closed versions are never shuffled. Batches at
    or before that version's ``valid_from`` are skipped, which makes reloading idempotent.
    """
    columns = [quoted(name) for name in (*keys, *tracked_columns)]
    versions = deduplicate_versions(batches.selectExpr(*columns, "batch_ts"), keys)
    versions = versions.selectExpr("*", "CAST(NULL AS int) AS stored_no")
    if history is not None:
        current = history.filter("is_current")
        versions = versions.union(
            current.selectExpr(*columns, "valid_from", "version_no")
        )

    unbounded_window = version_window_sql(
        keys, "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    current_and_new = versions.selectExpr(
        "*",
        f"max(IF(stored_no IS NULL, NULL, batch_ts)) {unbounded_window} AS loaded_until",
    ).filter("stored_no IS NOT NULL OR loaded_until IS NULL OR batch_ts > loaded_until")

    window = version_window_sql(keys)
    tracked_struct = struct_sql(tracked_columns)
    compared = current_and_new.selectExpr(
        "*", f"{tracked_struct} <=> lag({tracked_struct}) {window} AS same"
    )
    updated_versions = compared.filter("NOT same").selectExpr(
        *map(quoted, keys),
        f"coalesce(first(stored_no) {window}, 1) + row_number() {window} - 1 AS version_no",
        *map(quoted, tracked_columns),
        "batch_ts AS valid_from",
        f"lead(batch_ts) {window} AS valid_to",
        f"lead(batch_ts) {window} IS NULL AS is_current",
    )
    return (
        updated_versions
        if history is None
        else history.filter("NOT is_current").unionByName(updated_versions)
    )


def get_field_changes(
    batches: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per changed column in each version, with the old and new values as strings."""
    window = version_window_sql(keys)
    with_previous = deduplicate_versions(batches, keys).selectExpr(
        *map(quoted, keys),
        "batch_ts",
        f"lag(batch_ts) {window} AS previous_batch_ts",
        f"lag({struct_sql(columns)}) {window} AS old",
        f"{struct_sql(columns)} AS new",
    )

    def build_change_expr(name: str) -> str:
        is_timestamp = isinstance(batches.schema[name].dataType, TimestampNTZType)
        to_string = microsecond_text if is_timestamp else shown
        old = f"old.{quoted(name)}"
        new = f"new.{quoted(name)}"
        return (
            f"IF({old} <=> {new}, NULL, struct({literal(name)} AS column_name, "
            f"{to_string(old)} AS old_value, {to_string(new)} AS new_value))"
        )

    changes = with_previous.filter("old IS NOT NULL AND NOT old <=> new").selectExpr(
        "*", f"inline(array({', '.join(map(build_change_expr, columns))}))"
    )
    return changes.filter("column_name IS NOT NULL").select(
        *map(quoted, keys),
        "batch_ts",
        "column_name",
        "previous_batch_ts",
        "old_value",
        "new_value",
    )
