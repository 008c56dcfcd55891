"""Schema evolution: upsert CSV files with added, dropped or reordered columns into one table."""

from __future__ import annotations

from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from siltworks.functions.csv_lines import field_at, line_fields
from siltworks.functions.sql import exprs, literal, quoted
from siltworks.functions.times import truncate_to_day
from siltworks.model import Run
from siltworks.retail import CUSTOMER_FEED, NIGHTLY_RUN
from siltworks.session import run_concurrently
from siltworks.sources import landing
from siltworks.sources.extracts import Extracts
from siltworks.sources.lake import Lake
from siltworks.sources.tables import StoredTable


def validate_line_keys(files: DataFrame, key: str) -> DataFrame:
    """Apply ``checked_lines`` and also flag lines whose ``key`` is not 1 to 18 digits."""
    with_key_position = files.selectExpr(
        "*", f"array_position(header, {literal(key)}) AS key_at"
    )
    key_text = f"trim({field_at(line_fields('raw_line'), 'key_at')})"
    reason = (
        rf"coalesce(reason, IF({key_text} RLIKE r'\A[0-9]{{1,18}}\z', NULL, 'bad_key'))"
    )
    return landing.checked_lines(with_key_position).withColumn("reason", expr(reason))


def get_stored_headers(df: DataFrame) -> dict[str, str]:
    """Map each stored column name to the CSV header name recorded in its column comment."""
    return {f.name: f.metadata["comment"] for f in df.schema if "comment" in f.metadata}


def merge_files(table: StoredTable, files: DataFrame) -> None:
    """Upsert the valid lines of ``files`` in arrival order, adding columns as needed.

    A line overwrites exactly the columns in its file, with empty fields written as null. Columns
    missing from the file keep their existing values.
    """
    (key,) = table.keys
    lines = landing.good_lines(validate_line_keys(files, key))
    changes = _latest_values_per_key(lines, key)
    existing_columns = (
        get_stored_headers(target_df := table.read()) if table.exists() else {}
    )
    if existing_columns:
        changes = changes.join(target_df, key, "left")
    new_headers = set(landing.header_names(lines)) - {key, *existing_columns.values()}
    new_columns = landing.stored_names(
        sorted(new_headers), taken=[key, *existing_columns]
    )

    def merge_column(column: str, header: str) -> Column:
        value = f"try_element_at(_written, {literal(header)})"
        if column in existing_columns:
            value = f"IF(map_contains_key(_written, {literal(header)}), {value}, {quoted(column)})"
        return expr(value).alias(column, metadata={"comment": header})

    headers = existing_columns | {
        column: header for header, column in new_columns.items()
    }
    table.swap(changes.select(quoted(key), *starmap(merge_column, headers.items())))


def _latest_values_per_key(lines: DataFrame, key: str) -> DataFrame:
    """Return one row per key with ``_written``, a map from each header name to its latest value."""
    cells = lines.selectExpr(
        f"CAST(trim({field_at('fields', 'key_at')}) AS bigint) AS _key",
        "struct(modified_at, file_path, line_no) AS arrival",
        "posexplode(arrays_zip(header, fields)) AS (place, cell)",
    )
    latest_expr = "max_by(nullif(cell.fields, ''), struct(arrival, -place)) AS value"
    latest_values = cells.groupBy("_key", "cell.header").agg(*exprs(latest_expr))
    map_expr = "map_from_entries(collect_list(struct(header, value))) AS _written"
    return (
        latest_values.groupBy("_key")
        .agg(*exprs(map_expr))
        .withColumnRenamed("_key", key)
    )


def schema_evolution_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    run: Run = NIGHTLY_RUN,
) -> DataFrame:
    """Merge the customer feed's landed files into one table and unpivot its non-null values.

    The first day's files create the table, and later files evolve its schema.
    """
    lake, (key,) = lake or Lake.scratch(spark), CUSTOMER_FEED.keys
    files = landing.files_of_source(
        Extracts(spark, data_dir).table("lake_files"), CUSTOMER_FEED
    )
    table = lake.table("replica", CUSTOMER_FEED.name, [key])

    def load() -> None:
        day = truncate_to_day("modified_at")
        first_day = literal(files.selectExpr(f"min({day})").first()[0])
        merge_files(table, files.filter(f"{day} = {first_day}"))
        merge_files(table, files.filter(f"{day} > {first_day}"))

    rejected = landing.bad_lines(validate_line_keys(files, key))
    run_concurrently(
        spark,
        load,
        lambda: lake.quarantine(rejected, "unmerged_lines", CUSTOMER_FEED, run.time),
    )

    merged = table.read()
    map_entries = [
        f"{literal(header)}, {quoted(column)}"
        for column, header in get_stored_headers(merged).items()
    ]
    unpivot_expr = (
        f"explode(CAST(map({', '.join(map_entries)}) AS map<string, string>))"
    )
    unpivoted = merged.selectExpr(key, f"{unpivot_expr} AS (column_name, cell_value)")
    return unpivoted.filter("cell_value IS NOT NULL")
