"""File listings as DataFrames, and the metadata parsed from their paths.

A listing has ``file_path`` (relative to the lake root), ``file_size``, ``modified_at``
(in UTC) and, for landing files, ``file_text``. Querying a listing avoids walking each directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from siltworks.functions.sql import exprs
from siltworks.functions.times import parse_run_stamp, to_utc
from siltworks.sources.lake import Lake

_BRONZE_PATH = r"\Abronze/[^/]+/[^/]+/(?!0000)[0-9]{4}/[0-9]{2}/[0-9]{2}/[^/]+\z"


def list_lake(lake: Lake) -> DataFrame:
    """List the files in the lake's landing and bronze zones.

    A bronze batch stored as a folder of part files is listed as one entry. Its data is not read.
    """

    def list_zone_files(zone: str) -> DataFrame:
        lake.storage.make_folder(f"{lake.root}/{zone}")
        reader = lake.spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true"
        )
        return reader.load(f"{lake.root}/{zone}").selectExpr(
            f"substr(path, {len(lake.root) + 2}) AS file_path",
            "length AS file_size",
            f"{to_utc('modificationTime')} AS modified_at",
            "CAST(content AS string) AS file_text",
        )

    batch_path_expr = (
        r"regexp_replace(file_path, r'(?<=\.parquet)/[^/]+\z', '') AS file_path"
    )
    bronze_df = (
        list_zone_files("bronze")
        .groupBy(*exprs(batch_path_expr))
        .agg(*exprs("sum(file_size) AS file_size", "max(modified_at) AS modified_at"))
    )
    landing_df = list_zone_files("landing").filter("endswith(file_path, '.csv')")
    return landing_df.unionByName(bronze_df, allowMissingColumns=True)


def bronze_files(listing_df: DataFrame, fractions: bool = False) -> DataFrame:
    """Return the entries at ``bronze/{schema}/{table}/{yyyy}/{MM}/{dd}/{name}`` with a valid date.

    ``batch_ts`` is the run timestamp parsed from the file name, or null for markers and other
    non-batch files. Timestamps with fractional seconds are accepted only if ``fractions`` is set.
    """
    parsed_df = (
        listing_df.filter(
            f"startswith(file_path, 'bronze/') AND file_path RLIKE r'{_BRONZE_PATH}'"
        )
        .selectExpr("file_path", "file_size", "split(file_path, '/') AS part")
        .selectExpr(
            "file_path",
            "part[1] AS schema_name",
            "part[2] AS table_name",
            "try_cast(replace(left(substring_index(file_path, '/', -4), 10), '/', '-') AS date)"
            " AS folder_date",
            "part[6] AS file_name",
            "replace(replace(part[6], concat(part[2], '_'), ''), '.parquet', '') AS stamp",
            "file_size",
        )
    )
    return parsed_df.filter("folder_date IS NOT NULL").selectExpr(
        "* EXCEPT (stamp, file_size)",
        f"{parse_run_stamp('stamp', fractions)} AS batch_ts",
        "file_size",
    )


def get_latest_batches(files_df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return the latest batch in each group of ``bronze_files``, breaking ties by greatest path.

    ``batch_files`` and ``stored_bytes`` aggregate all batches in the group. Also supports
    streaming DataFrames.
    """
    latest_df = (
        files_df.filter("batch_ts IS NOT NULL")
        .groupBy(*group_cols)
        .agg(
            *exprs(
                "max(struct(batch_ts, file_path, file_size)) AS newest",
                "count(*) AS batch_files",
                "sum(file_size) AS stored_bytes",
            )
        )
    )
    latest_cols = ("newest.file_path", "newest.batch_ts", "newest.file_size")
    return latest_df.selectExpr(
        *group_cols, *latest_cols, "batch_files", "stored_bytes"
    )
