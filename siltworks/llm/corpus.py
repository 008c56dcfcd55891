"""Shared helpers for reading, keying and filtering document tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, struct, xxhash64

from siltworks.llm.workspace import Workspace
from siltworks.operators.joins import lookup_join

KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from the input directory."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def resolve_tokenizer_path(file_name: str, folder: str = "") -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR", "")
    if not folder:
        raise ValueError(
            f"name the folder that holds {file_name}, or set TOKENIZER_DIR"
        )
    return os.path.join(folder, file_name)


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def build_doc_key(id_column: str, text_column: str) -> Column:
    """Build the key for joining results back to documents: the id plus a hash of the text.

    The hash distinguishes rows with null or duplicate ids, and null ids compare equal.
    """
    return struct(
        col(id_column).cast("long").alias("doc_id"),
        xxhash64(text_or_empty(text_column)).alias("text_hash"),
    )


def select_keyed_texts(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select ``doc_id``, ``doc_key`` and a non-null ``text`` column."""
    return documents.select(
        col(id_column).cast("long").alias("doc_id"),
        build_doc_key(id_column, text_column).alias("doc_key"),
        text_or_empty(text_column).alias("text"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to a lowercase ``name`` until no ``df`` column matches, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def exclude_keys(documents: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Anti-join ``documents`` on ``key`` against the single-column ``keys_df``.

    Materialize ``keys_df`` first so Spark knows its size and avoids shuffling text if it is small.
    """
    key_column = unique_column_name(documents, "key")
    return (
        documents.withColumn(key_column, key)
        .join(keys_df.toDF(key_column), key_column, "left_anti")
        .drop(key_column)
    )


def select_kept_documents(
    documents: DataFrame, key: Column, keep_flags_df: DataFrame
) -> DataFrame:
    """Return the documents flagged as kept, deduplicated by ``key``.

    ``keep_flags_df`` has a ``doc_key`` and a ``kept`` flag for every row. Most keys are unique and
    kept, so only dropped or duplicate keys are joined, and only duplicate rows are grouped.
    """
    key_stats_df = keep_flags_df.groupBy("doc_key").agg(
        bool_or("kept").alias("kept"), count("*").alias("n")
    )
    with Workspace(documents.sparkSession, "exceptions") as workspace:
        dropped_or_duplicate_df = workspace.keep(
            key_stats_df.filter("NOT kept OR n > 1")
        )
    unique_df = exclude_keys(documents, key, dropped_or_duplicate_df.select("doc_key"))
    left_key = unique_column_name(documents, "key")
    right_key = unique_column_name(documents, "repeated_key")
    duplicate_keys_df = dropped_or_duplicate_df.filter("kept").select(
        col("doc_key").alias(right_key)
    )
    if duplicate_keys_df.isEmpty():
        return unique_df
    duplicates_df = lookup_join(
        documents.withColumn(left_key, key),
        duplicate_keys_df,
        {left_key: right_key},
        "left_semi",
    )
    return unique_df.union(duplicates_df.dropDuplicates([left_key]).drop(left_key))
