"""Exact deduplication that is robust to data skew and hash collisions.

Duplicates are aggregated in three stages: within each task, within salted digest groups, and across
salts. Every stage groups by the full text. The digest comes first in the grouping key only so that
most comparisons short-circuit after a few bytes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod, sha2, xxhash64

from siltworks.llm.arrays import Batches, release_memory, slice_batches
from siltworks.llm.corpus import (
    KEY_TYPE,
    build_doc_key,
    select_kept_documents,
    select_keyed_texts,
)
from siltworks.llm.workspace import Workspace
from siltworks.operators.joins import lookup_join

# Bytes of text per batch for map-side deduplication before the shuffle.
_LOCAL_DEDUP_BYTES = 4 << 20


def sha256_hex(content: Column) -> Column:
    """Return the SHA-256 digest as a lowercase hex string."""
    return sha2(content, 256)


def find_exact_duplicate_groups(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    salts: int = 1024,
    digest: Callable[[Column], Column] = sha256_hex,
) -> DataFrame:
    """Assign each row to a group of texts that are identical after ASCII lowercasing.

    Returns ``doc_id``, ``doc_key``, ``keep_id`` (the group's largest id), ``group_size``, ``kept``
    and the ``digest`` of the lowercased text. Texts of any length are compared in full. Null and
    empty texts form one group, and null ids sort lowest. Duplicate rows are each counted and
    returned, but exactly one row per group is marked ``kept``. Empty input returns no rows.
    """
    texts = select_keyed_texts(documents, id_column, text_column).select(
        "doc_key", "text"
    )
    partial_groups = texts.mapInArrow(
        _deduplicate_locally, f"content string, winner {KEY_TYPE}, group_size long"
    )
    salted = partial_groups.withColumns(
        {"digest": digest(col("content")), "salt": pmod(xxhash64("winner"), lit(salts))}
    )
    with Workspace(documents.sparkSession, "exact-dedup") as workspace:
        groups = workspace.keep(
            _merge_partial_groups(_merge_partial_groups(salted, "salt")).drop("content")
        )

    lowercased = arrow_udf(_lower_ascii, "string")("text").alias("content")
    hashed_texts = texts.select("doc_key", lowercased).withColumn(
        "digest", digest(col("content"))
    )
    members = _assign_groups(hashed_texts, groups).selectExpr(
        "*", "explode(sequence(1L, count)) AS occurrence"
    )
    return members.selectExpr(
        "doc_key.doc_id",
        "doc_key",
        "winner.doc_id AS keep_id",
        "group_size",
        "doc_key = winner AND occurrence = 1 AS kept",
        "digest",
    )


def drop_exact_duplicates(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the rows marked ``kept`` by ``find_exact_duplicate_groups``, with all input columns."""
    groups = find_exact_duplicate_groups(
        documents, id_column=id_column, text_column=text_column
    )
    return select_kept_documents(
        documents, build_doc_key(id_column, text_column), groups
    )


def _lower_ascii(texts: pa.Array) -> pa.Array:
    release_memory()
    return pc.ascii_lower(texts)


def _deduplicate_locally(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text", _LOCAL_DEDUP_BYTES):
        contents = pc.ascii_lower(batch["text"]).dictionary_encode()
        descending_order = pc.sort_indices(
            batch["doc_key"],
            sort_keys=[("doc_id", "descending"), ("text_hash", "descending")],
        ).to_numpy()
        _, first_indices, group_sizes = np.unique(
            contents.indices.to_numpy()[descending_order],
            return_index=True,
            return_counts=True,
        )
        max_keys = batch["doc_key"].take(descending_order[first_indices])
        yield pa.record_batch(
            {
                "content": contents.dictionary,
                "winner": max_keys,
                "group_size": group_sizes,
            }
        )


def _merge_partial_groups(partial_groups: DataFrame, *extra_keys: str) -> DataFrame:
    return partial_groups.groupBy("digest", "content", *extra_keys).agg(
        F.max("winner").alias("winner"), F.sum("group_size").alias("group_size")
    )


def _assign_groups(hashed_texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the group and occurrence ``count`` of each distinct row.

    The digest is the join key when it identifies a single group. Full texts are shuffled again
    only to resolve digest collisions.
    """
    row_counts = hashed_texts.groupBy("doc_key", "digest").count()
    colliding_digests = (
        groups.groupBy("digest").count().filter("count > 1").select("digest")
    )
    if colliding_digests.isEmpty():
        return lookup_join(row_counts, groups, "digest", "inner")

    colliding_rows = (
        hashed_texts.join(colliding_digests, "digest")
        .groupBy("doc_key", "content")
        .count()
    )
    group_contents = groups.join(
        colliding_rows.selectExpr("doc_key AS winner", "content"), "winner"
    )
    by_content = colliding_rows.join(group_contents, "content").drop("content")
    by_digest = lookup_join(
        row_counts,
        groups.join(colliding_digests, "digest", "left_anti"),
        "digest",
        "inner",
    )
    return by_digest.unionByName(by_content)
