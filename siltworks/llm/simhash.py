"""Near-duplicate detection using SimHash and a binary trie self-join.

Fingerprints within Hamming distance ``d`` agree on at least ``k`` of ``d + k`` bit blocks. Each
combination of ``k`` blocks forms the prefix of a separate trie, where those bits must match exactly.
The subtries under each prefix are therefore independent and are distributed across the cluster.
Tasks traverse them (``trie_join``) and return a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    struct,
    xxhash64,
)

from siltworks.llm.arrays import (
    Batches,
    as_bytes,
    slice_batches,
    align_batches_to_groups,
)
from siltworks.llm.corpus import (
    KEY_TYPE,
    build_doc_key,
    select_kept_documents,
    select_keyed_texts,
)
from siltworks.llm.trie_join import find_spanning_edges
from siltworks.llm.workspace import Workspace
from siltworks.operators.graphs import connected_components
from siltworks.operators.joins import lookup_join

SHINGLE_SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bitwise majority of the XXH64 hashes of its word shingles."""
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest,
        map(b" ".join, zip(*shifted_words)),
        repeat(SHINGLE_SEED),
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, 0xFFFF), np.uint64)):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(chunk)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.uint64)[0])


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
    exact_blocks: int = 2,
    subtrie_size: int = 16_384,
) -> DataFrame:
    """Assign each row to a connected component, linking fingerprints within ``max_distance`` bits.

    Returns ``doc_id``, ``doc_key``, ``fingerprint`` (the 64 bits as a long), ``component_id`` (the
    smallest id in the component) and ``representative``. Tokenization lowercases A-Z and splits on
    ASCII whitespace. A text with fewer than ``shingle_words`` words is a single shingle, long texts
    are not truncated, and null or blank texts have fingerprint zero. Null ids are ignored when
    choosing ``component_id``. Duplicate rows get identical results, and empty input returns no rows.

    The last two parameters only affect performance. Increasing ``exact_blocks`` produces more,
    smaller subtries (use 3 for a billion documents or more). Subtries larger than ``subtrie_size``
    are split across tasks.
    """
    texts_df = select_keyed_texts(documents, id_column, text_column).select(
        "doc_key", "text"
    )
    hash_batches = partial(_compute_fingerprints, shingle_words=shingle_words)
    with Workspace(documents.sparkSession, "simhash") as workspace:
        fingerprints_df = workspace.keep(
            texts_df.mapInArrow(hash_batches, f"doc_key {KEY_TYPE}, fingerprint long")
        )
        min_key = F.min(struct(isnull("doc_key.doc_id").alias("nameless"), "doc_key"))
        distinct_df = workspace.stage(
            fingerprints_df.groupBy("fingerprint").agg(min_key.alias("least"))
        )

        cells_df = _assign_cells(
            distinct_df, _build_prefix_masks(max_distance, exact_blocks), subtrie_size
        )
        edges_df = (
            cells_df.repartition("cell")
            .sortWithinPartitions("cell")
            .mapInArrow(partial(_find_edges, budget=max_distance), "a long, b long")
        )
        components_df = connected_components(edges_df).withColumnRenamed(
            "node", "fingerprint"
        )
        labelled_df = workspace.keep(
            distinct_df.join(components_df, "fingerprint", "left").withColumn(
                "component", coalesce("component", "fingerprint")
            )
        )
    representatives_df = labelled_df.groupBy("component").agg(
        F.min("least").alias("leader")
    )
    assignments_df = lookup_join(labelled_df, representatives_df, "component", "inner")
    return lookup_join(
        fingerprints_df, assignments_df, "fingerprint", "inner"
    ).selectExpr(
        "doc_key.doc_id",
        "doc_key",
        "fingerprint",
        "leader.doc_key.doc_id AS component_id",
        "doc_key = leader.doc_key AS representative",
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options: int,
) -> DataFrame:
    """Keep the full row with the smallest id in each ``find_near_duplicate_groups`` component."""
    groups_df = find_near_duplicate_groups(
        documents, id_column=id_column, text_column=text_column, **options
    )
    keep_flags_df = groups_df.selectExpr("doc_key", "representative AS kept")
    return select_kept_documents(
        documents, build_doc_key(id_column, text_column), keep_flags_df
    )


def _compute_fingerprints(batches: Batches, shingle_words: int) -> Batches:
    for batch in slice_batches(batches, "text"):
        fingerprints = np.array(
            [fingerprint(text, shingle_words) for text in as_bytes(batch["text"])], "u8"
        )
        yield pa.record_batch(
            {"doc_key": batch["doc_key"], "fingerprint": fingerprints.view(np.int64)}
        )


def _build_prefix_masks(max_distance: int, exact_blocks: int) -> list[int]:
    """Build one bitmask per trie, selecting the prefix bits that must match exactly."""
    num_blocks = max_distance + exact_blocks
    blocks = [
        sum(1 << bit for bit in range(start, 64, num_blocks))
        for start in range(num_blocks)
    ]
    masks = [sum(prefix_blocks) for prefix_blocks in combinations(blocks, exact_blocks)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_cells(
    distinct_df: DataFrame, masks: list[int], subtrie_size: int
) -> DataFrame:
    """Assign each fingerprint to its cells, the units of work in the self-join.

    To handle skew, oversized subtries are salted into buckets, with one cell per pair of buckets.
    """
    prefix_hashes = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    subtries_df = distinct_df.select(
        "fingerprint", explode(array(*prefix_hashes)).alias("subtrie")
    )
    num_buckets = ceil(count("*") / subtrie_size).alias("shares")
    skewed_df = subtries_df.groupBy("subtrie").agg(num_buckets).filter("shares > 1")
    salted_df = lookup_join(subtries_df, skewed_df, "subtrie").fillna({"shares": 1})
    return salted_df.selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), shares) AS own",
        "explode(sequence(0L, shares - 1)) AS other",
    ).selectExpr(
        "xxhash64(subtrie, least(own, other), greatest(own, other)) AS cell",
        "fingerprint",
    )


def _find_edges(batches: Batches, budget: int) -> Batches:
    for batch in align_batches_to_groups(batches, "cell"):
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        a, b = find_spanning_edges(batch["cell"].to_numpy(), fingerprints, budget)
        yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})
