"""Corpus-wide removal of lines that are near-duplicates of an earlier line.

This is an exact set-similarity join (``set_join``) that never materialises pairs as rows:

1. Count word frequencies and sort each line's words from least to most frequent.
2. Deduplicate lines with identical word sets, keeping the first occurrence.
3. Group the postings of each set's prefix tokens into *cells* and filter each cell for candidates.
   To limit skew, hot tokens are salted across a grid of cells that still covers every pair.
4. Join only the candidates back to their text and verify them per cell on the actual words.

Through step 3, words are identified by 64-bit hashes and sets by 128-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    expr,
    monotonically_increasing_id,
    size,
    split,
    struct,
)

from siltworks.llm import set_join
from siltworks.llm.arrays import (
    Batches,
    as_bytes,
    to_list_array,
    sizes_to_offsets,
    pack_rows,
    ragged_indices,
    find_run_starts,
    mix64,
    slice_batches,
    split_words,
    unpack_rows,
    align_batches_to_groups,
)
from siltworks.llm.corpus import KEY_TYPE, select_keyed_texts
from siltworks.llm.set_join import JaccardThreshold
from siltworks.llm.totals import sum_partition_vectors
from siltworks.llm.workspace import Workspace

# Each distinct word is hashed once per slice, so larger slices reduce repeated hashing.
_SLICE_BYTES = 4 << 20
_POSTINGS_PER_BUCKET = 1 << 18
_MAX_HOT_TOKENS = 1 << 20
_SKETCH_SCHEMA = (
    f"digest binary, doc_key {KEY_TYPE}, line int, size int, indexed int, prefix array<long>, "
    "bitmap binary"
)


class _HotTokenGrids(NamedTuple):
    """Hot tokens in ascending order, with the dimensions of their salting grids."""

    tokens: np.ndarray
    rows: np.ndarray
    columns: np.ndarray

    def of(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's grid row and column counts, or 1 x 1 if the token is not hot."""
        indices = (
            pc.index_in(tokens, pa.array(self.tokens))
            .fill_null(len(self.tokens))
            .to_numpy()
        )
        return np.append(self.rows, 1)[indices], np.append(self.columns, 1)[indices]


def remove_similar_lines(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold: float = 0.8,
    counters: int = 1 << 20,
    cell_size: int = 1024,
) -> DataFrame:
    """Remove lines whose word-set Jaccard similarity to an earlier line is at least ``threshold``.

    Lines are split on LF, words on ASCII whitespace, and A-Z are lower-cased. Lines are ordered by
    document id and line number, and a removed line can still match later ones. For every input row,
    returns ``doc_id``, ``n_lines``, ``removed_lines`` (zero-based) and the remaining ``text``.

    Blank lines are kept, null text becomes an empty string, and long lines are never truncated.
    Null ids sort first, and ties on id are broken by text hash. Duplicate rows are treated as one
    document and all receive the same result. Empty input returns no rows.

    ``counters`` and ``cell_size`` only affect performance. Word frequencies are estimated with
    ``counters`` hash buckets, and tokens with more than ``cell_size`` postings are salted across
    several cells.
    """
    similar = JaccardThreshold.at_least(threshold)
    texts_df = select_keyed_texts(documents, id_column, text_column).select(
        "doc_key", "text"
    )
    counts = sum_partition_vectors(
        texts_df.select("text"), counters, partial(_count_words, counters=counters)
    )
    build_sketches = partial(
        _build_line_sketches, counts=counts.astype(np.float32), similar=similar
    )
    with Workspace(documents.sparkSession, "line-dedup") as workspace:
        sets_df = workspace.stage(
            _deduplicate_word_sets(texts_df.mapInArrow(build_sketches, _SKETCH_SCHEMA))
        )
        candidates_df = workspace.stage(_find_candidates(sets_df, similar, cell_size))
        duplicates_df = workspace.stage(
            _verify_candidates(candidates_df, sets_df, texts_df, similar)
        )
        unique_lines_by_doc = sets_df.join(
            duplicates_df, "set_id", "left_anti"
        ).groupBy("doc_key")
        retained_lines_df = workspace.keep(
            unique_lines_by_doc.agg(collect_list("line").alias("kept"))
        )
    annotated_df = texts_df.join(retained_lines_df, "doc_key", "left").selectExpr(
        "doc_key.doc_id", "text", "coalesce(kept, array()) AS kept"
    )
    return annotated_df.mapInArrow(
        _rewrite_texts,
        "doc_id long, n_lines long, removed_lines array<long>, text string",
    )


def _hash_words(words: pa.Array) -> np.ndarray:
    """Return two 64-bit hashes per word; the first is used as the word's token."""
    digests = b"".join(map(xxhash.xxh3_128_digest, as_bytes(words)))
    return np.frombuffer(digests, np.int64).reshape(-1, 2)


def _count_words(batches: Batches, counters: int) -> np.ndarray:
    counts = np.zeros(counters)
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        words = split_words(pc.ascii_lower(batch["text"]))
        np.add.at(
            counts,
            _hash_words(words.vocabulary)[:, 0] % counters,
            np.bincount(words.ids) * 1.0,
        )
    return counts


def _build_line_sketches(
    batches: Batches, counts: np.ndarray, similar: JaccardThreshold
) -> Batches:
    """Yield the word-set digest, size, prefix tokens and bitmap of each non-blank line."""
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        lines = pc.split_pattern(pc.ascii_lower(batch["text"]), "\n")
        doc_indices, line_numbers = ragged_indices(lines.value_lengths().to_numpy())
        words = split_words(lines.flatten())
        hashes = _hash_words(words.vocabulary)
        frequency_order = np.lexsort((hashes[:, 0], counts[hashes[:, 0] % len(counts)]))
        line_word_keys = np.sort(
            words.rows << 32 | np.argsort(frequency_order)[words.ids]
        )
        line_word_keys = line_word_keys[find_run_starts(line_word_keys)]

        starts = find_run_starts(line_word_keys >> 32)
        nonblank_indices = line_word_keys[starts] >> 32
        sizes = np.diff(starts, append=len(line_word_keys))
        hashes = hashes[frequency_order].take(line_word_keys & 0xFFFFFFFF, axis=0)
        set_indices, positions = ragged_indices(similar.probe_prefix(sizes))
        yield pa.record_batch(
            {
                "digest": pack_rows(
                    np.add.reduceat(hashes, starts), 2 * np.arange(len(sizes) + 1)
                ),
                "doc_key": batch["doc_key"].take(doc_indices[nonblank_indices]),
                "line": line_numbers[nonblank_indices].astype(np.int32),
                "size": sizes.astype(np.int32),
                "indexed": similar.index_prefix(sizes).astype(np.int32),
                "prefix": to_list_array(
                    hashes[starts[set_indices] + positions, 0],
                    sizes_to_offsets(similar.probe_prefix(sizes)),
                ),
                "bitmap": pack_rows(
                    *set_join.build_parity_bitmaps(hashes[:, 0], sizes)
                ),
            }
        )


def _deduplicate_word_sets(sketches_df: DataFrame) -> DataFrame:
    earliest = F.min(struct(*sketches_df.drop("digest").columns)).alias("earliest")
    sets_df = sketches_df.groupBy("digest").agg(earliest)
    return sets_df.select("earliest.*", monotonically_increasing_id().alias("set_id"))


def _find_candidates(
    sets_df: DataFrame, similar: JaccardThreshold, cell_size: int
) -> DataFrame:
    """Return each candidate ``set_id`` with the ``cells`` where its postings pass the filters.

    Postings are packed for the shuffle, with one row per batch and bucket of cells.
    """
    num_postings = sets_df.agg(F.sum(size("prefix"))).first()[0] or 1
    buckets = math.ceil(num_postings / _POSTINGS_PER_BUCKET)
    grids = _build_hot_token_grids(
        sets_df, max(cell_size, math.ceil(num_postings / _MAX_HOT_TOKENS))
    )
    packed_df = sets_df.select("set_id", "size", "prefix", "bitmap").mapInArrow(
        partial(_pack_postings, similar=similar, grids=grids, buckets=buckets),
        "bucket long, size_class long, postings binary",
    )
    candidates_df = packed_df.groupBy("bucket", "size_class").applyInArrow(
        lambda bucket: _filter_bucket(bucket, similar), "set_id long, cell long"
    )
    return candidates_df.groupBy("set_id").agg(collect_set("cell").alias("cells"))


def _build_hot_token_grids(sets_df: DataFrame, cell_size: int) -> _HotTokenGrids:
    """Collect the grid dimensions of tokens with more than ``cell_size`` postings.

    The caller chooses ``cell_size`` so that at most ``_MAX_HOT_TOKENS`` tokens can exceed it.
    """
    postings_df = sets_df.selectExpr("indexed", "posexplode(prefix) AS (place, token)")
    grids_df = postings_df.groupBy("token").agg(
        expr(f"ceil(count(*) / {cell_size}) AS rows"),
        expr(f"greatest(1, ceil(count_if(place < indexed) / {cell_size})) AS columns"),
    )
    hot_tokens = grids_df.filter("rows > 1").toArrow().sort_by("token")
    return _HotTokenGrids(*(column.to_numpy() for column in hot_tokens.columns))


def _pack_postings(
    batches: Batches, similar: JaccardThreshold, grids: _HotTokenGrids, buckets: int
) -> Batches:
    for batch in batches:
        for size_class, sets, bitmaps in _group_by_size_class(batch, similar):
            postings, cells = _build_postings(sets, bitmaps, size_class, similar, grids)
            bucket_ids = (cells >> 32).astype(np.int64) % buckets
            order = np.argsort(bucket_ids)
            starts = find_run_starts(bucket_ids[order])
            yield pa.record_batch(
                {
                    "bucket": bucket_ids[order[starts]],
                    "size_class": np.full(len(starts), size_class),
                    "postings": pack_rows(
                        postings.take(order), np.append(starts, len(order))
                    ),
                }
            )


def _group_by_size_class(
    batch: pa.RecordBatch, similar: JaccardThreshold
) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """Yield sets and their bitmaps for each size class in which they could have a match.

    A pair is compared in the smaller set's class, so the larger set's bitmap is XOR-folded to fit.
    """
    sizes = batch["size"].to_numpy().astype(np.int64)
    size_classes = set_join.size_class(sizes)
    min_classes = set_join.size_class(similar.smallest_partner(sizes))
    for source_class in np.unique(size_classes).tolist():
        for target_class in range(
            min_classes[size_classes == source_class].min(), source_class + 1
        ):
            sets = batch.filter(
                (size_classes == source_class) & (min_classes <= target_class)
            )
            bitmap_words = unpack_rows(sets["bitmap"], np.uint64)[0].reshape(
                len(sets), -1, 1 << target_class
            )
            yield target_class, sets, np.bitwise_xor.reduce(bitmap_words, axis=1)


def _build_postings(
    sets: pa.RecordBatch,
    bitmaps: np.ndarray,
    size_class: int,
    similar: JaccardThreshold,
    grids: _HotTokenGrids,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix token postings and their 64-bit cell ids.

    Within a token's grid, each set probes one full row and is indexed in one full column.
    """
    sizes = sets["size"].to_numpy().astype(np.int64)
    set_ids = sets["set_id"].to_numpy()
    tokens = sets["prefix"].flatten().to_numpy()
    set_indices, positions = ragged_indices(similar.probe_prefix(sizes))
    salts = (mix64(set_ids) >> 1).astype(np.int64)[set_indices]
    previous_tokens = np.where(positions > 0, np.roll(tokens, 1), salts)
    num_rows, num_columns = grids.of(tokens)
    is_indexed = positions < similar.index_prefix(sizes)[set_indices]

    token_indices, replica_indices = ragged_indices(
        num_columns + is_indexed * (num_rows - 1)
    )
    set_indices = set_indices[token_indices]
    num_rows = num_rows[token_indices]
    num_columns = num_columns[token_indices]
    salts = salts[token_indices]
    row = (
        salts % num_rows + np.maximum(replica_indices - num_columns + 1, 0)
    ) % num_rows
    column = np.where(
        replica_indices < num_columns, replica_indices, (salts >> 32) % num_columns
    )
    cells = mix64(tokens[token_indices] + (row << 32) + column)

    postings = np.empty(len(cells), set_join.posting_dtype(size_class))
    postings["cell"], postings["previous"] = cells, previous_tokens[token_indices]
    postings["place"] = np.minimum(positions[token_indices], 0xFFFF)
    postings["set"], postings["size"] = set_ids[set_indices], sizes[set_indices]
    postings["bitmap"] = bitmaps[set_indices]
    return postings, cells


def _filter_bucket(bucket: pa.Table, similar: JaccardThreshold) -> pa.Table:
    bucket_id = bucket["bucket"][0].as_py()
    size_class = bucket["size_class"][0].as_py()
    postings, _ = unpack_rows(
        bucket["postings"].combine_chunks(), set_join.posting_dtype(size_class)
    )
    candidates = set_join.filter_candidates(postings, similar)
    cells = (bucket_id << 3 | size_class) << 32 | candidates["cell"].astype(np.int64)
    return pa.table({"set_id": candidates["set"].copy(), "cell": cells})


def _verify_candidates(
    candidates_df: DataFrame,
    sets_df: DataFrame,
    texts_df: DataFrame,
    similar: JaccardThreshold,
) -> DataFrame:
    """Return the ``set_id`` of each line that is a near-duplicate of an earlier line in a shared cell."""
    candidate_lines = collect_list(struct("set_id", "line", "cells")).alias("wanted")
    doc_candidates_df = (
        sets_df.join(candidates_df, "set_id").groupBy("doc_key").agg(candidate_lines)
    )
    cell_lines_df = (
        texts_df.join(doc_candidates_df, "doc_key")
        .select("doc_key", "wanted", split("text", "\n").alias("lines"))
        .selectExpr("doc_key", "lines", "inline(wanted)")
        .selectExpr(
            "explode(cells) AS cell", "doc_key", "line", "set_id", "lines[line] AS text"
        )
    )
    sorted_df = cell_lines_df.repartition("cell").sortWithinPartitions(
        "cell", "doc_key", "line"
    )
    return sorted_df.select("cell", "set_id", "text").mapInArrow(
        partial(_find_duplicates_in_cells, similar=similar), "set_id long"
    )


def _find_duplicates_in_cells(batches: Batches, similar: JaccardThreshold) -> Batches:
    for batch in align_batches_to_groups(batches, "cell"):
        set_ids = batch["set_id"].to_pylist()
        lines = as_bytes(pc.ascii_lower(batch["text"]))
        duplicate_ids = set()
        for start, stop in pairwise(
            [*find_run_starts(batch["cell"].to_numpy()).tolist(), len(batch)]
        ):
            lines_by_set_id = dict(zip(set_ids[start:stop], lines[start:stop]))
            cell_set_ids, word_sets = list(lines_by_set_id), [
                set(line.split()) for line in lines_by_set_id.values()
            ]
            duplicate_ids.update(
                cell_set_ids[index]
                for index in set_join.find_near_duplicate_sets(word_sets, similar)
            )
        yield pa.record_batch({"set_id": pa.array(duplicate_ids, pa.int64())})


def _rewrite_texts(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        doc_lines = pc.split_pattern(batch["text"], "\n")
        lines = doc_lines.flatten()
        offsets = doc_lines.offsets.to_numpy()
        keep_mask = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() == 0
        doc_indices, _ = ragged_indices(batch["kept"].value_lengths().to_numpy())
        keep_mask[offsets[doc_indices] + batch["kept"].flatten().to_numpy()] = True
        _, line_numbers = ragged_indices(np.diff(offsets))
        retained_offsets = sizes_to_offsets(keep_mask)[offsets]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_lines": np.diff(offsets).astype(np.int64),
                "removed_lines": to_list_array(
                    line_numbers[~keep_mask], offsets - retained_offsets
                ),
                "text": pc.binary_join(
                    to_list_array(lines.filter(keep_mask), retained_offsets), "\n"
                ),
            }
        )
