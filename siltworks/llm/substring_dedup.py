"""Exact substring deduplication: remove long repeated passages using per-batch suffix indexes.

Building a column-wise index (``bwt``) costs its total size times its longest string, so it works
best on bounded batches of short strings. The corpus is split that way without missing any match:

1. A *window* is a substring of the minimum length to remove. Its *anchor* (minimizer) is the minimum
   hash of its byte n-grams. Identical windows have the same anchor.
2. Consecutive windows with the same anchor form a *segment* shorter than two windows. Each window
   belongs to exactly one segment and can only repeat in a segment with the same anchor.
3. Segments are deduplicated and counted before indexing. An anchor needs no index if it has only
   one candidate window, or if all its segments have duplicates and are therefore fully repeated.
4. The remaining anchors are batched and indexed. Longest common prefixes identify repeated windows.
5. A skewed anchor, with too many distinct segments for one batch, is split by recursing with
   longer n-grams, up to the whole window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, collect_set, count, expr, lit, struct

from siltworks.llm import bwt
from siltworks.llm.arrays import (
    Batches,
    to_list_array,
    sizes_to_offsets,
    pack_rows,
    portions,
    ragged_indices,
    find_run_starts,
    mix64,
    slice_batches,
    unpack_rows,
    align_batches_to_groups,
)
from siltworks.llm.corpus import select_keyed_texts
from siltworks.llm.workspace import Workspace
from siltworks.operators.joins import lookup_join

# Both sizes are chosen to fit the CPU cache.
_HASH_SLICE_BYTES = 1 << 16
_COLLECTION_BYTES = 1 << 17

# Maximum bytes per index symbol. The actual symbol width must divide the window size.
_SYMBOL_BYTES = 25

_SPANS_TYPE = "array<struct<start: long, stop: long>>"


def remove_repeated_passages(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_bytes: int = 400,
    max_variants: int = 512,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes. Matches may overlap or occur within one document, but never
    span documents. All occurrences are removed. For each input row, returns ``doc_id``, ``n_bytes``,
    ``removed`` (merged ranges with ``start`` and exclusive ``stop``) and ``kept`` (the remaining
    bytes). A removed range may split a multi-byte character.

    Null, empty and short texts have nothing removed; long texts are searched in full. Duplicate rows
    count as repeats. Rows with null ids are kept, and empty input gives empty output. An anchor with
    more than ``max_variants`` distinct segments is split; this does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = select_keyed_texts(documents, id_column, text_column).selectExpr(
        "doc_key AS key", "1L AS copies", "binary(text) AS content"
    )
    with Workspace(documents.sparkSession, "substring-dedup") as workspace:
        finder = _RepeatFinder(workspace, min_bytes, max_variants)
        ranges = finder.repeated_ranges(texts, reach=3 * min_bytes // 5)
        ranges_by_doc = workspace.keep(
            ranges.groupBy("key").agg(
                collect_set(struct("start", "stop")).alias("ranges")
            )
        )
    texts_with_ranges = texts.join(ranges_by_doc, "key", "left").selectExpr(
        "key.doc_id", "content", "coalesce(ranges, array()) AS ranges"
    )
    return texts_with_ranges.mapInArrow(
        _remove_ranges, f"doc_id long, n_bytes long, removed {_SPANS_TYPE}, kept binary"
    )


@dataclass(frozen=True)
class _RepeatFinder:
    work: Workspace
    window: int
    max_variants: int

    def repeated_ranges(self, texts: DataFrame, reach: int) -> DataFrame:
        """Return the ranges (``key``, ``start``, ``stop``) that exactly cover the repeated windows.

        ``texts`` has columns ``key``, ``copies`` and ``content``. Anchor n-grams are ``reach`` bytes
        shorter than a window.
        """
        segments = self._shared_segments(texts, reach)
        variants = self.work.stage(
            segments.groupBy("anchor", "digest").agg(
                F.sum("copies").alias("copies"),
                F.min(struct("key", "start", "stop")).alias("at"),
            )
        )
        candidates = self.work.stage(
            self._undecided(variants, texts, splittable=reach > 0)
        )

        matches = variants.filter("copies > 1").selectExpr(
            "digest", "0L", "at.stop - at.start"
        )
        matches = matches.union(self._by_index(candidates.filter("NOT crowded")))
        skewed_segments = candidates.filter("crowded").selectExpr(
            "digest AS key", "copies", "content"
        )
        if not skewed_segments.isEmpty():
            matches = matches.union(self.repeated_ranges(skewed_segments, reach // 16))

        # All windows of a segment overlap, so its ranges merge into one.
        merged_ranges = matches.toDF("digest", "head", "tail").groupBy("digest")
        merged_ranges = merged_ranges.agg(
            F.min("head").alias("head"), F.max("tail").alias("tail")
        )
        return lookup_join(segments, merged_ranges, "digest", "inner").selectExpr(
            "key", "start + head AS start", "start + tail AS stop"
        )

    def _shared_segments(self, texts: DataFrame, reach: int) -> DataFrame:
        """Return the segments whose anchor occurs more than once, without their content."""
        schema = (
            f"key {texts.schema['key'].dataType.simpleString()}, copies long, "
            "start long, stop long, anchor long, periodic boolean, digest binary"
        )
        extract_fn = partial(_extract_segments, window=self.window, reach=reach)
        segments = self.work.stage(texts.mapInArrow(extract_fn, schema))
        is_shared = expr("sum(copies) > 1 OR bool_or(periodic) AS shared")
        anchors = (
            segments.groupBy("anchor").agg(is_shared).filter("shared").select("anchor")
        )
        return self.work.stage(lookup_join(segments, anchors, "anchor", "left_semi"))

    def _undecided(
        self, variants: DataFrame, texts: DataFrame, splittable: bool
    ) -> DataFrame:
        """Return the distinct segments, with their content, for anchors that need an index."""
        is_skewed = lit(splittable) & (count("*") > self.max_variants)
        anchors = variants.groupBy("anchor").agg(
            is_skewed.alias("crowded"), F.min("copies").alias("fewest")
        )
        candidates = lookup_join(
            variants, anchors.filter("fewest = 1"), "anchor", "inner"
        )
        span = struct("anchor", "digest", "copies", "crowded", "at.start", "at.stop")
        spans_by_key = candidates.groupBy("at.key").agg(
            collect_list(span).alias("cuts")
        )
        segments = (
            texts.drop("copies")
            .join(spans_by_key, "key")
            .selectExpr("""inline(transform(cuts, cut -> named_struct(
                'anchor', cut.anchor, 'digest', cut.digest, 'copies', cut.copies,
                'crowded', cut.crowded,
                'content', substring(content, int(cut.start + 1), int(cut.stop - cut.start))
            )))""")
        )
        return segments.distinct()

    def _by_index(self, segments: DataFrame) -> DataFrame:
        search_fn = partial(
            _find_repeated_ranges, window=self.window, folder=self.work.folder()
        )
        partitioned = segments.repartition("anchor").sortWithinPartitions("anchor")
        return partitioned.mapInArrow(search_fn, "digest binary, start long, stop long")


def _reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``, in O(log width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left ^ (left >> 29)) * np.uint64(0x9E3779B97F4A7C15) + right


def _extract_segments(batches: Batches, window: int, reach: int) -> Batches:
    for batch in slice_batches(batches, "content", _HASH_SLICE_BYTES):
        content, offsets = unpack_rows(batch["content"], np.uint8)
        if len(content) < window:
            continue
        ngram_hashes = mix64(
            _reduce_sliding_windows(
                content.astype(np.uint64), window - reach, _hash_pairs
            )
        )
        anchors = _reduce_sliding_windows(ngram_hashes, reach + 1, np.minimum)

        # Find runs of windows with the same anchor and text, then split them every reach + 1 windows.
        starts = np.union1d(find_run_starts(anchors), offsets[offsets < len(anchors)])
        row_ids = np.searchsorted(offsets, starts, side="right") - 1
        run_ends = np.minimum(
            np.append(starts[1:], len(anchors)), offsets[row_ids + 1] - window + 1
        )
        run_ids, chunk_ids = ragged_indices(
            np.maximum(-((starts - run_ends) // (reach + 1)), 0)
        )
        row_ids, starts = row_ids[run_ids], starts[run_ids] + chunk_ids * (reach + 1)
        last_starts = np.minimum(starts + reach, run_ends[run_ids] - 1)

        # A window can repeat within its own segment only if the anchor n-gram repeats, that is,
        # the minimum hash is unchanged after that n-gram leaves the sliding window.
        anchor_repeats = np.flatnonzero(
            (ngram_hashes[: len(anchors)] == anchors)[:-1] & (np.diff(anchors) == 0)
        )
        digests = [
            hashlib.sha256(content[start : last_start + window]).digest()[:16]
            for start, last_start in zip(starts.tolist(), last_starts.tolist())
        ]
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_ids),
                "copies": batch["copies"].take(row_ids),
                "start": starts - offsets[row_ids],
                "stop": last_starts + window - offsets[row_ids],
                "anchor": anchors[starts].view(np.int64),
                "periodic": np.searchsorted(anchor_repeats, starts)
                < np.searchsorted(anchor_repeats, last_starts),
                "digest": pa.array(digests, pa.binary()),
            }
        )


def _batch_by_anchor(batches: Batches) -> Batches:
    for batch in align_batches_to_groups(batches, "anchor"):
        group_offsets = np.append(
            find_run_starts(batch["anchor"].to_numpy()), len(batch)
        )
        group_bytes = np.add.reduceat(
            pc.binary_length(batch["content"]).to_numpy(), group_offsets[:-1]
        )
        for chunk in portions(group_bytes, _COLLECTION_BYTES):
            yield batch[group_offsets[chunk.start] : group_offsets[chunk.stop]]


def _dictionary_encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _find_repeated_ranges(batches: Batches, window: int, folder: str) -> Batches:
    """Yield the ranges covered by repeated windows in segments that have no exact duplicate.

    Each index symbol encodes several bytes, which reduces the number of rounds by that factor.
    Each segment is indexed once per symbol alignment, so every byte starts one suffix.
    """
    width = max(size for size in range(1, _SYMBOL_BYTES + 1) if window % size == 0)
    for batch in _batch_by_anchor(batches):
        content, offsets = unpack_rows(batch["content"], np.uint8)
        string_starts = offsets[:-1, None] + np.arange(width)
        lengths = ((offsets[1:, None] - string_starts) // width).ravel()
        string_ids, symbol_indices = ragged_indices(lengths)
        positions = string_starts.ravel()[string_ids] + width * symbol_indices
        symbols = _reduce_sliding_windows(content, width, _dictionary_encode_pairs)[
            positions
        ]
        symbol_offsets = sizes_to_offsets(lengths)
        with bwt.round_files(folder) as files:
            index = bwt.build_index(symbols, symbol_offsets, files)

        is_unique = (batch["copies"].to_numpy() == 1)[string_ids // width]
        is_match = is_unique & (
            bwt.longest_match_lengths(index, symbol_offsets) >= window // width
        )
        row_ids, starts, stops = _merge_ranges(
            string_ids[is_match] // width,
            positions[is_match],
            positions[is_match] + window,
        )
        yield pa.record_batch(
            [
                batch["digest"].take(row_ids),
                starts - offsets[row_ids],
                stops - offsets[row_ids],
            ],
            ["digest", "start", "stop"],
        )


def _merge_ranges(
    row_ids: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge adjacent or overlapping ranges per row. Offsets are relative to the first row's start."""
    order = np.argsort(starts, kind="stable")
    row_ids = row_ids[order]
    starts = starts[order]
    stops = np.maximum.accumulate(stops[order])
    is_range_start = np.ones(len(row_ids), bool)
    is_range_start[1:] = (row_ids[1:] != row_ids[:-1]) | (starts[1:] > stops[:-1])
    return (
        row_ids[is_range_start],
        starts[is_range_start],
        stops[np.roll(is_range_start, -1)],
    )


def _remove_ranges(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "content"):
        content, offsets = unpack_rows(batch["content"], np.uint8)
        row_ids, _ = ragged_indices(batch["ranges"].value_lengths().to_numpy())
        bounds = (
            offsets[row_ids] + bound.to_numpy()
            for bound in batch["ranges"].flatten().flatten()
        )
        row_ids, starts, stops = _merge_ranges(row_ids, *bounds)

        span_lengths = np.diff(
            np.column_stack([starts, stops]).ravel(), prepend=0, append=len(content)
        )
        remaining_bytes = content[
            np.repeat(np.arange(len(span_lengths)) % 2 == 0, span_lengths)
        ]
        range_offsets = np.searchsorted(row_ids, np.arange(len(offsets)))
        removed_ranges = pa.StructArray.from_arrays(
            [starts - offsets[row_ids], stops - offsets[row_ids]], ["start", "stop"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": to_list_array(removed_ranges, range_offsets),
                "kept": pack_rows(
                    remaining_bytes,
                    offsets - sizes_to_offsets(stops - starts)[range_offsets],
                ),
            }
        )
