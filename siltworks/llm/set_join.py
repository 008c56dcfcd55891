"""Executor-side candidate filtering and verification for an exact Jaccard self-join.

With all sets sorted in one global token order, two similar sets share a token in their prefixes
(*prefix filter*), have similar sizes (*length filter*), and have enough tokens remaining from their
first shared token (*positional filter*); see Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection" (2008). The Hamming distance between their parity bitmaps is at most the size
of their symmetric difference (Sandes et al., 2017), so most candidates can be pruned without
fetching the sets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from siltworks.llm.arrays import sizes_to_offsets, portions, ragged_indices

# Maximum set size of each class except the last. Class ``c`` uses bitmaps of ``2**c`` 64-bit words.
_SIZE_CLASS_LIMITS = 80 << np.arange(6)
_PAIRS_PER_STEP = 1 << 18


class JaccardThreshold(NamedTuple):
    """A Jaccard threshold stored as a fraction to avoid rounding errors at the boundary."""

    numerator: int
    denominator: int

    @staticmethod
    def at_least(threshold: float) -> JaccardThreshold:
        """Create a threshold from a float in the range (0, 1]."""
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        return JaccardThreshold(
            *Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio()
        )

    def smallest_partner(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum size of a set that can match a set of the given size."""
        return -(-self.numerator * size // self.denominator)

    def overlap(self, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
        """Return the minimum number of tokens that sets of these sizes must share to match."""
        return -(
            -self.numerator * (size_a + size_b) // (self.numerator + self.denominator)
        )

    def probe_prefix(self, size: np.ndarray) -> np.ndarray:
        """Return the prefix length used to probe for matching sets of equal or smaller size."""
        return size - self.smallest_partner(size) + 1

    def index_prefix(self, size: np.ndarray) -> np.ndarray:
        """Return the prefix length to index for probes from sets of equal or larger size."""
        return size - self.overlap(size, size) + 1


def size_class(sizes: np.ndarray) -> np.ndarray:
    """Return the size class for each set size."""
    return np.searchsorted(_SIZE_CLASS_LIMITS, sizes)


def posting_dtype(class_index: int) -> np.dtype:
    """Return the dtype of a posting: one prefix token plus the set metadata the filters need."""
    fields = [
        ("cell", "u4"),
        ("size", "u4"),
        ("place", "u2"),
        ("set", "i8"),
        ("previous", "u8"),
    ]
    return np.dtype([*fields, ("bitmap", "u8", (1 << class_index,))])


def build_parity_bitmaps(
    tokens: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed words and offsets of per-set bitmaps where each token hash flips one bit."""
    word_counts = 1 << size_class(sizes)
    offsets = sizes_to_offsets(word_counts)
    bit_indices = np.repeat(64 * offsets[:-1], sizes) + (
        tokens >> 32 & np.repeat(64 * word_counts - 1, sizes)
    )
    parity = np.bincount(bit_indices, minlength=64 * offsets[-1]).astype(np.uint8) & 1
    return np.packbits(parity).view(np.uint64), offsets


def filter_candidates(postings: np.ndarray, similar: JaccardThreshold) -> np.ndarray:
    """Return the postings that pass all filters with at least one other posting in their cell."""
    keys = postings["cell"].astype(np.int64) << 31 | postings["size"]
    order = np.argsort(keys)
    postings, keys = postings.take(order), keys[order]
    sizes = postings["size"].astype(np.int64)
    bitmaps = postings["bitmap"].T.copy()
    remaining = sizes - postings["place"]
    indexed = np.flatnonzero(postings["place"] < similar.index_prefix(sizes))

    # The length filter and the probe's position limit candidates to a contiguous range of sizes.
    max_sizes = np.minimum(sizes, remaining * sum(similar) // similar.numerator - sizes)
    starts = np.searchsorted(
        keys[indexed], keys - sizes + similar.smallest_partner(sizes)
    )
    counts = (
        np.searchsorted(keys[indexed], keys - sizes + max_sizes, side="right") - starts
    )

    is_candidate = np.zeros(len(postings), bool)
    for probe_slice in portions(counts, _PAIRS_PER_STEP):
        a, candidate_offsets = ragged_indices(counts[probe_slice])
        a += probe_slice.start
        b = indexed[starts[a] + candidate_offsets]
        min_overlap = similar.overlap(sizes[a], sizes[b])
        hamming_distance = sum(
            np.bitwise_count(word[a] ^ word[b]).astype(np.int32) for word in bitmaps
        )
        passes_filters = (remaining[b] >= min_overlap) & (
            hamming_distance <= sizes[a] + sizes[b] - 2 * min_overlap
        )
        a, b = a[passes_filters], b[passes_filters]
        # Skip pairs that share the previous token, since they were already compared on that token.
        is_new_pair = postings["previous"][a] != postings["previous"][b]
        is_candidate[a[is_new_pair]] = is_candidate[b[is_new_pair]] = True
    return postings[is_candidate]


def find_near_duplicate_sets(
    sets: Sequence[set[bytes]], similar: JaccardThreshold
) -> Iterator[int]:
    """Yield the index of each set similar to an earlier one, short-circuiting on its first match."""
    token_ids: dict[bytes, int] = {}
    seen_bitsets: list[int] = []
    for index, tokens in enumerate(sets):
        bitset = sum(
            1 << token_ids.setdefault(token, len(token_ids)) for token in tokens
        )
        if any(
            (bitset & other).bit_count() * similar.denominator
            >= (bitset | other).bit_count() * similar.numerator
            for other in seen_bitsets
        ):
            yield index
        seen_bitsets.append(bitset)
