"""Column-wise Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array construction.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino, "Lightweight LCP construction for
next-generation sequencing datasets" (2012). The input strings are right-aligned. Round ``j``
inserts the suffix of length ``j`` of every string, adding one symbol per string to the BWT. Each
round reads the previous round's file and writes the next one using only sequential I/O.
Suffixes are never compared or sorted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
from pyarrow import fs

# Prepended to each string. Other symbols are stored incremented by one, so the sentinel sorts first.
_SENTINEL = 0


class BwtIndex(NamedTuple):
    """BWT and LCP arrays over all suffixes in sorted order, empty suffixes first: each suffix's
    preceding symbol, and the length of its common prefix with the previous suffix."""

    bwt: np.ndarray
    lcp: np.ndarray


class IndexSpillStore:
    """Spills the index between rounds, using one file per round that is written and read once."""

    def __init__(self, filesystem: fs.FileSystem, folder: str):
        self._files = filesystem
        self._folder = folder
        self._round = 0
        self._layout: list[tuple[int, np.dtype]] = []

    def write(self, index: BwtIndex) -> None:
        """Write a round's index to a new spill file."""
        self._round += 1
        self._layout = [(array.nbytes, array.dtype) for array in index]
        with self._files.open_output_stream(self._path(), compression=None) as file:
            for array in index:
                file.write(array)

    def take(self) -> BwtIndex:
        """Read the latest round's index and delete its spill file."""
        with self._files.open_input_stream(self._path(), compression=None) as file:
            index = BwtIndex(
                *(
                    np.frombuffer(file.read_buffer(nbytes), dtype)
                    for nbytes, dtype in self._layout
                )
            )
        self._files.delete_file(self._path())
        return index

    def _path(self) -> str:
        return f"{self._folder}/round-{self._round}"


@contextmanager
def round_files(parent: str) -> Iterator[IndexSpillStore]:
    """Yield a spill store in a temporary directory under the URI ``parent``.

    The directory is unique, so task attempts never share files.
    """
    filesystem, root = fs.FileSystem.from_uri(quote(parent, safe=":/@"))
    folder = f"{root}/{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    try:
        yield IndexSpillStore(filesystem, folder)
    finally:
        filesystem.delete_dir(folder)


def build_index(
    content: np.ndarray, offsets: np.ndarray, store: IndexSpillStore
) -> BwtIndex:
    """Build the index of the strings delimited by ``offsets`` in the symbol array ``content``."""
    lengths = np.diff(offsets)
    num_strings = len(lengths)
    max_length = int(lengths.max())
    symbol_type = np.min_scalar_type(int(content.max(initial=0)) + 1)
    symbols = np.insert(content.astype(symbol_type) + 1, offsets[:-1], _SENTINEL)

    # For each active string, track its latest suffix's rank and the preceding symbol's position.
    ranks = np.arange(num_strings)
    cursors = offsets[1:] + ranks
    store.write(
        BwtIndex(
            symbols[cursors], np.zeros(num_strings, np.min_scalar_type(max_length))
        )
    )
    for _ in range(max_length):
        is_active = symbols[cursors] != _SENTINEL
        ranks = ranks[is_active]
        cursors = cursors[is_active]
        index = store.take()
        ranks, prev_lcp, next_lcp = _extend_suffixes(index, ranks, num_strings)
        order = np.argsort(ranks)
        ranks, cursors = ranks[order], cursors[order] - 1
        store.write(
            _insert_suffixes(
                index, ranks, symbols[cursors], prev_lcp[order], next_lcp[order]
            )
        )
    return store.take()


def longest_match_lengths(index: BwtIndex, offsets: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each byte.

    This is the larger of the suffix's LCPs with its two neighbours in sorted order.
    Suffix positions are recovered by following the LF mapping backwards from each string's end.
    """
    max_lcp = np.maximum(index.lcp, np.roll(index.lcp, -1))
    lf_mapping = np.empty(len(max_lcp), np.intp)
    lf_mapping[_argsort_symbols(index.bwt)] = np.arange(len(max_lcp))

    match_lengths = np.zeros(offsets[-1], max_lcp.dtype)
    ranks = np.arange(len(offsets) - 1)
    positions = offsets[1:]
    while (is_active := index.bwt[ranks] != _SENTINEL).any():
        ranks = lf_mapping[ranks[is_active]]
        positions = positions[is_active] - 1
        match_lengths[positions] = max_lcp[ranks]
    return match_lengths


def _argsort_symbols(symbols: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort ``symbols``."""
    return (
        np.sort(symbols.astype(np.int64) << 32 | np.arange(len(symbols))) & 0xFFFFFFFF
    )


def _extend_suffixes(
    index: BwtIndex, ranks: np.ndarray, num_strings: int
) -> tuple[np.ndarray, ...]:
    """Extend each suffix in ``ranks``, which must be ascending, by its preceding symbol.

    Returns the extended suffixes' ranks and their LCPs with their new neighbours. Those
    neighbours come from the nearest ranks with the same preceding symbol. Each LCP is one for
    that symbol, plus the minimum LCP over the range between the two ranks.
    """
    bwt, lcp = index
    symbol_order = _argsort_symbols(bwt)
    is_active = np.zeros(len(bwt), bool)
    is_active[ranks] = True
    positions = np.empty_like(ranks)
    positions[_argsort_symbols(bwt[ranks])] = np.flatnonzero(
        is_active.take(symbol_order)
    )

    def compute_lcp(neighbours: np.ndarray) -> np.ndarray:
        same_symbol = (bwt[neighbours] == bwt[ranks]) & (neighbours != ranks)
        lengths = np.zeros(len(ranks), lcp.dtype)
        bounds = np.stack([neighbours[same_symbol], ranks[same_symbol]])
        lengths[same_symbol] = 1 + _range_minima(
            lcp, bounds.min(axis=0) + 1, bounds.max(axis=0)
        )
        return lengths

    num_active = num_strings - (len(bwt) - np.count_nonzero(bwt))
    prev_ranks, next_ranks = (
        symbol_order.take(positions + step, mode="clip") for step in (-1, 1)
    )
    return positions + num_active, compute_lcp(prev_ranks), compute_lcp(next_ranks)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values`` over each inclusive range.

    Ranges are processed in reverse so that ``reduceat`` does not also reduce the gaps between them.
    """
    bounds = np.column_stack([starts, ends])[::-1].ravel()
    return np.minimum(np.minimum.reduceat(values, bounds)[::2][::-1], values[ends])


def _insert_suffixes(
    index: BwtIndex,
    ranks: np.ndarray,
    symbols: np.ndarray,
    prev_lcp: np.ndarray,
    next_lcp: np.ndarray,
) -> BwtIndex:
    size = len(index.bwt) + len(ranks)
    is_existing = np.ones(size, bool)
    is_existing[ranks] = False
    bwt = np.empty(size, index.bwt.dtype)
    lcp = np.empty(size + 1, index.lcp.dtype)
    bwt[is_existing], lcp[:size][is_existing] = index
    bwt[ranks] = symbols
    lcp[ranks + 1] = next_lcp
    lcp[ranks] = prev_lcp
    return BwtIndex(bwt, lcp[:size])
