"""Arrow and NumPy helpers for code that runs on executors."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

# Bytes of text per vectorized step. Intermediate arrays use roughly 20 times as much memory.
SLICE_BYTES = 1 << 20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in input order: each word's ``vocabulary`` index and source row."""

    vocabulary: pa.Array
    ids: np.ndarray
    rows: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    rows = np.repeat(np.arange(len(texts)), word_lists.value_lengths().to_numpy())
    non_empty = pc.binary_length(words).to_numpy() > 0
    if not non_empty.all():
        words = words.filter(non_empty)
        rows = rows[non_empty]
    encoded = words.dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), rows)


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert each text to a Python ``bytes`` object."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def portions(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Split items into contiguous slices, each with a total size of about ``budget``."""
    starts = find_run_starts(np.cumsum(sizes, dtype=np.int64) // budget)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def slice_batches(batches: Batches, column: str, budget: int = SLICE_BYTES) -> Batches:
    """Split batches at row boundaries into slices of about ``budget`` bytes of ``column``."""
    for batch in batches:
        for row_slice in portions(pc.binary_length(batch[column]).to_numpy(), budget):
            yield batch[row_slice]
        release_memory()


def release_memory() -> None:
    """Release unused memory to the OS, since Python workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def align_batches_to_groups(batches: Batches, column: str) -> Batches:
    """Rebatch rows sorted by an integer key column so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_group_start = int(find_run_starts(batch[column].to_numpy())[-1])
        pending = [batch[last_group_start:]]
        if last_group_start:
            yield batch[:last_group_start]
    yield from pending


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given a ragged array's row sizes, return each element's row index and position in its row."""
    row_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        row_indices,
        np.arange(len(row_indices)) - sizes_to_offsets(sizes)[row_indices],
    )


def pack_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the bytes of ``values`` into a binary column, with rows delimited by ``offsets``."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(byte_offsets) - 1, [None, byte_offsets.buffers()[1], data]
    )


def unpack_rows(
    column: pa.Array, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Extract the values and offsets of a binary or string column; the inverse of ``pack_rows``."""
    column = column.cast(pa.large_binary())
    _, byte_offsets, data = column.buffers()
    offsets = np.frombuffer(byte_offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from ``values``, with rows delimited by ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers uniformly with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
