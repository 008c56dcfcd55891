"""Word, line and character statistics used by the text quality rules."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

from siltworks.llm.arrays import (
    SLICE_BYTES,
    portions,
    ragged_indices,
    release_memory,
    split_words,
    unpack_rows,
)

# Characters that are rare in prose and common in markup, tables and spam.
SYMBOLS = "#*$%&|<>"
PUNCTUATION_MARKS = "".join(char for char in string.punctuation if char not in SYMBOLS)
WHITESPACE = " \t\n\v\f\r"

# Minimum length of a repeated passage, in words. Must be a power of two.
REPEAT_WINDOW_WORDS = 8

STATISTICS = (
    "n_words",
    "n_distinct_words",
    "word_chars",
    "n_symbols",
    "n_marks",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


def text_statistics(text: Column) -> Column:
    """Return a struct of exact ``STATISTICS`` over the full text, all zero for null or blank text.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines
    that duplicate an earlier line; ``n_repeat_words`` counts words covered by a repeated 8-gram.
    """
    fields = ", ".join(f"{name}: long" for name in STATISTICS)
    return arrow_udf(_compute_statistics, f"struct<{fields}>")(coalesce(text, lit("")))


def _compute_statistics(texts: pa.Array) -> pa.Array:
    counts = np.zeros((len(STATISTICS), len(texts)), np.int64)
    for chunk in portions(pc.binary_length(texts).to_numpy(), SLICE_BYTES):
        chunk_counts = _compute_counts(texts[chunk])
        counts[:, chunk] = [chunk_counts[name] for name in STATISTICS]
    release_memory()
    return pa.StructArray.from_arrays(list(counts), STATISTICS)


def _compute_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    content, offsets = unpack_rows(texts, np.uint8)

    def count_chars(chars: str) -> np.ndarray:
        lookup = np.zeros(256, bool)
        lookup[list(chars.encode())] = True
        return np.diff(np.searchsorted(np.flatnonzero(lookup[content]), offsets))

    def count_per_text(row_ids: np.ndarray) -> np.ndarray:
        return np.bincount(row_ids, minlength=len(texts))

    words = split_words(texts)
    row_word_pairs = pa.array(words.rows << 32 | words.ids).dictionary_encode()
    is_repeated = _repeated_window_mask(row_word_pairs.indices.to_numpy())

    lines = pc.split_pattern(texts, "\n")
    row_ids, _ = ragged_indices(lines.value_lengths().to_numpy())
    is_nonblank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.flatten())).to_numpy() > 0
    )
    line_keys = (
        row_ids << 32 | lines.flatten().dictionary_encode().indices.to_numpy()
    )[is_nonblank]
    return {
        "n_words": count_per_text(words.rows),
        "n_distinct_words": count_per_text(row_word_pairs.dictionary.to_numpy() >> 32),
        "word_chars": pc.utf8_length(texts).to_numpy() - count_chars(WHITESPACE),
        "n_symbols": count_chars(SYMBOLS),
        "n_marks": count_chars(PUNCTUATION_MARKS),
        "n_capitals": count_chars(string.ascii_uppercase),
        "n_lines": count_per_text(line_keys >> 32),
        "n_dup_lines": count_per_text(line_keys >> 32)
        - count_per_text(np.unique(line_keys) >> 32),
        "n_repeat_words": count_per_text(words.rows[is_repeated]),
    }


def _repeated_window_mask(word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a repeated window. Texts must not share ``word_ids``.

    Windows get collision-free ids by dictionary-encoding pairs of half-width windows. A window
    spanning two texts contains a unique pair of adjacent ids, so it never counts as repeated.
    """
    window_ids, width = word_ids, 1
    while width < REPEAT_WINDOW_WORDS:
        pairs = window_ids[:-width].astype(np.int64) << 32 | window_ids[width:]
        window_ids = pa.array(pairs).dictionary_encode().indices.to_numpy()
        width = 2 * width
    starts = np.flatnonzero(np.bincount(window_ids)[window_ids] > 1)
    mask = np.zeros(len(word_ids), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        mask[starts + offset] = True
    return mask
