"""Word-level tokenization cache that avoids re-encoding the same word within a task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from siltworks.llm.arrays import to_list_array, pack_rows, unpack_rows

_MAX_CACHE_BYTES = 48 << 20


class CachedWordEncoder:
    """Encodes texts with a per-word cache, giving the same result as tokenizing each full text.

    ``find_boundaries`` returns the UTF-8 byte offsets that no token can span, and
    ``encode_words`` converts the strings between them into lists of token ids.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[pa.Array], pa.ListArray],
    ):
        self._find_cuts = find_boundaries
        self._encode_words = encode_words
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        content, offsets = unpack_rows(texts, np.uint8)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[offsets] = is_boundary[self._find_cuts(content)] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pack_rows(content, boundaries).dictionary_encode()
        token_ids = self._ids_of(words.dictionary.cast(pa.string())).take(words.indices)
        return to_list_array(
            token_ids.values,
            token_ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        token_ids = (
            pa.concat_arrays([self._ids, self._encode_words(new_words)])
            if len(new_words)
            else self._ids
        )
        if token_ids.nbytes + self._words.nbytes + new_words.nbytes <= _MAX_CACHE_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, new_words]),
                token_ids,
            )
        return token_ids.take(cache_indices)
