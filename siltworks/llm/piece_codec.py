"""SentencePiece encoding and decoding, with long documents distributed across tasks.

A long document is split into fixed-size chunks, even mid-word. The *state* at a chunk boundary is
the piece covering the preceding character and its *reach*, the number of characters it extends past
the boundary. Each chunk yields a max-plus transfer matrix from its entry states to its exit states.
Multiplying a document's matrices by tree reduction gives the state at every boundary on the best
path. Each chunk then backtracks its part of that path using only its own boundary states.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    count,
    flatten,
    length,
    sort_array,
    struct,
)

from siltworks.llm.arrays import SLICE_BYTES, Batches, portions, slice_batches
from siltworks.llm.corpus import KEY_TYPE, select_keyed_texts
from siltworks.llm.piece_model import PieceModel
from siltworks.llm.word_memo import CachedWordEncoder

# (number of characters the piece extends past the boundary, piece id)
State = tuple[int, int]

# A lattice uses on the order of a hundred bytes per uncached character.
_LATTICE_BYTES = 1 << 20
_CHUNK_KEY_SCHEMA = f"doc_key {KEY_TYPE}, chunk int"
_MATRIX_TYPE = "array<struct<entry: array<int>, exit: array<int>, score: double>>"


class TransferMatrix(NamedTuple):
    """A sparse max-plus matrix. Products also store their factors and best intermediate states."""

    scores: dict[State, dict[State, float]]
    middles: dict[tuple[State, State], State] | None = None
    factors: tuple[TransferMatrix, TransferMatrix] | None = None

    def then(self, other: TransferMatrix) -> TransferMatrix:
        """Return the max-plus product with ``other``. The operation is associative."""
        scores = {entry_state: {} for entry_state in self.scores}
        mid_states = {}
        for entry_state, row in self.scores.items():
            for mid_state, left_score in row.items():
                for exit_state, right_score in other.scores.get(mid_state, {}).items():
                    if left_score + right_score > scores[entry_state].get(
                        exit_state, -np.inf
                    ):
                        (
                            scores[entry_state][exit_state],
                            mid_states[entry_state, exit_state],
                        ) = (left_score + right_score, mid_state)
        return TransferMatrix(scores, mid_states, (self, other))

    def path(self, entry_state: State, exit_state: State) -> list[State]:
        """Return the state after each chunk on the best path between the given states."""
        if not self.factors:
            return [exit_state]
        mid_state = self.middles[entry_state, exit_state]
        return self.factors[0].path(entry_state, mid_state) + self.factors[1].path(
            mid_state, exit_state
        )


def product(matrices: list[TransferMatrix]) -> TransferMatrix:
    """Multiply adjacent matrices pairwise until one remains."""
    while len(matrices) > 1:
        unpaired = matrices[len(matrices) // 2 * 2 :]
        matrices = [a.then(b) for a, b in zip(matrices[::2], matrices[1::2])] + unpaired
    return matrices[0]


def encode_documents(
    documents: DataFrame,
    model: PieceModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_chars: int = 16_384,
) -> DataFrame:
    """Encode each row, returning ``doc_id``, ``doc_key`` and ``ids`` without BOS or EOS tokens.

    The token ids do not depend on ``chunk_chars``. Text up to that length is encoded as a single
    chunk without a shuffle. Out-of-vocabulary characters use byte fallback if the model supports
    it, and otherwise map to one unknown piece each.

    Null or empty text yields no token ids. Rows with null document ids and duplicate rows are
    preserved. Empty input returns no rows.
    """
    if chunk_chars < model.longest:
        raise ValueError(
            f"a chunk must hold the longest piece, of {model.longest} characters"
        )
    texts_df = select_keyed_texts(documents, id_column, text_column).select(
        "doc_key", "text"
    )
    needs_chunking = length("text") > chunk_chars
    single_chunk_df = texts_df.filter(~needs_chunking).mapInArrow(
        partial(_encode_batches, model=model, normalised=False),
        f"doc_key {KEY_TYPE}, ids array<int>",
    )
    encoded_df = single_chunk_df.unionByName(
        _encode_in_chunks(texts_df.filter(needs_chunking), model, chunk_chars)
    )
    return encoded_df.select("doc_key.doc_id", "doc_key", "ids")


def decoded(ids: Column | str, model: PieceModel) -> Column:
    """Decode a column of token ids to text. A lossless model reproduces the original text.

    As in SentencePiece, the space marker decodes to a space. Control ids produce no text, invalid
    UTF-8 bytes become U+FFFD, and a null list decodes to an empty string.
    """

    def decode(id_lists: pa.Array) -> pa.Array:
        batch_slices = portions(
            id_lists.value_lengths().fill_null(0).to_numpy(), SLICE_BYTES // 4
        )
        return pa.concat_arrays(
            [model.decode(id_lists[batch_slice]) for batch_slice in batch_slices]
        )

    return arrow_udf(decode, "string")(ids)


def _encode_in_chunks(
    texts_df: DataFrame, model: PieceModel, chunk_chars: int
) -> DataFrame:
    raw_chunks_df = texts_df.mapInArrow(
        partial(_split_into_chunks, model=model, chunk_chars=chunk_chars),
        f"{_CHUNK_KEY_SCHEMA}, before string, text string, size int",
    )
    chunks_df = raw_chunks_df.groupBy("doc_key", "chunk").agg(
        *(F.max(name).alias(name) for name in ("before", "text", "size")),
        count("*").alias("repeats"),
    )
    matrices_df = chunks_df.mapInArrow(
        partial(_compute_transfer_matrices, model=model),
        f"{_CHUNK_KEY_SCHEMA}, matrix {_MATRIX_TYPE}",
    )
    boundaries_df = matrices_df.groupBy(
        "doc_key.doc_id", "doc_key.text_hash"
    ).applyInArrow(
        _resolve_chunk_boundaries, f"{_CHUNK_KEY_SCHEMA}, reach_in int, reach_out int"
    )
    aligned_chunks_df = chunks_df.join(
        boundaries_df, ["doc_key", "chunk"], "left"
    ).selectExpr(
        "doc_key",
        "chunk",
        "repeats",
        "substr(text, reach_in + 1, size + reach_out - reach_in) text",
    )
    encoded_chunks_df = aligned_chunks_df.mapInArrow(
        partial(_encode_batches, model=model, normalised=True),
        f"{_CHUNK_KEY_SCHEMA}, repeats long, ids array<int>",
    )
    ordered_ids = flatten(sort_array(collect_list(struct("chunk", "ids")))["ids"])
    encoded_docs_df = (
        encoded_chunks_df.repartition("doc_key")
        .groupBy("doc_key", "repeats")
        .agg(ordered_ids.alias("ids"))
    )
    return encoded_docs_df.selectExpr("*", "explode(sequence(1L, repeats))").select(
        "doc_key", "ids"
    )


def _encode_batches(batches: Batches, model: PieceModel, normalised: bool) -> Batches:
    encoder = CachedWordEncoder(model.find_cuts, model.encode_words)
    for batch in slice_batches(batches, "text", _LATTICE_BYTES):
        ids = encoder.encode(
            batch["text"] if normalised else model.normalise(batch["text"])
        )
        yield batch.drop_columns("text").append_column("ids", ids)


def _split_into_chunks(
    batches: Batches, model: PieceModel, chunk_chars: int
) -> Batches:
    """Yield chunks of ``size`` characters, with enough context on each side for the longest piece."""
    for batch in slice_batches(batches, "text"):
        for key, text in zip(
            batch["doc_key"], model.normalise(batch["text"]).to_pylist()
        ):
            starts = range(0, max(len(text), 1), chunk_chars)
            yield pa.record_batch(
                {
                    "doc_key": pa.repeat(key, len(starts)),
                    "chunk": pa.array(range(len(starts)), pa.int32()),
                    "before": [
                        text[max(start - model.longest, 0) : start] for start in starts
                    ],
                    "text": [
                        text[start : start + chunk_chars + model.longest - 1]
                        for start in starts
                    ],
                    "size": pa.array(
                        [min(chunk_chars, len(text) - start) for start in starts],
                        pa.int32(),
                    ),
                }
            )


def _compute_transfer_matrices(batches: Batches, model: PieceModel) -> Batches:
    """Compute each chunk's best score for every pair of entry and exit states."""
    state_type = pa.list_(pa.int32())
    matrix_type = pa.list_(
        pa.struct({"entry": state_type, "exit": state_type, "score": pa.float64()})
    )
    for batch in slice_batches(batches, "text"):
        left_contexts, texts, sizes = (
            batch[name].to_pylist() for name in ("before", "text", "size")
        )
        texts, sizes = zip(*map(partial(_drop_inner_words, model), texts, sizes))
        boundary_texts = pa.array(
            [
                context + text[: model.longest]
                for context, text in zip(left_contexts, texts)
            ]
        )
        rows, reaches, pieces = model.pieces_across(
            boundary_texts, np.array([*map(len, left_contexts)])
        )
        limits = np.array(sizes)[rows] - reaches
        matrices = [[] for _ in texts]
        for batch_slice in portions(limits, _LATTICE_BYTES // model.longest):
            suffixes = pa.array(
                [
                    texts[row][reach:]
                    for row, reach in zip(rows[batch_slice], reaches[batch_slice])
                ]
            )
            _, starts, stops, best_scores, last_pieces = model.sweep(
                suffixes, pieces[batch_slice], limits[batch_slice]
            )
            entry_states = zip(reaches[batch_slice], pieces[batch_slice])
            for row, entry_state, chunk_end, stop in zip(
                rows[batch_slice], entry_states, starts + limits[batch_slice], stops
            ):
                matrices[row] += [
                    {
                        "entry": entry_state,
                        "exit": (pos - chunk_end, last_pieces[pos]),
                        "score": best_scores[pos],
                    }
                    for pos in range(chunk_end, stop + 1)
                    if best_scores[pos] > -np.inf
                ]
        yield batch.select(["doc_key", "chunk"]).append_column(
            "matrix", pa.array(matrices, matrix_type)
        )


def _drop_inner_words(model: PieceModel, text: str, size: int) -> tuple[str, int]:
    """Drop a chunk's interior words and return its new text and size.

    All paths converge at word boundaries, so interior words add the same score to every matrix
    entry and cannot affect the choice of boundary states.
    """
    chunk_bytes = text[:size].encode()
    word_starts = model.word_starts(np.frombuffer(chunk_bytes, np.uint8))
    if not len(word_starts := word_starts[word_starts > 0]):
        return text, size
    outer_text = (
        chunk_bytes[: word_starts[0]] + chunk_bytes[word_starts[-1] :]
    ).decode()
    return outer_text + text[size:], len(outer_text)


def _resolve_chunk_boundaries(chunks: pa.Table) -> pa.Table:
    """Return the reach at each chunk's start and end along one document's best path."""
    chunks, matrices = chunks.sort_by("chunk"), []
    for transitions in chunks["matrix"].to_pylist():
        scores: dict[State, dict[State, float]] = {}
        for transition in transitions:
            scores.setdefault(tuple(transition["entry"]), {})[
                tuple(transition["exit"])
            ] = transition["score"]
        matrices.append(TransferMatrix(scores))
    doc_matrix = product(matrices)
    ((entry_state, exit_scores),) = doc_matrix.scores.items()
    states = [
        entry_state,
        *doc_matrix.path(entry_state, max(exit_scores, key=exit_scores.get)),
    ]
    reaches = pa.array([reach for reach, _ in states], pa.int32())
    return pa.table(
        [chunks["doc_key"], chunks["chunk"], reaches[:-1], reaches[1:]],
        ["doc_key", "chunk", "reach_in", "reach_out"],
    )
