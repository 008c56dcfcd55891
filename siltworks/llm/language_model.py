"""Document scoring with a hidden Markov language model trained on the corpus itself.

Each state emits a *symbol*: either a frequent token or, for rarer tokens, a class derived from the
token's suffix. A token's probability within its class is based on its exact corpus count. Token
counts therefore form a distributed table that grows with the corpus and is joined to the documents,
while the model parameters sent to every task have a fixed size.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    octet_length,
    row_number,
)

from siltworks.llm import hmm
from siltworks.llm.arrays import (
    Batches,
    TokenizedTexts,
    sizes_to_offsets,
    pack_rows,
    slice_batches,
    split_words,
    unpack_rows,
)
from siltworks.llm.corpus import text_or_empty
from siltworks.llm.totals import sum_partition_vectors
from siltworks.llm.workspace import Workspace
from siltworks.operators.joins import lookup_join

# End-of-text token. Words never contain whitespace, so it cannot collide with one.
END = "\n"

_NUM_TOKEN_CLASSES = 1024
_LEAST_COUNT, _LONGEST_WORD = 5, 64
_BLOCK_BYTES = 16 << 20
_SYMBOL_BYTES = 1 << 20
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double"
)


class _SymbolTotals(NamedTuple):
    """Total and distinct training token counts per symbol."""

    tokens: np.ndarray
    distinct: np.ndarray


def score_documents(
    documents: DataFrame,
    held_out: Column | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    states: int = 8,
    frequent_tokens: int = 16_384,
    iterations: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Train on the rows that are not ``held_out``, and score every row.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token.
    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``,
    ``base_score`` (add-one smoothed unigram log10 probability), ``score`` (HMM log10 probability)
    and ``perplexity``. To score new texts, add them as held-out rows.

    Null or blank texts contain only the end token, and long texts are scored without segmentation.
    A null ``held_out`` is treated as false. Ids are passed through, and duplicate rows are each
    counted and returned. Without training rows all tokens are unknown. Empty input returns no rows.
    """
    texts = documents.select(
        col(id_column).cast("long").alias("doc_id"),
        coalesce(lit(held_out), lit(False)).alias("held_out"),
        text_or_empty(text_column).alias("text"),
    )
    blocks = _assign_blocks(texts).groupBy("block")
    with Workspace(documents.sparkSession, "language-model") as workspace:
        block_counts = workspace.stage(
            blocks.applyInArrow(
                _count_block_tokens, "block int, token string, uses long"
            )
        )
        counts = workspace.stage(
            block_counts.groupBy("token").agg(F.sum("uses").alias("count"))
        )
        vocabulary = workspace.stage(_assign_symbols(counts, frequent_tokens))
        totals = _compute_symbol_totals(vocabulary)

        block_vocabularies = lookup_join(
            block_counts.drop("uses"), vocabulary, "token", "inner"
        ).groupBy("block")
        sequences = workspace.keep(
            blocks.cogroup(block_vocabularies).applyInArrow(
                lambda block, block_vocabulary: _encode_block(
                    block, block_vocabulary, totals
                ),
                f"{_SCORES_SCHEMA}, within_classes double, symbols binary",
            )
        )
    model = _train_hmm(
        sequences.filter("NOT held_out"), totals, states, iterations, seed
    )
    scored = sequences.mapInArrow(
        partial(_score_batches, model=model), f"{_SCORES_SCHEMA}, score double"
    )
    return scored.selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        f"{totals.tokens.sum()}L AS train_tokens",
        "base_score",
        "score",
        "pow(10, -score / n_tokens) AS perplexity",
    )


def _assign_blocks(texts: DataFrame) -> DataFrame:
    """Hash-partition texts into bounded-size blocks. Each token count is looked up once per block."""
    total_bytes = texts.agg(F.sum(octet_length("text") + 64)).first()[0] or 0
    num_blocks = max(
        math.ceil(total_bytes / _BLOCK_BYTES),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    return texts.selectExpr(
        "*", f"int(pmod(xxhash64(doc_id, text), {num_blocks})) AS block"
    )


def _tokenize_block(block: pa.Table) -> TokenizedTexts:
    words = split_words(pc.ascii_lower(block["text"]).combine_chunks())
    row_indices = np.arange(len(block))
    end_offsets = np.searchsorted(words.rows, row_indices, side="right")
    return TokenizedTexts(
        pa.concat_arrays([words.vocabulary, pa.array([END], words.vocabulary.type)]),
        np.insert(words.ids, end_offsets, len(words.vocabulary)),
        np.insert(words.rows, end_offsets, row_indices),
    )


def _count_block_tokens(block: pa.Table) -> pa.Table:
    tokens = _tokenize_block(block)
    training_mask = ~block["held_out"].to_numpy()[tokens.rows]
    counts = np.bincount(tokens.ids[training_mask], minlength=len(tokens.vocabulary))
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(counts)),
            "token": tokens.vocabulary,
            "uses": counts,
        }
    )


def _assign_symbols(counts: DataFrame, frequent_tokens: int) -> DataFrame:
    """Map tokens to symbols, broadcasting at most ``frequent_tokens`` tokens of bounded length."""
    by_count = [desc("count"), "token"]
    top_tokens = (
        counts.filter(f"count >= {_LEAST_COUNT} AND length(token) <= {_LONGEST_WORD}")
        .orderBy(*by_count)
        .limit(frequent_tokens)
        .select("token", row_number().over(Window.orderBy(*by_count)).alias("rank"))
    )
    return counts.join(broadcast(top_tokens), "token", "left").selectExpr(
        "token",
        "count",
        f"coalesce({_NUM_TOKEN_CLASSES} + rank - 1, pmod(hash(right(token, 3)), {_NUM_TOKEN_CLASSES})) AS symbol",
    )


def _compute_symbol_totals(vocabulary: DataFrame) -> _SymbolTotals:
    symbol_counts = vocabulary.groupBy("symbol").agg(
        F.sum("count"), count_if(col("count") > 0)
    )
    symbols, *columns = (
        column.to_numpy() for column in symbol_counts.toArrow().columns
    )
    totals = np.zeros((2, symbols.max(initial=_NUM_TOKEN_CLASSES - 1) + 1), np.int64)
    totals[:, symbols] = columns
    return _SymbolTotals(*totals)


def _encode_block(
    block: pa.Table, block_vocabulary: pa.Table, totals: _SymbolTotals
) -> pa.Table:
    """Encode each text as symbols and compute the score terms that do not depend on HMM states."""
    tokens = _tokenize_block(block)
    entries = block_vocabulary.take(
        pc.index_in(tokens.vocabulary, block_vocabulary["token"].combine_chunks())
    )
    counts = entries["count"].to_numpy()
    symbols = entries["symbol"].to_numpy()

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(tokens.rows, values[tokens.ids])

    # Apply add-one smoothing, reserving one pseudocount per class for unseen tokens.
    smoothed_totals = totals.tokens + totals.distinct
    class_totals = smoothed_totals[symbols] + (symbols < _NUM_TOKEN_CLASSES)
    lengths = np.bincount(tokens.rows)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "held_out": block["held_out"],
            "n_tokens": lengths,
            "n_known": sum_per_text(counts > 0).astype(np.int64),
            "base_score": sum_per_text(
                np.log10((counts + 1) / (smoothed_totals.sum() + 1))
            ),
            "within_classes": sum_per_text(np.log10((counts + 1) / class_totals)),
            "symbols": pack_rows(
                symbols.astype(np.int32)[tokens.ids], sizes_to_offsets(lengths)
            ),
        }
    )


def _train_hmm(
    sequences: DataFrame, totals: _SymbolTotals, states: int, iterations: int, seed: int
) -> hmm.Hmm:
    """Train with Baum-Welch, summing per-partition expected counts in each iteration."""
    frequencies = (totals.tokens + 1) / (totals.tokens + 1).sum()
    model = hmm.initialize_model(frequencies, states, seed)
    for _ in range(iterations):
        counts = sum_partition_vectors(
            sequences.select("symbols"),
            model.as_vector().size,
            partial(_sum_expected_counts, model=model),
        )
        model = hmm.reestimate_model(hmm.Hmm.from_vector(counts, states), frequencies)
    return model


def _sum_expected_counts(batches: Batches, model: hmm.Hmm) -> np.ndarray:
    return sum(
        hmm.expected_counts(model, *unpack_rows(batch["symbols"], np.int32)).as_vector()
        for batch in slice_batches(batches, "symbols", _SYMBOL_BYTES)
    )


def _score_batches(batches: Batches, model: hmm.Hmm) -> Batches:
    for batch in slice_batches(batches, "symbols", 2 * _SYMBOL_BYTES):
        symbol_scores = hmm.log10_likelihoods(
            model, *unpack_rows(batch["symbols"], np.int32)
        )
        score = pa.array(symbol_scores + batch["within_classes"].to_numpy())
        yield batch.drop_columns(["within_classes", "symbols"]).append_column(
            "score", score
        )
