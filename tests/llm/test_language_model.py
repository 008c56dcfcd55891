"""Tests for HMM recursions against brute-force path sums, and scores against unigram counts."""

import itertools
import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from siltworks.llm import hmm
from siltworks.llm.jobs import language_model_scores
from siltworks.llm.language_model import score_documents
from tests.compare import assert_same_rows
from tests.llm.samples import EDGE_CASE_ROWS, generate_text, sample_rows, split_words

RNG = np.random.default_rng(0)
MODEL = hmm.Hmm(
    RNG.dirichlet([1] * 3, 2), RNG.dirichlet([1] * 3, 3), RNG.dirichlet([1] * 4, 3).T
)
SEQUENCES = [[2], [0, 1, 3, 3, 2], [1, 1], [3, 0, 2, 1, 0]]
FLAT_SEQUENCES = np.concatenate(SEQUENCES), np.cumsum([0, *map(len, SEQUENCES)])


def enumerate_weighted_paths(symbols):
    for path in itertools.product(range(3), repeat=len(symbols)):
        transition_prob = (
            MODEL.transition[path[:-1], path[1:]].prod() if len(path) > 1 else 1
        )
        yield path, MODEL.start[0, path[0]] * transition_prob * MODEL.emission[
            symbols, path
        ].prod()


def test_forward_algorithm_matches_brute_force():
    expected = [
        math.log10(sum(p for _, p in enumerate_weighted_paths(symbols)))
        for symbols in SEQUENCES
    ]
    assert hmm.log10_likelihoods(MODEL, *FLAT_SEQUENCES) == pytest.approx(
        expected, rel=1e-12
    )


def test_expected_counts_match_brute_force():
    expected = hmm.Hmm(*map(np.zeros_like, MODEL))
    for symbols in SEQUENCES:
        paths = list(enumerate_weighted_paths(symbols))
        likelihood = sum(p for _, p in paths)
        for path, p in paths:
            expected.start[0, path[0]] += p / likelihood
            np.add.at(expected.emission, (symbols, path), p / likelihood)
            for transition in itertools.pairwise(path):
                expected.transition[transition] += p / likelihood
    assert hmm.expected_counts(MODEL, *FLAT_SEQUENCES).as_vector() == pytest.approx(
        expected.as_vector()
    )


def test_long_sequence_does_not_underflow_or_lose_counts():
    symbols = np.random.default_rng(1).integers(0, 4, 5000)
    offsets = np.array([0, 5000])
    log_alpha = np.log(MODEL.start[0] * MODEL.emission[symbols[0]])
    for symbol in symbols[1:]:
        log_alpha = np.logaddexp.reduce(
            log_alpha[:, None] + np.log(MODEL.transition * MODEL.emission[symbol])
        )
    expected = np.logaddexp.reduce(log_alpha) / math.log(10)
    assert hmm.log10_likelihoods(MODEL, symbols, offsets) == pytest.approx(
        [expected], rel=1e-10
    )
    emission_counts = hmm.expected_counts(MODEL, symbols, offsets).emission.sum(axis=1)
    assert emission_counts == pytest.approx(np.bincount(symbols))


def test_baseline_matches_unigram_reference_and_hmm_scores_higher(
    spark, corpus_dir, sample_dir
):
    rows = sample_rows(sample_dir) + EDGE_CASE_ROWS
    tokenized_docs = [
        (
            i,
            i is not None and zlib.crc32(str(i).encode()) % 7 == 2,
            [*split_words(text), None],
        )
        for i, text in rows
    ]
    counts = Counter(
        token
        for _, held_out, tokens in tokenized_docs
        if not held_out
        for token in tokens
    )
    total = counts.total()
    expected = [
        (i, held_out, len(tokens), sum(token in counts for token in tokens), total)
        + (
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for i, held_out, tokens in tokenized_docs
    ]
    scores = language_model_scores(spark, corpus_dir(rows)).collect()
    assert_same_rows([row[:6] for row in scores], expected)
    assert all(-math.inf < row.score < 0 for row in scores)
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0


def test_hmm_penalizes_frequent_language_switching(documents):
    syllables_a = "ka lo mi".split()
    syllables_b = "zu pe wo".split()
    rows = [
        (i, generate_text(i, 300, syllables_a if i % 2 else syllables_b))
        for i in range(60)
    ]
    words_a = generate_text(100, 50, syllables_a).split()
    words_b = generate_text(101, 50, syllables_b).split()
    rows += [
        (-1, " ".join(words_a + words_b)),
        (-2, " ".join(itertools.chain(*zip(words_a, words_b)))),
    ]
    scores = score_documents(documents(rows), col("doc_id") < 0, states=3).collect()
    concatenated, interleaved = (
        next(row for row in scores if row.doc_id == i) for i in (-1, -2)
    )
    assert concatenated.base_score == pytest.approx(interleaved.base_score)
    assert concatenated.score > interleaved.score + 10


def test_all_tokens_are_unknown_without_training_data(documents):
    scores_df = score_documents(
        documents([(1, "a b"), (2, None)]), lit(True), iterations=1
    )
    counts_df = scores_df.filter("score < 0").select(
        "n_tokens", "n_known", "train_tokens", "base_score"
    )
    assert_same_rows(counts_df, [(3, 0, 0, 0.0), (1, 0, 0, 0.0)])


def test_empty_input_returns_no_rows(spark, corpus_dir):
    assert language_model_scores(spark, corpus_dir([])).collect() == []
