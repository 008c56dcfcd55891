"""Test the BWT index against a naive suffix sort, and substring dedup against brute force."""

import hashlib
import os
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from siltworks.llm import bwt
from siltworks.llm.jobs import repeated_passages
from siltworks.llm.substring_dedup import remove_repeated_passages
from tests.compare import assert_same_rows
from tests.llm.samples import EDGE_CASE_ROWS, generate_text, sample_rows


def reference_dedup(rows, size):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    windows = [
        [hash(t[pos : pos + size]) for pos in range(len(t) - size + 1)]
        for _, t in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, text), doc_windows in zip(texts, windows):
        removed = np.zeros(len(text), bool)
        for pos in (
            pos for pos, window in enumerate(doc_windows) if counts[window] > 1
        ):
            removed[pos : pos + size] = True
        spans = (
            np.flatnonzero(np.diff(removed, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield doc_id, len(text), [*map(tuple, spans)], np.frombuffer(text, "u1")[
            ~removed
        ].tobytes()


@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"\x00\xffxyz"])
def test_index_matches_naive_suffix_sort(tmp_path, alphabet):
    rng = random.Random(1)
    strings = [
        bytes(rng.choices(alphabet, k=size)) for size in (9, 0, 300, 1, 40, 40)
    ] * 2
    content = np.frombuffer(b"".join(strings), "u1")
    offsets = np.cumsum([0, *map(len, strings)])
    with bwt.round_files(tmp_path.as_uri()) as files:
        index = bwt.build_index(content, offsets, files)

    suffixes = sorted(
        (s[pos:], n, pos) for n, s in enumerate(strings) for pos in range(len(s) + 1)
    )
    lcp = [
        0,
        *(len(os.path.commonprefix([a[0], b[0]])) for a, b in pairwise(suffixes)),
        0,
    ]
    assert index.bwt.tolist() == [
        strings[n][pos - 1] + 1 if pos else 0 for _, n, pos in suffixes
    ]
    assert index.lcp.tolist() == lcp[:-1]
    matches = sorted(
        (*s[1:], max(lcp[r : r + 2])) for r, s in enumerate(suffixes) if s[0]
    )
    assert bwt.longest_match_lengths(index, offsets).tolist() == [
        match[2] for match in matches
    ]
    assert not any(tmp_path.iterdir())


def test_report_matches_brute_force(spark, corpus_dir, sample_dir):
    passage = generate_text(1, 300).encode("ascii", "ignore").decode()
    edge_cases = [
        *(f"{marker}{passage[:400]}{marker}" for marker in "12"),
        *(f"{marker}{passage[500:899]}{marker}" for marker in "34"),
        passage[1000:1300],
        passage[1300:1600],
        passage[1000:1600],
        "q" * 400,
        "r" * 401,
        *("é" * 200 + suffix for suffix in "àá"),
    ]
    rows = sample_rows(sample_dir) + EDGE_CASE_ROWS + list(enumerate(edge_cases, 3000))
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in reference_dedup(rows, 400)
    ]
    assert_same_rows(repeated_passages(spark, corpus_dir(rows)), expected)


def test_removal_threshold_counts_bytes_not_words(spark, corpus_dir):
    # The words are synthetic. A 60-word passage is 359, 419 or 479 bytes long.
    rng = random.Random(6)

    def make_passage(word_len):
        return " ".join(
            "".join(rng.choices("abcdefghij", k=word_len)) for _ in range(60)
        )

    shared = [make_passage(word_len) for word_len in (5, 6, 7) * 10]
    cases = [
        (f"{m}{text}{m}", len(text) * (len(text) >= 400))
        for text in shared
        for m in "12"
    ]
    cases += [(make_passage(word_len), 0) for word_len in (5, 6, 7) * 10]
    report = repeated_passages(
        spark, corpus_dir([(n, text) for n, (text, _) in enumerate(cases)])
    )
    assert_same_rows(
        report.select("doc_id", "n_bytes", "n_removed"),
        [(n, len(text), removed) for n, (text, removed) in enumerate(cases)],
    )


@pytest.mark.parametrize("size, max_variants", [(1, 512), (14, 512), (40, 2)])
def test_handles_short_windows_periodic_texts_and_skewed_anchors(
    documents, size, max_variants
):
    rng = random.Random(size)
    texts = ["".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(60)]
    texts += [
        f"{generate_text(i, 8)} {generate_text(0, 9)} {generate_text(100 + i, 8)}"
        for i in range(1, 40)
    ]
    texts += [
        (generate_text(i, 30)[: i - 200] * 60)[: size + i % 23] for i in range(203, 260)
    ]
    rows = list(enumerate(texts))
    deduped_df = remove_repeated_passages(
        documents(rows), min_bytes=size, max_variants=max_variants
    )
    assert_same_rows(deduped_df, reference_dedup(rows, size))


def test_empty_input_returns_no_rows(spark, corpus_dir):
    assert repeated_passages(spark, corpus_dir([])).collect() == []
