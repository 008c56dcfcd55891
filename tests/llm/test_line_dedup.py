"""Tests for line deduplication against a brute-force pairwise Jaccard comparison."""

import random
from fractions import Fraction

import pytest

from siltworks.llm.jobs import deduplicated_lines
from siltworks.llm.line_dedup import remove_similar_lines
from tests.compare import assert_same_rows
from tests.llm.samples import EDGE_CASE_ROWS, sample_rows, split_words


def reference_dedup(rows, threshold=0.8):
    min_jaccard = Fraction(str(threshold))
    seen_word_sets = []
    results = {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        lines, removed_indices = (text or "").split("\n"), []
        for i, line in enumerate(lines):
            if words := set(split_words(line)):
                overlaps = (
                    (len(words & other), len(words) + len(other))
                    for other in seen_word_sets
                )
                if any(
                    n * min_jaccard.denominator
                    >= (size_sum - n) * min_jaccard.numerator
                    for n, size_sum in overlaps
                ):
                    removed_indices.append(i)
                seen_word_sets.append(words)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc_id, text] = (doc_id, len(lines), removed_indices, deduped_text)
    return [results[row] for row in rows]


def make_near_duplicate_lines(seed: int) -> list[tuple]:
    """Generate clusters of lines near the similarity threshold, some spanning size buckets."""
    rng, lines = random.Random(seed), []
    for size in (1, 2, 4, 5, 9, 10, 20, 45, 78, 84, 158, 170, 330):
        base_words = [f"w{word_id}" for word_id in rng.sample(range(900), size)]
        for _ in range(24):
            sampled_words = rng.sample(base_words, size - rng.randint(0, size // 4))
            extra_ids = rng.choices(range(900), k=rng.randint(0, size // 8 + 1))
            lines.append(
                " ".join([*sampled_words, *(f"W{word_id}" for word_id in extra_ids)])
            )
    rng.shuffle(lines)
    return [
        (1000 - start, "\n".join(lines[start : start + 6]))
        for start in range(0, len(lines), 6)
    ]


def test_sample_output_matches_brute_force(spark, corpus_dir, sample_dir):
    rows = sample_rows(sample_dir) + EDGE_CASE_ROWS
    assert_same_rows(
        deduplicated_lines(spark, corpus_dir(rows)).drop("n_removed"),
        reference_dedup(rows),
    )


@pytest.mark.parametrize(
    "threshold, counters, cell_size",
    [(0.8, 4096, 1024), (0.8, 3, 2), (0.3, 4096, 9), (1, 64, 2)],
)
def test_candidate_filtering_and_grid_partitioning_preserve_matches(
    documents, threshold, counters, cell_size
):
    rows = make_near_duplicate_lines(cell_size)
    result_df = remove_similar_lines(
        documents(rows), threshold=threshold, counters=counters, cell_size=cell_size
    )
    assert_same_rows(result_df, reference_dedup(rows, threshold))


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(documents):
    rows = [
        (1, "a b c d"),
        (2, "keep me\n\nE d c b a"),
        (3, "a b c d e f\nq b c d"),
        (4, "q b c"),
    ]
    expected = [(1, "a b c d"), (2, "keep me\n"), (3, "q b c d"), (4, "q b c")]
    assert_same_rows(
        remove_similar_lines(documents(rows)).select("doc_id", "text"), expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " \n")]])
def test_handles_empty_or_blank_input(spark, corpus_dir, rows):
    assert_same_rows(
        deduplicated_lines(spark, corpus_dir(rows)).drop("n_removed"),
        reference_dedup(rows),
    )
