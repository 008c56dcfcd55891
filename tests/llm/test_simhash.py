"""Test SimHash and the trie join against brute-force pairwise comparison."""

import numpy as np
import pytest
import xxhash

from siltworks.llm.jobs import near_copies
from siltworks.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from siltworks.llm.trie_join import build_tries, find_close_pairs, find_spanning_edges
from tests.compare import assert_same_rows
from tests.llm.samples import EDGE_CASE_ROWS, generate_text, sample_rows, split_words


def reference_fingerprint(text) -> int:
    words = split_words(text)
    shingles = (
        [words[pos : pos + 4] for pos in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def pairs_within_distance(values, budget=4) -> set:
    return {
        (a, b)
        for a in values
        for b in values
        if a < b and (a ^ b).bit_count() <= budget
    }


def reference_groups(rows) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    values = {value for _, value in fingerprints}
    components = reference_components(values, pairs_within_distance(values))
    with_ids = [(doc_id, value) for doc_id, value in fingerprints if doc_id is not None]
    return [
        (
            doc_id,
            f"{fp:016x}",
            min((i for i, v in with_ids if v in components[fp]), default=None),
        )
        for doc_id, fp in fingerprints
    ]


def make_near_duplicate_chain(count: int) -> list[tuple]:
    """Build documents by cumulative one-word edits, so the first and last match only transitively."""
    words, rows = generate_text(5, 600).split(), []
    for i in range(count):
        words[i * 7] = f"edit{i}"
        rows.append((5000 - i, " ".join(words)))
    return rows


@pytest.mark.parametrize("budget", [0, 1, 4, 9])
def test_trie_join_matches_brute_force(budget):
    rng = np.random.default_rng(budget)
    values = np.repeat(rng.integers(0, 2**64, 20, np.uint64), 25)
    for _ in range(4):
        values ^= rng.integers(0, 2, 500, np.uint64) << rng.integers(
            0, 64, 500, np.uint64
        )
    groups = np.zeros(500, int)
    distinct = set(values.tolist())

    pair_batches = find_close_pairs(build_tries(groups, values), budget)
    pairs = [
        tuple(sorted(pair))
        for a, b in pair_batches
        for pair in zip(a.tolist(), b.tolist())
    ]
    assert sorted(pairs) == sorted(pairs_within_distance(distinct, budget))
    edges = list(
        zip(*(side.tolist() for side in find_spanning_edges(groups, values, budget)))
    )
    assert len(edges) < len(distinct)
    assert reference_components(distinct, edges) == reference_components(
        distinct, pairs
    )


def test_fingerprint_handles_large_shingle_count():
    assert fingerprint(b"a b c " * 30_000, 4) == reference_fingerprint(
        "a b c " * 30_000
    )


def test_components_match_brute_force(spark, corpus_dir, sample_dir):
    rows = sample_rows(sample_dir) + make_near_duplicate_chain(60) + EDGE_CASE_ROWS
    assert_same_rows(near_copies(spark, corpus_dir(rows)), reference_groups(rows))


def test_splitting_oversized_subtries_preserves_components(documents):
    rows = make_near_duplicate_chain(80)
    groups = find_near_duplicate_groups(documents(rows), subtrie_size=2, exact_blocks=1)
    expected = [(doc_id, component) for doc_id, _, component in reference_groups(rows)]
    assert len({component for _, component in expected}) < 10
    assert_same_rows(groups.select("doc_id", "component_id"), expected)


def test_dedup_keeps_one_full_row_per_component(documents):
    rows = make_near_duplicate_chain(20) + EDGE_CASE_ROWS
    input_df = documents(rows)
    deduped_df = drop_near_duplicates(input_df)
    values = {reference_fingerprint(text) for _, text in rows}
    components = reference_components(values, pairs_within_distance(values))
    assert deduped_df.columns == input_df.columns
    kept_components = [
        components[reference_fingerprint(row.text)] for row in deduped_df.collect()
    ]
    assert (
        len(kept_components)
        == len(set(kept_components))
        == len(set(components.values()))
    )


def test_empty_input_returns_no_rows(spark, corpus_dir):
    assert near_copies(spark, corpus_dir([])).collect() == []
