"""Task-local Hamming distance self-join of 64-bit fingerprints using a binary trie."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from siltworks.llm.arrays import find_run_starts

# Node pairs examined in one vectorised step.
_BATCH_SIZE = 1 << 17


class Tries(NamedTuple):
    """Path-compressed binary tries, stored as parallel arrays with one entry per node.

    ``ones`` and ``zeros`` mask the bits that are set and clear in every fingerprint of the subtree,
    so a leaf's ``ones`` is its fingerprint. An inner node's children are ``child`` and ``child + 1``.
    """

    ones: np.ndarray
    zeros: np.ndarray
    leaves: np.ndarray
    child: np.ndarray


def build_tries(groups: np.ndarray, fingerprints: np.ndarray) -> Tries:
    """Build one trie per group from unsigned fingerprints, level by level."""
    order = np.lexsort((fingerprints, groups))
    values = fingerprints[order]
    leaf_counts = np.diff(find_run_starts(groups[order]), append=len(values))
    levels, num_nodes = [], 0
    while len(leaf_counts):
        starts = np.cumsum(leaf_counts) - leaf_counts
        ones = np.bitwise_and.reduceat(values, starts)
        zeros = ~np.bitwise_or.reduceat(values, starts)
        is_inner = (ones | zeros) != ~np.uint64(0)
        num_nodes += len(leaf_counts)
        levels.append(
            (
                ones,
                zeros,
                np.where(is_inner, leaf_counts, 1),
                num_nodes + 2 * (np.cumsum(is_inner) - 1),
            )
        )

        branch_bits = _highest_bit(~(ones | zeros))
        right_counts = np.add.reduceat(
            values & np.repeat(branch_bits, leaf_counts) != 0, starts
        )
        values = values[np.repeat(is_inner, leaf_counts)]
        leaf_counts = np.column_stack([leaf_counts - right_counts, right_counts])[
            is_inner
        ].ravel()
    return Tries(*map(np.concatenate, zip(*levels)))


def find_close_pairs(
    tries: Tries, budget: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in batches, all fingerprint pairs in the same trie within Hamming distance ``budget``.

    Each pair has exactly one lowest common ancestor, so the traversal starts from each node's two
    children and descends both subtrees together. The lower bound on the distance between two nodes
    never decreases with depth, so a pair that exceeds ``budget`` is pruned with its descendants.
    """
    ones, zeros, leaf_counts, child = tries
    left_siblings = child[leaf_counts > 1]
    stack = [(left_siblings, left_siblings + 1)]
    while stack:
        a, b = stack.pop()
        if len(a) > _BATCH_SIZE:
            stack.append((a[_BATCH_SIZE:], b[_BATCH_SIZE:]))
            a, b = a[:_BATCH_SIZE], b[:_BATCH_SIZE]
        within_distance = (
            np.bitwise_count(ones[a] & zeros[b] | zeros[a] & ones[b]) <= budget
        )
        a, b = a[within_distance], b[within_distance]
        larger = np.where(leaf_counts[a] >= leaf_counts[b], a, b)
        smaller = a + b - larger
        is_leaf_pair = leaf_counts[larger] == 1
        if is_leaf_pair.any():
            yield ones[a[is_leaf_pair]], ones[b[is_leaf_pair]]
        if not is_leaf_pair.all():
            left_child = child[larger[~is_leaf_pair]]
            stack.append(
                (
                    np.concatenate([left_child, left_child + 1]),
                    np.tile(smaller[~is_leaf_pair], 2),
                )
            )


def find_spanning_edges(
    groups: np.ndarray, fingerprints: np.ndarray, budget: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return at most one edge per fingerprint, preserving the close pairs' connected components."""
    distinct = np.unique(fingerprints)
    roots = np.arange(len(distinct))
    for pairs in find_close_pairs(build_tries(groups, fingerprints), budget):
        endpoints = roots[np.searchsorted(distinct, pairs)]
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
            endpoints = roots[endpoints]
    has_parent = roots != np.arange(len(distinct))
    return distinct[has_parent], distinct[roots[has_parent]]


def _highest_bit(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | values >> shift
    return values ^ values >> 1
