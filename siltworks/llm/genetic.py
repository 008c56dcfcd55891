"""A single island of a grouping genetic algorithm for bin packing (based on Falkenauer, 1996).

A packing maps each item to its bin, with items indexed in descending order of length. Crossover
operates on whole bins rather than on individual bin assignments.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_INJECTED_BINS = 3
_EMPTIED_BINS = 3


@dataclass(frozen=True)
class Island:
    """Genetic operators for given item ``lengths`` (sorted descending), bin ``capacity`` and RNG."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population using best-fit decreasing with increasingly noisy ordering."""
        packings = []
        for noise in np.linspace(0, 0.2, population_size):
            weights = self.lengths * self.random.lognormal(0, noise, len(self.lengths))
            empty_packing = np.full(len(self.lengths), -1)
            packings.append(
                self._best_fit(empty_packing, np.argsort(-weights, kind="stable"))
            )
        return packings

    def cost(self, packing: np.ndarray) -> float:
        """Return bin count minus mean squared fill ratio, which rewards concentrating free space."""
        fill_ratios = self._loads(packing) / self.capacity
        return len(fill_ratios) - float(np.mean(fill_ratios**2))

    def evolve(
        self, population: list[np.ndarray], population_size: int, num_offspring: int
    ) -> list[np.ndarray]:
        """Generate offspring and return the best ``population_size`` packings, lowest cost first.

        Stops early once the best packing reaches the lower bound on the number of bins.
        """
        min_bins = max(
            -(-self.lengths.sum() // self.capacity),
            (2 * self.lengths > self.capacity).sum(),
        )
        by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(num_offspring):
            best_costs = sorted(by_cost)[:population_size]
            if by_cost[best_costs[0]].max() < min_bins:
                break
            receiver = by_cost[
                best_costs[self.random.integers(len(best_costs), size=3).min()]
            ]
            child = self.crossover(
                receiver, by_cost[best_costs[self.random.integers(len(best_costs))]]
            )
            by_cost = {cost: by_cost[cost] for cost in best_costs} | {
                self.cost(child): child
            }
        return [by_cost[cost] for cost in sorted(by_cost)[:population_size]]

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child by injecting some of the donor's well-filled bins into the receiver.

        Receiver bins that share an item with the injected bins are removed. As a mutation, some
        underfilled bins are removed too. The displaced items are reinserted using best fit.
        """
        donor_loads = self._loads(donor)
        receiver_loads = self._loads(receiver)
        well_filled_bins = np.flatnonzero(donor_loads >= donor_loads.mean())
        injected_mask = _items_in_bins_mask(
            donor, self.random.choice(well_filled_bins, _INJECTED_BINS)
        )
        free_space = self.capacity - receiver_loads + 1e-9
        emptied_bins = self.random.choice(
            len(receiver_loads), _EMPTIED_BINS, p=free_space / free_space.sum()
        )
        displaced_mask = _items_in_bins_mask(
            receiver, [*receiver[injected_mask], *emptied_bins, receiver_loads.argmin()]
        )

        child = np.where(
            injected_mask,
            len(receiver_loads) + donor,
            np.where(displaced_mask, -1, receiver),
        )
        self._trade_up(child)
        return self._best_fit(child, np.flatnonzero(child < 0))

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)

    def _trade_up(self, packing: np.ndarray) -> None:
        """Swap packed items for longer displaced ones in place, leaving shorter items to reinsert."""
        free_space = np.append(self.capacity - self._loads(packing), 0)
        displaced = sorted(
            (int(self.lengths[item]), item) for item in np.flatnonzero(packing < 0)
        )
        displaced_lengths = np.array(
            [*(length for length, _ in displaced), 2 * self.capacity]
        )
        next_longer = np.repeat(
            displaced_lengths, np.diff(displaced_lengths, prepend=0)
        )
        candidates = np.flatnonzero(
            next_longer[self.lengths] - self.lengths <= free_space[packing]
        )
        free_space = free_space.tolist()
        for item, length, bin_id in zip(
            candidates, self.lengths[candidates].tolist(), packing[candidates].tolist()
        ):
            best_idx = (
                bisect_right(displaced, (length + free_space[bin_id], len(packing))) - 1
            )
            if best_idx >= 0 and displaced[best_idx][0] > length:
                new_length, new_item = displaced.pop(best_idx)
                insort(displaced, (length, item))
                packing[new_item], packing[item] = bin_id, -1
                free_space[bin_id] -= new_length - length

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each of ``items`` to the tightest bin that fits, then renumber bins consecutively."""
        loads = self._loads(packing)
        min_length = self.lengths[items].min(initial=self.capacity)
        open_bins = np.flatnonzero((loads > 0) & (loads + min_length <= self.capacity))
        by_free_space = sorted(
            zip((self.capacity - loads[open_bins]).tolist(), open_bins.tolist())
        )
        num_bins = len(loads)
        for item, length in zip(items.tolist(), self.lengths[items].tolist()):
            best_idx = bisect_left(by_free_space, (length, 0))
            free_space, bin_id = (
                by_free_space.pop(best_idx)
                if best_idx < len(by_free_space)
                else (self.capacity, num_bins)
            )
            packing[item], num_bins = bin_id, max(num_bins, bin_id + 1)
            if free_space >= length + min_length:
                insort(by_free_space, (free_space - length, bin_id))
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing].astype(np.int32)


def _items_in_bins_mask(packing: np.ndarray, bin_ids: Sequence[int]) -> np.ndarray:
    bin_mask = np.zeros(len(packing), bool)
    bin_mask[bin_ids] = True
    return bin_mask.take(packing)
