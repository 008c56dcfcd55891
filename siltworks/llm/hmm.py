"""Forward-backward recursions for a hidden Markov model, vectorized over sequences within a task.

Sequences are passed as a flat symbol array with offsets. They are rearranged in time-major order,
longest first, so that one matrix product advances all of them. Forward probabilities are rescaled
at each step (Rabiner, 1989) to prevent underflow at any sequence length.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from siltworks.llm.arrays import sizes_to_offsets, ragged_indices

# Training splits long sequences into segments of this length, for fewer steps over larger batches.
TRAINING_SEGMENT_LENGTH = 512


class Hmm(NamedTuple):
    """HMM probabilities, or the expected counts used to estimate them.

    ``start`` has two rows: the initial state of a sequence, and that of a later training segment.
    ``transition`` is indexed by state and next state, ``emission`` by symbol and state.
    """

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def as_vector(self) -> np.ndarray:
        """Flatten all parameters into a 1-D array."""
        return np.vstack(self).ravel()

    @staticmethod
    def from_vector(vector: np.ndarray, num_states: int) -> Hmm:
        """Rebuild a model from the output of ``as_vector``."""
        return Hmm(*np.split(vector.reshape(-1, num_states), [2, 2 + num_states]))


def initialize_model(frequencies: np.ndarray, num_states: int, seed: int) -> Hmm:
    """Create a model with sticky transitions and emissions randomly perturbed from ``frequencies``."""
    emission = frequencies[:, None] * np.random.default_rng(seed).lognormal(
        0, 0.5, (len(frequencies), num_states)
    )
    transition = 0.95 * np.eye(num_states) + 0.05 / num_states
    return Hmm(
        np.full((2, num_states), 1 / num_states),
        transition,
        emission / emission.sum(axis=0),
    )


def reestimate_model(counts: Hmm, frequencies: np.ndarray) -> Hmm:
    """Run the Baum-Welch M-step, with smoothing so that every state can emit every symbol."""
    start = counts.start + 0.1
    transition = counts.transition + 0.1
    emission = counts.emission + len(frequencies) * frequencies[:, None]
    return Hmm(
        start / start.sum(axis=1, keepdims=True),
        transition / transition.sum(axis=1, keepdims=True),
        emission / emission.sum(axis=0),
    )


def log10_likelihoods(
    model: Hmm, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the log10 likelihood of each full, non-empty sequence, marginalized over state paths."""
    batch = _to_time_major(symbols, offsets[:-1], np.diff(offsets))
    prior = np.broadcast_to(model.start[0], (len(offsets) - 1, len(model.transition)))
    _, scales = _forward(model, batch, prior)
    return np.bincount(batch.sequences, np.log10(scales))


def expected_counts(model: Hmm, symbols: np.ndarray, offsets: np.ndarray) -> Hmm:
    """Run the Baum-Welch E-step and return the expected start, transition and emission counts."""
    sequence_idx, segment_idx = ragged_indices(
        -(-np.diff(offsets) // TRAINING_SEGMENT_LENGTH)
    )
    starts = offsets[sequence_idx] + segment_idx * TRAINING_SEGMENT_LENGTH
    batch = _to_time_major(symbols, starts, np.diff(starts, append=offsets[-1]))
    is_continuation = np.minimum(segment_idx, 1)[batch.sequences[: len(starts)]]
    state_probs, scales = _forward(model, batch, model.start[is_continuation])

    transition_weights = np.zeros_like(model.transition)
    backward = np.ones((len(starts), len(transition_weights)))
    next_message = backward[:0]
    for stop, start in pairwise(reversed(batch.bounds)):
        step_probs = state_probs[start:stop]
        transition_weights += step_probs[: len(next_message)].T @ next_message
        backward[: len(next_message)] = next_message @ model.transition.T
        step_probs *= backward[: len(step_probs)]
        next_message = model.emission.take(batch.symbols[start:stop], axis=0)
        next_message *= backward[: len(step_probs)] / scales[start:stop, None]

    emission_counts = [
        np.bincount(batch.symbols, posterior, len(model.emission))
        for posterior in state_probs.T
    ]
    start_counts = np.eye(2)[is_continuation].T @ state_probs[: len(starts)]
    return Hmm(
        start_counts,
        transition_weights * model.transition,
        np.column_stack(emission_counts),
    )


class _TimeMajorBatch(NamedTuple):
    """Symbols ordered by time step, with the sequence index of each symbol."""

    symbols: np.ndarray
    sequences: np.ndarray
    bounds: list[int]


def _to_time_major(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> _TimeMajorBatch:
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step, rank = ragged_indices(batch_sizes)
    sequence_idx = np.argsort(-lengths, kind="stable")[rank]
    ordered_symbols = symbols[starts[sequence_idx] + step].astype(np.intp)
    return _TimeMajorBatch(
        ordered_symbols, sequence_idx, sizes_to_offsets(batch_sizes).tolist()
    )


def _forward(
    model: Hmm, batch: _TimeMajorBatch, prior: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each symbol's filtered state distribution and its probability given earlier symbols."""
    state_probs = model.emission.take(batch.symbols, axis=0)
    scales = np.empty(len(state_probs))
    ones = np.ones(len(model.transition))
    for start, stop in pairwise(batch.bounds):
        step_probs = state_probs[start:stop]
        step_probs *= prior[: stop - start]
        step_probs /= np.dot(step_probs, ones, out=scales[start:stop])[:, None]
        prior = step_probs @ model.transition
    return state_probs, scales
