"""SentencePiece encoding as a Viterbi best-path search over a lattice of vocabulary pieces.

In a unigram model, an edge's weight is its piece's log probability. A BPE model has no such weights,
but its encoding is the unique segmentation in which every adjacent pair of pieces, encoded in
isolation, yields that same pair (Berglund and van der Merwe, 2023). Assigning a weight of negative
infinity to all other pairs makes the same max-plus recursion reproduce BPE exactly.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as proto

from siltworks.llm.arrays import (
    as_bytes,
    to_list_array,
    sizes_to_offsets,
    pack_rows,
    ragged_indices,
    unpack_rows,
)

# The symbol SentencePiece uses to represent a space.
SPACE_MARKER = "▁"

_CODE_POINT_BITS = 21
_SEPARATOR = (1 << _CODE_POINT_BITS) - 1
_UNKNOWN_PENALTY = 10


class ViterbiLattice(NamedTuple):
    """Concatenated texts, with the score and last piece of the best path to each position."""

    codes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    best: np.ndarray
    last: np.ndarray


class MergeRules:
    """Rules for which pieces can be adjacent in a BPE encoding."""

    def __init__(self, ids: dict[str, int], scores: list[float]):
        self._size = len(scores)
        merges = {
            ids[piece[:split]] * self._size + ids[piece[split:]]: scores[piece_id]
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        } | {self._size**2: -np.inf}
        self._pairs, self._pair_scores = map(np.array, zip(*sorted(merges.items())))

        # Each piece's merge history, starting from its characters: every step stores the merge
        # score and the first and last symbols before that merge.
        shape = (self._size, max(map(len, ids)))
        self._steps = np.full(shape, -np.inf, np.float32)
        self._heads = np.zeros(shape, np.int32)
        self._tails = np.zeros(shape, np.int32)
        self._heads[:, 0] = self._tails[:, 0] = np.arange(self._size)
        self.attainable = {piece for piece in ids if self._record(piece, ids, scores)}

    def allow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the piece pairs that can be adjacent.

        Replays both pieces' merges in score order and rejects the pair if a merge across their
        boundary ever takes priority.
        """
        pairs = pa.array(left.astype(np.int64) * self._size + right).dictionary_encode()
        left, right = np.divmod(pairs.dictionary.to_numpy(), self._size)
        allowed = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = left * self._steps.shape[1]
        right = right * self._steps.shape[1]
        while len(pending):
            boundary_pairs = self._tails.take(left).astype(
                np.int64
            ) * self._size + self._heads.take(right)
            merge_indices = np.searchsorted(self._pairs, boundary_pairs)
            boundary_scores = np.where(
                self._pairs[merge_indices] == boundary_pairs,
                self._pair_scores[merge_indices],
                -np.inf,
            )
            left_scores = self._steps.take(left)
            right_scores = self._steps.take(right)
            is_rejected = (boundary_scores > left_scores) & (
                boundary_scores >= right_scores
            )
            allowed[pending[is_rejected]] = False
            is_active = ~is_rejected & (np.maximum(left_scores, right_scores) > -np.inf)
            left = (left + (left_scores >= right_scores))[is_active]
            right = (right + (left_scores < right_scores))[is_active]
            pending = pending[is_active]
        return allowed[pairs.indices.to_numpy()]

    def _record(self, piece: str, ids: dict[str, int], scores: list[float]) -> bool:
        symbols = list(piece)
        if not all(symbol in ids for symbol in symbols):
            return False
        for step in range(len(piece)):
            index = ids[piece], step
            self._heads[index], self._tails[index] = ids[symbols[0]], ids[symbols[-1]]
            merged_ids = [ids.get(a + b) for a, b in pairwise(symbols)]
            candidates = [
                (scores[piece_id], -pos)
                for pos, piece_id in enumerate(merged_ids)
                if piece_id is not None
            ]
            if candidates:
                self._steps[index], neg_pos = max(candidates)
                symbols[-neg_pos : 2 - neg_pos] = [
                    symbols[-neg_pos] + symbols[1 - neg_pos]
                ]
        return len(symbols) == 1


class PieceModel:
    """Lookup tables for a unigram or BPE model file. Their size depends only on the vocabulary."""

    def __init__(self, path: str):
        self._processor = SentencePieceProcessor(model_file=path)
        model = proto.ModelProto.FromString(self._processor.serialized_model_proto())
        model_type = model.trainer_spec.model_type
        pieces = list(model.pieces)
        if model_type not in (proto.TrainerSpec.UNIGRAM, proto.TrainerSpec.BPE) or any(
            piece.type in (piece.USER_DEFINED, piece.UNUSED) for piece in pieces
        ):
            raise ValueError(f"{path} is not a unigram or BPE model of ordinary pieces")

        ids = {
            p.piece: piece_id for piece_id, p in enumerate(pieces) if p.type == p.NORMAL
        }
        scores = [piece.score for piece in pieces]
        self.unknown = self._processor.unk_id()
        self.longest = max(map(len, ids))
        self.lengths = np.array(
            [len(p.piece) if p.type == p.NORMAL else 1 for p in pieces]
        )
        self._rules = (
            MergeRules(ids, scores) if model_type == proto.TrainerSpec.BPE else None
        )
        self._weights = np.zeros(len(pieces)) if self._rules else np.array(scores)
        self._weights[self.unknown] = self._weights.min() - _UNKNOWN_PENALTY
        self._keeps_words_apart = not any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in ids
        )
        # Indexed by a pair of consecutive bytes; the second must start a UTF-8 character.
        self._never_joined = np.arange(1 << 16) & 0xC0 != 0x80
        self._never_joined[
            [a << 8 | b for p in ids for a, b in pairwise(p.encode())]
        ] = False

        usable_ids = {
            p: n
            for p, n in ids.items()
            if not self._rules or p in self._rules.attainable
        }
        prefixes = sorted(
            {piece[:stop] for piece in usable_ids for stop in range(1, len(piece) + 1)}
        )
        nodes = {prefix: node_id for node_id, prefix in enumerate(prefixes)} | {"": -1}
        transitions = sorted(
            (nodes[p[:-1]] << _CODE_POINT_BITS | ord(p[-1]), nodes[p]) for p in prefixes
        )
        self._steps, self._step_nodes = map(np.array, zip(*transitions))
        self._node_pieces = np.array(
            [usable_ids.get(prefix, -1) for prefix in prefixes]
        )

        self._byte_ids = np.array(
            [self._processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        )
        self._spells_bytes = model.trainer_spec.byte_fallback
        self._surfaces = pa.array(
            [_decode_piece(piece, model) for piece in pieces], pa.large_binary()
        )
        self._opens_with_prefix = np.array(
            [p.piece.startswith(SPACE_MARKER) for p in pieces]
        ) & (model.normalizer_spec.add_dummy_prefix)

    def normalise(self, texts: pa.Array) -> pa.Array:
        """Apply the model's text normalisation, which replaces spaces with ``SPACE_MARKER``."""
        return pa.array(map(self._processor.normalize, texts.to_pylist()), pa.string())

    def word_starts(self, content: np.ndarray) -> np.ndarray:
        """Return the byte offsets where runs of spaces start in normalised UTF-8.

        The result is empty if any piece can span a word boundary.
        """
        first, second, third = SPACE_MARKER.encode()
        spaces = np.flatnonzero((content[:-2] == first) & self._keeps_words_apart)
        spaces = spaces[
            (content[spaces + 1] == second) & (content[spaces + 2] == third)
        ]
        return spaces[np.diff(spaces, prepend=-4) != 3]

    def find_cuts(self, content: np.ndarray) -> np.ndarray:
        """Return safe split offsets: ``word_starts`` plus character boundaries that no piece spans."""
        can_split = self._never_joined.take(
            content[:-1].astype(np.uint16) << 8 | content[1:]
        )
        return np.concatenate(
            [self.word_starts(content), np.flatnonzero(can_split) + 1]
        )

    def pieces_across(
        self, texts: pa.Array, boundaries: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find the pieces that could cover the character before each text's boundary.

        Returns each piece's row index, reach (characters past the boundary) and id. A boundary at
        the start of a text yields the unknown piece, which any piece may follow.
        """
        code_points, starts, _ = _concat_code_points(texts)
        rows, char_offsets = ragged_indices(boundaries)
        source_indices, pieces = self._edges(code_points, starts[rows] + char_offsets)
        reaches = (char_offsets - boundaries[rows])[source_indices] + self.lengths[
            pieces
        ]
        boundary_states = np.stack([rows[source_indices], reaches, pieces])[
            :, reaches >= 0
        ]
        initial_states = np.broadcast_arrays(
            np.flatnonzero(boundaries == 0), 0, self.unknown
        )
        return tuple(np.hstack([boundary_states, initial_states]))

    def sweep(
        self,
        texts: pa.Array,
        entry_pieces: np.ndarray | int,
        limits: np.ndarray | None = None,
    ) -> ViterbiLattice:
        """Run the Viterbi forward pass one character at a time, vectorised across texts.

        ``entry_pieces`` gives the piece preceding each text. Only pieces that start before the
        text's limit are considered.
        """
        code_points, starts, stops = _concat_code_points(texts)
        limits = stops - starts if limits is None else limits
        active_counts = len(limits) - np.cumsum(np.bincount(limits))[:-1]
        char_offsets, ranks = ragged_indices(active_counts)
        positions = starts[np.argsort(-limits, kind="stable")[ranks]] + char_offsets
        source_indices, pieces = self._edges(code_points, positions)

        best_scores = np.full(len(code_points), -np.inf)
        last_pieces = np.zeros(len(code_points), np.int64)
        best_scores[starts], last_pieces[starts] = 0, entry_pieces
        for start, stop in pairwise(
            np.searchsorted(source_indices, sizes_to_offsets(active_counts)).tolist()
        ):
            edge_starts = positions[source_indices[start:stop]]
            edge_pieces = pieces[start:stop]
            edge_ends = edge_starts + self.lengths[edge_pieces]
            scores = best_scores[edge_starts] + self._weights[edge_pieces]
            improved = np.flatnonzero(scores > best_scores[edge_ends])
            if self._rules:
                improved = improved[
                    self._rules.allow(
                        last_pieces[edge_starts[improved]], edge_pieces[improved]
                    )
                ]
            best_scores[edge_ends[improved]], last_pieces[edge_ends[improved]] = (
                scores[improved],
                edge_pieces[improved],
            )
        return ViterbiLattice(code_points, starts, stops, best_scores, last_pieces)

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode normalised strings by running the forward pass and backtracking each best path."""
        code_points, starts, stops, _, last_pieces = self.sweep(words, self.unknown)
        on_path = np.zeros(len(code_points), bool)
        positions = stops
        lower_bounds = starts
        while (is_active := positions > lower_bounds).any():
            positions = positions[is_active]
            lower_bounds = lower_bounds[is_active]
            on_path[positions] = True
            positions = positions - self.lengths[last_pieces[positions]]
        ends = np.flatnonzero(on_path)

        uses_fallback = (last_pieces[ends] == self.unknown) & self._spells_bytes
        sizes = 1 + uses_fallback * np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[ends - 1], side="right"
        )
        fallback_bytes = (
            code_points[ends[uses_fallback] - 1]
            .astype("<u4")
            .tobytes()
            .decode("utf-32-le")
            .encode()
        )
        ids = np.repeat(last_pieces[ends], sizes).astype(np.int32)
        ids[np.repeat(uses_fallback, sizes)] = self._byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        return to_list_array(
            ids,
            sizes_to_offsets(sizes)[np.searchsorted(ends, [*starts, len(code_points)])],
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Null and out-of-range ids map to the unknown piece."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.lengths)), flat_ids, self.unknown
        )
        content, piece_offsets = unpack_rows(self._surfaces.take(flat_ids), np.uint8)
        text_offsets = piece_offsets[
            sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        first_nonempty = (
            np.searchsorted(piece_offsets, text_offsets[:-1], side="right") - 1
        )
        has_dummy_prefix = np.append(self._opens_with_prefix[flat_ids], False)[
            first_nonempty
        ].tolist()
        texts = zip(as_bytes(pack_rows(content, text_offsets)), has_dummy_prefix)
        return pa.array(
            (text[skip:].decode(errors="replace") for text, skip in texts), pa.string()
        )

    def _nodes_after(self, transition_keys: np.ndarray) -> np.ndarray:
        """Return the child trie node for each packed (node, character) key, or -1 if there is none."""
        encoded = pa.array(transition_keys).dictionary_encode()
        distinct_keys = encoded.dictionary.to_numpy()
        indices = np.searchsorted(self._steps[:-1], distinct_keys)
        nodes = np.where(
            self._steps[indices] == distinct_keys, self._step_nodes[indices], -1
        )
        return nodes[encoded.indices.to_numpy()]

    def _edges(
        self, code_points: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find all pieces that start at ``positions``.

        Returns indices into ``positions`` and the matching piece ids, sorted by index.
        """
        source_indices = np.arange(len(positions))
        nodes = np.full(len(positions), -1)
        matches = []
        for depth in range(self.longest):
            transition_keys = (
                nodes << _CODE_POINT_BITS
                | code_points[positions[source_indices] + depth]
            )
            nodes = self._nodes_after(transition_keys)
            pieces = np.where(nodes >= 0, self._node_pieces[nodes], -1)
            if depth == 0:
                pieces[pieces < 0] = self.unknown
            matches.append((source_indices << 32 | pieces)[pieces >= 0])
            source_indices = source_indices[nodes >= 0]
            nodes = nodes[nodes >= 0]
            if not len(source_indices):
                break
        edges = np.sort(np.concatenate(matches))
        return edges >> 32, edges & 0xFFFFFFFF


def _concat_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all code points with a separator after each text, plus each text's start and stop offsets."""
    content, _ = unpack_rows(texts, np.uint8)
    code_points = np.frombuffer(content.tobytes().decode().encode("utf-32-le"), "<i4")
    offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy())
    rows = np.arange(len(texts))
    return (
        np.insert(code_points, offsets[1:], _SEPARATOR),
        offsets[:-1] + rows,
        offsets[1:] + rows,
    )


def _decode_piece(
    piece: proto.ModelProto.SentencePiece, model: proto.ModelProto
) -> bytes:
    if piece.type == piece.BYTE:
        return bytes([int(piece.piece[1:-1], 16)])
    if piece.type == piece.UNKNOWN:
        return model.trainer_spec.unk_surface.encode()
    return (
        b""
        if piece.type == piece.CONTROL
        else piece.piece.replace(SPACE_MARKER, " ").encode()
    )
