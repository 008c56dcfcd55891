"""Tests for pieces against the reference tokenizer, and packing against invariants and known optima."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from siltworks.llm import byte_bpe
from siltworks.llm.corpus import resolve_tokenizer_path
from siltworks.llm.genetic import Island
from siltworks.llm.jobs import BYTE_BPE_FILE, packing_plan
from siltworks.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
)
from tests.compare import assert_same_rows
from tests.llm.samples import EDGE_CASE_ROWS, generate_text, sample_rows


def reference_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE_FILE))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, stop in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(stop - capacity, 0)
            yield doc_id, piece_index, start, stop - start, ids[start:stop].tobytes()


def count_valid_sequences(pieces, capacity) -> int:
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def make_triplet_lengths(num_bins: int) -> np.ndarray:
    """Generate lengths that exactly fill ``num_bins`` bins of 1000, an optimum greedy packing misses."""
    rng = np.random.default_rng(3)
    first = rng.integers(380, 490, num_bins)
    second = rng.integers(250, (1000 - first) // 2)
    return np.sort(np.concatenate([first, second, 1000 - first - second]))[::-1]


def test_plan_matches_reference_tokenizer_and_nearly_fills_sequences(
    spark, corpus_dir, sample_dir
):
    edge_case_texts = [
        " a" * 2047,
        " a" * 2048,
        " a" * 4095,
        "a  b \n c\t d   e 　 's   ",
    ]
    rows = (
        sample_rows(sample_dir)
        + EDGE_CASE_ROWS
        + list(enumerate(edge_case_texts, 3000))
    )
    plan = packing_plan(spark, corpus_dir(rows)).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in reference_pieces(rows, 2048)
    ]
    assert_same_rows([piece[:5] for piece in plan], expected)
    assert (
        count_valid_sequences(plan, 2048)
        <= sum(piece.length for piece in plan) / 2048 + 2
    )


def test_pretokenization_preserves_token_ids():
    rng = random.Random(0)
    path = resolve_tokenizer_path(BYTE_BPE_FILE)
    fragments = [
        *"aas'' \n\n\t.,<|7é\x85\xa0\u2003\u3000漢\x1c",
        " the",
        "'ll",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(4000)]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    encoder = byte_bpe.build_encoder(byte_bpe.read_tokenizer_definition(path))
    actual = [
        encoder.encode(pa.array(batch)).to_pylist()
        for batch in (texts[:2000], texts[2000:])
    ]
    assert actual[0] + actual[1] == [encoding.ids for encoding in expected]


def test_crossover_assigns_each_item_once_within_bin_capacity():
    island = Island(make_triplet_lengths(30), 1000, np.random.default_rng(0))
    receiver, donor = island.founders(2)
    for _ in range(200):
        receiver, donor = island.crossover(receiver, donor), receiver
        bin_loads = np.bincount(receiver, island.lengths)
        assert len(receiver) == 90 and 0 < bin_loads.min() <= bin_loads.max() <= 1000


def test_genetic_packing_beats_best_fit_decreasing_and_is_deterministic(frame):
    lengths = make_triplet_lengths(60)
    (greedy_assignment,) = Island(lengths, 1000, np.random.default_rng(0)).founders(1)
    pieces_df = frame(
        "length int, item string, offset string", *((int(n), "a", "b") for n in lengths)
    )
    packed_df = pack_pieces(pieces_df, capacity=1000)
    assert packed_df.columns == ["length", "item", "sequence_id", "offset"]
    assert (
        count_valid_sequences(packed_df.collect(), 1000)
        <= 63
        < greedy_assignment.max() - 3
    )
    assert_same_rows(packed_df, packed_df.select("*"))


def test_sharded_packing_preserves_all_pieces(documents):
    rows = [(i, generate_text(i, i)) for i in range(60)]
    pieces_df = tokenize_into_pieces(
        documents(rows), resolve_tokenizer_path(BYTE_BPE_FILE), capacity=64
    )
    packed_df = pack_pieces(
        pieces_df, capacity=64, evolution=EvolutionConfig(shard_pieces=8)
    )
    actual = []
    for sequence in assemble_sequences(packed_df).collect():
        assert len(sequence.ids) == 4 * sum(sequence.lengths) <= 4 * 64
        parts = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)
        )
        actual += zip(sequence.doc_ids, map(bytes, parts))
    assert_same_rows(
        actual, [(piece[0], piece[4]) for piece in reference_pieces(rows, 64)]
    )


def test_rejects_oversized_pieces_and_unsupported_tokenizers(frame, documents):
    with pytest.raises(Exception, match="1 to 10 tokens"):
        pack_pieces(frame("length int", (11,)), capacity=10)
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_into_pieces(documents([]), resolve_tokenizer_path("word_bpe_49k.json"))


def test_empty_input_returns_no_rows(spark, corpus_dir):
    assert packing_plan(spark, corpus_dir([])).collect() == []
