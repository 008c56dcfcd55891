"""Tests for encoding and decoding against the SentencePiece library."""

import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as proto

from siltworks.llm.corpus import resolve_tokenizer_path
from siltworks.llm.jobs import SENTENCEPIECE_FILE, sentencepiece_round_trip
from siltworks.llm.piece_codec import TransferMatrix, encode_documents
from siltworks.llm.piece_model import PieceModel
from tests.compare import assert_same_rows
from tests.llm.samples import EDGE_CASE_ROWS, generate_text, sample_rows

EDGE_CASE_TEXTS = [
    generate_text(1, 150),
    generate_text(2, 80).replace(" ", ""),
    " " * 70 + "a" + " " * 37,
    "-" * 131 + "=" * 50,
    "漢字かな交じり文\U0001f9eaࠀ" * 9,
    "internationalization representatives " * 5,
    "".join(random.Random(0).choices("ab e\n", k=400)),
    *("y" * size for size in (15, 16, 17, 31, 32, 33)),
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(SENTENCEPIECE_FILE)


@pytest.fixture(scope="module")
def model(path):
    return PieceModel(path)


def test_token_ids_match_sentencepiece_and_round_trip(
    spark, corpus_dir, sample_dir, path
):
    rows = (
        sample_rows(sample_dir)
        + EDGE_CASE_ROWS
        + list(enumerate([*EDGE_CASE_TEXTS, "a▁b"], 3000))
    )
    reference = SentencePieceProcessor(model_file=path)
    encoded = [(i, reference.encode(text or ""), text != "a▁b") for i, text in rows]
    expected = [(i, len(ids), ids, lossless) for i, ids, lossless in encoded]
    assert_same_rows(sentencepiece_round_trip(spark, corpus_dir(rows)), expected)


@pytest.mark.parametrize("chunk_chars", [16, 53])
def test_mid_word_chunk_boundaries_preserve_token_ids(
    documents, path, model, chunk_chars
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (0, EDGE_CASE_TEXTS[0]),
        (1, EDGE_CASE_TEXTS[5]),
        (None, EDGE_CASE_TEXTS[4]),
    ]
    reference = SentencePieceProcessor(model_file=path)
    encoded_df = encode_documents(documents(rows), model, chunk_chars=chunk_chars)
    assert_same_rows(
        encoded_df.select("doc_id", "ids"), [(i, reference.encode(t)) for i, t in rows]
    )


def test_unigram_model_yields_most_probable_segmentation(documents, path, tmp_path):
    # Reuse the vocabulary with synthetic log probabilities.
    unigram = proto.ModelProto.FromString(
        SentencePieceProcessor(path).serialized_model_proto()
    )
    unigram.trainer_spec.model_type = proto.TrainerSpec.UNIGRAM
    rng = random.Random(0)
    for piece in unigram.pieces:
        piece.score = -rng.randrange(200, 800) / 64 if piece.type == piece.NORMAL else 0
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(unigram.SerializeToString())

    reference = SentencePieceProcessor(str(model_path))
    rows = list(enumerate(EDGE_CASE_TEXTS))
    for row in encode_documents(
        documents(rows), PieceModel(str(model_path)), chunk_chars=29
    ).collect():
        best_ids = reference.encode(EDGE_CASE_TEXTS[row.doc_id])
        assert sum(map(reference.get_score, row.ids)) == sum(
            map(reference.get_score, best_ids)
        )
        assert reference.decode(row.ids) == EDGE_CASE_TEXTS[row.doc_id]


def test_transfer_matrix_product_is_associative():
    rng = random.Random(0)
    a, b, c = (
        TransferMatrix(
            {i: {j: rng.randrange(99) for j in range(4) if i != j} for i in range(4)}
        )
        for _ in range(3)
    )
    assert a.then(b).then(c).scores == a.then(b.then(c)).scores


def test_decode_handles_special_invalid_and_null_ids(path, model):
    reference = SentencePieceProcessor(model_file=path)
    id_lists = [
        [],
        [1, *reference.encode("Hello  there"), 2],
        [0, 264],
        [1],
        [258, 264],
        [35, 264],
        [],
    ]
    assert model.decode(pa.array(id_lists)).to_pylist() == reference.decode(id_lists)
    assert model.decode(pa.array([None, [10**6, None]])).to_pylist() == [
        "",
        reference.decode([0, 0]),
    ]


def test_empty_input_returns_no_rows(spark, corpus_dir):
    assert sentencepiece_round_trip(spark, corpus_dir([])).collect() == []
