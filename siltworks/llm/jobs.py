"""Jobs that apply each operator to a directory's ``documents`` table and report one row per result.

Reports that can be expressed in SQL have an equivalent ``.sql`` file of the same name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, size, xxhash64

from siltworks.llm.corpus import read_documents, resolve_tokenizer_path
from siltworks.llm.exact_dedup import find_exact_duplicate_groups
from siltworks.llm.language_model import score_documents
from siltworks.llm.licenses import find_licenses
from siltworks.llm.line_dedup import remove_similar_lines
from siltworks.llm.packing import tokenize_into_pieces, pack_pieces
from siltworks.llm.piece_codec import decoded, encode_documents
from siltworks.llm.piece_model import PieceModel
from siltworks.llm.pii import find_personal_data
from siltworks.llm.quality import assess_quality
from siltworks.llm.simhash import find_near_duplicate_groups
from siltworks.llm.substring_dedup import remove_repeated_passages

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"


def language_model_scores(
    spark: SparkSession, data_dir: str, *, states: int = 8
) -> DataFrame:
    """Score all documents with a hidden Markov model trained on a 6/7 split of the corpus."""
    held_out = expr("crc32(string(doc_id)) % 7 = 2")
    return score_documents(read_documents(spark, data_dir), held_out, states=states)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a canonical hash of the ``certain`` ones."""

    def format_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.stop)), ',')"

    pii_spans = find_personal_data(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return pii_spans.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.certain AND s.kind = '{kind}'))) AS n_{kind}"
            for kind in ("email", "ip", "card", "phone")
        ),
        f"sha2({format_spans_sql('filter(spans, s -> s.certain)')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess each document by the base rules and its outlier distance for its language and source."""
    return assess_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def packing_plan(
    spark: SparkSession, data_dir: str, *, capacity: int = 2048, tokenizer_dir: str = ""
) -> DataFrame:
    """Assign every document piece to a position in a training sequence."""
    return plan_sequences(read_documents(spark, data_dir), capacity, tokenizer_dir)


def plan_sequences(
    documents: DataFrame, capacity: int = 2048, tokenizer_dir: str = ""
) -> DataFrame:
    """Tokenize and pack ``documents``, replacing each piece's token ids with a checksum."""
    pieces = tokenize_into_pieces(
        documents,
        resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir),
        capacity=capacity,
    )
    checksummed = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_pieces(checksummed, capacity=capacity)


def deduplicated_lines(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.8
) -> DataFrame:
    """Remove each document's lines that are near-duplicates of an earlier line in the corpus."""
    deduplicated = remove_similar_lines(
        read_documents(spark, data_dir), threshold=threshold
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_lines",
        "bigint(size(removed_lines)) AS n_removed",
        "removed_lines",
        "text",
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, *, min_bytes: int = 400
) -> DataFrame:
    """Report how much of each document is removed by dropping all long repeated passages."""
    deduplicated = remove_repeated_passages(
        read_documents(spark, data_dir), min_bytes=min_bytes
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark one document per group as kept."""
    return find_exact_duplicate_groups(read_documents(spark, data_dir)).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256"
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str = ""
) -> DataFrame:
    """Encode each document to SentencePiece ids and report whether they decode to the same text."""
    model = PieceModel(resolve_tokenizer_path(SENTENCEPIECE_FILE, tokenizer_dir))
    return encode_documents(read_documents(spark, data_dir), model).select(
        "doc_id",
        size("ids").cast("long").alias("n_pieces"),
        "ids",
        (xxhash64(decoded("ids", model)) == col("doc_key.text_hash")).alias(
            "round_trip"
        ),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses detected in each document and flag whether any restricts its use."""
    return find_licenses(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "array_join(array_sort(array_distinct(findings.license)), ',') AS licenses",
        "array_contains(findings.terms, 'restricted') AS restricted",
        "findings",
    )


def near_copies(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group near-duplicate documents into connected components by SimHash Hamming distance."""
    groups = find_near_duplicate_groups(
        read_documents(spark, data_dir),
        shingle_words=shingle_words,
        max_distance=max_distance,
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )
