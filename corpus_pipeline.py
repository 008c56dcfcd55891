"""Pipeline from raw documents to packed training sequences: filter, deduplicate, redact and pack.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
Null and empty texts fail the quality rules, so the first stage drops them. The second stage
deduplicates identical rows. Empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from siltworks.llm.corpus import read_documents
from siltworks.llm.exact_dedup import drop_exact_duplicates
from siltworks.llm.jobs import plan_sequences
from siltworks.llm.pii import redact_personal_data
from siltworks.llm.quality import drop_low_quality
from siltworks.llm.simhash import drop_near_duplicates
from siltworks.llm.workspace import Workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or are outliers for their language and source."""
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each SimHash cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if the column is present."""
    redacted_df = redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into sequences of at most 2048 tokens."""
    return plan_sequences(docs, capacity=2048)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("pii_redaction", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, staging results as Parquet in shared storage."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with Workspace(spark, "corpus-pipeline") as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.stage(stage(spark, docs, sf_dir))
        return workspace.keep(final_stage(spark, docs, sf_dir))
