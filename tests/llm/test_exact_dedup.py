"""Tests for exact deduplication against reference SQL, including hot keys and hash collisions."""

import duckdb
import pytest
from pyspark.sql.functions import length

from siltworks.expected import load_expected_sql
from siltworks.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicate_groups
from siltworks.llm.jobs import exact_copies
from tests.compare import assert_same_rows
from tests.llm.samples import EDGE_CASE_ROWS, sample_rows, make_documents_table

ROWS = [
    *(
        (doc_id, "Hot TEXT" if doc_id % 2 else "hot text")
        for doc_id in range(1000, 1300)
    ),
    (2001, "Éa"),
    (2002, "éa"),
    (2003, "ÉA"),
    (2004, "éa "),
    *EDGE_CASE_ROWS,
]


def reference_dedup(rows) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.register(
            "documents", make_documents_table(rows).select(["doc_id", "text"])
        )
        return connection.execute(load_expected_sql(exact_copies)).fetchall()


def test_duplicate_groups_match_reference_sql(spark, corpus_dir, sample_dir):
    rows = sample_rows(sample_dir) + ROWS
    assert_same_rows(exact_copies(spark, corpus_dir(rows)), reference_dedup(rows))


@pytest.mark.parametrize("salts", [1, 7])
def test_hash_collisions_do_not_merge_distinct_texts(documents, salts):
    groups_df = find_exact_duplicate_groups(
        documents(ROWS), salts=salts, digest=lambda text: length(text) % 5
    )
    expected = [row[:4] for row in reference_dedup(ROWS)]
    assert_same_rows(
        groups_df.select("doc_id", "keep_id", "group_size", "kept"), expected
    )


def test_keeps_one_full_row_per_duplicate_group(documents):
    input_df = documents(ROWS)
    deduped_df = drop_exact_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert set(deduped_df.collect()) <= set(input_df.collect())
    assert_same_rows(
        deduped_df.select("doc_id"),
        [row[:1] for row in reference_dedup(ROWS) if row[3]],
    )


def test_empty_input_returns_no_rows(spark, corpus_dir):
    assert exact_copies(spark, corpus_dir([])).collect() == []
