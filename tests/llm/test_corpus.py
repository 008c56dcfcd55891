"""Tests for filtering documents by their keep flags."""

from siltworks.llm.corpus import build_doc_key, select_kept_documents
from tests.compare import assert_same_rows


def filter_junk(docs_df):
    doc_key = build_doc_key("doc_id", "text")
    keep_flags_df = docs_df.withColumn("doc_key", doc_key).selectExpr(
        "doc_key", "NOT text <=> 'junk' AS kept"
    )
    return select_kept_documents(docs_df, doc_key, keep_flags_df)


def test_returns_one_full_row_per_retained_key(frame):
    expected = [(1, "a", 1), (1, "b", 2), (None, None, 3), (2, "", 4)]
    rows = [
        *expected,
        expected[0],
        expected[2],
        (3, "junk", 5),
        (3, "junk", 5),
        (None, "junk", 6),
    ]
    assert_same_rows(
        filter_junk(frame("doc_id long, text string, key int", *rows)).collect(),
        expected,
    )


def test_dropping_few_documents_does_not_shuffle_text(documents, capsys):
    filter_junk(documents([(1, "a"), (2, "junk"), (3, "b")])).explain()
    assert "hashpartitioning" not in capsys.readouterr().out
