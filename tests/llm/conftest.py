"""Fixtures for building document tables from test rows."""

import pyarrow.parquet as pq
import pytest

from siltworks.llm.corpus import read_documents
from tests.llm.samples import make_documents_table


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory):
    """Return a factory that writes rows to a new directory as a three-file ``documents`` table."""

    def write_corpus(rows) -> str:
        data_dir = tmp_path_factory.mktemp("corpus")
        (data_dir / "documents.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                make_documents_table(rows[part::3]),
                data_dir / f"documents.parquet/{part}.parquet",
            )
        return str(data_dir)

    return write_corpus


@pytest.fixture(scope="session")
def documents(spark, corpus_dir):
    """Return a factory that builds a documents DataFrame from rows."""
    return lambda rows: read_documents(spark, corpus_dir(rows))
