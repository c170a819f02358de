"""Fixtures for the corpus operators."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import SCHEMA, make_edge_case_docs, make_docs_df, read_table


@pytest.fixture(scope="session")
def corpus(sample_data, tmp_path_factory) -> str:
    """Return a directory with the smallest sample corpus plus edge cases, all with unique ids."""
    edge_case_docs = [
        {**doc, "doc_id": -1 - i} for i, doc in enumerate(make_edge_case_docs())
    ]
    docs = read_table(sample_data / "sf0.001").to_pylist() + edge_case_docs
    corpus_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(pa.Table.from_pylist(docs, SCHEMA), corpus_dir / "documents.parquet")
    return str(corpus_dir)


@pytest.fixture
def no_docs(spark):
    return make_docs_df(spark, [])
