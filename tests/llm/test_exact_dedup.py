"""Test exact deduplication against a reference that groups by whitespace-normalised text."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from samefirm.llm import jobs
from samefirm.llm.exact_dedup import (
    content_hash,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm import corpus as made_up
from tests.llm.corpus import make_doc


def test_job_matches_reference_sql(spark, corpus):
    expected = made_up.run_statement(
        "exact_dedup", documents=made_up.read_table(corpus)
    )
    made_up.assert_same_rows(jobs.exact_dedup(spark, corpus), expected)


@pytest.mark.parametrize(
    "hash_of", [content_hash, lambda content: F.length(content) % 2]
)
def test_handles_edge_cases_and_hash_collisions(spark, as_if_large, hash_of):
    variants = ["a b", "a  b", "a\tb", "a \r\n b", " a b", "a b ", "A b", "ab", "a b"]
    docs = [
        *made_up.make_edge_case_docs(),
        *[make_doc(90 - n, variants[n % 9]) for n in range(45)],
    ]
    groups = defaultdict(list)
    for doc in sorted(docs, key=lambda doc: (doc["doc_id"] is None, doc["doc_id"])):
        groups[re.sub(r"[ \t-\r]+", " ", doc["text"] or "")].append(doc)

    docs_df = made_up.make_docs_df(spark, docs)
    actual = find_exact_duplicates(docs_df, hash_of=hash_of).drop("carried").collect()
    assert Counter(map(tuple, actual)) == Counter(
        (
            doc["doc_id"],
            group[0]["doc_id"],
            len(group),
            doc["doc_id"] == group[0]["doc_id"],
        )
        for group in groups.values()
        for doc in group
    )
    expected_docs = [group[0] for group in groups.values()]
    made_up.assert_docs_equal(
        drop_exact_duplicates(docs_df, hash_of=hash_of), docs_df, expected_docs
    )


def test_empty_input_returns_no_rows(no_docs):
    assert (
        find_exact_duplicates(no_docs).isEmpty()
        and drop_exact_duplicates(no_docs).isEmpty()
    )
