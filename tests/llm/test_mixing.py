"""Test source mixing against sequential weighted fair queuing and water-filling references."""

from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from samefirm.llm import jobs
from samefirm.llm.mixing import cyclic_weights, mix_sources
from tests.comparing import rows
from tests.llm.corpus import (
    assert_docs_equal,
    make_edge_case_docs,
    make_doc,
    make_docs_df,
    generate_prose,
    read_table,
    words,
)


def reference_targets(source_sizes: dict) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    while weights:
        rate = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if rate * weights[source] > 3 * source_sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(3 * source_sizes[source], rate * weights.pop(source))
    return targets


def test_job_sizes_and_targets_match_reference(spark, corpus):
    docs = read_table(corpus).to_pylist()
    source_sizes = Counter()
    for doc in docs:
        source_sizes[doc["source"]] += len(words(doc["text"]))
    rows_by_id = {row.doc_id: row for row in jobs.source_mix(spark, corpus).collect()}
    targets = reference_targets(source_sizes)
    assert len(rows_by_id) == len(docs)
    for doc in docs:
        row = rows_by_id[doc["doc_id"]]
        assert (row.size, row.source_size) == (
            len(words(doc["text"])),
            source_sizes[doc["source"]],
        )
        assert row.target == pytest.approx(targets[doc["source"]])
        assert row.taken in {row.size * copies for copies in range(4)}


def test_schedule_follows_fair_queuing_regardless_of_partitioning(spark, as_if_large):
    sources = ["hot"] * 6 + ["b", "b", None, "unweighted"]
    docs = [make_doc(n, "w " * (1 + n % 7), source=sources[n % 10]) for n in range(900)]
    docs += [make_doc(1000 + n, "w w", source="scarce") for n in range(5)]
    weights = {"hot": 1.0, "b": 2.0, None: 0.5, "scarce": 9.0}
    weights_df = spark.createDataFrame(weights.items(), "source string, weight double")
    mix = mix_sources(make_docs_df(spark, docs), weights_df, budget=2500)

    schedule = mix.schedule.orderBy("position").collect()
    tokens_by_source = Counter()
    assert [row.position for row in schedule] == list(
        accumulate(r.size for r in schedule)
    )
    assert 2500 - 7 < schedule[-1].position <= 2500
    assert [row.finish_time for row in schedule] == sorted(
        r.finish_time for r in schedule
    )
    for row in schedule:
        tokens_by_source[row.source] += row.size
        assert row.finish_time == tokens_by_source[row.source] / weights[row.source]
    assert tokens_by_source["scarce"] == 30
    totals_df = mix.allocation.groupBy("source", "target").agg(F.sum("taken"))
    for source, target, allocated_tokens in totals_df.collect():
        assert (
            allocated_tokens
            == tokens_by_source[source]
            == pytest.approx(target, abs=14)
        )

    single_partition_mix = mix_sources(
        make_docs_df(spark, docs[::-1], partitions=1), weights_df, budget=2500
    )
    assert rows(single_partition_mix.schedule) == rows(mix.schedule)


def test_edge_case_rows_are_replicated_according_to_allocation(spark):
    docs = [
        *make_edge_case_docs(),
        *[make_doc(n, generate_prose(n), source="z") for n in range(9)],
    ]
    docs_df = make_docs_df(spark, docs)
    mix = mix_sources(docs_df, cyclic_weights(docs_df))
    allocation = mix.allocation.collect()
    copy_counts = defaultdict(set)
    assert Counter((row.doc_id, row.size) for row in allocation) == Counter(
        (doc["doc_id"], len(words(doc["text"]))) for doc in docs
    )
    for row in allocation:
        copy_counts[row.doc_id, row.source, row.text_hash].add(row.copies)
        assert row.size or not row.copies
    hash_by_text = dict(docs_df.select("text", F.xxhash64("text")).collect())
    expected = []
    for doc in docs:
        (num_copies,) = copy_counts[
            doc["doc_id"], doc["source"], hash_by_text[doc["text"]]
        ]
        expected += [doc] * num_copies
    assert expected
    assert_docs_equal(mix.documents, docs_df, expected)


def test_empty_input_returns_empty_mix(no_docs):
    mix = mix_sources(no_docs, cyclic_weights(no_docs))
    assert mix.schedule.isEmpty() and mix.allocation.isEmpty()
