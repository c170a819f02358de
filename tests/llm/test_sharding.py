"""Test shard assignment against a sequential reference implementation."""

import zlib
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from samefirm.llm import jobs
from samefirm.llm.sharding import assign_shards, assign_to_least_loaded, write_shards
from tests.comparing import rows
from tests.llm.corpus import make_edge_case_docs, make_doc, make_docs_df, read_table


def reference_shard_loads(sizes, num_shards):
    loads = [0] * num_shards
    for size in sorted(sizes, reverse=True):
        loads[loads.index(min(loads))] += size
    return loads


def assert_scheduled(assignments, num_shards):
    """Assert that loads match the reference, groups are not split and slots are contiguous.

    `assignments` contains (group, size, shard, slot) rows.
    """
    group_sizes = Counter()
    shards_by_group = defaultdict(set)
    loads = [0] * num_shards
    slots_by_shard = defaultdict(list)
    for group, size, shard, slot in assignments:
        group_sizes[group] += size
        shards_by_group[group].add(shard)
        loads[shard] += size
        slots_by_shard[shard].append(slot)
    assert loads == reference_shard_loads(group_sizes.values(), num_shards)
    assert all(len(group_shards) == 1 for group_shards in shards_by_group.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("shards", [1, 2, 7, 40])
def test_batch_assignment_matches_sequential_assignment(shards):
    rng = Random(shards)
    for _ in range(30):
        histogram = Counter(
            {rng.randint(1, 10**e): rng.randint(1, 99) for e in range(5)}
        )
        loads = [(0, shard) for shard in range(shards)]
        for size, num_groups in sorted(histogram.items(), reverse=True):
            assert assign_to_least_loaded(loads, size, num_groups).total() == num_groups
        loads_by_shard = [load for load, _ in sorted(loads, key=lambda entry: entry[1])]
        assert loads_by_shard == reference_shard_loads(histogram.elements(), shards)


def test_job_assigns_duplicate_texts_to_same_shard(spark, corpus):
    texts = {
        doc["doc_id"]: (doc["text"] or "").encode()
        for doc in read_table(corpus).to_pylist()
    }
    actual = jobs.sharding(spark, corpus).collect()
    assert sorted(row[:4] + row[6:] for row in actual) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    )
    assert_scheduled(
        [(texts[row.doc_id], row.size, row.shard, row.slot) for row in actual], 8
    )


def test_assigns_and_writes_edge_case_rows_and_skewed_group(
    spark, as_if_large, tmp_path
):
    docs = [
        make_doc(n, "copy" if n % 3 == 0 else str(n), source=str(n % 3 * n))
        for n in range(600)
    ]
    docs_df = make_docs_df(spark, docs + make_edge_case_docs())
    size = F.least(F.length("text"), F.lit(9))
    assigned_df = assign_shards(
        docs_df, 5, group=F.col("source"), size=size, carry=["source"]
    )
    assignments = rows(assigned_df, "carried.source", "size", "shard", "slot")
    assert len(assignments) == docs_df.count()
    assert_scheduled(assignments, 5)

    write_shards(assigned_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert rows(written_df, "shard", "slot", "doc_id") == rows(
        assigned_df, "shard", "slot", "doc_id"
    )


def test_empty_input_returns_no_rows(no_docs):
    assert assign_shards(no_docs, 3).isEmpty()
