"""Shard assignment using longest-processing-time (LPT) scheduling.

Groups of rows that must be co-located are assigned, largest first, to the least loaded shard.
Groups of equal size are interchangeable, so the scheduler only needs a histogram of group sizes.
That histogram is streamed and has fewer than sqrt(2 * total size) rows, regardless of the number
of groups. The groups and their rows are never collected on a single node, yet the shard loads
exactly match those of the sequential algorithm.
"""

import heapq
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samefirm.llm.columns import text_or_empty
from samefirm.llm.steps import steps
from samefirm.operators.joins import skew_join
from samefirm.operators.ordering import with_row_number
from samefirm.sources.scratch import Materializer

# A min-heap of (load, shard).
ShardLoads = list[tuple[int, int]]


def _prefill_shards(loads: ShardLoads, size: int, n_groups: int) -> Counter[int]:
    """Bulk-assign groups up to the highest load that greedy assignment would bring all shards to."""

    def count_required_groups(target: int) -> Counter[int]:
        return Counter(
            {
                shard: -((load - target) // size)
                for load, shard in loads
                if load < target
            }
        )

    target_loads = range(loads[0][0], loads[0][0] + size * (n_groups + 1), size)
    target_idx = (
        bisect_right(
            target_loads,
            n_groups,
            key=lambda target: count_required_groups(target).total(),
        )
        - 1
    )
    allocation = count_required_groups(target_loads[target_idx])
    loads[:] = sorted((load + size * allocation[shard], shard) for load, shard in loads)
    return allocation


def assign_to_least_loaded(loads: ShardLoads, size: int, n_groups: int) -> Counter[int]:
    """Assign equal-sized groups in turn to the least loaded shard and return counts per shard."""
    allocation = (
        _prefill_shards(loads, size, n_groups) if n_groups > len(loads) else Counter()
    )
    for _ in range(n_groups - allocation.total()):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        allocation[shard] += 1
    return allocation


def _plan_shard_allocation(
    shards: int, histogram: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the target shards for each group size, with the last group rank assigned to each."""
    loads = [(0, shard) for shard in range(shards)]
    for batch in histogram:
        size_counts = zip(batch["group_size"].to_pylist(), batch["count"].to_pylist())
        allocations = [
            assign_to_least_loaded(loads, size, n_groups)
            for size, n_groups in size_counts
        ]
        shard_ids = pa.array(
            [list(counts) for counts in allocations], pa.list_(pa.int32())
        )
        end_ranks = pa.array(
            [list(accumulate(counts.values())) for counts in allocations],
            pa.list_(pa.int64()),
        )
        yield pa.record_batch(
            {"group_size": batch["group_size"], "takers": shard_ids, "ends": end_ranks}
        )


def _assign_groups_to_shards(
    rows: DataFrame, shards: int, materialize: Materializer
) -> DataFrame:
    groups = materialize(rows.groupBy("group").agg(F.sum("size").alias("group_size")))
    histogram = groups.groupBy("group_size").count()
    largest_first = histogram.repartition(1).sortWithinPartitions(F.desc("group_size"))
    schedule = largest_first.mapInArrow(
        partial(_plan_shard_allocation, shards),
        "group_size long, takers array<int>, ends array<long>",
    )
    ranked = with_row_number(groups, ["group_size"], ["group"], "rank", materialize)
    shard_idx = F.size(F.filter("ends", lambda end_rank: end_rank < F.col("rank")))
    scheduled = skew_join(ranked, schedule, ["group_size"])
    return scheduled.select("group", F.get("takers", shard_idx).alias("shard"))


def assign_shards(
    docs: DataFrame,
    shards: int,
    *,
    group: Column | None = None,
    size: Column | None = None,
    carry: Sequence[Column | str] = (),
) -> DataFrame:
    """Return each row's `doc_id`, `size`, zero-based `shard` and contiguous zero-based `slot`.

    Rows in a group get consecutive slots, ordered by id. A group is never split, even if it (or a
    single very long text) exceeds the average shard load; its shard then receives nothing else.
    Ties are broken by key for equal-sized groups and by lowest shard id for equal loads. Null texts
    are treated as empty, null keys form one group, and sizes that are null or below 1 count as 1.
    Rows with null or duplicate ids each get a slot. Empty input produces empty output.

    Args:
        docs: Input with `doc_id`, plus `text` if the default `group` or `size` is used.
        shards: Number of shards.
        group: Grouping key; rows with equal keys share a shard. Defaults to a hash of the text.
        size: Row weight. Defaults to the text's UTF-8 byte length plus one for a separator.
        carry: Expressions on `docs` to pass through in the `carried` struct.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    group = F.unhex(F.sha2(text_or_empty(), 256)) if group is None else group
    size = F.octet_length(text_or_empty()).cast("long") + 1 if size is None else size
    rows = docs.select(
        "doc_id",
        F.struct(group.alias("key")).alias("group"),
        F.greatest(size.cast("long"), F.lit(1)).alias("size"),
        F.struct("doc_id", *carry).alias("carried"),
    )
    with steps(docs.sparkSession) as materialize:
        rows = materialize(rows)
        assigned = skew_join(
            rows, _assign_groups_to_shards(rows, shards, materialize), ["group"]
        )
        numbered = with_row_number(assigned, ["shard"], ["group", "doc_id"], "place")
    return numbered.select(
        "doc_id", "size", "shard", (F.col("place") - 1).alias("slot"), "carried"
    )


def write_shards(assignments: DataFrame, output_dir: str) -> None:
    """Write the `carried` columns as Parquet under `<output_dir>/shard=<n>`, ordered by slot."""
    ordered = assignments.orderBy("shard", "slot").select("shard", "slot", "carried.*")
    ordered.write.partitionBy("shard").parquet(output_dir)
