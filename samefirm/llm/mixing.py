"""Source mixing to target weights using weighted fair queueing.

Each source is a queue of its documents, in a new random order each epoch. A document's virtual
finish time is its queue's running token total, including itself, divided by the source's weight.
The mix merges all queues by finish time and is truncated at the budget, so every prefix also has
the target proportions. An exhausted queue's share is redistributed to the others.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samefirm.llm.columns import text_or_empty, row_struct, word_count
from samefirm.llm.steps import steps
from samefirm.operators.joins import skew_join
from samefirm.operators.ordering import with_row_number, with_running_total
from samefirm.sources.scratch import materialize

MAX_EPOCHS = 3

# Composite key that distinguishes documents even if their ids are null or duplicated.
_DOCUMENT_KEY = ("doc_id", "source", "text_hash")


class MixResult(NamedTuple):
    """The result of mixing sources.

    Attributes:
        schedule: One row for each time a document is sampled, with its `epoch`, its `finish_time`
            and the token `position` at which it ends in the mix.
        allocation: One row per input row, with its `size`, the number of `copies` and tokens
            (`taken`) it contributes to the mix, and its source's `source_size` and `target`.
        documents: The input rows with all their columns, once for each time they are sampled.
    """

    schedule: DataFrame
    allocation: DataFrame
    documents: DataFrame


def _select_with_document_key(docs: DataFrame, *columns: Column) -> DataFrame:
    return docs.select(
        "doc_id", "source", F.xxhash64("text").alias("text_hash"), *columns
    )


def cyclic_weights(docs: DataFrame, cycle: int = 3) -> DataFrame:
    """Assign each `source` a `weight` cycling from 1 to `cycle`, in code point order, null last."""
    sources = docs.select("source").distinct()
    ranked = with_row_number(sources, [], [F.asc_nulls_last("source")], "rank")
    return ranked.select("source", ((F.col("rank") - 1) % cycle + 1).alias("weight"))


def _source_token_quota(sources: DataFrame, budget: int, max_epochs: int) -> Column:
    """Return each source's share of the budget, redistributing exhausted sources' shortfall."""
    capacity = F.col("source_size") * max_epochs
    weight = F.col("weight")
    tokens_per_weight, prev_n_exhausted = 0.0, -1
    while True:
        is_exhausted = capacity <= weight * tokens_per_weight
        n_exhausted, exhausted_tokens, active_weight = sources.agg(
            F.count_if(is_exhausted),
            F.sum(F.when(is_exhausted, capacity).otherwise(0)),
            F.sum(F.when(~is_exhausted, weight)),
        ).first()
        if n_exhausted <= prev_n_exhausted or not active_weight:
            return F.least(capacity.cast("double"), weight * tokens_per_weight)
        tokens_per_weight = (budget - exhausted_tokens) / active_weight
        prev_n_exhausted = n_exhausted


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    size: Column | None = None,
    seed: int = 0,
) -> MixResult:
    """Sample documents so that each source contributes its weighted share of `budget` tokens.

    Texts are excluded from all sorts. Running totals are computed on range partitions, so a source
    of any size is spread over the cluster, and the result does not depend on input partitioning.

    Null sources and ids are treated as ordinary values. Sources without a positive weight and null
    or empty texts are never sampled. Documents are never truncated, regardless of length. Ties in
    finish time are broken pseudorandomly. Duplicate rows are queued together and so are sampled
    equally often. Empty input gives an empty mix.

    Args:
        docs: Rows with `doc_id`, `source` and `text`.
        weights: Rows of `source` and `weight`. Multiple weights for one source are summed.
        budget: Maximum number of tokens in the mix. Defaults to the total in `docs`.
        max_epochs: Maximum number of times a document may be sampled.
        size: Expression for a document's token count. Defaults to its word count.
        seed: Seed for the order within each queue.
    """
    if max_epochs < 1 or (budget or 0) < 0:
        raise ValueError(
            "A mix needs at least one epoch and a budget that is not negative"
        )
    size = (
        word_count(text_or_empty())
        if size is None
        else F.greatest(size.cast("long"), F.lit(0))
    )
    n_tokens = F.col("size") * F.col("rows")
    doc_sizes = _select_with_document_key(docs, size.alias("size"))
    entries = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("rows"))
    )
    sources = skew_join(
        entries.groupBy("source").agg(F.sum(n_tokens).alias("source_size")),
        weights.groupBy("source").agg(F.sum("weight").cast("double").alias("weight")),
        ["source"],
        "left",
        nulls_match=True,
    )
    sources = materialize(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    sources = sources.withColumn(
        "target", _source_token_quota(sources, budget, max_epochs)
    )
    entries = skew_join(entries, sources, ["source"], nulls_match=True)

    def build_sort_key(epoch: Column) -> Column:
        """Build the key that orders a document within its source's queue."""
        random_key = F.xxhash64(F.lit(seed), epoch, *_DOCUMENT_KEY)
        return F.struct(epoch.alias("epoch"), random_key.alias("lot"), *_DOCUMENT_KEY)

    queued = (
        entries.filter("weight > 0 AND size > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .withColumns(
            {"queue": F.struct("source"), "entry": build_sort_key(F.col("epoch"))}
        )
        .select("queue", "entry", "size", "rows", "weight")
    )
    with steps(docs.sparkSession) as persist:
        running_totals = with_running_total(
            queued, ["queue"], ["entry"], n_tokens, "served", persist
        )
        finish_time = (F.col("served") / F.col("weight")).alias("finish_time")
        finish_times = running_totals.select("entry", "size", "rows", finish_time)
        merged = with_running_total(
            finish_times, [], ["finish_time", "entry"], n_tokens, "position", persist
        )
        schedule = materialize(merged.filter(F.col("position") <= budget))

    # The mix takes a prefix of each queue, so one cutoff per source determines all copy counts.
    cutoffs = materialize(
        schedule.groupBy("entry.source").agg(F.max("entry").alias("last"))
    )
    cutoff = F.col("last")
    n_epochs = F.zeroifnull(
        cutoff["epoch"] + (build_sort_key(cutoff["epoch"]) <= cutoff).cast("long")
    )
    copies = F.when(F.col("size") > 0, n_epochs).otherwise(0).alias("copies")
    allocation = _repeat_rows(
        skew_join(entries, cutoffs, ["source"], "left", nulls_match=True), "rows"
    )
    sampled_tokens = (copies * F.col("size")).alias("taken")
    return MixResult(
        schedule.select("entry.*", "size", "finish_time", "position").drop("lot"),
        allocation.select(
            *doc_sizes.columns, "source_size", "target", copies, sampled_tokens
        ),
        _select_sampled_rows(
            _select_with_document_key(docs, row_struct(), size.alias("size")),
            cutoffs,
            copies,
        ),
    )


def _repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    return df.withColumn("_turn", F.explode(F.sequence(F.lit(1), count_col))).drop(
        "_turn"
    )


def _select_sampled_rows(
    df: DataFrame, cutoffs: DataFrame, copies: Column
) -> DataFrame:
    repeats = F.explode(F.array_repeat(F.lit(0), copies.cast("int")))
    return (
        skew_join(df, cutoffs, ["source"], nulls_match=True)
        .select("row", repeats)
        .select("row.*")
    )
