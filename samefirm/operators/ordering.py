"""Ranking, running totals and lag/lead for groups of any size.

A plain window sorts each group in one task. These functions instead range-partition the rows into
evenly sized buckets, apply the window per bucket, and carry one value across each bucket boundary.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from samefirm.sources.scratch import Materializer, materialize

RANGE_BUCKET_COL = "_slice"


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str | None = None,
    *,
    with_ties: bool = False,
) -> DataFrame:
    """Return the rows in the top `n` ranks of each group, with the rank in `rank_col` if given.

    For `n` up to 1,000, Spark also applies the limit before the shuffle, so each task shuffles
    only its top-ranked rows regardless of group size.
    """
    rank_expr = F.dense_rank() if with_ties else F.row_number()
    ranked = df.withColumn(
        "_place", rank_expr.over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    top_rows = ranked.filter(F.col("_place") <= n)
    return (
        top_rows.withColumnRenamed("_place", rank_col)
        if rank_col
        else top_rows.drop("_place")
    )


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, keys, order_by, 1)


def with_range_bucket(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    materializer: Materializer = materialize,
) -> DataFrame:
    """Add `RANGE_BUCKET_COL`, a bucket ID that is non-decreasing in each group's sort order."""
    return materializer(
        df.repartitionByRange(*keys, *order_by).withColumn(
            RANGE_BUCKET_COL, F.spark_partition_id()
        )
    )


def _with_bucket_carry(
    bucketed: DataFrame, keys: Sequence[str], summary_expr: Column, carry_expr: Column
) -> DataFrame:
    """Add `_carry` by evaluating `carry_expr` over the `_summary` of the group's other buckets."""
    carry_values = (
        bucketed.groupBy(*keys, RANGE_BUCKET_COL)
        .agg(summary_expr.alias("_summary"))
        .select(*keys, RANGE_BUCKET_COL, carry_expr.alias("_carry"))
        .filter(F.col("_carry").isNotNull())
    )
    # Safe to broadcast: only one group can span each boundary, so there are fewer rows than buckets.
    return bucketed.join(F.broadcast(carry_values), [*keys, RANGE_BUCKET_COL], "left")


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    amount: Column,
    output_col: str,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Add the cumulative sum of `amount` within each group. Keys must be non-null."""
    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy(RANGE_BUCKET_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_window = Window.partitionBy(*keys, RANGE_BUCKET_COL).orderBy(*order_by)
    bucketed = with_range_bucket(df, keys, order_by, materializer)
    with_carry = _with_bucket_carry(
        bucketed, keys, F.sum(amount), F.sum("_summary").over(preceding_buckets)
    )
    running_sum = F.sum(amount).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return with_carry.select(
        *df.columns, (F.zeroifnull("_carry") + running_sum).alias(output_col)
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    rank_col: str,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Add a 1-based row number within each group as `rank_col`. Keys must be non-null."""
    return with_running_total(df, keys, order_by, F.lit(1), rank_col, materializer)


def with_adjacent_value(
    bucketed: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
    *,
    following: bool = False,
) -> DataFrame:
    """Add the lag of `value_col` within each group as `output_col`, or the lead if `following`.

    `bucketed` must be the output of `with_range_bucket`, or a subset of it, for the same keys and
    ordering. The keys and `value_col` must be non-null.
    """
    offset_fn, boundary_agg = (F.lead, F.min_by) if following else (F.lag, F.max_by)
    across_buckets = offset_fn("_summary").over(
        Window.partitionBy(*keys).orderBy(RANGE_BUCKET_COL)
    )
    within_bucket = offset_fn(value_col).over(
        Window.partitionBy(*keys, RANGE_BUCKET_COL).orderBy(*order_by)
    )
    with_carry = _with_bucket_carry(
        bucketed, keys, boundary_agg(value_col, F.struct(*order_by)), across_buckets
    )
    return with_carry.select(
        *bucketed.columns, F.coalesce(within_bucket, "_carry").alias(output_col)
    )
