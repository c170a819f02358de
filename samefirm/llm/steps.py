"""Helpers that reduce the scratch space used by multi-step operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samefirm.session import unless_set
from samefirm.sources.scratch import Materializer, temporary_tables

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BITMAP_WORDS = 1 << 19


@contextmanager
def steps(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes an intermediate result to the cluster's shared storage.

    A materialized result is never recomputed, so Spark is configured to delete its shuffle files
    immediately instead of waiting for garbage collection. The temporary tables are deleted on exit.
    """
    with unless_set(spark, _SHUFFLE_CLEANUP_CONF, "true"), temporary_tables(
        spark
    ) as materialize:
        yield materialize


def split_by_bitmap_filter(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` may be in `lookup_df` and rows whose key definitely is not.

    Only a fixed-size bitmap is broadcast and `df` is not shuffled, so most texts can stay in their
    partitions. False positives in the first result increase as the lookup grows to millions of keys.
    """
    key_hash = F.xxhash64(key)
    word_idx = F.pmod(key_hash, F.lit(_BITMAP_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(key_hash, 58)
    )
    bitmap = lookup_df.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined = df.join(F.broadcast(bitmap), word_idx == F.col("_word"), "left")
    is_bit_set = F.zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    candidates, unmatched = (
        joined.filter(condition) for condition in (is_bit_set, ~is_bit_set)
    )
    return candidates.drop("_word", "_bits"), unmatched.drop("_word", "_bits")
