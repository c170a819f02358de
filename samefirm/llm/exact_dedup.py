"""Exact deduplication: group by a 128-bit content hash, then compare the bytes.

Hashes are counted first, with map-side aggregation. Only candidate duplicates are shuffled and
compared by content, so a hash collision can never merge two different texts.

Both deduplication functions treat null text as empty, compare texts in full regardless of length,
sort null ids last, and return empty output for empty input.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samefirm.llm.columns import single_spaced, text_or_empty, row_struct
from samefirm.llm.steps import split_by_bitmap_filter, steps
from samefirm.operators.joins import skew_join
from samefirm.operators.ordering import first_row_per_group
from samefirm.sources.scratch import materialize

Transform = Callable[[Column], Column]


def content_hash(content: Column) -> Column:
    """Return the 16-byte MD5 hash. It is non-nullable, so joins do not rehash in a null filter."""
    return F.coalesce(F.unhex(F.md5(content)), F.lit(b""))


def _find_duplicate_hashes(hashed: DataFrame) -> DataFrame:
    return materialize(hashed.groupBy("hash").count().filter("count > 1").drop("count"))


def find_exact_duplicates(
    docs: DataFrame,
    *,
    normalise: Transform = single_spaced,
    hash_of: Transform = content_hash,
    carry: Sequence[Column] = (),
) -> DataFrame:
    """Return each row's `doc_id`, its duplicate group's `keep_id` and `group_size`, and `kept`.

    The smallest id in each group is kept. Repeated rows each count towards `group_size`, and all
    rows in the group with that id are flagged as `kept`.

    Args:
        docs: DataFrame with `doc_id` and `text` columns.
        normalise: Normalizes the text before comparison.
        hash_of: Hashes the normalized text. A weak hash is slower but gives the same result.
        carry: Pass-through expressions on `docs`, returned in the `carried` struct.
    """
    hashed = docs.select(
        F.struct("doc_id", *carry).alias("carried"),
        normalise(text_or_empty()).alias("content"),
    ).withColumn("hash", hash_of(F.col("content")))
    doc_id = F.col("carried.doc_id")
    doc_hashes = materialize(hashed.drop("content"))
    duplicate_hashes = _find_duplicate_hashes(doc_hashes)
    (candidates, _), (_, unique_docs) = split_by_bitmap_filter(
        hashed, duplicate_hashes, "hash"
    ), split_by_bitmap_filter(doc_hashes, duplicate_hashes, "hash")
    with steps(docs.sparkSession) as checkpoint:
        candidates = checkpoint(candidates)
        groups = candidates.groupBy("hash", "content").agg(
            F.min(doc_id).alias("keep_id"), F.count("*").alias("group_size")
        )
        group_members = skew_join(candidates, groups, ["hash", "content"])
        group_members = materialize(
            group_members.select("carried", "keep_id", "group_size")
        )
    unique_docs = unique_docs.select("carried", doc_id, F.lit(1))
    is_kept = doc_id.eqNullSafe(F.col("keep_id")).alias("kept")
    return group_members.union(unique_docs).select(
        doc_id, "keep_id", "group_size", is_kept, "carried"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    normalise: Transform = single_spaced,
    hash_of: Transform = content_hash,
) -> DataFrame:
    """Deduplicate by normalized text, keeping one row with the smallest id and all its columns."""
    content = normalise(text_or_empty("row.text"))
    hashed = docs.select(row_struct()).withColumn("hash", hash_of(content))
    candidates, unique_docs = split_by_bitmap_filter(
        hashed, _find_duplicate_hashes(hashed), "hash"
    )
    order_by = [F.asc_nulls_last("row.doc_id"), F.xxhash64("row.text")]
    deduplicated = first_row_per_group(
        candidates.withColumn("content", content), ["hash", "content"], order_by
    )
    return unique_docs.select("row").union(deduplicated.select("row")).select("row.*")
