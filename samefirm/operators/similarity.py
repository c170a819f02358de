"""Text similarity self-joins that avoid comparing all pairs.

Both joins bucket texts so that any two similar texts share a bucket. Fixed blocking keys cause skew
on company names, since thousands share a suffix such as "Trading Ltd". Oversized buckets are
therefore split recursively on the parts their texts do not yet share. No bucket that could add a
pair is dropped or truncated, and every candidate is verified on its full text, so results are exact.

A bucket entry has the columns `bucket`, `stored` (index side: the smaller text of a pair), `seeking`
(probe side: the larger text) and `divisible_up_to`, the largest bucket size worth splitting again.
The `crowd` parameter sets the split threshold.
"""

from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import partial
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samefirm.functions.aggregates import unique_value_or_null, collect_sorted_set
from samefirm.operators.joins import (
    fan_out_join,
    split_duplicate_candidates,
    bloom_prefilter,
    sparse_join,
    skew_join,
    union_by_name,
)
from samefirm.sources.scratch import Materializer, materialize

# The bucket size above which splitting is cheaper than comparing.
BUCKET_SPLIT_THRESHOLD = 32
# Larger sets have too many rare tokens for one bucket each, and are split only by token partition.
MAX_SHORT_SET_PARTS = 12

# Trigrams are encoded as base-36 integers, so there are at most this many.
TRIGRAM_COUNT = 36**3


def _generate_candidate_pairs(
    entries: DataFrame,
    split_buckets: Callable[[DataFrame], DataFrame],
    crowd: int,
    columns: Sequence[str],
    keep: Materializer,
    may_match: Column | bool = True,
) -> DataFrame:
    """Split oversized buckets, then pair index-side `<column>_a` with probe-side `<column>_b`.

    A split leaves most entries in singleton buckets. These are pruned before the next shuffle, as
    are buckets for which the aggregate predicate `may_match` rules out every pair.
    """
    finalized, bucket_size = [], F.count("*")
    smaller_side_count = F.least(F.count_if("stored"), F.count_if("seeking"))
    needs_split = (smaller_side_count > crowd) & (
        bucket_size <= F.min("divisible_up_to")
    )
    has_pair = (smaller_side_count > 0) & (bucket_size > 1) & may_match
    aggregates = (
        bucket_size.alias("members"),
        needs_split.alias("due"),
        has_pair.alias("has_pair"),
    )
    while True:
        entries = keep(entries)
        duplicate_candidates, _ = split_duplicate_candidates(entries, ["bucket"])
        buckets = keep(
            duplicate_candidates.groupBy("bucket").agg(*aggregates).filter("has_pair")
        )
        oversized = buckets.filter("due").select("bucket", "members")
        joinable_entries = bloom_prefilter(
            entries, buckets.filter("NOT due"), ["bucket"]
        )
        if oversized.isEmpty():
            break
        finalized.append(
            sparse_join(joinable_entries, oversized, ["bucket"], "left_anti")
        )
        entries_to_split = skew_join(
            bloom_prefilter(entries, oversized, ["bucket"]), oversized, ["bucket"]
        )
        entries = split_buckets(entries_to_split).drop("members")
    # Force a sort-merge join: Spark's size estimate misses rows added by splits, so a broadcast is unsafe.
    entries = union_by_name([*finalized, joinable_entries]).hint("merge")

    def select_side(role: str, suffix: str) -> DataFrame:
        aliased = [F.col(column).alias(f"{column}_{suffix}") for column in columns]
        return entries.filter(role).select("bucket", *aliased)

    return fan_out_join(
        select_side("seeking", "b"),
        select_side("stored", "a"),
        ["bucket"],
        partners=crowd,
    )


def _common_prefix_length(text: Column) -> Column:
    """Return an aggregate expression for the length of a group's longest common prefix."""
    first, last = F.min(text), F.max(text)
    lengths = F.sequence(F.lit(0), F.length(first))
    return F.array_max(F.filter(lengths, lambda n: F.left(first, n) == F.left(last, n)))


def _strip_common_affixes(entries: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix from `rest`, preserving edit distances."""
    rest, prefix_length = F.col("rest"), F.col("head")
    affix_lengths = entries.groupBy("bucket").agg(
        _common_prefix_length(rest).alias("head"),
        _common_prefix_length(F.reverse(rest)).alias("tail"),
    )
    removed_length = F.least(prefix_length + F.col("tail"), "length")
    stripped_columns = {
        "rest": F.substring(rest, prefix_length + 1, F.length(rest) - removed_length),
        "length": F.col("length") - removed_length,
    }
    return (
        skew_join(entries, affix_lengths, ["bucket"])
        .withColumns(stripped_columns)
        .drop("head", "tail")
    )


def _split_by_segment(entries: DataFrame, max_distance: int) -> DataFrame:
    """Bucket by each of `max_distance + 1` segments of `rest`, removing the segment used.

    At least one segment must be unedited, shifted by no more than the preceding edits allow (Li,
    Deng, Wang and Feng, "Pass-Join", 2011). Removing it from both texts does not increase their
    distance, so the split can be applied recursively. `length` is the index-side length of `rest`.
    """
    segment_shifts = [
        F.struct(F.lit(segment).alias("segment"), F.lit(shift).alias("shift"))
        for segment in range(max_distance + 1)
        for shift in range(-segment, segment + 1)
    ]
    segment = F.col("segment")
    shift = F.col("shift")
    length = F.col("length")
    start, end = (
        F.floor(length * (segment + step) / (max_distance + 1)).cast("int")
        for step in (0, 1)
    )
    remaining_shift = F.length("rest") - length - shift
    is_valid_shift = F.when(F.col("stored"), shift == 0).otherwise(
        (F.abs(remaining_shift) <= max_distance - segment)
        & (start + shift >= 0)
        & (end + shift <= F.length("rest"))
    )
    segment_text = F.substring("rest", start + shift + 1, end - start)
    return (
        entries.select("*", F.inline(F.array(*segment_shifts)))
        .filter(is_valid_shift)
        .withColumns(
            {
                "bucket": F.xxhash64("bucket", segment, segment_text),
                "rest": F.overlay("rest", F.lit(""), start + shift + 1, end - start),
                "length": length - (end - start),
                "divisible_up_to": F.when(
                    length - (end - start) > max_distance, inf
                ).otherwise(0),
            }
        )
        .drop("segment", "shift")
    )


def edit_distance_self_join(
    texts: DataFrame,
    group: Sequence[str],
    max_distance: int,
    crowd: int = BUCKET_SPLIT_THRESHOLD,
    keep: Materializer = materialize,
) -> DataFrame:
    """Find `text` pairs in the same `group` with a Levenshtein `distance` of 1 to `max_distance`.

    `texts` must be distinct. Each pair appears once, as `text_a` and `text_b`.
    """

    def build_role(stored: bool, length_diff: int) -> Column:
        length = F.length("text") - length_diff
        return F.struct(F.lit(stored).alias("stored"), length.alias("length"))

    roles = F.array(
        build_role(True, 0),
        *[build_role(False, length_diff) for length_diff in range(max_distance + 1)],
    )
    entries = (
        texts.select(F.struct(*group).alias("group"), "text", F.inline(roles))
        .filter(F.col("length") >= 0)
        .withColumns(
            {
                "bucket": F.xxhash64("group", "length"),
                "rest": F.col("text"),
                "seeking": ~F.col("stored"),
            }
        )
    )

    def split_buckets(entries_to_split: DataFrame) -> DataFrame:
        return _split_by_segment(_strip_common_affixes(entries_to_split), max_distance)

    a, b = F.col("text_a"), F.col("text_b")
    return (
        _generate_candidate_pairs(
            _split_by_segment(entries, max_distance),
            split_buckets,
            crowd,
            ["group", "text"],
            keep,
        )
        .filter(F.col("group_a") == F.col("group_b"))
        .filter((F.length(a) < F.length(b)) | (a < b))
        .select("group_a.*", a, b, F.levenshtein(a, b, max_distance).alias("distance"))
        .filter(F.col("distance") > 0)
        .distinct()
    )


def _build_trigram_sets(texts: DataFrame) -> DataFrame:
    """Return each `text` with an `id`, its distinct trigram `tokens` (rarest first) and `parity`.

    `parity` is a 64-bit XOR signature in which each token flips one bit. The Hamming distance of two
    signatures is a lower bound on the number of differing tokens, which cheaply prunes nearly all
    candidates.
    """

    def encode_trigram(start: Column) -> Column:
        return F.conv(F.substring("text", start, 3), 36, 10).cast("bigint")

    codes = F.transform(F.sequence(F.lit(1), F.length("text") - 2), encode_trigram)
    trigrams = texts.filter(F.length("text") >= 3).select(
        "text", F.explode(F.array_distinct(codes)).alias("trigram")
    )
    tokens = trigrams.groupBy("trigram").agg(
        (F.count("*") * TRIGRAM_COUNT + F.col("trigram")).alias("token"),
        F.expr("shiftleft(1L, pmod(hash(trigram), 64))").alias("bit"),
    )
    return (
        trigrams.join(F.broadcast(tokens), "trigram")
        .groupBy("text")
        .agg(
            collect_sorted_set("token").alias("tokens"),
            F.bit_xor("bit").alias("parity"),
        )
        .withColumns({"size": F.size("tokens"), "id": F.monotonically_increasing_id()})
    )


def _ceil_fraction(fraction: Fraction, size: Column) -> Column:
    return F.ceil(size * fraction.numerator / fraction.denominator).cast("int")


def _bucket_by_rare_token(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Bucket by size class and, for short sets, by each of the rarest tokens (prefix filtering).

    A set can skip only a few tokens before it falls below the threshold, and fewer still as the
    smaller of a pair (Xiao, Wang, Lin and Yu, "Efficient similarity joins", 2008). A size class is
    identified by `parts`, which exceeds the number of tokens by which its sets can differ from a match.
    """
    size = F.col("size")
    position = F.col("passed")
    num_parts = F.col("parts")
    max_diff_ratio = (1 - threshold) / threshold

    def get_num_parts(smaller_size: Column) -> Column:
        max_differences = F.floor(
            smaller_size * max_diff_ratio.numerator / max_diff_ratio.denominator
        )
        step = F.pow(2, F.greatest(F.length(F.bin(max_differences)) - 3, F.lit(0)))
        return ((F.floor(max_differences / step) + 1) * step).cast("int")

    min_match_size = _ceil_fraction(threshold, size)
    size_classes = F.array_distinct(
        F.transform(F.sequence(min_match_size, size), get_num_parts)
    )
    max_index_position = size - _ceil_fraction(2 * threshold / (1 + threshold), size)
    is_short = num_parts <= MAX_SHORT_SET_PARTS
    max_probe_position = F.when(is_short, size - min_match_size).otherwise(0)
    return (
        sets.withColumn("parts", F.explode(size_classes))
        .withColumn("passed", F.explode(F.sequence(F.lit(0), max_probe_position)))
        .select(
            "id",
            "size",
            "parity",
            "parts",
            F.xxhash64(num_parts, F.when(is_short, F.get("tokens", position))).alias(
                "bucket"
            ),
            F.get("tokens", position - 1).alias("last_passed"),
            (
                (num_parts == get_num_parts(size)) & (position <= max_index_position)
            ).alias("stored"),
            F.lit(True).alias("seeking"),
            F.lit(inf).alias("divisible_up_to"),
        )
    )


def _split_by_token_partition(entries: DataFrame, sets: DataFrame) -> DataFrame:
    """Rehash each set's tokens into `parts` partitions, and bucket by each partition's contents.

    Similar sets differ in too few tokens to differ in every partition. A partition has about four
    tokens, regardless of text length. If a bucket shrinks too little to halve the comparisons, its
    sets are highly similar and it is not split again.
    """
    num_parts = F.col("parts")
    partition_ids = F.transform(
        "tokens", lambda token: F.pmod(F.xxhash64("bucket", token), num_parts)
    )
    partition_tokens = F.filter(
        "tokens", lambda _, i: F.col("places")[i] == F.col("part")
    )
    sub_bucket_columns = {
        "bucket": F.xxhash64("bucket", "part", partition_tokens),
        "divisible_up_to": F.col("members") / F.sqrt(2 * num_parts),
    }
    return (
        skew_join(entries, sets.select("id", "tokens"), ["id"])
        .withColumn("places", partition_ids)
        .withColumn("part", F.explode(F.sequence(F.lit(0), num_parts - 1)))
        .withColumns(sub_bucket_columns)
        .select(*entries.columns)
    )


def trigram_similarity_self_join(
    texts: DataFrame,
    threshold: Fraction,
    crowd: int = BUCKET_SPLIT_THRESHOLD,
    keep: Materializer = materialize,
) -> DataFrame:
    """Find pairs of different `text` with a trigram Jaccard `similarity` of at least `threshold`.

    `texts` must be distinct and consist of a-z and 0-9. Each pair appears once, as `text_a` and
    `text_b`. Buckets reference sets by id; tokens are joined in only to split buckets and to verify
    candidate pairs.
    """
    sets = keep(_build_trigram_sets(texts))
    entries = _bucket_by_rare_token(sets, threshold)
    split_buckets = partial(_split_by_token_partition, sets=sets)
    total_size = F.col("size_a") + F.col("size_b")
    tolerance = (1 - threshold) / (1 + threshold)

    def is_within_tolerance(
        diff_count: Column, token_count: Column = total_size
    ) -> Column:
        return diff_count * tolerance.denominator <= token_count * tolerance.numerator

    is_dissimilar_pair = (F.count("*") == 2) & ~is_within_tolerance(
        F.bit_count(F.bit_xor("parity")), F.sum("size")
    )
    # Two sets that skipped the same token are already paired in that token's bucket.
    is_redundant_bucket = (
        F.bool_and(F.isnotnull("last_passed"))
        & unique_value_or_null("last_passed").isNotNull()
    )
    columns = ["id", "size", "parity", "last_passed"]
    candidates = _generate_candidate_pairs(
        entries,
        split_buckets,
        crowd,
        columns,
        keep,
        ~(is_dissimilar_pair | is_redundant_bucket),
    )
    is_redundant_pair = (F.col("last_passed_a") == F.col("last_passed_b")).eqNullSafe(
        True
    )
    hamming_distance = F.bit_count(F.col("parity_a").bitwiseXOR(F.col("parity_b")))
    pairs = (
        candidates.filter(
            is_within_tolerance(
                F.greatest(hamming_distance, F.col("size_b") - F.col("size_a"))
            )
        )
        .filter(
            ~is_redundant_pair & (F.array("size_a", "id_a") < F.array("size_b", "id_b"))
        )
        .select("id_a", "id_b")
        .distinct()
    )
    for side in "ab":
        aliased_sets = sets.toDF(*[f"{column}_{side}" for column in sets.columns])
        pairs = skew_join(pairs, aliased_sets, [f"id_{side}"])
    overlap = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return pairs.filter(is_within_tolerance(total_size - 2 * overlap)).select(
        F.least("text_a", "text_b").alias("text_a"),
        F.greatest("text_a", "text_b").alias("text_b"),
        (overlap / (total_size - overlap)).alias("similarity"),
    )
