"""Skew-resistant equi-joins for tables in which one key holds a large share of the rows.

A shared hosting domain, or a chain with a row per shop, can account for a third of a table.
Aggregations handle this through partial aggregation before the shuffle. Joins need these helpers.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samefirm.functions.text import quoted

# A key with more matches than this is salted into at most MAX_SALTS buckets.
MATCHES_PER_SALT = 64
MAX_SALTS = 4096
# Caps the broadcast table of salted keys (two numbers each). Less frequent keys are not salted.
MAX_SALTED_KEYS = 100_000
# Caps the broadcast Bloom filter of `bloom_split`, in 64-bit words. A saturated filter only
# produces more false positives.
SIEVE_WORDS = 2**20


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split a hot key across many tasks.

    Spark only splits a skewed join if both sides come straight from a shuffle and nothing
    downstream relies on its partitioning. An adjacent `groupBy` on the same key, which is the
    usual case, silently prevents that. Adding the key's hash to the join condition gives the join
    its own partitioning. The hash is an expression rather than a column, so it is not shuffled with
    the rows. Spark still broadcasts a side that turns out to be small.

    `how` must be inner or a left join type. Use this when each left row has few matches; otherwise
    see `fan_out_join`.
    """
    if how != "inner" and not how.startswith("left"):
        raise ValueError(
            f"A split join keeps the left side's keys, so it cannot be {how!r}"
        )
    aliases = {key: f"_partner_key_{i}" for i, key in enumerate(keys)}
    conditions = [F.xxhash64(*aliases) == F.xxhash64(*aliases.values())]
    if nulls_match:
        conditions += [
            F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
        ]
    else:
        conditions += [F.col(key) == F.col(alias) for key, alias in aliases.items()]
        left = left.select(
            *keys, *[quoted(name) for name in left.columns if name not in keys]
        )
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, keys))})"


def _bloom_split_by_hash(
    probe_df: DataFrame, probe_hash: str, build_df: DataFrame, build_hash: str
) -> tuple[DataFrame, DataFrame]:
    """Split `probe_df` by a Bloom filter in which each `build_df` row sets three bits of one word."""

    def word_index(hash_sql: str) -> str:
        return f"(shiftright({hash_sql}, 18) & {SIEVE_WORDS - 1})"

    def bit_mask(hash_sql: str) -> str:
        positions = (
            f"int(shiftright({hash_sql}, {shift}) & 63)" for shift in (0, 6, 12)
        )
        return " | ".join(f"shiftleft(1L, {position})" for position in positions)

    bloom_filter = build_df.groupBy(F.expr(word_index(build_hash)).alias("_word")).agg(
        F.expr(f"~bit_or({bit_mask(build_hash)})").alias("_unset")
    )
    probed = probe_df.join(
        F.broadcast(bloom_filter), F.expr(f"{word_index(probe_hash)} = _word"), "left"
    )
    may_match = F.expr(f"coalesce(_unset & ({bit_mask(probe_hash)}), 1) = 0")
    candidates, unmatched = (
        probed.filter(cond).drop("_word", "_unset") for cond in (may_match, ~may_match)
    )
    return candidates, unmatched


def bloom_split(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `left` into rows whose keys may occur in `right` and rows whose keys definitely do not.

    `left` is not shuffled, so a join can skip the rows that it would only drop or pass through.
    Rows with equal keys, including nulls, stay together. `right` should be cheap to compute.
    """
    return _bloom_split_by_hash(left, _key_hash_sql(keys), right, _key_hash_sql(keys))


def bloom_prefilter(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the `left` rows whose keys occur in `right`, plus false positives; see `bloom_split`."""
    return bloom_split(left, right, keys)[0]


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose keys may be duplicated and rows whose keys are definitely unique.

    Only hashes are shuffled. `df` is scanned again for each output, so it should be materialized.
    """
    counts = df.groupBy(F.expr(_key_hash_sql(keys)).alias("_hash")).count()
    return _bloom_split_by_hash(
        df, _key_hash_sql(keys), counts.filter(F.col("count") > 1), "_hash"
    )


def sparse_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Run a left or anti `skew_join` on a materialized `left`, shuffling only rows that may match."""
    candidates, unmatched = bloom_split(left, right, keys)
    return union_by_name(
        [skew_join(candidates, right, keys, how, nulls_match=nulls_match), unmatched]
    )


def sparse_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], *, nulls_match: bool = False
) -> DataFrame:
    """Run `semi_join` with a Bloom filter before the shuffle. Use it when most rows do not match."""
    return semi_join(
        bloom_prefilter(left, right, keys), right, keys, nulls_match=nulls_match
    )


def semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], *, nulls_match: bool = False
) -> DataFrame:
    """Return the `left` rows whose keys occur in `right`, which must have no hot keys."""
    matched = skew_join(
        left, right.select(*keys), keys, "left_semi", nulls_match=nulls_match
    )
    return matched.select(*map(quoted, left.columns))


def anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], *, nulls_match: bool = False
) -> DataFrame:
    """Return the `left` rows whose keys do not occur in `right`, which must have no hot keys."""
    unmatched = skew_join(
        left, right.select(*keys), keys, "left_anti", nulls_match=nulls_match
    )
    return unmatched.select(*map(quoted, left.columns))


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    partners: int = MATCHES_PER_SALT,
) -> DataFrame:
    """Run a salted inner join on keys that may have many rows on both sides.

    AQE sizes tasks by their input, so it overlooks a small partition that produces a huge output.
    This join hashes a hot key's right rows into salt buckets of about `partners` rows and
    replicates its left rows to every bucket, keeping each task's output proportional to its input.

    The right side is counted eagerly, so it should be cheap to compute.
    """
    key_hash = F.xxhash64(*keys)
    hot_keys = (
        right.groupBy(key_hash.alias("_crowded_key"))
        .agg(F.ceil(F.count("*") / partners).alias("_salts"))
        .filter(F.col("_salts") > 1)
    )
    top_hot_keys = hot_keys.orderBy(F.desc("_salts")).limit(MAX_SALTED_KEYS).toArrow()
    if not len(top_hot_keys):
        return skew_join(left, right, keys)

    salt_lookup = F.broadcast(left.sparkSession.createDataFrame(top_hot_keys))
    is_hot_key = key_hash == F.col("_crowded_key")
    num_salts = F.least(F.coalesce("_salts", F.lit(1)), F.lit(MAX_SALTS))
    replicated_left = left.join(salt_lookup, is_hot_key, "left").select(
        *left.columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt")
    )
    salted_right = right.join(salt_lookup, is_hot_key, "left").select(
        *right.columns, F.pmod(F.xxhash64(*right.columns), num_salts).alias("_salt")
    )
    return skew_join(
        replicated_left, salted_right.hint("merge"), [*keys, "_salt"]
    ).drop("_salt")


def less_than_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], low_col: str, high_col: str
) -> DataFrame:
    """Inner join on `keys` and on `low_col` < `high_col`, both non-negative bigint columns.

    Rows outside the other side's range are dropped first. The rest are joined on the highest bit in
    which their values differ, so every generated pair satisfies the inequality and appears once.
    """
    left_min = left.groupBy(*keys).agg(F.min(low_col).alias("_bound"))
    right_max = right.groupBy(*keys).agg(F.max(high_col).alias("_bound"))

    def explode_bits(
        df: DataFrame, value_col: str, max_col: str, bit_value: int
    ) -> DataFrame:
        positions = F.explode(F.sequence(F.lit(0), F.length(F.bin(max_col)) - 1))
        prefix = F.call_function("shiftright", F.col(value_col), F.col("_bit"))
        exploded = df.withColumn("_bit", positions).filter(prefix % 2 == bit_value)
        return exploded.withColumn("_above", F.shiftright(prefix, 1)).drop("_bound")

    low_rows = skew_join(left, right_max, keys).filter(F.col(low_col) < F.col("_bound"))
    high_rows = skew_join(right, left_min, keys).filter(
        F.col(high_col) > F.col("_bound")
    )
    sides = explode_bits(low_rows, low_col, "_bound", 0), explode_bits(
        high_rows, high_col, high_col, 1
    )
    return fan_out_join(*sides, [*keys, "_bit", "_above"]).drop("_bit", "_above")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
