"""Summarize, sample and flag a quarter's corrections for manual review before ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samefirm.functions.aggregates import collect_sorted_set
from samefirm.operators import propagation, shortcuts
from samefirm.operators.joins import (
    sparse_semi_join,
    less_than_join,
    bloom_prefilter,
    union_by_name,
)
from samefirm.operators.ordering import top_n_per_group
from samefirm.sources.scratch import materialize


def summarize_impact(counts: DataFrame, people_counts: DataFrame) -> DataFrame:
    """Roll up `correction_counts` by attribute, rule and country; rolled-up columns are null.

    A company's people are counted once per group, regardless of its number of corrections.
    """
    dimensions = ["attribute", "rule_name", "company_country"]

    def roll_up_by(df: DataFrame, entity_key: str) -> DataFrame:
        grouping_sets = [
            [*dimensions[:depth], entity_key] for depth in range(len(dimensions) + 1)
        ]
        return df.groupingSets(grouping_sets, *dimensions, entity_key)

    companies = roll_up_by(
        propagation.with_people_counts(counts, people_counts), "company_id"
    ).agg(
        F.sum("corrections").alias("corrections"), F.max("total_count").alias("people")
    )
    domains = roll_up_by(counts, "primary_domain").count()
    grand_total_placeholder = counts.sparkSession.range(1)
    return (
        companies.unionByName(domains, allowMissingColumns=True)
        .unionByName(grand_total_placeholder, allowMissingColumns=True)
        .groupBy(*dimensions)
        .agg(
            F.sum("corrections").alias("corrections"),
            F.count("company_id").alias("companies"),
            F.count("primary_domain").alias("domains"),
            F.sum("people").alias("people"),
        )
        .fillna(0)
    )


def review_queue(
    siblings: DataFrame, masters: DataFrame, people_counts: DataFrame, queue_size: int
) -> DataFrame:
    """Return the corrected companies with the most people, per attribute and country.

    Proposed values are computed only for the companies in the queue.
    """
    queue_keys = ["attribute", "company_country"]
    entry_keys = ["attribute", "company_country", "company_id"]
    corrected = (
        shortcuts.correction_counts(siblings, masters).select(*entry_keys).distinct()
    )
    sort_order = [F.desc("total_count"), F.asc("company_id")]
    with_counts = propagation.with_people_counts(corrected, people_counts)
    queued = materialize(
        top_n_per_group(with_counts, queue_keys, sort_order, queue_size, "queue_rank")
    )
    records = materialize(sparse_semi_join(siblings, queued, entry_keys))
    proposal_counts = (
        propagation.proposals(
            records, bloom_prefilter(masters, records, propagation.JOIN_KEYS)
        )
        .groupBy(*entry_keys)
        .agg(F.count_distinct("new_value").alias("proposed_values"))
    )
    return queued.join(proposal_counts, entry_keys).select(
        *queue_keys, "queue_rank", "company_id", "total_count", "proposed_values"
    )


def stratified_sample(counts: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample `sample_size` corrected companies per attribute and rule by a seeded hash of their id."""
    stratum_keys = ["attribute", "rule_name"]
    population = counts.select(*stratum_keys, "company_id").distinct()
    sample_hash = F.xxhash64(F.lit(seed), *population.columns)
    sampled = top_n_per_group(
        population, stratum_keys, [sample_hash, "company_id"], sample_size
    )
    return sampled.join(
        population.groupBy(*stratum_keys).agg(F.count("*").alias("stratum_size")),
        stratum_keys,
    )


def find_conflicts(siblings: DataFrame, masters: DataFrame) -> DataFrame:
    """Find markets that receive multiple values for the same attribute."""
    return (
        shortcuts.get_correction_values_per_market(siblings, masters)
        .groupBy("attribute", "domain", "countryCode")
        .agg(
            F.count("*").alias("value_count"),
            collect_sorted_set("value").alias("delivered_values"),
        )
        .filter(F.col("value_count") > 1)
    )


def find_drastic_changes(
    siblings: DataFrame, masters: DataFrame, factor: int
) -> DataFrame:
    """Find numeric corrections that multiply or divide a positive value by `factor` or more.

    The inequality join never generates sibling-master pairs whose values are closer than that.
    """
    if factor < 2:
        raise ValueError("A drastic change is at least twofold")

    def select_positive_values(
        records: DataFrame, company_column: str, value_column: str
    ) -> DataFrame:
        typed = records.select(
            *propagation.JOIN_KEYS, company_column, F.col(value_column).cast("bigint")
        )
        return materialize(typed.filter(F.col(value_column) > 0).distinct())

    def join_by_min_ratio(
        low_df: DataFrame, low_column: str, high_df: DataFrame, high_column: str
    ) -> DataFrame:
        lower_bounds = low_df.withColumn("low", F.col(low_column) - 1)
        upper_bounds = high_df.withColumn(
            "high", F.call_function("div", F.col(high_column), F.lit(factor))
        )
        return less_than_join(
            lower_bounds, upper_bounds, propagation.JOIN_KEYS, "low", "high"
        )

    old_side = select_positive_values(siblings, "company_id", "old_value"), "old_value"
    new_side = (
        select_positive_values(masters, "master_company_id", "new_value"),
        "new_value",
    )
    pair_keys = ["attribute", "company_id", "primary_domain", "master_company_id"]
    return (
        union_by_name(
            [
                join_by_min_ratio(*old_side, *new_side),
                join_by_min_ratio(*new_side, *old_side),
            ]
        )
        .filter(F.col("company_id") != F.col("master_company_id"))
        .select(*pair_keys, "old_value", "new_value")
        .distinct()
        .withColumn("ratio", F.col("new_value") / F.col("old_value"))
    )
