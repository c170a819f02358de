"""Test that hot keys are spread across tasks and that no operator is quadratic in group size."""

from functools import partial

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from samefirm.operators import (
    coverage,
    joins,
    master_checks,
    ordering,
    propagation,
    shortcuts,
    triage,
)
from samefirm.operators.attributes import EMPLOYEE_COUNT, ROW_ATTRIBUTES
from samefirm.plans.quarter import QuarterPipeline
from samefirm.sources.scratch import materialize
from tests.awkward import generate_edge_case_rows
from tests.comparing import assert_matches_statement, rows


def make_skewed_df(spark, num_rows=30_000):
    """Build a DataFrame in which half the rows have the hot key 0."""
    key_col = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 499)
    return spark.range(num_rows, numPartitions=8).withColumns(
        {"key": key_col, "load": F.sha1(F.hex("id"))}
    )


def max_partition_share(df):
    partition_ids = df.select("*", F.spark_partition_id().alias("task")).toPandas()[
        "task"
    ]
    return partition_ids.value_counts(normalize=True).max()


def test_skew_join_with_aggregate_splits_hot_key(spark, as_if_large):
    facts_df = make_skewed_df(spark)
    totals_df = facts_df.groupBy("key").count()
    plain_join_df = facts_df.join(totals_df, "key", "left")
    skew_join_df = joins.skew_join(facts_df, totals_df, ["key"], "left")
    assert max_partition_share(plain_join_df) > 0.5
    assert max_partition_share(skew_join_df) < 0.2
    assert rows(skew_join_df) == rows(plain_join_df)


def test_fan_out_join_is_salted_even_for_small_input(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    left_df = make_skewed_df(spark, 40).drop("load").coalesce(1)
    right_df = make_skewed_df(spark, 10_000).select("key", F.col("id").alias("partner"))
    salted_df = joins.fan_out_join(left_df, right_df, ["key"])
    assert max_partition_share(salted_df) < 0.3
    assert rows(salted_df) == rows(left_df.join(right_df, "key"))


@pytest.mark.parametrize(("nulls_match", "found"), [(False, [1]), (True, [1, 2])])
def test_semi_and_anti_joins_are_null_safe_only_when_enabled(spark, nulls_match, found):
    records = [(1, "a", "b"), (2, "a", None), (3, None, "a")]
    left_df = spark.createDataFrame(records, "id int, x string, y string")
    right_df = left_df.where("id < 3")
    matched_df = joins.semi_join(left_df, right_df, ["x", "y"], nulls_match=nulls_match)
    unmatched_df = joins.anti_join(
        left_df, right_df, ["x", "y"], nulls_match=nulls_match
    )
    assert [row[0] for row in rows(matched_df)] == found
    assert rows(matched_df.union(unmatched_df)) == rows(left_df)


def test_row_number_lag_and_lead_span_range_buckets(spark, as_if_large):
    facts_df = make_skewed_df(spark, 3000)
    window = Window.partitionBy("key").orderBy("load")
    ranked_df = ordering.with_row_number(facts_df, ["key"], ["load"], "rank")
    assert rows(ranked_df) == rows(
        facts_df.withColumn("rank", F.row_number().over(window))
    )

    bucketed_df = ordering.with_range_bucket(facts_df, ["key"], ["load"])
    assert (
        bucketed_df.where("key = 0")
        .select(ordering.RANGE_BUCKET_COL)
        .distinct()
        .count()
        > 2
    )
    gapped_df = bucketed_df.where(F.col(ordering.RANGE_BUCKET_COL) != 1)
    for following, offset_fn in ((False, F.lag), (True, F.lead)):
        actual_df = ordering.with_adjacent_value(
            gapped_df, ["key"], ["load"], "id", "other", following=following
        )
        assert rows(actual_df) == rows(
            gapped_df.withColumn("other", offset_fn("id").over(window))
        )


def test_top_n_applies_partial_limit_before_shuffle(spark, capsys):
    ordering.top_n_per_group(
        make_skewed_df(spark), ["key"], ["load"], 50, "rank"
    ).explain()
    plan = capsys.readouterr().out.splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in plan)


def test_salting_every_key_preserves_corrections(spark, source, monkeypatch):
    monkeypatch.setattr(
        propagation, "fan_out_join", partial(joins.fan_out_join, partners=1)
    )
    monkeypatch.setattr(joins, "MAX_SALTED_KEYS", 20)
    source_dir = source(**generate_edge_case_rows(seed=4))
    pipeline = QuarterPipeline.open(spark, source_dir)
    corrections_df = pipeline.keep(pipeline.corrections_for_review(ROW_ATTRIBUTES))
    for attribute in ROW_ATTRIBUTES:
        review_df = propagation.review_table(corrections_df, attribute)
        assert_matches_statement(review_df, attribute.review_table, source_dir)


def make_skewed_domain(spark, num_rows):
    """Build a domain of half US masters, half GB siblings; only company 1's employee count differs."""
    return spark.range(num_rows).select(
        F.col("id").alias("company_id"),
        F.lit("host.test").alias("primary_domain"),
        F.hex("id").alias("primary_name"),
        F.when(F.col("id") % 2 == 0, "US").otherwise("GB").alias("company_country"),
        F.lit("whitelist").alias("company_status"),
        F.when(F.col("id") == 1, 9).otherwise(7).alias("employee_count"),
    )


def test_masters_and_siblings_with_equal_values_are_not_joined(spark):
    company_df = make_skewed_domain(spark, 200_000)
    master_df = company_df.where("company_country = 'US'").withColumn(
        "rule_name", F.lit("Rule - 1")
    )
    master_records_df = propagation.build_master_records(master_df, [EMPLOYEE_COUNT])
    sibling_records_df = propagation.build_sibling_records(
        propagation.siblings(company_df, master_df), [EMPLOYEE_COUNT]
    )
    corrections_df = propagation.corrections(sibling_records_df, master_records_df)
    assert rows(corrections_df.groupBy("company_id").count()) == [(1, 100_000)]
    contact_df = company_df.select(F.col("primary_domain").alias("domain"))
    assert (
        master_checks.fanout_profile(master_df, company_df, contact_df)
        .first()
        .pair_rows
        == 10**10
    )


def build_propagation_records(company):
    master_df = company.where("company_country = 'US'").withColumn(
        "rule_name", F.lit("Rule - 1")
    )
    sibling_records_df = propagation.build_sibling_records(
        propagation.siblings(company, master_df), [EMPLOYEE_COUNT]
    )
    return sibling_records_df, propagation.build_master_records(
        master_df, [EMPLOYEE_COUNT]
    )


def test_masters_with_equal_values_are_pre_aggregated_to_two_representatives(
    spark, as_if_large
):
    sibling_records_df, master_records_df = build_propagation_records(
        make_skewed_domain(spark, 400_000)
    )
    representatives_df = shortcuts.select_representative_masters(master_records_df)
    assert rows(representatives_df, "master_company_id") == [(0,), (2,)]
    assert rows(
        propagation.proposals(sibling_records_df, representatives_df),
        "company_id",
        "new_value",
    ) == [(1, "7")]


def test_values_below_ratio_threshold_are_not_joined(spark):
    employee_count_col = F.when(F.col("company_id") == 1, 109_999).otherwise(
        900_000 + F.col("company_id")
    )
    company_df = make_skewed_domain(spark, 200_000).withColumn(
        "employee_count", employee_count_col
    )
    actual = rows(
        triage.find_drastic_changes(*build_propagation_records(company_df), 10),
        "old_value",
        "new_value",
    )
    assert actual == [(109_999, value) for value in range(1_099_990, 1_100_000, 2)]


def test_less_than_join_matches_filtered_equi_join(spark):
    values = [*range(20), 7, 2**62, 2**63 - 2, 2**63 - 1]
    left_df = spark.createDataFrame([(n % 2, n) for n in values], "key int, low long")
    right_df = left_df.toDF("key", "high")
    actual_df = joins.less_than_join(left_df, right_df, ["key"], "low", "high")
    assert rows(actual_df) == rows(left_df.join(right_df, "key").where("low < high"))


OWN = "hex(company_id)"
MIRROR = "'mirror.test'"
REGION = "concat(company_id % 300, '.test')"


@pytest.mark.parametrize(
    "domains", [[OWN], [MIRROR], [MIRROR, OWN], [MIRROR, REGION, OWN]]
)
def test_companies_in_hot_domains_share_contact_counts(spark, domains):
    num_companies = 100_000
    base_markets_df = coverage.live_markets(make_skewed_domain(spark, num_companies))
    markets_df = joins.union_by_name(
        [
            base_markets_df,
            base_markets_df.withColumn("company_country", F.lit("DE")),
            *[
                base_markets_df.withColumn("primary_domain", F.expr(domain_expr))
                for domain_expr in domains
            ],
        ]
    )
    contact_df = markets_df.toDF("contactid", "domain", "primary_country").withColumns(
        dict.fromkeys(
            ["personal_country", "lvl", "is_suspended", "is_deleted"], F.lit("0")
        )
    )
    counts_df = coverage.contact_counts(
        materialize(markets_df), coverage.summarize_contacts(contact_df)
    )
    assert rows(counts_df.groupBy("hvc").count()) == [(num_companies, num_companies)]
