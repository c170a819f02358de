"""Tests for stratified sampling, approximate quantiles, and the clean and rejected validation outputs."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

from pyspark.sql import functions as F

from samefirm.operators import triage
from samefirm.plans.quality.jobs import approx_size_quantiles, company_validation
from samefirm.plans.review.jobs import review_sample
from samefirm.statements import load_statement
from tests.awkward import generate_edge_case_rows
from tests.comparing import column, database, rows
from tests.tables import make_company


def test_review_sample_covers_every_stratum(spark, source):
    folder = source(**generate_edge_case_rows(seed=7))
    population = defaultdict(set)
    sample = defaultdict(list)
    with database(folder) as connection:
        corrections = connection.sql(load_statement("all_corrections"))
        corrected_companies = corrections.select("attribute, rule_name, company_id")
        for *stratum, company_id in corrected_companies.fetchall():
            population[tuple(stratum)].add(company_id)
    for *stratum, company_id, stratum_size in rows(
        review_sample(spark, folder, size=10)
    ):
        sample[tuple(stratum)].append(company_id)
        assert stratum_size == len(population[tuple(stratum)])
    for stratum, company_ids in population.items():
        assert company_ids.issuperset(sample[stratum])
        assert (
            len(sample[stratum])
            == len(set(sample[stratum]))
            == min(10, len(company_ids))
        )


def test_stratified_sample_is_unbiased_and_deterministic(spark):
    stratum_columns = {"attribute": F.lit("logo"), "rule_name": F.lit("Rule - 1")}
    population_df = spark.range(1000).toDF("company_id").withColumns(stratum_columns)
    sampled_ids = column(
        triage.stratified_sample(population_df, 50, seed=0), "company_id"
    )
    assert 15 <= sum(company_id < 500 for company_id in sampled_ids) <= 35
    shuffled_df = population_df.union(
        population_df.filter("company_id < 100")
    ).repartition(5)
    assert (
        column(triage.stratified_sample(shuffled_df, 50, seed=0), "company_id")
        == sampled_ids
    )
    assert (
        column(triage.stratified_sample(population_df, 50, seed=1), "company_id")
        != sampled_ids
    )


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, source):
    rng = random.Random(8)
    counts = sorted(int(rng.lognormvariate(6, 2)) + 1 for _ in range(20_000))
    companies = [
        make_company(company_id, employee_count=count)
        for company_id, count in enumerate(counts)
    ]
    revenues = ("2", "2.0", "-5", "n/a")
    edge_case_rows = [
        make_company(1, None, employee_count=-1, actual_revenue=revenue)
        for revenue in revenues
    ]
    inactive_row = make_company(2, "DE", "inactive", employee_count=3)
    folder = source(
        company=[
            *rng.sample(companies, len(companies)),
            *companies[:5000],
            *edge_case_rows,
            inactive_row,
        ]
    )
    revenue_row, employee_row = rows(approx_size_quantiles(spark, folder))
    assert revenue_row == (None, "revenue", 1, *[2_000_000] * 3)
    assert employee_row[:3] == ("US", "employee_count", len(counts))
    for quantile, estimate in zip((0.5, 0.9, 0.99), employee_row[3:]):
        assert estimate in counts
        rank = quantile * len(counts)
        assert (
            bisect_left(counts, estimate) - 20
            <= rank
            <= bisect_right(counts, estimate) + 20
        )


def test_validation_splits_rows_into_clean_and_rejected(spark, source, store):
    # Synthetic rows that deliberately fail validation.
    invalid_rows = [
        make_company(2, domain=None, name=" ", actual_revenue="1e30"),
        make_company(3, "US\n", "Active", "a.test\n"),
    ]
    folder = source(
        company=[
            make_company(1),
            make_company(4, domain="a." * 5000 + "test"),
            *invalid_rows,
            invalid_rows[0],
        ]
    )
    assert rows(company_validation(spark, folder, store), "company_id", "reasons") == [
        *[(2, "blocks_rules|bad_domain|bad_name|bad_revenue")] * 2,
        (3, "bad_domain|bad_country|bad_status"),
    ]
    assert column(store.load("company_clean"), "company_id") == [1, 4]
