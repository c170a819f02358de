"""Tests for the ML models: held-out accuracy, label leakage, and empty or minimal training data."""

import random
from itertools import combinations
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from samefirm import Policy
from samefirm.models import estimates, features, linkage, resolution
from samefirm.plans.estimates import jobs
from samefirm.plans.matching.jobs import MIN_PROBABILITY, duplicate_company_resolution
from samefirm.sources.schemas import COMPANY_PAIR_REVIEW
from samefirm.sources.scratch import materialize
from samefirm.sources.tables import Sources
from tests.comparing import column, rows
from tests.tables import codes, contact, make_relation, make_company, make_person


@pytest.fixture(scope="module")
def tables(spark, sample_data):
    return Sources.from_folder(spark, str(sample_data / "sf0.01"))


def test_revenue_model_beats_median_baseline_without_label_leakage(
    spark, tables, store
):
    result_pdf = (
        jobs.revenue_estimates(spark, tables, store)
        .toPandas()
        .sort_values("company_id")
    )
    labeled_pdf = result_pdf.dropna(subset=["known_revenue"])
    log_revenue = np.log10(labeled_pdf.known_revenue)
    model_error = (
        (log_revenue - np.log10(labeled_pdf.estimated_revenue))[labeled_pdf.held_out]
        .abs()
        .mean()
    )
    baseline_error = (
        (log_revenue - log_revenue[~labeled_pdf.held_out].median())[
            labeled_pdf.held_out
        ]
        .abs()
        .mean()
    )
    assert model_error < 0.6 * baseline_error
    metrics = store.load("revenue_estimates_quality").first()
    assert metrics[1:] == pytest.approx((model_error, baseline_error), rel=0.01)

    masked_revenue = F.when(F.col("company_id") % 5 == 0, "123456").otherwise(
        F.col("actual_revenue")
    )
    masked_tables = tables.replacing(
        company=tables.company.withColumn("actual_revenue", masked_revenue)
    )
    rerun_pdf = (
        estimates.estimate_revenues(masked_tables).toPandas().sort_values("company_id")
    )
    assert np.allclose(
        rerun_pdf.estimated_revenue, result_pdf.estimated_revenue, rtol=1e-6
    )


def test_revenue_model_is_robust_to_outliers(tables):
    # Inject extreme outliers; none of the affected companies is in the held-out set.
    bucket = F.col("company_id") % 50
    outlier_columns = {
        "employee_count": F.when(bucket == 1, 2**63 - 1).otherwise(
            F.col("employee_count")
        ),
        "actual_revenue": F.when(bucket == 2, "8.9e12").otherwise(
            F.col("actual_revenue")
        ),
    }
    corrupted_tables = tables.replacing(
        company=tables.company.withColumns(outlier_columns)
    )
    metrics = estimates.evaluate_revenue_estimates(
        estimates.estimate_revenues(corrupted_tables)
    ).first()
    assert metrics.model_error < 0.6 * metrics.constant_guess_error


def test_flags_employee_counts_inflated_1000x(spark, tables):
    factor = F.when(F.col("company_id") % 101 == 0, 1000).otherwise(1)
    company_df = tables.company.withColumn(
        "employee_count", F.col("employee_count") * factor
    )
    result_pdf = jobs.implausible_employee_counts(
        spark, tables.replacing(company=company_df)
    ).toPandas()
    is_inflated = result_pdf.company_id % 101 == 0
    log_counts = np.log10(result_pdf.employee_count)
    assert result_pdf.flagged[is_inflated].mean() > 0.9
    assert result_pdf.flagged[~is_inflated].mean() < 0.03
    assert (
        result_pdf.deviation.abs().mean()
        < 0.7 * (log_counts - log_counts.median()).abs().mean()
    )
    assert result_pdf.groupby("company_id").expected_count.nunique().max() == 1


def test_whitelist_scores_rank_held_out_companies(spark, tables, store):
    result_pdf = jobs.whitelist_scores(spark, tables, store).toPandas()
    assert result_pdf.score.between(0, 1).all()
    held_out_pdf = result_pdf[result_pdf.held_out]
    positive_scores = held_out_pdf.score[held_out_pdf.whitelisted]
    negative_scores = held_out_pdf.score[~held_out_pdf.whitelisted]
    auc = (
        np.sign(
            np.subtract.outer(positive_scores.values, negative_scores.values)
        ).mean()
        + 1
    ) / 2
    assert auc > 0.65
    metrics = store.load("whitelist_scores_quality").first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.01)


@pytest.mark.parametrize(
    "teachers", [[], [make_company(1, employee_count=3, actual_revenue="2")]]
)
def test_companies_without_features_still_get_predictions(spark, source, teachers):
    empty_company = make_company(
        5, country=None, status="active", domain=None, name=None
    )
    tables = Sources.from_folder(spark, source(company=[empty_company, *teachers]))
    revenues = column(estimates.estimate_revenues(tables), "estimated_revenue")
    scores = column(estimates.score_whitelisting(tables), "score")
    assert len(revenues) == len(scores) == 1 + len(teachers)
    assert all(0 < revenue < np.inf for revenue in revenues)
    assert all(0 <= score <= 1 for score in scores)
    assert column(estimates.assess_employee_counts(tables), "flagged") == [False] * len(
        teachers
    )


def test_match_odds_downweight_fields_that_often_agree_by_chance():
    pattern_counts = {
        ("same", "same"): 900,
        ("same", "different"): 50,
        ("different", "same"): 50,
    }
    non_match_counts = {
        ("different", "different"): 50_000,
        ("different", "same"): 50_000,
    }
    candidate_counts = {
        (pattern, 1.0): count for pattern, count in pattern_counts.items()
    }
    odds = linkage.estimate_match_odds(
        candidate_counts, non_match_counts, possible_pairs=1e6
    )
    assert odds["same", "same"] > odds["same", "different"] > 9
    assert odds["different", "same"] < 0.01
    assert linkage.estimate_match_odds({}, {}, possible_pairs=0) == {}


def test_features_cover_all_markets_and_numeric_values(spark, source):
    companies = [
        make_company(1, employee_count=10**7),
        make_company(1, "GB"),
        make_company(1, "DE", domain="z.test"),
    ]
    contacts = [
        contact(n, *market)
        for n, market in enumerate([["US"], ["GB"], ["DE", "z.test"]])
    ]
    folder = source(company=companies, contact=[*contacts, contact(9, "FR")])
    tables = Sources.from_folder(spark, folder)
    features_df = features.aggregate_company_features(tables.company)
    markets_df = features.get_distinct_markets(tables.company)
    row = features.with_contact_features(
        features_df, markets_df, tables.contact, Policy()
    ).first()
    assert (row.countries, row.employees, row.employees_weight) == (
        ["DE", "GB", "US"],
        7,
        0.5,
    )
    assert (
        10**row.market_contacts - 1,
        10**row.domain_contacts - 1,
    ) == pytest.approx((3, 4))


def test_blocking_pairs_duplicates_when_similar_non_matches_sort_first(spark, source):
    domain_by_company = {1: "one.test", 2: "a.test", 3: "a.test", 4: "a.test"}
    companies = [
        make_company(company_id, domain=domain)
        for company_id, domain in domain_by_company.items()
    ]
    naics = [*codes(1, "11"), *codes(2, "22"), *codes(3, "11"), *codes(4, "11")]
    for block_size in (20, 21, 22):
        ids = range(100 * block_size, 101 * block_size)
        companies += [
            make_company(n, domain=f"{max(n, ids[1])}.test", name=f"N{block_size}")
            for n in ids
        ]
    companies += [
        make_company(n, domain=f"{n}.test", name=f"Other {n}")
        for n in range(5000, 5300)
    ]
    tables = Sources.from_folder(spark, source(company=companies, company_naics=naics))
    probability_by_pair = {
        row[:2]: row.match_probability
        for row in resolution.score_pairs(tables).collect()
    }
    assert (3, 4) in probability_by_pair
    odds = [
        1 / (1 / probability_by_pair[100 * block_size, 100 * block_size + 1] - 1)
        for block_size in (20, 21, 22)
    ]
    assert [odds[0] / odds[1], odds[1] / odds[2]] == pytest.approx([20 / 19, 21 / 20])


def test_entity_resolution_matches_reviews_and_is_independent_of_ids(tables):
    def collect_clusters(df, sign):
        clusters_df = df.groupBy("entity_id").agg(
            F.collect_set(sign * F.col("company_id"))
        )
        return {frozenset(company_ids) for _, company_ids in clusters_df.collect()}

    entities_df = materialize(resolution.resolve_entities(tables, MIN_PROBABILITY))
    metrics = resolution.evaluate_against_reviews(
        entities_df, tables.company_pair_review
    ).first()
    assert metrics.precision > 0.95 and metrics.recall > 0.6

    table_names = [
        "company",
        *[table for table, _ in resolution.ASSOCIATION_SOURCES.values()],
    ]
    negated_id = -F.col("company_id")
    negated_tables = {
        name: tables.table(name).withColumn("company_id", negated_id)
        for name in table_names
    }
    rerun_df = resolution.resolve_entities(
        tables.replacing(**negated_tables), MIN_PROBABILITY
    )
    assert collect_clusters(rerun_df, -1) == collect_clusters(entities_df, 1)


def test_evaluation_counts_each_reviewed_pair_once_by_majority_vote(spark):
    entities_df = spark.createDataFrame(
        [(1, 1), (2, 1), (3, 1), (4, 4)], ["company_id", "entity_id"]
    )
    valid_reviews = [
        (1, 2, True),
        (2, 1, True),
        (1, 2, False),
        (1, 3, False),
        (1, 4, True),
    ]
    ignored_reviews = [
        (2, 3, True),
        (3, 2, False),
        (2, 4, None),
        (4, 4, True),
        (1, 99, True),
    ]
    review_rows = [
        (review_id, *review)
        for review_id, review in enumerate([*valid_reviews, *ignored_reviews])
    ]
    reviews_df = spark.createDataFrame(
        [*review_rows, review_rows[2]], COMPANY_PAIR_REVIEW
    )
    assert rows(resolution.evaluate_against_reviews(entities_df, reviews_df)) == [
        (3, 0.5, 0.5)
    ]


def test_merges_synthetic_duplicates_but_not_similar_non_matches(spark, source, store):
    # Synthetic companies. IDs that differ only in their last digit belong to the same entity.
    rng = random.Random(9)
    companies = []
    naics = []
    persons = []
    edges = []

    def add_company(company_id, country, domain, name, code, **overrides):
        companies.append(
            make_company(company_id, country, domain=domain, name=name, **overrides)
        )
        naics.extend(codes(company_id, code))
        if rng.random() < 0.6:
            persons.append(make_person(company_id // 10, company_id))
            edges.append(make_relation(company_id, f"owner{company_id // 10}.test"))

    for n in range(600):
        base_name = "".join(rng.choices(ascii_lowercase, k=9))
        code, base_id = str(rng.randrange(500)), n * 100
        domain = "host.test" if n % 7 == 6 else f"{base_name}.test"
        add_company(base_id, "US", domain, f"{base_name} Inc.", code)
        if n % 3 == 0:
            name_variant = rng.choice(
                [f"{base_name.upper()} INC", f"{base_name[1:]} Inc."]
            )
            domain_variant = rng.choice([domain, f"www.{domain}"])
            add_company(
                base_id + 1,
                "US",
                domain_variant,
                name_variant,
                code,
                employee_count=n + 1,
            )
        if n % 12 == 0:
            add_company(
                base_id + 2,
                "US",
                None,
                f"{base_name} Inc.",
                code,
                company_status="active",
            )
        if n % 4 == 0:
            add_company(base_id + 10, "GB", domain, f"{base_name} Inc.", code)
        if n % 20 == 1:
            add_company(
                base_id + 20, "US", f"namesake{n}.test", f"{base_name} Inc.", "other"
            )
    association_tables = {
        "company_naics": naics,
        "person_position": persons,
        "company_relation": edges,
    }

    entities_df = duplicate_company_resolution(
        spark, source(company=companies, **association_tables), store
    )
    entity_by_company = dict(rows(entities_df, "company_id", "entity_id"))
    assert entity_by_company.keys() == {row["company_id"] for row in companies}
    true_pairs = {
        (a, b) for a, b in combinations(entity_by_company, 2) if a // 10 == b // 10
    }
    predicted_pairs = {
        (a, b)
        for a, b in combinations(entity_by_company, 2)
        if entity_by_company[a] == entity_by_company[b]
    }
    assert len(true_pairs & predicted_pairs) >= 0.97 * max(
        len(true_pairs), len(predicted_pairs)
    )

    assert store.load("resolved_company").count() == len(companies)
    ids_with_naics = column(store.load("resolved_company_naics"), "company_id")
    assert set(ids_with_naics) == set(entity_by_company.values())
    first_entity_df = store.load("resolved_master").where("company_id < 10")
    assert set(rows(first_entity_df, "company_id", "employee_count")) == {(0, 1)}
