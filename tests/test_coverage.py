"""Test exact and approximate contact counts against Python set operations."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from samefirm.operators import coverage, profiles
from samefirm.plans.coverage import jobs
from samefirm.sources.tables import Sources
from tests.comparing import rows
from tests.tables import contact, make_company


def compute_contact_counts(spark, folder):
    tables = Sources.from_folder(spark, folder)
    markets_df = coverage.live_markets(tables.company)
    return dict(
        rows(
            coverage.contact_counts(
                markets_df, coverage.summarize_contacts(tables.contact)
            )
        )
    )


def test_counts_eligible_contacts_by_country(spark, source):
    companies = [
        make_company(1, "US"),
        make_company(2, "GB"),
        make_company(3, ""),
        make_company(4, None),
    ]
    contacts = [
        contact(1, None),
        contact(2, None, personal_country="GB"),
        contact(3, "GB", personal_country="US"),
        contact(4, "", personal_country="US"),
        contact(5, "US", is_suspended="1"),
        contact(6, "US", is_deleted=None),
        contact(7, "US", is_deleted="00"),
        contact(8, "US", domain="A.test"),
    ]
    folder = source(company=companies, contact=contacts)
    assert compute_contact_counts(spark, folder) == {1: 1, 2: 2, 3: 1, 4: 0}


def test_deduplicates_contacts_across_company_markets(spark, source):
    rng = random.Random(3)
    markets = [
        (country, f"d{n}.test") for n in range(5) for country in ("US", "GB", "DE")
    ]
    contacts_by_market = {
        market: set(rng.sample(range(60), rng.randrange(15))) for market in markets
    }
    markets_by_company = {
        company_id: rng.sample(markets, rng.randint(1, 15)) for company_id in range(60)
    }
    folder = source(
        company=[
            make_company(company_id, country, domain=domain)
            for company_id in markets_by_company
            for country, domain in markets_by_company[company_id]
        ],
        contact=[
            contact(n, *market)
            for market, ids in contacts_by_market.items()
            for n in ids
        ]
        * 2,
    )
    expected = {
        company_id: len(set().union(*map(contacts_by_market.get, company_markets)))
        for company_id, company_markets in markets_by_company.items()
    }
    assert compute_contact_counts(spark, folder) == expected


def test_approx_reach_is_exact_for_small_groups(spark, source):
    contacts = [
        (1, "US", "a"),
        (1, "GB", "a"),
        (1, "US", ""),
        (2, "", "a"),
        (2, "", "a"),
    ]
    expected = defaultdict(set)
    for contactid, country, domain in contacts:
        groups = [
            ("market", domain, country),
            ("domain", domain, None),
            ("country", None, country),
        ]
        for group in [*groups, ("all", None, None)]:
            expected[group].add(contactid)
    folder = source(
        contact=[*[contact(*row) for row in contacts], contact(3, "US", domain=None)]
    )
    actual = {row[:3]: row[3] for row in rows(jobs.approx_contact_reach(spark, folder))}
    assert actual == {group: len(ids) for group, ids in expected.items()}


def test_approx_reach_of_large_groups_is_within_tolerance_and_ignores_order_and_duplicates(
    spark,
):
    contacts_df = spark.range(180_000).select(
        F.col("id").alias("contactid"),
        (F.col("id") % 2).cast("string").alias("domain"),
        (F.col("id") % 9).cast("string").alias("country"),
    )
    exact_counts = {
        "market": 10_000,
        "domain": 90_000,
        "country": 20_000,
        "all": 180_000,
    }
    estimates = rows(profiles.estimate_distinct_contacts(contacts_df))
    assert all(
        abs(count / exact_counts[grain] - 1) < 0.05 for grain, _, _, count in estimates
    )
    assert (
        rows(
            profiles.estimate_distinct_contacts(
                contacts_df.union(contacts_df).repartition(3)
            )
        )
        == estimates
    )


def test_lookup_count_uses_saved_lookup_table(spark, source, store):
    folder = source(company=[make_company(1), make_company(2, "GB")])
    assert rows(jobs.contact_lookup_count(spark, folder, store)) == [(2,)]
    store.save("contact_lookup", store.load("contact_lookup").limit(1))
    assert rows(jobs.contact_lookup_count(spark, folder, store)) == [(1,)]
