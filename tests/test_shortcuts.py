"""Tests comparing the shortcut operators with brute-force corrections on domains with many conflicting values."""

from collections import Counter, defaultdict
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from samefirm.operators import propagation, shortcuts
from samefirm.operators.attributes import REVENUE
from samefirm.sources.tables import Sources
from tests.comparing import rows
from tests.tables import make_company, write_tables

# Some of these differ only before rounding.
REVENUES = ["1", "1.0000001", "2", "2.0000001", *"3456789"]


@pytest.fixture(scope="module")
def domains():
    """Map each domain to its master and sibling (company_id, revenue) pairs; most share an ID or a revenue."""
    rng = Random(11)

    def generate_pairs():
        shared_revenue = rng.choice(REVENUES)
        same_company_pairs = [
            (1, revenue) for revenue in rng.sample(REVENUES, rng.randrange(11))
        ]
        same_revenue_pairs = [
            (company_id, shared_revenue) for company_id in range(rng.randrange(9))
        ]
        random_pairs = [
            (rng.randrange(9), rng.choice(REVENUES))
            for _ in range(rng.choice([0, 1, 9]))
        ]
        return {*same_company_pairs, *same_revenue_pairs, *random_pairs}

    return {f"d{n}.test": (generate_pairs(), generate_pairs()) for n in range(600)}


@pytest.fixture(scope="module")
def records(spark, domains, tmp_path_factory):
    companies = [
        make_company(company_id, country, domain=domain, actual_revenue=revenue)
        for domain, groups in domains.items()
        for country, members in zip(("US", "GB"), groups, strict=True)
        for company_id, revenue in members
    ]
    folder = write_tables(tmp_path_factory.mktemp("rivals"), {"company": companies})
    company_df = Sources.from_folder(spark, folder).company
    master_df = company_df.filter("company_country = 'US'").withColumn(
        "rule_name", F.lit("Rule - 1")
    )
    sibling_records_df = propagation.build_sibling_records(
        propagation.siblings(company_df, master_df), [REVENUE]
    )
    return sibling_records_df, propagation.build_master_records(master_df, [REVENUE])


@pytest.fixture(scope="module")
def corrections(domains):
    """Return every expected correction as (domain, sibling_id, old_value, master_id, new_value)."""

    def millions_to_units(revenue):
        return str(round(float(revenue) * 1e6))

    return {
        (
            domain,
            sibling_id,
            millions_to_units(old_value),
            master_id,
            millions_to_units(new_value),
        )
        for domain, groups in domains.items()
        for (master_id, new_value), (sibling_id, old_value) in product(*groups)
        if master_id != sibling_id and new_value != old_value
    }


def test_correction_counts_match_brute_force(records, corrections):
    counts_df = shortcuts.correction_counts(*records)
    actual = rows(counts_df, "primary_domain", "company_id", "old_value", "corrections")
    assert {row[:3]: row[3] for row in actual} == Counter(
        row[:3] for row in corrections
    )


def test_deciding_proposals_give_same_outcomes_with_fewer_rows(records, corrections):
    def get_outcomes(proposals):
        values_by_sibling = defaultdict(set)
        for proposal in proposals:
            values_by_sibling[proposal[:3]].add(proposal[-1])
        return {
            sibling: values if len(values) == 1 else "many"
            for sibling, values in values_by_sibling.items()
        }

    proposals_df = shortcuts.deciding_proposals(*records)
    actual = rows(
        proposals_df, "primary_domain", "company_id", "old_value", "new_value"
    )
    assert get_outcomes(actual) == get_outcomes(corrections)
    assert len(actual) < propagation.proposals(*records).count()


def test_values_per_market_match_brute_force(records, corrections):
    actual = rows(
        shortcuts.get_correction_values_per_market(*records), "domain", "value"
    )
    assert actual == sorted({(row[0], row[-1]) for row in corrections})
