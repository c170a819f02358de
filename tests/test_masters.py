"""Tests for the three master selection rules, using one domain per case."""

import pytest
from pyspark.sql import functions as F

from samefirm import Policy
from samefirm.operators import master_checks
from samefirm.operators.masters import select_masters
from samefirm.plans.masters import jobs
from samefirm.policy import RULE_1, RULE_2, RULE_3
from samefirm.sources.tables import Sources
from tests.comparing import assert_matches_statement, column, rows
from tests.tables import codes, contact, make_company, make_person, write_tables

CASES = {
    "rivals": [(1, "US", "whitelist"), (2, "US", "whitelist"), (3, "US", "active")],
    "all_active": [(4, "US", "active"), (5, "GB", "active"), (6, "DE", "blacklist")],
    "listed_nowhere": [(7, "US", "active"), (8, "", "active"), (9, None, "whitelist")],
    "listed_abroad": [
        (10, "US", "active"),
        (11, "GB", "active"),
        (12, "DE", "whitelist"),
    ],
    "home_only": [(13, "US", "active"), (14, "GB", "blacklist"), (15, None, "active")],
    "dead_at_home": [
        (16, "US", "inactive"),
        (17, "us", "whitelist"),
        (18, "US", "Whitelist"),
    ],
    "spilled_into": [(17, "FR", "blacklist")],
    "": [(19, None, "whitelist")],
    None: [(20, "GB", "whitelist"), (21, "US", "active"), (22, "DE", "active")],
}
# Counts for each domain's DE and FR company: (staff contacts, senior contacts, staff persons, senior persons).
RULE_3_RANKING_CASES = {
    "contacts": [(0, 1, 5, 5), (2, 0, 0, 0)],
    "senior_contacts": [(2, 0, 5, 5), (1, 1, 0, 0)],
    "senior_persons": [(1, 1, 5, 0), (1, 1, 0, 1)],
    "persons": [(1, 1, 1, 1), (1, 1, 2, 1)],
    "tie": [(1, 2, 3, 1), (1, 2, 3, 1)],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    companies = [
        make_company(*row, domain=domain)
        for domain, members in CASES.items()
        for row in members
    ]
    companies += [
        make_company(30, domain="chain", location_id=location_id)
        for location_id in (1, 2, 2)
    ]
    contacts, persons = [], []
    for domain, candidate_counts in RULE_3_RANKING_CASES.items():
        for country, counts in zip(("DE", "FR"), candidate_counts):
            company_id = 100 + len(companies)
            companies.append(make_company(company_id, country, domain=domain))
            levels = ["staff"] * counts[0] + ["vp"] * counts[1]
            contacts += [
                contact(n, country, domain, level) for n, level in enumerate(levels)
            ]
            levels = ["staff"] * counts[2] + ["mgr"] * counts[3]
            persons += [
                make_person(n, company_id, level) for n, level in enumerate(levels)
            ]
    tables = {
        "company": companies,
        "contact": contacts * 2,
        "person_position": persons * 2,
    }
    return write_tables(tmp_path_factory.mktemp("rules"), tables)


@pytest.fixture(scope="module")
def master(spark, folder):
    return jobs.master_all(spark, folder)


@pytest.mark.parametrize(
    ("domain", "expected"),
    [
        ("rivals", [(1, RULE_1), (2, RULE_1)]),
        ("chain", [(30, RULE_1)] * 3),
        ("all_active", [(4, RULE_2)]),
        ("listed_nowhere", [(7, RULE_2)]),
        ("listed_abroad", []),
        ("home_only", []),
        ("dead_at_home", [(17, RULE_3)]),
        ("spilled_into", [(17, RULE_3)]),
        ("", [(19, RULE_3)]),
        (None, []),
    ],
)
def test_selects_expected_masters_per_domain(master, domain, expected):
    domain_masters_df = master.filter(master.primary_domain.eqNullSafe(domain))
    assert rows(domain_masters_df, "company_id", "rule_name") == expected


def test_rule3_ranks_by_each_count_then_lowest_id(master):
    top_ranked_df = master.filter(master.primary_domain.isin(*RULE_3_RANKING_CASES))
    expected = {**dict.fromkeys(RULE_3_RANKING_CASES, "FR"), "tie": "DE"}
    assert rows(top_ranked_df, "primary_domain", "company_country") == sorted(
        expected.items()
    )


def test_contacts_and_persons_are_not_double_counted(spark, folder):
    ranked_df = jobs.rule3_ranked(spark, folder).filter("primary_domain = 'tie'")
    counts = rows(ranked_df, "rn", "hvc", "hvc_mgr_plus", "mvc", "mvc_mgr_plus")
    assert counts == [(1, 3, 2, 4, 1), (2, 3, 2, 4, 1)]


def test_duplicate_masters_flags_multiple_companies_but_not_multiple_locations(master):
    assert column(master_checks.duplicate_masters(master, 1000), "company_id") == [1, 2]
    assert column(master_checks.duplicate_masters(master, 1), "company_id") == [1]


@pytest.mark.parametrize(("ignore", "expected"), [(False, [1]), (True, [1, 2, 4])])
def test_rule1_null_domain_disables_later_rules_unless_ignored(
    spark, source, caplog, ignore, expected
):
    companies = [
        make_company(1, domain=None),
        make_company(2, "US", "active"),
        make_company(3, "GB", "active"),
    ]
    tables = Sources.from_folder(
        spark, source(company=[*companies, make_company(4, "DE", domain="b.test")])
    )
    policy = Policy(ignore_null_domains=ignore)
    master_df = select_masters(
        tables.company, tables.contact, tables.person_position, policy
    )
    assert column(master_df, "company_id") == expected
    assert ("are void" in caplog.text) != ignore


NULL_DOMAIN_ACTIVE_ROW = make_company(1, "US", "active", None)
RULE_2_DOMAIN_ROWS = [make_company(2, "US", "active"), make_company(3, "GB", "active")]


@pytest.mark.parametrize(
    ("home_rows", "expected"),
    [
        ([NULL_DOMAIN_ACTIVE_ROW], []),
        ([NULL_DOMAIN_ACTIVE_ROW, *RULE_2_DOMAIN_ROWS], [2, 4]),
        ([make_company(2, "US", "active")], [4]),
        ([make_company(2, "US", "inactive", None)], [4, 6]),
    ],
)
def test_null_domains_when_earlier_rules_match_no_rows(
    spark, source, home_rows, expected
):
    foreign_rows = [
        make_company(4, "DE", domain="b"),
        make_company(5, "DE", domain=None),
        make_company(6, "FR", domain=None),
    ]
    people_tables = {
        "contact": [contact(1, "DE", None)],
        "person_position": [make_person(1, 6)],
    }
    folder = source(company=home_rows + foreign_rows, **people_tables)
    master_df = jobs.master_all(spark, folder)
    assert column(master_df, "company_id") == expected
    assert_matches_statement(master_df, "master_all", folder)


def test_extra_columns_are_included_in_saved_table_and_duplicate_check(
    spark, source, store
):
    companies = [
        make_company(n // 2, domain=["a", "b", None][n // 2], digits=n)
        for n in range(6)
    ]
    tables = Sources.from_folder(spark, source(company=companies))
    note_col = F.create_map(F.lit("floor"), F.greatest("digits", F.lit(1)))
    extended_tables = tables.replacing(
        company=tables.company.withColumn("site.note", note_col)
    )
    flagged_df = jobs.master_extra_columns(
        spark, extended_tables, store, Policy(ignore_null_domains=True)
    )
    assert set(rows(flagged_df, "primary_domain", "duplicated")) == {
        ("a", 0),
        ("b", 1),
        (None, 0),
    }
    saved_df = store.load("master")
    assert saved_df.dtypes[-2:] == [
        ("site.note", "map<string,int>"),
        ("rule_name", "string"),
    ]
    assert column(master_checks.duplicate_masters(saved_df), "digits") == [2, 3]


def test_rerun_overwrites_master_table_after_schema_change(spark, source, store):
    companies = [
        make_company(1),
        make_company(1, domain="b.test"),
        make_company(2),
        make_company(3),
    ]
    naics = codes(1, "54", "", "11", "54", None) + codes(2, None)
    folder = source(company=companies, company_naics=naics)
    jobs.master_with_naics(spark, folder, store)
    merged_rows = rows(store.load("master"), "company_id", "naics")
    assert merged_rows == [(1, "|11|54"), (1, "|11|54"), (2, ""), (3, None)]
    jobs.master_all(spark, folder, store)
    assert column(store.load("master"), "company_id") == [1, 1, 2, 3]
