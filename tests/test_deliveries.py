"""Test which corrections are delivered, using one domain per test case."""

import pytest

from samefirm import Policy
from samefirm.operators import propagation
from samefirm.operators.industry_codes import code_sets, fill_code_lists
from samefirm.plans.deliveries import jobs
from samefirm.plans.quarterly.jobs import quarterly_consistency_run
from samefirm.sources.schemas import COMPANY_NAICS
from tests.comparing import rows
from tests.tables import codes, make_relation, make_company, write_tables

# Domain -> (column, US master value, GB sibling value, expected delivered values).
VALUE_CASES = {
    "count_differs": ("employee_count", 10, 20, ["10"]),
    "count_missing": ("employee_count", -1, None, ["-1"]),
    "count_equal": ("employee_count", 10, 10, []),
    "count_unknown": ("employee_count", 0, 20, []),
    "revenue_below_one": ("actual_revenue", "0.5", "abc", ["500000"]),
    "revenue_spelled_apart": ("actual_revenue", "1.2", "1.20", []),
    "revenue_differs_unrounded": ("actual_revenue", "1.2000001", "1.2", ["1200000"]),
    "revenue_zero": ("actual_revenue", "0.0", "3", []),
    "logo_case": ("logo_url", "x/A", "x/a", ["x/A"]),
    "logo_stock": ("logo_url", "x/Static/a", None, []),
    "logo_empty": ("logo_url", "", "x/a", []),
}
# Domain -> (master codes, sibling codes, expected delivered values).
CODE_CASES = {
    "codes_equal": (["54", "11", "11"], ["11", "54", None, ""], []),
    "codes_missing": (["54", "11"], [], ["11|54"]),
    "codes_blank": (["", "11"], ["", "11"], ["|11"]),
    "codes_null": ([None], ["11"], []),
}
# Domain -> (master edges, sibling edges, related domains expected in the delivery).
EDGE_CASES = {
    "edges_complete": (
        [("p", "parent", "US")],
        [("p", "parent", "GB"), ("q", "parent", "GB")],
        [],
    ),
    "edges_partial": (
        [("p", "", None), ("q", "", "US")],
        [("p", "", "GB")],
        ["p", "q"],
    ),
    "edges_elsewhere": ([("p", "parent", "US")], [("p", "parent", "US")], ["p"]),
    "edges_null": ([("p", None, "US")], [("p", None, "GB")], ["p"]),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    companies, naics, edges = [], [], []

    def add_company_pair(domain, master_attrs=None, sibling_attrs=None):
        ids = len(companies), len(companies) + 1
        companies.append(make_company(ids[0], domain=domain, **master_attrs or {}))
        companies.append(
            make_company(ids[1], "GB", "active", domain, **sibling_attrs or {})
        )
        return ids

    for domain, (column_name, master_value, sibling_value, _) in VALUE_CASES.items():
        add_company_pair(
            domain, {column_name: master_value}, {column_name: sibling_value}
        )
    for domain, case in CODE_CASES.items():
        naics += [
            row
            for company_id, company_codes in zip(add_company_pair(domain), case)
            for row in codes(company_id, *company_codes)
        ]
    for domain, case in EDGE_CASES.items():
        edges += [
            make_relation(company_id, *row)
            for company_id, company_edges in zip(add_company_pair(domain), case)
            for row in company_edges
        ]

    siblings = [(101, "GB"), (101, "GB"), (102, "GB"), (103, "")]
    siblings += [(104, None), (105, "US"), (100, "DE")]
    companies += [
        make_company(100, domain="many", employee_count=5, actual_revenue="5")
    ] * 2
    companies += [
        make_company(company_id, country, "active", "many")
        for company_id, country in siblings
    ]
    companies += [make_company(106, "FR", "pending", "many")]
    companies += [make_company(200, domain="a-b"), make_company(201, "c", domain="a-b")]
    companies += [make_company(202, domain="a"), make_company(203, "b-c", domain="a")]
    edges += [
        make_relation(100, "p"),
        make_relation(200, "p"),
        make_relation(202, "p"),
        make_relation(203, "p", country="b-c"),
    ]
    tables = {"company": companies, "company_naics": naics, "company_relation": edges}
    return write_tables(tmp_path_factory.mktemp("deliveries"), tables)


@pytest.fixture(scope="module")
def delivered(spark, folder):
    records = quarterly_consistency_run(spark, folder).collect()

    def get_values(column, **filters):
        return sorted(
            row[column] for row in records if filters.items() <= row.asDict().items()
        )

    return get_values


@pytest.mark.parametrize("domain", [*VALUE_CASES, *CODE_CASES])
def test_delivers_expected_values(delivered, domain):
    assert (
        delivered("value", domain=domain) == {**VALUE_CASES, **CODE_CASES}[domain][-1]
    )


@pytest.mark.parametrize("domain", EDGE_CASES)
def test_delivers_expected_relationships(delivered, domain):
    assert (
        delivered("relationship_company_domain", domain=domain)
        == EDGE_CASES[domain][-1]
    )


def test_only_employee_counts_keep_duplicates_for_same_delivery_key(delivered):
    assert delivered("countryCode", domain="many", attribute="employee_count") == [
        "",
        "GB",
        "GB",
    ]
    assert delivered("countryCode", domain="many", attribute="revenue") == ["", "GB"]


def test_relationships_propagate_to_foreign_rows_of_master_but_not_blank_countries(
    delivered,
):
    countries = delivered(
        "relationship_country", domain="many", attribute="relationship"
    )
    assert countries == ["DE", "GB"]


def test_composite_market_keys_do_not_collide(delivered):
    assert delivered("countryCode", domain="a-b") == ["c"]
    assert delivered("countryCode", domain="a") == []


def test_policy_strips_blank_codes_from_master_and_sibling(spark, folder):
    delivery_df = jobs.naics_delivery(
        spark, folder, policy=Policy(strip_blank_codes=True)
    )
    assert rows(delivery_df, "domain", "naics") == [("codes_missing", "11|54")]


def test_merging_code_lists_fills_only_nulls(spark, source):
    naics_df = spark.createDataFrame([(1, "11"), (2, "22")], COMPANY_NAICS)
    target_df = spark.createDataFrame(
        [(1, "kept"), (2, None), (3, None)], COMPANY_NAICS
    )
    merged_df = fill_code_lists(target_df, code_sets(naics_df), strip_blank=False)
    assert rows(merged_df) == [(1, "kept"), (2, "22"), (3, None)]


def test_total_count_is_null_for_company_missing_from_stale_lookup(spark):
    lookup_df = spark.createDataFrame(
        [(0, 2, 3)], "company_id long, hvc long, mvc long"
    )
    counts_df = propagation.with_people_counts(
        spark.range(2).toDF("company_id"), lookup_df
    )
    assert rows(counts_df, "company_id", "total_count") == [(0, 5), (1, None)]
