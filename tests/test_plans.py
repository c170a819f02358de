"""Tests for predicate pushdown and column pruning in Parquet scans."""

import re

import pytest

from samefirm.operators import coverage, masters, propagation
from samefirm.operators.attributes import EMPLOYEE_COUNT
from samefirm.sources.tables import Sources
from tests.tables import contact


@pytest.fixture
def scans(capsys):
    """Return a helper that lists the pushed filters and columns read for each scan of a table in a query plan."""

    def get_scans(df, table_name):
        df.explain("formatted")
        scan_pattern = (
            rf"/{table_name}\.parquet\]\nPushedFilters: (.*)\nReadSchema: struct<(.*)>"
        )
        matches = re.findall(scan_pattern, capsys.readouterr().out)
        return [
            (filters, set(re.findall(r"(\w+):", schema))) for filters, schema in matches
        ]

    return get_scans


def test_contact_and_person_filters_are_pushed_down(spark, source, scans):
    tables = Sources.from_folder(spark, source())
    contacts_df = coverage.market_contacts(coverage.valid_contacts(tables.contact))
    [(filters, columns)] = scans(contacts_df.drop("senior_contacts"), "contact")
    assert "EqualTo(is_suspended,0)" in filters
    assert "EqualTo(is_deleted,0)" in filters
    assert "lvl" not in columns
    [(filters, _)] = scans(
        coverage.person_counts(tables.person_position), "person_position"
    )
    assert "EqualTo(person_source,siq)" in filters


def test_contact_lookup_scans_contacts_once(spark, source, capsys):
    def run_and_explain(df):
        df.collect()
        df.explain()
        return df

    tables = Sources.from_folder(
        spark, source(contact=[contact(1, "US"), contact(1, "GB")])
    )
    coverage.summarize_contacts(tables.contact, keep=run_and_explain)
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert final_plan.count("FileScan") == 1


def test_single_attribute_comparison_prunes_other_columns(spark, source, scans):
    company_df = Sources.from_folder(spark, source()).company
    siblings_df = propagation.siblings(
        company_df, masters.select_rule1_masters(company_df)
    )
    company_scans = scans(
        propagation.build_sibling_records(siblings_df, [EMPLOYEE_COUNT]), "company"
    )
    assert len(company_scans) == 2
    for filters, columns in company_scans:
        assert "company_status" in filters
        assert columns.isdisjoint({"logo_url", "actual_revenue", "location_id"})
