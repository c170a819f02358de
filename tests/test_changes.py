"""Test applying the change feed to the company table and to a saved master table."""

import logging

import pytest

from samefirm.operators import changes
from samefirm.plans.changes import jobs
from samefirm.plans.outputs import StaleMasterError, ensure_master
from samefirm.plans.quarter import QuarterPipeline
from samefirm.sources.tables import Sources
from tests.awkward import generate_edge_case_rows
from tests.comparing import assert_matches_statement, column, rows
from tests.tables import edit, make_company


def test_change_feed_merge_is_idempotent(spark, source):
    tables = Sources.from_folder(spark, source(**generate_edge_case_rows(seed=5)))
    merged_df = jobs.company_updates_merge(spark, tables)
    remerged_df = changes.apply_edits(
        merged_df, changes.get_latest_edits(tables.company_update)
    )
    assert rows(remerged_df) == rows(merged_df)


def test_history_of_skewed_company_key_is_complete_across_tasks(
    spark, source, as_if_large
):
    updates = [
        edit(
            n,
            n // 3,
            make_company(1, employee_count=n // 90 % 2),
            "delete" if n % 131 == 0 else "upsert",
        )
        for n in range(600)
    ]
    folder = source(
        company_update=[*updates, *updates[::7], edit(900, 0, make_company(2))]
    )
    history_df = jobs.company_attribute_history(spark, folder)
    assert_matches_statement(history_df, "company_attribute_history", folder)


def test_refresh_also_removes_superseded_master_from_unchanged_domains(
    spark, source, store, caplog
):
    caplog.set_level(logging.INFO, "samefirm")
    companies = [
        make_company(2, "DE"),
        make_company(2, "DE", "pending", "b.test"),
        make_company(3, domain="c.test"),
    ]
    folder = source(
        company=companies, company_update=[edit(1, 0, make_company(1, "FR"))]
    )
    for _ in range(2):
        refreshed_df = jobs.master_incremental_refresh(spark, folder, store)
        assert rows(refreshed_df, "company_id", "primary_domain") == [
            (1, "a.test"),
            (3, "c.test"),
        ]
    assert "affect 1 domains" in caplog.text
    with pytest.raises(StaleMasterError, match="later edits"):
        ensure_master(QuarterPipeline.open(spark, folder), store)


@pytest.mark.parametrize(
    ("before", "after", "expected"),
    [("b.test", None, [1]), (None, "b.test", [1, 2, 4])],
)
def test_update_can_disable_or_restore_subsequent_rules(
    spark, source, before, after, expected
):
    other_companies = [
        make_company(2, "US", "active"),
        make_company(3, "GB", "active"),
        make_company(4, "DE", domain="c.test"),
    ]
    updates = [edit(1, 0, make_company(1, domain=after))]
    folder = source(
        company=[make_company(1, domain=before), *other_companies],
        company_update=updates,
    )
    assert (
        column(jobs.master_incremental_refresh(spark, folder), "company_id") == expected
    )
