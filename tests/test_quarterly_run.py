"""Tests for the quarterly run's saved outputs, failure recovery, and reruns."""

import shutil
from pathlib import Path

import pytest

from samefirm import Policy
from samefirm.plans.deliveries.jobs import employee_count_delivery
from samefirm.plans.outputs import StaleMasterError
from samefirm.plans.quarterly.jobs import quarterly_consistency_run
from samefirm.sources import scratch
from samefirm.sources.delimited import read_delimited
from samefirm.sources.folders import Folder
from samefirm.sources.schemas import SchemaError
from samefirm.sources.store import Store
from tests.awkward import generate_edge_case_rows
from tests.comparing import assert_matches_statement, column, local_path, rows
from tests.tables import make_company

ATTRIBUTES = ("employee_count", "revenue", "logo", "naics")
EXPORTED_TABLES = [
    *[f"{name}_qa" for name in ATTRIBUTES],
    *[f"{name}_delivery" for name in (*ATTRIBUTES, "relationship")],
]


def locations(store):
    return {name: store.path(name) for name in store.names()}


def fail_before_commit(patch, output_name):
    """Inject a failure after the output's files are written but before it is marked complete."""
    original_touch = Folder.touch

    def failing_touch(folder, name):
        if name.startswith(f"{output_name}."):
            raise ConnectionError(output_name)
        original_touch(folder, name)

    patch.setattr(Folder, "touch", failing_touch)


def test_failed_run_resumes_without_recomputing_committed_outputs(
    spark, source, tmp_path, monkeypatch
):
    scratch_folder = Folder(spark, str(tmp_path / "shared"))
    monkeypatch.setattr(scratch, "shared_folder", lambda _: scratch_folder)
    folder = source(**generate_edge_case_rows(seed=2))
    output_path = str(tmp_path / "output")
    store = Store.open(spark, output_path, "2026Q2")
    previous_store = Store.open(spark, output_path, "2026Q1")
    previous_store.save("master", spark.range(1))
    previous_files = sorted(Path(previous_store.folder.path).rglob("*"))

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        fail_before_commit(patch, "logo_qa")
        quarterly_consistency_run(spark, folder, output_path, "2026Q2")
    paths_after_failure = locations(store)
    assert "contact_lookup" in paths_after_failure
    assert "logo_qa" not in paths_after_failure

    deliveries_df = quarterly_consistency_run(spark, folder, output_path, "2026Q2")
    assert_matches_statement(deliveries_df, "quarterly_consistency_run", folder)
    paths_after_resume = locations(store)
    assert paths_after_failure.items() < paths_after_resume.items()
    quarterly_consistency_run(spark, folder, output_path, "2026Q2")
    assert locations(store) == paths_after_resume

    statement_by_table = {
        "master": "master_with_naics",
        "control_totals": "run_control_totals",
    }
    for name in [
        *statement_by_table,
        "duplicate_masters",
        "contact_lookup",
        *EXPORTED_TABLES,
    ]:
        assert_matches_statement(
            store.load(name), statement_by_table.get(name, name), folder
        )
    for name in EXPORTED_TABLES:
        saved_df = store.load(name)
        assert rows(
            read_delimited(spark, store.path(f"{name}_file"), saved_df.schema)
        ) == rows(saved_df)
    assert sorted(Path(previous_store.folder.path).rglob("*")) == previous_files
    assert scratch_folder.names() == []


def test_interrupted_rebuild_leaves_no_stale_outputs(
    spark, source, tmp_path, monkeypatch
):
    old_folder, new_folder = (
        source(company=[make_company(1, employee_count=n), make_company(2, "GB")])
        for n in (5, 6)
    )
    output_path = str(tmp_path / "output")
    assert column(
        quarterly_consistency_run(spark, old_folder, output_path), "value"
    ) == ["5"]
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        fail_before_commit(patch, "master")
        quarterly_consistency_run(spark, new_folder, output_path, rebuild=True)
    assert column(
        quarterly_consistency_run(spark, new_folder, output_path), "value"
    ) == ["6"]
    with pytest.raises(StaleMasterError, match="home_country='US'"):
        quarterly_consistency_run(
            spark, new_folder, output_path, policy=Policy(home_country="GB")
        )


def test_run_overwrites_same_named_outputs_from_other_jobs(spark, source, tmp_path):
    folder = source(
        company=[
            make_company(1, employee_count=5),
            make_company(2, "GB", employee_count=9),
        ]
    )
    output_path = str(tmp_path / "output")
    store = Store.open(spark, output_path)
    quarterly_consistency_run(spark, folder, output_path)
    employee_count_delivery(spark, folder, store, Policy(home_country="GB"))
    rerun_df = quarterly_consistency_run(spark, folder, output_path)
    assert rows(rerun_df, "countryCode", "value") == [("GB", "5")]
    saved_df = store.load("employee_count_delivery")
    exported_df = read_delimited(
        spark, store.path("employee_count_delivery_file"), saved_df.schema
    )
    assert rows(exported_df) == rows(saved_df)
    with pytest.raises(StaleMasterError, match="took its company from"):
        quarterly_consistency_run(spark, source(), output_path)


def test_salted_join_cleans_up_scratch_tables(spark, source, store):
    def list_scratch_files():
        return sorted(local_path(scratch.shared_folder(spark).path).rglob("*"))

    folder = source(
        company=[
            make_company(0, "GB"),
            *[make_company(n, employee_count=n) for n in range(1, 71)],
        ]
    )
    files_before = list_scratch_files()
    assert employee_count_delivery(spark, folder, store).count() == 70
    assert list_scratch_files() == files_before


def test_source_schema_mismatch_fails_before_writing_output(spark, source, tmp_path):
    folder = Path(source())
    shutil.copy(folder / "company_naics.parquet", folder / "company_relation.parquet")
    with pytest.raises(SchemaError, match="company_relation"):
        quarterly_consistency_run(spark, str(folder), str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()
