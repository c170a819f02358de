"""Test the command-line interface."""

import csv
from pathlib import Path

from samefirm.cli import main
from samefirm.plans.catalogue import discover_jobs
from samefirm.plans.outputs import SOURCE_TABLES
from samefirm.plans.quarter import QuarterPipeline
from samefirm.plans.quarterly.run import QuarterlyRun
from samefirm.sources.store import Store
from samefirm.sources.tables import Sources
from tests.awkward import generate_edge_case_rows
from tests.comparing import assert_matches_statement, column
from tests.tables import make_company


def test_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() == discover_jobs().keys()


def test_saves_report_using_specified_policy(spark, source, tmp_path, capsys):
    location_args = ["--output", str(tmp_path / "output"), "--snapshot", "2026Q1"]
    folder = source(company=[make_company(1), make_company(2, "GB")])
    assert (
        main(
            [
                "run",
                "master_rule1",
                "--source",
                folder,
                "--home-country",
                "GB",
                *location_args,
            ]
        )
        == 0
    )
    store = Store.open(spark, *location_args[1::2])
    assert column(store.load("master_rule1"), "company_id") == [2]
    capsys.readouterr()
    assert main(["outputs", *location_args]) == 0
    assert capsys.readouterr().out.split() == [
        "master_rule1",
        store.path("master_rule1"),
    ]


def test_reports_source_schema_mismatch(spark, source, tmp_path, capsys):
    folder = Path(source())
    (folder / "contact.parquet").write_bytes((folder / "company.parquet").read_bytes())
    assert (
        main(["run", "--source", str(folder), "--output", str(tmp_path / "output")])
        == 1
    )
    assert "contactid is missing" in capsys.readouterr().err


def test_reusing_saved_run_does_not_require_contacts_or_persons(
    spark, source, store, tmp_path
):
    rows_by_table = generate_edge_case_rows(seed=10)
    folder = source(**rows_by_table)
    with QuarterPipeline.temporary(spark, folder) as pipeline:
        QuarterlyRun(pipeline, store).execute(stop_after="lookup")
    location_args = ["--output", str(tmp_path / "output"), "--snapshot", "2026Q1"]
    company_only_folder = source(company=rows_by_table["company"])
    assert (
        main(
            [
                "run",
                "logo_qa",
                "--source",
                company_only_folder,
                "--reuse",
                *location_args,
            ]
        )
        == 0
    )
    assert_matches_statement(store.load("logo_qa"), "logo_qa", folder)


def test_job_policy_defaults_apply_unless_overridden(spark, source, store, tmp_path):
    folder = source(
        company=[
            make_company(1),
            make_company(2, "GB"),
            make_company(3, "DE"),
            make_company(4, "DE", domain=None),
        ]
    )
    location_args = [
        "--source",
        folder,
        "--output",
        str(tmp_path / "output"),
        "--snapshot",
        "2026Q1",
    ]
    for override_args, expected in (([], [2]), (["--home-country", "DE"], [3, 4])):
        assert (
            main(["run", "master_all_other_home", *location_args, *override_args]) == 0
        )
        assert column(store.load("master"), "company_id") == expected
        assert (
            "crawl"
            in store.load("master_decisions").schema["outcome"].metadata["policy"]
        )


def test_quarterly_run_reads_dated_catalog_tables_and_publishes_to_catalog(
    spark, source, tmp_path
):
    spark.sql("CREATE DATABASE firms")
    for table in SOURCE_TABLES[1:]:
        Sources.from_folder(spark, source()).table(table).write.saveAsTable(
            f"firms.{table}"
        )
    special_char_name = 'A "B" \\ C\nD'
    for month, count in (("june", 5), ("july", 6)):
        folder = source(
            company=[
                make_company(1, employee_count=count),
                make_company(2, "GB", name=special_char_name),
            ]
        )
        extended_df = Sources.from_folder(spark, folder).company.selectExpr(
            "*", f"1 AS of_{month}"
        )
        extended_df.write.saveAsTable(f"firms.company_{month}")

    def publish(snapshot, month):
        source_args = [
            "--source-database",
            "firms",
            "--table",
            f"company=company_{month}",
        ]
        target_args = [
            "--database",
            "firms",
            "--output",
            str(tmp_path),
            "--snapshot",
            snapshot,
        ]
        options = ["--further-columns", "--plain-files"]
        assert (
            main(["run", "quarterly_catalog_run", *source_args, *target_args, *options])
            == 0
        )

    def read_employee_counts(snapshot):
        return column(
            spark.table(f"firms.employee_count_delivery_{snapshot}"), "employee_count"
        )

    publish("Q2", "june")
    publish("Q3", "june")
    assert read_employee_counts("q3") == [5]
    publish("Q3", "july")
    assert (read_employee_counts("q2"), read_employee_counts("q3")) == ([5], [6])
    assert "of_july" in spark.table("firms.master_with_naics_q3").columns
    table_types = [
        table.tableType for table in spark.catalog.listTables("firms", "*_q3")
    ]
    assert table_types == ["EXTERNAL"] * 13

    export_folder = Store.open(spark, str(tmp_path), "Q3").path(
        "employee_count_delivery_plain_file"
    )
    [path] = Path(export_folder).glob("*.csv")
    with path.open(newline="") as file:
        assert [record["name"] for record in csv.DictReader(file)] == [
            special_char_name
        ]
