"""Tests for streaming views under failures, late-arriving data and duplicate delivery."""

import os
import shutil
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from samefirm.plans.catalogue import discover_jobs
from samefirm.plans.masters.jobs import master_all
from samefirm.sources.schemas import SCHEMAS
from samefirm.sources.tables import Sources
from samefirm.streaming import views
from samefirm.streaming.feeds import backfill, read_feed
from samefirm.streaming.tables import CountTable, UpsertTable
from tests.awkward import generate_edge_case_rows
from tests.comparing import assert_matches_statement, rows
from tests.tables import edit, make_company


def get_view_setup(job_name, spark, source_dir):
    """Return the source table name and view factory for a streaming job."""
    if job_name == "stream_contact_counts":
        return "contact", views.MarketContacts
    if job_name == "stream_drift_alerts":
        return "company_update", partial(
            views.DriftAlerts, master=master_all(spark, source_dir)
        )
    company_df = Sources.from_folder(spark, source_dir).company
    return (
        "company_update",
        {
            "stream_company_state": views.CompanyState,
            "stream_daily_update_counts": views.DailyUpdates,
            "stream_domain_outcomes": partial(views.DomainOutcomes, company=company_df),
        }[job_name],
    )


@pytest.mark.parametrize(
    "name", [name for name in discover_jobs() if name.startswith("stream_")]
)
def test_replay_of_written_but_uncommitted_batch_is_idempotent(
    spark, source, store, tmp_path, configure, name
):
    configure(
        {
            "spark.sql.session.timeZone": "Asia/Tokyo",
            "spark.sql.shuffle.partitions": "2",
        }
    )
    rows_by_table = generate_edge_case_rows(seed=6)
    source_dir = source(**rows_by_table)
    landing_dir = str(tmp_path / "inbox")
    table_name, make_view = get_view_setup(name, spark, source_dir)
    records = rows_by_table[table_name]

    def append_and_restart(new_records):
        new_df = Sources.from_folder(spark, source(**{table_name: new_records})).table(
            table_name
        )
        new_df.write.mode("append").parquet(landing_dir)
        return make_view(
            read_feed(spark, landing_dir, SCHEMAS[table_name], files_per_batch=1), store
        )

    view = append_and_restart(records[::2])
    original_apply = view.apply

    def apply_then_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise ConnectionError

    view.apply = apply_then_fail
    with pytest.raises(StreamingQueryException, match="ConnectionError"):
        view.catch_up()

    view = append_and_restart(records[1::2] + records[:20])
    view.catch_up()
    configure({"spark.sql.session.timeZone": "UTC"})
    assert_matches_statement(view.read(), name, source_dir)


def test_late_arriving_file_with_old_mtime_is_processed(spark, source, store, tmp_path):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    view = views.CompanyState(
        read_feed(spark, str(landing_dir), SCHEMAS["company_update"]), store
    )
    for company_id, age in ((1, timedelta(0)), (2, timedelta(days=40))):
        source_dir = source(
            company_update=[edit(company_id, 0, make_company(company_id))]
        )
        file_path = shutil.copy(
            f"{source_dir}/company_update.parquet",
            landing_dir / f"{company_id}.parquet",
        )
        mtime = (datetime.now() - age).timestamp()
        os.utime(file_path, (mtime, mtime))
        view.catch_up()
    assert rows(view.read(), "company_id") == [(1,), (2,)]


def test_single_update_reads_one_bucket_per_snapshot_table(
    spark, source, store, tmp_path
):
    companies = [make_company(n, domain=f"{n // 2}.test") for n in range(200)]
    source_dir = source(
        company=companies,
        company_update=[edit(1, 0, make_company(7, domain=None), "delete")],
    )
    (landing_dir := tmp_path / "inbox").mkdir()
    stream_df = read_feed(spark, str(landing_dir), SCHEMAS["company_update"])
    view = views.DomainOutcomes(
        stream_df, store, Sources.from_folder(spark, source_dir).company
    )

    # Corrupt every file unrelated to the update so that any unnecessary read fails.
    unrelated_files = [Path(source_dir, "company.parquet")]
    for snapshot_table in ("snapshot_by_company", "snapshot_by_domain"):
        files = Path(store.path(snapshot_table)).rglob("*.parquet")
        unrelated_files += [
            path for path in files if 7 not in pq.read_table(path)[0].to_pylist()
        ]
    assert len(unrelated_files) > 30
    for path in unrelated_files:
        path.write_bytes(b"corrupt")
    shutil.copy(f"{source_dir}/company_update.parquet", landing_dir)
    view.catch_up()
    assert rows(view.read().filter("live_companies != 2")) == [
        ("3.test", "rule_1", 1, 1)
    ]


def test_backfill_splits_input_into_batches_by_size(spark, source, store):
    source_dir = source(company_update=[edit(n, n, make_company(n)) for n in range(8)])
    bytes_per_batch = Path(source_dir, "company_update.parquet").stat().st_size // 4 + 1
    updates_df = Sources.from_folder(spark, source_dir).company_update
    assert (
        backfill(
            updates_df, "edits", store, views.CompanyState, bytes_per_batch
        ).count()
        == 8
    )
    assert len(store.versions("company_state_changes")) == 4


def test_upsert_table_upserts_deletes_and_compacts(spark, store):
    def make_batch(*records):
        return spark.createDataFrame(records, "key string, value int").coalesce(1)

    initial_df = make_batch(("a", 1), (None, 1), ("c", 1))
    table = UpsertTable(store, "table", initial_df.schema, ["key"], compact_every=2)
    assert rows(table.read()) == []
    table.start_from(initial_df)
    table.upsert(make_batch((None, 2), ("a", None)), 0, delete=F.isnull("value"))
    table.upsert(make_batch(("b", 3)), 1)
    table.start_from(make_batch(("ignored", 0)))
    table.upsert(make_batch(("a", 4), ("b", None)), 2, delete=F.isnull("value"))
    assert rows(table.read()) == [(None, 2), ("a", 4), ("c", 1)]
    assert rows(table.read(before_batch=1)) == [(None, 2), ("c", 1)]
    assert rows(store.load("table")) == [(None, 2), ("b", 3), ("c", 1)]


def test_batch_replayed_across_compaction_is_counted_once(spark, store):
    increments_df = spark.range(2, numPartitions=1).withColumn(
        "n", F.lit(1).cast("bigint")
    )
    table = CountTable(store, "table", increments_df.schema, ["id"], compact_every=2)
    for batch_id in (0, 1, 1, 2):
        table.add(increments_df, batch_id)
    assert rows(table.read()) == [(0, 3), (1, 3)]
