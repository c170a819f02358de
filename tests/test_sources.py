"""Tests for reading sources, writing outputs and materializing intermediate results."""

import csv
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from samefirm.plans.outputs import export_delimited, register_views
from samefirm.session import unless_set
from samefirm.sources.catalog import publish_table
from samefirm.sources.delimited import read_delimited, write_delimited
from samefirm.sources.schemas import COMPANY_COLUMNS, SchemaError, conform_to_schema
from samefirm.sources.scratch import shared_folder, temporary_tables
from samefirm.sources.store import Store
from samefirm.sources.tables import Sources
from tests.comparing import column, local_path, rows
from tests.tables import make_company


def test_schema_error_lists_all_mismatches(spark, source):
    company_df = Sources.from_folder(spark, source()).company
    invalid_df = company_df.drop("logo_url").withColumn("employee_count", F.lit("ten"))
    expected_message = "employee_count is string, not bigint; logo_url is missing"
    with pytest.raises(SchemaError, match=expected_message):
        conform_to_schema(invalid_df, "company")


def test_conform_to_schema_ignores_case_and_drops_extra_columns(spark, source):
    company_df = Sources.from_folder(spark, source()).company
    input_df = company_df.withColumnRenamed("digits", "DIGITS").withColumn(
        "note", F.lit(1)
    )
    assert conform_to_schema(input_df, "company").columns == list(COMPANY_COLUMNS)


def test_catalog_views_expose_latest_store_version_as_source(spark, source, store):
    for company_id in (1, 2):
        company_df = Sources.from_folder(
            spark, source(company=[make_company(company_id)])
        ).company
        store.save("company_june", company_df)
        register_views(store, "default")
        sources = Sources.from_catalog(spark, "default", company="company_june")
        assert column(sources.company, "company_id") == [company_id]


def test_publish_does_not_overwrite_managed_table(spark, store):
    store.save("numbers", spark.range(1))
    spark.range(2).write.saveAsTable("owned")
    with pytest.raises(ValueError, match="left alone"):
        publish_table(store, "numbers", "owned")
    assert column(spark.table("owned"), "id") == [0, 1]


def test_config_default_is_scoped_and_does_not_override_existing_value(spark):
    config_key = "spark.sql.pivotMaxValues"
    with unless_set(spark, config_key, "7"), unless_set(
        spark, "spark.sql.shuffle.partitions", "7"
    ):
        with unless_set(spark, config_key, "7"):
            assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get(config_key) == "7"
    assert spark.conf.get(config_key, None) is None


def test_table_can_be_overwritten_from_its_previous_version(spark, store):
    original_df = store.save("numbers", spark.range(3))
    store.save("numbers", original_df.filter("id > 0"))
    assert column(store.load("numbers"), "id") == [1, 2]
    assert column(original_df, "id") == [0, 1, 2]


def test_failed_write_leaves_store_unchanged(spark, store):
    def write_then_fail(path):
        spark.range(5, 9).write.parquet(path)
        raise ConnectionError

    store.save("numbers", spark.range(1))
    for name in ("numbers", "others"):
        with pytest.raises(ConnectionError):
            store.commit(name, write_then_fail)
    assert store.names() == ["numbers"]
    assert column(store.load("numbers"), "id") == [0]
    with pytest.raises(FileNotFoundError):
        store.load("others")


@pytest.mark.parametrize("label", ["", "..", "a/b", "_hidden", "q*"])
def test_snapshot_label_must_be_plain_directory_name(spark, tmp_path, label):
    with pytest.raises(ValueError, match="plain folder name"):
        Store.open(spark, str(tmp_path), label)


def test_temporary_tables_use_shared_folder_and_are_cleaned_up_on_error(spark):
    with pytest.raises(ConnectionError), temporary_tables(spark) as materialize:
        file_path = local_path(materialize(spark.range(3)).inputFiles()[0])
        assert file_path.is_relative_to(local_path(shared_folder(spark).path))
        raise ConnectionError
    assert not file_path.parent.parent.exists()
    assert local_path(shared_folder(spark).path).exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_delimited_text_round_trips_in_default_and_plain_formats(spark, tmp_path):
    # Synthetic edge-case strings, chosen to stress quoting, escaping and encoding.
    fragments = ["", *' ,"\\Nnb0\n\r\t\0#🏢', chr(0xFEFF)]
    texts = [
        None,
        "NA",
        "null",
        "x" * 100_000,
        *map("".join, product(fragments, repeat=3)),
    ]
    input_df = spark.createDataFrame(
        [(value, index or None, value) for index, value in enumerate(texts)],
        "first string, number bigint, last string",
    )
    write_delimited(input_df, str(tmp_path / "file"))
    assert rows(read_delimited(spark, str(tmp_path / "file"), input_df.schema)) == rows(
        input_df
    )

    write_delimited(
        input_df.filter("number != 3").coalesce(1), str(tmp_path / "plain"), plain=True
    )
    with next((tmp_path / "plain").glob("*.csv")).open(newline="") as file:
        assert [record["last"] for record in csv.DictReader(file)] == texts[
            1:3
        ] + texts[4:]


def test_export_is_globally_sorted_and_splits_hot_domain(spark, store, as_if_large):
    domain_col = F.when(F.col("id") < 600, "hot.test").otherwise(
        F.concat(F.hex("id"), F.lit(".test"))
    )
    export_df = spark.range(900).select(domain_col.alias("domain"), F.lit(1).alias("n"))
    paths = sorted(Path(export_delimited(store, "delivery", export_df)).glob("*.csv"))
    records_per_file = [
        list(csv.DictReader(path.read_text().splitlines())) for path in paths
    ]
    domains = [record["domain"] for records in records_per_file for record in records]
    assert len(domains) == 900
    assert domains == sorted(domains)
    assert max(map(len, records_per_file)) < 300
