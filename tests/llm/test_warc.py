"""Test WARC round trips and reads over arbitrary byte ranges. All pages are synthetic."""

import gzip
import hashlib
import io
from collections import Counter
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from samefirm.llm import jobs
from samefirm.llm.warc import (
    describe_pages,
    list_archives,
    read_records,
    write_archives,
)
from samefirm.llm.warc_format import (
    GZIP_MAGIC,
    CorruptArchiveError,
    compress_record,
    read_records_in_range,
)
from tests.comparing import column
from tests.llm.corpus import assert_same_rows, generate_prose, read_table, run_statement

WARC_HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test:1>",
    "WARC-Date": "2026-01-01",
}
PAGE_SCHEMA = "page_id long, url string, html string"


def read_blocks_by_range(archive: bytes, split_bytes: int) -> list[bytes]:
    file, length = io.BytesIO(archive), len(archive)
    return [
        record.block
        for start in range(0, length, split_bytes)
        for record in read_records_in_range(
            file, start, min(start + split_bytes, length), length
        )
    ]


def test_round_trip_job_matches_reference_sql(spark, sample_data, tmp_path):
    sample = read_table(sample_data / "sf0.001", "pages")
    bodies = [
        None,
        "",
        "x" * 99,
        "x" * 100,
        "é" * 50,
        "\r\n\r\n" * 30,
        sample["html"][3].as_py(),
    ]
    duplicates = [
        {"page_id": 900 - n, "url": None, "html": bodies[n % 7]} for n in range(21)
    ]
    pages = pa.concat_tables([sample, pa.Table.from_pylist(duplicates, sample.schema)])
    pq.write_table(pages, tmp_path / "pages.parquet")
    expected = run_statement("warc_round_trip", pages=pages)
    assert Counter(expected["record_type"].to_pylist())["revisit"] == 9
    assert_same_rows(jobs.warc_round_trip(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("step", [1, 2, 97, 1000, 10**6])
def test_reads_each_record_once_regardless_of_block_content(step):
    # Synthetic blocks that resemble the start of a record, stored uncompressed.
    false_headers = [
        GZIP_MAGIC * 9,
        gzip.compress(b"WARC/1.1\r\n\r\n"),
        compress_record(WARC_HEADERS, b"x") * 2,
    ]
    blocks = [b"", *false_headers, Random(1).randbytes(20_000)]
    native_members = [compress_record(WARC_HEADERS, block, level=0) for block in blocks]
    stdlib_members = [
        gzip.compress(gzip.decompress(member), 0) for member in native_members
    ]
    assert (
        read_blocks_by_range(b"".join(native_members + stdlib_members), step)
        == blocks * 2
    )


@pytest.mark.parametrize("step", [30_000, 70_001])
def test_nested_archive_is_read_as_payload(step):
    nested_archive = b"".join(
        compress_record(WARC_HEADERS, Random(n).randbytes(2000)) for n in range(100)
    )
    blocks = [b"before", nested_archive, b"between", nested_archive]
    archive = b"".join(
        compress_record(WARC_HEADERS, block, level=0) for block in blocks
    )
    assert archive.count(GZIP_MAGIC) > 190
    assert read_blocks_by_range(archive, step) == blocks


@pytest.mark.parametrize("step", [50, 3000, 70_000, 10**6])
def test_corrupt_archive_raises_error(step):
    member = compress_record(WARC_HEADERS, generate_prose(1).encode())
    # Deliberately corrupted for the test.
    corrupt_member = member[:200] + b"?" * 5 + member[205:]
    large_corrupt_archive = member * 400 + corrupt_member + member * 400
    for archive in (
        corrupt_member + member,
        member + corrupt_member + member,
        member + member[:-3],
        large_corrupt_archive,
    ):
        with pytest.raises(CorruptArchiveError):
            read_blocks_by_range(archive, step)


def test_edge_case_pages_round_trip_with_small_splits(spark, tmp_path):
    body = generate_prose(1)
    long_body = generate_prose(2, 200_000)
    pages = [
        *[(1, "http://a.test/x y\r\nWARC-Type: revisit", body)] * 2,
        (None, None, body),
        (2, "http://é.test/", long_body),
        (None, "", None),
    ]
    pages_df = spark.createDataFrame(pages, PAGE_SCHEMA).withColumns(
        dict.fromkeys(["payload", "digest", "first_id", "is_revisit"], F.lit("extra"))
    )
    folder = tmp_path / "some archives"
    archives_df = write_archives(pages_df, str(folder))
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in folder.glob("*.warc.gz")
    )
    assert (
        decompressed.count(b"WARC/1.1\r\n") == 5
        and decompressed.count(b"\r\nWARC-Type: revisit") == 1
    )

    def make_row(page_id, text, record_type="response", refers_to=None):
        return (
            page_id,
            len(text),
            hashlib.sha256(text.encode()).hexdigest(),
            record_type,
            refers_to,
        )

    (folder / "left-by-a-lost-executor.warc.gz").write_bytes(GZIP_MAGIC)
    actual = describe_pages(
        read_records(list_archives(spark, str(folder)), 5000)
    ).collect()
    responses = [
        make_row(1, body),
        make_row(1, body),
        make_row(2, long_body),
        make_row(None, ""),
    ]
    assert Counter(map(tuple, actual)) == Counter(
        [*responses, make_row(None, body, "revisit", 1)]
    )
    assert "about:blank" in column(
        read_records(archives_df), "fields.`warc-target-uri`"
    )


def test_lists_archives_without_manifest(spark, tmp_path):
    (tmp_path / "crawl.warc.gz").write_bytes(
        compress_record(WARC_HEADERS, b"block") * 3
    )
    records_df = read_records(list_archives(spark, str(tmp_path)), split_bytes=40)
    assert column(records_df, "payload") == [b"block"] * 3


def test_empty_input_writes_no_archives(spark, tmp_path):
    archives_df = write_archives(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path))
    assert archives_df.isEmpty() and describe_pages(read_records(archives_df)).isEmpty()
