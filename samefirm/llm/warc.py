"""Write web pages as WARC archives, and read archives of any size in parallel.

Archives can be stored on any file system that Arrow can open from a URI, such as HDFS or an object
store. They are listed in a manifest: a DataFrame with the `path` and `length` of each archive.
"""

import hashlib
import io
import string
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from samefirm.llm.columns import text_or_empty
from samefirm.llm.warc_format import Record, compress_record, read_records_in_range
from samefirm.operators.joins import skew_join
from samefirm.sources.folders import Folder
from samefirm.sources.scratch import materialize

# Smaller payloads take less space than the extra headers of a revisit record.
MIN_REVISIT_BYTES = 100
SPLIT_BYTES = 32 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_MANIFEST_FILENAME = "manifest.parquet"
_BATCH_BYTES = 8 << 20
_BUFFER_BYTES = 1 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe="/:@")
    )


def _record_id(page_id: object, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _build_page_record(page: dict, date: str) -> bytes:
    digest = page["digest"]
    payload = page["payload"]
    page_id = page["page_id"]
    fields = {
        "WARC-Type": "revisit" if page["is_revisit"] else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id if page_id is None else quote(str(page_id)),
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if page["is_revisit"]:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(page["first_id"], digest)
    block = http_header if page["is_revisit"] else http_header + payload
    fields["WARC-Block-Digest"] = f"sha256:{hashlib.sha256(block).hexdigest()}"
    return compress_record(fields, block)


def _write_archive(
    folder: str, date: str, pages: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        page
        for batch in pages
        for start in range(0, len(batch), 256)
        for page in batch.slice(start, 256).to_pylist()
    )
    if (first := next(rows, None)) is None:
        return
    path = f"{folder}/{uuid4().hex}.warc.gz"
    fs, fs_path = _resolve_filesystem(path)
    with fs.open_output_stream(
        fs_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as out:
        length = sum(
            out.write(_build_page_record(page, date)) for page in chain([first], rows)
        )
    yield pa.record_batch({"path": [path], "length": [length]})


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a record for each row of `page_id`, `url` and `html`, and return the manifest.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest
    id is written as a response and the rest as revisit records. Null ids sort last, and rows tied
    for the smallest id are all responses. Null html becomes an empty payload and a null url becomes
    `about:blank`. Payloads are never truncated, and empty input produces no archives.

    Each task attempt writes its own file, and Spark commits the manifest to `folder`, so partial
    files left by a lost executor are never listed.
    """
    payload = text_or_empty("html").cast("binary")
    digest = F.coalesce(F.sha2(payload, 256), F.lit(""))
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), digest.alias("digest")
    )
    duplicates = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("pages"))
        .where("pages > 1")
    )
    is_revisit = F.isnotnull("first_id") & ~F.col("first_id").eqNullSafe(
        F.col("page_id")
    )
    joined = skew_join(hashed_pages, materialize(duplicates), ["digest"], "left")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    target = Folder(pages.sparkSession, folder)
    target.create()
    manifest = joined.withColumn("is_revisit", is_revisit).mapInArrow(
        partial(_write_archive, target.uri, date), "path string, length long"
    )
    manifest.write.parquet((target / _MANIFEST_FILENAME).path)
    return list_archives(pages.sparkSession, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's saved manifest, falling back to listing all its `*.warc.gz` files."""
    if _MANIFEST_FILENAME in Folder(spark, folder).names():
        return spark.read.schema("path string, length long").parquet(
            f"{folder}/{_MANIFEST_FILENAME}"
        )
    reader = spark.read.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    return reader.load(folder, "binaryFile").select("path", "length")


def _extract_payload(record: Record) -> bytes:
    is_http = record.fields.get("content-type", "").startswith("application/http")
    return record.block.partition(b"\r\n\r\n")[2] if is_http else record.block


def _read_ranges(ranges: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in (split for batch in ranges for split in batch.to_pylist()):
        fs, fs_path = _resolve_filesystem(split["path"])
        with io.BufferedReader(fs.open_input_file(fs_path), _BUFFER_BYTES) as archive:
            for record in read_records_in_range(
                archive, split["start"], split["end"], split["length"]
            ):
                record_type, record_id = (
                    record.fields["warc-type"],
                    record.fields["warc-record-id"],
                )
                row = (
                    split["path"],
                    record.start,
                    record_type,
                    record_id,
                    record.fields,
                    _extract_payload(record),
                )
                rows.append(dict(zip(_RECORD_SCHEMA.names, row)))
                buffered_bytes += record.end - record.start + len(record.block)
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def read_records(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read each record's `path`, `offset`, `record_type`, `record_id`, `fields` and `payload`.

    Tasks read splits of `split_bytes` each, without an index or a scan of the preceding bytes.
    Keys in `fields` are lowercase. The payload of an HTTP record is its HTTP body. A corrupt or
    truncated archive fails the job. A compressed WARC file nested in a payload is treated as
    payload, even if the outer compression stored it verbatim.
    """
    files = archives.select("path", "length").where("length > 0").distinct()
    starts = F.sequence(
        F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long")
    )
    ranges = files.withColumn("start", F.explode(starts))
    ranges = ranges.withColumn("end", F.least(F.col("start") + split_bytes, "length"))
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    n_partitions = max(
        archives.sparkSession.sparkContext.defaultParallelism,
        total_bytes // SPLIT_BYTES,
    )
    return ranges.repartition(n_partitions).mapInArrow(
        _read_ranges, from_arrow_schema(_RECORD_SCHEMA)
    )


def describe_pages(records: DataFrame) -> DataFrame:
    """Return `page_id`, `payload_bytes`, `payload_digest` and `record_type` for each page record.

    Size and SHA-256 are computed from the bytes read. A revisit inherits both from the response it
    references, whose page id is in `refers_to`. All three are null if that response is missing.
    """
    fields = F.col("fields")
    is_response = F.col("record_type") == "response"
    source_id = F.when(is_response, F.col("record_id")).otherwise(
        fields["warc-refers-to"]
    )
    pages = materialize(
        records.where("record_type IN ('response', 'revisit')").select(
            fields["page-id"].try_cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
            "record_type",
            source_id.alias("source"),
        )
    )
    responses = pages.where(is_response)
    response_lookup = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = pages.where(~is_response).select("page_id", "record_type", "source")
    resolved = skew_join(revisits, response_lookup, ["source"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("source")
