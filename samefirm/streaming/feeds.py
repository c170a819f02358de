"""Streaming Parquet file sources, and backfilling of views from stored tables."""

from collections.abc import Callable
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from samefirm.sources.store import Store
from samefirm.streaming.views import IncrementalView

# Approximate input bytes per backfill chunk, and the minimum number of chunks.
BACKFILL_CHUNK_BYTES = 64 << 30
MIN_BACKFILL_CHUNKS = 3


def read_feed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory or its subdirectories."""
    # By default, Spark skips files that are more than a week older than the newest one.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _get_table_size_bytes(df: DataFrame) -> int:
    files = [unquote(uri) for uri in df.inputFiles()]
    if not files:
        return 0
    return (
        df.sparkSession.read.load(files, "binaryFile").agg(F.sum("length")).first()[0]
    )


def backfill(
    df: DataFrame,
    name: str,
    store: Store,
    view_factory: Callable[[DataFrame, Store], IncrementalView],
    chunk_bytes: int = BACKFILL_CHUNK_BYTES,
) -> DataFrame:
    """Replay a full table through the feed `<store>/_feeds/<name>` and return the view's result.

    The table is split into chunks to keep batches within the cluster's capacity. The stream stops
    after each chunk and resumes from its checkpoint for the next.
    """
    num_chunks = max(MIN_BACKFILL_CHUNKS, -(-_get_table_size_bytes(df) // chunk_bytes))
    feed_dir = store.folder / "_feeds" / name
    feed_dir.create()
    view = view_factory(read_feed(store.spark, feed_dir.path, df.schema), store)
    with store.folder.temporary_child("_staging") as staging_dir:
        chunked_df = df.withColumn(
            "instalment", F.monotonically_increasing_id() % num_chunks
        )
        chunked_df.write.mode("append").partitionBy("instalment").parquet(
            staging_dir.path
        )
        for entry_name in staging_dir.names():
            if entry_name.startswith("instalment="):
                (staging_dir / entry_name).move_to(feed_dir / uuid4().hex)
                view.catch_up()
    return view.read()
