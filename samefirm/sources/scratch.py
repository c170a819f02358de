"""Materialize intermediate results to shared storage so that they survive executor loss.

Results are written as Parquet instead of using `DataFrame.checkpoint`. Parquet supports column
pruning and gives the planner accurate size statistics. A checkpoint inherits the size estimate of
its upstream joins, which causes unnecessary shuffles and grows without bound in a loop.
"""

import atexit
import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager, suppress
from functools import cache, partial
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from samefirm.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Compresses names and URLs much better than Spark's default codec.
COMPRESSION = "zstd"

# Computes a DataFrame once and returns it with its lineage truncated.
Materializer = Callable[[DataFrame], DataFrame]


def shared_folder(spark: SparkSession) -> Folder:
    """The folder named in `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if path is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="samefirm-"))
        path = context.getCheckpointDir()
    return Folder(spark, path)


def _materialize_to_folder(folder: Folder, frame: DataFrame) -> DataFrame:
    path = f"{folder.path}/{uuid4().hex}"
    frame.write.parquet(path, compression=COMPRESSION)
    return folder.spark.read.schema(frame.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames as temporary tables, deleted on exit."""
    with shared_folder(spark).temporary_child("temporary") as folder:
        yield partial(_materialize_to_folder, folder)


@cache
def _create_process_materializer(spark: SparkSession) -> Materializer:
    exit_stack = ExitStack()
    atexit.register(exit_stack.close)
    # Cleanup is impossible if the JVM has already shut down.
    exit_stack.enter_context(suppress(Py4JError, ConnectionError))
    return exit_stack.enter_context(temporary_tables(spark))


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame until process exit, for results that are returned but not saved."""
    return _create_process_materializer(frame.sparkSession)(frame)
