"""Fixtures shared by all tests."""

import os
import re
from collections.abc import Callable, Iterator
from contextlib import redirect_stdout
from io import StringIO
from itertools import count
from pathlib import Path
from threading import Lock
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from samefirm.session import build_session
from samefirm.sources.store import Store
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def source(tmp_path: Path) -> Callable[..., str]:
    """Return a factory that writes tables to a new source directory; omitted tables are empty."""
    counter = count()
    return lambda **rows_by_table: write_tables(
        tmp_path / f"source{next(counter)}", rows_by_table
    )


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store.open(spark, str(tmp_path / "output"), "2026Q1")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure) -> None:
    """Force large-table query plans on small inputs: no auto-broadcast or partition coalescing."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        }
    )


class ShuffleMetrics(NamedTuple):
    rows: float
    size: float


@pytest.fixture
def shuffles(monkeypatch: pytest.MonkeyPatch) -> list[ShuffleMetrics]:
    """Record the row count and byte size of each shuffle for every Parquet write in the test."""
    metrics = []
    stdout_lock = Lock()
    original_write = DataFrameWriter.parquet
    stage_pattern = r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=(\S+) (\w+), rowCount=([\d.E+]+)"

    def explain_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        writer._df.collect()
        with stdout_lock, redirect_stdout(StringIO()) as plan:
            writer._df.explain("formatted")
        for size, unit, row_count in re.findall(stage_pattern, plan.getvalue()):
            metrics.append(
                ShuffleMetrics(
                    float(row_count), float(size) * 1024 ** "BKMG".index(unit[0])
                )
            )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return metrics
