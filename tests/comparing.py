"""Helpers for collecting and comparing results in test assertions."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from samefirm.statements import load_statement


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as tuples, sorted with nulls first."""
    collected = [tuple(row) for row in df.select(*columns or df.columns).collect()]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def column(df: DataFrame, name: str) -> list:
    """Collect one column's values, sorted with nulls first."""
    return [value for (value,) in rows(df, name)]


def local_path(uri: str) -> Path:
    """Convert a URI reported by Spark to a local path."""
    return Path(urlparse(uri).path)


def database(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_statement(
    result: DataFrame | pa.Table, name: str, source_dir: str
) -> None:
    """Assert that column names, types and rows (including duplicates) match the named statement."""
    assert_matches_sql(result, load_statement(name), source_dir)


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, source_dir: str) -> None:
    """Assert that column names, types and rows (including duplicates) match the SQL query."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    with database(source_dir) as connection:
        actual = connection.from_arrow(table)
        expected = connection.sql(sql)
        assert actual.columns == expected.columns
        assert actual.types == expected.types
        assert Counter(map(repr, actual.fetchall())) == Counter(
            map(repr, expected.fetchall())
        )
