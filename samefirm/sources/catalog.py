"""Publish saved outputs as catalog tables."""

import re

from samefirm.sources.folders import Folder
from samefirm.sources.store import Store


def snapshot_table_name(database: str, output: str, snapshot: str) -> str:
    """Return the catalog table name for a snapshot's output. Catalogs are case-insensitive."""
    if not re.fullmatch(r"\w+", snapshot, re.ASCII):
        raise ValueError(
            f"A table name takes only letters, digits and _, not {snapshot!r}"
        )
    return f"{database}.{output}_{snapshot.lower()}"


def publish_table(store: Store, output: str, table: str) -> None:
    """Create or replace an external table pointing to the current version of an output.

    No rows are copied and no files are deleted. If the schema is unchanged, the table switches to
    the new version atomically.

    Raises:
        ValueError: If a view or managed table with that name already exists.
    """
    spark, df = store.spark, store.load(output)
    location = Folder(spark, store.path(output)).uri
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(
                f"{table} exists and is no external table, so it is left alone"
            )
        if spark.table(table).dtypes == df.dtypes:
            spark.sql(
                f"ALTER TABLE {table} SET LOCATION :location", {"location": location}
            )
            spark.catalog.refreshTable(table)
            return
        spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(table, location, "parquet", df.schema)
