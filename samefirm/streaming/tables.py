"""Merge-on-read tables whose streaming write cost scales with batch size, not table size.

Batch `n` writes only its own rows, as version `n + 1` of `<name>_changes`. Reads merge these
changes into the latest base snapshot, which is refreshed by periodic compaction. Writes are
idempotent: a batch retried after a failure saves the same version again.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from samefirm.operators.joins import semi_join, anti_join
from samefirm.operators.ordering import first_row_per_group
from samefirm.sources.store import Store


@dataclass(frozen=True)
class MergeOnReadTable(ABC):
    """A table with one row per `keys`, stored as a base snapshot plus subsequent changes."""

    store: Store
    name: str
    schema: StructType
    keys: Sequence[str]
    compact_every: int = 16

    def start_from(self, initial_df: DataFrame) -> None:
        """Seed the table with its state before the first batch, unless already initialized."""
        if not self.store.versions(self.name):
            self.store.save(self.name, initial_df, version=0)

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Return the table's current state, or its state before the given batch."""

        def get_version_paths(name: str) -> dict[int, str]:
            all_versions = self.store.versions(name).items()
            return {
                n: path
                for n, path in all_versions
                if before_batch is None or n <= before_batch
            }

        base_paths = get_version_paths(self.name)
        base_version = max(base_paths, default=-1)
        base_df = self.store.read(
            self.schema, [base_paths[base_version]] if base_paths else []
        )
        change_paths = get_version_paths(f"{self.name}_changes")
        return self._fold(
            base_df,
            [path for version, path in change_paths.items() if version > base_version],
        )

    def _record(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        version = batch_id + 1
        saved_df = self.store.save(f"{self.name}_changes", changes_df, version)
        if version % self.compact_every == 0:
            self.store.save(self.name, self.read(), version)
        return saved_df

    @abstractmethod
    def _fold(self, base_df: DataFrame, change_paths: list[str]) -> DataFrame:
        """Merge the saved changes into the base snapshot."""


class UpsertTable(MergeOnReadTable):
    """A table that supports upserts and deletes by key."""

    def upsert(
        self, batch_df: DataFrame, batch_id: int, delete: Column | None = None
    ) -> DataFrame:
        """Upsert a batch with one row per key, deleting where `delete` is true; return it as saved."""
        metadata_columns = {
            "_batch": F.lit(batch_id).cast("bigint"),
            "_deleted": F.lit(False) if delete is None else delete,
        }
        return self._record(batch_df.withColumns(metadata_columns), batch_id).drop(
            *metadata_columns
        )

    def _fold(self, base_df: DataFrame, change_paths: list[str]) -> DataFrame:
        change_schema = (
            StructType(list(self.schema))
            .add("_batch", "long")
            .add("_deleted", "boolean")
        )
        latest_df = first_row_per_group(
            self.store.read(change_schema, change_paths), self.keys, [F.desc("_batch")]
        )
        unchanged_df = anti_join(base_df, latest_df, self.keys, nulls_match=True)
        return unchanged_df.union(
            latest_df.filter(~F.col("_deleted")).select(*base_df.columns)
        )


class CountTable(MergeOnReadTable):
    """A table whose non-key columns are counters incremented by each batch."""

    def add(self, counts_df: DataFrame, batch_id: int) -> None:
        """Add a batch's counts to the running totals."""
        self._record(counts_df, batch_id)

    def _fold(self, base_df: DataFrame, change_paths: list[str]) -> DataFrame:
        sum_exprs = [
            F.sum(column).alias(column) for column in base_df.drop(*self.keys).columns
        ]
        return (
            base_df.union(self.store.read(self.schema, change_paths))
            .groupBy(*self.keys)
            .agg(*sum_exprs)
        )


class BucketedLookupTable:
    """A static table, written once and hash-partitioned by `key` so lookups can prune partitions."""

    ROWS_PER_BUCKET = 250_000
    MIN_BUCKETS, MAX_BUCKETS = 16, 16_384

    def __init__(self, store: Store, name: str, df: DataFrame, key: str):
        self._key = key
        if not store.versions(name):
            target_buckets = max(df.count() // self.ROWS_PER_BUCKET, self.MIN_BUCKETS)
            self._buckets = min(target_buckets, self.MAX_BUCKETS)
            bucketed_df = df.withColumn("bucket", self._bucket()).hint(
                "rebalance", "bucket"
            )
            # Store the bucket count as the version number so later readers can recover it.
            store.commit(
                name,
                bucketed_df.write.partitionBy("bucket").parquet,
                version=self._buckets,
            )
        self._buckets = max(store.versions(name))
        schema = StructType(list(df.schema)).add("bucket", "long")
        self._rows = store.read(schema, [store.path(name)])

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self._key), F.lit(self._buckets))

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching the distinct keys in `keys_df`."""
        buckets = [
            bucket for (bucket,) in keys_df.select(self._bucket()).distinct().collect()
        ]
        pruned_df = self._rows.filter(F.col("bucket").isin(buckets)).drop("bucket")
        return semi_join(pruned_df, keys_df, [self._key])
