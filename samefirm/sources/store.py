"""Versioned storage for job outputs.

Plain Parquet cannot be replaced atomically or overwritten while it is being read. Each save
therefore writes to a new directory, `<output>/v<number>-<attempt>`, and is committed by creating an
empty marker file in `_complete`. Readers use the highest committed version. A failed write leaves
the previous version current, and outputs from earlier runs are never deleted. A marker can also
record the version of the upstream output that this one was derived from.
"""

import re
from collections.abc import Callable, Collection
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from samefirm.sources.folders import Folder
from samefirm.sources.scratch import COMPRESSION, shared_folder

DEFAULT_SNAPSHOT = "current"

_MARKERS = "_complete"
_MARKER_PATTERN = re.compile(
    r"(?P<name>\w+)\.(?P<folder>v(?P<version>\d+)-\w+)(\.from-(?P<basis>.+))?"
)
_SNAPSHOT_LABEL_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")


class IncompleteOutputError(RuntimeError):
    """Raised when written output does not reconcile with the expected output."""


class Store:
    """A store of named outputs, each replaced atomically. Assumes a single writer.

    With `plain_files`, delimited files use the plain format that any CSV reader accepts.
    """

    def __init__(self, folder: Folder, plain_files: bool = False):
        self.folder = folder
        self.plain_files = plain_files
        self.spark = folder.spark

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        output_dir: str | None = None,
        snapshot: str = DEFAULT_SNAPSHOT,
        plain_files: bool = False,
    ) -> Self:
        """Open the store at `<output_dir>/<snapshot>`, or a new one in the shared directory."""
        if not _SNAPSHOT_LABEL_PATTERN.fullmatch(snapshot):
            raise ValueError(
                f"A snapshot label must be a plain folder name, not {snapshot!r}"
            )
        if output_dir is None:
            return cls(shared_folder(spark).new_child("output") / snapshot, plain_files)
        return cls(Folder(spark, output_dir) / snapshot, plain_files)

    def commit(
        self,
        name: str,
        write: Callable[[str], None],
        version: int | None = None,
        made_from: str | None = None,
    ) -> str:
        """Call `write` with a new version path, create its commit marker and return the path.

        By default, versions increase across the whole store, so they also order different outputs.
        `made_from` names the upstream output whose current version this one is derived from.
        """
        if version is None:
            version = 1 + max(
                (int(marker["version"]) for marker in self._markers()), default=0
            )
        version_dir = f"v{version:06d}-{uuid4().hex[:8]}"
        path = f"{self.folder.path}/{name}/{version_dir}"
        lineage_suffix = (
            f".from-{self._present(made_from)['folder']}" if made_from else ""
        )
        write(path)
        (self.folder / _MARKERS).touch(f"{name}.{version_dir}{lineage_suffix}")
        return path

    def save(
        self,
        name: str,
        df: DataFrame,
        version: int | None = None,
        made_from: str | None = None,
    ) -> DataFrame:
        """Create or replace a table and read it back. `df` may read from the same table."""
        write = df.write.option("compression", COMPRESSION).parquet
        return self.read(df.schema, [self.commit(name, write, version, made_from)])

    def load(self, name: str) -> DataFrame:
        """Load the current version of a table."""
        return self.spark.read.parquet(self.path(name))

    def read(self, schema: StructType, paths: Collection[str]) -> DataFrame:
        """Read the given version directories, returning an empty DataFrame if there are none."""
        if not paths:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(*null_columns).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)

    def path(self, name: str) -> str:
        """Return the path of an output's current version."""
        versions = self.versions(name)
        if not versions:
            raise FileNotFoundError(
                f"{self.folder.path} has no complete output named {name}"
            )
        return versions[max(versions)]

    def names(self) -> list[str]:
        """Return the names of all outputs with a committed version."""
        return sorted({marker["name"] for marker in self._markers()})

    def versions(self, name: str) -> dict[int, str]:
        """Map each committed version of an output to its path, keeping one attempt per version."""
        return {
            int(marker["version"]): f"{self.folder.path}/{name}/{marker['folder']}"
            for marker in self._markers()
            if marker["name"] == name
        }

    def is_newer(self, name: str, than: str) -> bool:
        """Return whether an output is committed and was saved after the output `than`."""
        return max(self.versions(name), default=-1) > max(
            self.versions(than), default=-1
        )

    def is_made_from(self, name: str, upstream: str) -> bool:
        """Return whether an output's current version was derived from that of `upstream`."""
        marker = self._present(name)
        upstream_marker = self._present(upstream)
        return (
            bool(marker and upstream_marker)
            and marker["basis"] == upstream_marker["folder"]
        )

    def _present(self, name: str) -> re.Match[str] | None:
        output_markers = (
            marker for marker in self._markers() if marker["name"] == name
        )
        return max(
            output_markers,
            key=lambda marker: (int(marker["version"]), marker["folder"]),
            default=None,
        )

    def _markers(self) -> list[re.Match[str]]:
        names = (self.folder / _MARKERS).names()
        return [marker for name in names if (marker := _MARKER_PATTERN.fullmatch(name))]
