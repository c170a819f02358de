"""Access to one quarter's source tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from samefirm.sources.schemas import SCHEMAS, conform_to_schema


class PrecomputedResults(NamedTuple):
    """Results saved by an earlier job for the same sources, reused to avoid recomputation."""

    decisions: DataFrame | None = None
    master: DataFrame | None = None
    people: DataFrame | None = None


def _resolve_table_names(name_overrides: Mapping[str, str]) -> dict[str, str]:
    if unknown_tables := sorted(name_overrides.keys() - SCHEMAS.keys()):
        raise ValueError(
            f"There is no source table called {' or '.join(unknown_tables)}"
        )
    return {name: name_overrides.get(name, name) for name in SCHEMAS}


@dataclass(frozen=True)
class Sources:
    """Lazily loads each source table and validates it against its schema.

    Attributes:
        locate: Resolves a table name to its path or catalog name.
        open_table: Loads a table from the resolved location.
        replaced: DataFrames that override source tables, keyed by table name.
        derived: Precomputed results saved for these exact sources.
        further_columns: Whether company tables keep extra columns that are not in their schema.
    """

    locate: Callable[[str], str]
    open_table: Callable[[str], DataFrame]
    replaced: Mapping[str, DataFrame] = field(default_factory=dict)
    derived: PrecomputedResults = PrecomputedResults()
    further_columns: bool = False
    _tables: dict[str, DataFrame] = field(default_factory=dict, init=False)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, **name_overrides: str
    ) -> Self:
        """Use files or directories at `<folder>/<table>.parquet`, with optional name overrides."""
        paths = {
            table: f"{str(folder).rstrip('/')}/{name}.parquet"
            for table, name in _resolve_table_names(name_overrides).items()
        }
        return cls(paths.get, lambda path: spark.read.parquet(path))

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, database: str, **name_overrides: str
    ) -> Self:
        """Use catalog tables, with optional name overrides such as `contact="contact_june"`.

        A name containing a dot is treated as already qualified with its database.
        """
        qualified_names = {
            table: name if "." in name else f"{database}.{name}"
            for table, name in _resolve_table_names(name_overrides).items()
        }
        return cls(qualified_names.get, spark.table)

    def replacing(self, **tables: DataFrame) -> Self:
        """Return a copy with the given tables overridden and precomputed results cleared."""
        return replace(
            self, replaced={**self.replaced, **tables}, derived=PrecomputedResults()
        )

    def reusing(self, precomputed: PrecomputedResults) -> Self:
        """Return a copy that reuses results precomputed from these sources."""
        return replace(self, derived=precomputed)

    def with_further_columns(self) -> Self:
        """Return a copy that keeps any extra columns in the company tables."""
        return replace(
            self, further_columns=True, derived=self.derived._replace(master=None)
        )

    def origin(self, name: str) -> str:
        """Return a table's origin, used to check whether a saved result was derived from it."""
        if name in self.replaced:
            return f"rows with the plan {self.replaced[name].semanticHash()}"
        return self.locate(name)

    def table(self, name: str) -> DataFrame:
        """Return the named table, conformed to its schema."""
        if name not in self._tables:
            is_stored = name not in self.replaced
            df = (
                self.open_table(self.locate(name)) if is_stored else self.replaced[name]
            )
            self._tables[name] = conform_to_schema(
                df, name, further_columns=self.further_columns
            )
        return self._tables[name]

    @property
    def company(self) -> DataFrame:
        """One row per company and location."""
        return self.table("company")

    @property
    def contact(self) -> DataFrame:
        """Business contacts, linked to their employer by domain."""
        return self.table("contact")

    @property
    def person_position(self) -> DataFrame:
        """People's top positions, linked to their employer by company ID."""
        return self.table("person_position")

    @property
    def company_naics(self) -> DataFrame:
        """One row per company and industry code."""
        return self.table("company_naics")

    @property
    def company_relation(self) -> DataFrame:
        """Edges from a company to the domain of a parent, subsidiary or affiliate."""
        return self.table("company_relation")

    @property
    def company_prior(self) -> DataFrame:
        """The previous quarter's snapshot of the company table."""
        return self.table("company_prior")

    @property
    def company_update(self) -> DataFrame:
        """The change feed of updates made since the company snapshot."""
        return self.table("company_update")

    @property
    def company_pair_review(self) -> DataFrame:
        """Manual review labels indicating whether two companies are the same legal entity."""
        return self.table("company_pair_review")


# A job's input: the path to a directory of Parquet tables, or a configured `Sources` instance.
Source = str | Sources


def open_sources(spark: SparkSession, source: Source) -> Sources:
    """Resolve a job's `source` argument to a `Sources` instance."""
    return source if isinstance(source, Sources) else Sources.from_folder(spark, source)
