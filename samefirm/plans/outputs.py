"""Shared helpers for saving, loading and exporting job outputs."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samefirm.functions.text import quoted
from samefirm.operators import coverage
from samefirm.plans.concurrency import run_concurrently
from samefirm.plans.quarter import QuarterPipeline
from samefirm.policy import DEFAULT_POLICY, Policy
from samefirm.sources.delimited import write_delimited
from samefirm.sources.store import Store
from samefirm.sources.tables import PrecomputedResults

log = logging.getLogger(__name__)

SOURCE_TABLES = (
    "company",
    "contact",
    "person_position",
    "company_naics",
    "company_relation",
)

MASTER = "master"
DECISIONS = "master_decisions"
LOOKUP = "contact_lookup"

_FILE_SUFFIX = "_file"


class StaleMasterError(ValueError):
    """Raised when the saved master table's lineage does not match what the job requires."""

    def __init__(self, reason: str):
        super().__init__(
            f"The saved master table {reason}; rebuild it or use another snapshot"
        )


def _get_source_lineage(quarter: QuarterPipeline) -> dict[str, str]:
    sources = quarter.sources
    columns = ", ".join(sources.company.columns)
    return {
        **{name: sources.origin(name) for name in SOURCE_TABLES},
        "company columns": columns,
    }


def save_decisions(
    quarter: QuarterPipeline, store: Store, *, refreshed: bool = False
) -> DataFrame:
    """Save the master selection decisions, recording their lineage in column metadata."""
    metadata = {
        "policy": repr(quarter.policy),
        "origins": _get_source_lineage(quarter),
        "refreshed": refreshed,
    }
    return store.save(DECISIONS, quarter.decisions.withMetadata("outcome", metadata))


def save_master(quarter: QuarterPipeline, store: Store) -> DataFrame:
    """Create or replace the master table and the decisions needed for an incremental refresh."""
    quarter.decisions, _ = run_concurrently(
        store.spark,
        partial(save_decisions, quarter, store),
        lambda: quarter.null_domains,
    )
    quarter.master = store.save(MASTER, quarter.master_plan())
    return quarter.master


def _load_decisions(store: Store, policy: Policy, accept_refreshed: bool) -> DataFrame:
    decisions = store.load(DECISIONS)
    metadata = decisions.schema["outcome"].metadata
    if metadata["policy"] != repr(policy):
        raise StaleMasterError(f"follows {metadata['policy']}")
    if metadata["refreshed"] and not accept_refreshed:
        raise StaleMasterError("includes later edits")
    return decisions


def ensure_master(
    quarter: QuarterPipeline, store: Store, *, accept_refreshed: bool = False
) -> DataFrame:
    """Return the saved master table, building it if it is missing or older than its decisions.

    Raises:
        StaleMasterError: If it was built with a different policy or sources, or has been refreshed
            and `accept_refreshed` is false.
    """
    if not store.is_newer(MASTER, than=DECISIONS):
        return save_master(quarter, store)
    quarter.decisions = _load_decisions(store, quarter.policy, accept_refreshed)
    saved_lineage = quarter.decisions.schema["outcome"].metadata.get("origins", {})
    for name, origin in _get_source_lineage(quarter).items():
        if saved_lineage.get(name, origin) != origin:
            raise StaleMasterError(f"took its {name} from {saved_lineage[name]}")
    quarter.master = store.load(MASTER)
    return quarter.master


def load_saved_results(
    store: Store, policy: Policy = DEFAULT_POLICY
) -> PrecomputedResults:
    """Load any saved decisions, masters and people counts for use with `Sources.reusing`.

    Raises:
        StaleMasterError: If they were built with a different policy or have been refreshed.
    """
    if not store.is_newer(MASTER, than=DECISIONS):
        return PrecomputedResults()
    return PrecomputedResults(
        decisions=_load_decisions(store, policy, accept_refreshed=False),
        master=store.load(MASTER).drop("naics"),
        people=(
            store.load(LOOKUP).distinct()
            if store.is_made_from(LOOKUP, MASTER)
            else None
        ),
    )


def save_lookup(
    quarter: QuarterPipeline, store: Store, made_from: str | None = None
) -> DataFrame:
    """Save the contact lookup and log its row count."""
    df = coverage.contact_lookup(people=quarter.people, markets=quarter.footprint)
    lookup = store.save(LOOKUP, df, made_from=made_from)
    log.info("The contact lookup has %d rows", lookup.count())
    return lookup


def get_export_name(store: Store, table_name: str) -> str:
    """Return the output name of a table's delimited export."""
    return f"{table_name}{'_plain' if store.plain_files else ''}{_FILE_SUFFIX}"


def export_delimited(
    store: Store,
    table_name: str,
    df: DataFrame,
    sort_column: str = "domain",
    made_from: str | None = None,
) -> str:
    """Create or replace a table's delimited export and return its directory.

    Rows are sorted by `sort_column`, then the remaining columns, then partition ID, so that even
    a skewed domain or a large set of duplicate rows is spread across many files.
    """
    sorted_df = df.orderBy(
        sort_column, *df.drop(sort_column).columns, F.spark_partition_id()
    )
    write = partial(write_delimited, sorted_df, plain=store.plain_files)
    return store.commit(get_export_name(store, table_name), write, made_from=made_from)


def publish(store: Store, name: str, delivery: DataFrame) -> DataFrame:
    """Save a delivery as a table and as an ingestion file; return the saved table."""
    saved_df = store.save(name, delivery)
    export_delimited(store, name, saved_df)
    return saved_df


def register_views(store: Store, database: str) -> None:
    """Create or replace a view in `database` over the current version of each saved table."""
    for name in store.names():
        if not name.endswith(_FILE_SUFFIX):
            view = f"{quoted(database)}.{quoted(name)}"
            path = quoted(store.path(name))
            store.spark.sql(
                f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.{path}"
            )
