"""Jobs that execute the quarterly run, test that it resumes and compute its control totals."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samefirm.operators import master_checks
from samefirm.operators.attributes import ALL_ATTRIBUTES
from samefirm.operators.joins import split_duplicate_candidates, union_by_name
from samefirm.operators.propagation import DELIVERY_KEY_MAPPING
from samefirm.operators.relations import RELATIONSHIP
from samefirm.plans.concurrency import run_concurrently
from samefirm.plans.outputs import LOOKUP, MASTER
from samefirm.plans.quarter import QuarterPipeline
from samefirm.plans.quarterly.run import STAGES, QuarterlyRun
from samefirm.plans.relations.jobs import (
    MASTER_RELATIONS,
    RELATIONSHIP_DELIVERY,
    SIBLING_RELATIONS,
)
from samefirm.policy import DEFAULT_POLICY, Policy
from samefirm.sources.catalog import publish_table, snapshot_table_name
from samefirm.sources.store import DEFAULT_SNAPSHOT, Store
from samefirm.sources.tables import Source

# Outputs consumed by downstream systems. The master table is exposed as `master_with_naics`.
MAIN_OUTPUTS = (
    MASTER,
    LOOKUP,
    MASTER_RELATIONS,
    SIBLING_RELATIONS,
    *[attribute.delivery_table for attribute in ALL_ATTRIBUTES],
    RELATIONSHIP_DELIVERY,
)
PUBLISHED_OUTPUTS = (
    *MAIN_OUTPUTS,
    *[attribute.review_table for attribute in ALL_ATTRIBUTES],
)


def _public_name(output: str) -> str:
    return "master_with_naics" if output == MASTER else output


def load_saved_deliveries(store: Store) -> DataFrame:
    """Load and union the five deliveries of a completed run, tagged by an `attribute` column."""
    attribute_deliveries = [
        store.load(attribute.delivery_table).select(
            F.lit(attribute.name).alias("attribute"),
            *DELIVERY_KEY_MAPPING.values(),
            F.col(attribute.name).cast("string").alias("value"),
        )
        for attribute in ALL_ATTRIBUTES
    ]
    edges = store.load(RELATIONSHIP_DELIVERY).withColumn(
        "attribute", F.lit(RELATIONSHIP)
    )
    return union_by_name([*attribute_deliveries, edges])


def count_output_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the total and distinct row counts for each `output_name`.

    Only rows with a duplicate hash are shuffled and compared in full.
    """

    def count_rows(name: str, df: DataFrame) -> DataFrame:
        candidates, unique_rows = split_duplicate_candidates(
            df.select(F.struct("*").alias("row")), ["row"]
        )
        occurrences = (
            candidates.groupBy("row")
            .count()
            .select("count")
            .union(unique_rows.select(F.lit(1)))
        )
        return occurrences.agg(
            F.lit(name).alias("output_name"),
            F.zeroifnull(F.sum("count")).alias("row_count"),
            F.count("*").alias("distinct_rows"),
        )

    return union_by_name(count_rows(name, df) for name, df in tables.items())


def quarterly_consistency_run(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    snapshot: str = DEFAULT_SNAPSHOT,
    policy: Policy = DEFAULT_POLICY,
    rebuild: bool = False,
    plain_files: bool = False,
) -> DataFrame:
    """Run the quarterly pipeline from the five source tables to the review and ingestion files.

    Outputs are saved under `<output_dir>/<snapshot>`. Rerunning with the same snapshot builds only
    the missing outputs; pass `rebuild` if the sources or the policy have changed. Returns the five
    deliveries.
    """
    store = Store.open(spark, output_dir, snapshot, plain_files)
    with QuarterPipeline.temporary(spark, source, policy) as pipeline:
        QuarterlyRun(pipeline, store).execute(rebuild=rebuild)
    return load_saved_deliveries(store)


def quarterly_catalog_run(
    spark: SparkSession,
    source: Source,
    database: str = "default",
    snapshot: str = DEFAULT_SNAPSHOT,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    plain_files: bool = False,
) -> DataFrame:
    """Rebuild the quarterly outputs and publish them as tables `<database>.<output>_<snapshot>`.

    Files are written under `<output_dir>/<snapshot>`, by default within the database location.
    Nothing is published until the run completes, and a rerun replaces only that snapshot's tables.
    Returns the name and row counts of each table.
    """
    outputs_by_name = {_public_name(output): output for output in PUBLISHED_OUTPUTS}
    tables = {
        name: snapshot_table_name(database, name, snapshot) for name in outputs_by_name
    }
    database_uri = spark.catalog.getDatabase(database).locationUri
    store = Store.open(
        spark, output_dir or f"{database_uri}/quarterly-runs", snapshot, plain_files
    )
    with QuarterPipeline.temporary(spark, source, policy) as pipeline:
        QuarterlyRun(pipeline, store).execute(rebuild=True)
    publish_tasks = [
        partial(publish_table, store, outputs_by_name[name], tables[name])
        for name in outputs_by_name
    ]
    run_concurrently(spark, *publish_tasks)

    counts = count_output_rows(
        {name: spark.table(table) for name, table in tables.items()}
    )
    table_name_map = F.create_map(
        *[F.lit(text) for entry in tables.items() for text in entry]
    )
    return counts.select(
        F.lit(snapshot).alias("snapshot"),
        "output_name",
        table_name_map[F.col("output_name")].alias("table_name"),
        "row_count",
        "distinct_rows",
    )


def quarterly_run_resume(
    spark: SparkSession,
    source: Source,
    store: Store | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Simulate a restart: stop after the lookup stage, resume, rerun and count the output rows."""
    store = store or Store.open(spark)
    for stop_after in ("lookup", STAGES[-1], STAGES[-1]):
        with QuarterPipeline.temporary(spark, source, policy) as pipeline:
            QuarterlyRun(pipeline, store).execute(stop_after=stop_after)
    return count_output_rows(
        {_public_name(output): store.load(output) for output in MAIN_OUTPUTS}
    )


def run_control_totals(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the six row counts that an operator uses to sign off a run."""
    pipeline = QuarterPipeline.open(spark, source, policy)
    pipeline.master = pipeline.keep(pipeline.master_with_codes())
    return master_checks.control_totals(pipeline.master, pipeline.footprint)
