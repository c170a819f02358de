"""Jobs that compare two quarters and update tables from the change feed."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samefirm.operators import changes, master_checks, propagation
from samefirm.operators.attributes import ROW_ATTRIBUTES
from samefirm.operators.joins import semi_join, anti_join
from samefirm.operators.masters import DOMAIN_KEY
from samefirm.plans.concurrency import run_concurrently
from samefirm.plans.outputs import MASTER, ensure_master, save_decisions
from samefirm.plans.quarter import QuarterPipeline
from samefirm.policy import DEFAULT_POLICY, Policy
from samefirm.sources.store import Store
from samefirm.sources.tables import Source, open_sources

log = logging.getLogger(__name__)


def _derive_for_both_quarters(
    spark: SparkSession,
    source: Source,
    policy: Policy,
    derive: Callable[[QuarterPipeline], DataFrame],
) -> tuple[DataFrame, ...]:
    """Run `derive` concurrently on the prior and current quarters' company snapshots."""
    current = QuarterPipeline.open(spark, source, policy)
    prior = current.with_company(current.sources.company_prior)
    return run_concurrently(spark, lambda: derive(prior), lambda: derive(current))


def company_snapshot_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Return the companies added, removed or edited since last quarter, with what changed."""
    sources = open_sources(spark, source)
    return changes.diff_snapshots(sources.company_prior, sources.company)


def master_changes_by_quarter(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the domains that gained, lost or changed their master since last quarter."""
    return master_checks.master_changes(
        *_derive_for_both_quarters(spark, source, policy, QuarterPipeline.master_plan)
    )


def corrections_by_quarter(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Classify corrections as new, repeated or dropped relative to last quarter."""

    def build_delivery(quarter: QuarterPipeline) -> DataFrame:
        return propagation.format_delivery_rows(quarter.proposals(ROW_ATTRIBUTES))

    prior, current = _derive_for_both_quarters(spark, source, policy, build_delivery)
    state = F.when(~F.col("in_prior"), "new").when(~F.col("in_current"), "dropped")
    flagged = changes.with_presence_flags(prior, current)
    return flagged.select(*current.columns, state.otherwise("repeated").alias("state"))


def company_updates_merge(
    spark: SparkSession, source: Source, store: Store | None = None
) -> DataFrame:
    """Build the next snapshot by merging the change feed into a saved copy of the company table."""
    store = store or Store.open(spark)
    sources = open_sources(spark, source)
    edits = changes.get_latest_edits(sources.company_update)
    target = store.save("next_company", sources.company)
    return store.save("next_company", changes.apply_edits(target, edits))


def company_attribute_history(spark: SparkSession, source: Source) -> DataFrame:
    """Convert the change feed into validity periods for point-in-time lookups."""
    return changes.build_validity_periods(open_sources(spark, source).company_update)


def master_incremental_refresh(
    spark: SparkSession,
    source: Source,
    store: Store | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Incrementally refresh the saved master table, recomputing only domains affected by edits.

    The change feed must contain all edits since the company snapshot was taken. If the store has
    no master table yet, one is first built from that snapshot and saved.
    """
    store = store or Store.open(spark)
    with QuarterPipeline.temporary(spark, source, policy) as quarter:
        master = ensure_master(quarter, store, accept_refreshed=True)
        snapshot = quarter.sources.company
        change_feed = quarter.sources.company_update
        edits = quarter.keep(changes.get_latest_edits(change_feed))
        company = quarter.keep(changes.apply_edits(snapshot, edits))

        # Include superseded edits, since an earlier refresh may have applied them.
        affected = store.save(
            "affected_domains", changes.affected_domains(snapshot, change_feed)
        )
        log.info("The edits affect %d domains", affected.dropna().count())
        unaffected_decisions = anti_join(
            quarter.decisions, affected, DOMAIN_KEY, nulls_match=True
        )
        incremental_run = quarter.with_company(
            semi_join(company, affected, DOMAIN_KEY, nulls_match=True)
        )
        quarter.decisions = unaffected_decisions.unionByName(incremental_run.decisions)
        decisions = save_decisions(quarter, store, refreshed=True)

        refreshed = changes.refresh_masters(
            master, company, decisions, affected, edits, policy
        )
        return store.save(MASTER, refreshed)
