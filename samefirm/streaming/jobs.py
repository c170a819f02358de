"""Jobs that backfill each streaming view from the stored contact export or change feed."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from samefirm.plans.outputs import ensure_master
from samefirm.plans.quarter import QuarterPipeline
from samefirm.policy import DEFAULT_POLICY, Policy
from samefirm.sources.store import Store
from samefirm.sources.tables import Source, open_sources
from samefirm.streaming import views
from samefirm.streaming.feeds import backfill


def _backfill_view(
    spark: SparkSession,
    source: Source,
    table_name: str,
    store: Store | None,
    view_factory: Callable[[DataFrame, Store], views.IncrementalView],
) -> DataFrame:
    source_df = open_sources(spark, source).table(table_name)
    return backfill(source_df, table_name, store or Store.open(spark), view_factory)


def stream_contact_counts(
    spark: SparkSession,
    source: Source,
    store: Store | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Incrementally count valid contacts per domain and country as the export arrives."""
    return _backfill_view(
        spark, source, "contact", store, partial(views.MarketContacts, policy=policy)
    )


def stream_company_state(
    spark: SparkSession, source: Source, store: Store | None = None
) -> DataFrame:
    """Maintain the latest record for each company, handling late and duplicate updates."""
    return _backfill_view(spark, source, "company_update", store, views.CompanyState)


def stream_daily_update_counts(
    spark: SparkSession, source: Source, store: Store | None = None
) -> DataFrame:
    """Count updates per day and country, including how many miss the daily cutoff."""
    return _backfill_view(spark, source, "company_update", store, views.DailyUpdates)


def stream_drift_alerts(
    spark: SparkSession,
    source: Source,
    store: Store | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Emit an alert when an update leaves a sibling inconsistent with the saved master table."""
    store = store or Store.open(spark)
    with QuarterPipeline.temporary(spark, source, policy) as pipeline:
        view_factory = partial(views.DriftAlerts, master=ensure_master(pipeline, store))
    return _backfill_view(
        spark, pipeline.sources, "company_update", store, view_factory
    )


def stream_domain_outcomes(
    spark: SparkSession,
    source: Source,
    store: Store | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Track which rule applies to each domain as companies are updated, moved and deleted."""
    sources = open_sources(spark, source)
    view_factory = partial(views.DomainOutcomes, company=sources.company, policy=policy)
    return _backfill_view(spark, sources, "company_update", store, view_factory)
