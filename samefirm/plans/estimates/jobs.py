"""Jobs that train models to impute missing company attributes or flag implausible values."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samefirm.models import estimates
from samefirm.policy import DEFAULT_POLICY, Policy
from samefirm.sources.scratch import temporary_tables
from samefirm.sources.store import Store
from samefirm.sources.tables import Source, open_sources

log = logging.getLogger(__name__)


def revenue_estimates(
    spark: SparkSession,
    source: Source,
    store: Store | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Estimate revenue for every active company and report the error on the holdout set."""
    store = store or Store.open(spark)
    sources = open_sources(spark, source)
    with temporary_tables(spark) as materializer:
        predictions = store.save(
            "revenue_estimates",
            estimates.estimate_revenues(sources, policy, materializer),
        )
    metrics = store.save(
        "revenue_estimates_quality", estimates.evaluate_revenue_estimates(predictions)
    )
    log.info("Mean absolute error of log10 revenue: %s", metrics.first().asDict())
    return predictions


def implausible_employee_counts(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Flag employee counts far from the value predicted by other fields, before they propagate."""
    return estimates.assess_employee_counts(open_sources(spark, source), policy)


def whitelist_scores(
    spark: SparkSession,
    source: Source,
    store: Store | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Score active companies by similarity to whitelisted ones to suggest curation candidates."""
    store = store or Store.open(spark)
    sources = open_sources(spark, source)
    with temporary_tables(spark) as materializer:
        scores = store.save(
            "whitelist_scores",
            estimates.score_whitelisting(sources, policy, materializer),
        )
    auc = estimates.area_under_roc(scores)
    metrics = scores.filter("held_out").agg(
        F.count("*").alias("held_out_companies"),
        F.lit(auc).cast("double").alias("area_under_roc"),
    )
    store.save("whitelist_scores_quality", metrics)
    log.info("Held-out area under the ROC curve: %s", auc)
    return scores
