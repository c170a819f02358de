"""Jobs that validate the source tables before a run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samefirm.operators import profiles, quality
from samefirm.operators.attributes import LOGO
from samefirm.operators.joins import union_by_name
from samefirm.plans.concurrency import run_concurrently
from samefirm.plans.quarter import QuarterPipeline
from samefirm.policy import DEFAULT_POLICY, Policy
from samefirm.sources.store import IncompleteOutputError, Store
from samefirm.sources.tables import Source, open_sources

# Maps each source table to its foreign key and the company column that the key references.
FOREIGN_KEYS = {
    "company": ("primary_domain", "primary_domain"),
    "contact": ("domain", "primary_domain"),
    "person_position": ("company_id", "company_id"),
    "company_naics": ("company_id", "company_id"),
    "company_relation": ("company_id", "company_id"),
}


def company_validation(
    spark: SparkSession,
    source: Source,
    store: Store | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Split the company table into clean and quarantine tables, and return the quarantined rows."""
    store = store or Store.open(spark)
    company = open_sources(spark, source).company
    validated = quality.with_validation_errors(company, policy)
    is_clean = F.col("reasons") == ""
    clean, quarantine = run_concurrently(
        spark,
        lambda: store.save("company_clean", validated.filter(is_clean).drop("reasons")),
        lambda: store.save("company_quarantine", validated.filter(~is_clean)),
    )
    expected_count = company.count()
    actual_count = union_by_name([clean, quarantine]).count()
    if actual_count != expected_count:
        raise IncompleteOutputError(
            f"Validation saved {actual_count} of {expected_count} company rows"
        )
    return quarantine


def revenue_in_units(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each free-text revenue into whole units, or report why it is invalid."""
    return quality.parse_revenues(open_sources(spark, source).company)


def source_integrity_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicates and orphans in the five sources, which are extracted on different dates."""
    sources = open_sources(spark, source)
    return union_by_name(
        quality.check_referential_integrity(
            sources.table(name), foreign_key, sources.company.select(parent_key)
        ).select(F.lit(name).alias("table_name"), "*")
        for name, (foreign_key, parent_key) in FOREIGN_KEYS.items()
    )


def domain_spelling_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Find domains with multiple spellings, which exact matching treats as different companies."""
    sources = open_sources(spark, source)
    return quality.find_spelling_variants(sources.company, sources.contact)


def shared_logo_placeholders(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    min_domains: int = 3,
) -> DataFrame:
    """Find logos shared by at least `min_domains` domains.

    These are likely placeholder images that a delivery would propagate.
    """
    pipeline = QuarterPipeline.open(spark, source, policy)
    logos = pipeline.keep(
        quality.find_shared_logos(pipeline.sources.company, min_domains)
    )
    return quality.with_delivery_row_counts(logos, *pipeline.records([LOGO]))


def domain_consistency_report(spark: SparkSession, source: Source) -> DataFrame:
    """Profile how consistent the four attributes are across a multinational domain's live records."""
    sources = open_sources(spark, source)
    return quality.profile_domain_consistency(sources.company, sources.company_naics)


def approx_size_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate employee count and revenue quantiles per country as a baseline for corrections."""
    return profiles.estimate_size_quantiles(open_sources(spark, source).company)
