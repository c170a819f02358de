"""Jobs that measure the impact of a quarter's corrections and select some for manual review."""

from pyspark.sql import DataFrame, SparkSession

from samefirm.operators import industry_codes, shortcuts, triage
from samefirm.operators.attributes import ALL_ATTRIBUTES, EMPLOYEE_COUNT, NAICS, REVENUE
from samefirm.plans.quarter import QuarterPipeline
from samefirm.policy import DEFAULT_POLICY, Policy
from samefirm.sources.tables import Source


def correction_impact(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count companies, domains and people affected by corrections, by attribute, rule and country."""
    pipeline = QuarterPipeline.open(spark, source, policy)
    correction_counts, people_counts = pipeline.beside_people(
        lambda: pipeline.keep(
            shortcuts.correction_counts(*pipeline.records(ALL_ATTRIBUTES))
        )
    )
    return triage.summarize_impact(correction_counts, people_counts)


def review_queue(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    top_n: int = 20,
) -> DataFrame:
    """Return the `top_n` corrected companies by people count for each attribute and country."""
    pipeline = QuarterPipeline.open(spark, source, policy)
    records, people_counts = pipeline.beside_people(
        lambda: pipeline.records(ALL_ATTRIBUTES)
    )
    return triage.review_queue(*records, people_counts, top_n)


def review_sample(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    size: int = 50,
    seed: int = 0,
) -> DataFrame:
    """Return a reproducible random sample of `size` corrected companies per attribute and rule."""
    pipeline = QuarterPipeline.open(spark, source, policy)
    correction_counts = shortcuts.correction_counts(*pipeline.records(ALL_ATTRIBUTES))
    return triage.stratified_sample(correction_counts, size, seed)


def delivery_conflicts(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find the domains and countries that receive conflicting values from different masters."""
    return triage.find_conflicts(
        *QuarterPipeline.open(spark, source, policy).records(ALL_ATTRIBUTES)
    )


def suspicious_corrections(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    factor: int = 10,
) -> DataFrame:
    """Find employee count and revenue corrections that change a known value `factor`-fold or more."""
    records = QuarterPipeline.open(spark, source, policy).records(
        [EMPLOYEE_COUNT, REVENUE]
    )
    return triage.find_drastic_changes(*records, factor)


def naics_code_changes(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the codes added and removed by each NAICS correction, along with the change type."""
    pipeline = QuarterPipeline.open(spark, source, policy)
    company_pairs = (
        pipeline.corrections([NAICS])
        .select("company_id", "master_company_id")
        .distinct()
    )
    return industry_codes.code_changes(company_pairs, pipeline.sources.company_naics)
