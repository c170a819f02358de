"""Jobs that count contacts and persons and report on the reliability of those counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samefirm.operators import coverage, profiles, quality
from samefirm.operators.joins import semi_join
from samefirm.plans.outputs import LOOKUP, save_lookup
from samefirm.plans.quarter import QuarterPipeline
from samefirm.policy import DEFAULT_POLICY, Policy
from samefirm.sources.store import Store
from samefirm.sources.tables import Source, open_sources


def sibling_footprint(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the active companies on domains that have a master, once per domain and country."""
    quarter = QuarterPipeline.open(spark, source, policy)
    return coverage.footprint(quarter.sources.company, quarter.master_plan())


def contact_counts(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count distinct valid contacts per footprint company, omitting zero counts."""
    quarter = QuarterPipeline.open(spark, source, policy)
    return coverage.contact_counts(*quarter.footprint_and_sightings()).filter(
        F.col("hvc") > 0
    )


def person_counts(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count distinct persons from the trusted source per footprint company, omitting zero counts."""
    quarter = QuarterPipeline.open(spark, source, policy)
    counts = coverage.person_counts(quarter.sources.person_position, policy)
    companies = quarter.footprint.select("company_id").distinct()
    return semi_join(counts.select("company_id", "mvc"), companies, ["company_id"])


def contact_lookup(
    spark: SparkSession,
    source: Source,
    store: Store | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Save contact and person counts for the whole footprint, used to measure correction impact."""
    with QuarterPipeline.temporary(spark, source, policy) as quarter:
        return save_lookup(quarter, store or Store.open(spark))


def contact_lookup_count(
    spark: SparkSession,
    source: Source,
    store: Store | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Count the rows in the saved contact lookup, building it first if it does not exist."""
    store = store or Store.open(spark)
    if LOOKUP not in store.names():
        contact_lookup(spark, source, store, policy)
    return store.save(
        f"{LOOKUP}_count", store.load(LOOKUP).agg(F.count("*").alias("n"))
    )


def contact_country_attribution(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Summarize how contacts are assigned a country and how much coverage relies on the default."""
    sources = open_sources(spark, source)
    contacts = coverage.valid_contacts(sources.contact, policy)
    return quality.summarize_country_attribution(contacts, sources.company)


def unmatched_contact_markets(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find domain-country pairs that have valid contacts but no matching active company."""
    sources = open_sources(spark, source)
    contacts = coverage.valid_contacts(sources.contact, policy)
    return quality.find_unmatched_markets(contacts, sources.company)


def approx_contact_reach(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate distinct valid contact counts per market, per domain, per country and overall."""
    contact = open_sources(spark, source).contact
    return profiles.estimate_distinct_contacts(coverage.valid_contacts(contact, policy))


def heavy_contact_domains(
    spark: SparkSession, source: Source, one_in: int = 1000
) -> DataFrame:
    """Find heavy-hitter domains, often shared hosts, with at least 1/`one_in` of the contact export."""
    return profiles.find_heavy_hitter_domains(
        open_sources(spark, source).contact, one_in
    )
