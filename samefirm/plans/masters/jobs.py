"""Jobs that select master records, expose the intermediate steps and validate the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samefirm.operators import master_checks, masters
from samefirm.operators.industry_codes import code_lists
from samefirm.operators.joins import skew_join
from samefirm.plans.outputs import MASTER, save_master
from samefirm.plans.quarter import QuarterPipeline
from samefirm.policy import DEFAULT_POLICY, RULE_3, Policy
from samefirm.sources.store import Store
from samefirm.sources.tables import Source, open_sources

# Alternative policy: GB is the home country, and ranking uses top management and crawled positions.
BRITISH_POLICY = Policy(
    home_country="GB",
    default_contact_country="GB",
    senior_levels=("brd", "chf", "vp"),
    person_source="crawl",
    ignore_null_domains=True,
)


def master_all(
    spark: SparkSession,
    source: Source,
    store: Store | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Select each domain's master rows using Rules 1-3 and save them as the master table."""
    with QuarterPipeline.temporary(spark, source, policy) as pipeline:
        return save_master(pipeline, store or Store.open(spark))


def master_all_other_home(
    spark: SparkSession,
    source: Source,
    store: Store | None = None,
    policy: Policy = BRITISH_POLICY,
) -> DataFrame:
    """Save the master table under an alternative policy, by default with GB as the home country."""
    return master_all(spark, source, store, policy)


def master_extra_columns(
    spark: SparkSession,
    source: Source,
    store: Store | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Save the master table with any extra company columns and return it with a duplicate flag.

    Extra columns do not affect master selection, but are included in the duplicate check.
    """
    sources = open_sources(spark, source).with_further_columns()
    return master_checks.with_duplicate_flag(master_all(spark, sources, store, policy))


def master_with_naics(
    spark: SparkSession,
    source: Source,
    store: Store | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Save the master table, then overwrite it with the code lists added as a `naics` column."""
    store = store or Store.open(spark)
    with QuarterPipeline.temporary(spark, source, policy) as pipeline:
        return store.save(MASTER, pipeline.with_codes(save_master(pipeline, store)))


def naics_list(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the NAICS code list to be merged for each master company, domain and status."""
    pipeline = QuarterPipeline.open(spark, source, policy)
    master = pipeline.master_plan()
    companies = master.select(
        "primary_domain", "company_status", "company_id"
    ).distinct()
    naics_lists = code_lists(pipeline.code_sets, strip_blank=policy.strip_blank_codes)
    return skew_join(companies, naics_lists, ["company_id"]).select(
        *companies.columns, "naics"
    )


def master_rule1(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the Rule 1 masters: whitelisted rows in the home country."""
    return masters.select_rule1_masters(open_sources(spark, source).company, policy)


def foreign_all_active_domains(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the Rule 2 domains: active in the home country and abroad, whitelisted in neither."""
    return masters.get_domains_after_rule1(
        open_sources(spark, source).company, ("rule_2",), policy
    )


def master_rule2(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the Rule 2 masters: active home-country rows of the qualifying domains."""
    sources = open_sources(spark, source)
    domains = foreign_all_active_domains(spark, sources, policy)
    return masters.select_rule2_masters(sources.company, domains, policy)


def uncovered_us_domains(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return domains that fail Rule 2 and are excluded from Rule 3 by an active home-country row."""
    company = open_sources(spark, source).company
    return masters.get_domains_after_rule1(
        company, masters.UNCOVERED_HOME_OUTCOMES, policy
    )


def rule3_candidates(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the whitelisted rows that are candidates under Rule 3."""
    return masters.rule3_candidates(open_sources(spark, source).company, policy)


def rule3_coverage(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return total and senior contact and person counts for each Rule 3 candidate company."""
    sources = open_sources(spark, source)
    candidates = masters.rule3_candidates(sources.company, policy)
    return masters.rule3_coverage(
        candidates, sources.contact, sources.person_position, policy
    )


def rule3_ranked(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return all Rule 3 candidates with the counts and per-domain rank that decide the master."""
    return masters.rank_candidates(rule3_coverage(spark, source, policy))


def master_rule3(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the Rule 3 masters: all rows of the top-ranked companies."""
    return (
        QuarterPipeline.open(spark, source, policy)
        .master_plan()
        .filter(F.col("rule_name") == RULE_3)
    )


def master_rule_counts(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count master rows per rule, omitting rules with no rows."""
    master = QuarterPipeline.open(spark, source, policy).master_plan()
    return master.groupBy("rule_name").agg(F.count("*").alias("n"))


def domain_rule_outcomes(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the rule that selects each domain's master, or the reason no rule applies."""
    return masters.domain_outcomes(open_sources(spark, source).company, policy)


def home_country_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Count the domains the rules would cover with each country as the home country."""
    return master_checks.home_country_comparison(open_sources(spark, source).company)


def duplicate_masters(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the first 1,000 master rows of domains with more than one distinct master."""
    return master_checks.duplicate_masters(
        QuarterPipeline.open(spark, source, policy).master
    )


def master_spillover_rows(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return rows that are masters only because Rule 3 selects all rows of a top-ranked company."""
    pipeline = QuarterPipeline.open(spark, source, policy)
    pipeline.decisions = pipeline.keep(pipeline.decisions)
    return master_checks.find_spillover_rows(pipeline.master_plan(), pipeline.decisions)


def single_master_per_domain(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each domain's top-ranked master company and the number of competing masters."""
    pipeline = QuarterPipeline.open(spark, source, policy)
    return master_checks.select_top_masters(pipeline.master, pipeline.people)


def master_gap_fill(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the majority value among a domain's live companies where its masters have no value."""
    pipeline = QuarterPipeline.open(spark, source, policy)
    return master_checks.majority_values(
        pipeline.master_plan(), pipeline.sources.company
    )


def domain_fanout_profile(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count master and sibling rows per domain to detect join fan-out that inflates deliveries."""
    pipeline = QuarterPipeline.open(spark, source, policy)
    sources = pipeline.sources
    return master_checks.fanout_profile(
        pipeline.master, sources.company, sources.contact
    )
