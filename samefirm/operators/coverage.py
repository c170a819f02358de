"""Contact and person counts per company.

Persons reference a company id. Contacts only reference a *market* (a domain and a country), which
any number of companies may share. A row-level many-to-many join would explode on large domains, so
contacts are pre-aggregated and the totals are joined to companies.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samefirm.functions.aggregates import collect_sorted_set
from samefirm.functions.values import is_live
from samefirm.operators.joins import (
    fan_out_join,
    sparse_semi_join,
    semi_join,
    bloom_prefilter,
    skew_join,
    union_by_name,
)
from samefirm.operators.ordering import top_n_per_group
from samefirm.policy import DEFAULT_POLICY, Policy
from samefirm.sources.scratch import Materializer, materialize

# Value that represents false in the contact export's suspended and deleted flags.
FLAG_NOT_SET = "0"

MARKET_KEYS = ("domain", "country")

# Number of a company's largest markets whose computation can be shared with other companies.
# This only bounds an array size and does not affect the result.
MAX_SHARED_STEPS = 8


def valid_contacts(contact: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Filter out suspended and deleted contacts, and resolve one country for each row.

    Columns: contactid, domain, country, origin (the source of the country) and senior.
    """
    is_valid = (F.col("is_suspended") == FLAG_NOT_SET) & (
        F.col("is_deleted") == FLAG_NOT_SET
    )
    primary_country = F.col("primary_country")
    personal_country = F.col("personal_country")
    country_source = F.when(primary_country.isNotNull(), "primary").when(
        personal_country.isNotNull(), "personal"
    )
    return contact.filter(is_valid).select(
        "contactid",
        "domain",
        F.coalesce(
            primary_country, personal_country, F.lit(policy.default_contact_country)
        ).alias("country"),
        country_source.otherwise("default").alias("origin"),
        F.col("lvl").isin(*policy.senior_levels).alias("senior"),
    )


def market_contacts(contacts: DataFrame) -> DataFrame:
    """Count distinct `contacts` and `senior_contacts` per domain and country of `valid_contacts`."""
    return (
        contacts.filter(F.isnotnull("domain"))
        .groupBy("contactid", *MARKET_KEYS)
        .agg(F.bool_or("senior").alias("senior"))
        .groupBy(*MARKET_KEYS)
        .agg(
            F.count("*").alias("contacts"),
            F.count_if("senior").alias("senior_contacts"),
        )
    )


def person_counts(
    person_position: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count distinct persons (`mvc`) and senior persons (`mvc_mgr_plus`) per company that has any."""
    return (
        person_position.filter(F.col("person_source") == policy.person_source)
        .groupBy("person_id", "company_id")
        .agg(
            F.bool_or(F.col("title_level").isin(*policy.senior_levels)).alias("senior")
        )
        .groupBy("company_id")
        .agg(F.count("*").alias("mvc"), F.count_if("senior").alias("mvc_mgr_plus"))
    )


def live_markets(company: DataFrame) -> DataFrame:
    """Return the distinct company, domain and country of live rows with a non-null domain."""
    live_rows = company.filter(is_live() & F.isnotnull("primary_domain"))
    return live_rows.select(
        "company_id", "primary_domain", "company_country"
    ).distinct()


def footprint(company: DataFrame, master: DataFrame) -> DataFrame:
    """Return the `live_markets` on domains that have a master."""
    master_domains = master.select("primary_domain").distinct()
    return live_markets(semi_join(company, master_domains, ["primary_domain"]))


def build_holdings(df: DataFrame) -> DataFrame:
    """Aggregate to holdings: one row per company and `domain`, with its set of `countries`."""
    return df.groupBy("company_id", F.col("primary_domain").alias("domain")).agg(
        collect_sorted_set("company_country").alias("countries")
    )


def filter_contacts_by_holdings(holdings: DataFrame, contacts: DataFrame) -> DataFrame:
    """Filter `valid_contacts` to the markets covered by `holdings`."""
    markets = holdings.select("domain", F.explode("countries").alias("country"))
    return sparse_semi_join(contacts, markets.distinct(), MARKET_KEYS)


def with_contact_counts(holdings: DataFrame, contacts: DataFrame) -> DataFrame:
    """Add each holding's distinct counts of contacts (`hvc`) and senior contacts (`hvc_mgr_plus`).

    A contact in several of a holding's countries counts once. A domain's contacts are therefore
    grouped into cohorts by country set, and each distinct holding country set sums the cohorts it
    overlaps. Neither kind of set grows with the size of the domain.
    """
    cohorts = (
        contacts.groupBy("contactid", "domain")
        .agg(
            collect_sorted_set("country").alias("seen_in"),
            collect_sorted_set(F.when(F.col("senior"), F.col("country"))).alias(
                "senior_in"
            ),
        )
        .groupBy("domain", "seen_in", "senior_in")
        .agg(F.count("*").alias("size"))
        .withColumn("country", F.explode("seen_in"))
    )
    markets = holdings.select("domain", "countries").distinct()
    markets = markets.withColumn("country", F.explode("countries"))
    first_shared_country = F.array_min(F.array_intersect("countries", "seen_in"))
    senior_count = F.when(F.arrays_overlap("countries", "senior_in"), F.col("size"))
    totals = (
        skew_join(markets, cohorts, MARKET_KEYS)
        .filter(F.col("country") == first_shared_country)
        .groupBy("domain", "countries")
        .agg(F.sum("size").alias("hvc"), F.sum(senior_count).alias("hvc_mgr_plus"))
    )
    with_counts = skew_join(holdings, totals, ["domain", "countries"], "left")
    return with_counts.fillna(0, ["hvc", "hvc_mgr_plus"])


class ContactSummary(NamedTuple):
    """Pre-aggregated valid contacts used by the contact lookup.

    Attributes:
        totals: Distinct contact count (`contacts`) per market.
        roaming: One row per `contactid` and market, for contacts in multiple markets.
    """

    totals: DataFrame
    roaming: DataFrame


def summarize_contacts(
    contact: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    keep: Materializer = materialize,
    markets: DataFrame | None = None,
) -> ContactSummary:
    """Summarize contacts in one pass, materializing both outputs together to reuse the first shuffle.

    If `markets` (the `live_markets` to look up) is given, contacts are prefiltered before the shuffle.
    """
    contact_markets = valid_contacts(contact, policy).select("contactid", *MARKET_KEYS)
    if markets is not None:
        contact_markets = bloom_prefilter(
            contact_markets, markets.toDF("company_id", *MARKET_KEYS), MARKET_KEYS
        )
    contact_markets = contact_markets.filter(
        F.isnotnull("contactid") & F.isnotnull("domain")
    ).distinct()
    multi_market_ids = (
        contact_markets.groupBy("contactid").count().filter(F.col("count") > 1)
    )
    totals = contact_markets.groupBy(*MARKET_KEYS).agg(F.count("*").alias("contacts"))
    combined = keep(
        union_by_name(
            [totals, sparse_semi_join(contact_markets, multi_market_ids, ["contactid"])]
        )
    )
    return ContactSummary(
        combined.filter(F.isnotnull("contacts")).drop("contactid"),
        combined.filter(F.isnotnull("contactid")).drop("contacts"),
    )


def _build_market_steps(market_counts: DataFrame) -> DataFrame:
    """Return each company's markets except the largest, with the `step` in which each is added.

    A step is a market plus the larger markets before it. It has no company id, so companies with
    the same top markets share it. Markets beyond MAX_SHARED_STEPS form one final step per company.
    """
    market = F.struct("contacts", *MARKET_KEYS)
    top_markets = (
        top_n_per_group(
            market_counts, ["company_id"], [market.desc()], MAX_SHARED_STEPS
        )
        .groupBy("company_id")
        .agg(collect_sorted_set(market).alias("leading"))
        .filter(F.size("leading") > 1)
    )
    is_top_market = F.array_contains("leading", market)
    step = F.struct(
        F.filter("leading", lambda other: other > market).alias("earlier"),
        F.when(is_top_market, market).alias("market"),
        F.when(~is_top_market, F.col("company_id")).alias("rest_of"),
    )
    with_step = skew_join(market_counts, top_markets, ["company_id"]).withColumn(
        "step", step
    )
    return with_step.filter(F.size("step.earlier") > 0).select(
        "company_id", *MARKET_KEYS, "step"
    )


def _count_duplicate_contacts(
    steps: DataFrame, multi_market_contacts: DataFrame
) -> DataFrame:
    """Count the duplicate contacts (`repeats`) added per company and step of `_build_market_steps`."""
    step_contacts = fan_out_join(
        multi_market_contacts, steps.drop("company_id").distinct(), MARKET_KEYS
    )
    occurrence_cols = ["step", "contactid", F.struct(*MARKET_KEYS).alias("met_in")]
    with_earlier_matches = skew_join(
        step_contacts.select(*occurrence_cols).select("*", F.inline("step.earlier")),
        multi_market_contacts.withColumn("known", F.lit(1)),
        ["contactid", *MARKET_KEYS],
        "left",
    )
    occurrence_count = F.count("*") / F.size("step.earlier")
    duplicates_per_step = (
        with_earlier_matches.groupBy("step", "contactid")
        .agg(
            (occurrence_count.cast("bigint") - 1 + F.zeroifnull(F.max("known"))).alias(
                "repeats"
            )
        )
        .groupBy("step")
        .agg(F.sum("repeats").alias("repeats"))
    )
    return skew_join(
        steps.select("company_id", "step").distinct(), duplicates_per_step, ["step"]
    )


def _contact_count_terms(
    markets: DataFrame, summary: ContactSummary, keep: Materializer
) -> DataFrame:
    """Return `term` rows that sum to each company's distinct contact count.

    Market totals are added from largest to smallest, and duplicate contacts are subtracted. Only
    multi-market contacts can be duplicates, the contacts of a company's largest market are never
    enumerated for it, and companies with the same top markets share the computation. This avoids
    processing the contacts of a shared host once per company.
    """
    market_counts = keep(
        skew_join(
            markets.toDF("company_id", *MARKET_KEYS),
            summary.totals,
            MARKET_KEYS,
            "left",
        )
    )
    duplicate_counts = _count_duplicate_contacts(
        keep(_build_market_steps(market_counts.filter(F.col("contacts") > 0))),
        summary.roaming,
    )
    market_terms = market_counts.select(
        "company_id", F.zeroifnull("contacts").alias("term")
    )
    return market_terms.union(duplicate_counts.select("company_id", -F.col("repeats")))


def contact_counts(
    markets: DataFrame, summary: ContactSummary, keep: Materializer = materialize
) -> DataFrame:
    """Count the distinct contacts (`hvc`) across all `live_markets` of each company."""
    return (
        _contact_count_terms(markets, summary, keep)
        .groupBy("company_id")
        .agg(F.sum("term").alias("hvc"))
    )


def people_counts(
    markets: DataFrame,
    summary: ContactSummary,
    person_position: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    keep: Materializer = materialize,
) -> DataFrame:
    """Count contacts (`hvc`) and persons (`mvc`) per company in `live_markets`, defaulting to 0."""
    source_positions = person_position.filter(
        F.col("person_source") == policy.person_source
    )
    persons = source_positions.select("company_id", "person_id").distinct()
    return (
        union_by_name([_contact_count_terms(markets, summary, keep), persons])
        .groupBy("company_id")
        .agg(F.sum("term").alias("hvc"), F.count("person_id").alias("mvc"))
        .dropna(subset=["hvc"])
    )


def contact_lookup(markets: DataFrame, people: DataFrame) -> DataFrame:
    """Return each company's `people_counts`, repeated for each of its `live_markets`."""
    return skew_join(markets.select("company_id"), people, ["company_id"])
