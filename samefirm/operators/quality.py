"""Data quality checks for source table issues that distort masters and deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samefirm.functions import values
from samefirm.functions.aggregates import join_matching_labels
from samefirm.functions.text import canonical_domain
from samefirm.operators import propagation
from samefirm.operators.attributes import LOGO
from samefirm.operators.coverage import MARKET_KEYS, market_contacts
from samefirm.operators.industry_codes import non_blank_code_sets
from samefirm.operators.joins import (
    semi_join,
    split_duplicate_candidates,
    skew_join,
    union_by_name,
)
from samefirm.policy import DEFAULT_POLICY, Policy

DOMAIN_PATTERN = r"[a-z0-9-]++(\.[a-z0-9-]++)++"
COUNTRY_PATTERN = "[A-Z]{2}"
STATUS_PATTERN = "[a-z]+"


def _is_malformed(column: str, pattern: str) -> Column:
    return F.isnull(column) | ~F.col(column).rlike(rf"\A{pattern}\z")


def with_validation_errors(
    company: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add `reasons`, listing every check that a row fails, or '' for a valid row."""
    is_rule1 = (
        F.col("company_country") == policy.home_country
    ) & values.is_whitelisted()
    error_conditions = {
        "blocks_rules": is_rule1 & F.isnull("primary_domain"),
        "bad_domain": _is_malformed("primary_domain", DOMAIN_PATTERN),
        "bad_country": _is_malformed("company_country", COUNTRY_PATTERN),
        "bad_status": _is_malformed("company_status", STATUS_PATTERN),
        "bad_name": F.isnull("primary_name") | (F.trim("primary_name") == ""),
        "bad_employees": F.col("employee_count") < 0,
        "bad_revenue": values.revenue_status().isin("malformed", "too_large"),
    }
    return company.withColumn("reasons", join_matching_labels(error_conditions))


def parse_revenues(company: DataFrame) -> DataFrame:
    """Parse each company's distinct revenue strings into a `state` and a `revenue` in units."""
    raw_revenues = company.select("company_id", "actual_revenue").distinct()
    return raw_revenues.withColumns(
        {"state": values.revenue_status(), "revenue": values.revenue_units()}
    )


def check_referential_integrity(
    df: DataFrame, foreign_key: str, referenced_keys: DataFrame
) -> DataFrame:
    """Return one row of duplicate, null-key, orphan and key cardinality counts.

    `foreign_key` is checked against `referenced_keys`, which must have a single column.
    """
    key_counts = (
        df.groupBy(*df.columns)
        .count()
        .groupBy(foreign_key)
        .agg(F.sum("count").alias("rows"), F.count("*").alias("distinct_rows"))
    )
    known_keys = (
        referenced_keys.toDF(foreign_key).distinct().withColumn("known", F.lit(True))
    )
    row_count = F.col("rows")
    has_key = F.isnotnull(foreign_key)
    return (
        key_counts.join(known_keys, foreign_key, "left")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(row_count - F.col("distinct_rows")).alias("repeated_rows"),
            F.sum(F.when(~has_key, row_count)).alias("null_link_rows"),
            F.count(foreign_key).alias("distinct_links"),
            F.sum(F.when(has_key & F.isnull("known"), row_count)).alias("orphan_rows"),
            F.max(F.when(has_key, row_count)).alias("max_rows_per_link"),
        )
        .fillna(0)
    )


def find_spelling_variants(company: DataFrame, contact: DataFrame) -> DataFrame:
    """Find domains with multiple spellings and count the companies and contacts per spelling."""

    def count_by_spelling(
        df: DataFrame, domain_col: str, id_col: str, output_col: str
    ) -> DataFrame:
        by_spelling = df.groupBy(F.col(domain_col).alias("spelling"))
        return by_spelling.agg(F.count_distinct(id_col).alias(output_col))

    spellings = (
        count_by_spelling(company, "primary_domain", "company_id", "companies")
        .join(
            count_by_spelling(contact, "domain", "contactid", "contacts"),
            "spelling",
            "full",
        )
        .withColumn("canonical_domain", canonical_domain("spelling"))
        .select("spelling", "canonical_domain", "companies", "contacts")
        .filter(F.col("canonical_domain") != "")
    )
    domains_with_variants = (
        spellings.groupBy("canonical_domain").count().filter(F.col("count") > 1)
    )
    return semi_join(spellings, domains_with_variants, ["canonical_domain"]).fillna(0)


def _get_company_markets(company: DataFrame) -> DataFrame:
    """Return each distinct `domain` and `country`, flagged `live` if it has a live company."""
    return company.groupBy(
        F.col("primary_domain").alias("domain"),
        F.col("company_country").alias("country"),
    ).agg((F.count_if(values.is_live()) > 0).alias("live"))


def summarize_country_attribution(contacts: DataFrame, company: DataFrame) -> DataFrame:
    """Count `valid_contacts` by country and its origin, and how many match a live company.

    Single-row contacts are pre-aggregated by market before the join, so no task has to sort all
    the contacts of a shared host.
    """
    duplicate_candidates, unique_contacts = split_duplicate_candidates(
        contacts.select("contactid", *MARKET_KEYS, "origin"), ["contactid"]
    )
    live_markets = _get_company_markets(company).filter("live")
    per_market = unique_contacts.groupBy(*MARKET_KEYS, "origin").agg(
        F.count("*").alias("size")
    )
    per_contact = (
        skew_join(duplicate_candidates.distinct(), live_markets, MARKET_KEYS, "left")
        .groupBy("contactid", "country", "origin")
        .agg(F.bool_or("live").alias("live"), F.lit(1).alias("size"))
    )
    matched_count = F.when(F.col("live"), F.col("size")).otherwise(0)
    return (
        union_by_name(
            [skew_join(per_market, live_markets, MARKET_KEYS, "left"), per_contact]
        )
        .groupBy("country", "origin")
        .agg(
            F.sum("size").alias("contacts"),
            F.sum(matched_count).alias("matched_contacts"),
        )
        .withColumn("matched_share", F.col("matched_contacts") / F.col("contacts"))
    )


def find_unmatched_markets(contacts: DataFrame, company: DataFrame) -> DataFrame:
    """Return the markets in `valid_contacts` that have no live company, with the `reason`."""
    markets = market_contacts(contacts.filter(F.col("domain") != ""))
    joined = markets.join(_get_company_markets(company), ["domain", "country"], "left")
    known_domains = company.select(
        F.col("primary_domain").alias("domain"), F.lit(True).alias("known")
    )
    reason = (
        F.when(F.isnotnull("live"), "not_live")
        .when(F.col("known"), "new_country")
        .otherwise("unknown_domain")
    )
    unmatched = joined.filter(~F.col("live").eqNullSafe(True))
    flagged = skew_join(unmatched, known_domains.distinct(), ["domain"], "left")
    return flagged.select(*markets.columns, reason.alias("reason"))


def find_shared_logos(company: DataFrame, min_domains: int) -> DataFrame:
    """Find usable logos that appear on at least `min_domains` domains."""
    return (
        company.select(
            values.usable_logo().alias("logo_url"), "primary_domain", "company_id"
        )
        .dropna(subset=["logo_url"])
        .groupBy("logo_url")
        .agg(
            F.count_distinct("primary_domain").alias("domains"),
            F.count_distinct("company_id").alias("companies"),
        )
        .filter(F.col("domains") >= min_domains)
    )


def with_delivery_row_counts(
    logos: DataFrame, sibling_records: DataFrame, master_records: DataFrame
) -> DataFrame:
    """Add each logo's delivery row count, computing the delivery only for the given logos."""
    matching_masters = semi_join(
        master_records, logos.withColumnRenamed("logo_url", "new_value"), ["new_value"]
    )
    delivery_counts = (
        propagation.delivery(sibling_records, matching_masters, LOGO)
        .groupBy(F.col("logo").alias("logo_url"))
        .agg(F.count("*").alias("delivered_rows"))
    )
    return logos.join(delivery_counts, "logo_url", "left").fillna(0)


def profile_domain_consistency(
    company: DataFrame, company_naics: DataFrame
) -> DataFrame:
    """Count distinct values per attribute for each domain with live rows in multiple countries."""
    live_companies = (
        company.filter(values.is_live())
        .dropna(subset=["primary_domain", "company_country"])
        .select(
            "company_id",
            "primary_domain",
            F.col("company_country").alias("countries"),
            values.usable_employee_count().alias("employee_values"),
            values.revenue_units().alias("revenue_values"),
            values.usable_logo().alias("logo_values"),
        )
    )
    codes = non_blank_code_sets(company_naics).filter(F.size("codes") > 0)
    codes = codes.toDF("company_id", "naics_values")
    attribute_cols = [
        "employee_values",
        "revenue_values",
        "logo_values",
        "naics_values",
    ]
    return (
        skew_join(live_companies, codes, ["company_id"], "left")
        .groupBy("primary_domain")
        .agg(
            *[
                F.count_distinct(column).alias(column)
                for column in ["countries", *attribute_cols]
            ]
        )
        .filter(F.col("countries") > 1)
        .withColumn("consistent", F.greatest(*attribute_cols) <= 1)
    )
