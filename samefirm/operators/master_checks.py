"""Data quality checks to run on a master table before its values are propagated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samefirm.functions.aggregates import join_array, collect_sorted_set
from samefirm.functions.text import quoted
from samefirm.functions.values import is_live, is_whitelisted
from samefirm.operators.attributes import ROW_ATTRIBUTES, explode_usable_values
from samefirm.operators.joins import semi_join, skew_join, union_by_name
from samefirm.operators.masters import DOMAIN_KEY
from samefirm.policy import RULE_3, RULES
from samefirm.sources.schemas import COMPANY_COLUMNS, LOCATION_COLUMNS
from samefirm.sources.scratch import Materializer, materialize


def find_duplicated_domains(master: DataFrame) -> DataFrame:
    """Return the domains whose master rows differ in any non-location column."""
    rows = master.dropna(subset=DOMAIN_KEY).drop(*LOCATION_COLUMNS)
    # Deduplicate with `groupBy` because, unlike `distinct`, it supports map columns.
    distinct_rows = rows.groupBy(*map(quoted, rows.columns)).agg(F.lit(1))
    return (
        distinct_rows.groupBy(*DOMAIN_KEY)
        .count()
        .filter(F.col("count") > 1)
        .select(*DOMAIN_KEY)
    )


def with_duplicate_flag(master: DataFrame) -> DataFrame:
    """Add a `duplicated` flag that is true for the domains from `find_duplicated_domains`."""
    flags = find_duplicated_domains(master).withColumn("duplicated", F.lit(True))
    flagged = skew_join(master, flags, DOMAIN_KEY, "left")
    is_duplicated = F.isnotnull("duplicated").alias("duplicated")
    return flagged.select(*map(quoted, master.columns), is_duplicated)


def duplicate_masters(master: DataFrame, limit: int = 1000) -> DataFrame:
    """Return up to `limit` master rows of duplicated domains, sorted by domain, then all columns."""
    rows = semi_join(master, find_duplicated_domains(master), DOMAIN_KEY)
    sort_columns = [*DOMAIN_KEY, *COMPANY_COLUMNS, "rule_name"]
    tiebreakers = [
        F.to_json(F.struct(quoted(name))) for name in rows.drop(*sort_columns).columns
    ]
    return rows.orderBy(*sort_columns, *tiebreakers).limit(limit)


def control_totals(master: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return a count `n` per `metric` for the master table and the lookup or footprint table.

    `master` must include the `naics` code lists.
    """
    rule_counts = [F.count_if(F.col("rule_name") == rule).alias(rule) for rule in RULES]
    totals = [
        master.agg(*rule_counts, F.count("naics").alias("naics_merged")),
        lookup.agg(F.count("*").alias("lookup_rows")),
        find_duplicated_domains(master.drop("naics")).agg(
            F.count("*").alias("duplicate_domains")
        ),
    ]
    return union_by_name(df.unpivot([], df.columns, "metric", "n") for df in totals)


def find_spillover_rows(master: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the Rule 3 masters other than the whitelisted rows that got their company selected."""
    key_columns = ["company_id", "primary_domain", "company_country", "company_status"]
    rule3_rows = (
        master.filter(F.col("rule_name") == RULE_3).select(*key_columns).distinct()
    )
    reason = (
        F.when(F.isnull("primary_domain"), "no_domain")
        .when(~F.col("winner_id").eqNullSafe(F.col("company_id")), "other_domain")
        .when(~is_whitelisted().eqNullSafe(True), "other_status")
    )
    joined = skew_join(rule3_rows, decisions, DOMAIN_KEY, "left")
    return joined.select(*key_columns, reason.alias("reason")).dropna(subset=["reason"])


def select_top_masters(master: DataFrame, people_counts: DataFrame) -> DataFrame:
    """Select one master company per domain by rule, then most contacts, most persons and lowest id."""
    candidates = (
        master.dropna(subset=DOMAIN_KEY)
        .groupBy(*DOMAIN_KEY, "company_id")
        .agg(F.min("rule_name").alias("rule_name"))
    )
    with_counts = skew_join(candidates, people_counts, ["company_id"], "left").fillna(0)
    sort_key = F.struct("rule_name", -F.col("hvc"), -F.col("mvc"), "company_id")
    return (
        with_counts.groupBy(*DOMAIN_KEY)
        .agg(
            F.min_by(F.struct("company_id", "rule_name", "hvc", "mvc"), sort_key).alias(
                "leader"
            ),
            (F.count("*") - 1).alias("rival_companies"),
        )
        .select(*DOMAIN_KEY, "leader.*", "rival_companies")
    )


def majority_values(master: DataFrame, company: DataFrame) -> DataFrame:
    """Return the mode among a domain's live companies for each attribute that all its masters lack."""
    keys = [*DOMAIN_KEY, "attribute"]
    missing_attributes = (
        master.select(*DOMAIN_KEY, explode_usable_values(ROW_ATTRIBUTES))
        .groupBy(*keys)
        .agg(F.count("value").alias("offers"))
        .filter(F.col("offers") == 0)
    )
    live_values = company.filter(is_live()).select(
        "company_id", *DOMAIN_KEY, explode_usable_values(ROW_ATTRIBUTES)
    )
    value_counts = (
        semi_join(live_values.dropna(subset=["value"]), missing_attributes, keys)
        .groupBy(*keys, "value")
        .agg(F.count_distinct("company_id").alias("votes"))
    )
    return value_counts.groupBy(*keys).agg(
        F.min_by("value", F.struct(-F.col("votes"), "value")).alias("value"),
        F.max("votes").alias("companies"),
        F.count("*").alias("candidate_values"),
    )


def fanout_profile(
    master: DataFrame, company: DataFrame, contact: DataFrame
) -> DataFrame:
    """Count the master rows, live rows, contact rows and master-live pairs per master domain.

    Pairs are counted by inclusion-exclusion without being generated: all combinations, minus those
    in the same country, minus those in the same company, plus those that share both.
    """
    group_keys = [*DOMAIN_KEY, "company_id", "company_country"]
    rows = union_by_name(
        [
            master.select(*group_keys, F.lit(True).alias("master")),
            company.filter(is_live()).select(*group_keys, F.lit(True).alias("live")),
        ]
    )
    group_counts = (
        rows.dropna(subset=DOMAIN_KEY)
        .groupBy(*group_keys)
        .agg(F.count("master").alias("masters"), F.count("live").alias("live"))
    )
    master_company = F.when(F.col("masters") > 0, F.col("company_id"))
    domain_counts = group_counts.groupBy(*DOMAIN_KEY).agg(
        F.sum("masters").alias("master_rows"),
        F.count_distinct(master_company).alias("master_companies"),
        F.sum("live").alias("live_rows"),
    )
    sign = F.when(
        F.grouping("company_id") == F.grouping("company_country"), 1
    ).otherwise(-1)
    pair_counts = (
        group_counts.dropna(subset=["company_country"])
        .groupingSets(
            [
                DOMAIN_KEY,
                [*DOMAIN_KEY, "company_id"],
                [*DOMAIN_KEY, "company_country"],
                group_keys,
            ],
            *group_keys,
        )
        .agg(
            (F.sum("masters").cast("decimal(38, 0)") * F.sum("live") * sign).alias(
                "term"
            )
        )
        .groupBy(*DOMAIN_KEY)
        .agg(F.sum("term").cast("bigint").alias("pair_rows"))
    )
    contact_counts = contact.groupBy(F.col("domain").alias("primary_domain")).agg(
        F.count("*").alias("contact_rows")
    )
    master_domains = domain_counts.filter(F.col("master_rows") > 0)
    return (
        master_domains.join(pair_counts, DOMAIN_KEY, "left")
        .join(contact_counts, DOMAIN_KEY, "left")
        .fillna(0)
    )


def home_country_comparison(company: DataFrame) -> DataFrame:
    """Count the domains that each rule would cover with each country as the home country.

    A country is only evaluated against the domains in which it has rows. All other domains fall
    under Rule 3 or no rule regardless of the country, so their counts derive from two global totals.
    """
    markets = (
        company.filter(is_live())
        .groupBy(*DOMAIN_KEY, F.col("company_country").alias("home_country"))
        .agg(F.count_if(is_whitelisted()).alias("whitelisted_rows"))
    )
    has_whitelisted = F.col("whitelisted_rows") > 0
    has_country = F.isnotnull("home_country")
    country_stats = F.when(has_country, F.struct("home_country", "whitelisted_rows"))
    domains = markets.groupBy(*DOMAIN_KEY).agg(
        F.collect_list(country_stats).alias("homes"),
        F.bool_or(has_whitelisted).alias("curated"),
        F.bool_or(has_whitelisted & has_country).alias("curated_in_a_country"),
    )
    has_domain = F.isnotnull("primary_domain")
    domain_count = domains.agg(F.count_if(has_domain)).scalar()
    whitelisted_domain_count = domains.agg(
        F.count_if(has_domain & F.col("curated"))
    ).scalar()
    is_rule2_eligible = ~F.col("curated_in_a_country") & (F.size("homes") > 1)
    countries = (
        domains.select("*", F.inline("homes"))
        .groupBy("home_country")
        .agg(
            F.count_if(has_domain & has_whitelisted).alias("rule1_domains"),
            F.count_if(has_domain & is_rule2_eligible).alias("rule2_domains"),
            F.count_if(has_domain & F.col("curated")).alias("curated_here"),
            F.sum(F.when(has_domain, 0).otherwise(F.col("whitelisted_rows"))).alias(
                "blocking_rows"
            ),
        )
        .withColumn("rule3_domains", whitelisted_domain_count - F.col("curated_here"))
    )
    eligible_count = (
        F.col("rule1_domains") + F.col("rule2_domains") + F.col("rule3_domains")
    )
    covered_count = F.when(F.col("blocking_rows") == 0, eligible_count).otherwise(
        F.col("rule1_domains")
    )
    return countries.select(
        "home_country",
        "rule1_domains",
        "rule2_domains",
        "rule3_domains",
        (domain_count - eligible_count).alias("uncovered_domains"),
        "blocking_rows",
        covered_count.alias("covered_domains"),
    )


def master_changes(
    prior_master: DataFrame, master: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Return the domains whose master companies or top-priority rule differ between two tables.

    Master id lists are only collected for the domains that have changed.
    """
    tables = {"prior": prior_master, "current": master}
    rule_aggs = [
        F.min(f"{version}_rule").alias(f"{version}_rule") for version in tables
    ]
    combined = union_by_name(
        df.select(
            *DOMAIN_KEY, "company_id", F.col("rule_name").alias(f"{version}_rule")
        )
        for version, df in tables.items()
    )
    assignments = materializer(
        combined.dropna(subset=DOMAIN_KEY)
        .groupBy(*DOMAIN_KEY, "company_id")
        .agg(*rule_aggs)
    )
    change_type = (
        F.when(F.count("prior_rule") == 0, "gained")
        .when(F.count("current_rule") == 0, "lost")
        .when(F.bool_or(F.isnull("prior_rule") | F.isnull("current_rule")), "replaced")
        .when(F.min("prior_rule") != F.min("current_rule"), "rule_changed")
    )
    changed_domains = (
        assignments.groupBy(*DOMAIN_KEY).agg(change_type.alias("change")).dropna()
    )

    def collect_master_ids(version: str) -> Column:
        ids = collect_sorted_set(
            F.when(F.isnotnull(f"{version}_rule"), F.col("company_id"))
        )
        return F.nullif(join_array(ids.cast("array<string>")), F.lit("")).alias(
            f"{version}_masters"
        )

    changed_assignments = skew_join(assignments, changed_domains, DOMAIN_KEY)
    return changed_assignments.groupBy(*DOMAIN_KEY, "change").agg(
        *map(collect_master_ids, tables), *rule_aggs
    )
