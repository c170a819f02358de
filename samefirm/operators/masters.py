"""Select the master rows of each web domain, whose values its other records should share.

Rule 1: whitelisted rows in the home country.
Rule 2: otherwise active home rows, if the domain has live rows abroad and none is whitelisted.
Rule 3: with no live home row at all, every row of the whitelisted company with the most people.

Which rule applies depends only on the kinds of rows that a domain has, so a single aggregation
classifies all domains. Contacts are only counted for domains with multiple Rule 3 candidates.
"""

import logging
from enum import Enum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samefirm.functions.aggregates import unique_value_or_null
from samefirm.functions.values import is_active, is_live, is_whitelisted
from samefirm.operators import coverage
from samefirm.operators.joins import (
    sparse_semi_join,
    semi_join,
    skew_join,
    union_by_name,
)
from samefirm.operators.ordering import first_row_per_group, with_row_number
from samefirm.policy import DEFAULT_POLICY, RULE_1, RULE_2, RULE_3, Policy
from samefirm.sources.scratch import Materializer, materialize

log = logging.getLogger(__name__)

DOMAIN_KEY = ["primary_domain"]

# Outcomes of domains that have an active home-country row but no master.
UNCOVERED_HOME_OUTCOMES = ("blocked_by_foreign_whitelist", "us_only")


class NullDomainEffect(Enum):
    """How rows with a null domain affect Rules 2 and 3; see `Policy.ignore_null_domains`."""

    IGNORED = auto()
    VOID_LATER_RULES = auto()
    COMPETE = auto()


def _is_home_country(policy: Policy) -> Column:
    return F.col("company_country") == policy.home_country


def _domain_outcome(policy: Policy) -> Column:
    """Build an aggregate expression for the rule that covers a domain, or the reason none does."""
    is_home = _is_home_country(policy)
    has_active_home_row = F.bool_or(is_home & is_active())
    return (
        F.when(F.bool_or(is_home & is_whitelisted()), "rule_1")
        .when(
            has_active_home_row & F.bool_or(~is_home & is_whitelisted()),
            "blocked_by_foreign_whitelist",
        )
        .when(has_active_home_row & F.bool_or(~is_home & is_active()), "rule_2")
        .when(has_active_home_row, "us_only")
        .when(F.bool_or(is_whitelisted()), "rule_3")
        .when(F.bool_or(is_active()), "no_whitelist")
        .otherwise("no_live_rows")
        .alias("outcome")
    )


def _rule3_order() -> list[Column]:
    counts_desc = [
        F.desc(name) for name in ("hvc", "hvc_mgr_plus", "mvc_mgr_plus", "mvc")
    ]
    return [*counts_desc, F.asc("company_id")]


def domain_outcomes(company: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return each domain with its `outcome` and its counts of live companies and live countries."""
    return (
        company.dropna(subset=DOMAIN_KEY)
        .groupBy(*DOMAIN_KEY)
        .agg(
            _domain_outcome(policy),
            F.count_distinct(F.when(is_live(), F.col("company_id"))).alias(
                "live_companies"
            ),
            F.count_distinct(F.when(is_live(), F.col("company_country"))).alias(
                "live_countries"
            ),
        )
    )


def are_later_rules_disabled(
    company: DataFrame, policy: Policy = DEFAULT_POLICY
) -> bool:
    """Return whether a Rule 1 row with a null domain disables Rules 2 and 3; see `Policy`."""
    if policy.ignore_null_domains:
        return False
    is_blocking = (
        _is_home_country(policy) & is_whitelisted() & F.col("primary_domain").isNull()
    )
    disabled = not company.filter(is_blocking).isEmpty()
    if disabled:
        log.warning("A whitelisted home row has no domain, so Rules 2 and 3 are void")
    return disabled


def get_null_domain_effect(
    company: DataFrame, policy: Policy = DEFAULT_POLICY
) -> NullDomainEffect:
    """Determine how null domains affect Rules 2 and 3, which exclude domains with NOT IN semantics.

    NOT IN is never true for a list containing a null, and is always true for an empty list, even
    when the value is null. A Rule 1 row with a null domain therefore disables both rules. If Rules
    1 and 2 select nothing, an active home row with a null domain disables Rule 3. If there are no
    live home rows at all, whitelisted rows with a null domain count as one more Rule 3 domain.
    """
    if policy.ignore_null_domains:
        return NullDomainEffect.IGNORED
    is_null_domain = F.isnull("primary_domain")
    count_exprs = map(
        F.count_if,
        [
            is_live(),
            is_whitelisted(),
            is_null_domain,
            is_null_domain & is_whitelisted(),
        ],
    )
    home_rows = company.filter(_is_home_country(policy) & is_live())
    [(num_live, num_whitelisted, num_null_domain, num_blocking)] = home_rows.agg(
        *count_exprs
    ).collect()
    if not num_live:
        return NullDomainEffect.COMPETE
    if num_blocking or (
        num_null_domain and not num_whitelisted and _lacks_rule2(company, policy)
    ):
        log.warning("A live home row has no domain, so Rules 2 and 3 are void")
        return NullDomainEffect.VOID_LATER_RULES
    return NullDomainEffect.IGNORED


def _lacks_rule2(company: DataFrame, policy: Policy) -> bool:
    return (
        domain_outcomes(company, policy).filter(F.col("outcome") == "rule_2").isEmpty()
    )


def get_domains_after_rule1(
    company: DataFrame, outcomes: tuple[str, ...], policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the domains with one of the given outcomes, or none if Rules 2 and 3 are disabled."""
    condition = F.col("outcome").isin(*outcomes) & F.lit(
        not are_later_rules_disabled(company, policy)
    )
    return (
        domain_outcomes(company.filter(is_live()), policy)
        .filter(condition)
        .select(*DOMAIN_KEY)
    )


def rule3_candidates(company: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return the whitelisted rows of domains that have no live home-country row."""
    domains = get_domains_after_rule1(company, ("rule_3",), policy)
    return semi_join(company.filter(is_whitelisted()), domains, DOMAIN_KEY)


def rule3_coverage(
    candidates: DataFrame,
    contact: DataFrame,
    person_position: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Compute the four coverage counts used to rank `candidates`, per company and domain."""
    holdings = materializer(coverage.build_holdings(candidates))
    contacts = coverage.filter_contacts_by_holdings(
        holdings, coverage.valid_contacts(contact, policy)
    )
    company_ids = holdings.select("company_id").distinct()
    positions = sparse_semi_join(person_position, company_ids, ["company_id"])
    person_counts = coverage.person_counts(positions, policy)
    contact_counts = coverage.with_contact_counts(holdings, contacts)
    return (
        skew_join(contact_counts, person_counts, ["company_id"], "left")
        .withColumnRenamed("domain", "primary_domain")
        .select(
            "company_id", "primary_domain", "hvc", "mvc", "hvc_mgr_plus", "mvc_mgr_plus"
        )
        .fillna(0)
    )


def rank_candidates(counts: DataFrame) -> DataFrame:
    """Add each company's rank `rn` within its domain to `rule3_coverage` output; 1 is the winner."""
    ranked = with_row_number(counts, DOMAIN_KEY, _rule3_order(), "rn")
    return ranked.withColumn("rn", F.col("rn").cast("int"))


def decide_domains(
    company: DataFrame,
    contact: DataFrame,
    person_position: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Return the domains of Rules 2 and 3 with their `outcome` and, for Rule 3, the `winner_id`.

    A decision depends only on the domain's own rows, so it stays valid until one of them changes.
    Rows with a null domain are treated as one more domain; `filter_effective_decisions` determines
    whether that decision applies.
    """
    sole_candidate = unique_value_or_null(
        F.when(is_whitelisted(), F.col("company_id"))
    ).alias("winner_id")
    domains = materializer(
        company.filter(is_live())
        .groupBy(*DOMAIN_KEY)
        .agg(_domain_outcome(policy), sole_candidate)
        .filter(F.col("outcome").isin("rule_2", "rule_3"))
    )
    is_rule3 = F.col("outcome") == "rule_3"
    needs_ranking = is_rule3 & F.col("winner_id").isNull()
    resolved = domains.filter(~needs_ranking).withColumn(
        "winner_id", F.when(is_rule3, F.col("winner_id"))
    )
    candidates = semi_join(
        company.filter(is_whitelisted()),
        domains.filter(needs_ranking),
        DOMAIN_KEY,
        nulls_match=True,
    )
    counts = rule3_coverage(candidates, contact, person_position, policy, materializer)
    winners = first_row_per_group(counts, DOMAIN_KEY, _rule3_order()).select(
        *DOMAIN_KEY,
        F.lit("rule_3").alias("outcome"),
        F.col("company_id").alias("winner_id")
    )
    return resolved.unionByName(winners)


def filter_effective_decisions(
    decisions: DataFrame, effect: NullDomainEffect
) -> DataFrame:
    """Return the decisions from `decide_domains` that apply under the given null-domain effect."""
    if effect is NullDomainEffect.VOID_LATER_RULES:
        return decisions.limit(0)
    return (
        decisions
        if effect is NullDomainEffect.COMPETE
        else decisions.dropna(subset=DOMAIN_KEY)
    )


def get_rule2_domains(decisions: DataFrame) -> DataFrame:
    """Return the domains covered by Rule 2."""
    return decisions.filter(F.col("outcome") == "rule_2").select(*DOMAIN_KEY)


def get_rule3_winners(decisions: DataFrame) -> DataFrame:
    """Return each distinct `company_id` selected for at least one domain under Rule 3."""
    return decisions.select(F.col("winner_id").alias("company_id")).dropna().distinct()


def select_rule1_masters(
    company: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Select the whitelisted home-country rows as Rule 1 masters."""
    return company.filter(_is_home_country(policy) & is_whitelisted()).withColumn(
        "rule_name", F.lit(RULE_1)
    )


def select_rule2_masters(
    company: DataFrame, domains: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Select the active home-country rows of `domains` as Rule 2 masters."""
    rows = sparse_semi_join(
        company.filter(_is_home_country(policy) & is_active()), domains, DOMAIN_KEY
    )
    return rows.withColumn("rule_name", F.lit(RULE_2))


def select_rule3_masters(company: DataFrame, winners: DataFrame) -> DataFrame:
    """Select all rows of the winning companies as Rule 3 masters, regardless of domain or status."""
    return sparse_semi_join(company, winners, ["company_id"]).withColumn(
        "rule_name", F.lit(RULE_3)
    )


def master_rows(
    company: DataFrame, decisions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the master rows with their `rule_name`, given `filter_effective_decisions` output."""
    rule2_masters = select_rule2_masters(company, get_rule2_domains(decisions), policy)
    rule3_masters = select_rule3_masters(company, get_rule3_winners(decisions))
    return union_by_name(
        [select_rule1_masters(company, policy), rule2_masters, rule3_masters]
    )


def select_masters(
    company: DataFrame,
    contact: DataFrame,
    person_position: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Apply all three rules. A domain can have several masters, and a row can match two rules."""
    decisions = decide_domains(company, contact, person_position, policy, materializer)
    effect = get_null_domain_effect(company, policy)
    return master_rows(
        company, materializer(filter_effective_decisions(decisions, effect)), policy
    )
