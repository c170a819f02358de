"""Snapshot diffs and change data capture (CDC) processing for the company table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samefirm.functions.aggregates import join_matching_labels
from samefirm.operators import masters
from samefirm.operators.joins import semi_join, anti_join, skew_join, union_by_name
from samefirm.operators.masters import DOMAIN_KEY, NullDomainEffect
from samefirm.operators.ordering import with_range_bucket, with_adjacent_value
from samefirm.policy import DEFAULT_POLICY, RULE_3, Policy
from samefirm.sources.schemas import COMPANY_ATTRIBUTES

# A company's edits are applied in this order, regardless of arrival order.
EDIT_ORDER = ("changed_at", "update_id")


def is_deletion() -> Column:
    """Return whether an edit deletes its company."""
    return F.col("op") == "delete"


def with_presence_flags(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Return the distinct rows of both tables, with `in_prior` and `in_current` flags."""
    combined = union_by_name(
        [
            prior.withColumn("_now", F.lit(False)),
            current.withColumn("_now", F.lit(True)),
        ]
    )
    return combined.groupBy(*current.columns).agg(
        F.bool_or(~F.col("_now")).alias("in_prior"),
        F.bool_or("_now").alias("in_current"),
    )


def diff_snapshots(prior: DataFrame, company: DataFrame) -> DataFrame:
    """Return added, removed and edited companies, comparing each attribute's set of values."""

    def unpivot(df: DataFrame) -> DataFrame:
        string_values = F.array(
            *[F.col(name).cast("string") for name in COMPANY_ATTRIBUTES]
        )
        return df.select(
            "company_id", F.posexplode(string_values).alias("position", "value")
        )

    is_changed = F.col("in_prior") != F.col("in_current")
    change_flags = {
        name: F.bool_or(is_changed & (F.col("position") == position))
        for position, name in enumerate(COMPANY_ATTRIBUTES)
    }
    change_type = (
        F.when(~F.bool_or("in_prior"), "added")
        .when(~F.bool_or("in_current"), "removed")
        .when(F.bool_or(is_changed), "edited")
    )
    return (
        with_presence_flags(unpivot(prior), unpivot(company))
        .groupBy("company_id")
        .agg(
            change_type.alias("change"),
            F.when(change_type == "edited", join_matching_labels(change_flags)).alias(
                "changed_columns"
            ),
        )
        .dropna(subset=["change"])
    )


def _state_after_edit() -> Column:
    """Build the post-edit state: a `deleted` flag and the attributes, which are null for deletes."""
    attributes = [
        F.when(~is_deletion(), F.col(name)).alias(name) for name in COMPANY_ATTRIBUTES
    ]
    return F.struct(is_deletion().alias("deleted"), *attributes)


def get_latest_edits(change_feed: DataFrame) -> DataFrame:
    """Return each company's latest edit and resulting state. Supports streaming input."""
    edit = F.struct("update_id", "changed_at", _state_after_edit().alias("state"))
    latest = change_feed.groupBy("company_id").agg(
        F.max_by(edit, F.struct(*EDIT_ORDER)).alias("last")
    )
    return latest.select(
        "company_id", "last.update_id", "last.changed_at", "last.state.*"
    )


def apply_edits(company: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from `get_latest_edits` to all location rows of each company."""
    states = edits.select(
        "company_id", "deleted", F.struct(*COMPANY_ATTRIBUTES).alias("edited")
    )
    is_unedited = F.isnull("deleted")
    attributes = {
        name: F.when(is_unedited, F.col(name)).otherwise(F.col("edited")[name])
        for name in COMPANY_ATTRIBUTES
    }
    joined = skew_join(company, states, ["company_id"], "left")
    retained = joined.filter(is_unedited | ~F.col("deleted"))
    existing_ids = company.select("company_id").distinct()
    inserts = anti_join(edits.filter(~F.col("deleted")), existing_ids, ["company_id"])
    return union_by_name([retained.withColumns(attributes), inserts]).select(
        *company.columns
    )


def build_validity_periods(change_feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with one row per period of unchanged company attributes."""
    keys = ["company_id"]
    edits = change_feed.select(
        *keys, *EDIT_ORDER, _state_after_edit().alias("state")
    ).distinct()
    bucketed = with_range_bucket(edits, keys, EDIT_ORDER)
    period_starts = (
        with_adjacent_value(bucketed, keys, EDIT_ORDER, "state", "before")
        .filter(~F.col("state").eqNullSafe(F.col("before")))
        .drop("before")
    )
    periods = with_adjacent_value(
        period_starts, keys, EDIT_ORDER, "changed_at", "valid_to", following=True
    )
    return periods.filter(~F.col("state.deleted")).select(
        "update_id",
        "company_id",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        *[f"state.{name}" for name in COMPANY_ATTRIBUTES],
    )


def affected_domains(company: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the distinct old and new domains of edited companies, including null."""
    edited_companies = semi_join(
        company, edits.select("company_id").distinct(), ["company_id"]
    )
    return (
        edited_companies.select(*DOMAIN_KEY).union(edits.select(*DOMAIN_KEY)).distinct()
    )


def refresh_masters(
    master: DataFrame,
    company: DataFrame,
    decisions: DataFrame,
    changed_domains: DataFrame,
    edits: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Incrementally refresh `master` from the edited `company` table and its `decisions`.

    Rule 1 and 2 rows are reused outside the `affected_domains`. Rule 3 is keyed by company rather
    than domain, so its rows are reused for unedited companies that still win at least one domain.
    """
    null_domain_effect = masters.get_null_domain_effect(company, policy)
    decisions = masters.filter_effective_decisions(decisions, null_domain_effect)
    if (
        null_domain_effect is NullDomainEffect.VOID_LATER_RULES
        or masters.are_later_rules_disabled(master, policy)
    ):
        return masters.master_rows(company, decisions, policy)

    master = master.select(*company.columns, "rule_name")
    is_rule3 = F.col("rule_name") == RULE_3
    winners = masters.get_rule3_winners(decisions)
    unedited_winners = anti_join(winners, edits, ["company_id"])
    retained_winners = semi_join(
        master.filter(is_rule3), unedited_winners, ["company_id"]
    )
    retained_ids = retained_winners.select("company_id").distinct()
    new_winners = anti_join(winners, retained_ids, ["company_id"])
    affected_rows = semi_join(company, changed_domains, DOMAIN_KEY, nulls_match=True)
    return union_by_name(
        [
            anti_join(
                master.filter(~is_rule3), changed_domains, DOMAIN_KEY, nulls_match=True
            ),
            retained_winners,
            masters.select_rule1_masters(affected_rows, policy),
            masters.select_rule2_masters(
                affected_rows, masters.get_rule2_domains(decisions), policy
            ),
            masters.select_rule3_masters(company, new_winners),
        ]
    )
