"""Find siblings whose values differ from a master's, and build the review and delivery tables.

A sibling is a live row with a master's domain but a different country. It needs a correction if
a master from another company offers a value that differs from its own.

All attributes are unpivoted to (attribute, value) rows and share the same joins. Each sibling is
first joined to its domain's master groups in other countries. Small groups are collected into an
array of master records. Large groups avoid a full sibling-master join followed by a filter:
siblings are joined to the distinct offered values, then back to the individual masters only if the
output includes them. This keeps each step about as large as its result.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samefirm.functions.aggregates import unique_value_or_null
from samefirm.functions.values import is_live
from samefirm.operators.attributes import (
    Attribute,
    explode_current_values,
    explode_usable_values,
)
from samefirm.operators.joins import fan_out_join, sparse_semi_join, skew_join
from samefirm.operators.ordering import top_n_per_group

SIBLING_KEY_COLUMNS = (
    "company_id",
    "company_country",
    "company_status",
    "primary_name",
)

# Maps the columns that identify a record in a delivery to their names in the delivery schema.
DELIVERY_KEY_MAPPING = {
    "primary_domain": "domain",
    "company_country": "countryCode",
    "primary_name": "name",
    "company_status": "status",
}

# A delivered value targets one attribute of the records that share a delivery key.
VALUE_TARGET_KEYS = ("attribute", *DELIVERY_KEY_MAPPING.values())
# Industry codes are stored per company, so code lists are ingested by company ID.
CODE_TARGET_KEYS = ("company_id",)

# Masters are grouped by domain and country. A sibling joins to all masters in a group or to none.
MASTER_GROUP_KEYS = ("primary_domain", "master_company_country")
# Join keys and value columns of the sibling and master records.
JOIN_KEYS = (*MASTER_GROUP_KEYS, "attribute")
OLD_VALUE_COLUMNS = ("old_value", "old_unrounded")
NEW_VALUE_COLUMNS = ("new_value", "new_unrounded")

# Maximum master records per group to collect into an array. Limits the array size, not the result.
LISTED_RECORDS = 32


def alias_master_columns(master: DataFrame) -> DataFrame:
    """Prefix the master's ID, country and status columns to distinguish them from a sibling's."""
    columns = ("company_id", "company_country", "company_status")
    return master.withColumnsRenamed({column: f"master_{column}" for column in columns})


def siblings(df: DataFrame, master: DataFrame) -> DataFrame:
    """Return each live row once per `master_company_country` of its domain other than its own.

    `master` is a master table, or its `build_master_records` output to skip masters that have no
    usable values.
    """
    master_groups = alias_master_columns(master).select(*MASTER_GROUP_KEYS).distinct()
    joined = skew_join(df.filter(is_live()), master_groups, ["primary_domain"])
    return joined.filter(F.col("company_country") != F.col("master_company_country"))


def _repartition_by_owner(
    df: DataFrame, owner_keys: Sequence[str], attributes: Sequence[Attribute]
) -> DataFrame:
    """Deduplicate and repartition by `owner_keys` to avoid a shuffle after exploding attributes."""
    attribute_cols = [attribute.column for attribute in attributes]
    return (
        df.select(*dict.fromkeys([*owner_keys, *attribute_cols]))
        .distinct()
        .repartition(*owner_keys)
    )


def build_sibling_records(
    sibling_rows: DataFrame,
    attributes: Sequence[Attribute],
    key_cols: Sequence[str] = SIBLING_KEY_COLUMNS,
) -> DataFrame:
    """Unpivot `siblings` to one row per `key_cols`, master group, attribute and `old_value`.

    If several numbers round to the same value, no master can match them all. `old_unrounded` is
    then null, so it never compares equal.
    """
    return (
        _repartition_by_owner(sibling_rows, [*key_cols, *MASTER_GROUP_KEYS], attributes)
        .select("*", explode_current_values(attributes))
        .groupBy(*key_cols, *JOIN_KEYS, F.col("value").alias("old_value"))
        .agg(unique_value_or_null("unrounded").alias("old_unrounded"))
    )


def build_master_records(
    master: DataFrame, attributes: Sequence[Attribute]
) -> DataFrame:
    """Unpivot masters to one row per master, attribute and usable `new_value`."""
    key_cols = ("master_company_id", "master_company_status", "rule_name")
    return (
        _repartition_by_owner(
            alias_master_columns(master), [*key_cols, *MASTER_GROUP_KEYS], attributes
        )
        .select("*", explode_usable_values(attributes))
        .dropna(subset=[*MASTER_GROUP_KEYS, "value"])
        .groupBy(*key_cols, *JOIN_KEYS, F.col("value").alias("new_value"))
        .agg(unique_value_or_null("unrounded").alias("new_unrounded"))
    )


def needs_correction(new_value: Column, new_unrounded: Column) -> Column:
    """Return whether a sibling record differs from the given value. Nulls count as a mismatch."""
    is_match = (F.col("old_value") == new_value) & (
        F.col("old_unrounded") == new_unrounded
    )
    return ~is_match.eqNullSafe(True)


def dispatch_by_group_size(
    held: DataFrame,
    offered: DataFrame,
    process_small_groups: Callable[[DataFrame], DataFrame],
    process_large_groups: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Process small and large master groups separately and union the results.

    `process_small_groups` receives the sibling records (`held`) with `masters`, an array of other
    companies' master records (`offered`) for the same attribute. `process_large_groups` receives
    the sibling and master records of groups larger than `LISTED_RECORDS`.
    """

    def is_applicable(master: Column) -> Column:
        is_other_company = master["master_company_id"] != F.col("company_id")
        return (master["attribute"] == F.col("attribute")) & is_other_company

    small_groups = (
        top_n_per_group(offered, MASTER_GROUP_KEYS, ["attribute"], LISTED_RECORDS + 1)
        .groupBy(*MASTER_GROUP_KEYS)
        .agg(
            F.collect_list(F.struct(*offered.drop(*MASTER_GROUP_KEYS).columns)).alias(
                "masters"
            )
        )
        .filter(F.size("masters") <= LISTED_RECORDS)
    )
    joined = skew_join(held, small_groups, MASTER_GROUP_KEYS).withColumn(
        "masters", F.filter("masters", is_applicable)
    )
    small_group_result = process_small_groups(joined).drop("masters")
    large_groups = (
        offered.groupBy(*MASTER_GROUP_KEYS)
        .count()
        .filter(F.col("count") > LISTED_RECORDS)
    )
    if large_groups.isEmpty():
        return small_group_result
    large_group_inputs = (
        sparse_semi_join(records, large_groups, MASTER_GROUP_KEYS)
        for records in (held, offered)
    )
    return small_group_result.unionByName(process_large_groups(*large_group_inputs))


def _join_large_master_groups(
    held: DataFrame, offered: DataFrame, apart: Sequence[str] = ()
) -> DataFrame:
    distinct_values = offered.groupBy(*JOIN_KEYS, *apart, *NEW_VALUE_COLUMNS).agg(
        unique_value_or_null("master_company_id").alias("sole_master")
    )
    joined = fan_out_join(held, distinct_values, JOIN_KEYS)
    return joined.filter(~F.col("sole_master").eqNullSafe(F.col("company_id"))).drop(
        "sole_master"
    )


def offers(held: DataFrame, offered: DataFrame, apart: Sequence[str] = ()) -> DataFrame:
    """Join each sibling record to every candidate `new_value`, flagging mismatches as `due`.

    `apart` lists extra master columns to include in the deduplication key and the output.
    """

    def to_offer_struct(master: Column) -> Column:
        return F.struct(
            *[master[name].alias(name) for name in (*apart, *NEW_VALUE_COLUMNS)]
        )

    def process_small_groups(joined: DataFrame) -> DataFrame:
        return joined.select(
            "*", F.inline(F.array_distinct(F.transform("masters", to_offer_struct)))
        )

    offered = offered.select(
        *JOIN_KEYS, *dict.fromkeys(["master_company_id", *apart, *NEW_VALUE_COLUMNS])
    )
    candidates = dispatch_by_group_size(
        held,
        offered,
        process_small_groups,
        partial(_join_large_master_groups, apart=apart),
    )
    return candidates.withColumn(
        "due", needs_correction(*map(F.col, NEW_VALUE_COLUMNS))
    )


def proposals(held: DataFrame, offered: DataFrame) -> DataFrame:
    """Return the `offers` that differ from the sibling's current value."""
    return offers(held, offered).filter("due").drop("due")


def corrections(held: DataFrame, offered: DataFrame) -> DataFrame:
    """Return one row per pair of sibling and master records whose values differ."""
    is_mismatch = needs_correction(*map(F.col, NEW_VALUE_COLUMNS))

    def process_small_groups(joined: DataFrame) -> DataFrame:
        records = F.transform("masters", lambda master: master.dropFields("attribute"))
        return joined.select("*", F.inline(records)).filter(is_mismatch)

    def process_large_groups(
        sibling_records: DataFrame, master_records: DataFrame
    ) -> DataFrame:
        pairs = fan_out_join(
            _join_large_master_groups(sibling_records, master_records)
            .filter(is_mismatch)
            .withColumn("offer", F.struct(*NEW_VALUE_COLUMNS)),
            master_records.withColumn("offer", F.struct(*NEW_VALUE_COLUMNS)).drop(
                *NEW_VALUE_COLUMNS
            ),
            [*JOIN_KEYS, "offer"],
        )
        return pairs.filter(F.col("company_id") != F.col("master_company_id")).drop(
            "offer"
        )

    return dispatch_by_group_size(
        held, offered, process_small_groups, process_large_groups
    )


def with_people_counts(df: DataFrame, people: DataFrame) -> DataFrame:
    """Add `hv_count`, `mv_count` and `total_count` from `people_counts`; null if unmatched."""
    counts = people.select(
        "company_id",
        F.col("hvc").alias("hv_count"),
        F.col("mvc").alias("mv_count"),
        (F.col("hvc") + F.col("mvc")).alias("total_count"),
    )
    return skew_join(df, counts, ["company_id"], "left")


def review_table(pairs: DataFrame, attribute: Attribute) -> DataFrame:
    """Build one attribute's review table, with old and new values side by side.

    `pairs` is the output of `corrections`, enriched by `with_people_counts`.
    """
    return pairs.filter(F.col("attribute") == attribute.name).select(
        "company_id",
        "primary_domain",
        "company_country",
        F.col("old_value")
        .cast(attribute.data_type)
        .alias(f"old_{attribute.review_name}"),
        "company_status",
        "primary_name",
        "master_company_id",
        F.col("primary_domain").alias("master_primary_domain"),
        "master_company_country",
        F.col("new_value")
        .cast(attribute.data_type)
        .alias(f"new_{attribute.review_name}"),
        "master_company_status",
        "hv_count",
        "mv_count",
        "total_count",
        "rule_name",
    )


def _delivery(df: DataFrame, value: str, attribute: Attribute) -> DataFrame:
    delivery_rows = df.withColumnsRenamed(DELIVERY_KEY_MAPPING).select(
        *DELIVERY_KEY_MAPPING.values(),
        F.col(value).cast(attribute.data_type).alias(attribute.name),
    )
    return delivery_rows if attribute.delivered_per_pair else delivery_rows.distinct()


def delivery(held: DataFrame, offered: DataFrame, attribute: Attribute) -> DataFrame:
    """Build one attribute's delivery: the key and new value of each record to correct."""
    find_updates = corrections if attribute.delivered_per_pair else proposals
    updates = find_updates(held, offered).filter(F.col("attribute") == attribute.name)
    return _delivery(updates, "new_value", attribute)


def delivery_from_review(review: DataFrame, attribute: Attribute) -> DataFrame:
    """Build the same output as `delivery` from the attribute's `review_table`."""
    return _delivery(review, f"new_{attribute.review_name}", attribute)


def format_delivery_rows(
    updates: DataFrame, target_keys: Sequence[str] = VALUE_TARGET_KEYS
) -> DataFrame:
    """Format `proposals` as distinct rows of `target_keys` and a string `value`."""
    renamed = updates.withColumnsRenamed({**DELIVERY_KEY_MAPPING, "new_value": "value"})
    return renamed.select(*target_keys, "value").distinct()
