"""Merge deliveries back into the tables that they correct.

Every merge is idempotent and returns the full updated table, to be saved in a single write.
If masters supply conflicting values for a target, none of them is applied.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samefirm.functions.aggregates import LIST_SEPARATOR, unique_value_or_null
from samefirm.functions.values import revenue_units
from samefirm.operators.attributes import ROW_ATTRIBUTES, Attribute
from samefirm.operators.coverage import live_markets
from samefirm.operators.joins import anti_join, bloom_split, skew_join, union_by_name
from samefirm.operators.propagation import CODE_TARGET_KEYS, DELIVERY_KEY_MAPPING
from samefirm.operators.relations import DELIVERY_COLUMNS, EDGE_COLUMNS, MARKET_KEYS


def get_unambiguous_values(
    delivery: DataFrame, target_keys: tuple[str, ...]
) -> DataFrame:
    """Return the `value` of each target that has exactly one distinct value in the delivery."""
    values = delivery.groupBy(*target_keys).agg(
        unique_value_or_null("value").alias("value")
    )
    return values.dropna(subset=["value"])


def find_conflicting_rows(
    delivery: DataFrame, target_keys: tuple[str, ...]
) -> DataFrame:
    """Return the delivery rows whose target also receives a different `value`."""
    return anti_join(
        delivery,
        get_unambiguous_values(delivery, target_keys),
        target_keys,
        nulls_match=True,
    )


def with_new_values(company: DataFrame, updates: DataFrame) -> DataFrame:
    """Add `new_employee_count`, `new_revenue` and `new_logo` from `get_unambiguous_values` output."""

    def new_value(attribute: Attribute) -> Column:
        raw_value = F.max(F.when(F.col("attribute") == attribute.name, F.col("value")))
        return raw_value.cast(attribute.data_type).alias(f"new_{attribute.name}")

    key_columns = [
        F.col(name).alias(column) for column, name in DELIVERY_KEY_MAPPING.items()
    ]
    pivoted = updates.groupBy(*key_columns).agg(*map(new_value, ROW_ATTRIBUTES))
    keys = list(DELIVERY_KEY_MAPPING)
    candidates, unmatched = bloom_split(company, updates.select(*key_columns), keys)
    return union_by_name(
        [skew_join(candidates, pivoted, keys, "left", nulls_match=True), unmatched]
    )


def merge_values(company: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply `get_unambiguous_values` output to the company rows and flag those that `changed`.

    Revenue is delivered in units, so it is written to a `revenue` column, added if missing.
    """
    if "revenue" not in company.columns:
        company = company.withColumns(
            {"revenue": revenue_units(), "changed": F.lit(False)}
        )
    update_exprs = {
        "employee_count": F.coalesce("new_employee_count", "employee_count"),
        "revenue": F.coalesce("new_revenue", "revenue"),
        "logo_url": F.coalesce("new_logo", "logo_url"),
    }
    updated_values = F.struct(
        *[value.alias(name) for name, value in update_exprs.items()]
    )
    is_changed = updated_values != F.struct(*update_exprs.keys())
    merged = with_new_values(company, updates).withColumns(
        {**update_exprs, "changed": is_changed}
    )
    return merged.select(*company.columns)


def merge_codes(company_naics: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace the code rows of each company that has a code list from `get_unambiguous_values`."""
    codes = F.array_remove(
        F.array_distinct(F.split("value", re.escape(LIST_SEPARATOR))), ""
    )
    new_rows = updates.select(
        "company_id", F.explode(codes).alias("naics"), F.lit(True).alias("replaced")
    )
    unchanged = anti_join(company_naics, updates, CODE_TARGET_KEYS)
    return unchanged.unionByName(new_rows, allowMissingColumns=True).fillna(
        False, ["replaced"]
    )


def find_missing_edges(
    company_relation: DataFrame, delivery: DataFrame, company: DataFrame
) -> DataFrame:
    """Return relation rows for the delivered edges that no live company in their market has.

    Each edge is assigned to the market's lowest company id. The comparison is null-safe, so an edge
    containing a null is inserted only once even though every run delivers it.
    """
    live_companies = live_markets(company).toDF("company_id", *MARKET_KEYS)
    local_edges = company_relation.select("company_id", *EDGE_COLUMNS).distinct()
    local_edges = local_edges.withColumn("countryCode", F.col("relationship_country"))
    existing = skew_join(live_companies, local_edges, ["company_id", "countryCode"])
    existing = existing.select(*DELIVERY_COLUMNS).distinct()
    missing = anti_join(delivery, existing, DELIVERY_COLUMNS, nulls_match=True)
    target_ids = live_companies.groupBy(*MARKET_KEYS).agg(
        F.min("company_id").alias("company_id")
    )
    return (
        skew_join(missing, target_ids, MARKET_KEYS)
        .select("company_id", *EDGE_COLUMNS)
        .distinct()
    )


def merge_edges(company_relation: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Append the rows from `find_missing_edges` to the relation table, flagged as `inserted`."""
    inserted = new_edges.withColumn("inserted", F.lit(True))
    merged = company_relation.unionByName(inserted, allowMissingColumns=True)
    return merged.fillna(False, ["inserted"])
