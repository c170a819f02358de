"""Exact correction counts and conflict checks that avoid enumerating every correction.

On a shared host, thousands of masters may each have a value for thousands of siblings. A delivery
needs every pair, but most reports and merges only need the number of corrections or whether values
conflict. These functions compute that at a cost linear in the number of records.

Throughout this module, `held` contains the sibling records and `offered` the master records.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samefirm.operators.joins import split_duplicate_candidates, skew_join
from samefirm.operators.ordering import top_n_per_group
from samefirm.operators.propagation import (
    JOIN_KEYS,
    NEW_VALUE_COLUMNS,
    OLD_VALUE_COLUMNS,
    dispatch_by_group_size,
    needs_correction,
    proposals,
)
from samefirm.sources.scratch import Materializer, materialize


def correction_counts(held: DataFrame, offered: DataFrame) -> DataFrame:
    """Count `corrections` per sibling record and `rule_name`, omitting zero counts."""
    offered = offered.select(
        *JOIN_KEYS, "master_company_id", "rule_name", *NEW_VALUE_COLUMNS
    )
    return dispatch_by_group_size(
        held, offered, _count_small_group_corrections, _count_large_group_corrections
    )


def _count_small_group_corrections(met: DataFrame) -> DataFrame:
    corrections = F.filter(
        "masters",
        lambda master: needs_correction(*[master[name] for name in NEW_VALUE_COLUMNS]),
    )
    count = F.size(F.filter("rules", lambda rule: rule == F.col("rule_name")))
    return (
        met.withColumn("rules", corrections["rule_name"])
        .withColumn("rule_name", F.explode(F.array_distinct("rules")))
        .withColumn("corrections", count.cast("bigint"))
        .drop("rules")
    )


def _count_large_group_corrections(held: DataFrame, offered: DataFrame) -> DataFrame:
    """Count corrections for groups with too many masters to compare individually.

    Uses inclusion-exclusion: count all master records, subtract those with the sibling's value and
    those from its own company, then add back those in both sets, which were subtracted twice.
    """
    rename_map = {
        "master_company_id": "company_id",
        **dict(zip(NEW_VALUE_COLUMNS, OLD_VALUE_COLUMNS, strict=True)),
    }
    masters = offered.withColumnsRenamed(rename_map)

    def count_masters(name: str, *keys: str) -> DataFrame:
        return masters.groupBy(*JOIN_KEYS, "rule_name", *keys).agg(
            F.count("*").alias(name)
        )

    with_counts = skew_join(held, count_masters("masters"), JOIN_KEYS)
    exclusion_keys = {
        "agreeing": OLD_VALUE_COLUMNS,
        "own": ("company_id",),
        "own_agreeing": ("company_id", *OLD_VALUE_COLUMNS),
    }
    for name, keys in exclusion_keys.items():
        join_keys = [*JOIN_KEYS, "rule_name", *keys]
        with_counts = skew_join(
            with_counts, count_masters(name, *keys), join_keys, "left"
        ).fillna(0, [name])
    count = F.col("masters") - F.col("agreeing") - F.col("own") + F.col("own_agreeing")
    return with_counts.filter(count > 0).select(
        *held.columns, "rule_name", count.alias("corrections")
    )


def _select_representatives(
    records: DataFrame,
    group_keys: Sequence[str],
    company: str,
    value_columns: Sequence[str],
) -> DataFrame:
    """Select up to five distinct records per group, with at most two per company or value.

    If any record in a group differs from both a given company and a given value, at least one of
    the group's representatives does too.
    """
    representatives = records.select(
        *dict.fromkeys([*group_keys, company, *value_columns])
    ).distinct()
    for keys, limit in (([company], 2), (value_columns, 2), ([], 5)):
        representatives = top_n_per_group(
            representatives, [*group_keys, *keys], [company, *value_columns], limit
        )
    return representatives


def select_representative_masters(
    offered: DataFrame, apart: Sequence[str] = ()
) -> DataFrame:
    """Select at most 30 representative master records per `JOIN_KEYS` and `apart` group.

    A sibling excludes only its current value and values from its own company. Given six values,
    at most three from any one company, at least two apply, which is enough to detect a conflict.
    If only one value applies to a sibling, it is always included in the result.
    """
    group_keys = [*JOIN_KEYS, *apart]
    candidates, singletons = split_duplicate_candidates(
        offered.select(*group_keys, "master_company_id", *NEW_VALUE_COLUMNS), group_keys
    )
    candidates = _select_representatives(
        candidates, [*group_keys, "new_value"], "master_company_id", NEW_VALUE_COLUMNS
    )
    for keys, max_values in (([*group_keys, "master_company_id"], 3), (group_keys, 6)):
        candidates = top_n_per_group(
            candidates, keys, ["new_value"], max_values, with_ties=True
        )
    return candidates.unionByName(singletons)


def deciding_proposals(
    held: DataFrame, offered: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Return enough `proposals` to tell whether each sibling has zero, one or multiple new values."""
    return proposals(held, materializer(select_representative_masters(offered)))


def get_correction_values_per_market(held: DataFrame, offered: DataFrame) -> DataFrame:
    """Return each distinct `attribute` and `value` proposed for any sibling in a market.

    A master's value is skipped only for siblings that already have it and for the master's own
    company. So if it applies to any sibling, it applies to one of the market's representatives.
    """
    representatives = _select_representatives(
        held, [*JOIN_KEYS, "company_country"], "company_id", OLD_VALUE_COLUMNS
    )
    corrections = proposals(representatives, offered)
    corrections = corrections.select(
        "attribute", "primary_domain", "company_country", "new_value"
    )
    return corrections.toDF("attribute", "domain", "countryCode", "value").distinct()
