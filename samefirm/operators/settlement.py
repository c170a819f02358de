"""Iteratively generate and ingest corrections until they converge to a fixed point.

One iteration is not enough: a company corrected as a sibling on one domain may be the master of
another. Naive iteration would not terminate, though. A record with two conflicting masters would
oscillate, and masters in a dependency cycle would exchange values indefinitely. Therefore:

* a target accepts a value only if all its masters or, failing that, all its leading masters agree;
* a target on a cycle, or on a path between two cycles, is updated only if its value is missing.

All other targets form a DAG, so its longest path bounds the number of iterations. Each iteration
processes only the targets whose masters just changed, and the tables are rewritten only once.
`find_residual_corrections` reports what a run on the converged tables still delivers, and why.
"""

from dataclasses import replace
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samefirm.functions.aggregates import LIST_SEPARATOR, unique_value_or_null
from samefirm.functions.values import format_revenue_millions, revenue_units
from samefirm.operators import ingestion, propagation, relations, shortcuts
from samefirm.operators.attributes import (
    EMPLOYEE_COUNT,
    LOGO,
    NAICS,
    REVENUE,
    explode_usable_values,
)
from samefirm.operators.graph import find_cycle_nodes
from samefirm.operators.joins import (
    sparse_semi_join,
    semi_join,
    anti_join,
    bloom_prefilter,
    sparse_join,
    skew_join,
    union_by_name,
)
from samefirm.operators.propagation import (
    DELIVERY_KEY_MAPPING,
    JOIN_KEYS,
    MASTER_GROUP_KEYS,
    VALUE_TARGET_KEYS,
)
from samefirm.sources.scratch import Materializer, materialize

# Revenue as preserved by ingestion: in whole units and never 0, which would be read as unknown.
_REVENUE_IN_UNITS = replace(
    REVENUE, offered=lambda: F.nullifzero(revenue_units()), unrounded=None
)
_ATTRIBUTES = (EMPLOYEE_COUNT, _REVENUE_IN_UNITS, LOGO, NAICS)


class CycleCount(NamedTuple):
    """Number of corrections ingested for one attribute in one iteration."""

    cycle: int
    attribute: str
    delivered: int


class ConvergenceResult(NamedTuple):
    """The final `value` of each corrected `target`, the cyclic targets, and per-iteration counts."""

    values: DataFrame
    rings: DataFrame
    tallies: list[CycleCount]


def _target_key() -> Column:
    """Build the `target` key: the attribute plus company ID for industry codes, else delivery key."""
    is_naics = F.col("attribute") == NAICS.name
    delivery_key = [
        F.when(~is_naics, F.col(column)).alias(name)
        for column, name in DELIVERY_KEY_MAPPING.items()
    ]
    company = F.when(is_naics, F.col("company_id")).alias("company_id")
    return F.struct("attribute", *delivery_key, company).alias("target")


def _with_leader_flag(df: DataFrame, leaders: DataFrame) -> DataFrame:
    master_keys = ["primary_domain", "master_company_id"]
    leader_flags = leaders.select("primary_domain", "company_id", F.lit(True)).toDF(
        *master_keys, "leads"
    )
    return skew_join(df, leader_flags, master_keys, "left").fillna(False, ["leads"])


def _offered(master: DataFrame, leaders: DataFrame, keep: Materializer) -> DataFrame:
    """Build master records with their own `target` key, including those with no usable value yet."""
    attribute_cols = [attribute.column for attribute in _ATTRIBUTES]
    master_rows = master.select(
        "company_id", *DELIVERY_KEY_MAPPING, *attribute_cols
    ).distinct()
    with_master_keys = master_rows.withColumns(
        {f"master_{name}": F.col(name) for name in ("company_id", "company_country")}
    )
    flagged = keep(
        _with_leader_flag(with_master_keys.dropna(subset=MASTER_GROUP_KEYS), leaders)
    )
    records = flagged.select(
        "*", explode_usable_values(_ATTRIBUTES)
    ).withColumnsRenamed({"value": "new_value", "unrounded": "new_unrounded"})
    return records.select(
        *JOIN_KEYS,
        "master_company_id",
        _target_key(),
        *propagation.NEW_VALUE_COLUMNS,
        "leads",
    )


def _find_propagating_masters(
    sibling_records: DataFrame, master_records: DataFrame, keep: Materializer
) -> DataFrame:
    """Find master records whose target is also a sibling. Only these propagate corrections further."""
    shared_targets = keep(
        bloom_prefilter(
            sibling_records.select("target"), master_records, ["target"]
        ).distinct()
    )
    return keep(sparse_semi_join(master_records, shared_targets, ["target"]))


def _find_cyclic_targets(
    sibling_records: DataFrame, propagating_masters: DataFrame, keep: Materializer
) -> DataFrame:
    """Find the targets whose value can propagate back to them.

    Propagating masters are connected through master group nodes, with separate nodes for leading
    and non-leading masters, so there are no more edges than records.
    """
    master_groups = propagating_masters.groupBy(*JOIN_KEYS, "leads").agg(
        unique_value_or_null("master_company_id").alias("sole_master")
    )
    dependents = skew_join(
        bloom_prefilter(sibling_records, propagating_masters, JOIN_KEYS),
        master_groups,
        JOIN_KEYS,
    )
    dependents = dependents.filter(
        ~F.col("sole_master").eqNullSafe(F.col("company_id"))
    )
    target_node = F.xxhash64(F.to_json("target"))
    group_node = F.xxhash64(*JOIN_KEYS, "leads")
    cycle_nodes = find_cycle_nodes(
        propagating_masters.select(target_node, group_node).union(
            dependents.select(group_node, target_node)
        ),
        keep,
    )
    cyclic_masters = semi_join(
        propagating_masters.withColumn("node", target_node), cycle_nodes, ["node"]
    )
    return keep(
        cyclic_masters.select("target", F.lit(True).alias("on_ring")).distinct()
    )


def _apply_value_updates(
    records: DataFrame, updates: DataFrame, column: str
) -> DataFrame:
    joined = skew_join(records, updates, ["target"], "left")
    return joined.withColumn(column, F.coalesce("value", column)).drop("value")


def _select_accepted_values(
    sibling_records: DataFrame,
    master_records: DataFrame,
    cyclic_targets: DataFrame,
    keep: Materializer,
) -> DataFrame:
    """Return the `value` that each sibling `target` accepts in this iteration, if any."""
    usable_masters = master_records.dropna(subset=["new_value"])
    representatives = keep(
        shortcuts.select_representative_masters(usable_masters, ["leads"])
    )
    offers = propagation.offers(
        sibling_records.drop("target"), representatives, ["leads"]
    ).select("*", _target_key())
    leader_value = unique_value_or_null(F.when(F.col("leads"), F.col("new_value")))
    resolved = offers.groupBy("target").agg(
        F.coalesce(unique_value_or_null("new_value"), leader_value).alias("value"),
        unique_value_or_null("old_value").alias("held"),
        F.bool_or(F.coalesce("old_value", F.lit("")) == "").alias("has_gap"),
    )
    is_changed = ~F.col("held").eqNullSafe(F.col("value"))
    changes = resolved.dropna(subset=["value"]).filter(F.col("has_gap") | is_changed)
    with_cycle_flag = sparse_join(
        keep(changes.drop("held")), cyclic_targets, ["target"]
    )
    accepted = with_cycle_flag.filter(F.col("has_gap") | F.isnull("on_ring"))
    return accepted.select("target", "value")


def propagate_until_stable(
    sibling_rows: DataFrame,
    master: DataFrame,
    leaders: DataFrame,
    keep: Materializer = materialize,
) -> ConvergenceResult:
    """Propagate employee counts, revenues, logos and industry codes until they converge.

    The code lists in `sibling_rows` and `master` must not contain blanks. `leaders` contains the
    leading masters.
    """
    sibling_records = keep(
        propagation.build_sibling_records(sibling_rows, _ATTRIBUTES)
    ).select("*", _target_key())
    master_records = _offered(master, leaders, keep)
    propagating_masters = _find_propagating_masters(
        sibling_records, master_records, keep
    )
    cyclic_targets = _find_cyclic_targets(sibling_records, propagating_masters, keep)
    iteration_counts = []
    # Nearly all updates occur in the first iteration, so track later ones separately until the end.
    initial_updates = updates = keep(
        _select_accepted_values(sibling_records, master_records, cyclic_targets, keep)
    )
    later_updates = initial_updates.limit(0)

    def apply_all_updates(records: DataFrame, column: str) -> DataFrame:
        records = keep(records)
        with_initial_updates = _apply_value_updates(
            records, bloom_prefilter(initial_updates, records, ["target"]), column
        )
        return keep(_apply_value_updates(with_initial_updates, later_updates, column))

    for iteration in count(1):
        update_counts = updates.groupBy("target.attribute").count().collect()
        if not update_counts:
            break
        iteration_counts += [CycleCount(iteration, *row) for row in update_counts]
        master_updates = sparse_semi_join(
            updates, propagating_masters.select("target").distinct(), ["target"]
        )
        changed_keys = (
            semi_join(propagating_masters, master_updates, ["target"])
            .select(*JOIN_KEYS)
            .distinct()
        )
        affected_targets = keep(
            sparse_semi_join(sibling_records, changed_keys, JOIN_KEYS)
            .select("target")
            .distinct()
        )
        affected_siblings = apply_all_updates(
            sparse_semi_join(sibling_records, affected_targets, ["target"]), "old_value"
        )
        matching_masters = sparse_semi_join(
            master_records, affected_siblings.select(*JOIN_KEYS).distinct(), JOIN_KEYS
        )
        updates = keep(
            _select_accepted_values(
                affected_siblings,
                apply_all_updates(matching_masters, "new_value"),
                cyclic_targets,
                keep,
            )
        )
        later_updates = keep(
            union_by_name([anti_join(later_updates, updates, ["target"]), updates])
        )
    final_values = union_by_name(
        [
            sparse_join(
                initial_updates, later_updates.select("target"), ["target"], "left_anti"
            ),
            later_updates,
        ]
    )
    return ConvergenceResult(final_values, cyclic_targets, iteration_counts)


def settled_company(company: DataFrame, result: ConvergenceResult) -> DataFrame:
    """Apply the converged employee counts, revenues and logos to the company table."""
    updates = result.values.select("target.*", "value").filter(
        F.col("attribute") != NAICS.name
    )
    updated_cols = {
        "employee_count": F.coalesce("new_employee_count", "employee_count"),
        "actual_revenue": F.coalesce(
            format_revenue_millions(F.col("new_revenue")), "actual_revenue"
        ),
        "logo_url": F.coalesce("new_logo", "logo_url"),
    }
    return (
        ingestion.with_new_values(company, updates)
        .withColumns(updated_cols)
        .select(*company.columns)
    )


def apply_converged_codes(
    company_naics: DataFrame, result: ConvergenceResult
) -> DataFrame:
    """Merge the converged code lists into the industry code table."""
    code_lists = result.values.select("target.*", "value").filter(
        F.col("attribute") == NAICS.name
    )
    return ingestion.merge_codes(company_naics, code_lists).drop("replaced")


def settle_relations(
    company_relation: DataFrame,
    company: DataFrame,
    master: DataFrame,
    markets: DataFrame,
    keep: Materializer = materialize,
) -> tuple[DataFrame, list[CycleCount]]:
    """Return the converged relation table and the number of edges inserted per iteration.

    `markets` is the output of `sibling_markets`. Edges are append-only, so each iteration
    propagates only the newest edges and shuffles only the rows of the markets they affect.
    """
    market_keys = ["primary_domain", "company_country"]
    company_market_keys = ["company_id", *market_keys]
    edge_batches = [company_relation]
    iteration_counts = []
    for iteration in count(1):
        propagating_masters = keep(
            bloom_prefilter(
                master.select(*company_market_keys), edge_batches[-1], ["company_id"]
            )
        )
        affected_markets = bloom_prefilter(
            markets, propagating_masters, ["primary_domain"]
        )
        expected_edges = relations.master_relations(
            propagating_masters, affected_markets, edge_batches[-1]
        )
        expected_edges = keep(expected_edges.filter(F.col("company_country") != ""))
        affected_companies = keep(
            bloom_prefilter(
                company.select(*company_market_keys, "company_status"),
                expected_edges,
                market_keys,
            )
        )
        existing_edges = bloom_prefilter(
            union_by_name(edge_batches), affected_companies, ["company_id"]
        )
        delivery = expected_edges.toDF(*relations.DELIVERY_COLUMNS)
        edge_batches.append(
            keep(
                ingestion.find_missing_edges(
                    existing_edges, delivery, affected_companies
                )
            )
        )
        if not (inserted_count := edge_batches[-1].count()):
            break
        iteration_counts.append(
            CycleCount(iteration, relations.RELATIONSHIP, inserted_count)
        )
    return union_by_name(edge_batches), iteration_counts


def find_residual_corrections(
    sibling_records: DataFrame,
    master_records: DataFrame,
    edges: DataFrame,
    leaders: DataFrame,
    cyclic_targets: DataFrame,
    keep: Materializer = materialize,
) -> DataFrame:
    """Return each distinct row that a run on the converged tables still delivers, with a `reason`.

    * blank_code: the lists differ only in the master's blank code, which is ignored for siblings.
    * rounding: the revenues differ by less than the unit in which they are delivered.
    * rival_master: the value comes only from a non-leading master of the domain.
    * ring: the record's value would propagate back to the master that offers the correction.
    * dispute: leading masters offer conflicting values for the record.
    * null_edge: one of the market's relations contains a null, so it never counts as present.

    `sibling_records` and `master_records` come from that run; `edges` is its relationship delivery.
    """
    offers = propagation.offers(
        sibling_records, keep(_with_leader_flag(master_records, leaders)), ["leads"]
    ).filter("due")
    with_cycle_flag = skew_join(
        offers.select("*", _target_key()), cyclic_targets, ["target"], "left"
    )
    attribute = F.col("attribute")
    old_value = F.col("old_value")
    new_value = F.col("new_value")
    reason_conditions = {
        "blank_code": (attribute == NAICS.name)
        & (F.ltrim(new_value, F.lit(LIST_SEPARATOR)) == old_value),
        "rounding": (attribute == REVENUE.name)
        & ((new_value == old_value) | (new_value == "0")),
        "rival_master": ~F.col("leads"),
        "ring": F.isnotnull("on_ring"),
        "dispute": F.lit(True),
    }
    reason_index = F.coalesce(
        *[
            F.when(condition, i)
            for i, condition in enumerate(reason_conditions.values())
        ]
    )
    residual_values = (
        with_cycle_flag.withColumn("cause", reason_index)
        .withColumnsRenamed({**DELIVERY_KEY_MAPPING, "new_value": "value"})
        .groupBy(*VALUE_TARGET_KEYS, "value")
        .agg(F.lit(list(reason_conditions))[F.max("cause")].alias("reason"))
    )
    edge_labels = {
        "attribute": F.lit(relations.RELATIONSHIP),
        "reason": F.lit("null_edge"),
    }
    return union_by_name([residual_values, edges.withColumns(edge_labels)])
