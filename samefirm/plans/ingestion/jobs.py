"""Jobs that ingest corrections. They work on saved copies and never modify the source tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samefirm.operators import ingestion, master_checks, settlement
from samefirm.operators.attributes import (
    ALL_ATTRIBUTES,
    EMPLOYEE_COUNT,
    LOGO,
    NAICS,
    ROW_ATTRIBUTES,
)
from samefirm.operators.industry_codes import fill_code_lists
from samefirm.operators.propagation import (
    CODE_TARGET_KEYS,
    VALUE_TARGET_KEYS,
    format_delivery_rows,
)
from samefirm.operators.relations import RELATIONSHIP
from samefirm.plans.concurrency import run_concurrently
from samefirm.plans.quarter import QuarterPipeline
from samefirm.policy import DEFAULT_POLICY, Policy
from samefirm.sources.store import Store
from samefirm.sources.tables import Source

CYCLE_COUNT_SCHEMA = "cycle int, attribute string, delivered bigint, held_back bigint"


def company_corrections_merge(
    spark: SparkSession,
    source: Source,
    store: Store | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Merge employee counts, revenues and logos into the company table; save conflicts separately."""
    store = store or Store.open(spark)
    with QuarterPipeline.temporary(spark, source, policy) as quarter:
        target, delivery = run_concurrently(
            spark,
            lambda: store.save("corrected_company", quarter.sources.company),
            lambda: quarter.keep(
                format_delivery_rows(quarter.proposals(ROW_ATTRIBUTES))
            ),
        )
        store.save(
            "company_conflicts",
            ingestion.find_conflicting_rows(delivery, VALUE_TARGET_KEYS),
        )
        values = ingestion.get_unambiguous_values(delivery, VALUE_TARGET_KEYS)
        return store.save("corrected_company", ingestion.merge_values(target, values))


def naics_corrections_merge(
    spark: SparkSession,
    source: Source,
    store: Store | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Replace corrected companies' NAICS rows with their master's; save conflicts separately."""
    store = store or Store.open(spark)
    with QuarterPipeline.temporary(spark, source, policy) as quarter:
        target = store.save("corrected_company_naics", quarter.sources.company_naics)
        delivery = quarter.keep(
            format_delivery_rows(quarter.deciding_proposals([NAICS]), CODE_TARGET_KEYS)
        )
        conflicting_keys = (
            ingestion.find_conflicting_rows(delivery, CODE_TARGET_KEYS)
            .select(*CODE_TARGET_KEYS)
            .distinct()
        )
        store.save("company_naics_conflicts", conflicting_keys)
        code_lists = ingestion.get_unambiguous_values(delivery, CODE_TARGET_KEYS)
        return store.save(
            "corrected_company_naics", ingestion.merge_codes(target, code_lists)
        )


def relation_corrections_merge(
    spark: SparkSession,
    source: Source,
    store: Store | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Insert the delivered edges that are missing for a country into the relation table."""
    store = store or Store.open(spark)
    with QuarterPipeline.temporary(spark, source, policy) as quarter:
        target = store.save(
            "corrected_company_relation", quarter.sources.company_relation
        )
        delivery = quarter.relationship_delivery()
        new_edges = ingestion.find_missing_edges(
            target, delivery, quarter.sources.company
        )
        return store.save(
            "corrected_company_relation", ingestion.merge_edges(target, new_edges)
        )


def residual_after_merge(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count companies per domain with a wrong employee count or logo, before and after ingestion."""
    attributes = [EMPLOYEE_COUNT, LOGO]
    before = QuarterPipeline.open(spark, source, policy)
    before.decisions = before.keep(before.decisions)
    proposals_before = before.keep(before.deciding_proposals(attributes))
    values = ingestion.get_unambiguous_values(
        format_delivery_rows(proposals_before), VALUE_TARGET_KEYS
    )
    corrected = before.keep(ingestion.merge_values(before.sources.company, values))

    # Reuse the domain decisions, since corrections do not change any input to the rules.
    after = before.with_company(corrected)
    after.decisions = before.decisions
    proposals_after = after.deciding_proposals(attributes)

    group_keys = ["attribute", "primary_domain"]
    company_count = F.count_distinct("company_id")
    return (
        proposals_before.groupBy(*group_keys)
        .agg(company_count.alias("companies_before"))
        .join(
            proposals_after.groupBy(*group_keys).agg(
                company_count.alias("companies_after")
            ),
            group_keys,
            "full",
        )
        .fillna(0)
    )


def _propagate_until_stable(
    quarter: QuarterPipeline,
) -> tuple[DataFrame, settlement.ConvergenceResult]:
    master = quarter.master
    materializer = quarter.keep
    top_masters = materializer(master_checks.select_top_masters(master, quarter.people))
    inputs = quarter.siblings(master), master
    inputs_with_codes = [
        fill_code_lists(df, quarter.code_sets, strip_blank=True) for df in inputs
    ]
    return top_masters, settlement.propagate_until_stable(
        *inputs_with_codes, top_masters, materializer
    )


def _build_cycle_report(
    cycle_counts: list[settlement.CycleCount], held_back: DataFrame
) -> DataFrame:
    """Report per-cycle counts, adding a final cycle per correction type with its residual count."""
    residual_counts = dict(held_back.groupBy("attribute").count().collect())
    rows = [(*entry, 0) for entry in cycle_counts]
    for correction_type in [
        *[attribute.name for attribute in ALL_ATTRIBUTES],
        RELATIONSHIP,
    ]:
        last_cycle = max(
            (
                entry.cycle
                for entry in cycle_counts
                if entry.attribute == correction_type
            ),
            default=0,
        )
        rows.append(
            (
                last_cycle + 1,
                correction_type,
                0,
                residual_counts.get(correction_type, 0),
            )
        )
    return held_back.sparkSession.createDataFrame(rows, CYCLE_COUNT_SCHEMA)


def corrections_until_stable(
    spark: SparkSession,
    source: Source,
    store: Store | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Generate and ingest all five correction types until the tables converge.

    Saves the three converged tables. A final regular run on them produces `held_back_corrections`:
    every residual correction, with the reason ingestion cannot resolve it. Returns the counts
    ingested per cycle; each type's last cycle has 0 delivered and its number of held-back rows.
    """
    store = store or Store.open(spark)
    with QuarterPipeline.temporary(spark, source, policy) as quarter:
        quarter.decisions = quarter.keep(quarter.decisions)
        sources = quarter.sources
        master = quarter.master
        materializer = quarter.keep
        company, edges, markets = (
            sources.company,
            sources.company_relation,
            quarter.sibling_markets,
        )
        (top_masters, convergence), (edges, edge_cycle_counts) = run_concurrently(
            spark,
            partial(_propagate_until_stable, quarter),
            partial(
                settlement.settle_relations,
                edges,
                company,
                master,
                markets,
                materializer,
            ),
        )
        tables = {
            "company": settlement.settled_company(company, convergence),
            "company_naics": settlement.apply_converged_codes(
                sources.company_naics, convergence
            ),
            "company_relation": edges,
        }
        save_steps = [
            partial(store.save, f"settled_{name}", df) for name, df in tables.items()
        ]
        converged_sources = sources.replacing(
            **dict(zip(tables, run_concurrently(spark, *save_steps), strict=True))
        )

        # Reuse the domain decisions, since corrections do not change any input to the rules.
        final_run = QuarterPipeline(converged_sources, policy, materializer)
        final_run.decisions, final_run.sibling_markets = quarter.decisions, markets
        final_run.master = materializer(final_run.master_plan())
        records, delivered_edges = run_concurrently(
            spark,
            partial(final_run.records, ALL_ATTRIBUTES),
            final_run.relationship_delivery,
        )
        residuals = settlement.find_residual_corrections(
            *records, delivered_edges, top_masters, convergence.rings, materializer
        )
        held_back = store.save("held_back_corrections", residuals)
    cycle_report = store.save(
        "settlement_cycles",
        _build_cycle_report(convergence.tallies + edge_cycle_counts, held_back),
    )
    return cycle_report.orderBy("cycle", "attribute")
