"""Jobs that match duplicate companies across different IDs or domains."""

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samefirm.models import resolution
from samefirm.operators import namesakes
from samefirm.operators.joins import skew_join
from samefirm.plans.concurrency import run_concurrently
from samefirm.plans.quarter import QuarterPipeline
from samefirm.policy import DEFAULT_POLICY, Policy
from samefirm.sources.scratch import materialize, temporary_tables
from samefirm.sources.store import Store
from samefirm.sources.tables import Source, open_sources

# Minimum match probability required to merge two companies.
MIN_PROBABILITY = 0.9


def near_duplicate_companies(
    spark: SparkSession, source: Source, max_edit_distance: int = 2
) -> DataFrame:
    """Find live companies with near-identical names in the same domain and country.

    These may later become duplicate masters.
    """
    return namesakes.find_near_duplicates(
        open_sources(spark, source).company, max_edit_distance
    )


def similar_names_across_domains(
    spark: SparkSession, source: Source, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find different domains with near-identical company names, which matching by domain misses."""
    return namesakes.find_similarly_named_domains(
        open_sources(spark, source).company, threshold
    )


def duplicate_resolution_accuracy(
    spark: SparkSession, source: Source, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Compute the precision and recall of entity resolution on manually labeled pairs.

    The labels are not used to resolve entities, so all of them serve as a holdout set.
    """
    sources = open_sources(spark, source)
    entities = resolution.resolve_entities(sources, min_probability)
    return resolution.evaluate_against_reviews(
        materialize(entities), sources.company_pair_review
    )


def duplicate_company_resolution(
    spark: SparkSession,
    source: Source,
    store: Store | None = None,
    policy: Policy = DEFAULT_POLICY,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Merge companies that resolve to the same legal entity, then select masters from the entities.

    Saves the company-to-entity mapping, the four merged tables and their master table. Returns one
    row per company with its entity and, if that entity is a master, its highest-priority `rule_name`.
    """
    store, sources = store or Store.open(spark), open_sources(spark, source)
    with temporary_tables(spark) as materializer:
        entities = resolution.resolve_entities(sources, min_probability, materializer)
        entities = store.save("company_entities", entities)
        merged = resolution.merge_entities(sources, entities)
        save_tasks = [
            partial(store.save, f"resolved_{name}", df) for name, df in merged.items()
        ]
        resolved = sources.replacing(
            **dict(zip(merged, run_concurrently(spark, *save_tasks), strict=True))
        )
        master = store.save(
            "resolved_master",
            QuarterPipeline(resolved, policy, materializer).master_plan(),
        )
    entity_rules = master.groupBy(F.col("company_id").alias("entity_id")).agg(
        F.min("rule_name").alias("rule_name")
    )
    return skew_join(entities, entity_rules, ["entity_id"], "left").select(
        *entities.columns, "rule_name"
    )
