"""Jobs that find missing company relations per country and analyze the ownership graph."""

from pyspark.sql import DataFrame, SparkSession

from samefirm.operators import ownership, relations
from samefirm.plans.outputs import publish
from samefirm.plans.quarter import QuarterPipeline
from samefirm.policy import DEFAULT_POLICY, Policy
from samefirm.sources.store import Store
from samefirm.sources.tables import Source, open_sources

MASTER_RELATIONS = "master_relations"
SIBLING_RELATIONS = "sibling_relations"
RELATIONSHIP_DELIVERY = "relationship_delivery"

PREVIEW_ROWS = 100


def master_relations(
    spark: SparkSession,
    source: Source,
    store: Store | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Save each master's relations, propagated to every other country of its domain."""
    with QuarterPipeline.temporary(spark, source, policy) as pipeline:
        return (store or Store.open(spark)).save(
            MASTER_RELATIONS, pipeline.master_relations()
        )


def sibling_relations(
    spark: SparkSession,
    source: Source,
    store: Store | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Save the existing sibling relations per domain and country."""
    with QuarterPipeline.temporary(spark, source, policy) as pipeline:
        return (store or Store.open(spark)).save(
            SIBLING_RELATIONS, pipeline.sibling_relations()
        )


def relationship_delivery(
    spark: SparkSession,
    source: Source,
    store: Store | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish all master relations for each domain and country that is missing at least one."""
    store = store or Store.open(spark)
    with QuarterPipeline.temporary(spark, source, policy) as pipeline:
        saved_relations = pipeline.on_sibling_markets(
            lambda: store.save(MASTER_RELATIONS, pipeline.master_relations()),
            lambda: store.save(SIBLING_RELATIONS, pipeline.sibling_relations()),
        )
    return publish(
        store, RELATIONSHIP_DELIVERY, relations.relationship_delivery(*saved_relations)
    )


def relationship_delivery_top100(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Preview the first 100 rows of the relationship delivery, sorted by the delivery columns."""
    delivery = QuarterPipeline.open(spark, source, policy).relationship_delivery()
    return delivery.orderBy(*relations.DELIVERY_COLUMNS).limit(PREVIEW_ROWS)


def relation_mismatch_pairs(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each domain and country that is missing master relations, with the number missing."""
    pipeline = QuarterPipeline.open(spark, source, policy)
    return relations.find_incomplete_markets(
        pipeline.master_relations(), pipeline.sibling_relations()
    )


def relation_two_sided_diff(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the symmetric difference of the master and sibling relations."""
    pipeline = QuarterPipeline.open(spark, source, policy)
    return relations.symmetric_difference(
        pipeline.master_relations(), pipeline.sibling_relations()
    )


def relation_reciprocity_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find relations with no reciprocal edge, which should be reviewed before being propagated."""
    sources = open_sources(spark, source)
    return ownership.find_unreciprocated_relations(
        sources.company, sources.company_relation
    )


def corporate_families(spark: SparkSession, source: Source) -> DataFrame:
    """Group domains into corporate families: connected components of the parent-subsidiary graph."""
    sources = open_sources(spark, source)
    return ownership.build_corporate_families(sources.company, sources.company_relation)


def ultimate_parents(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each domain's ultimate parent and flag ownership cycles."""
    sources = open_sources(spark, source)
    return ownership.ultimate_parents(sources.company, sources.company_relation)
