"""Analyze company relations as a graph of domains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samefirm.functions.values import is_live
from samefirm.operators import graph
from samefirm.operators.joins import fan_out_join, skew_join
from samefirm.operators.ordering import first_row_per_group

# Maps each relationship type to the inverse that the related company should declare.
INVERSE_RELATIONSHIPS = {
    "parent": "subsidiary",
    "subsidiary": "parent",
    "affiliate": "affiliate",
}


def _select_live_domains(company: DataFrame) -> DataFrame:
    return company.filter(is_live()).select(
        "company_id", F.col("primary_domain").alias("domain")
    )


def get_declared_relations(
    company: DataFrame, company_relation: DataFrame, *relationship_types: str
) -> DataFrame:
    """Return the relations of the given types that live companies declare to other domains."""
    edges = company_relation.select(
        "company_id",
        F.col("relationship_company_domain").alias("related_domain"),
        "relationship",
    ).filter(
        F.col("relationship").isin(*relationship_types)
        & (F.col("related_domain") != "")
    )
    live_companies = _select_live_domains(company).filter(F.col("domain") != "")
    declared = fan_out_join(live_companies.distinct(), edges.distinct(), ["company_id"])
    return declared.filter(F.col("domain") != F.col("related_domain"))


def find_unreciprocated_relations(
    company: DataFrame, company_relation: DataFrame
) -> DataFrame:
    """Find relations between domains where the related domain does not declare the inverse."""
    inverse_map = F.create_map(
        *[
            F.lit(rel_type)
            for pair in INVERSE_RELATIONSHIPS.items()
            for rel_type in pair
        ]
    )
    edges = get_declared_relations(company, company_relation, *INVERSE_RELATIONSHIPS)
    edges = edges.select("domain", "related_domain", "relationship").distinct()
    reversed_edges = edges.toDF("related_domain", "domain", "expected_relationship")
    unreciprocated = edges.withColumn(
        "expected_relationship", inverse_map[F.col("relationship")]
    ).join(reversed_edges, reversed_edges.columns, "left_anti")
    live_domains = (
        _select_live_domains(company)
        .select(F.col("domain").alias("related_domain"))
        .distinct()
    )
    flagged = skew_join(
        unreciprocated,
        live_domains.withColumn("live", F.lit(True)),
        ["related_domain"],
        "left",
    )
    return flagged.select(
        *edges.columns,
        "expected_relationship",
        F.isnotnull("live").alias("related_is_live")
    )


def build_corporate_families(
    company: DataFrame, company_relation: DataFrame
) -> DataFrame:
    """Return each parent or subsidiary domain with the name and size of its corporate family."""
    edges = get_declared_relations(company, company_relation, "parent", "subsidiary")
    components = graph.connected_components(
        edges.select("domain", "related_domain").distinct()
    )
    return components.toDF("domain", "family_domain", "family_size")


def ultimate_parents(company: DataFrame, company_relation: DataFrame) -> DataFrame:
    """Return each owned domain's most frequently declared parent and the root of its hierarchy."""
    parent_counts = (
        get_declared_relations(company, company_relation, "parent")
        .groupBy("domain", "related_domain")
        .count()
    )
    parents = first_row_per_group(
        parent_counts, ["domain"], [F.desc("count"), "related_domain"]
    )
    return graph.find_roots(parents.drop("count").toDF("node", "parent")).select(
        F.col("node").alias("domain"),
        F.col("parent").alias("parent_domain"),
        F.col("root").alias("ultimate_parent"),
        F.col("depth").cast("int"),
        F.isnull("root").alias("reaches_ring"),
    )
