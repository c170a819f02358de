"""Compare the company relations of masters and their siblings by market.

Each country of a domain should list every relation of the domain's masters, recorded for that
country. The comparison is at market grain, so it does not matter which sibling has an edge.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samefirm.operators.joins import fan_out_join, semi_join, bloom_prefilter, skew_join
from samefirm.operators.propagation import (
    MASTER_GROUP_KEYS,
    alias_master_columns,
    siblings,
)

# Label for relation corrections when they are reported alongside attribute corrections.
RELATIONSHIP = "relationship"

MARKET_KEYS = ("domain", "countryCode")
EDGE_COLUMNS = ("relationship_company_domain", "relationship", "relationship_country")
DELIVERY_COLUMNS = (*MARKET_KEYS, *EDGE_COLUMNS)


def sibling_markets(company: DataFrame, master: DataFrame) -> DataFrame:
    """Return the distinct combinations of company, market and master group in `siblings`."""
    return (
        siblings(company, master)
        .select("company_id", "company_country", *MASTER_GROUP_KEYS)
        .distinct()
    )


def _alias_edge_columns(edges: DataFrame, prefix: str) -> DataFrame:
    aliased_cols = [
        F.col(column).alias(f"{prefix}_{column}") for column in EDGE_COLUMNS
    ]
    return edges.select("primary_domain", "company_country", *aliased_cols).distinct()


def master_relations(
    master: DataFrame, markets: DataFrame, company_relation: DataFrame
) -> DataFrame:
    """Return the expected edges of `sibling_markets`: master edges with the sibling's country."""
    sibling_countries = markets.groupBy(*MASTER_GROUP_KEYS).agg(
        F.collect_set("company_country").alias("countries")
    )
    master_keys = alias_master_columns(master).select(
        F.col("master_company_id").alias("company_id"), *MASTER_GROUP_KEYS
    )
    master_edges = bloom_prefilter(company_relation, master_keys, ["company_id"])
    master_edges = master_edges.drop("relationship_country").distinct()
    group_edges = fan_out_join(
        master_edges, master_keys.distinct(), ["company_id"]
    ).drop("company_id")
    edges = skew_join(group_edges.distinct(), sibling_countries, MASTER_GROUP_KEYS)
    edges = edges.withColumn("company_country", F.explode("countries"))
    return _alias_edge_columns(
        edges.withColumn("relationship_country", F.col("company_country")), "master"
    )


def sibling_relations(markets: DataFrame, company_relation: DataFrame) -> DataFrame:
    """Return the existing edges of `sibling_markets`, with their recorded country."""
    sibling_edges = bloom_prefilter(
        company_relation, markets, ["company_id"]
    ).distinct()
    return _alias_edge_columns(
        fan_out_join(sibling_edges, markets, ["company_id"]), "child"
    )


def _join_relations(expected: DataFrame, present: DataFrame, how: str) -> DataFrame:
    """Join expected and existing edges. Both sides are distinct, so the join cannot be skewed."""
    expected = expected.toDF(*DELIVERY_COLUMNS).withColumn("expected", F.lit(True))
    present = present.toDF(*DELIVERY_COLUMNS).withColumn("present", F.lit(True))
    return expected.join(present, list(DELIVERY_COLUMNS), how)


def find_incomplete_markets(expected: DataFrame, present: DataFrame) -> DataFrame:
    """Find markets with a non-empty country that are missing an expected edge.

    An edge that contains a null always counts as missing.
    """
    return (
        _join_relations(expected, present, "left")
        .filter(F.col("countryCode") != "")
        .groupBy(*MARKET_KEYS)
        .agg(
            F.count("*").alias("expected_edges"),
            F.count_if(F.col("present").isNull()).alias("missing_edges"),
        )
        .filter(F.col("missing_edges") > 0)
    )


def relationship_delivery(expected: DataFrame, present: DataFrame) -> DataFrame:
    """Return all expected edges of each incomplete market, so it can be corrected as a whole."""
    return semi_join(
        expected.toDF(*DELIVERY_COLUMNS),
        find_incomplete_markets(expected, present),
        MARKET_KEYS,
    )


def symmetric_difference(expected: DataFrame, present: DataFrame) -> DataFrame:
    """Return the edges found on only one `side`: 'master_only' or 'sibling_only'."""
    side = F.when(F.isnull("present"), "master_only").when(
        F.isnull("expected"), "sibling_only"
    )
    joined = _join_relations(expected, present, "full")
    return joined.select(*DELIVERY_COLUMNS, side.alias("side")).dropna(subset=["side"])
