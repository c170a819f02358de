"""Find likely duplicate companies and domains by fuzzy name matching.

Each distinct name is matched once, however many records share it, and only the matches are expanded
back into record pairs.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samefirm.functions.text import alphanumeric_name, tidy_name
from samefirm.functions.values import is_live
from samefirm.operators import similarity
from samefirm.operators.joins import fan_out_join, semi_join
from samefirm.operators.ordering import first_row_per_group
from samefirm.sources.scratch import materialize


def _find_exact_matches(records: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return a self-match for each `text` shared by multiple records in a group."""
    duplicates = records.groupBy(*group_keys, "text").count().filter(F.col("count") > 1)
    return duplicates.select(
        *group_keys, F.col("text").alias("text_a"), F.col("text").alias("text_b")
    )


def _expand_matches_to_key_pairs(
    matches: DataFrame, records: DataFrame, group_keys: Sequence[str], key: str
) -> DataFrame:
    """Expand text matches into pairs of record keys, ordered so that `<key>_a` < `<key>_b`."""
    for side in "ab":
        side_records = records.withColumnsRenamed({"text": f"text_{side}", key: side})
        matches = fan_out_join(matches, side_records, [*group_keys, f"text_{side}"])
    is_exact_match = F.col("text_a") == F.col("text_b")
    is_valid_pair = F.when(is_exact_match, F.col("a") < F.col("b")).otherwise(
        F.col("a") != F.col("b")
    )
    return matches.filter(is_valid_pair).withColumns(
        {f"{key}_a": F.least("a", "b"), f"{key}_b": F.greatest("a", "b")}
    )


def find_near_duplicates(company: DataFrame, max_edits: int) -> DataFrame:
    """Return all live company pairs in the same domain and country with names within `max_edits`."""
    market_keys = ["primary_domain", "company_country"]
    company_names = (
        company.filter(
            is_live() & (F.col("primary_domain") != "") & F.isnotnull("company_country")
        )
        .select(*market_keys, "company_id", tidy_name("primary_name").alias("text"))
        .filter(F.col("text") != "")
        .distinct()
    )
    shared_markets = (
        company_names.groupBy(*market_keys).count().filter(F.col("count") > 1)
    )
    records = materialize(semi_join(company_names, shared_markets, market_keys))
    fuzzy_matches = similarity.edit_distance_self_join(
        records.drop("company_id").distinct(), market_keys, max_edits
    )
    exact_matches = _find_exact_matches(records, market_keys).withColumn(
        "distance", F.lit(0)
    )
    return (
        _expand_matches_to_key_pairs(
            fuzzy_matches.unionByName(exact_matches), records, market_keys, "company_id"
        )
        .groupBy(*market_keys, "company_id_a", "company_id_b")
        .agg(F.min("distance").alias("distance"))
    )


def find_similarly_named_domains(company: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all domain pairs whose company names meet the trigram similarity `threshold`.

    Each domain is represented by its first named live company, ordered by id and then name.
    """
    named_companies = company.filter(
        is_live() & (F.col("primary_domain") != "") & F.isnotnull("primary_name")
    )
    records = materialize(
        first_row_per_group(
            named_companies, ["primary_domain"], ["company_id", "primary_name"]
        )
        .select("primary_domain", alphanumeric_name("primary_name"))
        .toDF("domain", "text")
        .filter(F.length("text") >= 3)
    )
    fuzzy_matches = similarity.trigram_similarity_self_join(
        records.select("text").distinct(), threshold
    )
    exact_matches = _find_exact_matches(records, []).withColumn(
        "similarity", F.lit(1.0)
    )
    pairs = _expand_matches_to_key_pairs(
        fuzzy_matches.unionByName(exact_matches), records, [], "domain"
    )
    return pairs.select("domain_a", "domain_b", "similarity")
