"""Aggregate each company's industry codes into a single comparable list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samefirm.functions.aggregates import join_array, collect_sorted_set
from samefirm.functions.text import quoted
from samefirm.operators.joins import skew_join


def code_sets(company_naics: DataFrame) -> DataFrame:
    """Collect the sorted, distinct `codes` of each company that has code rows.

    The arrays stay small because a classification has few codes.
    """
    return company_naics.groupBy("company_id").agg(
        collect_sorted_set("naics").alias("codes")
    )


def non_blank_code_sets(company_naics: DataFrame) -> DataFrame:
    """Return `code_sets` with blank codes removed."""
    return code_sets(company_naics).withColumn("codes", F.array_remove("codes", ""))


def code_lists(sets: DataFrame, *, strip_blank: bool) -> DataFrame:
    """Format each array from `code_sets` as a delimited `naics` string, or '' if no codes remain."""
    codes = F.array_remove("codes", "") if strip_blank else F.col("codes")
    return sets.select("company_id", join_array(codes).alias("naics"))


def fill_code_lists(df: DataFrame, sets: DataFrame, *, strip_blank: bool) -> DataFrame:
    """Fill null `naics` values from `sets`, first adding the nullable column if it is missing."""
    if "naics" not in df.columns:
        df = df.withColumn("naics", F.lit(None).cast("string"))
    naics_lookup = code_lists(sets, strip_blank=strip_blank).withColumnRenamed(
        "naics", "_listed"
    )
    joined = skew_join(df, naics_lookup, ["company_id"], "left")
    filled = joined.withColumn("naics", F.coalesce("naics", "_listed"))
    return filled.select(*map(quoted, df.columns))


def code_changes(pairs: DataFrame, company_naics: DataFrame) -> DataFrame:
    """Diff the codes of each `company_id` against its `master_company_id` and classify the change."""
    sets = non_blank_code_sets(company_naics)
    joined = skew_join(pairs, sets.toDF("company_id", "held"), ["company_id"], "left")
    master_sets = sets.toDF("master_company_id", "offered")
    joined = skew_join(joined, master_sets, ["master_company_id"], "left")
    current, proposed = (F.coalesce(codes, F.array()) for codes in ("held", "offered"))
    added = F.array_except(proposed, current)
    removed = F.array_except(current, proposed)
    change_type = (
        F.when(current == proposed, "spurious")
        .when(F.size(current) == 0, "fill")
        .when(F.size(removed) == 0, "extend")
        .when(F.size(added) == 0, "shrink")
        .when(F.arrays_overlap(current, proposed), "overlap")
        .otherwise("replace")
    )
    return joined.select(
        "company_id",
        "master_company_id",
        join_array(added).alias("added_codes"),
        join_array(removed).alias("removed_codes"),
        change_type.alias("kind"),
    )
