"""Baseline statistics for the large tables, computed from mergeable sketches and counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samefirm.functions.values import is_live, revenue_units

# A sketch retains the 2**13 smallest hashes. It is exact up to that count, with 1.1% error above it.
SKETCH_SIZE_LOG2 = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_distinct_contacts(contacts: DataFrame) -> DataFrame:
    """Estimate the distinct count of `valid_contacts` per market, domain and country, and overall.

    Contacts are scanned once; coarser grains are unions of the per-market theta sketches.
    """
    sketches = (
        contacts.dropna(subset=["domain"])
        .groupBy("domain", "country")
        .agg(F.theta_sketch_agg("contactid", SKETCH_SIZE_LOG2).alias("sketch"))
    )
    estimates = sketches.cube("domain", "country").agg(
        F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_SIZE_LOG2)).alias(
            "contacts"
        )
    )
    grain = (
        F.when(F.isnotnull("domain") & F.isnotnull("country"), "market")
        .when(F.isnotnull("domain"), "domain")
        .when(F.isnotnull("country"), "country")
        .otherwise("all")
    )
    return estimates.select(grain.alias("grain"), "*")


def estimate_size_quantiles(company: DataFrame) -> DataFrame:
    """Estimate per-country quantiles of live companies' positive employee counts and revenues."""
    id_cols = ["company_id", "company_country"]
    sizes = (
        company.filter(is_live())
        .select(*id_cols, "employee_count", revenue_units().alias("revenue"))
        .unpivot(id_cols, ["employee_count", "revenue"], "measure", "value")
        .filter(F.col("value") > 0)
        .distinct()
    )
    estimates = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return sizes.groupBy("company_country", "measure").agg(
        F.count("*").alias("n"),
        *[estimates[i].alias(name) for i, name in enumerate(QUANTILES)]
    )


def find_heavy_hitter_domains(contact: DataFrame, share_denominator: int) -> DataFrame:
    """Find domains with at least 1 / `share_denominator` of the contact rows that have a domain.

    Counts are exact. Partial aggregation leaves one row per domain and task before the shuffle,
    and the final aggregation is distributed. Frequency sketches would need a single-task merge.
    """
    with_domain = contact.filter(F.isnotnull("domain"))
    counts = with_domain.groupBy("domain").agg(F.count("*").alias("estimated_rows"))
    with_total = counts.withColumn(
        "total_rows", counts.agg(F.sum("estimated_rows")).scalar()
    )
    return with_total.filter(
        F.col("estimated_rows") * share_denominator >= F.col("total_rows")
    )
