"""Company-level model features. Size features are log10-scaled, and null where unknown."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher, HashingTF, Normalizer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samefirm.functions.aggregates import collect_sorted_set
from samefirm.functions.values import positive_or_null, revenue_units, usable_logo
from samefirm.operators import coverage
from samefirm.operators.joins import skew_join
from samefirm.policy import Policy

# Hash buckets for countries and for sectors. Bounds the vector size however dirty the text is.
CATEGORY_HASH_BUCKETS = 256
# Length of the NAICS code prefix that identifies the sector.
SECTOR_DIGITS = 2
# Soft upper bounds on plausible company size. A value at the bound gets a feature weight of 0.5.
MAX_EMPLOYEE_COUNT = 1e7
MAX_REVENUE = 1e13


def aggregate_company_features(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate size, country and completeness features per company, plus any `extra_aggs`.

    Each size feature has a `_weight` that decays smoothly from 1 to 0 for implausibly large values.
    """
    features = df.groupBy("company_id").agg(
        collect_sorted_set("company_country").alias("countries"),
        positive_or_null(F.max(revenue_units())).alias("known_revenue"),
        positive_or_null(F.max("employee_count")).alias("known_employees"),
        F.count(usable_logo()).cast("boolean").alias("has_logo"),
        F.count_if(F.trim("primary_name") != "").cast("boolean").alias("has_name"),
        *extra_aggs,
    )
    for name, upper_bound in (
        ("employees", MAX_EMPLOYEE_COUNT),
        ("revenue", MAX_REVENUE),
    ):
        value = F.col(f"known_{name}")
        weight = F.zeroifnull(upper_bound / (upper_bound + value))
        features = features.withColumns(
            {name: F.log10(value), f"{name}_weight": weight}
        )
    return features


def get_distinct_markets(df: DataFrame) -> DataFrame:
    """Return the distinct `company_id`, `domain` and `country` of rows with a non-empty domain."""
    with_domain = df.filter(F.col("primary_domain") != "")
    markets = with_domain.select(
        "company_id", "primary_domain", "company_country"
    ).distinct()
    return markets.toDF("company_id", *coverage.MARKET_KEYS)


def _log_count(count_col: str) -> Column:
    return F.log10(1 + F.zeroifnull(count_col))


def with_sector(companies: DataFrame, company_naics: DataFrame) -> DataFrame:
    """Add `sector`, the most frequent sector among the company's distinct NAICS codes."""
    codes = company_naics.filter(F.length("naics") >= SECTOR_DIGITS).distinct()
    sector = F.mode(F.substring("naics", 1, SECTOR_DIGITS), deterministic=True)
    sectors = codes.groupBy("company_id").agg(sector.alias("sector"))
    return companies.join(sectors, "company_id", "left")


def with_person_features(
    companies: DataFrame, person_position: DataFrame, policy: Policy
) -> DataFrame:
    """Add the log-scaled counts `persons` and `senior_persons`."""
    with_counts = companies.join(
        coverage.person_counts(person_position, policy), "company_id", "left"
    )
    log_counts = {
        "persons": _log_count("mvc"),
        "senior_persons": _log_count("mvc_mgr_plus"),
    }
    return with_counts.withColumns(log_counts).select(*companies.columns, *log_counts)


def with_contact_features(
    companies: DataFrame, markets: DataFrame, contact: DataFrame, policy: Policy
) -> DataFrame:
    """Add log-scaled `market_contacts` and `domain_contacts` totals across a company's `markets`."""
    market_totals = coverage.market_contacts(coverage.valid_contacts(contact, policy))
    domain_totals = market_totals.groupBy("domain").agg(
        F.sum("contacts").alias("on_domain")
    )
    contact_sum = F.sum("contacts").alias("contacts")
    by_company_domain = skew_join(
        markets, market_totals, coverage.MARKET_KEYS, "left"
    ).groupBy("company_id", "domain")
    company_totals = (
        skew_join(by_company_domain.agg(contact_sum), domain_totals, ["domain"])
        .groupBy("company_id")
        .agg(contact_sum, F.sum("on_domain").alias("on_domain"))
    )
    log_counts = {
        "market_contacts": _log_count("contacts"),
        "domain_contacts": _log_count("on_domain"),
    }
    with_counts = companies.join(company_totals, "company_id", "left")
    return with_counts.withColumns(log_counts).select(*companies.columns, *log_counts)


def with_feature_vector(
    companies: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a `features` vector for a linear model, with L1-normalised country indicators.

    Each numeric feature is scaled by its `_weight`, if any, and gets a missing indicator equal to
    1 - weight, so a missing value has weight 0. List the most predictive feature first: the others
    get an interaction term with its missing indicator, so they can act as proxies when it is absent.
    """
    numeric_features = {}
    for name in numeric_cols:
        is_weighted = f"{name}_weight" in companies.columns
        weight = (
            F.col(f"{name}_weight") if is_weighted else F.isnotnull(name).cast("double")
        )
        numeric_features[f"{name}_value"] = weight * F.zeroifnull(
            F.col(name).cast("double")
        )
        numeric_features[f"{name}_missing"] = 1 - weight
    for name in numeric_cols[1:]:
        numeric_features[f"{name}_standing_in"] = (
            numeric_features[f"{name}_value"]
            * numeric_features[f"{numeric_cols[0]}_missing"]
        )
    stages = [
        HashingTF(
            inputCol="countries",
            outputCol="present_in",
            numFeatures=CATEGORY_HASH_BUCKETS,
        ),
        Normalizer(inputCol="present_in", outputCol="places", p=1.0),
        *[
            FeatureHasher(
                inputCols=[name],
                outputCol=f"{name}_kind",
                numFeatures=CATEGORY_HASH_BUCKETS,
            )
            for name in categorical_cols
        ],
    ]
    input_cols = [*numeric_features, *[stage.getOutputCol() for stage in stages[1:]]]
    pipeline = PipelineModel(
        [*stages, VectorAssembler(inputCols=input_cols, outputCol="features")]
    )
    return pipeline.transform(companies.withColumns(numeric_features)).select(
        *companies.columns, "features"
    )
