"""Estimate a company's revenue, employee count and probability of being whitelisted.

Size metrics are roughly proportional to one another, so linear models in log space fit them well.
Training aggregates over all rows without sampling, so reruns produce the same model.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samefirm.functions.values import is_live, is_whitelisted
from samefirm.models import features
from samefirm.operators.joins import skew_join
from samefirm.policy import DEFAULT_POLICY, Policy
from samefirm.sources.scratch import Materializer, materialize
from samefirm.sources.tables import Sources

# Every fifth company id is held out for evaluation: it is scored but excluded from training.
HOLDOUT_MODULUS = 5
# An employee count is an outlier if its absolute log10 residual reaches this, about 32-fold.
OUTLIER_THRESHOLD = 1.5

# The ridge penalty, the largest log10 residual given full weight, and log10 of the bigint range.
_REG_PARAM = 1e-3
_HUBER_DELTA = 0.3
_MAX_EXPONENT = 19.0


def _is_holdout() -> Column:
    return F.col("company_id") % HOLDOUT_MODULUS == 0


def _fit_and_predict(df: DataFrame, train_df: DataFrame, output_col: str) -> DataFrame:
    """Fit the log10 `label` and add the predicted size, defaulting to 1 without training data.

    A second fit applies Huber weights to down-weight rows with large residuals in the first, so
    values that are off by a factor of a thousand do not skew the model.
    """
    if train_df.isEmpty():
        return df.withColumn(output_col, F.lit(1.0))
    regression = LinearRegression(
        regParam=_REG_PARAM, solver="normal", weightCol="weight"
    )
    initial_model = regression.fit(train_df.withColumn("weight", F.lit(1.0)))
    residual = F.greatest(
        F.abs(F.col("label") - F.col("prediction")), F.lit(_HUBER_DELTA)
    )
    weighted_df = initial_model.transform(train_df).withColumn(
        "weight", _HUBER_DELTA / residual
    )
    model = regression.fit(weighted_df.drop("prediction"))
    exponent = F.greatest(F.lit(0.0), F.least("prediction", F.lit(_MAX_EXPONENT)))
    return model.transform(df).withColumn(output_col, F.pow(10.0, exponent))


def _with_domain_peer_means(companies: DataFrame, markets: DataFrame) -> DataFrame:
    """Add the weighted mean sizes of the other companies on all of a company's domains.

    Holdout revenues are excluded from the means.
    """
    weights = {
        "revenue": F.when(_is_holdout(), 0.0).otherwise(F.col("revenue_weight")),
        "employees": F.col("employees_weight"),
    }
    terms = {f"{metric}_mass": weight for metric, weight in weights.items()}
    terms |= {
        f"{metric}_sum": weight * F.zeroifnull(metric)
        for metric, weight in weights.items()
    }
    company_terms = companies.withColumns(terms).select("company_id", *terms)
    domain_companies = skew_join(
        markets.select("company_id", "domain").distinct(), company_terms, ["company_id"]
    )
    domain_totals = domain_companies.groupBy("domain").agg(
        *[F.sum(term).alias(f"all_{term}") for term in terms]
    )
    peer_totals = (
        skew_join(domain_companies, domain_totals, ["domain"])
        .groupBy("company_id")
        .agg(*[F.sum(F.col(f"all_{term}") - F.col(term)).alias(term) for term in terms])
    )
    enriched = companies.join(peer_totals, "company_id", "left")
    for metric in weights:
        total_weight = F.zeroifnull(f"{metric}_mass")
        mean, weight = F.try_divide(f"{metric}_sum", total_weight), F.least(
            total_weight, F.lit(1.0)
        )
        enriched = enriched.withColumns(
            {f"peer_{metric}": mean, f"peer_{metric}_weight": weight}
        )
    return enriched.drop(*terms)


def estimate_revenues(
    sources: Sources,
    policy: Policy = DEFAULT_POLICY,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Predict each live company's `estimated_revenue` from its size, sector, country and domain."""
    live = sources.company.filter(is_live())
    companies = features.with_sector(
        features.aggregate_company_features(live), sources.company_naics
    )
    companies = features.with_person_features(
        companies, sources.person_position, policy
    )
    companies = materializer(
        companies.withColumn("label", F.when(~_is_holdout(), F.log10("known_revenue")))
    )
    numeric_cols = ["employees", "peer_revenue", "peer_employees", "persons"]
    companies = materializer(
        _with_domain_peer_means(companies, features.get_distinct_markets(live))
    )
    features_df = features.with_feature_vector(companies, numeric_cols, ["sector"])
    estimates = _fit_and_predict(
        features_df, features_df.dropna(subset=["label"]), "estimated_revenue"
    )
    return estimates.select(
        "company_id",
        "known_revenue",
        _is_holdout().alias("held_out"),
        "estimated_revenue",
    )


def evaluate_revenue_estimates(estimates: DataFrame) -> DataFrame:
    """Return one row with the holdout log10 MAE of the model and of a median baseline."""
    labelled = estimates.dropna(subset=["known_revenue"]).withColumn(
        "truth", F.log10("known_revenue")
    )
    median = (
        labelled.filter(~F.col("held_out"))
        .agg(F.percentile_approx("truth", 0.5))
        .scalar()
    )
    return (
        labelled.filter("held_out")
        .withColumn("median", median)
        .agg(
            F.count("*").alias("held_out_companies"),
            F.avg(F.abs(F.col("truth") - F.log10("estimated_revenue"))).alias(
                "model_error"
            ),
            F.avg(F.abs(F.col("truth") - F.col("median"))).alias(
                "constant_guess_error"
            ),
        )
    )


def assess_employee_counts(
    sources: Sources,
    policy: Policy = DEFAULT_POLICY,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Compare live companies' positive employee counts with predicted counts and flag outliers."""
    live = sources.company.filter(is_live())
    companies = features.with_sector(
        features.aggregate_company_features(live), sources.company_naics
    )
    companies = features.with_person_features(
        companies, sources.person_position, policy
    )
    markets = features.get_distinct_markets(live)
    companies = features.with_contact_features(
        companies, markets, sources.contact, policy
    )
    counts = live.filter(F.col("employee_count") > 0).select(
        "company_id", "employee_count"
    )
    features_df = materializer(skew_join(counts.distinct(), companies, ["company_id"]))
    numeric_cols = [
        "revenue",
        "persons",
        "senior_persons",
        "market_contacts",
        "domain_contacts",
    ]
    features_df = features.with_feature_vector(features_df, numeric_cols, ["sector"])
    features_df = features_df.withColumn("label", F.log10("employee_count"))
    deviation = F.log10(F.col("employee_count") / F.col("expected_count"))
    return _fit_and_predict(features_df, features_df, "expected_count").select(
        "company_id",
        "employee_count",
        "expected_count",
        deviation.alias("deviation"),
        (F.abs(deviation) >= OUTLIER_THRESHOLD).alias("flagged"),
    )


def score_whitelisting(
    sources: Sources,
    policy: Policy = DEFAULT_POLICY,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Predict each live company's probability of being whitelisted, returned as `score`."""
    companies = features.aggregate_company_features(
        sources.company,
        F.log10(1 + F.count_distinct("location_id")).alias("locations"),
        F.bool_or(is_live()).alias("live"),
        F.bool_or(is_whitelisted()).alias("whitelisted"),
    ).filter("live")
    companies = features.with_person_features(
        companies, sources.person_position, policy
    )
    markets = features.get_distinct_markets(sources.company)
    companies = materializer(
        features.with_contact_features(companies, markets, sources.contact, policy)
    )
    size_cols = ["employees", "revenue", "locations"]
    people_cols = ["persons", "senior_persons", "market_contacts", "domain_contacts"]
    completeness_cols = ["has_logo", "has_name"]
    features_df = features.with_feature_vector(
        companies, [*size_cols, *people_cols, *completeness_cols]
    )
    train_df = features_df.filter(~_is_holdout()).withColumn(
        "label", F.col("whitelisted").cast("double")
    )
    if train_df.isEmpty():
        scored = features_df.withColumn("score", F.lit(0.5))
    else:
        model = LogisticRegression(regParam=_REG_PARAM, family="binomial").fit(train_df)
        scored = model.transform(features_df).withColumn(
            "score", vector_to_array("probability")[1]
        )
    return scored.select(
        "company_id", "whitelisted", _is_holdout().alias("held_out"), "score"
    )


def area_under_roc(scores: DataFrame) -> float | None:
    """Return the ROC AUC on the holdout set, or None unless both classes are present."""
    holdout_df = scores.filter("held_out").withColumn(
        "label", F.col("whitelisted").cast("double")
    )
    if holdout_df.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(holdout_df)
