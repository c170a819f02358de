"""Jobs that propagate a single attribute from masters to their siblings.

A `*_qa` job saves the review table, which records the master and rule for each correction. A
`*_delivery` job saves the delivery and writes it as an ingestion file, ordered by domain.
"""

from pyspark.sql import DataFrame, SparkSession

from samefirm.operators import propagation
from samefirm.operators.attributes import (
    EMPLOYEE_COUNT,
    LOGO,
    NAICS,
    REVENUE,
    Attribute,
)
from samefirm.plans.outputs import export_delimited, publish
from samefirm.plans.quarter import QuarterPipeline
from samefirm.policy import DEFAULT_POLICY, Policy
from samefirm.sources.delimited import read_delimited
from samefirm.sources.store import IncompleteOutputError, Store
from samefirm.sources.tables import Source


def _publish_delivery(
    attribute: Attribute,
    spark: SparkSession,
    source: Source,
    store: Store | None,
    policy: Policy,
) -> DataFrame:
    with QuarterPipeline.temporary(spark, source, policy) as quarter:
        delivery = propagation.delivery(*quarter.records([attribute]), attribute)
        return publish(store or Store.open(spark), attribute.delivery_table, delivery)


def _save_review_table(
    attribute: Attribute,
    spark: SparkSession,
    source: Source,
    store: Store | None,
    policy: Policy,
) -> DataFrame:
    with QuarterPipeline.temporary(spark, source, policy) as quarter:
        review = propagation.review_table(
            quarter.corrections_for_review([attribute]), attribute
        )
        return (store or Store.open(spark)).save(attribute.review_table, review)


def employee_count_delivery(
    spark: SparkSession,
    source: Source,
    store: Store | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish employee-count corrections, repeating a row for each company pair that produces it."""
    return _publish_delivery(EMPLOYEE_COUNT, spark, source, store, policy)


def employee_count_qa(
    spark: SparkSession,
    source: Source,
    store: Store | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Save the review table for employee-count corrections."""
    return _save_review_table(EMPLOYEE_COUNT, spark, source, store, policy)


def revenue_delivery(
    spark: SparkSession,
    source: Source,
    store: Store | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish revenue corrections, converted from millions to units."""
    return _publish_delivery(REVENUE, spark, source, store, policy)


def revenue_qa(
    spark: SparkSession,
    source: Source,
    store: Store | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Save the review table for revenue corrections."""
    return _save_review_table(REVENUE, spark, source, store, policy)


def logo_delivery(
    spark: SparkSession,
    source: Source,
    store: Store | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish logo corrections, excluding stock images."""
    return _publish_delivery(LOGO, spark, source, store, policy)


def logo_qa(
    spark: SparkSession,
    source: Source,
    store: Store | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Save the review table for logo corrections."""
    return _save_review_table(LOGO, spark, source, store, policy)


def naics_delivery(
    spark: SparkSession,
    source: Source,
    store: Store | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish industry-code corrections as lists of the masters' codes."""
    return _publish_delivery(NAICS, spark, source, store, policy)


def naics_qa(
    spark: SparkSession,
    source: Source,
    store: Store | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Save the review table for industry-code corrections."""
    return _save_review_table(NAICS, spark, source, store, policy)


def ingestion_file_export(
    spark: SparkSession,
    source: Source,
    store: Store | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write the employee-count ingestion file from the saved review table and read it back."""
    store = store or Store.open(spark)
    review = employee_count_qa(spark, source, store, policy)
    records = propagation.delivery_from_review(review, EMPLOYEE_COUNT)
    path = export_delimited(store, EMPLOYEE_COUNT.delivery_table, records)
    exported = read_delimited(spark, path, records.schema)
    expected_count = review.count()
    actual_count = exported.count()
    if actual_count != expected_count:
        raise IncompleteOutputError(
            f"{path} holds {actual_count} records instead of {expected_count}"
        )
    return exported
