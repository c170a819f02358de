"""Aggregate and reshaping expressions shared across jobs."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiter for lists stored as strings.
LIST_SEPARATOR = "|"


def collect_sorted_set(column: Column | str) -> Column:
    """Aggregate the distinct non-null values into an array in ascending order."""
    return F.sort_array(F.collect_set(column))


def join_array(items: Column | str) -> Column:
    """Join an array into a delimited string, skipping nulls."""
    return F.array_join(items, LIST_SEPARATOR)


def unique_value_or_null(column: Column | str) -> Column:
    """Aggregate to the group's only distinct non-null value, or null if it has none or several."""
    return F.when(F.min(column) == F.max(column), F.min(column))


def join_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Join the labels of all true conditions in the given order; return '' if none match."""
    return join_array(
        F.array(*[F.when(condition, label) for label, condition in conditions.items()])
    )
