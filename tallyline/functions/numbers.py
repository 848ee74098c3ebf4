"""Numeric expressions that return the same result with ANSI mode on or off."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    covar_pop,
    lit,
    stddev_pop,
    trim,
    try_divide,
    when,
)


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces. Return null on invalid input or overflow."""
    return when(text.rlike(r"^ *[+-]?[0-9]+ *\z"), trim(text).try_cast(data_type))


def rounded_mean(column: str, scale: int = 2) -> Column:
    """Return the mean of a group's non-null values, rounded half away from zero.

    Uses decimal division because a double cannot distinguish 1.005 from the value just below it.
    """
    total = F.sum(column).cast("decimal(23, 4)")
    count = F.count(column).cast("decimal(15, 0)")
    return F.round(try_divide(total, count), scale).cast("double")


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return a group's weighted mean over rows with a non-null ``value`` and a positive ``weight``."""
    valid_weight = when(value.isNotNull() & (weight > 0), weight.cast("double"))
    return try_divide(F.sum(value * valid_weight), F.sum(valid_weight))


def correlation(x_column: str, y_column: str) -> Column:
    """Return a group's Pearson correlation, or null if either column is constant. Assumes no null inputs."""
    return try_divide(
        covar_pop(x_column, y_column), stddev_pop(x_column) * stddev_pop(y_column)
    )


def row_mean(*columns: Column) -> Column:
    """Return the row-wise mean of the columns, or null if any of them is null."""
    return sum((column.cast("double") for column in columns), lit(0.0)) / len(columns)


def bucket_label(
    value: Column,
    edges: Sequence[float],
    labels: Sequence[str],
    null_label: str | None = None,
) -> Column:
    """Return the label of the bucket containing ``value``. Buckets include their lower edge only.

    Null values map to ``null_label``, which defaults to the last label.
    """
    if len(labels) != len(edges) + 1 or list(edges) != sorted(edges):
        raise ValueError(
            "edges must ascend, and there must be one more label than edges"
        )
    label_expr = when(value.isNull(), labels[-1] if null_label is None else null_label)
    for edge, label in zip(edges, labels):
        label_expr = label_expr.when(value < edge, label)
    return label_expr.otherwise(labels[-1])


def descending_sort_key(value: Column) -> Column:
    """Return a key that reverses the sort order of an integer column. Unlike negation, this cannot overflow."""
    return bitwise_not(value)
