"""Exact order statistics per group, without collecting a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tallyline.operators.ordered import Ordered


def add_rank_ranges(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add the range of ranks that each value occupies within its group.

    ``histogram`` has one row per key and distinct ``value_col``, with its frequency in ``count_col``.
    Rows with a null value are kept but not ranked. The result is the input to the expressions below.
    """
    non_null_count = when(col(value_col).isNotNull(), col(count_col)).otherwise(0)
    ranked = Ordered.by(histogram, keys, [value_col]).scan(
        running={"_last_place": non_null_count}, overall={"_places": non_null_count}
    )
    return ranked.rows.withColumn(
        "_first_place", col("_last_place") - non_null_count + 1
    )


def mean_rank() -> Column:
    """Return each value's rank, with ties assigned their average rank."""
    return (col("_first_place") + col("_last_place")) / 2


def _value_at_rank(value_col: str, rank: Column) -> Column:
    return F.max(
        when(rank.between(col("_first_place"), col("_last_place")), col(value_col))
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate for the smallest value with at least ``percent``% of the group at or below it."""
    return _value_at_rank(value_col, expr(f"(_places * {percent} + 99) div 100"))


def median(value_col: str) -> Column:
    """Return an aggregate for the median, averaging the two middle values when the count is even."""
    lower = _value_at_rank(value_col, expr("(_places + 1) div 2")).cast("double")
    upper = _value_at_rank(value_col, expr("_places div 2 + 1")).cast("double")
    return (lower + upper) / 2
