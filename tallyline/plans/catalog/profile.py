"""Column profiling for the catalogue, to check data quality before relying on any analysis."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    lit,
    min_by,
    sqrt,
    struct,
    try_divide,
    when,
)

from tallyline.operators.lineage import checkpoint
from tallyline.operators.quantiles import percentile, add_rank_ranges
from tallyline.sources.tables import read_table

_EXACT_DECIMAL_TYPE = "decimal(38, 0)"


def _value_counts(df: DataFrame) -> DataFrame:
    """Count occurrences of each ``text`` or ``number`` value per column, in a single pass."""

    def build_cell(name: str, dtype: str) -> Column:
        text, number = (
            (col(name), lit(None)) if dtype == "string" else (lit(None), col(name))
        )
        return struct(
            lit(name).alias("column_name"),
            text.cast("string").alias("text"),
            number.cast("bigint").alias("number"),
        )

    cells = df.select(
        inline(array(*(build_cell(name, dtype) for name, dtype in df.dtypes)))
    )
    return checkpoint(cells.groupBy(*cells.columns).count())


def _compute_numeric_stats(value_counts: DataFrame) -> DataFrame:
    """Compute each column's min, max, exact quartiles, mean, standard deviation and outlier count."""
    number, count = col("number"), col("count")
    column_stats = checkpoint(
        add_rank_ranges(value_counts, ["column_name"], "number", "count")
        .groupBy("column_name")
        .agg(
            F.min(number).alias("min_value"),
            *(
                percentile("number", pct).alias(name)
                for name, pct in (("q1", 25), ("median", 50), ("q3", 75))
            ),
            F.max(number).alias("max_value"),
            (
                F.sum(number.cast(_EXACT_DECIMAL_TYPE) * count).cast("double")
                / F.sum(count)
            ).alias("mean"),
        )
    )
    value, q1, q3 = (
        col(name).cast(_EXACT_DECIMAL_TYPE) for name in ("number", "q1", "q3")
    )
    is_outlier = 2 * greatest(q1 - value, value - q3) > 3 * (q3 - q1)
    # Subtract the median in exact arithmetic to preserve small differences between very large values.
    deviation = (value - col("median")).cast("double")
    sum_of_squares = F.sum(deviation * deviation * count) - F.sum(
        deviation * count
    ) ** 2 / F.sum(count)
    # The broadcast side has only one row per column.
    return (
        value_counts.join(broadcast(column_stats), "column_name")
        .groupBy(*column_stats.columns)
        .agg(
            sqrt(try_divide(sum_of_squares, F.sum(count) - 1)).alias("stddev"),
            F.sum(when(is_outlier, count).otherwise(0)).alias("outliers"),
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per string or integer column, with its null count, cardinality, mode and distribution.

    All statistics are exact. Ties for ``top_value`` resolve to the lowest value. An outlier lies
    more than 1.5 times the interquartile range (IQR) below Q1 or above Q3.
    """
    value_counts = _value_counts(df)
    count = col("count")
    value_str = coalesce("text", col("number").cast("string"))
    non_null_count = when(value_str.isNotNull(), count)
    # Include every column even when the input is empty.
    column_names = df.sparkSession.range(1).select(
        explode(lit(df.columns)).alias("column_name")
    )
    frequency_stats = (
        value_counts.unionByName(
            column_names.withColumn("count", lit(0)), allowMissingColumns=True
        )
        .groupBy("column_name")
        .agg(
            F.sum(when(value_str.isNull(), count)).alias("missing"),
            coalesce(F.sum(non_null_count), lit(0)).alias("filled"),
            F.count(value_str).alias("distinct_values"),
            min_by(
                value_str, when(value_str.isNotNull(), struct(-count, "number", "text"))
            ).alias("top_value"),
            coalesce(F.max(non_null_count), lit(0)).alias("top_count"),
        )
    )
    return frequency_stats.join(
        _compute_numeric_stats(
            value_counts.where(col("number").isNotNull()).drop("text")
        ),
        "column_name",
        "left",
    )


def query_track_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_columns(read_table(spark, data_dir, "tracks").drop("track_id"))
