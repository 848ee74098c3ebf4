"""Generic column utilities and simple aggregations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, row_number, struct
from pyspark.sql.types import NumericType

from tallyline.functions.csv_fields import clean_name


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalize all column names, raising ``ValueError`` if two of them collide."""
    original_names: dict[str, str] = {}
    for header in df.columns:
        name = clean_name(header)
        if name in original_names:
            raise ValueError(
                f"columns {original_names[name]!r} and {header!r} both become {name!r}"
            )
        original_names[name] = header
    return df.toDF(*original_names)


def row_count(df: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return df.agg(count("*").alias("n_rows"))


def count_by_key(
    df: DataFrame, key: Column | str, count_alias: str, **sum_cols: str
) -> DataFrame:
    """Count rows per ``key``, including null. Each keyword maps an output alias to a column to sum."""
    totals = [F.sum(column).alias(name) for name, column in sum_cols.items()]
    return df.groupBy(key).agg(count("*").alias(count_alias), *totals)


def unpivot_report(
    report: DataFrame, report_name: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Unpivot a small report to one row per cell, so reports with different schemas fit in one table."""
    cells = []
    for field in report.schema:
        value = col(field.name)
        is_numeric = isinstance(field.dataType, NumericType)
        cells.append(
            struct(
                lit(field.name).alias("column_name"),
                (lit(None) if is_numeric else value).cast("string").alias("text_value"),
                (value if is_numeric else lit(None))
                .cast("double")
                .alias("number_value"),
            )
        )
    numbered = report.withColumn(
        "position", row_number().over(Window.orderBy(*order_by))
    )
    return numbered.select(
        lit(report_name).alias("report"), "position", inline(array(*cells))
    )
