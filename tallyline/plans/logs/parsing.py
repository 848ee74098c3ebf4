"""Parsers that convert raw log lines into request records.

The parsers take a ``value`` column, replace it with the request's fields and pass all other
columns through. They are plain projections, so they also work on streaming DataFrames.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, get, size, when

from tallyline.functions.log_lines import (
    COMMON_LOG_PATTERN,
    FIELDS,
    LENIENT_LINE_PATTERN,
    LINE_PATTERN,
    parse_log_timestamp,
    extract_field,
    split_line,
    cast_field,
)
from tallyline.functions.text import is_blank
from tallyline.sources.tables import read_table

REQUEST_SCHEMA = (
    "ip string, timestamp timestamp_ntz, method string, url string, status int, bytes bigint, "
    "referer string, user_agent string"
)


def parse_lenient(lines: DataFrame) -> DataFrame:
    """Return one row per line with any fields that can be extracted; ``timestamp`` remains a string.

    Each field is extracted independently, and only if used downstream. Missing strings are empty
    and missing numbers are null. A size of ``-`` also leaves the referer and user agent empty.
    """
    fields = {name: extract_field(col("value"), name) for name in FIELDS}
    return lines.withColumns(fields).drop("value")


def validate_lines(lines: DataFrame, pattern: str = LINE_PATTERN) -> DataFrame:
    """Add typed fields for well-formed lines and a rejection ``reason`` for malformed lines.

    The reason is ``blank``, ``bad_layout`` or ``bad_time``. The ``value`` column is preserved.
    """
    # Exploding a single-element array blocks predicate pushdown to the raw line, which would
    # repeat the regex match and the timestamp parsing.
    tokenised = lines.withColumn(
        "_texts", explode(array(split_line(col("value"), pattern)))
    )
    matches_pattern = size("_texts") == len(FIELDS)
    fields = {
        name: cast_field(name, when(matches_pattern, get("_texts", index)))
        for index, name in enumerate(FIELDS)
    }
    with_timestamp = tokenised.withColumn(
        "_time", explode(array(parse_log_timestamp(fields["timestamp"])))
    )
    reason = (
        when(col("_time").isNotNull(), None)
        .when(matches_pattern, "bad_time")
        .when(is_blank(col("value")), "blank")
        .otherwise("bad_layout")
    )
    validated = with_timestamp.withColumns(
        fields | {"timestamp": col("_time"), "reason": reason}
    )
    return validated.drop("_texts", "_time")


def parse_strict(lines: DataFrame) -> DataFrame:
    """Parse only well-formed lines, converting ``timestamp`` to UTC.

    Lines with a size of ``-``, without a referer and user agent, or with an invalid date are dropped.
    """
    return (
        validate_lines(lines)
        .where(col("timestamp").isNotNull())
        .drop("value", "reason")
    )


def parse_tolerant(lines: DataFrame) -> DataFrame:
    """Parse like :func:`parse_strict`, but accept any combination of three harmless format variations.

    A line may be indented. Its size may be ``-``, which gives null ``bytes``. It may end after the size,
    as in the Common Log Format, which gives a null ``referer`` and ``user_agent``.
    """
    is_combined_format = ~col("value").rlike(COMMON_LOG_PATTERN)
    valid_lines = validate_lines(lines, LENIENT_LINE_PATTERN).where(
        col("timestamp").isNotNull()
    )
    optional_fields = {
        name: when(is_combined_format, col(name)) for name in ("referer", "user_agent")
    }
    return valid_lines.withColumns(optional_fields).drop("value", "reason")


def query_log_parse_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lenient(
        read_table(spark, data_dir, "access_log").select("line_id", "value")
    )


def query_log_parse_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_strict(
        read_table(spark, data_dir, "access_log").select("line_id", "value")
    )
