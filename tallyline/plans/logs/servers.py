"""Error rate outlier detection across web servers, based on their access logs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    sqrt,
    to_date,
    try_divide,
)

from tallyline.functions.log_lines import parse_log_timestamp
from tallyline.functions.web import has_status_class
from tallyline.plans.logs.parsing import parse_lenient
from tallyline.sources.tables import read_table


def server_error_outliers(access_log: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Compare each server's daily 5xx error rate with the combined rate of all other servers.

    A single faulty server is flagged, whereas a site-wide outage raises every rate and flags none.
    ``z_score`` comes from a two-proportion z-test, and ``outlier`` is true above ``threshold``.
    Each line with a parseable timestamp and status counts once, even if it is otherwise malformed.
    """
    # Filter out unparseable lines after aggregating, so that the filter cannot repeat the parsing.
    valid_count = count_if(col("day").isNotNull() & col("is_error").isNotNull())
    day = to_date(parse_log_timestamp(col("timestamp"))).alias("day")
    daily_counts = (
        parse_lenient(access_log)
        .select("line_id", "server_name", day, has_status_class(5).alias("is_error"))
        .distinct()
        .groupBy("server_name", "day")
        .agg(valid_count.alias("requests"), count_if("is_error").alias("errors"))
        .where(col("requests") > 0)
    )

    requests = col("requests")
    errors = col("errors")
    total_requests, total_errors = (
        F.sum(count).over(Window.partitionBy("day")) for count in (requests, errors)
    )
    other_requests = total_requests - requests
    pooled_rate = total_errors / total_requests
    other_rate = try_divide(total_errors - errors, other_requests)
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * (1 / requests + try_divide(lit(1), other_requests))
    )
    return daily_counts.withColumns(
        {
            "error_rate": errors / requests,
            "other_error_rate": other_rate,
            "z_score": try_divide(errors / requests - other_rate, sqrt(variance)),
        }
    ).withColumn("outlier", coalesce(col("z_score") > threshold, lit(False)))


def query_server_error_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return server_error_outliers(read_table(spark, data_dir, "access_log"))
