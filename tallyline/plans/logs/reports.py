"""The five standard traffic reports, computed individually or together in a single pass over the log.

They accept the output of either parser. Values are compared verbatim, and null and empty values
form separate groups.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    element_at,
    hour,
    inline,
    lit,
    row_number,
    split,
    struct,
    when,
)

from tallyline.functions.log_lines import parse_log_timestamp
from tallyline.functions.times import to_local_time
from tallyline.operators.lineage import checkpoint
from tallyline.operators.ranking import (
    build_descending_order,
    get_top_k_per_group,
    get_top_k,
)
from tallyline.operators.summaries import count_by_key, row_count
from tallyline.plans.logs.parsing import parse_lenient, query_log_parse_lenient
from tallyline.sources.files import Paths, export_reports, read_lines
from tallyline.sources.tables import read_table
from tallyline.sources.workspace import scratch_path

logger = logging.getLogger(__name__)

TOP_N = 10
FOLDER_PREFIX = "log_analysis_"


@dataclass(frozen=True)
class ReportLayout:
    """Export settings for a report."""

    key: str
    key_type: str
    count_name: str
    top_only: bool = False
    with_bytes: bool = False
    in_key_order: bool = False


# The published report names and their CSV columns.
REPORT_LAYOUTS = {
    "http_methods_distribution": ReportLayout("method", "string", "count"),
    "response_code_distribution": ReportLayout("status", "int", "count"),
    "top_10_ip_addresses": ReportLayout(
        "ip", "string", "requests", top_only=True, with_bytes=True
    ),
    "hourly_traffic_pattern": ReportLayout(
        "hour", "int", "requests", in_key_order=True
    ),
    "top_10_accessed_urls": ReportLayout("url", "string", "hits", top_only=True),
}


def method_distribution(requests: DataFrame) -> DataFrame:
    """Count requests per HTTP method, most frequent first."""
    return count_by_key(requests, "method", "count").orderBy(
        *build_descending_order("count", ["method"])
    )


def status_distribution(requests: DataFrame) -> DataFrame:
    """Count requests per status code, most frequent first."""
    return count_by_key(requests, "status", "count").orderBy(
        *build_descending_order("count", ["status"])
    )


def top_ips(requests: DataFrame, k: int = TOP_N) -> DataFrame:
    """Return the top ``k`` IP addresses by request count, with the total bytes sent to each."""
    return get_top_k(
        count_by_key(requests, "ip", "requests", total_bytes="bytes"), "requests", k
    )


def top_urls(requests: DataFrame, k: int = TOP_N) -> DataFrame:
    """Return the ``k`` most requested URLs, including query strings."""
    return get_top_k(count_by_key(requests, "url", "hits"), "hits", k)


def hourly_traffic(requests: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Count requests per hour of day in ``timezone`` across all dates; unparseable times get a null hour."""
    return count_by_key(_with_hour(requests, timezone), "hour", "requests").orderBy(
        "hour"
    )


def _with_hour(requests: DataFrame, timezone: str) -> DataFrame:
    timestamp = col("timestamp")
    if dict(requests.dtypes)["timestamp"] == "string":
        timestamp = parse_log_timestamp(timestamp)
    return requests.withColumn("hour", hour(to_local_time(timestamp, timezone)))


def aggregate_reports(requests: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Compute ``requests`` and ``total_bytes`` per ``report`` and ``item`` in a single aggregation."""
    entries = [
        struct(
            lit(name).alias("report"),
            col(layout.key).cast("string").alias("item"),
            (col("bytes") if layout.with_bytes else lit(None))
            .cast("bigint")
            .alias("bytes"),
        )
        for name, layout in REPORT_LAYOUTS.items()
    ]
    return (
        _with_hour(requests, timezone)
        .select(inline(array(*entries)))
        .groupBy("report", "item")
        .agg(count("*").alias("requests"), F.sum("bytes").alias("total_bytes"))
    )


def _report_layout_matches(attribute: str, value: object = True) -> Column:
    names = [
        name
        for name, layout in REPORT_LAYOUTS.items()
        if getattr(layout, attribute) == value
    ]
    return col("report").isin(names)


def rank_reports(aggregates: DataFrame) -> DataFrame:
    """Add ``position`` to the output of :func:`aggregate_reports` and truncate the top-N reports."""
    order = [
        when(~_report_layout_matches("in_key_order"), col("requests")).desc(),
        when(_report_layout_matches("key_type", "int"), col("item").try_cast("int")),
        col("item"),
    ]
    # In reports without a top-N limit, each item forms its own group, so no rows are dropped.
    rank_group = when(~_report_layout_matches("top_only"), col("item"))
    top_rows = get_top_k_per_group(
        aggregates.withColumn("_contest", rank_group),
        ["report", "_contest"],
        order,
        TOP_N,
    )
    position = row_number().over(Window.partitionBy("report").orderBy(*order))
    return top_rows.select(
        "report", position.alias("position"), "item", "requests", "total_bytes"
    )


def split_reports(ranked: DataFrame) -> dict[str, DataFrame]:
    """Split the output of :func:`rank_reports` into five DataFrames, each with its own schema."""
    return {
        name: ranked.where(col("report") == name)
        .coalesce(1)
        .sortWithinPartitions("position")
        .select(
            col("item").cast(layout.key_type).alias(layout.key),
            col("requests").alias(layout.count_name),
            *(["total_bytes"] if layout.with_bytes else []),
        )
        for name, layout in REPORT_LAYOUTS.items()
    }


def export_log_reports(ranked: DataFrame, output_dir: str) -> dict[str, str]:
    """Overwrite the five ``log_analysis_*`` CSV folders in ``output_dir``."""
    return export_reports(split_reports(ranked), output_dir, FOLDER_PREFIX)


def run_log_report(
    spark: SparkSession, log_paths: Paths, output_dir: str, timezone: str = "UTC"
) -> DataFrame:
    """Read raw log files once, export the five reports and return them as one DataFrame."""
    requests = parse_lenient(read_lines(spark, log_paths))
    ranked = checkpoint(rank_reports(aggregate_reports(requests, timezone)))
    hourly_counts = ranked.where(col("report") == "hourly_traffic_pattern")
    logger.info(
        "Read %d log lines", hourly_counts.agg(F.sum("requests")).first()[0] or 0
    )
    folders = export_log_reports(ranked, output_dir)
    logger.info("Wrote %s", ", ".join(folders.values()))
    return ranked


def query_method_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return method_distribution(query_log_parse_lenient(spark, data_dir))


def query_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_distribution(query_log_parse_lenient(spark, data_dir))


def query_top_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_ips(query_log_parse_lenient(spark, data_dir))


def query_top_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_urls(query_log_parse_lenient(spark, data_dir))


def query_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_traffic(query_log_parse_lenient(spark, data_dir))


def query_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the access log and the track catalogue, including malformed rows."""
    line_count, track_count = (
        row_count(read_table(spark, data_dir, name)).select(
            lit(name).alias("input"), "n_rows"
        )
        for name in ("access_log", "tracks")
    )
    return line_count.unionByName(track_count)


def query_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five reports and return the row count of each output folder."""
    ranked = checkpoint(
        rank_reports(aggregate_reports(query_log_parse_lenient(spark, data_dir)))
    )
    folders = export_log_reports(ranked, scratch_path(spark, "log-reports"))
    lines = read_lines(spark, list(folders.values()))
    folder = element_at(split("_metadata.file_path", "/"), -2)
    return lines.groupBy(folder.alias("directory")).agg(
        (count("*") - 1).alias("n_rows")
    )
