"""Traffic metrics by URL, route and directory.

Redelivered records are not deduplicated unless a function says otherwise.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    call_function,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    row_number,
    sequence,
    size,
    split,
    struct,
    to_date,
    when,
)

from tallyline.functions.times import SECONDS_PER_DAY, SECONDS_PER_MINUTE, seconds
from tallyline.functions.web import has_status_class, url_path, url_route, url_section
from tallyline.operators.copies import with_dedup_weights
from tallyline.operators.joins import join_lookup_table
from tallyline.operators.lineage import checkpoint
from tallyline.operators.quantiles import percentile, add_rank_ranges
from tallyline.operators.ranking import rank_by_period
from tallyline.operators.sessions import sessionize
from tallyline.sources.tables import read_table

_STATUS_COLUMNS = {"ok": 2, "redirects": 3, "client_errors": 4, "server_errors": 5}


def daily_top_urls(requests: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` URLs per day, with their share of daily hits and previous day's rank."""
    hits = checkpoint(
        requests.dropna(subset=["ts", "url"])
        .groupBy(to_date("ts").alias("day"), "url")
        .agg(count("*").alias("hits"))
    )
    daily_totals = hits.groupBy("day").agg(F.sum("hits").alias("day_hits"))
    share = (col("hits") / col("day_hits")).alias("share")
    return (
        rank_by_period(hits, "day", "url", "hits", days=1, k=k)
        .join(daily_totals, "day")
        .select("day", "position", "url", "hits", share, "previous_position")
    )


def route_health(requests: DataFrame) -> DataFrame:
    """Compute status counts and exact response size percentiles per route (path with IDs normalized)."""
    count_exprs = {"requests": count("*")} | {
        name: count_if(has_status_class(status_class))
        for name, status_class in _STATUS_COLUMNS.items()
    }
    size_histogram = (
        requests.where(col("url").isNotNull())
        .groupBy(url_route(col("url")).alias("route"), "bytes")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    return (
        add_rank_ranges(size_histogram, ["route"], "bytes", "requests")
        .groupBy("route")
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            *(
                percentile("bytes", percent).alias(f"p{percent}_bytes")
                for percent in (50, 95, 99)
            ),
        )
    )


def path_tree_totals(requests: DataFrame) -> DataFrame:
    """Roll up traffic to every path prefix and compute each prefix's share of its parent's requests."""
    paths = (
        requests.where(col("url").startswith("/"))
        .groupBy(url_path(col("url")).alias("path"))
        .agg(count("*").alias("requests"), F.sum("bytes").alias("bytes"))
        .withColumn("segments", array_remove(split("path", "/"), ""))
    )
    prefix = concat(lit("/"), array_join(F.slice("segments", 1, col("depth")), "/"))
    parent = when(col("depth") == 1, "/").when(
        col("depth") > 1, call_function("substring_index", "prefix", lit("/"), "depth")
    )
    nodes = checkpoint(
        paths.withColumn("depth", explode(sequence(lit(0), size("segments"))))
        .groupBy(prefix.alias("prefix"), "depth")
        .agg(F.sum("requests").alias("requests"), F.sum("bytes").alias("total_bytes"))
        .withColumn("parent", parent)
    )
    child_counts = nodes.groupBy(col("parent").alias("prefix")).agg(
        count("*").alias("children")
    )
    parents = checkpoint(
        nodes.select("prefix", "requests").join(child_counts, "prefix")
    )
    parent_lookup = parents.toDF("parent", "above", "siblings")
    return (
        join_lookup_table(nodes, parent_lookup, "parent", count="siblings")
        .join(parents.drop("requests"), "prefix", "left")
        .fillna({"children": 0})
        .withColumn("parent_share", col("requests") / col("above"))
        .select(
            "prefix", "depth", "requests", "total_bytes", "children", "parent_share"
        )
    )


def cache_savings(
    requests: DataFrame, idle_seconds: int = 10 * SECONDS_PER_MINUTE
) -> DataFrame:
    """Estimate the requests and bytes a shared cache could have served, per site section.

    A URL is evicted after more than ``idle_seconds`` without a request, so only the first request of
    each per-URL session is a cache miss. Only successful GETs are counted, after deduplication.
    """
    cacheable = (
        requests.where((col("method") == "GET") & (col("status") == 200))
        .where(col("url").startswith("/") & col("ts").isNotNull())
        .withColumn("bytes", greatest("bytes", lit(0)))
        .withColumn("miss", struct("ts", "request_id", "bytes"))
    )
    weighted = with_dedup_weights(
        cacheable, "request_id", "url", "ts", "bytes"
    ).withColumns({"requests": col("weight"), "bytes": col("weight") * col("bytes")})
    sessions = sessionize(
        weighted,
        ["url"],
        idle_seconds,
        {"requests": F.sum, "bytes": F.sum, "miss": F.min},
    )
    cache_hits = F.sum(col("requests") - 1)
    return sessions.groupBy(url_section(col("url")).alias("section")).agg(
        F.sum("requests").alias("requests"),
        cache_hits.alias("hits"),
        (cache_hits / F.sum("requests")).alias("hit_rate"),
        F.sum("bytes").alias("total_bytes"),
        F.sum(col("bytes") - col("miss.bytes")).alias("saved_bytes"),
    )


def trending_paths(requests: DataFrame, k: int = 100, smoothing: int = 10) -> DataFrame:
    """Return the top ``k`` paths by growth in successful requests, last seven days versus the prior seven.

    ``smoothing`` is added to both counts so that a few hits cannot push a low-traffic path to the top.
    """
    successful = requests.where((col("status") == 200) & col("url").isNotNull())
    last_day = successful.agg(to_date(F.max("ts"))).first()[0]
    last_day_start = lit(last_day).cast("date").cast("timestamp_ntz")
    is_recent = col("ts") >= last_day_start - seconds(6 * SECONDS_PER_DAY)
    sort_order = [desc("growth"), "path"]
    top_paths = (
        successful.where(col("ts") >= last_day_start - seconds(13 * SECONDS_PER_DAY))
        .groupBy(url_path(col("url")).alias("path"))
        .agg(
            count_if(is_recent).alias("this_week"),
            count_if(~is_recent).alias("last_week"),
        )
        .where(col("this_week") > 0)
        .withColumn(
            "growth", (col("this_week") + smoothing) / (col("last_week") + smoothing)
        )
        .orderBy(*sort_order)
        .limit(k)
    )
    return top_paths.select(
        row_number().over(Window.orderBy(*sort_order)).alias("position"), "*"
    )


def query_daily_top_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_top_urls(read_table(spark, data_dir, "requests"))


def query_route_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_health(read_table(spark, data_dir, "requests"))


def query_path_tree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return path_tree_totals(read_table(spark, data_dir, "requests"))


def query_cache_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cache_savings(read_table(spark, data_dir, "requests"))


def query_trending_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return trending_paths(read_table(spark, data_dir, "requests"))
