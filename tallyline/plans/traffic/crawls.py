"""Crawl coverage: crawler requests compared with visitor page views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from tallyline.functions.times import MICROS_PER_SECOND, micros_between
from tallyline.functions.web import is_crawler, is_page_view, url_path
from tallyline.operators.lineage import checkpoint
from tallyline.operators.ordered import Ordered
from tallyline.sources.tables import read_table


def crawl_coverage(requests: DataFrame) -> DataFrame:
    """Report whether each page is requested by crawlers, visitors or both, and its crawl latency.

    ``discovery_seconds`` runs from the first view to the first crawl, and is negative if the crawl
    came first. ``longest_gap_seconds`` is the longest time between consecutive crawls by any crawler.
    Redelivered requests are deduplicated. Only crawls are sorted, and the crawls of a high-traffic
    page are spread across many tasks.
    """
    ts, is_crawl = col("ts"), col("is_crawl")
    page_requests = checkpoint(
        requests.where(is_page_view() & col("url").startswith("/") & ts.isNotNull())
        .select(
            "request_id",
            url_path(col("url")).alias("page"),
            "ts",
            is_crawler(col("user_agent")).eqNullSafe(True).alias("is_crawl"),
        )
        .distinct()
    )
    crawls = Ordered.by(
        page_requests.where(is_crawl), ["page"], ["ts", "request_id"]
    ).scan(previous={"before": ts})
    first_view = F.min(when(~is_crawl, ts))
    first_crawl = F.min(when(is_crawl, ts))
    coverage = when(first_crawl.isNull(), "missed").when(
        first_view.isNull(), "crawler_only"
    )
    return (
        crawls.rows.unionByName(
            page_requests.where(~is_crawl), allowMissingColumns=True
        )
        .groupBy("page")
        .agg(
            count_if(is_crawl).alias("crawls"),
            count_if(~is_crawl).alias("views"),
            coverage.otherwise("both").alias("coverage"),
            F.max(when(is_crawl, ts)).alias("last_crawled"),
            (micros_between(first_view, first_crawl) / MICROS_PER_SECOND).alias(
                "discovery_seconds"
            ),
            (F.max(micros_between(col("before"), ts)) / MICROS_PER_SECOND).alias(
                "longest_gap_seconds"
            ),
        )
    )


def query_crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl_coverage(read_table(spark, data_dir, "requests"))
