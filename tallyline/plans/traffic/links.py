"""Analysis of the site's internal link graph, derived from request referers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tallyline.functions.web import (
    SITE_HOST,
    is_internal_referer,
    is_page_view,
    referring_page,
    has_status_class,
    url_path,
)
from tallyline.operators import graphs
from tallyline.operators.joins import join_lookup_table
from tallyline.operators.lineage import checkpoint
from tallyline.sources.tables import read_table


def clicks(requests: DataFrame, site_host: str = SITE_HOST) -> DataFrame:
    """Build click graph edges (``src``, ``dst``) with click counts as ``weight``, excluding self-loops."""
    url, referer = col("url"), col("referer")
    return (
        requests.where(
            is_page_view()
            & url.startswith("/")
            & is_internal_referer(referer, site_host)
        )
        .groupBy(
            referring_page(referer, site_host).alias("src"), url_path(url).alias("dst")
        )
        .agg(count("*").alias("weight"))
        .where(col("src") != col("dst"))
    )


def broken_links(requests: DataFrame, site_host: str = SITE_HOST) -> DataFrame:
    """Find internal links that return 404, with the time of each target's last successful response."""
    referer = col("referer")
    target = url_path(col("url")).alias("target")
    broken = checkpoint(
        requests.where((col("status") == 404) & col("url").isNotNull())
        .where(is_internal_referer(referer, site_host))
        .groupBy(referring_page(referer, site_host).alias("page"), target)
        .agg(
            count("*").alias("hits"),
            count_distinct("ip").alias("clients"),
            F.max("ts").alias("last_broken"),
        )
    )
    last_ok = (
        requests.where(has_status_class(2))
        .groupBy(target)
        .agg(F.max("ts").alias("last_ok"))
    )
    last_ok_lookup = last_ok.join(broken.select("target").distinct(), "target")
    return join_lookup_table(broken, last_ok_lookup, "target").select(
        *broken.columns, "last_ok"
    )


def page_rank(requests: DataFrame, site_host: str = SITE_HOST) -> DataFrame:
    """Compute the PageRank of each page in the weighted click graph."""
    return graphs.page_rank(clicks(requests, site_host)).withColumnRenamed(
        "node", "page"
    )


def click_depth(
    requests: DataFrame, site_host: str = SITE_HOST, home: str = "/"
) -> DataFrame:
    """Compute the minimum number of clicks from ``home`` to each page, or null if it is unreachable."""
    return graphs.shortest_paths(clicks(requests, site_host), home).withColumnRenamed(
        "node", "page"
    )


def query_broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return broken_links(read_table(spark, data_dir, "requests"))


def query_page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_rank(read_table(spark, data_dir, "requests"))


def query_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    return click_depth(read_table(spark, data_dir, "requests"))
