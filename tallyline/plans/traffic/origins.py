"""Traffic by referer and user agent. Redelivered records are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, grouping, struct, when

from tallyline.functions.text import is_missing_field
from tallyline.functions.web import (
    SITE_HOST,
    classify_user_agent,
    user_agent_product,
    referer_host,
    url_path,
)
from tallyline.operators.summaries import row_count
from tallyline.sources.tables import read_table


def referer_hosts(requests: DataFrame, site_host: str = SITE_HOST) -> DataFrame:
    """Return the request count, client count and most requested path for each referring host.

    ``source`` is ``direct``, ``invalid``, ``internal`` or ``external``.
    """
    referer, host = col("referer"), col("host")
    source = (
        when(col("is_direct"), "direct")
        .when(host.isNull(), "invalid")
        .when(host == site_host, "internal")
        .otherwise("external")
    )
    # Count each origin by client and by path in a single pass; ``is_path`` identifies the grouping set.
    origin_keys = ["is_direct", "host"]
    counts = (
        requests.select(
            is_missing_field(referer).alias("is_direct"),
            referer_host(referer).alias("host"),
            "ip",
            url_path(col("url")).alias("path"),
        )
        .groupingSets(
            [[*origin_keys, "ip"], [*origin_keys, "path"]], *origin_keys, "ip", "path"
        )
        .agg(count("*").alias("hits"), (grouping("path") == 0).alias("is_path"))
    )
    path_sort_key = when(col("path").isNotNull(), struct(-col("hits"), "path"))
    return counts.groupBy(source.alias("source"), "host").agg(
        F.sum(when(col("is_path"), col("hits"))).alias("requests"),
        count("ip").alias("clients"),
        F.min(path_sort_key)["path"].alias("top_path"),
    )


def agent_traffic(requests: DataFrame) -> DataFrame:
    """Aggregate traffic by user agent category (crawler, device type or other) and product name."""
    # Pre-aggregate so that pattern matching runs once per (user agent, IP) pair instead of per request.
    per_client = requests.groupBy("user_agent", "ip").agg(
        count("*").alias("requests"), F.sum("bytes").alias("bytes")
    )
    user_agent = col("user_agent")
    return (
        per_client.groupBy(
            classify_user_agent(user_agent).alias("kind"),
            user_agent_product(user_agent).alias("product"),
        )
        .agg(
            F.sum("requests").alias("requests"),
            count_distinct("ip").alias("clients"),
            F.sum("bytes").alias("total_bytes"),
        )
        .withColumn("share", col("requests") / row_count(requests).scalar())
    )


def query_referer_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return referer_hosts(read_table(spark, data_dir, "requests"))


def query_agent_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return agent_traffic(read_table(spark, data_dir, "requests"))
