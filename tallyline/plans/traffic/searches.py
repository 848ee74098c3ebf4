"""Site search terms and click-through metrics. Redelivered records are not deduplicated.

A term is the URL-decoded ``q`` parameter, normalized for case and whitespace. Searches with
malformed encoding are excluded.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, inline, struct, when

from tallyline.functions.text import normalize_text
from tallyline.functions.web import (
    SITE_HOST,
    form_decode,
    is_page_view,
    query_parameter,
)
from tallyline.sources.tables import read_table

_SEARCH_PAGE = "/search?"


def _decode_search_term(column_name: str) -> Column:
    return normalize_text(form_decode(col(column_name))).alias("term")


def search_terms(requests: DataFrame) -> DataFrame:
    """Count searches and distinct clients per search term."""
    return (
        requests.where(col("url").startswith(_SEARCH_PAGE))
        .groupBy(query_parameter(col("url"), "q").alias("encoded"), "ip")
        .count()
        .groupBy(_decode_search_term("encoded"))
        .agg(F.sum("count").alias("searches"), count_distinct("ip").alias("clients"))
        .where(col("term") != "")
    )


def search_outcomes(requests: DataFrame, site_host: str = SITE_HOST) -> DataFrame:
    """Count result page views per term, and the product clicks and follow-up searches they led to.

    Many searches with few product clicks indicate a product that is missing or hard to find.
    """
    url, referer = col("url"), col("referer")
    is_search = url.startswith(_SEARCH_PAGE)
    from_results = referer.startswith(f"https://{site_host}{_SEARCH_PAGE}")
    click_kind = when(is_search, "further_searches").when(
        url.startswith("/product/"), "product_clicks"
    )

    def build_event(kind: Column, search_url: Column) -> Column:
        return struct(
            kind.alias("kind"), query_parameter(search_url, "q").alias("encoded")
        )

    events = array(
        build_event(when(is_search, "searches"), url),
        build_event(when(from_results, click_kind), referer),
    )
    count_exprs = [
        F.sum(when(col("kind") == kind, col("count")).otherwise(0)).alias(kind)
        for kind in ("searches", "product_clicks", "further_searches")
    ]
    return (
        requests.where(is_page_view() & (is_search | from_results))
        .select(inline(events))
        .groupBy("kind", "encoded")
        .count()
        .groupBy(_decode_search_term("encoded"))
        .agg(*count_exprs)
        .where((col("term") != "") & (col("searches") > 0))
        .withColumn("clicks_per_search", col("product_clicks") / col("searches"))
    )


def query_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_terms(read_table(spark, data_dir, "requests"))


def query_search_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_outcomes(read_table(spark, data_dir, "requests"))
