"""Sequential pattern mining of frequent navigation paths through the site."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tallyline.functions.times import seconds
from tallyline.functions.web import is_page_view, url_route
from tallyline.operators.lineage import scratch_table
from tallyline.operators.ordered import Ordered
from tallyline.operators.sequences import mine_frequent_sequences
from tallyline.plans.clients.journeys import SESSION_GAP
from tallyline.plans.clients.records import get_client_events
from tallyline.sources.tables import read_table


def build_route_sequences(requests: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Return one row per ``route`` step in each visit, collapsing consecutive views of the same route.

    ``position`` is the view's row number within its ``ip``. A visit is identified by ``ip`` and
    ``start``, the position of its first view.
    """
    views = get_client_events(
        requests.where(is_page_view()), url_route(col("url")).alias("route")
    )
    is_visit_start = col("before").isNull() | (
        col("ts") - col("before.ts") > seconds(gap)
    )
    start_position = when(is_visit_start, col("position"))
    sequences = (
        Ordered.by(views, ["ip"], ["ts", "request_id"])
        .scan(previous={"before": struct("ts", "route")}, running={"position": lit(1)})
        .where(is_visit_start | (col("route") != col("before.route")))
        .scan(previous={"opened": start_position})
    )
    return sequences.rows.select(
        "ip", coalesce(start_position, "opened").alias("start"), "position", "route"
    )


def frequent_journeys(
    requests: DataFrame,
    min_visits: int = 20,
    min_share: float = 0.005,
    gap: int = SESSION_GAP,
) -> DataFrame:
    """Mine frequent journeys: ordered, not necessarily contiguous, subsequences of two or more routes.

    A journey's support must be at least ``min_visits`` and at least ``min_share`` of all visits,
    including single-page visits. Unlike a funnel, this needs no predefined steps.
    """
    with scratch_table(build_route_sequences(requests, gap)) as sequences:
        total_visits = sequences.where(col("position") == col("start")).count()
        steps = (
            sequences.withColumn("sequence", struct("ip", "start"))
            .withColumnRenamed("route", "item")
            .drop("ip")
        )
        patterns = mine_frequent_sequences(
            steps, max(min_visits, math.ceil(round(min_share * total_visits, 6)))
        )
    return patterns.toDF("journey", "visits").withColumn(
        "share", col("visits") / total_visits
    )


def query_frequent_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_journeys(read_table(spark, data_dir, "requests"))
