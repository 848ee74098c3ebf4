"""Page loads: each page view grouped with the asset, image and API requests it triggered."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, lit, when

from tallyline.functions.times import seconds
from tallyline.functions.web import (
    RESOURCE_PREFIXES,
    SITE_HOST,
    is_page_view,
    starts_with_any,
)
from tallyline.operators.lineage import scratch_table
from tallyline.operators.ordered import Ordered
from tallyline.plans.clients.records import get_client_events, event_sort_key
from tallyline.sources.tables import read_table, store_table
from tallyline.sources.workspace import scratch_path


def assign_to_page_views(
    requests: DataFrame, window_seconds: int = 30, site_host: str = SITE_HOST
) -> DataFrame:
    """Return deduplicated page views and resource requests, with the ``view_id`` of their page load.

    A resource is assigned to the same IP's latest view of its referer page, at most ``window_seconds``
    earlier. Unmatched resources are orphans and have a null ``view_id``. Views and resources are sorted
    into one timeline per IP and page, which avoids a many-to-many join.
    """
    url = col("url")
    is_resource = col("is_resource")
    flagged = requests.withColumn(
        "is_resource", starts_with_any(url, RESOURCE_PREFIXES)
    )
    page = when(is_resource, col("referer")).otherwise(
        concat(lit(f"https://{site_host}"), url)
    )
    event_columns = ("url", "status", "bytes", "is_resource", page.alias("page"))
    events = get_client_events(
        flagged.where(is_resource | is_page_view()), *event_columns
    )
    timelines = Ordered.by(events, ["ip", "page"], ["ts", "is_resource", "request_id"])
    with_view = timelines.scan(
        previous={"view": when(~is_resource, event_sort_key())}
    ).rows
    is_recent = col("ts") - col("view.ts") <= seconds(window_seconds)
    view_id = when(~is_resource, col("request_id")).when(
        is_recent, col("view.request_id")
    )
    return with_view.withColumn("view_id", view_id).drop("view")


def page_loads(assigned: DataFrame) -> DataFrame:
    """Aggregate :func:`assign_to_page_views` output into resource, failure and byte totals per view."""
    is_resource = col("is_resource")
    by_view = assigned.dropna(subset="view_id").groupBy(
        col("view_id").alias("request_id")
    )
    return by_view.agg(
        *(
            F.max(when(~is_resource, col(name))).alias(name)
            for name in ("ip", "ts", "url")
        ),
        count_if(is_resource).alias("resources"),
        count_if(is_resource & col("status").between(400, 599)).alias("failed"),
        F.sum("bytes").alias("total_bytes"),
    )


def run_page_loads(requests: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the ``page_loads`` and ``orphans`` tables in ``output_dir`` and return ``page_loads``."""
    with scratch_table(assign_to_page_views(requests)) as assigned:
        orphans = assigned.where(col("view_id").isNull()).withColumnRenamed(
            "page", "referer"
        )
        store_table(orphans.drop("is_resource", "view_id"), f"{output_dir}/orphans")
        return store_table(page_loads(assigned), f"{output_dir}/page_loads")


def query_page_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_page_loads(
        read_table(spark, data_dir, "requests"), scratch_path(spark, "page-loads")
    )
