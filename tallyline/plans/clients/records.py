"""Helpers to filter, deduplicate and order requests as client events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct


def filter_attributable_requests(requests: DataFrame) -> DataFrame:
    """Keep requests with a non-null IP and timestamp."""
    return requests.where(col("ip").isNotNull() & col("ts").isNotNull())


def get_client_events(requests: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``request_id``, ``ip``, ``ts`` and ``columns`` from attributable requests and deduplicate.

    Duplicate records are identical in every column, so only the selected columns need to be shuffled
    to drop them.
    """
    return (
        filter_attributable_requests(requests)
        .select("request_id", "ip", "ts", *columns)
        .distinct()
    )


def event_sort_key(*payload_columns: Column | str) -> Column:
    """Build a struct that sorts requests by timestamp, then id, with ``payload_columns`` appended."""
    return struct("ts", "request_id", *payload_columns)
