"""Incremental ingestion by delivery date: the UTC date of ``received_at``, which duplicates share.

If the table is partitioned by ``delivery=<date>``, partition pruning limits reads to the requested
dates. Otherwise, finding them requires a full scan of ``received_at``.
"""

from collections.abc import Collection, Sequence
from datetime import UTC, date, datetime
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, to_date

DELIVERY_COLUMN = "delivery"


def _delivery_date(df: DataFrame) -> Column:
    return (
        col(DELIVERY_COLUMN)
        if DELIVERY_COLUMN in df.columns
        else to_date("received_at")
    )


def _is_in_dates(date_col: Column, dates: Collection[date]) -> Column:
    """Match dates as strings, since a ``date`` from a misconfigured clock may fail JVM conversion."""
    return date_col.cast("string").isin([day.isoformat() for day in dates])


def filter_by_delivery_dates(
    df: DataFrame, delivery_dates: Collection[date]
) -> DataFrame:
    return df.where(_is_in_dates(_delivery_date(df), delivery_dates))


def list_pending_deliveries(
    df: DataFrame, loaded_dates: Collection[date]
) -> list[date]:
    """Return the delivery dates in ``df`` that are not in ``loaded_dates``, oldest first."""
    delivery_col = _delivery_date(df)
    return sorted(
        df.where(~_is_in_dates(delivery_col, loaded_dates))
        .agg(collect_set(delivery_col))
        .first()[0]
    )


def get_complete_deliveries(
    delivery_dates: Sequence[date], before: date | None = None
) -> list[date]:
    """Return the dates that can receive no more rows: those earlier than ``before``.

    ``before`` defaults to the latest delivery date, ignoring future dates caused by clock errors.
    Pass ``date.max`` to treat all dates as complete.
    """
    today = datetime.now(UTC).date()
    before = before or max(
        (day for day in delivery_dates if day <= today), default=date.min
    )
    return [day for day in delivery_dates if day < before or before == date.max]


def split_into_batches(
    delivery_dates: Sequence[date], max_batches: int
) -> list[Sequence[date]]:
    """Split a backlog into up to ``max_batches`` batches of consecutive dates."""
    batch_size = max(1, ceil(len(delivery_dates) / max_batches))
    return [
        delivery_dates[start : start + batch_size]
        for start in range(0, len(delivery_dates), batch_size)
    ]
