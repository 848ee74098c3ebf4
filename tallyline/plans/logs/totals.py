"""Daily traffic totals, updated incrementally by delivery date."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, to_date, trunc

from tallyline.operators.lineage import checkpoint, collect_aggregates
from tallyline.plans.logs.parsing import parse_strict
from tallyline.sources.deliveries import (
    get_complete_deliveries,
    filter_by_delivery_dates,
    list_pending_deliveries,
    split_into_batches,
)
from tallyline.sources.snapshots import SnapshotTable

logger = logging.getLogger(__name__)

# Partition for the totals of incomplete deliveries. All other partitions are monthly.
_PROVISIONAL = "provisional"
_KEY_COLUMNS = ("day", "method", "status")
_SCHEMA = (
    "day date, method string, status int, requests bigint, total_bytes bigint, "
    "late_requests bigint, last_delivery date"
)


def _merge_totals(totals: DataFrame) -> DataFrame:
    sums = [
        F.sum(name).alias(name) for name in ("requests", "total_bytes", "late_requests")
    ]
    return totals.groupBy(*_KEY_COLUMNS).agg(
        *sums, F.max("last_delivery").alias("last_delivery")
    )


def daily_totals(access_log: DataFrame) -> DataFrame:
    """Deduplicate lines and sum requests, bytes and late arrivals per day, method and status."""
    day = to_date("timestamp")
    delivery_date = to_date("received_at")
    lines = parse_strict(access_log).select(
        "line_id",
        day.alias("day"),
        "method",
        "status",
        lit(1).alias("requests"),
        col("bytes").alias("total_bytes"),
        (delivery_date > day).cast("int").alias("late_requests"),
        delivery_date.alias("last_delivery"),
    )
    return _merge_totals(lines.distinct())


class DailyTotals:
    """The materialised result of :func:`daily_totals`, with the delivery dates that it covers.

    A complete delivery is merged once and never read again. A delivery that may still receive lines is
    provisional: its totals are stored in a separate partition and recomputed on every run.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = SnapshotTable(spark, path, _SCHEMA)

    def read(self) -> DataFrame:
        return _merge_totals(self._table.read())

    def done(self) -> set[date]:
        return {
            date.fromisoformat(day)
            for day in self._table.progress.get("deliveries", [])
        }

    def pending(self, access_log: DataFrame) -> list[date]:
        """Return the delivery dates that have not been merged yet, oldest first."""
        return list_pending_deliveries(access_log, self.done())

    def merge(self, access_log: DataFrame, delivery_dates: Collection[date]) -> None:
        """Merge the lines from ``delivery_dates`` into the totals, rewriting only the affected month partitions."""
        delivery_dates = sorted(set(delivery_dates) - self.done())
        if not delivery_dates:
            return
        month = trunc("day", "month").cast("string")
        batch_totals = checkpoint(
            daily_totals(filter_by_delivery_dates(access_log, delivery_dates))
        )
        affected_months = collect_aggregates(
            batch_totals, months=collect_set(month)
        ).months
        merged = _merge_totals(
            self._table.read(affected_months).unionByName(batch_totals)
        )
        processed_dates = [
            day.isoformat() for day in sorted(self.done().union(delivery_dates))
        ]
        self._table.replace_partitions(
            merged, month, {"deliveries": processed_dates}, emptied=[_PROVISIONAL]
        )
        logger.info(
            "Merged the deliveries from %s to %s", delivery_dates[0], delivery_dates[-1]
        )

    def count_provisionally(
        self, access_log: DataFrame, delivery_dates: Collection[date]
    ) -> None:
        """Overwrite the provisional partition with the current totals for the unmerged ``delivery_dates``."""
        provisional_totals = daily_totals(
            filter_by_delivery_dates(access_log, set(delivery_dates) - self.done())
        )
        self._table.replace_partitions(
            provisional_totals, lit(_PROVISIONAL), emptied=[_PROVISIONAL]
        )


def run_daily_totals(
    access_log: DataFrame, path: str, runs: int = 1, before: date | None = None
) -> DataFrame:
    """Update the totals at ``path`` and return them.

    The backlog is merged in up to ``runs`` batches, each committed separately to survive a later failure.
    Delivery dates earlier than ``before`` are treated as complete; by default, all but the latest are.
    """
    totals = DailyTotals(access_log.sparkSession, path)
    pending_dates = totals.pending(access_log)
    for batch in split_into_batches(
        get_complete_deliveries(pending_dates, before), runs
    ):
        totals.merge(access_log, batch)
    if incomplete_dates := set(pending_dates) - totals.done():
        totals.count_provisionally(access_log, incomplete_dates)
    return totals.read()
