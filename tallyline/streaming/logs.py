"""Streaming ingestion and reporting for the raw access log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.plans.logs.ingest import LogStore
from tallyline.plans.logs.parsing import parse_lenient
from tallyline.plans.logs.reports import (
    export_log_reports,
    rank_reports,
    aggregate_reports,
)
from tallyline.sources.snapshots import SnapshotTable
from tallyline.streaming.runner import start_foreach_batch


class LogIngest:
    """Write each line of the stream to a :class:`LogStore` exactly once.

    The store deduplicates on write. Unlike a watermark, this handles duplicates that arrive
    arbitrarily late, and the query needs no unbounded state.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.store = LogStore(spark, output_dir)
        self._checkpoint = f"{output_dir}/_checkpoint"

    def start(
        self, access_log: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        return [
            start_foreach_batch(
                access_log,
                lambda batch_df, _: self.store.load(batch_df),
                self._checkpoint,
                trigger_interval,
            )
        ]

    def result(self) -> DataFrame:
        """Return the well-formed lines ingested so far."""
        return self.store.requests().drop("day")


class LiveLogReports:
    """Publish the five traffic reports after every micro-batch, as CSV directories and as one table.

    Spark's state store holds the running totals and emits those that changed. Totals only increase,
    so the new top ten come from the previous top ten and the updated totals, and no batch needs to
    scan the rest.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        schema = "report string, position int, item string, requests bigint, total_bytes bigint"
        self._reports = SnapshotTable(spark, f"{output_dir}/reports", schema)
        self._output_dir = output_dir

    def start(
        self, lines: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        running_totals = aggregate_reports(parse_lenient(lines))
        return [
            start_foreach_batch(
                running_totals,
                self._publish,
                f"{self._output_dir}/_checkpoint",
                trigger_interval,
                "update",
            )
        ]

    def _publish(self, updated_totals: DataFrame, _batch_id: int) -> None:
        candidates = (
            self._reports.read()
            .drop("position")
            .unionByName(updated_totals)
            .groupBy("report", "item")
            .agg(
                F.max("requests").alias("requests"),
                F.max("total_bytes").alias("total_bytes"),
            )
        )
        self._reports.overwrite(rank_reports(candidates))
        export_log_reports(self._reports.read(), self._output_dir)

    def result(self) -> DataFrame:
        return self._reports.read()
