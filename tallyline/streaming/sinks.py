"""Streaming sink tables whose update cost does not grow with their history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date

from tallyline.operators.lineage import cached
from tallyline.sources.snapshots import SnapshotTable
from tallyline.sources.storage import Folder


class StatefulSinkTable:
    """A table of open rows, which later input may still update, and finalized rows.

    Open rows are the job's state and are rewritten by every batch, together with the batch ID.
    Finalized rows are plain Parquet under ``final/day=<date>/batch=<number>``. They are written
    first, and a batch replayed after a restart overwrites the same partitions.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._open = SnapshotTable(spark, f"{path}/open", schema)
        self._final = Folder(spark, f"{path}/final")
        self._columns = self._open.read().columns

    @property
    def last_batch(self) -> int:
        return self._open.progress.get("batch", -1)

    def open_rows(self) -> DataFrame:
        return self._open.read()

    def read(self) -> DataFrame:
        """Return all rows as of the last committed batch, including the current values of open rows."""
        open_df = self.open_rows()
        if not self._final.partitions("day"):
            return open_df
        final_df = self._spark.read.schema(open_df.schema).parquet(self._final.path)
        return open_df.unionByName(
            final_df.where(col("batch") <= self.last_batch).select(*self._columns)
        )

    def advance(
        self, df: DataFrame, is_open: Column, time_column: str, batch_id: int
    ) -> None:
        """Write finalized rows partitioned by the date of ``time_column``, then replace the state with the open rows."""
        partition_columns = (
            to_date(time_column).alias("day"),
            lit(batch_id).alias("batch"),
        )
        with cached(df):
            (
                df.where(~is_open)
                .select(*self._columns, *partition_columns)
                .hint("rebalance", "day")
                .write.option("partitionOverwriteMode", "dynamic")
                .partitionBy("day", "batch")
                .parquet(self._final.path, mode="overwrite")
            )
            self._open.overwrite(df.where(is_open), {"batch": batch_id})
