"""Append-only partitioned Parquet tables that deduplicate on write."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, expr, first, lit, struct
from pyspark.sql.types import StructType

from tallyline.sources.storage import Folder
from tallyline.sources.tables import empty_table

# Number of consecutive ids in a block. Each block is written by a single task.
_IDS_PER_BLOCK = 1 << 18


class IdempotentTable:
    """A table with idempotent appends: inserting an existing record is a no-op.

    Records are keyed by the numeric ``id_column``. There is no load state outside the table itself,
    so an interrupted load is safe to rerun. Data is plain Parquet, partitioned by the columns in
    ``partition_schema`` and by load, such as ``day=<date>/load=<id>``. Duplicates must have the same
    value in the last partition column, because deduplication is scoped to that value.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        id_column: str,
        partition_schema: str = "day date",
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._empty = empty_table(spark, f"{schema}, {partition_schema}")
        self._partitions = StructType.fromDDL(partition_schema).names
        self._home = self._partitions[-1]
        self._id = id_column

    def _folders(self, partition_filters: dict[str, str]) -> list[str]:
        return self._folder.matching(
            "/".join(
                f"{name}={partition_filters.get(name, '*')}"
                for name in self._partitions
            )
        )

    def _read(self, partition_paths: list[str]) -> DataFrame:
        if not partition_paths:
            return self._empty
        reader = self._spark.read.schema(self._empty.schema).option(
            "basePath", self._folder.path
        )
        return reader.parquet(*partition_paths).select(*self._empty.columns)

    def read(self, **partition_filters: str) -> DataFrame:
        """Read all records, or only the partitions matching ``partition_filters``."""
        return self._read(self._folders(partition_filters))

    def add(
        self,
        records: DataFrame,
        keys: DataFrame | None = None,
        **partition_filters: str,
    ) -> None:
        """Insert records missing from the table, or from the partitions matching ``partition_filters``.

        ``records`` may contain duplicates. Their ids and last partition column are scanned first, from
        ``keys`` if that is cheaper to compute. A single shuffle then co-locates each record with its
        duplicates and any existing id, and clusters adjacent ids into the same files. All duplicates of
        a record go to one task, so reduce heavily duplicated input beforehand to avoid skew.
        """
        record_struct = struct(*self._empty.columns).alias("record")
        candidates = records.select(
            self._home, self._id, record_struct, lit(False).alias("is_stored")
        )
        if partition_paths := self._folders(partition_filters):
            existing_keys = self._possible_copies(
                records if keys is None else keys, partition_paths
            )
            candidates = candidates.unionByName(
                existing_keys.withColumn("is_stored", lit(True)),
                allowMissingColumns=True,
            )
        new_records = (
            candidates.withColumn("block", expr(f"{self._id} div {_IDS_PER_BLOCK}"))
            .repartition(self._home, "block")
            .groupBy(self._home, "block", self._id)
            .agg(
                first("record").alias("record"), bool_or("is_stored").alias("is_stored")
            )
            .where(~col("is_stored"))
            .select("record.*")
        )
        # Dynamic partition overwrite uses its own staging directory, so files left by a killed
        # load are never committed by the next one. The unique load id means nothing is overwritten.
        (
            new_records.withColumn("load", lit(uuid.uuid4().hex))
            .write.option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self._partitions, "load")
            .parquet(self._folder.path, mode="overwrite")
        )

    def _possible_copies(
        self, keys: DataFrame, partition_paths: list[str]
    ) -> DataFrame:
        """Return the existing ids within the partitions and id range of ``keys``."""
        partition_values, min_id, max_id = keys.agg(
            collect_set(col(self._home).cast("string")),
            F.min(self._id),
            F.max(self._id),
        ).first()
        existing = self._read(
            [
                path
                for path in partition_paths
                if path.rpartition("=")[2] in partition_values
            ]
        )
        return existing.where(col(self._id).between(min_id, max_id)).select(
            self._home, self._id
        )
