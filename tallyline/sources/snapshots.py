"""Parquet tables with atomic commits, for jobs that merge into their own previous output."""

import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit

from tallyline.sources.storage import Folder
from tallyline.sources.tables import empty_table

_MANIFESTS = "_manifests"
_PARTITION = "part"
_DEFAULT_PARTITION = "all"


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one table version. ``folders`` maps each partition to its latest data directory."""

    version: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    progress: dict = field(default_factory=dict)

    @property
    def file(self) -> str:
        return f"{_MANIFESTS}/{self.version:012d}.json"

    @property
    def files_in_use(self) -> set[str]:
        return {self.file, *self.folders.values()}


def cluster_by_partition(df: DataFrame, partition_expr: Column) -> DataFrame:
    """Rebalance by partition to avoid small files. Large partitions are still split across tasks."""
    return (
        df.withColumn(_PARTITION, partition_expr)
        .hint("rebalance", _PARTITION)
        .drop(_PARTITION)
    )


class SnapshotTable:
    """A table with atomic commits, so readers never see a partial write.

    Each commit writes a new data directory, then a small manifest mapping each partition to its
    current directory. Unchanged partitions are not rewritten. The manifest also stores the job's
    ``progress``, so data and job state stay consistent after a failure.

    Only one writer is supported at a time. It deletes its own files once the two latest versions
    no longer reference them, but never deletes files from earlier runs.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._empty = empty_table(spark, schema)
        self._written: set[str] = set()
        self._manifest = self._latest_manifest()

    def _latest_manifest(self) -> _Manifest:
        names = self._folder.names(_MANIFESTS)
        if not names:
            return _Manifest()
        return _Manifest(
            **json.loads(self._folder.read_text(f"{_MANIFESTS}/{names[-1]}"))
        )

    @property
    def exists(self) -> bool:
        return self._manifest.version > 0

    @property
    def progress(self) -> dict:
        """Metadata about the input processed as of the last commit."""
        return self._manifest.progress

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        paths = [
            f"{self._folder.path}/{data_dir}/{_PARTITION}={partition}"
            for partition, data_dir in self._manifest.folders.items()
            if partitions is None or partition in partitions
        ]
        if not paths:
            return self._empty
        reader = self._spark.read.schema(self._empty.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*paths)

    def overwrite(self, df: DataFrame, progress: dict | None = None) -> None:
        """Overwrite the whole table. ``df`` may be derived from this table."""
        self._commit(df, lit(_DEFAULT_PARTITION), {}, progress)

    def replace_partitions(
        self,
        df: DataFrame,
        partition_expr: Column,
        progress: dict | None = None,
        emptied: Collection[str] = (),
    ) -> None:
        """Overwrite the partitions present in ``df`` and drop any others listed in ``emptied``.

        Partition values must be dates, numbers or strings that need no path escaping.
        """
        retained_partitions = {
            name: data_dir
            for name, data_dir in self._manifest.folders.items()
            if name not in emptied
        }
        self._commit(df, partition_expr, retained_partitions, progress)

    def merge_partitions(
        self,
        changes: DataFrame,
        partition_expr: Column,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions affected by ``changes`` with ``merge_fn(existing_rows, changes)``."""
        if affected_partitions := changes.agg(
            collect_set(partition_expr.cast("string"))
        ).first()[0]:
            self.replace_partitions(
                cluster_by_partition(
                    merge_fn(self.read(affected_partitions), changes), partition_expr
                ),
                partition_expr,
            )

    def _commit(
        self,
        df: DataFrame,
        partition_expr: Column,
        retained_partitions: dict,
        progress: dict | None,
    ) -> None:
        old_manifest = self._manifest
        data_dir = f"{old_manifest.version + 1:012d}-{uuid.uuid4().hex}"
        output_df = df.select(
            *self._empty.columns, partition_expr.cast("string").alias(_PARTITION)
        )
        output_df.write.partitionBy(_PARTITION).parquet(
            f"{self._folder.path}/{data_dir}"
        )
        written_partitions = dict.fromkeys(
            self._folder.partitions(_PARTITION, data_dir), data_dir
        )

        new_manifest = _Manifest(
            old_manifest.version + 1,
            retained_partitions | written_partitions,
            old_manifest.progress | (progress or {}),
        )
        if self._latest_manifest() != old_manifest:
            raise FileExistsError(f"{self._folder.path} was changed by another writer")
        self._folder.create_text(new_manifest.file, json.dumps(asdict(new_manifest)))
        self._manifest = new_manifest

        self._written |= {data_dir, new_manifest.file}
        for name in (
            self._written - new_manifest.files_in_use - old_manifest.files_in_use
        ):
            self._folder.remove(name)
            self._written.remove(name)
