"""Materialize intermediate results so they are computed once and survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Row

from tallyline.sources.storage import Folder
from tallyline.sources.tables import store_table
from tallyline.sources.workspace import scratch_path, get_shared_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def collect_aggregates(rows: DataFrame, **aggregates: Column) -> Row:
    """Compute the named aggregates over ``rows`` and collect them as a single Row."""
    return rows.agg(*(expr.alias(name) for name, expr in aggregates.items())).collect()[
        0
    ]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def scratch_table(
    rows: DataFrame, file_format: str = "parquet", **options: str
) -> Iterator[DataFrame]:
    """Write ``rows`` to temporary files in the shared directory and delete them on exit."""
    folder = Folder(rows.sparkSession, scratch_path(rows.sparkSession, "scratch"))
    try:
        yield store_table(rows, f"{folder.path}/rows", file_format, **options)
    finally:
        folder.remove("rows")


class IterationStateTable:
    """The state of an iterative algorithm, replaced on every iteration.

    Each version is written as Parquet to the shared directory. A checkpoint would inherit its
    plan's size estimate, which grows with repeated joins until query planning stalls.
    """

    def __init__(self, rows: DataFrame):
        self._spark = rows.sparkSession
        self._folder = Folder(self._spark, scratch_path(self._spark, "loop"))
        self._version = 0
        self.replace(rows)

    def replace(self, rows: DataFrame) -> None:
        """Write the next version, which may be derived from the current one, then delete the old version."""
        self._version += 1
        path = f"{self._folder.path}/{self._version}"
        rows.write.parquet(path)
        self.rows = self._spark.read.schema(rows.schema).parquet(path)
        if self._version > 1:
            self._folder.remove(str(self._version - 1))
