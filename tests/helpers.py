"""Helpers for building small test tables and inspecting results."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from dataclasses import dataclass
from datetime import datetime, timedelta
from io import StringIO
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyline.sources.tables import SCHEMAS

START = datetime(2024, 3, 31)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``, the day European daylight saving time begins."""
    return START + timedelta(seconds=seconds)


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Omitted columns are null."""
    columns = [column.split() for column in SCHEMAS[name].split(", ")]
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            [(column_name, _ARROW_TYPES[dtype]) for column_name, dtype in columns]
        ),
    )


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows), SCHEMAS[name])


def make_request(request_id: int, offset_seconds: float, **fields) -> dict:
    """Build a successful page view with a one-second arrival delay. ``fields`` override the defaults."""
    defaults = {
        "ip": "192.0.2.1",
        "method": "GET",
        "url": "/",
        "status": 200,
        "bytes": 1,
    }
    timestamps = {"ts": at(offset_seconds), "received_at": at(offset_seconds + 1)}
    return {"request_id": request_id, **defaults, **timestamps, **fields}


def tracks(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a tracks DataFrame with sequential IDs starting at 1."""
    return table(
        spark,
        "tracks",
        [{"track_id": track_id, **row} for track_id, row in enumerate(rows, 1)],
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def read_csv_text(directory: Path) -> str:
    """Return the contents of the only CSV file in ``directory``."""
    (part_file,) = directory.glob("*.csv")
    return part_file.read_text(encoding="utf-8")


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@dataclass
class IOMetrics:
    """Input, shuffle write and output record counts for a group of Spark jobs."""

    read_records: int = 0
    shuffled_records: int = 0
    written_records: int = 0


@contextmanager
def counting_work(spark: SparkSession) -> Iterator[IOMetrics]:
    """Yield I/O metrics for all jobs in the block, populated on exit. The session must retain their stages."""
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = IOMetrics()
    context.setJobGroup(job_group, "counting records")
    try:
        yield metrics
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context._jsc.sc().statusStore()
    for stage_id in {
        stage
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job_id).stageIds
    }:
        stage = store.lastStageAttempt(stage_id)
        metrics.read_records += stage.inputRecords()
        metrics.shuffled_records += stage.shuffleWriteRecords()
        metrics.written_records += stage.outputRecords()
