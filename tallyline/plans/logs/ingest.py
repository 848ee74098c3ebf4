"""Ingestion of raw log lines into a typed table, with a quarantine for lines that fail to parse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, to_date, when

from tallyline.functions.log_lines import FIELDS
from tallyline.operators.copies import deduplicate_hot_keys
from tallyline.plans.logs.parsing import REQUEST_SCHEMA, validate_lines, parse_tolerant
from tallyline.sources.ledgers import IdempotentTable
from tallyline.sources.tables import SCHEMAS, read_table
from tallyline.sources.workspace import scratch_path

STORED, QUARANTINED = "stored", "quarantined"


def add_partition_columns(access_log: DataFrame) -> DataFrame:
    """Validate lines and add the ``outcome`` and ``day`` columns. Only rejected lines keep their raw text."""
    is_rejected = col("reason").isNotNull()
    return validate_lines(access_log).withColumns(
        {
            "outcome": when(is_rejected, QUARANTINED).otherwise(STORED),
            "day": to_date(coalesce("timestamp", "received_at")),
            "value": when(is_rejected, col("value")),
        }
    )


class LogStore:
    """Parsed requests and quarantined lines, partitioned as ``outcome=<stored or quarantined>/day=<date>``.

    ``day`` is the UTC request date for parsed lines and the arrival date for rejected lines. Both are
    subpartitioned by ``delivery`` date. That date is available without parsing, so a load can find
    previously stored duplicates before reading the raw text.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{SCHEMAS['access_log']}, {REQUEST_SCHEMA}, reason string"
        self._lines = IdempotentTable(
            spark, path, schema, "line_id", "outcome string, day date, delivery date"
        )

    def load(self, access_log: DataFrame) -> None:
        """Append lines that are not yet stored. Idempotent, even after a partial failure.

        Each line is parsed, shuffled and written once, and nothing is cached.
        """
        lines = deduplicate_hot_keys(access_log, "line_id").withColumn(
            "delivery", to_date("received_at")
        )
        self._lines.add(add_partition_columns(lines), keys=lines)

    def replay(self) -> None:
        """Store the quarantined lines that :func:`parse_tolerant` accepts, without rereading the raw log.

        A recovered request keeps its rejection ``reason``. That is the only record of the recovery, so
        the two tables stay consistent after a failure and replays are idempotent.
        """
        quarantined = self._lines.read(outcome=QUARANTINED)
        recovered = parse_tolerant(
            quarantined.withColumnRenamed("reason", "rejected_for")
        ).withColumns(
            {"reason": col("rejected_for"), "value": lit(None).cast("string")}
            | {"outcome": lit(STORED), "day": to_date("timestamp")}
        )
        self._lines.add(recovered, keys=quarantined, outcome=STORED)

    def requests(self) -> DataFrame:
        """Return the requests parsed from well-formed and recovered lines."""
        return self._lines.read(outcome=STORED).select(
            "line_id", "server_name", *FIELDS, "day"
        )

    def quarantine(self) -> DataFrame:
        """Return all rejected lines verbatim, with a ``recovered`` flag and the parsed fields if recovered."""
        quarantined = self._lines.read(outcome=QUARANTINED).drop(
            *FIELDS, "outcome", "delivery"
        )
        recovered = (
            self._lines.read(outcome=STORED)
            .dropna(subset="reason")
            .select("line_id", *FIELDS)
        )
        return quarantined.join(recovered, "line_id", "left").withColumn(
            "recovered", col("timestamp").isNotNull()
        )

    def outcomes(self) -> DataFrame:
        """Count lines and bytes per day and outcome: ``stored``, or the rejection reason if not recovered."""
        stored = self.requests().select("day", lit(STORED).alias("outcome"), "bytes")
        rejected = (
            self.quarantine()
            .where(~col("recovered"))
            .select("day", col("reason").alias("outcome"))
        )
        return (
            stored.unionByName(rejected, allowMissingColumns=True)
            .groupBy("day", "outcome")
            .agg(count("*").alias("lines"), F.sum("bytes").alias("total_bytes"))
        )


def run_log_ingest(access_log: DataFrame, output_dir: str) -> DataFrame:
    """Load ``access_log`` into the :class:`LogStore` at ``output_dir`` and summarise the store."""
    store = LogStore(access_log.sparkSession, output_dir)
    store.load(access_log)
    return store.outcomes()


def run_quarantine_replay(spark: SparkSession, store_dir: str) -> DataFrame:
    """Replay the quarantine of the :class:`LogStore` at ``store_dir`` and return each line's recovery status."""
    store = LogStore(spark, store_dir)
    store.replay()
    return store.quarantine().select("line_id", "reason", "recovered", *FIELDS)


def query_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_log_ingest(
        read_table(spark, data_dir, "access_log"), scratch_path(spark, "log-store")
    )


def query_log_quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    store_dir = scratch_path(spark, "log-store")
    LogStore(spark, store_dir).load(read_table(spark, data_dir, "access_log"))
    return run_quarantine_replay(spark, store_dir)
