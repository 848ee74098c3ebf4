"""Streaming jobs over the request log: server health, rate alerts, sessions and abandoned carts.

Lateness is determined by each record's own arrival delay rather than by its micro-batch, so
results do not depend on batch boundaries. Results are complete at any point in time: open windows
and sessions are included with their current values.

Input files are expected in ``received_at`` order, within a tolerance of ``order_slack``. A record
read later than that may belong to a closed window. It is then written to ``out_of_order``, so
every on-time record is either counted or reported.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    timestamp_millis,
    to_date,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyline.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    from_instant,
    seconds,
    to_instant,
)
from tallyline.functions.web import has_status_class, succeeded
from tallyline.operators.copies import deduplicate_within_batches, deduplicate_hot_keys
from tallyline.operators.ordered import Ordered
from tallyline.operators.sessions import merge_partial_sessions, build_partial_sessions
from tallyline.plans.clients.journeys import SESSION_GAP
from tallyline.plans.clients.records import filter_attributable_requests
from tallyline.sources.ledgers import IdempotentTable
from tallyline.sources.tables import SCHEMAS
from tallyline.streaming.runner import (
    BatchHandler,
    start_foreach_batch,
    read_watermark_millis,
)
from tallyline.streaming.sinks import StatefulSinkTable

# The initial watermark drops everything up to the Unix epoch, which is exactly what an unset clock
# reports. Shift event times forward by enough whole days that even year 1 falls after the epoch.
_EVENT_TIME_OFFSET_SECONDS = 719_163 * SECONDS_PER_DAY
_RECORD_SCHEMA = "request_id bigint, ts timestamp_ntz, received_at timestamp_ntz"


def _to_event_time(time_column: str) -> Column:
    return to_instant(col(time_column) + seconds(_EVENT_TIME_OFFSET_SECONDS))


def _from_event_time(event_time: Column) -> Column:
    return from_instant(event_time) - seconds(_EVENT_TIME_OFFSET_SECONDS)


def _has_address() -> Column:
    """Check whether an on-time request is attributable. It always has a timestamp, so only the IP matters."""
    return col("ip").isNotNull()


def _append_by_arrival_date(table: IdempotentTable, records: DataFrame) -> None:
    table.add(
        deduplicate_hot_keys(records, "request_id").withColumn(
            "day", to_date("received_at")
        )
    )


class _RequestJob:
    """Base job that counts each request arriving within ``max_delay`` seconds once and persists the results."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        table_name: str,
        schema: str,
        max_delay: int,
        order_slack: int,
    ):
        self._spark = spark
        self._table = StatefulSinkTable(spark, f"{output_dir}/{table_name}", schema)
        self.out_of_order = IdempotentTable(
            spark, f"{output_dir}/out_of_order", _RECORD_SCHEMA, "request_id"
        )
        self._checkpoint = f"{output_dir}/_checkpoint/{table_name}"
        self._is_timely = (
            col("received_at") - col("ts") <= seconds(max_delay)
        ).eqNullSafe(True)
        self._delay = f"{max_delay + order_slack} seconds"

    def result(self) -> DataFrame:
        return self._table.read()

    def _events(self, requests: DataFrame, *columns: Column | str) -> DataFrame:
        """Select ``columns`` from the on-time requests, deduplicated and watermarked on ``event_time``."""
        events = requests.where(self._is_timely).select(
            "request_id", _to_event_time("ts").alias("event_time"), *columns
        )
        return (
            deduplicate_within_batches(events, "request_id")
            .withWatermark("event_time", self._delay)
            .dropDuplicates(["request_id", "event_time"])
        )

    def _horizon(self, batch_id: int) -> Column:
        """Return the batch's watermark as a ``ts`` value. Later batches drop requests at or before it."""
        watermark_millis = read_watermark_millis(
            self._spark, self._checkpoint, batch_id
        )
        return _from_event_time(timestamp_millis(lit(watermark_millis)))

    def _side_tables(self, batch_id: int) -> dict[IdempotentTable, Column]:
        """Map each side output table for uncounted requests to the predicate that selects its records."""
        return {
            self.out_of_order: (col("kind") == "due")
            & (col("ts") <= self._horizon(batch_id - 1))
        }

    def _side_columns(self) -> list[Column | str]:
        """Return the request columns required by the side output tables."""
        return ["request_id", "ts", "received_at"]

    def _follow(
        self,
        results: DataFrame,
        requests: DataFrame,
        is_eligible: Column,
        merge_batch: BatchHandler,
        interval: str | None,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``merge_batch`` once per batch of ``results`` and writes the side outputs.

        ``requests`` bypasses the stateful operators and is unioned with ``results``, so both share the
        same micro-batches. Eligible, on-time requests are tagged ``due``, meaning they should be counted.
        """
        kind = when(is_eligible & self._is_timely, "due").otherwise("left_out")
        # A single future-dated record would advance the watermark past all others. Spark uses the
        # minimum watermark in a query, so this branch bounds it by arrival time. The branch must
        # see every request, so it is only filtered inside foreachBatch.
        side_records = (
            requests.select(
                *self._side_columns(),
                kind.alias("kind"),
                _to_event_time("received_at").alias("arrival"),
            )
            .withWatermark("arrival", self._delay)
            .drop("arrival")
        )
        is_result = col("kind") == "result"

        def build_batch_filter(batch_id: int) -> Column:
            return reduce(or_, self._side_tables(batch_id).values(), is_result)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            side_tables = self._side_tables(batch_id)
            # This also consumes the whole batch, which stateful operators require to commit their state.
            result_count, *side_counts = batch.agg(
                count_if(is_result), *map(count_if, side_tables.values())
            ).first()
            for (side_table, predicate), count in zip(side_tables.items(), side_counts):
                if count:
                    _append_by_arrival_date(side_table, batch.where(predicate))
            if result_count and batch_id > self._table.last_batch:
                merge_batch(batch.where(is_result).select(*results.columns), batch_id)

        combined = results.withColumn("kind", lit("result")).unionByName(
            side_records, allowMissingColumns=True
        )
        return start_foreach_batch(
            combined,
            process_batch,
            self._checkpoint,
            interval,
            output_mode,
            build_batch_filter,
            skip_empty=False,
        )

    def _follow_windows(
        self,
        windows: DataFrame,
        requests: DataFrame,
        is_eligible: Column,
        key_columns: list[str],
        window_seconds: int,
        interval: str | None,
    ) -> StreamingQuery:
        """Start a query that upserts each window's latest aggregates. Only open windows are rewritten."""

        def upsert_windows(updates: DataFrame, batch_id: int) -> None:
            merged = (
                self._table.open_rows()
                .join(updates, key_columns, "left_anti")
                .unionByName(updates)
            )
            is_open = col("window_start") + seconds(window_seconds) > self._horizon(
                batch_id
            )
            self._table.advance(merged, is_open, "window_start", batch_id)

        results = windows.withColumn(
            "window_start", _from_event_time(col("window.start"))
        ).drop("window")
        return self._follow(
            results, requests, is_eligible, upsert_windows, interval, "update"
        )


class ErrorWindows(_RequestJob):
    """Aggregate traffic and server errors per five-minute window. Undated and late requests go to ``set_aside``."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        max_delay: int = 10 * SECONDS_PER_MINUTE,
        order_slack: int = SECONDS_PER_HOUR,
    ):
        schema = (
            "window_start timestamp_ntz, requests bigint, server_errors bigint, "
            "total_bytes bigint, error_rate double"
        )
        super().__init__(spark, output_dir, "windows", schema, max_delay, order_slack)
        self.set_aside = IdempotentTable(
            spark, f"{output_dir}/set_aside", SCHEMAS["requests"], "request_id"
        )

    def start(
        self, requests: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        window_seconds = 5 * SECONDS_PER_MINUTE
        windows = (
            self._events(requests, "status", "bytes")
            .groupBy(window("event_time", f"{window_seconds} seconds"))
            .agg(
                F.count("*").alias("requests"),
                count_if(has_status_class(5)).alias("server_errors"),
                F.sum("bytes").alias("total_bytes"),
            )
            .withColumn("error_rate", col("server_errors") / col("requests"))
        )
        return [
            self._follow_windows(
                windows, requests, lit(True), ["window_start"], window_seconds, interval
            )
        ]

    def _side_tables(self, batch_id: int) -> dict[IdempotentTable, Column]:
        return super()._side_tables(batch_id) | {
            self.set_aside: col("kind") == "left_out"
        }

    def _side_columns(self) -> list[Column | str]:
        """Keep all columns for quarantined requests; null the extra ones elsewhere to avoid carrying long strings."""
        base_columns = super()._side_columns()
        extra_columns = [
            name
            for name in StructType.fromDDL(SCHEMAS["requests"]).names
            if name not in base_columns
        ]
        return [
            *base_columns,
            *(when(~self._is_timely, col(name)).alias(name) for name in extra_columns),
        ]


class RateAlerts(_RequestJob):
    """Flag IPs that exceed ``rate_limit`` requests in a one-minute window sliding every 20 seconds.

    An alert is written as soon as the limit is exceeded, and its counts are updated until the window closes.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        rate_limit: int = 30,
        max_delay: int = 10 * SECONDS_PER_MINUTE,
        order_slack: int = SECONDS_PER_HOUR,
    ):
        schema = "ip string, window_start timestamp_ntz, requests bigint, client_errors bigint"
        super().__init__(spark, output_dir, "alerts", schema, max_delay, order_slack)
        self._rate_limit = rate_limit

    def start(
        self, requests: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        alerts = (
            self._events(filter_attributable_requests(requests), "ip", "status")
            .groupBy(
                "ip",
                window("event_time", f"{SECONDS_PER_MINUTE} seconds", "20 seconds"),
            )
            .agg(
                F.count("*").alias("requests"),
                count_if(has_status_class(4)).alias("client_errors"),
            )
            .where(col("requests") > self._rate_limit)
        )
        return [
            self._follow_windows(
                alerts,
                requests,
                _has_address(),
                ["ip", "window_start"],
                SECONDS_PER_MINUTE,
                interval,
            )
        ]


class LiveSessions(_RequestJob):
    """Sessionize requests by IP. A delayed request can still extend or merge open sessions.

    Spark's ``session_window`` would shuffle all requests for an IP to one task and emit a
    session only after it ends. Instead, each batch is pre-aggregated into a few partial sessions
    per IP, which are then merged with the open sessions.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        gap: int = SESSION_GAP,
        max_delay: int = SECONDS_PER_HOUR,
        order_slack: int = SECONDS_PER_HOUR,
    ):
        schema = (
            "ip string, started_at timestamp_ntz, ended_at timestamp_ntz, requests bigint, "
            "total_bytes bigint"
        )
        super().__init__(spark, output_dir, "sessions", schema, max_delay, order_slack)
        self._gap = gap

    def start(
        self, requests: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        events = self._events(
            filter_attributable_requests(requests), "ip", "ts", "bytes"
        )
        return [self._follow(events, requests, _has_address(), self._extend, interval)]

    def _extend(self, batch: DataFrame, batch_id: int) -> None:
        measures = {"requests": F.sum, "total_bytes": F.sum}
        events = batch.withColumns({"requests": lit(1), "total_bytes": col("bytes")})
        partial_sessions = build_partial_sessions(
            events, ["ip"], self._gap, measures
        ).drop("slot")
        sessions = merge_partial_sessions(
            self._table.open_rows().unionByName(partial_sessions),
            ["ip"],
            self._gap,
            measures,
        )
        is_open = col("ended_at") + seconds(self._gap) > self._horizon(batch_id)
        self._table.advance(sessions, is_open, "started_at", batch_id)


class AbandonedCarts(_RequestJob):
    """Match each cart addition to the next order from the same IP within ``order_timeout`` seconds.

    A stream-stream join would pair every addition from a high-traffic IP with every one of its
    orders. Instead, recent additions and orders are kept as state, and an ordered scan over both
    finds the next order for each addition.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        order_timeout: int = 30 * SECONDS_PER_MINUTE,
        max_delay: int = SECONDS_PER_HOUR,
        order_slack: int = SECONDS_PER_HOUR,
    ):
        schema = (
            "request_id bigint, ip string, ts timestamp_ntz, is_order boolean, "
            "ordered_at timestamp_ntz"
        )
        super().__init__(spark, output_dir, "carts", schema, max_delay, order_slack)
        self._patience = order_timeout

    def start(
        self, requests: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        is_order = succeeded("POST", "/order")
        is_cart_or_order = succeeded("POST", "/cart") | is_order
        events = self._events(
            filter_attributable_requests(requests).where(is_cart_or_order),
            "ip",
            "ts",
            is_order.alias("is_order"),
        )
        return [
            self._follow(
                events,
                requests,
                _has_address() & is_cart_or_order,
                self._match,
                interval,
            )
        ]

    def _match(self, batch: DataFrame, batch_id: int) -> None:
        ts = col("ts")
        is_order = col("is_order")
        order_timeout = seconds(self._patience)
        open_events = self._table.open_rows().drop("ordered_at")
        latest_first = [ts.desc(), is_order.desc(), "request_id"]
        timeline = Ordered.by(
            open_events.unionByName(batch.select(*open_events.columns)),
            ["ip"],
            latest_first,
        )
        next_order = col("next_order")
        matched = timeline.scan(
            previous={"next_order": when(is_order, ts)}
        ).rows.withColumn(
            "ordered_at", when(next_order - ts <= order_timeout, next_order)
        )
        is_open = ts + order_timeout > self._horizon(batch_id)
        self._table.advance(matched.where(is_open | ~is_order), is_open, "ts", batch_id)

    def result(self) -> DataFrame:
        additions = self._table.read().where(~col("is_order"))
        return additions.select(
            "request_id",
            "ip",
            col("ts").alias("added_at"),
            "ordered_at",
            col("ordered_at").isNull().alias("abandoned"),
        )
