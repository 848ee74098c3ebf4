"""Tests for streaming jobs, restarted after each input file and after mid-batch failures."""

from collections.abc import Callable
from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyline.sources.storage import Folder
from tallyline.sources.tables import stream_table
from tallyline.streaming.chart import TrackChart
from tallyline.streaming.logs import LiveLogReports, LogIngest
from tallyline.streaming.requests import (
    AbandonedCarts,
    ErrorWindows,
    LiveSessions,
    RateAlerts,
)
from tallyline.streaming.runner import await_all, read_watermark_millis
from tests.comparison import assert_same_rows
from tests.helpers import (
    arrow_table,
    at,
    read_csv_text,
    make_request,
    collect_rows,
    tracks,
)

SECONDS_PER_YEAR = 365 * 86400
EPOCH = datetime(1970, 1, 1)


class FileStreamHarness:
    """Write one table's rows to a file source directory and restart a job to process them."""

    def __init__(self, spark, base_dir: Path, table: str, job_factory: Callable):
        self.input = base_dir / "in"
        self.output = base_dir / "out"
        self.input.mkdir()
        self._stream = stream_table(spark, str(self.input), table)
        self._table = table
        self._make_job = job_factory
        self.queries = []

    def deliver(self, *rows: dict):
        if rows:
            file_index = len(list(self.input.iterdir()))
            pq.write_table(
                arrow_table(self._table, list(rows)),
                self.input / f"{file_index}.parquet",
            )
        job = self._make_job(str(self.output))
        self.queries = job.start(self._stream)
        await_all(self.queries)
        return job

    def rows_read(self) -> int:
        """Return the last run's input row count, counting each row once per scan."""
        return sum(
            progress.numInputRows
            for query in self.queries
            for progress in query.recentProgress
        )


@pytest.fixture
def feed_for(spark, tmp_path):
    return partial(FileStreamHarness, spark, tmp_path)


@pytest.fixture(params=["before", "after"])
def crash(request, monkeypatch):
    """Deliver rows and inject a failure just before or after the job's first new version commit."""
    original_create_text = Folder.create_text

    def failing_create_text(*args):
        if request.param == "after":
            original_create_text(*args)
        raise OSError("lost the connection")

    def deliver_with_failure(harness: FileStreamHarness, *rows: dict) -> None:
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Folder, "create_text", failing_create_text)
            harness.deliver(*rows)

    return deliver_with_failure


def make_log_line(line_id: int, url: str | None) -> dict:
    """A made-up line; without a URL it is a stray message."""
    value = (
        f'192.0.2.1 - - [31/Mar/2024:02:30:00 +0000] "GET {url} HTTP/1.1" 200 5 "-" "-"'
    )
    row = {"line_id": line_id, "server_name": "web", "received_at": at(line_id)}
    return row | {"value": value if url else "stray"}


def test_log_ingest_deduplicates_lines_regardless_of_delay(spark, feed_for):
    harness = feed_for("access_log", partial(LogIngest, spark))
    initial_lines = (make_log_line(1, "/a"), make_log_line(2, None))
    harness.deliver(
        *initial_lines, *initial_lines, make_log_line(SECONDS_PER_YEAR, "/b")
    )
    job = harness.deliver(*initial_lines, make_log_line(3, "/a"))
    assert_same_rows(
        collect_rows(job.result(), "line_id", "url"),
        [(1, "/a"), (3, "/a"), (SECONDS_PER_YEAR, "/b")],
    )
    assert collect_rows(job.store.quarantine(), "line_id", "value") == [(2, "stray")]


def test_top_urls_are_ranked_by_total_hits_across_batches(spark, feed_for, crash):
    def make_batch(prefix):
        urls = [f"/{prefix}{i}" for i in range(10)] * 3 + ["/steady"] * 2
        return [make_log_line(0, url) for url in urls]

    harness = feed_for("access_log", partial(LiveLogReports, spark))
    harness.deliver(*make_batch("a"))
    report_path = harness.output / "log_analysis_top_10_accessed_urls"
    assert "/steady" not in read_csv_text(report_path)
    crash(harness, *make_batch("b"))
    harness.deliver()
    runners_up = [f"/a{i},3" for i in range(9)]
    assert read_csv_text(report_path).splitlines() == [
        "url,hits",
        "/steady,4",
        *runners_up,
    ]


def test_error_windows_count_exactly_once_and_quarantine_late_requests(
    spark, feed_for, crash
):
    harness = feed_for("requests", partial(ErrorWindows, spark))
    error = make_request(1, 299, status=503)
    future_request = make_request(2, SECONDS_PER_YEAR, received_at=at(300))
    epoch_request = make_request(5, 0, ts=EPOCH, received_at=EPOCH)
    harness.deliver(
        epoch_request, error, error, future_request, make_request(3, 300, ts=None)
    )
    on_time, late = (make_request(n, 0, received_at=at(n)) for n in (600, 601))
    crash(harness, error, on_time, late, make_request(4, 602, bytes=None))
    job = harness.deliver()
    assert_same_rows(
        job.result().collect(),
        [
            (EPOCH, 1, 0, 1, 0.0),
            (at(0), 2, 1, 2, 0.5),
            (at(600), 1, 0, None, 0.0),
            (at(SECONDS_PER_YEAR), 1, 0, 1, 0.0),
        ],
    )
    assert_same_rows(collect_rows(job.set_aside.read(), "request_id"), [(3,), (601,)])


def test_error_windows_scan_input_only_twice(spark, feed_for):
    harness = feed_for("requests", partial(ErrorWindows, spark))
    job = harness.deliver(
        *(make_request(n, n) for n in range(9)), make_request(9, 0, received_at=at(601))
    )
    assert collect_rows(job.result(), "requests") == [(9,)]
    assert collect_rows(job.set_aside.read(), "request_id") == [(9,)]
    assert harness.rows_read() == 2 * 10


def test_quarantines_full_rows_once_even_if_batch_has_no_valid_requests(
    spark, feed_for
):
    late = make_request(1, 0, received_at=at(86400), referer="-", user_agent="curl")
    missing_ts = {"request_id": 2, "received_at": at(86400)}
    missing_received_at = make_request(3, 0, received_at=None)
    harness = feed_for("requests", partial(ErrorWindows, spark))
    assert harness.deliver(late, late).result().isEmpty()
    harness.deliver(make_request(4, 86400))
    job = harness.deliver(
        late, missing_ts, missing_ts, missing_received_at, make_request(5, 0)
    )
    columns = arrow_table("requests", []).column_names
    expected_rows = [
        tuple(row.get(name) for name in columns)
        for row in (late, missing_ts, missing_received_at)
    ]
    assert_same_rows(collect_rows(job.set_aside.read(), *columns), expected_rows)
    assert collect_rows(job.out_of_order.read(), "request_id") == [(5,)]
    assert collect_rows(job.result(), "window_start", "requests") == [(at(86400), 1)]


@pytest.mark.parametrize(
    ("job_class", "time", "rows_per_request"),
    [
        (ErrorWindows, "window_start", 1),
        (partial(RateAlerts, rate_limit=0), "window_start", 3),
        (LiveSessions, "started_at", 1),
        (AbandonedCarts, "added_at", 1),
    ],
    ids=["windows", "alerts", "sessions", "carts"],
)
def test_on_time_request_is_counted_or_recorded_as_out_of_order(
    spark, feed_for, job_class, time, rows_per_request
):
    def make_cart_request(request_id, ts):
        return make_request(
            request_id, 0, method="POST", url="/cart", ts=ts, received_at=ts
        )

    expected_times = [
        datetime(1, 1, 1, 0, 5),
        datetime(1969, 12, 31, 12),
        EPOCH,
        at(86400),
    ]
    harness = feed_for("requests", partial(job_class, spark))
    harness.deliver(
        *(
            make_cart_request(request_id, ts)
            for request_id, ts in enumerate(expected_times)
        )
    )
    expected_times.append(at(86400 - 3000))
    job = harness.deliver(
        make_cart_request(4, expected_times[-1]),
        make_cart_request(5, at(0)),
        make_cart_request(5, at(0)),
    )
    actual_times = [
        row[0] for row in job.result().selectExpr(f"cast({time} AS string)").collect()
    ]
    assert len(actual_times) == rows_per_request * len(expected_times) and set(
        map(str, expected_times)
    ) <= set(actual_times)
    assert collect_rows(job.out_of_order.read(), "request_id", "ts") == [(5, at(0))]


def test_finalized_windows_are_not_rewritten(spark, feed_for):
    harness = feed_for("requests", partial(RateAlerts, spark, rate_limit=0))
    harness.deliver(make_request(1, 30), make_request(2, 20000))
    harness.deliver(make_request(3, 20100))
    finalized_files = set(harness.output.glob("alerts/final/**/*.parquet"))
    assert spark.read.parquet(*map(str, finalized_files)).count() == 3
    assert harness.deliver(make_request(4, 20200)).result().count() == 12
    assert set(harness.output.glob("alerts/final/**/*.parquet")) == finalized_files


def test_alert_is_emitted_immediately_and_updated_without_duplicates(spark, feed_for):
    harness = feed_for("requests", partial(RateAlerts, spark, rate_limit=2))
    assert (
        harness.deliver(*[make_request(1, 0)] * 5, make_request(2, 59))
        .result()
        .isEmpty()
    )
    assert collect_rows(harness.deliver(make_request(3, 59, status=404)).result()) == [
        ("192.0.2.1", at(0), 3, 1)
    ]
    job = harness.deliver(
        make_request(4, 30, received_at=at(70)), make_request(5, 60, ip=None)
    )
    assert_same_rows(
        collect_rows(job.result(), "window_start", "requests"),
        [(at(0), 4), (at(20), 3)],
    )


def test_state_is_evicted_as_watermark_advances(spark, feed_for):
    harness = feed_for("requests", partial(RateAlerts, spark))
    harness.deliver(
        *(make_request(n, n * 60) for n in range(50)), make_request(50, 86400)
    )
    operators = harness.queries[0].lastProgress.stateOperators
    # Only the last request remains in state: one deduplication key and three sliding windows.
    assert sorted(operator.numRowsTotal for operator in operators) == [1, 3]


def test_delayed_request_merges_two_sessions(spark, feed_for, crash):
    harness = feed_for("requests", partial(LiveSessions, spark))
    assert (
        harness.deliver(make_request(1, 0), make_request(2, 3600)).result().count() == 2
    )
    harness.deliver(
        make_request(3, 1800, received_at=at(5400)),
        make_request(4, 1, received_at=at(5400)),
    )
    crash(harness, make_request(5, 90000))
    job = harness.deliver()
    assert_same_rows(
        collect_rows(job.result(), "started_at", "ended_at", "requests"),
        [(at(0), at(3600), 3), (at(90000), at(90000), 1)],
    )


def test_sessions_scan_input_only_twice(spark, feed_for):
    harness = feed_for("requests", partial(LiveSessions, spark))
    job = harness.deliver(*(make_request(n, n) for n in range(10)))
    assert collect_rows(job.result(), "requests") == [(10,)]
    assert harness.rows_read() == 2 * 10


def test_batch_without_output_runs_one_spark_job(spark, feed_for, monkeypatch):
    monkeypatch.setattr(LiveSessions, "_extend", lambda *_: None)
    harness = feed_for("requests", partial(LiveSessions, spark))
    harness.deliver(make_request(1, 0))
    (query,) = harness.queries
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup(query.runId)
    assert len(job_ids) == query.lastProgress.batchId + 1


def test_session_watermark_follows_all_arrivals_and_ignores_future_event_times(
    spark, feed_for
):
    harness = feed_for("requests", partial(LiveSessions, spark))
    harness.deliver(
        make_request(1, SECONDS_PER_YEAR, received_at=at(0)),
        make_request(2, 86400, ip=None, ts=None),
    )
    in_order = make_request(3, 86000, ip="", bytes=None)
    out_of_order = make_request(4, 40000)
    excluded = (
        make_request(5, 40000, ip=None),
        make_request(6, 0, received_at=at(86400)),
        make_request(7, 0, received_at=None),
    )
    job = harness.deliver(in_order, in_order, out_of_order, out_of_order, *excluded)
    assert_same_rows(
        collect_rows(job.result(), "ip", "started_at", "requests", "total_bytes"),
        [("192.0.2.1", at(SECONDS_PER_YEAR), 1, 1), ("", at(86000), 1, None)],
    )
    assert collect_rows(job.out_of_order.read(), "request_id", "ts", "received_at") == [
        (4, at(40000), at(40001))
    ]


def test_cart_is_marked_abandoned_until_order_arrives(spark, feed_for, crash):
    def post(request_id, second, url, **fields):
        return make_request(request_id, second, method="POST", url=url, **fields)

    harness = feed_for("requests", partial(AbandonedCarts, spark))
    job = harness.deliver(
        post(1, -1, "/cart"), post(2, 0, "/cart?x"), post(3, 9, "/cart", ip="other")
    )
    assert collect_rows(job.result(), "abandoned") == [(True,)] * 3
    crash(
        harness,
        post(4, 1800, "/order"),
        post(5, 1800, "/cart"),
        post(6, 90000, "/cart"),
    )
    job = harness.deliver()
    assert_same_rows(
        collect_rows(job.result(), "request_id", "ordered_at"),
        [(1, None), (2, at(1800)), (3, None), (5, at(1800)), (6, None)],
    )


def test_chart_handles_late_updates_decreases_and_deletes(spark, feed_for, crash):
    def make_track_update(update_id, track_id, second, **values):
        return {
            "update_id": update_id,
            "track_id": track_id,
            "updated_at": at(second),
            **values,
        }

    def collect_chart(job):
        return collect_rows(
            job.result().orderBy("position"), "track_id", "track_name", "streams"
        )

    catalog_df = tracks(
        spark, *({"streams": streams} for streams in (50, 40, 30, 20, 10))
    )
    harness = feed_for("track_updates", partial(TrackChart, catalog_df, k=2, reserve=3))
    job = harness.deliver(
        make_track_update(1, 9, 5, track_name="new"),
        make_track_update(2, 1, 5, streams=1),
    )
    assert collect_chart(job) == [(2, None, 40), (3, None, 30)]
    crash(
        harness,
        make_track_update(3, 9, 1, streams=99),
        make_track_update(4, 1, 4, streams=100),
    )
    assert collect_chart(harness.deliver()) == [(9, "new", 99), (2, None, 40)]
    job = harness.deliver(
        *(
            make_track_update(10 + track_id, track_id, 9, removed=True)
            for track_id in (2, 9)
        )
    )
    assert collect_chart(job) == [(3, None, 30), (4, None, 20)]


def test_new_chart_candidate_lookup_reads_only_its_bucket(spark, feed_for):
    def make_track_update(update_id, **values):
        return {
            "update_id": update_id,
            "track_id": 7,
            "updated_at": at(update_id),
            **values,
        }

    catalog_df = tracks(spark, *({"streams": streams} for streams in range(200)))
    harness = feed_for(
        "track_updates",
        partial(TrackChart, catalog_df, k=1, reserve=3, buckets=8, batches_per_log=2),
    )
    harness.deliver(make_track_update(1, track_name="renamed"))
    harness.deliver(make_track_update(2, artists_name="credited"))
    initial_dir, compacted_dir = sorted(harness.output.glob("catalog/0*"))
    assert len(list(compacted_dir.glob("part=*"))) == 1
    for file in initial_dir.glob("part=*/*.parquet"):
        file.write_text("no longer readable")
    assert collect_rows(
        harness.deliver(make_track_update(3, streams=999)).result()
    ) == [(1, 7, "renamed", "credited", 999)]


def test_rejects_unknown_offset_log_version(spark, tmp_path):
    (tmp_path / "offsets").mkdir()
    (tmp_path / "offsets" / "0").write_text('v9\n{"batchWatermarkMs": 5}')
    with pytest.raises(RuntimeError, match="version v9"):
        read_watermark_millis(spark, str(tmp_path), 0)
