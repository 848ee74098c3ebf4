"""Tests for log parsing and the log reporting and ingestion jobs.

All log lines here are synthetic, including the malformed ones.
"""

import shutil
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, to_date, udf

from tallyline.definitions import load_sql_definition
from tallyline.plans.logs import reports
from tallyline.plans.logs.ingest import LogStore
from tallyline.plans.logs.parsing import validate_lines, parse_lenient, parse_strict
from tallyline.plans.logs.totals import DailyTotals, run_daily_totals
from tallyline.sources.tables import read_table
from tests.comparison import assert_matches_sql
from tests.helpers import (
    at,
    counting_work,
    read_csv_text,
    get_query_plan,
    collect_rows,
    table,
)
from tests.odd_tables import OUTLIER_TIMESTAMPS

LOG_TIMESTAMP = "12/Mar/2024:05:03:07 +0330"


def line(
    ip="192.0.2.1",
    time=LOG_TIMESTAMP,
    request="GET /a?b=1",
    status=200,
    size="512",
    tail=' "r" "U A"',
):
    return f'{ip} - - [{time}] "{request} HTTP/1.1" {status} {size}{tail}'


def lines(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "value string")


def test_lenient_parsing_extracts_available_fields(spark):
    base_fields = ("192.0.2.1", LOG_TIMESTAMP, "GET", "/a?b=1", 200)
    expected = {
        line(): (*base_fields, 512, "r", "U A"),
        line(size="-"): (*base_fields, None, "", ""),
        line(size="3000000000", tail=""): (*base_fields, 3_000_000_000, "", ""),
        line(size="9" * 20): (*base_fields, None, "r", "U A"),
        line(tail=' "r" "a \\"b\\""'): (*base_fields, 512, "r", "a \\"),
        f" {line()}": ("", *base_fields[1:], 512, "r", "U A"),
        "stray message": ("stray", "", "", "", None, None, "", ""),
        "": ("", "", "", "", None, None, "", ""),
    }
    assert collect_rows(parse_lenient(lines(spark, *expected))) == list(
        expected.values()
    )


def test_strict_parsing_returns_utc_timestamp_or_rejection_reason(spark):
    expected = {
        line(): (datetime(2024, 3, 12, 1, 33, 7), None),
        line(time="31/mar/2024:02:30:00 +0000"): (datetime(2024, 3, 31, 2, 30), None),
        line(time="29/FEB/2024:23:00:00 -1800")
        + " more": (datetime(2024, 3, 1, 17), None),
        line(time="29/Feb/2023:00:00:00 +0000"): (None, "bad_time"),
        line(time="01/Mar/2024:24:00:00 +0000"): (None, "bad_time"),
        line(time="01/Mar/2024:00:00:00 +1801"): (None, "bad_time"),
        line(size="-"): (None, "bad_layout"),
        line(tail=""): (None, "bad_layout"),
        "  ": (None, "blank"),
    }
    validated_df = validate_lines(lines(spark, *expected))
    assert collect_rows(validated_df, "timestamp", "reason") == list(expected.values())


@pytest.mark.parametrize("parse", [parse_lenient, parse_strict])
def test_hourly_traffic_respects_time_zone_across_dst_transition(spark, parse):
    times = [f"27/Oct/2024:0{hour}:30:00 +0000" for hour in range(3)]
    requests = parse(lines(spark, *(line(time=time) for time in times)))
    assert collect_rows(reports.hourly_traffic(requests)) == [(0, 1), (1, 1), (2, 1)]
    assert collect_rows(reports.hourly_traffic(requests, "Europe/Berlin")) == [
        (2, 2),
        (3, 1),
    ]


def test_report_extracts_only_required_fields(spark, sample_dir):
    plan = get_query_plan(reports.query_top_urls(spark, sample_dir))
    assert plan.count("regexp_extract") == 1
    assert "ReadSchema: struct<value:string>" in plan
    assert "TakeOrderedAndProject" in plan


def test_report_job_overwrites_output_with_five_sorted_files(spark, tmp_path, caplog):
    log_path = tmp_path / "access.log"
    output_dir = tmp_path / "out"
    log_path.write_text(line(request="PUT /old"))
    reports.run_log_report(spark, str(log_path), str(output_dir))
    post_line = line("192.0.2.2", "12/Mar/2024:23:00:00 +0000", "POST /z", 499, "7")
    log_path.write_text("\n".join([line(), post_line, "", line(size="-")]))
    with caplog.at_level("INFO", "tallyline"):
        reports.run_log_report(spark, str(log_path), str(output_dir))

    assert "Read 4 log lines" in caplog.text
    assert {
        folder.name: read_csv_text(folder).splitlines()
        for folder in output_dir.iterdir()
    } == {
        "log_analysis_http_methods_distribution": [
            "method,count",
            "GET,2",
            '"",1',
            "POST,1",
        ],
        "log_analysis_response_code_distribution": [
            "status,count",
            "200,2",
            ",1",
            "499,1",
        ],
        "log_analysis_hourly_traffic_pattern": ["hour,requests", ",1", "1,2", "23,1"],
        "log_analysis_top_10_accessed_urls": ["url,hits", "/a?b=1,2", '"",1', "/z,1"],
        "log_analysis_top_10_ip_addresses": [
            "ip,requests,total_bytes",
            "192.0.2.1,2,512",
            '"",1,',
            "192.0.2.2,1,7",
        ],
    }


def test_single_scan_reports_match_sql_definition(spark, odd_dir):
    requests = parse_lenient(read_table(spark, odd_dir, "access_log"))
    ranked_df = reports.rank_reports(reports.aggregate_reports(requests))
    assert get_query_plan(ranked_df).count("ReadSchema") == 1
    assert_matches_sql(ranked_df, odd_dir, load_sql_definition("traffic_reports"))


def test_rerunning_load_recovers_from_partial_commit(spark, odd_dir, tmp_path):
    access_log = read_table(spark, odd_dir, "access_log")
    store = LogStore(spark, str(tmp_path))
    store.load(access_log.where(col("line_id") % 3 == 0))
    partitions_before = set(tmp_path.glob("*/*/*/load=*"))
    store.load(access_log)
    # Simulate a failure mid-commit, which leaves only some of the load's partitions.
    for partition_dir in sorted(set(tmp_path.glob("*/*/*/load=*")) - partitions_before)[
        ::2
    ]:
        shutil.rmtree(partition_dir)
    store.load(access_log)

    assert_matches_sql(store.outcomes(), odd_dir, load_sql_definition("log_ingest"))
    rejected_df = store.quarantine().select(*access_log.columns)
    assert rejected_df.count() > 0 and rejected_df.exceptAll(access_log).isEmpty()
    assert {folder.name[:4] for folder in (tmp_path / "outcome=stored").iterdir()} == {
        "day="
    }


def test_replay_ingests_recoverable_lines_exactly_once(spark, tmp_path):
    values = [
        line(),
        "  " + line(size="-"),
        line(tail=""),
        line(tail=' "r"'),
        line(time="31/Feb/2024:05:03:07 +0000"),
    ]
    rows = [
        {"line_id": n, "received_at": at(0), "value": value}
        for n, value in enumerate(values)
    ]
    access_log = table(spark, "access_log", rows)
    store = LogStore(spark, str(tmp_path))
    for _ in range(2):
        store.load(access_log)
        store.replay()
    assert sorted(
        collect_rows(
            store.requests(), "line_id", "day", "bytes", "referer", "user_agent"
        )
    ) == [
        (0, date(2024, 3, 12), 512, "r", "U A"),
        (1, date(2024, 3, 12), None, "r", "U A"),
        (2, date(2024, 3, 12), 512, None, None),
    ]
    assert sorted(collect_rows(store.quarantine(), "line_id", "recovered")) == [
        (1, True),
        (2, True),
        (3, False),
        (4, False),
    ]
    assert sorted(collect_rows(store.outcomes(), "outcome", "lines")) == [
        ("bad_layout", 1),
        ("bad_time", 1),
        ("stored", 3),
    ]


def test_totals_resume_from_first_pending_delivery_date(spark, odd_dir, tmp_path):
    access_log = read_table(spark, odd_dir, "access_log")
    path = str(tmp_path)
    run_daily_totals(access_log, path, before=date(2024, 3, 31))
    totals = DailyTotals(spark, path)
    assert totals.done() == {
        date(2024, 3, 30),
        *(time.date() for time in OUTLIER_TIMESTAMPS),
    }
    assert totals.pending(access_log)[0] == date(2024, 3, 31)

    totals.merge(access_log, [date(2024, 3, 30), date(2024, 3, 31)])
    later_lines = access_log.where(to_date("received_at") > date(2024, 3, 31))
    run_daily_totals(later_lines, path, runs=2)
    result = run_daily_totals(access_log, path)
    assert_matches_sql(result, odd_dir, load_sql_definition("log_report_incremental"))


def test_totals_prune_completed_delivery_partitions(spark, odd_dir, tmp_path):
    landing_dir = tmp_path / "access_log.parquet"
    path = str(tmp_path / "totals")
    access_log = read_table(spark, odd_dir, "access_log").withColumn(
        "delivery", to_date("received_at")
    )
    access_log.write.partitionBy("delivery").parquet(str(landing_dir))
    run_daily_totals(
        read_table(spark, str(tmp_path), "access_log"), path, before=date(2024, 3, 31)
    )
    for processed_file in landing_dir.glob("delivery=2024-03-30/*.parquet"):
        processed_file.write_text("no longer readable")
    result = run_daily_totals(read_table(spark, str(tmp_path), "access_log"), path)
    assert_matches_sql(result, odd_dir, load_sql_definition("log_report_incremental"))


def test_latest_delivery_date_is_not_marked_complete(spark, tmp_path):
    def load(*arrivals):
        # Synthetic log line.
        value = (
            '192.0.2.1 - - [31/Mar/2024:02:30:00 +0000] "GET / HTTP/1.1" 200 5 "-" "-"'
        )
        rows = [
            {"line_id": n, "received_at": at(second), "value": value}
            for n, second in enumerate(arrivals)
        ]
        totals = run_daily_totals(table(spark, "access_log", rows), str(tmp_path))
        return (
            collect_rows(totals, "requests", "late_requests"),
            DailyTotals(spark, str(tmp_path)).done(),
        )

    assert load(10) == ([(1, 0)], set())
    assert load(10, 20, 30) == ([(3, 0)], set())
    assert load(10, 20, 30, 40, 86400) == ([(5, 1)], {date(2024, 3, 31)})
    assert load(10, 20, 30, 40, 86400, 86401) == ([(6, 2)], {date(2024, 3, 31)})


def test_load_shuffles_each_line_once_without_caching(
    spark, sample_dir, tmp_path, monkeypatch
):
    access_log = read_table(spark, sample_dir, "access_log")
    monkeypatch.setattr(type(access_log), "persist", None)
    with counting_work(spark) as metrics:
        LogStore(spark, str(tmp_path)).load(access_log)
    # Up to two shuffle records per line: its ID, to detect heavily duplicated keys, and the full row.
    assert access_log.count() < metrics.shuffled_records <= 2 * access_log.count()


def test_incremental_load_reads_each_raw_line_once(spark, odd_dir, tmp_path):
    access_log = read_table(spark, odd_dir, "access_log")
    store = LogStore(spark, str(tmp_path))
    store.load(access_log.where(col("line_id") < 250))
    read_count = spark.sparkContext.accumulator(0)

    @udf
    def count_reads(value):
        read_count.add(1)
        return value

    with counting_work(spark) as metrics:
        store.load(access_log.withColumn("value", count_reads("value")))
    assert (read_count.value, metrics.written_records) == (access_log.count(), 250)
