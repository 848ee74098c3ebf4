"""Tests for the catalog reports and the jobs that load, validate and update the catalog."""

import sys
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from tallyline.definitions import load_sql_definition
from tallyline.plans.catalog import reports
from tallyline.plans.catalog.csv_files import load_tracks, publish_tracks
from tallyline.plans.catalog.scores import export_track_scores
from tallyline.plans.catalog.updates import StoredCatalog
from tallyline.sources.tables import read_table
from tallyline.sources.workspace import get_shared_dir
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.helpers import (
    at,
    counting_work,
    read_csv_text,
    get_query_plan,
    collect_rows,
    settings,
    table,
    tracks,
)


def test_bpm_boundaries_fall_in_higher_bucket(spark):
    catalog = tracks(
        spark, *({"bpm": bpm} for bpm in (89, 90, 119, 120, 149, 150, None))
    )
    counts = [("Fast (120-150)", 2), ("Medium (90-120)", 2), ("Slow (< 90)", 1)]
    assert collect_rows(reports.bpm_distribution(catalog)) == [
        *counts,
        ("Very Fast (150+)", 2),
    ]
    assert collect_rows(reports.bpm_distribution(catalog, null_label="Unknown")) == [
        *counts,
        ("Unknown", 1),
        ("Very Fast (150+)", 1),
    ]


def test_average_rounds_half_up_and_is_null_for_all_null_input(spark):
    catalog = tracks(spark, *[{"streams": 1}] * 199, {"streams": 2}, {})
    assert collect_rows(reports.average_streams(catalog)) == [(1.01,)]
    assert collect_rows(reports.average_streams(tracks(spark, {}))) == [(None,)]


def test_top_tracks_sorts_null_streams_last_and_breaks_ties_by_name(spark):
    streams = {"b": 5, "none": None, "a": 5, "negative": -1, None: 5}
    catalog = tracks(
        spark, *({"track_name": k, "streams": v} for k, v in streams.items())
    )
    top_df = reports.top_tracks(catalog)
    assert collect_rows(top_df, "track_name") == [
        (None,),
        ("a",),
        ("b",),
        ("negative",),
        ("none",),
    ]


@pytest.mark.parametrize(
    "report", [reports.top_tracks, reports.top_artists, reports.top_club_tracks]
)
def test_top_n_reports_avoid_global_sort(spark, sample_dir, report):
    plan = get_query_plan(report(read_table(spark, sample_dir, "tracks")))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_report_job_resolves_headers_per_file(spark, tmp_path, caplog):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        'track_name,artist(s)_name,streams\nA,"X, Y",900\nB,X,n/a\n'
    )
    (input_dir / "b.csv").write_text("Streams,Energy %,Track Name\n1000,55,C\n\n")
    (input_dir / "c.csv").write_text("Track Name,track_name,streams\nD,D,5000\n")
    with caplog.at_level("INFO", "tallyline"):
        results = reports.run_track_report(spark, str(input_dir), str(output_dir))

    assert {folder.name for folder in output_dir.iterdir()} == {"top_tracks", "refused"}
    assert read_csv_text(output_dir / "top_tracks").splitlines() == [
        "track_name,artists_name,streams,danceability_percent,energy_percent,valence_percent",
        "C,,1000,,55,",
        'A,"X, Y",900,,,',
        "B,X,,,,",
    ]
    assert collect_rows(results["average_streams"]) == [(950.0,)]
    assert "Read 3 tracks" in caplog.text and "streams: long" in caplog.text
    ((file_id, headers),) = spark.read.parquet(str(output_dir / "refused")).collect()
    assert file_id.endswith("c.csv") and headers == ["Track Name", "track_name"]
    assert not list(
        Path(get_shared_dir(spark).removeprefix("file:")).glob("scratch-*/*")
    )


def test_report_job_materializes_input_once_regardless_of_file_splits(spark, tmp_path):
    header = "Streams,Track Name\n"
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    body = "".join(f"{number},song {number}\n" for number in range(250))
    for name, text in {
        "long": header + body + header * 2 + body,
        "bare": header,
        "empty": "",
    }.items():
        (input_dir / f"{name}.csv").write_text(text)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}), counting_work(
        spark
    ) as metrics:
        results = reports.run_track_report(
            spark, str(input_dir), str(tmp_path / "out"), export=()
        )
    # A header repeated later in the file is treated as a data row.
    assert collect_rows(results["yearly_trends"], "number_of_songs") == [(502,)]
    assert collect_rows(results["average_streams"]) == [(124.5,)]
    assert metrics.written_records == 504


def test_unpivot_numbers_rows_in_report_order(spark):
    catalog = tracks(
        spark,
        {
            "track_name": "low",
            "artists_name": "X",
            "streams": 1,
            "released_year": 2001,
            "bpm": 80,
        },
        {"track_name": "high", "artists_name": "X", "streams": 4, "bpm": 100},
    )
    cells = {
        row[:3]: row[3:]
        for row in collect_rows(
            reports.unpivot_reports(reports.build_track_reports(catalog))
        )
    }
    assert len(cells) == 2 * 6 + 2 * 5 + 3 + 2 * 2 + 2 * 5 + 1
    assert [cells["top_tracks", rank, "track_name"] for rank in (1, 2)] == [
        ("high", None),
        ("low", None),
    ]
    assert [cells["yearly_trends", rank, "released_year"] for rank in (1, 2)] == [
        (None, None),
        (None, 2001),
    ]
    assert cells["average_streams", 1, "average_streams"] == (None, 2.5)


def test_rejected_file_list_is_written_without_truncation(spark, caplog):
    rows = [{"line_id": n, "file_id": n, "value": "BPM,bpm"} for n in range(150)]
    assert load_tracks(table(spark, "track_csv", rows)).isEmpty()
    rejected_df = spark.read.parquet(caplog.text.split()[-1])
    assert_same_rows(
        collect_rows(rejected_df, "file_id", "headers"),
        [(n, ["BPM", "bpm"]) for n in range(150)],
    )


def test_publish_writes_valid_rows_and_quarantines_invalid_rows(spark, tmp_path):
    def publish(*values):
        rows = [
            {"line_id": n, "file_id": 1, "value": text} for n, text in enumerate(values)
        ]
        return publish_tracks(table(spark, "track_csv", rows), str(tmp_path))

    header = "track_name,artist(s)_name,bpm"
    publish(header, "Old,X,1", "Old,,1")
    publish(header, "A,X,90", "A,X,90", " ,X,fast", "B,X,0,surplus", "C,X,")
    valid_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("tracks", "quarantine")
    )
    assert_same_rows(
        collect_rows(valid_df, "track_name", "bpm"), [("A", 90), ("C", None)]
    )
    assert_same_rows(
        collect_rows(quarantine_df, "value", "faults"),
        [
            ("A,X,90", ["repeated"]),
            (" ,X,fast", ["missing_name", "not_a_number"]),
            ("B,X,0,surplus", ["field_count", "out_of_range"]),
        ],
    )


def test_score_export_is_idempotent(spark, tmp_path):
    catalog = tracks(
        spark, {"track_name": "", "danceability_percent": 1, "energy_percent": 2}
    )
    export_track_scores(catalog, str(tmp_path / "out"))
    exported_df = export_track_scores(catalog, str(tmp_path / "out"))
    assert collect_rows(exported_df) == [(1, "", None, None, 1.5, "Very Fast (150+)")]


def test_upsert_handles_duplicates_out_of_order_updates_and_failures(
    spark, odd_dir, tmp_path
):
    base_df, updates_df = (
        read_table(spark, odd_dir, name) for name in ("tracks", "track_updates")
    )
    update_id = col("update_id")
    StoredCatalog(spark, str(tmp_path)).merge(
        base_df, updates_df.where(update_id >= 200)
    )
    rows_before = StoredCatalog(spark, str(tmp_path)).read().collect()

    failing_df = updates_df.withColumn(
        "streams", when(update_id == 7, raise_error("stopped"))
    )
    with pytest.raises(Exception, match="stopped"):
        StoredCatalog(spark, str(tmp_path)).merge(
            base_df, failing_df.dropna(subset="updated_at")
        )
    catalog = StoredCatalog(spark, str(tmp_path))
    assert_same_rows(catalog.read().collect(), rows_before)

    catalog.merge(base_df, updates_df.where(update_id < 300))
    assert catalog.read().columns == [*base_df.columns, "updated_at"]
    actual_df = catalog.read().drop(
        "bpm", *(name for name in base_df.columns if "percent" in name)
    )
    assert_matches_sql(actual_df, odd_dir, load_sql_definition("track_catalog_upsert"))
    null_timestamp_df = updates_df.where(col("updated_at").isNull()).distinct()
    assert_same_rows(catalog.rejected().collect(), null_timestamp_df.collect())


def make_track_updates(spark, track_ids, streams: int):
    rows = [
        {"update_id": streams * 10**6 + key, "track_id": key, "updated_at": at(streams)}
        for key in track_ids
    ]
    return table(spark, "track_updates", [row | {"streams": streams} for row in rows])


def test_sparse_updates_write_only_deltas_until_compaction(spark, tmp_path):
    def merge_and_measure(track_ids, streams: int) -> tuple[int, int]:
        with counting_work(spark) as merge_metrics:
            StoredCatalog(spark, str(tmp_path)).merge(
                base_df, make_track_updates(spark, track_ids, streams)
            )
        with counting_work(spark) as read_metrics:
            total_streams = sum(
                row.streams
                for row in StoredCatalog(spark, str(tmp_path)).read().collect()
            )
        assert read_metrics.shuffled_records < 1000
        return merge_metrics.written_records, total_streams

    base_df = tracks(spark, *[{"streams": 1}] * 5000)
    assert merge_and_measure([], 0) == (5000, 5000)
    assert merge_and_measure(range(1, 5001, 25), 2) == (200, 5200)
    assert merge_and_measure(range(4801, 5101), 3) == (300 + 5100, 4800 + 192 + 900)


def test_compaction_rewrites_only_affected_bucket_and_survives_interruption(
    spark, tmp_path, monkeypatch
):
    def list_bucket_dirs():
        return {file.parent for file in tmp_path.glob("catalog/*/part=*/*.parquet")}

    base_df = tracks(spark, *[{"streams": 1}] * 500)
    catalog = StoredCatalog(spark, str(tmp_path), max_batches=1)
    catalog.merge(base_df, make_track_updates(spark, [], 0))
    buckets_before = list_bucket_dirs()
    monkeypatch.setattr(catalog, "_start_changes", lambda: sys.exit("stopped"))
    with pytest.raises(SystemExit):
        catalog.merge(base_df, make_track_updates(spark, [7], 99))
    assert len(buckets_before) == 32 and len(list_bucket_dirs() - buckets_before) == 1
    assert collect_rows(
        StoredCatalog(spark, str(tmp_path)).read().groupBy().sum("streams")
    ) == [(598,)]
