"""Tests for file and table I/O: round trips, idempotent reruns and mid-write failures."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, desc, when

from tallyline.plans.catalog.csv_files import load_tracks, prepare_tracks
from tallyline.sources import files
from tallyline.sources.ledgers import IdempotentTable
from tallyline.sources.snapshots import SnapshotTable
from tallyline.sources.workspace import get_shared_dir
from tests.comparison import assert_same_rows
from tests.helpers import read_csv_text, collect_rows, settings

MONDAY = date(2024, 3, 11)
TUESDAY = date(2024, 3, 12)


def make_failing_df(df):
    """Return ``df`` with a filter that raises an error when evaluated."""
    return df.where(assert_true(col("id") < 0).isNull())


def test_read_lines_keeps_blank_lines(spark, tmp_path):
    (tmp_path / "a.log").write_text("one\n\n  \nfour")
    (tmp_path / "b.log").write_text("five\n")
    lines_df = files.read_lines(spark, f"{tmp_path}/*.log")
    assert sorted(collect_rows(lines_df)) == [
        ("",),
        ("  ",),
        ("five",),
        ("four",),
        ("one",),
    ]


def test_detects_one_header_per_file_when_split_size_changes(spark, tmp_path):
    body = "".join(f"{number},song {number}\n" for number in range(500))
    (tmp_path / "export.csv").write_text(f"Streams,Track Name\n{body}")
    (tmp_path / "empty.csv").write_text("Streams,Track Name\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        with files.file_lines(spark, str(tmp_path)) as lines:
            tracks_df = load_tracks(lines)
            with settings(spark, {"spark.sql.files.maxPartitionBytes": "128m"}):
                actual = collect_rows(tracks_df, "streams", "track_name")
    assert sorted(actual) == [(number, f"song {number}") for number in range(500)]


def test_schema_inference_with_text_in_numeric_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "Track Name,streams,bpm,mode\nA,900,120,x\nB,n/a,,y\nC,1000,90,z\n"
    )
    raw_df = files.read_csv(spark, str(tmp_path))
    assert [dtype for _, dtype in raw_df.dtypes] == [
        "string",
        "string",
        "int",
        "string",
    ]
    assert_same_rows(
        prepare_tracks(raw_df).select("track_name", "streams", "mode").collect(),
        [("A", 900, "x"), ("B", None, "y"), ("C", 1000, "z")],
    )


def test_exact_csv_round_trip_and_rerun(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " a ",
        'a "b", c',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "#",
        "é\U0001f3b5",
        "null",
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    for _ in range(2):
        files.write_exact_csv(df, str(tmp_path / "out"))
    reloaded_df = files.read_exact_csv(spark, str(tmp_path / "out"), df.schema)
    assert_same_rows(reloaded_df.collect(), enumerate(texts))


def test_export_reports_writes_one_sorted_file_per_report(spark, tmp_path):
    reports = {
        "Top 3 Ids": spark.range(3, numPartitions=3).orderBy(desc("id")),
        "B": spark.range(0),
    }
    files.export_reports(reports, str(tmp_path), prefix="x_")
    assert read_csv_text(tmp_path / "x_top_3_ids") == "id\n2\n1\n0\n"
    assert read_csv_text(tmp_path / "x_b") == "id\n"
    with pytest.raises(ValueError, match="no such reports"):
        files.export_reports(reports, str(tmp_path), only=["C"])
    with pytest.raises(ValueError, match="share a folder"):
        files.export_reports(reports | {"b": spark.range(0)}, str(tmp_path))


def test_idempotent_table_stores_each_record_once(spark, tmp_path):
    def make_df(*rows):
        return spark.createDataFrame(rows, "id bigint, day date")

    table = IdempotentTable(spark, str(tmp_path / "ledger"), "id bigint", "id")
    assert table.read().isEmpty()
    table.add(make_df((1, MONDAY), (1, MONDAY), (3, TUESDAY)))
    with pytest.raises(Exception, match="is not true"):
        table.add(make_failing_df(make_df((9, MONDAY))))
    table.add(make_df((1, MONDAY), (2, MONDAY), (3, TUESDAY)))
    assert_same_rows(table.read().collect(), [(1, MONDAY), (2, MONDAY), (3, TUESDAY)])


def test_snapshot_commit_is_atomic(spark, tmp_path):
    def open_table():
        return SnapshotTable(spark, str(tmp_path / "table"), "id bigint")

    parity = when(col("id") % 2 == 0, "even").otherwise("odd")
    open_table().replace_partitions(spark.range(4), parity, {"step": 1})
    with pytest.raises(Exception, match="is not true"):
        open_table().replace_partitions(
            make_failing_df(spark.range(9)), parity, {"step": 2}
        )
    assert open_table().progress == {"step": 1}
    open_table().replace_partitions(spark.range(10, 11), parity)
    assert sorted(collect_rows(open_table().read())) == [(1,), (3,), (10,)]
    assert collect_rows(open_table().read(["even"])) == [(10,)]


def test_snapshot_rejects_conflicting_commit_from_concurrent_writer(spark, tmp_path):
    first_writer, second_writer = (
        SnapshotTable(spark, str(tmp_path), "id bigint") for _ in range(2)
    )
    first_writer.overwrite(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.overwrite(spark.range(2))
    assert SnapshotTable(spark, str(tmp_path), "id bigint").read().count() == 1


def test_snapshot_writer_removes_only_its_own_old_versions(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), "id bigint").overwrite(spark.range(1))
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    for _ in range(3):
        table.overwrite(table.read().withColumn("id", col("id") + 1))
    for retained_paths in (tmp_path.glob("[0-9]*"), tmp_path.glob("_manifests/*.json")):
        assert sorted(int(path.name[:12]) for path in retained_paths) == [1, 3, 4]
    assert collect_rows(table.read()) == [(3,)]


def test_shared_dir_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_dir(spark)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
