"""Track scoring and CSV export of the catalogue."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.functions.music import club_score, tempo_bucket
from tallyline.plans.catalog.reports import query_top_tracks
from tallyline.sources.files import read_exact_csv, write_exact_csv
from tallyline.sources.tables import read_table
from tallyline.sources.workspace import scratch_path


def score_tracks(tracks: DataFrame) -> DataFrame:
    """Return every track with its ``club_score`` and ``bpm_range``."""
    return tracks.select(
        "track_id",
        "track_name",
        "artists_name",
        "streams",
        club_score().alias("club_score"),
        tempo_bucket().alias("bpm_range"),
    )


def export_track_scores(tracks: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the ``track_scores`` CSV output in ``output_dir`` and read it back."""
    scored = score_tracks(tracks)
    path = f"{output_dir}/track_scores"
    write_exact_csv(scored, path)
    return read_exact_csv(tracks.sparkSession, path, scored.schema)


def query_club_score(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = score_tracks(read_table(spark, data_dir, "tracks"))
    return scored.select("track_id", "track_name", "club_score")


def query_range_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = score_tracks(read_table(spark, data_dir, "tracks"))
    return scored.select("track_id", "track_name", "bpm_range")


def query_track_scores_export(spark: SparkSession, data_dir: str) -> DataFrame:
    tracks = read_table(spark, data_dir, "tracks")
    return export_track_scores(tracks, scratch_path(spark, "track-scores"))


def query_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top tracks to a single CSV file and read it back."""
    report = query_top_tracks(spark, data_dir)
    path = scratch_path(spark, "top-tracks")
    write_exact_csv(report, path, single_file=True)
    return read_exact_csv(spark, path, report.schema)
