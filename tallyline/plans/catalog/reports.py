"""The six standard catalogue reports, and the job that computes them from CSV exports.

Tracks are not deduplicated, and names are compared without normalization.
"""

import logging
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tallyline.functions.music import club_score, tempo_bucket
from tallyline.functions.numbers import rounded_mean
from tallyline.operators.lineage import checkpoint
from tallyline.operators.ranking import build_descending_order, get_top_k
from tallyline.operators.summaries import count_by_key, unpivot_report
from tallyline.plans.catalog.csv_files import TRACK_COLUMNS, tracks_in_files
from tallyline.sources.files import Paths, export_reports
from tallyline.sources.tables import read_table

logger = logging.getLogger(__name__)

# The ranking column of each top-k report. The other reports are ordered by their first column.
_RANKING_COLUMNS = {
    "top_tracks": "streams",
    "top_artists": "song_count",
    "top_club_tracks": "club_score",
}
_REPORT_COLUMNS = [
    name
    for name in TRACK_COLUMNS
    if name not in ("in_playlists", "acousticness_percent")
]


def track_features(tracks: DataFrame) -> DataFrame:
    """Select the names, streams and audio features of every track."""
    return tracks.select(
        "track_name",
        "artists_name",
        "streams",
        "danceability_percent",
        "energy_percent",
        "valence_percent",
    )


def top_tracks(tracks: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most streamed tracks with their audio features."""
    return get_top_k(track_features(tracks), "streams", k)


def yearly_trends(tracks: DataFrame) -> DataFrame:
    """Return mean audio features, rounded to two decimals, and the track count per release year."""
    means = [
        rounded_mean(f"{feature}_percent").alias(f"avg_{feature}")
        for feature in ("danceability", "energy", "valence")
    ]
    yearly_stats = tracks.groupBy("released_year").agg(
        *means, count("*").alias("number_of_songs")
    )
    return yearly_stats.orderBy("released_year")


def top_artists(tracks: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` artist credits by track count, with total streams. Multi-artist credits are not split."""
    credit_totals = count_by_key(
        tracks, "artists_name", "song_count", total_streams="streams"
    )
    return get_top_k(credit_totals, "song_count", k)


def bpm_distribution(tracks: DataFrame, null_label: str | None = None) -> DataFrame:
    """Count tracks per tempo bucket, sorted alphabetically by label."""
    label = tempo_bucket(null_label).alias("bpm_range")
    return count_by_key(tracks, label, "song_count").orderBy("bpm_range")


def top_club_tracks(tracks: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` tracks with the highest mean of danceability and energy."""
    output_cols = (
        "track_name",
        "artists_name",
        "danceability_percent",
        "energy_percent",
    )
    return get_top_k(
        tracks.select(*output_cols, club_score().alias("club_score")), "club_score", k
    )


def average_streams(tracks: DataFrame) -> DataFrame:
    """Return a single row with the mean streams per track, rounded to two decimals."""
    return tracks.agg(rounded_mean("streams").alias("average_streams"))


def build_track_reports(tracks: DataFrame) -> dict[str, DataFrame]:
    """Build all six reports, keyed by name."""
    builders = (
        top_tracks,
        yearly_trends,
        top_artists,
        bpm_distribution,
        top_club_tracks,
        average_streams,
    )
    return {builder.__name__: builder(tracks) for builder in builders}


def unpivot_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Unpivot the results of :func:`build_track_reports` into a single DataFrame with one row per cell."""
    unpivoted = []
    for name, report in reports.items():
        ranking_col = _RANKING_COLUMNS.get(name)
        order_by = (
            build_descending_order(ranking_col, report.columns)
            if ranking_col
            else report.columns[:1]
        )
        unpivoted.append(unpivot_report(report, name, order_by))
    return reduce(DataFrame.unionByName, unpivoted)


def run_track_report(
    spark: SparkSession,
    csv_paths: Paths,
    output_dir: str,
    export: Collection[str] = ("top_tracks",),
) -> dict[str, DataFrame]:
    """Parse catalogue CSV files once, write the reports named in ``export`` and return all six.

    Only the six results stay materialized after the call. Rejected files are listed in ``refused``.
    """
    with tracks_in_files(
        spark, csv_paths, f"{output_dir}/refused", _REPORT_COLUMNS
    ) as (tracks, track_count):
        logger.info(
            "Read %d tracks with the schema\n%s",
            track_count,
            tracks.schema.treeString(),
        )
        reports, checkpoint_report = build_track_reports(
            tracks
        ), inheritable_thread_target(spark)(checkpoint)
        with ThreadPoolExecutor() as pool:
            reports = dict(
                zip(
                    reports,
                    pool.map(
                        checkpoint_report,
                        [report.coalesce(1) for report in reports.values()],
                    ),
                )
            )
    output_paths = export_reports(reports, output_dir, only=export)
    logger.info("Wrote %s", ", ".join(output_paths.values()))
    return reports


def query_select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return track_features(read_table(spark, data_dir, "tracks"))


def query_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_tracks(read_table(spark, data_dir, "tracks"))


def query_yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_trends(read_table(spark, data_dir, "tracks"))


def query_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_artists(read_table(spark, data_dir, "tracks"))


def query_bpm_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return bpm_distribution(read_table(spark, data_dir, "tracks"))


def query_top_club_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_club_tracks(read_table(spark, data_dir, "tracks"))


def query_average_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    return average_streams(read_table(spark, data_dir, "tracks"))
