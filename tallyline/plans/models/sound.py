"""Track catalogue models: audio similarity, clustering and stream count regression."""

from itertools import combinations_with_replacement
from math import hypot

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    get,
    lit,
    log1p,
    stddev_pop,
)

from tallyline.functions.music import is_in_valid_range
from tallyline.operators.clusters import assign_clusters, fit_centers
from tallyline.operators.lineage import checkpoint
from tallyline.operators.neighbours import nearest_neighbours
from tallyline.sources.tables import read_table

AUDIO_FEATURES = ("bpm", "danceability_percent", "energy_percent", "valence_percent")


def similar_tracks(tracks: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` nearest neighbours of each track with valid audio features.

    Tempo is halved to put it on roughly the same scale as the percentage features.
    """
    percent_columns = (*AUDIO_FEATURES[1:], "acousticness_percent")
    points = tracks.where(is_in_valid_range("bpm", *percent_columns)).select(
        "track_id", (col("bpm") / 2).alias("tempo"), *percent_columns
    )
    return nearest_neighbours(
        points, "track_id", hypot(150, *[100] * len(percent_columns)), k
    )


def track_clusters(tracks: DataFrame, k: int = 6, seed: int = 0) -> DataFrame:
    """Assign each track with valid audio features to one of ``k`` clusters.

    Runs k-means on the standardized :data:`AUDIO_FEATURES`. The model is fitted on distinct feature
    vectors weighted by count, so the training set is bounded regardless of catalogue size.
    """
    valid_tracks = tracks.where(is_in_valid_range(*AUDIO_FEATURES))
    stats = valid_tracks.agg(
        *(array(avg(name), stddev_pop(name)) for name in AUDIO_FEATURES)
    ).first()
    z_scores = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(AUDIO_FEATURES, stats)
    ]
    points = checkpoint(
        valid_tracks.groupBy(*AUDIO_FEATURES)
        .count()
        .select(array(*z_scores).alias("point"), "count")
    )
    centers = fit_centers(points, len(z_scores), k, seed)
    centers_array = lit(centers).cast("array<array<double>>")
    return assign_clusters(
        valid_tracks.withColumn("point", array(*z_scores)), centers
    ).select(
        "track_id", "cluster", get(centers_array, "cluster").alias("center"), "distance"
    )


def streams_model(tracks: DataFrame) -> DataFrame:
    """Fit a linear regression of ln(1 + streams) on playlists, release year and audio features.

    The least-squares coefficients are derived from means and covariances computed in a single pass.
    """
    features = {"log_playlists": log1p("in_playlists")}
    features |= {name: col(name) for name in ("released_year", *AUDIO_FEATURES)}
    columns = [*features, "target"]
    training_data = (
        tracks.where((col("streams") >= 0) & (col("in_playlists") >= 0))
        .select(*features.values(), log1p("streams"))
        .toDF(*columns)
        .dropna()
    )
    column_pairs = list(combinations_with_replacement(columns, 2))
    track_count, means, pair_covariances = training_data.agg(
        count("*"),
        array(*map(avg, columns)),
        array(*(covar_pop(a, b) for a, b in column_pairs)),
    ).first()

    coefficients = [None] * len(columns)
    r_squared = None
    if track_count:
        covariance = np.zeros((len(columns), len(columns)))
        upper_indices = np.triu_indices(len(columns))
        covariance[upper_indices] = covariance.T[upper_indices] = pair_covariances
        coefficients, r_squared = _fit_least_squares(np.array(means), covariance)
    fit = pa.table(
        {
            "term": ["intercept", *features],
            "coefficient": pa.array(coefficients, pa.float64()),
        }
    )
    return tracks.sparkSession.createDataFrame(fit).withColumns(
        {
            "tracks": lit(track_count).cast("bigint"),
            "r_squared": lit(r_squared).cast("double"),
        }
    )


def _fit_least_squares(
    means: np.ndarray, covariance: np.ndarray
) -> tuple[list[float], float | None]:
    """Return the coefficients (intercept first) and R-squared. The target must be last in both inputs."""
    # Solve on the correlation matrix so that features with very different scales do not appear collinear.
    stddev = np.sqrt(np.diag(covariance)[:-1])
    stddev[stddev == 0] = 1
    correlation = covariance[:-1, :-1] / np.outer(stddev, stddev)
    target_cov = covariance[:-1, -1]
    target_var = covariance[-1, -1]
    slopes = np.linalg.lstsq(correlation, target_cov / stddev)[0] / stddev
    intercept = float(means[-1] - slopes @ means[:-1])
    return [intercept, *slopes.tolist()], (
        float(slopes @ target_cov / target_var) if target_var else None
    )


def query_similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_tracks(read_table(spark, data_dir, "tracks"))


def query_track_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return track_clusters(read_table(spark, data_dir, "tracks"))


def query_streams_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams_model(read_table(spark, data_dir, "tracks"))
