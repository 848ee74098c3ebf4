"""Imputation of missing or out-of-range tempo and audio features in the track catalogue.

Tracks form clusters of similar sound, so a track's observed features are predictive of its missing
ones. One in twenty valid values is held out from the model to measure the imputation error.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    pmod,
    stddev_pop,
    struct,
    when,
)

from tallyline.functions.music import is_in_valid_range, get_valid_range
from tallyline.operators.lineage import collect_aggregates, scratch_table
from tallyline.operators.mixtures import Mixture
from tallyline.sources.tables import read_table, store_table
from tallyline.sources.workspace import scratch_path

FEATURES = (
    "bpm",
    "danceability_percent",
    "energy_percent",
    "valence_percent",
    "acousticness_percent",
)
_FOLDS = 20


def _exclusion_reason(feature: str) -> Column:
    """Return the reason a feature value is excluded from the model's input, or null if it is included."""
    return (
        when(col(feature).isNull(), "missing")
        .when(~is_in_valid_range(feature), "invalid")
        .when(pmod("track_id", lit(_FOLDS)) == FEATURES.index(feature), "held_out")
    )


def with_estimates(tracks: DataFrame) -> DataFrame:
    """Add an ``estimates`` array with each feature's ``reason``, ``original``, ``estimate`` and ``baseline``.

    The baseline is the mean of the training values, or the midpoint of the valid range if there are none.
    """
    inputs = {
        name: when(_exclusion_reason(name).isNull(), col(name)) for name in FEATURES
    }
    moments = collect_aggregates(
        tracks,
        **{
            name: array(avg(value), stddev_pop(value)) for name, value in inputs.items()
        },
    )
    feature_stats = {
        name: (sum(get_valid_range(name)) / 2 if mean is None else mean, stddev or 1.0)
        for name, (mean, stddev) in zip(FEATURES, moments)
    }
    scaled_features = [
        (inputs[name] - mean) / stddev for name, (mean, stddev) in feature_stats.items()
    ]

    def build_estimate(index: int, name: str) -> Column:
        (mean, stddev), (min_value, max_value) = feature_stats[name], get_valid_range(
            name
        )
        estimate = least(
            greatest(col("estimates")[index] * stddev + mean, lit(min_value)),
            lit(max_value),
        )
        fields = {
            "feature": lit(name),
            "reason": _exclusion_reason(name),
            "original": col(name),
            "estimate": estimate,
        }
        return struct(
            *(value.alias(key) for key, value in fields.items()),
            lit(mean).alias("baseline"),
        )

    scaled_estimates = tracks.withColumn(
        "estimates", Mixture.fit(tracks, scaled_features).expected(scaled_features)
    )
    return scaled_estimates.withColumn(
        "estimates", array(*(build_estimate(*item) for item in enumerate(FEATURES)))
    )


def impute_tracks(tracks_with_estimates: DataFrame) -> DataFrame:
    """Replace missing and invalid values with rounded estimates, listing the imputed features in ``estimated``."""

    def needs_imputation(entry: Column) -> Column:
        return entry["reason"].isin("missing", "invalid")

    entries = {name: col("estimates")[index] for index, name in enumerate(FEATURES)}
    imputed_columns = {
        name: when(
            needs_imputation(entry), F.round(entry["estimate"]).cast("int")
        ).otherwise(col(name))
        for name, entry in entries.items()
    }
    imputed_feature_names = F.filter("estimates", needs_imputation)["feature"]
    return tracks_with_estimates.withColumns(
        imputed_columns | {"estimated": imputed_feature_names}
    ).drop("estimates")


def compute_holdout_errors(estimates: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the model and the baseline on each feature's held-out values."""
    errors = (
        avg(F.abs(col(name) - col("original"))).alias(f"{name}_error")
        for name in ("estimate", "baseline")
    )
    holdout = estimates.where(col("reason") == "held_out")
    return holdout.groupBy("feature").agg(count("*").alias("held_out"), *errors)


def run_feature_repair(tracks: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Overwrite and return the tables in ``output_dir``: imputed ``tracks``, ``estimates`` and holdout ``errors``."""
    with scratch_table(with_estimates(tracks)) as tracks_with_estimates:
        imputed_tracks = store_table(
            impute_tracks(tracks_with_estimates), f"{output_dir}/tracks"
        )
        entries = tracks_with_estimates.select("track_id", inline("estimates")).dropna(
            subset="reason"
        )
        estimates = store_table(entries, f"{output_dir}/estimates")
    errors = store_table(compute_holdout_errors(estimates), f"{output_dir}/errors")
    return {"tracks": imputed_tracks, "estimates": estimates, "errors": errors}


def query_track_feature_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = run_feature_repair(
        read_table(spark, data_dir, "tracks"), scratch_path(spark, "repaired-tracks")
    )
    return tables["estimates"].drop("baseline")
