"""Tests for imputing missing and out-of-range audio features."""

import pytest
from pyspark.sql.functions import col, inline, when

from tallyline.functions.music import get_valid_range
from tallyline.plans.models.repair import (
    FEATURES,
    query_track_feature_repair,
    run_feature_repair,
    with_estimates,
)
from tallyline.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.helpers import collect_rows, tracks


def test_estimates_outperform_mean_baseline_on_held_out_values(
    spark, sample_dir, tmp_path
):
    errors = run_feature_repair(read_table(spark, sample_dir, "tracks"), str(tmp_path))[
        "errors"
    ].collect()
    assert {row.feature for row in errors} == set(FEATURES)
    assert all(
        row.held_out > 100 and row.estimate_error < 0.65 * row.baseline_error
        for row in errors
    ), errors


def test_only_missing_and_invalid_values_are_imputed_and_flagged(
    spark, odd_dir, tmp_path
):
    catalog_df = read_table(spark, odd_dir, "tracks")
    outputs = run_feature_repair(catalog_df, str(tmp_path))
    estimates = {
        (row.track_id, row.feature): row for row in outputs["estimates"].collect()
    }
    imputed_tracks = {row.track_id: row.asDict() for row in outputs["tracks"].collect()}
    for track in catalog_df.collect():
        expected = track.asDict() | {"estimated": []}
        for index, feature in enumerate(FEATURES):
            lower, upper = get_valid_range(feature)
            is_valid = track[feature] in range(lower, upper + 1)
            if not is_valid or track.track_id % 20 == index:
                row = estimates.pop((track.track_id, feature))
                reason = (
                    "held_out"
                    if is_valid
                    else "missing" if track[feature] is None else "invalid"
                )
                assert (row.reason, row.original) == (
                    reason,
                    track[feature],
                ) and lower <= row.estimate <= upper
            if not is_valid:
                expected[feature] = pytest.approx(row.estimate, abs=0.5)
                expected["estimated"].append(feature)
        assert imputed_tracks.pop(track.track_id) == expected
    assert not estimates and not imputed_tracks


def test_held_out_and_invalid_values_do_not_affect_estimates(spark, odd_dir):
    def collect_estimates(df):
        estimates_df = with_estimates(df).select("track_id", inline("estimates"))
        return collect_rows(estimates_df, "track_id", "feature", "estimate")

    catalog_df = read_table(spark, odd_dir, "tracks")
    bpm = col("bpm")
    modified_bpm = (
        when(col("track_id") % 20 == 0, 7).when(bpm > 300, 9999).otherwise(bpm)
    )
    assert_same_rows(
        collect_estimates(catalog_df.withColumn("bpm", modified_bpm)),
        collect_estimates(catalog_df),
    )


def test_estimates_default_to_range_midpoint_without_training_data(spark, empty_dir):
    ((estimates,),) = collect_rows(
        with_estimates(tracks(spark, {})), "estimates.estimate"
    )
    assert estimates == [150.5, 50, 50, 50, 50]
    assert query_track_feature_repair(spark, empty_dir).isEmpty()
