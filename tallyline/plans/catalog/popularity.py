"""Distribution of streams across the catalogue, and their relationship to audio features."""

from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    inline,
    lit,
    sequence,
    struct,
    try_divide,
)

from tallyline.functions.music import TEMPO_EDGES, is_in_valid_range
from tallyline.functions.numbers import correlation, bucket_label, weighted_mean
from tallyline.operators.joins import join_lookup_table
from tallyline.operators.lineage import checkpoint
from tallyline.operators.ordered import add_global_row_number
from tallyline.operators.quantiles import mean_rank, add_rank_ranges
from tallyline.operators.ranking import get_top_k_per_group
from tallyline.sources.tables import read_table

CORRELATION_COLUMNS = (
    "acousticness_percent",
    "bpm",
    "danceability_percent",
    "energy_percent",
    "in_playlists",
    "streams",
    "valence_percent",
)


def yearly_top_tracks(tracks: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most streamed tracks per release year, with their share of the year's streams."""
    valid_tracks = tracks.where(
        col("released_year").isNotNull() & (col("streams") >= 0)
    )
    yearly_totals = valid_tracks.groupBy("released_year").agg(
        F.sum("streams").alias("year_streams")
    )
    output_cols = ("track_id", "track_name", "artists_name", "streams")
    top_tracks = get_top_k_per_group(
        valid_tracks, ["released_year"], [desc("streams"), "track_id"], k
    )
    share = try_divide("streams", "year_streams").alias("year_share")
    return top_tracks.join(yearly_totals, "released_year").select(
        "released_year", "position", *output_cols, share
    )


def tempo_by_decade(tracks: DataFrame) -> DataFrame:
    """Return each decade's track counts by tempo bucket, and its stream-weighted mean energy and valence."""
    labels = ("slow", "medium", "fast", "very_fast")
    tempo = bucket_label(col("bpm"), TEMPO_EDGES, labels, null_label="no_tempo")
    decade = (floor(col("released_year") / 10) * 10).try_cast("int")
    return tracks.groupBy(decade.alias("decade")).agg(
        *(count_if(tempo == label).alias(label) for label in (*labels, "no_tempo")),
        weighted_mean(col("energy_percent"), col("streams")).alias("weighted_energy"),
        weighted_mean(col("valence_percent"), col("streams")).alias("weighted_valence"),
    )


def stream_deciles(tracks: DataFrame) -> DataFrame:
    """Return the stream share and mean audio features per decile of tracks; decile 1 is the most streamed."""
    features = {
        f"avg_{name}": f"{name}_percent"
        for name in ("danceability", "energy", "valence")
    }
    valid_tracks = tracks.where(col("streams") >= 0).select(
        "track_id", "streams", *features.values()
    )
    decile = expr("10 * (position - 1) div positions + 1").cast("int")
    decile_stats = (
        add_global_row_number(valid_tracks, [desc("streams"), "track_id"])
        .groupBy(decile.alias("decile"))
        .agg(
            count("*").alias("tracks"),
            F.min("streams").alias("min_streams"),
            F.max("streams").alias("max_streams"),
            F.sum("streams").alias("stream_share"),
            *(avg(column).alias(name) for name, column in features.items()),
        )
    )
    total_streams = F.sum("stream_share").over(Window.partitionBy())
    return decile_stats.withColumn(
        "stream_share", try_divide("stream_share", total_streams)
    )


def club_pareto_frontier(tracks: DataFrame) -> DataFrame:
    """Return the tracks on the Pareto frontier of danceability, energy and streams.

    The two percentages form a 101 by 101 grid. Only a cell's most streamed tracks are candidates.
    They are non-dominated if every other cell at least as high on both axes has fewer streams.
    """
    dance_col, energy_col = grid_cols = ["danceability_percent", "energy_percent"]
    valid_tracks = tracks.where(
        col("streams").isNotNull() & is_in_valid_range(*grid_cols)
    )
    cell_maxima = valid_tracks.groupBy(*grid_cols).agg(
        F.max("streams").alias("streams")
    )

    # Replicate each cell to every danceability level it could dominate: its own and all lower ones.
    replicated = cell_maxima.withColumn(
        "level", explode(sequence(lit(0), col(dance_col)))
    )
    level_window = Window.partitionBy("level").orderBy(
        desc(energy_col), desc(dance_col)
    )
    max_preceding_streams = F.max("streams").over(
        level_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    non_dominated = (
        replicated.withColumn("rival", max_preceding_streams)
        .where(col("level") == col(dance_col))
        .where(col("rival").isNull() | (col("rival") < col("streams")))
    )
    frontier = valid_tracks.join(
        broadcast(non_dominated), [*grid_cols, "streams"], "left_semi"
    )
    return frontier.select("track_id", "track_name", *grid_cols, "streams")


def feature_correlations(tracks: DataFrame) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations of :data:`CORRELATION_COLUMNS`, skipping rows with nulls."""
    complete_rows = tracks.select("track_id", *CORRELATION_COLUMNS).dropna()
    unpivoted = complete_rows.unpivot([], list(CORRELATION_COLUMNS), "name", "value")
    rank_ranges = add_rank_ranges(
        unpivoted.groupBy("name", "value").count(), ["name"], "value", "count"
    )
    ranks = checkpoint(
        rank_ranges.select("name", "value", "count", mean_rank().alias("rank"))
    )
    ranked = complete_rows
    for name in CORRELATION_COLUMNS:
        column_ranks = (
            ranks.where(col("name") == name)
            .drop("name")
            .toDF(name, "count", f"{name}_rank")
        )
        ranked = join_lookup_table(ranked, column_ranks, name, count="count").drop(
            "count"
        )

    # One group per pair keeps the aggregation narrow enough for Spark's code generation.
    pairs = list(combinations(CORRELATION_COLUMNS, 2))
    observations = [
        struct(
            lit(pair_id).alias("pair"),
            col(a).cast("double").alias("a"),
            col(b).cast("double").alias("b"),
            col(f"{a}_rank").alias("rank_a"),
            col(f"{b}_rank").alias("rank_b"),
        )
        for pair_id, (a, b) in enumerate(pairs)
    ]
    correlations = (
        ranked.select(inline(array(*observations)))
        .groupBy("pair")
        .agg(
            count("*").alias("tracks"),
            correlation("a", "b").alias("pearson"),
            correlation("rank_a", "rank_b").alias("spearman"),
        )
    )
    pair_names = pa.Table.from_pylist(
        [
            {"pair": pair_id, "column_a": a, "column_b": b}
            for pair_id, (a, b) in enumerate(pairs)
        ]
    )
    result = tracks.sparkSession.createDataFrame(pair_names).join(
        correlations, "pair", "left"
    )
    return result.fillna({"tracks": 0}).drop("pair")


def query_yearly_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_top_tracks(read_table(spark, data_dir, "tracks"))


def query_tempo_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return tempo_by_decade(read_table(spark, data_dir, "tracks"))


def query_stream_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_deciles(read_table(spark, data_dir, "tracks"))


def query_club_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    return club_pareto_frontier(read_table(spark, data_dir, "tracks"))


def query_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_correlations(read_table(spark, data_dir, "tracks"))
