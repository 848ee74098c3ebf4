"""Per-artist analyses and duplicate track detection, based on comma-separated artist credits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_if,
    explode,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from tallyline.functions.music import parse_artist_credits, most_streamed_track
from tallyline.functions.text import normalize_text
from tallyline.operators.graphs import connected_components
from tallyline.operators.joins import join_lookup_table
from tallyline.operators.lineage import checkpoint
from tallyline.operators.pairs import generate_pairs_within_groups
from tallyline.sources.tables import read_table


def _aggregate_by_artist_set(tracks: DataFrame) -> DataFrame:
    """Return the track count and total streams for each distinct set of ``artists``."""
    return (
        tracks.groupBy(parse_artist_credits(col("artists_name")).alias("artists"))
        .agg(count("*").alias("tracks"), F.sum("streams").alias("total_streams"))
        .where(size("artists") > 0)
    )


def artist_totals(tracks: DataFrame) -> DataFrame:
    """Aggregate tracks and streams per artist. ``shared_streams`` splits a track's streams evenly among its artists."""
    credits = tracks.withColumn(
        "artists", parse_artist_credits(col("artists_name"))
    ).select(
        "track_id",
        "streams",
        size("artists").alias("size"),
        explode("artists").alias("artist"),
    )
    return credits.groupBy("artist").agg(
        count("*").alias("tracks"),
        count_if(col("size") == 1).alias("solo_tracks"),
        F.sum("streams").alias("total_streams"),
        F.sum(col("streams") / col("size")).alias("shared_streams"),
        most_streamed_track().alias("top_track_id"),
    )


def artist_collaborations(tracks: DataFrame) -> DataFrame:
    """Return each pair of co-credited artists; ``overlap`` is the Jaccard similarity of their track sets.

    Tracks are pre-aggregated by artist set, so each pair is generated once per distinct lineup.
    """
    lineups = checkpoint(
        _aggregate_by_artist_set(tracks).withColumn(
            "lineup", monotonically_increasing_id()
        )
    )
    members = lineups.select(
        "lineup",
        "tracks",
        "total_streams",
        size("artists").alias("size"),
        explode("artists").alias("artist"),
    )
    track_counts = members.groupBy("artist").agg(F.sum("tracks").alias("own_tracks"))
    collaborators = join_lookup_table(
        members.where(col("size") > 1), track_counts, "artist", count="own_tracks"
    )
    member = struct("artist", "own_tracks")
    pairs = generate_pairs_within_groups(
        collaborators, ["lineup", "tracks", "total_streams"], member, col("size")
    )
    intersection_size = F.sum("tracks")
    union_size = F.max("a.own_tracks") + F.max("b.own_tracks") - intersection_size
    return pairs.groupBy(
        col("a.artist").alias("artist_a"), col("b.artist").alias("artist_b")
    ).agg(
        intersection_size.alias("tracks"),
        F.sum("total_streams").alias("total_streams"),
        (intersection_size / union_size).alias("overlap"),
    )


def artist_components(tracks: DataFrame) -> DataFrame:
    """Assign each artist to a connected component (``circle``) of the collaboration graph.

    A component is labelled with its first artist in code point order.
    """
    # An edge from each artist to the credit's first artist connects them without generating all pairs.
    first_artist = col("artists")[0]
    artist = explode("artists").alias("artist")
    credits = checkpoint(
        _aggregate_by_artist_set(tracks).select(
            first_artist.alias("first"), "tracks", artist
        )
    )
    # Attribute each track to its first artist only, to avoid double counting within a component.
    attributed_tracks = F.sum(
        when(col("artist") == col("first"), col("tracks")).otherwise(0)
    )
    artists = credits.groupBy("artist").agg(attributed_tracks.alias("led_tracks"))
    components = connected_components(credits, "artist", "first").toDF(
        "artist", "circle"
    )
    memberships = checkpoint(
        artists.join(components, "artist", "left").withColumn(
            "circle", coalesce("circle", "artist")
        )
    )
    component_sizes = memberships.groupBy("circle").agg(
        count("*").alias("circle_artists"), F.sum("led_tracks").alias("circle_tracks")
    )
    return join_lookup_table(
        memberships, component_sizes, "circle", count="circle_artists"
    ).select("artist", "circle", "circle_artists", "circle_tracks")


def track_duplicates(tracks: DataFrame) -> DataFrame:
    """Find duplicate tracks, ignoring case, spacing and artist order.

    ``keep_track_id`` identifies the most streamed listing in each duplicate group.
    """
    dedup_keys = ["title", "artists"]
    listings = tracks.select(
        "track_id",
        "streams",
        normalize_text(col("track_name")).alias("title"),
        array_join(
            parse_artist_credits(normalize_text(col("artists_name"))), ","
        ).alias("artists"),
    )
    duplicate_groups = (
        listings.groupBy(*dedup_keys)
        .agg(
            most_streamed_track().alias("keep_track_id"),
            count("*").alias("listings"),
            F.sum("streams").alias("group_streams"),
        )
        .where((col("listings") > 1) & (col("title") != "") & (col("artists") != ""))
    )
    return join_lookup_table(
        listings, duplicate_groups, dedup_keys, "inner", count="listings"
    ).select("track_id", "keep_track_id", "listings", "group_streams")


def query_artist_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return artist_totals(read_table(spark, data_dir, "tracks"))


def query_artist_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    return artist_collaborations(read_table(spark, data_dir, "tracks"))


def query_artist_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return artist_components(read_table(spark, data_dir, "tracks"))


def query_track_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return track_duplicates(read_table(spark, data_dir, "tracks"))
