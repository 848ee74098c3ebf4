"""Column expressions for derived track attributes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    lit,
    sort_array,
    split,
    struct,
    transform,
    trim,
)

from tallyline.functions.numbers import bucket_label, descending_sort_key, row_mean

# Tempo bucket edges in beats per minute, and their published labels.
TEMPO_EDGES = (90, 120, 150)
TEMPO_LABELS = ("Slow (< 90)", "Medium (90-120)", "Fast (120-150)", "Very Fast (150+)")


def club_score() -> Column:
    """Return the mean of danceability and energy, or null if either is null."""
    return row_mean(col("danceability_percent"), col("energy_percent"))


def tempo_bucket(null_label: str | None = None) -> Column:
    """Return the tempo bucket label. A null tempo maps to ``null_label``, or the fastest bucket by default."""
    return bucket_label(col("bpm"), TEMPO_EDGES, TEMPO_LABELS, null_label)


def parse_artist_credits(credit: Column) -> Column:
    """Split a comma-separated artist credit into a sorted array of distinct, trimmed names."""
    names = transform(split(credit, ","), lambda name: trim(name))
    return sort_array(array_distinct(array_remove(names, "")))


def most_streamed_track() -> Column:
    """Return the id of the most streamed track in a group. Null streams rank last; ties go to the lowest id."""
    top_track = F.max(
        struct("streams", descending_sort_key(col("track_id")).alias("reversed_id"))
    )
    return descending_sort_key(top_track["reversed_id"])


def get_valid_range(feature: str) -> tuple[int, int]:
    """Return the inclusive (min, max) bounds for a tempo or percentage feature."""
    return (1, 300) if feature == "bpm" else (0, 100)


def is_in_valid_range(*features: str) -> Column:
    """Check whether all the named columns are within the bounds from :func:`get_valid_range`."""
    is_valid = lit(True)
    for feature in features:
        is_valid &= col(feature).between(*get_valid_range(feature))
    return is_valid
