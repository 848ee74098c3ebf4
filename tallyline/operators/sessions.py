"""Gap-based sessionization that scales to any number of events per key."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyline.functions.times import seconds, time_bucket_index

# Maps a column name to its aggregate function. The function is also applied to its own partial
# results, so it must support re-aggregation, as sum, min and max do.
Measures = Mapping[str, Callable[[str], Column]]


def _build_session_aggregates(measures: Measures) -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *(agg_func(name).alias(name) for name, agg_func in measures.items()),
    ]


def build_partial_sessions(
    events: DataFrame, keys: Sequence[str], gap_seconds: int, measures: Measures
) -> DataFrame:
    """Pre-aggregate events to one row per key and ``slot``, a ``ts`` bucket of ``gap_seconds``.

    A gap within one bucket is too short to end a session. This is a plain group-by with map-side
    partial aggregation, and it reduces even a hot key to one row per bucket.
    """
    ts = col("ts")
    intervals = events.withColumns(
        {"slot": time_bucket_index(ts, gap_seconds), "started_at": ts, "ended_at": ts}
    )
    return intervals.groupBy(*keys, "slot").agg(*_build_session_aggregates(measures))


def assign_session_numbers(
    intervals: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Assign each time interval a ``session_no`` within its key. Intervals may overlap."""
    window = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_flag = when(
        col("started_at") - max_previous_end <= seconds(gap_seconds), 0
    ).otherwise(1)
    session_no = F.sum("_opens").over(window.rowsBetween(Window.unboundedPreceding, 0))
    return (
        intervals.withColumn("_opens", new_session_flag)
        .withColumn("session_no", session_no.cast("int"))
        .drop("_opens")
    )


def merge_partial_sessions(
    intervals: DataFrame, keys: Sequence[str], gap_seconds: int, measures: Measures
) -> DataFrame:
    """Merge time intervals at most ``gap_seconds`` apart into sessions."""
    return (
        assign_session_numbers(intervals, keys, gap_seconds)
        .groupBy(*keys, "session_no")
        .agg(*_build_session_aggregates(measures))
    )


def sessionize(
    events: DataFrame, keys: Sequence[str], gap_seconds: int, measures: Measures
) -> DataFrame:
    """Return one row per key and session. A gap in ``ts`` longer than ``gap_seconds`` starts a new session.

    The output columns are the keys, ``session_no``, ``started_at``, ``ended_at`` and the measures.
    """
    return merge_partial_sessions(
        build_partial_sessions(events, keys, gap_seconds, measures),
        keys,
        gap_seconds,
        measures,
    )
