"""Log delivery health metrics for the web servers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    to_date,
    when,
)

from tallyline.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    micros_between,
    time_bucket_index,
    time_bucket_start,
)
from tallyline.operators.joins import join_lookup_table
from tallyline.operators.lineage import checkpoint
from tallyline.operators.ordered import Ordered
from tallyline.operators.quantiles import median, add_rank_ranges
from tallyline.operators.sessions import sessionize
from tallyline.plans.logs.parsing import validate_lines
from tallyline.sources.tables import read_table


def log_delivery_health(
    access_log: DataFrame, late_threshold_seconds: int = 600
) -> DataFrame:
    """Compute lag and counts of redelivered, malformed and late lines per server and arrival date.

    Lag is the time between the request and the arrival of its log line. A line is late if its lag
    exceeds ``late_threshold_seconds``. The median is exact.
    """
    keys = ["server_name", "day"]
    lag = micros_between(col("timestamp"), col("received_at"))
    lag_histogram = (
        validate_lines(access_log)
        .groupBy(
            "line_id",
            "server_name",
            to_date("received_at").alias("day"),
            lag.alias("lag"),
        )
        .agg(count("*").alias("copies"))
        .groupBy(*keys, "lag")
        .agg(count("*").alias("lines"), F.sum(col("copies") - 1).alias("redeliveries"))
    )

    def count_lines_if(condition: Column) -> Column:
        return F.sum(when(condition, col("lines")).otherwise(0))

    return (
        add_rank_ranges(lag_histogram, keys, "lag", "lines")
        .groupBy(*keys)
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("redeliveries").alias("redeliveries"),
            count_lines_if(col("lag").isNull()).alias("malformed"),
            count_lines_if(
                col("lag") > late_threshold_seconds * MICROS_PER_SECOND
            ).alias("late"),
            (median("lag") / MICROS_PER_SECOND).alias("median_lag_seconds"),
            (F.max("lag") / MICROS_PER_SECOND).alias("max_lag_seconds"),
        )
    )


def server_delivery_gaps(
    access_log: DataFrame, gap_threshold_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Find gaps longer than ``gap_threshold_seconds`` between consecutive lines from each server.

    ``other_lines`` counts the lines delivered by other servers during the gap, which distinguishes
    a server outage from a collector outage.
    """
    arrivals = access_log.select(
        "line_id", "server_name", col("received_at").alias("ts")
    )
    previous_end = F.lag("ended_at").over(
        Window.partitionBy("server_name").orderBy("session_no")
    )
    gaps = checkpoint(
        sessionize(arrivals, ["server_name"], gap_threshold_seconds, {})
        .select(
            "server_name",
            previous_end.alias("silent_from"),
            col("started_at").alias("silent_until"),
        )
        .where(col("silent_from").isNotNull())
    )

    # The count is the difference between two running totals over all lines. For equal timestamps,
    # gap ends (step 0) sort before arrivals (step 1), and gap starts (step 2) sort after them.
    def build_boundary(column: str, step: int) -> Column:
        return struct(col(column).alias("ts"), lit(step).alias("step"))

    boundaries = gaps.select(
        "*",
        inline(
            array(build_boundary("silent_until", 0), build_boundary("silent_from", 2))
        ),
    )
    timeline = boundaries.unionByName(
        _count_arrivals(arrivals, boundaries), allowMissingColumns=True
    )
    running_totals = Ordered.by(timeline, [], ["ts", "step", "server_name"]).scan(
        running={"lines_so_far": col("lines")}
    )
    signed_total = when(col("step") == 0, 1).otherwise(-1) * col("lines_so_far")
    return (
        running_totals.rows.where(col("step") != 1)
        .groupBy(*gaps.columns)
        .agg(F.sum(signed_total).alias("other_lines"))
    )


def _count_arrivals(arrivals: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Count distinct lines per timestamp in minutes containing a gap boundary, and per minute elsewhere."""
    minute = time_bucket_index(col("ts"), SECONDS_PER_MINUTE).alias("minute")
    boundary_minutes = boundaries.select(minute, lit(True).alias("has_edge")).distinct()
    lines = arrivals.select("line_id", "ts", minute)
    bucket_ts = when(col("has_edge"), col("ts")).otherwise(
        time_bucket_start(col("minute"), SECONDS_PER_MINUTE)
    )
    return (
        join_lookup_table(lines, boundary_minutes, "minute")
        .groupBy(bucket_ts.alias("ts"))
        .agg(count_distinct("line_id").alias("lines"))
        .withColumn("step", lit(1))
    )


def query_log_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_delivery_health(read_table(spark, data_dir, "access_log"))


def query_server_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    return server_delivery_gaps(read_table(spark, data_dir, "access_log"))
