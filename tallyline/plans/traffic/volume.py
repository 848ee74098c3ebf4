"""Traffic volume metrics and anomaly detection.

Requests with a null timestamp are excluded. Duplicate records are counted unless a function
states that it deduplicates them.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    grouping,
    hour,
    lag,
    lead,
    least,
    lit,
    map_from_entries,
    median,
    min_by,
    mode,
    sequence,
    sort_array,
    struct,
    to_date,
    try_divide,
    try_element_at,
    weekday,
    when,
)

from tallyline.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    to_local_time,
    time_bucket_index,
    time_bucket_start,
    timestamp_at_offset,
)
from tallyline.functions.web import status_class, has_status_class
from tallyline.operators.copies import with_dedup_weights
from tallyline.operators.joins import join_lookup_table
from tallyline.operators.ordered import add_global_row_number
from tallyline.sources.tables import read_table, store_table
from tallyline.sources.workspace import scratch_path

CUBE_DIMENSIONS = ("day", "method", "status_class")

# Before this date, some time zones had UTC offsets that were not a whole number of minutes.
_WHOLE_MINUTE_ZONES_SINCE = date(1973, 1, 1)


def _filter_timestamped(requests: DataFrame) -> DataFrame:
    return requests.where(col("ts").isNotNull())


def daily_traffic(requests: DataFrame) -> DataFrame:
    """Compute daily requests, bytes, error rate, and distinct, new and rolling 7-day clients.

    All client counts are exact and computed in a single pass over the requests.
    """
    client_days = (
        _filter_timestamped(requests)
        .groupBy("ip", to_date("ts").alias("day"))
        .agg(
            count("*").alias("requests"),
            F.sum("bytes").alias("bytes"),
            count_if(has_status_class(5)).alias("errors"),
        )
    )
    # A visit counts toward the 7-day total for six more days, or until the client's next visit.
    client_window = Window.partitionBy("ip").orderBy("day")
    days_covered = least(datediff(lead("day").over(client_window), "day"), lit(7))
    exploded = client_days.withColumns(
        {
            "days_covered": days_covered,
            "is_first": lag("day").over(client_window).isNull(),
        }
    ).withColumn("later", explode(sequence(lit(0), col("days_covered") - 1)))

    is_visit_day = col("later") == 0
    has_ip = col("ip").isNotNull()
    request_count, total_bytes, error_count = (
        F.sum(when(is_visit_day, col(name))) for name in ("requests", "bytes", "errors")
    )
    return (
        exploded.groupBy(date_add("day", "later").alias("day"))
        .agg(
            request_count.alias("requests"),
            total_bytes.alias("total_bytes"),
            (error_count / request_count).alias("error_rate"),
            count_if(has_ip & is_visit_day).alias("clients"),
            count_if(has_ip & is_visit_day & col("is_first")).alias("new_clients"),
            count_if(has_ip).alias("clients_7d"),
        )
        .where(col("requests").isNotNull())
    )


def local_week_heatmap(
    requests: DataFrame, time_zone: str = "Europe/Berlin"
) -> DataFrame:
    """Aggregate traffic into the 168 hours of the week in ``time_zone``. Monday is day 1."""
    ts = col("ts")
    # Time zone conversion is slow, so pre-aggregate by minute where that cannot change the local hour.
    minute = when(
        ts >= _WHOLE_MINUTE_ZONES_SINCE,
        time_bucket_start(
            time_bucket_index(ts, SECONDS_PER_MINUTE), SECONDS_PER_MINUTE
        ),
    )
    local_ts = to_local_time(ts, time_zone)
    per_minute = (
        _filter_timestamped(requests)
        .groupBy(coalesce(minute, ts).alias("ts"))
        .agg(count("*").alias("requests"), F.sum("bytes").alias("bytes"))
        .select(
            (weekday(local_ts) + 1).alias("weekday"),
            hour(local_ts).alias("hour"),
            "requests",
            "bytes",
        )
    )
    week_hours = requests.sparkSession.range(7 * 24, numPartitions=1)
    zero_filled_hours = week_hours.selectExpr(
        "int(id div 24 + 1)", "int(id % 24)", "0", "0"
    )
    return (
        per_minute.union(zero_filled_hours)
        .groupBy("weekday", "hour")
        .agg(F.sum("requests").alias("requests"), F.sum("bytes").alias("total_bytes"))
        .withColumn(
            "share",
            try_divide("requests", F.sum("requests").over(Window.partitionBy())),
        )
    )


def traffic_cube(requests: DataFrame) -> DataFrame:
    """Build a cube of requests, clients and bytes over day, method and status class.

    ``grouped_by`` names the grouping set, which distinguishes subtotals from null values. Requests
    with a null timestamp are included. Pre-aggregating per client leaves the cube fewer rows to expand.
    """
    per_client = requests.groupBy(
        to_date("ts").alias("day"),
        "method",
        status_class(col("status")).alias("status_class"),
        "ip",
    ).agg(count("*").alias("requests"), F.sum("bytes").alias("bytes"))
    grouping_label = concat_ws(
        ",", *(when(grouping(name) == 0, name) for name in CUBE_DIMENSIONS)
    )
    measures = ("requests", "clients", "total_bytes")
    return (
        per_client.cube(*CUBE_DIMENSIONS)
        .agg(
            when(grouping_label == "", "all")
            .otherwise(grouping_label)
            .alias("grouped_by"),
            F.sum("requests").alias("requests"),
            count_distinct("ip").alias("clients"),
            F.sum("bytes").alias("total_bytes"),
        )
        .select("grouped_by", *CUBE_DIMENSIONS, *measures)
    )


def daily_peak_load(requests: DataFrame) -> DataFrame:
    """Compute each day's five-minute and per-second peaks, and 95th-percentile bytes per slot.

    IP transit is billed on the 95th percentile of five-minute slots. Requests are deduplicated.
    """
    slot_seconds = 5 * SECONDS_PER_MINUTE
    slots_per_day = SECONDS_PER_DAY // slot_seconds
    p95_index = slots_per_day * 5 // 100
    per_slot = (
        with_dedup_weights(_filter_timestamped(requests), "request_id", "ts", "bytes")
        .groupBy(time_bucket_index(col("ts"), 1).alias("second"))
        .agg(
            F.sum("weight").alias("requests"),
            F.sum(col("weight") * col("bytes")).alias("bytes"),
        )
        .groupBy(
            time_bucket_start(expr(f"second div {slot_seconds}"), slot_seconds).alias(
                "slot"
            )
        )
        .agg(
            F.sum("requests").alias("requests"),
            F.max("requests").alias("per_second"),
            coalesce(F.sum("bytes"), lit(0)).alias("bytes"),
        )
    )
    empty_slots = array_repeat(
        lit(0).cast("bigint"), (slots_per_day - count("*")).cast("int")
    )
    slot_bytes_desc = sort_array(concat(collect_list("bytes"), empty_slots), asc=False)
    return per_slot.groupBy(to_date("slot").alias("day")).agg(
        min_by("slot", struct(-col("requests"), "slot")).alias("peak_slot"),
        F.max("requests").alias("peak_requests"),
        F.max("per_second").alias("peak_per_second"),
        slot_bytes_desc[p95_index].alias("p95_bytes"),
    )


def error_incidents(
    requests: DataFrame,
    slot_seconds: int = 10 * SECONDS_PER_MINUTE,
    min_errors: int = 2,
    min_error_percent: int = 20,
) -> DataFrame:
    """Group consecutive high-error time slots into incidents and count the affected clients.

    A slot qualifies if it has at least ``min_errors`` server errors, making up at least
    ``min_error_percent`` percent of its requests. Requests are deduplicated.
    """
    requests_with_slot = _filter_timestamped(requests).withColumn(
        "slot", time_bucket_index(col("ts"), slot_seconds)
    )
    high_error_slots = (
        requests_with_slot.select(
            "request_id", "slot", has_status_class(5).alias("is_error")
        )
        .distinct()
        .groupBy("slot")
        .agg(count("*").alias("requests"), count_if("is_error").alias("errors"))
        .where(col("errors") >= min_errors)
        .where(col("errors") * 100 >= col("requests") * min_error_percent)
    )
    # Gaps and islands: slot index minus row number is constant across consecutive slots.
    incident_slots = add_global_row_number(high_error_slots, ["slot"]).withColumn(
        "incident", col("slot") - col("position")
    )
    incidents = incident_slots.groupBy("incident").agg(
        time_bucket_start(F.min("slot"), slot_seconds).alias("started_at"),
        time_bucket_start(F.max("slot") + 1, slot_seconds).alias("ended_at"),
        F.sum("requests").alias("requests"),
        F.sum("errors").alias("errors"),
    )
    errors = requests_with_slot.where(has_status_class(5)).select(
        "request_id", "slot", "ip", "status"
    )
    impact = (
        join_lookup_table(
            errors, incident_slots.select("slot", "incident"), "slot", "inner"
        )
        .distinct()
        .groupBy("incident")
        .agg(
            count_distinct("ip").alias("clients_hit"),
            mode("status", deterministic=True).alias("top_status"),
        )
    )
    return incidents.join(impact, "incident").drop("incident")


def hourly_requests(requests: DataFrame) -> DataFrame:
    """Count ``requests`` per ``hour`` for each ``day`` with traffic, filling empty hours with zero."""
    per_hour = _filter_timestamped(requests).groupBy(
        to_date("ts").alias("day"), hour("ts").alias("hour")
    )
    counts = map_from_entries(collect_list(struct("hour", "count")))
    return (
        per_hour.count()
        .groupBy("day")
        .agg(counts.alias("counts"))
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
        .select(
            "day",
            "hour",
            coalesce(try_element_at("counts", "hour"), lit(0)).alias("requests"),
        )
    )


def traffic_anomalies(requests: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Score each hour against its hour-of-day median, in median absolute deviations (MAD).

    Medians are used because the spikes and outages being detected would skew a mean.
    """
    hour_window = Window.partitionBy("hour")
    deviation = col("requests") - col("expected")
    mad = greatest(median(F.abs(deviation)).over(hour_window), lit(1.0))
    return (
        hourly_requests(requests)
        .withColumn("expected", median("requests").over(hour_window))
        .withColumn("score", deviation / mad)
        .select(
            timestamp_at_offset(col("day"), col("hour"), SECONDS_PER_HOUR).alias(
                "hour_start"
            ),
            "requests",
            "expected",
            "score",
            (F.abs("score") > threshold).alias("anomaly"),
        )
    )


def query_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_traffic(read_table(spark, data_dir, "requests"))


def query_local_week_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return local_week_heatmap(read_table(spark, data_dir, "requests"))


def query_traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    cube = traffic_cube(read_table(spark, data_dir, "requests"))
    return store_table(cube, scratch_path(spark, "traffic-cube"))


def query_daily_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_peak_load(read_table(spark, data_dir, "requests"))


def query_error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_incidents(read_table(spark, data_dir, "requests"))


def query_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic_anomalies(read_table(spark, data_dir, "requests"))
