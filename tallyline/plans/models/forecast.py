"""Hourly traffic forecasting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    expr,
    lit,
    median,
)

from tallyline.functions.times import SECONDS_PER_HOUR, timestamp_at_offset
from tallyline.operators.lineage import checkpoint, collect_aggregates
from tallyline.plans.traffic.volume import hourly_requests
from tallyline.sources.tables import read_table

# Smooth each weekday's seasonal factor with a prior equivalent to this many average days.
_PRIOR_DAYS = 2


def forecast_hours(history: DataFrame, target_hours: DataFrame) -> DataFrame:
    """Add a ``forecast`` for each ``day`` and ``hour`` in ``target_hours``, based on historical hourly counts.

    The forecast is the weekday's seasonal factor times the baseline load for that hour. The baseline
    averages the median and the mean to reduce the influence of past spikes and outages.
    """
    weekday = F.weekday("day").alias("weekday")
    global_mean = history.agg(avg("requests")).scalar()
    observed_days = count("*") / 24
    weekday_factors = (
        history.groupBy(weekday)
        .agg(avg("requests").alias("mean"), observed_days.alias("days"))
        .select(
            "weekday",
            (
                (col("mean") / global_mean * col("days") + _PRIOR_DAYS)
                / (col("days") + _PRIOR_DAYS)
            ).alias("level"),
        )
    )
    adjusted_requests = col("requests") / col("level")
    hourly_profile = (
        history.select("*", weekday)
        .join(broadcast(weekday_factors), "weekday")
        .groupBy("hour")
        .agg(((median(adjusted_requests) + avg(adjusted_requests)) / 2).alias("usual"))
    )
    forecast = coalesce("level", lit(1.0)) * coalesce("usual", lit(0.0))
    return (
        target_hours.select("*", weekday)
        .join(broadcast(weekday_factors), "weekday", "left")
        .join(broadcast(hourly_profile), "hour", "left")
        .select(*target_hours.columns, forecast.alias("forecast"))
    )


def traffic_forecast(requests: DataFrame, holdout_days: int = 7) -> DataFrame:
    """Return actual and forecast hourly requests for the last ``holdout_days``, training on earlier days."""
    hourly_counts = checkpoint(hourly_requests(requests))
    last_day = collect_aggregates(hourly_counts, day=F.max("day")).day
    holdout_start = date_sub(lit(last_day).cast("date"), holdout_days - 1)
    target_hours = requests.sparkSession.range(
        holdout_days * 24 if last_day else 0, numPartitions=1
    ).select(
        date_add(holdout_start, expr("int(id div 24)")).alias("day"),
        expr("int(id % 24)").alias("hour"),
    )
    return (
        forecast_hours(hourly_counts.where(col("day") < holdout_start), target_hours)
        .join(
            broadcast(hourly_counts.where(col("day") >= holdout_start)),
            ["day", "hour"],
            "left",
        )
        .select(
            timestamp_at_offset(col("day"), col("hour"), SECONDS_PER_HOUR).alias(
                "hour_start"
            ),
            coalesce("requests", lit(0)).alias("requests"),
            "forecast",
        )
    )


def query_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic_forecast(read_table(spark, data_dir, "requests"))
