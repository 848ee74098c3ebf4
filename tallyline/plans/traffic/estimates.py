"""Approximate traffic metrics computed from bounded-size sketches."""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile,
    percentile_approx,
    pmod,
    posexplode,
    spark_partition_id,
    struct,
    to_date,
    trunc,
    when,
    xxhash64,
)

from tallyline.functions.times import week_start
from tallyline.functions.web import url_section
from tallyline.operators.lineage import checkpoint
from tallyline.operators.pairs import generate_pairs_within_groups
from tallyline.sources.snapshots import SnapshotTable
from tallyline.sources.tables import read_table
from tallyline.sources.workspace import scratch_path

# 2**14 registers give a standard error of 0.8% in at most 8 KiB.
_REGISTER_BITS = 14
# Partial sketches are first merged into this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 64


def _merge_group() -> Column:
    return pmod(spark_partition_id(), lit(_MERGE_GROUPS)).alias("merge_group")


def _sketch_clients(requests: DataFrame, key: Column, key_name: str) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of client IPs for each value of ``key``."""
    # Hash the IPs because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("ip"), _REGISTER_BITS)
    grouped = requests.where(col("ip").isNotNull()).groupBy(
        key.alias(key_name), _merge_group()
    )
    return _union_sketches(grouped.agg(sketch.alias("sketch")), key_name)


def _union_sketches(sketches: DataFrame, key: str) -> DataFrame:
    return sketches.groupBy(key).agg(hll_union_agg("sketch").alias("sketch"))


def daily_client_sketches(requests: DataFrame) -> DataFrame:
    """Build one mergeable HyperLogLog sketch of client IPs per day."""
    return _sketch_clients(requests.where(col("ts").isNotNull()), to_date("ts"), "day")


def estimate_unique_clients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct clients per day, per week (starting Monday) and overall from daily sketches."""
    clients = hll_sketch_estimate(hll_union_agg("sketch")).alias("clients")
    by_day = sketches.groupBy(
        lit("day").alias("period"), col("day").alias("period_start")
    )
    by_week = sketches.groupBy(lit("week"), week_start(col("day")))
    overall = sketches.agg(lit("all"), lit(None).cast("date"), clients)
    return by_day.agg(clients).union(by_week.agg(clients)).union(overall)


def run_unique_clients(requests: DataFrame, path: str) -> DataFrame:
    """Merge ``requests`` into the daily sketches stored at ``path`` and return estimates for all days.

    Only the affected monthly partitions are rewritten. Adding an IP to a sketch is idempotent, so
    late-arriving data and reruns are safe.
    """
    table = SnapshotTable(requests.sparkSession, path, "day date, sketch binary")
    updates = checkpoint(daily_client_sketches(requests))
    month = trunc("day", "month")
    table.merge_partitions(
        updates,
        month,
        lambda existing, new: _union_sketches(existing.union(new), "day"),
    )
    return estimate_unique_clients(table.read())


def estimate_section_overlap(requests: DataFrame) -> DataFrame:
    """Estimate the client union and intersection sizes for each pair of top-level sections."""
    successful = requests.where((col("status") == 200) & col("url").startswith("/"))
    sketches = checkpoint(
        _sketch_clients(successful, url_section(col("url")), "section")
    )
    section_struct = struct(
        "section", hll_sketch_estimate("sketch").alias("clients"), "sketch"
    )
    pairs = generate_pairs_within_groups(
        sketches, [], section_struct, lit(sketches.count()), block=32
    )
    union_size = col("either_clients")
    overlap = least(
        greatest(col("a.clients") + col("b.clients") - union_size, lit(0)), union_size
    )
    return pairs.withColumn(
        "either_clients", hll_sketch_estimate(hll_union("a.sketch", "b.sketch"))
    ).select(
        col("a.section").alias("section_a"),
        col("b.section").alias("section_b"),
        union_size,
        overlap.alias("both_clients"),
    )


def find_heavy_hitter_urls(requests: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every URL with at least ``min_share`` of all hits, and none below half that threshold.

    A frequent-items sketch with m entries has a count error of at most 3.5/m of the ``total``. It is
    sized to keep that error well below the margin of ``min_share / 4`` on either side of the cutoff.
    """
    max_tracked = ceil(20 / min_share)
    top_k = ceil(2 / min_share)
    partial_sketches = (
        requests.where(col("url").isNotNull())
        .groupBy(_merge_group())
        .agg(
            expr(f"approx_top_k_accumulate(url, {max_tracked})").alias("sketch"),
            count("*").alias("hits"),
        )
    )
    # Spark cannot combine an empty list of sketches; a dummy grouping key avoids that on empty input.
    estimate_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    merged = partial_sketches.groupBy(col("hits") > 0).agg(
        expr(estimate_sql).alias("frequent"), F.sum("hits").alias("total")
    )
    return (
        merged.select(inline("frequent"), "total")
        .where(col("count") >= 0.75 * min_share * col("total"))
        .select(col("item").alias("url"), col("count").alias("hits"), "total")
    )


def size_quantiles(
    requests: DataFrame,
    percentiles: tuple[int, ...] = (50, 90, 95, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate response size percentiles per day and overall (null ``day``).

    The relative rank error is at most 1/``accuracy``. Each day's merge groups are each reduced to
    ``accuracy`` evenly spaced quantiles, which are then weighted by the group's response count.
    """
    ranks = expr(
        f"array({', '.join(f'{(step + 0.5) / accuracy}D' for step in range(accuracy))})"
    )
    summaries = (
        requests.dropna(subset=["ts", "bytes"])
        .groupBy(to_date("ts").alias("day"), _merge_group())
        .agg(
            count("*").alias("responses"),
            F.min("bytes").alias("smallest"),
            F.max("bytes").alias("largest"),
            percentile_approx("bytes", ranks, 2 * accuracy).alias("sizes"),
        )
    )
    estimates = percentile(
        "size", [percent / 100 for percent in percentiles], col("responses")
    )
    daily_rollup = (
        summaries.select("*", posexplode("sizes").alias("step", "size"))
        .rollup("day")
        .agg(
            F.sum(when(col("step") == 0, col("responses"))).alias("responses"),
            F.min("smallest").alias("smallest"),
            F.max("largest").alias("largest"),
            estimates.alias("estimates"),
        )
    )
    # The sketch uses doubles, so very large sizes can round to values outside the observed range.
    clamped_estimate = greatest(
        "smallest", least("largest", col("col").try_cast("bigint"))
    )
    return daily_rollup.select("*", posexplode("estimates")).select(
        "day",
        get(lit(list(percentiles)), "pos").alias("percentile"),
        "responses",
        clamped_estimate.alias("bytes"),
    )


def query_approx_unique_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_unique_clients(
        read_table(spark, data_dir, "requests"), scratch_path(spark, "client-sketches")
    )


def query_approx_section_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimate_section_overlap(read_table(spark, data_dir, "requests"))


def query_approx_heavy_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_heavy_hitter_urls(read_table(spark, data_dir, "requests"))


def query_approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return size_quantiles(read_table(spark, data_dir, "requests"))
