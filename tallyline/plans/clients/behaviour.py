"""Client behaviour by IP: traffic volume, request rate and retention.

One crawler can account for a large share of all requests. To avoid this data skew, no step here
shuffles all of an IP's requests into a single task.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    greatest,
    inline,
    lit,
    min_by,
    struct,
    to_date,
    try_divide,
    when,
)

from tallyline.functions.text import is_missing_field
from tallyline.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    micros_between,
    seconds,
)
from tallyline.functions.web import (
    SITE_HOST,
    STATIC_PREFIXES,
    is_internal_referer,
    starts_with_any,
    url_path,
)
from tallyline.operators.copies import with_dedup_weights
from tallyline.operators.joins import join_lookup_table
from tallyline.operators.lineage import checkpoint
from tallyline.operators.ordered import Ordered
from tallyline.operators.quantiles import median, add_rank_ranges
from tallyline.operators.sessions import sessionize
from tallyline.plans.clients.records import (
    filter_attributable_requests,
    get_client_events,
    event_sort_key,
)
from tallyline.sources.tables import read_table


def bandwidth_concentration(requests: DataFrame, heavy_percent: int = 80) -> DataFrame:
    """Rank clients by bytes received, flagging the top ones that account for ``heavy_percent`` as ``heavy``."""
    response_bytes = greatest("bytes", lit(0))
    clients = (
        with_dedup_weights(
            requests.where(col("ip").isNotNull()), "request_id", "ip", "bytes"
        )
        .groupBy("ip")
        .agg(
            F.sum("weight").alias("requests"),
            F.sum(col("weight") * response_bytes).alias("total_bytes"),
        )
    )
    client_bytes = col("total_bytes")
    ranked = Ordered.by(clients, [], [client_bytes.desc(), "ip"]).scan(
        running={"position": lit(1), "so_far": client_bytes},
        overall={"all_bytes": client_bytes},
    )
    preceding_bytes, all_bytes = (
        total.cast("decimal(25, 0)")
        for total in (col("so_far") - client_bytes, col("all_bytes"))
    )
    return ranked.rows.select(
        *clients.columns,
        "position",
        try_divide("so_far", "all_bytes").alias("cumulative_share"),
        (preceding_bytes * 100 < all_bytes * heavy_percent).alias("heavy"),
    )


def client_profiles(requests: DataFrame) -> DataFrame:
    """Profile each IP's request mix and timing, to distinguish humans, crawlers and scanners."""
    flags = {
        "asset": starts_with_any(col("url"), STATIC_PREFIXES),
        "no_referer": is_missing_field(col("referer")),
        "error": col("status").between(400, 599),
    }
    events = get_client_events(
        requests, *(flag.alias(name) for name, flag in flags.items())
    )
    ts, previous_ts = col("ts"), col("before")
    counts = {
        "requests": F.count("*"),
        "active_days": count_if(~to_date(ts).eqNullSafe(to_date(previous_ts))),
        **{name: count_if(name) for name in flags},
    }
    gap_histogram = (
        Ordered.by(events, ["ip"], ["ts", "request_id"])
        .scan(previous={"before": ts})
        .rows.groupBy("ip", micros_between(previous_ts, ts).alias("gap"))
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    median_gap = median("gap") / MICROS_PER_SECOND
    client_stats = (
        add_rank_ranges(gap_histogram, ["ip"], "gap", "requests")
        .groupBy("ip")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            median_gap.alias("median_gap_seconds"),
        )
    )
    return client_stats.join(_count_distinct_per_client(requests), "ip").select(
        "ip",
        "requests",
        col("active_days").cast("int"),
        "paths",
        "missing_paths",
        "agents",
        *((col(name) / col("requests")).alias(f"{name}_share") for name in flags),
        "median_gap_seconds",
    )


def _count_distinct_per_client(requests: DataFrame) -> DataFrame:
    """Count each IP's distinct paths, paths that returned 404, and user agents."""
    distinct_values = (
        filter_attributable_requests(requests)
        .withColumn("path", url_path(col("url")))
        .groupingSets(
            [["ip", "path"], ["ip", "user_agent"]], "ip", "path", "user_agent"
        )
        .agg(bool_or(col("status") == 404).alias("was_missing"))
    )
    return distinct_values.groupBy("ip").agg(
        F.count("path").alias("paths"),
        F.count(when(col("was_missing"), col("path"))).alias("missing_paths"),
        F.count("user_agent").alias("agents"),
    )


def client_peak_rates(
    requests: DataFrame, window_seconds: int = SECONDS_PER_MINUTE, rate_limit: int = 30
) -> DataFrame:
    """Compute each IP's peak request count in a sliding window, and count its requests over ``rate_limit``.

    A request's load is the number of requests from its IP in the window ending at that request. It is
    computed as a running total that increases on arrival and decreases ``window_seconds`` later.
    """
    ts = col("ts")
    delta = col("change")
    load = col("load")
    arrival = struct(ts, col("count").alias("change"))
    expiry = struct(
        (ts + seconds(window_seconds)).alias("ts"), (-col("count")).alias("change")
    )
    counts_by_ts = get_client_events(requests).groupBy("ip", "ts").count()
    deltas = counts_by_ts.select("ip", inline(array(arrival, expiry)))
    return (
        Ordered.by(deltas, ["ip"], ["ts", "change"])
        .scan(running={"load": delta})
        .rows.where(delta > 0)
        .groupBy("ip")
        .agg(
            F.sum(delta).alias("requests"),
            F.max(load).alias("peak_load"),
            min_by(ts, struct(-load, ts)).alias("peak_at"),
            F.sum(when(load > rate_limit, delta).otherwise(0)).alias("over_limit"),
        )
    )


def brute_force_logins(
    requests: DataFrame, min_failures: int = 5, gap: int = 10 * SECONDS_PER_MINUTE
) -> DataFrame:
    """Find streaks of failed logins per IP, flagging those followed by a success within ``gap`` seconds.

    A streak ends at a successful login or after more than ``gap`` seconds without an attempt.
    """
    attempts = get_client_events(
        requests.where(
            (col("method") == "POST")
            & (url_path(col("url")) == "/login")
            & col("status").isin(401, 302)
        ),
        (col("status") == 302).alias("succeeded"),
    )
    succeeded = col("succeeded")
    ordered_attempts = Ordered.by(attempts, ["ip"], ["ts", "request_id"]).scan(
        running={"successes": succeeded.cast("int")},
        following={"success_at": when(succeeded, col("ts"))},
    )
    followed_by_success = coalesce(
        col("success_at") - col("ts") <= seconds(gap), lit(False)
    )
    failures = ordered_attempts.rows.where(~succeeded).withColumns(
        {"failures": lit(1), "first": event_sort_key(), "broke_in": followed_by_success}
    )
    measures = {"failures": F.sum, "first": F.min, "broke_in": F.max}
    return (
        sessionize(failures, ["ip", "successes"], gap, measures)
        .where(col("failures") >= min_failures)
        .select(
            col("first.request_id").alias("first_request_id"),
            "ip",
            "started_at",
            "ended_at",
            "failures",
            "broke_in",
        )
    )


def probing_clients(
    requests: DataFrame,
    min_paths: int = 3,
    min_clients: int = 3,
    site_host: str = SITE_HOST,
) -> DataFrame:
    """Detect likely scanners: IPs that request at least ``min_paths`` guessed paths.

    A path counts as guessed if it returned 403 or 404, never succeeded for any client, and is not
    linked from the site. Scanners can spoof the referer, so a link is only trusted once seen from
    ``min_clients`` distinct IPs. ``shared_paths`` counts paths also guessed by other IPs, which
    suggests a common scanning tool.
    """
    path = url_path(col("url")).alias("path")
    with_url = requests.where(col("url").isNotNull())
    is_ok = col("status").between(200, 399).eqNullSafe(True)
    known_paths = (
        with_url.where(is_ok | is_internal_referer(col("referer"), site_host))
        .groupBy(path)
        .agg(
            (
                bool_or(is_ok)
                | (count_distinct(when(~is_ok, col("ip"))) >= min_clients)
            ).alias("is_known")
        )
    )
    attempts = checkpoint(
        filter_attributable_requests(with_url)
        .where(col("status").isin(403, 404))
        .groupBy("ip", path)
        .agg(F.min("ts").alias("first_at"), F.max("ts").alias("last_at"))
    )
    # Keep known paths in the lookup table, because a popular broken link is the most likely hot key.
    path_stats = attempts.groupBy("path").count().join(known_paths, "path", "left")
    return (
        join_lookup_table(attempts, path_stats, "path", "inner", count="count")
        .where(~col("is_known").eqNullSafe(True))
        .groupBy("ip")
        .agg(
            F.count("*").alias("guessed_paths"),
            count_if(col("count") > 1).alias("shared_paths"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
        .where(col("guessed_paths") >= min_paths)
    )


def client_retention(requests: DataFrame) -> DataFrame:
    """Compute day-N retention for cohorts of IPs, grouped by the day they were first seen."""
    active_days = (
        filter_attributable_requests(requests)
        .select("ip", to_date("ts").alias("day"))
        .distinct()
    )
    cohorts = (
        active_days.withColumn(
            "cohort_day", F.min("day").over(Window.partitionBy("ip"))
        )
        .groupBy("cohort_day", datediff("day", "cohort_day").alias("days_later"))
        .agg(F.count("*").alias("active"))
    )
    cohort_size = F.max("active").over(Window.partitionBy("cohort_day"))
    return cohorts.select(
        "cohort_day",
        "days_later",
        cohort_size.alias("cohort_size"),
        "active",
        (col("active") / cohort_size).alias("retention"),
    )


def query_bandwidth_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return bandwidth_concentration(read_table(spark, data_dir, "requests"))


def query_client_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return client_profiles(read_table(spark, data_dir, "requests"))


def query_client_peak_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return client_peak_rates(read_table(spark, data_dir, "requests"))


def query_login_guessing(spark: SparkSession, data_dir: str) -> DataFrame:
    return brute_force_logins(read_table(spark, data_dir, "requests"))


def query_probing_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return probing_clients(read_table(spark, data_dir, "requests"))


def query_client_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return client_retention(read_table(spark, data_dir, "requests"))
