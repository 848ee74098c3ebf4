"""Visitor journeys through the shop: sessions, page flows, the order funnel and attribution.

Duplicate requests are counted once. Each IP's requests are ordered by timestamp, then ``request_id``.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    min_by,
    regexp_extract,
    struct,
    to_date,
    when,
)

from tallyline.functions.text import is_missing_field
from tallyline.functions.times import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    micros_between,
    seconds,
    time_bucket_index,
)
from tallyline.functions.web import (
    SITE_HOST,
    is_crawler,
    is_internal_referer,
    is_page_view,
    succeeded,
    url_path,
    url_route,
)
from tallyline.operators.copies import with_dedup_weights
from tallyline.operators.joins import LookupTable, join_lookup_table
from tallyline.operators.lineage import checkpoint
from tallyline.operators.ordered import Ordered
from tallyline.operators.pairs import find_cooccurring_pairs
from tallyline.operators.sessions import (
    assign_session_numbers,
    build_partial_sessions,
    sessionize,
)
from tallyline.plans.clients.records import (
    filter_attributable_requests,
    get_client_events,
    event_sort_key,
)
from tallyline.sources.tables import read_table

# Inactivity timeout in seconds: a longer gap between requests starts a new session.
SESSION_GAP = 30 * SECONDS_PER_MINUTE


def client_sessions(requests: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Sessionize requests by IP, with each session's request count, bytes, and entry and exit URLs."""
    keyed = filter_attributable_requests(requests).withColumns(
        {"entry": event_sort_key("url"), "exit": event_sort_key("url")}
    )
    events = with_dedup_weights(keyed, "request_id", "ip", "ts", "bytes").withColumns(
        {"requests": col("weight"), "total_bytes": col("weight") * col("bytes")}
    )
    measures = {"requests": F.sum, "total_bytes": F.sum, "entry": F.min, "exit": F.max}
    return (
        sessionize(events, ["ip"], gap, measures)
        .withColumns({"entry_url": col("entry.url"), "exit_url": col("exit.url")})
        .drop("entry", "exit")
    )


def concurrent_sessions(requests: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Compute daily session starts and peak concurrency, measured whenever a session starts.

    A session stays open for ``gap`` seconds after its last request, as it would on a server. The
    peak is thus the number of sessions that the shop has to keep in memory.
    """
    ts, concurrency = col("ts"), col("load")

    def make_delta(event_ts: Column, change: int) -> Column:
        return struct(event_ts.alias("ts"), lit(change).alias("change"))

    deltas = array(
        make_delta(col("started_at"), 1), make_delta(col("ended_at") + seconds(gap), -1)
    )
    deltas_by_ts = (
        sessionize(filter_attributable_requests(requests), ["ip"], gap, {})
        .select(inline(deltas))
        .groupBy("ts")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") > 0).alias("started"),
        )
    )
    return (
        Ordered.by(deltas_by_ts, [], ["ts"])
        .scan(running={"load": col("change")})
        .rows.where(col("started") > 0)
        .groupBy(to_date(ts).alias("day"))
        .agg(
            F.sum("started").alias("sessions"),
            F.max(concurrency).alias("peak_sessions"),
            min_by(ts, struct(-concurrency, ts)).alias("peak_at"),
        )
    )


def landing_pages(requests: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Count the entries, exits and bounces (single-page visits) for each path."""
    view_key = event_sort_key(url_path(col("url")).alias("path"))
    views = (
        filter_attributable_requests(requests)
        .where(is_page_view())
        .withColumns({"entry": view_key, "exit": view_key})
    )
    visits = sessionize(
        with_dedup_weights(views, "request_id", "ip", "ts").withColumnRenamed(
            "weight", "pages"
        ),
        ["ip"],
        gap,
        {"pages": F.sum, "entry": F.min, "exit": F.max},
    )
    # Only the entry row has the visit's page count; a null marks the exit row.
    entry_and_exit = array(
        struct(col("entry.path").alias("path"), "pages"),
        struct(col("exit.path").alias("path"), lit(None).alias("pages")),
    )
    return (
        visits.select(inline(entry_and_exit))
        .groupBy("path")
        .agg(
            count("pages").alias("entries"),
            count_if(col("pages").isNull()).alias("exits"),
            count_if(col("pages") == 1).alias("bounces"),
            avg("pages").alias("avg_pages"),
        )
    )


def page_transitions(requests: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Compute route transition counts, probabilities and mean dwell times. A null ``to_route`` is an exit."""
    views = get_client_events(
        requests.where(is_page_view()), url_route(col("url")).alias("route")
    )
    with_next = Ordered.by(views, ["ip"], ["ts", "request_id"]).scan(
        following={"next": struct("ts", "route")}
    )
    dwell_seconds = micros_between(col("ts"), col("next.ts")) / MICROS_PER_SECOND
    same_visit = dwell_seconds <= gap
    transitions = checkpoint(
        with_next.rows.groupBy(
            col("route").alias("from_route"),
            when(same_visit, col("next.route")).alias("to_route"),
        ).agg(
            count("*").alias("transitions"),
            avg(when(same_visit, dwell_seconds)).alias("avg_seconds"),
        )
    )
    outgoing_totals = transitions.groupBy("from_route").agg(
        F.sum("transitions").alias("leaving")
    )
    probability = (col("transitions") / col("leaving")).alias("probability")
    return join_lookup_table(transitions, outgoing_totals, "from_route").select(
        "from_route", "to_route", "transitions", probability, "avg_seconds"
    )


def compute_funnel(
    requests: DataFrame, steps: Mapping[str, Column], gap: int = SESSION_GAP
) -> DataFrame:
    """Count sessions by start date, and how many complete each of ``steps`` in order.

    ``steps`` maps column names to request predicates. A session completes a step at its first matching
    request after the previous step. Only minimums are taken, so duplicates do not affect the result.
    """
    first_step, *later_steps = steps
    session_keys = ["ip", "session_no"]
    events = filter_attributable_requests(requests).select(
        "ip",
        "ts",
        event_sort_key().alias("at"),
        *(predicate.alias(name) for name, predicate in steps.items()),
    )

    # The first step usually matches the most rows, so compute it during sessionization.
    with_first_step = events.withColumn("passed", when(col(first_step), col("at")))
    session_window = Window.partitionBy(*session_keys)
    session_start = F.min("started_at").over(session_window)
    partial_sessions = checkpoint(
        assign_session_numbers(
            build_partial_sessions(with_first_step, ["ip"], gap, {"passed": F.min}),
            ["ip"],
            gap,
        ).select(
            *session_keys,
            "slot",
            to_date(session_start).alias("day"),
            (col("started_at") == session_start).alias("is_first"),
            F.min("passed").over(session_window).alias("passed"),
        )
    )
    step_flags = partial_sessions.where("is_first").select(
        "day", lit(True).alias("sessions"), col("passed").isNotNull().alias(first_step)
    )

    matches_later_step = reduce(or_, (col(name) for name in later_steps), lit(False))
    later_events = checkpoint(events.where(matches_later_step).distinct())
    remaining = join_lookup_table(
        later_events.withColumn("slot", time_bucket_index(col("ts"), gap)),
        partial_sessions.where(col("passed").isNotNull()),
        ["ip", "slot"],
        "inner",
    )
    for name in later_steps:
        remaining = checkpoint(remaining.where(col("at") > col("passed")))
        matches_by_session = remaining.where(col(name)).groupBy(*session_keys, "day")
        completions = LookupTable(
            matches_by_session.agg(F.min("at").alias("passed")), [*session_keys, "day"]
        )
        current_flags = completions.rows.select("day", lit(True).alias(name))
        step_flags = step_flags.unionByName(current_flags, allowMissingColumns=True)
        remaining = completions.attach(remaining.drop("passed"), "inner")
    return step_flags.groupBy("day").agg(
        *(count_if(name).alias(name) for name in ("sessions", *steps))
    )


def order_funnel(requests: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Compute the daily session funnel from product view through cart and checkout to order."""
    steps = {
        "viewed": is_page_view() & col("url").startswith("/product/"),
        "carted": succeeded("POST", "/cart"),
        "checked_out": succeeded("GET", "/checkout"),
        "ordered": succeeded("POST", "/order"),
    }
    return compute_funnel(requests, steps, gap)


def order_attribution(
    requests: DataFrame, lookback: int = 7 * SECONDS_PER_DAY, site_host: str = SITE_HOST
) -> DataFrame:
    """Attribute each order to its last touch: the IP's latest prior request with an external referer.

    A touch only counts if it occurred at most ``lookback`` seconds before the order.
    """
    referer = col("referer")
    is_order = succeeded("POST", "/order")
    is_touch = ~is_missing_field(referer) & ~is_internal_referer(referer, site_host)
    events = get_client_events(
        requests.where(is_order | is_touch),
        is_order.alias("is_order"),
        when(is_touch, referer).alias("referer"),
    )
    with_touch = Ordered.by(events, ["ip"], ["ts", "request_id"]).scan(
        previous={"touch": when(referer.isNotNull(), event_sort_key("referer"))}
    )
    touch = when(col("ts") - col("touch.ts") <= seconds(lookback), col("touch"))
    return with_touch.rows.where("is_order").select(
        "request_id",
        "ip",
        col("ts").alias("ordered_at"),
        touch["request_id"].alias("touch_request_id"),
        touch["ts"].alias("touched_at"),
        touch["referer"].alias("referer"),
    )


def product_views(requests: DataFrame) -> DataFrame:
    """Return product page views with their ``product`` id, excluding self-identified crawlers."""
    url = col("url")
    views = filter_attributable_requests(requests).where(
        is_page_view() & url.startswith("/product/") & ~is_crawler(col("user_agent"))
    )
    product_id = regexp_extract(url, r"^/product/([0-9]+)(?:\?|\z)", 1)
    return views.withColumn("product", product_id).where(col("product") != "")


def products_viewed_together(requests: DataFrame) -> DataFrame:
    """Find product pairs that co-occur in at least two baskets (the products one IP viewed in a day).

    ``lift`` is the ratio of observed co-occurrence to that expected for independent products.
    """
    basket = concat(to_date("ts"), lit(" "), "ip").alias("basket")
    basket_items = checkpoint(
        product_views(requests).select(basket, col("product").alias("item")).distinct()
    )
    total_baskets = basket_items.agg(count_distinct("basket")).scalar()
    confidence_a = col("baskets") / col("baskets_a")
    return find_cooccurring_pairs(basket_items).select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        "baskets",
        confidence_a.alias("confidence_a"),
        (col("baskets") / col("baskets_b")).alias("confidence_b"),
        (confidence_a * total_baskets / col("baskets_b")).alias("lift"),
    )


def query_client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return client_sessions(read_table(spark, data_dir, "requests"))


def query_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return concurrent_sessions(read_table(spark, data_dir, "requests"))


def query_landing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_pages(read_table(spark, data_dir, "requests"))


def query_page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_transitions(read_table(spark, data_dir, "requests"))


def query_order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_funnel(read_table(spark, data_dir, "requests"))


def query_order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_attribution(read_table(spark, data_dir, "requests"))


def query_products_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return products_viewed_together(read_table(spark, data_dir, "requests"))
