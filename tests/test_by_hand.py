"""Test analyses against hand-computed results on small synthetic inputs, mostly boundary cases."""

from datetime import date

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tallyline.operators import joins
from tallyline.plans.catalog import artists, popularity
from tallyline.plans.catalog.csv_files import infer_schemas
from tallyline.plans.catalog.profile import profile_columns
from tallyline.plans.catalog.updates import (
    falling_stream_totals,
    track_history,
    weekly_stream_chart,
)
from tallyline.plans.clients import behaviour, journeys
from tallyline.plans.logs.delivery import log_delivery_health, server_delivery_gaps
from tallyline.plans.logs.servers import server_error_outliers
from tallyline.plans.traffic import content, links, networks, origins, searches, volume
from tallyline.plans.traffic.crawls import crawl_coverage
from tests.comparison import assert_same_rows
from tests.helpers import at, make_request, collect_rows, table, tracks

DAY = date(2024, 3, 31)
SHOP_URL = "https://shop.example"


@pytest.fixture
def requests(spark):
    """Return a DataFrame factory taking (offset in seconds, overrides of a default page view) pairs."""

    def make_requests_df(*events: tuple[float, dict]):
        return table(
            spark,
            "requests",
            [
                make_request(n, second, **overrides)
                for n, (second, overrides) in enumerate(events)
            ],
        )

    return make_requests_df


def make_post_request(url: str, **overrides) -> dict:
    return {"method": "POST", "url": url, **overrides}


def test_cache_entry_expires_after_ten_idle_minutes(requests):
    page = {"url": "/help/a", "bytes": 10}
    df = requests(
        (0, page),
        (600, page),
        (1200.5, page),
        (1, {"url": "/help/a?x"}),
        (2, page | {"status": 404}),
    )
    assert collect_rows(content.cache_savings(df)) == [("help", 4, 1, 0.25, 31, 10)]


def test_sessions_time_out_after_1800_idle_seconds(requests):
    df = requests(
        (0, {}), (1800, {}), (3601, {}), (3599, {"ip": "b"}), (3600, {"ip": "c"})
    )
    sessions = collect_rows(
        journeys.client_sessions(df).where("ip = '192.0.2.1'"), "started_at", "requests"
    )
    assert sorted(sessions) == [(at(0), 2), (at(3601), 1)]
    assert collect_rows(journeys.concurrent_sessions(df)) == [(DAY, 4, 3, at(3601))]


def test_rate_window_excludes_request_exactly_one_minute_earlier(requests):
    df = requests((0, {}), (1, {}), (60, {}), (60, {}), (61, {}))
    assert collect_rows(behaviour.client_peak_rates(df, rate_limit=2)) == [
        ("192.0.2.1", 5, 3, at(60), 3)
    ]


def test_groups_failed_logins_up_to_600_seconds_apart(requests):
    failure = make_post_request("/login", status=401)
    success = make_post_request("/login", status=302)
    run = [(600 * step, failure) for step in range(5)]
    interrupted_run = [(10_000 + 600 * step + (step > 2), failure) for step in range(5)]
    result = behaviour.brute_force_logins(
        requests(*run, (3000, success), *interrupted_run)
    )
    assert collect_rows(result) == [(0, "192.0.2.1", at(0), at(2400), 5, True)]


def test_funnel_counts_only_in_order_steps(requests):
    steps = [
        {"url": "/product/1"},
        make_post_request("/cart"),
        {"url": "/checkout"},
        make_post_request("/order"),
    ]
    sequences = {
        "all": [0, 1, 2, 3],
        "swapped": [0, 2, 1, 3],
        "late view": [1, 2, 3, 0],
        "second try": [1, 0, 1, 2],
    }
    df = requests(
        *(
            (0, steps[step] | {"ip": ip})
            for ip, sequence in sequences.items()
            for step in sequence
        )
    )
    assert collect_rows(journeys.order_funnel(df)) == [(DAY, 4, 4, 3, 2, 1)]


def test_attribution_window_is_exactly_one_week(requests):
    df = requests(
        (0, {"referer": "https://news.example/"}),
        (5, {"referer": f"{SHOP_URL}/cart"}),
        (604800, make_post_request("/order")),
        (604801, make_post_request("/order", referer="https://own.example/")),
    )
    assert sorted(
        collect_rows(journeys.order_attribution(df), "request_id", "touch_request_id")
    ) == [(2, 0), (3, None)]


@pytest.mark.parametrize(("busy_slots", "p95"), [(14, 0), (15, 100), (16, 101)])
def test_p95_billing_uses_274th_of_288_slots(requests, busy_slots, p95):
    df = requests(*((300 * slot, {"bytes": 100 + slot}) for slot in range(busy_slots)))
    assert collect_rows(volume.daily_peak_load(df)) == [(DAY, at(0), 1, 1, p95)]


def test_search_terms_are_normalized_and_malformed_queries_skipped(requests):
    queries = [
        "q=Caf%C3%A9++Mug+",
        "x=1&q=caf%c3%a9%20mug",
        "q=caf%C3",
        "q=100%",
        "q=+",
        "q=%EF%BF%BD",
        "qq=a",
    ]
    df = requests(*((0, {"url": f"/search?{query}"}) for query in queries))
    assert sorted(collect_rows(searches.search_terms(df))) == [
        ("café mug", 2, 1),
        ("�", 1, 1),
    ]


def test_search_outcomes_are_attributed_by_referer(requests):
    search_referer = {"referer": f"{SHOP_URL}/search?q=Mug"}
    df = requests(
        *[(0, {"url": "/search?q=mug"})] * 2,
        (1, {"url": "/product/7"} | search_referer),
        (2, {"url": "/search?q=cup"} | search_referer),
        (3, {"url": "/product/8", "status": 404} | search_referer),
    )
    assert sorted(collect_rows(searches.search_outcomes(df))) == [
        ("cup", 1, 0, 0, 0.0),
        ("mug", 2, 1, 1, 0.5),
    ]


@pytest.fixture
def blocks(spark):
    cidrs = {
        1: "10.0.0.0/8",
        3: "10.1.0.0/16",
        2: "10.1.9.9/16",
        4: "10.1.2.0/33",
        5: "2001:db8::/32",
    }
    network_kinds = {2: "crawler"}
    rows = [
        {
            "range_id": range_id,
            "cidr": cidr,
            "network_kind": network_kinds.get(range_id),
        }
        for range_id, cidr in cidrs.items()
    ]
    return table(spark, "ip_ranges", rows)


def test_longest_prefix_match_breaks_ties_by_lowest_id(requests, blocks):
    df = requests(
        *(
            (0, {"ip": ip})
            for ip in (
                "10.1.2.3",
                "10.1.255.255",
                "10.2.0.0",
                "11.0.0.0",
                "2001:db8::1",
            )
        )
    )
    result = networks.traffic_by_network(df, blocks)
    assert_same_rows(
        collect_rows(result, "range_id", "requests"), [(2, 2), (1, 1), (None, 2)]
    )


def test_crawler_with_unverifiable_ip_is_not_flagged_as_spoofed(requests, blocks):
    addresses = ("10.1.2.3", "10.2.0.0", "11.0.0.0", "2001:db8::1", None)
    df = requests(
        *((0, {"ip": ip, "user_agent": "ExampleBot/1.0"}) for ip in addresses)
    )
    assert collect_rows(networks.crawler_verification(df, blocks)) == [
        ("examplebot", 5, 4, 2, 2, 2, 2)
    ]


def test_detects_path_probing_despite_forged_referer(requests):
    def make_404_event(
        ip: str, url: str, referer: str | None = None
    ) -> tuple[float, dict]:
        return 0, {"ip": ip, "url": url, "status": 404, "referer": referer}

    probes = [
        make_404_event("scanner", url, f"{SHOP_URL}/")
        for url in ("/a", "/b", "/c", "/dead", "/moved")
    ]
    visits = [make_404_event(ip, "/dead", f"{SHOP_URL}/") for ip in ("one", "two")]
    df = requests(
        *probes, *visits, make_404_event("other", "/a"), (0, {"url": "/moved"})
    )
    assert collect_rows(behaviour.probing_clients(df)) == [
        ("scanner", 3, 1, at(0), at(0))
    ]


def test_salted_join_spreads_skewed_404_path_across_partitions(
    requests, as_if_large, monkeypatch
):
    join_results = []
    salted_join = joins.LookupTable._salted_join

    def spy_salted_join(*args):
        join_results.append(salted_join(*args))
        return join_results[-1]

    monkeypatch.setattr(joins.LookupTable, "_salted_join", spy_salted_join)
    urls = ["/dead" if i % 3 == 0 else f"/{i}" for i in range(600)]
    broken_link = {"status": 404, "referer": f"{SHOP_URL}/"}
    df = requests(
        *((0, broken_link | {"ip": str(i), "url": url}) for i, url in enumerate(urls))
    )
    assert behaviour.probing_clients(df).isEmpty()
    partitions_df = (
        join_results[0]
        .select("path", spark_partition_id().alias("task"))
        .where("path = '/dead'")
    )
    assert len(set(collect_rows(partitions_df))) > 2


def test_crawl_coverage(requests):
    def make_crawler_request(url: str) -> dict:
        return {"url": url, "user_agent": "ExampleSPIDER"}

    mixed_events = [
        (0, make_crawler_request("/a")),
        (2.5, {"url": "/a?x"}),
        (10, make_crawler_request("/a")),
        (13, make_crawler_request("/a")),
    ]
    df = requests(
        *mixed_events,
        (0, make_crawler_request("/b")),
        (0, {"url": "/c"}),
        (0, make_crawler_request("/assets/d")),
    )
    assert sorted(collect_rows(crawl_coverage(df.union(df)))) == [
        ("/a", 3, 1, "both", at(13), -2.5, 10.0),
        ("/b", 1, 0, "crawler_only", at(0), None, None),
        ("/c", 0, 1, "missed", None, None, None),
    ]


def test_top_urls_report_previous_day_rank_outside_top_k(requests):
    df = requests(
        *((0, {"url": url}) for url in ("/a", "/a", "/b", "/c")), (86400, {"url": "/c"})
    )
    assert_same_rows(
        content.daily_top_urls(df, k=1).collect(),
        [(DAY, 1, "/a", 2, 0.5, None), (date(2024, 4, 1), 1, "/c", 1, 1.0, 3)],
    )


def test_routes_normalize_only_fully_numeric_segments(requests):
    events = [(0, {"url": f"/p/{size}?x", "bytes": size}) for size in range(1, 21)]
    df = requests(
        *events,
        (0, {"url": "/p/7", "bytes": None, "status": 599}),
        (0, {"url": "/p/7a", "status": 600}),
    )
    assert sorted(collect_rows(content.route_health(df))) == [
        ("/p/7a", 1, 0, 0, 0, 0, 1, 1, 1),
        ("/p/{id}", 21, 20, 0, 0, 1, 10, 19, 20),
    ]


def test_path_tree_ignores_repeated_slashes(requests):
    df = requests(
        *((0, {"url": url}) for url in ("//a//b/", "/a?/c", "/..", "/", "no-slash"))
    )
    assert sorted(collect_rows(content.path_tree_totals(df))) == [
        ("/", 0, 4, 4, 2, None),
        ("/..", 1, 1, 1, 0, 0.25),
        ("/a", 1, 2, 2, 1, 0.5),
        ("/a/b", 2, 1, 1, 0, 0.5),
    ]


def test_classifies_referers_and_user_agents(requests):
    referers = (
        "HTTPS://WWW.Shop.Example:443/",
        "http://www.www.a#b",
        "shop.example/",
        "http:///",
        "-",
        None,
    )
    agents = (
        "Robot/1 Mobile",
        "X (mobile; TABLET)",
        "X/2 desktop",
        "curl/8",
        "-",
        None,
    )
    df = requests(
        *(
            (0, {"referer": referer, "user_agent": agent})
            for referer, agent in zip(referers, agents)
        )
    )
    assert_same_rows(
        collect_rows(origins.referer_hosts(df), "source", "host", "requests"),
        [
            ("internal", "shop.example", 1),
            ("external", "www.a", 1),
            ("invalid", None, 2),
            ("direct", None, 2),
        ],
    )
    assert_same_rows(
        collect_rows(origins.agent_traffic(df), "kind", "product", "requests"),
        [
            ("crawler", "Robot", 1),
            ("tablet", "X", 1),
            ("desktop", "X", 1),
            ("other", "curl", 1),
            ("none", None, 2),
        ],
    )


def test_rolling_7_day_clients_and_cohort_retention(requests):
    df = requests(
        *(
            (86400 * day, {"ip": ip})
            for day, ip in [(0, "a"), (0, "b"), (6, "c"), (7, "b")]
        )
    )
    assert sorted(
        collect_rows(
            volume.daily_traffic(df), "day", "clients", "new_clients", "clients_7d"
        )
    ) == [
        (DAY, 2, 2, 2),
        (date(2024, 4, 6), 1, 1, 3),
        (date(2024, 4, 7), 1, 0, 2),
    ]
    assert sorted(collect_rows(behaviour.client_retention(df))) == [
        (DAY, 0, 2, 2, 1.0),
        (DAY, 7, 2, 1, 0.5),
        (date(2024, 4, 6), 0, 1, 1, 1.0),
    ]


def test_incident_spans_midnight_and_requires_20_percent_error_rate(requests):
    def make_slot_events(
        second: int, status: int, num_successes: int
    ) -> list[tuple[int, dict]]:
        return [(second, {"status": status})] * 2 + [(second, {})] * num_successes

    df = requests(
        *make_slot_events(-1, 503, 8),
        *make_slot_events(0, 500, 0),
        *make_slot_events(600, 500, 9),
    )
    assert collect_rows(volume.error_incidents(df)) == [
        (at(-600), at(600), 12, 4, 1, 500)
    ]


def test_heavy_user_cutoff_is_80_percent_cumulative_share(requests):
    df = requests(
        *((0, {"ip": ip, "bytes": size}) for ip, size in zip("abcd", (40, 40, 20, -5)))
    )
    result = collect_rows(
        behaviour.bandwidth_concentration(df),
        "position",
        "ip",
        "cumulative_share",
        "heavy",
    )
    assert sorted(result) == [
        (1, "a", 0.4, True),
        (2, "b", 0.8, True),
        (3, "c", 1.0, False),
        (4, "d", 1.0, False),
    ]


def test_landing_pages_transitions_and_exits(requests):
    views = [(0, "/"), (5, "/api/x"), (1800, "/p/1"), (3601, "/")]
    df = requests(*((second, {"url": url}) for second, url in views))
    assert sorted(collect_rows(journeys.landing_pages(df))) == [
        ("/", 2, 1, 1, 1.5),
        ("/p/1", 0, 1, 0, None),
    ]
    assert_same_rows(
        journeys.page_transitions(df).collect(),
        [
            ("/", "/p/{id}", 1, 0.5, 1800.0),
            ("/", None, 1, 0.5, None),
            ("/p/{id}", None, 1, 1.0, None),
        ],
    )


def test_broken_link_reports_last_successful_request_to_target(requests):
    not_found = {"url": "/old?x", "status": 404}
    df = requests(
        (1, {"url": "/old"}),
        (2, not_found | {"referer": f"{SHOP_URL}/a?y"}),
        (3, not_found),
    )
    assert collect_rows(links.broken_links(df)) == [("/a", "/old", 1, 1, at(2), at(1))]


def test_credits_are_split_into_artists(spark):
    catalog = tracks(
        spark,
        {"track_name": "Song  One", "artists_name": " A,B ,A,", "streams": 10},
        {"track_name": "Other", "artists_name": "A", "streams": 10},
        {"track_name": " song one", "artists_name": "b, a"},
    )
    assert sorted(collect_rows(artists.artist_totals(catalog))) == [
        ("A", 2, 1, 20, 15.0, 1),
        ("B", 1, 0, 10, 5.0, 1),
        ("a", 1, 0, None, None, 3),
        ("b", 1, 0, None, None, 3),
    ]
    assert sorted(collect_rows(artists.artist_collaborations(catalog))) == [
        ("A", "B", 1, 10, 0.5),
        ("a", "b", 1, None, 1.0),
    ]
    assert sorted(collect_rows(artists.track_duplicates(catalog))) == [
        (1, 1, 2, 10),
        (3, 1, 2, 10),
    ]


def test_tied_tracks_share_pareto_frontier_but_not_decile(spark):
    values = [(50, 50, 5), (50, 50, 5), (50, 49, 5), (0, 100, 0), (101, 100, 9)]
    catalog = tracks(
        spark,
        *(
            dict(zip(("danceability_percent", "energy_percent", "streams"), v))
            for v in values
        ),
    )
    assert sorted(
        collect_rows(popularity.club_pareto_frontier(catalog), "track_id")
    ) == [(1,), (2,), (4,)]
    deciles = collect_rows(popularity.stream_deciles(catalog), "decile", "max_streams")
    assert sorted(deciles) == [(1, 9), (3, 5), (5, 5), (7, 5), (9, 0)]


def test_track_history_and_weekly_gains_use_update_timestamps(spark):
    changes = [
        (86400, {"in_playlists": 2, "streams": 12}),
        (1, {"track_name": "brief", "streams": 15}),
        (1, {"track_name": "first"}),
        (90000, {"removed": True}),
    ]
    rows = [
        {"update_id": n, "track_id": 1, "updated_at": at(second), **fields}
        for n, (second, fields) in enumerate(changes)
    ]
    catalog = tracks(spark, {"track_name": "first", "streams": 10})
    updates = table(spark, "track_updates", rows)
    assert sorted(collect_rows(track_history(catalog, updates))) == [
        (1, 1, None, at(86400), "first", None, False),
        (1, 2, at(86400), at(90000), "first", 2, False),
        (1, 3, at(90000), None, "first", 2, True),
    ]
    assert sorted(collect_rows(weekly_stream_chart(catalog, updates))) == [
        (date(2024, 3, 25), 1, 1, "first", 5, None),
        (date(2024, 4, 1), 1, 1, "first", -3, 1),
    ]


def log(spark, *lines: tuple[str, float, int]):
    """Build a synthetic access log from (server, arrival offset in seconds, status) tuples."""
    template = (
        '192.0.2.1 - - [31/Mar/2024:02:30:00 +0000] "GET / HTTP/1.1" {} 5 "-" "-"'
    )
    rows = [
        {
            "line_id": n,
            "server_name": server,
            "received_at": at(second),
            "value": template.format(status),
        }
        for n, (server, second, status) in enumerate(lines)
    ]
    return table(spark, "access_log", rows)


def test_delivery_gap_exceeds_one_hour_and_excludes_endpoints(spark):
    arrivals = {"a": (0, 3600, 7201), "b": (3600, 5000, 7201)}
    log_df = log(
        spark,
        *(
            (server, second, 200)
            for server, seconds in arrivals.items()
            for second in seconds
        ),
    )
    assert collect_rows(server_delivery_gaps(log_df)) == [("a", at(3600), at(7201), 1)]


def test_lag_of_exactly_600_seconds_is_not_late(spark):
    event_time = 9000
    log_df = log(
        spark,
        ("a", event_time + 600, 200),
        ("a", event_time + 601, 200),
        ("a", event_time, 99),
    )
    assert collect_rows(log_delivery_health(log_df.union(log_df))) == [
        ("a", DAY, 3, 3, 1, 1, 600.5, 601.0)
    ]


def test_failing_server_is_flagged_as_outlier(spark):
    log_df = log(spark, *[("bad", 0, 503)] * 10, *[("good", 0, 200)] * 10)
    result = server_error_outliers(log_df).drop("day", "requests", "errors").collect()
    assert_same_rows(
        result,
        [("bad", 1.0, 0.0, 20**0.5, True), ("good", 0.0, 1.0, -(20**0.5), False)],
    )


def test_falling_totals_use_last_update_per_timestamp(spark):
    updates = [(1, 90), (2, 10), (2, 120), (3, None), (4, 100), (None, 0)]
    rows = [
        {
            "update_id": n,
            "track_id": 1,
            "updated_at": second and at(second),
            "streams": streams,
        }
        for n, (second, streams) in enumerate(updates)
    ]
    result = falling_stream_totals(
        tracks(spark, {"streams": 100}), table(spark, "track_updates", rows)
    )
    assert collect_rows(result) == [(1, 2, 30, 20, at(4))]


def test_column_profile_statistics(spark):
    values = zip(
        [10, 9, 9, 10, 12, 15, 16, None], ["b", "b", "", "", "a", None, None, "c"]
    )
    profile = profile_columns(
        spark.createDataFrame(list(values), "number int, text string")
    )
    assert_same_rows(
        profile.collect(),
        [
            (
                "number",
                1,
                7,
                5,
                "9",
                2,
                9,
                9,
                10,
                15,
                16,
                81 / 7,
                (987 / 6 - 81**2 / 42) ** 0.5,
                0,
            ),
            ("text", 2, 6, 4, "", 2, *[None] * 8),
        ],
    )
    boundary_profile = profile_columns(
        spark.createDataFrame([(n,) for n in (-5, 2, 3, 4, 5, 6, 12)], "number int")
    )
    assert collect_rows(boundary_profile, "q1", "q3", "outliers") == [(2, 6, 1)]


def test_median_gap_is_interpolated_and_requires_two_requests(requests, as_if_large):
    even_gap_events = [(second, {"ip": "even"}) for second in (0, 1, 3, 10, 86_400)]
    tied_events = [(second, {"ip": "tied"}) for second in (0, 0, 0, 9)]
    profiles = behaviour.client_profiles(
        requests(*even_gap_events, *tied_events, (5, {"ip": "once"}))
    )
    result = collect_rows(
        profiles, "ip", "requests", "active_days", "median_gap_seconds"
    )
    assert sorted(result) == [
        ("even", 5, 2, 4.5),
        ("once", 1, 1, None),
        ("tied", 4, 1, 0.0),
    ]


def test_local_week_heatmap_skips_hour_at_dst_start(requests):
    heatmap = volume.local_week_heatmap(
        requests((3599, {}), (3600, {}), (22 * 3600, {}), (22 * 3600 + 1, {}))
    )
    active_hours = collect_rows(
        heatmap.where("requests > 0"), "weekday", "hour", "requests", "share"
    )
    assert sorted(active_hours) == [(1, 0, 2, 0.5), (7, 1, 1, 0.25), (7, 3, 1, 0.25)]
    assert heatmap.count() == 7 * 24


def test_cube_distinguishes_null_method_from_subtotal_and_counts_distinct_clients(
    requests,
):
    df = requests(
        (0, {}),
        (1, make_post_request("/cart", bytes=4)),
        (2, {"method": None, "ip": "192.0.2.2"}),
    )
    cube = volume.traffic_cube(df).where(col("grouped_by").isin("all", "method"))
    assert set(
        collect_rows(cube, "grouped_by", "method", "requests", "clients", "total_bytes")
    ) == {
        ("all", None, 3, 2, 6),
        ("method", None, 1, 1, 1),
        ("method", "GET", 1, 1, 1),
        ("method", "POST", 1, 1, 4),
    }


def test_trending_paths_compare_last_seven_calendar_days_with_previous_seven(requests):
    day, rising = 86_400, {"url": "/rising?from=mail"}
    boundary_events = [
        (second, rising)
        for second in (-13 * day - 1, -13 * day, -6 * day - 1, -6 * day, -1, 0)
    ]
    df = requests(
        *boundary_events,
        (1, {"url": "/new"}),
        (2, {"url": "/gone", "status": 404}),
        (-7 * day, {"url": "/old"}),
    )
    assert collect_rows(content.trending_paths(df)) == [
        (1, "/new", 1, 0, 11 / 10),
        (2, "/rising", 3, 2, 13 / 12),
    ]


def test_yearly_top_tracks_report_share_of_year_total_and_break_ties_by_id(spark):
    year_streams = [
        (2020, 30),
        (2020, 30),
        (2020, 40),
        (2020, -1),
        (2021, 0),
        (None, 99),
    ]
    catalog = tracks(
        spark,
        *(
            {"released_year": year, "streams": streams}
            for year, streams in year_streams
        ),
    )
    top_tracks = popularity.yearly_top_tracks(catalog, k=2)
    result = collect_rows(
        top_tracks, "released_year", "position", "track_id", "year_share"
    )
    assert sorted(result) == [(2020, 1, 3, 0.4), (2020, 2, 1, 0.3), (2021, 1, 5, None)]


def test_tempo_by_decade_weights_energy_by_streams_and_counts_null_tempos(spark):
    catalog = tracks(
        spark,
        {"released_year": 1990, "bpm": 60, "streams": 3, "energy_percent": 20},
        {"released_year": 1999, "streams": 1, "energy_percent": 60},
        {"released_year": 2000, "bpm": 200, "streams": 5},
    )
    result = collect_rows(
        popularity.tempo_by_decade(catalog),
        "decade",
        "slow",
        "very_fast",
        "no_tempo",
        "weighted_energy",
    )
    assert sorted(result) == [(1990, 1, 0, 1, 30.0), (2000, 0, 1, 0, None)]


def test_pearson_and_spearman_correlations_with_ties_and_constant_columns(spark):
    constant_features = dict.fromkeys(
        (
            "acousticness_percent",
            "danceability_percent",
            "in_playlists",
            "valence_percent",
        ),
        5,
    )
    values = [(1, 2, 0), (2, 2, 1), (3, 1, 8), (None, 9, 9)]
    catalog = tracks(
        spark,
        *(
            constant_features | dict(zip(("bpm", "energy_percent", "streams"), row))
            for row in values
        ),
    )
    result = {
        row[:2]: row[2:]
        for row in collect_rows(popularity.feature_correlations(catalog))
    }
    assert len(result) == 21 and result["bpm", "in_playlists"] == (3, None, None)
    assert result["bpm", "streams"] == pytest.approx((3, 8 / 76**0.5, 1))
    assert result["bpm", "energy_percent"] == pytest.approx(
        (3, -(0.75**0.5), -(0.75**0.5))
    )


def test_hour_with_anomaly_score_of_exactly_five_is_not_flagged(requests):
    counts_by_hour = {0: [1, 1, 6], 1: [1, 3, 14]}
    seconds = [
        day * 86400 + hour * 3600
        for hour, daily_counts in counts_by_hour.items()
        for day, n in enumerate(daily_counts)
        for _ in range(n)
    ]
    result = {
        row[0]: row[1:]
        for row in collect_rows(
            volume.traffic_anomalies(requests(*((s, {}) for s in seconds)))
        )
    }
    assert (
        len(result) == 72
        and result[at(7200)] == (0, 0, 0, False)
        and result[at(3600)] == (1, 3, -1, False)
    )
    assert (result[at(2 * 86400)], result[at(2 * 86400 + 3600)]) == (
        (6, 1, 5, False),
        (14, 3, 5.5, True),
    )


def test_schema_inference_widens_types_at_boundaries(spark):
    values = ['A,"B (%)",a,D,E', " 2147483647 ,2147483648,1,1", "", "-5,,1.5,n/a"]
    csv_df = table(
        spark,
        "track_csv",
        [
            {"line_id": n, "file_id": 1, "value": value}
            for n, value in enumerate(values)
        ],
    )
    assert sorted(collect_rows(infer_schemas(csv_df).drop("file_id"))) == [
        (1, "A", "a", True, 2, "int"),
        (2, "B (%)", "b_percent", False, 1, "bigint"),
        (3, "a", "a", True, 2, "double"),
        (4, "D", "d", False, 2, "string"),
        (5, "E", "e", False, 0, "string"),
    ]


def test_artist_components_are_transitive_and_count_distinct_tracks(spark):
    catalog = tracks(
        spark,
        *({"artists_name": credit} for credit in ("c, b", "b,Z,b", "c", " a ,", None)),
    )
    expected = [("Z", "Z", 3, 3), ("a", "a", 1, 1), ("b", "Z", 3, 3), ("c", "Z", 3, 3)]
    assert sorted(collect_rows(artists.artist_components(catalog))) == expected
