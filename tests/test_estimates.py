"""Test approximations, sampling and pseudonymization against exact results computed in plain Python."""

import hmac
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations
from math import sqrt

import pytest
from pyspark.sql.functions import col

from tallyline.plans.clients.sharing import (
    anonymize_requests,
    client_sample,
    export_anonymized,
)
from tallyline.plans.traffic import estimates
from tallyline.sources.tables import read_table
from tests.comparison import assert_same_rows, fetch
from tests.helpers import get_query_plan, make_request, collect_rows, table

# Dummy secret for testing.
SECRET = "not-a-real-secret"


def close(estimate: int, exact: int, scale: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * scale, 2)


def test_stored_sketches_merge_new_days_late_data_and_duplicates(spark, tmp_path):
    def merge(*visits):
        requests = table(
            spark, "requests", [make_request(0, second, ip=ip) for second, ip in visits]
        )
        actual_df = estimates.run_unique_clients(requests, str(tmp_path)).where(
            "period != 'week'"
        )
        return [
            clients
            for (clients,) in collect_rows(actual_df.orderBy("period_start"), "clients")
        ]

    assert merge((0, "a"), (1, "b")) == [2, 2]
    assert merge((86400, "a"), (86400, "c")) == [3, 2, 2]
    assert merge((2, "b"), (3, "d")) == [4, 3, 2]


def test_unique_clients_per_day_week_and_overall(spark, any_dir):
    ips_by_period = defaultdict(set, {("all", None): set()})
    sql = "SELECT ip, ts::DATE FROM requests WHERE ip IS NOT NULL AND ts IS NOT NULL"
    for ip, day in fetch(any_dir, sql):
        for period in (
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("all", None),
        ):
            ips_by_period[period].add(ip)
    actual = collect_rows(estimates.query_approx_unique_clients(spark, any_dir))
    assert_same_rows([row[:2] for row in actual], ips_by_period)
    for *period, estimate in actual:
        exact = len(ips_by_period[tuple(period)])
        assert close(estimate, exact, exact)


def test_section_overlap(spark, any_dir):
    clients = defaultdict(set)
    sql = "SELECT ip, url FROM requests WHERE status = 200 AND url LIKE '/%' AND ip IS NOT NULL"
    for ip, url in fetch(any_dir, sql):
        clients[url.split("?")[0].split("/")[1]].add(ip)
    actual = collect_rows(estimates.query_approx_section_overlap(spark, any_dir))
    assert_same_rows([row[:2] for row in actual], combinations(sorted(clients), 2))
    for a, b, approx_union, approx_intersection in actual:
        union = len(clients[a] | clients[b])
        assert close(approx_union, union, union) and close(
            approx_intersection, len(clients[a] & clients[b]), union
        )
        assert 0 <= approx_intersection <= approx_union


def test_heavy_hitter_urls(spark, any_dir):
    hits = Counter(
        url
        for (url,) in fetch(any_dir, "SELECT url FROM requests WHERE url IS NOT NULL")
    )
    total = hits.total()
    actual = collect_rows(estimates.query_approx_heavy_urls(spark, any_dir))
    assert {url for url, count in hits.items() if count >= 0.002 * total} <= {
        row[0] for row in actual
    }
    for url, estimate, reported_total in actual:
        assert hits[url] >= 0.001 * total and abs(estimate - hits[url]) <= 0.001 * total
        assert reported_total == total


def test_size_quantiles(spark, any_dir):
    sizes = defaultdict(list)
    sql = "SELECT ts::DATE, bytes FROM requests WHERE ts IS NOT NULL AND bytes IS NOT NULL"
    for day, size in fetch(any_dir, f"{sql} ORDER BY bytes"):
        sizes[day].append(size)
        sizes[None].append(size)
    actual = collect_rows(estimates.query_approx_size_quantiles(spark, any_dir))
    assert_same_rows(
        [row[:2] for row in actual], [(d, p) for d in sizes for p in (50, 90, 95, 99)]
    )
    for day, percentile, response_count, size in actual:
        assert (
            response_count == len(sizes[day])
            and sizes[day][0] <= size <= sizes[day][-1]
        )
        assert (
            bisect_left(sizes[day], size) <= (percentile / 100 + 0.005) * response_count
        )
        assert (
            bisect_right(sizes[day], size)
            >= (percentile / 100 - 0.005) * response_count
        )


def test_sample_keeps_all_requests_for_ten_percent_of_clients(spark, any_dir):
    columns = "request_id, ip, ts, url, status, bytes"
    all_rows = fetch(
        any_dir, f"SELECT DISTINCT {columns} FROM requests WHERE ip IS NOT NULL"
    )
    sample = client_sample(read_table(spark, any_dir, "requests")).collect()
    sampled_ips = {row.ip for row in sample}
    client_count = len({row[1] for row in all_rows})
    assert abs(len(sampled_ips) - 0.1 * client_count) <= 1.2 * sqrt(client_count) + 1
    assert_same_rows(sample, [row for row in all_rows if row[1] in sampled_ips])


def test_sample_depends_only_on_ip_and_seed(spark, sample_dir):
    def sample_ips(requests, seed):
        return {ip for (ip,) in collect_rows(client_sample(requests, seed=seed), "ip")}

    requests = read_table(spark, sample_dir, "requests")
    subset_df = requests.where(col("status") == 404).repartition(3)
    assert sample_ips(subset_df, 1) == sample_ips(requests, 1) & {
        ip for (ip,) in collect_rows(subset_df, "ip")
    }
    assert sample_ips(requests, 1) != sample_ips(requests, 2)


@pytest.mark.parametrize("secret", [SECRET, SECRET * 9, "é"])
def test_pseudonyms_are_hmac_sha256(spark, secret):
    addresses = ["10.1.2.3", "010.1.2.3", "10.300.1.7", "2001:db8::1", "", None]
    rows = [
        make_request(n, 0, ip=ip, url="/a#b?c", referer="r?s")
        for n, ip in enumerate(addresses)
    ]
    anonymized_df = anonymize_requests(table(spark, "requests", rows * 2), secret)

    def compute_token(ip):
        return (
            None
            if ip is None
            else hmac.digest(secret.encode(), ip.encode(), "sha256").hex()
        )

    networks = ["10.1.2.0", "010.1.2.0", None, None, None, None]
    assert_same_rows(
        collect_rows(anonymized_df, "client_token", "network", "path", "referer"),
        [
            (compute_token(ip), network, "/a", "r")
            for ip, network in zip(addresses, networks)
        ],
    )


def test_secret_does_not_leak_into_query_plan_or_export(spark, odd_dir, tmp_path):
    requests = read_table(spark, odd_dir, "requests")
    plan = get_query_plan(anonymize_requests(requests, SECRET)).lower()
    ipad_key = bytes(byte ^ 0x36 for byte in SECRET.encode())
    assert (
        SECRET not in plan
        and SECRET.encode().hex() not in plan
        and ipad_key.hex() not in plan
    )

    exported_df = export_anonymized(requests, str(tmp_path / "out"), SECRET)
    assert exported_df.count() == requests.select("request_id").distinct().count()
    assert not {"ip", "url", "user_agent"} & set(exported_df.columns)
    with pytest.raises(ValueError):
        anonymize_requests(requests, "")


@pytest.mark.parametrize(
    "summary", [estimates.daily_client_sketches, estimates.size_quantiles]
)
def test_partial_sketches_are_merged_with_two_stage_aggregation(
    spark, sample_dir, summary
):
    plan = get_query_plan(summary(read_table(spark, sample_dir, "requests")))
    (salt_column,) = re.findall(r"pmod\(\S+, \d+\) AS (\w+#\d+)", plan)
    first_shuffle_keys, second_shuffle_keys = re.findall(
        r"hashpartitioning\((.*)\)", plan
    )
    assert "SPARK_PARTITION_ID" in plan
    assert salt_column in first_shuffle_keys and salt_column not in second_shuffle_keys
