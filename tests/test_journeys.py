"""Tests for frequent journeys and page loads, using synthetic requests and a Python reference implementation."""

import random
from collections import defaultdict

import pytest

from tallyline.definitions import load_sql_definition
from tallyline.operators import sequences
from tallyline.plans.clients.page_loads import run_page_loads
from tallyline.plans.clients.trails import frequent_journeys, query_frequent_journeys
from tests.comparison import assert_same_rows, fetch
from tests.helpers import make_request, collect_rows, table


def mine_sequential_patterns(
    seqs: list[list], min_support: float, prefix: tuple = ()
) -> list[tuple[list, int]]:
    """Mine frequent extensions of ``prefix`` with PrefixSpan, given its projected database ``seqs``."""
    suffixes_by_item, patterns = defaultdict(list), []
    for seq in seqs:
        for item in set(seq):
            suffixes_by_item[item].append(seq[seq.index(item) + 1 :])
    for item, suffixes in suffixes_by_item.items():
        if len(suffixes) >= min_support:
            patterns += [([*prefix, item], len(suffixes))] * bool(
                prefix
            ) + mine_sequential_patterns(suffixes, min_support, (*prefix, item))
    return patterns


def test_mines_sequences_spanning_multiple_blocks(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(sequences, "_BLOCK", 3)
    rng = random.Random(1)
    seqs = [rng.choices("abc", k=rng.randint(1, 6)) for _ in range(60)] + [
        [*"a" * 100, "b", "rare", "c"]
    ]
    rows = [
        (key, key, key + offset, item)
        for key, seq in enumerate(seqs)
        for offset, item in enumerate(seq)
    ]
    steps_df = spark.createDataFrame(
        rows, "sequence int, start long, position long, item string"
    )
    assert_same_rows(
        sequences.mine_frequent_sequences(steps_df, 6).collect(),
        mine_sequential_patterns(seqs, 6),
    )


def test_journeys_collapse_consecutive_duplicates_allow_gaps_and_end_at_session_timeout(
    spark,
):
    views_by_ip = {
        "a": [(0, "/"), (1, "/product/1"), (2, "/product/2?x"), (1802, "/")],
        "b": [(0, "/"), (0, "/help"), (1, "/product/3"), (2, "/product/3"), (3, "/")],
        "c": [(0, "/"), (1800.5, "/product/1")],
    }
    events = [
        (second, {"ip": ip, "url": url})
        for ip, views in views_by_ip.items()
        for second, url in views
    ]
    rows = [
        make_request(n, second, **fields) for n, (second, fields) in enumerate(events)
    ]
    actual_df = frequent_journeys(
        table(spark, "requests", rows * 2), min_visits=1, min_share=0.5
    )
    journeys = [
        ["/", "/"],
        ["/", "/product/{id}"],
        ["/product/{id}", "/"],
        ["/", "/product/{id}", "/"],
    ]
    assert_same_rows(actual_df.collect(), [(journey, 2, 0.5) for journey in journeys])


@pytest.mark.parametrize("tables", ["sample_dir", "empty_dir"])
def test_journeys_match_reference_implementation(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"SELECT list(route ORDER BY ts, request_id) FROM ({load_sql_definition('visit_pages')}) GROUP BY ip, visit"
    seqs = [
        [b for a, b in zip([None, *routes], routes) if a != b]
        for (routes,) in fetch(data_dir, sql)
    ]
    expected = [
        (journey, n, n / len(seqs))
        for journey, n in mine_sequential_patterns(seqs, max(20, len(seqs) / 200))
    ]
    assert_same_rows(query_frequent_journeys(spark, data_dir).collect(), expected)


def test_resources_are_attributed_to_latest_referring_page_view_within_30_seconds(
    spark, tmp_path
):
    asset = {"url": "/assets/a.css", "referer": "https://shop.example/?x", "bytes": 10}
    rows = [
        make_request(9, 0, url="/?x"),
        make_request(1, 0, **asset),
        make_request(2, 5, url="/?x", bytes=None),
        make_request(3, 5, url="/?x"),
        make_request(4, 35, **asset, status=404),
        make_request(5, 35.5, **asset),
        make_request(6, 6, **asset, ip="192.0.2.2"),
        make_request(7, 6, **asset | {"referer": "https://shop.example/"}),
    ]
    page_loads_df = run_page_loads(table(spark, "requests", rows * 2), str(tmp_path))
    actual = collect_rows(
        page_loads_df, "request_id", "resources", "failed", "total_bytes"
    )
    assert sorted(actual) == [(2, 0, 0, None), (3, 1, 1, 11), (9, 1, 0, 11)]
    assert sorted(
        collect_rows(spark.read.parquet(str(tmp_path / "orphans")), "request_id")
    ) == [(5,), (6,), (7,)]
