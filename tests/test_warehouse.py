"""Tests for the request warehouse's star schema."""

from datetime import date

import pytest
from pyspark.sql.functions import isnull, xxhash64

from tallyline.plans.traffic.warehouse import RequestWarehouse, run_warehouse_load
from tallyline.sources.snapshots import SnapshotTable
from tallyline.sources.tables import read_table
from tests.comparison import assert_matches_sql
from tests.helpers import at, counting_work, make_request, collect_rows, table

DIMENSIONS = {"client_key": "ip", "page_key": "path", "agent_key": "user_agent"}
FACT_VALUES_SQL = """
SELECT DISTINCT request_id, ts, method, status, bytes, ip,
  min(received_at::DATE) OVER (PARTITION BY ip) AS client_since, split_part(url, '?', 1) AS path, user_agent
FROM requests
"""


def members(warehouse: RequestWarehouse) -> list[list[tuple]]:
    return [
        collect_rows(dimension.read())
        for dimension in (warehouse.clients, warehouse.pages, warehouse.agents)
    ]


def test_surrogate_keys_are_stable_across_reruns_and_interrupted_load(
    spark, odd_dir, tmp_path, monkeypatch
):
    requests_df = read_table(spark, odd_dir, "requests")
    path = str(tmp_path)
    initial_members = members(
        run_warehouse_load(requests_df, path, before=date(2024, 3, 31))
    )
    original_replace_partitions = SnapshotTable.replace_partitions

    def interrupt_fact_write(snapshot_table, df, *args):
        if "request_id" in df.columns:
            raise KeyboardInterrupt
        original_replace_partitions(snapshot_table, df, *args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(SnapshotTable, "replace_partitions", interrupt_fact_write)
        run_warehouse_load(requests_df, path, before=date.max)
    run_warehouse_load(requests_df, path, before=date.max)
    warehouse = run_warehouse_load(requests_df, path, before=date.max)

    assert_matches_sql(warehouse.joined().drop(*DIMENSIONS), odd_dir, FACT_VALUES_SQL)
    for before, after in zip(initial_members, members(warehouse)):
        assert before and set(before) <= set(after)
        assert sorted(row[0] for row in after) == list(
            range(1, len({row[1] for row in after}) + 1)
        )


def test_null_is_a_dimension_member_and_latest_date_is_deferred(
    spark, as_if_large, tmp_path
):
    rows = [
        make_request(1, 0, ip=None),
        make_request(2, 0, ip=""),
        make_request(3, 0, ip=None),
        make_request(4, 86400),
    ]
    warehouse = run_warehouse_load(table(spark, "requests", rows), str(tmp_path))
    facts = collect_rows(warehouse.joined(), "request_id", "client_key", "ip")
    assert sorted(facts) == [(1, 1, None), (2, 2, ""), (3, 1, None)]


def test_facts_are_shuffled_three_times_to_load_and_twice_to_read(
    spark, as_if_large, tmp_path
):
    rows = [
        make_request(
            n, n, ip=f"192.0.2.{n % 3}", url=f"/{n % 5}", user_agent=f"agent {n % 2}"
        )
        for n in range(3000)
    ]
    with counting_work(spark) as load_metrics:
        warehouse = run_warehouse_load(
            table(spark, "requests", rows), str(tmp_path), before=date.max
        )
    with counting_work(spark) as read_metrics:
        assert len(warehouse.joined().collect()) == len(rows)
    assert load_metrics.shuffled_records < 3.5 * len(rows)
    assert read_metrics.shuffled_records < 2.5 * len(rows)


@pytest.mark.parametrize("hashes", ["distinct", "clashing"])
def test_drops_only_exact_duplicates_and_keeps_null_and_empty_keys_distinct(
    spark, as_if_large, tmp_path, monkeypatch, hashes
):
    if hashes == "clashing":
        monkeypatch.setattr(
            "tallyline.plans.traffic.warehouse._visitor_hash",
            lambda: xxhash64(isnull("ip")),
        )
    rows = [
        *[make_request(1, 0, ip=None, user_agent="a")] * 20,
        make_request(2, 0, ip="a", user_agent=None, url=None),
        make_request(3, 0, ip=None, user_agent=None, url="?q"),
        make_request(4, 0, ip="", user_agent=""),
        make_request(4, 0, ip="", user_agent="a"),
        make_request(4, 0, ip="", user_agent="a", received_at=at(86400)),
    ]
    facts_df = run_warehouse_load(
        table(spark, "requests", rows), str(tmp_path), before=date.max
    ).joined()
    assert sorted(
        collect_rows(
            facts_df,
            "request_id",
            "client_key",
            "ip",
            "agent_key",
            "user_agent",
            "page_key",
            "path",
        )
    ) == [
        (1, 1, None, 3, "a", 3, "/"),
        (2, 3, "a", 1, None, 1, None),
        (3, 1, None, 1, None, 2, ""),
        (4, 2, "", 2, "", 3, "/"),
        (4, 2, "", 3, "a", 3, "/"),
        (4, 2, "", 3, "a", 3, "/"),
    ]
