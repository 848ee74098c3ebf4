"""Star schema for requests: a narrow fact table with client, page and user agent dimensions."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, to_date, xxhash64

from tallyline.functions.web import url_path
from tallyline.operators.joins import join_lookup_table
from tallyline.operators.lineage import checkpoint
from tallyline.operators.ordered import add_global_row_number
from tallyline.sources.deliveries import (
    get_complete_deliveries,
    filter_by_delivery_dates,
    list_pending_deliveries,
    split_into_batches,
)
from tallyline.sources.snapshots import SnapshotTable

_MEASURES = ("request_id", "ts", "method", "status", "bytes")
_FACT_SCHEMA = (
    "request_id bigint, ts timestamp_ntz, method string, status int, bytes bigint, "
    "client_key bigint, page_key bigint, agent_key bigint"
)


class Dimension:
    """Dimension table with one row per distinct ``value``, including null.

    Each row has a surrogate ``key``, starting at 1, and its first delivery date in ``since``.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, value: str):
        self.key, self.value = key, value
        self._table = SnapshotTable(
            spark, path, f"{key} bigint, {value} string, since date"
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _member(self) -> Column:
        """Wrap the value in a struct for use as a null-safe join key."""
        return struct(self.value).alias("member")

    def extend(self, requests: DataFrame) -> None:
        """Insert new members, continuing the surrogate key sequence so existing keys stay stable."""
        incoming = requests.groupBy(self._member()).agg(
            F.min("delivered").alias("since")
        )
        new_members = add_global_row_number(
            incoming.join(self.read().select(self._member()), "member", "left_anti"),
            ["member"],
        )
        if new_count := new_members.count():
            max_key = self._table.progress.get("members", 0)
            new_rows = new_members.select(
                (col("position") + max_key).alias(self.key), "member.*", "since"
            )
            self._table.replace_partitions(
                new_rows, lit(max_key + 1), {"members": max_key + new_count}
            )

    def encode(self, requests: DataFrame) -> DataFrame:
        """Replace the value column with its surrogate key."""
        key_lookup = self.read().select(self._member(), self.key)
        return join_lookup_table(
            requests.select("*", self._member()).drop(self.value), key_lookup, "member"
        ).drop("member")


def _visitor_hash() -> Column:
    """Hash the IP and user agent, adding a null flag because ``xxhash64`` skips null inputs."""
    return xxhash64("ip", "user_agent", isnull("ip"))


def _visitor_id(visitors: DataFrame) -> Column:
    """Return a unique visitor key: a compact hash, or the full values if any hashes collide."""
    collisions = visitors.groupBy(_visitor_hash()).count().where(col("count") > 1)
    return (
        _visitor_hash() if collisions.isEmpty() else struct("ip", "user_agent")
    ).alias("visitor")


class RequestWarehouse:
    """The ``facts``, ``clients``, ``pages`` and ``agents`` tables, stored under one directory.

    A load appends to each table atomically, dimensions first, and the fact table tracks the loaded
    delivery dates. This preserves referential integrity and makes an interrupted load safe to
    rerun.

    A visitor (an IP and user agent pair) makes many requests, so the client and agent dimensions
    are joined to the distinct visitors, and the facts are shuffled only once for both.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.facts = SnapshotTable(spark, f"{path}/facts", _FACT_SCHEMA)
        self.clients = Dimension(spark, f"{path}/clients", "client_key", "ip")
        self.pages = Dimension(spark, f"{path}/pages", "page_key", "path")
        self.agents = Dimension(spark, f"{path}/agents", "agent_key", "user_agent")

    def done(self) -> set[date]:
        return {
            date.fromisoformat(day) for day in self.facts.progress.get("deliveries", [])
        }

    def load(self, requests: DataFrame, delivery_dates: Collection[date]) -> None:
        """Load the requests for ``delivery_dates``, which must be later than those already loaded."""
        delivery_dates = sorted(set(delivery_dates) - self.done())
        if not delivery_dates:
            return
        path_col = url_path(col("url")).alias("path")
        delivery_col = to_date("received_at").alias("delivered")
        new_requests = filter_by_delivery_dates(requests, delivery_dates).select(
            *_MEASURES, "ip", path_col, "user_agent", delivery_col
        )
        visitors = checkpoint(
            new_requests.groupBy("ip", "user_agent").agg(
                F.min("delivered").alias("delivered"), count("*").alias("count")
            )
        )
        visitor_id = _visitor_id(visitors)
        visitor_keys = visitors.select(visitor_id, "ip", "user_agent", "count")
        # Encode the widest column first so later joins shuffle less data.
        for dimension in (self.agents, self.clients):
            dimension.extend(visitors)
            visitor_keys = dimension.encode(visitor_keys)
        facts = checkpoint(
            new_requests.select(*_MEASURES, visitor_id, "path", "delivered").distinct()
        )
        self.pages.extend(facts)
        facts = join_lookup_table(
            self.pages.encode(facts.drop("delivered")),
            visitor_keys,
            "visitor",
            count="count",
        )
        loaded_dates = [
            day.isoformat() for day in sorted(self.done().union(delivery_dates))
        ]
        self.facts.replace_partitions(
            facts, lit(delivery_dates[0].isoformat()), {"deliveries": loaded_dates}
        )

    def joined(self) -> DataFrame:
        """Return the fact table joined to all of its dimensions."""
        facts = self.facts.read()
        visitor_key_cols = ["client_key", "agent_key"]
        visitors = checkpoint(facts.groupBy(*visitor_key_cols).count())
        visitors = join_lookup_table(visitors, self.clients.read(), "client_key")
        visitors = join_lookup_table(
            visitors, self.agents.read().drop("since"), "agent_key"
        )
        denormalized = join_lookup_table(
            facts, self.pages.read().drop("since"), "page_key"
        )
        denormalized = join_lookup_table(
            denormalized, visitors, visitor_key_cols, count="count"
        )
        client_cols = ("client_key", "ip", col("since").alias("client_since"))
        return denormalized.select(
            *_MEASURES, *client_cols, "page_key", "path", "agent_key", "user_agent"
        )


def run_warehouse_load(
    requests: DataFrame, path: str, max_batches: int = 1, before: date | None = None
) -> RequestWarehouse:
    """Load pending deliveries in up to ``max_batches`` batches.

    Only dates earlier than ``before`` are loaded. By default, the latest date is deferred.
    """
    warehouse = RequestWarehouse(requests.sparkSession, path)
    for delivery_dates in split_into_batches(
        get_complete_deliveries(
            list_pending_deliveries(requests, warehouse.done()), before
        ),
        max_batches,
    ):
        warehouse.load(requests, delivery_dates)
    return warehouse
