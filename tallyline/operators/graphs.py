"""Iterative graph algorithms on edge DataFrames.

Each algorithm runs until convergence rather than for a fixed number of iterations, materializes
its intermediate state, and never sends all edges of a high-degree node to a single task.
"""

import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyline.operators import joins
from tallyline.operators.joins import (
    get_broadcast_threshold,
    join_lookup_table,
    get_shuffle_partitions,
)
from tallyline.operators.lineage import (
    IterationStateTable,
    cached,
    checkpoint,
    collect_aggregates,
    scratch_table,
)
from tallyline.sources.storage import Folder
from tallyline.sources.tables import empty_table
from tallyline.sources.workspace import scratch_path

# Number of iterations chained into one query plan before the state is materialized again.
_CHECKPOINT_INTERVAL = 6
# BFS levels are compacted in groups of this size, so few tables are read at any depth.
_LEVELS_PER_MERGE = 16
# BFS buckets edges and nodes by node hash: one bucket per task's worth of rows, within these bounds.
_FEWEST_BUCKETS, _MOST_BUCKETS = 16, 4096
_BYTES_PER_NODE = 48


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to the minimum node of its ``component``, omitting the minimum nodes themselves.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until every component
    is a star. This takes a logarithmic number of iterations, even for a long chain.
    """
    high = greatest(src_col, dst_col)
    low = least(src_col, dst_col)
    links = IterationStateTable(
        edges.where(high != low).select(high.alias("high"), low.alias("low"))
    )

    def apply_step(step: Callable[[DataFrame], DataFrame]) -> bool:
        updated_links = (
            step(links.rows).groupBy("high", "low").agg(bool_or("moved").alias("moved"))
        )
        links.replace(updated_links)
        return not links.rows.where("moved").isEmpty()

    while any([apply_step(_large_star), apply_step(_small_star)]):
        continue
    return links.rows.select(col("high").alias("node"), col("low").alias("component"))


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(
        F.min("low").alias("lowest"), count("*").alias("lower")
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(links).select(col("high").alias("low"), "lowest")
    return join_lookup_table(links, min_neighbours, "low").select(
        "high",
        coalesce("lowest", "low").alias("low"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour."""
    min_neighbours = (
        _min_neighbours(links).where(col("lower") > 1).select("high", "lowest")
    )
    is_moved = coalesce(col("lowest") < col("low"), lit(False))
    return join_lookup_table(links, min_neighbours, "high").select(
        when(is_moved, col("low")).otherwise(col("high")).alias("high"),
        coalesce("lowest", "low").alias("low"),
        is_moved.alias("moved"),
    )


class _ShardedGraph:
    """Weighted edges (``src``, ``dst``, ``weight``) partitioned for message passing.

    Each node's outgoing edges are split into ``shards``, so a high-degree node spans many tasks.
    Every node also has a self-loop that carries its own state, so a step reads its input only once.
    """

    def __init__(self, edges: DataFrame):
        edges = checkpoint(edges)
        endpoints = edges.select(col("src").alias("node"), "weight").unionByName(
            edges.select(col("dst").alias("node")), allowMissingColumns=True
        )
        num_shards = greatest(ceil(count("weight") / joins.ROWS_PER_PART), lit(1))
        self.nodes = checkpoint(
            endpoints.groupBy("node").agg(
                num_shards.alias("shards"), F.sum("weight").alias("out_weight")
            )
        )
        out_edges = join_lookup_table(
            edges, self.nodes.withColumnRenamed("node", "src"), "src"
        ).select(
            col("src").alias("node"),
            pmod(xxhash64("dst"), col("shards")).alias("shard"),
            "dst",
            (col("weight") / col("out_weight")).alias("share"),
        )
        self_loops = self.nodes.select(
            "node", lit(0).alias("shard"), col("node").alias("dst")
        )
        self.edges = (
            out_edges.unionByName(self_loops, allowMissingColumns=True)
            .repartition(get_shuffle_partitions(edges.sparkSession), "node", "shard")
            .sortWithinPartitions("node", "shard")
        )

    def step(self, nodes: DataFrame, **aggregates: Column) -> DataFrame:
        """Compute each node's next state by applying ``aggregates`` to its own and its in-neighbours' rows."""
        replicated_nodes = nodes.withColumn(
            "shard", explode(sequence(lit(0), col("shards") - 1))
        )
        return (
            replicated_nodes.join(self.edges, ["node", "shard"])
            .groupBy(col("dst").alias("node"))
            .agg(
                _own("shards").alias("shards"),
                *(expr.alias(name) for name, expr in aggregates.items()),
            )
        )


def _own(column: str) -> Column:
    """Return an aggregate for :meth:`_ShardedGraph.step` that selects the node's own previous value."""
    return F.max(when(col("share").isNull(), col(column)))


@contextmanager
def _cached_graph(edges: DataFrame) -> Iterator[_ShardedGraph]:
    graph = _ShardedGraph(edges)
    with cached(graph.edges):
        graph.edges.count()
        yield graph


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` to within a relative error of ``tolerance``.

    ``edges`` must have distinct ``src`` and ``dst`` and a positive ``weight``. Scores sum to 1.
    """
    # Up to a constant factor, the scores solve x = 1 + damping * inflow. Rescaling to balance total
    # outflow and inflow removes the slowest-decaying error component without an extra pass.
    score = col("score")
    total_aggs = {"total": F.sum(score), "lost": F.sum(score * (1 - col("passes_on")))}
    with _cached_graph(edges) as graph:
        node_damping = when(col("out_weight").isNull(), 0.0).otherwise(damping)
        initial_nodes = graph.nodes.select(
            "node", "shards", node_damping.alias("passes_on")
        )
        scores = IterationStateTable(initial_nodes.withColumn("score", lit(1.0)))
        stats = collect_aggregates(scores.rows, nodes=count("*"), **total_aggs)
        num_nodes = stats.nodes
        if not num_nodes:
            return scores.rows.select("node", "score")
        # The total relative error is at most this factor times the relative change per iteration.
        error_factor = 4 * log(num_nodes / (1 - damping)) / -log(damping) + 2 / (
            1 - damping
        )
        max_change = float("inf")
        while max_change * error_factor > tolerance:
            nodes = scores.rows.withColumn("score", score * (num_nodes / stats.lost))
            for _ in range(_CHECKPOINT_INTERVAL):
                inflow = coalesce(F.sum(score * col("share")), lit(0.0))
                nodes = graph.step(
                    nodes,
                    passes_on=_own("passes_on"),
                    before=_own("score"),
                    score=1 + damping * inflow,
                )
            scores.replace(nodes)
            stats = collect_aggregates(
                scores.rows,
                change=F.max(F.abs(1 - col("before") / score)),
                **total_aggs,
            )
            max_change = stats.change
    return scores.rows.select("node", (score / stats.total).alias("score"))


class _BucketedNodeStore:
    """Rows partitioned on disk by ``node`` hash, so a lookup reads only the relevant buckets."""

    def __init__(self, spark: SparkSession, schema: str, buckets: int):
        self.bucket = pmod(xxhash64("node"), lit(buckets)).cast("string")
        self._spark = spark
        self._empty = empty_table(spark, schema)
        self._folder = Folder(spark, scratch_path(spark, "search"))
        self._parts: dict[str, set[str]] = {}

    def add(self, df: DataFrame) -> str:
        """Write ``df`` as a new part and return its name. A skewed bucket is written by multiple tasks."""
        part = uuid.uuid4().hex
        bucketed_df = df.withColumn("bucket", self.bucket).hint("rebalance", "bucket")
        bucketed_df.write.partitionBy("bucket").parquet(f"{self._folder.path}/{part}")
        self._parts[part] = set(self._folder.partitions("bucket", part))
        return part

    def filled(self, part: str) -> set[str]:
        return self._parts[part]

    def read(
        self, parts: Collection[str] | None = None, buckets: set[str] | None = None
    ) -> DataFrame:
        """Read the given parts and buckets, or all of them by default."""
        paths = [
            f"{self._folder.path}/{part}/bucket={bucket}"
            for part in parts or self._parts
            for bucket in (
                self._parts[part] if buckets is None else self._parts[part] & buckets
            )
        ]
        reader = self._spark.read.schema(self._empty.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*paths) if paths else self._empty

    def merge_before(self, latest_part: str, num_parts: int) -> None:
        """Compact the last ``num_parts`` parts, excluding ``latest_part``, into one."""
        parts_to_merge = [part for part in self._parts if part != latest_part][
            -num_parts:
        ]
        self.add(self.read(parts_to_merge))
        self._parts[latest_part] = self._parts.pop(latest_part)
        for part in parts_to_merge:
            del self._parts[part]
            self._folder.remove(part)


def _filter_by_nodes(df: DataFrame, nodes: DataFrame, can_broadcast: bool) -> DataFrame:
    """Semi-join ``df`` to the distinct ``nodes`` on ``node``. Broadcasting avoids shuffling ``df``."""
    nodes = nodes.select("node")
    return (
        df.join(broadcast(nodes), "node", "left_semi")
        if can_broadcast
        else join_lookup_table(df, nodes, "node", "left_semi")
    )


def shortest_paths(edges: DataFrame, source: str) -> DataFrame:
    """Return each ``node`` with its hop count from ``source`` as ``depth``, which is null if unreachable.

    ``via`` is the node's minimum predecessor on any shortest path. Uses breadth-first search (BFS).
    Each level reads only the edge buckets for its frontier and the visited-node buckets for its
    targets, and writes only newly discovered nodes. Many levels with small frontiers are therefore
    cheap, even in a large graph.
    """
    spark = edges.sparkSession
    with scratch_table(edges.select(col("src").alias("node"), "dst")) as staged_edges:
        num_buckets = min(
            max(staged_edges.count() // joins.ROWS_PER_PART, _FEWEST_BUCKETS),
            _MOST_BUCKETS,
        )
        out_edges = _BucketedNodeStore(spark, "node string, dst string", num_buckets)
        out_edges.add(staged_edges)
    visited = _BucketedNodeStore(
        spark, "node string, depth int, via string", num_buckets
    )
    source_df = (
        spark.range(1)
        .select(lit(source), lit(0), lit(None).cast("string"))
        .toDF("node", "depth", "via")
    )
    frontier = visited.add(source_df)
    can_broadcast = True
    depth = 0
    while visited.filled(frontier):
        depth += 1
        frontier_edges = _filter_by_nodes(
            out_edges.read(buckets=visited.filled(frontier)),
            visited.read([frontier]),
            can_broadcast,
        )
        targets = (
            frontier_edges.groupBy("dst")
            .agg(lit(depth), F.min("node"))
            .toDF("node", "depth", "via")
        )
        with cached(targets):
            size_bytes = F.sum(octet_length("node") + _BYTES_PER_NODE)
            target_stats = collect_aggregates(
                targets, size=size_bytes, buckets=collect_set(visited.bucket)
            )
            can_broadcast = (target_stats.size or 0) <= get_broadcast_threshold(spark)
            seen_df = visited.read(buckets=set(target_stats.buckets)).select("node")
            seen_df = (
                broadcast(_filter_by_nodes(seen_df, targets, can_broadcast))
                if can_broadcast
                else seen_df
            )
            frontier = visited.add(targets.join(seen_df, "node", "left_anti"))
        merge_interval = _LEVELS_PER_MERGE
        while depth % merge_interval == 0:
            visited.merge_before(frontier, _LEVELS_PER_MERGE)
            merge_interval *= _LEVELS_PER_MERGE
    nodes = (
        out_edges.read().select(explode(array("node", "dst")).alias("node")).distinct()
    )
    return nodes.join(visited.read(), "node", "left")
