"""Tests for the generic operators, compared with plain Python on small inputs with one hot key."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    expr,
    greatest,
    lit,
    repeat,
    spark_partition_id,
)

from tallyline.operators import graphs
from tallyline.operators.clusters import assign_clusters, fit_centers
from tallyline.operators.copies import (
    with_dedup_weights,
    deduplicate_within_batches,
    deduplicate_hot_keys,
)
from tallyline.operators.joins import (
    LookupTable,
    get_broadcast_threshold,
    join_lookup_table,
)
from tallyline.operators.neighbours import nearest_neighbours
from tallyline.operators.ordered import Ordered, add_global_row_number
from tallyline.operators.pairs import (
    generate_candidate_pairs,
    generate_pairs_within_groups,
    find_cooccurring_pairs,
)
from tallyline.operators.quantiles import median, percentile, add_rank_ranges
from tallyline.operators.ranking import MAX_PER_GROUP, get_top_k_per_group
from tallyline.operators.sessions import sessionize
from tallyline.operators.summaries import normalize_columns
from tests.comparison import assert_same_rows
from tests.helpers import at, counting_work, get_query_plan, collect_rows, settings

KEYED_SCHEMA = "key string, id int, value int"


@pytest.fixture
def keyed_rows() -> list[tuple]:
    """Return skewed rows: about half share one hot key, and many have a null key."""
    rng = random.Random(2)
    keys = ["hot"] * 6 + [None, None, "", "a", "b", "c"]
    return [
        (rng.choice(keys), n, rng.choice([None, 0, 1, 5, -3, n])) for n in range(240)
    ]


def group_by_key(rows: list[tuple]) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    return groups


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("count", [None, "count"])
def test_salted_lookup_matches_plain_join(spark, as_if_large, keyed_rows, how, count):
    df = spark.createDataFrame(keyed_rows, KEYED_SCHEMA)
    lookup_df = spark.createDataFrame(
        [("hot", 120), ("a", 20), ("unused", 0)], "key string, count int"
    )
    joined_df = join_lookup_table(df, lookup_df, "key", how, count)
    assert_same_rows(joined_df.collect(), df.join(lookup_df, "key", how).collect())


@pytest.mark.parametrize("hot_key", [7, None])
def test_salted_lookup_distributes_exact_duplicates_across_partitions(
    spark, as_if_large, hot_key
):
    df = spark.range(400, numPartitions=40).select(
        lit(hot_key).cast("int").alias("key")
    )
    lookup_df = spark.createDataFrame([(7, "seven")], "key bigint, name string")
    joined_df = join_lookup_table(df, lookup_df, "key").select(
        "name", spark_partition_id().alias("task")
    )
    actual = collect_rows(joined_df)
    assert {name for name, _ in actual} == {"seven" if hot_key else None}
    assert max(Counter(partition_id for _, partition_id in actual).values()) < 250


def test_lookup_table_is_broadcast_only_below_threshold(spark):
    lookup_df = spark.range(20).withColumn("text", repeat(lit("x"), 100))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        assert get_broadcast_threshold(spark) == 4096
        assert LookupTable(lookup_df, "id").is_small
        assert not LookupTable(
            lookup_df.withColumn("more", array("text")), "id"
        ).is_small


def test_lookup_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        join_lookup_table(spark.range(1), spark.range(1), "id", "full")


def test_dedup_weights_count_duplicates_once_in_sums_and_preserve_min(spark):
    rows = [("a", 1, 5, "x")] * 3 + [("a", 2, None, "y")] * 2 + [(None, 3, 7, "z")]
    weighted_df = with_dedup_weights(
        spark.createDataFrame(rows, f"{KEYED_SCHEMA}, text string"),
        "id",
        "key",
        "value",
    )
    totals_df = weighted_df.groupBy("key").agg(
        F.sum("weight"), F.sum(expr("weight * value")), F.min("text")
    )
    assert_same_rows(totals_df.collect(), [("a", 2, 5, "x"), (None, 1, 7, "z")])


def test_deduplicate_within_batches_keeps_all_keys_and_drops_most_duplicates(spark):
    df = spark.range(30_000, numPartitions=2).select(
        greatest("id", lit(29_990)).alias("id")
    )
    id_counts = Counter(
        row_id for (row_id,) in collect_rows(deduplicate_within_batches(df, "id"))
    )
    assert id_counts.keys() == set(range(29_990, 30_000)) and id_counts[29_990] < 10


def test_scan_carries_state_across_chunks(spark, as_if_large, keyed_rows):
    value_col = col("value")
    ordered = Ordered.by(
        spark.createDataFrame(keyed_rows, KEYED_SCHEMA), ["key"], ["id"]
    )
    scanned = ordered.scan(
        running={"so_far": value_col},
        overall={"total": value_col},
        previous={"before": value_col},
        following={"after": value_col},
    )
    expected = []
    for group in group_by_key(keyed_rows).values():
        values = [row[2] for row in group]
        for index, row in enumerate(group):
            preceding = [
                None,
                *(value for value in values[:index] if value is not None),
            ]
            sums = (sum(filter(None, frame)) for frame in (values[: index + 1], values))
            expected.append((*row, *sums, preceding[-1], [*values, None][index + 1]))
    assert_same_rows(scanned.rows.collect(), expected)


def test_scan_shuffles_rows_once_plus_boundary_keys(spark, as_if_large):
    ordered = Ordered.by(
        spark.range(20_000).selectExpr("id AS key", "id"), ["key"], ["id"]
    )
    with counting_work(spark) as metrics:
        ordered.scan(previous={"before": col("id")}).rows.write.format("noop").mode(
            "overwrite"
        ).save()
    assert 20_000 <= metrics.shuffled_records < 20_100


def test_global_row_numbers_are_consecutive_across_chunks(spark, as_if_large):
    result_df = add_global_row_number(spark.range(100, numPartitions=7), [desc("id")])
    assert_same_rows(result_df.collect(), [(n, 100 - n, 100) for n in range(100)])


def test_percentiles_and_medians_are_exact(spark, as_if_large, keyed_rows):
    histogram_df = (
        spark.createDataFrame(keyed_rows, KEYED_SCHEMA).groupBy("key", "value").count()
    )
    ranked_df = add_rank_ranges(histogram_df, ["key"], "value", "count")
    result_df = ranked_df.groupBy("key").agg(median("value"), percentile("value", 90))
    expected = []
    for key, group in group_by_key(keyed_rows).items():
        values = [row[2] for row in group if row[2] is not None]
        p90 = int(np.percentile(values, 90, method="inverted_cdf"))
        expected.append((key, float(np.median(values)), p90))
    assert_same_rows(result_df.collect(), expected)


def test_sessions_split_only_when_inactivity_exceeds_gap(spark):
    times = [0, 60, 120, 180.000001, 181, 500]
    events_df = spark.createDataFrame(
        [("a", at(t), 1) for t in times], "k string, ts timestamp_ntz, n int"
    )
    assert_same_rows(
        sessionize(events_df, ["k"], 60, {"n": F.sum}).collect(),
        [
            ("a", 1, at(0), at(120), 3),
            ("a", 2, at(180.000001), at(181), 2),
            ("a", 3, at(500), at(500), 1),
        ],
    )


def test_top_k_per_group_prunes_rows_before_shuffle(spark):
    df = spark.range(100).withColumn("key", col("id") % 2)
    top_df = get_top_k_per_group(df, ["key"], [desc("id")], 2)
    assert_same_rows(top_df.collect(), [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)])
    assert "Partial" in get_query_plan(top_df)
    with pytest.raises(ValueError):
        get_top_k_per_group(df, ["key"], ["id"], MAX_PER_GROUP + 1)


def test_generates_all_pairs_for_group_spanning_many_tiles(spark):
    sizes = {"large": 23, "two": 2, "one": 1}
    rows = [(group, size, n) for group, size in sizes.items() for n in range(size)]
    members_df = spark.createDataFrame(rows, "group string, size int, member int")
    pairs_df = generate_pairs_within_groups(
        members_df, ["group"], col("member"), col("size"), block=4
    )
    expected = [
        (g, *pair) for g, size in sizes.items() for pair in combinations(range(size), 2)
    ]
    assert_same_rows(pairs_df.collect(), expected)


def test_cooccurring_pairs_with_baskets_containing_most_items(spark):
    rng = random.Random(3)
    baskets = [range(40), range(5, 30), *(rng.sample(range(45), 3) for _ in range(90))]
    rows = [(basket, item) for basket, items in enumerate(baskets) for item in items]
    item_counts = Counter(item for _, item in rows)
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    assert_same_rows(
        find_cooccurring_pairs(
            spark.createDataFrame(rows, "basket int, item int")
        ).collect(),
        [
            (a, b, count, item_counts[a], item_counts[b])
            for (a, b), count in pair_counts.items()
            if count > 1
        ],
    )


def test_candidate_pair_count_equals_result_count_for_many_large_baskets(spark):
    rng = random.Random(5)
    baskets = [rng.sample(range(2000), rng.randint(40, 90)) for _ in range(260)]
    rows = [(basket, item) for basket, items in enumerate(baskets) for item in items]
    item_counts = Counter(item for _, item in rows)
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    expected = [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count > 1
    ]
    baskets_df = spark.createDataFrame(rows, "basket int, item int")
    assert_same_rows(find_cooccurring_pairs(baskets_df).collect(), expected)
    assert (
        generate_candidate_pairs(baskets_df).count()
        == len(expected)
        < pair_counts.total() / 5
    )


@pytest.mark.parametrize(
    ("number", "items"), [(400, 5000), (401, 5000), (4000, 20_000)]
)
def test_pair_shuffle_stays_bounded_regardless_of_large_basket_count(
    spark, number, items
):
    rng = random.Random(6)
    baskets = np.array([sorted(rng.sample(range(items), 50)) for _ in range(number)])
    left_idx, right_idx = np.triu_indices(50, 1)
    pairs, counts = np.unique(
        baskets[:, left_idx] * items + baskets[:, right_idx], return_counts=True
    )
    expected = zip(*np.divmod(pairs[counts > 1], items), counts[counts > 1])
    baskets_df = spark.createDataFrame(
        pa.table({"basket": np.arange(number).repeat(50), "item": baskets.ravel()})
    )
    with counting_work(spark) as metrics:
        actual = collect_rows(find_cooccurring_pairs(baskets_df), "a", "b", "baskets")
    assert sorted(actual) == list(expected)
    assert metrics.shuffled_records < len(actual) + 4 * baskets.size < counts.sum() / 5


def test_cooccurring_pairs_with_multi_tile_baskets_and_frequent_items(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("tallyline.operators.pairs._MATRIX_SIDE", 4)
    monkeypatch.setattr("tallyline.operators.pairs._BLOCK", 4)
    rng = random.Random(7)
    baskets = [
        {0, *rng.choices(range(90), range(90, 0, -1), k=rng.choice([2, 9, 14, 40]))}
        for _ in range(70)
    ]
    rows = [
        (f"b{basket}", f"i{item:02}")
        for basket, items in enumerate(baskets)
        for item in items
    ]
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    assert_same_rows(
        collect_rows(
            find_cooccurring_pairs(
                spark.createDataFrame(rows, "basket string, item string")
            ),
            "a",
            "b",
            "baskets",
        ),
        [
            (f"i{a:02}", f"i{b:02}", count)
            for (a, b), count in pair_counts.items()
            if count > 1
        ],
    )


def test_deduplicate_hot_keys_leaves_other_keys_unchanged(spark, as_if_large):
    df = spark.createDataFrame([(1,)] * 50 + [(2,)] * 2 + [(3,)], "id bigint")
    assert sorted(collect_rows(deduplicate_hot_keys(df, "id"))) == [
        (1,),
        (2,),
        (2,),
        (3,),
    ]


def test_shortest_paths_does_not_reshuffle_unreachable_edges(spark):
    chain_df = spark.range(40).selectExpr(
        "concat('p', id) AS src", "concat('p', id + 1) AS dst"
    )
    unreachable_df = spark.range(50_000).selectExpr(
        "concat('x', id) AS src", "concat('x', id * 7 % 50000) AS dst"
    )
    with counting_work(spark) as metrics:
        paths_df = graphs.shortest_paths(chain_df.union(unreachable_df), "p0")
    # Finding the source node may take one pass over the edges; the 40 BFS levels add almost no shuffle.
    assert metrics.shuffled_records < 110_000
    # Bucketing the edges scans them three times. Each level then reads one of 16 buckets and writes its node.
    assert (
        metrics.read_records < 3 * 50_040 + 41 * 3500
        and metrics.written_records < 2 * 50_040 + 2 * 41
    )
    expected = [
        (f"p{depth}", depth, f"p{depth - 1}" if depth else None) for depth in range(41)
    ]
    assert_same_rows(paths_df.dropna(subset="depth").collect(), expected)
    assert paths_df.count() == 50_041


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(4).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 230)),
        (500, 500),
    ]
    components_df = graphs.connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    )
    expected = [(n, 0) for n in range(1, 100)] + [
        (n, 200) for n in (*range(201, 230), 999)
    ]
    assert_same_rows(components_df.collect(), expected)


def test_shortest_paths_have_no_depth_limit(spark):
    names = [f"n{number:02}" for number in range(15)]
    edges = [
        *zip(names, names[1:]),
        ("n14", "n00"),
        ("n00", "m"),
        ("m", "n02"),
        ("island", "n03"),
    ]
    paths_df = graphs.shortest_paths(
        spark.createDataFrame(edges, "src string, dst string"), "n00"
    )
    expected = {name: (depth, names[depth - 1]) for depth, name in enumerate(names)}
    expected |= {
        "n00": (0, None),
        "m": (1, "n00"),
        "n02": (2, "m"),
        "island": (None, None),
    }
    assert {
        node: (depth, predecessor) for node, depth, predecessor in paths_df.collect()
    } == expected


def test_nearest_neighbours_with_many_identical_points(spark):
    rows = [(n, 1.0, 1.0) for n in range(300)] + [
        (n, n / 100, -2.0) for n in range(300, 340)
    ]
    points_df = spark.createDataFrame(rows, "point bigint, x double, y double")
    actual = collect_rows(
        nearest_neighbours(points_df, "point", radius=5, k=3, block=8)
    )
    assert Counter(point for point, *_ in actual) == dict.fromkeys(range(340), 3)
    assert all(point != neighbour for point, _, neighbour, _ in actual)
    assert all(distance == 0 for point, *_, distance in actual if point < 300)


@pytest.mark.parametrize("distinct_points", [1, 3, 4, 11])
def test_clustering_with_few_distinct_points(spark, distinct_points):
    rows = [([float(n * n), 0.0], n + 1) for n in range(distinct_points)]
    points_df = spark.createDataFrame(rows, "point array<double>, count bigint")
    centers = fit_centers(points_df, axes=2, k=3, seed=0)
    clusters = {
        cluster
        for (cluster,) in collect_rows(assign_clusters(points_df, centers), "cluster")
    }
    assert clusters == set(range(len(centers))) and len(centers) == min(
        distinct_points, 3
    )


def test_normalize_columns_cleans_names_and_rejects_collisions(spark):
    raw_df = spark.range(1).select("id", "id", "id")
    normalized_df = normalize_columns(raw_df.toDF("artist(s)_name", "Energy %", "v1.2"))
    assert normalized_df.columns == ["artists_name", "energy_percent", "v1.2"]
    with pytest.raises(ValueError, match="'Track Name' and 'track_name'"):
        normalize_columns(raw_df.toDF("Track Name", "bpm", "track_name"))
