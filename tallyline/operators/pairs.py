"""Generate pairs of members within a group and pairs of items that co-occur in multiple baskets."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyline.operators.joins import join_lookup_table, get_shuffle_partitions
from tallyline.operators.lineage import checkpoint

# Approximate block size used when pairing the members of a large group.
_BLOCK = 256
# Up to this basket size, enumerating all pairs is the cheapest strategy.
_SMALL_BASKET_SIZE = 8
# Approximate cost of shuffling one pair, measured in basket list entries.
_ENTRIES_PER_PAIR = 8
# Dimension of the matrices used to count overlaps.
_MATRIX_SIDE = 1024


def _build_block_pairs(
    df: DataFrame, keys: Sequence[str], member: Column, group_size: Column, block: int
) -> DataFrame:
    """Hash each group into blocks of about ``block`` members and return one row (tile) per block pair.

    ``_left`` and ``_right`` hold the two blocks. ``_is_diagonal`` marks a block paired with itself.
    """
    num_blocks = ceil(group_size / block).cast("int")
    replicated_df = df.select(
        *keys,
        member.alias("_member"),
        pmod(xxhash64(member), num_blocks).alias("_own"),
        explode(sequence(lit(0), num_blocks - 1)).alias("_other"),
    )
    own_block = col("_own")
    other_block = col("_other")
    tile_keys = [*keys, "_low", "_high"]
    # Tiles are small relative to the pairs they produce. A fixed partition count prevents coalescing.
    return (
        replicated_df.withColumns(
            {
                "_low": least(own_block, other_block),
                "_high": greatest(own_block, other_block),
            }
        )
        .repartition(get_shuffle_partitions(df.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .agg(
            collect_list(when(own_block <= other_block, col("_member"))).alias("_left"),
            collect_list(when(own_block >= other_block, col("_member"))).alias(
                "_right"
            ),
        )
        .select(
            *keys,
            (col("_low") == col("_high")).alias("_is_diagonal"),
            "_left",
            "_right",
        )
    )


def generate_pairs_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    member: Column,
    group_size: Column,
    block: int = _BLOCK,
) -> DataFrame:
    """Return the grouping ``keys`` with every pair of distinct members in the group, as ``a`` < ``b``.

    Use this only when the pairs themselves are the output. Each group of ``group_size`` members is split
    into tiles, so no row holds an entire large group and its pairs are spread across all tasks.
    """
    return (
        _build_block_pairs(df, keys, member, group_size, block)
        .withColumn("_x", explode("_left"))
        .withColumn("_y", explode("_right"))
        .where(~col("_is_diagonal") | (col("_x") < col("_y")))
        .select(*keys, least("_x", "_y").alias("a"), greatest("_x", "_y").alias("b"))
    )


def find_cooccurring_pairs(basket_items: DataFrame) -> DataFrame:
    """Return item pairs that share at least two baskets: ``a`` < ``b``, ``baskets``, ``baskets_a``, ``baskets_b``.

    ``basket_items`` must have one row per ``basket`` and ``item``, and is scanned multiple times.

    Nearly all pairs in a very large basket, such as a scraper's, occur nowhere else and must not be
    generated. An item's pairs in a basket can be found either by pairing it with every other item or
    by checking its other baskets. The cheaper strategy is chosen per item and basket (Chiba and
    Nishizeki, 1985): baskets that are large relative to the item's frequency go in its ``listed`` array.
    Two items that both list a basket are paired only if their lists share a second basket. The cost per
    row is thus roughly that of the cheaper strategy, regardless of the number of large baskets.
    """
    return (
        generate_candidate_pairs(basket_items)
        .groupBy("a", "b")
        .agg(
            (count_if("is_direct") + F.max("listed")).alias("baskets"),
            F.max("baskets_a").alias("baskets_a"),
            F.max("baskets_b").alias("baskets_b"),
        )
        .where(col("baskets") > 1)
    )


def _sizes(df: DataFrame) -> DataFrame:
    """Return the ``size`` of each basket with more than one row."""
    return df.groupBy("basket").agg(count("*").alias("size")).where(col("size") > 1)


def _build_basket_memberships(basket_items: DataFrame) -> DataFrame:
    """Return the memberships of items in multiple ``baskets``, with numeric basket IDs and each ``listed`` array."""
    item_counts = (
        basket_items.groupBy("item")
        .agg(count("*").alias("baskets"))
        .where(col("baskets") > 1)
    )
    repeated_items = checkpoint(
        join_lookup_table(basket_items, item_counts, "item", "inner", count="baskets")
    )
    basket_ids = _sizes(repeated_items).withColumn(
        "number", monotonically_increasing_id()
    )
    indexed_df = join_lookup_table(
        repeated_items, basket_ids, "basket", "inner", count="size"
    )
    indexed_df = indexed_df.select(
        col("number").alias("basket"), "size", "item", "baskets"
    )
    basket_lists = (
        indexed_df.where(
            col("size") > _SMALL_BASKET_SIZE + col("baskets") / _ENTRIES_PER_PAIR
        )
        .groupBy("item")
        .agg(
            sort_array(collect_list("basket")).alias("listed"),
            F.max("baskets").alias("rows"),
        )
    )
    memberships = join_lookup_table(
        indexed_df, basket_lists, "item", count="rows"
    ).drop("rows")
    return checkpoint(memberships.withColumn("listed", coalesce("listed", array())))


def _generate_direct_pairs(memberships: DataFrame) -> DataFrame:
    """Generate each basket's pairs where at least one item doesn't list it, replicating such items to every block."""
    memberships = memberships.withColumn(
        "is_direct", ~array_contains("listed", col("basket"))
    )
    member = struct("item", "baskets", "listed")
    num_blocks = ceil(col("size") / _BLOCK)
    all_blocks = explode(sequence(lit(0), num_blocks - 1))
    own_block = pmod(xxhash64("item"), num_blocks)
    replicated_df = memberships.where("is_direct").select(
        "basket", all_blocks.alias("block"), member.alias("a")
    )
    bucketed_df = memberships.select(
        "basket", own_block.alias("block"), member.alias("b"), "is_direct"
    )
    pairs = bucketed_df.repartition(
        get_shuffle_partitions(memberships.sparkSession), "basket", "block"
    )
    pairs = pairs.join(replicated_df.hint("merge"), ["basket", "block"]).where(
        "NOT is_direct OR a.item < b.item"
    )
    both_have_lists = (size("a.listed") > 0) & (size("b.listed") > 0)
    overlap_count = when(
        both_have_lists, size(array_intersect("a.listed", "b.listed"))
    ).otherwise(0)
    return pairs.select(
        *(col(side).dropFields("listed").alias(side) for side in "ab"),
        overlap_count.alias("listed"),
    )


def _generate_overlap_pairs(memberships: DataFrame) -> DataFrame:
    """Generate pairs whose lists share at least two baskets. Each is emitted once, in the last shared basket."""
    block_size = _MATRIX_SIDE

    def count_shared_baskets(
        basket: int, basket_lists: list[pa.ListArray]
    ) -> np.ndarray:
        """Count shared baskets per (left, right) item pair. The result is negative if they share a later basket."""
        entries = [
            (side.value_parent_indices().to_numpy(), side.flatten().to_numpy())
            for side in basket_lists
        ]
        common_ids = np.intersect1d(*(basket_ids for _, basket_ids in entries))
        counts = np.zeros([len(side) for side in basket_lists], np.float32)
        for chunk in (
            common_ids[start : start + block_size]
            for start in range(0, len(common_ids), block_size)
        ):
            left, right = incidence_matrices = [
                np.zeros((len(side), len(chunk)), np.float32) for side in basket_lists
            ]
            for matrix, (item_indices, basket_ids) in zip(incidence_matrices, entries):
                basket_indices = np.searchsorted(chunk, basket_ids).clip(
                    max=len(chunk) - 1
                )
                in_chunk = chunk[basket_indices] == basket_ids
                matrix[item_indices[in_chunk], basket_indices[in_chunk]] = 1
            counts += (
                left * np.where(chunk > basket, np.float32(-(2**30)), np.float32(1))
            ) @ right.T
        return counts

    def emit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for basket, is_diagonal, left, right in (
            tile for batch in batches for tile in zip(*batch.columns)
        ):
            sides = [left.values, left.values if is_diagonal.as_py() else right.values]
            counts = count_shared_baskets(
                basket.as_py(), [side.field("listed") for side in sides]
            )
            pair_indices = np.nonzero(
                np.triu(counts > 1, 1) if is_diagonal.as_py() else counts > 1
            )
            if len(pair_indices[0]):
                a, b = (
                    side.field("end").take(indices)
                    for side, indices in zip(sides, pair_indices)
                )
                yield pa.record_batch(
                    {"a": a, "b": b, "listed": counts[pair_indices].astype(np.int32)}
                )

    basket = col("basket")
    item = struct("item", "baskets")
    candidates = memberships.drop("size").where(
        array_contains("listed", basket) & (get("listed", 0) < basket)
    )
    candidates = join_lookup_table(
        candidates, _sizes(candidates), "basket", "inner", count="size"
    )
    tiles = _build_block_pairs(
        candidates,
        ["basket"],
        struct(item.alias("end"), "listed"),
        col("size"),
        block_size,
    )
    return tiles.mapInArrow(
        emit_pairs,
        candidates.select(
            item.alias("a"), item.alias("b"), lit(0).alias("listed")
        ).schema,
    )


def generate_candidate_pairs(basket_items: DataFrame) -> DataFrame:
    """Generate the pairs shuffled by :func:`find_cooccurring_pairs`, with their count of shared ``listed`` baskets."""
    memberships = _build_basket_memberships(basket_items)
    direct_df = _generate_direct_pairs(memberships)
    overlap_df = _generate_overlap_pairs(memberships)
    pairs = direct_df.withColumn("is_direct", lit(True)).union(
        overlap_df.withColumn("is_direct", lit(False))
    )
    a, b = least("a", "b"), greatest("a", "b")
    return pairs.select(
        a["item"].alias("a"),
        b["item"].alias("b"),
        "is_direct",
        "listed",
        a["baskets"].alias("baskets_a"),
        b["baskets"].alias("baskets_b"),
    )
