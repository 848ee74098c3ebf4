"""Approximate nearest neighbour search for low-dimensional data, linear in the number of points."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    expr,
    flatten,
    posexplode,
    sort_array,
)

from tallyline.operators.ordered import add_global_row_number

_CODE_BITS = 62
# Number of blocks passed to each Python call, to amortize the call overhead.
_BLOCKS_PER_GROUP = 8

Batches = Iterator[pa.RecordBatch]


def nearest_neighbours(
    points: DataFrame,
    id_col: str,
    radius: float,
    k: int,
    num_curves: int = 4,
    block: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return ``k`` approximate nearest neighbours per ID: ``position``, ``neighbour_id`` and exact ``distance``.

    All columns except ``id_col`` are coordinates. Every point must lie within ``radius`` of the origin.

    Points are sorted along a Z-order curve and searched exactly within blocks of consecutive
    points. Block size is independent of density, and duplicate points are split across blocks like
    any others. Neighbours separated by a block boundary can be found on another curve, as each is
    rotated and shifted differently. In five dimensions the defaults give about 97% recall;
    increase ``num_curves`` to improve it.
    """
    coord_cols = [name for name in points.columns if name != id_col]
    typed_df = points.select(
        col(id_col).alias("id"), *(col(name).cast("double") for name in coord_cols)
    )
    encoded_df = typed_df.mapInArrow(
        _make_z_order_encoder(coord_cols, radius, num_curves, seed),
        f"{typed_df.schema.toDDL()}, curve int, code bigint",
    )
    # Assign each curve's remaining points to its last group so that no group is undersized.
    group_size = block * _BLOCKS_PER_GROUP
    points_per_curve = f"(positions div {num_curves})"
    last_group_id = f"greatest({points_per_curve} div {group_size} - 1, 0)"
    group_id = expr(
        f"least((position - 1) % {points_per_curve} div {group_size}, {last_group_id})"
    )
    candidates = (
        add_global_row_number(encoded_df, ["curve", "code", "id"])
        .select("id", *coord_cols, "position", "curve", group_id.alias("group"))
        .groupBy("curve", "group")
        .applyInArrow(
            _make_block_knn_search(coord_cols, k, block),
            "id bigint, found array<struct<distance: double, neighbour_id: bigint>>",
        )
    )
    top_k = F.slice(sort_array(array_distinct(flatten(collect_list("found")))), 1, k)
    return (
        candidates.groupBy("id")
        .agg(top_k.alias("nearest"))
        .select("id", posexplode("nearest"))
        .select(
            col("id").alias(id_col),
            (col("pos") + 1).alias("position"),
            "col.neighbour_id",
            "col.distance",
        )
    )


def _make_z_order_encoder(
    coord_cols: list[str], radius: float, num_curves: int, seed: int
) -> Callable[[Batches], Batches]:
    """Build a function that emits each point once per ``curve``, with the Morton ``code`` of its grid cell."""
    num_dims = len(coord_cols)
    bits_per_dim = min(_CODE_BITS // num_dims, 16)
    cell_indices = np.arange(2**bits_per_dim)
    morton_lookup = sum(
        (cell_indices >> bit & 1) << (bit * num_dims) for bit in range(bits_per_dim)
    )
    rng = np.random.default_rng(seed)
    rotations = np.linalg.qr(rng.normal(size=(num_curves, num_dims, num_dims))).Q
    shifts = rng.uniform(radius, 3 * radius, size=(num_curves, num_dims))

    def encode(batches: Batches) -> Batches:
        for batch in batches:
            coordinates = np.column_stack(
                [batch[name].to_numpy() for name in coord_cols]
            )
            for curve in range(num_curves):
                transformed = (
                    np.einsum("pa,ab->pb", coordinates, rotations[curve])
                    + shifts[curve]
                )
                cells = (transformed * (2**bits_per_dim / (4 * radius))).astype(
                    np.int64
                )
                codes = (
                    morton_lookup.take(cells, mode="clip") << np.arange(num_dims)
                ).sum(axis=1)
                curve_ids = np.full(len(batch), curve, dtype=np.int32)
                yield batch.append_column("curve", pa.array(curve_ids)).append_column(
                    "code", pa.array(codes)
                )

    return encode


def _make_block_knn_search(
    coord_cols: list[str], k: int, block: int
) -> Callable[[pa.Table], pa.Table]:
    """Build the exact per-block k-NN search as a closure, so executors don't need this package installed."""

    def search(group: pa.Table) -> pa.Table:
        group = group.sort_by("position")
        ids = group["id"].to_numpy()
        coordinates = np.column_stack([group[name].to_numpy() for name in coord_cols])
        num_neighbours = min(k, len(ids) - 1)
        block_neighbours = []
        for indices in np.array_split(
            np.arange(len(ids)), max(1, len(ids) // max(block, k + 1))
        ):
            relative_coords = (coordinates[indices] - coordinates[indices[0]]).astype(
                np.float32
            )
            # Squared distances, omitting a term that is constant within each row.
            partial_distances = (relative_coords * -2) @ relative_coords.T
            partial_distances += (relative_coords**2).sum(axis=1)
            np.fill_diagonal(partial_distances, np.inf)
            block_neighbours.append(
                indices[
                    np.argpartition(partial_distances, num_neighbours, axis=1)[
                        :, :num_neighbours
                    ]
                ]
            )
        neighbour_indices = np.concatenate(block_neighbours)
        distances = np.sqrt(
            ((coordinates[neighbour_indices] - coordinates[:, None]) ** 2).sum(axis=2)
        )
        neighbours = pa.StructArray.from_arrays(
            [distances.ravel(), ids[neighbour_indices].ravel()],
            ["distance", "neighbour_id"],
        )
        offsets = np.arange(len(ids) + 1, dtype=np.int32) * num_neighbours
        return pa.table(
            {"id": ids, "found": pa.ListArray.from_arrays(offsets, neighbours)}
        )

    return search
