"""Running totals and lag/lead values for groups too large for a single task.

A standard window sends all rows of a key to one task. This module instead range-partitions rows by
key and sort order into chunks of roughly equal size, so a skewed key spans several chunks. Windows
run within each chunk, and a small summary table carries their state across chunk boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from tallyline.operators.lineage import checkpoint

_CHUNK = "_chunk"
_PLACE = "_place"
_START = Window.unboundedPreceding
_END = Window.unboundedFollowing

Expressions = Mapping[str, Column]


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort ``df`` into chunks and checkpoint it, since Spark resamples range boundaries for every job."""
    position_cols = {
        _CHUNK: spark_partition_id(),
        _PLACE: monotonically_increasing_id(),
    }
    return checkpoint(df.orderBy(*order_by).withColumns(position_cols))


class Ordered:
    """Rows sorted within each key. ``order_by`` must uniquely identify the rows of a key."""

    def __init__(
        self,
        chunked_df: DataFrame,
        num_chunks: int,
        keys: Sequence[str],
        boundary_keys: DataFrame,
    ):
        self._chunked = chunked_df
        self._ends = boundary_keys
        self._chunks = num_chunks
        self._keys = list(keys)

    @classmethod
    def by(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> "Ordered":
        """Eagerly sort ``df`` by ``keys`` and ``order_by``."""
        chunked_df = _range_partition_and_sort(df, [*keys, *order_by])
        chunk_key = struct(_CHUNK, *keys)
        bounds = array(min_by(chunk_key, _PLACE), max_by(chunk_key, _PLACE))
        boundary_keys = (
            chunked_df.groupBy(_CHUNK)
            .agg(bounds.alias("ends"))
            .select(explode("ends").alias("_piece"))
        )
        return cls(
            chunked_df, max(chunked_df.rdd.getNumPartitions(), 1), keys, boundary_keys
        )

    @property
    def rows(self) -> DataFrame:
        return self._chunked.drop(_CHUNK, _PLACE)

    def where(self, condition: Column) -> "Ordered":
        return Ordered(
            self._chunked.where(condition), self._chunks, self._keys, self._ends
        )

    def with_columns(self, columns: Expressions) -> "Ordered":
        return Ordered(
            self._chunked.withColumns(dict(columns)),
            self._chunks,
            self._keys,
            self._ends,
        )

    def scan(
        self,
        *,
        running: Expressions | None = None,
        overall: Expressions | None = None,
        previous: Expressions | None = None,
        following: Expressions | None = None,
    ) -> "Ordered":
        """Add window columns computed over rows with the same key.

        Each argument maps output column names to expressions:

        * ``running``: the cumulative sum including the current row, treating nulls as 0;
        * ``overall``: the sum over all rows of the key, treating nulls as 0;
        * ``previous``: the last non-null value before the current row;
        * ``following``: the value in the next row.
        """
        within_chunk = Window.partitionBy(_CHUNK, *self._keys).orderBy(_PLACE)
        across_chunks = Window.partitionBy(*self._keys).orderBy(_CHUNK)
        preceding_chunks = across_chunks.rowsBetween(_START, -1)
        all_chunks = across_chunks.rowsBetween(_START, _END)
        zero = lit(0)

        chunk_aggs, carry_cols, output_cols = {}, {}, {}
        for name, expr in (running or {}).items():
            chunk_aggs[name] = F.sum(expr)
            carry_cols[name] = F.sum(name).over(preceding_chunks)
            local_value = F.sum(expr).over(within_chunk.rowsBetween(_START, 0))
            output_cols[name] = coalesce(local_value, zero) + coalesce(
                f"_carried_{name}", zero
            )
        for name, expr in (overall or {}).items():
            chunk_aggs[name] = F.sum(expr)
            carry_cols[name] = F.sum(name).over(all_chunks)
            local_value = F.sum(expr).over(within_chunk.rowsBetween(_START, _END))
            output_cols[name] = coalesce(f"_carried_{name}", local_value, zero)
        for name, expr in (previous or {}).items():
            chunk_aggs[name] = max_by(expr, when(expr.isNotNull(), col(_PLACE)))
            carry_cols[name] = last(name, ignorenulls=True).over(preceding_chunks)
            local_value = last(expr, ignorenulls=True).over(
                within_chunk.rowsBetween(_START, -1)
            )
            output_cols[name] = coalesce(local_value, f"_carried_{name}")
        for name, expr in (following or {}).items():
            chunk_aggs[name] = min_by(expr, _PLACE)
            carry_cols[name] = lead(name).over(across_chunks)
            has_next = lead(_PLACE).over(within_chunk).isNotNull()
            local_value = lead(expr).over(within_chunk)
            output_cols[name] = when(has_next, local_value).otherwise(
                col(f"_carried_{name}")
            )

        # Only a chunk's first and last keys can cross a boundary, so all others are filtered out
        # before the shuffle, and both broadcast tables have at most two rows per chunk.
        chunk_key = struct(_CHUNK, *self._keys).alias("_piece")
        boundary_state = (
            self._chunked.select("*", chunk_key)
            .join(broadcast(self._ends), "_piece", "left_semi")
            .groupBy(_CHUNK, *self._keys)
            .agg(*(expr.alias(name) for name, expr in chunk_aggs.items()))
            .select(
                chunk_key,
                count("*").over(all_chunks).alias("_chunks"),
                *(expr.alias(f"_carried_{name}") for name, expr in carry_cols.items()),
            )
            .where(col("_chunks") > 1)
        )
        # Repartition by chunk ID; the window's default hash partitioning would send several chunks to one task.
        result_df = (
            self._chunked.repartitionById(self._chunks, _CHUNK)
            .select("*", chunk_key)
            .join(broadcast(boundary_state), "_piece", "left")
            .select(
                *self._chunked.columns,
                *(expr.alias(name) for name, expr in output_cols.items()),
            )
        )
        return Ordered(result_df, self._chunks, self._keys, self._ends)


def add_global_row_number(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add the 1-based row number by ``order_by`` as ``position`` and the total row count as ``positions``."""
    chunked_df = _range_partition_and_sort(df, order_by)
    across_chunks = Window.orderBy(_CHUNK)
    preceding_row_count = F.sum("_rows").over(across_chunks) - col("_rows")
    # One offset per chunk. Row IDs are consecutive within a chunk, so no second shuffle is needed.
    offsets = (
        chunked_df.groupBy(_CHUNK)
        .agg(count("*").alias("_rows"), F.min(_PLACE).alias("_first"))
        .select(
            _CHUNK,
            (preceding_row_count - col("_first") + 1).alias("_offset"),
            F.sum("_rows")
            .over(across_chunks.rowsBetween(_START, _END))
            .alias("positions"),
        )
    )
    position = (col(_PLACE) + col("_offset")).alias("position")
    return chunked_df.join(broadcast(offsets), _CHUNK).select(
        *df.columns, position, "positions"
    )
