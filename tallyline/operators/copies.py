"""Deduplication strategies for redelivered records that are cheaper than ``distinct``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, lit

from tallyline.operators import joins


def with_dedup_weights(df: DataFrame, *key_columns: str) -> DataFrame:
    """Add a ``weight`` column so that weighted sums count each record once. ``df`` is read twice.

    ``key_columns`` are the record id and the columns that will be grouped by or summed.

    ``distinct`` would shuffle full rows and scatter those that the next aggregation could have
    combined map-side. Instead, rows stay in their partitions with a weight of 1, and only
    ``key_columns`` are shuffled. Each duplicated record gets one correction row, with a negative
    weight and nulls in all non-key columns.
    """
    corrections = (
        df.groupBy(*key_columns)
        .agg((1 - count("*")).alias("weight"))
        .where(col("weight") < 0)
    )
    return df.withColumn("weight", lit(1)).unionByName(
        corrections, allowMissingColumns=True
    )


def deduplicate_hot_keys(df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate records that have too many duplicates for one task, without shuffling the other rows.

    Only the ids are shuffled to detect hot keys. As in a salted join, only the most frequent keys
    are collected; any other key has too small a share of the rows to cause significant skew.
    """
    hot_key_counts = (
        df.groupBy(id_column).count().where(col("count") > joins.ROWS_PER_PART)
    )
    hot_keys = [
        row[0] for row in hot_key_counts.orderBy(desc("count")).take(joins.MAX_HOT_KEYS)
    ]
    is_hot_key = col(id_column).isin(hot_keys)
    return (
        df.where(~is_hot_key).union(df.where(is_hot_key).distinct()) if hot_keys else df
    )


def deduplicate_within_batches(df: DataFrame, id_column: str) -> DataFrame:
    """Keep one row per id in each Arrow batch, without a shuffle. The ids must not be null.

    Streaming ``dropDuplicates`` has no partial aggregation and sends every duplicate of a record to the
    same task. Running this first reduces a hot key to one row per batch of several thousand rows.
    """

    def keep_first_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[id_column].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return df.mapInArrow(keep_first_occurrences, df.schema)
