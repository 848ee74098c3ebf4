"""Many-to-one joins that handle skewed join keys."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from tallyline.operators.lineage import checkpoint, collect_aggregates

# Target number of rows per salt bucket of a hot key.
ROWS_PER_PART = 50_000
# Only the most frequent keys are salted, which bounds the hot key list. Any other key is joined
# unsalted and accounts for less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 4096

_BYTES_PER_VALUE = 8
_BYTES_PER_ROW = 32


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, which is negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgt]?)b?", setting).groups()
    return int(amount) * 1024 ** " kmgt".index(unit or " ")


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return (
            coalesce(array_size(value), lit(0)).cast("bigint") + 2
        ) * _BYTES_PER_VALUE
    if isinstance(data_type, (ArrayType, StructType)):
        value = to_json(value)
    elif not isinstance(data_type, (StringType, BinaryType)):
        return lit(_BYTES_PER_VALUE)
    return coalesce(octet_length(value), lit(0)) + _BYTES_PER_VALUE


class LookupTable:
    """A table with one or a few rows per join key, checkpointed and sized once for reuse across joins.

    ``count`` optionally names a column holding each key's row count on the other side of the join.
    This avoids an extra pass over that side to detect hot keys.
    """

    def __init__(
        self, lookup_df: DataFrame, on: str | Sequence[str], count: str | None = None
    ):
        self.on = [on] if isinstance(on, str) else list(on)
        self.rows = checkpoint(lookup_df)
        self._count = count
        column_bytes = [
            _estimate_value_bytes(col(field.name), field.dataType)
            for field in lookup_df.schema
        ]
        row_bytes = sum(column_bytes, lit(_BYTES_PER_ROW).cast("bigint"))
        total_bytes = collect_aggregates(self.rows, size=F.sum(row_bytes)).size or 0
        self.is_small = total_bytes <= get_broadcast_threshold(lookup_df.sparkSession)

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join this table to ``df``, using a broadcast join if it is small and a salted join otherwise."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"a {how} join would return the repeated rows of the table"
            )
        if self.is_small:
            return df.join(broadcast(self.rows), self.on, how)
        return self._salted_join(df, how)

    def _key_hash(self) -> Column:
        """Return a null-safe 64-bit hash of the join key. A collision only causes an extra key to be salted."""
        keys = (col(name).try_cast(self.rows.schema[name].dataType) for name in self.on)
        return xxhash64(*keys).alias("_key")

    def _hot_keys(self, df: DataFrame) -> DataFrame:
        """Return the most frequent keys, each with its number of salt buckets as ``_parts``."""
        if self._count:
            key_counts = self.rows.select(
                self._key_hash(), col(self._count).alias("count")
            )
        else:
            key_counts = df.groupBy(self._key_hash()).count()
        max_salts = lit(4 * get_shuffle_partitions(df.sparkSession))
        num_salts = least(ceil(F.max("count") / ROWS_PER_PART), max_salts)
        return checkpoint(
            key_counts.where(col("count") > ROWS_PER_PART)
            .groupBy("_key")
            .agg(num_salts.alias("_parts"))
            .orderBy(desc("_parts"), "_key")
            .limit(MAX_HOT_KEYS)
        )

    def _salted_join(self, df: DataFrame, how: str) -> DataFrame:
        """Perform a shuffle join that spreads each hot key of ``df`` across multiple tasks.

        Only lookup rows that match a hot key are replicated. The salt is a hash of the row and its
        partition ID, which also spreads exact duplicates. Unlike a random salt, it is deterministic
        across task retries.
        """
        hot_keys = self._hot_keys(df)
        num_salts = coalesce("_parts", lit(1))

        def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
            joined_df = side_df.select("*", self._key_hash()).join(
                broadcast(hot_keys), "_key", "left"
            )
            return joined_df.select(*side_df.columns, salt.alias("_salt"))

        salted_df = add_salt(
            df, pmod(xxhash64(spark_partition_id(), *df.columns), num_salts)
        )
        replicated_lookup = add_salt(
            self.rows, explode(sequence(lit(0), num_salts - 1))
        )
        return salted_df.join(
            replicated_lookup.hint("merge"), [*self.on, "_salt"], how
        ).drop("_salt")


def join_lookup_table(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    count: str | None = None,
) -> DataFrame:
    """Perform a one-off join of ``lookup_df`` to ``df``; see :class:`LookupTable`."""
    return LookupTable(lookup_df, on, count).attach(df, how)
