"""A Bloom filter implemented with built-in functions, for pre-filtering a large table before a join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    col,
    collect_list,
    get,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from tallyline.sources.tables import store_table
from tallyline.sources.workspace import scratch_path

_BITS_PER_KEY = 16
# 8 MiB. Exceeding this capacity raises the false positive rate; the downstream join stays exact.
_MAX_WORDS = 1 << 20
# A filter with fewer bits than this per key would pass most rows, and is not worth building.
_MIN_BITS_PER_KEY = 2


def _bit_mask(bit_index: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), bit_index.bitwiseAND(63).cast("int")
    )


def might_contain(keys: DataFrame, *columns: str) -> Column:
    """Return a predicate that is true for every row whose ``columns`` match a row of ``keys``.

    False positives are possible. Building the filter reads ``keys`` twice.
    """
    num_keys = keys.count()
    if num_keys * _MIN_BITS_PER_KEY > 64 * _MAX_WORDS:
        return lit(True)
    num_words = min(_MAX_WORDS, num_keys * _BITS_PER_KEY // 64 + 1)
    key_hash = xxhash64(*columns)
    word_index = pmod(shiftright(key_hash, 18), lit(num_words)).cast("int")
    key_mask = (
        _bit_mask(key_hash)
        .bitwiseOR(_bit_mask(shiftright(key_hash, 6)))
        .bitwiseOR(_bit_mask(shiftright(key_hash, 12)))
    )
    zero_words = keys.sparkSession.range(num_words, numPartitions=1).select(
        col("id").cast("int"), lit(0)
    )
    word_masks = keys.select(word_index.alias("word"), key_mask.alias("bits")).union(
        zero_words
    )
    merged = word_masks.groupBy("word").agg(bit_or("bits").alias("bits"))
    bitset = sort_array(collect_list(struct("word", "bits")))["bits"]
    bloom_filter = store_table(
        merged.agg(bitset.alias("bits")), scratch_path(keys.sparkSession, "sieve")
    ).scalar()
    return bitwise_not(get(bloom_filter, word_index)).bitwiseAND(key_mask) == 0
