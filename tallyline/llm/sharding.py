"""Split a corpus into stratified shards that each preserve its source distribution.

The rows of each source are shuffled by a seeded hash and spread evenly over the interval from 0 to 1.
Sorting all rows by that fractional rank interleaves the sources proportionally, so any contiguous range
has the corpus's source distribution: every shard, and any part of one that a trainer reads.

Both rankings are range-partitioned, so a dominant source spans many tasks, and neither shuffles the
text column.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    expr,
    greatest,
    lit,
    octet_length,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tallyline.llm.corpus import deduplicate_by_id, read_corpus, stored
from tallyline.operators.joins import join_lookup_table
from tallyline.operators.lineage import scratch_table
from tallyline.operators.ordered import Ordered

# Bytes per record in addition to its text.
_RECORD_OVERHEAD = 8
_FRACTION_BITS = 52


def record_size() -> Column:
    """Return a document's size in a shard, in bytes: its UTF-8 text (0 if null) plus its id."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint") + _RECORD_OVERHEAD


def _interleave_rows(df: DataFrame, seed: int) -> DataFrame:
    """Add each row's 1-based interleaved ``position``, the cumulative weight ``before`` it, and the ``total`` weight."""
    weight = col("weight")
    shuffle_key = xxhash64(lit(seed), "doc_id")
    shuffled = Ordered.by(df, ["stratum"], [shuffle_key, "doc_id"])
    ranked = shuffled.scan(running={"rank": weight}, overall={"ranks": weight}).rows
    # Use a per-source offset. A shared one would put all very small sources in the same shard.
    offset = (
        shiftrightunsigned(xxhash64(lit(seed), "stratum"), 64 - _FRACTION_BITS)
        / 2**_FRACTION_BITS
    )
    fraction = (col("rank") - offset * weight) / col("ranks")
    with scratch_table(
        ranked.select(*df.columns, fraction.alias("fraction"))
    ) as fractional_ranks:
        interleaved = Ordered.by(
            fractional_ranks, [], ["fraction", shuffle_key, "doc_id"]
        )
    interleaved = interleaved.scan(
        running={"position": lit(1), "filled": weight}, overall={"total": weight}
    ).rows
    return interleaved.withColumn("before", col("filled") - weight)


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    stratify_by: str = "source",
    seed: int = 0,
    weight: Column | None = None,
    details: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return each document's ``doc_id``, requested ``details``, ``shard`` and ``slot`` in it (both 0-based).

    Shard sizes differ by at most one row. Given a ``weight``, such as :func:`record_size` or a token count,
    shards are balanced and stratified by weight instead, each within one document of an equal share. A
    weight that is null or below 1 counts as 1. The result depends on ``seed`` but not on the input
    partitioning; ties in fractional rank are broken by the seeded hash and then by id.

    A null source is its own stratum. Null, empty and long texts get no special handling, and identical
    texts are assigned independently. Rows with a null id are dropped and the rest are deduplicated by id.
    With fewer documents than shards some shards stay empty, and an empty input gives an empty result.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    weight = lit(1) if weight is None else greatest(weight, lit(1))
    payload = struct(
        "doc_id", *(value.alias(name) for name, value in (details or {}).items())
    )
    projected = deduplicate_by_id(docs).select(
        "doc_id",
        col(stratify_by).alias("stratum"),
        weight.cast("bigint").alias("weight"),
        payload.alias("carried"),
    )
    with scratch_table(projected) as staged:
        interleaved = _interleave_rows(staged, seed)
    shard = expr(f"CAST(CAST(before AS DECIMAL(19)) * {num_shards:d} div total AS INT)")
    assignments = stored(
        interleaved.select("carried", shard.alias("shard"), "position"), "shards"
    )
    shard_starts = assignments.groupBy("shard").agg(
        F.min("position").alias("start"), count("*").alias("rows")
    )
    slot = (col("position") - col("start")).alias("slot")
    return join_lookup_table(assignments, shard_starts, "shard", count="rows").select(
        "carried.*", "shard", slot
    )


def write_shards(
    docs: DataFrame, assignments: DataFrame, path: str, part_rows: int = 250_000
) -> None:
    """Write the documents to the new directory ``path`` using the ``assignments`` from :func:`assign_shards`.

    The output is partitioned as ``shard=<n>/part=<n>``. Each part is one Parquet file of ``part_rows``
    consecutive slots in order, so large shards are written by many tasks. Existing ``shard``, ``part``
    and ``slot`` columns are replaced, and all others are kept.
    """
    assigned_docs = deduplicate_by_id(docs.drop("shard", "part", "slot")).join(
        assignments.select("doc_id", "shard", "slot"), "doc_id"
    )
    (
        assigned_docs.withColumn("part", expr(f"slot div {part_rows:d}"))
        .repartition("shard", "part")
        .sortWithinPartitions("shard", "part", "slot")
        .write.partitionBy("shard", "part")
        .parquet(path)
    )


def query_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum and assignment across 24 shards balanced by row count."""
    details = {
        "size": record_size(),
        "text_crc32": crc32(coalesce("text", lit("")).cast("binary")),
    }
    assignments = assign_shards(read_corpus(spark, data_dir), 24, details=details)
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", *details, strategy, "shard", "slot", grown_shard
    )
