"""Near-duplicate document detection using SimHash and covering locality-sensitive hashing (LSH).

Covering LSH (Pagh, "Locality-sensitive hashing without false negatives", 2016) assigns each of the
64 bits a non-zero vector of ``radius + 1`` bits and builds one mask per non-zero vector ``v``. The
mask selects the bits whose vector has an odd inner product with ``v``. Any ``radius`` vectors are
all orthogonal to some ``v``, so two fingerprints within that Hamming distance match under at least
one mask. There are no false negatives.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    lower,
    lpad,
    xxhash64,
)

from tallyline.llm.corpus import deduplicate_by_id, read_corpus, stored, exclude_doc_ids
from tallyline.llm.texts import (
    Texts,
    Words,
    iter_lowercase_blocks,
    lengths_to_offsets,
    concat_ranges,
    with_text_columns,
)
from tallyline.operators.graphs import connected_components
from tallyline.operators.joins import LookupTable, join_lookup_table

FINGERPRINT_BITS = 64
HASH_SEED = 42


def _compute_bit_votes(words: Words, shingle_words: int) -> np.ndarray:
    """For each text and bit, count the shingle hashes with the bit set minus those with it unset."""
    data, offsets = words.spaced()
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    first_words = concat_ranges(words.offsets[:-1], shingle_counts)
    spans = zip(
        offsets[first_words].tolist(),
        (offsets[first_words + np.repeat(widths, shingle_counts)] - 1).tolist(),
    )
    text = data.tobytes()
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(text[start:end], HASH_SEED) for start, end in spans], np.uint64
    )

    set_bit_counts = np.zeros((len(shingle_counts), FINGERPRINT_BITS), np.int64)
    non_empty = np.flatnonzero(shingle_counts)
    shingle_offsets = lengths_to_offsets(shingle_counts)[non_empty]
    for bit in range(FINGERPRINT_BITS):
        set_bit_counts[non_empty, bit] = np.add.reduceat(
            hashes >> np.uint64(bit) & np.uint64(1), shingle_offsets
        )
    return 2 * set_bit_counts - shingle_counts[:, None]


def _compute_fingerprints(texts: Texts, shingle_words: int) -> np.ndarray:
    votes = sum(
        _compute_bit_votes(block.words, shingle_words)
        for block in iter_lowercase_blocks(texts, shingle_words - 1)
    )
    return np.packbits(votes > 0, axis=1, bitorder="little").view("<i8").ravel()


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint``, setting each bit that is set in over half the shingle hashes.

    Shingles are ASCII-lowercased word n-grams. A text with fewer than ``shingle_words`` words is a
    single shingle, and a text with no words has fingerprint 0. Long texts are hashed in blocks and
    the votes are summed.
    """
    return with_text_columns(
        docs,
        "fingerprint bigint",
        lambda texts: {"fingerprint": _compute_fingerprints(texts, shingle_words)},
    )


def build_covering_masks(radius: int, seed: int = 0) -> list[int]:
    """Build signed 64-bit masks such that, for any ``radius`` bits, at least one mask excludes them all."""
    nonzero_vectors = np.arange(1, 2 << radius)
    bit_vectors = np.random.default_rng(seed).permutation(
        np.resize(nonzero_vectors, FINGERPRINT_BITS)
    )
    mask_bits = (np.bitwise_count(nonzero_vectors[:, None] & bit_vectors) & 1).astype(
        np.uint64
    )
    return (
        (mask_bits << np.arange(FINGERPRINT_BITS, dtype=np.uint64))
        .sum(axis=1)
        .view(np.int64)
        .tolist()
    )


def _buckets(fingerprints: DataFrame, radius: int, bucket_size: int) -> DataFrame:
    """Assign fingerprints to bounded-size LSH buckets so that any two within ``radius`` share a bucket.

    Oversized buckets are split by ORing their mask with each mask of a new covering family. The
    covering guarantee holds for the combined masks, and each split roughly halves the unmasked bits.
    """
    pending = fingerprints.withColumn("mask", lit(0).cast("bigint"))
    result = None
    for level in count():
        masks = [
            col("mask").bitwiseOR(lit(mask))
            for mask in build_covering_masks(radius, level)
        ]
        members = pending.select("fingerprint", explode(array(*masks)).alias("mask"))
        members = members.distinct() if level else members
        members = members.withColumn(
            "bucket", xxhash64("mask", expr("fingerprint & mask"))
        )
        oversized_counts = (
            members.groupBy("bucket").count().where(col("count") > bucket_size)
        )
        oversized = LookupTable(oversized_counts, "bucket", count="count")
        within_limit = oversized.attach(members, "left_anti").select(
            "bucket", "fingerprint"
        )
        result = within_limit if result is None else result.union(within_limit)
        if oversized.rows.isEmpty():
            return result
        pending = stored(oversized.attach(members, "left_semi"), "crowded-buckets")


def _merge(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge pairs using vectorized union-find, keeping ``roots`` fully path-compressed."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (compressed := roots[roots])).any():
            roots = compressed
    return roots


def _find_spanning_edges(table: pa.Table, radius: int) -> pa.RecordBatch:
    """Return a spanning forest of the same-bucket pairs within ``radius``, with fewer edges than input rows."""
    buckets = table["bucket"].to_numpy()
    fingerprints = table["fingerprint"].to_numpy()
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    left = np.arange(len(buckets))
    for step in count(1):
        left = left[left + step < len(buckets)]
        left = left[buckets[left] == buckets[left + step]]
        if not len(left):
            break
        differing_bits = (fingerprints[left] ^ fingerprints[left + step]).view(
            np.uint64
        )
        matches = left[np.bitwise_count(differing_bits) <= radius]
        roots = _merge(roots, node_indices[matches], node_indices[matches + step])
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"one": nodes[has_parent], "other": nodes[roots[has_parent]]}
    )


def find_fingerprint_edges(
    fingerprints: DataFrame, radius: int = 3, bucket_size: int = 4096
) -> DataFrame:
    """Return edges (``one``, ``other``) that connect near-duplicate fingerprints.

    The connected components are exactly those formed by all pairs of distinct fingerprints within
    Hamming distance ``radius``. Pairwise comparison is limited to ``bucket_size`` fingerprints at a
    time, and each bucket emits a spanning forest rather than all matching pairs.
    """
    if bucket_size < 2:
        raise ValueError("a bucket must hold at least two fingerprints")

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in filter(len, batches):
            table = pa.Table.from_batches([*carryover, batch])
            yield _find_spanning_edges(table, radius)
            bucket_ids = table["bucket"].to_numpy()
            carryover = table[
                np.searchsorted(bucket_ids, bucket_ids[-1]) :
            ].to_batches()

    buckets = _buckets(fingerprints, radius, bucket_size)
    sorted_buckets = buckets.repartition("bucket").sortWithinPartitions("bucket")
    return sorted_buckets.mapInArrow(find_partition_edges, "one bigint, other bigint")


def find_simhash_components(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, bucket_size: int = 4096
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each document.

    Documents are connected if their fingerprints differ in at most ``radius`` bits, and
    ``component_id`` is the lowest id in the connected component. Fingerprints are deduplicated
    before the search. Null, empty and blank texts all have fingerprint 0 and so form one
    component. Rows with a null id are dropped, duplicate ids count once, and other columns are
    ignored.
    """
    hashed = with_fingerprints(
        deduplicate_by_id(docs.select("doc_id", "text")), shingle_words
    )
    hashed = stored(hashed.drop("text"), "fingerprints")
    distinct_fingerprints = stored(
        hashed.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    edges = find_fingerprint_edges(distinct_fingerprints, radius, bucket_size)
    roots = connected_components(edges, "one", "other").withColumnRenamed(
        "node", "fingerprint"
    )
    assignments = join_lookup_table(hashed, roots, "fingerprint")
    assignments = stored(
        assignments.withColumn("component", coalesce("component", "fingerprint")),
        "components",
    )
    aggregates = F.min("doc_id").alias("component_id"), F.count("*").alias(
        "component_size"
    )
    components = (
        assignments.groupBy("component")
        .agg(*aggregates)
        .where(col("component_size") > 1)
    )
    return join_lookup_table(
        assignments, components, "component", count="component_size"
    ).select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("component_size", lit(1)).alias("component_size"),
    )


def deduplicate_by_simhash(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the row with the lowest id, unchanged, from each :func:`find_simhash_components` component."""
    components = find_simhash_components(docs, shingle_words, radius)
    duplicate_ids = components.where(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    return exclude_doc_ids(docs, duplicate_ids)


def query_simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate component."""
    components = find_simhash_components(read_corpus(spark, data_dir))
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )
