"""Benchmark decontamination: detect benchmark items contained in training documents.

A short item in a long document has a Jaccard similarity near 0, so fixed-size signatures would
miss it. Items are therefore partitioned by size and given bottom-k MinHash sketches, with ``k`` set
per partition, and a document's sketch is all its hashes up to the partition's maximum hash. ``k``
exceeds the number of shingles a match may be missing, so there are no false negatives. Candidates
are then verified by exact shingle comparison.

Item sketches are built once, in Spark, and their total size determines the strategy. Small sketches
are broadcast, and each task generates and verifies its own candidates. Large ones are joined to the
document sketches on the hash. Either way the corpus is shingled once.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    explode,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tallyline.llm.corpus import read_corpus, stored, exclude_doc_ids
from tallyline.llm.sieves import might_contain
from tallyline.llm.texts import (
    Columns,
    Texts,
    Words,
    lookup_indices,
    is_between,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
)
from tallyline.operators.joins import join_lookup_table

_MATCH_SCHEMA = "doc_id bigint, item_id bigint, shared_shingles bigint, item_shingles bigint, containment double"
_ITEM_SCHEMA = "item_id bigint, words binary, width int, size_class int, needed bigint, hits_needed int, sketch array<bigint>"
# Hashes kept beyond the number a match may be missing, so a single common phrase does not produce a candidate.
_EXTRA_SKETCH_HASHES = 3
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Non-ASCII characters treated as word separators, like ASCII punctuation.
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
# Scripts written without spaces. Each character is tokenized as a word.
_UNSEGMENTED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_BYTES_PER_ITEM, _BYTES_PER_HASH = 32, 16
# A document's candidates are verified in groups, each covering about this many bytes of the benchmark.
_GROUP_BYTES = 1 << 20

_Chunks = Iterator[tuple[Texts, pa.RecordBatch]]


class _NormalizedWords:
    """A batch of texts tokenized into lowercase words, with punctuation removed."""

    def __init__(self, texts: pa.Array):
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts.cast(pa.string())), _NON_ASCII_SEPARATOR_PATTERN, " "
        )
        flat = Texts.of(normalized)
        # All unsegmented scripts use three or four UTF-8 bytes per character.
        if (flat.data >= 0xE0).any():
            flat = Texts.of(
                pc.replace_substring_regex(
                    normalized, _UNSEGMENTED_SCRIPT_PATTERN, r" \0 "
                )
            )
        is_word_byte = (
            is_between(flat.data, "a", "z")
            | is_between(flat.data, "0", "9")
            | (flat.data >= 0x80)
        )
        self._words = Words(flat, is_word_byte)
        vocabulary = self._words.vocabulary.to_pylist()
        self._vocabulary = np.array(vocabulary, object)
        self._hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64
        )[self._words.ids]
        self.counts = self._words.counts

    def of(self, text_idx: int) -> list[bytes]:
        start, end = self._words.offsets[text_idx : text_idx + 2]
        return self._vocabulary[self._words.ids[start:end]].tolist()

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of every shingle of ``width`` words."""
        starts = self._words.windows(width)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(width):
            hashes = (
                hashes ^ hashes >> np.uint64(32) ^ self._hashes[starts + offset]
            ) * _HASH_MULTIPLIER
        return self._words.owners[starts], hashes.view(np.int64)


def _iter_shingles(words: list[bytes], width: int) -> Iterator[tuple[bytes, ...]]:
    return zip(*(words[offset:] for offset in range(width)))


def _min_shared_shingles(num_shingles: int, threshold: float) -> int:
    """Return the minimum number of shared shingles needed for containment to reach ``threshold``."""
    return max(1, math.ceil(threshold * num_shingles - 1e-9))


def _sketch_items(
    benchmark: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Compute each item's ``sketch`` and the ``hits_needed`` for a match, skipping items with no words."""

    def build_sketches(chunks: _Chunks) -> Iterator[Columns]:
        for _, batch in chunks:
            words, items = _NormalizedWords(batch["text"]), []
            widths = np.minimum(words.counts, shingle_words)
            for width in np.unique(widths[widths > 0]).tolist():
                item_indices, hashes = words.shingles(width)
                for item_idx in np.flatnonzero(widths == width):
                    item_hashes = np.unique(
                        hashes[
                            slice(
                                *np.searchsorted(item_indices, [item_idx, item_idx + 1])
                            )
                        ]
                    )
                    size_class = len(item_hashes).bit_length()
                    min_shared = _min_shared_shingles(len(item_hashes), threshold)
                    max_shingles = (1 << size_class) - 1
                    sketch = item_hashes[
                        : max_shingles
                        - _min_shared_shingles(max_shingles, threshold)
                        + _EXTRA_SKETCH_HASHES
                    ]
                    item_id = batch["item_id"][item_idx].as_py()
                    text = b" ".join(words.of(item_idx))
                    items.append(
                        (
                            item_id,
                            text,
                            width,
                            size_class,
                            min_shared,
                            len(sketch) - len(item_hashes) + min_shared,
                            sketch,
                        )
                    )
            if items:
                yield {
                    field.split()[0]: list(values)
                    for field, values in zip(_ITEM_SCHEMA.split(","), zip(*items))
                }

    return map_texts(benchmark, _ITEM_SCHEMA, build_sketches, "item_id").withColumn(
        "item", monotonically_increasing_id()
    )


class _Partition(NamedTuple):
    """Statistics for the items that share a shingle width and a power-of-two size bucket."""

    width: int
    fewest_shingles: int
    highest_hash: int
    bytes: int


def _partitions(items: DataFrame) -> list[_Partition]:
    item_bytes = (
        octet_length("words").cast("bigint")
        + _BYTES_PER_HASH * F.size("sketch")
        + _BYTES_PER_ITEM
    )
    stats = items.groupBy("width", "size_class").agg(
        F.min("needed"), F.max(array_max("sketch")), F.sum(item_bytes)
    )
    return [_Partition(*row) for row in stats.drop("size_class").collect()]


def _sketch_documents(
    docs: _NormalizedWords, partitions: list[_Partition]
) -> tuple[np.ndarray, np.ndarray]:
    """Return document indices and shingle hashes, up to the max hash of any partition a document is long enough for."""
    sketches = [np.empty((2, 0), np.int64)]
    for width in {partition.width for partition in partitions}:
        doc_indices, hashes = docs.shingles(width)
        shingle_counts = docs.counts[doc_indices] - width + 1
        in_sketch = np.zeros(len(doc_indices), bool)
        for partition in partitions:
            if partition.width == width:
                in_sketch |= (hashes <= partition.highest_hash) & (
                    shingle_counts >= partition.fewest_shingles
                )
        sketches.append([doc_indices[in_sketch], hashes[in_sketch]])
    return tuple(np.hstack(sketches))


def _verified(
    batch: pa.RecordBatch,
    docs: _NormalizedWords,
    doc_indices: np.ndarray,
    items: pa.StructArray,
    threshold: float,
) -> Columns:
    """Return candidate pairs that meet ``threshold``. ``doc_indices`` must be ascending and aligned with ``items``."""
    overlaps, item_sizes = np.zeros((2, len(items)), np.int64)
    widths = items.field("width").to_numpy()
    for doc_idx, start, count in zip(
        *np.unique(doc_indices, return_index=True, return_counts=True)
    ):
        doc_candidates = np.arange(start, start + count)
        for width in np.unique(widths[doc_candidates]):
            indices = doc_candidates[widths[doc_candidates] == width]
            shingle_sets = [
                set(_iter_shingles(text.split(b" "), width))
                for text in items.field("words").take(indices).to_pylist()
            ]
            shared = (
                set()
                .union(*shingle_sets)
                .intersection(_iter_shingles(docs.of(doc_idx), width))
            )
            overlaps[indices], item_sizes[indices] = [
                len(s & shared) for s in shingle_sets
            ], list(map(len, shingle_sets))
    matches = np.flatnonzero(
        overlaps >= [_min_shared_shingles(size, threshold) for size in item_sizes]
    )
    return {
        "doc_id": batch["doc_id"].take(doc_indices[matches]),
        "item_id": items.field("item_id").take(matches),
        "shared_shingles": overlaps[matches],
        "item_shingles": item_sizes[matches],
        "containment": overlaps[matches] / item_sizes[matches],
    }


def _search_by_broadcast(
    docs: DataFrame, items: DataFrame, partitions: list[_Partition], threshold: float
) -> DataFrame:
    table = items.select(
        struct("item_id", "words", "width").alias("item"), "hits_needed", "sketch"
    ).toArrow()
    item_structs, hits_needed, sketches = (
        column.combine_chunks() for column in table.columns
    )
    hashes, hash_indices = np.unique(sketches.flatten().to_numpy(), return_inverse=True)
    postings = np.repeat(np.arange(len(table)), sketches.value_lengths().to_numpy())[
        np.argsort(hash_indices)
    ]
    index = (
        item_structs,
        hits_needed.to_numpy(),
        hashes,
        lengths_to_offsets(np.bincount(hash_indices)),
        postings,
    )
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)

    def find_matches(chunks: _Chunks) -> Iterator[Columns]:
        item_structs, hits_needed, hashes, offsets, postings = broadcast_index.value
        for _, batch in chunks:
            words = _NormalizedWords(batch["text"])
            doc_indices, doc_hashes = _sketch_documents(words, partitions)
            hash_indices = lookup_indices(hashes, doc_hashes)
            doc_indices, hash_indices = np.divmod(
                np.unique((doc_indices << 32 | hash_indices)[hash_indices >= 0]),
                1 << 32,
            )
            item_counts = offsets[hash_indices + 1] - offsets[hash_indices]
            pairs = (
                np.repeat(doc_indices, item_counts) << 32
                | postings[concat_ranges(offsets[hash_indices], item_counts)]
            )
            pairs, hits = np.unique(pairs, return_counts=True)
            doc_indices, item_indices = np.divmod(
                pairs[hits >= hits_needed[pairs % (1 << 32)]], 1 << 32
            )
            yield _verified(
                batch, words, doc_indices, item_structs.take(item_indices), threshold
            )

    return map_texts(docs, _MATCH_SCHEMA, find_matches, "doc_id")


def _search_by_join(
    docs: DataFrame, items: DataFrame, partitions: list[_Partition], threshold: float
) -> DataFrame:
    """Join sketches to find matches. Texts are deduplicated by hash, and only those with candidates are reprocessed."""

    def build_sketches(chunks: _Chunks) -> Iterator[Columns]:
        for _, batch in chunks:
            doc_indices, hashes = _sketch_documents(
                _NormalizedWords(batch["text"]), partitions
            )
            yield {"text_key": batch["text_key"].take(doc_indices), "hash": hashes}

    def verify_candidates(chunks: _Chunks) -> Iterator[Columns]:
        for _, batch in chunks:
            doc_indices = np.repeat(
                np.arange(len(batch)), batch["items"].value_lengths().to_numpy()
            )
            yield _verified(
                batch,
                _NormalizedWords(batch["text"]),
                doc_indices,
                batch["items"].flatten(),
                threshold,
            )

    docs = docs.withColumn("text_key", xxhash64("text"))
    index = items.select("item", "hits_needed", explode("sketch").alias("hash"))
    hits = map_texts(
        docs, "text_key bigint, hash bigint", build_sketches, "text_key"
    ).where(might_contain(index, "hash"))
    hits = join_lookup_table(
        stored(hits.distinct(), "sketch-hits"), index, "hash", "inner"
    )
    candidates = (
        hits.groupBy("text_key", "item", "hits_needed")
        .count()
        .where(col("count") >= col("hits_needed"))
    )
    num_groups = sum(partition.bytes for partition in partitions) // _GROUP_BYTES + 1
    item_groups = (
        join_lookup_table(
            stored(candidates.select("text_key", "item"), "candidates"),
            items.drop("sketch"),
            "item",
            "inner",
        )
        .groupBy("text_key", pmod(xxhash64("item"), lit(num_groups)))
        .agg(collect_list(struct("item_id", "words", "width")).alias("items"))
    )
    item_groups = stored(item_groups.select("text_key", "items"), "candidate-items")
    candidate_docs = stored(
        docs.where(might_contain(item_groups, "text_key")), "candidate-texts"
    )
    return map_texts(
        join_lookup_table(candidate_docs, item_groups, "text_key", "inner"),
        _MATCH_SCHEMA,
        verify_candidates,
        "doc_id",
        "items",
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    max_broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Return one row per (document, benchmark item) pair where the document contains the item.

    ``containment`` is the fraction of the item's distinct shingles that occur anywhere in the document,
    regardless of its length, and ``threshold`` is inclusive. An item shorter than ``shingle_words`` is
    a single shingle and matches wherever its words appear consecutively, so exclude short answers such
    as "yes" from the benchmark. In scripts without spaces, such as Chinese, each character is a word.

    Null texts and texts with no words never match. Results are deduplicated, null ids are reported as
    null, and other columns are ignored. ``max_broadcast_bytes`` does not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    valid_text = make_valid_utf8("text").alias("text")
    items = stored(
        _sketch_items(
            benchmark.select("item_id", valid_text), threshold, shingle_words
        ),
        "item-sketches",
    )
    partitions = _partitions(items)
    can_broadcast = (
        sum(partition.bytes for partition in partitions) <= max_broadcast_bytes
    )
    search_fn = _search_by_broadcast if can_broadcast else _search_by_join
    return search_fn(
        docs.select("doc_id", valid_text), items, partitions, threshold
    ).distinct()


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8
) -> DataFrame:
    """Return the documents that contain no benchmark item, deduplicated by id and otherwise unchanged."""
    return exclude_doc_ids(docs, find_contamination(docs, benchmark, threshold))


def query_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every contaminated document, paired with each benchmark item it contains."""
    return find_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
