"""Score documents with a PPM language model trained on an entire corpus.

Counts are stored in distributed tables, so no single machine holds them all. The trie is sharded by
context suffix, and large shards are split by one more byte, so each task has every node its n-grams
can reach. Scoring looks up frequent n-grams in a broadcast table and joins only the rare ones, which
keeps hot keys out of the shuffle while every probability stays exact. A unigram word model is trained
alongside as a baseline.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    log10,
    log2,
    octet_length,
    sequence,
    shiftright,
    when,
)

from tallyline.llm.corpus import held_out, deduplicate_by_id, read_corpus, stored
from tallyline.llm.ppm import gram_mask, build_trie, log10_probabilities, extract_ngrams
from tallyline.llm.texts import (
    NEWLINE,
    SPACE,
    Columns,
    Texts,
    lookup_indices,
    iter_lowercase_blocks,
    map_texts,
    lengths_to_offsets,
)
from tallyline.operators.joins import join_lookup_table, get_shuffle_partitions
from tallyline.operators.lineage import collect_aggregates

MAX_ORDER = 5
# Additive smoothing constant for the baseline's word counts.
SMOOTHING = 0.1

# Contexts up to this length form the trie root, which all tasks share and which has at most 2**24 n-grams.
_ROOT_ORDER = 2
# The shard key is one byte longer. Shards with more rows than this are split into branches by one
# further byte, so each branch has at most 2**16 distinct n-grams.
_SHARD_ORDER = _ROOT_ORDER + 1
_GRAMS_PER_SHARD = 1 << 17
_GRAMS_PER_TASK = 500_000
# Number of distinct keys a task buffers before flushing its partial counts.
_TALLY_ROWS = 1_000_000
# Keys below this fraction of all occurrences are not worth broadcasting.
_MIN_BROADCAST_FRACTION = 2**-23
_BYTES_PER_KEY = 16
# End-of-text token. It cannot collide with a word, because words are never empty.
_END_TOKEN = b""


class _Passage(NamedTuple):
    """The ``tokens`` (indices into ``vocabulary``) and ``grams`` of whole texts, or of one block of a long text."""

    vocabulary: pa.Array
    tokens: np.ndarray
    n_tokens: np.ndarray
    grams: np.ndarray
    n_bytes: np.ndarray


def _iter_passages(texts: Texts, order: int) -> Iterator[_Passage]:
    """Yield one passage per block. Overlapping words are context only, and only the last block has an end token."""
    for words, n_overlap, is_last in iter_lowercase_blocks(texts, order // 2 + 1):
        vocabulary = pa.concat_arrays(
            [words.vocabulary, pa.array([_END_TOKEN], pa.large_binary())]
        )
        tokens = (
            np.insert(words.ids, words.offsets[1:], len(vocabulary) - 1)
            if is_last
            else words.ids
        )
        grams, n_bytes = extract_ngrams(words, order)
        if not is_last:
            grams[-1] += SPACE - NEWLINE
        context_bytes = (words.ends[:n_overlap] - words.starts[:n_overlap] + 1).sum()
        yield _Passage(
            vocabulary,
            tokens[n_overlap:],
            words.counts + is_last - n_overlap,
            grams[context_bytes:],
            n_bytes - context_bytes,
        )


class _CountAggregator:
    """Aggregates counts by key within a task, using bounded memory."""

    def __init__(self, key: str):
        self._key, self._parts, self._added = key, [], 0

    def add(self, keys: pa.Array, counts: np.ndarray) -> Iterator[Columns]:
        self._parts.append(pa.table({"key": keys, "count": counts}))
        self._added += len(keys)
        if self._added > _TALLY_ROWS and len(self._merge()) > _TALLY_ROWS:
            yield from self.drain()

    def _merge(self) -> pa.Table:
        groups = pa.concat_tables(self._parts).group_by("key", use_threads=False)
        merged = groups.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )
        self._parts, self._added = [merged], 0
        return merged

    def drain(self) -> Iterator[Columns]:
        for batch in self._merge().to_batches(50_000) if self._parts else []:
            nulls = pa.nulls(len(batch))
            yield {
                "word": nulls,
                "gram": nulls,
                self._key: batch["key"],
                "count": batch["count"],
            }
        self._parts = []


def _gram_context(length: int) -> Column:
    return shiftright("gram", 8).bitwiseAND(gram_mask(length - 1))


def _split_skewed_shards(df: DataFrame, large: DataFrame) -> DataFrame:
    """Split the ``large`` shards by using a longer context as their ``shard`` key.

    The top node of a split shard counts n-grams from all its branches, so it is aggregated here and
    its counts (at most 256) are replicated to every branch.
    """
    df = join_lookup_table(df, large, "shard", count="size")
    is_split = col("size").isNotNull()
    truncated_gram = col("gram").bitwiseAND(gram_mask(_SHARD_ORDER)).alias("gram")
    top_counts = (
        df.where(is_split & col("in_top"))
        .groupBy("shard", truncated_gram)
        .agg(F.sum("count").alias("count"))
    )
    branches = sequence(
        "shard", lit(gram_mask(_SHARD_ORDER)), lit(1 << 8 * _SHARD_ORDER)
    )
    top_counts = top_counts.withColumns(
        {"shard": explode(branches), "in_top": lit(True), "in_rest": lit(False)}
    )
    shard_key = when(is_split, _gram_context(_SHARD_ORDER + 1)).otherwise(col("shard"))
    return (
        df.withColumns({"shard": shard_key, "in_top": col("in_top") & ~is_split})
        .drop("size")
        .unionByName(top_counts)
    )


def _partition_by_shard(model_grams: DataFrame, query_grams: DataFrame) -> DataFrame:
    """Union the model and query n-grams and repartition them by ``shard``.

    ``in_top`` and ``in_rest`` mark whether a row counts towards its shard's top node, its other nodes,
    or both. Query rows have neither flag set.
    """
    df = model_grams.withColumn("in_top", lit(True)).union(
        query_grams.select("gram", "count", lit(False))
    )
    df = df.withColumns(
        {"in_rest": col("in_top"), "shard": _gram_context(_SHARD_ORDER)}
    )
    shard_sizes = df.groupBy("shard").agg(F.count("*").alias("size"))
    is_large = col("size") > _GRAMS_PER_SHARD
    totals = collect_aggregates(
        shard_sizes, grams=F.sum("size"), large=count_if(is_large)
    )
    if totals.large:
        df = _split_skewed_shards(df, shard_sizes.where(is_large))
    n_partitions = max(
        get_shuffle_partitions(df.sparkSession),
        math.ceil((totals.grams or 0) / _GRAMS_PER_TASK),
    )
    return df.repartition(n_partitions, "shard")


@dataclass(frozen=True)
class LanguageModel:
    """N-gram and word counts for a corpus, with their totals."""

    order: int
    grams: DataFrame
    words: DataFrame
    n_bytes: int
    n_tokens: int
    n_distinct_tokens: int

    @classmethod
    def of(cls, counts: DataFrame, order: int) -> "LanguageModel":
        """Build a model from a materialised :func:`count_corpus` result with the same ``order``."""
        grams = counts.where(col("gram").isNotNull()).select("gram", "count")
        words = counts.where(col("word").isNotNull()).select("word", "count")
        token_stats = collect_aggregates(
            words, total=F.sum("count"), distinct=F.count("*")
        )
        n_bytes = collect_aggregates(grams, total=F.sum("count")).total
        return cls(
            order,
            grams,
            words,
            n_bytes or 0,
            token_stats.total or 0,
            token_stats.distinct,
        )

    def predict(self, query_grams: DataFrame) -> DataFrame:
        """Add ``log_p`` to a DataFrame of distinct ``gram`` values, passing its ``count`` column through."""
        order = self.order
        root_order = min(self.order, _ROOT_ORDER)
        truncated_gram = col("gram").bitwiseAND(gram_mask(root_order)).alias("gram")
        root_counts = self.grams.groupBy(truncated_gram).agg(F.sum("count")).toArrow()
        root_broadcast = query_grams.sparkSession.sparkContext.broadcast(
            [column.to_numpy() for column in root_counts]
        )

        def predict_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            batches = list(batches)
            if batches:
                grams, counts, in_top, in_rest = (
                    column.to_numpy() for column in pa.Table.from_batches(batches)
                )
                is_query = ~(in_top | in_rest)
                # Branches of one shard may land in the same partition, so deduplicate their replicated top node.
                replica_indices = np.flatnonzero(in_top & ~in_rest)
                in_top = in_top & in_rest
                in_top[
                    replica_indices[
                        np.unique(grams[replica_indices], return_index=True)[1]
                    ]
                ] = True
                root_trie = build_trie(*root_broadcast.value, root_order)
                top_trie = build_trie(
                    grams[in_top], counts[in_top], min(order, _SHARD_ORDER), root_trie
                )
                trie = build_trie(grams[in_rest], counts[in_rest], order, top_trie)
                log_p = log10_probabilities(trie, grams[is_query])
                yield pa.record_batch(
                    {"gram": grams[is_query], "count": counts[is_query], "log_p": log_p}
                )

        sharded = _partition_by_shard(self.grams, query_grams).select(
            "gram", "count", "in_top", "in_rest"
        )
        return sharded.mapInArrow(
            predict_partition, "gram bigint, count bigint, log_p double"
        )


def count_corpus(docs: DataFrame, order: int = MAX_ORDER) -> DataFrame:
    """Count n-grams and words in all ``docs``. Each output row has ``count`` and either ``gram`` or ``word``.

    ASCII letters are lowercased and whitespace is collapsed to a single space. Null text is treated
    as empty and still contributes an end token.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")

    def count_partition(
        chunks: Iterator[tuple[Texts, pa.RecordBatch]],
    ) -> Iterator[Columns]:
        word_counts = _CountAggregator("word")
        gram_counts = _CountAggregator("gram")
        for passage in (
            passage for texts, _ in chunks for passage in _iter_passages(texts, order)
        ):
            counts = np.bincount(passage.tokens)
            yield from word_counts.add(
                passage.vocabulary.take(np.flatnonzero(counts)), counts[counts > 0]
            )
            yield from gram_counts.add(*np.unique(passage.grams, return_counts=True))
        yield from word_counts.drain()
        yield from gram_counts.drain()

    partial_counts = map_texts(
        docs, "word binary, gram bigint, count bigint", count_partition
    )
    return partial_counts.groupBy("word", "gram").agg(F.sum("count").alias("count"))


def train_language_model(docs: DataFrame, order: int = MAX_ORDER) -> LanguageModel:
    """Train a model on all ``docs`` and materialise its counts in shared storage."""
    return LanguageModel.of(stored(count_corpus(docs, order), "language-model"), order)


def _select_most_frequent(
    counts: DataFrame, total: int, key_bytes: Column, max_bytes: int
) -> DataFrame:
    """Select the most frequent keys, using the lowest power-of-two ``count`` cutoff that fits in ``max_bytes``."""
    count_bucket = floor(log2("count"))
    frequent = counts.where(col("count") >= total * _MIN_BROADCAST_FRACTION)
    bucket_sizes = (
        frequent.groupBy(count_bucket).agg(F.sum(key_bytes + _BYTES_PER_KEY)).collect()
    )
    selected_buckets = [
        bucket
        for bucket, _ in bucket_sizes
        if sum(size for other, size in bucket_sizes if other >= bucket) <= max_bytes
    ]
    return frequent.where(count_bucket.isin(selected_buckets))


def _score_frequent(docs: DataFrame, model: LanguageModel, max_bytes: int) -> DataFrame:
    """Sum the scores of frequent words and n-grams, and list the rare ones, per document or block of a long one."""
    order = model.order
    frequent_words = _select_most_frequent(
        model.words, model.n_tokens, octet_length("word"), max_bytes // 2
    ).toArrow()
    frequent_grams = model.predict(
        _select_most_frequent(model.grams, model.n_bytes, lit(0), max_bytes // 2)
    )
    frequent_grams = frequent_grams.select("gram", "log_p").toArrow().sort_by("gram")
    lookup_broadcast = docs.sparkSession.sparkContext.broadcast(
        (frequent_words, frequent_grams)
    )

    def score_partition(
        chunks: Iterator[tuple[Texts, pa.RecordBatch]],
    ) -> Iterator[Columns]:
        word_table, gram_table = lookup_broadcast.value
        known_words = word_table["word"].combine_chunks().cast(pa.large_binary())
        log_counts = np.append(np.log10(word_table["count"].to_numpy() + SMOOTHING), 0)
        known_grams = gram_table["gram"].to_numpy()
        log_p = np.append(gram_table["log_p"].to_numpy(), 0)
        passages = (
            (passage, batch)
            for texts, batch in chunks
            for passage in _iter_passages(texts, order)
        )
        for (vocabulary, tokens, n_tokens, grams, n_bytes), batch in passages:
            token_offsets = lengths_to_offsets(n_tokens)
            word_indices = (
                pc.index_in(vocabulary, known_words).fill_null(-1).to_numpy()[tokens]
            )
            rare_word_positions = np.flatnonzero(word_indices < 0)

            gram_offsets = lengths_to_offsets(n_bytes)
            encoded = pc.dictionary_encode(pa.array(grams))
            gram_indices = lookup_indices(known_grams, encoded.dictionary.to_numpy())[
                encoded.indices.to_numpy()
            ]
            rare_gram_positions = np.flatnonzero(gram_indices < 0)
            yield {
                "doc_id": batch["doc_id"],
                "n_tokens": n_tokens,
                "n_bytes": n_bytes,
                "log_counts": np.add.reduceat(
                    log_counts[word_indices], token_offsets[:-1]
                ),
                "log_p": np.add.reduceat(log_p[gram_indices], gram_offsets[:-1]),
                "rare_words": pa.ListArray.from_arrays(
                    np.searchsorted(rare_word_positions, token_offsets),
                    vocabulary.take(tokens[rare_word_positions]),
                ),
                "rare_grams": pa.ListArray.from_arrays(
                    np.searchsorted(rare_gram_positions, gram_offsets),
                    grams[rare_gram_positions],
                ),
            }

    schema = (
        "doc_id bigint, n_tokens bigint, n_bytes bigint, log_counts double, log_p double, "
        "rare_words array<binary>, rare_grams array<bigint>"
    )
    return stored(map_texts(docs, schema, score_partition, "doc_id"), "partial-scores")


def score_documents(
    docs: DataFrame, model: LanguageModel, max_broadcast_bytes: int = 64 << 20
) -> DataFrame:
    """Compute each document's log10 probability (``score``) and code length (``bits_per_byte``).

    ``base_score`` is the smoothed unigram log10 probability of its ``n_tokens`` tokens (words plus the
    end token), of which ``n_known`` occur in the model. Null or empty text has only the end token. A
    model trained on no documents treats all bytes as equally likely. Rows with a null id are dropped,
    the rest are deduplicated by id, and other columns are ignored. Long texts are scored in blocks,
    whose scores sum exactly. ``max_broadcast_bytes`` limits the size of the broadcast word and n-gram
    tables and does not affect the result.
    """
    partial_scores = _score_frequent(
        deduplicate_by_id(docs.select("doc_id", "text")), model, max_broadcast_bytes
    )
    rare_words = join_lookup_table(
        partial_scores.select("doc_id", explode("rare_words").alias("word")),
        model.words,
        "word",
    )
    rare_grams = partial_scores.select("doc_id", explode("rare_grams").alias("gram"))
    predictions = model.predict(
        stored(rare_grams.groupBy("gram").count(), "rare-grams")
    )
    rare_grams = join_lookup_table(rare_grams, predictions, "gram", count="count")

    count = coalesce("count", lit(0))
    rare_words = rare_words.select(
        "doc_id",
        (count > 0).cast("bigint").alias("n_known"),
        log10(count + SMOOTHING).alias("log_counts"),
    )
    frequent_scores = partial_scores.withColumn(
        "n_known", col("n_tokens") - F.size("rare_words")
    )
    sum_columns = ("n_tokens", "n_bytes", "n_known", "log_counts", "log_p")
    totals = (
        frequent_scores.select("doc_id", *sum_columns)
        .unionByName(rare_words, allowMissingColumns=True)
        .unionByName(rare_grams.select("doc_id", "log_p"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
    )
    smoothed_total = model.n_tokens + SMOOTHING * (model.n_distinct_tokens + 1)
    return totals.select(
        "doc_id",
        "n_tokens",
        "n_known",
        (col("log_counts") - col("n_tokens") * math.log10(smoothed_total)).alias(
            "base_score"
        ),
        col("log_p").alias("score"),
        (-col("log_p") * math.log2(10) / col("n_bytes")).alias("bits_per_byte"),
    )


def query_ppm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on all but a 10% holdout set.

    Training uses all other rows, including duplicates and rows with a null id. The output has one row per id.
    """
    docs = read_corpus(spark, data_dir)
    model = train_language_model(docs.where(~held_out(10)))
    return score_documents(docs, model).select(
        "doc_id",
        held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )
