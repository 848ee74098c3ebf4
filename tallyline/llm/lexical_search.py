"""Batch lexical search: rank all documents for many queries using integer BM25 scores.

A score is a sum over a query's terms, and queries share many terms. The shared term sets are mined
into a graph of partial sums (:mod:`tallyline.llm.shared_terms`). For each batch of documents, the
accumulator for each term and shared set is computed once, then combined into the query scores.
Each task keeps only its top-k documents per query, which avoids shuffling postings or the full scores.

A graph covers one *block* of queries. Blocks are grouped into a *sweep*, a single corpus scan that
materializes the postings for all its terms, so its blocks reuse the same postings and statistics.

The score of a term is ``w * (10**9 * tf // (1000 * tf + 12 * m))``, which is BM25 with k1 = 1.2 and
b = 0.25. Given ``N`` documents with at least one term, total length ``L`` and document length ``n``,
``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` and ``m = 75 + 25 * n * N // L``.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    floor,
    octet_length,
    size,
)

from tallyline.llm.corpus import deduplicate_by_id, read_corpus
from tallyline.llm.shared_terms import SharingGraph, mine_shared_sets
from tallyline.llm.texts import (
    Columns,
    Texts,
    Words,
    is_between,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
)
from tallyline.operators.lineage import collect_aggregates, scratch_table
from tallyline.operators.ordered import Ordered
from tallyline.operators.ranking import get_top_k_per_group
from tallyline.sources.tables import empty_table
from tallyline.sources.workspace import scratch_path

_RANKING_SCHEMA = "item_id bigint, rank int, doc_id bigint, score bigint"
# BM25 k1 (term frequency saturation) in tenths, and b (document length normalization) in percent.
_SATURATION, _LENGTH_PERCENT = 12, 25
# Document batches are sized so that the accumulators for all nodes total this many 8-byte cells.
_ACCUMULATOR_CELLS = 1 << 22
# Per-term overhead in a sweep, excluding the term's text: an offset, a weight and its first leaf index.
_BYTES_PER_TERM = 24


def _tokenize(texts: Texts) -> Words:
    """Split texts into runs of ASCII letters, digits and non-ASCII characters, lowercasing only A to Z."""
    texts = texts.lowered()
    return Words(
        texts,
        is_between(texts.data, "a", "z")
        | is_between(texts.data, "0", "9")
        | (texts.data >= 0x80),
    )


def _count_term_frequencies(
    text_indices: np.ndarray, terms: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-text term frequencies in CSR form: offsets, distinct term ids and counts."""
    pairs, counts = np.unique(text_indices << 32 | terms, return_counts=True)
    return (
        lengths_to_offsets(np.bincount(pairs >> 32, minlength=num_texts)),
        pairs & 0xFFFFFFFF,
        counts,
    )


def _build_query_blocks(
    queries: DataFrame, block_terms: int, sweep_bytes: int
) -> DataFrame:
    """Compute each non-empty query's distinct ``terms`` and ``repeats``, and assign it a ``sweep`` and ``block``."""

    def tokenize_queries(
        chunks: Iterator[tuple[Texts, pa.RecordBatch]],
    ) -> Iterator[Columns]:
        for texts, batch in chunks:
            words = _tokenize(texts)
            offsets, terms, term_freqs = _count_term_frequencies(
                words.owners, words.ids, len(texts)
            )
            yield {
                "item_id": batch["item_id"],
                "terms": pa.ListArray.from_arrays(
                    offsets, words.vocabulary.take(terms)
                ),
                "repeats": pa.ListArray.from_arrays(offsets, term_freqs),
            }

    queries = deduplicate_by_id(queries.select("item_id", "text"), "item_id")
    queries = map_texts(
        queries,
        "item_id bigint, terms array<binary>, repeats array<bigint>",
        tokenize_queries,
        "item_id",
    )
    num_terms = size("terms").cast("bigint")
    num_bytes = aggregate(
        "terms", _BYTES_PER_TERM * num_terms, lambda acc, term: acc + octet_length(term)
    )
    ordered_queries = Ordered.by(queries.where(num_terms > 0), [], ["item_id"])
    return ordered_queries.scan(
        running={"terms_so_far": num_terms, "bytes_so_far": num_bytes}
    ).rows.withColumns(
        {
            "sweep": floor((col("bytes_so_far") - num_bytes) / sweep_bytes),
            "block": floor((col("terms_so_far") - num_terms) / block_terms),
        }
    )


@dataclass(frozen=True)
class _Block:
    """A group of queries evaluated together. Each graph leaf is a (term, query term frequency) pair."""

    item_ids: np.ndarray
    first_leaves: np.ndarray
    leaf_repeats: np.ndarray
    graph: SharingGraph

    @classmethod
    def of(cls, queries: pa.Table, vocabulary: pa.Array) -> "_Block":
        """Build a block, using ``vocabulary`` indices as term ids. Terms used only by other blocks get no leaf."""
        terms, term_freqs = (
            queries[name].combine_chunks() for name in ("terms", "repeats")
        )
        term_ids = pc.index_in(terms.flatten().cast(vocabulary.type), vocabulary)
        leaf_keys = (
            term_ids.to_numpy().astype(np.int64) << 32 | term_freqs.flatten().to_numpy()
        )
        leaves, leaf_ids = np.unique(leaf_keys, return_inverse=True)
        leaf_ids_by_query = np.split(
            leaf_ids, np.cumsum(terms.value_lengths().to_numpy())[:-1]
        )
        graph = mine_shared_sets(
            [ids.tolist() for ids in leaf_ids_by_query], len(leaves)
        )
        leaf_offsets = lengths_to_offsets(
            np.bincount(leaves >> 32, minlength=len(vocabulary))
        )
        return cls(
            queries["item_id"].to_numpy(), leaf_offsets, leaves & 0xFFFFFFFF, graph
        )

    def scores(
        self,
        docs: np.ndarray,
        terms: np.ndarray,
        term_scores: np.ndarray,
        batch_size: int,
    ) -> np.ndarray:
        """Aggregate per-document term scores into a matrix with one row per query and one column per document."""
        counts = self.first_leaves[terms + 1] - self.first_leaves[terms]
        leaves = concat_ranges(self.first_leaves[terms], counts)
        accumulators = np.zeros((self.graph.nodes, batch_size), np.int64)
        accumulators[leaves, np.repeat(docs, counts)] = (
            np.repeat(term_scores, counts) * self.leaf_repeats[leaves]
        )
        return self.graph.evaluate(accumulators)


@dataclass(frozen=True)
class _CorpusStats:
    """Corpus statistics: the non-empty document count, total token count and IDF weight of each query term."""

    documents: int
    length: int
    weights: np.ndarray

    def term_scores(
        self, postings: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document index, term id and BM25 score of every posting."""
        # Use Python ints, since document length times document count can overflow 64 bits.
        relative_lengths = [
            _LENGTH_PERCENT * length * self.documents // self.length
            for length in postings["length"].to_pylist()
        ]
        length_norms = _SATURATION * (
            100 - _LENGTH_PERCENT + np.array(relative_lengths, np.int64)
        )
        doc_indices = np.repeat(
            np.arange(len(postings)), postings["terms"].value_lengths().to_numpy()
        )
        terms, term_freqs = (
            postings[name].flatten().to_numpy().astype(np.int64)
            for name in ("terms", "counts")
        )
        return (
            doc_indices,
            terms,
            self.weights[terms]
            * (10**9 * term_freqs // (1000 * term_freqs + length_norms[doc_indices])),
        )


def _postings(docs: DataFrame, vocabulary: Callable[[], pa.Array]) -> DataFrame:
    """Return each document's ``length``, the ids of its in-vocabulary ``terms``, and their ``counts``."""

    def extract_postings(
        chunks: Iterator[tuple[Texts, pa.RecordBatch]],
    ) -> Iterator[Columns]:
        query_terms = vocabulary()
        for texts, batch in chunks:
            words = _tokenize(texts)
            term_ids = (
                pc.index_in(words.vocabulary, query_terms)
                .fill_null(-1)
                .to_numpy()[words.ids]
            )
            offsets, terms, term_freqs = _count_term_frequencies(
                words.owners[term_ids >= 0], term_ids[term_ids >= 0], len(texts)
            )
            yield {
                "doc_id": batch["doc_id"],
                "length": words.counts,
                "terms": pa.ListArray.from_arrays(offsets, terms),
                "counts": pa.ListArray.from_arrays(offsets, term_freqs),
            }

    return map_texts(
        docs,
        "doc_id bigint, length bigint, terms array<int>, counts array<int>",
        extract_postings,
        "doc_id",
    )


def _compute_corpus_stats(postings: DataFrame, terms: int) -> _CorpusStats:
    totals = collect_aggregates(
        postings, documents=count_if(col("length") > 0), length=F.sum("length")
    )
    doc_counts = (
        postings.select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_freqs = np.bincount(
        doc_counts["term"].to_numpy(), doc_counts["count"].to_numpy(), terms
    )
    idf_weights = np.floor(
        1000 * np.log((2 * totals.documents + 2) / (2 * doc_freqs + 1))
    )
    return _CorpusStats(totals.documents, totals.length, idf_weights.astype(np.int64))


class _TopKResults:
    """The running top ``k`` documents per query, stored as rows of query indices, document ids and scores."""

    def __init__(self, num_queries: int, k: int):
        self._k = k
        self._entry_scores = np.ones(num_queries, np.int64)
        self.rows = np.empty((3, 0), np.int64)

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        query_indices, doc_indices = np.nonzero(scores >= self._entry_scores[:, None])
        rows = np.hstack(
            [
                self.rows,
                [
                    query_indices,
                    doc_ids[doc_indices],
                    scores[query_indices, doc_indices],
                ],
            ]
        )
        query_indices, _, sorted_scores = rows = rows[
            :, np.lexsort((rows[1], -rows[2], rows[0]))
        ]
        ranks = (
            np.arange(len(query_indices))
            - np.searchsorted(query_indices, query_indices)
            + 1
        )
        self._entry_scores[query_indices[ranks == self._k]] = sorted_scores[
            ranks == self._k
        ]
        self.rows = rows[:, ranks <= self._k]


def _ranking(
    postings: DataFrame, block: Callable[[], tuple[_Block, _CorpusStats]], k: int
) -> DataFrame:
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, stats = block()
        top_k = _TopKResults(len(queries.item_ids), k)
        batch_size = max(1, _ACCUMULATOR_CELLS // queries.graph.nodes)
        for rows in (
            batch[i : i + batch_size]
            for batch in batches
            for i in range(0, len(batch), batch_size)
        ):
            top_k.offer(
                rows["doc_id"].to_numpy(),
                queries.scores(*stats.term_scores(rows), len(rows)),
            )
        query_indices, doc_ids, scores = top_k.rows
        yield pa.record_batch(
            {
                "item_id": queries.item_ids[query_indices],
                "doc_id": doc_ids,
                "score": scores,
            }
        )

    local_top_k = postings.where(size("terms") > 0).mapInArrow(
        score_partition, "item_id bigint, doc_id bigint, score bigint"
    )
    ranked = get_top_k_per_group(local_top_k, ["item_id"], [desc("score"), "doc_id"], k)
    return ranked.select("item_id", col("position").alias("rank"), "doc_id", "score")


@contextmanager
def _broadcast[T](spark: SparkSession, content: T) -> Iterator[Callable[[], T]]:
    """Broadcast ``content`` and yield a loader for tasks to call. Its classes are pickled by value, like task code."""
    broadcast_var = spark.sparkContext.broadcast(cloudpickle.dumps(content))
    try:
        yield lambda: cloudpickle.loads(broadcast_var.value)
    finally:
        broadcast_var.destroy()


def _run_search_pass(docs: DataFrame, queries: DataFrame, k: int, path: str) -> None:
    """Scan the corpus once and append the rankings for each block of ``queries`` to the table at ``path``."""
    spark = docs.sparkSession
    terms = queries.select(explode("terms").alias("term")).distinct().toArrow()
    vocabulary = terms["term"].cast(pa.large_binary()).combine_chunks()
    with (
        _broadcast(spark, vocabulary) as load_vocabulary,
        scratch_table(_postings(docs, load_vocabulary)) as postings,
    ):
        stats = _compute_corpus_stats(postings, len(vocabulary))
        for block_id in collect_aggregates(
            queries, numbers=collect_set("block")
        ).numbers:
            block = _Block.of(
                queries.where(col("block") == block_id).toArrow(), vocabulary
            )
            with _broadcast(spark, (block, stats)) as load_block:
                _ranking(postings, load_block, k).write.parquet(path, mode="append")


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 20,
    block_terms: int = 1 << 16,
    sweep_bytes: int = 64 << 20,
) -> DataFrame:
    """Return the top ``k`` documents per query, as ``item_id``, 1-based ``rank``, ``doc_id`` and ``score``.

    ``queries`` has ``item_id`` and ``text`` columns, and every occurrence of a query term counts. Ties are
    broken by ascending ``doc_id``. Zero scores are omitted, so a null, empty or unmatched query returns
    no rows. Texts are never truncated. In both inputs, rows with a null id are dropped, rows are
    deduplicated by id, and other columns are ignored. If either input is empty, the result is empty.

    The corpus is scanned once per ``sweep_bytes`` of query terms (about two million terms by default), and
    one graph is mined per ``block_terms`` terms. Either limit may be exceeded by one query, and neither
    affects the result. Only one sweep's vocabulary and one graph are broadcast at a time.
    """
    if min(k, block_terms, sweep_bytes) < 1:
        raise ValueError("k, block_terms and sweep_bytes must be at least 1")
    spark = docs.sparkSession
    path = scratch_path(docs.sparkSession, "rankings")
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    with scratch_table(
        _build_query_blocks(queries, block_terms, sweep_bytes)
    ) as blocks:
        sweep_ids = collect_aggregates(blocks, numbers=collect_set("sweep")).numbers
        for sweep_id in sweep_ids:
            _run_search_pass(docs, blocks.where(col("sweep") == sweep_id), k, path)
    return (
        spark.read.schema(_RANKING_SCHEMA).parquet(path)
        if sweep_ids
        else empty_table(spark, _RANKING_SCHEMA)
    )


def query_lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item."""
    return search(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
