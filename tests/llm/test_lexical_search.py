import math
import random
import re
from collections import Counter
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest

from tallyline.llm import lexical_search
from tallyline.llm.corpus import read_corpus
from tallyline.llm.lexical_search import query_lexical_search, search
from tallyline.llm.shared_terms import mine_shared_sets
from tests.comparison import assert_same_rows
from tests.helpers import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    ascii_lower,
    prose,
    make_documents_df,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)


def terms(text: str | None) -> Counter:
    return Counter(
        re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))
    )


def rankings(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    """Return the top-k BM25 results per query by scoring every query against every document."""
    docs = [
        (doc_id, counts, counts.total())
        for doc_id, text in docs
        if (counts := terms(text))
    ]
    total_length = sum(doc_length for _, _, doc_length in docs)
    doc_freqs = Counter(term for _, counts, _ in docs for term in counts)
    idf = {
        term: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freq + 1)))
        for term, doc_freq in doc_freqs.items()
    }
    rows = []
    for item_id, text in queries:
        query_terms, scores = list(terms(text).elements()), []
        for doc_id, tf, doc_length in docs:
            length_norm = 100 - 25 + 25 * doc_length * len(docs) // total_length
            score = sum(
                idf[term] * (10**9 * tf[term] // (1000 * tf[term] + 12 * length_norm))
                for term in query_terms
                if term in tf
            )
            scores.append((-score, doc_id))
        top_k = enumerate(sorted(scores)[:k], 1)
        rows += [
            (item_id, rank, doc_id, -score) for rank, (score, doc_id) in top_k if score
        ]
    return rows


@pytest.mark.parametrize("seed", range(5))
def test_shared_set_graph_preserves_query_terms_and_extracts_all_common_pairs(seed):
    rng = random.Random(seed)
    queries = [
        sorted({int(rng.paretovariate(0.5)) % 50 for _ in range(rng.randint(0, 30))})
        for _ in range(80)
    ]
    graph = mine_shared_sets(queries, 50)
    sums = graph.evaluate(np.eye(graph.nodes, 50, dtype=np.int64))
    assert sums.tolist() == [
        [int(leaf in query) for leaf in range(50)] for query in queries
    ]
    assert all(
        len(set(left) & set(right)) < 2
        for left, right in combinations(graph.queries, 2)
    )
    additions = sum(
        max(len(operands) - 1, 0) for operands in graph.shared + graph.queries
    )
    assert additions < 0.7 * sum(max(len(query) - 1, 0) for query in queries)


def test_shared_sets_can_be_nested():
    graph = mine_shared_sets([[0, 1, 2, 3, 4], [0, 1, 2, 3, 5], [0, 1, 6]], 7)
    assert (graph.shared, graph.queries) == (
        [[0, 1], [2, 3, 7]],
        [[4, 8], [5, 8], [6, 7]],
    )


def test_score_matches_hand_computed_value(spark):
    docs = documents(spark, ["Red fox, red.", "blue", None])
    result = search(docs, make_documents_df(spark, [(7, "red RED whale")], "item_id"))
    assert result.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    # idf = floor(1000 ln 2), and length_norm = 75 + 25 * 3 * 2 // 4.
    assert collect_rows(result) == [
        (7, 1, 0, 2 * 693 * (2 * 10**9 // (2000 + 12 * 112)))
    ]


def test_edge_cases_ties_and_multiple_blocks_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "_ACCUMULATOR_CELLS", 1000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed % 40, seed % 40, "ab") for seed in range(300)),
    ]
    queries = [(seed, prose(seed + 5, 12, "ab")) for seed in range(20)]
    queries += [
        (30, None),
        (31, " ?"),
        (32, "unheard"),
        (33, "ÉCOLE İ 中文 it's 123"),
        (34, queries[0][1]),
    ]
    queries_df = make_documents_df(
        spark, [*queries, queries[1], (None, "aaa")], "item_id"
    )
    docs = with_conflicting_columns(
        with_duplicate_and_null_ids(documents(spark, texts)),
        "score",
        "terms",
        "item_id",
    )
    result = search(
        docs,
        with_conflicting_columns(queries_df, "doc_id", "block"),
        k=5,
        block_terms=100,
    )
    assert_same_rows(collect_rows(result), rankings(list(enumerate(texts)), queries, 5))


@pytest.mark.parametrize(("sweep_bytes", "passes"), [(1 << 20, 1), (4000, 2)])
def test_query_blocks_share_corpus_scan_when_terms_fit_byte_limit(
    spark, monkeypatch, sweep_bytes, passes
):
    postings_spy = Mock(wraps=lexical_search._postings)
    ranking_spy = Mock(wraps=lexical_search._ranking)
    monkeypatch.setattr(lexical_search, "_postings", postings_spy)
    monkeypatch.setattr(lexical_search, "_ranking", ranking_spy)
    long_term = "é" * 2000
    texts = [long_term, *(prose(seed, 30) for seed in range(40))]
    queries = list(enumerate([texts[1], texts[2], long_term, texts[2], texts[3]]))
    result = search(
        documents(spark, texts),
        make_documents_df(spark, queries, "item_id"),
        3,
        30,
        sweep_bytes,
    )
    assert_same_rows(collect_rows(result), rankings(list(enumerate(texts)), queries, 3))
    assert postings_spy.call_count == passes < ranking_spy.call_count


def test_term_in_every_document_scores_zero(spark):
    docs = documents(spark, ["the"] * 600 + ["the end"])
    result = search(
        docs, make_documents_df(spark, [(0, "the"), (1, "the end")], "item_id")
    )
    assert collect_rows(result, "item_id", "doc_id") == [(1, 600)]


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    docs = read_corpus(spark, sample_dir)
    queries_df = read_corpus(spark, sample_dir, "benchmark")
    expected = rankings(
        collect_rows(docs, "doc_id", "text"), collect_rows(queries_df), 20
    )
    assert_same_rows(collect_rows(query_lexical_search(spark, sample_dir)), expected)


def test_handles_empty_input(spark):
    rows = [(0, "some words")]
    assert search(
        make_documents_df(spark, []), make_documents_df(spark, rows, "item_id")
    ).isEmpty()
    assert search(
        make_documents_df(spark, rows), make_documents_df(spark, [], "item_id")
    ).isEmpty()
