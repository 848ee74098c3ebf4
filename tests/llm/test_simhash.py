import random
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from tallyline.llm import simhash
from tallyline.llm.corpus import read_corpus
from tallyline.llm.simhash import (
    build_covering_masks,
    find_fingerprint_edges,
    deduplicate_by_simhash,
    query_simhash_components,
    find_simhash_components,
)
from tallyline.llm.texts import Texts
from tests.helpers import collect_rows, settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    split_lowercase_words,
    peak_memory,
    prose,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)

UINT64_MASK = (1 << 64) - 1


def fingerprint(text: str | None) -> int:
    words = split_lowercase_words(text)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    bits = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def reference_connected_components(nodes, edges) -> dict:
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def components(fingerprints: dict) -> dict:
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) & UINT64_MASK).bit_count() <= 3
    ]
    return reference_connected_components(fingerprints, edges)


@pytest.mark.parametrize("radius", [0, 1, 3])
def test_masks_cover_all_bit_differences_within_radius(radius):
    masks = build_covering_masks(radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    for bits in combinations(range(64), radius):
        diff_mask = sum(1 << bit for bit in bits)
        assert any(mask & diff_mask == 0 for mask in masks)


def test_blockwise_fingerprint_matches_full_text_fingerprint(monkeypatch):
    monkeypatch.setattr("tallyline.llm.texts.BLOCK_WORDS", 4)
    for text in [*EDGE_CASE_TEXTS[:9], *(prose(size, size) for size in range(3, 14))]:
        assert int(
            *simhash._compute_fingerprints(Texts.of(pa.array([text], pa.string())), 3)
        ) & UINT64_MASK == fingerprint(text)


def test_peak_memory_is_bounded_for_20_mb_text():
    word = "w" * 19 + " "
    texts = Texts.of(pa.array([word * 1_000_000]))
    with peak_memory() as peak:
        assert (
            int(*simhash._compute_fingerprints(texts, 3)) & UINT64_MASK
            == fingerprint(word * 3)
            and peak() < 120e6
        )


def test_splitting_oversized_buckets_preserves_components(spark):
    rng, values = random.Random(1), set()
    for centre in (0, -1, 1 << 40):
        for _ in range(120):
            values.add(
                centre
                ^ sum(
                    1 << bit for bit in rng.sample(range(0, 63, 3), rng.randint(1, 6))
                )
            )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "997"}):
        edges = collect_rows(find_fingerprint_edges(fingerprints_df, bucket_size=16))
    expected = components({value: value for value in values})
    assert (
        reference_connected_components(values, edges) == expected
        and 10 < len(set(expected.values())) < 300
    )


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    fingerprints = {
        doc_id: fingerprint(text)
        for doc_id, text in collect_by_id(
            read_corpus(spark, sample_dir), "text"
        ).items()
    }
    expected = {
        doc_id: (f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in components(fingerprints).items()
    }
    assert (
        collect_by_id(
            query_simhash_components(spark, sample_dir), "fingerprint", "component_id"
        )
        == expected
    )


def test_edge_case_rows_match_reference(spark, as_if_large):
    docs = with_conflicting_columns(
        with_duplicate_and_null_ids(documents(spark, EDGE_CASE_TEXTS)),
        "fingerprint",
        "component_id",
    )
    fingerprints = dict(enumerate(map(fingerprint, EDGE_CASE_TEXTS)))
    result = collect_by_id(find_simhash_components(docs), "fingerprint", "component_id")
    assert {
        doc_id: value & UINT64_MASK for doc_id, (value, _) in result.items()
    } == fingerprints
    assert {
        doc_id: component_id for doc_id, (_, component_id) in result.items()
    } == components(fingerprints)


def test_deduplication_keeps_one_document_per_component(spark):
    docs = with_conflicting_columns(
        with_duplicate_and_null_ids(
            documents(spark, ["a b c d", "A  b c\nd", None, "e f", ""])
        )
    )
    deduplicated_df = deduplicate_by_simhash(docs)
    assert deduplicated_df.columns == docs.columns and collect_by_id(
        deduplicated_df, "text"
    ) == {0: "a b c d", 2: None, 3: "e f"}


def test_empty_input_returns_no_rows(spark):
    assert find_simhash_components(documents(spark, [])).isEmpty()
