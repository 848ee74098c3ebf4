import struct
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import col, collect_list, lit, sort_array

from tallyline.llm.corpus import read_corpus
from tallyline.llm.sharding import (
    assign_shards,
    query_sharding,
    record_size,
    write_shards,
)
from tests.helpers import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)


def seeded_hash(seed: int, data: bytes | None) -> int:
    """Compute Spark's ``xxhash64(seed, value)`` as an unsigned integer."""
    seed_hash = xxhash.xxh64_intdigest(struct.pack("<i", seed), 42)
    return seed_hash if data is None else xxhash.xxh64_intdigest(data, seed_hash)


def reference_shard_assignments(
    sources: dict[int, str | None], n_shards: int, seed: int = 0
) -> dict[int, tuple[int, int]]:
    """Shuffle documents, interleave sources and split the result into shards in pure Python."""
    docs_by_source, sort_keys = defaultdict(list), []
    for doc_id, source in sources.items():
        docs_by_source[source].append(
            (seeded_hash(seed, struct.pack("<q", doc_id)) ^ 1 << 63, doc_id)
        )
    for source, source_docs in docs_by_source.items():
        offset = (
            seeded_hash(seed, source if source is None else source.encode()) >> 12
        ) / 2**52
        sort_keys += [
            ((rank - offset) / len(source_docs), *doc)
            for rank, doc in enumerate(sorted(source_docs), 1)
        ]
    assignments, shard_sizes = {}, Counter()
    for position, (_, _, doc_id) in enumerate(sorted(sort_keys)):
        shard = position * n_shards // len(sort_keys)
        assignments[doc_id] = (shard, shard_sizes[shard])
        shard_sizes[shard] += 1
    return assignments


def corpus(spark, sources: list[str | None]):
    rows = [
        (doc_id, "x" * (doc_id * 37 % 200), source)
        for doc_id, source in enumerate(sources)
    ]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string")


SOURCES = (
    ["web"] * 700
    + ["books"] * 205
    + [None] * 60
    + [""] * 9
    + [f"site{i}" for i in range(140)]
)


@pytest.mark.parametrize("seed", [0, 5])
def test_shards_are_stratified_by_source_and_match_reference(spark, as_if_large, seed):
    assignments = collect_by_id(
        assign_shards(corpus(spark, SOURCES).repartition(3 + seed), 7, seed=seed),
        "shard",
        "slot",
    )
    assert (
        assignments
        == reference_shard_assignments(dict(enumerate(SOURCES)), 7, seed)
        != reference_shard_assignments(dict(enumerate(SOURCES)), 7, seed + 1)
    )
    shard_sizes = Counter(shard for shard, _ in assignments.values())
    assert set(shard_sizes.values()) == {159, 160}
    source_counts = Counter(
        (shard, str(SOURCES[doc_id])[:4]) for doc_id, (shard, _) in assignments.items()
    )
    assert all(
        abs(source_counts[shard, "web"] - 100) <= 8
        and 8 <= source_counts[shard, "site"] <= 32
        for shard in range(7)
    )


def test_size_weighted_shards_balance_bytes_per_source(spark):
    extra_columns = {"size": record_size(), "source": col("source")}
    assignments_df = assign_shards(
        corpus(spark, SOURCES[:905]), 5, weight=record_size(), details=extra_columns
    )
    for group_keys, tolerance in ((["shard"], 208), (["shard", "source"], 2 * 208)):
        sizes_by_source = defaultdict(list)
        for _, *source, size in collect_rows(
            assignments_df.groupBy(*group_keys).sum("size")
        ):
            sizes_by_source[tuple(source)].append(size)
        assert all(
            len(sizes) == 5 and abs(size - sum(sizes) / 5) <= tolerance
            for sizes in sizes_by_source.values()
            for size in sizes
        )
    slots_by_shard = collect_rows(
        assignments_df.groupBy("shard").agg(sort_array(collect_list("slot")))
    )
    assert all(slots == list(range(len(slots))) for _, slots in slots_by_shard)


def test_write_shards_round_trips_edge_case_rows_in_order(spark, tmp_path):
    docs = with_duplicate_and_null_ids(documents(spark, EDGE_CASE_TEXTS)).withColumn(
        "source", lit(None).cast("string")
    )
    docs = with_conflicting_columns(docs, "shard", "slot", "weight", "position")
    assignments_df = assign_shards(docs, 2)
    expected = reference_shard_assignments(
        dict.fromkeys(range(len(EDGE_CASE_TEXTS))), 2
    )
    assert collect_by_id(assignments_df, "shard", "slot") == expected
    write_shards(docs, assignments_df, str(tmp_path / "shards"), part_rows=4)
    files = sorted((tmp_path / "shards").glob("shard=*/part=*/*.parquet"))
    texts = [
        text
        for file in files
        for text in pq.read_table(file, partitioning=None)["text"].to_pylist()
    ]
    assert len(files) == 4 and texts == [
        EDGE_CASE_TEXTS[doc_id] for doc_id in sorted(expected, key=expected.get)
    ]


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    docs = collect_by_id(read_corpus(spark, sample_dir), "text", "source")
    assignments = reference_shard_assignments(
        {doc_id: source for doc_id, (_, source) in docs.items()}, 24
    )
    encoded_texts = {
        doc_id: (text or "").encode() for doc_id, (text, _) in docs.items()
    }
    expected = {
        doc_id: (len(text) + 8, zlib.crc32(text), "rows", *assignments[doc_id], None)
        for doc_id, text in encoded_texts.items()
    }
    result = query_sharding(spark, sample_dir)
    assert collect_by_id(result, *result.columns[1:]) == expected


def test_handles_fewer_documents_than_shards_and_empty_input(spark):
    assert collect_by_id(
        assign_shards(corpus(spark, ["a", "b"]), 4), "shard", "slot"
    ) == reference_shard_assignments({0: "a", 1: "b"}, 4)
    assert assign_shards(corpus(spark, []), 4).isEmpty()
