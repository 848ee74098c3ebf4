import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyline.llm import packing
from tallyline.llm.corpus import read_corpus
from tallyline.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    assign_to_sequences,
    plan_packing,
    query_packing,
)
from tallyline.llm.vocabularies import read_vocabulary
from tests.helpers import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_vocabulary(packing.WORD_TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def count_tokens_per_sequence(slots, max_length: int) -> dict[int, int]:
    """Count tokens per sequence from (sequence_id, offset, size) slots, asserting no gaps or overflow."""
    token_counts = Counter()
    for sequence_id, offset, size in sorted(slots):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += size
    assert max(token_counts.values()) <= max_length and sorted(token_counts) == list(
        range(len(token_counts))
    )
    return token_counts


@pytest.mark.parametrize("seed", range(5))
def test_packing_plan_assigns_slot_to_every_rank(seed):
    rng = random.Random(seed)
    sizes = sorted(
        (min(64, 1 + int(rng.expovariate(1 / 14))) for _ in range(3000)), reverse=True
    )
    slots = []
    for run in plan_packing(Counter(sizes), 64):
        assert run.first_rank == len(slots)
        for i, size in enumerate(sizes[run.first_rank : run.first_rank + run.pieces]):
            sequence_index, slot_index = divmod(i, run.per_sequence)
            slots.append(
                (
                    run.first_sequence + sequence_index,
                    run.first_offset + slot_index * size,
                    size,
                )
            )
    assert len(slots) == len(sizes) and sum(sizes) > 0.99 * 64 * len(
        count_tokens_per_sequence(slots, 64)
    )


def test_assignments_match_sequential_worst_fit_decreasing(spark):
    rng = random.Random(8)
    sizes = [min(64, 1 + int(rng.expovariate(1 / 20))) for _ in range(1500)]
    token_counts, expected = [], []
    for size in sorted(sizes, reverse=True):
        if not token_counts or min(token_counts) + size > 64:
            token_counts.append(0)
        expected.append((size, min(token_counts)))
        token_counts[token_counts.index(min(token_counts))] += size
    rows = [(doc_id, 0, size) for doc_id, size in enumerate(sizes)]
    chunks_df = spark.createDataFrame(rows, "doc_id long, start long, length long")
    slots = collect_rows(
        assign_to_sequences(chunks_df, 64), "sequence_id", "offset", "length"
    )
    assert sorted((size, offset) for _, offset, size in slots) == sorted(expected)
    assert sorted(count_tokens_per_sequence(slots, 64).values()) == sorted(token_counts)


def test_packing_plan_stays_small_for_large_counts():
    runs = plan_packing({100: 10**12, 4096: 10**9, 7: 3})
    assert len(runs) < 10 and runs[1].per_sequence == 40


def test_query_packs_all_tokens_on_sample_data(spark, sample_dir, ids_of):
    token_ids_by_doc = {
        doc_id: ids_of(text)
        for doc_id, text in collect_by_id(
            read_corpus(spark, sample_dir), "text"
        ).items()
    }
    chunks = query_packing(spark, sample_dir).orderBy("doc_id", "start").collect()
    packed_counts = Counter()
    for chunk in chunks:
        token_ids = token_ids_by_doc[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (
            packed_counts[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            np.array(token_ids[chunk.start :][: chunk.length], "<u4").tobytes()
        )
        packed_counts[chunk.doc_id] += chunk.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    token_counts = count_tokens_per_sequence(
        [(chunk.sequence_id, chunk.offset, chunk.length) for chunk in chunks], 4096
    )
    assert sum(token_counts.values()) > 0.99 * 4096 * len(token_counts)


def test_edge_case_rows_round_trip_through_packed_sequences(
    spark, as_if_large, ids_of, monkeypatch
):
    monkeypatch.setattr(packing, "_REMEMBERED_WORDS", 5)
    texts = [*EDGE_CASE_TEXTS, "ÀÿßΣΑΣ, 'S x's?! ...a ;", *[prose(7, 20)] * 40]
    docs = with_conflicting_columns(
        with_duplicate_and_null_ids(documents(spark, texts)), "ids", "length"
    )
    assignments_df = assign_to_sequences(
        with_conflicting_columns(
            tokenize_and_split(docs, length=500), "offset", "rank"
        ),
        500,
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(assignments_df, 500, pad_id=7).collect()
    }
    reconstructed = defaultdict(list)
    for chunk in assignments_df.orderBy("doc_id", "start").collect():
        token_ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")
        reconstructed[chunk.doc_id] += token_ids[
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
    assert reconstructed == dict(enumerate(map(ids_of, texts)))
    for row in sequences.values():
        padding = [] if row.tokens.bit_count() == 1 else [7] * (500 - row.tokens)
        assert np.frombuffer(row.ids, "<u4")[row.tokens :].tolist() == padding


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        packing._WordEncoder(read_vocabulary("byte_bpe_50k.json"))


def test_handles_empty_input(spark):
    assert assemble_sequences(
        assign_to_sequences(tokenize_and_split(documents(spark, [])))
    ).isEmpty()
