"""Pack documents into fixed-length training sequences with little padding.

Shortest-pack-first histogram packing (Krell et al., "Efficient sequence packing without
cross-contamination", 2021) plans from a histogram of chunk lengths, so the plan's size depends on
the sequence length rather than the corpus size. Chunks are then assigned to slots by rank.
"""

import heapq
import string
import struct
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    explode,
    expr,
    lit,
    rpad,
    sequence,
    sort_array,
    when,
)
from tokenizers import Tokenizer

from tallyline.llm.corpus import deduplicate_by_id, read_corpus, stored
from tallyline.llm.texts import (
    Columns,
    Texts,
    Words,
    to_binary_array,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
)
from tallyline.llm.vocabularies import read_vocabulary
from tallyline.operators.ordered import add_global_row_number

SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 2
WORD_TOKENIZER = "word_bpe_49k.json"

_TOKEN_ID_DTYPE = np.dtype("<u4")
# Number of words and word parts whose token ids are cached per task.
_REMEMBERED_WORDS = 800_000
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = ".,;:!?"
# Bucket size, in ranks, for the range join between chunks and the plan's runs.
_RANKS_PER_BLOCK = 64


class _WordEncoder:
    """Encode individual words as byte-packed token ids, with caching.

    Normalisation and pre-tokenization dominate a tokenizer's run time. For a plain word (Latin
    letters plus optional trailing punctuation) both can be precomputed per character, so its parts
    go straight to the model. This fast path is disabled if it differs from the full tokenizer on
    any probe word.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        self._model = tokenizer.model
        self._remembered: dict[bytes | str, bytes] = {}
        if self._in_full("a\n\nb  c\t") != self._in_full("a b c"):
            raise ValueError("the tokenizer must discard white space")
        self._spelling = {
            ord(char): self._spelled(char) for char in _LETTERS + _PUNCTUATION
        }
        probe_words = [
            _LETTERS + _PUNCTUATION,
            *(f"Word{char}" for char in _LETTERS + _PUNCTUATION),
        ]
        self._has_shortcut = all(
            self._plain(word) == self._in_full(word) for word in probe_words
        )

    def _spelled(self, character: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = normalizer.normalize_str(character) if normalizer else character
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(normalized))
            if pre_tokenizer
            else normalized
        )

    def _in_full(self, word: str) -> bytes:
        ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _part(self, part: str) -> bytes:
        """Encode a word part, cached by its normalised form so ``Word`` and ``word,`` share an entry."""
        normalized = part.translate(self._spelling)
        ids = self._remembered.get(normalized)
        if ids is None:
            tokens = [token.id for token in self._model.tokenize(normalized)]
            ids = self._remembered[normalized] = struct.pack(
                f"<{len(tokens)}I", *tokens
            )
        return ids

    def _plain(self, word: str) -> bytes | None:
        letters = word.rstrip(_PUNCTUATION)
        if letters.strip(_LETTERS):
            return None
        return (
            self._part(word)
            if letters == word
            else self._part(letters) + self._part(word[len(letters) :])
        )

    def _new(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        ids = self._remembered[word] = (
            self._has_shortcut and self._plain(text) or self._in_full(text)
        )
        return ids

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Encode each word. A full cache evicts its newest entries, since common words are seen first."""
        while len(self._remembered) > _REMEMBERED_WORDS:
            self._remembered.popitem()
        get_cached = self._remembered.get
        return [get_cached(word) or self._new(word) for word in words]


def _split_token_ids(
    words: Words, encoded_words: list[bytes], length: int, eos_id: int
) -> tuple[np.ndarray, Columns]:
    """Split each text's token ids into chunks, returning each chunk's text index and the chunk columns."""
    token_table = np.frombuffer(b"".join(encoded_words), _TOKEN_ID_DTYPE)
    tokens_per_word = (
        np.fromiter(map(len, encoded_words), np.int64, len(encoded_words))
        // _TOKEN_ID_DTYPE.itemsize
    )
    ids = token_table[
        concat_ranges(
            lengths_to_offsets(tokens_per_word)[words.ids], tokens_per_word[words.ids]
        )
    ]
    doc_offsets = lengths_to_offsets(tokens_per_word[words.ids])[words.offsets]
    ids = np.insert(ids, doc_offsets[1:], eos_id)

    doc_tokens = np.diff(doc_offsets) + 1
    chunk_counts = -(-doc_tokens // length)
    doc_indices = np.repeat(np.arange(len(doc_tokens)), chunk_counts)
    starts = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * length
    lengths = np.minimum(doc_tokens[doc_indices] - starts, length)
    packed_ids = to_binary_array(
        ids.view(np.uint8), lengths_to_offsets(lengths) * _TOKEN_ID_DTYPE.itemsize
    ).cast(pa.binary())
    return doc_indices, {
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_tokens[doc_indices],
        "ids": packed_ids,
    }


def tokenize_and_split(
    docs: DataFrame,
    tokenizer: str = WORD_TOKENIZER,
    length: int = SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it into chunks every ``length`` tokens.

    Each chunk has ``doc_id``, ``start``, ``length``, ``doc_tokens`` and its ``ids`` as little-endian
    32-bit integers. A null or empty text yields one chunk containing only ``eos_id``. Rows with a
    null ``doc_id`` are dropped, the rest are deduplicated by it, and other columns are ignored.

    ``tokenizer`` is a file for the ``tokenizers`` library. It must discard whitespace, so that a
    word's token ids are independent of its position and it can be encoded once per task.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        read_vocabulary(tokenizer)
    )

    def tokenize_batches(
        batches: Iterator[tuple[Texts, pa.RecordBatch]],
    ) -> Iterator[Columns]:
        encoder = _WordEncoder(tokenizer_broadcast.value)
        for texts, batch in batches:
            words = Words(texts)
            doc_indices, chunks = _split_token_ids(
                words,
                encoder.encode(
                    words.vocabulary.to_numpy(zero_copy_only=False).tolist()
                ),
                length,
                eos_id,
            )
            yield {"doc_id": batch["doc_id"].take(doc_indices), **chunks}

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return map_texts(
        deduplicate_by_id(docs.select("doc_id", "text")),
        schema,
        tokenize_batches,
        "doc_id",
    )


class PackingRun(NamedTuple):
    """Consecutive equal-length chunks assigned to consecutive sequences, ``per_sequence`` to each."""

    first_rank: int
    pieces: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def plan_packing(
    histogram: Mapping[int, int], length: int = SEQUENCE_LENGTH
) -> list[PackingRun]:
    """Build a packing plan from a chunk length histogram, ranking chunks from 0 by descending length.

    Chunks of each length go into the currently shortest sequences, or into new ones if none has room.
    Sequences with the same pattern of lengths are consecutive and tracked as one entry. Each chunk
    length adds at most three entries, so the plan's size is bounded by ``length`` alone.
    """
    if any(not 0 < size <= length for size in histogram):
        raise ValueError(f"pieces must have 1 to {length} ids")
    runs: list[PackingRun] = []
    pattern_heap: list[tuple[int, int, int]] = []
    rank = next_sequence = 0
    for size, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if pattern_heap and pattern_heap[0][0] + size <= length:
                used_tokens, first_sequence, available = heapq.heappop(pattern_heap)
                per_sequence = 1
                num_sequences = min(available, remaining)
                if num_sequences < available:
                    heapq.heappush(
                        pattern_heap,
                        (
                            used_tokens,
                            first_sequence + num_sequences,
                            available - num_sequences,
                        ),
                    )
            else:
                per_sequence = min(length // size, remaining)
                used_tokens = 0
                first_sequence = next_sequence
                num_sequences = remaining // per_sequence
                next_sequence += num_sequences
            heapq.heappush(
                pattern_heap,
                (used_tokens + per_sequence * size, first_sequence, num_sequences),
            )
            runs.append(
                PackingRun(
                    rank,
                    per_sequence * num_sequences,
                    per_sequence,
                    first_sequence,
                    used_tokens,
                )
            )
            rank += per_sequence * num_sequences
            remaining -= per_sequence * num_sequences
    return runs


def assign_to_sequences(chunks: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add each chunk's ``sequence_id`` and ``offset`` within that sequence, preserving other columns.

    Chunks of equal length are ranked by ``doc_id`` and ``start``, so the result is deterministic.
    Ranking uses a range-partitioned sort, which spreads a very common length over many tasks.
    """
    chunks = chunks.drop("sequence_id", "offset")
    chunks = stored(
        chunks.select("doc_id", "start", "length", F.struct("*").alias("piece")),
        "pieces",
    )
    runs = plan_packing(dict(chunks.groupBy("length").count().collect()), length)
    runs_table = pa.table(
        dict(
            zip(
                PackingRun._fields,
                np.array(runs, np.int64).reshape(-1, len(PackingRun._fields)).T,
            )
        )
    )
    blocks = sequence(
        expr(f"first_rank div {_RANKS_PER_BLOCK}"),
        expr(f"(first_rank + pieces - 1) div {_RANKS_PER_BLOCK}"),
    )
    runs_by_block = chunks.sparkSession.createDataFrame(runs_table).withColumn(
        "block", explode(blocks)
    )
    ranked = add_global_row_number(
        chunks, [desc("length"), "doc_id", "start"]
    ).withColumns(
        {
            "rank": col("position") - 1,
            "block": expr(f"(position - 1) div {_RANKS_PER_BLOCK}"),
        }
    )
    # Force a sort-merge join: the planner cannot see that the exploded runs grow with the corpus,
    # and would broadcast them.
    joined = ranked.join(runs_by_block.hint("merge"), "block").withColumn(
        "place", expr("rank - first_rank")
    )
    return joined.where(expr("place >= 0 AND place < pieces")).select(
        "piece.*",
        expr("first_sequence + place div per_sequence").alias("sequence_id"),
        expr("first_offset + place % per_sequence * length").alias("offset"),
    )


def assemble_sequences(
    assigned_chunks: DataFrame, length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``ids``, token count (``tokens``) and chunk ``offsets``.

    A sequence is padded to ``length`` unless its token count is a power of two.
    """
    parts = sort_array(collect_list(F.struct("offset", "ids")))
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("tokens")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    padded = rpad(
        ids,
        length * _TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        when(bit_count("tokens") == 1, ids).otherwise(padded).alias("ids"),
        "tokens",
        col("parts.offset").alias("offsets"),
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer: str = WORD_TOKENIZER
) -> DataFrame:
    """Return the sequence assignment of every chunk, with a checksum in place of its token ids."""
    chunks = tokenize_and_split(docs, tokenizer).select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return assign_to_sequences(chunks)


def query_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest for packing all documents into 4096-token sequences."""
    return build_packing_manifest(read_corpus(spark, data_dir))
