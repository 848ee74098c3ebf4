"""Token counts per field or section, computed by tokenizing the whole document once.

Tokenizing sections separately gives different tokens than a model sees, because tokens can span
section boundaries. Instead, each token's character span is joined to the section spans, and an
attribution rule assigns every token to exactly one section.
"""

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    count_if,
    length,
    lit,
    make_valid_utf8,
    split,
    struct,
    transform,
    when,
)

from tallyline.llm.corpus import read_corpus
from tallyline.llm.texts import (
    Columns,
    Texts,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
)
from tallyline.llm.vocabularies import read_vocabulary

BYTE_TOKENIZER = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for that vocabulary, applied before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each rule picks the character in a token's span ``[start, end)`` that determines its section.
ATTRIBUTION_RULES: dict[str, Callable[[np.ndarray, np.ndarray], np.ndarray]] = {
    "first": lambda starts, ends: starts,
    "middle": lambda starts, ends: (starts + ends) // 2,
    "last": lambda starts, ends: ends - 1,
}

_TOKEN_COUNT_SCHEMA = (
    "doc_id bigint, section_no int, name string, start bigint, n_chars bigint, n_tokens bigint, "
    "n_crossing_tokens bigint, doc_tokens bigint"
)


def _section_struct(name: Column, text: Column) -> Column:
    return struct(name.alias("name"), text.alias("text"))


def fields(**columns: Column | str) -> Column:
    """Build one section per column, in the given order. Pass separators as literal columns."""
    return array(
        *(
            _section_struct(lit(name), concat(column))
            for name, column in columns.items()
        )
    )


def split_paragraphs(text: Column | str = "text") -> Column:
    """Split text into one section per line, keeping newlines. The first is ``lead`` and the rest are ``body``."""
    lines = split(text, r"(?<=\n)(?!\z)")
    return transform(
        lines,
        lambda line, index: _section_struct(
            when(index == 0, "lead").otherwise("body"), line
        ),
    )


class _Encoder:
    def __init__(self, vocabulary: str, pattern: str):
        pairs = map(str.split, vocabulary.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._pattern, self._ranks = pattern, ranks
        self._whole = self._encoding(pattern)
        self._sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._sizes[list(ranks.values())] = list(map(len, ranks))

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "corpus", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    def token_sizes(self, text: str) -> np.ndarray:
        """Tokenize ``text`` and return the byte length of each token."""
        try:
            return self._sizes[self._whole.encode_to_numpy(text, disallowed_special=())]
        except ValueError:
            # tiktoken's pre-tokenizer overflows its stack on about a million consecutive spaces.
            fallback = self._encoding("(?s).+")
            pieces = regex.findall(self._pattern, text)
            return self._sizes[
                [token for piece in pieces for token in fallback.encode_ordinary(piece)]
            ]


def _attribute_chunk_tokens(
    encoder: _Encoder, batch: pa.RecordBatch, rule: str
) -> Columns:
    """Count tokens per section. Both cover the chunk contiguously and in order, so a binary search joins them."""
    texts = batch["text"].to_pylist()
    token_sizes = [encoder.token_sizes(text.decode()) for text in texts]
    is_char_start = np.frombuffer(b"".join(texts), np.uint8) & 0xC0 != 0x80
    cumulative_chars = np.cumsum(is_char_start)
    token_offsets = lengths_to_offsets(np.concatenate(token_sizes))
    starts = cumulative_chars[token_offsets[:-1]] - 1
    ends = cumulative_chars[token_offsets[1:] - 1]

    lengths = batch["lengths"].flatten().to_numpy()
    section_counts = pc.list_value_length(batch["lengths"]).to_numpy()
    section_offsets = lengths_to_offsets(lengths)
    doc_indices = np.repeat(np.arange(len(texts)), section_counts)

    def find_sections(char_offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(section_offsets, char_offsets, side="right") - 1

    assigned_sections = find_sections(ATTRIBUTION_RULES[rule](starts, ends))
    crosses_boundary = find_sections(starts) != find_sections(ends - 1)
    return {
        "doc_id": batch["doc_id"].take(doc_indices),
        "section_no": concat_ranges(np.zeros_like(section_counts), section_counts),
        "name": batch["names"].flatten(),
        "start": section_offsets[:-1]
        - section_offsets[lengths_to_offsets(section_counts)[doc_indices]],
        "n_chars": lengths,
        "n_tokens": np.bincount(assigned_sections, minlength=len(lengths)),
        "n_crossing_tokens": np.bincount(
            assigned_sections[crosses_boundary], minlength=len(lengths)
        ),
        "doc_tokens": np.array(list(map(len, token_sizes)))[doc_indices],
    }


def attribute_tokens(
    docs: DataFrame,
    sections: Column,
    rule: str = "last",
    tokenizer: str = BYTE_TOKENIZER,
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Return one row per document section, with the ``n_tokens`` that ``rule`` attributes to it.

    ``sections`` is an array of ``name`` and ``text`` structs, as built by :func:`fields` or
    :func:`split_paragraphs`, and the document is the concatenation of their texts. The counts sum to
    ``doc_tokens``, and ``n_crossing_tokens`` counts the tokens that extend into another section. The
    default rule attributes a token such as `` word`` to the section containing the word rather than
    the leading space. ``tokenizer`` is the path to a BPE rank file.

    Null section text is treated as empty. A document with null or empty ``sections`` gets one empty,
    unnamed section. Each row is counted independently regardless of its id, and columns that
    ``sections`` does not use are ignored. No shuffle is required.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {', '.join(ATTRIBUTION_RULES)}")
    vocabulary_broadcast = docs.sparkSession.sparkContext.broadcast(
        read_vocabulary(tokenizer)
    )

    def count_tokens(
        chunks: Iterator[tuple[Texts, pa.RecordBatch]],
    ) -> Iterator[Columns]:
        encoder = _Encoder(vocabulary_broadcast.value, pattern)
        return (_attribute_chunk_tokens(encoder, batch, rule) for _, batch in chunks)

    placeholder = array(_section_struct(lit(None).cast("string"), lit("")))
    parts = docs.select("doc_id", sections.alias("parts"))
    parts = parts.withColumn(
        "parts", when(array_size("parts") > 0, col("parts")).otherwise(placeholder)
    )
    texts = transform(
        "parts", lambda part: make_valid_utf8(coalesce(part["text"], lit("")))
    )
    parts = parts.select(
        "doc_id", col("parts.name").alias("names"), texts.alias("texts")
    )
    lengths = transform("texts", lambda text: length(text)).alias("lengths")
    concatenated = parts.withColumn("text", array_join("texts", ""))
    return map_texts(
        concatenated, _TOKEN_COUNT_SCHEMA, count_tokens, "doc_id", "names", lengths
    )


def count_tokens_by_role(
    turns: DataFrame, separator: str = ": ", end: str = "\n", rule: str = "last"
) -> DataFrame:
    """Aggregate ``n_turns``, ``text_tokens`` and ``template_tokens`` by ``conv_id`` and ``role``.

    Each turn is tokenized as the concatenation of its role, ``separator``, text and ``end``, so an
    assistant's ``text_tokens`` are the tokens a loss mask keeps. ``n_crossing_tokens`` counts tokens that
    span a boundary between those four parts, such as the first word with its leading space. ``rule``
    determines how they are attributed. ``longest_turn`` is measured in tokens.

    A null role or text is rendered as an empty string, and null ids and roles are valid grouping keys.
    Rows are not deduplicated, other columns are ignored, and empty input gives an empty result. Only
    partial aggregates are shuffled, so a conversation may have any number of turns.
    """
    role = col("role")
    parts = {
        "role": role,
        "separator": lit(separator),
        "text": col("text"),
        "end": lit(end),
    }
    sections = array(*(_section_struct(role, part) for part in parts.values()))
    counts = attribute_tokens(
        turns.select(col("conv_id").alias("doc_id"), "role", "text"), sections, rule
    )
    is_text = col("section_no") == list(parts).index("text")
    return counts.groupBy(
        col("doc_id").alias("conv_id"), col("name").alias("role")
    ).agg(
        count_if(is_text).alias("n_turns"),
        F.sum(when(is_text, col("n_tokens"))).alias("text_tokens"),
        F.sum(when(~is_text, col("n_tokens"))).alias("template_tokens"),
        F.sum("n_crossing_tokens").alias("n_crossing_tokens"),
        F.max("doc_tokens").alias("longest_turn"),
    )


def query_role_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return text and chat template token counts for each conversation and role."""
    return count_tokens_by_role(read_corpus(spark, data_dir, "conversations"))


def query_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return token counts for each paragraph of each document."""
    return attribute_tokens(read_corpus(spark, data_dir), split_paragraphs())
