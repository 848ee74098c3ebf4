"""Executor-side helpers for processing Arrow text batches as NumPy arrays of bytes, words and lines."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, inline
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Texts are processed in chunks of about this size, so that task memory does not depend on
# partition size or Arrow batch size. A longer text gets its own chunk.
CHUNK_BYTES = 1 << 20
# Where possible, operators process such oversized texts in blocks of this many words.
BLOCK_WORDS = 1 << 17

SPACE, NEWLINE = ord(" "), ord("\n")

Columns = Mapping[str, np.ndarray | pa.Array | list]


def is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return data - np.uint8(ord(first)) <= np.uint8(ord(last) - ord(first))


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == SPACE) | is_between(data, "\t", "\r")


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data | (is_between(data, "A", "Z").view(np.uint8) * np.uint8(32))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lookup_indices(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    indices = np.searchsorted(sorted_keys, keys).clip(max=len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, indices, -1)


def factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dictionary-encode pairs of 32-bit values as zero-based ids in order of first appearance."""
    return pc.dictionary_encode(
        pa.array(left.astype(np.int64) << 32 | right)
    ).indices.to_numpy()


class Texts:
    """UTF-8 texts stored contiguously in ``data``, with a newline appended to each."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = data
        self.offsets = offsets

    @classmethod
    def of(cls, values: pa.Array) -> "Texts":
        """Build from binary values, treating nulls as empty texts."""
        terminated = pc.binary_join_element_wise(
            values.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
        return cls(
            np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1]), offsets
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> "Texts":
        return Texts(lower_ascii(self.data), self.offsets)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.add.reduceat(mask, self.offsets[:-1], dtype=np.int32).astype(np.int64)

    def lines(self) -> tuple["Texts", np.ndarray]:
        """Return each line as a separate text, along with the index of its source text."""
        ends = np.flatnonzero(self.data == NEWLINE)
        text_indices = np.searchsorted(self.offsets, ends, side="right") - 1
        return Texts(self.data, np.concatenate([[0], ends + 1])), text_indices


class Words:
    """Words as contiguous runs of bytes selected by ``word_mask``, which defaults to non-whitespace."""

    def __init__(self, texts: Texts, word_mask: np.ndarray | None = None):
        self._data = texts.data
        self.inside = ~is_space(texts.data) if word_mask is None else word_mask
        boundaries = np.flatnonzero(np.diff(self.inside, prepend=False))
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of each word's source text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        words = to_binary_array(
            self._data[self.inside], lengths_to_offsets(self.ends - self.starts)
        )
        return pc.dictionary_encode(words)

    @property
    def vocabulary(self) -> pa.Array:
        return self._encoded.dictionary

    @property
    def ids(self) -> np.ndarray:
        """The index of each word in :attr:`vocabulary`."""
        return self._encoded.indices.to_numpy()

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` words that fits within one text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a buffer of the words, each followed by one space, and the word offsets into it."""
        keep_mask = self.inside.copy()
        keep_mask[self.ends] = True
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        data = self._data[keep_mask]
        data[offsets[1:] - 1] = SPACE
        return data, offsets


class WordBlock(NamedTuple):
    """A block of ``words``, where ``carried`` is the number of leading words shared with the previous block."""

    words: Words
    carried: int = 0
    is_last: bool = True


def iter_lowercase_blocks(texts: Texts, overlap: int) -> Iterator[WordBlock]:
    """Yield a chunk's ASCII-lowercased words, splitting a single-text chunk into blocks sharing ``overlap`` words."""
    if len(texts) > 1:
        yield WordBlock(Words(texts.lowered()))
        return
    space_mask = is_space(texts.data)
    step = max(BLOCK_WORDS, overlap + 1)
    starts = np.flatnonzero(np.roll(space_mask, 1) & ~space_mask)
    for first in range(0, max(len(starts), 1), step):
        is_last = first + step >= len(starts)
        data = texts.data[
            starts[first - overlap] if first else 0 : (
                None if is_last else starts[first + step]
            )
        ]
        yield WordBlock(
            Words(Texts(lower_ascii(data), np.array([0, len(data)]))),
            min(first, overlap),
            is_last,
        )


def chunk_slices(values: pa.Array) -> Iterator[slice]:
    """Return slices that split binary values into chunks of about :data:`CHUNK_BYTES`."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy() + 1
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // CHUNK_BYTES, prepend=-1)
        | (sizes > CHUNK_BYTES)
    )
    return map(slice, starts, [*starts[1:], len(values)])


def _to_struct_array(columns: Columns, schema: pa.StructType) -> pa.StructArray:
    def to_array(
        values: np.ndarray | pa.Array | list, data_type: pa.DataType
    ) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.StructArray.from_arrays(
        [to_array(columns[f.name], f.type) for f in schema], fields=list(schema)
    )


def with_text_columns(
    docs: DataFrame, schema: str, compute: Callable[[Texts], Columns]
) -> DataFrame:
    """Add the columns in ``schema`` using ``compute``, which returns one value per text for each column."""
    result_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            results = [
                _to_struct_array(compute(Texts.of(batch[span])), arrow_type)
                for span in chunk_slices(batch)
            ]
            yield pa.concat_arrays([pa.array([], arrow_type), *results])

    values = arrow_udf(process_batches, result_type)(col("text").cast("binary"))
    return docs.drop(*result_type.names).select("*", inline(array(values)))


def map_texts(
    docs: DataFrame,
    schema: str,
    compute: Callable[[Iterator[tuple[Texts, pa.RecordBatch]]], Iterable[Columns]],
    *extra_columns: Column | str,
) -> DataFrame:
    """Apply ``compute`` to each partition's text chunks and ``extra_columns`` to produce rows of ``schema``."""
    arrow_type = to_arrow_type(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[span] for batch in batches for span in chunk_slices(batch["text"])
        )
        for columns in compute((Texts.of(chunk["text"]), chunk) for chunk in chunks):
            yield pa.RecordBatch.from_struct_array(
                _to_struct_array(columns, arrow_type)
            )

    return docs.select(
        col("text").cast("binary").alias("text"), *extra_columns
    ).mapInArrow(process_batches, schema)
