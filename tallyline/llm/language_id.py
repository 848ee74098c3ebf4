"""Language identification with a small byte-level convolutional network.

Texts are split into fixed-length windows. Filters of several widths are convolved over each window's
one-hot encoded bytes, implemented as a sum of table lookups. The max-pooled activations feed a
softmax over the languages. A text's prediction is averaged over all its windows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyline.llm.corpus import held_out, read_corpus
from tallyline.llm.texts import (
    Columns,
    Texts,
    to_binary_array,
    is_between,
    map_texts,
    lengths_to_offsets,
    with_text_columns,
)
from tallyline.llm.training import Adam, balanced_sample, softmax

UNDETERMINED = "und"
WINDOW_BYTES = 128
WIDTHS = (2, 3, 4)

# Pads a text's last window. This byte never occurs in valid UTF-8.
_PADDING_BYTE = 0xFF
# Windows per batch, sized so that the activations fit in the CPU cache.
_BATCH_SIZE = 32
_LEARNING_RATE = 0.01


def _split_into_windows(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased texts as padded windows of :data:`WINDOW_BYTES` bytes, and the window count per text."""
    lengths = np.diff(texts.offsets)
    window_counts = -(-lengths // WINDOW_BYTES)
    padded = np.full(window_counts.sum() * WINDOW_BYTES, _PADDING_BYTE, np.uint8)
    run_lengths = np.stack([lengths, window_counts * WINDOW_BYTES - lengths], axis=1)
    is_text = np.repeat(np.tile([True, False], len(texts)), run_lengths.ravel())
    padded[is_text] = texts.lowered().data
    return padded.reshape(-1, WINDOW_BYTES), window_counts


def _count_letters(windows: np.ndarray) -> np.ndarray:
    return (
        is_between(windows, "a", "z") | (windows >= 0x80) & (windows != _PADDING_BYTE)
    ).sum(axis=1)


@dataclass(frozen=True)
class LanguageNetwork:
    """A CNN with one kernel ``filters[w][tap, byte, filter]`` per width, and a ``dense`` layer with its ``bias``."""

    languages: list[str]
    filters: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    def _responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the activations for each kernel width, with shape ``[position, window, filter]``."""
        by_position = np.ascontiguousarray(windows.T, np.intp)
        for kernel in self.filters:
            num_positions = WINDOW_BYTES - len(kernel) + 1
            activation = kernel[0].take(
                by_position[:num_positions], axis=0, mode="clip"
            )
            for tap in range(1, len(kernel)):
                activation += kernel[tap].take(
                    by_position[tap : tap + num_positions], axis=0, mode="clip"
                )
            yield activation

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the language probabilities for each window."""
        pooled = np.empty((len(windows), len(self.dense)), self.filters[0].dtype)
        for start in range(0, len(windows), _BATCH_SIZE):
            activations = self._responses(windows[start : start + _BATCH_SIZE])
            pooled[start : start + _BATCH_SIZE] = np.hstack(
                [activation.max(axis=0) for activation in activations]
            )
        return softmax(np.maximum(pooled, 0, out=pooled) @ self.dense + self.bias)

    def identify(self, texts: Texts) -> Columns:
        """Predict ``lang_pred`` and ``score`` for each text. Memory usage is about five times the input size."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        windows, window_counts = _split_into_windows(texts)
        letter_counts = _count_letters(windows)
        starts = lengths_to_offsets(window_counts)[:-1]
        weighted_sums = np.add.reduceat(
            self.probabilities(windows) * letter_counts[:, None], starts
        )
        scores = weighted_sums.max(axis=1) / np.maximum(
            np.add.reduceat(letter_counts, starts), 1
        )
        return {
            "lang_pred": pa.array(self.languages).take(weighted_sums.argmax(axis=1)),
            "score": scores.clip(0, 1),
        }

    def gradients(self, windows: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss with respect to the filters, dense layer and bias."""
        activations = list(self._responses(windows))
        pooled = np.maximum(
            np.hstack([activation.max(axis=0) for activation in activations]), 0
        )
        logit_grads = softmax(pooled @ self.dense + self.bias)
        logit_grads[np.arange(len(windows)), targets] -= 1
        logit_grads /= len(windows)
        pooled_grads = np.hsplit(
            logit_grads @ self.dense.T * (pooled > 0), len(self.filters)
        )
        kernel_grads = [np.zeros_like(kernel) for kernel in self.filters]
        for kernel_grad, activation, pooled_grad in zip(
            kernel_grads, activations, pooled_grads
        ):
            max_positions = activation.argmax(axis=0)
            for tap, tap_grad in enumerate(kernel_grad):
                input_bytes = np.take_along_axis(windows, max_positions + tap, axis=1)
                np.add.at(
                    tap_grad, (input_bytes, np.arange(tap_grad.shape[1])), pooled_grad
                )
        return [*kernel_grads, pooled.T @ logit_grads, logit_grads.sum(axis=0)]


def fit_network(
    windows: np.ndarray, labels: list[str], filters: int, steps: int
) -> LanguageNetwork:
    """Train a network with ``filters`` filters per width on labelled windows, using a fixed seed."""
    languages, targets = np.unique(np.array(labels, object), return_inverse=True)
    rng = np.random.default_rng(0)

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.1, shape).astype(np.float32)

    network = LanguageNetwork(
        languages.tolist(),
        [init_weights(width, 256, filters) for width in WIDTHS],
        init_weights(len(WIDTHS) * filters, len(languages)),
        np.zeros(len(languages), np.float32),
    )
    optimizer = Adam([*network.filters, network.dense, network.bias], _LEARNING_RATE)
    for _ in range(steps if labels else 0):
        batch_indices = rng.integers(len(windows), size=_BATCH_SIZE)
        batch = windows[batch_indices]
        # Randomly truncate half the windows so that the network generalizes to short texts.
        lengths = np.where(
            rng.random(_BATCH_SIZE) < 0.5,
            rng.integers(8, WINDOW_BYTES, _BATCH_SIZE),
            WINDOW_BYTES,
        )
        batch[np.arange(WINDOW_BYTES) >= lengths[:, None]] = _PADDING_BYTE
        optimizer.step(network.gradients(batch, targets[batch_indices]))
    return network


def train_language_network(
    docs: DataFrame,
    max_documents: int = 6000,
    windows_per_document: int = 4,
    filters: int = 16,
    steps: int = 1500,
) -> LanguageNetwork:
    """Train a network on the documents that have a ``lang`` label.

    Samples up to ``max_documents`` documents, roughly balanced across languages, and takes up to
    ``windows_per_document`` evenly spaced windows from each. If there are no training windows, the
    network's language list is empty.
    """

    def sample_windows(
        chunks: Iterator[tuple[Texts, pa.RecordBatch]],
    ) -> Iterator[Columns]:
        for texts, batch in chunks:
            windows, window_counts = _split_into_windows(texts)
            relative_indices = (
                window_counts[:, None]
                * np.arange(windows_per_document)
                // windows_per_document
            )
            indices = np.unique(
                lengths_to_offsets(window_counts)[:-1, None] + relative_indices
            )
            indices = indices[_count_letters(windows[indices]) > 0]
            yield {
                "label": batch["label"].take(
                    np.repeat(np.arange(len(texts)), window_counts)[indices]
                ),
                "window": to_binary_array(
                    windows[indices].ravel(), np.arange(len(indices) + 1) * WINDOW_BYTES
                ),
            }

    sample = balanced_sample(
        docs, docs.select("doc_id", col("lang").alias("label")), max_documents
    )
    rows = sorted(
        map_texts(
            sample, "label string, window binary", sample_windows, "label"
        ).collect()
    )
    windows = np.frombuffer(b"".join(row.window for row in rows), np.uint8).reshape(
        -1, WINDOW_BYTES
    )
    return fit_network(windows, [row.label for row in rows], filters, steps)


def identify_language(docs: DataFrame, network: LanguageNetwork) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, the mean probability over windows weighted by letter count.

    Null texts and texts with no letters get ``und`` with score 0, as do all texts if the network has
    no languages. Ties are broken alphabetically. Each row is scored independently on its text, so
    duplicate rows are preserved. Existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    has_letter = col("text").rlike(r"\p{L}")
    return with_text_columns(
        docs, "lang_pred string, score double", network.identify
    ).withColumns(
        {
            "lang_pred": when(has_letter, col("lang_pred")).otherwise(UNDETERMINED),
            "score": when(has_letter, col("score")).otherwise(0.0),
        }
    )


def query_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, with one fifth of the corpus held out from training."""
    docs = read_corpus(spark, data_dir)
    network = train_language_network(docs.where(~held_out(5)))
    predictions = identify_language(docs.select("doc_id", "text"), network)
    return predictions.select(
        "doc_id", held_out(5).alias("held_out"), "lang_pred", "score"
    )
