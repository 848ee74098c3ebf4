"""Score document quality with a linear-chain conditional random field (CRF) over lines.

Each line is classified as good or bad from its own features and the features and labels of its two
neighbours. A document's score is the expected fraction of its characters in good lines, so neither
a clean header on a low-quality page nor one bad line in a good article dominates the score.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, size

from tallyline.llm.corpus import held_out, read_corpus, stored
from tallyline.llm.measures import compute_text_metrics, is_duplicate_line
from tallyline.llm.texts import (
    Columns,
    Texts,
    map_texts,
    lengths_to_offsets,
    with_text_columns,
)
from tallyline.llm.training import Adam, balanced_sample, softmax

QUALITY_THRESHOLD = 0.3

_NUM_LINE_FEATURES = 12
_BLOCK_LINES = 1 << 14
_STEPS = 120
_RATE = 0.1
_DECAY = 1e-4
_RIDGE = 1e-3


def _extract_line_features(lines: Texts, repeats: np.ndarray) -> np.ndarray:
    """Return one row per line: its features (roughly unit-scale ratios or logs), then its word character count."""
    metrics = compute_text_metrics(lines)
    num_words = np.maximum(metrics["n_words"], 1)
    num_chars = np.maximum(metrics["word_chars"], 1)
    is_period_or_comma = (lines.data == ord(".")) | (lines.data == ord(","))
    features = [
        np.log(num_words) / 4,
        np.log(num_chars / num_words) / 2,
        np.sqrt(metrics["n_symbols"] / num_chars),
        np.sqrt(metrics["n_digits"] / num_chars),
        np.sqrt(lines.count(lines.data == ord("!")) / num_chars),
        np.sqrt(lines.count(is_period_or_comma) / num_chars),
        metrics["n_capitals"] / np.maximum(metrics["n_letters"], 1),
        metrics["n_letterless_words"] / num_words,
        metrics["n_echo_words"] / num_words,
        metrics["n_repeat_words"] / num_words,
        1 - metrics["n_distinct_words"] / num_words,
        repeats,
    ]
    return np.stack([*features, metrics["word_chars"]], axis=1)


class _Lines(NamedTuple):
    """The document index, line number, length and (optionally transformed) features of each non-blank line."""

    owners: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, texts: Texts, transform: Callable[[np.ndarray], np.ndarray] = np.asarray
    ) -> "_Lines":
        """Extract features and apply ``transform`` to them, one block of lines at a time."""
        lines, doc_indices = texts.lines()
        is_duplicate = is_duplicate_line(lines, doc_indices)
        lengths = np.zeros(len(lines))
        values = []
        for start in range(0, len(lines), _BLOCK_LINES):
            block = slice(start, start + _BLOCK_LINES)
            offsets = lines.offsets[start : start + _BLOCK_LINES + 1]
            features = _extract_line_features(
                Texts(lines.data[offsets[0] : offsets[-1]], offsets - offsets[0]),
                is_duplicate[block],
            )
            lengths[block] = features[:, -1]
            values.append(transform(features[lengths[block] > 0, :-1]))
        non_blank = lengths > 0
        return cls(
            doc_indices[non_blank],
            _places(doc_indices)[non_blank],
            lengths[non_blank],
            np.concatenate(values),
        )


def _places(doc_indices: np.ndarray) -> np.ndarray:
    """Return each line's 0-based position in its document. ``doc_indices`` must be sorted ascending."""
    return np.arange(len(doc_indices)) - np.searchsorted(doc_indices, doc_indices)


class LineChains:
    """The ordered lines of a batch of documents, each with its own and its neighbours' features."""

    def __init__(self, doc_indices: np.ndarray, features: np.ndarray):
        self.owners = doc_indices
        self.followers = np.flatnonzero(_places(doc_indices))
        current = np.column_stack([features, np.ones(len(doc_indices))])
        preceding = np.zeros_like(current)
        following = np.zeros_like(current)
        preceding[self.followers], following[self.followers - 1] = (
            current[self.followers - 1],
            current[self.followers],
        )
        self.features = np.hstack([current, preceding, following])


def _compute_message(log_odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the log-odds message a line sends to its neighbour, given its own log odds of being good."""
    (bad_bad, bad_good), (good_bad, good_good) = transitions
    return np.logaddexp(log_odds + good_good, bad_good) - np.logaddexp(
        log_odds + good_bad, bad_bad
    )


def _forward_pass(
    emissions: np.ndarray, positions: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return each line's log odds given its emission score and all preceding lines in its chain.

    Chains are processed in blocks, and a block's first line receives the previous block's message.
    Within a block, a prefix scan doubles the span of ``paths[earlier label, own label, line]`` each step.
    """
    log_odds = emissions.copy()
    for start in range(0, positions.max(initial=0) + 1, _BLOCK_LINES):
        lines = np.flatnonzero(
            (positions >= start) & (positions < start + _BLOCK_LINES)
        )
        block_positions = positions[lines] - start
        if start:
            log_odds[lines[block_positions == 0]] += _compute_message(
                log_odds[lines[block_positions == 0] - 1], transitions
            )
        paths = np.where(block_positions > 0, transitions[:, :, None], 0.0)
        paths[:, 1] += log_odds[lines]
        stride = 1
        while len(active := np.flatnonzero(block_positions >= stride)):
            head = paths.take(active - stride, axis=2)
            tail = paths.take(active, axis=2)
            combined = np.logaddexp(head[:, :1] + tail[0], head[:, 1:] + tail[1])
            paths[:, :, active] = combined - combined[0, 0]
            stride *= 2
        log_odds[lines] = paths[0, 1] - paths[0, 0]
    return log_odds


@dataclass(frozen=True)
class QualityModel:
    """A CRF with feature ``weights`` for the good label (1) and ``transitions[label, next label]`` scores."""

    weights: np.ndarray
    transitions: np.ndarray

    def evidence(self, features: np.ndarray) -> np.ndarray:
        """Return each line's contribution to the log odds of itself, the next line and the previous line."""
        weights = self.weights.reshape(3, -1)
        return np.einsum("lf,nf->ln", features, weights[:, :-1]) + weights[:, -1]

    def _forward_backward(
        self, doc_indices: np.ndarray, emissions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each line's forward log odds, backward log odds and marginal probability of being good."""
        forward = _forward_pass(emissions, _places(doc_indices), self.transitions)
        backward = _forward_pass(
            emissions[::-1], _places(-doc_indices[::-1]), self.transitions.T
        )[::-1]
        return (
            forward,
            backward,
            (1 + np.tanh((forward + backward - emissions) / 2)) / 2,
        )

    def marginals(self, doc_indices: np.ndarray, evidence: np.ndarray) -> np.ndarray:
        """Return the probability that each line is good, given the :meth:`evidence` of its whole document."""
        emissions = evidence[:, 0].copy()
        successors = np.flatnonzero(_places(doc_indices))
        emissions[successors] += evidence[successors - 1, 1]
        emissions[successors - 1] += evidence[successors, 2]
        return self._forward_backward(doc_indices, emissions)[2]

    def gradients(self, chains: LineChains, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the negative log likelihood: expected minus observed feature counts."""
        forward, backward, expected = self._forward_backward(
            chains.owners, chains.features @ self.weights
        )
        left = forward[chains.followers - 1]
        right = backward[chains.followers]
        pair_scores = np.stack([np.zeros_like(left), right, left, left + right], axis=1)
        observed_transitions = np.bincount(
            2 * labels[chains.followers - 1] + labels[chains.followers], minlength=4
        )
        transition_grad = (
            softmax(pair_scores + self.transitions.ravel()).sum(axis=0)
            - observed_transitions
        )
        return [chains.features.T @ (expected - labels), transition_grad.reshape(2, 2)]


def _fit(chains: LineChains, labels: np.ndarray, linked: bool) -> QualityModel:
    """Fit a model with Adam, in a whitened basis because the features are strongly correlated."""
    moments = chains.features.T @ chains.features / max(len(labels), 1)
    eigenvalues, eigenvectors = np.linalg.eigh(moments)
    basis = eigenvectors / np.sqrt(np.maximum(eigenvalues, 0) + _RIDGE)
    coordinates = np.zeros(len(basis))
    transitions = np.zeros((2, 2))
    optimizer = Adam([coordinates, transitions], _RATE)
    for _ in range(_STEPS if len(labels) else 0):
        weight_grad, transition_grad = QualityModel(
            basis @ coordinates, transitions
        ).gradients(chains, labels)
        optimizer.step(
            [
                basis.T @ weight_grad / len(labels) + _DECAY * coordinates,
                linked * transition_grad / len(labels) + _DECAY * transitions,
            ]
        )
    return QualityModel(basis @ coordinates, transitions)


def fit_line_model(
    doc_indices: np.ndarray, features: np.ndarray, in_good_document: np.ndarray
) -> QualityModel:
    """Fit a line-level model from document-level labels.

    All lines of a good document are good, but bad documents also contain good lines. An initial model
    that treats lines independently relabels those, and the CRF is then fitted to the corrected labels.
    """
    independent_lines = LineChains(np.arange(len(doc_indices)), features)
    initial_model = _fit(independent_lines, in_good_document, linked=False)
    predicted_good = (
        initial_model.marginals(
            independent_lines.owners, initial_model.evidence(features)
        )
        > 0.5
    )
    return _fit(
        LineChains(doc_indices, features),
        in_good_document | predicted_good,
        linked=True,
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_lines: int = 60_000,
) -> QualityModel:
    """Fit a model to the documents whose ``quality`` in ``labels`` is 0 or 1.

    The sample is limited to ``max_documents`` whole documents and ``max_lines`` lines in total. If there
    are no labelled lines, the model gives every line a probability of 0.5.
    """

    def featurize(batches: Iterator[tuple[Texts, pa.RecordBatch]]) -> Iterator[Columns]:
        for texts, batch in batches:
            doc_indices, _, _, features = _Lines.of(texts)
            offsets = (
                lengths_to_offsets(np.bincount(doc_indices, minlength=len(texts)))
                * _NUM_LINE_FEATURES
            )
            feature_lists = pa.ListArray.from_arrays(offsets, features.ravel())
            yield {
                "doc_id": batch["doc_id"],
                "label": batch["label"],
                "features": feature_lists,
            }

    valid_labels = labels.where(col("quality").isin(0, 1))
    sample = balanced_sample(
        docs,
        valid_labels.select("doc_id", (col("quality") == 1).alias("label")),
        max_documents,
    )
    schema = "doc_id bigint, label boolean, features array<double>"
    sample = stored(
        map_texts(sample, schema, featurize, "doc_id", "label"), "line-features"
    )
    doc_sizes = sample.select(
        "doc_id", (size("features") / _NUM_LINE_FEATURES).alias("lines")
    )
    doc_sizes = doc_sizes.where(col("lines") <= max_lines)
    cumulative_lines = F.sum("lines").over(Window.orderBy(F.hash("doc_id"), "doc_id"))
    selected_docs = doc_sizes.withColumn("so_far", cumulative_lines).where(
        col("so_far") <= max_lines
    )
    training_table = (
        sample.join(broadcast(selected_docs), "doc_id").toArrow().sort_by("doc_id")
    )

    line_counts = training_table["lines"].to_numpy().astype(np.int64)
    features = (
        training_table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_LINE_FEATURES)
    )
    in_good_document = np.repeat(
        training_table["label"].to_numpy().astype(np.int64), line_counts
    )
    return fit_line_model(
        np.repeat(np.arange(len(line_counts)), line_counts), features, in_good_document
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``bad_lines``, the 0-based numbers of the lines classified as bad.

    Blank lines are ignored, and a null or blank text scores 0. Rows are scored independently by their
    text, so duplicates are preserved. Existing columns with these names are replaced. Texts with many
    lines are processed in blocks, retaining only a few values per line.
    """

    def score_batch(texts: Texts) -> Columns:
        doc_indices, line_numbers, lengths, evidence = _Lines.of(texts, model.evidence)
        prob_good = model.marginals(doc_indices, evidence)
        good_chars, total_chars = (
            np.bincount(doc_indices, weights, len(texts))
            for weights in (prob_good * lengths, lengths)
        )
        offsets = lengths_to_offsets(
            np.bincount(doc_indices[prob_good < 0.5], minlength=len(texts))
        )
        return {
            "score": np.clip(good_chars / np.maximum(total_chars, 1), 0, 1),
            "bad_lines": pa.ListArray.from_arrays(
                offsets, line_numbers[prob_good < 0.5]
            ),
        }

    return with_text_columns(docs, "score double, bad_lines array<bigint>", score_batch)


def is_good(score: Column) -> Column:
    """Return 1 if ``score`` is at least :data:`QUALITY_THRESHOLD`, otherwise 0."""
    return (score >= QUALITY_THRESHOLD).cast("int")


def query_quality_crf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained without the labels of the 20% holdout set."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    model = train_quality_model(
        docs, read_corpus(spark, data_dir, "labels").where(~held_out(5))
    )
    return score_quality(docs, model).select(
        "doc_id",
        held_out(5).alias("held_out"),
        "score",
        is_good(col("score")).alias("predicted"),
        size("bad_lines").alias("n_bad_lines"),
    )
