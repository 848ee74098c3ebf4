"""Training utilities shared by the two classifiers: bounded, class-balanced sampling and an optimizer."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, shiftrightunsigned, xxhash64

from tallyline.llm.corpus import deduplicate_by_id, stored
from tallyline.operators.joins import join_lookup_table


def balanced_sample(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``size`` documents, roughly balanced by label.

    ``labels`` has ``doc_id`` and ``label`` columns. Rows where either is null are dropped, and an id
    with multiple labels gets the lowest. Sampling is based on a hash of the id, so it is
    deterministic, and selecting the ids shuffles no text.
    """
    docs = docs.select("doc_id", "text")
    labels = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    labels = labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    weighted = join_lookup_table(
        labels, labels.groupBy("label").count(), "label", count="count"
    )
    sort_key = shiftrightunsigned(xxhash64("doc_id"), 1).cast("double") * col("count")
    sample = stored(
        weighted.orderBy(sort_key, "doc_id").limit(size).select("doc_id", "label"),
        "sample",
    )
    return deduplicate_by_id(docs.join(broadcast(sample), "doc_id"))


class Adam:
    """Adam optimizer with per-weight step sizes (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: list[np.ndarray], learning_rate: float):
        self._weights = weights
        self._rate = learning_rate
        self._steps = 0
        self._means = [np.zeros_like(weight) for weight in weights]
        self._squares = [np.zeros_like(weight) for weight in weights]

    def step(self, gradients: list[np.ndarray]) -> None:
        self._steps += 1
        step_size = (
            self._rate * np.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        )
        for weight, gradient, first_moment, second_moment in zip(
            self._weights, gradients, self._means, self._squares
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
