"""Impute a row's missing values from its observed values using a Gaussian mixture model."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf

from tallyline.operators.lineage import scratch_table

_SUFFICIENT_STATS = ("rows", "known", "values", "squares", "log_likelihood")


@dataclass(frozen=True)
class Mixture:
    """A Gaussian mixture with component ``weights`` and per-feature ``means`` and ``variances``."""

    weights: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[Column], tolerance: float = 0.01
    ) -> "Mixture":
        """Run expectation maximisation (EM) on all rows until the log likelihood gain per row is below ``tolerance``.

        Expects a small number of standardised ``features``, which may be null. Initialisation is
        deterministic, with one component for each combination of high and low feature values.
        """
        initial_means = np.array(list(product((-0.8, 0.8), repeat=len(features))))
        mixture = cls(
            np.full(len(initial_means), 1 / len(initial_means)),
            initial_means,
            1 - initial_means**2,
        )
        with scratch_table(
            df.select(array(*features).cast("array<double>").alias("point"))
        ) as points:
            prev_log_likelihood = -np.inf
            while True:
                mixture, log_likelihood = mixture._improved(points)
                if log_likelihood - prev_log_likelihood < tolerance:
                    return mixture
                prev_log_likelihood = log_likelihood

    def _memberships(
        self,
    ) -> Callable[[pa.ListArray], tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Build the E-step closure for executors. It returns the point matrix, responsibilities and log likelihoods."""
        weights = self.weights
        means = self.means
        variances = self.variances

        def e_step(points: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            matrix = (
                points.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, means.shape[1])
            )
            deviance = (matrix[:, None] - means) ** 2 / variances + np.log(variances)
            log_joint = np.log(weights) - np.nansum(deviance, axis=2) / 2
            log_likelihoods = np.logaddexp.reduce(log_joint, axis=1, keepdims=True)
            return matrix, np.exp(log_joint - log_likelihoods), log_likelihoods

        return e_step

    def _improved(self, points: DataFrame) -> tuple["Mixture", float]:
        """Run one EM iteration. Each task emits only sufficient statistics per component and feature."""
        e_step = self._memberships()
        shape = self.means.shape
        num_cells = self.means.size
        names = _SUFFICIENT_STATS

        def accumulate_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((len(names), *shape))
            for batch in batches:
                matrix, resp, log_likelihoods = e_step(batch["point"])
                values = np.nan_to_num(matrix)
                is_observed = ~np.isnan(matrix)
                totals += resp.T @ np.stack(
                    np.broadcast_arrays(
                        1.0, is_observed, values, values**2, log_likelihoods
                    )
                )
            yield pa.record_batch(
                {
                    "cell": np.arange(num_cells),
                    **dict(zip(names, totals.reshape(-1, num_cells))),
                }
            )

        partial_stats = points.mapInArrow(
            accumulate_stats,
            ", ".join(["cell bigint", *(f"{name} double" for name in names)]),
        )
        totals = np.zeros((num_cells, len(names)))
        for cell, *sums in partial_stats.groupBy("cell").sum(*names).collect():
            totals[cell] = sums
        row_counts, observed_counts, value_sums, square_sums, log_likelihood = (
            totals.T.reshape(-1, *shape)
        )
        # Add one standard normal pseudo-observation per component to keep it from collapsing or vanishing.
        means = value_sums / (observed_counts + 1)
        weights = row_counts[:, 0] + 1
        mixture = Mixture(
            weights / weights.sum(),
            means,
            (square_sums + 1) / (observed_counts + 1) - means**2,
        )
        return mixture, log_likelihood.sum() / max(row_counts.sum(), 1)

    def expected(self, features: Sequence[Column]) -> Column:
        """Return an array column with the expected value of each null feature, given the observed features."""
        e_step, means = self._memberships(), self.means

        def compute_expected_values(points: pa.Array) -> pa.Array:
            values = e_step(points)[1] @ means
            return pa.ListArray.from_arrays(
                np.arange(len(values) + 1) * values.shape[1], values.ravel()
            )

        return arrow_udf(compute_expected_values, "array<double>")(
            array(*features).cast("array<double>")
        )
