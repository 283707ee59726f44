"""Multinomial logistic regression by follow-the-regularised-leader, with temperature scaling.

See McMahan et al., "Ad click prediction: a view from the trenches" (2013), McDonald, Hall and
Mann, "Distributed training strategies for the structured perceptron" (2010), and Guo et al., "On
calibration of modern neural networks" (2017).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FtrlLearner:
    """Distributed FTRL trainer with elastic net penalties ``l1`` and ``l2``.

    ``rate`` and ``damping`` set the per-coordinate learning rate. In each of the ``epochs``,
    ``shards`` tasks start from the same state and process their examples sequentially, and their
    updates are then averaged.
    """

    rate: float = 2.0
    damping: float = 0.05
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3
    shards: int = 8

    def fit(
        self, examples: DataFrame, num_features: int, num_classes: int
    ) -> np.ndarray:
        """Train the model and return one weight per feature and class; most are exactly 0.

        Each example has a ``label``, distinct ``features`` with their ``values``, and a ``draw``: a
        hash that determines its shard and training order, regardless of the input partitioning.
        """
        state = np.zeros((2, num_features, num_classes))
        by_shard = examples.withColumn("shard", F.pmod("draw", self.shards)).groupBy(
            "shard"
        )
        for _ in range(self.epochs):
            deltas = by_shard.applyInArrow(
                lambda shard: self._changes(shard, state), "cell long, change double"
            )
            delta_sums = (
                deltas.groupBy("cell").agg(F.sum("change").alias("change")).toArrow()
            )
            state.flat[delta_sums["cell"].to_numpy()] += (
                delta_sums["change"].to_numpy() / self.shards
            )
        return self._weights(*state)

    def _weights(self, grad_sums: np.ndarray, sq_grad_sums: np.ndarray) -> np.ndarray:
        soft_thresholded = np.sign(grad_sums) * np.maximum(
            np.abs(grad_sums) - self.l1, 0
        )
        return -soft_thresholded / (
            (self.damping + np.sqrt(sq_grad_sums)) / self.rate + self.l2
        )

    def _changes(self, shard: pa.Table, initial_state: np.ndarray) -> pa.Table:
        """Run one pass over ``shard`` and return the deltas of the adjusted and squared gradient sums."""
        shard = shard.sort_by([("draw", "ascending"), ("label", "ascending")])
        state = initial_state.copy()
        grad_sums, sq_grad_sums = state
        for label, features, values in zip(
            shard["label"], shard["features"], shard["values"]
        ):
            features = features.values.to_numpy()
            values = values.values.to_numpy()
            old_sq_sums = sq_grad_sums[features]
            weights = self._weights(grad_sums[features], old_sq_sums)
            errors = softmax(values @ weights)
            errors[label.as_py()] -= 1
            gradient = np.outer(values, errors)
            sq_grad_sums[features] = new_sq_sums = old_sq_sums + gradient**2
            grad_sums[features] += (
                gradient - weights * (new_sq_sums**0.5 - old_sq_sums**0.5) / self.rate
            )
        changed_indices = np.flatnonzero(state != initial_state)
        return pa.table(
            {
                "cell": changed_indices,
                "change": state.flat[changed_indices]
                - initial_state.flat[changed_indices],
            }
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the maximum-likelihood temperature for held-out ``labels``, or 1 if there are none.

    Label smoothing equivalent to one extra uniform example keeps a perfectly classified holdout set
    from driving the temperature to 0.
    """
    num_examples, num_classes = logits.shape
    if not num_examples:
        return 1.0
    targets = (num_examples * np.eye(num_classes)[labels] + 1 / num_classes) / (
        num_examples + 1
    )
    low, high = 0.01, 100.0
    while high > low * 1.0001:
        mid = (low * high) ** 0.5
        is_overconfident = ((softmax(logits / mid) - targets) * logits).sum() > 0
        low, high = (mid, high) if is_overconfident else (low, mid)
    return high
