"""Logistic regression with FTRL-proximal (McMahan et al., "Ad Click Prediction", KDD 2013).

In each epoch, one task per shard applies the online update to its examples, starting from the
broadcast state. The per-shard updates are then merged into the state for the next epoch.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from paytally.llm.corpus import stage

EXAMPLES_PER_SHARD = 10_000


class GradientStats(NamedTuple):
    """Per-coordinate statistics accumulated in one pass over a set of examples."""

    gradients: np.ndarray
    squares: np.ndarray

    slowdown: np.ndarray
    """Total increase in the inverse learning rate (the sum of sigma over all steps)."""

    pull: np.ndarray
    """Proximal term: the sum of sigma times weight, which regularizes towards past weights."""


@dataclass(frozen=True)
class Ftrl:
    """FTRL-proximal optimizer. Each coordinate tracks `z` and its sum of squared gradients `n`.

    Its learning rate is alpha / (beta + sqrt(n)), and its weight is exactly zero while |z| <= l1.
    """

    alpha: float = 1.5
    beta: float = 1.0
    l1: float = 0.3
    l2: float = 0.01
    epochs: int = 5

    def fit(self, examples: DataFrame, values: np.ndarray) -> np.ndarray:
        """Train and return the weights. `values` holds each coordinate's value when it is active.

        `examples` have an `id`, a `label` of 0 or 1, and their distinct `active` coordinates.
        """
        num_shards = max(math.ceil(examples.count() / EXAMPLES_PER_SHARD), 1)
        sharded_df = examples.repartitionById(
            num_shards, pmod(F.hash("id"), num_shards)
        )
        schema = ", ".join(
            ["coordinate long", *(f"{name} double" for name in GradientStats._fields)]
        )
        z = np.zeros(len(values))
        n = np.zeros(len(values))
        for epoch in range(self.epochs):
            state = examples.sparkSession.sparkContext.broadcast((values, z, n))
            sums = stage(
                sharded_df.sortWithinPartitions(xxhash64("id", lit(epoch)))
                .mapInArrow(partial(self._shard_progress, state=state), schema)
                .groupBy("coordinate")
                .sum(*GradientStats._fields)
            ).toArrow()
            state.unpersist()
            updated, gradients, squares, sigma, proximal = (
                c.to_numpy() for c in sums.columns
            )
            # Learning rates decay with the global sqrt(n), so rescale the shards' proximal terms.
            global_sigma = (
                np.sqrt(n[updated] + squares) - np.sqrt(n[updated])
            ) / self.alpha
            z[updated] += gradients - proximal * global_sigma / np.where(
                sigma > 0, sigma, 1
            )
            n[updated] += squares
        return self.weights(z, n)

    def can_move(self, values: np.ndarray, example_counts: np.ndarray) -> np.ndarray:
        """Check which coordinates can get a nonzero weight from this many examples of one label."""
        return self.epochs * values * example_counts > self.l1

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        soft_thresholded = np.maximum(np.minimum(z, self.l1), -self.l1) - z
        return soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self,
        examples: Iterable[tuple],
        values: np.ndarray,
        z: np.ndarray,
        n: np.ndarray,
    ) -> GradientStats:
        """Run one online pass over (active, label) pairs, starting from the state `z` and `n`."""
        gradients = np.zeros(len(z))
        new_z = z.copy()
        new_n = n.copy()
        for active, label in examples:
            x = values[active]
            active_z = new_z[active]
            active_n = new_n[active]
            weights = self.weights(active_z, active_n)
            gradient = (sigmoid((weights * x).sum()) - label) * x
            gradients[active] += gradient
            new_n[active] = updated_n = active_n + gradient**2
            sigma = (np.sqrt(updated_n) - np.sqrt(active_n)) / self.alpha
            new_z[active] = active_z + gradient - sigma * weights
        total_sigma = (np.sqrt(new_n) - np.sqrt(n)) / self.alpha
        return GradientStats(gradients, new_n - n, total_sigma, z + gradients - new_z)

    def _shard_progress(
        self, batches: Iterator[pa.RecordBatch], state: Broadcast
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            zip(np.asarray(batch["active"]), batch["label"].to_pylist())
            for batch in batches
        )
        stats = self.learn(
            (example for batch in rows for example in batch), *state.value
        )
        updated = np.flatnonzero((stats.gradients != 0) | (stats.squares > 0))
        columns = {name: sums[updated] for name, sums in stats._asdict().items()}
        yield pa.record_batch({"coordinate": updated, **columns})


def sigmoid(margin: float | np.ndarray):
    return np.exp(-np.logaddexp(0, -margin))
