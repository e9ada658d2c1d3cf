"""Gradient-boosted trees for binary classification, implemented with DataFrame operations.

Features are discretized into quantile bins, and rows with identical bins are pre-aggregated. Each
tree level then takes one aggregation: a gradient histogram whose size is independent of the data.
The trees are oblivious (one split per level), so the whole model is a short SQL expression.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, percentile_approx

from paytally.llm.corpus import stage


@dataclass(frozen=True)
class Tree:
    """An oblivious tree. Each (feature, threshold) split in `tests` gives one leaf index bit."""

    tests: tuple[tuple[str, float], ...] = ()
    leaves: tuple[float, ...] = (0.0,)

    def leaf_sql(self) -> str:
        bit_exprs = [
            f"IF({feature} > {threshold!r}D, {1 << level}, 0)"
            for level, (feature, threshold) in enumerate(self.tests)
        ]
        return " + ".join(bit_exprs) or "0"


@dataclass(frozen=True)
class Forest:
    trees: tuple[Tree, ...]

    def probability(self) -> Column:
        """Return the positive-class probability as an expression over the feature columns."""
        margin = " + ".join(
            f"array({', '.join(f'{leaf!r}D' for leaf in tree.leaves)})[{tree.leaf_sql()}]"
            for tree in self.trees
        )
        return expr(f"1 / (1 + exp(-({margin})))")


@dataclass(frozen=True)
class Boosting:
    """Newton boosting with logistic loss and L2 regularization (`l2`) of the leaf values."""

    trees: int = 10
    depth: int = 3
    learning_rate: float = 0.5
    bins: int = 32
    l2: float = 1.0

    def fit(self, examples: DataFrame, features: Sequence[str]) -> Forest:
        """Fit the boolean `label` on numeric `features`. With no rows, the model predicts 0.5."""
        bin_counts = stage(self._cells(examples, features))
        n, positive = (
            total or 0
            for total in bin_counts.agg(F.sum("n"), F.sum("positive")).first()
        )
        forest = Forest(
            (Tree(leaves=(math.log((positive + 1) / (n - positive + 1)),)),)
        )
        for _ in range(self.trees if 0 < positive < n else 0):
            gradients = bin_counts.withColumn("p", forest.probability()).selectExpr(
                *features,
                "n * p - positive AS gradient",
                "n * p * (1 - p) AS curvature",
            )
            tree = Tree()
            for _ in range(self.depth):
                tree = self._deepen(tree, _build_histogram(gradients, tree, features))
            forest = replace(forest, trees=(*forest.trees, tree))
        return forest

    def _cells(self, examples: DataFrame, features: Sequence[str]) -> DataFrame:
        """Count rows and positives per bin combination, identifying each bin by its upper edge."""
        examples = examples.select(
            "label", *(col(name).cast("double") for name in features)
        )
        quantiles = [step / self.bins for step in range(1, self.bins + 1)]
        edges = examples.agg(
            *(percentile_approx(name, quantiles) for name in features)
        ).first()
        bin_exprs = [
            f"array_min(filter(array({', '.join(f'{edge!r}D' for edge in set(bin_edges or [0.0]))}),"
            f" edge -> edge >= {name})) AS {name}"
            for name, bin_edges in zip(features, edges)
        ]
        return (
            examples.selectExpr("label", *bin_exprs)
            .groupBy(*features)
            .agg(expr("count(*) AS n"), expr("count_if(label) AS positive"))
        )

    def _deepen(self, tree: Tree, histogram: list[Row]) -> Tree:
        """Return the tree extended by one level, using the split that reduces the loss most."""
        num_leaves = 1 << len(tree.tests)

        def sum_by_leaf(split: tuple[str, float]) -> list[list[float]]:
            sums = [[0.0, self.l2] for _ in range(2 * num_leaves)]
            for leaf, _, edge, gradient, hessian in by_feature[split[0]]:
                leaf_sums = sums[leaf + num_leaves * (edge > split[1])]
                leaf_sums[0] += gradient
                leaf_sums[1] += hessian
            return sums

        by_feature: dict[str, list[Row]] = {}
        for row in histogram:
            by_feature.setdefault(row.feature, []).append(row)
        splits = sorted({(row.feature, row.edge) for row in histogram})
        best_split = max(
            splits, key=lambda split: sum(g * g / h for g, h in sum_by_leaf(split))
        )
        leaves = tuple(-self.learning_rate * g / h for g, h in sum_by_leaf(best_split))
        return Tree((*tree.tests, best_split), leaves)


def _build_histogram(
    gradients: DataFrame, tree: Tree, features: Sequence[str]
) -> list[Row]:
    """Sum gradients and Hessians per leaf, feature and bin.

    The sums use fixed-point arithmetic so that row order cannot change which split is chosen.
    """
    stack_args = ", ".join(f"'{name}', {name}" for name in features)
    sums = (
        gradients.selectExpr(
            f"{tree.leaf_sql()} AS leaf",
            f"stack({len(features)}, {stack_args}) AS (feature, edge)",
            "gradient",
            "curvature",
        )
        .groupBy("leaf", "feature", "edge")
        .agg(
            *(
                expr(f"sum(bigint({name} * 1e6)) / 1e6")
                for name in ("gradient", "curvature")
            )
        )
    )
    return sorted(sums.collect())
