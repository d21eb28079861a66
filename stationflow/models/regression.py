"""Ridge regression fitted in a single distributed pass over the training data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, zeroifnull

# Round weights to this many decimals to mask Spark's non-deterministic summation order.
_DECIMALS = 6


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight per named feature. Null features are treated as 0."""

    intercept: float
    weights: Mapping[str, float]

    def predict(self, features: Mapping[str, Column]) -> Column:
        terms = [
            weight * zeroifnull(features[name]) for name, weight in self.weights.items()
        ]
        return sum(terms, lit(self.intercept))


def fit_ridge(
    train_df: DataFrame, features: Mapping[str, Column], target: Column, penalty: float
) -> LinearModel:
    """Minimise the mean squared error plus ``penalty`` times the sum of squared weights.

    Spark aggregates the pairwise column products, and the resulting normal equations are solved
    on the driver. If the training data is empty, the model predicts 0.
    """
    columns = [
        lit(1.0),
        *[zeroifnull(feature) for feature in features.values()],
        target,
    ]
    design_df = train_df.select(
        *[column.alias(f"c{index}") for index, column in enumerate(columns)]
    )
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    means = design_df.selectExpr(
        *[f"coalesce(avg(c{i} * c{j}), 0)" for i, j in pairs]
    ).first()

    moments = np.zeros((len(columns), len(columns)))
    for (i, j), mean in zip(pairs, means):
        moments[i, j] = moments[j, i] = mean
    penalty_matrix = np.diag([0.0] + [penalty] * len(features))
    solution = np.linalg.lstsq(
        moments[:-1, :-1] + penalty_matrix, moments[:-1, -1], rcond=None
    )[0]
    intercept, *weights = solution.round(_DECIMALS).tolist()
    return LinearModel(intercept, dict(zip(features, weights)))
