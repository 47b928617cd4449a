"""Logistic regression on named features, fitted with MLlib and applied as a SQL expression."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, expr

# Round weights to this many decimals so that scores don't depend on task completion order.
_DECIMALS = 6


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model held as plain coefficients, so it is easy to inspect, store and use on a stream."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, train_df: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> LogisticModel:
        """Fit non-null features to a boolean label. Use the smoothed base rate if a class is missing."""
        total, positives = train_df.agg(count("*"), count_if(label_col)).first()
        if positives in (0, total):
            return cls(math.log((positives + 0.5) / (total - positives + 0.5)), {})
        vector = array_to_vector(
            array(*(col(name).cast("double") for name in feature_cols))
        )
        assembled = train_df.select(
            vector.alias("features"), expr(f"double({label_col}) AS label")
        )
        model = LogisticRegression(regParam=1 / total, maxIter=50, tol=1e-4).fit(
            assembled
        )
        weights = {
            n: round(float(w), _DECIMALS)
            for n, w in zip(feature_cols, model.coefficients)
        }
        return cls(round(model.intercept, _DECIMALS), weights)

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the feature columns."""
        terms = [f"{weight}D * double({name})" for name, weight in self.weights.items()]
        return expr(f"1 / (1 + exp(-({' + '.join([f'{self.intercept}D', *terms])})))")
