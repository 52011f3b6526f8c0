"""Linear and logistic models over named numeric columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tracklake.operators.lineage import materialize_measured
from tracklake.sources.lake import Lake

RIDGE_PENALTY = 1e-3
# Round weights to this many decimals so that they do not depend on task completion order.
WEIGHT_DECIMALS = 7


@dataclass(frozen=True)
class LinearModel:
    """A weighted sum of feature columns with an optional logistic transform. Null features are treated as 0."""

    intercept: float
    weights: dict[str, float]
    logistic: bool

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        logistic: bool = False,
    ) -> LinearModel:
        """Fit on rows with a non-null label. Return a constant model if there are fewer than two distinct labels."""
        feature_array = expr(
            f"array({', '.join(f'nvl(double({name}), 0D)' for name in feature_cols)})"
        )
        labelled_df = train_df.select(
            col(label_col).cast("double").alias("label"), feature_array.alias("values")
        )
        labelled_df, label_stats = materialize_measured(
            labelled_df.where("label IS NOT NULL"),
            least=F.min("label"),
            greatest=F.max("label"),
        )
        if label_stats["least"] is None:
            return cls(0.0, {}, logistic)
        if label_stats["least"] == label_stats["greatest"]:
            return cls(label_stats["least"], {}, logistic=False)
        estimator = GeneralizedLinearRegression(
            family="binomial" if logistic else "gaussian",
            regParam=RIDGE_PENALTY,
            tol=1e-4,
        )
        model = estimator.fit(
            labelled_df.withColumn("features", array_to_vector("values"))
        )
        intercept, *weights = np.around(
            [model.intercept, *model.coefficients], WEIGHT_DECIMALS
        ).tolist()
        return cls(intercept, dict(zip(feature_cols, weights)), logistic)

    @classmethod
    def load(cls, lake: Lake, name: str) -> LinearModel:
        """Load the model saved under ``name``."""
        return cls(**lake.read_json(f"models/{name}/weights.json"))

    def save(self, lake: Lake, name: str) -> None:
        """Save the model under ``name``."""
        lake.write_json(f"models/{name}/weights.json", asdict(self))

    def prediction(self) -> Column:
        """Return the prediction as a column expression that is never null."""
        terms = [
            f"{weight!r}D * nvl(double({name}), 0D)"
            for name, weight in self.weights.items()
        ]
        weighted_sum = " + ".join([f"{self.intercept!r}D", *terms])
        return expr(
            f"1 / (1 + exp(-({weighted_sum})))" if self.logistic else weighted_sum
        )
