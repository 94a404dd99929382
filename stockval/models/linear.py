"""Linear regression over named feature columns, fitted in one distributed pass."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

# A small ridge penalty keeps the solution unique when features are constant or collinear.
RIDGE = 1e-3


@dataclass(frozen=True)
class LinearModel:
    """Fitted coefficients and the training root mean square error (RMSE)."""

    intercept: float
    weights: Mapping[str, float]
    error: float

    @property
    def prediction(self) -> str:
        """The model as a SQL expression, so that scoring stays within whole-stage codegen."""
        terms = [f"{weight!r}D * {feature}" for feature, weight in self.weights.items()]
        return "(" + " + ".join([f"{self.intercept!r}D", *terms]) + ")"


def fit_linear(df: DataFrame, features: Iterable[str], label: str) -> LinearModel:
    """Fit a least-squares model of the SQL expression ``label``, ignoring examples with nulls.

    With no training rows the model predicts 0, so callers use a residual from a naive baseline.
    """
    feature_names = list(features)
    training_df = df.selectExpr(*feature_names, f"{label} AS label").dropna()
    if training_df.isEmpty():
        return LinearModel(0.0, {}, 0.0)
    assembled_df = VectorAssembler(
        inputCols=feature_names, outputCol="features"
    ).transform(training_df)
    model = LinearRegression(solver="normal", regParam=RIDGE).fit(assembled_df)
    weights = dict(
        zip(feature_names, model.coefficients.toArray().tolist(), strict=True)
    )
    return LinearModel(model.intercept, weights, model.summary.rootMeanSquaredError)
