"""Logistic-regression training with MLlib and scoring as a column expression.

MLlib minimises (1 / sum w) sum w_i loss_i + regParam / 2 |beta|^2, so the
objective C sum w_i loss_i + 1/2 |beta|^2 (L2, strength C) is reached with
regParam = 1 / (C sum w). Features are standardised beforehand, so MLlib's own
standardisation is off.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class LinearModel:
    """A fitted binary linear classifier: feature names, weights and intercept."""

    features: list[str]
    coefficients: list[float]
    intercept: float
    model: LogisticRegressionModel | None = None

    def margin(self) -> Column:
        expr = F.lit(self.intercept)
        for f, w in zip(self.features, self.coefficients):
            expr = expr + F.col(f) * F.lit(w)
        return expr

    def probability(self) -> Column:
        """Attack probability, computed in the JVM as a plain expression."""
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin()))

    def prediction(self, threshold: float = 0.5) -> Column:
        """Class 1 when the probability exceeds ``threshold``."""
        return F.when(self.probability() > threshold, 1).otherwise(0)


def fit_logistic(df: DataFrame, features: Sequence[str], label_col: str = "label",
                 weight_col: str | None = None, c: float = 1.0, max_iter: int = 1000,
                 tol: float = 1e-6) -> LinearModel:
    """Fit an L2 logistic regression with intercept (strength ``c``, optional weights).

    The total weight (or row count) sets regParam; it comes from one aggregate.
    """
    if weight_col:
        total = df.agg(F.sum(weight_col)).first()[0] or 0.0
    else:
        total = float(df.count())
    if total <= 0:
        raise ValueError("no training rows")
    assembled = VectorAssembler(inputCols=list(features), outputCol="_features").transform(
        df.select(*features, F.col(label_col).cast("double").alias("_label"),
                  *([F.col(weight_col).cast("double").alias("_weight")] if weight_col else [])))
    lr = LogisticRegression(featuresCol="_features", labelCol="_label", maxIter=max_iter, tol=tol,
                            regParam=1.0 / (c * total), elasticNetParam=0.0, standardization=False,
                            fitIntercept=True, family="binomial")
    if weight_col:
        lr = lr.setWeightCol("_weight")
    model = lr.fit(assembled)
    return LinearModel(list(features), [float(x) for x in model.coefficients],
                       float(model.intercept), model)


def load_linear_model(path: str, features: Sequence[str]) -> LinearModel:
    model = LogisticRegressionModel.load(path)
    return LinearModel(list(features), [float(x) for x in model.coefficients],
                       float(model.intercept), model)
