"""Linear models over named feature expressions, fitted with MLlib and scored as column expressions."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.scratch import materialize

# Minimal L2 regularization to keep coefficients finite under collinearity or perfect separation.
_RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one coefficient per named feature."""

    intercept: float
    coefficients: Mapping[str, float] = field(default_factory=dict)

    def score(self, features: Mapping[str, Column]) -> Column:
        """Return the linear predictor as a column expression, without ML vectors or a UDF."""
        terms = (
            coefficient * features[name]
            for name, coefficient in self.coefficients.items()
        )
        return sum(terms, F.lit(self.intercept))


def fit_least_squares(
    df: DataFrame, features: Mapping[str, Column], label: Column, weight: Column
) -> LinearModel:
    """Fit a weighted least squares model. Empty input gives a model that predicts 0."""
    # Count features repeat often, so collapse rows with identical features into one with their weighted mean label.
    examples = materialize(
        df.groupBy(_feature_array(features)).agg(
            (F.sum(label * weight) / F.sum(weight)).alias("label"),
            F.sum(weight).alias("weight"),
        ),
        least=F.min("label"),
        greatest=F.max("label"),
    )
    if examples.metrics["least"] == examples.metrics["greatest"]:
        return LinearModel(examples.metrics["least"] or 0.0)
    return _fit(
        LinearRegression(weightCol="weight", regParam=_RIDGE_PENALTY, solver="normal"),
        examples.frame,
        features,
    )


def fit_logistic_regression(
    df: DataFrame, features: Mapping[str, Column], label: Column
) -> LinearModel:
    """Fit logistic regression on a boolean label. With only one class, the model predicts the smoothed base rate."""
    examples = materialize(
        df.groupBy(_feature_array(features), label.cast("double").alias("label")).agg(
            F.count("*").alias("weight")
        ),
        positive=F.coalesce(F.sum(F.col("weight") * F.col("label")), F.lit(0)),
        negative=F.coalesce(F.sum(F.col("weight") * (1 - F.col("label"))), F.lit(0)),
    )
    positive = examples.metrics["positive"]
    negative = examples.metrics["negative"]
    if not positive or not negative:
        return LinearModel(math.log((positive + 1) / (negative + 1)))
    return _fit(
        LogisticRegression(weightCol="weight", regParam=_RIDGE_PENALTY, maxIter=25),
        examples.frame,
        features,
    )


def _feature_array(features: Mapping[str, Column]) -> Column:
    return F.array(*(feature.cast("double") for feature in features.values())).alias(
        "features"
    )


def _fit(estimator, examples: DataFrame, features: Mapping[str, Column]) -> LinearModel:
    model = estimator.fit(examples.withColumn("features", array_to_vector("features")))
    return LinearModel(
        model.intercept,
        dict(zip(features, model.coefficients.toArray().tolist(), strict=True)),
    )
