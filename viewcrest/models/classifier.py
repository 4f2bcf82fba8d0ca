"""Logistic regression that also handles single-class or empty training data.

Only the coefficients are kept, and they are applied as column expressions. A fitted Spark model
references its session, and cannot be serialized to a task once that session has used an
`Observation`.
"""

from math import log
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp

from viewcrest.functions.aggregates import total

MAX_ITERATIONS = 30
TOLERANCE = 1e-4


class LinearModel(NamedTuple):
    """Model whose log-odds are `intercept` plus the dot product of `coefficients` and the features."""

    intercept: float
    coefficients: list[float]


def fit_classifier(examples: DataFrame, feature_count: int) -> LinearModel:
    """Fit a logistic regression on a `features` vector, a boolean `label` and a `weight`.

    The L2 penalty is equivalent to a standard normal prior on each coefficient, so it shrinks the
    coefficients of rare features and weakens as the training set grows. With fewer than two classes,
    the model always predicts the smoothed base rate.
    """
    total_weight, positive_weight = examples.agg(
        total("weight"), total("weight", col("label"))
    ).first()
    if positive_weight in (0, total_weight):
        return LinearModel(
            log((positive_weight + 1) / (total_weight - positive_weight + 1)),
            [0.0] * feature_count,
        )
    model = LogisticRegression(
        weightCol="weight",
        regParam=1 / total_weight,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    ).fit(examples.withColumn("label", col("label").cast("double")))
    return LinearModel(model.intercept, model.coefficients.toArray().tolist())


def probability(log_odds: Column) -> Column:
    """Convert log-odds to a probability with the logistic function."""
    return 1 / (1 + exp(-log_odds))
