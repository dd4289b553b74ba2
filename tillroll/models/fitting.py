"""Linear models fitted with MLlib and returned as plain column expressions."""

import sys
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.scratch import materialize

# Light regularisation keeps the fit stable when features are nearly collinear.
_REG_PARAM = 1e-3


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return the predicted probability that ``label`` is true."""
    train_df, min_label, max_label = _prepare_training_set(examples, features, label)
    if min_label == max_label:
        # Fall back to Laplace smoothing when the training set is empty or has only one class.
        count = train_df.count()
        return F.lit((count * min_label + 1) / (count + 2))
    model = LogisticRegression(regParam=_REG_PARAM, tol=1e-4).fit(train_df)
    return 1 / (
        1 + F.exp(-_weighted_sum(model.intercept, model.coefficients, features))
    )


def fit_amount(
    examples: DataFrame, features: Sequence[Column], log_amount: Column
) -> Column:
    """Fit least squares to ``log_amount``, i.e. ln(1 + amount), and return the predicted amount.

    The log scale yields a typical amount rather than a mean, making it robust to a single bulk
    order. Predictions are non-negative and may exceed the largest amount in the training set.
    """
    train_df, min_label, max_label = _prepare_training_set(
        examples, features, log_amount
    )
    if min_label == max_label:
        return F.expm1(F.lit(max_label))
    model = LinearRegression(regParam=_REG_PARAM, solver="normal").fit(train_df)
    log_prediction = _weighted_sum(model.intercept, model.coefficients, features)
    # The upper bound only guards against overflow to infinity.
    return F.least(
        F.expm1(F.greatest(log_prediction, F.lit(0.0))), F.lit(sys.float_info.max)
    )


def _prepare_training_set(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> tuple[DataFrame, float, float]:
    """Return the materialized training set and its min and max label (both zero if empty)."""
    vector = array_to_vector(F.array(*(feature.cast("double") for feature in features)))
    train_df = materialize(
        examples.select(vector.alias("features"), label.cast("double").alias("label")),
        "examples",
    )
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    return train_df, min_label or 0.0, max_label or 0.0


def _weighted_sum(
    intercept: float, weights: Sequence[float], features: Sequence[Column]
) -> Column:
    return sum(
        (float(w) * feature for w, feature in zip(weights, features)), F.lit(intercept)
    )
