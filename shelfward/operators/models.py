"""Linear models, fitted with MLlib and returned as plain column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfward.schemas import DOUBLE, struct_of
from shelfward.sources.tables import literal_table

# Partial sums are merged in nondeterministic order, adding floating-point noise to the coefficients.
# Rounding makes the model reproducible for the same training data.
COEFFICIENT_DIGITS = 6


def fit_linear(
    training_data: DataFrame,
    features: Sequence[str],
    label: str,
    weight: str,
    l2_penalty: float = 0.1,
) -> Column:
    """Fit a weighted ridge regression of ``label`` on ``features`` with no intercept and return the prediction column.

    The L2 penalty is applied by adding one synthetic row per feature, so the fit is well defined for any
    number of training rows. With MLlib's built-in regularization, it is undefined for a constant label.
    """
    schema = struct_of(**dict.fromkeys([*features, label, weight], DOUBLE))
    penalty_rows = [
        [*(float(name == feature) for name in features), 0.0, l2_penalty]
        for feature in features
    ]
    training_data = training_data.select(*schema.names).union(
        literal_table(training_data.sparkSession, penalty_rows, schema)
    )
    return _fit_score_expression(
        LinearRegression(labelCol=label, weightCol=weight, fitIntercept=False),
        training_data,
        features,
    )


def fit_logistic(
    training_data: DataFrame, features: Sequence[str], label: str, weight: str
) -> Column:
    """Fit a logistic regression and return the probability that the boolean ``label`` is true.

    The training data must contain both classes.
    """
    estimator = GeneralizedLinearRegression(
        family="binomial", labelCol=label, weightCol=weight, regParam=1e-4, tol=1e-3
    )
    log_odds = _fit_score_expression(
        estimator,
        training_data.withColumn(label, F.col(label).cast("double")),
        features,
    )
    return 1 / (1 + F.exp(-log_odds))


def _fit_score_expression(
    estimator: LinearRegression | GeneralizedLinearRegression,
    training_data: DataFrame,
    features: Sequence[str],
) -> Column:
    model = estimator.fit(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(
            training_data
        )
    )
    intercept, *coefficients = (
        round(float(value), COEFFICIENT_DIGITS)
        for value in (model.intercept, *model.coefficients)
    )
    return sum(
        (
            coefficient * F.col(name)
            for coefficient, name in zip(coefficients, features)
        ),
        F.lit(intercept),
    )
