"""Fit a linear model on the rows flagged ``is_train`` and use it to score all rows.

Features are SQL expressions, and the fitted model is also applied as a plain SQL expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import compress

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.errors import ConvergenceError
from touchline.functions.pitch import clamp

# A small ridge penalty keeps the coefficients finite under collinearity or perfect separation.
_L2_PENALTY = 1e-4
_MAX_LOG_ODDS = 15
_MIN_FEATURE_SPREAD = 1e-6
_MAX_ITERATIONS = 200


def _build_training_examples(
    train_df: DataFrame, label: str, features: list[str]
) -> DataFrame:
    vector = array_to_vector(F.expr(f"array({', '.join(features)})")).alias("features")
    return train_df.select(F.expr(f"double({label}) AS label"), vector)


def _linear_predictor_sql(
    model: LogisticRegressionModel | GeneralizedLinearRegressionModel,
    features: list[str],
) -> str:
    """Return the model's linear predictor as a SQL expression."""
    terms = (
        f"{float(weight)}D * {feature}"
        for weight, feature in zip(model.coefficients, features)
    )
    return "(" + " + ".join([f"{model.intercept}D", *terms]) + ")"


def _profile_features(
    train_df: DataFrame, features: Sequence[str], *aggregates: str
) -> tuple[list[str], tuple]:
    """Return the non-constant ``features`` cast to double and the values of ``aggregates``, in a single pass.

    A constant feature is not regularised and is collinear with the intercept, which makes the system singular.
    """
    numeric_features = [f"coalesce(double({feature}), 0D)" for feature in features]
    spread_checks = (
        f"max({expr}) - min({expr}) > {_MIN_FEATURE_SPREAD} * max(abs({expr}))"
        for expr in numeric_features
    )
    stats = train_df.selectExpr(*spread_checks, *aggregates).first()
    return list(compress(numeric_features, stats)), stats[len(numeric_features) :]


def with_probability(
    df: DataFrame, label: str, features: Sequence[str], output_column: str
) -> DataFrame:
    """Add the logistic regression probability of the boolean ``label``, strictly between 0 and 1."""
    train_df = df.filter("is_train")
    features, (num_examples, num_positives) = _profile_features(
        train_df, features, "count(*)", f"count_if({label})"
    )
    if num_positives in (0, num_examples) or not features:
        return df.withColumn(
            output_column, F.lit((num_positives + 1) / (num_examples + 2))
        )
    estimator = LogisticRegression(
        regParam=max(_L2_PENALTY, 1 / num_examples), maxIter=_MAX_ITERATIONS, tol=1e-4
    )
    model = estimator.fit(_build_training_examples(train_df, label, features))
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise ConvergenceError(
            f"The model of {label} did not settle in {_MAX_ITERATIONS} steps."
        )
    scored = df.selectExpr("*", f"{_linear_predictor_sql(model, features)} AS log_odds")
    log_odds = clamp("log_odds", -_MAX_LOG_ODDS, _MAX_LOG_ODDS)
    return scored.selectExpr(
        *df.columns, f"1 / (1 + exp(-({log_odds}))) AS {output_column}"
    )


def with_estimate(
    df: DataFrame, label: str, features: Sequence[str], output_column: str
) -> DataFrame:
    """Add a least-squares estimate of the numeric ``label``, or zero if no training row has a label."""
    train_df = df.filter(f"is_train AND {label} IS NOT NULL")
    features, (label_range, label_mean) = _profile_features(
        train_df, features, f"max({label}) - min({label})", f"avg({label})"
    )
    if not label_range or not features:
        return df.withColumn(output_column, F.lit(label_mean or 0.0))
    estimator = GeneralizedLinearRegression(
        family="gaussian", regParam=_L2_PENALTY * label_range
    )
    model = estimator.fit(_build_training_examples(train_df, label, features))
    return df.selectExpr(
        "*", f"{_linear_predictor_sql(model, features)} AS {output_column}"
    )
