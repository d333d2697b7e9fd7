"""Linear and logistic regression models, fitted with MLlib and applied as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Light regularization keeps the fit well-defined when features are constant, collinear or perfectly separate the labels.
L2_PENALTY = 1e-4
# Floating-point summation order varies between runs. Rounding the coefficients makes predictions reproducible.
COEFFICIENT_DIGITS = 6


def fit_linear(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a linear regression and return a column that predicts `label`, or 0 if `train_df` is empty."""
    return _fit(train_df, features, label, "gaussian")


def fit_logistic(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return the probability that `label` is true, or 0 if `train_df` is empty."""
    return _fit(train_df, features, label, "binomial")


def _fit(
    train_df: DataFrame, features: Sequence[Column], label: Column, family: str
) -> Column:
    features = [feature.cast("double") for feature in features]
    data = train_df.select(
        array_to_vector(F.array(*features)).alias("features"),
        label.cast("double").alias("label"),
    )
    min_label, max_label = data.selectExpr("min(label)", "max(label)").first()
    if min_label == max_label:
        return F.lit(min_label or 0.0)
    model = GeneralizedLinearRegression(family=family, regParam=L2_PENALTY).fit(data)
    intercept, *weights = (
        round(float(value), COEFFICIENT_DIGITS)
        for value in (model.intercept, *model.coefficients)
    )
    score = sum(
        (feature * weight for feature, weight in zip(features, weights, strict=True)),
        F.lit(intercept),
    )
    return 1 / (1 + F.exp(-score)) if family == "binomial" else score
