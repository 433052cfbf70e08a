"""Generalized linear models, which MLlib fits in a few passes that each aggregate a small matrix.

Fitted models are returned as column expressions over their features, so scoring is an ordinary projection.
"""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.scratch import materialize_with_metrics

# A small ridge penalty keeps the fit well defined when features are constant or collinear.
_L2_PENALTY = 1e-3


def log_scale(value: Column | str) -> Column:
    """Return ``log1p(value)``, treating negative and null values as 0."""
    return F.log1p(F.greatest(value, F.lit(0)))


def fit_probability(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return the predicted probability of ``label``.

    Falls back to the Laplace-smoothed base rate if the training data does not contain both classes.
    """
    linear_predictor, label_stats = _fit(train_df, features, label, "binomial")
    if linear_predictor is None:
        return F.lit(
            ((label_stats["highest"] or 0) * label_stats["count"] + 1)
            / (label_stats["count"] + 2)
        )
    return 1 / (1 + F.exp(-linear_predictor))


def fit_amount(
    train_df: DataFrame, features: Sequence[Column], amount: Column
) -> Column:
    """Fit a least squares regression on log ``amount`` and return a finite, non-negative expected amount.

    The log transform keeps outliers from dominating the fit but underestimates the mean, so predictions are
    rescaled to match the total amount in the training data.
    """
    linear_predictor, label_stats = _fit(
        train_df, features, log_scale(amount), "gaussian"
    )
    max_label = F.lit(label_stats["highest"] or 0.0)
    if linear_predictor is None:
        return F.expm1(max_label)
    raw_prediction = F.exp(F.least(linear_predictor, max_label))
    (bias_correction,) = train_df.agg(
        F.sum(F.greatest(amount, F.lit(0))) / F.sum(raw_prediction)
    ).first()
    return bias_correction * raw_prediction


def _fit(
    train_df: DataFrame, features: Sequence[Column], label: Column, family: str
) -> tuple[Column | None, dict]:
    """Fit a GLM and return its linear predictor (None if labels don't vary) and the label count, min and max."""
    double_features = [feature.cast("double") for feature in features]
    labeled_df, label_stats = materialize_with_metrics(
        train_df.select(
            F.array(*double_features).alias("features"),
            label.cast("double").alias("label"),
        ),
        count=F.count("*"),
        lowest=F.min("label"),
        highest=F.max("label"),
    )
    if label_stats["lowest"] == label_stats["highest"]:
        return None, label_stats
    regression = GeneralizedLinearRegression(
        family=family, regParam=_L2_PENALTY, tol=1e-4
    )
    fitted_model = regression.fit(
        labeled_df.withColumn("features", array_to_vector("features"))
    )
    weights = fitted_model.coefficients.toArray().tolist()
    return (
        sum(
            (weight * feature for weight, feature in zip(weights, double_features)),
            fitted_model.intercept,
        ),
        label_stats,
    )
