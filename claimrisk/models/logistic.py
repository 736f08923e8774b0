"""Logistic regression on min-max scaled features."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession

from claimrisk.functions.sql import (
    aggregate,
    with_columns,
    literal,
    quoted,
    create_small_dataframe,
)
from claimrisk.models.examples import UNWEIGHTED, prepare_training_set
from claimrisk.models.scaling import RangeScaler, RangeScalerModel
from claimrisk.schemas import FEATURE_NAMES

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LogisticSettings:
    """Hyperparameters for logistic regression.

    The objective is ``loss_weight`` times the weighted sum of log losses, plus an L2 penalty (half the sum of squared
    coefficients) or, if ``sparse``, an L1 penalty. The intercept is not regularised.
    """

    loss_weight: float = 1.0
    sparse: bool = False
    class_weights: tuple[float, float] = UNWEIGHTED
    max_iterations: int = 1000
    tolerance: float = 1e-9


RIDGE = LogisticSettings()
SPARSE = LogisticSettings(
    loss_weight=1.8, sparse=True, class_weights=(0.35, 0.65), tolerance=1e-7
)


class LogisticModel(NamedTuple):
    """A fitted logistic regression. Weights apply to features scaled by their training range, without clipping."""

    features: tuple[str, ...]
    minima: tuple[float, ...]
    maxima: tuple[float, ...]
    weights: tuple[float, ...]
    intercept: float

    def margins(self, values: np.ndarray) -> np.ndarray:
        """Return the log-odds of fraud for a matrix of shape (n_features, n_rows). NaN is treated as 0, like null."""
        margins = np.full(values.shape[1], self.intercept)
        for feature_values, low, high, weight in zip(
            np.nan_to_num(values), self.minima, self.maxima, self.weights
        ):
            margins += weight * ((feature_values - low) / (high - low or 1))
        return margins

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Return fraud probabilities by applying the sigmoid to ``margins``."""
        return np.exp(-np.logaddexp(0, -self.margins(values)))


def fit_logistic(
    df: DataFrame,
    settings: LogisticSettings = RIDGE,
    features: Sequence[str] = FEATURE_NAMES,
) -> LogisticModel:
    """Fit the scaler and the regression in several passes over ``df``. Raise ``ValueError`` if a class is missing."""
    scaler = RangeScaler(inputCols=list(features)).fit(df)
    training_set = prepare_training_set(scaler.transform(df), features)
    if 0 in training_set.counts:
        raise ValueError("Logistic regression needs providers of both labels.")
    # MLlib averages the loss over the total weight, so the penalty has to shrink by the same factor.
    total_weight = sum(
        count * weight
        for count, weight in zip(training_set.counts, settings.class_weights)
    )
    regression = LogisticRegression(
        regParam=1 / (settings.loss_weight * total_weight),
        elasticNetParam=float(settings.sparse),
        standardization=False,
        weightCol="weight",
        maxIter=settings.max_iterations,
        tol=settings.tolerance,
    )
    fitted = regression.fit(training_set.weighted(settings.class_weights))
    iterations = fitted.summary.totalIterations
    level = logging.INFO if iterations < settings.max_iterations else logging.WARNING
    log.log(
        level,
        "Logistic regression used %d of at most %d iterations",
        iterations,
        settings.max_iterations,
    )
    per_feature = (
        features,
        *map(scaler.getOrDefault, ("minima", "maxima")),
        fitted.coefficients.toArray().tolist(),
    )
    return LogisticModel(*map(tuple, per_feature), fitted.intercept)


def coefficients(model: LogisticModel) -> dict[str, float]:
    """Return the coefficient of each scaled feature, in feature order."""
    return dict(zip(model.features, model.weights))


def rank_coefficients(spark: SparkSession, model: LogisticModel) -> DataFrame:
    """Rank features by descending absolute coefficient, breaking ties by feature order."""
    ranking = sorted(coefficients(model).items(), key=lambda item: -abs(item[1]))
    rows = [
        (name, value, abs(value), rank) for rank, (name, value) in enumerate(ranking, 1)
    ]
    return create_small_dataframe(
        spark,
        rows,
        "Feature string, Coefficient double, abs_Coefficients double, importance_rank int",
    )


def explain_logistic(df: DataFrame, model: LogisticModel) -> DataFrame:
    """Scale the features and add their log-odds ``contributions`` and ``base_value``, the mean log-odds of ``df``.

    A contribution is the coefficient times the mean-centred scaled value. ``df`` is scanned twice.
    """
    scaled_df = RangeScalerModel(
        inputCols=model.features, minima=model.minima, maxima=model.maxima
    ).transform(df)
    weights = coefficients(model)
    means = aggregate(
        scaled_df, **{name: f"avg({quoted(name)})" for name in weights}
    ).first()
    terms = [
        f"{literal(weight)} * ({quoted(name)} - {literal(means[name])})"
        for name, weight in weights.items()
    ]
    base_value = model.intercept + sum(
        weight * means[name] for name, weight in weights.items()
    )
    return with_columns(
        scaled_df,
        base_value=literal(base_value),
        contributions=f"array({', '.join(terms)})",
    )
