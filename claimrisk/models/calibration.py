"""Probability calibration: map predicted probabilities to observed fraud rates."""

import numpy as np
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame

from claimrisk.functions.sql import aggregate, create_small_dataframe
from claimrisk.models.batches import apply_scalar_udf

CURVE_SCHEMA = {"probability": "double", "calibrated_probability": "double"}


def fit_calibration_curve(scored: DataFrame) -> DataFrame:
    """Fit a least-squares isotonic regression of ``label`` on ``probability`` and return its knots.

    Each step's value is a distinct fraction, so n providers produce at most about n^(2/3) steps.
    """
    rates = aggregate(
        scored, ["probability"], label="avg(label)", weight="double(count(*))"
    )
    fitted = IsotonicRegression(featuresCol="probability", weightCol="weight").fit(
        rates
    )
    knots = list(
        zip(
            fitted.boundaries.toArray().tolist(),
            fitted.predictions.toArray().clip(0, 1).tolist(),
        )
    )
    return create_small_dataframe(
        scored.sparkSession, knots, ", ".join(map(" ".join, CURVE_SCHEMA.items()))
    )


def calibrate(scored: DataFrame, curve: DataFrame) -> DataFrame:
    """Add ``calibrated_probability`` by linear interpolation between the knots of ``curve``, clamped at both ends."""
    inputs, outputs = np.array(sorted(curve.select(*CURVE_SCHEMA).collect())).T
    calibrated = apply_scalar_udf(
        lambda values: np.interp(values[0], inputs, outputs), ["probability"]
    )
    return scored.withColumn("calibrated_probability", calibrated)
