"""Calibrate high-risk scores: the probability that a high week really follows, as far as past weeks show.

The calibration is the non-decreasing step function with the least squared error, joined by
straight lines between neighbouring scores.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionrisk.operators.features import KEYS
from regionrisk.operators.panel import week_index


def with_roles(test: DataFrame) -> DataFrame:
    """Test rows with ``role``: 'fit' in the first half of their weeks, rounded up, 'check' in the others."""
    weeks = week_index(test)
    half = F.ceil(weeks.select(F.count("*")).scalar() / 2)
    roles = weeks.select("week", F.when(F.col("week_index") <= half, "fit").otherwise("check").alias("role"))
    return test.join(F.broadcast(roles), "week")


def fit_calibration(scored: DataFrame) -> IsotonicRegressionModel:
    """Fit on the 'fit' rows of ``scored`` (role, actual_high, raw_probability); each row counts once."""
    rows = scored.where("role = 'fit'").select("raw_probability", F.col("actual_high").cast("double").alias("label"))
    return IsotonicRegression(featuresCol="raw_probability").fit(rows)


def calibrated(model: IsotonicRegressionModel, scored: DataFrame) -> DataFrame:
    """``scored`` with its calibrated_probability, constant beyond the lowest and highest score of the fit."""
    out = model.setFeaturesCol("raw_probability").setPredictionCol("calibrated_probability").transform(scored)
    return out.select(*KEYS, "role", "actual_high", "raw_probability", F.least(F.greatest("calibrated_probability", F.lit(0.0)), F.lit(1.0)).alias("calibrated_probability"))


def calibration_errors(rows: DataFrame) -> DataFrame:
    """Mean squared error of the 'check' rows before and after calibration."""
    error = lambda c: F.avg((F.col(c) - F.col("actual_high").cast("double")) ** 2)
    return rows.where("role = 'check'").agg(error("raw_probability").alias("raw_error"), error("calibrated_probability").alias("calibrated_error"))
