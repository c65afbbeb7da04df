"""Spend forecasting for each buyer over the next 180 days."""

from __future__ import annotations

import logging
from datetime import date
from typing import NamedTuple

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    expm1,
    greatest,
    lit,
    log1p,
    sqrt,
    stddev_pop,
)

from custlake.models.features import build_buyer_features
from custlake.models.store import (
    get_latest_version_path,
    log_model_metrics,
    save_version,
)

log = logging.getLogger(__name__)

HORIZON_DAYS = 180


class ForecastErrors(NamedTuple):
    """RMSE of ln(1 + spend) for the model, the past-spend baseline and the best constant baseline."""

    model: float | None
    past_spend: float | None
    constant: float | None


def forecast_spend(purchases: DataFrame, cutoff: date, model_folder: str) -> DataFrame:
    """Train on all history before ``cutoff``, save the model, and forecast for every buyer with a prior purchase.

    The model is a log-log linear regression, solved with the normal equations in a single pass over the data.
    """
    training_df, scoring_df, odds_ratio = build_buyer_features(
        purchases, cutoff, HORIZON_DAYS
    )
    if training_df.isEmpty():
        log.warning(
            "nobody has had a day on which to return before %s; the past spend is repeated",
            cutoff,
        )
        forecast = scoring_df.withColumn(
            "predicted_spend", col("recent_spend").cast("double")
        )
    else:
        estimator = LinearRegression(
            weightCol="weight", solver="normal", regParam=0.001
        )
        model = estimator.fit(
            training_df.withColumn(
                "label",
                log1p(
                    col("later_spend") * _estimate_spend_growth(training_df, odds_ratio)
                ),
            )
        )
        save_version(purchases.sparkSession, model, model_folder)
        forecast = score_spend(scoring_df, model_folder)
    result = forecast.select(
        "customer_id",
        col("recent_spend").alias("past_spend"),
        col("later_spend").alias("actual_spend"),
        "predicted_spend",
    )
    log_model_metrics(
        purchases.sparkSession,
        model_folder,
        cutoff,
        compute_forecast_errors(result)._asdict(),
    )
    return result


def _estimate_spend_growth(training_df: DataFrame, odds_ratio: float) -> float:
    """Estimate the factor that scales a repeat buyer's spend from one training period to the full horizon.

    Total spend scales by ``odds_ratio``, but is spread over more buyers.
    """
    if odds_ratio == 1:
        return 1.0
    repurchase_rate = training_df.agg(
        avg((col("later_orders") > 0).cast("int"))
    ).first()[0]
    return 1 + (odds_ratio - 1) * repurchase_rate


def score_spend(features: DataFrame, model_folder: str) -> DataFrame:
    """Add the saved model's ``predicted_spend`` to rows from :func:`custlake.models.features.build_buyer_features`."""
    predictions = LinearRegressionModel.load(
        get_latest_version_path(features.sparkSession, model_folder)
    ).transform(features)
    return predictions.select(
        *features.columns,
        expm1(greatest("prediction", lit(0.0))).alias("predicted_spend"),
    )


def compute_forecast_errors(forecast: DataFrame) -> ForecastErrors:
    log_actual = log1p("actual_spend")
    errors = [
        sqrt(avg((log1p(name) - log_actual) ** 2))
        for name in ("predicted_spend", "past_spend")
    ]
    return ForecastErrors(*forecast.agg(*errors, stddev_pop(log_actual)).first())
