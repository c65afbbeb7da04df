"""Churn prediction: which recent buyers will place no order in the next 90 days."""

from __future__ import annotations

import logging
from datetime import date
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit

from custlake.functions.segments import ACTIVE_DAYS, CHURNED_DAYS
from custlake.models.features import build_buyer_features
from custlake.models.store import (
    get_latest_version_path,
    log_model_metrics,
    save_version,
)

log = logging.getLogger(__name__)

SCORE_BINS = 1_000


class ChurnMetrics(NamedTuple):
    area_under_roc: float | None
    mean_score: float | None
    lapsed_share: float | None


def predict_lapses(purchases: DataFrame, cutoff: date, model_folder: str) -> DataFrame:
    """Train on all history before ``cutoff``, save the model, and score buyers active in the preceding year."""
    feature_sets = build_buyer_features(purchases, cutoff, ACTIVE_DAYS)
    training_df, scoring_df = (
        df.filter(col("recency_days") <= CHURNED_DAYS).withColumn(
            "lapsed", col("later_orders") == 0
        )
        for df in (feature_sets.training, feature_sets.current)
    )
    if training_df.isEmpty():
        log.warning(
            "nobody has had a day on which to return before %s; every buyer gets even odds",
            cutoff,
        )
        predictions = scoring_df.withColumn("lapse_score", lit(0.5))
    else:
        estimator = LogisticRegression(
            weightCol="weight", regParam=0.002, maxIter=30, tol=1e-5
        )
        model = estimator.fit(
            training_df.withColumn("label", col("lapsed").cast("double"))
        )
        save_version(purchases.sparkSession, model, model_folder)
        predictions = score_churn(scoring_df, model_folder)
    log_model_metrics(
        purchases.sparkSession,
        model_folder,
        cutoff,
        evaluate_churn_scores(predictions)._asdict(),
    )
    return predictions.select("customer_id", "lapsed", "lapse_score")


def score_churn(features: DataFrame, model_folder: str) -> DataFrame:
    """Add the saved model's ``lapse_score`` to rows from :func:`custlake.models.features.build_buyer_features`."""
    predictions = LogisticRegressionModel.load(
        get_latest_version_path(features.sparkSession, model_folder)
    ).transform(features)
    return predictions.select(
        *features.columns, vector_to_array("probability")[1].alias("lapse_score")
    )


def evaluate_churn_scores(predictions: DataFrame) -> ChurnMetrics:
    """Compute ROC AUC, mean score and observed churn rate from a histogram of ``SCORE_BINS`` score bins."""
    bins = (
        predictions.groupBy(floor(col("lapse_score") * SCORE_BINS))
        .agg(count_if("lapsed"), count_if(~col("lapsed")), F.sum("lapse_score"))
        .collect()
    )
    lapsed = retained = score_sum = concordant_pairs = 0
    for _, bin_lapsed, bin_retained, bin_score_sum in sorted(bins):
        concordant_pairs += bin_lapsed * (retained + bin_retained / 2)
        lapsed = lapsed + bin_lapsed
        retained = retained + bin_retained
        score_sum = score_sum + bin_score_sum
    if not bins:
        return ChurnMetrics(None, None, None)
    auc = concordant_pairs / (lapsed * retained) if lapsed and retained else None
    return ChurnMetrics(
        auc, score_sum / (lapsed + retained), lapsed / (lapsed + retained)
    )
