"""Behavioural clustering of buyers, as an alternative to the rule-based segments."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, lit, log1p, stddev_pop

from custlake.analytics.buyers import compute_rfm_metrics
from custlake.models.features import assemble_feature_vector
from custlake.sinks.files import write_files
from custlake.workspace import allocate_scratch_folder

RFM_COLUMNS = ("recency_days", "frequency", "monetary")


def cluster_buyers(
    purchases: DataFrame, as_of: date, num_clusters: int = 5, seed: int = 7
) -> DataFrame:
    """Assign each buyer a ``cluster_no`` using k-means on log-transformed, standardised RFM metrics."""
    scaling_stats = {
        name: array(avg(log1p(name)), stddev_pop(log1p(name))) for name in RFM_COLUMNS
    }
    folder = allocate_scratch_folder(purchases.sparkSession, "buyers")
    write_result = write_files(
        compute_rfm_metrics(purchases, as_of), folder, metrics=scaling_stats
    )
    buyers = write_result.read()
    if not write_result.rows:
        return buyers.withColumn("cluster_no", lit(0))

    scaled_columns = [
        (log1p(name) - mean) / (stddev or 1)
        for name, (mean, stddev) in write_result.metrics.items()
    ]
    features = buyers.select("*", assemble_feature_vector(scaled_columns))
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=50,
        tol=0.01,
        solver="row",
        predictionCol="cluster_no",
    ).fit(features)
    return model.transform(features).drop("features")
