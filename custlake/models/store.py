"""Versioned model storage. Each training run adds a new version, so the model in use is never overwritten."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date, datetime, timezone

from pyspark.ml.util import MLWritable
from pyspark.sql import SparkSession
from pyspark.sql.functions import current_timestamp

from custlake import storage
from custlake.operators.stacking import create_metadata_df
from custlake.sinks.files import write_files

log = logging.getLogger(__name__)

_COMPLETION_MARKER = "_COMPLETE"


def save_version(spark: SparkSession, model: MLWritable, folder: str) -> str:
    """Save ``model`` as a timestamped version and return its path. Partial saves lack the marker and are ignored."""
    path = f"{folder}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}"
    model.save(path)
    storage.touch(spark, f"{path}/{_COMPLETION_MARKER}")
    return path


def get_latest_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest complete model version in ``folder``."""
    markers = storage.glob(spark, f"{folder}/*/{_COMPLETION_MARKER}")
    if not markers:
        raise FileNotFoundError(f"no model has been saved in {folder}")
    return max(markers).removesuffix(f"/{_COMPLETION_MARKER}")


def log_model_metrics(
    spark: SparkSession, folder: str, cutoff: date, metrics: Mapping[str, float | None]
) -> None:
    """Log metrics for the period after ``cutoff`` and append them to ``<folder>/quality`` to track model decay."""
    log.info("quality of %s after %s: %s", folder, cutoff, metrics)
    metrics_df = create_metadata_df(
        spark,
        [(cutoff, *item) for item in metrics.items()],
        "cutoff date, measure string, value double",
    )
    write_files(
        metrics_df.withColumn("measured_at", current_timestamp()),
        f"{folder}/quality",
        mode="append",
    )
