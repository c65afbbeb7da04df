"""Guarded refresh that leaves the data tables unchanged when a source is empty or truncated."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, when

from custlake import storage
from custlake.config import Environment
from custlake.operators.stacking import create_metadata_df
from custlake.plans.refresh import publish_layers
from custlake.session import run_concurrently
from custlake.sinks.tables import publish

EMPTY = "empty"
SHORT = "short"
PUBLISHED = "published"
MIN_ROW_COUNT_RATIO = 0.9
# Run history table in the control layer, with one row per source per run.
RUNS_TABLE = "refresh_runs"

_RUN_SCHEMA = "run_no int, as_of date, verdict string, source string, delivered_rows long, earlier_rows long"


class SourceRowCounts(NamedTuple):
    """A source's current row count and its row count in the last published run, if any."""

    source: str
    rows: int
    earlier_rows: int | None


class RefreshRejectedError(RuntimeError):
    """Raised when the ``faulty`` sources fail the row count check. No data table has been modified."""

    def __init__(self, verdict: str, failed_sources: Sequence[SourceRowCounts]):
        details = ", ".join(
            f"{source} has {row_count} rows, and had {previous_count}"
            for source, row_count, previous_count in failed_sources
        )
        super().__init__(f"refused as {verdict}: {details}")
        self.verdict = verdict
        self.faulty = failed_sources


def refresh_if_complete(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    env: Environment,
    as_of: date,
    min_ratio: float = MIN_ROW_COUNT_RATIO,
) -> list[SourceRowCounts]:
    """Check source row counts, write each source to a bronze table of the same name, and publish silver and gold.

    Raises :class:`RefreshRejectedError` if a source is empty or has less than ``min_ratio`` of its last published row
    count. A run is recorded as published only after all tables are, so an interrupted run never becomes the baseline.
    """
    last_run_no, previous_counts = _summarize_run_history(read_run_history(spark, env))
    source_counts = run_concurrently(
        spark,
        lambda name: SourceRowCounts(
            name, sources[name].count(), previous_counts.get(name)
        ),
        sources,
    )
    failures = {
        EMPTY: [counts for counts in source_counts if not counts.rows],
        SHORT: [
            counts
            for counts in source_counts
            if counts.earlier_rows and counts.rows / counts.earlier_rows < min_ratio
        ],
    }
    verdict = next(
        (verdict for verdict, failed_sources in failures.items() if failed_sources),
        PUBLISHED,
    )
    if verdict == PUBLISHED:
        run_concurrently(
            spark, lambda name: publish(sources[name], env.bronze, name), sources
        )
        publish_layers(spark, env, as_of)

    run_records = create_metadata_df(
        spark,
        [(last_run_no + 1, as_of, verdict, *counts) for counts in source_counts],
        _RUN_SCHEMA,
    )
    publish(run_records, env.control, RUNS_TABLE, mode="append")
    if verdict != PUBLISHED:
        raise RefreshRejectedError(verdict, failures[verdict])
    return source_counts


def _summarize_run_history(runs: DataFrame) -> tuple[int, dict[str, int | None]]:
    """Return the latest run number and each source's last published row count, scanning the history once."""
    published_run_no = when(col("verdict") == PUBLISHED, col("run_no"))
    summaries = (
        runs.groupBy("source")
        .agg(F.max("run_no"), max_by("delivered_rows", published_run_no))
        .collect()
    )
    return max((run_no or 0 for _, run_no, _ in summaries), default=0), {
        source: row_count for source, _, row_count in summaries
    }


def read_run_history(spark: SparkSession, env: Environment) -> DataFrame:
    """Read the run history directly from storage, so that it survives a catalog reset."""
    folder = env.control.folder(RUNS_TABLE)
    if not storage.exists(spark, folder):
        return create_metadata_df(spark, [], _RUN_SCHEMA)
    return spark.read.schema(_RUN_SCHEMA).parquet(folder)
