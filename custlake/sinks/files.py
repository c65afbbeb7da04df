"""Write a DataFrame to a directory and collect metrics in the same pass."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from custlake import storage

log = logging.getLogger(__name__)

SAVE_MODES = ("overwrite", "append", "error", "ignore")
PREVIEW_ROWS = 5

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_LOSSLESS_CSV_OPTIONS = {
    **_TIMESTAMP_OPTIONS,
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Use zstd: Snappy, Spark's default, barely compresses the hex keys and hashes that make up much of a published table.
WRITE_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "orc": {},
    "json": _TIMESTAMP_OPTIONS,
    "csv": _LOSSLESS_CSV_OPTIONS,
}
# CSV stores null as an empty field and the empty string as "". By default the reader parses both as null,
# so set nullValue to a sentinel that is never written.
READ_OPTIONS = {
    **WRITE_OPTIONS,
    "csv": {
        **_LOSSLESS_CSV_OPTIONS,
        "multiLine": "true",
        "nullValue": "<custlake:csv:null>",
    },
}


class RowCountError(RuntimeError):
    """Raised when a written copy does not have the expected row count."""


@dataclass(frozen=True)
class WriteResult:
    """The output path, row count and any requested metrics of a single write."""

    spark: SparkSession = field(repr=False)
    path: str
    schema: StructType = field(repr=False)
    file_format: str
    rows: int
    metrics: Mapping[str, Any]

    def read(self) -> DataFrame:
        """Read the current contents of the output directory."""
        return self.spark.read.load(
            self.path, self.file_format, self.schema, **READ_OPTIONS[self.file_format]
        )

    def preview(self, num_rows: int = PREVIEW_ROWS) -> list[Row]:
        """Return up to ``num_rows`` rows from the output files, without recomputing the source DataFrame."""
        return self.read().take(num_rows)


WriteCallback = Callable[[WriteResult], None]


def log_preview(written: WriteResult) -> None:
    """Log a preview of the written table. This is the standard write callback for jobs."""
    if log.isEnabledFor(logging.INFO):
        lines = [written.schema.names, *written.preview()]
        log.info(
            "preview of %s\n%s",
            written.path,
            "\n".join(" | ".join(f"{v!s:.40}" for v in row) for row in lines),
        )


def write_files(
    rows: DataFrame,
    path: str,
    *,
    file_format: str = "parquet",
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    metrics: Mapping[str, Column] | None = None,
    **options: str,
) -> WriteResult:
    """Write ``rows`` and collect the row count and the ``metrics`` aggregates in a single Spark action."""
    if file_format not in WRITE_OPTIONS:
        raise ValueError(
            f"unknown file format {file_format!r}; expected one of {', '.join(WRITE_OPTIONS)}"
        )
    if mode not in SAVE_MODES:
        raise ValueError(
            f"unknown write mode {mode!r}; expected one of {', '.join(SAVE_MODES)}"
        )
    spark = rows.sparkSession
    schema = rows.schema.toNullable()
    if mode == "ignore" and storage.exists(spark, path):
        return WriteResult(spark, path, schema, file_format, 0, {})

    if partition_by:
        # Rebalance to avoid small files while still letting Spark split large partitions across tasks.
        rows = rows.hint("rebalance", *partition_by)
    observation = Observation()
    metric_columns = [expr.alias(name) for name, expr in (metrics or {}).items()]
    observed_df = rows.observe(observation, count("*").alias("_rows"), *metric_columns)
    observed_df.write.save(
        path,
        file_format,
        mode,
        list(partition_by),
        **(WRITE_OPTIONS[file_format] | options),
    )

    metric_values = dict(observation.get)
    result = WriteResult(
        spark, path, schema, file_format, metric_values.pop("_rows"), metric_values
    )
    log.info("wrote %d rows to %s %s", result.rows, path, metric_values or "")
    return result
