"""Publish a layer's tables as one release, so that readers do not see the output of a partial run."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from custlake import storage
from custlake.config import Layer
from custlake.session import run_concurrently
from custlake.sinks import catalog
from custlake.sinks.files import WriteCallback, WriteResult, log_preview, write_files
from custlake.sinks.standby import clear_standby, standby_folder

RELEASE_PROPERTY = "custlake.release"
ROWS_PROPERTY = "custlake.rows"


class MixedReleaseError(RuntimeError):
    """Raised when related tables were published by different runs."""


class ShrunkTableError(RuntimeError):
    """Raised when a table's row count has dropped by more than the allowed fraction since its last release."""


class Release:
    """Write several tables, then register them all on commit.

    Every table ends up in ``<layer path>/<table>`` and is overwritten in place by default. An ``atomic`` release never
    writes to a location the catalog points to. It stages such a table in its standby folder, updates the catalog once
    all tables are written, and only then copies the table to its primary location and points the catalog back. An
    interrupted run therefore leaves every table intact, and the next run overwrites any leftover files.

    An empty or truncated source would wipe out all downstream tables. Setting ``max_shrink`` makes the release atomic
    and fails it, leaving the previous tables in place, if a table loses more than that fraction of its rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        layer: Layer,
        *,
        atomic: bool = False,
        max_shrink: float | None = None,
        report: WriteCallback = log_preview,
    ):
        self._spark = spark
        self._layer = layer
        self._atomic = atomic or max_shrink is not None
        self._max_shrink = max_shrink
        self._report = report
        self._id = uuid4().hex
        self._written: dict[str, WriteResult] = {}

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write one table and read it back for use in downstream tables."""
        table = self._layer.table(name)
        path = self._layer.folder(name)
        entry = catalog.describe_table(self._spark, table)
        if entry and entry.location == storage.qualify_path(self._spark, path):
            if self._atomic:
                path = standby_folder(self._layer, name)
            else:
                self._mark_as_changing(name)
        result = write_files(rows, path)
        previous_count = int(entry.properties.get(ROWS_PROPERTY, 0)) if entry else 0
        if (
            self._max_shrink is not None
            and previous_count - result.rows > previous_count * self._max_shrink
        ):
            raise ShrunkTableError(
                f"{table} would go from {previous_count} to {result.rows} rows"
            )
        self._written[name] = result
        self._report(result)
        return result.read()

    def commit(self) -> dict[str, WriteResult]:
        """Register all written tables, then copy those in standby folders to their primary locations."""
        for name, result in self._written.items():
            # A table's location and release ID are set in separate catalog calls, and the run may fail between them.
            if self._spark.catalog.tableExists(self._layer.table(name)):
                self._mark_as_changing(name)
            self._register(name, result)
        return dict(
            zip(
                self._written,
                run_concurrently(self._spark, self._bring_home, self._written),
            )
        )

    def _bring_home(self, name: str) -> WriteResult:
        result = self._written[name]
        primary_path = self._layer.folder(name)
        if result.path != primary_path:
            result = write_files(result.read(), primary_path)
            self._register(name, result)
        clear_standby(self._spark, self._layer, name)
        return result

    def _mark_as_changing(self, name: str) -> None:
        catalog.set_properties(
            self._spark,
            self._layer.table(name),
            {RELEASE_PROPERTY: f"{name} is being replaced"},
        )

    def _register(self, name: str, result: WriteResult) -> None:
        properties = {RELEASE_PROPERTY: self._id, ROWS_PROPERTY: str(result.rows)}
        catalog.register(
            self._spark,
            self._layer,
            name,
            result.path,
            result.schema,
            properties=properties,
        )


def require_one_release(spark: SparkSession, tables: Sequence[str]) -> None:
    """Raise ``MixedReleaseError`` if the tables belong to different releases, e.g. after an interrupted run."""
    releases = {
        table: catalog.describe_table(spark, table).properties.get(RELEASE_PROPERTY)
        for table in tables
    }
    if len(set(releases.values())) > 1:
        raise MixedReleaseError(
            f"run the job that publishes these tables again: {releases}"
        )
