"""A merge-on-read table on plain Parquet that applies change batches exactly once, without a full rewrite per batch."""

from __future__ import annotations

import re
from itertools import pairwise, takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from custlake import storage
from custlake.config import Layer, quoted
from custlake.operators.skew import lookup_join
from custlake.sinks import catalog
from custlake.sinks.files import write_files

TOMBSTONE_COLUMN = "_removed"
SNAPSHOT = "snapshot"
BATCHES_PER_SNAPSHOT = 32
# Row limit per Parquet page in sorted tables, where filters skip pages that contain no matching values.
SORTED_PAGE_ROWS = 1000

_COMMIT_MARKER = "_COMMITTED"
_BATCH_NAME_PATTERN = r"[\w.-]+"


class Version(NamedTuple):
    """A committed batch or snapshot. "snapshot" supersedes all earlier versions; "snapshot.8" supersedes the last 8."""

    number: int
    batch: str

    @property
    def is_snapshot(self) -> bool:
        return self.batch.startswith(SNAPSHOT)

    @property
    def replaces(self) -> slice:
        return slice(-int(self.batch.partition(".")[2] or 0), None)


class IncrementalTable:
    """A snapshot plus one directory of changed rows per batch, published as a catalog view that merges them on read.

    With a ``key``, each batch is an upsert that replaces all rows for the keys it contains; without one, the table is
    append-only. A batch is committed once its marker file exists, so interrupted writes are invisible and replayed
    batches are skipped. The commit markers are the only state: a new process can resume from them even with an empty
    catalog. Concurrent writers are not supported.

    Reads join the stored rows to the keys changed since the snapshot, which Spark broadcasts while they are small
    enough. Beyond that, :meth:`read` salts hot keys and the view relies on AQE to split skewed partitions. A new
    snapshot every ``batches_per_snapshot`` batches limits the changes to merge. Append-only tables use tiered
    compaction instead: they merge only those batches, then each group of that many merged versions, so the directory
    count and write amplification grow logarithmically with the number of batches.

    Files are sorted by the ``sorted_by`` column, if given, to enable data skipping for filters on it.
    """

    def __init__(
        self,
        spark: SparkSession,
        layer: Layer,
        name: str,
        key: str | None = None,
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
        sorted_by: str | None = None,
    ):
        self.path = storage.qualify_path(spark, layer.folder(name))
        self.view = layer.table(name)
        self._spark = spark
        self._layer = layer
        self._key = key
        self._sorted_by = sorted_by
        self._batches_per_snapshot = batches_per_snapshot
        self._stored = layer.table(f"{name}_versions")
        self._schema: StructType | None = None

        self._versions = sorted(
            map(
                _parse_version,
                storage.glob(spark, f"{self.path}/version=*/batch=*/{_COMMIT_MARKER}"),
            )
        )
        if self._versions:
            self._create(spark.read.parquet(self._folder(self._versions[-1])).schema)
            self._publish()

    @property
    def exists(self) -> bool:
        return bool(self._versions)

    @property
    def batches(self) -> list[str]:
        """The IDs of the applied batches, oldest first."""
        return [version.batch for version in self._versions if not version.is_snapshot]

    def has(self, batch_id: object) -> bool:
        return str(batch_id) in self.batches

    def start(self, df: DataFrame) -> None:
        """Publish the initial snapshot, unless the table already exists."""
        if not self.exists:
            self._commit(SNAPSHOT, df.withColumn(TOMBSTONE_COLUMN, lit(False)))

    def apply(
        self, batch_id: object, df: DataFrame, removed: Column | None = None
    ) -> None:
        """Commit a batch unless it was already applied. Rows matching ``removed`` are tombstones for their keys."""
        if not re.fullmatch(_BATCH_NAME_PATTERN, str(batch_id)) or str(
            batch_id
        ).startswith(SNAPSHOT):
            raise ValueError(f"{batch_id!r} cannot name a batch")
        if self.has(batch_id):
            return
        self._commit(
            str(batch_id),
            df.withColumn(TOMBSTONE_COLUMN, lit(False) if removed is None else removed),
        )
        if self._key and len(self._needed(self._versions)) > self._batches_per_snapshot:
            self._commit(SNAPSHOT, self._merged(self._versions))
        while not self._key and len(tier_versions := self._newest_peers()) >= max(
            self._batches_per_snapshot, 2
        ):
            self._commit(
                f"{SNAPSHOT}.{len(tier_versions)}", self._rows_of(tier_versions)
            )

    def read(self) -> DataFrame:
        """Return the current table state."""
        return self._live(self._versions)

    def before(self, batch_id: object) -> DataFrame:
        """Return the table state immediately before the given batch was applied."""
        return self._live(self._versions[: self._position(batch_id)])

    def after(self, batch_id: object) -> DataFrame:
        """Return the table state immediately after the given batch was applied."""
        return self._live(self._versions[: self._position(batch_id) + 1])

    def unmerged(self) -> DataFrame:
        """Return all rows in the active versions, including superseded rows and tombstones. This avoids a join."""
        return self._rows_of(self._needed(self._versions))

    def changes(self, *batch_ids: object) -> DataFrame:
        """Return the rows written by the given batches (all by default), including ``batch`` and ``TOMBSTONE_COLUMN``."""
        selected_batches = set(map(str, batch_ids or self.batches))
        return self._rows_of(
            [version for version in self._versions if version.batch in selected_batches]
        ).drop("version")

    def superseded_folders(self) -> list[str]:
        """List the directories whose Parquet files a retention policy may delete.

        Their commit markers record which batches were applied and must be kept.
        """
        active_versions = self._needed(self._versions)
        return [
            self._folder(version)
            for version in self._versions
            if version not in active_versions
        ]

    def _position(self, batch_id: object) -> int:
        return [version.batch for version in self._versions].index(str(batch_id))

    def _folder(self, version: Version) -> str:
        return f"{self.path}/version={version.number}/batch={version.batch}"

    def _needed(self, versions: list[Version]) -> list[Version]:
        """Return the active versions, meaning those not superseded by a snapshot."""
        if not versions:
            raise ValueError(f"nothing has been stored in {self.path} yet")
        active_versions: list[Version] = []
        for version in versions:
            if version.is_snapshot:
                del active_versions[version.replaces]
            active_versions.append(version)
        return active_versions

    def _newest_peers(self) -> list[Version]:
        """Return the latest active versions in the same compaction tier, inferred from gaps between version numbers."""
        active_versions = self._needed(self._versions)
        spans = [
            current - previous
            for previous, current in pairwise(
                [-1, *(version.number for version in active_versions)]
            )
        ]
        return active_versions[
            -len(list(takewhile(lambda span: span == spans[-1], reversed(spans)))) :
        ]

    def _rows_of(self, versions: list[Version]) -> DataFrame:
        schema = (
            StructType(self._schema.fields[:])
            .add("version", "integer")
            .add("batch", "string")
        )
        paths = [storage.escaped(self._folder(version)) for version in versions]
        return (
            self._spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def _merged(self, versions: list[Version]) -> DataFrame:
        """Return each key's rows from the latest version that contains it, including tombstones."""
        base_version, *delta_versions = self._needed(versions)
        df = self._rows_of([base_version, *delta_versions])
        if not (self._key and delta_versions):
            return df
        version = col("version")
        latest_versions_df = (
            df.filter(version > base_version.number)
            .groupBy(self._key)
            .agg(F.max(version).alias("_newest"))
        )
        return lookup_join(df, latest_versions_df, self._key, "left").filter(
            version == coalesce("_newest", version)
        )

    def _live(self, versions: list[Version]) -> DataFrame:
        return (
            self._merged(versions)
            .filter(~col(TOMBSTONE_COLUMN))
            .select(self._columns())
        )

    def _columns(self) -> list[str]:
        return [quoted(name) for name in self._schema.names if name != TOMBSTONE_COLUMN]

    def _view_text(self) -> str:
        """Build the view's SQL query, which returns the same rows as :meth:`read`."""
        version_numbers = [
            str(version.number) for version in self._needed(self._versions)
        ]
        from_clause = f"{self._stored} stored"
        if self._key and version_numbers[1:]:
            key = quoted(self._key)
            from_clause += f"""
                ANTI JOIN (
                    SELECT {key}, max(version) AS version FROM {self._stored}
                    WHERE version IN ({", ".join(version_numbers[1:])}) GROUP BY {key}
                ) newer ON newer.{key} = stored.{key} AND newer.version > stored.version"""
        columns = ", ".join(self._columns())
        return f"SELECT {columns} FROM {from_clause} WHERE stored.version IN ({', '.join(version_numbers)}) AND NOT {TOMBSTONE_COLUMN}"

    def _commit(self, batch_id: str, df: DataFrame) -> None:
        version = Version(
            self._versions[-1].number + 1 if self._versions else 0, batch_id
        )
        options = {}
        if self._schema is not None:
            df = df.select(*map(quoted, self._schema.names)).to(self._schema)
        if self._sorted_by:
            if version.is_snapshot:
                df = df.repartitionByRange(
                    self._sorted_by, F.hash(*map(quoted, df.columns))
                )
            df = df.sortWithinPartitions(self._sorted_by)
            options["parquet.page.row.count.limit"] = str(SORTED_PAGE_ROWS)
        write_result = write_files(df, self._folder(version), **options)
        storage.touch(self._spark, f"{write_result.path}/{_COMMIT_MARKER}")
        self._versions.append(version)
        if self._schema is None:
            self._create(write_result.schema)
        self._publish()

    def _create(self, schema: StructType) -> None:
        self._schema = schema
        catalog.ensure_database(self._spark, self._layer)
        self._spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._stored} ({schema.toDDL()}) USING parquet
                PARTITIONED BY (version INT, batch STRING) LOCATION {catalog.to_sql_literal(self.path)}"""
        )

    def _publish(self) -> None:
        """Point the view at the active versions and sync the catalog partitions to match."""
        partition_rows = self._spark.sql(f"SHOW PARTITIONS {self._stored}").collect()
        registered = {_parse_version(partition) for (partition,) in partition_rows}
        active = set(self._needed(self._versions))
        if active - registered:
            self._spark.sql(
                f"ALTER TABLE {self._stored} ADD {' '.join(map(_partition_spec, active - registered))}"
            )
        # ALTER VIEW is a single catalog operation, whereas CREATE OR REPLACE drops the view first.
        ddl_command = (
            "ALTER" if self._spark.catalog.tableExists(self.view) else "CREATE"
        )
        self._spark.sql(f"{ddl_command} VIEW {self.view} AS {self._view_text()}")
        if registered - active:
            self._spark.sql(
                f"ALTER TABLE {self._stored} DROP {', '.join(map(_partition_spec, registered - active))}"
            )


def _parse_version(path: str) -> Version:
    number, batch_id = re.findall(
        rf"version=(\d+)/batch=({_BATCH_NAME_PATTERN})", path
    )[-1]
    return Version(int(number), batch_id)


def _partition_spec(version: Version) -> str:
    return f"PARTITION (version = {version.number}, batch = '{version.batch}')"
