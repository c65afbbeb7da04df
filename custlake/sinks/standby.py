"""Rewrite a table, or some of its partitions, in place while keeping it readable.

New rows are staged in the table's standby folder, and the catalog points there while the files in the primary location
are overwritten, so it always points to a complete copy. Each table has a fixed standby folder that is cleared by an
empty overwrite at the end, so the next run cleans up anything an interrupted run left behind.

Partitions are identified by relative path, such as ``year=2024``. An unpartitioned table has a single partition, "".
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring_index, url_decode
from pyspark.sql.types import StringType, StructField, StructType

from custlake import storage
from custlake.config import Layer, quoted
from custlake.schemas import SchemaError
from custlake.session import create_count_pushdown_session
from custlake.sinks import catalog
from custlake.sinks.files import READ_OPTIONS, WRITE_OPTIONS, RowCountError

# Holds the table's primary location. Set once the standby copy is complete, and cleared after it is copied back.
HOME_PROPERTY = "custlake.home"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

LayoutTransform = Callable[[DataFrame], DataFrame]


def standby_folder(layer: Layer, name: str) -> str:
    return layer.folder("_standby", name)


def clear_standby(spark: SparkSession, layer: Layer, name: str) -> None:
    """Overwrite a table's standby folder with an empty DataFrame. An empty partitioned write creates no data files."""
    if storage.exists(spark, standby_folder(layer, name)):
        empty_df = spark.range(0).withColumn("partition", col("id"))
        empty_df.write.parquet(standby_folder(layer, name), "overwrite", "partition")


def _parse_partition_values(partition: str) -> tuple[str | None, ...]:
    """Return the values in a partition path as strings, with ``None`` for nulls."""
    values = [
        unquote(segment.partition("=")[2])
        for segment in partition.split("/")
        if segment
    ]
    return tuple(None if value == _NULL_PARTITION else value for value in values)


class PartitionRewriter:
    """Replace partitions of a registered table. Any interrupted replacement is completed on initialization."""

    def __init__(self, spark: SparkSession, layer: Layer, name: str):
        self._spark = spark
        self._layer = layer
        self._name = name
        self._table = layer.table(name)
        self._standby = storage.qualify_path(spark, standby_folder(layer, name))
        self._schema = catalog.read_table(spark, self._table).schema
        entry = catalog.describe_table(spark, self._table)
        if not entry.is_external:
            raise SchemaError(f"{self._table} is no external table")
        self._format = entry.file_format
        self._partition_by = list(entry.partition_by)
        self._counting = create_count_pushdown_session(spark)
        self.home = entry.properties.get(HOME_PROPERTY) or entry.location
        if entry.properties.get(HOME_PROPERTY):
            self._bring_home(self._standby_counts(), arrange=None)
        else:
            clear_standby(spark, layer, name)

    def partition_of(self, path: Column | None = None) -> Column:
        """Extract the partition from a file path, which defaults to each row's source file."""
        if path is None:
            path = url_decode(F.replace("_metadata.file_path", lit("+"), lit("%2B")))
        depth = len(self._partition_by)
        return (
            substring_index(substring_index(path, "/", -depth - 1), "/", depth)
            if depth
            else lit("")
        )

    def read(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions from the table's primary location."""
        return self._read(self.home, partitions)

    def row_counts(self, partitions: Collection[str]) -> dict[str, int]:
        """Return the row count of each given partition, omitting empty partitions."""
        return self._row_counts(self.home, partitions)

    def replace(
        self,
        rows: DataFrame,
        expected_counts: Mapping[str, int],
        arrange: LayoutTransform | None = None,
    ) -> None:
        """Overwrite the partitions in ``expected_counts`` with ``rows``, provided that their row counts match.

        ``arrange`` sets the data layout for the final write. Files in other partitions are left untouched.
        """
        nonzero_counts = {
            partition: count for partition, count in expected_counts.items() if count
        }
        self._write(rows, self._standby)
        self._check(self._standby_counts(), nonzero_counts)
        empty_df = (
            self._spark.createDataFrame([], self._schema)
            .drop(*self._partition_by)
            .limit(0)
        )
        for partition in expected_counts.keys() - nonzero_counts:
            empty_df.write.save(
                f"{self.home}/{partition}",
                self._format,
                "overwrite",
                **WRITE_OPTIONS[self._format],
            )
        catalog.set_properties(self._spark, self._table, {HOME_PROPERTY: self.home})
        self._bring_home(nonzero_counts, arrange)

    def _bring_home(
        self, expected_counts: Mapping[str, int], arrange: LayoutTransform | None
    ) -> None:
        if expected_counts:
            self._serve_from(self._standby, expected_counts)
            standby_df = self._read(self._standby)
            self._write(
                arrange(standby_df) if arrange else standby_df,
                self.home,
                overwrite_mode="dynamic",
            )
            self._check(self.row_counts(expected_counts), expected_counts)
            self._serve_from(self.home, expected_counts)
        catalog.set_properties(self._spark, self._table, {HOME_PROPERTY: ""})
        clear_standby(self._spark, self._layer, self._name)
        self._spark.catalog.refreshTable(self._table)

    def _serve_from(self, folder: str, partitions: Collection[str]) -> None:
        for partition in partitions:
            partition_clause = (
                f"PARTITION ({self._specification(partition)})" if partition else ""
            )
            location = catalog.to_sql_literal(f"{folder}/{partition}".rstrip("/"))
            self._spark.sql(
                f"ALTER TABLE {self._table} {partition_clause} SET LOCATION {location}"
            )

    def _specification(self, partition: str) -> str:
        literals = [
            "NULL" if value is None else catalog.to_sql_literal(value)
            for value in _parse_partition_values(partition)
        ]
        return ", ".join(
            f"{quoted(column)} = {literal}"
            for column, literal in zip(self._partition_by, literals)
        )

    def _read(self, folder: str, partitions: Collection[str] = ("",)) -> DataFrame:
        return self._load(self._spark.read.schema(self._schema), folder, partitions)

    def _load(
        self, reader: DataFrameReader, folder: str, partitions: Collection[str]
    ) -> DataFrame:
        paths = [storage.escaped(f"{folder}/{partition}") for partition in partitions]
        return reader.load(
            paths, self._format, basePath=folder, **READ_OPTIONS[self._format]
        )

    def _write(
        self, rows: DataFrame, folder: str, overwrite_mode: str = "static"
    ) -> None:
        options = {
            **WRITE_OPTIONS[self._format],
            "partitionOverwriteMode": overwrite_mode,
            "maxRecordsPerFile": 0,
        }
        rows.write.save(
            folder, self._format, "overwrite", self._partition_by, **options
        )

    def _row_counts(self, folder: str, partitions: Collection[str]) -> dict[str, int]:
        """Count the rows per partition. For Parquet, this reads only the file footers."""
        if not partitions:
            return {}
        # Read partition columns as strings to distinguish month=01 from month=1.
        fields = [
            StructField(f.name, StringType()) if f.name in self._partition_by else f
            for f in self._schema
        ]
        df = self._load(
            self._counting.read.schema(StructType(fields)), folder, partitions
        )
        count_rows = df.groupBy(*map(quoted, self._partition_by)).count().collect()
        counts = {tuple(values): count for *values, count in count_rows}
        return {
            partition: count
            for partition in partitions
            if (count := counts.get(_parse_partition_values(partition)))
        }

    def _standby_counts(self) -> dict[str, int]:
        folders = storage.glob(
            self._spark,
            storage.escaped(self._standby) + "/*=*" * len(self._partition_by),
        )
        return self._row_counts(
            self._standby,
            [folder.removeprefix(self._standby).lstrip("/") for folder in folders],
        )

    def _check(self, actual: Mapping[str, int], expected: Mapping[str, int]) -> None:
        if actual != expected:
            mismatched = sorted(
                {partition for partition, _ in actual.items() ^ expected.items()}
            )
            raise RowCountError(
                f"the new copy of {self._table} has the wrong number of rows in {mismatched}"
            )
