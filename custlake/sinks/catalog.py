"""Register directories as external tables. These metadata operations never read, modify or delete data files."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from custlake import storage
from custlake.config import Layer, quoted
from custlake.schemas import SchemaError, conform_to_schema
from custlake.sinks.files import READ_OPTIONS


@dataclass(frozen=True)
class TableEntry:
    """Catalog metadata for a table."""

    is_external: bool
    location: str | None
    file_format: str | None
    columns: list[tuple[str, str]]
    partition_by: tuple[str, ...]
    properties: Mapping[str, str]


def to_sql_literal(text: str) -> str:
    """Escape ``text`` as a SQL string literal, for statements that do not support parameter binding."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _pairs(values: Mapping[str, str]) -> str:
    return ", ".join(
        f"{to_sql_literal(key)} = {to_sql_literal(value)}"
        for key, value in values.items()
    )


def ensure_database(spark: SparkSession, layer: Layer) -> None:
    """Create the layer's database if missing, in its own directory so that dropping it does not delete table data."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(layer.database)} LOCATION {to_sql_literal(layer.folder('_database'))}"
    )


def list_table_names(spark: SparkSession, database: str) -> list[str]:
    table_rows = spark.sql(f"SHOW TABLES IN {quoted(database)}").collect()
    return sorted(row.tableName for row in table_rows if not row.isTemporary)


def read_table(
    spark: SparkSession, table: str, schema: StructType | None = None
) -> DataFrame:
    """Read a catalog table, conformed to ``schema`` if given. Refresh it first in case its files have changed."""
    if not spark.catalog.tableExists(table):
        raise SchemaError(f"the table {table} does not exist")
    spark.catalog.refreshTable(table)
    return (
        spark.table(table)
        if schema is None
        else conform_to_schema(spark.table(table), schema, table)
    )


def describe_table(spark: SparkSession, table: str) -> TableEntry | None:
    """Return the catalog metadata for ``table``, or ``None`` if it does not exist."""
    if not spark.catalog.tableExists(table):
        return None
    metadata = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {table} AS JSON").collect()[0][0]
    )
    location = metadata.get("location")
    return TableEntry(
        is_external=metadata["type"] == "EXTERNAL",
        location=location and storage.qualify_path(spark, unquote(location)),
        file_format=metadata.get("provider"),
        columns=spark.table(table).dtypes,
        partition_by=tuple(metadata.get("partition_columns", ())),
        properties=metadata.get("table_properties", {}),
    )


def set_properties(
    spark: SparkSession, table: str, properties: Mapping[str, str]
) -> None:
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({_pairs(properties)})")


def register(
    spark: SparkSession,
    layer: Layer,
    name: str,
    path: str,
    schema: StructType,
    *,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    properties: Mapping[str, str] | None = None,
) -> None:
    """Register ``name`` as an external table at ``path`` and sync its partitions.

    An existing table with the same schema, format and partitioning is altered in place, so it stays available to
    readers. If the definition differs or a partitioned table changes location, the table is dropped and recreated
    with its properties preserved. Partitions always inherit the table's schema.
    """
    ensure_database(spark, layer)
    table = layer.table(name)
    path = storage.qualify_path(spark, path)
    data_fields = [field for field in schema if field.name not in partition_by]
    schema = StructType(
        [*data_fields, *[schema[column] for column in partition_by]]
    ).toNullable()
    definition = (
        [(field.name, field.dataType.simpleString()) for field in schema],
        file_format,
        tuple(partition_by),
    )

    entry = describe_table(spark, table)
    if entry and not entry.is_external:
        raise SchemaError(
            f"{table} is no external table, and replacing it could remove its data"
        )
    location_changed = entry is not None and entry.location != path
    # Partitions have their own locations, which a table-level SET LOCATION does not update.
    if (
        entry
        and (entry.columns, entry.file_format, entry.partition_by) == definition
        and not (location_changed and partition_by)
    ):
        if location_changed:
            spark.sql(f"ALTER TABLE {table} SET LOCATION {to_sql_literal(path)}")
        if properties and not properties.items() <= entry.properties.items():
            set_properties(spark, table, properties)
        spark.catalog.refreshTable(table)
    else:
        clauses = {
            "OPTIONS": _pairs(READ_OPTIONS[file_format]),
            "PARTITIONED BY": ", ".join(map(quoted, partition_by)),
            "TBLPROPERTIES": _pairs(
                {**(entry.properties if entry else {}), **(properties or {})}
            ),
        }
        clauses_sql = " ".join(
            f"{keyword} ({content})" for keyword, content in clauses.items() if content
        )
        if entry:
            spark.sql(f"DROP TABLE {table}")
        spark.sql(
            f"CREATE TABLE {table} ({schema.toDDL()}) USING {file_format} {clauses_sql} LOCATION {to_sql_literal(path)}"
        )
    if partition_by:
        spark.sql(f"REPAIR TABLE {table} SYNC PARTITIONS")
