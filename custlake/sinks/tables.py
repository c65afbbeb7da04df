"""Publish a single external table, either in full or by partition."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, lit

from custlake.config import Layer, quoted
from custlake.schemas import SchemaError
from custlake.sinks import catalog
from custlake.sinks.files import WriteResult, write_files


def publish(
    df: DataFrame,
    layer: Layer,
    name: str,
    *,
    file_format: str = "parquet",
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    metrics: Mapping[str, Column] | None = None,
) -> WriteResult:
    """Write ``df`` to ``<layer path>/<name>`` in one pass and register it as an external table.

    An overwrite may change the table's schema and format. An append must match them.
    """
    spark, path = df.sparkSession, layer.folder(name)
    entry = (
        None
        if mode == "overwrite"
        else catalog.describe_table(spark, layer.table(name))
    )
    if entry:
        path = entry.location
    if entry and mode == "append":
        df = _align_to_table_schema(
            df, entry, file_format, partition_by, layer.table(name)
        )

    result = write_files(
        df,
        path,
        file_format=file_format,
        mode=mode,
        partition_by=partition_by,
        metrics=metrics,
    )
    if not (entry and mode == "ignore"):
        catalog.register(
            spark,
            layer,
            name,
            path,
            result.schema,
            file_format=file_format,
            partition_by=partition_by,
        )
    return result


def publish_and_read(df: DataFrame, layer: Layer, name: str) -> DataFrame:
    """Overwrite a Parquet table and read it back through the catalog."""
    publish(df, layer, name)
    return df.sparkSession.table(layer.table(name))


def replace_partitions(
    df: DataFrame,
    layer: Layer,
    name: str,
    date_column: str,
    should_replace: Callable[[date], bool],
) -> WriteResult:
    """Overwrite the date partitions matching ``should_replace`` with ``df``, leaving other partitions untouched.

    The table is created if it does not exist. A matching partition with no rows in ``df`` is truncated.
    """
    spark, table = df.sparkSession, layer.table(name)
    entry = catalog.describe_table(spark, table)
    if entry:
        df = _align_to_table_schema(df, entry, "parquet", [date_column], table)
    result = write_files(
        df,
        entry.location if entry else layer.folder(name),
        partition_by=[date_column],
        metrics={"dates": collect_set(date_column)},
        partitionOverwriteMode="dynamic",
    )
    catalog.register(
        spark, layer, name, result.path, result.schema, partition_by=[date_column]
    )

    empty_df = spark.range(0).select(
        *[lit(None).cast(f.dataType) for f in df.drop(date_column).schema]
    )
    for (partition,) in spark.sql(f"SHOW PARTITIONS {table}").collect():
        partition_date = date.fromisoformat(partition.split("=")[1])
        if (
            should_replace(partition_date)
            and partition_date not in result.metrics["dates"]
        ):
            spark.sql(
                f"INSERT OVERWRITE {table} PARTITION ({quoted(date_column)} = '{partition_date}') SELECT * FROM {{rows}}",
                rows=empty_df,
            )
    return result


def _align_to_table_schema(
    df: DataFrame,
    entry: catalog.TableEntry,
    file_format: str,
    partition_by: Sequence[str],
    table: str,
) -> DataFrame:
    """Validate the format, partitioning and schema against the target table, and return ``df`` in its column order."""
    if (entry.file_format, entry.partition_by) != (file_format, tuple(partition_by)):
        raise SchemaError(
            f"{table} is stored as {entry.file_format} with the partitions {list(entry.partition_by)}"
        )
    if sorted(df.dtypes) != sorted(entry.columns):
        raise SchemaError(f"{table} has the columns {entry.columns}, not {df.dtypes}")
    return df.select(*[quoted(column) for column, _ in entry.columns])
