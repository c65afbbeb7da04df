"""Merge the schemas of Parquet files from multiple writers, handling added columns and type widening."""

from __future__ import annotations

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StructField,
    StructType,
    TimestampNTZType,
)

from custlake import storage
from custlake.schemas import SchemaError

# Type widening chains: Spark can losslessly read each type as any later type in the same chain.
_WIDENINGS = (
    (ByteType(), ShortType(), IntegerType(), LongType()),
    (ByteType(), ShortType(), IntegerType(), DoubleType()),
    (FloatType(), DoubleType()),
    (DateType(), TimestampNTZType()),
)
# The narrowest decimal type that Spark can read each integer type as.
_AS_DECIMAL = {
    **dict.fromkeys([ByteType(), ShortType(), IntegerType()], DecimalType(10)),
    LongType(): DecimalType(20),
}


def infer_merged_schema(spark: SparkSession, folder: str) -> StructType:
    """Return the merged schema of all files in ``folder``, with each column's widest type and partition columns last.

    Spark merges footers in parallel but fails on type conflicts. In that case the files are sorted by modification
    time and bisected until each subset merges, which costs a few Spark jobs per change in the writer's schema.
    """
    if schema := _try_merge_schemas(spark, [folder]):
        return schema
    files = sorted(
        storage.list_data_files(spark, folder)
        .select("modificationTime", "path")
        .collect()
    )
    data_schema = _merge_schemas_with_widening(spark, [path for _, path in files])
    return spark.read.schema(data_schema).parquet(storage.escaped(folder)).schema


def _try_merge_schemas(spark: SparkSession, paths: Sequence[str]) -> StructType | None:
    try:
        return spark.read.parquet(*map(storage.escaped, paths), mergeSchema=True).schema
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        return None


def _merge_schemas_with_widening(
    spark: SparkSession, files: Sequence[str]
) -> StructType:
    halves = files[: len(files) // 2], files[len(files) // 2 :]
    return find_common_type(
        *[
            _try_merge_schemas(spark, half) or _merge_schemas_with_widening(spark, half)
            for half in halves
        ]
    )


def find_common_type(left: DataType, right: DataType, column: str = "") -> DataType:
    """Return the narrowest type that both types can be widened to on read."""
    if left == right:
        return left
    match left, right:
        case StructType(), StructType():
            fields: dict[str, StructField] = {}
            for field in (*left, *right):
                existing = fields.get(field.name.lower(), field)
                fields[field.name.lower()] = StructField(
                    existing.name,
                    find_common_type(existing.dataType, field.dataType, existing.name),
                )
            return StructType(list(fields.values()))
        case ArrayType(), ArrayType():
            return ArrayType(
                find_common_type(left.elementType, right.elementType, column)
            )
        case MapType(), MapType():
            return MapType(
                find_common_type(left.keyType, right.keyType, column),
                find_common_type(left.valueType, right.valueType, column),
            )
    for chain in _WIDENINGS:
        if left in chain and right in chain:
            return max(left, right, key=chain.index)
    decimals = [_AS_DECIMAL.get(data_type, data_type) for data_type in (left, right)]
    if all(isinstance(decimal, DecimalType) for decimal in decimals):
        scale = max(decimal.scale for decimal in decimals)
        precision = (
            max(decimal.precision - decimal.scale for decimal in decimals) + scale
        )
        if precision <= 38:
            return DecimalType(precision, scale)
    raise SchemaError(
        f"{column} is {left.simpleString()} in some files and {right.simpleString()} in others"
    )
