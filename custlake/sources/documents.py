"""Read and parse document collections, where each item has key columns and a JSON object with no fixed schema."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    lower,
    map_keys,
    map_values,
    md5,
    regexp_replace,
    schema_of_variant,
    schema_of_variant_agg,
    size,
    struct,
    trim,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from custlake.config import quoted
from custlake.operators.sizing import repartition_if_small
from custlake.schemas import SchemaError

log = logging.getLogger(__name__)

DOCUMENT_COLUMN = "doc"
ATTRIBUTES_COLUMN = "attributes"
COLLECTION_FORMATS = ("parquet", "json")
# Strategies for storing an attribute whose values have conflicting types.
CONFLICT_RULES = ("string", "struct")

# Warn at this many attributes, since it suggests that data values are being used as attribute names.
_ATTRIBUTE_WARNING_THRESHOLD = 1_000
_AS_WRITTEN = "_as_written"
_OBJECT_START_PATTERN = r"\A[ \t\r\n]*\{"
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_DECIMAL_OVERFLOW_PATTERN = r"-?[1-9]\d{38,}+(?=\s*[,\]}])"


@dataclass(frozen=True)
class Attribute:
    """A top-level attribute, with its count of non-null values and the Spark type for each JSON kind observed."""

    name: str
    doc_count: int
    types: Mapping[str, DataType]

    @property
    def kinds(self) -> list[str]:
        return sorted(self.types)

    @property
    def landed_kind(self) -> str:
        """The output kind: the only kind observed, double for a mix of long and double, or otherwise string."""
        if len(self.kinds) == 1:
            return self.kinds[0]
        return "double" if self.kinds == ["double", "long"] else "string"

    @property
    def has_conflict(self) -> bool:
        return len(self.kinds) > 1 and self.landed_kind == "string"

    @property
    def data_type(self) -> DataType:
        return self.types.get(self.landed_kind, StringType())


def read_collection(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a collection as one row per item, with the document as a JSON string in the ``doc`` column.

    ``parquet`` input must already have that column, alongside any key columns. ``json`` input is JSON Lines and may
    be compressed.
    """
    if file_format not in COLLECTION_FORMATS:
        raise ValueError(
            f"unknown collection format {file_format!r}; expected one of {', '.join(COLLECTION_FORMATS)}"
        )
    if file_format == "json":
        return (
            spark.read.text(path)
            .filter(trim("value") != "")
            .select(col("value").alias(DOCUMENT_COLUMN))
        )
    df = spark.read.parquet(path)
    if (DOCUMENT_COLUMN, "string") not in df.dtypes:
        raise SchemaError(f"{path} lacks the text column {DOCUMENT_COLUMN}")
    return df


def parse_documents(df: DataFrame) -> DataFrame:
    """Add the variant column ``attributes``, which is null unless the document is exactly one JSON object.

    The parser stops after the first value, so the text is wrapped in an array with its own hash as a final sentinel.
    Any trailing content then shows up as a syntax error, an extra element, or an array that ends without the
    sentinel.

    Duplicate keys are allowed, and the last value is kept. The parser reads this setting only from the session config,
    at execution time, so it is set on the session and never restored.
    """
    return _with_attributes(repartition_if_small(df))


def _with_attributes(df: DataFrame) -> DataFrame:
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    text = col(DOCUMENT_COLUMN)
    sentinel = xxhash64(DOCUMENT_COLUMN)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    values = when(text.rlike(_OBJECT_START_PATTERN), wrapped.try_cast("array<variant>"))
    is_single_object = (size(ATTRIBUTES_COLUMN) == 2) & (
        get(ATTRIBUTES_COLUMN, 1).try_cast("long") == sentinel
    )
    document = when(is_single_object, get(ATTRIBUTES_COLUMN, 0))
    return df.withColumn(ATTRIBUTES_COLUMN, _with_pushdown_barrier(values)).withColumn(
        ATTRIBUTES_COLUMN, _with_pushdown_barrier(document)
    )


def _with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator to block predicate pushdown, which would inline it into every filter on it."""
    return explode(array(value))


def read_attributes(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Select each item's key columns, plus ``columns`` computed from its parsed ``attributes``."""
    return parse_documents(df).select(
        *_keys(df), *[column.alias(name) for name, column in columns.items()]
    )


def discover_attributes(df: DataFrame) -> list[Attribute]:
    """Find every top-level attribute, however rare, in one pass over all documents.

    Documents are grouped and counted by schema, and only one document per group is inspected.
    """
    variant_columns = (ATTRIBUTES_COLUMN, _AS_WRITTEN)
    samples_df = (
        _parse_documents_precisely(df)
        .filter(isnotnull(ATTRIBUTES_COLUMN))
        .groupBy(*[md5(schema_of_variant(column)) for column in variant_columns])
        .agg(
            count("*").alias("docs"),
            any_value(struct(*variant_columns)).alias("example"),
        )
        .select("docs", "example.*")
    )
    values = _members(col(ATTRIBUTES_COLUMN))
    kind_hints = _members(coalesce(_AS_WRITTEN, ATTRIBUTES_COLUMN))
    members = inline(
        arrays_zip(map_keys(values), map_values(values), map_values(kind_hints))
    )
    kind_stats = (
        samples_df.select("docs", members.alias("name", "value", _AS_WRITTEN))
        .groupBy("name", _get_json_kind(col(_AS_WRITTEN)).alias("kind"))
        .agg(
            F.sum("docs").alias("docs"),
            schema_of_variant_agg("value").alias("merged_type"),
        )
        .collect()
    )
    stats_by_name = groupby(
        sorted(kind_stats, key=lambda row: row.name), lambda row: row.name
    )
    attributes = [
        _build_attribute(name, [row for row in rows if row.kind])
        for name, rows in stats_by_name
    ]
    if len(attributes) >= _ATTRIBUTE_WARNING_THRESHOLD:
        log.warning(
            "the documents have %d attribute names, and each becomes a column",
            len(attributes),
        )
    return attributes


def expand_attributes(
    df: DataFrame, attributes: Sequence[Attribute], on_conflict: str = "string"
) -> DataFrame:
    """Return one row per item, with its key columns and one column per attribute. Objects and arrays stay nested.

    Values with conflicting types, at any depth, are stored as JSON text in a string column. With
    ``on_conflict="struct"``, a conflicting top-level attribute instead gets one field per kind, with one set per row.
    Column names are case-insensitive, so a name that differs from an earlier one only in case gets a numeric suffix.
    """
    if on_conflict not in CONFLICT_RULES:
        raise ValueError(
            f"unknown conflict rule {on_conflict!r}; expected one of {', '.join(CONFLICT_RULES)}"
        )
    key_columns = _keys(df)
    if not attributes:
        return df.select(*key_columns)

    names_to_split = {
        attr.name
        for attr in attributes
        if attr.has_conflict and on_conflict == "struct"
    }
    source_schema = StructType(
        [
            StructField(
                attr.name,
                VariantType() if attr.name in names_to_split else attr.data_type,
            )
            for attr in attributes
        ]
    )
    renamed_schema = _deduplicate_field_names(source_schema, key_columns)
    parsed_df = _parse_documents_precisely(df)
    kind_hints = (
        [_members(coalesce(_AS_WRITTEN, ATTRIBUTES_COLUMN)).alias(_AS_WRITTEN)]
        if names_to_split
        else []
    )
    typed_df = parsed_df.select(
        *key_columns,
        *kind_hints,
        _with_pushdown_barrier(
            col(ATTRIBUTES_COLUMN).cast(source_schema).cast(renamed_schema)
        ).alias(ATTRIBUTES_COLUMN),
    )
    expanded_df = typed_df.select(*typed_df.columns[:-1], f"{ATTRIBUTES_COLUMN}.*")
    split_columns = {
        name: _split_by_json_kind(
            col(quoted(name)), _get_json_kind(col(_AS_WRITTEN)[attr.name]), attr
        )
        for attr, name in zip(attributes, renamed_schema.names)
        if attr.name in names_to_split
    }
    return (
        expanded_df.withColumns(split_columns).drop(_AS_WRITTEN)
        if names_to_split
        else expanded_df
    )


def deduplicate_column_names(
    names: Iterable[str], reserved: Iterable[str] = ()
) -> list[str]:
    """Return unique column names, adding a numeric suffix to empty, reserved or duplicate names (case-insensitive)."""
    used_names = {"", *(name.lower() for name in reserved)}
    columns = []
    for name in names:
        column, suffix = name, 1
        while column.lower() in used_names:
            suffix += 1
            column = f"{name}_{suffix}"
        used_names.add(column.lower())
        columns.append(column)
    return columns


def _keys(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name != DOCUMENT_COLUMN]


def _parse_documents_precisely(df: DataFrame) -> DataFrame:
    """Parse like :func:`parse_documents`, with special handling for numbers of 19 or more digits.

    The inferred type of such a number does not show whether the literal had a fractional part. A document containing
    one is therefore parsed again into ``_AS_WRITTEN``, with its digit sequences truncated. Integers that exceed the
    maximum decimal precision are read as strings to preserve their digits.
    """
    text = col(DOCUMENT_COLUMN)
    has_wide_number = text.rlike(r"\d{19}")
    prefix_pattern = rf"""\G((?:{_JSON_STRING_PATTERN}|[^"\d-]++|(?!{_DECIMAL_OVERFLOW_PATTERN})[\d.eE+-]++)*+)"""
    quoted_text = regexp_replace(
        text, f"{prefix_pattern}({_DECIMAL_OVERFLOW_PATTERN})", '$1"$2"'
    )
    truncated = try_parse_json(
        regexp_replace(text, rf"({_JSON_STRING_PATTERN})|(\d)\d++", "$1$2")
    )
    preprocessed_columns = {
        _AS_WRITTEN: when(has_wide_number, truncated),
        DOCUMENT_COLUMN: when(has_wide_number, quoted_text).otherwise(text),
    }
    return _with_attributes(repartition_if_small(df).withColumns(preprocessed_columns))


def _members(document: Column) -> Column:
    return try_variant_get(document, "$", "map<string,variant>")


def _split_by_json_kind(
    value: Column, value_kind: Column, attribute: Attribute
) -> Column:
    fields = []
    for kind in attribute.kinds:
        data_type = attribute.types[kind]
        fields.append(
            when(
                value_kind == kind,
                value.cast(data_type).cast(_deduplicate_field_names(data_type)),
            ).alias(kind)
        )
    return when(value.isNotNull() & value_kind.isNotNull(), struct(*fields))


def _get_json_kind(value: Column) -> Column:
    """Return the JSON kind of a variant, or null for JSON null. Wide numbers must already be truncated."""
    variant_type = schema_of_variant(value)
    return (
        when(variant_type.isin("STRING", "BOOLEAN"), lower(variant_type))
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.startswith("OBJECT"), "struct")
        .when(variant_type == "BIGINT", "long")
        .when(variant_type != "VOID", "double")
    )


def _build_attribute(name: str, kind_stats: Sequence[Row]) -> Attribute:
    types = {row.kind: _parse_variant_type(row.merged_type) for row in kind_stats}
    # Keep integers wider than 64 bits as decimals to avoid losing precision.
    parquet_types = {
        kind: (
            data_type
            if kind == "long" and isinstance(data_type, DecimalType)
            else _to_parquet_type(data_type)
        )
        for kind, data_type in types.items()
    }
    return Attribute(name, sum(row.docs for row in kind_stats), parquet_types)


@lru_cache
def _parse_variant_type(variant_type: str) -> DataType:
    """Parse a variant schema string as DDL, replacing OBJECT with STRUCT except inside quoted attribute names."""
    return DataType.fromDDL(
        re.sub(r"(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", variant_type)
    )


def _to_parquet_type(data_type: DataType) -> DataType:
    """Map mixed types and types that Parquet cannot store to string, and decimals to double."""
    if isinstance(data_type, StructType) and data_type.fields:
        return StructType(
            [
                StructField(field.name, _to_parquet_type(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_parquet_type(data_type.elementType))
    if isinstance(data_type, DecimalType):
        return DoubleType()
    return (
        StringType()
        if isinstance(data_type, (StructType, VariantType, NullType))
        else data_type
    )


def _deduplicate_field_names(
    data_type: DataType, reserved: Iterable[str] = ()
) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_deduplicate_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    types = [_deduplicate_field_names(field.dataType) for field in data_type]
    return StructType(
        list(
            map(StructField, deduplicate_column_names(data_type.names, reserved), types)
        )
    )
