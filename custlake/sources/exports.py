"""Parse the document store's native export format: one item per line, with a type tag on every value.

``{"Item": {"id": {"N": "7"}, "tags": {"SS": ["vip"]}}}`` becomes a row with the number 7 and a list of one string. Tags
nest to any depth and numbers may exceed the precision of Spark's JSON readers, so lines are parsed in Python workers.

Each attribute path, such as ``text`` in the elements of ``messages``, is stored with the Spark type of its values. A
path with mixed kinds becomes a struct with one field per kind, of which each value sets one. Numbers that fit no
numeric type are stored as strings in such a struct. Field metadata records the kind or the original attribute name.
"""

from __future__ import annotations

import base64
import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from decimal import Decimal
from functools import cached_property
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    flatten,
    format_number,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from custlake.config import quoted
from custlake.operators.sizing import repartition_if_small
from custlake.shipping import ship_library
from custlake.sources.documents import deduplicate_column_names
from custlake.workspace import materialize

KEY_COLUMN = "line_no"
KINDS = {
    str: "string",
    Decimal: "number",
    bytes: "binary",
    bool: "boolean",
    dict: "object",
    list: "list",
}

_PLAIN_TYPES = {
    "string": StringType(),
    "binary": BinaryType(),
    "boolean": BooleanType(),
}
_NUMBER_PATTERN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?0*\d{1,4})?", re.ASCII)
_FINDINGS_SCHEMA = f"{KEY_COLUMN} long, line string, place string, kind string, digits int, scale int, fits_long boolean"
_SCALARS_SCHEMA = "array<struct<path:string,kind:string,value:string>>"


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read export files, which may be compressed, as one row per ``line`` with unique but non-consecutive IDs."""
    return spark.read.text(path).select(
        monotonically_increasing_id().alias(KEY_COLUMN), col("value").alias("line")
    )


@dataclass
class SchemaNode:
    """A node in the inferred schema tree, holding the value kinds observed at one path and its child nodes."""

    kinds: set[str] = field(default_factory=set)
    number_type: DataType = LongType()
    members: dict[str, SchemaNode] = field(
        default_factory=lambda: defaultdict(SchemaNode)
    )

    @cached_property
    def element(self) -> SchemaNode:
        return SchemaNode()

    @cached_property
    def has_field_per_kind(self) -> bool:
        return len(self.kinds) > 1 or self.number_type == StringType()

    def fields(self, reserved: Iterable[str] = ()) -> list[StructField]:
        names = sorted(self.members, key=str.swapcase)
        return [
            StructField(column, self.members[name].data_type(), metadata={"name": name})
            for name, column in zip(names, deduplicate_column_names(names, reserved))
        ]

    def data_type(self) -> DataType:
        fields = [
            StructField(kind, self._type_of(kind), metadata={"kind": kind})
            for kind in sorted(self.kinds)
        ]
        return (
            StructType(fields)
            if self.has_field_per_kind
            else fields[0].dataType if fields else StringType()
        )

    def _type_of(self, kind: str) -> DataType:
        if kind == "object":
            # Parquet cannot store a struct without fields.
            return StructType(self.fields() or [StructField("_empty", BooleanType())])
        return (
            ArrayType(self.element.data_type())
            if kind == "list"
            else _PLAIN_TYPES.get(kind, self.number_type)
        )


def infer_schema_and_rejects(export_df: DataFrame) -> tuple[StructType, DataFrame]:
    """Infer a schema covering all valid items in a single pass, and return it with the rejected lines."""
    ship_library(export_df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(_FINDINGS_SCHEMA))

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rejected_rows, seen = [], set()
            for row in batch.to_pylist():
                item = parse_item(row["line"])
                if item is None:
                    rejected_rows.append(row)
                else:
                    seen.update(_walk_values(item))
            path_rows = [
                dict(zip(arrow_schema.names[2:], (json.dumps(path), *type_info)))
                for path, *type_info in seen
            ]
            yield pa.RecordBatch.from_pylist(rejected_rows + path_rows, arrow_schema)

    findings_df = materialize(
        repartition_if_small(export_df.select(KEY_COLUMN, "line")).mapInArrow(
            profile_batches, _FINDINGS_SCHEMA
        ),
        "export-findings",
    )
    by_path_and_kind = findings_df.where(isnotnull("place")).groupBy("place", "kind")
    root = SchemaNode()
    type_stats_df = by_path_and_kind.agg(
        F.max("digits"), F.max("scale"), F.min("fits_long")
    )
    for path, kind, digits, scale, fits_long in type_stats_df.collect():
        node = root
        for name in json.loads(path):
            node = node.element if name is None else node.members[name]
        if kind:
            node.kinds.add(kind)
        if kind == "number" and not fits_long:
            node.number_type = (
                DecimalType(digits + scale, scale)
                if digits + scale <= 38
                else StringType()
            )
    schema = StructType(
        [StructField(KEY_COLUMN, LongType()), *root.fields(reserved=[KEY_COLUMN])]
    )
    return schema, findings_df.where(isnull("place")).select(KEY_COLUMN, "line")


def parse_export(export_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each valid line into a row, using the schema from :func:`infer_schema_and_rejects`."""
    ship_library(export_df.sparkSession)
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = zip(
                batch[KEY_COLUMN].to_pylist(),
                map(parse_item, batch["line"].to_pylist()),
            )
            rows = [
                {**_stored(item, schema), KEY_COLUMN: key}
                for key, item in items
                if item is not None
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return repartition_if_small(export_df.select(KEY_COLUMN, "line")).mapInArrow(
        parse_batches, schema
    )


def extract_scalars(parsed_df: DataFrame) -> DataFrame:
    """Flatten items to one row per non-null scalar, with its ``path`` (a JSON Pointer), ``kind`` and exact ``value``."""
    names = [name for name in parsed_df.columns if name != KEY_COLUMN]
    items_df = parsed_df.select(KEY_COLUMN, struct(*map(quoted, names)).alias("item"))
    scalars = _collect_scalars(
        col("item"), StructType([parsed_df.schema[name] for name in names]), lit("")
    )
    return items_df.select(KEY_COLUMN, inline(scalars))


def parse_item(line: str | None) -> dict | None:
    """Decode a line into untagged attributes. Return ``None`` if it is not a valid item or has duplicate keys."""
    try:
        [(name, attributes)] = json.loads(
            line, object_pairs_hook=_reject_duplicate_keys
        ).items()
        return _decode_tagged_value({"M": attributes}) if name == "Item" else None
    except (ValueError, TypeError, AttributeError, RecursionError):
        return None


def _reject_duplicate_keys(pairs: list[tuple[str, Any]]) -> dict:
    if len({name.encode() for name, _ in pairs}) < len(pairs):
        raise ValueError("a member is named twice")
    return dict(pairs)


def _decode_tagged_value(tagged: dict) -> Any:
    [(tag, content)] = tagged.items()
    match tag, content:
        case "S", str() if content.isascii() or content.encode():
            return content
        case "N", str() if _NUMBER_PATTERN.fullmatch(content):
            return Decimal(content)
        case "B", str():
            return base64.b64decode(content, validate=True)
        case "BOOL", bool():
            return content
        case "NULL", True:
            return None
        case "M", dict():
            return {
                name: _decode_tagged_value(value) for name, value in content.items()
            }
        case "L", list():
            return list(map(_decode_tagged_value, content))
        case (("SS" | "NS" | "BS"), list()):
            return [_decode_tagged_value({tag[0]: member}) for member in content]
    raise ValueError(f"no valid value has the tag {tag!r} and this content")


def _format_decimal(number: Decimal) -> str:
    """Format a decimal without an exponent or trailing fractional zeros. Unlike ``normalize``, this never rounds."""
    text = f"{number:f}" if number else "0"
    return text.rstrip("0").rstrip(".") if "." in text else text


def _walk_values(value: Any, path: tuple[str | None, ...] = ()) -> Iterator[tuple]:
    """Recursively yield each value's path and kind. For a number, add its integer digits, scale and whether it fits a long."""
    if isinstance(value, Decimal):
        integer_part, _, fraction = _format_decimal(value).partition(".")
        yield path, "number", len(integer_part.lstrip("-0")), len(
            fraction
        ), not fraction and -(2**63) <= value < 2**63
    else:
        yield path, KINDS.get(type(value))
    if isinstance(value, dict):
        for name, member in value.items():
            yield from _walk_values(member, (*path, name))
    elif isinstance(value, list):
        for element in value:
            yield from _walk_values(element, (*path, None))


def _stored(value: Any, data_type: DataType) -> Any:
    match value, data_type:
        case None, _:
            return None
        case _, StructType() if "kind" in data_type[0].metadata:
            kind = KINDS[type(value)]
            return {kind: _stored(value, data_type[kind].dataType)}
        case dict(), _:
            return {
                f.name: _stored(value.get(f.metadata.get("name")), f.dataType)
                for f in data_type
            }
        case list(), _:
            return [_stored(element, data_type.elementType) for element in value]
        case Decimal(), LongType():
            return int(value)
        case Decimal(), _:
            return (
                _format_decimal(value)
                if data_type == StringType()
                else Decimal(_format_decimal(value))
            )
    return value


def _collect_scalars(
    value: Column, data_type: DataType, path: Column, kind: str | None = None
) -> Column:
    empty_array = array().cast(_SCALARS_SCHEMA)
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        scalars = flatten(
            transform(
                value,
                lambda x, i: _collect_scalars(x, element_type, concat_ws("/", path, i)),
            )
        )
    elif isinstance(data_type, StructType):
        field_scalars = []
        for struct_field in data_type:
            name = struct_field.metadata.get("name")
            field_path = (
                path
                if name is None
                else concat(path, lit("/" + name.replace("~", "~0").replace("/", "~1")))
            )
            field_scalars.append(
                _collect_scalars(
                    value[struct_field.name],
                    struct_field.dataType,
                    field_path,
                    struct_field.metadata.get("kind"),
                )
            )
        scalars = concat(empty_array, *field_scalars)
    else:
        kind = kind or next(
            (
                name
                for name, plain_type in _PLAIN_TYPES.items()
                if plain_type == data_type
            ),
            "number",
        )
        scalars = array(
            struct(path, lit(kind), _cast_to_string(value, data_type))
        ).cast(_SCALARS_SCHEMA)
    return when(value.isNotNull(), scalars).otherwise(empty_array)


def _cast_to_string(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, DecimalType) and data_type.scale:
        return regexp_replace(format_number(value, data_type.scale), r",|\.?0*$", "")
    return lower(F.hex(value)) if data_type == BinaryType() else value.cast("string")
