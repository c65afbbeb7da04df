"""The declared bronze schemas, and the check that holds an input to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()
AMOUNT = DecimalType(12, 2)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_CUSTOMER_DETAIL_TYPES = {
    "first_name": TEXT,
    "last_name": TEXT,
    "email": TEXT,
    "phone": TEXT,
    "address": TEXT,
    "city": TEXT,
    "state": TEXT,
    "zip_code": INT,
    "country": TEXT,
}
_ORDER_COLUMN_TYPES = {
    "order_id": ID,
    "customer_id": ID,
    "order_date": TIME,
    "status": TEXT,
    "total_amount": AMOUNT,
}

CUSTOMER_DETAIL_COLUMNS = tuple(_CUSTOMER_DETAIL_TYPES)
ORDER_COLUMNS = tuple(_ORDER_COLUMN_TYPES)

CUSTOMERS = _schema(customer_id=ID, **_CUSTOMER_DETAIL_TYPES)
CUSTOMER_REVISIONS = _schema(
    revision_id=ID,
    customer_id=ID,
    change_kind=TEXT,
    changed_at=TIME,
    **_CUSTOMER_DETAIL_TYPES,
)
ORDERS = _schema(**_ORDER_COLUMN_TYPES)
ORDER_UPDATES = _schema(
    update_id=ID, batch_no=INT, change_kind=TEXT, changed_at=TIME, **_ORDER_COLUMN_TYPES
)
ORDER_LINES = _schema(
    line_id=ID, order_id=ID, product_id=ID, quantity=INT, unit_price=AMOUNT
)
PRODUCTS = _schema(
    product_id=ID,
    product_name=TEXT,
    category_id=ID,
    list_price=AMOUNT,
    description=TEXT,
)
CATEGORIES = _schema(category_id=ID, parent_id=ID, category_name=TEXT)
SUPPORT_DOCS = _schema(ticket_id=ID, customer_id=ID, doc=TEXT)
CAMPAIGN_DOCS = _schema(contact_id=ID, customer_id=ID, doc=TEXT)
EXPORT_LINES = _schema(line_no=ID, line=TEXT)
SOURCE_CATALOG = _schema(table_schema=TEXT, table_name=TEXT, table_type=TEXT)

# Where a source keeps these as text they stay text: a number could hold neither letters nor leading zeros.
IDENTIFIERS = ("customer_id", "order_id", "zip_code")


class SchemaError(ValueError):
    """An input is missing or cannot be read as its declared schema."""


def conform_to_schema(rows: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Select the declared columns in their declared order and types, without reading any data.

    Names match in any case and further columns are left out. A value that cannot be converted, such as the amount
    "n/a", becomes null, so that the validation rules reject its row instead of failing the job.
    """
    found = {field.name.lower(): field for field in rows.schema}
    missing = [name for name in schema.names if name not in found]
    if missing:
        raise SchemaError(f"{source} lacks the columns {', '.join(missing)}")

    columns = []
    for declared in schema:
        actual = found[declared.name]
        if isinstance(actual.dataType, (ArrayType, MapType, StructType)):
            raise SchemaError(
                f"{source}.{actual.name} is {actual.dataType.simpleString()}, not {declared.dataType.simpleString()}"
            )
        column = col(actual.name)
        stays_text = declared.name in IDENTIFIERS and actual.dataType == TEXT
        if actual.dataType != declared.dataType and not stays_text:
            column = column.try_cast(declared.dataType)
        columns.append(column.alias(declared.name))
    return rows.select(*columns)
