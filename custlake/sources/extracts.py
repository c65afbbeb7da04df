"""Read a folder of Parquet extracts from the shop's source systems, with one ``<table>.parquet`` per table."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from custlake import schemas, storage
from custlake.config import DOCUMENT_FOLDER, RELATIONAL_FOLDER, Layer
from custlake.sinks import catalog
from custlake.sources.relational import SourceTable

# Snapshot dates of the current and prior extracts, used as query defaults.
AS_OF = date(2025, 6, 30)
PRIOR_AS_OF = date(2025, 5, 31)

# Path of each extract relative to the landing zone.
LANDING_LOCATIONS = {
    "raw_customers": (RELATIONAL_FOLDER, "UserService", "customers"),
    "raw_orders": (RELATIONAL_FOLDER, "OrderService", "orders"),
    "raw_order_lines": (RELATIONAL_FOLDER, "OrderService", "order_lines"),
    "raw_products": (RELATIONAL_FOLDER, "ProductService", "products"),
    "raw_categories": (RELATIONAL_FOLDER, "ProductService", "categories"),
    "support_docs": (DOCUMENT_FOLDER, "CustomerSupport"),
    "campaign_docs": (DOCUMENT_FOLDER, "EnterpriseCampaigns"),
}


class Extracts:
    """Read the tables in a folder and validate them against their declared schemas.

    The folder may also be an environment's landing zone, so that reports run on the data from the latest refresh.
    A folder of extracts can serve as a relational source too: ``source_catalog`` lists the tables, and table T is
    exported as ``raw_T``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = str(folder).rstrip("/")
        self._is_landing_zone = storage.exists(
            spark, f"{self._folder}/{RELATIONAL_FOLDER}"
        )

    def path(self, name: str) -> str:
        if self._is_landing_zone and name in LANDING_LOCATIONS:
            return "/".join([self._folder, *LANDING_LOCATIONS[name]])
        return f"{self._folder}/{name}.parquet"

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table, conforming it to ``schema`` if one is given."""
        df = self._spark.read.parquet(self.path(name))
        return df if schema is None else schemas.conform_to_schema(df, schema, name)

    @cached_property
    def customers(self) -> DataFrame:
        return self.read("raw_customers", schemas.CUSTOMERS)

    @cached_property
    def prior_customers(self) -> DataFrame:
        return self.read("prior_customers", schemas.CUSTOMERS)

    @cached_property
    def customer_revisions(self) -> DataFrame:
        return self.read("customer_revisions", schemas.CUSTOMER_REVISIONS)

    @cached_property
    def orders(self) -> DataFrame:
        return self.read("raw_orders", schemas.ORDERS)

    @cached_property
    def order_updates(self) -> DataFrame:
        return self.read("order_updates", schemas.ORDER_UPDATES)

    @cached_property
    def order_lines(self) -> DataFrame:
        return self.read("raw_order_lines", schemas.ORDER_LINES)

    @cached_property
    def products(self) -> DataFrame:
        return self.read("raw_products", schemas.PRODUCTS)

    @cached_property
    def categories(self) -> DataFrame:
        return self.read("raw_categories", schemas.CATEGORIES)

    @cached_property
    def support_docs(self) -> DataFrame:
        return self.read("support_docs", schemas.SUPPORT_DOCS)

    @cached_property
    def campaign_docs(self) -> DataFrame:
        return self.read("campaign_docs", schemas.CAMPAIGN_DOCS)

    def collections(self) -> dict[str, DataFrame]:
        """Return the document collections, keyed by their names in the document store."""
        return {
            "CustomerSupport": self.support_docs,
            "EnterpriseCampaigns": self.campaign_docs,
        }

    def register(self, bronze: Layer, **extracts: str) -> None:
        """Register extracts in place as bronze tables, using each keyword as the table name."""
        for name, extract in extracts.items():
            catalog.register(
                self._spark, bronze, name, self.path(extract), self.read(extract).schema
            )

    def catalog(self) -> DataFrame:
        return self.read("source_catalog", schemas.SOURCE_CATALOG)

    def table(self, database: str, name: str) -> SourceTable | None:
        extract_name = f"raw_{name}"
        return (
            SourceTable(self.read(extract_name))
            if storage.exists(self._spark, self.path(extract_name))
            else None
        )
