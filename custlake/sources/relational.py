"""Interface that relational sources implement for the ingestion job."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


class SourceTable(NamedTuple):
    """A table's rows and, if available, the source row count used to validate the ingested copy."""

    rows: DataFrame
    expected_rows: int | None = None


class RelationalSource(Protocol):
    def catalog(self) -> DataFrame:
        """Return the source's table catalog: ``table_schema``, ``table_name`` and ``table_type``."""

    def table(self, database: str, name: str) -> SourceTable | None:
        """Read a table from the catalog, or return ``None`` if the source has no data under that name."""


def list_tables(
    source: RelationalSource,
    databases: Sequence[str],
    table_types: Sequence[str] | None = None,
) -> list[tuple[str, str]]:
    """Return ``(database, name)`` for each table and view in ``databases``, optionally filtered by type."""
    catalog_df = source.catalog().filter(col("table_schema").isin(*databases))
    if table_types:
        catalog_df = catalog_df.filter(col("table_type").isin(*table_types))
    # Recheck the database names: the filter is pushed down to the source, whose collation may be case-insensitive.
    table_names = catalog_df.select("table_schema", "table_name").collect()
    return sorted(
        {(database, name) for database, name in table_names if database in databases}
    )
