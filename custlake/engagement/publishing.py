"""Publish documents as a typed table and quarantine those that fail to parse."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, when

from custlake.config import Environment
from custlake.session import run_concurrently
from custlake.sinks.tables import publish
from custlake.sources.documents import (
    ATTRIBUTES_COLUMN,
    DOCUMENT_COLUMN,
    read_attributes,
)
from custlake.workspace import staged


def publish_typed(
    docs: DataFrame, columns: Mapping[str, Column], env: Environment, table_name: str
) -> DataFrame:
    """Publish the typed ``columns`` to silver, and the raw unparsable documents to a quarantine table of the same name.

    A single pass stages the typed columns and the raw text of unparsable documents. Both tables are derived from
    that much smaller result, so no document is read twice or shuffled.
    """
    quarantine_columns = {
        DOCUMENT_COLUMN: when(isnull(ATTRIBUTES_COLUMN), col(DOCUMENT_COLUMN))
    }
    with staged(
        read_attributes(docs, {**columns, **quarantine_columns}), table_name
    ) as staged_docs:
        tables = {
            env.silver: staged_docs.drop(DOCUMENT_COLUMN),
            env.quarantine: staged_docs.filter(~col("parsed")).select(docs.columns),
        }
        run_concurrently(
            docs.sparkSession,
            lambda layer: publish(tables[layer], layer, table_name),
            tables,
        )
    return docs.sparkSession.table(env.silver.table(table_name))
