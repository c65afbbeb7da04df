"""Collision-free names for the temporary columns that operators add."""

from __future__ import annotations

from pyspark.sql import DataFrame


def make_unique_column_name(df: DataFrame, name: str, *other_dfs: DataFrame) -> str:
    """Append underscores to the lower-case ``name`` until it is unused in ``df`` and ``other_dfs``, ignoring case."""
    existing_names = {
        column.lower() for table in (df, *other_dfs) for column in table.columns
    }
    while name in existing_names:
        name += "_"
    return name
