"""Deterministic keys derived from row values, stable across runs and environments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, md5

# Cleaned columns included in the change detection hash, and their separator.
HASHED_COLUMNS = ("customer_id", "first_name", "last_name", "email")
HASH_SEPARATOR = "||"


def surrogate_key(natural_key: str = "customer_id") -> Column:
    """Return the MD5 hex digest of the natural key cast to a string."""
    return md5(col(natural_key).cast("string"))


def record_hash(columns: tuple[str, ...] = HASHED_COLUMNS) -> Column:
    """Return the MD5 hex digest of the concatenated columns, skipping nulls.

    By default it does not detect address or phone changes, and cannot distinguish a null first name from a null last
    name. Jobs that must detect every change compare full records instead.
    """
    return md5(
        concat_ws(HASH_SEPARATOR, *[col(name).cast("string") for name in columns])
    )
