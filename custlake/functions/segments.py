"""Recency segments based on calendar days since a customer's last order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# Maximum days since the last order for each segment. Customers beyond both thresholds or without orders are inactive.
ACTIVE_DAYS = 90
CHURNED_DAYS = 365
ACTIVE = "Active"
CHURNED = "Churned"
INACTIVE = "Inactive"
RECENCY_BANDS = ((ACTIVE_DAYS, ACTIVE), (CHURNED_DAYS, CHURNED))


def recency_segment(
    days: Column,
    bands: Sequence[tuple[int, str]] = RECENCY_BANDS,
    default: str = INACTIVE,
) -> Column:
    """Return the label of the first band whose upper bound is at least ``days``, or ``default`` if none matches."""
    return coalesce(
        *[when(days <= max_days, label) for max_days, label in bands], lit(default)
    )
