"""Range filters that enable page skipping in scans of sorted Parquet.

Parquet's page index treats an IN list of more than ten values as a single min/max range, so one outlier date in a
batch would force a scan of the full history. A few separate range predicates are each evaluated independently.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable
from datetime import date
from itertools import pairwise
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql.functions import expr

from custlake.config import quoted

# Keep this small: every scanned row is compared against the ranges.
MAX_RANGES = 48

Value = TypeVar("Value", int, date)


def compute_covering_ranges(
    values: Iterable[Value | None], max_ranges: int = MAX_RANGES
) -> list[tuple[Value, Value]]:
    """Return at most ``max_ranges`` inclusive ranges that cover the given integers or dates as tightly as possible."""
    sorted_values = sorted(set(values) - {None})
    ordinals = [
        value.toordinal() if isinstance(value, date) else value
        for value in sorted_values
    ]
    gaps = {
        index: high - low
        for index, (low, high) in enumerate(pairwise(ordinals), start=1)
        if high - low > 1
    }
    boundaries = [
        0,
        *sorted(heapq.nlargest(max_ranges - 1, gaps, gaps.get)),
        len(sorted_values),
    ]
    return [
        (sorted_values[start], sorted_values[stop - 1])
        for start, stop in pairwise(boundaries)
        if start < stop
    ]


def build_range_filter(column: str, values: Iterable[Value | None]) -> Column:
    """Build a predicate matching all non-null ``values``. If they are sparse, it may also match values between them."""
    quoted_column = quoted(column)
    predicates = [
        f"{quoted_column} >= {_to_sql_literal(low)} AND {quoted_column} <= {_to_sql_literal(high)}"
        for low, high in compute_covering_ranges(values)
    ]
    return expr(" OR ".join(predicates) or "false")


def _to_sql_literal(value: int | date) -> str:
    return f"DATE '{value}'" if isinstance(value, date) else str(value)
