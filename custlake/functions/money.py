"""Sums and means of monetary amounts, using exact decimals with fixed precision and scale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

TOTAL_TYPE = "decimal(22,2)"
LINE_TOTAL_TYPE = "decimal(32,2)"
MEAN_TYPE = "decimal(16,6)"


def cast_total(amount: Column | str, data_type: str = TOTAL_TYPE) -> Column:
    """Cast an already aggregated amount to ``data_type``, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(data_type)


def total(amount: Column | str, data_type: str = TOTAL_TYPE) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return cast_total(F.sum(amount), data_type)


def mean(spend: Column | str, count: Column | str) -> Column:
    """Divide ``spend`` by ``count``, rounding half up. Return 0 if ``count`` is 0 or either input is null."""
    return coalesce(try_divide(spend, count), lit(0)).cast(MEAN_TYPE)


def line_amount() -> Column:
    """Return the order line amount, or null if the quantity or unit price is null."""
    return col("quantity") * col("unit_price")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a double, or null if ``denominator`` is 0 or null."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
