"""Top-N rows, exact ranks and exact quantiles, computed without sending a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    isnotnull,
    log2,
    row_number,
    signum,
    when,
    zeroifnull,
)

from custlake.operators.running import Frame, Running, with_running_aggregates_by_block

BLOCKS_PER_DOUBLING = 64


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the limit within each input partition before the shuffle, so a hot key shuffles at most ``n``
    rows per partition.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the ``occurrences`` of each non-null value per key."""
    return (
        df.filter(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(count("*").alias("occurrences"))
    )


def with_cumulative_counts(
    histogram_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the per-key count of lower values (``smaller``) and total count (``size``) to a numeric histogram.

    Histogram values are unique per key, so they can be split into blocks on a fixed log scale without sampling.
    """
    occurrences = col("occurrences")
    cumulative = with_running_aggregates_by_block(
        histogram_df,
        keys,
        [value_col],
        floor(signum(value_col) * log2(F.abs(value_col) + 1) * BLOCKS_PER_DOUBLING),
        smaller=Running(F.sum, occurrences, Frame.BEFORE),
        _larger=Running(F.sum, occurrences, Frame.AFTER),
    )
    smaller = zeroifnull("smaller")
    larger = zeroifnull("_larger")
    return cumulative.withColumns(
        {"smaller": smaller, "size": smaller + occurrences + larger}
    ).drop("_larger")


def percentile(value: Column, percent: int) -> Column:
    """Aggregate the output of :func:`with_cumulative_counts` into a nearest-rank percentile.

    The result is the value at rank ``ceil(size * percent / 100)``, without interpolation.
    """
    reaches_rank = (col("smaller") + col("occurrences")) * 100 >= col("size") * percent
    return F.min(when(reaches_rank, value))
