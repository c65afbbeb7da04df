"""Running sums, minimums and maximums over groups of any size.

A plain window sorts a whole group in one task. Here a large group is split into blocks along its sort order. Each
block is first aggregated to one row; a small window over those rows gives every block a seed row that aggregates the
blocks preceding it; and the main window then runs per block, starting from that seed. The result matches that of the
plain window, including null for a frame without values.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, desc, isnull, lit, spark_partition_id

from custlake.operators.skew import is_hot_key, compute_row_salt
from custlake.workspace import materialize

_BLOCK = "_block"
_OPENING = "_opening"
_TIE_BREAKER = "_tie_breaker"


class Frame(Enum):
    """The window frame of a running aggregate, relative to the current row."""

    BEFORE = "the rows before it"
    THROUGH = "the rows before it, and itself"
    AFTER = "the rows after it"


@dataclass(frozen=True)
class Running:
    """An aggregate whose function can also merge its partial results: ``F.sum``, ``F.min`` or ``F.max``."""

    combine: Callable[[Column | str], Column]
    value: Column
    frame: Frame = Frame.THROUGH

    def sorting(self, order_by: Sequence[str]) -> list[Column]:
        """Return the sort order in which the frame grows. In Spark that is O(n), while a shrinking frame is O(n^2)."""
        return [
            desc(name) if self.frame is Frame.AFTER else asc(name) for name in order_by
        ]

    def so_far(
        self,
        value: Column | str,
        keys: Sequence[str],
        sort_cols: Sequence[Column],
        with_own: bool,
    ) -> Column:
        """Aggregate ``value`` over the group's preceding rows by ``sort_cols``; ``with_own`` adds the current row."""
        window = Window.partitionBy(*keys).orderBy(*sort_cols)
        return self.combine(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0 if with_own else -1)
        )


def with_running_aggregates_per_key(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    hot_keys: Collection,
    **aggregates: Running,
) -> DataFrame:
    """Add one column per aggregate, partitioned by ``key`` and sorted ascending by ``order_by``.

    Regular keys use a plain window. The rows of ``hot_keys`` are split into evenly sized blocks.
    """
    is_hot = is_hot_key(key, hot_keys)
    window_exprs = {
        name: spec.so_far(
            spec.value,
            [key],
            spec.sorting(order_by),
            with_own=spec.frame is Frame.THROUGH,
        )
        for name, spec in aggregates.items()
    }
    regular_df = rows.filter(~is_hot).withColumns(window_exprs)
    if not hot_keys:
        return regular_df
    hot_df = _assign_range_blocks(rows.filter(is_hot), [key, *order_by])
    return regular_df.unionByName(
        with_running_aggregates_by_block(
            hot_df, [key], order_by, col(_BLOCK), **aggregates
        )
    )


def with_global_running_aggregates(
    rows: DataFrame, order_by: Sequence[str], **aggregates: Running
) -> DataFrame:
    """Add one column per aggregate, computed over all rows sorted ascending by ``order_by``."""
    return with_running_aggregates_by_block(
        _assign_range_blocks(rows, order_by), [], order_by, col(_BLOCK), **aggregates
    )


def with_running_aggregates_by_block(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block_id: Column,
    **aggregates: Running,
) -> DataFrame:
    """Add running aggregates per ``keys`` group, block by block. ``block_id`` must not decrease along ``order_by``."""
    inputs = rows.withColumns(
        {_BLOCK: block_id, **{name: spec.value for name, spec in aggregates.items()}}
    )
    block_totals = []
    across_blocks = {}
    within_block = {}
    for name, spec in aggregates.items():
        block_totals.append(spec.combine(name).alias(name))
        across_blocks[name] = spec.so_far(
            name, keys, spec.sorting([_BLOCK]), with_own=False
        )
        seed_first_order = [desc(_OPENING), *spec.sorting(order_by)]
        within_block[name] = spec.so_far(
            name,
            [*keys, _BLOCK],
            seed_first_order,
            with_own=spec.frame is Frame.THROUGH,
        )

    seed_rows = (
        inputs.groupBy(*keys, _BLOCK)
        .agg(*block_totals)
        .withColumns({**across_blocks, _OPENING: lit(True)})
    )
    return (
        inputs.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(within_block)
        .filter(isnull(_OPENING))
        .drop(_BLOCK, _OPENING)
    )


def _assign_range_blocks(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Assign block IDs with Spark's range partitioner, giving evenly sized blocks for any value distribution.

    The partitioner picks its boundaries by sampling, so the result is materialized before anything depends on it.
    """
    partitioned = rows.withColumn(
        _TIE_BREAKER, compute_row_salt(rows)
    ).repartitionByRange(*order_by, _TIE_BREAKER)
    return materialize(
        partitioned.drop(_TIE_BREAKER).withColumn(_BLOCK, spark_partition_id()),
        "blocks",
    )
