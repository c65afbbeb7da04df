"""A many-to-many join that balances tasks by output size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
)

from custlake.operators.skew import lookup_join, compute_row_salt
from custlake.operators.stacking import union_by_name
from custlake.session import get_shuffle_partitions
from custlake.workspace import materialize

_SIDES = ("_left", "_right")


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_size: int = 256
) -> DataFrame:
    """Inner join on ``key``. Both sides are scanned more than once, so they should be materialized.

    A key with few input rows can still produce a very large output. Its row pairs are therefore split into tiles of
    about ``tile_size`` rows per side, and the tiles are distributed across all shuffle partitions.
    """
    sides = dict(zip(_SIDES, (left, right)))
    tagged_keys = union_by_name(
        df.select(key, lit(True).alias(side)) for side, df in sides.items()
    )
    tile_counts = tagged_keys.groupBy(key).agg(
        *[ceil(count(side) / tile_size).alias(side) for side in _SIDES]
    )
    tile_counts = materialize(tile_counts.filter(greatest(*_SIDES) > 1), "tile-grids")

    def assign_tiles(this_side: str, other_side: str) -> DataFrame:
        with_counts = (
            lookup_join(sides[this_side], tile_counts, key, "left")
            .fillna(1, _SIDES)
            .filter(col(other_side) > 0)
        )
        salted = with_counts.withColumn(
            this_side, pmod(compute_row_salt(with_counts), col(this_side))
        )
        replicated = salted.withColumn(
            other_side, explode(sequence(lit(0), col(other_side) - 1))
        )
        return replicated.repartition(
            get_shuffle_partitions(left.sparkSession), key, *_SIDES
        )

    return (
        assign_tiles(*_SIDES)
        .join(assign_tiles(*reversed(_SIDES)).hint("merge"), [key, *_SIDES])
        .drop(*_SIDES)
    )
