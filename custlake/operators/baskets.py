"""Exact co-occurrence counts for item pairs, for baskets of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from custlake.operators.skew import lookup_join
from custlake.session import get_shuffle_partitions
from custlake.sinks.files import write_files
from custlake.workspace import materialize, allocate_scratch_folder

TILE_SIZE = 256
PAIR_COLUMNS = ["item_a", "item_b"]


def find_frequent_pairs(
    basket_items: DataFrame, min_baskets: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that share at least ``min_baskets`` baskets, with the count in ``baskets``.

    ``basket_items`` must have distinct ``basket`` and ``item`` rows, and is scanned several times. Only baskets of up
    to ``tile_size`` items are collected into a single array, and their pairs are pre-aggregated before the shuffle.
    Wider baskets are not exploded into pairs, only probed for candidate pairs found elsewhere. The exception is items
    in at least ``min_baskets`` wide baskets: those baskets alone could make a pair frequent, so such items are paired
    tile by tile.
    """
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    wide_baskets = write_files(
        basket_sizes.filter(col("size") > tile_size),
        allocate_scratch_folder(basket_items.sparkSession, "wide-baskets"),
    )
    if not wide_baskets.rows:
        return _count_pairs(_generate_pairs_from_lists(basket_items)).filter(
            col("baskets") >= min_baskets
        )

    narrow_df = lookup_join(basket_items, wide_baskets.read(), "basket", "left_anti")
    wide_df = lookup_join(basket_items, wide_baskets.read(), "basket", "left_semi")
    item_flags = wide_df.groupBy("item").agg(
        (count("*") >= min_baskets).alias("recurs")
    )
    wide_df = materialize(lookup_join(wide_df, item_flags, "item"), "wide-members")
    frequent_items, rare_items = (
        wide_df.filter(col("recurs") == flag).select("basket", "item")
        for flag in (True, False)
    )
    partial_counts = materialize(
        _count_pairs(
            _generate_pairs_from_lists(narrow_df).union(
                _generate_pairs_from_tiles(frequent_items, tile_size)
            )
        ),
        "pairs",
    )

    # Pairs with a rare item still lack their wide-basket counts. A rare item is in few wide baskets, so fan-out is low.
    with_rare_a = _find_shared_baskets(
        partial_counts, "item_a", rare_items, "item_b", wide_df
    )
    with_only_rare_b = _find_shared_baskets(
        partial_counts, "item_b", rare_items, "item_a", frequent_items
    )
    missing_counts = _count_pairs(with_rare_a.union(with_only_rare_b))
    total_counts = (
        partial_counts.union(missing_counts)
        .groupBy(PAIR_COLUMNS)
        .agg(F.sum("baskets").alias("baskets"))
    )
    return total_counts.filter(col("baskets") >= min_baskets)


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(PAIR_COLUMNS).agg(count("*").alias("baskets"))


def _explode_ordered_pairs(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    pairs = df.withColumn("item_a", explode(left_col)).select(
        "item_a", explode(right_col).alias("item_b")
    )
    return pairs.filter(col("item_a") < col("item_b"))


def _generate_pairs_from_lists(basket_items: DataFrame) -> DataFrame:
    return _explode_ordered_pairs(
        basket_items.groupBy("basket").agg(collect_list("item").alias("items")),
        "items",
        "items",
    )


def _generate_pairs_from_tiles(basket_items: DataFrame, tile_size: int) -> DataFrame:
    tile_counts = basket_items.groupBy("basket").agg(
        ceil(count("*") / tile_size).alias("tiles")
    )
    tiles = (
        lookup_join(basket_items, tile_counts, "basket")
        .groupBy("basket", "tiles", pmod(xxhash64("item"), "tiles").alias("tile"))
        .agg(collect_list("item").alias("items"))
        .select("basket", "tile", explode(sequence(lit(0), col("tiles") - 1)), "items")
    )
    join_keys = ["basket", "tile_a", "tile_b"]
    num_partitions = get_shuffle_partitions(basket_items.sparkSession)
    left = tiles.toDF("basket", "tile_a", "tile_b", "firsts").repartition(
        num_partitions, *join_keys
    )
    right = tiles.toDF("basket", "tile_b", "tile_a", "seconds")
    return _explode_ordered_pairs(
        left.join(right.hint("merge"), join_keys), "firsts", "seconds"
    )


def _find_shared_baskets(
    pairs: DataFrame,
    item_col: str,
    item_baskets: DataFrame,
    other_col: str,
    other_baskets: DataFrame,
) -> DataFrame:
    """Return a row per pair and basket with ``item_col`` in ``item_baskets`` and ``other_col`` in ``other_baskets``."""
    candidates = lookup_join(
        pairs, item_baskets.withColumnRenamed("item", item_col), item_col
    )
    return candidates.join(
        other_baskets.withColumnRenamed("item", other_col),
        ["basket", other_col],
        "left_semi",
    ).select(PAIR_COLUMNS)
