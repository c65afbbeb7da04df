"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    grouping,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from custlake.config import quoted
from custlake.operators.naming import make_unique_column_name
from custlake.operators.sizing import fits_broadcast
from custlake.session import get_shuffle_partitions

SAMPLE_FRACTION = 0.01
# A key is hot once it fills half an average shuffle partition. That threshold is clamped to these shares of all rows.
MIN_HOT_SHARE, MAX_HOT_SHARE = 0.0001, 0.01
# Keys with fewer rows are faster to process in one task than to distribute. The session setting overrides this.
MIN_HOT_ROWS = 50_000
MIN_HOT_ROWS_SETTING = "spark.custlake.minHotKeyRows"
# Salt buckets are sized so that it takes at least this many to fill an average shuffle partition.
SALT_BUCKETS_PER_PARTITION = 16

_hot_key_cache: WeakKeyDictionary[DataFrame, dict[str, dict[Any, float]]] = (
    WeakKeyDictionary()
)


def find_hot_keys(key: str, *dfs: DataFrame) -> dict[Any, float]:
    """Return the values of ``key`` that are too frequent for one task, including null, with their shares of all rows.

    Shares are estimated from a sample, and at most ``1 / MIN_HOT_SHARE`` keys are returned. The result only affects
    partitioning, never a job's output. Where possible, pass the materialized source tables, so that only one column
    is scanned and nothing is recomputed.
    """
    spark = dfs[0].sparkSession
    min_share = min(
        max(0.5 / get_shuffle_partitions(spark), MIN_HOT_SHARE), MAX_HOT_SHARE
    )
    min_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(MIN_HOT_ROWS)))

    sample = reduce(DataFrame.union, [df.select(key) for df in dfs]).sample(
        SAMPLE_FRACTION, seed=1
    )
    # The rollup adds a grand total row, which sorts first.
    key_counts = sample.rollup(key).agg(
        F.count("*").alias("rows"), grouping(key).alias("is_total")
    )
    top_counts = key_counts.orderBy(desc("is_total"), desc("rows")).take(
        int(1 / min_share) + 1
    )
    if not top_counts:
        return {}
    total, *candidates = top_counts
    threshold = max(total.rows * min_share, min_rows * SAMPLE_FRACTION)
    return {
        value: row_count / total.rows
        for value, row_count, _ in candidates
        if row_count >= threshold
    }


def collect_hot_keys(
    spark: SparkSession, key: str, count: str, total_rows: int
) -> Column:
    """Build an aggregate that collects the hot keys and their shares of ``total_rows`` from a per-key ``count`` column.

    Uses the same thresholds as :func:`find_hot_keys`. As an observed metric on existing counts, it needs no extra scan.
    """
    min_share = min(
        max(0.5 / get_shuffle_partitions(spark), MIN_HOT_SHARE), MAX_HOT_SHARE
    )
    min_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(MIN_HOT_ROWS)))
    share = least(col(count) / total_rows, lit(1.0))
    return collect_set(
        when(col(count) >= max(total_rows * min_share, min_rows), struct(key, share))
    )


def declare_hot_keys(
    rows: DataFrame, key: str, shares: Iterable[tuple[Any, float]]
) -> None:
    """Cache the hot keys of ``rows`` so that lookup joins skip sampling. A repeated key keeps its largest share."""
    _hot_key_cache.setdefault(rows, {})[key] = dict(
        sorted(shares, key=lambda pair: pair[1])
    )


def is_hot_key(key: str, hot_keys: Collection) -> Column:
    """Build a predicate that tests whether a row's key is in ``hot_keys``. It never evaluates to null."""
    non_null_keys = [value for value in hot_keys if value is not None]
    is_listed = (
        isnotnull(key) & col(key).isin(non_null_keys) if non_null_keys else lit(False)
    )
    return is_listed | isnull(key) if None in hot_keys else is_listed


def compute_row_salt(rows: DataFrame | None = None) -> Column:
    """Compute a salt by hashing the row together with its input partition ID.

    Exact duplicates are distributed too. Unlike a random salt, it is stable across task retries. Pass ``rows`` if the
    schema may contain maps or variants: Spark cannot hash those columns, so they are then excluded.
    """
    if rows is None or _is_hashable(rows.schema):
        return F.hash(spark_partition_id(), "*")
    hashable_cols = [
        quoted(field.name) for field in rows.schema if _is_hashable(field.dataType)
    ]
    return F.hash(spark_partition_id(), *hashable_cols)


def _is_hashable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_hashable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_hashable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    *,
    also_on: Sequence[str] = (),
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension with few rows per key, using an inner, left, left_semi or left_anti join.

    No broadcast is forced. A dimension within the broadcast threshold is left for Spark to broadcast, and facts that
    small need no salting. Otherwise the join is salted on its hot keys. Pass ``keys_like`` to detect them in a
    DataFrame that is cheaper to scan than ``facts``. ``also_on`` lists additional join keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    keys_like = facts if keys_like is None else keys_like
    hot_keys = (
        {}
        if fits_broadcast(dimension) or fits_broadcast(keys_like)
        else _get_cached_hot_keys(keys_like, key)
    )
    if how in ("inner", "left_semi"):
        # Spark filters out null join keys before the shuffle.
        hot_keys.pop(None, None)
    return salted_join(facts, dimension, key, how, hot_keys, also_on)


def _get_cached_hot_keys(rows: DataFrame, key: str) -> dict[Any, float]:
    """Return the hot keys of ``rows``, cached so that joins on the same DataFrame and key sample it only once."""
    cached = _hot_key_cache.setdefault(rows, {})
    if key not in cached:
        cached[key] = find_hot_keys(key, rows)
    return dict(cached[key])


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str,
    hot_keys: Mapping[Any, float],
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Join with each hot key's facts split into salt buckets by its share, and its dimension rows replicated to each.

    Without hot keys this is a plain join, which can share its partitioning with upstream and downstream steps.
    """
    if not hot_keys:
        return facts.join(dimension, [key, *also_on], how)
    num_buckets = _salt_bucket_count(
        key, hot_keys, get_shuffle_partitions(facts.sparkSession)
    )
    salt_col = make_unique_column_name(facts, "_salt", dimension)
    salted_facts = facts.withColumn(
        salt_col,
        when(
            is_hot_key(key, hot_keys), pmod(compute_row_salt(facts), num_buckets)
        ).otherwise(0),
    )
    replicated_dimension = dimension.withColumn(
        salt_col, explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_facts.join(replicated_dimension, [key, *also_on, salt_col], how).drop(
        salt_col
    )


def _salt_bucket_count(
    key: str, hot_keys: Mapping[Any, float], num_partitions: int
) -> Column:
    """Return the salt bucket count for a row's key. Counts are powers of two, so a row needs only a few IN checks."""
    keys_by_bucket_count = defaultdict(list)
    for value, share in hot_keys.items():
        keys_by_bucket_count[
            2 ** int(share * num_partitions * SALT_BUCKETS_PER_PARTITION).bit_length()
        ].append(value)
    return coalesce(
        *[
            when(is_hot_key(key, values), num_buckets)
            for num_buckets, values in keys_by_bucket_count.items()
        ],
        lit(1),
    )
