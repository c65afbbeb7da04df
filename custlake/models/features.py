"""Point-in-time buyer features at a cutoff, and the subsequent outcomes used as labels."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence
from datetime import date
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    datediff,
    explode,
    lit,
    log1p,
    pmod,
    when,
)

from custlake.functions import money
from custlake.functions.dates import day_of
from custlake.operators.sizing import estimate_grouping_tasks
from custlake.operators.skew import compute_row_salt
from custlake.sinks.files import WriteResult, write_files
from custlake.workspace import materialize, allocate_scratch_folder

RECENT_DAYS = (30, 90, 180, 365)
# Fraction of the oldest purchases ignored when measuring history length, since their dates may be placeholders.
OUTLIER_FRACTION = 0.02
# Repurchase odds scale with the window length to this power. It is below 1 because some buyers churn permanently.
RETURN_EXPONENT = 0.75
# Number of salt buckets per customer and day, to mitigate skew when aggregating purchases.
DAY_SALT_BUCKETS = 32
# Approximate on-disk size of one feature row (one buyer at one cutoff).
HISTORY_BYTES = 16


class BuyerFeatureSets(NamedTuple):
    """Training rows, scoring rows, and the repurchase odds ratio of the horizon to one training period."""

    training: DataFrame
    current: DataFrame
    stretch: float


def build_buyer_features(
    purchases: DataFrame, cutoff: date, horizon_days: int
) -> BuyerFeatureSets:
    """Build one feature row per buyer and cutoff in a single pass over the purchases.

    Scoring rows are snapshots at ``cutoff``; their ``later_orders`` and ``later_spend`` cover everything from then on.
    Training rows are snapshots at the start of each earlier period with purchases, with a label window of one period.
    They never depend on purchases at or after ``cutoff``.

    The period length is the horizon or half the history, whichever is shorter. A shorter period undercounts the
    buyers who would repurchase within the horizon, so repeat buyers get a correspondingly higher ``weight``.

    Purchases are pre-aggregated by customer and day, so the date range bounds each customer's row count. Rows can then
    be repartitioned by customer once and exploded per cutoff without another shuffle. Spark cannot anticipate that
    fan-out, so the partition count is set explicitly from the number of buyers and cutoffs.
    """
    write_result = _materialize_daily_purchases(purchases, cutoff)
    daily_purchases = write_result.read()
    period_days, offsets = _get_training_periods(daily_purchases, horizon_days)
    num_partitions = estimate_grouping_tasks(
        daily_purchases,
        write_result.metrics["buyers"] * (len(offsets) + 1) * HISTORY_BYTES,
    )

    snapshot_offset = col("start")
    age = col("age")
    is_before_snapshot = age > 0

    def sum_orders_if(condition: Column) -> Column:
        return F.sum(when(condition, col("day_orders")).otherwise(0))

    def sum_spend_if(condition: Column) -> Column:
        return money.total(when(condition, col("day_spend")))

    features = (
        daily_purchases.repartition(num_partitions, "customer_id")
        .withColumn("start", explode(lit([0, *offsets])))
        .withColumn("age", col("days_ago") - snapshot_offset)
        .filter((snapshot_offset == 0) | (age > -period_days))
        .groupBy("start", "customer_id")
        .agg(
            F.min(when(is_before_snapshot, age)).alias("recency_days"),
            F.max(age).alias("tenure_days"),
            sum_orders_if(is_before_snapshot).alias("orders"),
            sum_spend_if(is_before_snapshot).alias("spend"),
            *[
                sum_orders_if(age.between(1, days)).alias(f"orders_{days}")
                for days in RECENT_DAYS
            ],
            sum_spend_if(age.between(1, horizon_days)).alias("recent_spend"),
            sum_orders_if(~is_before_snapshot).alias("later_orders"),
            sum_spend_if(~is_before_snapshot).alias("later_spend"),
        )
        .filter(col("orders") > 0)
    )
    features = materialize(features, "buyer-histories").select(
        "*", assemble_feature_vector(_build_log_features())
    )
    odds_ratio = (horizon_days / period_days) ** RETURN_EXPONENT
    weight = when(col("later_orders") > 0, odds_ratio).otherwise(1.0)
    training_df = features.filter(snapshot_offset > 0).withColumn("weight", weight)
    return BuyerFeatureSets(
        training_df, features.filter(snapshot_offset == 0), odds_ratio
    )


def _materialize_daily_purchases(purchases: DataFrame, cutoff: date) -> WriteResult:
    """Write order counts and spend in at most ``DAY_SALT_BUCKETS`` rows per customer and day.

    The result's ``buyers`` metric is the approximate number of distinct customers.
    """
    days_ago = datediff(lit(cutoff), day_of("order_date"))
    salt = pmod(compute_row_salt(purchases), lit(DAY_SALT_BUCKETS))
    keys = ("customer_id", "days_ago", "piece")
    daily_purchases = (
        purchases.select(
            "customer_id",
            days_ago.alias("days_ago"),
            salt.alias("piece"),
            "total_amount",
        )
        .repartition(estimate_grouping_tasks(purchases), *keys)
        .groupBy(*keys)
        .agg(count("*").alias("day_orders"), F.sum("total_amount").alias("day_spend"))
        .drop("piece")
    )
    folder = allocate_scratch_folder(purchases.sparkSession, "buying-days")
    return write_files(
        daily_purchases,
        folder,
        metrics={"buyers": approx_count_distinct("customer_id")},
    )


def _get_training_periods(
    daily_purchases: DataFrame, horizon_days: int
) -> tuple[int, list[int]]:
    """Return the training period length and each period's start offset in days before the cutoff."""
    # Safe to collect: at most one row per calendar day.
    orders_by_day = dict(
        daily_purchases.filter(col("days_ago") > 0)
        .groupBy("days_ago")
        .sum("day_orders")
        .collect()
    )
    days = sorted(orders_by_day)
    cumulative_orders = list(accumulate(orders_by_day[day] for day in days))
    history_days = (
        days[
            bisect_left(
                cumulative_orders, (1 - OUTLIER_FRACTION) * cumulative_orders[-1]
            )
        ]
        if days
        else 0
    )
    period_days = min(max(history_days // 2, 1), horizon_days)
    return period_days, sorted(
        {math.ceil(day / period_days) * period_days for day in days}
    )


def _build_log_features() -> list[Column]:
    """Build log-scaled features, so that a shared account with millions of orders does not dominate the fit."""
    orders = col("orders")
    recency = col("recency_days")
    tenure = col("tenure_days")
    orders_per_quarter = orders * 90 / (tenure - recency + 90)
    orders_missed = orders_per_quarter * recency / 90
    counts = [
        orders,
        orders_per_quarter,
        orders_missed,
        *[col(f"orders_{days}") for days in RECENT_DAYS],
    ]
    amounts = [money.ratio(col("spend"), orders), col("recent_spend")]
    return [log1p(value) for value in (recency, tenure, *counts, *amounts)]


def assemble_feature_vector(columns: Sequence[Column]) -> Column:
    """Build the MLlib ``features`` column. Its metadata holds the vector size, saving each fit a job to infer it."""
    doubles = array(*[column.cast("double") for column in columns])
    return array_to_vector(doubles).alias(
        "features", metadata={"ml_attr": {"num_attrs": len(columns)}}
    )
