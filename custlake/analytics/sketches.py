"""Approximate aggregations using bounded-size sketches, where an exact result would shuffle every customer id."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    trunc,
)

from custlake.analytics.buyers import compute_rfm_metrics
from custlake.functions.dates import month_of
from custlake.functions.segments import recency_segment
from custlake.operators.tiles import tiled_join
from custlake.session import get_shuffle_partitions
from custlake.workspace import materialize

# Sketch sizes (log2). They give a standard error of about 0.8% for distinct counts and 0.4% for audiences.
DISTINCT_SKETCH_SIZE = 14
AUDIENCE_SKETCH_SIZE = 16
QUANTILE_ACCURACY = 2_000
MIN_MERGE_BUCKETS = 64
CAMPAIGNS_PER_BLOCK = 16


def _assign_merge_buckets(df: DataFrame) -> DataFrame:
    """Assign buckets for a two-stage merge, so each task receives about sqrt(partition count) large sketches."""
    num_buckets = max(
        math.isqrt(get_shuffle_partitions(df.sparkSession)), MIN_MERGE_BUCKETS
    )
    return df.withColumn("lane", spark_partition_id() % num_buckets)


def build_monthly_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of buyers (at most 16 kB) and an exact ``order_rows`` count per month."""
    return orders.groupBy(month_of("order_date").alias("month")).agg(
        count("*").alias("order_rows"),
        hll_sketch_agg("customer_id", DISTINCT_SKETCH_SIZE).alias("sketch"),
    )


def estimate_buyers_per_period(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per month, quarter, year and overall, using only the monthly sketches."""
    starts = {
        period: trunc("month", period) for period in ("month", "quarter", "year")
    } | {"all": lit(None)}
    periods = [
        struct(lit(period).alias("period"), start.cast("date").alias("period_start"))
        for period, start in starts.items()
    ]
    return (
        monthly_sketches.select(inline(array(*periods)), "order_rows", "sketch")
        .groupBy("period", "period_start")
        .agg(
            F.sum("order_rows").alias("order_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
        )
    )


def estimate_spend_quantiles(
    purchases: DataFrame,
    as_of: date,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate lifetime spend percentiles per segment. Each is an observed value with at most 0.05% rank error."""
    quantiles = percentile_approx(
        "monetary", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        compute_rfm_metrics(purchases, as_of)
        .groupBy(recency_segment(col("recency_days")).alias("customer_segment"))
        .agg(
            count("*").alias("customers"),
            lit(list(percentiles)).alias("percent"),
            quantiles.alias("spend"),
        )
        .select("customer_segment", "customers", inline(arrays_zip("percent", "spend")))
        .select("customer_segment", "percent", "customers", "spend")
    )


def find_heavy_hitters(
    orders: DataFrame, min_share: float = 0.0005, max_error: float = 0.0001
) -> DataFrame:
    """Find customers with at least ``min_share`` of all order rows, counted to within ``max_error`` of the total.

    Each bucket builds a frequent-items sketch. A quarter of the error budget covers counter error and a quarter
    covers customers outside the bucket's top k; the threshold is lowered by the sum of both.
    """
    top_k = math.ceil(4 / max_error)
    bucket_counts = (
        _assign_merge_buckets(orders.select("customer_id"))
        .groupBy("lane")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k(customer_id, {top_k}, {3 * top_k})").alias("top"),
        )
    )
    bucket_counts = materialize(bucket_counts, "frequent-customers")
    return (
        bucket_counts.select(inline("top"))
        .groupBy(col("item").alias("customer_id"))
        .agg(F.sum("count").alias("order_rows"))
        .withColumn("all_rows", bucket_counts.agg(F.sum("rows")).scalar())
        .filter(col("order_rows") >= col("all_rows") * (min_share - max_error / 2))
    )


def estimate_audience_overlap(contacts: DataFrame) -> DataFrame:
    """Estimate audience union and intersection sizes for each campaign pair, using one theta sketch per campaign.

    Returns one row per campaign pair. Only the sketches are self-joined, never contacts or customers.
    """
    sketch_size = AUDIENCE_SKETCH_SIZE
    audiences = (
        _assign_merge_buckets(
            contacts.filter(~col("holdout")).select("campaign", "customer_id").dropna()
        )
        .groupBy("campaign", "lane")
        .agg(theta_sketch_agg("customer_id", sketch_size).alias("sketch"))
        .groupBy("campaign")
        .agg(theta_union_agg("sketch", sketch_size).alias("sketch"))
    )
    audiences = materialize(audiences.withColumn("everyone", lit(True)), "audiences")
    left, right = (
        audiences.toDF(f"campaign_{side}", side, "everyone") for side in "ab"
    )
    pairs = tiled_join(left, right, "everyone", CAMPAIGNS_PER_BLOCK)
    union_size = theta_sketch_estimate(theta_union("a", "b", sketch_size))
    overlap = theta_sketch_estimate(theta_intersection("a", "b"))
    return pairs.filter(col("campaign_a") < col("campaign_b")).select(
        "campaign_a",
        "campaign_b",
        union_size.alias("reached_either"),
        least(overlap, union_size).alias("reached_both"),
    )
