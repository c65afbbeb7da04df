"""Buyer analytics: RFM scores, revenue concentration, cohort retention and order value percentiles."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    first,
    lit,
    months_between,
    when,
)

from custlake.functions import money
from custlake.functions.dates import calendar_days_between, month_of
from custlake.operators.ranking import histogram, percentile, with_cumulative_counts
from custlake.operators.running import Frame, Running, with_global_running_aggregates
from custlake.workspace import materialize

TOP_SCORE = 5
# ABC class thresholds: exclusive upper bounds on the percentage of total spend held by higher-ranked buyers.
REVENUE_CLASSES = (("A", 80), ("B", 95))
OUTLIER_IQR_MULTIPLIER = 3


def compute_rfm_metrics(purchases: DataFrame, as_of: date) -> DataFrame:
    """Compute ``recency_days``, ``frequency`` and ``monetary`` value for each buyer."""
    return purchases.groupBy("customer_id").agg(
        calendar_days_between(F.max("order_date"), as_of).alias("recency_days"),
        count("*").alias("frequency"),
        money.total("total_amount").alias("monetary"),
    )


def compute_rfm_scores(purchases: DataFrame, as_of: date) -> DataFrame:
    """Score each RFM metric from 1 to 5 by the exact fraction of buyers with a strictly worse value.

    Scores are monotonic in the metric, so only the minimum value for each score is needed. These thresholds (at
    most fifteen) are computed from histograms, which avoids sorting or joining the buyers.
    """
    buyers = materialize(compute_rfm_metrics(purchases, as_of), "buyers")
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    unpivoted = buyers.unpivot(
        [], [metric.alias(name) for name, metric in metrics.items()], "name", "merit"
    )
    cumulative = with_cumulative_counts(
        histogram(unpivoted, ["name"], "merit"), ["name"], "merit"
    )
    thresholds = (
        cumulative.groupBy("name", expr(f"1 + {TOP_SCORE} * smaller DIV size"))
        .agg(F.min("merit"))
        .collect()
    )

    def score_metric(name: str) -> Column:
        cases = [
            when(metrics[name] >= bound, score)
            for metric, score, bound in sorted(thresholds)
            if metric == name
        ]
        return coalesce(*reversed(cases), lit(1))

    return buyers.withColumns({name: score_metric(name) for name in metrics})


def rank_buyers_by_spend(purchases: DataFrame) -> DataFrame:
    """Rank all buyers by spend and assign ABC classes by cumulative revenue share."""
    spend = col("total_spend")
    cumulative = col("cumulative_spend")
    buyers = purchases.groupBy("customer_id").agg(
        money.total("total_amount").alias("total_spend")
    )
    ranked = with_global_running_aggregates(
        buyers.withColumn("highest_first", -spend),
        ["highest_first", "customer_id"],
        spend_rank=Running(F.sum, lit(1)),
        cumulative_spend=Running(F.sum, spend),
        later_spend=Running(F.sum, spend, Frame.AFTER),
    ).withColumn("cumulative_spend", money.cast_total(cumulative))
    grand_total = cumulative + money.cast_total("later_spend")
    classes = [
        when((cumulative - spend) * 100 < grand_total * limit, name)
        for name, limit in REVENUE_CLASSES
    ]
    return ranked.select(
        *buyers.columns,
        "spend_rank",
        cumulative,
        money.ratio(cumulative, grand_total).alias("cumulative_share"),
        coalesce(*classes, lit("C")).alias("revenue_class"),
    )


def compute_cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue by first-purchase cohort. Window partitions hold one row per month."""
    monthly_spend = purchases.groupBy(
        "customer_id", month_of("order_date").alias("month")
    ).agg(F.sum("total_amount").alias("spend"))
    cohort_activity = (
        monthly_spend.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("month_no"),
        )
        .agg(count("*").alias("buyers"), money.total("spend").alias("revenue"))
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("month_no")
    cohort_size = first("buyers").over(cohort_window)
    return cohort_activity.select(
        "cohort_month",
        "month_no",
        cohort_size.alias("cohort_size"),
        "buyers",
        money.ratio(col("buyers"), cohort_size).alias("retention"),
        "revenue",
        money.ratio(F.sum("revenue").over(cohort_window), cohort_size).alias(
            "value_per_customer"
        ),
    )


def compute_monthly_percentiles(purchases: DataFrame) -> DataFrame:
    """Compute exact order value percentiles per month and count high outliers using the IQR rule."""
    group_cols = ["order_month"]
    amount = col("total_amount")
    occurrences = col("occurrences")
    with_month = purchases.withColumn("order_month", month_of("order_date"))
    amount_counts = materialize(
        histogram(with_month, group_cols, "total_amount"), "amounts"
    )
    monthly_stats = (
        with_cumulative_counts(amount_counts, group_cols, "total_amount")
        .groupBy(group_cols)
        .agg(
            F.sum(occurrences).alias("order_count"),
            *[
                percentile(amount, percent).alias(f"p{percent}")
                for percent in (25, 50, 75, 99)
            ],
            F.max(amount).alias("max_amount"),
        )
    )
    is_outlier = (
        amount - col("p75") > (col("p75") - col("p25")) * OUTLIER_IQR_MULTIPLIER
    )
    outlier_count = F.sum(when(is_outlier, occurrences).otherwise(0)).alias("outliers")
    # Safe to broadcast at any scale: there is only one row per calendar month.
    return (
        amount_counts.join(broadcast(monthly_stats), group_cols)
        .groupBy(monthly_stats.columns)
        .agg(outlier_count)
    )
