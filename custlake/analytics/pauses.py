"""Survival analysis of the time between purchases, used to choose the activity segment thresholds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    lead,
    lit,
    product,
    row_number,
    when,
)

from custlake.functions import money
from custlake.functions.dates import day_of

# Buyer types, based on the number of distinct purchase days to date.
FIRST_TIME = "first_time"
RETURNING = "returning"
REGULAR = "regular"
REGULAR_MIN_PURCHASE_DAYS = 5


def compute_survival_curves(orders: DataFrame, as_of: date) -> DataFrame:
    """Estimate the probability of no repurchase (``still_away``) by buyer type and days since a purchase.

    Uses the Kaplan-Meier estimator: right-censored (``open``) intervals stay in the risk set for their observed
    duration, since dropping them would overstate repurchase rates. Duplicate orders do not affect the result, and
    each window partition holds at most one row per calendar day.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    day_no = row_number().over(customer_window)
    next_day = lead("day").over(customer_window)
    purchase_days = orders.select(
        "customer_id", day_of("order_date").alias("day")
    ).distinct()
    intervals = purchase_days.select(
        when(day_no == 1, FIRST_TIME)
        .when(day_no < REGULAR_MIN_PURCHASE_DAYS, RETURNING)
        .otherwise(REGULAR)
        .alias("buyer"),
        datediff(coalesce(next_day, lit(as_of)), "day").alias("pause_days"),
        next_day.isNotNull().alias("has_ended"),
    )
    interval_counts = intervals.groupBy("buyer", "pause_days").agg(
        count_if("has_ended").alias("ended"), count_if(~col("has_ended")).alias("open")
    )

    buyer_type_window = Window.partitionBy("buyer")
    at_risk = F.sum(col("ended") + col("open")).over(
        buyer_type_window.orderBy(desc("pause_days"))
    )
    conditional_survival = 1 - money.ratio(col("ended"), col("lasted"))
    survival_probability = product(conditional_survival).over(
        buyer_type_window.orderBy("pause_days")
    )
    return interval_counts.withColumn("lasted", at_risk).withColumn(
        "still_away", survival_probability
    )
