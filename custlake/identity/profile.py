"""Customer profiles aggregated by person rather than by account."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from custlake.functions import money
from custlake.functions.segments import ACTIVE
from custlake.plans import gold


def build_person_profiles(
    persons: DataFrame, purchases: DataFrame, as_of: date
) -> DataFrame:
    """Compute each person's orders, spend, recency and segment across accounts, with total and active account counts.

    Aggregating by person prevents a customer who has moved to a second account from being reported as churned.
    """
    accounts = gold.with_activity_metrics(
        persons.join(gold.aggregate_order_totals(purchases), "customer_id", "left"),
        as_of,
    )
    totals = accounts.groupBy("person_id").agg(
        count("*").alias("accounts"),
        count_if(col("customer_segment") == ACTIVE).alias("active_accounts"),
        F.sum("total_orders").alias("total_orders"),
        money.total("total_spend").alias("total_spend"),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
    )
    return gold.with_activity_metrics(totals, as_of).select(
        "person_id", "accounts", "active_accounts", *gold.ACTIVITY_COLUMNS
    )
