"""Per-customer purchase sequences: running totals and duplicate submission detection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    lit,
    make_dt_interval,
    struct,
    when,
)

from custlake.functions import money
from custlake.functions.dates import (
    calendar_days_between,
    day_of,
    midnight,
    seconds_between,
)
from custlake.operators.running import Frame, Running, with_running_aggregates_per_key
from custlake.operators.skew import find_hot_keys
from custlake.plans import silver

TRAILING_DAYS = 90
RESUBMIT_SECONDS = 600


def build_purchase_sequence(raw_orders: DataFrame, as_of: date) -> DataFrame:
    """Number each customer's purchases and add days since the previous one, running spend and trailing 90-day spend.

    A sliding window would re-aggregate 90 days of rows for every purchase of a high-volume customer. Instead, each
    purchase emits an offsetting row on its expiry date, so the trailing spend is just another running sum.
    """
    order_date = col("order_date")
    amount = col("total_amount")
    is_purchase = col("is_purchase")
    expires_at = midnight(date_add(day_of(order_date), TRAILING_DAYS + 1))
    events = (
        silver.get_purchases(raw_orders, as_of)
        .withColumn("is_purchase", explode(lit([True, False])))
        .withColumn("order_date", when(is_purchase, order_date).otherwise(expires_at))
        .filter(order_date <= midnight(as_of))
    )
    running_totals = with_running_aggregates_per_key(
        events,
        "customer_id",
        ["order_date", "is_purchase", "order_id", "total_amount"],
        find_hot_keys("customer_id", raw_orders),
        order_no=Running(F.sum, is_purchase.cast("long")),
        previous=Running(F.max, when(is_purchase, order_date), Frame.BEFORE),
        spend=Running(F.sum, when(is_purchase, amount)),
        trailing=Running(F.sum, when(is_purchase, amount).otherwise(-amount)),
    )
    return running_totals.filter(is_purchase).select(
        *silver.PURCHASE_COLUMNS,
        "order_no",
        calendar_days_between("previous", order_date).alias("days_since_previous"),
        money.cast_total("spend").alias("running_spend"),
        money.cast_total("trailing").alias(f"spend_{TRAILING_DAYS}_days"),
    )


def find_duplicate_submissions(raw_orders: DataFrame, as_of: date) -> DataFrame:
    """Find purchases made within ten minutes after one with the same customer and amount but a different order id.

    Each customer's purchases are sorted by amount and then time, so each row is only compared with the previous one.
    """
    sort_cols = ["total_amount", "order_date", "order_id"]
    with_previous = with_running_aggregates_per_key(
        silver.get_purchases(raw_orders, as_of),
        "customer_id",
        sort_cols,
        find_hot_keys("customer_id", raw_orders),
        previous=Running(F.max, struct(*sort_cols), Frame.BEFORE),
    )
    order_date = col("order_date")
    previous = col("previous")
    is_duplicate = (
        (previous.total_amount == col("total_amount"))
        & (previous.order_id != col("order_id"))
        & (
            order_date - previous.order_date
            <= make_dt_interval(secs=lit(RESUBMIT_SECONDS))
        )
    )
    return with_previous.filter(is_duplicate).select(
        *silver.PURCHASE_COLUMNS,
        previous.order_id.alias("previous_order_id"),
        seconds_between(previous.order_date, order_date)
        .cast("int")
        .alias("seconds_apart"),
    )
