"""Point-in-time history of the customer activity segments.

Orders are pre-aggregated to one row per customer and date, so window partitions are bounded by the number of dates.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    date_add,
    explode,
    greatest,
    inline,
    isnotnull,
    lag,
    last_day,
    lead,
    least,
    lit,
    months_between,
    sequence,
    struct,
    when,
    zeroifnull,
)

from custlake.config import Layer
from custlake.functions import money
from custlake.functions.dates import (
    calendar_days_between,
    day_of,
    first_as_of_date,
    midnight,
)
from custlake.functions.segments import ACTIVE_DAYS, CHURNED_DAYS, recency_segment
from custlake.operators.stacking import build_date_spine, union_by_name
from custlake.sinks.files import WriteResult
from custlake.sinks.tables import replace_partitions

NO_SEGMENT = "None"


def month_end_before(day: date, months: int = 1) -> date:
    """Return the last day of the month that is ``months`` months before ``day``."""
    for _ in range(months):
        day = day.replace(day=1) - timedelta(1)
    return day


def compute_daily_segment_sizes(
    orders: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute exact daily customer counts per segment. Duplicate orders do not affect the result.

    To avoid cross joining customers with dates, each purchase day emits +1/-1 deltas on the dates its customer
    enters and leaves each segment. A running sum of the deltas over a date spine gives the counts.
    """
    purchase_days = (
        orders.groupBy(
            "customer_id", first_as_of_date("order_date").alias("counted_on")
        )
        .agg(day_of(F.max("order_date")).alias("bought_on"))
        .withColumn(
            "superseded_on",
            lead("counted_on").over(
                Window.partitionBy("customer_id").orderBy("counted_on")
            ),
        )
    )

    def get_expiry_date(days: int) -> Column:
        return least(date_add("bought_on", days + 1), "superseded_on")

    def build_transition(day: Column, **deltas: int) -> Column:
        as_of_date = when(day <= end_date, greatest(day, lit(start_date)))
        return struct(
            as_of_date.alias("as_of_date"),
            *[lit(deltas.get(name, 0)).alias(name) for name in segments],
        )

    segments = ("active", "churned", "inactive")
    transitions = array(
        build_transition(col("counted_on"), active=1),
        build_transition(get_expiry_date(ACTIVE_DAYS), active=-1, churned=1),
        build_transition(get_expiry_date(CHURNED_DAYS), churned=-1, inactive=1),
        build_transition(col("superseded_on"), inactive=-1),
    )
    date_spine = build_date_spine(
        orders.sparkSession, start_date, end_date, "as_of_date"
    )
    daily_deltas = (
        union_by_name(
            [
                purchase_days.select(inline(transitions)).filter(
                    isnotnull("as_of_date")
                ),
                date_spine,
            ]
        )
        .groupBy("as_of_date")
        .agg(*[zeroifnull(F.sum(name)).alias(name) for name in segments])
    )
    return daily_deltas.withColumns(
        {name: F.sum(name).over(Window.orderBy("as_of_date")) for name in segments}
    )


def build_month_end_snapshots(
    purchases: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Snapshot each buyer's totals and segment at 00:00 on every month end in the inclusive range, in one scan."""
    first_snapshot_date = last_day(
        greatest(first_as_of_date("order_date"), lit(start_date))
    )
    monthly_totals = (
        purchases.filter(
            (col("order_date") <= midnight(end_date))
            & (first_snapshot_date <= end_date)
        )
        .groupBy("customer_id", first_snapshot_date.alias("seen_on"))
        .agg(
            count("*").alias("orders"),
            F.sum("total_amount").alias("spend"),
            F.max("order_date").alias("latest"),
        )
    )
    window = Window.partitionBy("customer_id").orderBy("seen_on")
    exclusive_end = last_day(lit(end_date + timedelta(1)))
    running_totals = monthly_totals.withColumns(
        {
            "orders": F.sum("orders").over(window),
            "spend": F.sum("spend").over(window),
            "months": months_between(
                coalesce(lead("seen_on").over(window), exclusive_end), "seen_on"
            ).cast("int"),
        }
    )
    # Forward-fill the totals until the month of the customer's next purchase.
    snapshot_date = last_day(add_months("seen_on", "later"))
    recency_days = calendar_days_between("latest", snapshot_date)
    return running_totals.withColumn(
        "later", explode(sequence(lit(0), col("months") - 1))
    ).select(
        snapshot_date.alias("snapshot_date"),
        "customer_id",
        col("orders").alias("total_orders"),
        money.cast_total("spend").alias("total_spend"),
        col("latest").alias("last_order_date"),
        recency_days.alias("days_since_last_order"),
        recency_segment(recency_days).alias("customer_segment"),
    )


def backfill_snapshots(
    purchases: DataFrame,
    start_date: date,
    end_date: date,
    layer: Layer,
    name: str = "segment_snapshots",
) -> WriteResult:
    """Publish one partition per month end. Partitions outside the date range are left unchanged."""
    snapshots = build_month_end_snapshots(purchases, start_date, end_date)
    return replace_partitions(
        snapshots,
        layer,
        name,
        "snapshot_date",
        lambda day: start_date <= day <= end_date,
    )


def count_segment_transitions(
    orders: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count customers per segment transition at each month end. Duplicate orders do not affect the result."""
    customer_window = Window.partitionBy("customer_id").orderBy("snapshot_date")
    previous_segment = lag("customer_segment", default=NO_SEGMENT).over(customer_window)
    counts = (
        build_month_end_snapshots(orders, month_end_before(start_date), end_date)
        .select("snapshot_date", previous_segment, "customer_segment")
        .toDF("month_end", "from_segment", "to_segment")
        .filter(col("month_end") >= start_date)
        .groupBy("month_end", "from_segment", "to_segment")
        .agg(count("*").alias("customers"))
    )
    from_segment_total = F.sum("customers").over(
        Window.partitionBy("month_end", "from_segment")
    )
    return counts.withColumn("share", money.ratio(col("customers"), from_segment_total))
