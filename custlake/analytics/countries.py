"""Reports by country. Null and empty-string countries each form a separate group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    get,
    grouping_id,
    lit,
    month,
    zeroifnull,
)

from custlake.functions import money
from custlake.functions.dates import month_of
from custlake.operators.ranking import top_n_per_key
from custlake.operators.stacking import create_metadata_df, union_by_name

# Aggregation level names, indexed by Spark's grouping id over country and segment.
GROUPING_LEVELS = ["both", "country", "segment", "all"]
TOP_CUSTOMER_COLUMNS = (
    "customer_id",
    "full_name",
    "total_orders",
    "total_spend",
    "customer_segment",
)


def summarize_segments(profiles: DataFrame) -> DataFrame:
    """Aggregate profiles, customers, orders and spend by country and segment, with subtotals and a grand total."""
    cube = profiles.cube("country", "customer_segment").agg(
        get(lit(GROUPING_LEVELS), grouping_id().cast("int")).alias("level"),
        count("*").alias("profiles"),
        count_distinct("customer_id").alias("customer_ids"),
        F.sum("total_orders").alias("total_orders"),
        F.sum("total_spend").alias("total_spend"),
    )
    # cube() returns no rows for empty input, so add a placeholder to guarantee a grand total row.
    return (
        union_by_name(
            [
                cube,
                create_metadata_df(profiles.sparkSession, [("all",)], "level string"),
            ]
        )
        .groupBy("level", "country", "customer_segment")
        .agg(
            *[
                zeroifnull(F.sum(name)).alias(name)
                for name in ("profiles", "customer_ids", "total_orders")
            ],
            money.total("total_spend").alias("total_spend"),
        )
        .withColumn(
            "avg_order_value",
            zeroifnull(money.ratio(col("total_spend"), col("total_orders"))),
        )
    )


def compute_monthly_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly revenue, YTD revenue and year-over-year growth per country. Both inputs must have unique ids."""
    buyer_totals = orders.groupBy(
        "customer_id", month_of("order_date").alias("order_month")
    ).agg(count("*").alias("orders"), F.sum("total_amount").alias("spend"))
    monthly_totals = (
        buyer_totals.join(customers.select("customer_id", "country"), "customer_id")
        .groupBy("country", "order_month")
        .agg(
            F.sum("orders").alias("order_count"),
            count("*").alias("buyers"),
            money.total("spend").alias("revenue"),
        )
    )
    year = F.year("order_month")
    yoy_window = (
        Window.partitionBy("country")
        .orderBy(year * 12 + month("order_month"))
        .rangeBetween(-12, -12)
    )
    ytd_window = Window.partitionBy("country", year).orderBy("order_month")
    prior_year_revenue = F.max("revenue").over(yoy_window)
    return monthly_totals.withColumns(
        {
            "year_to_date": money.cast_total(F.sum("revenue").over(ytd_window)),
            "year_ago_revenue": prior_year_revenue,
            "growth": money.ratio(
                col("revenue") - prior_year_revenue, prior_year_revenue
            ),
        }
    )


def get_top_customers(profiles: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each country's top customers by spend, with their share of its revenue. Scans ``profiles`` twice."""
    buyers = profiles.filter(col("total_orders") > 0)
    top_customers = top_n_per_key(
        buyers, ["country"], [desc("total_spend"), "customer_id"], top_n, "spend_rank"
    )
    totals = buyers.groupBy(col("country").alias("of_country")).agg(
        F.sum("total_spend").alias("country_spend")
    )
    share = money.ratio(col("total_spend"), col("country_spend")).alias("country_share")
    join_condition = col("country").eqNullSafe(col("of_country"))
    return top_customers.join(totals, join_condition).select(
        "country", "spend_rank", *TOP_CUSTOMER_COLUMNS, share
    )
