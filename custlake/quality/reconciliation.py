"""Reconciliation of row counts and amounts across layers.

Because of join fan-out, a valid order whose customer has n silver records appears n times in silver and n * n times in
the order fact. Expected totals are computed by weighting pre-aggregated orders, without materialising the duplicates.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from custlake import schemas
from custlake.config import Environment
from custlake.functions import money
from custlake.functions.dates import month_of
from custlake.operators.stacking import union_by_name
from custlake.plans import gold, silver
from custlake.sinks.catalog import read_table


def compute_customer_fanout(
    raw_customers: DataFrame, raw_orders: DataFrame, as_of: date
) -> DataFrame:
    """Measure how much join fan-out inflates order count and spend for each customer with multiple silver records."""
    profile_columns = [name for name in silver.RECORD_COLUMNS if name != "address"]
    duplicate_customers = (
        silver.cleaned_customers(raw_customers)
        .groupBy(*profile_columns)
        .agg(count_distinct(struct("address")).alias("addresses"))
        .groupBy("customer_id")
        .agg(F.sum("addresses").alias("records"), count("*").alias("profile_rows"))
        .filter(col("records") > 1)
    )
    order_totals = gold.aggregate_order_totals(
        silver.countable_orders(raw_orders, as_of)
    )
    record_count = col("records")
    order_count = zeroifnull("total_orders")
    spend = money.cast_total("total_spend")
    return duplicate_customers.join(order_totals, "customer_id", "left").select(
        *duplicate_customers.columns,
        order_count.alias("true_orders"),
        spend.alias("true_spend"),
        (order_count * record_count).alias("silver_rows"),
        (order_count * record_count * record_count).alias("fact_rows"),
        money.cast_total(spend * (record_count * record_count - 1)).alias(
            "overstated_spend"
        ),
    )


def build_monthly_ledger(
    raw_customers: DataFrame, raw_orders: DataFrame, as_of: date
) -> DataFrame:
    """Compute bronze, rejected and duplicated totals per order month, and the expected silver and gold totals."""
    record_counts = silver.count_records_per_customer(
        silver.standardise_customers(raw_customers)
    )
    # Null out the join key for orders that fail order-level validation, so they match no customer record.
    monthly_customer_totals = raw_orders.groupBy(
        month_of("order_date").alias("order_month"),
        when(silver.is_countable_order(as_of), col("customer_id")).alias("customer_id"),
    ).agg(count("*").alias("rows"), F.sum("total_amount").alias("amount"))
    fanout = zeroifnull("records")

    def build_weighted_totals(
        prefix: str, weight: Column | int
    ) -> tuple[Column, Column]:
        return (
            F.sum(col("rows") * weight).alias(f"{prefix}_rows"),
            money.total(col("amount") * weight).alias(f"{prefix}_amount"),
        )

    return (
        monthly_customer_totals.join(record_counts, "customer_id", "left")
        .groupBy("order_month")
        .agg(
            *build_weighted_totals("bronze", 1),
            *build_weighted_totals("rejected", (fanout == 0).cast("int")),
            F.sum(col("rows") * greatest(fanout - 1, lit(0))).alias("copied_rows"),
            *build_weighted_totals("silver", fanout),
            *build_weighted_totals("gold", fanout * fanout),
        )
    )


def reconcile_with_ledger(
    ledger: DataFrame, silver_orders: DataFrame, order_fact: DataFrame
) -> DataFrame:
    """Compare published tables with :func:`build_monthly_ledger` to find months with missing, stale or duplicate rows."""
    layer_dfs = {"silver": silver_orders, "gold": order_fact}
    expected_structs = [
        struct(
            lit(layer).alias("layer"),
            col(f"{layer}_rows").alias("expected_rows"),
            col(f"{layer}_amount").alias("expected_amount"),
        )
        for layer in layer_dfs
    ]
    stored_dfs = [
        df.select(
            month_of("order_date").alias("order_month"),
            lit(layer).alias("layer"),
            "total_amount",
        )
        for layer, df in layer_dfs.items()
    ]
    comparison_df = (
        union_by_name(
            [
                ledger.select("order_month", inline(array(*expected_structs))),
                *stored_dfs,
            ]
        )
        .groupBy("layer", "order_month")
        .agg(
            zeroifnull(F.sum("expected_rows")).alias("expected_rows"),
            money.total("expected_amount").alias("expected_amount"),
            count_if(isnull("expected_rows")).alias("stored_rows"),
            money.total("total_amount").alias("stored_amount"),
        )
    )
    totals_match = (col("expected_rows") == col("stored_rows")) & (
        col("expected_amount") == col("stored_amount")
    )
    return comparison_df.withColumn("agrees", totals_match)


def reconcile_layers(spark: SparkSession, env: Environment, as_of: date) -> DataFrame:
    """Reconcile an environment's published orders against bronze. ``as_of`` is the date they were built for."""
    raw_customers = read_table(spark, env.bronze.table("customers"), schemas.CUSTOMERS)
    raw_orders = read_table(spark, env.bronze.table("orders"), schemas.ORDERS)
    return reconcile_with_ledger(
        build_monthly_ledger(raw_customers, raw_orders, as_of),
        read_table(spark, env.silver.table("orders")),
        read_table(spark, env.gold.table("order_fact")),
    )


def find_unbalanced_orders(
    raw_orders: DataFrame, raw_order_lines: DataFrame
) -> DataFrame:
    """Find orders whose line items do not sum to the order total, or whose header is missing or ambiguous."""
    line_totals = (
        raw_order_lines.filter(isnotnull("order_id"))
        .select("line_id", "order_id", "quantity", "unit_price")
        .distinct()
        .groupBy("order_id")
        .agg(
            count("*").alias("line_count"),
            count(money.line_amount()).alias("priced_lines"),
            money.total(money.line_amount(), money.LINE_TOTAL_TYPE).alias("line_total"),
        )
    )
    header_stats = raw_orders.groupBy("order_id").agg(
        count("*").alias("headers"),
        F.min("total_amount").alias("lowest"),
        F.max("total_amount").alias("highest"),
    )
    min_total = col("lowest")
    max_total = col("highest")
    finding = (
        when(isnull("headers"), "no_order")
        .when(min_total.isNull(), "no_total")
        .when(min_total != max_total, "conflicting_totals")
        .when(col("priced_lines") < col("line_count"), "incomplete_lines")
        .when(col("line_total") != min_total, "mismatch")
    )
    order_total = when(min_total == max_total, min_total)
    return (
        line_totals.join(header_stats, "order_id", "left")
        .select(
            "order_id",
            "line_count",
            "line_total",
            order_total.alias("order_total"),
            finding.alias("finding"),
        )
        .filter(isnotnull("finding"))
    )
