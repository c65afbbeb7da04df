"""Seed a test environment with a sample of customers and all their orders and order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from custlake.config import Environment
from custlake.functions.keys import surrogate_key
from custlake.operators.skew import lookup_join
from custlake.operators.stacking import union_by_name
from custlake.sinks.tables import publish_and_read

SAMPLE_KEY_PREFIX = "0"


def is_sampled(key_prefix: str = SAMPLE_KEY_PREFIX) -> Column:
    """Return whether a customer's surrogate key has the given hex prefix. Each digit keeps 1 in 16 customers."""
    return surrogate_key().startswith(key_prefix)


def publish_sample(
    customers: DataFrame,
    orders: DataFrame,
    order_lines: DataFrame,
    env: Environment,
    key_prefix: str = SAMPLE_KEY_PREFIX,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Copy all rows of the sampled customers unchanged, including invalid ones, and return the three bronze tables.

    Sampling depends only on the customer id, so it is deterministic across runs and the orders can be filtered
    before the join.
    """
    if env.name == "prod":
        raise ValueError("a sample would replace the bronze tables of prod")
    sample_filter = is_sampled(key_prefix)
    target = env.bronze
    customers = publish_and_read(customers.filter(sample_filter), target, "customers")
    orders = publish_and_read(
        _filter_by_parent_keys(orders.filter(sample_filter), customers, "customer_id"),
        target,
        "orders",
    )
    order_lines = publish_and_read(
        _filter_by_parent_keys(order_lines, orders, "order_id"), target, "order_lines"
    )
    return customers, orders, order_lines


def count_rows_per_customer(
    customers: DataFrame, orders: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Count the customer, order and order line rows for each customer."""
    lines_per_order = order_lines.groupBy("order_id").agg(count("*").alias("line_rows"))
    rows_per_order = orders.groupBy("customer_id", "order_id").agg(
        count("*").alias("order_rows")
    )
    row_counts = union_by_name(
        [
            customers.select("customer_id", lit(1).alias("customer_rows")),
            lookup_join(
                rows_per_order, lines_per_order, "order_id", "left", keys_like=orders
            ),
        ]
    )
    return row_counts.groupBy("customer_id").agg(
        *[
            zeroifnull(F.sum(name)).alias(name)
            for name in ("customer_rows", "order_rows", "line_rows")
        ]
    )


def _filter_by_parent_keys(
    child_df: DataFrame, parent_df: DataFrame, join_key: str
) -> DataFrame:
    return lookup_join(
        child_df, parent_df.select(join_key).distinct(), join_key, "left_semi"
    ).select(*child_df.columns)
