"""Product and category sales reports, built from the order lines and the product catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    isnull,
    row_number,
    when,
)

from custlake.functions import money
from custlake.operators.baskets import find_frequent_pairs
from custlake.operators.graphs import find_ancestors
from custlake.operators.skew import lookup_join
from custlake.operators.stacking import union_by_name
from custlake.workspace import materialize


def filter_sold_lines(order_lines: DataFrame) -> DataFrame:
    """Return the order lines with a positive quantity, keeping duplicates."""
    return order_lines.filter(col("quantity") > 0)


def aggregate_category_sales(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Sum ``spend`` and ``units`` per order and category, excluding duplicate, unpriced and uncategorised lines."""
    lines = filter_sold_lines(order_lines).filter(col("unit_price") > 0).distinct()
    product_categories = products.select("product_id", "category_id").dropna()
    return (
        lookup_join(lines, product_categories, "product_id", keys_like=order_lines)
        .groupBy("order_id", "category_id")
        .agg(
            money.total(money.line_amount(), money.LINE_TOTAL_TYPE).alias("spend"),
            F.sum("quantity").alias("units"),
        )
    )


def get_top_categories(
    orders: DataFrame, order_lines: DataFrame, products: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each customer's top categories by spend. Window partitions hold one row per category."""
    order_customers = orders.select("order_id", "customer_id").distinct()
    category_spend = (
        lookup_join(
            order_customers,
            aggregate_category_sales(order_lines, products),
            "order_id",
            keys_like=orders,
        )
        .groupBy("customer_id", "category_id")
        .agg(
            money.total("spend", money.LINE_TOTAL_TYPE).alias("spend"),
            F.sum("units").alias("units"),
        )
    )
    customer_window = Window.partitionBy("customer_id")
    return category_spend.select(
        "customer_id",
        row_number()
        .over(customer_window.orderBy(desc("spend"), "category_id"))
        .alias("category_rank"),
        "category_id",
        "spend",
        "units",
        money.ratio(col("spend"), F.sum("spend").over(customer_window)).alias(
            "spend_share"
        ),
    ).filter(col("category_rank") <= top_n)


def compute_product_affinity(order_lines: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Compute lift and confidence in both directions for product pairs found in at least ``min_baskets`` orders."""
    lines = (
        filter_sold_lines(order_lines)
        .select("order_id", "product_id")
        .toDF("basket", "item")
    )
    basket_items = materialize(lines.dropna().distinct(), "baskets")
    total_baskets = basket_items.agg(count_distinct("basket")).scalar()
    item_counts = basket_items.groupBy("item").count()

    pairs = find_frequent_pairs(basket_items, min_baskets)
    for side in "ab":
        pairs = pairs.join(
            item_counts.toDF(f"item_{side}", f"with_{side}"), f"item_{side}"
        )
    pair_count, count_a, count_b = (
        col(name).cast("double") for name in ("baskets", "with_a", "with_b")
    )
    return pairs.select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        "baskets",
        (pair_count / count_a).alias("confidence_a"),
        (pair_count / count_b).alias("confidence_b"),
        (pair_count * total_baskets / (count_a * count_b)).alias("lift"),
    )


def roll_up_category_revenue(
    order_lines: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute each category's direct revenue, plus the size, revenue and distinct order count of its subtree."""
    ancestors = find_ancestors(
        categories, "category_id", "parent_id"
    ).withColumnRenamed("node", "category_id")
    sales = lookup_join(
        materialize(aggregate_category_sales(order_lines, products), "category-sales"),
        ancestors,
        "category_id",
    )
    # The union adds one null-spend row per category in a subtree; counting those rows gives the subtree size.
    return (
        union_by_name([sales, ancestors])
        .groupBy("ancestor")
        .agg(
            count_if(isnull("spend")).alias("subtree_size"),
            money.total(
                when(col("category_id") == col("ancestor"), col("spend")),
                money.LINE_TOTAL_TYPE,
            ).alias("own_revenue"),
            money.total("spend", money.LINE_TOTAL_TYPE).alias("subtree_revenue"),
            count_distinct("order_id").alias("subtree_orders"),
        )
        .withColumnRenamed("ancestor", "category_id")
    )
