"""Product recommendations based on category affinity and product popularity.

The next purchase is modelled in two steps: the customer picks a category by affinity, then a product within it by
popularity. Affinity is the customer's product count per category plus a Dirichlet prior from the global distribution,
so new customers get best sellers and regular customers get products from their preferred categories.

The top N is computed exactly, without scoring every customer-product pair. Scores are monotonic in popularity, both
within a category and across all categories that the customer has not purchased from.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    desc,
    explode,
    isnull,
    lit,
    sequence,
    zeroifnull,
)

from custlake.analytics.products import filter_sold_lines
from custlake.functions.dates import midnight
from custlake.operators.ranking import top_n_per_key
from custlake.operators.running import (
    Frame,
    Running,
    with_global_running_aggregates,
    with_running_aggregates_per_key,
)
from custlake.operators.skew import find_hot_keys, lookup_join
from custlake.operators.stacking import union_by_name
from custlake.workspace import materialize

# Strength of the global prior, as a pseudo-count of products purchased by the customer.
PRIOR_PRODUCTS = 10


def get_purchased_products(
    orders: DataFrame, order_lines: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    """Return the distinct catalog products that each customer purchased before ``cutoff``, with their categories."""
    lines = filter_sold_lines(order_lines).select("order_id", "product_id")
    order_products = lookup_join(
        lines, products.select("product_id", "category_id"), "product_id"
    ).distinct()
    prior_orders = orders.filter(col("order_date") < midnight(cutoff))
    order_customers = prior_orders.select("order_id", "customer_id").distinct()
    purchased = lookup_join(
        order_customers, order_products, "order_id", keys_like=prior_orders
    )
    return purchased.select("customer_id", "product_id", "category_id").distinct()


def compute_product_popularity(purchased: DataFrame) -> DataFrame:
    """Compute each product's rank by buyer count and its share of purchases, both per category and globally."""
    buyers = col("buyers")
    order_by = ["most_first", "product_id"]
    aggregates = {
        "place": Running(F.sum, lit(1)),
        "so_far": Running(F.sum, buyers),
        "rest": Running(F.sum, buyers, Frame.AFTER),
    }

    def add_rank_and_share(ranked: DataFrame, scope: str) -> DataFrame:
        share = buyers / (col("so_far") + zeroifnull("rest"))
        return ranked.withColumns(
            {f"{scope}_place": col("place"), f"{scope}_share": share}
        ).drop(*aggregates)

    products = purchased.groupBy("product_id", "category_id").agg(
        count("*").alias("buyers")
    )
    hot_categories = find_hot_keys("category_id", products)
    products = products.withColumn("most_first", -buyers)
    products = add_rank_and_share(
        with_running_aggregates_per_key(
            products, "category_id", order_by, hot_categories, **aggregates
        ),
        "category",
    )
    return add_rank_and_share(
        with_global_running_aggregates(products, order_by, **aggregates), "shop"
    ).drop("most_first")


def recommend_products(
    purchased: DataFrame, popularity: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each customer's ``top_n`` products among those purchased only by other customers.

    The ``score`` is proportional to the probability that the customer buys the product next.
    """
    weight = col("weight")
    affinities = materialize(
        purchased.groupBy("customer_id", "category_id").agg(count("*").alias("weight")),
        "tastes",
    )
    product_counts = materialize(
        affinities.groupBy("customer_id").agg(F.sum(weight).alias("products")),
        "owned-products",
    )
    # If a customer has purchased k products in a ranking, the best unpurchased ones are in the first k + top_n ranks.
    category_ranks = affinities.dropna(subset="category_id").select(
        "*", _explode_ranks(weight + top_n)
    )
    global_ranks = product_counts.select(
        "customer_id", _explode_ranks(col("products") + top_n)
    )
    candidate_ranks = union_by_name([category_ranks, global_ranks]).select(
        "customer_id", "weight", _rank_join_key("category_id", "place")
    )

    prior_score = (col("shop_share") * PRIOR_PRODUCTS).alias("shop_score")
    category_lookup = popularity.dropna(subset="category_id").select(
        _rank_join_key("category_id", "category_place"),
        "product_id",
        prior_score,
        "category_share",
    )
    global_lookup = popularity.select(
        _rank_join_key(lit(None), "shop_place"), "product_id", prior_score
    )
    rank_lookup = union_by_name([category_lookup, global_lookup])
    score = col("shop_score") + zeroifnull(weight * col("category_share"))
    candidates = lookup_join(candidate_ranks, rank_lookup, "slot").select(
        "customer_id", "product_id", score.alias("score")
    )

    # Already purchased products are marked by rows with a null score. The catalog size bounds each customer's row count
    # regardless of order volume, so one shuffle by customer serves both the aggregation and the ranking.
    unpurchased = (
        union_by_name([candidates, purchased.select("customer_id", "product_id")])
        .repartition("customer_id")
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"), bool_or(isnull("score")).alias("owned"))
        .filter(~col("owned"))
    )
    top_products = top_n_per_key(
        unpurchased, ["customer_id"], [desc("score"), "product_id"], top_n, "offer_rank"
    )
    return top_products.select("customer_id", "offer_rank", "product_id", "score")


def _explode_ranks(max_rank: Column) -> Column:
    return explode(sequence(lit(1), max_rank)).alias("place")


def _rank_join_key(category: Column | str, rank_column: str) -> Column:
    """Build a join key from a rank and a category. A null category denotes the global ranking."""
    return concat_ws(" in ", rank_column, category).alias("slot")
