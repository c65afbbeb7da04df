"""Entry points that train and apply models on a folder of extracts, holding out the latest period for evaluation."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from custlake.config import Environment
from custlake.engagement.support import parse_tickets_with_text
from custlake.functions.segments import ACTIVE_DAYS
from custlake.models import churn, clusters, recommendations, spend, topics
from custlake.plans.silver import countable_orders, get_purchases
from custlake.sinks.tables import publish_and_read
from custlake.sources.extracts import AS_OF, Extracts
from custlake.workspace import materialize, create_scratch_environment


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    env: Environment | None = None,
) -> DataFrame:
    """Return each recent buyer's churn probability as of 90 days ago, along with the observed outcome."""
    env = env or create_scratch_environment(spark)
    purchases = get_purchases(Extracts(spark, data_dir).orders, as_of)
    return churn.predict_lapses(
        purchases, as_of - timedelta(ACTIVE_DAYS), env.models.folder("churn")
    )


def future_spend_prediction(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    env: Environment | None = None,
) -> DataFrame:
    """Return each buyer's actual spend over the last 180 days, along with the forecast from earlier data."""
    env = env or create_scratch_environment(spark)
    purchases = get_purchases(Extracts(spark, data_dir).orders, as_of)
    return spend.forecast_spend(
        purchases,
        as_of - timedelta(spend.HORIZON_DAYS),
        env.models.folder("future_spend"),
    )


def behaviour_clusters(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Cluster buyers into five groups by recency, frequency and spend."""
    return clusters.cluster_buyers(
        get_purchases(Extracts(spark, data_dir).orders, as_of), as_of
    )


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    env: Environment | None = None,
) -> DataFrame:
    """Publish ten recommendations of unpurchased products per customer, based on purchases up to 90 days ago."""
    env = env or create_scratch_environment(spark)
    extracts = Extracts(spark, data_dir)
    gold = env.gold
    orders = countable_orders(extracts.orders, as_of)
    cutoff = as_of - timedelta(ACTIVE_DAYS)
    purchased = materialize(
        recommendations.get_purchased_products(
            orders, extracts.order_lines, extracts.products, cutoff
        ),
        "bought",
    )
    popularity = publish_and_read(
        recommendations.compute_product_popularity(purchased),
        gold,
        "product_popularity",
    )
    return publish_and_read(
        recommendations.recommend_products(purchased, popularity),
        gold,
        "product_offers",
    )


def ticket_topic_classifier(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    env: Environment | None = None,
) -> DataFrame:
    """Predict topics for this year's tickets and for unlabelled ones, training on tickets from earlier years."""
    env = env or create_scratch_environment(spark)
    tickets = parse_tickets_with_text(Extracts(spark, data_dir).support_docs)
    return topics.predict_topics(
        tickets, date(as_of.year, 1, 1), env.models.folder("ticket_topics")
    )
