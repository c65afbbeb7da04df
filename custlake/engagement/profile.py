"""Enrich customer profiles with support and campaign activity, and build the win-back mailing list."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
)

from custlake.functions.dates import midnight
from custlake.functions.segments import CHURNED
from custlake.operators.ranking import first_per_key

CONTACT_COOLDOWN_DAYS = 30
ENGAGEMENT_COLUMNS = (
    "ticket_count",
    "open_tickets",
    "avg_rating",
    "last_ticket_at",
    "contact_count",
    "click_count",
    "unsubscribed",
    "last_contact_at",
)


def with_engagement(
    profiles: DataFrame, tickets: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Add the ``ENGAGEMENT_COLUMNS`` to profiles, which must have unique customer ids.

    Each source is aggregated to one row per customer before the join, so fan-out cannot inflate the metrics.
    """
    support_metrics = (
        tickets.filter("parsed")
        .groupBy("customer_id")
        .agg(
            count("*").alias("ticket_count"),
            count_if(isnotnull("opened_at") & isnull("closed_at")).alias(
                "open_tickets"
            ),
            avg("rating").alias("avg_rating"),
            F.max("opened_at").alias("last_ticket_at"),
        )
    )
    campaign_metrics = (
        contacts.filter(col("parsed") & ~col("holdout"))
        .groupBy("customer_id")
        .agg(
            count("*").alias("contact_count"),
            count_if("clicked").alias("click_count"),
            bool_or("unsubscribed").alias("unsubscribed"),
            F.max("sent_at").alias("last_contact_at"),
        )
    )
    defaults = {
        "ticket_count": 0,
        "open_tickets": 0,
        "contact_count": 0,
        "click_count": 0,
        "unsubscribed": False,
    }
    return (
        profiles.join(support_metrics, "customer_id", "left")
        .join(campaign_metrics, "customer_id", "left")
        .fillna(defaults)
    )


def build_winback_list(engagement_profiles: DataFrame, as_of: date) -> DataFrame:
    """Return the highest-spending churned customer for each email address.

    An address is suppressed if any of its customers, churned or not, unsubscribed, has an open ticket or was contacted
    in the last 30 days. These customers rank first during deduplication, so filtering them out drops the address.
    """
    is_in_cooldown = col("last_contact_at") >= midnight(
        as_of - timedelta(CONTACT_COOLDOWN_DAYS)
    )
    is_suppressed = (
        col("unsubscribed")
        | (col("open_tickets") > 0)
        | coalesce(is_in_cooldown, lit(False))
    )
    candidates = engagement_profiles.filter(
        is_suppressed | (col("customer_segment") == CHURNED)
    ).withColumn("blocks", is_suppressed)
    return (
        first_per_key(
            candidates, ["email"], [desc("blocks"), desc("total_spend"), "customer_id"]
        )
        .filter(~col("blocks"))
        .select(
            "email",
            "customer_id",
            "full_name",
            "country",
            "total_spend",
            "days_since_last_order",
        )
    )
