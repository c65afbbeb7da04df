"""Support and campaign jobs that run on a directory of extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from custlake.config import Environment
from custlake.engagement import campaigns, profile, support, timeline
from custlake.engagement.publishing import publish_typed
from custlake.plans.unique import build_deduplicated_profile
from custlake.sinks.files import write_files
from custlake.sinks.tables import publish_and_read
from custlake.sources.extracts import AS_OF, Extracts
from custlake.workspace import create_scratch_environment


def support_tickets(
    spark: SparkSession, data_dir: str, env: Environment | None = None
) -> DataFrame:
    """Publish the support documents as one typed ticket table, and quarantine the unparsable ones."""
    env = env or create_scratch_environment(spark)
    return publish_typed(
        Extracts(spark, data_dir).support_docs,
        support.ticket_columns(),
        env,
        "support_tickets",
    )


def support_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the message arrays in the support documents into a child table."""
    return support.explode_messages(Extracts(spark, data_dir).support_docs)


def support_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reply times, resolution times and ratings by month and channel."""
    return support.compute_service_levels(Extracts(spark, data_dir).support_docs)


def orders_around_tickets(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each ticket with its preceding order and the customer's purchase totals 30 days before and after."""
    extracts = Extracts(spark, data_dir)
    return support.summarize_purchases_around_tickets(
        extracts.support_docs, extracts.orders, as_of
    )


def campaign_contacts(
    spark: SparkSession, data_dir: str, env: Environment | None = None
) -> DataFrame:
    """Publish the campaign documents as one typed contact table, and quarantine the unparsable ones."""
    env = env or create_scratch_environment(spark)
    return publish_typed(
        Extracts(spark, data_dir).campaign_docs,
        campaigns.contact_columns(),
        env,
        "campaign_contacts",
    )


def campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reach, opens, clicks, unsubscribes and cost per campaign and channel."""
    return campaigns.compute_funnel(
        campaigns.parse_contacts(Extracts(spark, data_dir).campaign_docs)
    )


def campaign_attribution(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute revenue per campaign and channel using last-touch attribution with a one-week lookback."""
    extracts = Extracts(spark, data_dir)
    return campaigns.attribute_last_touch(
        extracts.campaign_docs, extracts.orders, as_of
    )


def campaign_lift(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute each campaign's conversion lift over its holdout group."""
    extracts = Extracts(spark, data_dir)
    return campaigns.compute_lift(
        campaigns.parse_contacts(extracts.campaign_docs), extracts.orders, as_of
    )


def cross_source_profile(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    env: Environment | None = None,
) -> DataFrame:
    """Publish customer profiles enriched with support and campaign activity."""
    env = env or create_scratch_environment(spark)
    enriched_profiles = _build_engagement_profiles(
        Extracts(spark, data_dir), as_of
    ).select(
        "customer_id",
        "country",
        "customer_segment",
        "total_orders",
        "total_spend",
        *profile.ENGAGEMENT_COLUMNS,
    )
    return publish_and_read(enriched_profiles, env.gold, "cross_source_profile")


def winback_audience(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    env: Environment | None = None,
) -> DataFrame:
    """Export the mailing list of churned customers as CSV and read it back."""
    env = env or create_scratch_environment(spark)
    audience = profile.build_winback_list(
        _build_engagement_profiles(Extracts(spark, data_dir), as_of), as_of
    )
    export_dir = env.layer("exports").folder("winback_audience")
    return write_files(audience, export_dir, file_format="csv").read()


def customer_timeline(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    env: Environment | None = None,
) -> DataFrame:
    """Publish customer timelines of orders, tickets, contacts and account changes, with the segment at each event."""
    env = env or create_scratch_environment(spark)
    extracts = Extracts(spark, data_dir)
    sources = (
        extracts.customers,
        extracts.orders,
        extracts.support_docs,
        extracts.campaign_docs,
        extracts.customer_revisions,
    )
    return publish_and_read(
        timeline.build_timelines(*sources, as_of), env.gold, "customer_timeline"
    )


def _build_engagement_profiles(extracts: Extracts, as_of: date) -> DataFrame:
    return profile.with_engagement(
        build_deduplicated_profile(extracts.customers, extracts.orders, as_of),
        support.parse_tickets(extracts.support_docs),
        campaigns.parse_contacts(extracts.campaign_docs),
    )
