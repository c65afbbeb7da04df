"""Build a chronological event timeline for each customer from all sources."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from custlake.engagement.campaigns import parse_contacts
from custlake.engagement.support import parse_tickets
from custlake.functions.dates import calendar_days_between, midnight
from custlake.functions.segments import recency_segment
from custlake.operators.running import Frame, Running, with_running_aggregates_per_key
from custlake.operators.skew import find_hot_keys, salted_join
from custlake.operators.stacking import union_by_name
from custlake.plans.silver import get_accepted_customer_ids
from custlake.plans.unique import get_latest_valid_orders
from custlake.workspace import materialize


def build_timelines(
    raw_customers: DataFrame,
    raw_orders: DataFrame,
    support_docs: DataFrame,
    campaign_docs: DataFrame,
    revisions: DataFrame,
    as_of: date,
) -> DataFrame:
    """Combine accepted customers' orders, tickets, campaign contacts and account changes up to 00:00 on ``as_of``.

    Events are numbered per customer by time, kind and id. ``segment_before`` is based on the latest preceding order in
    that sequence. Each source is read once, and events for hot keys are numbered in blocks to limit skew.
    """

    def to_events(df: DataFrame, event_kind: str, *source_columns: str) -> DataFrame:
        target_columns = ("source_id", "event_at", "detail", "total_amount")
        aliased_columns = [
            col(source).alias(target)
            for source, target in zip(source_columns, target_columns)
        ]
        return df.select(
            "customer_id", lit(event_kind).alias("event_kind"), *aliased_columns
        )

    hot_keys = find_hot_keys(
        "customer_id", raw_orders, support_docs, campaign_docs, revisions
    )
    non_order_events = union_by_name(
        [
            to_events(
                parse_tickets(support_docs), "ticket", "ticket_id", "opened_at", "topic"
            ),
            to_events(
                parse_contacts(campaign_docs).filter("NOT holdout"),
                "contact",
                "contact_id",
                "sent_at",
                "campaign",
            ),
            to_events(
                revisions, "account", "revision_id", "changed_at", "change_kind"
            ).distinct(),
        ]
    ).filter(col("event_at") <= midnight(as_of))
    accepted_events = salted_join(
        non_order_events,
        get_accepted_customer_ids(raw_customers),
        "customer_id",
        "left_semi",
        hot_keys,
    )
    orders = get_latest_valid_orders(raw_orders, raw_customers, as_of)
    order_events = to_events(
        orders, "order", "order_id", "order_date", "status", "total_amount"
    )
    all_events = materialize(union_by_name([order_events, accepted_events]), "events")

    sort_keys = ["event_at", "event_kind", "source_id"]
    numbered_events = with_running_aggregates_per_key(
        all_events,
        "customer_id",
        sort_keys,
        hot_keys,
        event_no=Running(F.sum, lit(1)),
        last_order_at=Running(
            F.max, when(col("event_kind") == "order", col("event_at")), Frame.BEFORE
        ),
    )
    segment = recency_segment(calendar_days_between("last_order_at", col("event_at")))
    return numbered_events.select(
        "customer_id",
        "event_no",
        *sort_keys,
        "detail",
        "total_amount",
        segment.alias("segment_before"),
    )
