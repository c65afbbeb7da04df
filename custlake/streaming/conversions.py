"""Conversion tracking that matches a stream of campaign contacts to a stream of orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, isnotnull

from custlake import schemas
from custlake.config import Layer
from custlake.engagement.campaigns import (
    RESPONSE_HOURS,
    has_required_fields,
    response_window_bucket,
    parse_contacts,
)
from custlake.functions.dates import hours
from custlake.operators.asof import asof_join
from custlake.operators.pruning import build_range_filter
from custlake.operators.skew import lookup_join
from custlake.operators.stacking import union_by_name
from custlake.plans.silver import PURCHASE_COLUMNS
from custlake.sinks.incremental import IncrementalTable
from custlake.streaming.orders import read_countable_order_stream
from custlake.streaming.runner import Inbox, StreamJob, start
from custlake.workspace import materialize

CONTACT_COLUMNS = ("contact_id", "customer_id", "campaign", "sent_at")


def track_conversions(
    spark: SparkSession,
    contact_inbox: Inbox,
    order_inbox: Inbox,
    layer: Layer,
    as_of: date | None = None,
    every: str | None = None,
) -> StreamJob:
    """Upsert each contact that led to an order within a week, with the first such order, into ``conversions``.

    A stream-stream join would pair every contact of a high-volume customer with every order of that week, and could
    never evict its state. Instead, both streams are appended to the ``conversion_events`` table, and each micro-batch
    recomputes matches only for the contacts that its events can affect.
    """
    events_table = IncrementalTable(spark, layer, "conversion_events", sorted_by="week")
    conversions_table = IncrementalTable(spark, layer, "conversions", key="contact_id")
    contacts = parse_contacts(contact_inbox.stream(spark, schemas.CAMPAIGN_DOCS))
    sent_contacts = contacts.filter(has_required_fields() & ~col("holdout")).select(
        *CONTACT_COLUMNS
    )
    event_time = coalesce("sent_at", "order_date")
    orders = read_countable_order_stream(spark, order_inbox, as_of)
    event_stream = union_by_name([sent_contacts, orders]).withColumns(
        {"at": event_time, "week": response_window_bucket(event_time)}
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        events_table.apply(batch_id, batch_df)
        new_events = events_table.changes(batch_id)
        pruned_events = _prune_to_adjacent_weeks(events_table.read(), new_events)
        affected_contacts = materialize(
            _find_affected_contacts(pruned_events, new_events), "affected-contacts"
        )
        candidate_orders = materialize(
            _find_candidate_orders(pruned_events, affected_contacts),
            "possible-responses",
        )
        conversions_table.apply(
            batch_id, _match_first_orders(affected_contacts, candidate_orders)
        )

    return start(event_stream, conversions_table, write_batch, every)


def _prune_to_adjacent_weeks(events: DataFrame, new_events: DataFrame) -> DataFrame:
    # Distinct weeks are few enough to collect. Filtering on them lets the scan skip the Parquet pages of other weeks.
    weeks = {
        week + offset
        for (week,) in new_events.select("week").distinct().collect()
        for offset in (-1, 0, 1)
    }
    return events.filter(build_range_filter("week", weeks))


def _find_affected_contacts(events: DataFrame, new_events: DataFrame) -> DataFrame:
    """Return contacts whose customer has a new event in the same week or the following week."""
    contacts = events.filter(isnotnull("contact_id")).select(*CONTACT_COLUMNS, "week")
    return _filter_by_customer_weeks(contacts, new_events, offsets=[-1, 0])


def _find_candidate_orders(events: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return orders whose customer was contacted in the same week or the previous week."""
    orders = events.filter(isnotnull("order_id")).select(*PURCHASE_COLUMNS, "week")
    return _filter_by_customer_weeks(orders, contacts, offsets=[0, 1])


def _filter_by_customer_weeks(
    df: DataFrame, reference_df: DataFrame, offsets: list[int]
) -> DataFrame:
    weeks = explode(array(*[col("week") + offset for offset in offsets])).alias("week")
    join_keys = reference_df.select("customer_id", weeks).distinct()
    return lookup_join(df, join_keys, "customer_id", "left_semi", also_on=["week"])


def _match_first_orders(contacts: DataFrame, orders: DataFrame) -> DataFrame:
    matched = asof_join(
        contacts,
        orders,
        "customer_id",
        row_time="sent_at",
        event_time="order_date",
        take=["order_id", "total_amount"],
        forward=True,
        within=hours(RESPONSE_HOURS),
    )
    return matched.filter(isnotnull("order_id")).select(
        *CONTACT_COLUMNS, "order_id", "order_date", "total_amount"
    )
