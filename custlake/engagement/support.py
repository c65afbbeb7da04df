"""Parse support documents into typed tickets and messages, and build support reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    array_size,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    transform,
    when,
    zeroifnull,
)

from custlake.functions import money
from custlake.functions.attributes import (
    array_at,
    boolean_at,
    number_at,
    string_at,
    timestamp_at,
)
from custlake.functions.dates import hours, month_of, seconds_between
from custlake.functions.text import normalize_text
from custlake.operators.ranking import histogram, percentile, with_cumulative_counts
from custlake.operators.running import Running, with_running_aggregates_per_key
from custlake.operators.skew import find_hot_keys
from custlake.operators.stacking import union_by_name
from custlake.plans.silver import get_purchases
from custlake.sources.documents import ATTRIBUTES_COLUMN, read_attributes
from custlake.workspace import materialize

PRIORITIES = {"high": 1, "normal": 2, "low": 3}
TICKET_WINDOW_HOURS = 720


def ticket_columns() -> dict[str, Column]:
    """Return the typed column expressions for a ticket. Missing or mistyped attributes are null."""
    priority_number = number_at(ATTRIBUTES_COLUMN, "$.priority")
    priority_label = string_at(ATTRIBUTES_COLUMN, "$.priority")
    tag_array = transform(
        array_at(ATTRIBUTES_COLUMN, "$.tags"), lambda tag: string_at(tag, "$")
    )
    return {
        "parsed": isnotnull(ATTRIBUTES_COLUMN),
        "opened_at": timestamp_at(ATTRIBUTES_COLUMN, "$.opened_at"),
        "closed_at": timestamp_at(ATTRIBUTES_COLUMN, "$.closed_at"),
        "channel": normalize_text(string_at(ATTRIBUTES_COLUMN, "$.channel")),
        "topic": string_at(ATTRIBUTES_COLUMN, "$.topic"),
        "priority": coalesce(
            *[
                when((priority_number == rank) | (priority_label == label), rank)
                for label, rank in PRIORITIES.items()
            ]
        ),
        "rating": number_at(ATTRIBUTES_COLUMN, "$.rating"),
        "escalated": boolean_at(ATTRIBUTES_COLUMN, "$.escalated"),
        "tags": coalesce(
            array_join(tag_array, ","), string_at(ATTRIBUTES_COLUMN, "$.tags")
        ),
        "agent_team": string_at(ATTRIBUTES_COLUMN, "$.agent.team"),
        "message_count": array_size(_messages()),
    }


def _messages() -> Column:
    return array_at(ATTRIBUTES_COLUMN, "$.messages")


def _messages_by_sender(sender: str) -> Column:
    return F.filter(
        _messages(), lambda message: string_at(message, "$.sender") == sender
    )


def parse_tickets(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Return one row per document, with its keys, the :func:`ticket_columns` and any ``extra_columns``."""
    return read_attributes(docs, {**ticket_columns(), **extra_columns})


def parse_tickets_with_text(docs: DataFrame) -> DataFrame:
    """Parse tickets and concatenate each document's customer messages into ``text``, without a join."""
    bodies = transform(
        _messages_by_sender("customer"), lambda message: string_at(message, "$.text")
    )
    return parse_tickets(docs, text=concat_ws("\n", bodies))


def explode_messages(docs: DataFrame) -> DataFrame:
    """Explode each ticket's message array into one row per message, numbered by position from 1."""
    message_arrays = read_attributes(docs, {"messages": _messages()})
    return message_arrays.select(
        "ticket_id", "customer_id", posexplode("messages").alias("place", "message")
    ).select(
        "ticket_id",
        "customer_id",
        (col("place") + 1).alias("message_no"),
        string_at("message", "$.sender").alias("sender"),
        timestamp_at("message", "$.at").alias("sent_at"),
        string_at("message", "$.text").alias("body"),
    )


def compute_service_levels(docs: DataFrame) -> DataFrame:
    """Compute ticket counts, exact median reply and resolution times, and mean rating per month and channel."""
    group_keys = ["opened_month", "channel"]
    opened_at = col("opened_at")

    def seconds_since_opened(timestamp: Column) -> Column:
        return when(timestamp >= opened_at, seconds_between(opened_at, timestamp))

    parsed_tickets = parse_tickets(
        docs,
        replies=transform(
            _messages_by_sender("agent"), lambda message: timestamp_at(message, "$.at")
        ),
    )
    wait_times = parsed_tickets.select(
        month_of(opened_at).alias("opened_month"),
        "channel",
        "rating",
        array_min(transform("replies", seconds_since_opened)).alias("reply"),
        seconds_since_opened(col("closed_at")).alias("resolution"),
    )
    tickets = materialize(wait_times, "ticket-waits").filter(isnotnull("opened_month"))

    metrics = ["reply", "resolution"]
    wait_histogram = histogram(
        tickets.unpivot(group_keys, metrics, "kind", "seconds"),
        [*group_keys, "kind"],
        "seconds",
    )
    seconds = col("seconds")
    medians = [
        percentile(when(col("kind") == metric, seconds), 50).alias(
            f"median_{metric}_seconds"
        )
        for metric in metrics
    ]
    return (
        union_by_name(
            [
                tickets,
                with_cumulative_counts(
                    wait_histogram, [*group_keys, "kind"], "seconds"
                ),
            ]
        )
        .groupBy(group_keys)
        .agg(
            count_if(isnull("kind")).alias("tickets"),
            count("reply").alias("replied"),
            count("resolution").alias("resolved"),
            *medians,
            avg("rating").alias("avg_rating"),
        )
    )


def summarize_purchases_around_tickets(
    docs: DataFrame, raw_orders: DataFrame, as_of: date
) -> DataFrame:
    """Return each ticket with its preceding order and the customer's purchase totals 30 days before and after.

    To avoid a range join between tickets and purchases, marker rows capture the customer's running order count and
    spend at the start, midpoint and end of each ticket's window. The totals are the differences between markers.
    """
    ticket_keys = ["ticket_id", "customer_id", "opened_at"]
    tickets = parse_tickets(docs).select(ticket_keys).dropna()
    opened_at = col("opened_at")
    interval = hours(TICKET_WINDOW_HOURS)

    # On timestamp ties, the start marker sorts before purchases and the other markers sort after them.
    start_step, purchase_step, opened_step, end_step = range(4)
    marker_times = {
        start_step: opened_at - interval,
        opened_step: opened_at,
        end_step: opened_at + interval,
    }
    markers = array(
        *[
            struct(timestamp.alias("at"), lit(step).alias("step"))
            for step, timestamp in marker_times.items()
        ]
    )
    purchases = (
        get_purchases(raw_orders, as_of)
        .withColumnRenamed("order_date", "at")
        .withColumn("step", lit(purchase_step))
    )
    is_purchase = col("step") == purchase_step
    timeline = with_running_aggregates_per_key(
        union_by_name([purchases, tickets.select(*ticket_keys, inline(markers))]),
        "customer_id",
        ["at", "step"],
        find_hot_keys("customer_id", raw_orders, docs),
        orders=Running(F.sum, is_purchase.cast("long")),
        spend=Running(F.sum, zeroifnull("total_amount")),
        latest=Running(F.max, when(is_purchase, struct("at", "order_id"))),
    )

    def value_at(value: Column, step: int) -> Column:
        return F.max(when(col("step") == step, value))

    running_orders = col("orders")
    running_spend = money.cast_total("spend")
    return (
        timeline.filter(~is_purchase)
        .groupBy(ticket_keys)
        .agg(
            value_at(col("latest.order_id"), opened_step).alias("last_order_id"),
            (
                value_at(running_orders, opened_step)
                - value_at(running_orders, start_step)
            ).alias("orders_before"),
            money.cast_total(
                value_at(running_spend, opened_step)
                - value_at(running_spend, start_step)
            ).alias("spend_before"),
            (
                value_at(running_orders, end_step)
                - value_at(running_orders, opened_step)
            ).alias("orders_after"),
            money.cast_total(
                value_at(running_spend, end_step) - value_at(running_spend, opened_step)
            ).alias("spend_after"),
        )
    )
