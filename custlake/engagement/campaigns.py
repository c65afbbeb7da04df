"""Parse campaign documents into typed contacts and compute campaign performance metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
)

from custlake.functions import money
from custlake.functions.attributes import (
    amount_at,
    boolean_at,
    extract_field_strings,
    string_at,
    timestamp_at,
)
from custlake.functions.dates import HOUR_SECONDS, hours, time_bucket
from custlake.functions.text import normalize_text
from custlake.operators.asof import asof_join
from custlake.operators.ranking import first_per_key
from custlake.operators.skew import find_hot_keys
from custlake.plans.silver import countable_orders, get_purchases
from custlake.sources.documents import ATTRIBUTES_COLUMN, read_attributes

RESPONSE_HOURS = 168


def contact_columns() -> dict[str, Column]:
    """Return the typed column expressions for a contact. Missing or mistyped attributes are null (false for flags)."""

    def false_if_null(condition: Column) -> Column:
        return coalesce(condition, lit(False))

    responses = extract_field_strings(ATTRIBUTES_COLUMN, "$.responses", "type")
    return {
        "parsed": isnotnull(ATTRIBUTES_COLUMN),
        "campaign": string_at(ATTRIBUTES_COLUMN, "$.campaign"),
        "channel": normalize_text(string_at(ATTRIBUTES_COLUMN, "$.channel")),
        "sent_at": timestamp_at(ATTRIBUTES_COLUMN, "$.sent_at"),
        "cost": amount_at(ATTRIBUTES_COLUMN, "$.cost"),
        "offer_code": string_at(ATTRIBUTES_COLUMN, "$.offer.code"),
        "holdout": false_if_null(boolean_at(ATTRIBUTES_COLUMN, "$.holdout")),
        "opened": false_if_null(array_contains(responses, "open")),
        "clicked": false_if_null(array_contains(responses, "click")),
        "unsubscribed": false_if_null(array_contains(responses, "unsubscribe")),
    }


def parse_contacts(docs: DataFrame) -> DataFrame:
    """Return one row per document, with its keys and the :func:`contact_columns`."""
    return read_attributes(docs, contact_columns())


def has_required_fields() -> Column:
    """Check that a contact has a non-null customer id, campaign and send time."""
    return isnotnull("customer_id") & isnotnull("campaign") & isnotnull("sent_at")


def compute_funnel(contacts: DataFrame) -> DataFrame:
    """Aggregate reach, opens, clicks, unsubscribes and cost per campaign and channel. A click implies an open."""
    sent_contacts = contacts.filter(isnotnull("campaign") & ~col("holdout"))
    counts = sent_contacts.groupBy("campaign", "channel").agg(
        count("*").alias("sent"),
        count_distinct("customer_id").alias("customers"),
        count_if(col("opened") | col("clicked")).alias("opened"),
        count_if("clicked").alias("clicked"),
        count_if("unsubscribed").alias("unsubscribed"),
        money.total("cost").alias("total_cost"),
    )
    click_count = col("clicked")
    return counts.withColumns(
        {
            "click_rate": money.ratio(click_count, col("sent")),
            "cost_per_click": money.ratio(col("total_cost"), click_count),
        }
    )


def attribute_last_touch(
    docs: DataFrame, raw_orders: DataFrame, as_of: date
) -> DataFrame:
    """Attribute each purchase's revenue to the last contact in the preceding week, or to a null campaign if none."""
    sent_contacts = parse_contacts(docs).filter(has_required_fields() & ~col("holdout"))
    attributed_purchases = asof_join(
        get_purchases(raw_orders, as_of).drop("order_id"),
        sent_contacts,
        "customer_id",
        row_time="order_date",
        event_time="sent_at",
        take=["contact_id", "campaign", "channel"],
        within=hours(RESPONSE_HOURS),
        hot_keys=find_hot_keys("customer_id", raw_orders, docs),
    )
    return attributed_purchases.groupBy("campaign", "channel").agg(
        count("*").alias("order_count"),
        count_distinct("customer_id").alias("buyers"),
        money.total("total_amount").alias("revenue"),
    )


def response_window_bucket(timestamp: Column) -> Column:
    """Bucket timestamps so that a response falls in the same bucket as its contact or in the next one."""
    return time_bucket(timestamp, RESPONSE_HOURS * HOUR_SECONDS)


def compute_lift(contacts: DataFrame, raw_orders: DataFrame, as_of: date) -> DataFrame:
    """Compare the one-week conversion rates of each campaign's treatment and control groups.

    A customer's first contact in a campaign determines their group. They converted if the last order in the contact's
    weekly bucket or the first order in the next bucket falls within the response window. Orders are therefore
    pre-aggregated to the earliest and latest per customer and week before the shuffle, which avoids skew.
    """
    sent_at = col("sent_at")
    member_keys = ["campaign", "customer_id"]
    first_contacts = first_per_key(
        contacts.filter(has_required_fields()), member_keys, [sent_at, "contact_id"]
    )
    weekly_orders = (
        countable_orders(raw_orders, as_of)
        .groupBy("customer_id", response_window_bucket(col("order_date")).alias("week"))
        .agg(F.min("order_date").alias("earliest"), F.max("order_date").alias("latest"))
    )

    def is_in_response_window(order_date_col: str) -> Column:
        return col(order_date_col).between(sent_at, sent_at + hours(RESPONSE_HOURS))

    members = (
        first_contacts.withColumn(
            "week",
            explode(
                array(
                    response_window_bucket(sent_at), response_window_bucket(sent_at) + 1
                )
            ),
        )
        .join(weekly_orders, ["customer_id", "week"], "left")
        .groupBy(*member_keys, "holdout")
        .agg(
            (
                count_if(
                    is_in_response_window("earliest") | is_in_response_window("latest")
                )
                > 0
            ).alias("bought")
        )
    )
    is_control = col("holdout")
    has_converted = col("bought")
    group_counts = members.groupBy("campaign").agg(
        count_if(~is_control).alias("treated"),
        count_if(is_control).alias("controls"),
        count_if(~is_control & has_converted).alias("treated_buyers"),
        count_if(is_control & has_converted).alias("control_buyers"),
    )
    treated_rate = money.ratio(col("treated_buyers"), col("treated"))
    control_rate = money.ratio(col("control_buyers"), col("controls"))
    return group_counts.withColumns(
        {
            "treated_rate": treated_rate,
            "control_rate": control_rate,
            "lift": money.ratio(treated_rate, control_rate),
        }
    )
