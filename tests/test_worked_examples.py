"""Test report boundary cases against hand-computed results. All documents are synthetic."""

import json
from datetime import date

import pytest

from custlake import schemas
from custlake.analytics import pauses, products
from custlake.changes.history import build_customer_scd2
from custlake.engagement import campaigns, profile, support
from custlake.engagement.timeline import build_timelines
from custlake.identity import linking
from custlake.identity.profile import build_person_profiles
from custlake.plans.silver import get_purchases
from custlake.plans.unique import build_deduplicated_profile
from tests.helpers import AS_OF, bag, customer, parse_timestamp, order, revision, table


def rows(df, *columns):
    return sorted(bag(df, *columns).elements(), key=str)


def orders(spark, *entries):
    return table(spark, schemas.ORDERS, entries)


def create_contacts_df(spark, *entries):
    """Build campaign documents from (customer_id, sent_at, attributes) tuples, with contact IDs starting at 1."""
    docs = [
        (id_, json.dumps({"campaign": "spring", "sent_at": sent_at, **attrs}))
        for id_, sent_at, attrs in entries
    ]
    return table(
        spark,
        schemas.CAMPAIGN_DOCS,
        [(contact_id, *doc) for contact_id, doc in enumerate(docs, start=1)],
    )


def create_tickets_df(spark, *entries):
    docs = [
        (id_, json.dumps({"opened_at": opened_at, **attrs}))
        for id_, opened_at, attrs in entries
    ]
    return table(
        spark,
        schemas.SUPPORT_DOCS,
        [(ticket_id, *doc) for ticket_id, doc in enumerate(docs, start=1)],
    )


def test_purchase_is_attributed_to_last_touch_within_seven_days(spark):
    sent_at = "2025-03-01T09:00:00"
    contacts_df = create_contacts_df(
        spark,
        (1, sent_at, {"channel": "post"}),
        (1, sent_at, {"channel": " SMS "}),
        (1, "2025-03-02T09:00:00", {"campaign": "control", "holdout": True}),
        (2, sent_at, {}),
    )
    orders_df = orders(
        spark,
        order(1, 1, "2025-03-01 08:59:59", "1.00"),
        *[order(2, 1, "2025-03-01 09:00:00", "2.00")] * 2,
        order(3, 1, "2025-03-08 09:00:00", "4.00"),
        order(4, 1, "2025-03-08 09:00:01", "8.00"),
        order(5, 2, "2025-03-02", "16.00"),
        order(6, 3, "2025-03-02", "32.00"),
    )
    expected = [
        ("spring", "sms", 2, 1, 6),
        ("spring", None, 1, 1, 16),
        (None, None, 3, 2, 41),
    ]
    assert (
        rows(campaigns.attribute_last_touch(contacts_df, orders_df, AS_OF)) == expected
    )


def test_lift_uses_first_contact_per_customer(spark):
    sent_at = "2025-03-01T09:00:00"
    later_sent_at = "2025-03-05T09:00:00"
    holdout = {"holdout": True}
    contacts_df = create_contacts_df(
        spark,
        *[
            (1, sent_at, {}),
            (1, sent_at, holdout),
            (2, sent_at, {}),
            (2, later_sent_at, {}),
        ],
        *[(3, later_sent_at, {}), *[(id_, sent_at, holdout) for id_ in (3, 4, 5, 6)]],
        (1, sent_at, {"campaign": "no controls"}),
    )
    order_times = [
        "2025-03-08 09:00:00",
        "2025-03-08 09:00:01",
        "2025-03-01 09:00:00",
        "2025-03-01 08:59:59",
    ]
    orders_df = orders(
        spark, *[order(id_, id_, ts) for id_, ts in enumerate(order_times, start=1)]
    )
    assert rows(
        campaigns.compute_lift(campaigns.parse_contacts(contacts_df), orders_df, AS_OF)
    ) == [
        ("no controls", 1, 0, 1, 0, 1.0, None, None),
        ("spring", 2, 4, 1, 1, 0.5, 0.25, 2.0),
    ]


def test_funnel_counts_clicks_as_opens_and_excludes_holdout_cost(spark):
    sent_at = "2025-03-01T09:00:00"
    contacts_df = create_contacts_df(
        spark,
        (1, sent_at, {"cost": "0.50", "responses": [{"type": "click"}]}),
        (
            1,
            sent_at,
            {"cost": 1, "responses": [{"type": "open"}, {"type": "unsubscribe"}]},
        ),
        (None, sent_at, {"cost": "n/a"}),
        (2, sent_at, {}),
        (3, sent_at, {"cost": 9, "holdout": True}),
    )
    assert rows(campaigns.compute_funnel(campaigns.parse_contacts(contacts_df))) == [
        ("spring", None, 4, 2, 2, 1, 1, 1.5, 0.25, 1.5)
    ]


def test_thirty_day_ticket_window_bounds_are_inclusive(spark):
    order_times = [
        "03-01 11:59:59",
        "03-01 12:00",
        "03-31 12:00",
        "03-31 12:00",
        "04-30 12:00",
        "04-30 12:00:01",
    ]
    order_rows = [
        order(order_id, 1, f"2025-{ts}", f"{2**order_id}.00")
        for order_id, ts in enumerate(order_times)
    ]
    tickets_df = create_tickets_df(
        spark,
        *[(id_, "2025-03-31T12:00:00", {}) for id_ in (1, 2, 3, None)],
        (1, "soon", {}),
    )
    summary_df = support.summarize_purchases_around_tickets(
        tickets_df, orders(spark, *order_rows, order(9, 2, "2021-01-01")), AS_OF
    )
    assert rows(summary_df.drop("opened_at")) == [
        (1, 1, 3, 3, 14, 1, 16),
        (2, 2, 9, 0, 0, 0, 0),
        (3, 3, None, 0, 0, 0, 0),
    ]


def test_scd2_creates_version_only_when_cleaned_attributes_change(spark):
    change_log = [
        revision(9, 1, "delete", "2024-12-01"),
        *[revision(1, 1, "insert", "2025-01-01")] * 2,
        revision(2, 1, "update", "2025-02-01", city=" Lorn ", email="ADA@shop.example"),
        *[
            revision(4, 1, "update", "2025-03-01", city="Esk"),
            revision(3, 1, "update", "2025-03-01", city="Tay"),
        ],
        *[
            revision(5, 1, "delete", "2025-04-01"),
            revision(6, 1, "insert", "2025-05-01", city="Esk"),
        ],
        revision(7, None, "insert", "2025-01-01"),
    ]
    versions_df = build_customer_scd2(
        table(spark, schemas.CUSTOMER_REVISIONS, change_log)
    )
    assert rows(
        versions_df, "version_no", "city", "valid_from", "valid_to", "is_current"
    ) == [
        (
            1,
            "Lorn",
            parse_timestamp("2025-01-01"),
            parse_timestamp("2025-03-01"),
            False,
        ),
        (2, "Esk", parse_timestamp("2025-03-01"), parse_timestamp("2025-04-01"), False),
        (3, "Esk", parse_timestamp("2025-05-01"), None, True),
    ]


def test_winback_suppression_applies_to_all_customers_sharing_an_email(spark):
    usernames = {
        1: "twins",
        2: "twins",
        3: "twins",
        4: "quiet",
        5: "just",
        6: "waits",
        7: "left",
        8: "left",
        9: "long",
    }
    customers_df = table(
        spark,
        schemas.CUSTOMERS,
        [customer(n, email=f"{usernames[n]}@shop.example") for n in usernames],
    )
    order_dates = {4: "2024-06-30", 8: "2025-04-01", 9: "2024-06-29"}
    orders_df = orders(
        spark,
        *[
            order(n, n, order_dates.get(n, "2025-03-31"), "5.00" if n == 1 else "9.00")
            for n in usernames
        ],
    )
    contacts_df = create_contacts_df(
        spark,
        (4, "2025-05-30T23:59:59", {}),
        (5, "2025-05-31T00:00:00", {}),
        (8, "2024-01-01T00:00:00", {"responses": [{"type": "unsubscribe"}]}),
    )
    opened_at = "2025-01-01T00:00:00"
    tickets_df = create_tickets_df(
        spark, (6, opened_at, {}), (4, opened_at, {"closed_at": "2025-01-02T00:00:00"})
    )
    engagement_df = profile.with_engagement(
        build_deduplicated_profile(customers_df, orders_df, AS_OF),
        support.parse_tickets(tickets_df),
        campaigns.parse_contacts(contacts_df),
    )
    assert rows(
        profile.build_winback_list(engagement_df, AS_OF),
        "email",
        "customer_id",
        "days_since_last_order",
    ) == [
        ("quiet@shop.example", 4, 365),
        ("twins@shop.example", 2, 91),
    ]


def test_survival_curves_right_censor_open_purchase_gaps(spark):
    order_dates = {
        1: ["01-01", "01-01 10:00", "01-11"],
        2: ["01-11"],
        3: ["01-01", "01-26"],
        4: ["01-01"],
    }
    orders_df = orders(
        spark,
        *[
            order(1, id_, f"2025-{day}")
            for id_ in order_dates
            for day in order_dates[id_]
        ],
    )
    assert rows(pauses.compute_survival_curves(orders_df, date(2025, 1, 31))) == [
        ("first_time", 10, 1, 0, 4, 0.75),
        ("first_time", 20, 0, 1, 3, 0.75),
        ("first_time", 25, 1, 0, 2, 0.375),
        ("first_time", 30, 0, 1, 1, 0.375),
        ("returning", 20, 0, 1, 1, 1.0),
        ("returning", 5, 0, 1, 2, 1.0),
    ]


def test_person_is_active_if_any_linked_account_is_active(spark):
    accounts = [
        customer(1),
        customer(2, phone="555-0002"),
        customer(3, email="b@x.y", phone="5550002"),
    ]
    identities_df = linking.resolve_identities(
        table(
            spark,
            schemas.CUSTOMERS,
            [*accounts, customer(4, email="c@x.y", phone=None)],
        )
    )
    purchases_df = get_purchases(
        orders(
            spark, *[order(1, 1, "2025-01-01")] * 2, order(2, 3, "2025-04-01", "20.00")
        ),
        AS_OF,
    )
    columns = (
        "person_id",
        "accounts",
        "active_accounts",
        "total_orders",
        "avg_order_value",
        "customer_segment",
    )
    expected = [(1, 3, 1, 2, 15, "Active"), (4, 1, 0, 0, 0, "Inactive")]
    assert (
        rows(build_person_profiles(identities_df, purchases_df, AS_OF), *columns)
        == expected
    )


def test_timeline_reports_segment_before_each_event(spark):
    customers_df = table(
        spark,
        schemas.CUSTOMERS,
        [customer(1), customer(1, city="Esk"), customer(2, email=None)],
    )
    orders_df = orders(
        spark, order(7, 1, "2024-01-01 12:00"), order(8, 1, "2025-01-01"), order(9, 2)
    )
    noon = "2024-01-01T12:00:00"
    tickets_df = create_tickets_df(
        spark, (1, noon, {}), (1, "2025-06-30T00:00:01", {}), (2, noon, {})
    )
    contacts_df = create_contacts_df(
        spark,
        (1, "2024-03-31T23:00:00", {}),
        (1, "2024-04-01T00:00:00", {}),
        (1, None, {}),
    )
    revisions_df = table(
        spark,
        schemas.CUSTOMER_REVISIONS,
        [revision(5, 1, "insert", "2024-01-01 12:00")] * 2,
    )
    events_df = build_timelines(
        customers_df, orders_df, tickets_df, contacts_df, revisions_df, AS_OF
    )
    assert rows(
        events_df,
        "event_no",
        "event_kind",
        "source_id",
        "detail",
        "total_amount",
        "segment_before",
    ) == [
        (1, "account", 5, "insert", None, "Inactive"),
        (2, "order", 7, "paid", 10, "Inactive"),
        (3, "ticket", 1, None, None, "Active"),
        (4, "contact", 1, "spring", None, "Active"),
        (5, "contact", 2, "spring", None, "Churned"),
        (6, "order", 8, "paid", 10, "Inactive"),
    ]


def test_confidence_and_lift_count_each_basket_once(spark):
    baskets = {1: [10, 10, 20], 2: [10, 20], 3: [10, 20, 30], 4: [10, 30], 5: [30]}
    order_lines = [
        (1, order_id, product_id, 1, None)
        for order_id in baskets
        for product_id in baskets[order_id]
    ]
    [pair] = products.compute_product_affinity(
        table(spark, schemas.ORDER_LINES, [*order_lines, (2, 5, 10, 0, None)])
    ).collect()
    assert pair == pytest.approx((10, 20, 3, 0.75, 1.0, 1.25))
