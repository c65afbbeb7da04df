"""Test the reports and audits against hand-computed results for a small synthetic shop dataset."""

import json
from collections import Counter
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from custlake import schemas
from custlake.queries import discover_queries
from tests.helpers import make_arrow_table, bag, customer, order, revision

LAST_MARCH = date(2024, 3, 1)
MARCH = date(2025, 3, 1)
MAY = date(2025, 5, 1)


def ticket(day, closed_at, rating, *reply_times):
    messages = [
        {"sender": "agent", "at": f"{day}T{reply_time}:00"}
        for reply_time in reply_times
    ]
    timestamps = {"opened_at": f"{day}T10:00:00", "closed_at": f"{day}T{closed_at}:00"}
    return json.dumps({**timestamps, "rating": rating, "messages": messages})


ORDERS = [
    order(1, 1, "2024-03-15", "10.00"),
    *[order(2, 1, "2025-03-01 10:00", "30.00")] * 2,
    order(3, 1, "2025-03-01 10:10", "30.00"),
    order(4, 1, "2025-05-30", "10.00"),
    order(5, 2, "2025-03-31", "15.00"),
    order(6, 9, "2024-03-20", "5.00"),
]
ORDER_LINES = [
    *[(1, 1, 1, 2, 5)] * 2,
    (2, 2, 2, 1, 30),
    (3, 5, 2, 1, 14),
    (4, 77, 1, 1, 1),
    (5, 4, 1, None, 10),
]
CUSTOMERS = [
    customer(1),
    customer(1, city="Esk"),
    customer(2, country=" U.S. "),
    customer(3, country="gb"),
]
REVISIONS = [
    revision(1, 1, "insert", "2025-03-01 10:10", city=" Esk"),
    revision(2, 1, "delete", "2025-05-30"),
]
TICKETS = [
    (1, 1, ticket(MARCH, "11:00", 4, "09:59", "10:05")),
    (2, 9, ticket("2025-03-02", "09:00", 5, "10:01")),
]
TABLES = {
    "raw_customers": (schemas.CUSTOMERS, CUSTOMERS),
    "prior_customers": (
        schemas.CUSTOMERS,
        [customer(1), customer(2, first_name="Bo"), customer(9)],
    ),
    "customer_revisions": (schemas.CUSTOMER_REVISIONS, REVISIONS),
    "raw_orders": (schemas.ORDERS, ORDERS),
    "raw_order_lines": (
        schemas.ORDER_LINES,
        [(*line, Decimal(price)) for *line, price in ORDER_LINES],
    ),
    "raw_products": (
        schemas.PRODUCTS,
        [(product_id, "thing", product_id, None, None) for product_id in (1, 2)],
    ),
    "raw_categories": (
        schemas.CATEGORIES,
        [(1, None, "top"), (2, 1, "below"), (3, 3, "its own parent")],
    ),
    "support_docs": (schemas.SUPPORT_DOCS, TICKETS),
    "campaign_docs": (schemas.CAMPAIGN_DOCS, []),
}

# Expected rows per query. ``RESULT_SELECTIONS`` holds the filter and projection when only a subset is checked.
EXPECTED_ROWS = {
    "rfm_scores": [
        (1, 31, 4, 80, 4, 4, 4),
        (2, 91, 1, 15, 2, 1, 2),
        (9, 467, 1, 5, 1, 1, 1),
    ],
    "revenue_concentration": [
        (1, 80, 1, 80, 0.8, "A"),
        (2, 15, 2, 95, 0.95, "B"),
        (9, 5, 3, 100, 1, "C"),
    ],
    "cohort_retention": [
        (LAST_MARCH, 0, 2, 2, 1, 15, 7.5),
        (LAST_MARCH, 12, 2, 1, 0.5, 60, 37.5),
        (LAST_MARCH, 14, 2, 1, 0.5, 10, 42.5),
        (MARCH, 0, 1, 1, 1, 15, 15),
    ],
    "order_value_percentiles": [
        (LAST_MARCH, 2, 5, 5, 10, 10, 10, 0),
        (MARCH, 3, 15, 30, 30, 30, 30, 0),
        (MAY, 1, 10, 10, 10, 10, 10, 0),
    ],
    "customer_order_sequence": [
        (1, 1, None, 10, 10),
        (2, 2, 351, 40, 30),
        (3, 3, 0, 70, 60),
        (4, 4, 90, 80, 70),
    ],
    "double_submitted_orders": [(3, 2, 600)],
    "daily_segment_counts": [
        (1, 0, 2, 0),
        (2, 1, 1, 0),
        (20, 1, 1, 0),
        (21, 1, 0, 1),
        (31, 2, 0, 1),
    ],
    "segment_transitions": [
        ("Churned", "Active", 1, 0.5),
        ("Churned", "Inactive", 1, 0.5),
        ("None", "Active", 1, 1),
    ],
    "segment_country_summary": [("US", 3, 2, 21, 455), ("GB", 1, 1, 0, 0)],
    "monthly_country_revenue": [
        ("US", LAST_MARCH, 1, 1, 10, 10, None, None),
        ("US", MARCH, 3, 2, 75, 75, 10, 6.5),
        ("US", MAY, 1, 1, 10, 85, None, None),
    ],
    "top_customers_by_country": [
        ("US", 1, 1, "Ada Vale", 4, 80, "Active", 80 / 95),
        ("US", 2, 2, "Ada Vale", 1, 15, "Churned", 15 / 95),
    ],
    "favourite_categories": [
        (1, 1, 2, 30, 1, 0.75),
        (1, 2, 1, 10, 2, 0.25),
        (2, 1, 2, 14, 1, 1),
    ],
    "category_tree_revenue": [(1, 2, 11, 55, 4), (2, 1, 44, 44, 2), (3, 1, 0, 0, 0)],
    "support_service_levels": [(MARCH, None, 2, 2, 1, 60, 3600, 4.5)],
    "orders_point_in_time": [(3, 1, "Esk")],
    "customer_extract_diff": [
        *[(1, "details_changed", 1, 2), (2, "hash_changed", 1, 1)],
        *[(3, "added", 0, 1), (9, "removed", 1, 0)],
    ],
    "country_spellings": [
        ("usa", "US", True, 2, 1),
        ("u.s.", "US", True, 1, 1),
        ("gb", "GB", False, 1, 1),
    ],
    "bronze_column_audit": [("raw_customers", "country", 4, 0, 3, 2, 0, 1, 6)],
    "duplicate_key_report": [
        ("raw_customers", 1, 2, 2, "city"),
        ("raw_orders", 2, 2, 1, ""),
    ],
    "orphan_references": [(9, 1, 1, 0, True)],
    "daily_volume_anomalies": [
        (MARCH, 3, 0, "spike"),
        (date(2025, 3, 2), 0, 0, "normal"),
    ],
    "join_fanout_audit": [(1, 2, 2, 5, 110, 10, 20, 330)],
    "order_line_reconciliation": [
        (4, 1, 0, 10, "incomplete_lines"),
        (5, 1, 14, 15, "mismatch"),
        (77, 1, 1, None, "no_order"),
    ],
}
RESULT_SELECTIONS = {
    "customer_order_sequence": (
        "customer_id = 1",
        "order_id order_no days_since_previous running_spend spend_90_days",
    ),
    "double_submitted_orders": ("true", "order_id previous_order_id seconds_apart"),
    "daily_segment_counts": (
        f"trunc(as_of_date, 'month') = '{MARCH}' AND day(as_of_date) IN (1, 2, 20, 21, 31)",
        "day(as_of_date) active churned inactive",
    ),
    "segment_transitions": (
        "month_end = '2025-03-31'",
        "from_segment to_segment customers share",
    ),
    "segment_country_summary": (
        "level = 'country'",
        "country profiles customer_ids total_orders total_spend",
    ),
    "orders_point_in_time": ("revision_id IS NOT NULL", "order_id revision_id city"),
    "bronze_column_audit": ("column_name = 'country'", "*"),
    "daily_volume_anomalies": ("order_day BETWEEN '2025-03-01' AND '2025-03-02'", "*"),
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("small_shop")
    for name, (schema, rows) in TABLES.items():
        pq.write_table(make_arrow_table(schema, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_query_returns_expected_rows(spark, shop, name):
    condition, columns = RESULT_SELECTIONS.get(name, ("true", "*"))
    actual_df = (
        discover_queries()[name](spark, shop)
        .filter(condition)
        .selectExpr(*columns.split())
    )
    assert bag(actual_df) == Counter(EXPECTED_ROWS[name])
