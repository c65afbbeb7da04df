"""Test that each stream matches the batch results after a mid-batch failure and restart."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from custlake import schemas, storage
from custlake.definitions import build_sql
from custlake.plans import gold, silver
from custlake.sinks.tables import publish
from custlake.sources.extracts import Extracts
from custlake.streaming import conversions, customers, orders
from custlake.streaming.runner import STATE_SETTINGS, Inbox
from custlake.workspace import get_checkpoint_folder
from tests.helpers import (
    AS_OF,
    make_arrow_table,
    assert_matches_sql,
    bag,
    parse_timestamp,
    order,
    revision,
    stopping,
    values,
)


class StreamingInbox:
    """A streaming source directory that tests populate one Parquet file at a time."""

    def __init__(self, folder, schema):
        folder.mkdir()
        self.folder = folder
        self.schema = schema
        self.inbox = Inbox(str(folder), files_per_batch=1)

    def add(self, *rows):
        pq.write_table(
            make_arrow_table(self.schema, rows),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )


@pytest.fixture
def order_files(tmp_path):
    return StreamingInbox(tmp_path / "orders", schemas.ORDERS)


def crash_and_resume(start_stream, table_name):
    """Fail the stream just before it commits a batch to the table, then restart it and run to completion."""
    with stopping(
        storage,
        "touch",
        lambda spark, path: f"/{table_name}/" in path,
        StreamingQueryException,
    ):
        start_stream().finish()
    return start_stream().finish()


def run_in_three_batches(rows, source, start_stream, table_name):
    rows = rows.collect()
    source.add(*rows[0::3])
    start_stream().finish()
    source.add(*rows[1::3])
    source.add(*rows[2::3])
    return crash_and_resume(start_stream, table_name)


def test_customer_records_are_written_exactly_once(spark, env, odd_data, tmp_path):
    customer_files = StreamingInbox(tmp_path / "customers", schemas.CUSTOMERS)
    records_df = run_in_three_batches(
        Extracts(spark, odd_data).customers,
        customer_files,
        lambda: customers.clean_arriving_customers(
            spark, customer_files.inbox, env.silver
        ),
        "customer_records",
    )
    assert_matches_sql(records_df, build_sql("silver_customers"), odd_data)
    assert len(bag(records_df, "ingestion_date")) == 3
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_every_order_is_routed_to_fact_table_or_quarantine(
    spark, env, odd_data, order_files
):
    extracts = Extracts(spark, odd_data)
    publish(silver.standardise_customers(extracts.customers), env.silver, "customers")
    fact_df = run_in_three_batches(
        extracts.orders,
        order_files,
        lambda: orders.enrich_arriving_orders(spark, order_files.inbox, env, AS_OF),
        "live_order_fact",
    )
    assert_matches_sql(fact_df, build_sql("gold_order_fact"), odd_data)
    reasons_expr = "regexp_replace(reasons, '(unknown|rejected)_customer', 'customer_not_in_silver') AS reasons"
    rejected_df = spark.table(env.quarantine.table("live_orders"))
    assert_matches_sql(
        rejected_df,
        f"SELECT * REPLACE ({reasons_expr}) FROM ({build_sql('order_rejects')})",
        odd_data,
    )


def test_daily_revenue_counts_each_purchase_once(spark, env, odd_data, order_files):
    daily_revenue_df = run_in_three_batches(
        Extracts(spark, odd_data).orders,
        order_files,
        lambda: orders.track_daily_revenue(spark, order_files.inbox, env.gold, AS_OF),
        "daily_revenue",
    )
    expected_sql = f"""
        SELECT order_date::DATE AS order_day, count(*) AS order_count, sum(total_amount)::DECIMAL(22, 2) AS revenue,
               max(total_amount) AS max_amount
        FROM ({build_sql("purchases")}) GROUP BY order_day"""
    assert_matches_sql(daily_revenue_df, expected_sql, odd_data)


def test_customer_totals_match_batch_totals(spark, env, odd_data, order_files):
    raw_df = Extracts(spark, odd_data).orders
    totals_df = run_in_three_batches(
        raw_df,
        order_files,
        lambda: orders.track_customer_totals(spark, order_files.inbox, env.gold, AS_OF),
        "live_customer_totals",
    )
    expected_df = gold.with_activity_metrics(
        gold.aggregate_order_totals(silver.countable_orders(raw_df, AS_OF)), AS_OF
    )
    assert bag(totals_df) == bag(expected_df, *totals_df.columns)


def test_live_stream_rejects_only_future_dated_orders(spark, env, order_files):
    one_minute_ago = spark.sql("SELECT localtimestamp() - INTERVAL 1 MINUTE").first()[0]
    order_files.add(order(1, at=one_minute_ago.isoformat()), order(2, at="2999-01-01"))
    job = orders.track_customer_totals(
        spark, order_files.inbox, env.gold, every="1 second"
    )
    job.query.processAllAvailable()
    job.query.stop()
    assert list(bag(job.table.read(), "total_orders", "customer_segment")) == [
        (1, "Active")
    ]


def test_stale_cdc_events_do_not_overwrite_rows_or_undo_deletes(spark, env, tmp_path):
    revision_files = StreamingInbox(tmp_path / "log", schemas.CUSTOMER_REVISIONS)

    def start_stream():
        return customers.follow_change_log(spark, revision_files.inbox, env.silver)

    revision_files.add(
        *[revision(n, n, "insert", "2025-02-01") for n in (1, 2)],
        revision(3, None, "insert", "2025-02-01"),
    )
    revision_files.add(
        revision(4, 2, "delete", "2025-03-01"), revision(5, 3, "delete", "2025-03-01")
    )
    assert values(start_stream().finish(), "customer_id") == [1]
    revision_files.add(
        *[revision(5 + n, n, "update", "2025-01-01") for n in (1, 2)],
        revision(8, 3, "insert", "2025-03-01"),
    )
    assert bag(
        crash_and_resume(start_stream, "current_customers"),
        "customer_id",
        "revision_id",
    ) == {(1, 1): 1, (3, 8): 1}


def test_late_arriving_purchase_merges_two_activity_spells(spark, env, order_files):
    def start_stream():
        return orders.track_activity_spells(spark, order_files.inbox, env.gold, AS_OF)

    def collect_spells(df):
        return sorted(
            (row.customer_id, row.order_count, str(row.churned_on))
            for row in df.collect()
        )

    order_files.add(
        order(1, 1, "2024-01-01 00:01"),
        order(2, 1, "2024-06-29 23:59"),
        order(3, 2, "2025-04-01"),
    )
    assert collect_spells(start_stream().finish()) == [
        (1, 1, "2024-04-01"),
        (1, 1, "2024-09-28"),
        (2, 1, "None"),
    ]
    order_files.add(
        order(4, 1, "2024-03-31 12:00"),
        order(1, 1, "2024-01-01 00:01", status="returned"),
    )
    assert collect_spells(crash_and_resume(start_stream, "activity_spells")) == [
        (1, 3, "2024-09-28"),
        (2, 1, "None"),
    ]


def test_tracks_conversions_regardless_of_arrival_order(
    spark, env, tmp_path, order_files
):
    contact_files = StreamingInbox(tmp_path / "contacts", schemas.CAMPAIGN_DOCS)

    def make_contact(contact_id, customer_id, holdout="false"):
        doc = f'{{"campaign": "spring", "sent_at": "2025-03-01T09:00:00", "holdout": {holdout}}}'
        return (contact_id, customer_id, doc)

    def start_stream():
        return conversions.track_conversions(
            spark, contact_files.inbox, order_files.inbox, env.gold, AS_OF
        )

    contact_files.add(make_contact(1, 1), make_contact(2, 1, "true"))
    week_later = "2025-03-08 09:00"
    order_files.add(
        order(1, 1, week_later),
        order(2, 2, week_later),
        order(3, 3, f"{week_later}:01"),
    )
    assert list(bag(start_stream().finish(), "contact_id", "order_date")) == [
        (1, parse_timestamp("2025-03-08 09:00"))
    ]
    contact_files.add(make_contact(3, 2), make_contact(4, 3))
    order_files.add(order(4, 1, "2025-03-01 09:00"), order(5, 1, "2025-03-01 08:59"))
    order_files.add(order(6, 1, "2025-03-07"))
    order_files.add(order(None))
    assert bag(
        crash_and_resume(start_stream, "conversions"), "contact_id", "order_id"
    ) == {(1, 4): 1, (3, 2): 1}
    assert not storage.glob(
        spark, f"{get_checkpoint_folder(spark)}/custlake/affected-contacts-*"
    )
