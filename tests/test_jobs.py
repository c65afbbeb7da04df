"""Tests for the silver and gold jobs and the refresh that orchestrates them."""

from dataclasses import replace
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr

from custlake import schemas
from custlake.analytics.segment_history import backfill_snapshots
from custlake.operators import skew
from custlake.plans import gold, guard, refresh, silver
from custlake.quality import reconciliation, rejects
from custlake.sinks import catalog, release
from custlake.sinks.tables import publish
from custlake.sources.extracts import Extracts
from tests.helpers import (
    AS_OF,
    bag,
    customer,
    list_data_files,
    file_states,
    order,
    count_rows_read,
    setting,
    stopping,
    crash_at_each_statement,
    table,
    values,
)

CUSTOMERS = [
    *[customer(1)] * 2,
    *[customer(2), customer(2, address="2 Oak Way")],
    *[customer(3), customer(3, city="Esk")],
    customer(4, first_name=None),
    customer(5, email="a@bc"),
]
ORDERS = [
    *[order(n, n) for n in (1, 2, 3, 5, 6)],
    order(7, at="2025-06-30", amount="0.01"),
    order(8, at="2025-06-30 10:00"),
    order(None, amount="0"),
]


def load_bronze(spark, env, customers=CUSTOMERS, orders=ORDERS):
    publish(table(spark, schemas.CUSTOMERS, customers), env.bronze, "customers")
    publish(table(spark, schemas.ORDERS, orders), env.bronze, "orders")


def read_published_customer_ids(spark, env):
    """Return the customer IDs in each of the four published tables, read through the catalog."""
    table_names = [
        *map(env.silver.table, ("customers", "orders")),
        *map(env.gold.table, ("order_fact", "customer_profile")),
    ]
    return [
        values(catalog.read_table(spark, name), "customer_id") for name in table_names
    ]


def test_duplicate_customer_ids_fan_out_orders(spark, env):
    load_bronze(spark, env)
    for _ in range(2):
        silver.run_silver(spark, env.silver_job(AS_OF))
        gold.run_gold(spark, env.gold_job(AS_OF))

    assert values(spark.read.parquet(env.silver.folder("orders")), "order_id") == [
        1,
        2,
        2,
        3,
        3,
        7,
    ]
    assert values(spark.read.parquet(env.gold.folder("order_fact")), "order_id") == [
        1,
        *[2] * 4,
        *[3] * 4,
        7,
    ]
    profiles_df = spark.table(env.gold.table("customer_profile"))
    assert bag(
        profiles_df,
        "customer_id",
        "full_name",
        "total_orders",
        "avg_order_value",
        "days_since_last_order",
    ) == {
        (1, "Ada Vale", 2, Decimal("5.005"), 0): 1,
        (2, "Ada Vale", 4, 10, 29): 1,
        (3, "Ada Vale", 2, 10, 29): 2,
        (4, None, 0, 0, None): 1,
    }
    assert len(bag(profiles_df, "ingestion_date")) == 1


def test_ingestion_timestamp_can_be_overridden(spark):
    ingested_at = datetime(2025, 7, 1, tzinfo=timezone.utc)
    customers_df = silver.standardise_customers(
        table(spark, schemas.CUSTOMERS, CUSTOMERS), at=ingested_at
    )
    assert {
        timestamp.astimezone(timezone.utc)
        for timestamp in values(customers_df, "ingestion_date")
    } == {ingested_at}


@pytest.mark.parametrize(("broadcast_limit", "samples"), [("10m", 0), ("-1", 1)])
def test_job_runs_one_action_per_table_and_at_most_one_sample(
    spark, env, broadcast_limit, samples
):
    load_bronze(spark, env)
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_execution_ids():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return {
            execution.executionId()
            for execution in map(executions.apply, range(executions.size()))
            if execution.jobs().nonEmpty()
        }

    for run_job, config in (
        (silver.run_silver, env.silver_job(AS_OF)),
        (gold.run_gold, env.gold_job(AS_OF)),
    ):
        previous_ids = get_execution_ids()
        with setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_limit):
            run_job(spark, config)
        assert len(get_execution_ids() - previous_ids) == 2 + samples


def test_refresh_salts_order_fact_hot_keys_without_extra_scan(
    spark, env, no_broadcasts, monkeypatch
):
    customers = [*map(customer, range(100)), customer(0, city="Esk")]
    orders = [
        *[order(n, 0) for n in range(600)],
        *[order(n, n % 99 + 1) for n in range(3600)],
    ]
    load_bronze(spark, env, customers, orders)
    standalone_rows_read = count_rows_read(
        spark, lambda: silver.run_silver(spark, env.silver_job(AS_OF))
    )
    standalone_rows_read += count_rows_read(
        spark, lambda: gold.run_gold(spark, env.gold_job(AS_OF))
    )

    qa_env = replace(env, name="qa")
    salted_join = skew.salted_join
    captured_hot_keys = []

    def salted_join_spy(facts, dimension, key, how, hot_keys, also_on):
        captured_hot_keys.append(hot_keys)
        return salted_join(facts, dimension, key, how, hot_keys, also_on)

    load_bronze(spark, qa_env, customers, orders)
    monkeypatch.setattr(skew, "salted_join", salted_join_spy)
    assert (
        count_rows_read(spark, lambda: refresh.publish_layers(spark, qa_env, AS_OF))
        == standalone_rows_read - 4800
    )
    # Customer 0 only becomes a hot key after silver fans out each order across its two customer records.
    assert captured_hot_keys[-1] == {0: 0.25}
    assert read_published_customer_ids(spark, qa_env) == read_published_customer_ids(
        spark, env
    )


@pytest.mark.parametrize(
    "orders", [[*ORDERS, *ORDERS, order(9, None, status=None)], []], ids=["odd", "none"]
)
def test_refresh_output_matches_standalone_gold_job(spark, env, no_broadcasts, orders):
    def read_gold_rows():
        gold_dfs = [
            catalog.read_table(spark, env.gold.table(name))
            for name in ("order_fact", "customer_profile")
        ]
        return [bag(df.drop("ingestion_date")) for df in gold_dfs]

    load_bronze(spark, env, [*CUSTOMERS, customer(None)], orders)
    with setting(spark, skew.MIN_HOT_ROWS_SETTING, "1"):
        refresh.publish_layers(spark, env, AS_OF)
    refreshed_rows = read_gold_rows()
    gold.run_gold(spark, env.gold_job(AS_OF))
    assert read_gold_rows() == refreshed_rows


def test_order_filters_are_pushed_down_and_customer_columns_are_pruned(
    spark, odd_data, capsys
):
    extracts = Extracts(spark, odd_data)
    silver.validate_orders(
        extracts.orders, silver.get_accepted_customer_ids(extracts.customers), AS_OF
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "GreaterThan(total_amount,0.00), LessThanOrEqual(order_date,2025-06-30T00:00)"
        in plan
    )
    assert "ReadSchema: struct<customer_id:bigint,email:string>" in plan


def test_silver_fails_before_writing_on_missing_table_or_column(spark, env):
    publish(table(spark, schemas.CUSTOMERS, CUSTOMERS), env.bronze, "customers")
    with pytest.raises(schemas.SchemaError, match="`orders` does not exist"):
        silver.run_silver(spark, env.silver_job(AS_OF))
    publish(table(spark, schemas.ORDERS, ORDERS).drop("status"), env.bronze, "orders")
    with pytest.raises(schemas.SchemaError, match="lacks the columns status"):
        silver.run_silver(spark, env.silver_job(AS_OF))
    assert not file_states(env.silver.path)


def test_interrupted_refresh_preserves_previous_tables_and_can_be_restarted(spark, env):
    load_bronze(spark, env, [customer(1)])
    refresh.publish_layers(spark, env, AS_OF)
    for customer_id in (2, 3):
        previous_ids = read_published_customer_ids(spark, env)
        load_bronze(spark, env, [customer(customer_id)])
        with stopping(
            release, "write_files", lambda df, path: path.endswith("/orders")
        ):
            refresh.publish_layers(spark, env, AS_OF)
        assert read_published_customer_ids(spark, env) == previous_ids
        refresh.publish_layers(spark, env, AS_OF)
        assert read_published_customer_ids(spark, env) == [[customer_id]] * 4


@pytest.mark.parametrize("atomic", [True, False])
def test_gold_rejects_partially_published_silver_layer(spark, env, atomic):
    load_bronze(spark, env)
    config = env.silver_job(AS_OF, atomic=atomic)
    silver.run_silver(spark, config)
    with stopping(catalog, "register", lambda spark, layer, name, *_: name == "orders"):
        silver.run_silver(spark, config)
    with pytest.raises(release.MixedReleaseError):
        gold.run_gold(spark, env.gold_job(AS_OF))
    silver.run_silver(spark, config)
    assert gold.run_gold(spark, env.gold_job(AS_OF))["order_fact"].rows == 10


def test_gold_reads_consistent_release_or_fails_after_any_silver_crash(spark, env):
    load_bronze(spark, env, [customer(1)])
    silver.run_silver(spark, env.silver_job(AS_OF))
    config = env.silver_job(AS_OF, atomic=True)
    rejection_count = 0
    for customer_id, injected_crash in enumerate(crash_at_each_statement(), start=10):
        load_bronze(spark, env, [customer(customer_id)], [order(1, customer_id)])
        with injected_crash:
            silver.run_silver(spark, config)
        try:
            assert gold.run_gold(spark, env.gold_job(AS_OF))["order_fact"].rows
        except release.MixedReleaseError:
            rejection_count += 1
        silver.run_silver(spark, config)
        for name in ("customers", "orders"):
            assert values(
                spark.read.parquet(env.silver.folder(name)), "customer_id"
            ) == [customer_id]
        assert not list_data_files(env.silver.folder("_standby"))
    assert rejection_count


def test_truncated_source_does_not_overwrite_published_tables(spark, env):
    load_bronze(spark, env)
    refresh.publish_layers(spark, env, AS_OF, max_shrink=0.2)
    previous_ids = read_published_customer_ids(spark, env)

    load_bronze(spark, env, orders=ORDERS[:2])
    with pytest.raises(
        release.ShrunkTableError, match="`orders` would go from 6 to 3 rows"
    ):
        refresh.publish_layers(spark, env, AS_OF, max_shrink=0.2)
    assert read_published_customer_ids(spark, env) == previous_ids
    assert (
        silver.run_silver(spark, env.silver_job(AS_OF, max_shrink=0.5))["orders"].rows
        == 3
    )


def test_rejected_refresh_only_updates_run_history(spark, env):
    def run_refresh(num_customers, num_orders):
        sources = {
            "customers": table(
                spark, schemas.CUSTOMERS, [customer(n) for n in range(num_customers)]
            ),
            "orders": table(
                spark, schemas.ORDERS, [order(n, n) for n in range(num_orders)]
            ),
        }
        guard.refresh_if_complete(spark, sources, env, AS_OF)

    run_refresh(10, 10)
    files_before = [
        file_states(layer.path) for layer in (env.bronze, env.silver, env.gold)
    ]
    with pytest.raises(
        guard.RefreshRejectedError, match="as empty: customers has 0 rows, and had 10$"
    ):
        run_refresh(0, 8)
    with pytest.raises(
        guard.RefreshRejectedError, match="as short: orders has 8 rows, and had 10$"
    ):
        run_refresh(10, 8)
    assert [
        file_states(layer.path) for layer in (env.bronze, env.silver, env.gold)
    ] == files_before

    run_refresh(9, 9)
    assert read_published_customer_ids(spark, env) == [list(range(9))] * 4
    runs_df = guard.read_run_history(spark, env).filter("source = 'orders'")
    assert sorted(
        bag(runs_df, "run_no", "verdict", "delivered_rows", "earlier_rows")
    ) == [
        (1, "published", 10, None),
        (2, "empty", 8, 10),
        (3, "short", 8, 10),
        (4, "published", 9, 10),
    ]


def test_run_history_is_read_once_and_rejected_runs_do_not_update_baseline(spark, env):
    previous_runs = [
        (run_no, AS_OF, guard.PUBLISHED, "orders", run_no, None)
        for run_no in range(1, 101)
    ]
    publish(
        table(spark, guard.read_run_history(spark, env).schema, previous_runs),
        env.control,
        guard.RUNS_TABLE,
    )
    orders_df = table(spark, schemas.ORDERS, [order(None, None)] * 2)
    sources = {"customers": table(spark, schemas.CUSTOMERS, []), "orders": orders_df}

    def assert_refresh_rejected():
        with pytest.raises(
            guard.RefreshRejectedError,
            match="as empty: customers has 0 rows, and had None$",
        ):
            guard.refresh_if_complete(spark, sources, env, AS_OF)

    for _ in range(2):
        assert count_rows_read(spark, assert_refresh_rejected) < 2 * len(previous_runs)
    runs_df = guard.read_run_history(spark, env).filter(
        "source = 'orders' AND verdict = 'empty'"
    )
    assert bag(runs_df, "run_no", "delivered_rows", "earlier_rows") == {
        (101, 2, 100): 1,
        (102, 2, 100): 1,
    }


def test_heavily_duplicated_id_without_orders_avoids_quadratic_join(
    spark, no_broadcasts
):
    guests_df = table(spark, schemas.CUSTOMERS, [customer(99)]).withColumn(
        "city", expr("explode(sequence(1, 100000))")
    )
    raw_customers_df = table(spark, schemas.CUSTOMERS, CUSTOMERS).union(
        guests_df.to(schemas.CUSTOMERS)
    )
    customers_df = silver.standardise_customers(raw_customers_df)
    assert (
        gold.build_order_fact_from_bronze(
            table(spark, schemas.ORDERS, ORDERS), customers_df, AS_OF
        ).count()
        == 10
    )


def test_quarantine_counts_rows_by_reject_reason(spark, env):
    customers_df = table(spark, schemas.CUSTOMERS, CUSTOMERS)
    orders_df = table(spark, schemas.ORDERS, ORDERS)
    counts = rejects.quarantine_customers(customers_df, env.quarantine).metrics
    assert counts == {"null_customer_id": 0, "null_email": 0, "bad_email": 1}
    counts = rejects.quarantine_orders(
        orders_df, customers_df, AS_OF, env.quarantine
    ).metrics
    reasons = (
        "null_order_id",
        "unknown_customer",
        "rejected_customer",
        "amount_not_positive",
        "future_date",
    )
    assert {
        reason: count for reason, count in counts.items() if count
    } == dict.fromkeys(reasons, 1)


def test_reconciliation_detects_missing_row(spark):
    raw_customers_df = table(spark, schemas.CUSTOMERS, CUSTOMERS)
    raw_orders_df = table(spark, schemas.ORDERS, ORDERS)
    customers_df = silver.standardise_customers(raw_customers_df)
    orders_df = silver.validate_orders(raw_orders_df, customers_df, AS_OF)
    incomplete_fact_df = gold.order_fact(orders_df, customers_df).filter(
        "order_id <> 7"
    )
    ledger_df = reconciliation.build_monthly_ledger(
        raw_customers_df, raw_orders_df, AS_OF
    )
    reconciled_df = reconciliation.reconcile_with_ledger(
        ledger_df, orders_df, incomplete_fact_df
    )
    assert set(bag(reconciled_df, "layer", "stored_rows", "agrees")) == {
        ("silver", 6, True),
        ("gold", 9, False),
    }


def test_snapshot_rerun_overwrites_only_its_own_partition(spark, env):
    april, may = date(2025, 4, 30), date(2025, 5, 31)
    backfill_snapshots(
        table(spark, schemas.ORDERS, [order(1, 1, "2025-01-05")]),
        april,
        AS_OF,
        env.gold,
    )
    backfill_snapshots(
        table(spark, schemas.ORDERS, [order(2, 2, "2025-01-05")]), may, may, env.gold
    )
    snapshots_df = spark.table(env.gold.table("segment_snapshots"))
    assert set(bag(snapshots_df, "snapshot_date", "customer_id")) == {
        (april, 1),
        (may, 2),
        (AS_OF, 1),
    }
