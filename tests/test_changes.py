"""Idempotency and crash recovery tests for the change processing jobs."""

from datetime import date

import pytest

from custlake import schemas, storage
from custlake.changes import customer_merge, erasure, order_merge
from custlake.changes.late_orders import LateOrderBuffer
from custlake.plans import gold, silver
from custlake.sinks import catalog, standby
from custlake.sinks.incremental import IncrementalTable
from custlake.sinks.tables import publish
from tests.helpers import (
    AS_OF,
    bag,
    customer,
    list_data_files,
    file_states,
    parse_timestamp,
    order,
    revision,
    count_rows_read,
    stopping,
    table,
    values,
)

MAY_END = date(2025, 5, 31)
JULY_END = date(2025, 7, 31)


def customers(spark, *rows):
    return table(spark, schemas.CUSTOMERS, rows)


def fail_at_marker(path_fragment):
    return stopping(storage, "touch", lambda spark, path: path_fragment in path)


def test_customer_merge_is_atomic_and_idempotent(spark, env):
    target = customer_merge.get_customer_table(spark, env.silver)
    customer_merge.start_customers(
        target, customers(spark, customer(1), customer(2), customer(3)), MAY_END
    )
    june_df = customers(
        spark, customer(1, first_name=" Ada "), customer(2, city="Esk"), customer(4)
    )

    with fail_at_marker("batch="):
        customer_merge.merge_extract(target, june_df, AS_OF)
    assert values(spark.table(target.view).filter("NOT is_deleted"), "customer_id") == [
        1,
        2,
        3,
    ]

    assert customer_merge.merge_extract(target, june_df, AS_OF) == (1, 1, 1)
    assert customer_merge.merge_extract(target, june_df, AS_OF) == (0, 0, 0)
    assert values(target.changes(), "customer_id") == [2, 3, 4]
    expected = {
        (1, MAY_END, False),
        (2, AS_OF, False),
        (3, MAY_END, True),
        (4, AS_OF, False),
    }
    assert bag(
        target.read(), "customer_id", "loaded_on", "is_deleted"
    ) == dict.fromkeys(expected, 1)

    assert customer_merge.merge_extract(
        target, june_df.union(customers(spark, customer(3))), JULY_END
    ) == (1, 0, 0)
    assert list(
        bag(target.read().filter("customer_id = 3"), "loaded_on", "is_deleted")
    ) == [(JULY_END, False)]


def test_order_merge_and_totals_resume_after_crashes(spark, env):
    def make_update(update_id, batch_no, operation, day, row):
        return (
            update_id,
            batch_no,
            operation,
            parse_timestamp(f"2025-07-0{day}"),
            *row,
        )

    extract = [
        order(1, 1),
        order(1, 1),
        order(2, 1, "2025-01-01"),
        order(3, 2),
        order(None, 3),
    ]
    raw_df = table(spark, schemas.ORDERS, extract)
    updates = [
        make_update(1, 1, "delete", 5, order(2, None, None, None, None)),
        make_update(2, 1, "update", 5, order(1, 1, amount="7.00")),
        make_update(3, 2, "update", 4, order(2, 1)),
        make_update(4, 2, "update", 4, order(1, 1, amount="99.00")),
        make_update(5, 2, "update", 6, order(3, 4)),
    ]

    def run():
        orders = order_merge.get_order_table(spark, env.bronze)
        totals = order_merge.get_totals_table(spark, env.gold)
        order_merge.initialize_orders(orders, raw_df)
        order_merge.merge_updates(
            orders, table(spark, schemas.ORDER_UPDATES, updates * 2)
        )
        order_merge.update_totals(totals, orders, JULY_END)
        return orders, totals

    for crash_point in ("merged_orders/version=2", "customer_totals/version=2"):
        with fail_at_marker(crash_point):
            run()
    run()
    files_before = file_states(env.root)
    orders, totals = run()

    assert file_states(env.root) == files_before
    assert set(bag(orders.read(), *schemas.ORDER_COLUMNS)) == {
        order(1, 1, amount="7.00"),
        order(3, 4),
        order(None, 3),
    }
    assert bag(totals.read()) == bag(
        gold.aggregate_order_totals(silver.countable_orders(orders.read(), JULY_END))
    )
    changed_totals = bag(
        order_merge.get_changed_totals_per_batch(totals),
        "batch_no",
        "customer_id",
        "total_orders",
    )
    assert set(changed_totals) == {(1, 1, 1), (2, 2, 0), (2, 4, 1)}


def test_reassigned_and_deleted_orders_update_first_and_last_order_dates(
    spark, env, no_broadcasts
):
    january, february, march, june = (
        parse_timestamp(f"2025-0{month}-01") for month in (1, 2, 3, 6)
    )
    extract = [order(n, 1, f"2025-0{n}-01", f"{n}.00") for n in (1, 2, 3)] + [
        order(4, 2),
        order(5, 2),
        order(6, 3),
    ]
    change_log = [
        (1, "delete", order(1, None, None, None)),
        (1, "delete", order(4, None, None, None)),
        (1, "update", order(6, 3, status="shipped")),
        (2, "update", order(3, 2, "2025-03-01", "3.00")),
        (2, "update", order(6, 3, amount="0.00")),
        (3, "insert", order(1, 3, "2025-01-01", "7.00")),
    ]
    updates = [
        (i, batch, op, parse_timestamp("2025-07-01"), *row)
        for i, (batch, op, row) in enumerate(change_log)
    ]
    orders = order_merge.get_order_table(spark, env.bronze)
    totals = order_merge.get_totals_table(spark, env.gold)
    order_merge.initialize_orders(orders, table(spark, schemas.ORDERS, extract))
    order_merge.merge_updates(orders, table(spark, schemas.ORDER_UPDATES, updates))
    order_merge.update_totals(totals, orders, JULY_END)
    assert sorted(order_merge.get_changed_totals_per_batch(totals).collect()) == [
        (1, 1, 2, 5, february, march),
        (1, 2, 1, 10, june, june),
        (2, 1, 1, 2, february, february),
        (2, 2, 2, 13, march, june),
        (2, 3, 0, 0, None, None),
        (3, 3, 1, 7, january, january),
    ]


def test_batch_scans_orders_once_when_date_bounds_are_unchanged(spark, env):
    date_expr = "timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, int(id))"
    raw_df = (
        spark.range(50_000)
        .selectExpr("id", "id % 10", date_expr, "'paid'", "1")
        .toDF(*schemas.ORDER_COLUMNS)
    )
    orders = order_merge.get_order_table(spark, env.bronze)
    totals = order_merge.get_totals_table(spark, env.gold)
    order_merge.initialize_orders(orders, raw_df.to(schemas.ORDERS))
    order_merge.update_totals(totals, orders, JULY_END)

    def apply_batch():
        deletion = (
            1,
            1,
            "delete",
            parse_timestamp("2025-07-01"),
            *order(777, None, None, None),
        )
        order_merge.merge_updates(
            orders, table(spark, schemas.ORDER_UPDATES, [deletion])
        )
        order_merge.update_totals(totals, orders, JULY_END)

    assert count_rows_read(spark, apply_batch) < 51_000
    assert values(totals.read(), "total_orders") == [4999, *[5000] * 9]


def test_totals_catch_up_across_orders_snapshot(spark, env):
    orders = IncrementalTable(
        spark, env.bronze, "orders", "order_id", batches_per_snapshot=1
    )
    totals = order_merge.get_totals_table(spark, env.gold)
    reassignment = (
        1,
        1,
        "update",
        parse_timestamp("2025-07-01"),
        *order(1, customer_id=2),
    )
    order_merge.initialize_orders(
        orders, table(spark, schemas.ORDERS, [order(1, customer_id=1)])
    )
    order_merge.merge_updates(
        orders, table(spark, schemas.ORDER_UPDATES, [reassignment])
    )
    order_merge.update_totals(totals, orders, JULY_END)
    assert orders.superseded_folders() and values(totals.read(), "customer_id") == [2]


def test_totals_include_newly_eligible_orders_when_as_of_date_advances(spark, env):
    orders = order_merge.get_order_table(spark, env.bronze)
    totals = order_merge.get_totals_table(spark, env.gold)
    extract = [
        order(1, 1),
        order(2, 1, "2025-06-30 10:00"),
        order(3, 2, "2025-06-30"),
        order(4, 3, "2025-07-31"),
    ]
    order_merge.initialize_orders(
        orders, table(spark, schemas.ORDERS, [*extract, order(5, 4, "2025-08-01")])
    )
    for as_of in (AS_OF, JULY_END, JULY_END):
        order_merge.update_totals(totals, orders, as_of)
        assert bag(totals.read()) == bag(
            gold.aggregate_order_totals(silver.countable_orders(orders.read(), as_of))
        )

    assert values(totals.changes(totals.batches[-1]), "customer_id") == [1, 3]
    with pytest.raises(ValueError, match="until 2025-07-31"):
        order_merge.update_totals(totals, orders, AS_OF)


def test_buffered_orders_are_released_exactly_once(spark, env):
    def load(load_name, customer_ids, new_orders=None):
        buffer = LateOrderBuffer(spark, env.silver)
        new_orders_df = new_orders and table(spark, schemas.ORDERS, new_orders)
        buffer.load(
            load_name, customers(spark, *map(customer, customer_ids)), new_orders_df
        )
        return values(buffer.accepted.read(), "order_id"), values(
            buffer.held.read(), "order_id"
        )

    assert load("may", [1], [order(1, 1), order(2, 2), order(2, 2), order(3, 3)]) == (
        [1],
        [2, 2, 3],
    )
    with fail_at_marker("held_orders"):
        load("june", [2])
    with pytest.raises(RuntimeError, match="repeat the stopped load june"):
        load("july", [2])
    assert load("june", [2, 3]) == load("june", [2]) == ([1, 2, 2], [3])
    assert load("july", [2], [order(4, 3), order(5, 2)]) == ([1, 2, 2, 5], [3, 4])


def at_write(folder):
    return lambda: stopping(
        standby.PartitionRewriter,
        "_write",
        lambda rewriter, df, path: path.endswith(folder),
    )


def at_clearing():
    return stopping(
        standby,
        "clear_standby",
        lambda spark, layer, name: list_data_files(layer.folder("_standby", name)),
    )


@pytest.mark.parametrize(
    "stop",
    [
        None,
        at_clearing,
        *map(
            at_write,
            ["_standby/orders", "bronze/orders", "bronze/people", "bronze/log"],
        ),
    ],
)
def test_erasure_recovers_from_each_crash_point(spark, env, stop):
    revisions = [
        *[
            revision(1, 1, "insert", "2025-01-01"),
            revision(2, 1, "delete", "2025-02-01"),
        ],
        *[
            revision(3, 2, "delete", "2025-02-01"),
            revision(4, 2, "insert", "2025-02-01"),
        ],
        revision(5, None, "delete", "2025-02-01"),
    ]
    bronze = env.bronze
    publish(table(spark, schemas.CUSTOMER_REVISIONS, revisions), bronze, "log")
    customer_rows = [
        customer(1),
        customer(2),
        customer(1, state=None),
        customer(None, state="far"),
    ]
    publish(customers(spark, *customer_rows), bronze, "people", partition_by=["state"])
    publish(customers(spark, customer(3)), bronze, "others")
    publish(table(spark, schemas.ORDERS, [order(1, 1), order(2, 2)]), bronze, "orders")
    unaffected_paths = [bronze.folder("others"), bronze.folder("people", "state=far")]
    files_before = list(map(file_states, unaffected_paths))

    def erase():
        erasure.erase_accounts(
            spark,
            bronze,
            change_log="log",
            remove_from=["people", "others"],
            detach_in=["orders"],
        )

    if stop:
        with stop():
            erase()
        assert catalog.read_table(spark, bronze.table("orders")).count() == 2
    erase()

    for name, expected_ids in {
        "log": [2, 2, None],
        "people": [2, None],
        "orders": [2, None],
    }.items():
        assert values(spark.table(bronze.table(name)), "customer_id") == expected_ids
        assert (
            values(spark.read.parquet(bronze.folder(name)), "customer_id")
            == expected_ids
        )
    assert list(map(file_states, unaffected_paths)) == files_before
    assert not list_data_files(bronze.folder("_standby"))
