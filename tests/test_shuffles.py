"""Tests that the silver and gold jobs reduce shuffle volume without changing their output."""

from hashlib import md5

import pytest
from pyspark.sql.functions import expr

from custlake import schemas
from custlake.operators.repeats import BITMAP_WORDS, split_duplicate_candidates
from custlake.plans import gold, silver
from custlake.sinks.tables import publish_and_read
from custlake.workspace import materialize
from tests.helpers import AS_OF, bag, customer, order, collect_stage_metrics, table


def measure_shuffle_bytes(spark, action):
    return sum(
        stage.shuffleWriteBytes() for stage in collect_stage_metrics(spark, action)
    )


def digest(value):
    return md5(str(value).encode()).hexdigest()


@pytest.mark.parametrize("words", [1, BITMAP_WORDS])
def test_duplicate_keys_are_never_classified_as_unique_at_any_bitmap_saturation(
    spark, words
):
    df = table(
        spark,
        "_bits long",
        [(key,) for key in [*range(-500, 500), *range(40), None, None]],
    )
    unique_rows, duplicate_candidates = map(
        bag, split_duplicate_candidates(df, "_bits", words)
    )
    all_rows = bag(df)
    assert unique_rows + duplicate_candidates == all_rows
    assert unique_rows and all(all_rows[key] == 1 for key in unique_rows)


def test_silver_shuffles_only_customers_with_duplicate_ids(spark, env, no_broadcasts):
    rows = [
        customer(n, address="".join(digest((n, part)) for part in range(8)))
        for n in range(3000)
    ]
    rows += [
        *rows[:20],
        customer(1),
        customer(1, city=" Lorn "),
        customer(2, email="a@bc"),
        customer(None),
    ]
    raw_customers_df = publish_and_read(
        table(spark, schemas.CUSTOMERS, rows), env.bronze, "customers"
    )
    publish_and_read(table(spark, schemas.ORDERS, [order()]), env.bronze, "orders")

    assert (
        measure_shuffle_bytes(
            spark, lambda: silver.run_silver(spark, env.silver_job(AS_OF))
        )
        < 3000 * 256 / 4
    )
    silver_df = spark.table(env.silver.table("customers"))
    assert bag(silver_df.drop("ingestion_date")) == bag(
        silver.standardise_customers(raw_customers_df).drop("ingestion_date")
    )
    assert list(bag(silver_df, "ingestion_date").values()) == [3001]


@pytest.mark.parametrize(
    "build",
    [
        gold.order_fact,
        lambda orders_df, customers_df: gold.customer_profile(
            customers_df, gold.aggregate_order_totals(orders_df), AS_OF
        ),
    ],
    ids=["fact", "profile"],
)
def test_gold_shuffles_only_surrogate_keys_not_derivable_from_customer_id(
    spark, no_broadcasts, build
):
    customer_ids = range(2000)
    customers_df = silver.standardise_customers(
        table(spark, schemas.CUSTOMERS, map(customer, customer_ids))
    )
    orders_df = table(spark, schemas.ORDERS, [order(n, n) for n in customer_ids])

    def measure_shuffle_with_key(key_expr, expected_key_fn):
        materialized_df = materialize(
            customers_df.withColumn("customer_sk", expr(key_expr)), "customers"
        )

        def build_and_verify():
            assert bag(
                build(orders_df, materialized_df), "customer_id", "customer_sk"
            ) == {(n, expected_key_fn(n)): 1 for n in customer_ids}

        return measure_shuffle_bytes(spark, build_and_verify)

    assert (
        measure_shuffle_with_key("customer_sk", digest)
        < measure_shuffle_with_key("reverse(customer_sk)", lambda n: digest(n)[::-1])
        - 2000 * 24
    )
    measure_shuffle_with_key("nullif(customer_id, 7)", lambda n: None if n == 7 else n)
