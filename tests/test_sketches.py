"""Compare sketch estimates with exact results, on inputs large enough to force approximation."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest
from pyspark.sql.functions import count, count_distinct, lit, trunc

from custlake.analytics import queries, sketches
from custlake.definitions import build_sql
from tests.helpers import AS_OF, create_duckdb_connection, max_task_row_share


def test_period_rollups_count_each_buyer_once(spark):
    orders_df = spark.range(300_000).selectExpr(
        "id % 70001 AS customer_id",
        "timestamp_ntz'2023-11-01' + make_dt_interval(id DIV 2000) AS order_date",
    )
    estimates = sketches.estimate_buyers_per_period(
        sketches.build_monthly_buyer_sketches(orders_df)
    ).collect()
    exact_counts = {}
    for period in ("month", "quarter", "year", "all"):
        start_col = lit(None) if period == "all" else trunc("order_date", period)
        for period_start, *counts in (
            orders_df.groupBy(start_col)
            .agg(count("*"), count_distinct("customer_id"))
            .collect()
        ):
            exact_counts[period, period_start] = counts
    assert len(estimates) == len(exact_counts) == 10
    for period, period_start, order_rows, buyers in estimates:
        assert order_rows == exact_counts[period, period_start][0]
        assert buyers == pytest.approx(exact_counts[period, period_start][1], rel=0.05)


def test_spend_quantiles_are_observed_values_within_rank_tolerance(spark):
    purchases_df = spark.range(60_000).selectExpr(
        "id AS customer_id",
        "timestamp_ntz'2025-06-30' - make_dt_interval(id % 500) AS order_date",
        "CAST(if(id % 3 = 0, 9.99, pmod(hash(id), 1000000) / 100) AS decimal(12, 2)) AS total_amount",
    )
    spends = {"Active": [], "Churned": [], "Inactive": []}
    for _, order_date, amount in purchases_df.orderBy("total_amount").collect():
        recency_days = (AS_OF - order_date.date()).days
        spends[
            (
                "Active"
                if recency_days <= 90
                else "Churned" if recency_days <= 365 else "Inactive"
            )
        ].append(amount)

    estimates = sketches.estimate_spend_quantiles(purchases_df, AS_OF).collect()
    assert len(estimates) == 18
    for segment, percent, customer_count, spend in estimates:
        min_rank = bisect_left(spends[segment], spend) + 1
        max_rank = bisect_right(spends[segment], spend)
        tolerance = 0.005 * customer_count + 1
        assert customer_count == len(spends[segment]) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= percent * customer_count / 100
            <= max_rank + tolerance
        )


@pytest.mark.parametrize("partitions", [1, 100])
def test_finds_heavy_hitters_in_a_million_orders(spark, partitions):
    hot_key_cases = "CASE WHEN id % 3 = 1 THEN -1 WHEN id % 1998 = 0 THEN -2 WHEN id < 1500 AND id % 3 = 2 THEN -3"
    orders_df = spark.range(1_000_000, numPartitions=partitions).selectExpr(
        f"{hot_key_cases} WHEN id % 2520 = 3 THEN -4 ELSE id END AS customer_id"
    )
    heavy_hitters = sketches.find_heavy_hitters(orders_df).collect()
    assert {row.all_rows for row in heavy_hitters} == {1_000_000}
    assert {row.customer_id: row.order_rows for row in heavy_hitters} == pytest.approx(
        {-1: 333_333, -2: 501, -3: 500}, abs=100
    )


def test_audience_overlap_of_large_and_tiny_campaigns(spark):
    audiences = {
        "a": range(300_000),
        "B": range(200_000, 450_000),
        "c": range(5),
        "é": range(10**6, 10**6 + 3),
    }
    contacts_df = spark.sql(
        "SELECT 1L AS customer_id, 'kept back' AS campaign, true AS holdout"
    )
    for name, ids in audiences.items():
        contacts_df = contacts_df.union(
            spark.range(ids.start, ids.stop).select("id", lit(name), lit(False))
        )
    estimates = {
        (a, b): sizes
        for a, b, *sizes in sketches.estimate_audience_overlap(contacts_df).collect()
    }

    assert sorted(estimates) == list(combinations(sorted(audiences), 2))
    for (a, b), (union_size, intersection_size) in estimates.items():
        audience_a = set(audiences[a])
        audience_b = set(audiences[b])
        assert union_size == pytest.approx(len(audience_a | audience_b), rel=0.05)
        assert intersection_size == pytest.approx(
            len(audience_a & audience_b), abs=0.02 * len(audience_a | audience_b)
        )


def test_campaign_pairs_are_distributed_across_tasks(spark):
    contacts_df = spark.range(200).selectExpr(
        "id AS customer_id", "string(id) AS campaign", "false AS holdout"
    )
    pairs_df = sketches.estimate_audience_overlap(contacts_df)
    assert pairs_df.count() == pairs_df.distinct().count() == 19_900
    assert max_task_row_share(pairs_df) < 1 / 3


def test_approximate_queries_on_edge_case_data(spark, odd_data):
    def run_exact_query(projection, name, clauses=""):
        return (
            create_duckdb_connection(odd_data)
            .sql(f"SELECT {projection} FROM ({build_sql(name)}) {clauses}")
            .fetchall()
        )

    [(row_count, buyer_count)] = run_exact_query(
        "count(*), count(DISTINCT customer_id)", "countable_orders"
    )
    overall = (
        queries.approx_distinct_buyers(spark, odd_data).filter("period = 'all'").first()
    )
    assert (overall.order_rows, overall.buyers) == (
        row_count,
        pytest.approx(buyer_count, rel=0.05),
    )

    medians = (
        queries.approx_spend_quantiles(spark, odd_data).filter("percent = 50").collect()
    )
    assert sum(row.customers for row in medians) == buyer_count

    order_counts = dict(
        run_exact_query("customer_id, count(*)", "countable_orders", "GROUP BY ALL")
    )
    heavy_hitter_ids = {
        row.customer_id
        for row in queries.approx_heavy_customers(spark, odd_data).collect()
    }
    assert {
        id_ for id_ in order_counts if order_counts[id_] >= row_count * 0.0005
    } <= heavy_hitter_ids
    assert all(order_counts[id_] >= row_count * 0.0004 for id_ in heavy_hitter_ids)

    audience_clauses = "WHERE NOT holdout AND campaign IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL"
    audiences = {
        name: set(ids)
        for name, ids in run_exact_query(
            "campaign, list(customer_id)", "campaign_contacts", audience_clauses
        )
    }
    pairs = combinations(sorted(audiences), 2)
    overlaps = {
        (a, b, len(audiences[a] | audiences[b]), len(audiences[a] & audiences[b]))
        for a, b in pairs
    }
    assert (
        set(map(tuple, queries.approx_campaign_overlap(spark, odd_data).collect()))
        == overlaps
    )
