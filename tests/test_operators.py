"""Tests for the skew-resistant operators against brute-force reference implementations."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations, pairwise, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, levenshtein, lit, struct, to_json

from custlake.functions.dates import hours
from custlake.operators import ranking, sizing, skew
from custlake.operators.asof import asof_join
from custlake.operators.baskets import find_frequent_pairs
from custlake.operators.graphs import find_ancestors, connected_components
from custlake.operators.running import (
    Frame,
    Running,
    with_global_running_aggregates,
    with_running_aggregates_per_key,
)
from custlake.operators.similarity import find_similar_text_pairs
from tests.helpers import bag, max_task_row_share, setting, table

START = datetime(1969, 12, 25)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which 50% of rows have key 1 and 10% have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 1 WHEN id % 10 <> 1 THEN id END AS key"
    return spark.range(200_000).selectExpr(
        "id", key_expr, "timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, id) AS at"
    )


def test_detects_hot_keys_and_estimates_row_share(spark, skewed):
    assert skew.find_hot_keys("key", skewed) == pytest.approx({1: 0.5}, rel=0.25)
    assert (
        skew.find_hot_keys("id", skewed)
        == skew.find_hot_keys("id", spark.range(0))
        == {}
    )


def test_hot_keys_require_minimum_row_count(spark, skewed):
    small_df = skewed.filter("id < 60000")
    assert skew.find_hot_keys("key", small_df) == {}
    with setting(spark, skew.MIN_HOT_ROWS_SETTING, "1000"):
        assert skew.find_hot_keys("key", small_df).keys() == {1, None}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("also_on", [[], ["n"]])
def test_salted_join_matches_unsalted_join(spark, no_broadcasts, how, also_on):
    fact_df = table(
        spark,
        "key int, n int",
        [(key, n % 7) for key in (1, 2, 3, 4, None) for n in range(20)],
    )
    dimension_df = table(
        spark, "key int, n int", [(1, 0), (1, 0), (1, 1), (3, 2), (5, 3), (None, 4)]
    )
    salted_df = skew.salted_join(
        fact_df, dimension_df, "key", how, {1: 0.3, 2: 0.02, None: 0.3}, also_on
    )
    assert bag(salted_df) == bag(fact_df.join(dimension_df, ["key", *also_on], how))


@pytest.mark.parametrize(
    "extra",
    ["map('id', id)", "array(named_struct('m', map(id, 1)))", "parse_json(string(id))"],
)
def test_salted_join_preserves_columns_of_any_name_and_type(
    spark, no_broadcasts, extra
):
    fact_df = spark.range(20).selectExpr(
        "id % 2 AS key", "id AS _SALT", "id AS `a.b`", f"{extra} AS extra"
    )
    dimension_df = spark.range(2).selectExpr("id AS key", "'mine' AS _salt_")
    salted_df = skew.salted_join(fact_df, dimension_df, "key", "left", {1: 0.5})
    expected_df = fact_df.join(dimension_df, "key", "left")
    assert bag(salted_df, to_json(struct("*"))) == bag(
        expected_df, to_json(struct("*"))
    )


def test_lookup_join_without_hot_keys_shuffles_each_side_once(
    spark, no_broadcasts, skewed, capsys
):
    counts_df = skewed.groupBy("id").agg(F.count("key").alias("size"))
    skew.lookup_join(skewed, counts_df, "id").groupBy("id", "size").count().explain()
    assert capsys.readouterr().out.count("Exchange") == 2


def test_lookup_join_distributes_hot_and_null_keys_across_tasks(
    spark, no_broadcasts, skewed
):
    dimension_df = spark.range(1_000).selectExpr("id AS key", "-id AS label")
    assert max_task_row_share(skewed.join(dimension_df, "key", "left")) > 0.5
    assert (
        max_task_row_share(skew.lookup_join(skewed, dimension_df, "key", "left")) < 0.25
    )


def test_only_small_inputs_are_repartitioned(spark):
    assert (
        sizing.repartition_if_small(
            spark.range(100_000, numPartitions=1)
        ).rdd.getNumPartitions()
        > 1
    )
    large_df = spark.range(10**10)
    assert sizing.repartition_if_small(large_df) is large_df


@pytest.mark.parametrize("hot", [[], [1], [1, 3, 9, None]])
def test_running_aggregates_match_native_window_functions(spark, many_tasks, hot):
    choice = random.Random(1).choice
    timestamps = [START + timedelta(hours=hour) for hour in range(400)]
    rows = [
        (choice([1, 1, 2, 3, None]), choice(timestamps), n, choice([None, -3, 5, n]))
        for n in range(500)
    ]
    df = table(spark, "key int, at timestamp_ntz, n int, v int", rows)
    frame_bounds = {
        Frame.BEFORE: (-500, -1),
        Frame.THROUGH: (-500, 0),
        Frame.AFTER: (1, 500),
    }
    cases = product((F.sum, F.min, F.max), frame_bounds)
    specs = {
        f"{agg_func.__name__}_{frame.name}": Running(agg_func, col("v"), frame)
        for agg_func, frame in cases
    }
    window = Window.partitionBy("key").orderBy("at", "n")
    expected_columns = {
        name: spec.combine("v").over(window.rowsBetween(*frame_bounds[spec.frame]))
        for name, spec in specs.items()
    }
    assert bag(
        with_running_aggregates_per_key(df, "key", ["at", "n"], hot, **specs)
    ) == bag(df.withColumns(expected_columns))


@pytest.mark.parametrize(
    "at",
    ["at", "timestamp_ntz'2024-01-01'"],
    ids=["spread in time", "all at one moment"],
)
def test_running_aggregates_distribute_hot_key_across_tasks(skewed, many_tasks, at):
    df = skewed.dropna().withColumn("at", expr(at))
    numbered_df = with_running_aggregates_per_key(
        df, "key", ["at"], skew.find_hot_keys("key", df), number=Running(F.sum, lit(1))
    )
    assert max_task_row_share(numbered_df.filter("number > 0")) < 0.3


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("limit", [None, 30])
def test_asof_join_matches_nearest_event(spark, many_tasks, forward, limit):
    choice = random.Random(2).choice
    left_rows = [
        (choice([1, 1, 2, 9]), START + timedelta(hours=6 * choice(range(90))), n)
        for n in range(200)
    ]
    events = [
        (choice([1, 1, 2, None]), START + timedelta(hours=6 * choice(range(5, 85))), n)
        for n in range(60)
    ]

    def find_nearest_event(key, row_time):
        gaps = [
            ((event_time - row_time) * (1 if forward else -1), event_time, n)
            for event_key, event_time, n in events
            if event_key == key
        ]
        candidates = [
            (event_time, n)
            for gap, event_time, n in gaps
            if timedelta(0) <= gap <= timedelta(hours=limit or 9_999)
        ]
        return (min if forward else max)(candidates, default=(None, None))

    joined_df = asof_join(
        table(spark, "key int, at timestamp_ntz, n int", left_rows),
        table(
            spark,
            "key int, happened timestamp_ntz, event int",
            events * 2 + [(1, None, 99)],
        ),
        "key",
        row_time="at",
        event_time="happened",
        take=["event"],
        forward=forward,
        within=limit and hours(limit),
        hot_keys=[1],
    )
    assert bag(joined_df) == Counter(
        (*row, *find_nearest_event(*row[:2])) for row in left_rows
    )


def test_percentiles_are_exact(spark):
    choice = random.Random(3).choice
    rows = [
        (choice(["a", None]), choice([0, 7, 7, None, choice(range(-(10**6), 10**6))]))
        for _ in range(700)
    ]
    rows.append(("b", 1))
    histogram_df = ranking.histogram(
        table(spark, "key string, v int", rows), ["key"], "v"
    )
    percents = (1, 25, 50, 99, 100)
    grouped = ranking.with_cumulative_counts(histogram_df, ["key"], "v").groupBy("key")
    for key, *results in grouped.agg(
        *[ranking.percentile(col("v"), percent) for percent in percents]
    ).collect():
        sorted_values = sorted(
            v for row_key, v in rows if row_key == key and v is not None
        )
        assert results == [
            sorted_values[-(-len(sorted_values) * percent // 100) - 1]
            for percent in percents
        ]


def test_global_row_numbering_is_distributed_across_tasks(spark, many_tasks):
    df = spark.range(20_000).selectExpr("id", "least(id % 9, 3) AS tied")
    numbered_df = with_global_running_aggregates(
        df, ["tied", "id"], place=Running(F.sum, lit(1))
    )
    expected = sorted(range(20_000), key=lambda n: (min(n % 9, 3), n))
    assert dict(numbered_df.select("place", "id").collect()) == dict(
        enumerate(expected, start=1)
    )
    assert max_task_row_share(numbered_df.filter("place > 0")) < 0.5


def test_first_per_key_applies_window_group_limit_before_shuffle(skewed, capsys):
    ranking.first_per_key(skewed, ["key"], ["id"]).explain()
    pre_shuffle_plan = capsys.readouterr().out.split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_connected_components_handles_chains_stars_and_cycles(spark):
    rng = random.Random(4)
    shuffled_chain = rng.sample(range(-150, 150), 300)
    components = [shuffled_chain, list(range(1_000, 1_100)), [2**63 - 1, 2**63 - 2]]
    edges = [edge for component in components for edge in pairwise(component)] + [
        (1_000, 1_099),
        (1_001, 1_000),
        (7_000, 7_000),
    ]
    components.append(list(range(5_000, 5_050)))
    edges += [(5_049, leaf) for leaf in components[-1]]
    expected = Counter(
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    )
    assert (
        bag(connected_components(table(spark, "a bigint, b bigint", edges))) == expected
    )
    assert connected_components(table(spark, "a bigint, b bigint", [])).isEmpty()


def test_find_ancestors_handles_deep_hierarchies_and_cycles(spark):
    parents = {n: n - 1 for n in range(1, 40)} | {
        0: None,
        50: 51,
        51: 52,
        52: 50,
        53: 50,
        60: 60,
        70: 999,
    }
    expected = set()
    for node in parents:
        ancestor = node
        while ancestor in parents and (node, ancestor) not in expected:
            expected.add((node, ancestor))
            ancestor = parents[ancestor]
    assert bag(
        find_ancestors(
            table(spark, "id int, parent int", parents.items()), "id", "parent"
        )
    ) == Counter(expected)


@pytest.mark.parametrize("max_edits, crowd", [(2, 1_000), (2, 2), (1, 1), (3, 4)])
def test_similar_text_pairs_match_brute_force(spark, max_edits, crowd):
    rng = random.Random(5)
    words = {"".join(rng.choices("ab🌿", k=rng.randrange(9))) for _ in range(260)}
    rows = [(1, word) for word in words] + [
        (2, "ab"),
        (2, "ab"),
        (2, "abb"),
        (None, "a"),
        (2, None),
    ]
    all_pairs = [(1, *pair) for pair in combinations(sorted(words), 2)] + [
        (2, "ab", "abb")
    ]
    distances_df = table(spark, "area int, a string, b string", all_pairs).withColumn(
        "edits", levenshtein("a", "b")
    )
    actual_df = find_similar_text_pairs(
        table(spark, "area int, word string", rows), "area", "word", max_edits, crowd
    )
    assert bag(actual_df) == bag(distances_df.filter(col("edits") <= max_edits))


@pytest.mark.parametrize("min_baskets, tile", [(3, 100), (3, 6), (2, 3), (1, 6)])
def test_frequent_pairs_match_brute_force_across_basket_sizes(spark, min_baskets, tile):
    rng = random.Random(6)
    baskets = [
        rng.sample(range(40), size)
        for size in [1, 2, 3, 4, 5] * 25 + [9, 12, 20, 25, 38]
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    basket_items_df = table(
        spark,
        "basket int, item int",
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
    )
    expected = Counter(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_baskets
    )
    assert bag(find_frequent_pairs(basket_items_df, min_baskets, tile)) == expected
