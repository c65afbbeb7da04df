from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from custlake.operators.pruning import compute_covering_ranges, build_range_filter
from custlake.sinks.incremental import IncrementalTable
from tests.helpers import count_rows_read, table, values


def test_ranges_merge_consecutive_values_then_smallest_gaps():
    assert compute_covering_ranges([7, 1, 2, None, 2, 100, 4]) == [
        (1, 2),
        (4, 4),
        (7, 7),
        (100, 100),
    ]
    assert compute_covering_ranges([7, 1, 2, 100, 4], max_ranges=3) == [
        (1, 4),
        (7, 7),
        (100, 100),
    ]
    assert compute_covering_ranges([date(2024, 3, 1), date(2024, 2, 29)]) == [
        (date(2024, 2, 29), date(2024, 3, 1))
    ]
    assert compute_covering_ranges([None]) == []


@given(st.sets(st.integers(-200, 200)), st.integers(1, 20))
def test_each_value_lies_in_exactly_one_range(target_values, max_ranges):
    ranges = compute_covering_ranges(target_values, max_ranges)
    assert len(ranges) <= max_ranges
    assert all(
        sum(low <= value <= high for low, high in ranges) == 1
        for value in target_values
    )


@pytest.mark.parametrize(
    ("kind", "wanted", "other"),
    [
        ("long", [-(2**63), -1, 2**63 - 1], 0),
        ("date", [date.min, date.max], date(2025, 1, 1)),
        ("int", [], 1),
    ],
)
def test_range_filter_handles_boundary_values_and_empty_list(
    spark, kind, wanted, other
):
    df = table(spark, f"value {kind}", [(value,) for value in [*wanted, other, None]])
    assert values(df.filter(build_range_filter("value", wanted)), "value") == wanted


def test_outlier_among_late_arriving_dates_does_not_defeat_data_skipping(spark, env):
    history_table = IncrementalTable(spark, env.silver, "t", sorted_by="day")
    history_table.apply(
        0,
        spark.range(300_000, numPartitions=1).selectExpr(
            "DATE '2025-06-30' - int(id % 1500) AS day"
        ),
    )
    days = [
        date(1970, 1, 1),
        *(date(2025, 6, 30) - timedelta(days_late) for days_late in range(0, 24, 2)),
    ]
    filtered_df = history_table.read().filter(build_range_filter("day", days))
    assert filtered_df.count() == 2400
    assert count_rows_read(spark, filtered_df.collect) <= 6000
