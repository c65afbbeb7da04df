"""Check each query's result against its SQL definition, where one exists."""

import pytest

from custlake.definitions import build_sql, find_sql_files
from custlake.queries import discover_queries
from tests.helpers import assert_matches_sql, setting

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in find_sql_files()]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(spark, sample_data, name):
    data_dir = str(sample_data / "sf0.01")
    assert_matches_sql(QUERIES[name](spark, data_dir), build_sql(name), data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_without_broadcasts_in_non_utc_session(
    spark, odd_data, no_broadcasts, capsys, name
):
    with setting(spark, "spark.sql.session.timeZone", "America/Havana"):
        result_df = QUERIES[name](spark, odd_data)
        assert_matches_sql(result_df, build_sql(name), odd_data)

    result_df.explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
    )
