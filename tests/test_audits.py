"""Tests for column profiling on tables partitioned across many tasks."""

from pyspark.sql.functions import col, when

from custlake.operators.sizing import GROUPING_BYTES_SETTING
from custlake.quality.audits import profile_columns
from custlake.workspace import materialize
from tests.helpers import bag, setting, shuffled_rows_per_task


def test_profiling_task_size_stays_bounded_as_input_grows(spark):
    def measure_rows_per_task(count):
        text = when(col("id") % 4 == 1, "").when(col("id") % 2 == 0, " hot")
        df = spark.range(count, numPartitions=1).select(
            col("id").alias("_piece"), text.alias("value")
        )
        materialized_df = materialize(df, "audited")

        def assert_profile():
            assert bag(profile_columns(materialized_df)) == {
                ("_piece", count, 0, count, 1, None, None, None): 1,
                (
                    "value",
                    count,
                    count // 4,
                    2,
                    count // 2,
                    count // 4,
                    count // 2,
                    4,
                ): 1,
            }

        return shuffled_rows_per_task(spark, assert_profile)

    with setting(spark, GROUPING_BYTES_SETTING, "8000"):
        assert measure_rows_per_task(40_000) < 1.5 * measure_rows_per_task(10_000)


def test_profiles_table_without_size_statistics(spark):
    df = spark.sparkContext.parallelize([(1, {"a": 1}), (1, None)], 2).toDF(
        "pos long, tags map<string, int>"
    )
    assert bag(profile_columns(df), "column_name", "null_count", "top_count") == {
        ("pos", 0, 2): 1,
        ("tags", 1, 1): 1,
    }
