from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from custlake.sinks import catalog
from custlake.sinks.compaction import compact
from custlake.sinks.files import RowCountError, write_files
from custlake.sinks.standby import PartitionRewriter
from custlake.sinks.tables import publish
from tests.helpers import (
    bag,
    list_data_files,
    file_states,
    count_rows_read,
    crash_at_each_statement,
    table,
)

PARTITION_VALUES = [(date(2025, 1, 1), "a+b c/[d]%"), (None, None)]
COMPACTED_PARTITION = "day=2025-02-01/shop=quiet"


def append(spark, layer, partitions, partition_by=("day", "shop")):
    rows = [(i % 40, *partition) for partition in partitions for i in range(50)]
    publish(
        table(spark, "n int, day date, shop string", rows),
        layer,
        "t",
        mode="append",
        partition_by=partition_by,
    )


def read_rows(spark, layer):
    return bag(catalog.read_table(spark, layer.table("t")))


def test_compacts_only_partitions_with_too_many_files(spark, env):
    for partitions in (
        [*PARTITION_VALUES, (date(2025, 2, 1), "quiet")],
        PARTITION_VALUES,
        PARTITION_VALUES,
        PARTITION_VALUES,
    ):
        append(spark, env.bronze, partitions)
    rows_before = read_rows(spark, env.bronze)
    files_before = file_states(f"{env.bronze.folder('t')}/{COMPACTED_PARTITION}")
    [file_size] = [
        path.stat().st_size
        for path in list_data_files(f"{env.bronze.folder('t')}/{COMPACTED_PARTITION}")
    ]

    results = compact(spark, env.bronze, "t", target_bytes=2 * file_size + 100)
    assert sorted((result.before.count, result.after.count) for result in results) == [
        (1, 1),
        (4, 2),
        (4, 2),
    ]
    assert read_rows(spark, env.bronze) == rows_before
    assert (
        file_states(f"{env.bronze.folder('t')}/{COMPACTED_PARTITION}") == files_before
    )
    assert len(list_data_files(env.bronze.path)) == 5


@pytest.mark.parametrize("partition_by", [("day", "shop"), ()])
def test_compaction_preserves_rows_at_each_crash_point(spark, env, partition_by):
    append(spark, env.bronze, PARTITION_VALUES, partition_by)
    for crash_point in crash_at_each_statement():
        append(spark, env.bronze, PARTITION_VALUES, partition_by)
        rows_before = read_rows(spark, env.bronze)
        with crash_point:
            compact(spark, env.bronze, "t")
        assert read_rows(spark, env.bronze) == rows_before
        compact(spark, env.bronze, "t")
        assert read_rows(spark, env.bronze) == rows_before
        assert len(list_data_files(env.bronze.path)) == (2 if partition_by else 1)


def test_compacts_table_with_map_column(spark, env):
    for _ in range(2):
        publish(
            spark.range(20).selectExpr("id", "map('twice', 2 * id) AS tags"),
            env.bronze,
            "t",
            mode="append",
        )
    [result] = compact(spark, env.bronze, "t")
    assert result.after.count == 1
    compacted_df = catalog.read_table(spark, env.bronze.table("t"))
    assert bag(compacted_df, "id", "tags.twice") == {(n, 2 * n): 2 for n in range(20)}


def test_row_count_mismatch_leaves_files_unchanged(spark, env):
    append(spark, env.bronze, PARTITION_VALUES, ())
    files_before = file_states(env.bronze.folder("t"))
    rewriter = PartitionRewriter(spark, env.bronze, "t")
    with pytest.raises(RowCountError):
        rewriter.replace(rewriter.read([""]).filter(col("n") > 0), {"": 100})
    assert file_states(env.bronze.folder("t")) == files_before


@pytest.mark.parametrize("partition_by", [("shop",), ()])
def test_compaction_counts_rows_without_extra_scans(spark, env, partition_by):
    df = spark.range(5000, numPartitions=1).selectExpr(
        "id", "nullif(id % 3, 0) AS shop"
    )
    for _ in range(2):
        publish(df, env.bronze, "t", mode="append", partition_by=partition_by)
    rows_before = read_rows(spark, env.bronze)
    conf_before = spark.conf.getAll
    assert (
        count_rows_read(spark, lambda: compact(spark, env.bronze, "t"))
        < 2.1 * rows_before.total()
    )
    assert read_rows(spark, env.bronze) == rows_before
    assert spark.conf.getAll == conf_before


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_row_counts_handle_duplicates_special_partition_values_and_empty_files(
    spark, env, file_format
):
    partitions = [*PARTITION_VALUES, (None, ""), (None, "e=1")]
    df = table(
        spark,
        "n int, day date, shop string",
        [(1, *partition) for partition in partitions] * 2,
    )
    publish(df, env.bronze, "t", file_format=file_format, partition_by=["shop", "day"])
    write_files(
        df.select("n").limit(0),
        env.bronze.folder("t", "shop=x", "day=2025-02-01"),
        file_format=file_format,
    )
    null = "__HIVE_DEFAULT_PARTITION__"
    counts = {
        "shop=a+b c%2F%5Bd%5D%25/day=2025-01-01": 2,
        f"shop={null}/day={null}": 4,
        f"shop=e%3D1/day={null}": 2,
    }
    assert (
        PartitionRewriter(spark, env.bronze, "t").row_counts(
            [*counts, "shop=x/day=2025-02-01"]
        )
        == counts
    )


def test_partition_with_non_canonical_path_is_not_duplicated(spark, env):
    folder = env.bronze.folder("t")
    df = spark.range(4, numPartitions=2)
    write_files(df, f"{folder}/month=01")
    catalog.register(
        spark,
        env.bronze,
        "t",
        folder,
        df.withColumn("month", lit(1)).schema,
        partition_by=["month"],
    )
    files_before = file_states(folder)
    with pytest.raises(RowCountError):
        compact(spark, env.bronze, "t")
    assert file_states(folder) == files_before
