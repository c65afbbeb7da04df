import logging
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, md5

from custlake import Layer, storage
from custlake.schemas import SchemaError
from custlake.sinks import catalog
from custlake.sinks.files import WRITE_OPTIONS, log_preview, write_files
from custlake.sinks.incremental import IncrementalTable
from custlake.sinks.tables import publish, replace_partitions
from tests.helpers import (
    bag,
    list_data_files,
    file_states,
    max_task_row_share,
    parse_timestamp,
    count_rows_read,
    stopping,
    table,
    values,
)

# Synthetic values that expose quoting, escaping and null-handling bugs in writers.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " a ",
    '"',
    '""',
    "a,b",
    "\\",
    '\\"',
    "\\N",
    "null",
    "a\nb",
    "a\r\nb",
    "\r",
    "#",
    "\t🌿",
]


@pytest.mark.parametrize("file_format", WRITE_OPTIONS)
def test_edge_case_values_round_trip_in_every_format(spark, env, file_format):
    rows = [
        (text, parse_timestamp("1969-12-31 23:59:59.000123"), Decimal("-0.10"), text)
        for text in EDGE_CASE_TEXTS
    ]
    rows += [(None,) * 4] * 2
    df = table(
        spark, "first string, at timestamp_ntz, amount decimal(12,2), last string", rows
    )
    result = publish(df, env.bronze, "things", file_format=file_format)
    assert (result.rows, result.path) == (len(rows), env.bronze.folder("things"))
    assert (
        bag(spark.table(env.bronze.table("things")))
        == bag(result.read())
        == Counter(rows)
    )


def test_write_modes(spark, env):
    def read_stored_values():
        return values(spark.table(env.gold.table("t")), "n")

    publish(table(spark, "old string", [("x",)]), env.gold, "t", file_format="json")
    publish(table(spark, "n int, s string", [(1, "a")]), env.gold, "t")
    publish(table(spark, "s string, n int", [("b", 2)]), env.gold, "t", mode="append")
    assert read_stored_values() == [1, 2]

    mismatched_df = table(spark, "n bigint, s string", [(3, "c")])
    assert publish(mismatched_df, env.gold, "t", mode="ignore").rows == 0
    with pytest.raises(AnalysisException):
        publish(mismatched_df, env.gold, "t", mode="error")
    with pytest.raises(SchemaError, match="has the columns"):
        publish(mismatched_df, env.gold, "t", mode="append")
    with pytest.raises(SchemaError, match="stored as parquet"):
        publish(mismatched_df, env.gold, "t", mode="append", file_format="orc")
    assert read_stored_values() == [1, 2]


def test_tables_are_external_and_support_special_characters_in_paths(
    spark, env, tmp_path
):
    layer = Layer(env.gold.database, str(tmp_path / "o'brien's lake"))
    result = publish(spark.range(3), layer, "t")
    assert catalog.describe_table(
        spark, layer.table("t")
    ).location == storage.qualify_path(spark, result.path)
    spark.sql(f"DROP DATABASE {layer.database} CASCADE")
    assert result.read().count() == 3


def test_publish_refuses_to_overwrite_managed_table(spark, env):
    catalog.ensure_database(spark, env.gold)
    spark.range(3).write.saveAsTable(env.gold.table("t"))
    with pytest.raises(SchemaError, match="no external table"):
        publish(spark.range(1), env.gold, "t")
    assert spark.table(env.gold.table("t")).count() == 3


def test_write_reports_row_count_metrics_and_preview(spark, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "custlake"):
        result = write_files(
            spark.range(70, 100),
            str(tmp_path / "out"),
            metrics={"highest": F.max("id")},
        )
        log_preview(result)
    assert (result.rows, result.metrics, len(result.preview())) == (
        30,
        {"highest": 99},
        5,
    )
    assert "wrote 30 rows" in caplog.text and "preview of" in caplog.text
    assert write_files(spark.range(0), str(tmp_path / "none")).rows == 0


def test_replaces_only_matching_partitions(spark, env):
    april, may, june, july = (date(2025, month, 1) for month in (4, 5, 6, 7))

    def replace_and_read(rows, since):
        replace_partitions(
            table(spark, "month date, n int", rows),
            env.silver,
            "t",
            "month",
            lambda m: m >= since,
        )
        return set(bag(spark.table(env.silver.table("t")), "month", "n"))

    replace_and_read([(april, 1), (may, 2), (june, 3)], april)
    april_file_states = file_states(env.silver.folder("t", f"month={april}"))
    assert replace_and_read([(may, 4), (july, 5)], may) == {
        (april, 1),
        (may, 4),
        (july, 5),
    }
    assert replace_and_read([], july) == {(april, 1), (may, 4)}
    assert file_states(env.silver.folder("t", f"month={april}")) == april_file_states


@pytest.mark.parametrize("batches_per_snapshot", [32, 2])
def test_batches_replace_all_rows_with_matching_keys(spark, env, batches_per_snapshot):
    target = IncrementalTable(spark, env.silver, "t", "key", batches_per_snapshot)
    target.start(
        table(spark, "key int, n int", [(1, 1), (1, 1), (2, 2), (3, 3), (None, 4)])
    )
    for batch_id, rows in {
        "a": [(1, 5), (4, 6), (4, 7)],
        "b": [(2, None), (4, 8)],
        "c": [(2, 9), (3, None)],
    }.items():
        target.apply(
            batch_id, table(spark, "key int, n int", rows), removed=isnull("n")
        )
    target.apply("a", table(spark, "key int, n int", [(1, 99)]))

    assert target.batches == ["a", "b", "c"]
    assert (
        values(target.read(), "n")
        == values(spark.table(target.view), "n")
        == [4, 5, 8, 9]
    )
    assert (
        values(target.before("b"), "n")
        == values(target.after("a"), "n")
        == [2, 3, 4, 5, 6, 7]
    )
    assert values(target.changes("b"), "key") == [2, 4]
    assert len(target.superseded_folders()) == (3 if batches_per_snapshot == 2 else 0)


def test_unkeyed_table_compacts_partitions(spark, env):
    for batch_id in range(20):
        target = IncrementalTable(spark, env.silver, "t", batches_per_snapshot=3)
        target.apply(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
    # Two compacted partitions of nine batches each, plus two single-batch partitions.
    assert spark.sql(f"SHOW PARTITIONS {env.silver.table('t_versions')}").count() == 4
    assert (
        values(target.read(), "id")
        == values(spark.table(target.view), "id")
        == list(range(20))
    )
    assert values(target.changes(4), "id") == [4]


def test_filter_on_sort_column_skips_most_rows(spark, env):
    target = IncrementalTable(
        spark, env.silver, "t", batches_per_snapshot=2, sorted_by="day"
    )
    for batch_id in range(3):
        target.apply(
            batch_id,
            spark.range(100_000, numPartitions=2).selectExpr("id", "id % 500 AS day"),
        )
    assert count_rows_read(spark, target.read().filter("day = 77").collect) < 6000


def test_merge_distributes_hot_key_across_tasks(spark, env, no_broadcasts):
    target = IncrementalTable(spark, env.silver, "t", "key")
    target.start(spark.range(20_000).selectExpr("if(id % 2 = 0, 0, id) AS key", "id"))
    target.apply("a", spark.range(1, 2).selectExpr("id AS key", "id"))
    assert max_task_row_share(target.read()) < 0.3


def test_uncommitted_batch_is_invisible_and_table_recovers_from_files(spark, env):
    target = IncrementalTable(spark, env.silver, "t")
    target.apply(1, spark.range(0, 2))
    with stopping(storage, "touch", lambda *_: True):
        target.apply(2, spark.range(2, 4))
    assert values(spark.table(target.view), "id") == [0, 1]

    unregistered_layer = Layer(env.gold.database, env.silver.path)
    resumed = IncrementalTable(spark, unregistered_layer, "t")
    assert resumed.batches == ["1"]
    resumed.apply(2, spark.range(2, 4))
    assert values(spark.table(resumed.view), "id") == [0, 1, 2, 3]


@pytest.mark.parametrize("batch", ["snapshot", "../up", "it's", ""])
def test_rejects_invalid_batch_names(spark, env, batch):
    with pytest.raises(ValueError, match="cannot name a batch"):
        IncrementalTable(spark, env.silver, "t").apply(batch, spark.range(1))


def test_hex_keys_compress_to_about_half_their_size(spark, env):
    def bytes_per_row(result):
        return (
            sum(path.stat().st_size for path in list_data_files(result.path))
            / result.rows
        )

    keys_df = spark.range(20_000, numPartitions=1).select(
        md5(col("id").cast("string")).alias("customer_sk")
    )
    assert bytes_per_row(publish(keys_df, env.silver, "keys")) < 20
    assert bag(spark.table(env.silver.table("keys"))) == bag(keys_df)
    assert (
        bytes_per_row(
            write_files(keys_df, env.silver.folder("plain"), compression="none")
        )
        > 32
    )
