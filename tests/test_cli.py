"""CLI tests, run in-process against the test Spark session."""

import logging
import shutil
from uuid import uuid4

import pytest
from pyspark.sql.functions import localtimestamp

from custlake import Environment, schemas
from custlake.cli import main
from custlake.definitions import build_sql
from custlake.queries import discover_queries
from custlake.schemas import ORDER_COLUMNS
from custlake.sinks import catalog
from custlake.sinks.release import ShrunkTableError
from custlake.sinks.tables import publish
from tests.helpers import assert_matches_sql, customer, order, revision, table, values

AS_OF_ARGS = ("--as-of", "2025-06-30")


@pytest.fixture(autouse=True)
def restored_log_level():
    """Reset the log level after each test, since the CLI enables previews process-wide."""
    yield
    logging.getLogger("custlake").setLevel(logging.NOTSET)


@pytest.fixture
def lake(spark, tmp_path):
    return Environment("prod", str(tmp_path / "lake"), f"shop_{uuid4().hex}")


def run(env, *args):
    main([*args, "--env", env.name, "--root", env.root, "--prefix", env.prefix])


def test_individual_jobs_match_sql_definitions(spark, lake, odd_data, tmp_path):
    run(
        lake,
        "ingest-databases",
        "--extracts",
        odd_data,
        "--databases",
        "UserService",
        "OrderService",
    )
    run(
        lake,
        "ingest-collections",
        "--collection",
        f"Support={odd_data}/support_docs.parquet",
    )
    run(lake, "crawl")
    run(lake, "silver", *AS_OF_ARGS)
    database_args = [
        "--input-database",
        lake.silver.database,
        "--output-database",
        f"{lake.prefix}_marts",
    ]
    main(
        [
            "gold",
            "--job-name",
            "marts",
            *database_args,
            "--target-path",
            str(tmp_path / "marts"),
            *AS_OF_ARGS,
        ]
    )
    run(lake, "order-months", *AS_OF_ARGS)
    run(
        lake,
        "merge-orders",
        "--updates",
        f"{odd_data}/order_updates.parquet",
        "--as-of",
        "2025-07-31",
    )
    run(
        lake,
        "merge-customers",
        "--extract",
        f"{odd_data}/raw_customers.parquet",
        *AS_OF_ARGS,
    )
    run(lake, "merged-profile")

    assert catalog.list_table_names(spark, lake.bronze.database)[:2] == [
        "customers",
        "merged_orders",
    ]
    results = {
        "gold_customer_profile": spark.table(f"{lake.prefix}_marts.customer_profile"),
        "gold_order_fact": spark.read.parquet(str(tmp_path / "marts/order_fact")),
        "silver_orders": spark.table(lake.silver.table("monthly_orders")).drop(
            "order_month"
        ),
        "merge_order_updates": spark.table(lake.bronze.table("merged_orders")).select(
            *ORDER_COLUMNS
        ),
        "incremental_customer_profile": spark.table(lake.gold.table("merged_profile")),
    }
    for name, df in results.items():
        assert_matches_sql(df, build_sql(name), odd_data)


def test_refreshed_environment_can_be_verified_and_queried(
    spark, lake, odd_data, tmp_path
):
    run(lake, "refresh", "--extracts", odd_data, "--max-shrink", "0.1", *AS_OF_ARGS)
    run(lake, "verify", *AS_OF_ARGS)
    with pytest.raises(SystemExit, match="do not add up"):
        run(lake, "verify", "--as-of", "2025-06-01")

    run(
        lake,
        "query",
        "cohort_retention",
        *AS_OF_ARGS,
        "--output",
        str(tmp_path / "cohorts"),
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "cohorts")),
        build_sql("cohort_retention"),
        odd_data,
    )
    with pytest.raises(ValueError, match="bronze tables of prod"):
        run(lake, "query", "qa_environment_sample", "--extracts", odd_data)
    with pytest.raises(ShrunkTableError):
        run(
            lake,
            "refresh",
            "--extracts",
            odd_data,
            "--max-shrink",
            "0.1",
            "--as-of",
            "2023-01-01",
        )


def test_gate_orders_and_erase_commands(spark, lake):
    publish(table(spark, schemas.CUSTOMERS, [customer(1)]), lake.bronze, "customers")
    publish(
        table(
            spark, schemas.CUSTOMER_REVISIONS, [revision(1, 1, "delete", "2025-06-02")]
        ),
        lake.bronze,
        "log",
    )
    orders = publish(
        table(spark, schemas.ORDERS, [order(1, 1), order(2, 2)]), lake.bronze, "orders"
    )

    run(lake, "gate-orders", "--load", "june", "--new-orders", orders.path, *AS_OF_ARGS)
    assert values(spark.table(lake.silver.table("held_orders")), "order_id") == [2]
    run(
        lake,
        "erase",
        "--change-log",
        "log",
        "--remove-from",
        "customers",
        "--detach-in",
        "orders",
    )
    assert values(spark.table(lake.bronze.table("orders")), "customer_id") == [2, None]
    assert spark.table(lake.bronze.table("customers")).isEmpty()


def test_merge_customers_matches_sql_definition(spark, lake, odd_data):
    run(
        lake,
        "merge-customers",
        "--extract",
        f"{odd_data}/prior_customers.parquet",
        "--as-of",
        "2025-05-31",
    )
    run(
        lake,
        "merge-customers",
        "--extract",
        f"{odd_data}/raw_customers.parquet",
        *AS_OF_ARGS,
    )
    merged_df = spark.table(lake.silver.table("merged_customers"))
    assert_matches_sql(merged_df, build_sql("merge_customer_extract"), odd_data)


def test_customer_stream_matches_sql_definition(spark, lake, odd_data, tmp_path):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{odd_data}/raw_customers.parquet", tmp_path / "inbox")
    run(lake, "stream", "customers", "--inbox", str(tmp_path / "inbox"))
    assert_matches_sql(
        spark.table(lake.silver.table("customer_records")),
        build_sql("silver_customers"),
        odd_data,
    )


def test_stream_without_as_of_date_includes_current_day_orders(spark, lake, tmp_path):
    orders_df = table(spark, schemas.ORDERS, [order()]).withColumn(
        "order_date", localtimestamp()
    )
    orders_df.write.parquet(str(tmp_path / "inbox"))
    run(lake, "stream", "daily-revenue", "--inbox", str(tmp_path / "inbox"))
    assert values(spark.table(lake.gold.table("daily_revenue")), "order_count") == [1]


def test_query_writes_to_output_path_or_publishes_table(
    spark, lake, odd_data, tmp_path
):
    main(
        [
            "query",
            "rfm_scores",
            *AS_OF_ARGS,
            "--extracts",
            odd_data,
            "--output",
            str(tmp_path / "scores"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "scores")), build_sql("rfm_scores"), odd_data
    )
    run(lake, "query", "customer_rejects", "--extracts", odd_data)
    assert_matches_sql(
        spark.table(lake.quarantine.table("customers")),
        build_sql("customer_rejects"),
        odd_data,
    )


def test_query_rejects_unsupported_option(spark, odd_data):
    with pytest.raises(SystemExit, match="does not take --as-of"):
        main(["query", "clean_orders", "--extracts", odd_data, *AS_OF_ARGS])


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_export_ingestion_guarded_refresh_and_compaction(spark, lake, tmp_path):
    (tmp_path / "export.json").write_text('{"Item": {"id": {"N": "7"}}}\nno item\n')
    run(lake, "ingest-collections", "--export", f"Archive={tmp_path}/export.json")
    run(lake, "crawl")
    assert values(spark.table(lake.bronze.table("archive")), "id") == [7]

    table(spark, schemas.CUSTOMERS, [customer(1)]).write.parquet(
        f"{tmp_path}/customers"
    )
    for name, orders in {"whole": [order(1), order(2)], "short": [order(1)]}.items():
        table(spark, schemas.ORDERS, orders).write.parquet(f"{tmp_path}/{name}")
    refresh_args = (
        "guarded-refresh",
        *AS_OF_ARGS,
        "--customers",
        f"{tmp_path}/customers",
        "--orders",
    )
    run(lake, *refresh_args, f"{tmp_path}/whole")
    with pytest.raises(SystemExit, match="refused as short: orders"):
        run(lake, *refresh_args, f"{tmp_path}/short")

    publish(
        table(spark, schemas.ORDERS, [order(3)]), lake.bronze, "orders", mode="append"
    )
    run(lake, "compact", "bronze", "orders")
    compacted_df = spark.table(lake.bronze.table("orders"))
    assert (len(compacted_df.inputFiles()), values(compacted_df, "order_id")) == (
        1,
        [1, 2, 3],
    )
