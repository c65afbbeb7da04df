"""Tests for configuration, declared schemas and temporary storage."""

from decimal import Decimal
from types import SimpleNamespace

import pytest

from custlake import Environment, Layer, schemas, workspace
from custlake.session import run_concurrently
from tests.helpers import (
    SimulatedCrash,
    bag,
    customer,
    to_local_path,
    parse_timestamp,
    table,
)


def test_environments_have_separate_databases_and_paths():
    assert Environment("qa", "s3a://lake/").silver == Layer(
        "customer_analytics_silver_qa", "s3a://lake/qa/silver"
    )
    with pytest.raises(ValueError, match="dev, qa, prod"):
        Environment("staging", "s3a://lake")


@pytest.mark.parametrize("name", ["", ".", "..", "../prod"])
def test_layer_folder_rejects_path_traversal(name):
    with pytest.raises(ValueError):
        Layer("bronze", "/lake").folder("tables", name)


def test_conform_reorders_and_casts_columns_and_nulls_invalid_values(spark):
    schema = "TOTAL_AMOUNT string, note string, status string, order_date date, customer_id int, Order_Id int"
    order_date = parse_timestamp("2025-01-02")
    raw_df = table(
        spark,
        schema,
        [("1.5", "x", "paid", order_date.date(), 2, 3), ("n/a", "x", None, None, 2, 4)],
    )
    conformed_df = schemas.conform_to_schema(raw_df, schemas.ORDERS, "orders")
    assert conformed_df.schema == schemas.ORDERS
    assert set(bag(conformed_df)) == {
        (3, 2, order_date, "paid", Decimal("1.50")),
        (4, 2, None, None, None),
    }


def test_conform_preserves_string_identifiers(spark):
    schema = ", ".join(f"{name} string" for name in schemas.CUSTOMERS.names)
    row = customer("c-17", zip_code="01234")
    assert list(
        bag(
            schemas.conform_to_schema(
                table(spark, schema, [row]), schemas.CUSTOMERS, "customers"
            )
        )
    ) == [row]


def test_conform_reports_missing_columns_and_incompatible_types(spark):
    with pytest.raises(
        schemas.SchemaError, match="shelf lacks the columns parent_id, category_name"
    ):
        schemas.conform_to_schema(
            table(spark, "category_id int", []), schemas.CATEGORIES, "shelf"
        )
    nested_df = table(
        spark, "category_id int, parent_id array<int>, category_name string", []
    )
    with pytest.raises(schemas.SchemaError, match="parent_id is array<int>"):
        schemas.conform_to_schema(nested_df, schemas.CATEGORIES, "shelf")


def test_materialize_writes_to_checkpoint_folder(spark):
    df = workspace.materialize(spark.range(5), "numbers")
    assert df.count() == 5
    assert all(
        to_local_path(path).is_relative_to(
            to_local_path(workspace.get_checkpoint_folder(spark))
        )
        for path in df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_folder(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )


def test_cleanup_deletes_only_folders_created_by_current_run(spark, tmp_path):
    with workspace.staged(spark.range(5), "numbers") as staged_df:
        files = staged_df.inputFiles()
    assert not any(to_local_path(path).exists() for path in files)
    with pytest.raises(ValueError, match="not made by this run"):
        workspace.discard(spark, str(tmp_path))
    assert tmp_path.exists()


def test_concurrent_jobs_preserve_result_order_and_propagate_errors(spark):
    def count_rows(num_rows):
        if num_rows < 0:
            raise SimulatedCrash
        return spark.range(num_rows).count()

    assert run_concurrently(spark, count_rows, [30_000, 1, 2]) == [30_000, 1, 2]
    with pytest.raises(SimulatedCrash):
        run_concurrently(spark, count_rows, [1, -1])
