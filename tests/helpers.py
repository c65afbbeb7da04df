"""Helpers for building small test tables and comparing results."""

from collections import Counter
from contextlib import contextmanager, suppress
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from custlake import schemas

AS_OF = date(2025, 6, 30)


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def customer(customer_id=1, **details):
    """Build a raw customer row. All people and addresses in the tests are fictional."""
    defaults = (
        "Ada",
        "Vale",
        "ada@shop.example",
        "555 010 0000",
        "1 Elm St",
        "Lorn",
        "LO",
        12345,
        "usa",
    )
    return (
        customer_id,
        *{**dict(zip(schemas.CUSTOMER_DETAIL_COLUMNS, defaults)), **details}.values(),
    )


def order(order_id=1, customer_id=1, at="2025-06-01", amount="10.00", status="paid"):
    return (
        order_id,
        customer_id,
        parse_timestamp(at),
        status,
        amount and Decimal(amount),
    )


def revision(revision_id, customer_id, change_type, at, **details):
    return (
        revision_id,
        customer_id,
        change_type,
        parse_timestamp(at),
        *customer(**details)[1:],
    )


def parse_timestamp(text):
    return text and datetime.fromisoformat(text)


def make_arrow_table(schema, rows):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def table(spark, schema, rows):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def bag(rows, *columns):
    """Collect a DataFrame, or the given columns, into a multiset of row tuples."""
    return Counter(map(tuple, (rows.select(*columns) if columns else rows).collect()))


def values(rows, column):
    """Collect a column's values in ascending order, nulls last."""
    return sorted(
        (row[0] for row in rows.select(column).collect()),
        key=lambda value: (value is None, value),
    )


def to_local_path(path):
    return Path(urlparse(str(path)).path)


def file_states(folder):
    """Return the modification time of each file under a folder."""
    return {
        path: path.stat().st_mtime_ns
        for path in to_local_path(folder).rglob("*")
        if path.is_file()
    }


def list_data_files(folder):
    return [
        path for path in file_states(folder) if not path.name.startswith(("_", "."))
    ]


def collect_stage_metrics(spark, action):
    """Run ``action`` and return Spark's metrics for each stage that it starts."""
    context = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    context._jsc.sc().listenerBus().waitUntilEmpty()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    action()
    context._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids = set(tracker.getJobIdsForGroup()) - previous_job_ids
    status_store = context._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Once the status store is full, Spark evicts skipped stages first, however recent. They did no work.
    retained_stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    assert len(stage_ids) - len(retained_stages) <= sum(
        status_store.job(job_id).numSkippedStages() for job_id in job_ids
    )
    return retained_stages


def count_rows_read(spark, action):
    """Return the number of rows that Spark tasks read from files during ``action``."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def shuffled_rows_per_task(spark, action):
    """Return the highest per-stage average of shuffle records read per task during ``action``."""
    return max(
        stage.shuffleReadRecords() / stage.numTasks()
        for stage in collect_stage_metrics(spark, action)
    )


@contextmanager
def setting(spark, name, value):
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def max_task_row_share(rows):
    """Return the fraction of rows in the largest partition of the final stage."""
    with setting(
        rows.sparkSession, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        partition_sizes = values(
            rows.select(spark_partition_id().alias("task")).groupBy("task").count(),
            "count",
        )
    return max(partition_sizes) / sum(partition_sizes)


@contextmanager
def stopping(owner, name, when, error=SimulatedCrash):
    """Inject a crash into ``owner.name`` when its arguments satisfy ``when``, and expect the block to raise."""
    original = getattr(owner, name)

    def crash_on_match(*args, **kwargs):
        if when(*args):
            raise SimulatedCrash
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(error):
        patch.setattr(owner, name, crash_on_match)
        yield


def crash_at_each_statement():
    """Yield context managers that crash a job at each successive catalog change, until the job completes."""
    original_sql, crashed = SparkSession.sql, True

    @contextmanager
    def crash_at(crash_index):
        ddl_counter = count()

        def failing_sql(spark, statement, *args, **kwargs):
            nonlocal crashed
            if (
                statement.startswith(("ALTER", "DROP", "CREATE TABLE"))
                and next(ddl_counter) >= crash_index
            ):
                crashed = True
                raise SimulatedCrash
            return original_sql(spark, statement, *args, **kwargs)

        with pytest.MonkeyPatch.context() as patch, suppress(SimulatedCrash):
            patch.setattr(SparkSession, "sql", failing_sql)
            yield

    for crash_index in count():
        if not crashed:
            return
        crashed = False
        yield crash_at(crash_index)


def create_duckdb_connection(data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def assert_matches_sql(result, statement, data_dir):
    """Assert that schema and rows match a DuckDB query, with a tolerance for doubles. Excludes ``ingestion_date``."""
    actual, expected = (
        result.toArrow(),
        create_duckdb_connection(data_dir).sql(statement).to_arrow_table(),
    )
    if "ingestion_date" in actual.column_names:
        assert actual["ingestion_date"].null_count == 0
        actual = actual.drop_columns("ingestion_date")
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows

    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if field.type != pa.float64()
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        expected_values = expected[field.name].to_pylist()
        if field.type == pa.float64():
            expected_values = [
                None if value is None else pytest.approx(value, rel=1e-12)
                for value in expected_values
            ]
        assert actual[field.name].to_pylist() == expected_values, field.name
