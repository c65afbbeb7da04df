"""Single-row table metrics (control totals) for reconciling a load against its source or a previous run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    length,
    lit,
    zeroifnull,
)

from custlake.config import Layer, quoted
from custlake.functions import money
from custlake.operators.stacking import union_by_name
from custlake.sinks.catalog import list_table_names


def with_labels(metrics: DataFrame, **labels: object) -> DataFrame:
    """Prepend literal label columns that identify the metric rows after a union."""
    return metrics.select(
        *[lit(value).alias(name) for name, value in labels.items()], "*"
    )


def compute_content_metrics(df: DataFrame) -> DataFrame:
    """Compute ``row_count``, ``distinct_rows``, ``null_values`` and ``text_length`` for any table."""
    columns = [quoted(name) for name in df.columns]
    nulls_per_row = sum(isnull(name).cast("long") for name in columns)
    string_lengths = [
        zeroifnull(length(quoted(name))).cast("long")
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    occurrences = col("_copies")
    return (
        df.groupBy(*columns)
        .agg(count("*").alias("_copies"))
        .agg(
            zeroifnull(F.sum(occurrences)).alias("row_count"),
            count("*").alias("distinct_rows"),
            zeroifnull(F.sum(occurrences * nulls_per_row)).alias("null_values"),
            zeroifnull(F.sum(occurrences * sum(string_lengths))).alias("text_length"),
        )
    )


def compute_business_metrics(df: DataFrame) -> DataFrame:
    """Return a silver or gold table's column names, row count, distinct customers, order count and total amount."""
    if "total_spend" in df.columns:
        order_count = col("total_orders")
        amount = col("total_spend")
    elif "total_amount" in df.columns:
        order_count = lit(1)
        amount = col("total_amount")
    else:
        order_count, amount = lit(0), lit(0)
    return df.agg(
        lit(",".join(df.columns)).alias("column_names"),
        count("*").alias("row_count"),
        count_distinct("customer_id").alias("customer_ids"),
        zeroifnull(F.sum(order_count)).alias("order_count"),
        money.total(amount).alias("total_amount"),
    )


def compute_layer_metrics(spark: SparkSession, layer: Layer) -> DataFrame:
    """Apply :func:`compute_business_metrics` to every catalog table in a silver or gold database."""
    table_names = list_table_names(spark, layer.database)
    return union_by_name(
        with_labels(
            compute_business_metrics(spark.table(layer.table(name))), table_name=name
        )
        for name in table_names
    )
