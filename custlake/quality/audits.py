"""Data quality audits of the raw ingested tables, covering both valid and invalid rows."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    get,
    isnotnull,
    length,
    lit,
    median,
    pmod,
    posexplode,
    sequence,
    trim,
    when,
    zeroifnull,
)

from custlake.config import quoted
from custlake.functions.dates import day_of, midnight
from custlake.functions.text import country_code, normalize_text, lookup_country_code
from custlake.operators.naming import make_unique_column_name
from custlake.operators.sizing import estimate_grouping_tasks
from custlake.operators.skew import lookup_join, compute_row_salt
from custlake.operators.stacking import (
    build_date_spine,
    create_metadata_df,
    union_by_name,
)

BASELINE_DAYS = 28
ANOMALY_FACTOR = 2


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column: null, exact distinct and top value counts, plus blanks, padding and length for strings."""
    column_names = df.columns
    value_counts = _value_counts(df)
    # Zero-count placeholders give every column an output row, even when the table is empty.
    placeholders = create_metadata_df(
        df.sparkSession,
        [(i, 0) for i in range(len(column_names))],
        "position int, rows bigint",
    )

    value, row_count = col("value"), col("rows")
    is_string = get(lit([dtype == "string" for _, dtype in df.dtypes]), "position")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, row_count).otherwise(0))

    return (
        union_by_name([value_counts, placeholders])
        .groupBy("position")
        .agg(
            get(lit(column_names), "position").alias("column_name"),
            F.sum(row_count).alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            count(value).alias("distinct_count"),
            F.max(when(value.isNotNull(), row_count).otherwise(0)).alias("top_count"),
            when(is_string, count_rows_where(trim(value) == "")).alias("blank_count"),
            when(is_string, count_rows_where(trim(value) != value)).alias(
                "padded_count"
            ),
            when(is_string, zeroifnull(F.max(length(value)))).alias("max_length"),
        )
        .drop("position")
    )


def _value_counts(df: DataFrame) -> DataFrame:
    """Count the ``rows`` for each column ``position`` and ``value``, with values cast to string.

    The table is scanned once and salted into partitions small enough for one task to hold all their values. Counts
    are computed per partition and then merged by value, so a dominant value does not cause skew.
    """
    num_partitions = estimate_grouping_tasks(df)
    salt_column = make_unique_column_name(df, "_piece")
    string_values = array(*[col(quoted(name)).cast("string") for name in df.columns])
    return (
        df.withColumn(salt_column, pmod(compute_row_salt(df), lit(num_partitions)))
        .repartitionById(num_partitions, salt_column)
        .select(salt_column, posexplode(string_values))
        .withColumnsRenamed({"pos": "position", "col": "value"})
        .groupBy(salt_column, "position", "value")
        .count()
        .drop(salt_column)
        .repartition(num_partitions, "position", "value")
        .groupBy("position", "value")
        .agg(F.sum("count").alias("rows"))
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate key values and the columns in which their rows differ, using null-safe comparison.

    Duplicates are detected from the key column alone, so only rows with a duplicate key are compared.
    """
    duplicate_keys = df.groupBy(key).count().filter(col("count") > 1).select(key)
    duplicate_rows = lookup_join(df, duplicate_keys, key, "left_semi")
    variants = duplicate_rows.groupBy(*map(quoted, df.columns)).agg(
        count("*").alias("_copies")
    )

    def has_conflicting_values(name: str) -> Column:
        return (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)

    differing_columns = [
        when(has_conflicting_values(quoted(name)), name)
        for name in df.columns
        if name != key
    ]
    return variants.groupBy(col(key).alias("key_value")).agg(
        F.sum("_copies").alias("row_count"),
        count("*").alias("distinct_rows"),
        concat_ws(",", *differing_columns).alias("differing_columns"),
    )


def audit_country_spellings(raw_customers: DataFrame) -> DataFrame:
    """Report each country spelling's standardised code, whether it is in the synonym list, and its frequency."""
    return (
        raw_customers.groupBy(normalize_text("country").alias("spelling"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("customer_id").alias("customer_ids"),
        )
        .select(
            "spelling",
            country_code("spelling").alias("country_code"),
            lookup_country_code("spelling").isNotNull().alias("mapped"),
            "row_count",
            "customer_ids",
        )
    )


def find_orphan_customer_ids(
    customers: DataFrame,
    prior_customers: DataFrame,
    child_tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Return customer ids referenced by ``child_tables`` but missing from the extract, with a row count per table."""
    tables = [customers, prior_customers, *child_tables.values()]
    references = union_by_name(
        df.select("customer_id", lit(i).alias("table_no"))
        for i, df in enumerate(tables)
    )
    extract_count, prior_count, *child_counts = [
        count_if(col("table_no") == i) for i in range(len(tables))
    ]
    return (
        references.filter(isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            *[
                row_count.alias(name)
                for name, row_count in zip(child_tables, child_counts)
            ],
            (prior_count > 0).alias("in_prior_extract"),
            ((extract_count == 0) & (sum(child_counts) > 0)).alias("is_orphan"),
        )
        .filter("is_orphan")
        .drop("is_orphan")
    )


def detect_volume_anomalies(
    raw_orders: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Flag spikes and gaps by comparing each day's raw order count with the median of the previous four weeks."""
    baseline_start = first_day - timedelta(BASELINE_DAYS)
    order_date = col("order_date")
    orders_in_period = raw_orders.filter(
        (order_date >= midnight(baseline_start))
        & (order_date < midnight(last_day + timedelta(1)))
    )
    date_spine = build_date_spine(
        raw_orders.sparkSession, baseline_start, last_day, "day"
    )
    daily_counts = (
        union_by_name(
            [
                orders_in_period.select(day_of(order_date).alias("day"), order_date),
                date_spine,
            ]
        )
        .groupBy("day")
        .agg(count(order_date).alias("rows"))
    )

    # Explode each daily count into a row for its own day and for every later day whose baseline includes it.
    exploded_counts = daily_counts.withColumn(
        "days_ago", explode(sequence(lit(0), lit(BASELINE_DAYS)))
    )
    is_same_day = col("days_ago") == 0
    daily_count = col("rows")
    counts_with_baseline = (
        exploded_counts.groupBy(date_add("day", "days_ago").alias("order_day"))
        .agg(
            F.max(when(is_same_day, daily_count)).alias("row_count"),
            median(when(~is_same_day, daily_count)).alias("usual_count"),
        )
        .filter(col("order_day").between(first_day, last_day))
    )
    row_count = col("row_count")
    baseline = col("usual_count")
    verdict = when(row_count > baseline * ANOMALY_FACTOR, "spike").when(
        row_count * ANOMALY_FACTOR < baseline, "gap"
    )
    return counts_with_baseline.withColumn("verdict", verdict.otherwise("normal"))
