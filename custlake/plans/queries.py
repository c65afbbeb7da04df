"""Entry points that run the batch jobs on a folder of extracts.

Queries that write tables use their own scratch environment, unless one is provided, and return results read back
from those tables.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)

from custlake import schemas
from custlake.config import RELATIONAL_FOLDER, Environment
from custlake.functions import money
from custlake.operators.stacking import create_metadata_df, union_by_name
from custlake.plans import gold, sampling, silver, unique
from custlake.plans.crawl import crawl
from custlake.plans.refresh import refresh
from custlake.quality.figures import (
    compute_content_metrics,
    with_labels,
    compute_layer_metrics,
)
from custlake.session import run_concurrently
from custlake.sinks.files import WRITE_OPTIONS, write_files
from custlake.sinks.tables import publish, publish_and_read
from custlake.sources import exports
from custlake.sources.extracts import AS_OF, LANDING_LOCATIONS, PRIOR_AS_OF, Extracts
from custlake.workspace import create_scratch_environment


def crawl_landing_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw extracts to the landing zone, crawl it, and list the columns of the bronze tables."""
    extracts = Extracts(spark, data_dir)
    bronze = create_scratch_environment(spark).bronze
    run_concurrently(
        spark,
        lambda name: write_files(
            extracts.read(name), bronze.folder(*LANDING_LOCATIONS[name])
        ),
        LANDING_LOCATIONS,
    )
    folders = sorted(
        {bronze.folder(*location[:2]) for location in LANDING_LOCATIONS.values()}
    )

    def describe_columns(name: str) -> DataFrame:
        df = spark.table(bronze.table(name))
        columns = [
            struct(
                lit(column).alias("column_name"),
                lit(position).alias("column_no"),
                lit(dtype).alias("data_type"),
            )
            for position, (column, dtype) in enumerate(df.dtypes, start=1)
        ]
        row_count_df = df.agg(count("*").alias("row_count"))
        return with_labels(
            row_count_df.select(inline(array(*columns)), "row_count"), table_name=name
        )

    return union_by_name(
        describe_columns(table.name) for table in crawl(spark, folders, bronze)
    )


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, standardise, deduplicate and publish the customers."""
    customers = silver.standardise_customers(Extracts(spark, data_dir).customers)
    return publish_and_read(
        customers, create_scratch_environment(spark).silver, "customers"
    )


def silver_customers_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver customers under the strict email policy, which requires a single @ and a literal dot."""
    return silver.standardise_customers(
        Extracts(spark, data_dir).customers, email_policy="strict"
    )


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with non-null order and customer ids and a trimmed status, before business validation."""
    return silver.filter_orders_with_keys(Extracts(spark, data_dir).orders)


def silver_orders(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Publish the orders with non-null ids, a positive amount, no future date and an accepted customer."""
    extracts = Extracts(spark, data_dir)
    orders = silver.validate_orders(
        extracts.orders, silver.standardise_customers(extracts.customers), as_of
    )
    return publish_and_read(orders, create_scratch_environment(spark).silver, "orders")


def gold_order_fact(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish the silver orders enriched with the customer's surrogate key, name, email and country."""
    extracts = Extracts(spark, data_dir)
    fact = gold.build_order_fact_from_bronze(
        extracts.orders, silver.standardise_customers(extracts.customers), as_of
    )
    return publish_and_read(fact, create_scratch_environment(spark).gold, "order_fact")


def gold_customer_profile(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish each customer's contact details, spend, recency and activity segment."""
    extracts = Extracts(spark, data_dir)
    env = create_scratch_environment(spark)
    customers = publish_and_read(
        silver.standardise_customers(extracts.customers), env.silver, "customers"
    )
    totals = gold.aggregate_order_totals(
        silver.countable_orders(extracts.orders, as_of)
    )
    return publish_and_read(
        gold.build_profile_from_totals(totals, customers, as_of),
        env.gold,
        "customer_profile",
    )


def silver_job(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Run the silver job and return metrics for the published tables."""
    env = create_scratch_environment(spark)
    Extracts(spark, data_dir).register(
        env.bronze, customers="raw_customers", orders="raw_orders"
    )
    silver.run_silver(spark, env.silver_job(as_of))
    return compute_layer_metrics(spark, env.silver).drop("order_count")


def gold_job(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Run the silver job, then the gold job, and return metrics for the gold tables."""
    env = create_scratch_environment(spark)
    Extracts(spark, data_dir).register(
        env.bronze, customers="raw_customers", orders="raw_orders"
    )
    silver.run_silver(spark, env.silver_job(as_of))
    gold.run_gold(spark, env.gold_job(as_of))
    return compute_layer_metrics(spark, env.gold)


def full_refresh(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Fully refresh an environment from its sources and aggregate the published profiles by segment."""
    extracts = Extracts(spark, data_dir)
    env = create_scratch_environment(spark, "qa")
    refresh(spark, env, extracts, extracts.collections(), as_of)
    return (
        spark.table(env.gold.table("customer_profile"))
        .groupBy("customer_segment")
        .agg(
            count("*").alias("profiles"),
            count_distinct("customer_id").alias("customer_ids"),
            count_if(col("total_orders") == 0).alias("without_orders"),
            F.sum("total_orders").alias("total_orders"),
            money.total("total_spend").alias("total_spend"),
        )
    )


def publish_formats_and_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each file format, overwrite a table twice and then append to it, collecting metrics after every write."""
    extracts = Extracts(spark, data_dir)
    bronze = create_scratch_environment(spark).bronze
    writes = [
        (extracts.prior_customers, "overwrite"),
        (extracts.customers, "overwrite"),
        (extracts.prior_customers, "append"),
    ]

    def write_and_collect_metrics(file_format: str) -> list[tuple]:
        name, metrics = f"customers_{file_format}", []
        for write_no, (df, mode) in enumerate(writes, start=1):
            publish(df, bronze, name, file_format=file_format, mode=mode)
            metrics.append(
                (
                    file_format,
                    write_no,
                    *compute_content_metrics(spark.table(bronze.table(name))).first(),
                )
            )
        return metrics

    metrics_schema = (
        "row_count bigint, distinct_rows bigint, null_values bigint, text_length bigint"
    )
    metric_rows = [
        row
        for metrics in run_concurrently(spark, write_and_collect_metrics, WRITE_OPTIONS)
        for row in metrics
    ]
    return create_metadata_df(
        spark, metric_rows, f"file_format string, write_no int, {metrics_schema}"
    )


def republish_order_months(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    prior_as_of: date = PRIOR_AS_OF,
) -> DataFrame:
    """Publish the prior silver orders by month, then overwrite the partitions from the month of ``prior_as_of`` on."""
    extracts = Extracts(spark, data_dir)
    layer = create_scratch_environment(spark).silver
    prior_orders = silver.validate_orders(
        extracts.orders,
        silver.standardise_customers(extracts.prior_customers),
        prior_as_of,
    )
    current_orders = silver.validate_orders(
        extracts.orders, silver.standardise_customers(extracts.customers), as_of
    )
    silver.publish_order_months(prior_orders, layer, "monthly_orders")
    silver.publish_order_months(
        current_orders, layer, "monthly_orders", since=prior_as_of
    )
    return (
        spark.table(layer.table("monthly_orders"))
        .groupBy("order_month")
        .agg(
            count("*").alias("row_count"),
            count_distinct("customer_id").alias("customer_ids"),
            money.total("total_amount").alias("total_amount"),
        )
    )


def qa_environment_sample(
    spark: SparkSession, data_dir: str, env: Environment | None = None
) -> DataFrame:
    """Publish a deterministic customer sample with all its orders and lines, and return row counts per customer."""
    env = env or create_scratch_environment(spark, "qa")
    extracts = Extracts(spark, data_dir)
    return sampling.count_rows_per_customer(
        *sampling.publish_sample(
            extracts.customers, extracts.orders, extracts.order_lines, env
        )
    )


def unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most complete silver record for each customer id."""
    return unique.get_most_complete_customer_records(
        Extracts(spark, data_dir).customers
    )


def unique_orders(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return one valid row per order id, without join fan-out from multiple customer records."""
    extracts = Extracts(spark, data_dir)
    return unique.get_latest_valid_orders(extracts.orders, extracts.customers, as_of)


def unique_customer_profile(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the customer profile with one row per customer id and every order counted once."""
    extracts = Extracts(spark, data_dir)
    return unique.build_deduplicated_profile(extracts.customers, extracts.orders, as_of)
