"""Build the customer profile from the merged tables, for deployments where a full refresh is too expensive."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from custlake.changes.customer_merge import get_customer_table
from custlake.changes.order_merge import get_totals_as_of_date, get_totals_table
from custlake.config import Environment
from custlake.plans import gold, silver
from custlake.sinks.files import WriteResult
from custlake.sinks.release import Release


def publish_merged_profile(
    spark: SparkSession, env: Environment, name: str = "merged_profile"
) -> WriteResult:
    """Publish the profile that the gold job would produce from the merged tables, at the totals' as-of date.

    Reads the pre-aggregated totals instead of the orders, so cost scales only with the number of customers. Recency
    is recomputed on every run because it changes even for customers with no updates.
    """
    active_customers = (
        get_customer_table(spark, env.silver).read().filter(~col("is_deleted"))
    )
    totals_table = get_totals_table(spark, env.gold)
    release = Release(spark, env.gold, atomic=True)
    release.write(
        name,
        gold.build_profile_from_totals(
            totals_table.read(),
            silver.with_audit_columns(active_customers),
            get_totals_as_of_date(totals_table),
        ),
    )
    return release.commit()[name]
