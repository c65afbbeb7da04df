"""Entry points that run the analytics reports on a directory of extracts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from custlake.analytics import (
    buyers,
    countries,
    pauses,
    products,
    segment_history,
    sequences,
    sketches,
)
from custlake.analytics.segment_history import month_end_before
from custlake.config import Environment
from custlake.engagement.campaigns import parse_contacts
from custlake.plans import unique
from custlake.plans.queries import gold_customer_profile
from custlake.plans.silver import countable_orders, get_purchases
from custlake.sinks.tables import publish_and_read
from custlake.sources.extracts import AS_OF, Extracts
from custlake.workspace import materialize, create_scratch_environment


def segment_country_summary(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Summarize the published profiles by country and activity segment, with subtotals and a grand total."""
    return countries.summarize_segments(gold_customer_profile(spark, data_dir, as_of))


def monthly_country_revenue(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute monthly revenue per country, with year-to-date totals and year-over-year growth."""
    extracts = Extracts(spark, data_dir)
    orders = unique.get_latest_valid_orders(extracts.orders, extracts.customers, as_of)
    return countries.compute_monthly_revenue(
        orders, unique.get_most_complete_customer_records(extracts.customers)
    )


def top_customers_by_country(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each country's top ten customers by spend, with their share of its revenue."""
    extracts = Extracts(spark, data_dir)
    profiles = unique.build_deduplicated_profile(
        extracts.customers, extracts.orders, as_of
    )
    return countries.get_top_customers(
        materialize(
            profiles.select("country", *countries.TOP_CUSTOMER_COLUMNS), "profiles"
        )
    )


def rfm_scores(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    return buyers.compute_rfm_scores(
        get_purchases(Extracts(spark, data_dir).orders, as_of), as_of
    )


def revenue_concentration(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Rank all buyers by spend and assign ABC revenue classes."""
    return buyers.rank_buyers_by_spend(
        get_purchases(Extracts(spark, data_dir).orders, as_of)
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute retention and cumulative spend per customer for each monthly cohort of first-time buyers."""
    return buyers.compute_cohort_retention(
        get_purchases(Extracts(spark, data_dir).orders, as_of)
    )


def order_value_percentiles(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute exact order value percentiles and outlier counts per month."""
    return buyers.compute_monthly_percentiles(
        get_purchases(Extracts(spark, data_dir).orders, as_of)
    )


def customer_order_sequence(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Number each customer's purchases, with days since the previous purchase and running spend."""
    return sequences.build_purchase_sequence(Extracts(spark, data_dir).orders, as_of)


def double_submitted_orders(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find orders that are likely duplicate submissions."""
    return sequences.find_duplicate_submissions(Extracts(spark, data_dir).orders, as_of)


def daily_segment_counts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count the customers in each activity segment for every day of the last 36 calendar months."""
    orders = countable_orders(Extracts(spark, data_dir).orders, as_of)
    return segment_history.compute_daily_segment_sizes(
        orders, month_end_before(as_of, 36) + timedelta(1), as_of
    )


def segment_backfill(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    env: Environment | None = None,
) -> DataFrame:
    """Publish a year of month-end snapshots of every buyer's totals and segment."""
    env = env or create_scratch_environment(spark)
    purchases = get_purchases(Extracts(spark, data_dir).orders, as_of)
    gold = env.gold
    result = segment_history.backfill_snapshots(
        purchases, month_end_before(as_of, 11), as_of, gold, "segment_snapshots"
    )
    return spark.table(gold.table("segment_snapshots")).select(result.schema.names)


def segment_transitions(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count segment transitions between consecutive month ends over the last year."""
    orders = countable_orders(Extracts(spark, data_dir).orders, as_of)
    return segment_history.count_segment_transitions(
        orders, month_end_before(as_of, 11), as_of
    )


def repurchase_curves(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute time-to-repurchase survival curves for first-time, returning and regular buyers."""
    return pauses.compute_survival_curves(
        countable_orders(Extracts(spark, data_dir).orders, as_of), as_of
    )


def favourite_categories(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each customer's top three categories by spend."""
    extracts = Extracts(spark, data_dir)
    return products.get_top_categories(
        countable_orders(extracts.orders, as_of),
        extracts.order_lines,
        extracts.products,
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that are frequently ordered together, with confidence and lift."""
    return products.compute_product_affinity(Extracts(spark, data_dir).order_lines)


def category_tree_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up product sales to every ancestor in the category tree."""
    extracts = Extracts(spark, data_dir)
    return products.roll_up_category_revenue(
        extracts.order_lines, extracts.products, extracts.categories
    )


def approx_distinct_buyers(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    env: Environment | None = None,
) -> DataFrame:
    """Publish monthly HyperLogLog sketches and merge them to estimate distinct buyers over longer periods."""
    env = env or create_scratch_environment(spark)
    monthly = sketches.build_monthly_buyer_sketches(
        countable_orders(Extracts(spark, data_dir).orders, as_of)
    )
    return sketches.estimate_buyers_per_period(
        publish_and_read(monthly, env.gold, "buyer_sketches")
    )


def approx_spend_quantiles(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate lifetime spend quantiles for each activity segment."""
    return sketches.estimate_spend_quantiles(
        get_purchases(Extracts(spark, data_dir).orders, as_of), as_of
    )


def approx_heavy_customers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find heavy hitters: shared or automated accounts with a large share of all orders."""
    return sketches.find_heavy_hitters(
        countable_orders(Extracts(spark, data_dir).orders, as_of)
    )


def approx_campaign_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience overlap for each pair of campaigns."""
    return sketches.estimate_audience_overlap(
        parse_contacts(Extracts(spark, data_dir).campaign_docs)
    )
