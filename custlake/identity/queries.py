"""Identity resolution queries over a directory of extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from custlake.config import Environment
from custlake.identity import agreement, linking, matching
from custlake.identity.profile import build_person_profiles
from custlake.operators.stacking import create_metadata_df
from custlake.plans.silver import get_purchases
from custlake.sinks.tables import publish, publish_and_read
from custlake.sources.extracts import AS_OF, Extracts
from custlake.workspace import create_scratch_environment


def identity_clusters(
    spark: SparkSession, data_dir: str, env: Environment | None = None
) -> DataFrame:
    """Publish the mapping from customer id to person, linking accounts by shared emails and phone numbers."""
    env = env or create_scratch_environment(spark)
    return publish_and_read(
        linking.resolve_identities(Extracts(spark, data_dir).customers),
        env.gold,
        "persons",
    )


def person_profile(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    env: Environment | None = None,
) -> DataFrame:
    """Publish each person's spend, recency and segment across all their accounts."""
    env = env or create_scratch_environment(spark)
    extracts = Extracts(spark, data_dir)
    profiles = build_person_profiles(
        linking.resolve_identities(extracts.customers),
        get_purchases(extracts.orders, as_of),
        as_of,
    )
    return publish_and_read(profiles, env.gold, "person_profile")


def similar_customer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs that probably belong to the same person, allowing for typos in the name."""
    return linking.find_similar_accounts(Extracts(spark, data_dir).customers)


def customer_match_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match weights for each field, fitted on all account pairs."""
    weights = matching.fit_match_weights(
        agreement.count_agreement_patterns(_load_fingerprints(spark, data_dir))
    )
    return create_metadata_df(spark, weights, matching.WEIGHTS_SCHEMA)


def learned_customer_matching(
    spark: SparkSession, data_dir: str, env: Environment | None = None
) -> DataFrame:
    """Fit and publish the per-field match weights, then return the best match for each probable duplicate account."""
    env = env or create_scratch_environment(spark)
    fingerprints = _load_fingerprints(spark, data_dir)
    weights = matching.fit_match_weights(
        agreement.count_agreement_patterns(fingerprints)
    )
    publish(
        create_metadata_df(spark, weights, matching.WEIGHTS_SCHEMA),
        env.gold,
        "match_weights",
    )
    return matching.find_best_matches(fingerprints, weights)


def _load_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    return agreement.build_fingerprints(
        agreement.normalize_accounts(Extracts(spark, data_dir).customers)
    )
