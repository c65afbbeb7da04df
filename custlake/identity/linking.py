"""Rule-based record linkage on shared contact details or fuzzy name matches within a zip code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    posexplode,
    size,
    sort_array,
    trim,
    when,
    zeroifnull,
)

from custlake.functions.text import extract_digits, normalize_text, full_name
from custlake.operators.graphs import connected_components
from custlake.operators.ranking import top_n_per_key
from custlake.operators.similarity import find_similar_text_pairs
from custlake.operators.skew import lookup_join
from custlake.operators.tiles import tiled_join
from custlake.workspace import materialize

MIN_PHONE_DIGITS = 7
# Values shared by more accounts than this are treated as placeholders, which do not identify a person.
MAX_IDS_PER_VALUE = 20


def normalize_email() -> Column:
    return when(col("email").contains("@"), normalize_text("email"))


def normalize_phone() -> Column:
    digits = extract_digits("phone")
    return when(length(digits) >= MIN_PHONE_DIGITS, digits)


def group_ids_by_shared_value(df: DataFrame, match_columns: list[Column]) -> DataFrame:
    """Collect the sorted customer ``ids`` for each shared value, excluding placeholders.

    ``MAX_IDS_PER_VALUE + 1`` ids are enough to detect a placeholder, so no more are shuffled or collected per value.
    """
    customer_values = (
        df.select(
            "customer_id", posexplode(array(*match_columns)).alias("kind", "value")
        )
        .dropna()
        .distinct()
    )
    return (
        top_n_per_key(
            customer_values,
            ["kind", "value"],
            ["customer_id"],
            MAX_IDS_PER_VALUE + 1,
            "place",
        )
        .groupBy("kind", "value")
        .agg(sort_array(collect_list("customer_id")).alias("ids"))
        .filter(size("ids").between(2, MAX_IDS_PER_VALUE))
    )


def resolve_identities(raw_customers: DataFrame) -> DataFrame:
    """Assign each id a ``person_id`` and ``person_size``. Ids linked transitively by email or phone are one person."""
    groups = group_ids_by_shared_value(
        raw_customers, [normalize_email(), normalize_phone()]
    )
    components = connected_components(
        groups.select(get("ids", 0).alias("lowest"), explode("ids").alias("id"))
    )
    customer_ids = raw_customers.select("customer_id").dropna().distinct()
    members = customer_ids.join(
        components.toDF("customer_id", "root"), "customer_id", "left"
    ).select("customer_id", coalesce("root", "customer_id").alias("person_id"))
    linked_person_ids = components.select(col("root").alias("person_id"))
    members_with_counts = lookup_join(
        members,
        linked_person_ids.groupBy("person_id").count(),
        "person_id",
        "left",
        keys_like=linked_person_ids,
    )
    return members_with_counts.select(
        "customer_id", "person_id", (zeroifnull("count") + 1).alias("person_size")
    )


def find_similar_accounts(raw_customers: DataFrame) -> DataFrame:
    """Find all pairs of ids with the same zip code and names within an edit distance (``edits``) of two.

    Distinct names are matched first, and only the matches are joined back to their accounts.
    """
    eligible_customers = raw_customers.filter(
        (col("zip_code") > 0) & (trim("first_name") != "") & (trim("last_name") != "")
    )
    accounts = (
        eligible_customers.select(
            "customer_id", "zip_code", lower(full_name()).alias("name")
        )
        .dropna()
        .distinct()
    )
    accounts = materialize(accounts, "named-accounts")

    def build_join_key(name_col: str) -> Column:
        return concat_ws(" ", "zip_code", name_col)

    keyed_accounts = accounts.select(
        build_join_key("name").alias("label"), "customer_id"
    )
    fuzzy_matches = find_similar_text_pairs(accounts, "zip_code", "name").select(
        build_join_key("text_a"), build_join_key("text_b"), "edits"
    )
    exact_matches = (
        keyed_accounts.groupBy("label")
        .count()
        .filter(col("count") > 1)
        .select("label", "label", lit(0))
    )
    name_matches = fuzzy_matches.union(exact_matches).toDF(
        "label", "other_label", "edits"
    )
    matched_accounts = materialize(
        lookup_join(keyed_accounts, name_matches, "label"), "matched-accounts"
    )
    pairs = tiled_join(
        matched_accounts, keyed_accounts.toDF("other_label", "other_id"), "other_label"
    )
    return (
        pairs.filter(col("customer_id") != col("other_id"))
        .groupBy(
            least("customer_id", "other_id").alias("customer_a"),
            greatest("customer_id", "other_id").alias("customer_b"),
        )
        .agg(F.min("edits").alias("edits"))
    )
