"""Compute exact field agreement pattern counts over all account pairs without generating the pairs.

Grouping by a subset of fields puts accounts that agree on those fields in one group, and a group of n contains
n(n-1)/2 pairs. Grouping by every subset counts the pairs that agree on at least those fields; inclusion-exclusion
then gives the pairs that agree on exactly those fields. Field subsets are represented as bitmasks.

All records of an account are included, but pairs of records from the same account are not counted.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    inline,
    isnotnull,
    lit,
    nullif,
    regexp_replace,
    struct,
    to_json,
    when,
    xxhash64,
)

from custlake.functions.text import normalize_text, null_if_empty
from custlake.identity.linking import (
    MAX_IDS_PER_VALUE,
    normalize_email,
    normalize_phone,
)
from custlake.operators.skew import lookup_join
from custlake.operators.stacking import union_by_name
from custlake.workspace import materialize, staged

MATCH_FIELDS = ("first_name", "last_name", "address", "zip_code", "email", "phone")
FIELD_BITS = {name: 1 << position for position, name in enumerate(MATCH_FIELDS)}
ALL_FIELD_MASKS = list(range(1 << len(MATCH_FIELDS)))
CONTACT_BITS = FIELD_BITS["email"] | FIELD_BITS["phone"]


class AgreementPattern(NamedTuple):
    """Bitmasks of the fields that match (``agree``) and the fields present in both accounts (``compared``)."""

    agree: int
    compared: int


def has_all_bits(mask: Column | str, bits: Column | int) -> Column:
    """Check whether all of ``bits`` are set in ``mask``."""
    return (col(mask) if isinstance(mask, str) else mask).bitwiseAND(bits) == bits


def normalize_accounts(raw_customers: DataFrame) -> DataFrame:
    """Return the distinct records per customer id, with match fields normalized and unusable values set to null."""

    def normalize_field(name: str) -> Column:
        return null_if_empty(
            normalize_text(regexp_replace(name, r"[\s ]+", " "))
        ).alias(name)

    records = raw_customers.filter(isnotnull("customer_id")).select(
        "customer_id",
        normalize_field("first_name"),
        normalize_field("last_name"),
        normalize_field("address"),
        nullif(col("zip_code").cast("string"), lit("0")).alias("zip_code"),
        normalize_email().alias("email"),
        normalize_phone().alias("phone"),
    )
    return records.distinct()


def build_fingerprints(accounts: DataFrame) -> DataFrame:
    """Hash each record's fields and add bitmasks of those present (``known``) and ``shared`` with another account.

    Placeholder emails and phones are treated as missing. The result is materialized because it is read several times.
    """
    field_hashes = [
        struct(
            lit(bit).alias("bit"),
            when(isnotnull(name), xxhash64(lit(bit), name)).alias("value"),
        )
        for name, bit in FIELD_BITS.items()
    ]
    bit = col("bit")
    account_count = col("holders")
    record_hash = xxhash64(to_json(struct(*MATCH_FIELDS))).alias("record")
    is_placeholder = has_all_bits(lit(CONTACT_BITS), bit) & (
        account_count > MAX_IDS_PER_VALUE
    )
    with staged(
        accounts.select(
            "customer_id", record_hash, inline(array(*field_hashes))
        ).dropna(),
        "details",
    ) as field_values:
        value_counts = field_values.groupBy("value").agg(
            count_distinct("customer_id").alias("holders")
        )
        fingerprints = (
            lookup_join(field_values, value_counts, "value")
            .filter(~is_placeholder)
            .groupBy("customer_id", "record")
            .agg(
                *[
                    F.max(when(bit == field_bit, col("value"))).alias(name)
                    for name, field_bit in FIELD_BITS.items()
                ],
                bit_or(bit).alias("known"),
                bit_or(when(account_count > 1, bit).otherwise(0)).alias("shared"),
            )
        )
        return materialize(fingerprints, "fingerprints")


def assign_agreement_groups(
    fingerprints: DataFrame, field_masks: list[int]
) -> DataFrame:
    """Explode each record into one row per ``agree`` mask covered by its shared fields, with a hashed ``group`` key."""
    return (
        fingerprints.withColumn("agree", explode(lit(field_masks).cast("array<int>")))
        .filter(has_all_bits("shared", col("agree")))
        .select(
            "customer_id",
            "known",
            "agree",
            xxhash64(
                *[
                    when(has_all_bits("agree", bit), col(name))
                    for name, bit in FIELD_BITS.items()
                ]
            ).alias("group"),
        )
    )


def summarize_groups(members: DataFrame) -> DataFrame:
    """Summarize groups of two or more records. ``parts`` has one entry per ``known`` mask, so at most 64."""
    return (
        members.groupBy("group", "agree", "known")
        .agg(count("*").alias("size"), F.min("customer_id").alias("lowest_id"))
        .groupBy("group", "agree")
        .agg(
            F.sum("size").alias("size"),
            collect_list(struct("known", "size", "lowest_id")).alias("parts"),
        )
        .filter(col("size") > 1)
    )


def count_agreement_patterns(fingerprints: DataFrame) -> dict[AgreementPattern, int]:
    """Count cross-account record pairs for each observed agreement pattern. There are at most 3 ** 6 patterns."""
    multi_record_accounts = (
        fingerprints.groupBy("customer_id").count().filter(col("count") > 1)
    )
    multi_record_members = assign_agreement_groups(
        lookup_join(fingerprints, multi_record_accounts, "customer_id", "left_semi"),
        ALL_FIELD_MASKS,
    )
    members_by_sign = {
        1: assign_agreement_groups(fingerprints, ALL_FIELD_MASKS),
        -1: multi_record_members.withColumn("group", xxhash64("group", "customer_id")),
    }
    left, right = col("one"), col("other")
    pairs_per_record = right.size - (left.known == right.known).cast("int")
    inclusive_counts = (
        union_by_name(
            summarize_groups(members).withColumn("sign", lit(sign))
            for sign, members in members_by_sign.items()
        )
        .withColumn("one", explode("parts"))
        .withColumn("other", explode("parts"))
        .groupBy("agree", left.known.bitwiseAND(right.known))
        .agg(F.sum((col("sign") * left.size).cast("decimal(18,0)") * pairs_per_record))
    )
    # Halve the totals because each pair was counted as both (a, b) and (b, a).
    counts = {
        AgreementPattern(agree, compared): int(ordered_pair_count) // 2
        for agree, compared, ordered_pair_count in inclusive_counts.collect()
    }
    for bit in FIELD_BITS.values():
        for pattern in [pattern for pattern in counts if not pattern.agree & bit]:
            counts[pattern] -= counts.get(
                AgreementPattern(pattern.agree | bit, pattern.compared), 0
            )
    return {
        pattern: pair_count
        for pattern, pair_count in sorted(counts.items())
        if pair_count
    }
