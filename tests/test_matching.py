"""Tests for probabilistic account matching against brute-force pairwise comparison and synthetic duplicates."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import greatest, lit

from custlake import schemas
from custlake.identity import agreement, matching, queries
from custlake.identity.agreement import FIELD_BITS, AgreementPattern
from custlake.identity.linking import MAX_IDS_PER_VALUE, find_similar_accounts
from custlake.operators.tiles import tiled_join
from tests.helpers import bag, customer, max_task_row_share, table, values

CHANGE_PROBABILITIES = {
    "first_name": 0.1,
    "last_name": 0.1,
    "address": 0.3,
    "zip_code": 0.2,
    "email": 0.6,
    "phone": 0.4,
}
SECOND_ACCOUNT_ID_OFFSET = 10_000


def generate_accounts(num_people, cardinalities):
    """Return account fields by ID. One person in ten gets a second account, with fields resampled per CHANGE_PROBABILITIES."""
    rng = random.Random(8)

    def sample_value(field):
        number = rng.randrange(cardinalities[field]) + 1
        if field == "email" and number % 9 == 0:
            return "none@shop.example"
        formatted_values = {
            "zip_code": number,
            "email": f"{number}@shop.example",
            "phone": f"{number:010}",
        }
        return formatted_values.get(field, f"{number * 7919:x}")

    accounts = {
        n: {field: sample_value(field) for field in cardinalities}
        for n in range(num_people)
    }
    for n in range(num_people // 10):
        changed_fields = {
            field: sample_value(field)
            for field in cardinalities
            if rng.random() < CHANGE_PROBABILITIES[field]
        }
        accounts[SECOND_ACCOUNT_ID_OFFSET + n] = {**accounts[n], **changed_fields}
    return accounts


def compute_fingerprints(spark, accounts):
    rows = [customer(customer_id, **fields) for customer_id, fields in accounts.items()]
    return agreement.build_fingerprints(
        agreement.normalize_accounts(table(spark, schemas.CUSTOMERS, rows))
    )


@pytest.fixture(scope="module")
def crowded_accounts():
    """Return accounts with low-cardinality fields and many nulls, so that most agreement patterns occur."""
    rng = random.Random(9)
    accounts = generate_accounts(
        250, dict(zip(CHANGE_PROBABILITIES, (4, 9, 120, 3, 400, 300)))
    )
    return {
        customer_id: {
            field: value if rng.random() < 0.85 else None
            for field, value in fields.items()
        }
        for customer_id, fields in accounts.items()
    }


def compute_pairwise_patterns(accounts):
    """Yield (lower ID, higher ID, agreement pattern) for every pair of accounts."""
    value_counts = Counter(
        fields[name] for fields in accounts.values() for name in ("email", "phone")
    )
    comparable_fields = {
        customer_id: {
            name: value
            for name, value in fields.items()
            if value is not None and value_counts[value] <= MAX_IDS_PER_VALUE
        }
        for customer_id, fields in accounts.items()
    }
    for left_id, right_id in combinations(sorted(comparable_fields), 2):
        compared_fields = (
            comparable_fields[left_id].keys() & comparable_fields[right_id].keys()
        )
        agreeing_fields = [
            name
            for name in compared_fields
            if comparable_fields[left_id][name] == comparable_fields[right_id][name]
        ]
        yield left_id, right_id, AgreementPattern(
            sum(map(FIELD_BITS.get, agreeing_fields)),
            sum(map(FIELD_BITS.get, compared_fields)),
        )


def test_agreement_pattern_counts_match_brute_force(spark, crowded_accounts):
    expected = Counter(
        pattern for _, _, pattern in compute_pairwise_patterns(crowded_accounts)
    )
    assert (
        agreement.count_agreement_patterns(
            compute_fingerprints(spark, crowded_accounts)
        )
        == expected
    )


def test_best_match_has_highest_weight_of_all_pairs(
    spark, crowded_accounts, no_broadcasts
):
    weights = [
        matching.MatchWeight(name, 0.9, 0.1, 2.0 + i, -1.0, -8.0)
        for i, name in enumerate(FIELD_BITS)
    ]
    expected = {}
    for left_id, right_id, (agree_mask, compared_mask) in compute_pairwise_patterns(
        crowded_accounts
    ):
        compared_weights = [
            weight for weight in weights if compared_mask & FIELD_BITS[weight.detail]
        ]
        match_weight = -8 + sum(
            w.agree_weight if agree_mask & FIELD_BITS[w.detail] else w.differ_weight
            for w in compared_weights
        )
        if match_weight > expected.get(right_id, (None, -1))[1]:
            expected[right_id] = (left_id, match_weight)

    matches = matching.find_best_matches(
        compute_fingerprints(spark, crowded_accounts), weights
    ).collect()
    assert {
        row.customer_id: (row.matched_id, row.match_weight) for row in matches
    } == expected


def test_matching_uses_every_record_of_an_account(spark):
    updated_fields = {
        "address": "2 Oak Way",
        "zip_code": 7,
        "email": "new@shop.example",
        "phone": None,
    }
    customers_df = table(
        spark,
        schemas.CUSTOMERS,
        [
            customer(1),
            customer(1),
            customer(1, **updated_fields),
            customer(2, **updated_fields),
        ],
    )
    fingerprints = agreement.build_fingerprints(
        agreement.normalize_accounts(customers_df)
    )
    name_mask = FIELD_BITS["first_name"] | FIELD_BITS["last_name"]
    compared_mask = sum(FIELD_BITS.values()) - FIELD_BITS["phone"]
    assert agreement.count_agreement_patterns(fingerprints) == {
        AgreementPattern(name_mask, compared_mask): 1,
        AgreementPattern(compared_mask, compared_mask): 1,
    }
    weights = [
        matching.MatchWeight(name, 0.9, 0.1, 2.0, -1.0, -8.0) for name in FIELD_BITS
    ]
    [match] = matching.find_best_matches(fingerprints, weights).collect()
    assert (match.customer_id, match.matched_id, match.match_weight) == (2, 1, 2.0)


def test_pairs_for_skewed_name_are_distributed_across_tasks(spark):
    assert (
        find_similar_accounts(
            table(spark, schemas.CUSTOMERS, list(map(customer, range(2000))))
        ).count()
        == 1_999_000
    )
    skewed_names_df = spark.range(2003).select(
        "id", greatest("id", lit(1999)).alias("name")
    )
    pairs_df = tiled_join(
        skewed_names_df,
        skewed_names_df.filter("id <> 2002").withColumnRenamed("id", "other"),
        "name",
    )
    assert pairs_df.count() == 2000**2 + 2
    assert max_task_row_share(pairs_df) < 1 / 3


def test_matching_finds_duplicate_accounts_with_high_precision_and_recall(spark):
    fingerprints = compute_fingerprints(
        spark,
        generate_accounts(
            3_000, dict(zip(CHANGE_PROBABILITIES, (60, 300, 10**5, 400, 10**9, 10**9)))
        ),
    )
    weights = matching.fit_match_weights(
        agreement.count_agreement_patterns(fingerprints)
    )
    predicted_pairs = set(
        bag(
            matching.find_best_matches(fingerprints, weights),
            "matched_id",
            "customer_id",
        )
    )
    true_positives = predicted_pairs & {
        (n, SECOND_ACCOUNT_ID_OFFSET + n) for n in range(300)
    }
    assert (
        len(true_positives) >= 0.95 * len(predicted_pairs)
        and len(true_positives) >= 0.95 * 300
    )
    assert {weight.detail: 1 - weight.m for weight in weights} == pytest.approx(
        CHANGE_PROBABILITIES, abs=0.08
    )


@pytest.mark.parametrize("ids", [[], [1]])
def test_no_matches_with_fewer_than_two_accounts(spark, ids):
    fingerprints = compute_fingerprints(spark, dict.fromkeys(ids, {}))
    assert matching.find_best_matches(
        fingerprints,
        matching.fit_match_weights(agreement.count_agreement_patterns(fingerprints)),
    ).isEmpty()


def test_matching_handles_edge_case_data(spark, env, odd_data):
    matches = queries.learned_customer_matching(spark, odd_data, env).collect()
    assert matches and all(
        row.matched_id < row.customer_id and 0.5 <= row.match_probability <= 1
        for row in matches
    )
    weights_df = queries.customer_match_weights(spark, odd_data)
    assert values(
        weights_df.filter("agree_weight >= 0 AND differ_weight <= 0"), "detail"
    ) == sorted(FIELD_BITS)
    assert bag(spark.table(env.gold.table("match_weights"))) == bag(weights_df)
