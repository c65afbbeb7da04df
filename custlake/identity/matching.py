"""Unsupervised probabilistic record linkage: learn a match weight for each field and use it to match accounts.

This is the Fellegi-Sunter model: a field agrees with probability ``m`` between accounts of the same person and with
probability ``u`` between accounts of different people. Spark counts the agreement patterns over all account pairs, and
expectation maximisation (EM) fits both probabilities to those counts. No pairs are skipped in training or matching.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, when

from custlake.identity.agreement import (
    ALL_FIELD_MASKS,
    FIELD_BITS,
    MATCH_FIELDS,
    AgreementPattern,
    summarize_groups,
    has_all_bits,
    assign_agreement_groups,
)
from custlake.operators.ranking import first_per_key
from custlake.operators.skew import lookup_join

MAX_ITERATIONS = 500
TOLERANCE = 1e-9
WEIGHTS_SCHEMA = "detail string, m double, u double, agree_weight double, differ_weight double, prior_weight double"


class MatchWeight(NamedTuple):
    """A field's log2 match weights, with the prior log odds that two random accounts belong to the same person."""

    detail: str
    m: float
    u: float
    agree_weight: float
    differ_weight: float
    prior_weight: float


def fit_match_weights(
    pattern_counts: Mapping[AgreementPattern, int],
) -> list[MatchWeight]:
    """Fit the model to the output of :func:`custlake.identity.agreement.count_agreement_patterns`."""
    masks = np.array(list(pattern_counts), int).reshape(-1, 2)
    field_bits = np.array(list(FIELD_BITS.values()))
    agree = (masks[:, [0]] & field_bits) > 0
    compared = (masks[:, [1]] & field_bits) > 0
    differ = compared & ~agree
    pair_counts = np.array(list(pattern_counts.values()), float)

    # Initialize EM by treating a pair as a match if at least two fields agree and no more differ than agree.
    match_prob = (agree.sum(axis=1) >= np.maximum(differ.sum(axis=1), 2)).astype(float)
    for _ in range(MAX_ITERATIONS):
        matched = pair_counts * match_prob
        unmatched = pair_counts * (1 - match_prob)
        # One pseudocount per class avoids probabilities of 0 and 1. Clamp m >= u so agreement never penalizes a match.
        u = (unmatched @ agree + 0.5) / (unmatched @ compared + 1)
        m = np.maximum((matched @ agree + 0.9) / (matched @ compared + 1), u)
        agree_weight = np.log2(m / u)
        differ_weight = np.log2((1 - m) / (1 - u))
        prior_weight = np.log2((matched.sum() + 0.5) / (unmatched.sum() + 0.5))

        prev_match_prob = match_prob
        match_prob = 1 / (
            1 + 2 ** -(prior_weight + agree @ agree_weight + differ @ differ_weight)
        )
        if np.allclose(prev_match_prob, match_prob, rtol=TOLERANCE, atol=0):
            break
    field_params = np.column_stack([m, u, agree_weight, differ_weight]).tolist()
    return [
        MatchWeight(field, *params, float(prior_weight))
        for field, params in zip(MATCH_FIELDS, field_params)
    ]


def find_best_matches(
    fingerprints: DataFrame,
    weights: Sequence[MatchWeight],
    min_probability: float = 0.5,
) -> DataFrame:
    """Return each probable duplicate account with its best ``matched_id`` among the accounts with a lower id.

    An account pair is scored by its best pair of records. Candidates with the same agreeing fields and the same
    populated fields have the same weight, so only the lowest id in each subgroup of an agreement group needs scoring,
    regardless of group size. Ties go to the lowest id.
    """
    prior = weights[0].prior_weight
    min_weight = float(np.log2(min_probability / (1 - min_probability)))

    def can_match(mask: int) -> bool:
        return (
            prior
            + sum(
                weight.agree_weight
                for weight in weights
                if mask & FIELD_BITS[weight.detail]
            )
            >= min_weight
        )

    members = assign_agreement_groups(
        fingerprints, [mask for mask in ALL_FIELD_MASKS if mask and can_match(mask)]
    )
    candidates = (
        lookup_join(
            members, summarize_groups(members).select("group", "parts"), "group"
        )
        .withColumn("part", explode("parts"))
        .withColumn("matched_id", col("part.lowest_id"))
        .filter(col("matched_id") < col("customer_id"))
    )

    compared_mask = col("known").bitwiseAND(col("part.known"))
    agreement_cols, match_weight = {}, lit(prior)
    for weight in weights:
        bit = FIELD_BITS[weight.detail]
        agrees = agreement_cols[f"same_{weight.detail}"] = when(
            has_all_bits(compared_mask, bit), has_all_bits("agree", bit)
        )
        match_weight += (
            when(agrees, weight.agree_weight)
            .when(~agrees, weight.differ_weight)
            .otherwise(0)
        )

    scored = candidates.withColumn("match_weight", match_weight).filter(
        col("match_weight") >= min_weight
    )
    best_matches = first_per_key(
        scored, ["customer_id"], [desc("match_weight"), "matched_id", desc("agree")]
    )
    probability = 1 / (1 + F.pow(2.0, -col("match_weight")))
    return best_matches.withColumns(agreement_cols).select(
        "customer_id",
        "matched_id",
        *agreement_cols,
        "match_weight",
        probability.alias("match_probability"),
    )
