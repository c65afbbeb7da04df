"""I-Match fingerprints, implemented using only built-in Spark functions.

Each document is reduced to its distinct terms with mid-range inverse document frequency (IDF): common terms are
uninformative, and rare ones are often typos or serial numbers. A signature is a hash of those terms in sorted order.
Changing one term changes the signature, so additional signatures are computed over random subsets of the lexicon, some
of which exclude the changed term (Kolcz, Chowdhury and Alspector, "Improved Robustness of Signature-Based Near-Replica
Detection via Lexicon Randomization").

A large duplicate cluster counts as one document when identifying common terms; otherwise its members would retain only
the terms in which they differ. Documents with too few lexicon terms also use the secondary lexicon: the terms outside
the IDF band.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    first,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from custlake.llm.tasks import store
from custlake.operators.skew import lookup_join
from custlake.sinks.files import WriteResult

# Keep terms with a document frequency between 1 in 20 and 1 in 2,000.
IDF_BAND = (math.log(20), math.log(2000))
# Each subset samples 1 in N terms. The first is the full lexicon; sparser subsets tolerate more edits.
LEXICON_SUBSETS = (1, *[2] * 3, *[8] * 4, *[32] * 8, *[128] * 16)
# With fewer terms, the signatures of unrelated documents would collide.
MIN_TERMS = 5
# Terms are 8-byte hashes, so this bounds the broadcast size. Larger lexicons use a salted shuffle join.
BROADCAST_TERMS = 1_000_000
# A sketch holds the bottom-k hashes of a text's term bigrams. A text belongs to a duplicate cluster if at least half
# of these each appear in more than MASS_SHARE of all sketches, so at most 800 hashes identify all clusters.
SKETCH_SIZE, MASS_SHARE = 8, 0.01


class Lexicon(NamedTuple):
    """The selected term hashes, in a ``term`` column, and their count."""

    terms: DataFrame
    size: int


def build_lexicon(docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND) -> Lexicon:
    """Select the terms whose IDF, ln(rows / rows with the term), is within ``idf_band``, inclusive.

    Null texts and duplicate rows are counted. However, a large cluster of exact or near duplicates counts as one row
    when checking whether a term is too common.
    """
    texts = docs.select(_extract_terms().alias("terms")).withColumn(
        "sketch", _build_sketch(col("terms"))
    )
    sketches = store(texts.select("sketch"), "sketches")
    cluster_key = _duplicate_cluster_key(sketches)
    deduped_count = F.sum(when(isnull("mass"), col("count")).otherwise(1))
    deduped_total = (
        sketches.read()
        .select(cluster_key)
        .groupBy("mass")
        .count()
        .agg(deduped_count)
        .first()[0]
        or 0
    )
    max_docs, min_docs = (
        round(total * math.exp(-idf), 6)
        for total, idf in zip((deduped_total, sketches.rows), idf_band)
    )

    terms = (
        texts.select(cluster_key, "terms")
        .select("mass", explode_outer("terms").alias("term"))
        .dropna(subset="term")
    )
    counts_by_cluster = terms.groupBy(xxhash64("term").alias("term"), "mass").count()
    frequencies = counts_by_cluster.groupBy("term").agg(
        F.sum("count").alias("rows"), deduped_count.alias("voices")
    )
    stored = store(
        frequencies.filter(
            (col("rows") >= min_docs) & (col("voices") <= max_docs)
        ).select("term"),
        "lexicon",
    )
    return Lexicon(stored.read(), stored.rows)


def compute_signatures(
    docs: DataFrame,
    lexicon: Lexicon,
    keep: Sequence[str] = ("doc_id",),
    subsets: Sequence[int] = LEXICON_SUBSETS,
) -> DataFrame:
    """Return each row's ``keep`` columns and the ``signatures`` of its full text, one per lexicon subset.

    A signature is null if the text has no terms in that subset. Texts with too few lexicon terms fall back to all
    their terms, using the same subsets; this requires a second scan of ``docs``. Texts with no terms, such as null or
    empty ones, use the text hash for every signature and therefore match only exact duplicates.
    """
    text_hash = xxhash64(coalesce("text", lit("")))
    texts = docs.select(
        text_hash.alias("text_hash"), struct(*keep).alias("kept"), "text"
    )
    tokenized = texts.select(
        "text_hash",
        xxhash64(to_json("kept")).alias("kept_hash"),
        "kept",
        array_append(_extract_terms(), None).alias("terms"),
    )
    # A trailing null sentinel carries the passthrough columns through the join, to avoid copying them to every term.
    is_sentinel = isnull("term")
    terms = tokenized.withColumn("term", explode_outer("terms")).drop("terms")
    terms = terms.withColumns(
        {
            "kept": when(is_sentinel, col("kept")),
            "term": when(~is_sentinel, xxhash64("term")),
        }
    )
    joined = _look_up(
        terms,
        lexicon.terms.withColumn("code", F.hash("term")),
        lexicon.size,
        "term",
        "left",
    )

    by_doc = joined.filter(is_sentinel | isnotnull("code")).groupBy(
        "text_hash", "kept_hash"
    )
    aggregated = by_doc.agg(
        first("kept", ignorenulls=True).alias("kept"),
        count("kept").alias("copies"),
        sort_array(collect_set("code")).alias("codes"),
    )
    signatures = when(
        F.size("codes") >= MIN_TERMS, _hash_subsets(col("codes"), subsets)
    ).alias("signatures")
    needs_fallback = isnull("signatures")
    stored = store(
        aggregated.select("text_hash", "kept", signatures, "copies"),
        "signatures",
        open=count_if(needs_fallback),
    )
    fingerprints = (
        stored.read()
        .filter(~needs_fallback)
        .withColumn("copy", explode(sequence(lit(1), "copies")))
    )
    fingerprints = fingerprints.select("kept.*", "signatures")
    if not stored.metrics["open"]:
        return fingerprints

    fallback_hashes = (
        stored.read().filter(needs_fallback).select("text_hash").distinct()
    )
    fallback_texts = _look_up(
        texts, fallback_hashes, stored.metrics["open"], "text_hash", "left_semi"
    )
    return fingerprints.union(_compute_all_term_signatures(fallback_texts, subsets))


def signature_similarity(one: Column | str, other: Column | str) -> Column:
    """Return the fraction of matching signatures among the subsets in which either document has a term."""
    matches = zip_with(
        one, other, lambda a, b: when(isnotnull(coalesce(a, b)), a.eqNullSafe(b))
    )
    match_count = F.size(F.filter(matches, lambda is_match: is_match))
    return coalesce(try_divide(match_count, F.size(array_compact(matches))), lit(0.0))


def format_signatures(signatures: Column | str) -> Column:
    """Format the signatures as a colon-separated hex string."""
    return lower(
        array_join(transform(signatures, lambda signature: F.hex(signature)), ":", "")
    )


def _extract_terms() -> Column:
    """Extract the distinct lowercase alphanumeric terms from ``text``."""
    text = lower(coalesce("text", lit("")))
    return array_distinct(regexp_extract_all(text, lit(r"[\p{L}\p{M}\p{N}]+"), 0))


def _build_sketch(terms: Column) -> Column:
    bigram_hashes = zip_with(
        terms, F.slice(terms, 2, F.size(terms)), lambda one, other: xxhash64(one, other)
    )
    return F.slice(sort_array(bigram_hashes), 1, SKETCH_SIZE)


def _duplicate_cluster_key(sketches: WriteResult) -> Column:
    """Return the duplicate cluster key ``mass``: the lowest frequent hash in ``sketch``, or null if unclustered."""
    bigram_counts = (
        sketches.read().select(explode("sketch").alias("pair")).groupBy("pair").count()
    )
    frequent_hashes = [
        row.pair
        for row in bigram_counts.filter(
            col("count") > max(MASS_SHARE * sketches.rows, 1)
        ).collect()
    ]
    if not frequent_hashes:
        return lit(None).cast("long").alias("mass")
    matched_hashes = F.filter(
        "sketch", lambda bigram_hash: bigram_hash.isin(frequent_hashes)
    )
    return when(
        2 * F.size(matched_hashes) >= F.size("sketch"), array_min(matched_hashes)
    ).alias("mass")


def _look_up(
    rows: DataFrame, hashes: DataFrame, size: int, key: str, how: str
) -> DataFrame:
    if size <= BROADCAST_TERMS:
        return rows.join(broadcast(hashes), key, how)
    return lookup_join(rows, hashes, key, how)


def _compute_all_term_signatures(texts: DataFrame, subsets: Sequence[int]) -> DataFrame:
    term_hashes = transform(_extract_terms(), lambda term: F.hash(xxhash64(term)))
    hashed_texts = texts.withColumn("codes", sort_array(array_distinct(term_hashes)))
    exact_signatures = array_repeat("text_hash", len(subsets))
    signatures = when(
        F.size("codes") > 0, _hash_subsets(col("codes"), subsets)
    ).otherwise(exact_signatures)
    return hashed_texts.select("kept.*", signatures.alias("signatures"))


def _hash_subsets(term_hashes: Column, subsets: Sequence[int]) -> Column:
    def sample_terms(modulus: Column, seed: Column) -> Column:
        return F.filter(
            term_hashes, lambda term_hash: F.hash(term_hash, seed) % modulus == 0
        )

    samples = transform(lit(list(subsets)), sample_terms)
    return transform(samples, lambda terms: when(F.size(terms) > 0, xxhash64(terms)))
