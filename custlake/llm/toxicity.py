"""Score toxicity by the likelihood ratio of two Kneser-Ney language models, fit on toxic and on ordinary documents.

Both are interpolated bigram models over subword pieces of up to four letters, so inflected forms share statistics.
Each backs off to its own continuation counts, and then to continuation counts shared by both classes. A class-specific
n-gram count is kept only if the document frequencies differ significantly. The probability mass of all other n-grams
goes to the shared counts, so a rare expression that occurs in one class by chance does not bias the score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    log,
    when,
    xxhash64,
)

from custlake.llm.arrays import (
    flatten_lists,
    unflatten_lists,
    numbered,
    find_run_starts,
    mix64,
)
from custlake.llm.encoding import join_lists
from custlake.llm.tasks import count_by_label, store, with_computed_columns
from custlake.llm.words import Words, encode_code_points
from custlake.operators.sizing import repartition_if_small
from custlake.operators.skew import lookup_join

PIECE_LETTERS = 4
DISCOUNT = 0.75
# Each text's log-likelihood ratio is normalized to this many pieces before it is combined with the prior odds.
NORMAL_LENGTH = 200
# Minimum Jaccard similarity for examples to count as near-duplicates, and the shingle size in words.
COPY_SIMILARITY, WINDOW_WORDS = 0.8, 5

# A class's label is its index in this tuple.
CLASSES = ("ordinary", "toxic")
_START = 0
_COUNTS_SCHEMA = "context long, piece long, count long, docs long"


@dataclass(frozen=True)
class ToxicityModel:
    """The ordinary and toxic language models. Two-dimensional arrays have one row per class.

    ``unigrams`` and ``backoffs`` have one column per entry in ``pieces``, plus a final out-of-vocabulary column. Each
    key in ``bigrams`` packs two column indices, and ``own_shares`` holds the discounted conditional probabilities.
    """

    pieces: pa.Array
    unigrams: np.ndarray
    backoffs: np.ndarray
    bigrams: pa.Array
    own_shares: np.ndarray
    prior_log_odds: float

    def probabilities(self, contexts: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return P(piece | context) for each class. Both arguments are column indices into the model."""
        bigram_indices = _lookup_indices(contexts << 32 | pieces, self.bigrams)
        return self.own_shares.take(bigram_indices, 1) + self.backoffs.take(
            contexts, 1
        ) * self.unigrams.take(pieces, 1)

    def judge(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's mean log-likelihood per piece under the ordinary and toxic models, and its score."""
        rows, contexts, pieces, piece_hashes = _extract_bigrams(texts)
        vocab_indices = _lookup_indices(piece_hashes, self.pieces)
        log_probs = np.log(
            self.probabilities(vocab_indices[contexts], vocab_indices[pieces])
        )
        lengths = np.maximum(np.bincount(rows, minlength=len(texts)), 1)
        ordinary, toxic = (
            np.bincount(rows, class_log_probs, len(texts)) / lengths
            for class_log_probs in log_probs
        )
        log_odds = self.prior_log_odds + NORMAL_LENGTH * (toxic - ordinary)
        # Unlike the logistic function, this sigmoid does not round all confident scores to exactly 0 or 1.
        return [ordinary, toxic, 0.5 + 0.5 * log_odds / np.hypot(log_odds, 2)]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_ngrams: int | None = None,
) -> ToxicityModel:
    """Fit the models on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    At most ``max_examples`` ids per class are sampled by hash. Exact duplicates count once; any other text is dropped
    only if direct comparison shows it is a near-duplicate of a retained one. Null labels are ignored, and an id with
    both labels is toxic. The model is broadcast, and holds all significant bigrams and all pieces of the examples, or
    the top ``max_ngrams`` of each if that is set. Unless both classes have examples, the two models are identical.
    """
    valid_labels = labels.filter(
        col("toxic").cast("int").isin(0, 1) & isnotnull("doc_id")
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    valid_labels = store(valid_labels, "labels", **_sum_per_class(lit(1)))
    ids_by_class = [
        valid_labels.read().filter(col("toxic") == label).orderBy(xxhash64("doc_id"))
        for label in (0, 1)
    ]
    sample = broadcast(
        reduce(DataFrame.union, [ids.limit(max_examples) for ids in ids_by_class])
    )
    deduplicated = _deduplicate_examples(
        docs.select("doc_id", "text").join(sample, "doc_id")
    )
    examples = store(deduplicated, "examples", **_sum_per_class(lit(1)))

    partial_counts = count_by_label(
        repartition_if_small(examples.read()), "toxic", _count_ngrams, _COUNTS_SCHEMA
    )
    sums = {**_sum_per_class(col("count")), **_sum_per_class(col("docs"), "_docs")}
    counts = partial_counts.groupBy("context", "piece").agg(
        *[total.alias(name) for name, total in sums.items()]
    )
    # About 1 in N n-grams exceeds this threshold by chance, where N is the number of examples in the smaller class.
    min_g_statistic = 2 * math.log(max(min(examples.metrics.values()), 2))
    prior_log_odds = math.log(
        (valid_labels.metrics["toxic"] + 0.5) / (valid_labels.metrics["ordinary"] + 1)
    )
    return _estimate_model(
        store(counts, "ngrams").read(), min_g_statistic, max_ngrams, prior_log_odds
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``ordinary_likelihood``, ``toxic_likelihood`` (mean log-likelihoods per piece) and ``score`` for each text.

    The score covers the full text and ranges from 0 to 1; at 0.5 or above, toxic is the more likely class. A text that
    is null or has no letters gets log-likelihoods of 0 and is scored on the prior odds alone. No shuffle is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    output_ddl = "ordinary_likelihood double, toxic_likelihood double, score double"
    return with_computed_columns(
        docs, lambda texts: broadcast_model.value.judge(texts), output_ddl
    )


def _sum_per_class(value: Column, suffix: str = "") -> dict[str, Column]:
    sums = [F.sum(when(col("toxic") == label, value)) for label in range(len(CLASSES))]
    return {
        name + suffix: coalesce(total, lit(0)) for name, total in zip(CLASSES, sums)
    }


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Return distinct ``toxic`` and ``text`` rows, dropping near-duplicates of the first text per class and MinHash."""
    texts = examples.select("toxic", coalesce("text", lit("")).alias("text")).distinct()
    with_minhash = with_computed_columns(texts, _compute_minhashes, "sketch long")
    with_minhash = store(with_minhash, "sketched_examples").read()
    representatives = with_minhash.groupBy("toxic", "sketch").agg(
        F.min("text").alias("first")
    )
    representatives = store(representatives, "first_examples").read()
    candidate_pairs = lookup_join(
        with_minhash, representatives, "sketch", also_on=["toxic"]
    ).filter(col("text") != col("first"))
    scored_pairs = with_computed_columns(
        candidate_pairs,
        _compute_jaccard_similarities,
        "similarity double",
        inputs=("text", "first"),
    )
    non_duplicates = scored_pairs.filter(col("similarity") < COPY_SIMILARITY)
    return non_duplicates.select("toxic", "text").union(
        representatives.select("toxic", "first")
    )


def _limit_rows(df: DataFrame, limit: int | None) -> DataFrame:
    return df if limit is None else df.limit(limit)


def _estimate_model(
    counts: DataFrame,
    min_g_statistic: float,
    max_ngrams: int | None,
    prior_log_odds: float,
) -> ToxicityModel:
    """Estimate the model from bigram counts. Rows with a null context hold unigram document frequencies."""
    bigrams = _with_g_statistic(counts.filter(isnotnull("context")))
    contexts = bigrams.groupBy("context").agg(
        *[F.sum(name).alias(f"{name}_total") for name in CLASSES]
    )
    significant = bigrams.filter(col("evidence") > min_g_statistic).orderBy(
        desc("evidence"), "context", "piece"
    )
    significant = contexts.join(
        broadcast(_limit_rows(significant, max_ngrams)), "context"
    ).toArrow()

    continuation_counts = [
        *[count_if(col(name) > 0).alias(name) for name in CLASSES],
        count("*").alias("shared"),
    ]
    totals = bigrams.agg(*continuation_counts).first()
    unigram_significance = _with_g_statistic(counts.filter(isnull("context")))
    unigram_significance = unigram_significance.select(
        "piece", (col("evidence") > min_g_statistic).alias("tells")
    )
    unigrams = (
        bigrams.groupBy("piece")
        .agg(*continuation_counts)
        .join(unigram_significance, "piece")
    )
    unigrams = _limit_rows(
        unigrams.orderBy(desc("tells"), desc("shared"), "piece"), max_ngrams
    ).toArrow()

    hash_arrays = [
        unigrams["piece"].to_numpy(),
        significant["context"].to_numpy(),
        significant["piece"].to_numpy(),
    ]
    _, pieces = numbered(np.concatenate(hash_arrays))
    vocab_size, contexts, next_pieces = (
        len(pieces) + 1,
        _lookup_indices(hash_arrays[1], pieces),
        _lookup_indices(hash_arrays[2], pieces),
    )

    def pad_column(name: str) -> np.ndarray:
        return np.pad(unigrams[name].to_numpy(), (0, vocab_size - len(unigrams)))

    shared_probs = _discounted_probabilities(pad_column("shared"), totals["shared"])
    shared_probs += (1 - shared_probs.sum()) / vocab_size
    unigram_probs = np.array(
        [
            _discounted_probabilities(
                pad_column(name) * pad_column("tells"), totals[name]
            )
            for name in CLASSES
        ]
    )
    bigram_probs = np.array(
        [
            _discounted_probabilities(
                significant[name].to_numpy(), significant[f"{name}_total"].to_numpy()
            )
            for name in CLASSES
        ]
    )
    return ToxicityModel(
        pieces=pieces,
        unigrams=unigram_probs
        + (1 - unigram_probs.sum(axis=1, keepdims=True)) * shared_probs,
        backoffs=1
        - np.array(
            [
                np.bincount(contexts, class_probs, vocab_size)
                for class_probs in bigram_probs
            ]
        ),
        bigrams=pa.array(contexts << 32 | next_pieces),
        own_shares=np.pad(bigram_probs, ((0, 0), (0, 1))),
        prior_log_odds=prior_log_odds,
    )


def _with_g_statistic(ngrams: DataFrame) -> DataFrame:
    """Add ``evidence``: the G statistic of an n-gram's per-class document frequencies against those of all n-grams."""
    observed = [col(f"{name}_docs") for name in CLASSES]
    totals = [total or 0 for total in ngrams.agg(*map(F.sum, observed)).first()]
    if not all(totals):
        return ngrams.withColumn("evidence", lit(0.0))
    expected = [sum(observed) * (total / sum(totals)) for total in totals]
    terms = [
        when(obs > 0, obs * log(obs / exp)).otherwise(0.0)
        for obs, exp in zip(observed, expected)
    ]
    return ngrams.withColumn("evidence", 2 * sum(terms))


def _discounted_probabilities(
    counts: np.ndarray, totals: np.ndarray | int
) -> np.ndarray:
    return np.maximum(counts - DISCOUNT, 0) / np.maximum(totals, 1)


def _lookup_indices(values: np.ndarray, vocabulary: pa.Array) -> np.ndarray:
    """Return the index of each value in ``vocabulary``, or ``len(vocabulary)`` if it is missing."""
    return (
        pc.index_in(values, vocabulary)
        .fill_null(len(vocabulary))
        .to_numpy()
        .astype(np.int64)
    )


def _extract_bigrams(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, context id and piece id of each piece in the texts, and the hashes those ids index."""
    words = Words(texts)
    word_ids, vocabulary = words.numbered
    code_points, offsets = encode_code_points(vocabulary)
    positions = np.arange(len(code_points))
    starts = np.flatnonzero(
        (positions - np.maximum.accumulate(positions * (code_points == 0)))
        % PIECE_LETTERS
        == 1
    )
    hashes = np.zeros(len(starts), np.uint64)
    in_word = True
    for i in range(PIECE_LETTERS):
        letters = code_points.take(starts + i, mode="clip") * in_word
        hashes = mix64(hashes + letters)
        in_word = letters != 0

    piece_ids, piece_hashes = numbered(np.append(_START, hashes.view(np.int64)))
    pieces_by_word = unflatten_lists(piece_ids[1:], np.searchsorted(starts, offsets))
    pieces, row_offsets = flatten_lists(
        join_lists(pieces_by_word.take(word_ids), words.first)
    )
    rows = np.repeat(np.arange(len(texts)), np.diff(row_offsets))
    contexts = np.roll(pieces, 1)
    contexts[find_run_starts(rows)] = piece_ids[0]
    return rows, contexts, pieces, piece_hashes.to_numpy()


def _count_ngrams(texts: pa.Array) -> pa.Table:
    """Return the occurrence count and document frequency of each bigram and unigram."""
    rows, contexts, pieces, hashes = _extract_bigrams(texts)
    ngram_ids, ngram_keys = numbered(
        np.append(contexts << 32 | pieces, -1 << 32 | pieces)
    )
    _, doc_ngram_pairs = numbered(np.tile(rows, 2) << 32 | ngram_ids)
    contexts, pieces = np.divmod(ngram_keys.to_numpy(), 1 << 32)
    return pa.table(
        {
            "context": pa.array(hashes[contexts], mask=contexts < 0),
            "piece": hashes[pieces],
            "count": np.bincount(ngram_ids),
            "docs": np.bincount(doc_ngram_pairs.to_numpy() & 0xFFFFFFFF),
        }
    )


def _compute_minhashes(texts: pa.Array) -> list[np.ndarray]:
    """Return the MinHash of each text's shingles. Two texts match with probability equal to their Jaccard similarity."""
    words = Words(texts)
    starts, hashes = words.hashed_windows(WINDOW_WORDS, whole_if_short=True)
    minhashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(minhashes, words.rows[starts], hashes.view(np.int64))
    return [minhashes]


def _compute_jaccard_similarities(
    texts: pa.Array, others: pa.Array
) -> list[np.ndarray]:
    """Return the Jaccard similarity of the shingles of each pair of texts, or 1 if neither has any words."""
    similarities = np.ones(len(texts))
    for row, pair in enumerate(zip(texts, others)):
        words = Words(pa.array([text.as_py() for text in pair]))
        starts, hashes = words.hashed_windows(WINDOW_WORDS, whole_if_short=True)
        if len(hashes):
            is_left = words.rows[starts] == 0
            similarities[row] = len(
                np.intersect1d(hashes[is_left], hashes[~is_left])
            ) / len(np.unique(hashes))
    return [similarities]
