"""The corpus operators with their production settings. Each takes a session and a folder with ``documents.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
)

from custlake.llm import languages, merge_replay, quality, toxicity
from custlake.llm.encoding import with_checksums
from custlake.llm.near_duplicates import find_duplicate_groups
from custlake.llm.packing import pack_documents
from custlake.llm.substrings import remove_repeated_spans
from custlake.llm.token_counts import count_tokens
from custlake.llm.token_store import write_token_store
from custlake.operators.sizing import repartition_if_small
from custlake.workspace import allocate_scratch_folder

TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
TOKEN_LIMIT = 512
STORE_END_ID = 0
PACKING_END_ID = 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _in_fold(n_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed ``TOKEN_LIMIT``."""
    return count_tokens(
        repartition_if_small(read_documents(spark, data_dir)), TOKENIZER
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training for evaluation."""
    docs = repartition_if_small(read_documents(spark, data_dir)).withColumn(
        "held_out", _in_fold(4, 2)
    )
    filters = languages.fit_language_filters(docs.filter(~col("held_out")))
    return languages.detect_languages(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a token store, then read it back and return each document's location and checksum."""
    output_dir = allocate_scratch_folder(spark, "token_store")
    store = write_token_store(
        read_documents(spark, data_dir), output_dir, TOKENIZER, STORE_END_ID
    )
    return with_checksums(store.documents()).drop("ids")


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    return merge_replay.round_trip(
        repartition_if_small(read_documents(spark, data_dir)), MULTILINGUAL_RANKS
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a toxicity model trained on ``labels.parquet``, holding out 20% from training."""
    docs = repartition_if_small(read_documents(spark, data_dir))
    is_held_out = _in_fold(5, 0)
    model = toxicity.fit_toxicity_model(
        docs, spark.read.parquet(f"{data_dir}/labels.parquet").filter(~is_held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return toxicity.score(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 2,048-token sequences and return each piece's position and checksum."""
    return pack_documents(
        read_documents(spark, data_dir), TOKENIZER, PACKING_END_ID
    ).drop("ids")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality rules on each document and report its length and repetition metrics."""
    docs = repartition_if_small(read_documents(spark, data_dir))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = quality.judge(docs, quality.order_rules(docs), report=metric_cols)
    base_failed = quality.too_short(evaluated) | quality.repeats_words(evaluated)
    return evaluated.select(
        "doc_id", *metric_cols, base_failed.alias("base_failed"), "kept"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard similarity of at least 0.85.

    The result also includes each document's near-duplicate count.
    """
    return find_duplicate_groups(
        read_documents(spark, data_dir), width=4, threshold=0.85, count_links=True
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 13-word span found in an earlier document, returning counts and a digest of the remaining words."""
    cleaned = remove_repeated_spans(read_documents(spark, data_dir), width=13)
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )
