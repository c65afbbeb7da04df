"""Topic classification of support tickets from the customer's text."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
)

from custlake.functions.dates import midnight
from custlake.models.store import get_latest_version_path, save_version
from custlake.workspace import materialize

NUM_HASH_FEATURES = 2**15
# Kept small because it is added to every hash bucket, even empty ones, and would otherwise dominate rare topics.
SMOOTHING = 0.02


def tokenize_tickets(tickets: DataFrame) -> DataFrame:
    """Split each ticket's full ``text`` into lowercase words."""
    return tickets.withColumn(
        "words", regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0)
    )


def predict_topics(tickets: DataFrame, cutoff: date, model_folder: str) -> DataFrame:
    """Train on labelled tickets opened before ``cutoff``, save the model, and classify all other parsed tickets.

    Naive Bayes needs only word counts per topic, and is robust to label noise from agents choosing the wrong topic.
    """
    is_training = coalesce(
        isnotnull("topic") & (col("opened_at") < midnight(cutoff)), lit(False)
    )
    ticket_texts = materialize(
        tickets.select(
            "ticket_id", "parsed", "topic", "text", is_training.alias("training")
        ),
        "texts",
    )
    training_df = ticket_texts.filter("training")
    scoring_df = ticket_texts.filter(col("parsed") & ~col("training"))
    if training_df.isEmpty():
        return scoring_df.select(
            "ticket_id", "topic", lit(None).cast("string").alias("predicted_topic")
        )
    save_version(tickets.sparkSession, train_topics(training_df), model_folder)
    return classify(scoring_df, model_folder).select(
        "ticket_id", "topic", "predicted_topic"
    )


def train_topics(training_df: DataFrame) -> PipelineModel:
    label_indexer = StringIndexer(inputCol="topic", outputCol="label").fit(training_df)
    stages = [
        HashingTF(
            inputCol="words", outputCol="features", numFeatures=NUM_HASH_FEATURES
        ),
        NaiveBayes(smoothing=SMOOTHING),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_topic",
            labels=label_indexer.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(
        tokenize_tickets(label_indexer.transform(training_df))
    )


def classify(tickets: DataFrame, model_folder: str) -> DataFrame:
    """Add the saved model's ``predicted_topic``. A ticket without text gets the most frequent topic."""
    model = PipelineModel.load(
        get_latest_version_path(tickets.sparkSession, model_folder)
    )
    return model.transform(tokenize_tickets(tickets)).select(
        *tickets.columns, "predicted_topic"
    )
