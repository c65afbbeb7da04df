"""Tests that evaluate the models on held-out data against simple baselines."""

import random
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.ml.feature import Binarizer
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit

from custlake import schemas, storage
from custlake.definitions import build_sql
from custlake.engagement.support import parse_tickets_with_text
from custlake.models import (
    churn,
    clusters,
    features,
    queries,
    recommendations,
    spend,
    store,
    topics,
)
from custlake.operators.sizing import GROUPING_BYTES_SETTING
from custlake.plans.silver import get_purchases
from custlake.sources.extracts import Extracts
from custlake.workspace import materialize
from tests.helpers import (
    AS_OF,
    bag,
    create_duckdb_connection,
    order,
    setting,
    shuffled_rows_per_task,
    stopping,
    table,
    values,
)

APRIL = date(2025, 4, 1)
JANUARY = date(2025, 1, 1)
PURCHASES_SCHEMA = "customer_id long, product_id long, category_id long"


@pytest.fixture(scope="module")
def data_dir(sample_data):
    return str(sample_data / "sf0.01")


def frame(data_dir, query):
    return create_duckdb_connection(data_dir).sql(query).to_arrow_table().to_pandas()


def area_under_roc(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_churn_scores_beat_recency_baseline_and_are_calibrated(spark, data_dir, env):
    predictions_df = queries.churn_prediction(spark, data_dir, env=env)
    ground_truth = frame(
        data_dir,
        f"""SELECT customer_id, max(order_date) < '{APRIL}' AS lapsed,
                   DATE '{APRIL}' - (max(order_date) FILTER (order_date < '{APRIL}'))::DATE AS days
            FROM ({build_sql("purchases")}) GROUP BY customer_id HAVING days <= 365""",
    )
    scored = predictions_df.toPandas().merge(ground_truth, how="outer")
    assert len(scored) == len(ground_truth) and scored.lapse_score.between(0, 1).all()
    auc = area_under_roc(scored.lapse_score, scored.lapsed)
    assert auc > area_under_roc(scored.days, scored.lapsed)
    assert scored.lapse_score.mean() == pytest.approx(scored.lapsed.mean(), abs=0.05)
    reported_metrics = dict(
        spark.read.parquet(env.models.folder("churn", "quality"))
        .select("measure", "value")
        .collect()
    )
    assert reported_metrics["area_under_roc"] == pytest.approx(auc, abs=0.002)


def test_spend_forecast_beats_past_spend_and_constant_baselines(spark, data_dir):
    predictions_df = queries.future_spend_prediction(spark, data_dir)
    ground_truth_sql = f"""
        SELECT customer_id,
               coalesce(sum(total_amount) FILTER (DATE '{JANUARY}' - order_date::DATE BETWEEN 1 AND 180), 0),
               coalesce(sum(total_amount) FILTER (order_date >= '{JANUARY}'), 0)
        FROM ({build_sql("purchases")}) GROUP BY customer_id HAVING min(order_date) < '{JANUARY}'"""
    assert bag(predictions_df.drop("predicted_spend")) == Counter(
        create_duckdb_connection(data_dir).sql(ground_truth_sql).fetchall()
    )

    log_spend = np.log1p(predictions_df.drop("customer_id").toPandas().astype(float))
    residuals = log_spend[["predicted_spend", "past_spend"]].sub(
        log_spend.actual_spend, axis=0
    )
    model_rmse, baseline_rmse = np.sqrt((residuals**2).mean())
    assert (log_spend.predicted_spend >= 0).all()
    assert model_rmse < min(0.95 * baseline_rmse, log_spend.actual_spend.std(ddof=0))
    assert spend.compute_forecast_errors(predictions_df)[:2] == pytest.approx(
        (model_rmse, baseline_rmse)
    )


def test_churn_and_spend_models_train_on_history_shorter_than_horizon(
    spark, sample_data, tmp_path
):
    purchases_df = get_purchases(
        Extracts(spark, str(sample_data / "sf0.1")).orders, AS_OF
    )
    recent_df = purchases_df.where(col("order_date") >= date(2025, 1, 2))
    last_order_df = (
        recent_df.where(col("order_date") < APRIL)
        .groupBy("customer_id")
        .agg(F.max("order_date").alias("last"))
    )
    scored = churn.predict_lapses(recent_df, APRIL, str(tmp_path / "churn")).join(
        last_order_df, "customer_id"
    )
    scored = scored.withColumn("days", datediff(lit(APRIL), "last")).toPandas()
    assert len(scored) >= 1000 and store.get_latest_version_path(
        spark, str(tmp_path / "churn")
    )
    assert (
        area_under_roc(scored.lapse_score, scored.lapsed)
        >= area_under_roc(scored.days, scored.lapsed) - 0.01
    )
    assert scored.lapse_score.mean() == pytest.approx(scored.lapsed.mean(), abs=0.08)

    recent_df = purchases_df.where(col("order_date") >= date(2024, 10, 10))
    errors = spend.compute_forecast_errors(
        spend.forecast_spend(recent_df, JANUARY, str(tmp_path / "spend"))
    )
    assert errors.model < min(0.95 * errors.past_spend, errors.constant)
    assert store.get_latest_version_path(spark, str(tmp_path / "spend"))


@pytest.mark.parametrize(
    "predict, cutoff", [(churn.predict_lapses, APRIL), (spend.forecast_spend, JANUARY)]
)
def test_purchases_after_cutoff_do_not_leak_into_predictions(
    spark, odd_data, tmp_path, predict, cutoff
):
    def collect_predictions(df):
        return {
            row[0]: row[-1]
            for row in predict(df, cutoff, str(tmp_path / "model")).collect()
        }

    purchases_df = get_purchases(Extracts(spark, odd_data).orders, AS_OF)
    assert collect_predictions(purchases_df) == pytest.approx(
        collect_predictions(purchases_df.where(col("order_date") < cutoff)), rel=1e-8
    )


def test_feature_task_size_stays_bounded_as_buyer_count_grows(spark):
    def measure_rows_per_task(num_buyers):
        order_dates = ["2024-06-01", "2025-03-01", "2025-03-01", "2025-05-01"]
        orders = [
            order(4 * n + i, n, order_date)
            for n in range(num_buyers)
            for i, order_date in enumerate(order_dates)
        ]
        purchases_df = materialize(
            table(spark, schemas.ORDERS, orders).coalesce(1), "bought"
        )
        feature_sets = []
        rows_per_task = shuffled_rows_per_task(
            spark,
            lambda: feature_sets.append(
                features.build_buyer_features(purchases_df, APRIL, 90)
            ),
        )
        assert bag(
            feature_sets[0].current, "recency_days", "orders", "spend", "later_orders"
        ) == {(31, 3, 30, 1): num_buyers}
        return rows_per_task

    with setting(spark, GROUPING_BYTES_SETTING, "8000"):
        assert measure_rows_per_task(4000) < 1.5 * measure_rows_per_task(1000)


def test_clusters_are_compact_and_converged(spark, data_dir):
    buyers = queries.behaviour_clusters(spark, data_dir).toPandas()
    log_rfm = np.log1p(buyers[list(clusters.RFM_COLUMNS)].astype(float))
    scaled_rfm = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)
    centroids = scaled_rfm.groupby(buyers.cluster_no).mean()
    squared_distances = (
        (scaled_rfm.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == buyers.cluster_no).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(buyers)), buyers.cluster_no].sum()
        <= (scaled_rfm.to_numpy() ** 2).sum() / 3
    )


@pytest.mark.parametrize(
    "days", [[], ["2025-03-30"], ["2024-02-01"], ["2024-02-01", "2024-02-01"]]
)
def test_models_handle_empty_or_minimal_history(spark, tmp_path, days):
    purchases_df = table(
        spark, schemas.ORDERS, [order(n, n, day) for n, day in enumerate(days)]
    )
    assert all(
        0 <= row.lapse_score <= 1
        for row in churn.predict_lapses(
            purchases_df, APRIL, str(tmp_path / "a")
        ).collect()
    )
    forecasts = values(
        spend.forecast_spend(purchases_df, APRIL, str(tmp_path / "b")),
        "predicted_spend",
    )
    assert len(forecasts) == len(days) and all(
        0 <= forecast <= 10 for forecast in forecasts
    )
    assert values(clusters.cluster_buyers(purchases_df, AS_OF), "cluster_no") == [
        0
    ] * len(days)


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, data_dir
):
    purchases = frame(
        data_dir,
        f"""SELECT customer_id, product_id, min(order_date) < '{APRIL}' AS earlier
            FROM ({build_sql("purchases")}) JOIN raw_order_lines USING (order_id) JOIN raw_products USING (product_id)
            WHERE quantity > 0 GROUP BY ALL""",
    )
    purchased, held_out = (
        purchases[purchases.earlier == flag].groupby("customer_id").product_id.agg(set)
        for flag in (True, False)
    )
    buyer_counts = Counter(purchases[purchases.earlier].product_id)
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    offers = (
        queries.product_recommendations(spark, data_dir)
        .toPandas()
        .sort_values("offer_rank")
    )
    assert set(offers.customer_id) == set(purchased.index)
    hits = baseline_hits = 0
    for customer_id, customer_offers in offers.groupby("customer_id"):
        recommended = set(customer_offers.product_id)
        relevant = held_out.get(customer_id, set())
        assert (
            list(customer_offers.offer_rank) == list(range(1, 11))
            and customer_offers.score.is_monotonic_decreasing
        )
        assert (
            len(recommended) == 10
            and recommended <= buyer_counts.keys() - purchased[customer_id]
        )
        hits += bool(recommended & relevant)
        baseline_hits += bool(
            relevant.intersection(
                [
                    product
                    for product in popular_products
                    if product not in purchased[customer_id]
                ][:10]
            )
        )
    assert hits >= 1.1 * baseline_hits


def test_returns_fewer_recommendations_only_when_candidates_are_exhausted(spark):
    purchased = {1: range(12), 2: range(9), 3: [11]}
    purchases_df = table(
        spark,
        PURCHASES_SCHEMA,
        [
            (customer_id, product, product % 3 or None)
            for customer_id in purchased
            for product in purchased[customer_id]
        ],
    )
    offers_df = recommendations.recommend_products(
        purchases_df, recommendations.compute_product_popularity(purchases_df)
    )
    assert bag(offers_df, "customer_id") == {(2,): 3, (3,): 10}


def test_recommendations_match_brute_force_scoring(spark, no_broadcasts):
    rng = random.Random(7)
    categories = {product: rng.choice([1, 1, 2, 3, 4, None]) for product in range(60)}
    purchased = {
        customer_id: set(
            rng.choices(range(60), range(60, 0, -1), k=1 + customer_id % 40)
        )
        for customer_id in range(80)
    }
    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    category_sales = Counter(categories[product] for product in buyer_counts.elements())

    def compute_score(customer_id, product):
        affinity = categories[product] is not None and sum(
            categories[item] == categories[product] for item in purchased[customer_id]
        )
        return buyer_counts[product] * (
            recommendations.PRIOR_PRODUCTS / buyer_counts.total()
            + affinity / category_sales[categories[product]]
        )

    purchases_df = table(
        spark,
        PURCHASES_SCHEMA,
        [
            (customer_id, product, categories[product])
            for customer_id in purchased
            for product in purchased[customer_id]
        ],
    )
    offers = (
        recommendations.recommend_products(
            purchases_df, recommendations.compute_product_popularity(purchases_df)
        )
        .orderBy("offer_rank")
        .collect()
    )
    assert [offer.score for offer in offers] == pytest.approx(
        [compute_score(o.customer_id, o.product_id) for o in offers]
    )
    for customer_id, products in purchased.items():
        top_scores = sorted(
            (
                compute_score(customer_id, product)
                for product in buyer_counts.keys() - products
            ),
            reverse=True,
        )[:10]
        assert [
            offer.score for offer in offers if offer.customer_id == customer_id
        ] == pytest.approx(top_scores)


def test_topic_classifier_beats_majority_class_baseline(spark, data_dir):
    tickets = frame(
        data_dir, f"SELECT * FROM ({build_sql('support_tickets')}) WHERE parsed"
    )
    is_training = tickets.topic.notna() & (tickets.opened_at < str(JANUARY))
    predictions = queries.ticket_topic_classifier(spark, data_dir).toPandas()
    assert sorted(predictions.ticket_id) == sorted(tickets[~is_training].ticket_id)
    assert set(predictions.predicted_topic) <= set(tickets[is_training].topic)
    labelled = predictions.dropna()
    baseline_accuracy = (labelled.topic == tickets[is_training].topic.mode()[0]).mean()
    assert (
        labelled.topic == labelled.predicted_topic
    ).mean() >= baseline_accuracy + 0.25


def test_topic_classifier_uses_only_customer_messages(spark, tmp_path):
    # These messages are synthetic test data.
    def make_ticket(ticket_id, topic, year, *messages):
        messages_json = ",".join(
            f'{{"sender": "{sender}", "text": "{text}"}}' for sender, text in messages
        )
        return (
            ticket_id,
            1,
            f'{{"topic": "{topic}", "opened_at": "{year}-01-01T00:00:00", "messages": [{messages_json}]}}',
        )

    def collect_predictions(*rows):
        tickets_df = parse_tickets_with_text(table(spark, schemas.SUPPORT_DOCS, rows))
        return {
            row[0]: row[-1]
            for row in topics.predict_topics(
                tickets_df, JANUARY, str(tmp_path / "model")
            ).collect()
        }

    training_tickets = [
        make_ticket(n, "billing", 2024, ("customer", "invoice")) for n in (1, 2)
    ]
    training_tickets.append(make_ticket(3, "delivery", 2024, ("customer", "parcel")))
    uppercase_ticket = make_ticket(
        4, "other", 2025, ("agent", "invoice invoice"), ("customer", "PARCEL!")
    )
    assert collect_predictions(
        *training_tickets,
        uppercase_ticket,
        make_ticket(5, "delivery", 2025),
        (6, 1, "{"),
    ) == {4: "delivery", 5: "billing"}
    assert collect_predictions(make_ticket(1, "billing", 2024), uppercase_ticket) == {
        4: "billing"
    }
    assert collect_predictions(uppercase_ticket) == {4: None}


def test_recommendations_and_topic_classifier_handle_edge_case_data(spark, odd_data):
    assert (
        max(
            bag(
                queries.product_recommendations(spark, odd_data),
                "customer_id",
                "product_id",
            ).values()
        )
        == 1
    )
    assert None not in values(
        queries.ticket_topic_classifier(spark, odd_data), "predicted_topic"
    )


def test_interrupted_save_keeps_previous_model_version_active(spark, tmp_path):
    model_dir = str(tmp_path / "model")
    with pytest.raises(FileNotFoundError):
        store.get_latest_version_path(spark, model_dir)
    store.save_version(spark, Binarizer(threshold=1), model_dir)
    store.save_version(spark, Binarizer(threshold=2), model_dir)
    with stopping(storage, "touch", lambda spark, path: True):
        store.save_version(spark, Binarizer(threshold=3), model_dir)
    assert (
        Binarizer.load(store.get_latest_version_path(spark, model_dir)).getThreshold()
        == 2
    )
