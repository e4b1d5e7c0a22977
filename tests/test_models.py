"""Tests for model accuracy on held-out data and model behaviour with little training data."""

import math
import random
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from orderloom import schema
from orderloom.models.cancellations import predict_cancellations
from orderloom.models.categories import classify_item_category
from orderloom.models.delivery_time import predict_delivery_minutes
from orderloom.models.demand import forecast_store_orders
from orderloom.models.recommendations import compute_buyer_factors, recommend_items
from orderloom.models.segments import segment_buyers
from orderloom.models.uplift import estimate_discount_uplift
from orderloom.sources.frames import create_small_df
from orderloom.sqlspec import read_sql
from tests.awkward import generate_edge_case_tables
from tests.support import (
    RESULT_TYPES,
    assert_declared_types,
    assert_matches_sql,
    parse_timestamp,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

MODELS = [
    predict_cancellations,
    predict_delivery_minutes,
    forecast_store_orders,
    segment_buyers,
    recommend_items,
    classify_item_category,
    estimate_discount_uplift,
]

DURATIONS_SQL = f"""
    SELECT * FROM (
        SELECT order_id, created_at, date_diff('microsecond', started_at, delivered_at) / 6e7 AS actual_minutes
        FROM ({read_sql("order_details")})
    ) WHERE actual_minutes > 0"""

PURCHASES_SQL = """
    SELECT user_id, item_id, min(created_at) < '2025-02-10' AS trained
    FROM wh_order_to_item JOIN wh_orders USING (order_id)
    WHERE item_quantity > item_canceled_quantity GROUP BY 1, 2"""


@pytest.fixture
def large(samples):
    return str(samples / "sf0.1")


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sample(request, samples):
    return str(samples / request.param)


def test_cancellation_model_meets_auc_and_calibration_thresholds(
    spark, sample, record_property
):
    rows = collect_sorted_rows(
        predict_cancellations(spark, sample), "probability", "canceled"
    )
    positive_ranks = [rank for rank, (_, canceled) in enumerate(rows) if canceled]
    area_under_curve = (fmean(positive_ranks) - (len(positive_ranks) - 1) / 2) / (
        len(rows) - len(positive_ranks)
    )
    record_property("area_under_curve", area_under_curve)
    assert area_under_curve >= 0.65
    assert fmean(probability for probability, _ in rows) == pytest.approx(
        len(positive_ranks) / len(rows), abs=0.04
    )


def test_delivery_time_model_beats_median_baseline(spark, sample, record_property):
    [[median]] = run_sql(
        sample,
        f"SELECT median(actual_minutes) FROM ({DURATIONS_SQL}) WHERE created_at < '2025-02-10'",
    )
    _, actual, predicted = np.array(
        collect_sorted_rows(predict_delivery_minutes(spark, sample))
    ).T
    error_ratio = np.abs(actual - predicted).mean() / np.abs(actual - median).mean()
    record_property("error_ratio", error_ratio)
    assert error_ratio <= 0.85


def test_demand_forecast_beats_store_mean_baseline(spark, large, record_property):
    [[error_ratio]] = run_sql(
        large,
        """SELECT sqrt(avg((actual_orders - forecast_orders) ^ 2) / avg((actual_orders - mean) ^ 2))
        FROM forecast JOIN (
            SELECT store_id, count(*) / (DATE '2025-02-10' - min(created_at)) AS mean
            FROM wh_orders WHERE created_at < '2025-02-10' GROUP BY 1) USING (store_id)""",
        forecast=forecast_store_orders(spark, large),
    )
    record_property("error_ratio", error_ratio)
    assert error_ratio <= 0.9


def test_segments_have_low_within_cluster_variance(spark, sample, record_property):
    rows = np.array(collect_sorted_rows(segment_buyers(spark, sample)))
    features, segments = np.column_stack([np.log1p(rows[:, 1:4]), rows[:, 4]]), rows[
        :, 5
    ].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(6))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(6)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    unexplained_variance_ratio = ((features - centroids[segments]) ** 2).sum() / (
        features**2
    ).sum()
    record_property("spread_left", unexplained_variance_ratio)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert unexplained_variance_ratio <= 0.48


def test_recommendations_beat_bestseller_baseline(spark, large, record_property):
    [[model_hits, baseline_hits]] = run_sql(
        large,
        f"""WITH purchases AS ({PURCHASES_SQL}),
        bestsellers AS (
            SELECT user_id, item_id
            FROM (SELECT DISTINCT user_id FROM purchases WHERE trained)
            JOIN (SELECT item_id, count(*) AS buyers FROM purchases WHERE trained GROUP BY 1) ON true
            ANTI JOIN (FROM purchases WHERE trained) USING (user_id, item_id)
            QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY buyers DESC, item_id) <= 10)
        SELECT (SELECT count(DISTINCT user_id) FROM recommended NATURAL JOIN purchases WHERE NOT trained),
            (SELECT count(DISTINCT user_id) FROM bestsellers NATURAL JOIN purchases WHERE NOT trained)""",
        recommended=recommend_items(spark, large),
    )
    record_property("hit_ratio", model_hits / baseline_hits)
    assert model_hits > baseline_hits


def test_buyer_factors_stay_distinct_on_32_bit_hash_collision(spark):
    ids_df = spark.range(300_000).select(xxhash64("id").alias("id"))
    _, id_a, id_b = (
        ids_df.groupBy(F.hash("id"))
        .agg(F.min("id"), F.max("id"))
        .filter("`min(id)` < `max(id)`")
        .first()
    )
    columns = {"user_id": "bigint", "item_id": "bigint", "weight": "double"}
    factors = collect_sorted_rows(
        compute_buyer_factors(
            create_small_df(spark, columns, [(id_a, id_a, 1.0), (id_b, id_b, 1.0)])
        )
    )
    vectors = np.array([row[1:] for row in factors])
    assert vectors @ vectors.T == pytest.approx(np.eye(2), abs=1e-6)


def test_classifier_predicts_feed_category_for_unseen_titles(
    spark, sample, record_property
):
    [[title_count, accuracy]] = run_sql(
        sample,
        """SELECT count(*), avg((predicted_category = feed_category)::INT) FROM titles
        WHERE NOT in_catalog AND feed_category IN (SELECT item_category FROM wh_item_category)""",
        titles=classify_item_category(spark, sample),
    )
    record_property("accuracy", accuracy)
    assert title_count >= 100 and accuracy >= 0.7


def test_uplift_model_recovers_true_effect_despite_confounding(spark, tmp_path):
    rng, lines = random.Random(5), []
    for order_id in range(3000):
        item_id = rng.randrange(40)
        is_bulk_item = item_id % 4 < 2
        discount = rng.choice([0, 20, 30] if is_bulk_item else [0, 0, 0, 10])
        quantity = (
            (10 if is_bulk_item else 2)
            * (1.3 if item_id % 2 else 1) ** (discount / 10)
            * rng.lognormvariate(0, 0.1)
        )
        amounts = {"item_discount": discount, "item_quantity": round(quantity, 2)}
        lines.append({"order_id": order_id, "item_id": item_id} | amounts)
    rows = {
        schema.ITEMS: [
            {"item_id": item_id, "item_category_id": item_id % 2}
            for item_id in range(40)
        ],
        schema.ORDERS: [{"order_id": order_id} for order_id in range(3000)],
        schema.LINES: lines,
    }
    result_df = estimate_discount_uplift(spark, write_tables(tmp_path, rows))
    assert collect_sorted_rows(result_df, "item_category_id", "uplift", "verdict") == [
        (0, pytest.approx(0, abs=0.01), "does_not_pay"),
        (1, pytest.approx(0.3, abs=0.01), "pays"),
    ]


def test_post_cutoff_data_does_not_leak_into_predictions(spark, awkward_dir, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    holdout_orders = [
        order
        for order in tables[schema.ORDERS]
        if order["created_at"] >= parse_timestamp("2025-02-10")
    ]
    for order in holdout_orders:
        order |= {
            "paid_at": None,
            "canceled_at": "2025-03-20",
            "order_cancellation_reason": "Передумал",
        }
    for delivery in tables[schema.DELIVERIES]:
        if delivery["order_id"] in {order["order_id"] for order in holdout_orders}:
            delivery["delivered_at"] = "2025-03-20"
    tables[schema.ORDERS] += [
        {"order_id": 1000 + n, "created_at": "2025-02-11"} for n in range(50)
    ]
    modified_dir = write_tables(tmp_path, tables)

    for model in (
        predict_cancellations,
        predict_delivery_minutes,
        forecast_store_orders,
    ):
        before, after = (
            {row[:-2]: row[-1] for row in model(spark, data_dir).collect()}
            for data_dir in (awkward_dir, modified_dir)
        )
        assert before and all(
            math.isfinite(value) and value >= 0 for value in before.values()
        )
        assert {key: after[key] for key in before} == pytest.approx(before, rel=1e-6)


GROUND_TRUTH_SQL = {
    predict_cancellations: """
        SELECT order_id, canceled_at IS NOT NULL AS canceled FROM wh_orders WHERE created_at >= '2025-02-10'""",
    predict_delivery_minutes: f"SELECT order_id, actual_minutes FROM ({DURATIONS_SQL}) WHERE created_at >= '2025-02-10'",
    forecast_store_orders: """
        SELECT store_id, created_at AS dt, count(order_id) AS actual_orders
        FROM (SELECT DISTINCT store_id, DATE '2025-02-10' + unnest(range(14))::INT AS created_at
            FROM wh_orders o WHERE o.created_at < '2025-02-10')
        LEFT JOIN wh_orders USING (store_id, created_at) GROUP BY ALL""",
    segment_buyers: """
        SELECT user_id, count(*) AS order_count, max(max(created_at)) OVER () - max(created_at) AS recency_days,
            avg(coalesce(lines, 0)) AS mean_lines, avg(order_discount) AS mean_discount
        FROM wh_orders LEFT JOIN (SELECT order_id, count(*) AS lines FROM wh_order_to_item GROUP BY 1) USING (order_id)
        GROUP BY 1""",
    classify_item_category: """
        SELECT item_title, item_title IN (SELECT item_title FROM wh_items) AS in_catalog,
            sum(if(item_category IS NULL, n, 0)) AS uncategorized_rows,
            first(item_category ORDER BY n DESC, item_category) FILTER (item_category IS NOT NULL) AS feed_category
        FROM (SELECT item_title, item_category, count(*) AS n FROM order_feed GROUP BY ALL)
        WHERE item_title IS NOT NULL GROUP BY 1""",
}


@pytest.mark.parametrize("model", GROUND_TRUTH_SQL)
def test_non_prediction_columns_match_ground_truth(
    spark, awkward_dir, as_on_a_cluster, model
):
    result_df = model(spark, awkward_dir)
    assert_matches_sql(
        result_df.dropna(subset=result_df.columns[-1]).select(result_df.columns[:-1]),
        awkward_dir,
        GROUND_TRUTH_SQL[model],
    )


@pytest.mark.parametrize("block", [7, 1000])
def test_recommends_up_to_ten_unpurchased_items_per_buyer(
    spark, awkward_dir, as_on_a_cluster, monkeypatch, block
):
    monkeypatch.setattr("orderloom.models.recommendations.RANKS_PER_BLOCK", block)
    purchases_by_user = dict(
        run_sql(
            awkward_dir,
            f"SELECT user_id, list(item_id) FROM ({PURCHASES_SQL}) WHERE trained GROUP BY 1",
        )
    )
    rows = collect_sorted_rows(recommend_items(spark, awkward_dir))
    assert {row[0] for row in rows} <= purchases_by_user.keys()
    for user_id, purchased_items in purchases_by_user.items():
        candidates, recommendations = set().union(*purchases_by_user.values()) - set(
            purchased_items
        ), [row for row in rows if row[0] == user_id]
        assert [rank for _, rank, _, _ in recommendations] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len(
            {item_id for _, _, item_id, _ in recommendations} & candidates
        ) == len(recommendations)
        assert recommendations == sorted(recommendations, key=lambda row: -row[3])


@pytest.mark.parametrize("model", MODELS)
def test_empty_input_returns_no_rows(spark, empty_dir, model):
    result_df = model(spark, empty_dir)
    assert result_df.collect() == []
    if model.__name__ in RESULT_TYPES:
        assert_declared_types(model.__name__, result_df)


@pytest.mark.parametrize(
    ("model", "row_count"), list(zip(MODELS, [1, 1, 14, 2, 0, 1, 1]))
)
def test_model_trains_on_single_order(spark, tmp_path, model, row_count):
    delivery = {
        "delivery_started_at": "2025-02-09 10:00",
        "delivered_at": "2025-02-09 10:20",
    }
    rows = {
        schema.FEED: [{"item_title": ""}],
        schema.CATEGORIES: [{}],
        schema.ITEMS: [{}],
        schema.ORDERS: [
            {"created_at": "2025-02-09"},
            {"order_id": 2, "user_id": 2, "store_id": 2},
        ],
        schema.LINES: [{}],
        schema.DELIVERIES: [delivery, delivery | {"order_id": 2, "driver_id": 2}],
    }
    result = model(spark, write_tables(tmp_path, rows)).collect()
    assert len(result) == row_count
    assert all(row[-1] is not None and row[-1] == row[-1] for row in result)
