"""Test the models for holdout accuracy, data leakage and edge-case handling."""

from __future__ import annotations

import json
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.definitions import load_sql
from footfall.models import (
    ad_clicks,
    fake_orders,
    forecast,
    purchases,
    ratings,
    segments,
    tastes,
)
from footfall.models.evaluation import DEFAULT_CUTOFF_S as CUT
from footfall.models.evaluation import area_under_roc
from footfall.sources.tables import read_table
from tests.support import (
    T0,
    assert_same_rows,
    get_data_dir,
    connect_duckdb,
    create_table_with_seq,
    recorded_plans,
    collect_sorted,
    write_table,
)

# The edge-case tables have rows both before and after this cutoff.
EDGE_CASE_CUTOFF_S = 6 * 86400


@pytest.fixture
def shop() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture
def model_path(tmp_path) -> str:
    return str(tmp_path / "model")


def read_metrics(model_path):
    with open(f"{model_path}/metrics.json") as file:
        return json.load(file)


def brute_force_roc_auc(rows):
    positive, negative = (
        np.array([row[2] for row in rows if row[1] is label]) for label in (True, False)
    )
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def run_reference_sql(data_dir, name, **parameters):
    return connect_duckdb(data_dir).sql(load_sql(name), params=parameters or None)


def assert_classifier(result, data_dir, labels_query, cutoff_s):
    rows = result.collect()
    assert_same_rows(
        [row[:2] for row in rows],
        run_reference_sql(data_dir, labels_query, cut_s=cutoff_s).fetchall(),
    )
    assert rows and all(0 <= row.probability <= 1 for row in rows)
    return rows


def assert_same_predictions(left, right, column):
    predictions = [
        dict(result.select(result.columns[0], column).collect())
        for result in (left, right)
    ]
    assert predictions[0] == pytest.approx(predictions[1], abs=1e-6)


def test_rating_model_beats_mean_baseline_without_leakage(spark, shop, model_path):
    result = ratings.rating_model(spark, shop, model_path=model_path)
    valid_ratings = run_reference_sql(shop, "usable_ratings").fetchall()
    holdout_rows = [row for *row, ts_s in valid_ratings if ts_s >= CUT]
    train_mean = np.mean([rating for *_, rating, ts_s in valid_ratings if ts_s < CUT])
    assert_same_rows(result.drop("predicted").collect(), holdout_rows)
    rating, predicted = np.array(result.select("rating", "predicted").collect()).T
    rmse, baseline = (
        np.sqrt(np.mean((rating - estimate) ** 2))
        for estimate in (predicted, train_mean)
    )
    assert 1 <= predicted.min() and predicted.max() <= 5 and rmse <= 0.9 * baseline
    assert read_metrics(model_path) == pytest.approx(
        {"rmse": rmse, "baseline_rmse": baseline}
    )

    inverted_rating = F.when(F.col("ts_s") >= CUT, 6 - F.col("rating")).otherwise(
        F.col("rating")
    )
    feedback = read_table(spark, shop, "item_feedback").withColumn(
        "rating", inverted_rating
    )
    assert_same_predictions(
        result, ratings.predict_ratings(feedback, f"{model_path}-2", CUT), "predicted"
    )


def test_rating_model_defaults_to_scale_midpoint_without_training_data(
    spark, model_path
):
    feedback = create_table_with_seq(
        spark, "item_feedback", [(1, 2, None, "rate", 5, None, CUT)]
    )
    assert collect_sorted(ratings.predict_ratings(feedback, model_path, CUT)) == [
        (1, 1, 2, 5, 3.0)
    ]


def test_purchase_model_meets_auc_threshold_without_leakage(spark, shop, model_path):
    result = purchases.purchase_propensity(spark, shop, model_path=model_path)
    auc = brute_force_roc_auc(assert_classifier(result, shop, "purchase_outcomes", CUT))
    assert auc >= 0.75 and read_metrics(model_path)["area_under_roc"] == pytest.approx(
        auc, abs=1e-9
    )
    train_events = read_table(spark, shop, "behavior_events").where(F.col("ts_s") < CUT)
    assert_same_predictions(
        result,
        purchases.predict_purchases(train_events, f"{model_path}-2", CUT),
        "probability",
    )


def test_purchase_model_handles_edge_cases(spark, awkward_data):
    result = purchases.purchase_propensity(
        spark, awkward_data, cut_s=EDGE_CASE_CUTOFF_S
    )
    assert_classifier(result, awkward_data, "purchase_outcomes", EDGE_CASE_CUTOFF_S)


def test_fake_order_model_meets_auc_threshold_without_label_leakage(
    spark, shop, model_path
):
    result = fake_orders.fake_order_model(spark, shop, model_path=model_path)
    auc = brute_force_roc_auc(assert_classifier(result, shop, "order_verdicts", CUT))
    assert auc >= 0.85 and read_metrics(model_path)["area_under_roc"] == pytest.approx(
        auc, abs=1e-9
    )
    masked_label = F.when(F.col("ts_s") < CUT, F.col("reviewed_fake"))
    orders = read_table(spark, shop, "order_events").withColumn(
        "reviewed_fake", masked_label
    )
    assert_same_predictions(
        result, fake_orders.score_orders(orders, f"{model_path}-2", CUT), "probability"
    )


def test_fake_order_model_handles_edge_cases(spark, awkward_data):
    cutoff_s = T0 + 5400
    result = fake_orders.fake_order_model(spark, awkward_data, cut_s=cutoff_s)
    assert_classifier(result, awkward_data, "order_verdicts", cutoff_s)


def test_click_model_meets_auc_and_calibration_thresholds_without_leakage(
    spark, shop, model_path
):
    result = ad_clicks.ad_click_model(spark, shop, model_path=model_path)
    rows = assert_classifier(result, shop, "click_outcomes", CUT)
    auc = brute_force_roc_auc(rows)
    assert auc >= 0.66 and read_metrics(model_path)["area_under_roc"] == pytest.approx(
        auc, abs=1e-9
    )
    assert np.mean([row.probability - row.clicked for row in rows]) == pytest.approx(
        0, abs=0.03
    )
    events = read_table(spark, shop, "promo_events").where(
        f"ts_s < {CUT} or behavior = 'show'"
    )
    assert_same_predictions(
        result, ad_clicks.predict_clicks(events, f"{model_path}-2", CUT), "probability"
    )


def test_click_model_handles_edge_cases(spark, awkward_data, large_scale_plans):
    result = ad_clicks.ad_click_model(spark, awkward_data, cut_s=EDGE_CASE_CUTOFF_S)
    assert_classifier(result, awkward_data, "click_outcomes", EDGE_CASE_CUTOFF_S)


def test_segments_have_low_inertia_and_are_persisted(spark, shop, model_path):
    rows = segments.user_segments(spark, shop, model_path=model_path).collect()
    assert_same_rows(
        [row[:5] for row in rows], run_reference_sql(shop, "behavior_mixes").fetchall()
    )

    points = np.array([row[1:5] for row in rows])
    labels = np.array([row.segment for row in rows])
    centroids = np.array([points[labels == segment].mean(0) for segment in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert ((points - centroids[labels]) ** 2).sum() <= 0.3 * (
        (points - points.mean(0)) ** 2
    ).sum()
    assert (distances.argmin(1) == labels).mean() >= 0.98
    expected = [
        (segment, (labels == segment).sum(), *centroids[segment].tolist())
        for segment in range(4)
    ]
    assert_same_rows(spark.read.parquet(f"{model_path}/segments").collect(), expected)


def test_assigns_one_segment_per_distinct_point_when_fewer_than_k(spark, model_path):
    behaviors = [(1, "pv"), (2, "pv"), (2, "pv"), (3, "buy"), (4, "PV"), (None, "fav")]
    events = create_table_with_seq(
        spark,
        "behavior_events",
        [(user, None, None, code, None) for user, code in behaviors],
    )
    result = segments.segment_users(events, model_path).select("user_id", "segment")
    assert collect_sorted(result) == [(1, 1), (2, 1), (3, 0)]


def test_empty_clusters_are_reseeded(spark):
    features = spark.createDataFrame(
        [(1 - n / 10, n / 10, 0.0, 0.0) for n in range(5)], segments.SHARE_COLUMNS
    )
    centroids = segments.fill_empty_clusters(
        features, [[1.0, 0.0, 0.0, 0.0]] * 2 + [[0.0, 0.0, 0.0, 1.0]], 4
    )
    assert (
        len({tuple(centroid) for centroid in centroids} & set(collect_sorted(features)))
        == 4
    )


def assert_forecast_rows(rows, data_dir, cutoff_s):
    views = (
        connect_duckdb(data_dir)
        .sql(load_sql("timed_views"))
        .filter("category_id IS NOT NULL")
        .select("category_id, ts_s")
    )
    counts = Counter(
        (category, (ts_s - cutoff_s) // 3600) for category, ts_s in views.fetchall()
    )
    train_categories = {category for category, hour in counts if hour < 0}
    expected = [
        (c, (cutoff_s + 3600 * (hour + 1)) * 1000, counts[c, hour])
        for c in train_categories
        for hour in range(72)
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 <= row.forecast < np.inf for row in rows)
    return {
        category: sum(counts[category, hour] for hour in range(-168, 0)) / 168
        for category in train_categories
    }


def test_forecast_beats_mean_baseline_without_leakage(spark, shop, model_path):
    result = forecast.traffic_forecast(spark, shop, model_path=model_path)
    rows = result.collect()
    mean_hourly_views = assert_forecast_rows(rows, shop, CUT)
    error = sum((row.pv - row.forecast) ** 2 for row in rows)
    baseline = sum((row.pv - mean_hourly_views[row.category_id]) ** 2 for row in rows)
    assert error <= 0.9 * baseline
    assert read_metrics(model_path) == pytest.approx(
        {"squared_error": error, "baseline_squared_error": baseline}
    )
    train_events = read_table(spark, shop, "behavior_events").where(F.col("ts_s") < CUT)
    assert collect_sorted(
        forecast.forecast_views(train_events, model_path, CUT).drop("pv")
    ) == collect_sorted(result.drop("pv"))


def test_forecast_is_robust_to_outages_and_traffic_spikes(spark, model_path):
    steady_traffic = [
        (category, hour)
        for category in (1, 2)
        for hour in range(-14 * 24, 0)
        if hour != -200
    ] * 5
    views = [
        (None, None, category, "pv", CUT + hour * 3600)
        for category, hour in steady_traffic + [(1, -300)] * 5000
    ]
    result = forecast.forecast_views(
        create_table_with_seq(spark, "behavior_events", views), model_path, CUT
    )
    assert all(row.forecast == pytest.approx(5, rel=0.01) for row in result.collect())


def test_forecast_trains_on_full_history(spark, model_path):
    hours = [(1, hour) for hour in range(-90 * 24, 0)] + [
        (2, hour) for hour in range(-60 * 24, -29 * 24)
    ]
    views = create_table_with_seq(
        spark,
        "behavior_events",
        [(None, None, key, "pv", CUT + hour * 3600) for key, hour in hours],
    )
    weights = Counter()
    for category, hour in hours:
        weights[category] += 1 / (1 - hour / (28 * 24))
    for row in forecast.forecast_views(views, model_path, CUT).collect():
        assert row.forecast == pytest.approx(weights[row.category_id] / weights.total())


def test_roc_auc_distinguishes_scores_at_sixth_decimal_place(spark):
    rows = [
        (i, None if i % 11 == 0 else i % 37 + i % 5 > 25, 0.01 + i % 37 * 1e-6)
        for i in range(300)
    ]
    predictions = spark.createDataFrame(
        rows, "id int, clicked boolean, probability double"
    )
    assert area_under_roc(predictions, "clicked") == pytest.approx(
        brute_force_roc_auc(rows), abs=1e-12
    )
    assert area_under_roc(predictions.where("clicked"), "clicked") is None


def test_forecast_handles_edge_cases(spark, awkward_data):
    rows = forecast.traffic_forecast(
        spark, awkward_data, cut_s=EDGE_CASE_CUTOFF_S
    ).collect()
    assert_forecast_rows(rows, awkward_data, EDGE_CASE_CUTOFF_S)


def brute_force_scores(data_dir, cutoff_s):
    return run_reference_sql(
        data_dir, "taste_scores", cut_s=cutoff_s, prior_items=tastes.PRIOR_ITEMS
    ).df()


def assert_top_ten(result, scores):
    expected = scores.sort_values("score", ascending=False).groupby("user_id").head(10)
    expected = expected.assign(rank=expected.groupby("user_id").cumcount() + 1)
    rows = result.collect()
    assert_same_rows(
        [(r.user_id, r.rank, r.score) for r in rows],
        zip(expected.user_id, expected["rank"], expected.score),
    )
    lookup = dict(zip(zip(scores.user_id, scores.item_id), scores.score))
    assert all(
        row.score == pytest.approx(lookup.pop((row.user_id, row.item_id)))
        for row in rows
    )
    return rows


def test_recommendations_are_exact_top_ten_with_hit_rate_near_popularity_baseline(
    spark, shop, model_path
):
    scores = brute_force_scores(shop, CUT)
    rows = assert_top_ten(
        tastes.learned_recommendations(spark, shop, model_path=model_path), scores
    )
    holdout_pairs = set(
        connect_duckdb(shop)
        .sql(f"SELECT user_id, item_id FROM behavior_events WHERE ts_s >= {CUT}")
        .fetchall()
    )
    popular = (
        scores.sort_values(["users", "item_id"], ascending=[False, True])
        .groupby("user_id")
        .head(10)
    )
    hit_rate, baseline = (
        len({user for user, _ in holdout_pairs.intersection(recommended_pairs)})
        / scores.user_id.nunique()
        for recommended_pairs in (
            [(row.user_id, row.item_id) for row in rows],
            zip(popular.user_id, popular.item_id),
        )
    )
    assert hit_rate >= 0.9 * baseline
    assert read_metrics(model_path) == pytest.approx(
        {"hit_rate": hit_rate, "baseline_hit_rate": baseline}
    )


def test_returns_fewer_recommendations_when_few_unseen_items_remain(
    spark, awkward_data, large_scale_plans
):
    result = tastes.learned_recommendations(
        spark, awkward_data, cut_s=EDGE_CASE_CUTOFF_S
    )
    rows = assert_top_ten(result, brute_force_scores(awkward_data, EDGE_CASE_CUTOFF_S))
    assert sum(row.user_id == 7 for row in rows) < 10


def test_recommendations_are_exact_when_most_top_candidates_are_seen(spark, tmp_path):
    # Item 0 is the most popular. The top candidates still include ten unseen items with 54 seen, but not with 55.
    interactions = [
        (user, item, item // 100)
        for user in (1, 54, 55, 63, 64, 65, 155, 195, 200)
        for item in range(user)
    ]
    events = [
        (seq, *interaction, "pv", 0) for seq, interaction in enumerate(interactions)
    ]
    write_table(tmp_path / "behavior_events.parquet", "behavior_events", events)
    assert_top_ten(
        tastes.learned_recommendations(spark, str(tmp_path)),
        brute_force_scores(str(tmp_path), CUT),
    )


def test_typical_users_are_scored_without_candidate_or_history_joins(spark, model_path):
    events = [
        (user, user * 2 + item, item % 3, "pv", 0)
        for user in range(50)
        for item in range(8)
    ]
    with recorded_plans() as plans:
        assert (
            tastes.recommend_by_taste(
                create_table_with_seq(spark, "behavior_events", events), model_path, CUT
            ).count()
            == 500
        )
    joins = [line for plan in plans for line in plan.splitlines() if "Join" in line]
    assert joins and not [
        join for join in joins if "LeftAnti" in join or "position" in join
    ]
