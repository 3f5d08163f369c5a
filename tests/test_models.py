"""Tests that validate the models against exact solutions and held-out labels."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from lapsewise import Warehouse
from lapsewise.models import churn
from lapsewise.models.clusters import CLUSTERING_FEATURES, cluster_providers
from lapsewise.models.evaluation import calibration
from lapsewise.operators.features import (
    scoring_features,
    training_history,
    training_slice,
)
from lapsewise.operators.marts import segmentation
from lapsewise.plans import scoring
from lapsewise.queries import dates, models
from lapsewise.queries.ingestion_sql import FEATURES_AFTER_DAILY_RUN
from lapsewise.session import create_small_dataframe
from lapsewise.sources.extracts import read_star
from lapsewise.sources.tables import (
    BACKTEST_REPORTS,
    CHURN_SCORES,
    PROVIDER_SEGMENTATION,
    Star,
)
from tests.building import RUN_TIME, make_df, to_decimal, order, star
from tests.comparing import assert_rows, run_sql


@pytest.fixture(scope="module")
def facts(spark, sample_dir):
    return read_star(spark, sample_dir)


@pytest.fixture(scope="module")
def history(facts):
    return training_history(facts, dates.MONTHLY_SNAPSHOTS, RUN_TIME, dates.SNAPSHOT)


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    """Run the predefined model queries concurrently and yield a function to fetch their rows."""
    queries = (
        models.landing_to_churn_scores,
        models.churn_model_backtest,
        models.churn_model_calibration,
        models.churn_model_score,
        models.churn_score_reasons,
    )
    with ThreadPoolExecutor() as pool:
        futures = {
            q: pool.submit(lambda q=q: q(spark, sample_dir).collect()) for q in queries
        }
        yield lambda query: futures[query].result()


def to_numpy_matrix(df, *columns):
    return df.select(*columns).toArrow().to_pandas().to_numpy(float)


def fit_newton_weights(features, labels):
    stddev = features.std(axis=0, ddof=1)
    scaled = (features - features.mean(axis=0)) / np.where(stddev > 0, stddev, 1)
    x = np.column_stack([scaled, np.ones(len(labels))])
    penalty = np.diag([0.01] * features.shape[1] + [0])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - labels) / len(labels) + penalty @ weights
        weights -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x / len(labels) + penalty, gradient
        )
    return dict(zip([*churn.INPUT_FEATURES, "intercept"], weights))


def roc_area(scores, labels):
    pairwise_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return (np.sign(pairwise_diffs).mean() + 1) / 2


def run_backtest(facts):
    warehouse = Warehouse.scratch(facts.orders.sparkSession)
    predictions_df = scoring.backtest(
        warehouse,
        facts,
        dates.MONTHLY_SNAPSHOTS,
        dates.PAST_SNAPSHOT,
        dates.SNAPSHOT,
        RUN_TIME,
    )
    return predictions_df, warehouse.read(BACKTEST_REPORTS)


def test_baseline_weights_match_newton_solution(spark, sample_dir, history):
    matrix = to_numpy_matrix(history, "churn_label", *churn.INPUT_FEATURES)
    actual = dict(models.churn_model_weights(spark, sample_dir).collect())
    assert actual == pytest.approx(
        fit_newton_weights(matrix[:, 1:], matrix[:, 0]), abs=2e-4
    )


def test_constant_feature_has_zero_weight(spark):
    matrix = np.random.default_rng(0).integers(0, 2, (60, 8)) * [
        1,
        1,
        0,
        1,
        1,
        1,
        1,
        1e12,
    ]
    matrix[:, 2] = 3
    schema = ", ".join(
        f"{name} double" for name in ("churn_label", *churn.INPUT_FEATURES)
    )
    actual = dict(
        churn.fit_baseline_weights(
            create_small_dataframe(spark, matrix.tolist(), schema)
        ).collect()
    )
    assert actual["last_cycle_months"] == 0
    assert actual == pytest.approx(
        fit_newton_weights(matrix[:, 1:], matrix[:, 0]), abs=2e-4
    )


def test_backtest_meets_baseline_thresholds_and_reports_metrics(facts, history):
    predictions_df, report_df = run_backtest(facts)
    labels, probabilities, recency = to_numpy_matrix(
        predictions_df, "churn_label", "churn_probability", "days_since_last_order"
    ).T
    mature_label_filter = "snapshot_date < '2024-12-31' AND expected_last_cycle_end_date + 90 <= '2024-12-31'"
    churn_rate = to_numpy_matrix(
        history.where(mature_label_filter), "churn_label"
    ).mean()
    model_mse = ((labels - probabilities) ** 2).mean()
    baseline_mse = ((labels - churn_rate) ** 2).mean()
    assert len(labels) >= 500
    assert model_mse <= 0.75 * baseline_mse
    assert roc_area(probabilities, labels) >= roc_area(recency, labels) - 0.02
    assert {
        row.predictor: (row.mean_squared_error, row.roc_area)
        for row in report_df.collect()
    } == {
        "model": pytest.approx((model_mse, roc_area(probabilities, labels))),
        "training_churn_rate": pytest.approx((baseline_mse, 0.5)),
        "days_since_last_order": (None, pytest.approx(roc_area(recency, labels))),
    }


def test_backtest_does_not_leak_data_after_cutoff(spark, odd_dir):
    providers_df, payments_df, orders_df = all_facts = read_star(spark, odd_dir)
    past_facts = Star(
        providers_df,
        payments_df.where(payments_df.payment_date <= dates.PAST_SNAPSHOT),
        orders_df.where(orders_df.order_date <= dates.PAST_SNAPSHOT),
    )
    scores_with_future, scores_without_future = (
        dict(
            run_backtest(input_facts)[0]
            .select("provider_id", "churn_probability")
            .collect()
        )
        for input_facts in (all_facts, past_facts)
    )
    assert len(set(scores_without_future.values())) > 1
    assert scores_with_future == pytest.approx(scores_without_future, abs=1e-6)


def test_backtest_and_calibration_queries_are_consistent(results):
    predictions, buckets = map(
        results, (models.churn_model_backtest, models.churn_model_calibration)
    )
    labels, probabilities = np.array([row[1:] for row in predictions]).T
    assert roc_area(probabilities, labels) > 0.8
    assert [sum(bucket[column] for bucket in buckets) for column in (1, 2)] == [
        len(labels),
        labels.sum(),
    ]
    assert sum(bucket[1] * bucket[3] for bucket in buckets) == pytest.approx(
        probabilities.sum(), rel=1e-4
    )


def test_reasons_match_saved_scores_and_flag_retainable_providers(results):
    scores = {
        row.provider_id: row.churn_probability
        for row in results(models.churn_model_score)
    }
    reasons = results(models.churn_score_reasons)
    assert {row.can_be_kept for row in reasons} == {True, False}
    for row in reasons:
        days_overdue = (row.snapshot_date - row.expected_last_cycle_end_date).days
        assert (row.status == "churned") == (days_overdue >= 90) != row.can_be_kept
        assert (
            0.5
            <= row.churn_probability
            == pytest.approx(scores[row.provider_id], abs=1e-4)
        )


def test_daily_run_scores_merged_warehouse(results, sample_dir):
    scores = results(models.landing_to_churn_scores)
    _, features = run_sql(FEATURES_AFTER_DAILY_RUN, sample_dir)
    assert sorted(row[:-1] for row in scores) == sorted(row[:-1] for row in features)
    scores_by_label = {True: [], False: []}
    for row in scores:
        assert (row.churn_probability is None) == (row.last_order_date is None)
        if row.last_order_date:
            days_overdue = (row.snapshot_date - row.expected_last_cycle_end_date).days
            scores_by_label[days_overdue >= 90].append(row.churn_probability)
    assert np.mean(scores_by_label[True]) - np.mean(scores_by_label[False]) >= 0.3


def test_saved_scores_are_higher_for_churned_providers(results, facts):
    scores = results(models.churn_model_score)
    assert len(scores) == facts.providers.count()
    scores_by_label = {True: [], False: []}
    for _, snapshot, cycle_end, probability in scores:
        assert (probability is None) == (cycle_end is None)
        if cycle_end:
            scores_by_label[(snapshot - cycle_end).days >= 90].append(probability)
    assert np.mean(scores_by_label[True]) - np.mean(scores_by_label[False]) >= 0.3


def test_reasons_are_top_positive_log_odds_contributions_relative_to_mean(
    facts, history
):
    model = churn.fit(history)
    features_df = scoring_features(facts, dates.SNAPSHOT, RUN_TIME)
    at_risk_df = churn.predict(model, features_df, "provider_id", *churn.INPUT_FEATURES)
    at_risk_df = at_risk_df.where("churn_probability >= 0.5").orderBy("provider_id")

    def build_log_features(df):
        inputs = to_numpy_matrix(df, *churn.INPUT_FEATURES)
        days_overdue = np.maximum(inputs[:, 0] - np.ceil(inputs[:, 1] * 365.25 / 12), 0)
        values = np.column_stack([inputs, days_overdue])
        return np.sign(values) * np.log1p(np.abs(values))

    lifts = (
        build_log_features(at_risk_df) - build_log_features(history).mean(axis=0)
    ) / build_log_features(history).std(axis=0, ddof=1)
    lifts *= model.stages[-1].coefficients.toArray()
    expected = {
        (row.provider_id, rank, churn.SCORING_MODEL_FEATURES[feature_index]): row_lifts[
            feature_index
        ]
        for row, row_lifts in zip(at_risk_df.collect(), lifts)
        for rank, feature_index in enumerate(np.argsort(-row_lifts)[:3], 1)
        if row_lifts[feature_index] > 0
    }
    reasons = churn.explain_predictions(model, features_df).collect()
    actual = {
        (row.provider_id, row.reason_rank, row.feature): row.log_odds_lift
        for row in reasons
    }
    assert actual and actual == pytest.approx(expected)


def test_single_class_training_data_yields_neutral_model(spark, warehouse):
    facts = star(spark, ["A", "Idle"], orders=[order("O", "A", "2024-01-01")])
    training_df = training_slice(facts, dates.SNAPSHOT, RUN_TIME)
    assert churn.fit_baseline_weights(training_df).isEmpty()
    scoring.train_model(warehouse, training_df, "first")
    scoring.score_providers(warehouse, facts, "first", dates.SCORING_DATE, RUN_TIME)
    scores_df = warehouse.read(CHURN_SCORES).select("provider_id", "churn_probability")
    assert_rows(scores_df, [("A", 0.5), ("Idle", None)])
    assert churn.explain_predictions(
        scoring.load_model(warehouse, "first"), training_df
    ).isEmpty()


def test_calibration_assigns_probability_one_to_top_bucket(spark):
    rows = [(0, 0.0), (1, 0.25), (0, 0.5), (1, 1.0), (1, 0.75), (1, 0.75)]
    predictions_df = create_small_dataframe(
        spark, rows, "churn_label bigint, churn_probability double"
    )
    assert_rows(
        calibration(predictions_df, 2),
        [(0.0, 2, 1, 0.125, 0.5), (0.5, 4, 3, 0.75, 0.75)],
    )


def test_clusters_are_compact_and_report_distance_to_assigned_centroid(
    spark, sample_dir, facts
):
    profiles_df = segmentation(facts, dates.TODAY).dropna(subset=CLUSTERING_FEATURES)
    clustered_df = profiles_df.join(
        models.provider_clusters(spark, sample_dir), "provider_id", "full"
    )
    matrix = to_numpy_matrix(clustered_df, "cluster", "distance", *CLUSTERING_FEATURES)
    assignments, distances, points = (
        matrix[:, 0].astype(int),
        matrix[:, 1],
        matrix[:, 2:].copy(),
    )
    points[:, :3] = np.sign(points[:, :3]) * np.log1p(np.abs(points[:, :3]))
    points = (points - points.mean(axis=0)) / points.std(axis=0, ddof=1)
    assert set(assignments) == set(range(5))
    centroids = np.array(
        [points[assignments == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    assert distances == pytest.approx(
        np.linalg.norm(points - centroids[assignments], axis=1)
    )
    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest == assignments).mean() >= 0.97
    assert (distances**2).sum() <= 0.5 * (points**2).sum()


@pytest.mark.parametrize("distinct_points", [0, 1, 3, 5])
def test_up_to_k_distinct_points_form_separate_clusters(spark, distinct_points):
    constants = {
        "current_cycle_months": 3,
        **dict.fromkeys(CLUSTERING_FEATURES[:3], to_decimal("0.10")),
    }
    profiles = [
        {"provider_id": f"{point}", "days_since_last_order": 10**point, **constants}
        for point in range(distinct_points)
        for _ in range(1 if point else 300)
    ]
    actual = cluster_providers(
        make_df(spark, PROVIDER_SEGMENTATION, profiles)
    ).collect()
    assert len(actual) == len(profiles)
    assert (
        len({row.cluster for row in actual})
        == len({row[:2] for row in actual})
        == distinct_points
    )
    assert all(row.distance == pytest.approx(0, abs=1e-9) for row in actual)
