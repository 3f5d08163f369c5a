"""Tests for churn labels and features at window boundaries, and for the training table."""

from collections import Counter
from datetime import timedelta

import pytest

from lapsewise.operators.features import (
    scoring_features,
    training_history,
    training_slice,
)
from lapsewise.operators.labels import label_status, snapshot_labels
from lapsewise.plans.training import backfill, write_snapshot
from lapsewise.sources.extracts import read_star
from lapsewise.sources.tables import TRAINING_DATA, Star
from tests.building import (
    RUN_TIME,
    day,
    to_decimal,
    order,
    make_payment,
    star,
    stopped_before_writing,
)
from tests.comparing import assert_rows, collect_row_counts

SNAPSHOT_DATE = day("2025-09-30")


def add_days(start, days):
    return str(start + timedelta(days))


def test_only_orders_within_window_after_cycle_end_prevent_churn(spark):
    cycle_end = day("2025-02-28")
    labels = {"-1": 1, "0": 1, "1": 0, "90": 0, "91": 1}
    orders = [order("first", gap, "2024-08-31", cycle=6) for gap in labels]
    orders += [order("second", gap, add_days(cycle_end, int(gap))) for gap in labels]
    labels_df = snapshot_labels(
        star(spark, labels, orders=orders), day("2024-12-31"), SNAPSHOT_DATE
    )
    assert_rows(labels_df.select("provider_id", "churn_label"), list(labels.items()))


def test_label_is_finalized_on_last_day_of_churn_window(spark):
    expected = {
        "-1": "no_order",
        "0": "in_cycle",
        "1": "overdue",
        "89": "overdue",
        "90": "churned",
    }
    rows = [
        order("O", age, add_days(SNAPSHOT_DATE, -int(age)), cycle=0) for age in expected
    ]
    facts = star(spark, expected, orders=[*rows, order("O", "unknown", "2020-01-01")])
    status_df = label_status(facts.providers, facts.orders, SNAPSHOT_DATE)
    assert_rows(status_df.select("provider_id", "status"), list(expected.items()))
    training_df = training_slice(facts, SNAPSHOT_DATE, RUN_TIME)
    assert_rows(training_df.select("provider_id", "churn_label"), [("90", 1)])


def test_features_respect_lookback_window_boundaries(spark):
    profit_by_age = {-1: "100", 0: "1", 1: None, 2: "0", 89: "1", 90: "100"}
    type_by_age = {-1: "future", 0: "a", 1: "a", 2: None, 179: "A", 180: "old"}
    facts = star(
        spark,
        ["A", "Idle"],
        [
            make_payment("P", "A", add_days(SNAPSHOT_DATE, -age), profit=p)
            for age, p in profit_by_age.items()
        ],
        [
            order("O", "A", add_days(SNAPSHOT_DATE, -age), order_type=t)
            for age, t in type_by_age.items()
        ],
    )
    features_df = scoring_features(facts, SNAPSHOT_DATE, RUN_TIME)
    assert_rows(
        features_df.drop("snapshot_date", "feature_generation_timestamp"),
        [
            (
                "A",
                SNAPSHOT_DATE,
                0,
                3,
                day("2025-12-30"),
                40,
                to_decimal("0.666666667"),
                4,
                4,
                2,
            ),
            ("Idle", None, None, None, None, 0, 0, 0, 0, 0),
        ],
    )


def test_features_do_not_leak_post_snapshot_data(spark, odd_dir):
    snapshot = day("2025-01-01")
    facts = read_star(spark, odd_dir)
    point_in_time_facts = Star(
        facts.providers,
        facts.payments.filter(facts.payments.payment_date <= snapshot),
        facts.orders.filter(facts.orders.order_date <= snapshot),
    )
    training_rows = collect_row_counts(
        training_slice(facts, snapshot, RUN_TIME, SNAPSHOT_DATE).drop("churn_label")
    )
    assert training_rows and training_rows <= collect_row_counts(
        scoring_features(point_in_time_facts, snapshot, RUN_TIME)
    )


@pytest.mark.parametrize(
    ("horizon", "window_days"), [("2026-06-30", 90), ("2025-04-03", 30)]
)
def test_backfill_matches_individual_snapshot_runs(
    spark, odd_dir, horizon, window_days
):
    facts = read_star(spark, odd_dir)
    snapshots = [day("2024-10-02"), day("2025-01-01"), SNAPSHOT_DATE]
    args = (RUN_TIME, day(horizon), window_days)
    snapshot_results = [
        collect_row_counts(training_slice(facts, snapshot, *args))
        for snapshot in snapshots
    ]
    assert all(snapshot_results)
    assert collect_row_counts(training_history(facts, snapshots * 2, *args)) == sum(
        snapshot_results, Counter()
    )


def test_reruns_overwrite_only_their_snapshots_even_when_empty(spark, warehouse):
    snapshots = [day("2025-08-31"), SNAPSHOT_DATE]
    lapsed_order = order("O1", "A", "2025-01-01")
    initial_facts = star(spark, ["A"], orders=[lapsed_order])
    backfill(warehouse, initial_facts, snapshots, RUN_TIME, SNAPSHOT_DATE)
    with stopped_before_writing(TRAINING_DATA):
        backfill(warehouse, initial_facts, snapshots, RUN_TIME, SNAPSHOT_DATE)
    backfill(warehouse, initial_facts, snapshots, RUN_TIME, SNAPSHOT_DATE)
    assert warehouse.read(TRAINING_DATA).count() == 2

    renewed_facts = star(
        spark, ["A"], orders=[lapsed_order, order("O2", "A", "2025-08-01")]
    )
    write_snapshot(warehouse, renewed_facts, SNAPSHOT_DATE, RUN_TIME)
    assert_rows(
        warehouse.read(TRAINING_DATA).select("snapshot_date"), [(day("2025-08-31"),)]
    )
