"""Tests for the physical plan properties that queries need to scale to large datasets."""

import re

import pytest

from lapsewise.operators import marts, quality
from lapsewise.operators.features import scoring_features, training_history
from lapsewise.operators.merges import find_new_rows
from lapsewise.plans.analyses import ANALYSES
from lapsewise.queries import dates
from lapsewise.session import checkpoint_to_shared_dir, create_small_dataframe
from lapsewise.sources.extracts import read_staging, read_star
from lapsewise.sources.tables import PAYMENTS
from tests.building import utc_timestamp, make_df, make_payment
from tests.comparing import assert_rows, collect_row_counts


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def find_table_scans(plan, table_name):
    return [node for node in plan.split("\n\n") if f"{table_name}.parquet" in node]


@pytest.mark.parametrize("name", ANALYSES)
def test_analysis_avoids_cross_joins_python_udfs_and_single_partitions(
    shuffling_spark, sample_dir, plan_of, name
):
    plan = plan_of(
        ANALYSES[name](read_star(shuffling_spark, sample_dir), dates.SNAPSHOT)
    )
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)


def test_segmentation_uses_partial_aggregation_before_shuffles(
    shuffling_spark, sample_dir, plan_of
):
    plan = plan_of(
        marts.segmentation(read_star(shuffling_spark, sample_dir), dates.TODAY)
    )
    shuffle_inputs = re.findall(r"Exchange \(\d+\)\n[ :+-]*(\w+)", plan)
    # Only the dimension table is shuffled without aggregation: it already has one row per provider.
    assert [node for node in shuffle_inputs if not node.endswith("Aggregate")] == [
        "Scan"
    ]
    assert "Window" not in plan


def test_features_push_down_date_filters_and_prune_columns(spark, sample_dir, plan_of):
    features_df = scoring_features(
        read_star(spark, sample_dir), dates.SNAPSHOT, dates.RUN_TIME
    )
    (scan,) = find_table_scans(plan_of(features_df), "fact_payments")
    assert "GreaterThanOrEqual(payment_date,2025-07-03)" in scan
    assert "LessThanOrEqual(payment_date,2025-09-30)" in scan
    assert "payment_id" not in scan and "cost_amount" not in scan


def test_backfill_scans_payments_once_for_all_snapshots(spark, sample_dir, plan_of):
    history_df = training_history(
        read_star(spark, sample_dir),
        dates.MONTHLY_SNAPSHOTS,
        dates.RUN_TIME,
        dates.SNAPSHOT,
    )
    plan = plan_of(history_df)
    assert len(find_table_scans(plan, "fact_payments")) == 1
    assert not re.search("Cartesian|NestedLoop", plan)


def test_merge_reads_only_key_column_from_fact_table(
    spark, shuffling_spark, sample_dir, plan_of
):
    for session in (spark, shuffling_spark):
        staged = read_staging(session, sample_dir)
        facts = read_star(session, sample_dir)
        plan = plan_of(find_new_rows(staged.payments, facts.payments, PAYMENTS))
        (scan,) = find_table_scans(plan, "fact_payments")
        assert "ReadSchema: struct<payment_id:string>" in scan


def test_refresh_filters_facts_with_broadcast_semi_join_before_aggregating(
    spark, sample_dir, plan_of
):
    facts = read_star(spark, sample_dir)
    rebuilt_df = checkpoint_to_shared_dir(marts.segmentation(facts, dates.TODAY))
    changed_providers_df = create_small_dataframe(
        spark, [rebuilt_df.dropna().first()[:1]], "provider_id string"
    )
    refreshed_df = marts.restated_segmentation(
        facts, rebuilt_df, changed_providers_df, dates.TODAY
    )
    plan = plan_of(refreshed_df)
    tree_lines = plan.split("\n\n")[0].splitlines()
    fact_scans = find_table_scans(plan, "fact_payments") + find_table_scans(
        plan, "fact_orders"
    )
    assert fact_scans
    for scan in fact_scans:
        (scan_index,) = (
            i for i, line in enumerate(tree_lines) if line.endswith(scan.split()[0])
        )
        assert "BroadcastHashJoin LeftSemi" in "".join(
            tree_lines[scan_index - 2 : scan_index]
        )
    assert collect_row_counts(refreshed_df) == collect_row_counts(rebuilt_df)


def test_load_audit_computes_distinct_counts_separately(spark, plan_of):
    payments = [
        *[make_payment("P1", "A", "2025-09-30")] * 2,
        make_payment("P1", "B", "2025-08-31"),
        make_payment("P2", "A", "2025-10-03"),
        make_payment("P2", "A", "2025-10-03", loaded="2025-10-04"),
    ]
    arrivals_df = quality.normalize_arrivals(
        make_df(spark, PAYMENTS.fact, payments), PAYMENTS.fact, PAYMENTS
    )
    audit_df = quality.summarize_loads(arrivals_df)
    plan = plan_of(audit_df)
    grouping_keys = re.findall(r"Keys \[\d+\]: (.*)", plan)
    assert (
        max(
            len(re.findall(r"\b(id|provider_id|month)#", keys))
            for keys in grouping_keys
        )
        == 1
    )
    assert "Expand" not in plan
    assert_rows(
        audit_df.drop("table_name"),
        [
            (utc_timestamp("2025-10-01"), 4, 2, 2, 3, -2, 31),
            (utc_timestamp("2025-10-04"), 1, 1, 1, 1, 1, 1),
        ],
    )
