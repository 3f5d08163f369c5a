"""Churn labels, features and the training table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from lapsewise.functions.cycles import CHURN_WINDOW_DAYS
from lapsewise.operators import features, labels
from lapsewise.operators.aliases import provider_aliases
from lapsewise.plans.install import create_scratch_warehouse
from lapsewise.plans.load import load_star
from lapsewise.plans.scoring import get_scoring_snapshot_date
from lapsewise.plans.training import backfill, backfill_windows, write_snapshot
from lapsewise.queries import dates
from lapsewise.sources.extracts import read_extract, read_staging, read_star
from lapsewise.sources.tables import (
    DIM_PROVIDERS,
    FACT_ORDERS,
    STAR_TABLES,
    TRAINING_DATA,
    WINDOW_HISTORY,
)
from lapsewise.sources.warehouse import Warehouse

FEATURE_WINDOWS = (30, 60, 90, 180)


def _read_providers_and_orders(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_extract(spark, data_dir, table) for table in (DIM_PROVIDERS, FACT_ORDERS)
    ]


def churn_training_slice(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot: date = dates.SNAPSHOT,
    window_days: int = CHURN_WINDOW_DAYS,
    run_time: datetime = dates.RUN_TIME,
) -> DataFrame:
    """Build a snapshot labeled without lookahead, so it contains only already churned providers."""
    warehouse = Warehouse.scratch(spark)
    write_snapshot(
        warehouse, read_star(spark, data_dir), snapshot, run_time, None, window_days
    )
    return warehouse.read(TRAINING_DATA)


def churn_training_slice_observed(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot: date = dates.PAST_SNAPSHOT,
    observed_through: date = dates.SNAPSHOT,
    window_days: int = CHURN_WINDOW_DAYS,
    run_time: datetime = dates.RUN_TIME,
) -> DataFrame:
    """Build a snapshot with forward-looking labels, so it includes both churn and renewals."""
    warehouse = Warehouse.scratch(spark)
    star = read_star(spark, data_dir)
    write_snapshot(warehouse, star, snapshot, run_time, observed_through, window_days)
    return warehouse.read(TRAINING_DATA)


def churn_training_history(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshots: Sequence[date] = dates.MONTHLY_SNAPSHOTS,
    observed_through: date = dates.SNAPSHOT,
    run_time: datetime = dates.RUN_TIME,
) -> DataFrame:
    """Backfill multiple snapshots with forward-looking labels in one job."""
    warehouse = Warehouse.scratch(spark)
    backfill(
        warehouse, read_star(spark, data_dir), snapshots, run_time, observed_through
    )
    return warehouse.read(TRAINING_DATA)


def churn_snapshot_rerun(
    spark: SparkSession,
    data_dir: str,
    *,
    kept: date = date(2025, 6, 30),
    rerun: date = dates.SNAPSHOT,
) -> DataFrame:
    """Write two snapshots, load late-arriving rows from staging, and recompute only ``rerun``."""
    warehouse = create_scratch_warehouse(spark, data_dir, *STAR_TABLES)
    for snapshot in (kept, rerun):
        write_snapshot(warehouse, warehouse.star(), snapshot, dates.PREVIOUS_RUN_TIME)
    load_star(warehouse, read_staging(spark, data_dir), dates.RUN_TIME)
    write_snapshot(warehouse, warehouse.star(), rerun, dates.RUN_TIME)
    return warehouse.read(TRAINING_DATA)


def churn_scoring_features(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = dates.SCORING_DATE,
    run_time: datetime = dates.RUN_TIME,
) -> DataFrame:
    """Return every provider's scoring features as of the day before ``run_date``."""
    star = read_star(spark, data_dir)
    return features.scoring_features(
        star, get_scoring_snapshot_date(run_date), run_time
    )


def churn_window_features(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot: date = dates.SNAPSHOT,
    windows: Sequence[int] = FEATURE_WINDOWS,
) -> DataFrame:
    """Return every provider's payment, order and margin features over several trailing windows."""
    return features.window_features(read_star(spark, data_dir), snapshot, windows)


def churn_window_history(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshots: Sequence[date] = dates.MONTHLY_SNAPSHOTS,
    observed_through: date = dates.SNAPSHOT,
    windows: Sequence[int] = FEATURE_WINDOWS,
) -> DataFrame:
    """Backfill labels and trailing-window features for multiple snapshots."""
    warehouse = Warehouse.scratch(spark)
    backfill_windows(
        warehouse, read_star(spark, data_dir), snapshots, observed_through, windows
    )
    return warehouse.read(WINDOW_HISTORY)


def provider_id_aliases(
    spark: SparkSession, data_dir: str, *, snapshot: date = dates.SNAPSHOT
) -> DataFrame:
    """Find IDs that differ only in case or surrounding spaces, and flag resulting false churn."""
    return provider_aliases(read_star(spark, data_dir), snapshot)


def churn_label_status(
    spark: SparkSession, data_dir: str, *, snapshot: date = dates.SNAPSHOT
) -> DataFrame:
    """Return every provider's last order and label status, to explain exclusions from training."""
    return labels.label_status(*_read_providers_and_orders(spark, data_dir), snapshot)


def churn_label_orders_and_payments(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot: date = dates.PAST_SNAPSHOT,
    observed_through: date = dates.SNAPSHOT,
) -> DataFrame:
    """Label each provider under two churn definitions: no orders, and no orders or payments."""
    return labels.compare_churn_definitions(
        read_star(spark, data_dir), snapshot, observed_through
    )


def churn_window_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot: date = dates.PAST_SNAPSHOT,
    observed_through: date = dates.SNAPSHOT,
    windows: Sequence[int] = (30, 60, 90, 120, 180),
) -> DataFrame:
    """Compare the labels and churn rate of each cycle across churn window lengths."""
    providers, orders = _read_providers_and_orders(spark, data_dir)
    return labels.window_sweep(providers, orders, snapshot, observed_through, windows)


def churn_feature_restatement(
    spark: SparkSession, data_dir: str, *, snapshot: date = dates.SNAPSHOT
) -> DataFrame:
    """Return the providers whose features changed due to data loaded after the snapshot day."""
    load_cutoff = datetime.combine(snapshot + timedelta(days=1), time(), timezone.utc)
    return features.restated_features(read_star(spark, data_dir), snapshot, load_cutoff)


def overdue_revenue_at_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot: date = dates.SNAPSHOT,
    size: int = features.CALL_LIST_SIZE,
) -> DataFrame:
    """Return a call list of the highest-value providers that are overdue but not yet churned."""
    return features.overdue_call_list(read_star(spark, data_dir), snapshot, size)
