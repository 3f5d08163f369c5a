"""Populate the churn training table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from lapsewise.functions.cycles import CHURN_WINDOW_DAYS
from lapsewise.operators.features import (
    training_history,
    training_slice,
    window_history,
)
from lapsewise.sources.tables import TRAINING_DATA, WINDOW_HISTORY, Star
from lapsewise.sources.warehouse import Warehouse


def write_snapshot(
    warehouse: Warehouse,
    star: Star,
    snapshot: date,
    run_time: datetime,
    observed_through: date | None = None,
    window_days: int = CHURN_WINDOW_DAYS,
) -> None:
    """Write a snapshot to its own partition of the training table.

    Rerunning a snapshot overwrites only that partition, even if the new result is empty.
    """
    rows = training_slice(star, snapshot, run_time, observed_through, window_days)
    warehouse.replace(TRAINING_DATA, rows, snapshot_date=[snapshot])


def backfill(
    warehouse: Warehouse,
    star: Star,
    snapshots: Sequence[date],
    run_time: datetime,
    observed_through: date,
    window_days: int = CHURN_WINDOW_DAYS,
) -> None:
    """Backfill multiple snapshots in one job, overwriting any that already exist."""
    rows = training_history(star, snapshots, run_time, observed_through, window_days)
    warehouse.replace(TRAINING_DATA, rows, snapshot_date=snapshots)


def backfill_windows(
    warehouse: Warehouse,
    star: Star,
    snapshots: Sequence[date],
    observed_through: date,
    windows: Sequence[int],
) -> None:
    """Backfill multi-window features for ``snapshots``, overwriting any that already exist."""
    rows = window_history(star, snapshots, observed_through, windows)
    warehouse.replace(WINDOW_HISTORY, rows, snapshot_date=snapshots)
