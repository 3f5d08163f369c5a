"""Filter fact rows by business date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.dates import date_array, window_start
from lapsewise.sources.schema import by_month

# Largest calendar to broadcast. At two dates per row, this is a few megabytes.
_BROADCAST_CALENDAR_ROWS = 200_000


def filter_date_range(
    df: DataFrame, date_col: str, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Return rows dated from ``first`` to ``last`` inclusive. Both bounds are optional.

    Spark cannot infer the month partition from a date filter. If the month column is present, the
    bounds are also applied to it to enable partition pruning.
    """
    month_col = by_month(date_col).name
    if first:
        df = df.filter(F.col(date_col) >= first)
        if month_col in df.columns:
            df = df.filter(F.col(month_col) >= first.replace(day=1))
    if last:
        df = df.filter(F.col(date_col) <= last)
        if month_col in df.columns:
            df = df.filter(F.col(month_col) <= last)
    return df


def filter_trailing_window(
    df: DataFrame, date_col: str, snapshot: date, days: int
) -> DataFrame:
    """Return rows in the trailing window of ``days`` days, up to and including ``snapshot``."""
    return filter_date_range(df, date_col, window_start(snapshot, days), snapshot)


def join_snapshot_windows(
    df: DataFrame, date_col: str, snapshots: Sequence[date], days: int
) -> DataFrame:
    """Repeat each row for every snapshot whose window contains it, adding ``snapshot_date``.

    Uses an equi-join with a calendar of (day, snapshot) pairs, so each row is paired only with the
    few relevant snapshots. The calendar's size depends only on ``snapshots`` and ``days``.
    """
    window_dates = F.sequence(
        F.date_sub("snapshot_date", days - 1), F.col("snapshot_date")
    )
    calendar_df = (
        df.sparkSession.range(1, numPartitions=1)
        .select(F.explode(date_array(snapshots)).alias("snapshot_date"))
        .withColumn(date_col, F.explode(window_dates))
    )
    if len(snapshots) * days <= _BROADCAST_CALENDAR_ROWS:
        calendar_df = F.broadcast(calendar_df)
    else:
        calendar_df = calendar_df.hint("merge")
    filtered_df = filter_date_range(
        df, date_col, window_start(min(snapshots), days), max(snapshots)
    )
    return filtered_df.join(calendar_df, date_col)
