"""Churn labels.

A provider's churn window starts the day after its last order's cycle ends. The label is 0 if an
order falls in the window and 1 otherwise. It is assigned only once mature, that is, once the whole
window has been observed. If observation ends at the snapshot, the label is always 1, because no
order can follow the last one. Both classes occur only if ``observed_through`` is after the snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.amounts import coalesce_zero
from lapsewise.functions.cycles import CHURN_WINDOW_DAYS
from lapsewise.functions.dates import date_array, truncate_to_month, month_sequence
from lapsewise.operators.dated import filter_date_range
from lapsewise.operators.keys import KeySet
from lapsewise.operators.terms import (
    get_latest_orders,
    build_order_terms,
    with_lapse_status,
    with_renewals,
)
from lapsewise.session import checkpoint_to_shared_dir
from lapsewise.sources.tables import Star

CYCLE_END = "expected_last_cycle_end_date"


def _cast_label(has_churned: Column) -> Column:
    return has_churned.cast("bigint")


def _get_known_provider_last_orders(
    providers_df: DataFrame, orders_df: DataFrame, snapshot: date
) -> DataFrame:
    return get_latest_orders(orders_df, snapshot).join(
        providers_df.select("provider_id"), "provider_id"
    )


def _with_days_to_return(
    last_orders_df: DataFrame,
    orders_df: DataFrame,
    snapshot: date,
    observed_through: date,
) -> DataFrame:
    """Add the days from the cycle end to the first order after it, or null if none was observed."""
    if observed_through <= snapshot:
        return last_orders_df.withColumn("days_to_return", F.lit(None).cast("int"))
    # An order after the cycle end follows the last order, so it must be dated after the snapshot.
    later_orders_df = filter_date_range(
        orders_df, "order_date", snapshot + timedelta(days=1), observed_through
    )
    order_dates_df = later_orders_df.select("provider_id", "order_date").distinct()
    gap_days = F.datediff("order_date", CYCLE_END)
    return (
        last_orders_df.join(order_dates_df, "provider_id", "left")
        .groupBy(last_orders_df.columns)
        .agg(F.min(F.when(gap_days > 0, gap_days)).alias("days_to_return"))
    )


def _has_no_return_within(window_days: Column | int) -> Column:
    return F.coalesce(F.col("days_to_return") > window_days, F.lit(True))


def snapshot_labels(
    star: Star,
    snapshot: date,
    observed_through: date,
    window_days: int = CHURN_WINDOW_DAYS,
) -> DataFrame:
    """Return the last order and label at a snapshot for each known provider with a mature label."""
    mature_df = _get_known_provider_last_orders(
        star.providers, star.orders, snapshot
    ).filter(F.date_add(CYCLE_END, window_days) <= observed_through)
    return _with_days_to_return(
        mature_df, star.orders, snapshot, observed_through
    ).withColumn("churn_label", _cast_label(_has_no_return_within(window_days)))


def history_labels(
    star: Star,
    snapshots: Sequence[date],
    observed_through: date,
    window_days: int = CHURN_WINDOW_DAYS,
) -> DataFrame:
    """Compute ``snapshot_labels`` for multiple snapshots in one pass over the orders.

    A label depends on the order term, not the snapshot, so each term is labelled once and then
    exploded to the snapshots at which it was the provider's latest.
    """
    horizon = max(observed_through, *snapshots)
    terms_df = with_lapse_status(
        build_order_terms(star.orders, horizon), horizon, window_days
    )

    def is_latest_on(snapshot: Column) -> Column:
        is_superseded = F.coalesce(F.col("next_order_date") <= snapshot, F.lit(False))
        return (F.col("order_date") <= snapshot) & ~is_superseded

    return (
        with_renewals(terms_df, window_days)
        .filter(F.col("due_date") <= observed_through)
        .join(star.providers.select("provider_id"), "provider_id")
        .select(
            "provider_id",
            F.explode(F.filter(date_array(snapshots), is_latest_on)).alias(
                "snapshot_date"
            ),
            _cast_label(F.col("renewed_on").isNull()).alias("churn_label"),
            F.col("order_date").alias("last_order_date"),
            F.col("cycle_months").alias("last_cycle_months"),
            F.col("cycle_end_date").alias(CYCLE_END),
        )
    )


def churn_status_on(
    as_of_date: Column | date,
    window_days: int = CHURN_WINDOW_DAYS,
    end: str = CYCLE_END,
) -> Column:
    """Derive the status from the cycle ``end`` column: no_order, in_cycle, overdue or churned."""
    return (
        F.when(F.col(end).isNull(), "no_order")
        .when(F.date_add(end, window_days) <= as_of_date, "churned")
        .when(F.col(end) < as_of_date, "overdue")
        .otherwise("in_cycle")
    )


def label_status(
    providers_df: DataFrame,
    orders_df: DataFrame,
    snapshot: date,
    window_days: int = CHURN_WINDOW_DAYS,
) -> DataFrame:
    """Return each known provider's last order and churn status as of a snapshot."""
    return (
        providers_df.select("provider_id")
        .join(get_latest_orders(orders_df, snapshot), "provider_id", "left")
        .withColumn("label_due_date", F.date_add(CYCLE_END, window_days))
        .withColumn("status", churn_status_on(snapshot, window_days))
        .withColumn(
            "churn_label", _cast_label(F.when(F.col("status") == "churned", True))
        )
    )


def compare_churn_definitions(
    star: Star,
    snapshot: date,
    observed_through: date,
    window_days: int = CHURN_WINDOW_DAYS,
) -> DataFrame:
    """Compare mature labels under two definitions of activity: orders, and orders or payments."""
    mature_df = checkpoint_to_shared_dir(
        _get_known_provider_last_orders(star.providers, star.orders, snapshot)
        .filter(F.date_add(CYCLE_END, window_days) <= observed_through)
        .select("provider_id", CYCLE_END)
    )
    window_months = month_sequence(
        F.date_add(CYCLE_END, 1), F.date_add(CYCLE_END, window_days)
    )
    window_keys = KeySet(
        mature_df.withColumn("month", F.explode(window_months)),
        ["provider_id", "month"],
    )

    def select_activity(df: DataFrame, date_col: str, is_order: bool) -> DataFrame:
        observed_df = filter_date_range(df, date_col, last=observed_through)
        return window_keys.screen(
            observed_df.withColumn("month", truncate_to_month(date_col))
        ).select(
            "provider_id",
            F.col(date_col).alias("day"),
            F.lit(is_order).alias("is_order"),
        )

    daily_activity_df = (
        select_activity(star.orders, "order_date", True)
        .unionByName(select_activity(star.payments, "payment_date", False))
        .groupBy("provider_id", "day", "is_order")
        .count()
    )
    in_window = F.datediff("day", CYCLE_END).between(1, window_days)
    order_count = coalesce_zero(
        F.sum(F.when(in_window & F.col("is_order"), F.col("count")))
    )
    payment_count = coalesce_zero(
        F.sum(F.when(in_window & ~F.col("is_order"), F.col("count")))
    )
    return (
        mature_df.join(daily_activity_df, "provider_id", "left")
        .groupBy("provider_id", CYCLE_END)
        .agg(
            order_count.alias("orders_in_window"),
            payment_count.alias("payments_in_window"),
            _cast_label(order_count == 0).alias("label_orders"),
            _cast_label(order_count + payment_count == 0).alias(
                "label_orders_and_payments"
            ),
        )
    )


def window_sweep(
    providers_df: DataFrame,
    orders_df: DataFrame,
    snapshot: date,
    observed_through: date,
    window_lengths: Sequence[int],
) -> DataFrame:
    """Count labelled and churned providers by cycle length for each churn window length."""
    last_orders_df = _get_known_provider_last_orders(providers_df, orders_df, snapshot)
    window_days = F.col("window_days").cast("int")
    is_mature = F.date_add(CYCLE_END, window_days) <= observed_through
    return (
        _with_days_to_return(last_orders_df, orders_df, snapshot, observed_through)
        .withColumn(
            "window_days",
            F.explode(F.lit(sorted(set(window_lengths))).cast("array<bigint>")),
        )
        .groupBy("window_days", "last_cycle_months")
        .agg(
            F.count("*").alias("providers"),
            F.count_if(is_mature).alias("labelled"),
            F.count_if(is_mature & _has_no_return_within(window_days)).alias("churned"),
        )
        .withColumn("churn_rate", F.try_divide("churned", "labelled"))
    )
