"""Point-in-time feature definitions shared by training, scoring and streaming."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.amounts import mean, coalesce_zero, safe_divide, total
from lapsewise.functions.cycles import CHURN_WINDOW_DAYS, cycle_end, latest_order
from lapsewise.functions.dates import days_between, window_start
from lapsewise.operators.dated import (
    filter_date_range,
    filter_trailing_window,
    join_snapshot_windows,
)
from lapsewise.operators.labels import (
    CYCLE_END,
    history_labels,
    label_status,
    snapshot_labels,
)
from lapsewise.operators.terms import get_latest_orders
from lapsewise.sources.tables import TRAINING_DATA, WINDOW_HISTORY, Star

# Trailing window lengths in days, including the snapshot date.
PAYMENT_WINDOW_DAYS = 90
ORDER_WINDOW_DAYS = 180

CALL_LIST_SIZE = 50

WINDOW_FEATURES = (
    "total_revenue_last_90d",
    "avg_profit_last_90d",
    "num_payments_last_90d",
    "total_orders_last_180d",
    "distinct_order_types_last_180d",
)
SCORING_COLUMNS = [
    column for column in TRAINING_DATA.columns if column != "churn_label"
]


def payment_features() -> list[Column]:
    """Return the aggregate expressions for a provider's payments in one window."""
    return [
        coalesce_zero(total("total_amount")).alias("total_revenue_last_90d"),
        coalesce_zero(mean("profit_amount")).alias("avg_profit_last_90d"),
        F.count("*").alias("num_payments_last_90d"),
    ]


def order_features() -> list[Column]:
    """Return the aggregate expressions for a provider's orders in one window."""
    return [
        F.count("*").alias("total_orders_last_180d"),
        F.count_distinct("order_type").alias("distinct_order_types_last_180d"),
    ]


def recent_payments(payments_df: DataFrame, snapshot: date) -> DataFrame:
    """Compute payment features as of a snapshot for each provider with a payment in the window."""
    recent_df = filter_trailing_window(
        payments_df, "payment_date", snapshot, PAYMENT_WINDOW_DAYS
    )
    return recent_df.groupBy("provider_id").agg(*payment_features())


def _with_features(
    df: DataFrame,
    payments_df: DataFrame,
    orders_df: DataFrame,
    keys: list[str],
    run_time: datetime,
) -> DataFrame:
    return (
        df.join(payments_df.groupBy(keys).agg(*payment_features()), keys, "left")
        .join(orders_df.groupBy(keys).agg(*order_features()), keys, "left")
        .withColumns(
            {
                **{feature: coalesce_zero(feature) for feature in WINDOW_FEATURES},
                "days_since_last_order": days_between(
                    "last_order_date", "snapshot_date"
                ),
                "feature_generation_timestamp": F.lit(run_time),
            }
        )
    )


def _with_snapshot_features(
    df: DataFrame, star: Star, snapshot: date, run_time: datetime
) -> DataFrame:
    return _with_features(
        df.withColumn("snapshot_date", F.lit(snapshot)),
        filter_trailing_window(
            star.payments, "payment_date", snapshot, PAYMENT_WINDOW_DAYS
        ),
        filter_trailing_window(star.orders, "order_date", snapshot, ORDER_WINDOW_DAYS),
        ["provider_id"],
        run_time,
    )


def scoring_features(star: Star, snapshot: date, run_time: datetime) -> DataFrame:
    """Compute the training features, without the label, for every known provider."""
    providers_df = star.providers.select("provider_id").join(
        get_latest_orders(star.orders, snapshot), "provider_id", "left"
    )
    return _with_snapshot_features(providers_df, star, snapshot, run_time).select(
        SCORING_COLUMNS
    )


def training_slice(
    star: Star,
    snapshot: date,
    run_time: datetime,
    observed_through: date | None = None,
    window_days: int = CHURN_WINDOW_DAYS,
) -> DataFrame:
    """Build labels and features for one snapshot. Only the label may use post-snapshot data."""
    labels_df = snapshot_labels(
        star, snapshot, observed_through or snapshot, window_days
    )
    return _with_snapshot_features(labels_df, star, snapshot, run_time).select(
        TRAINING_DATA.columns
    )


def training_history(
    star: Star,
    snapshots: Sequence[date],
    run_time: datetime,
    observed_through: date,
    window_days: int = CHURN_WINDOW_DAYS,
) -> DataFrame:
    """Build ``training_slice`` for all snapshots, using no more scans than a single snapshot."""
    if not snapshots:
        raise ValueError("Name at least one snapshot.")
    return _with_features(
        history_labels(star, snapshots, observed_through, window_days),
        join_snapshot_windows(
            star.payments, "payment_date", snapshots, PAYMENT_WINDOW_DAYS
        ),
        join_snapshot_windows(star.orders, "order_date", snapshots, ORDER_WINDOW_DAYS),
        ["provider_id", "snapshot_date"],
        run_time,
    ).select(TRAINING_DATA.columns)


def window_features(
    star: Star, snapshot: date, window_lengths: Sequence[int]
) -> DataFrame:
    """Compute payment and order features, with one row per known provider and trailing window."""
    providers_df, payments_df, orders_df = (
        df.withColumn("snapshot_date", F.lit(snapshot))
        for df in (
            star.providers.select("provider_id"),
            filter_trailing_window(
                star.payments, "payment_date", snapshot, max(window_lengths)
            ),
            filter_trailing_window(
                star.orders, "order_date", snapshot, max(window_lengths)
            ),
        )
    )
    return _aggregate_per_window(
        providers_df, payments_df, orders_df, ["provider_id"], window_lengths
    ).drop("snapshot_date")


def window_history(
    star: Star,
    snapshots: Sequence[date],
    observed_through: date,
    window_lengths: Sequence[int],
) -> DataFrame:
    """Compute ``window_features`` and the label for each labelled provider at each snapshot."""
    if not snapshots:
        raise ValueError("Name at least one snapshot.")
    keys = ["provider_id", "snapshot_date"]
    return _aggregate_per_window(
        history_labels(star, snapshots, observed_through).select(*keys, "churn_label"),
        join_snapshot_windows(
            star.payments, "payment_date", snapshots, max(window_lengths)
        ),
        join_snapshot_windows(
            star.orders, "order_date", snapshots, max(window_lengths)
        ),
        keys,
        window_lengths,
    ).select(WINDOW_HISTORY.columns)


def _aggregate_per_window(
    df: DataFrame,
    payments_df: DataFrame,
    orders_df: DataFrame,
    keys: list[str],
    window_lengths: Sequence[int],
) -> DataFrame:
    """Return features per input row and window, given facts covering each key's longest window.

    All windows are aggregated in a single pass, so fact rows are neither duplicated nor rescanned.
    """
    window_lengths = sorted(set(window_lengths))
    if window_lengths[0] < 1:
        raise ValueError(f"A window needs at least one day, not {window_lengths[0]}.")

    def value_in_window(days: int, date_col: str, value_col: str) -> Column:
        return F.when(F.datediff("snapshot_date", date_col) < days, F.col(value_col))

    def aggregate_payments(days: int) -> Column:
        profit = value_in_window(days, "payment_date", "profit_amount")
        return F.struct(
            total(value_in_window(days, "payment_date", "total_amount")).alias(
                "total_revenue"
            ),
            total(profit).alias("total_profit"),
            mean(profit).alias("avg_profit"),
            F.count(value_in_window(days, "payment_date", "payment_date")).alias(
                "num_payments"
            ),
        )

    def aggregate_orders(days: int) -> Column:
        order_count = F.col(f"rows_{days}")
        return F.struct(
            F.sum(order_count).alias("total_orders"),
            F.count(F.when(order_count > 0, F.col("order_type"))).alias(
                "distinct_order_types"
            ),
        )

    payments_df = payments_df.groupBy(keys).agg(
        F.array(*map(aggregate_payments, window_lengths)).alias("paid")
    )
    orders_df = (
        orders_df.groupBy(*keys, "order_type")
        .agg(
            *(
                F.count(value_in_window(d, "order_date", "order_date")).alias(
                    f"rows_{d}"
                )
                for d in window_lengths
            )
        )
        .groupBy(keys)
        .agg(F.array(*map(aggregate_orders, window_lengths)).alias("ordered"))
    )

    def extract_feature(array_col: str, name: str) -> Column:
        return coalesce_zero(F.col(array_col)[F.col("position")][name]).alias(name)

    revenue = extract_feature("paid", "total_revenue")
    profit = extract_feature("paid", "total_profit")
    return (
        df.join(payments_df, keys, "left")
        .join(orders_df, keys, "left")
        .select(
            "*", F.posexplode(F.lit(window_lengths)).alias("position", "window_days")
        )
        .select(
            *df.columns,
            F.col("window_days").cast("bigint"),
            revenue,
            profit,
            extract_feature("paid", "avg_profit"),
            safe_divide(profit, revenue).alias("profit_margin"),
            extract_feature("paid", "num_payments"),
            extract_feature("ordered", "total_orders"),
            extract_feature("ordered", "distinct_order_types"),
        )
    )


def restated_features(star: Star, snapshot: date, load_cutoff: datetime) -> DataFrame:
    """Find providers whose snapshot features changed with rows loaded since ``load_cutoff``."""
    version_filters = {
        "then": F.col("dw_load_timestamp") < load_cutoff,
        "now": F.lit(True),
    }
    payment_aggs, order_aggs = [], []
    is_recent = F.col("order_date") >= window_start(snapshot, ORDER_WINDOW_DAYS)
    for version, is_loaded in version_filters.items():
        payment_aggs += [
            total(F.when(is_loaded, F.col("total_amount"))).alias(
                f"revenue_90d_{version}"
            ),
            F.count_if(is_loaded).alias(f"payments_90d_{version}"),
        ]
        order_aggs += [
            cycle_end(latest_order(is_loaded)).alias(f"cycle_end_{version}"),
            F.count_if(is_loaded & is_recent).alias(f"orders_180d_{version}"),
        ]
    payments_df = filter_trailing_window(
        star.payments, "payment_date", snapshot, PAYMENT_WINDOW_DAYS
    )
    orders_df = filter_date_range(star.orders, "order_date", last=snapshot)
    metrics = ("revenue_90d", "payments_90d", "orders_180d")
    unchanged_sql = " AND ".join(
        f"{name}_then <=> {name}_now" for name in ("cycle_end", *metrics)
    )
    return (
        star.providers.select("provider_id")
        .join(
            payments_df.groupBy("provider_id").agg(*payment_aggs), "provider_id", "left"
        )
        .join(orders_df.groupBy("provider_id").agg(*order_aggs), "provider_id", "left")
        .select(
            "provider_id",
            *(f"cycle_end_{version}" for version in version_filters),
            *(
                coalesce_zero(f"{m}_{version}").alias(f"{m}_{version}")
                for m in metrics
                for version in version_filters
            ),
        )
        .filter(f"NOT ({unchanged_sql})")
    )


def overdue_call_list(
    star: Star,
    snapshot: date,
    size: int = CALL_LIST_SIZE,
    window_days: int = CHURN_WINDOW_DAYS,
) -> DataFrame:
    """Return the top ``size`` overdue providers by 90-day revenue, ranked in ``priority``."""
    sort_order = [F.desc("total_revenue_last_90d"), F.asc("provider_id")]
    return (
        label_status(star.providers, star.orders, snapshot, window_days)
        .filter(F.col("status") == "overdue")
        .join(recent_payments(star.payments, snapshot), "provider_id", "left")
        .withColumn("total_revenue_last_90d", coalesce_zero("total_revenue_last_90d"))
        .orderBy(sort_order)
        .limit(size)
        .select(
            "provider_id",
            F.row_number()
            .over(Window.orderBy(sort_order))
            .cast("bigint")
            .alias("priority"),
            "last_cycle_months",
            days_between(CYCLE_END, F.lit(snapshot)).alias("days_overdue"),
            F.col("label_due_date").alias("churn_date"),
            "total_revenue_last_90d",
        )
    )
