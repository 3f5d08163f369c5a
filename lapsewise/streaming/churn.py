"""Streaming jobs that update churn features and alerts from the fact streams."""

from __future__ import annotations

from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapsewise.functions.dates import month_sequence
from lapsewise.operators.features import PAYMENT_WINDOW_DAYS, payment_features
from lapsewise.operators.keys import KeySet
from lapsewise.operators.terms import build_order_terms, build_lapse_alerts
from lapsewise.plans.journal import compute_changes, record
from lapsewise.sources.tables import CHURN_ALERTS, ORDER_TERMS, PAYMENT_FEATURES
from lapsewise.sources.warehouse import Warehouse
from lapsewise.streaming.runner import create_trigger_stream, start_table_job


def start_payment_features(
    warehouse: Warehouse, payments: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the payment features of every month-end snapshot.

    Each payment contributes to the two to four snapshots whose lookback window contains it.
    """
    max_snapshot_date = F.date_add("payment_date", PAYMENT_WINDOW_DAYS - 1)
    features = (
        payments.withColumn(
            "month", F.explode(month_sequence(F.col("payment_date"), max_snapshot_date))
        )
        .withColumn("snapshot_date", F.last_day("month"))
        .filter(F.col("snapshot_date") <= max_snapshot_date)
        .groupBy("provider_id", "snapshot_date")
        .agg(*payment_features())
    )
    write_batch = partial(record, warehouse, PAYMENT_FEATURES)
    return start_table_job(
        warehouse, "payment_features", features, write_batch, interval
    )


def start_churn_alerts(
    warehouse: Warehouse,
    orders: DataFrame,
    as_of_date: date | None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains an alert for each term that had lapsed by ``as_of_date``.

    Late-arriving orders retract the alerts they invalidate. If ``as_of_date`` is None, the current
    UTC date is used. Each batch recomputes the providers whose terms it changed. The first batch of
    a run or day recomputes all providers, and is triggered even if no orders arrive.
    """
    last_refresh_date = None

    def refresh_alerts(changed_terms: DataFrame, batch_id: int) -> None:
        nonlocal last_refresh_date
        cutoff_date = as_of_date or datetime.now(timezone.utc).date()
        warehouse.prepare(CHURN_ALERTS)
        record(warehouse, ORDER_TERMS, changed_terms, batch_id)
        terms, alerts = warehouse.scan(ORDER_TERMS), warehouse.scan(CHURN_ALERTS)
        if cutoff_date == last_refresh_date:
            terms, alerts = map(
                KeySet(changed_terms, ["provider_id"]).keep, (terms, alerts)
            )
        active_alerts = build_lapse_alerts(ORDER_TERMS.current(terms), cutoff_date)
        with warehouse.temporary(
            compute_changes(CHURN_ALERTS, alerts, active_alerts, batch_id)
        ) as changes_df:
            record(warehouse, CHURN_ALERTS, changes_df, batch_id)
        last_refresh_date = cutoff_date

    triggered_orders = orders.unionByName(
        create_trigger_stream(orders.sparkSession), allowMissingColumns=True
    )
    return start_table_job(
        warehouse,
        "churn_alerts",
        build_order_terms(triggered_orders),
        refresh_alerts,
        interval,
    )
