"""Streaming jobs that update reporting tables from the fact streams.

Each job maintains a running aggregate and writes the rows that a batch changed. These rows hold
full values rather than deltas, so neither arrival order nor a replayed batch affects the result.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapsewise.functions.cycles import cycle_end, latest_order
from lapsewise.functions.dates import truncate_to_month
from lapsewise.operators.marts import (
    PROVIDER_MONTH,
    amount_totals,
    payment_dates,
    roll_up_by_cycle,
)
from lapsewise.plans.journal import record
from lapsewise.plans.reporting import restate_cycle_months
from lapsewise.plans.upsert import collect_partition_values
from lapsewise.sources.tables import (
    PROVIDER_CURRENT_CYCLE,
    PROVIDER_MONTHS,
    PROVIDER_PAYMENT_TOTALS,
)
from lapsewise.sources.warehouse import Warehouse
from lapsewise.streaming.runner import start_table_job


def _add_first_occurrence_markers(
    payments: DataFrame, group_columns: list[str]
) -> DataFrame:
    """Return the payments plus a marker row for the first occurrence of each payment ID per group.

    Streaming aggregations do not support distinct counts, so these markers are counted instead.
    """
    ids_df = payments.select(
        *group_columns, "payment_id", F.spark_partition_id().alias("split")
    )
    # Streaming dropDuplicates shuffles every row, so deduplicate per input partition first to
    # limit skew from heavily duplicated IDs.
    distinct_ids_df = ids_df.dropDuplicates().drop("split").dropDuplicates()
    return payments.unionByName(
        distinct_ids_df.withColumn("is_first", F.lit(True)), True
    )


def _count_distinct_payments() -> Column:
    return F.count("is_first").alias("payments_count")


def start_payment_totals(
    warehouse: Warehouse, payments: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains each provider's lifetime payment totals."""
    totals = (
        _add_first_occurrence_markers(payments, ["provider_id"])
        .groupBy("provider_id")
        .agg(_count_distinct_payments(), *amount_totals(), *payment_dates())
    )
    write_batch = partial(record, warehouse, PROVIDER_PAYMENT_TOTALS)
    return start_table_job(warehouse, "payment_totals", totals, write_batch, interval)


def start_current_cycle(
    warehouse: Warehouse, orders: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a query that tracks each provider's latest order, ignoring late-arriving older ones."""
    latest = latest_order()
    current_cycles = orders.groupBy("provider_id").agg(
        latest["order_id"].alias("last_order_id"),
        latest["order_date"].alias("last_order_date"),
        latest["subscription_cycle_months"].alias("current_cycle_months"),
        cycle_end(latest).alias("expected_cycle_end_date"),
    )
    write_batch = partial(record, warehouse, PROVIDER_CURRENT_CYCLE)
    return start_table_job(
        warehouse, "current_cycle", current_cycles, write_batch, interval
    )


def start_cycle_analysis(
    warehouse: Warehouse,
    payments: DataFrame,
    orders: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that recomputes the cycle analysis for the months affected by each batch.

    Both streams feed one aggregate per provider and month, so either side may arrive first, and a
    later order reassigns already counted payments to its cycle.
    """
    payments_with_month = payments.withColumn(
        "month", truncate_to_month("payment_date")
    )
    cycle_months = latest_order(F.col("order_id").isNotNull())[
        "subscription_cycle_months"
    ]
    provider_months = (
        _add_first_occurrence_markers(payments_with_month, PROVIDER_MONTH)
        .unionByName(orders.withColumn("month", truncate_to_month("order_date")), True)
        .groupBy(PROVIDER_MONTH)
        .agg(
            *amount_totals(),
            _count_distinct_payments(),
            cycle_months.alias("cycle_months"),
        )
    )

    def refresh_months(batch_df: DataFrame, batch_id: int) -> None:
        record(warehouse, PROVIDER_MONTHS, batch_df, batch_id)
        months = collect_partition_values(batch_df, "month")
        detail_df = warehouse.read(PROVIDER_MONTHS, month=months)
        restate_cycle_months(warehouse, months, roll_up_by_cycle(detail_df))

    return start_table_job(
        warehouse, "cycle_analysis", provider_months, refresh_months, interval
    )
