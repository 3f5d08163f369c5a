"""Per-provider subscription timelines derived from orders.

A *term* is a provider's latest order on a given day. Orders are deduplicated into terms before
any window function runs, so a provider's window partition holds at most one term per calendar
day, regardless of order volume.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lapsewise.functions.cycles import CHURN_WINDOW_DAYS, cycle_end, latest_order
from lapsewise.operators.dated import filter_date_range


def provider_term_window() -> WindowSpec:
    """Return a window over each provider's terms, ordered by ascending order date."""
    return Window.partitionBy("provider_id").orderBy("order_date")


def get_latest_orders(orders: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return each provider's latest order up to ``as_of``, with its cycle end date."""
    order = F.col("latest")
    return (
        filter_date_range(orders, "order_date", last=as_of)
        .groupBy("provider_id")
        .agg(latest_order().alias("latest"))
        .select(
            "provider_id",
            order["order_id"].alias("last_order_id"),
            order["order_date"].alias("last_order_date"),
            order["subscription_cycle_months"].alias("last_cycle_months"),
            cycle_end(order).alias("expected_last_cycle_end_date"),
        )
    )


def build_order_terms(orders: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return the latest order per provider and order date, with its cycle end date."""
    order = F.col("latest")
    return (
        filter_date_range(orders, "order_date", last=as_of)
        .groupBy("provider_id", "order_date")
        .agg(latest_order().alias("latest"))
        .select(
            "provider_id",
            "order_date",
            order["order_id"].alias("order_id"),
            order["subscription_cycle_months"].alias("cycle_months"),
            cycle_end(order).alias("cycle_end_date"),
        )
    )


def due_date(window_days: int = CHURN_WINDOW_DAYS) -> Column:
    """Return the last day of a term's churn window."""
    return F.date_add("cycle_end_date", window_days)


def with_lapse_status(
    terms: DataFrame, as_of: date, window_days: int = CHURN_WINDOW_DAYS
) -> DataFrame:
    """Add each term's due date, next order and lapse status, using data up to ``as_of``.

    A term is ``decided`` once its ``due_date`` is reached, and ``lapsed`` if the provider placed
    no further order by that date.
    """
    is_decided = F.col("due_date") <= as_of
    reordered_in_time = F.coalesce(
        F.col("next_order_date") <= F.col("due_date"), F.lit(False)
    )
    return (
        terms.filter(F.col("order_date") <= as_of)
        .withColumns(
            {
                "due_date": due_date(window_days),
                "next_order_date": F.lead("order_date").over(provider_term_window()),
                "next_cycle_months": F.lead("cycle_months").over(
                    provider_term_window()
                ),
            }
        )
        .withColumns({"decided": is_decided, "lapsed": is_decided & ~reordered_in_time})
    )


def with_renewals(terms: DataFrame, window_days: int = CHURN_WINDOW_DAYS) -> DataFrame:
    """Add ``renewed_on`` (the first order date in a term's churn window) and ``terms_after_end``.

    The renewal is not always the next term, since orders on or before the cycle end are skipped.
    Each term is exploded into an order event and a cycle end event. In descending date order, the
    last order seen before a cycle end is the renewal candidate, which avoids a self-join.
    """
    is_end = F.col("is_end")
    event_date = F.when(is_end, F.col("cycle_end_date")).otherwise(F.col("order_date"))
    reverse_window = (
        Window.partitionBy("provider_id")
        .orderBy(event_date.desc(), is_end.desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    order_date = F.when(~is_end, F.col("order_date"))
    candidate_date = F.min(order_date).over(reverse_window)
    return (
        terms.withColumn("is_end", F.explode(F.array(F.lit(False), F.lit(True))))
        .withColumns(
            {
                "renewed_on": F.when(
                    candidate_date <= due_date(window_days), candidate_date
                ),
                "terms_after_end": F.count(order_date).over(reverse_window),
            }
        )
        .filter(is_end)
        .drop("is_end")
    )


def build_cycle_history(providers: DataFrame, orders: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension tracking each known provider's cycle length."""
    cycle_changed = ~F.col("cycle_months").eqNullSafe(
        F.lag("cycle_months").over(provider_term_window())
    )
    valid_to = F.lead("order_date").over(provider_term_window())
    versions = (
        build_order_terms(orders)
        .withColumn("changed", cycle_changed)
        .filter("changed")
        .select(
            "provider_id",
            F.row_number().over(provider_term_window()).cast("bigint").alias("version"),
            "cycle_months",
            F.col("order_date").alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )
    return versions.join(providers.select("provider_id"), "provider_id")


def build_lapse_alerts(
    terms: DataFrame, as_of: date, window_days: int = CHURN_WINDOW_DAYS
) -> DataFrame:
    """Return one alert per lapsed term, with the provider's reactivation date, if any."""
    return (
        with_lapse_status(terms, as_of, window_days)
        .filter("lapsed")
        .select(
            "provider_id",
            F.col("order_date").alias("last_order_date"),
            "cycle_months",
            F.col("due_date").alias("churn_date"),
            F.col("next_order_date").alias("returned_on"),
        )
    )
