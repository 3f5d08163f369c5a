"""Reporting marts. Facts are aggregated to the report's grain before any join."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.amounts import coalesce_zero, safe_divide, total
from lapsewise.functions.cycles import UNMAPPED_CYCLE, latest_order
from lapsewise.functions.dates import days_between, truncate_to_month
from lapsewise.operators.keys import KeySet
from lapsewise.sources.tables import (
    ORDERS,
    PAYMENTS,
    PROVIDER_CYCLE_ANALYSIS,
    PROVIDER_SEGMENTATION,
    Entity,
    Star,
)

PROVIDER_MONTH = ["provider_id", "month"]


def amount_totals() -> list[Column]:
    """Return aggregate expressions for total payment revenue, cost and profit."""
    return [
        total("total_amount").alias("revenue_total"),
        total("cost_amount").alias("cost_total"),
        total("profit_amount").alias("profit_total"),
    ]


def payment_dates() -> list[Column]:
    """Return aggregate expressions for the first and last payment dates."""
    return [
        F.min("payment_date").alias("first_payment_date"),
        F.max("payment_date").alias("last_payment_date"),
    ]


def _summarise(
    df: DataFrame, entity: Entity, keys: list[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys`` and add the distinct id count as payments_count or orders_count.

    The distinct count needs a shuffle proportional to the table's row count. Computing it separately
    keeps other columns out of that shuffle and lets Spark prune it when the count is unused.
    """
    grouped = df.groupBy(keys)
    id_counts = grouped.agg(
        F.count_distinct(entity.id_column).alias(f"{entity.name}_count")
    )
    return grouped.agg(*aggregates).join(id_counts, keys, "left")


def payment_totals(payments: DataFrame) -> DataFrame:
    """Return lifetime totals per provider. Duplicate ids add to the amounts but are counted once."""
    return _summarise(
        payments, PAYMENTS, ["provider_id"], *amount_totals(), *payment_dates()
    )


def order_totals(orders: DataFrame) -> DataFrame:
    """Return each provider's order count, order date range, distinct cycles and current cycle."""
    latest = latest_order()
    return _summarise(
        orders,
        ORDERS,
        ["provider_id"],
        F.sort_array(F.collect_set("subscription_cycle_months")).alias(
            "distinct_cycle_types"
        ),
        F.min("order_date").alias("first_order_date"),
        latest["order_date"].alias("last_order_date"),
        latest["subscription_cycle_months"].alias("current_cycle_months"),
    )


def with_recency(segmentation: DataFrame, as_of_date: date) -> DataFrame:
    """Add or refresh the segmentation's two recency columns relative to ``as_of_date``."""
    return segmentation.withColumns(
        {
            "days_since_last_order": days_between("last_order_date", F.lit(as_of_date)),
            "days_since_last_payment": days_between(
                "last_payment_date", F.lit(as_of_date)
            ),
        }
    )


def segmentation(star: Star, as_of_date: date) -> DataFrame:
    """Build one row per provider in the dimension, with nulls where it has no payments or orders."""
    profiles = (
        star.providers.select("provider_id")
        .join(payment_totals(star.payments), "provider_id", "left")
        .join(order_totals(star.orders), "provider_id", "left")
        .withColumns(
            {
                "total_cost_to_serve": F.col("cost_total"),
                "profit_margin": safe_divide("profit_total", "revenue_total"),
                "cost_ratio": safe_divide("cost_total", "revenue_total"),
                "distinct_cycle_types": F.coalesce("distinct_cycle_types", F.array()),
            }
        )
    )
    return with_recency(profiles, as_of_date).select(PROVIDER_SEGMENTATION.columns)


def restated_segmentation(
    star: Star, existing: DataFrame, changed_ids: DataFrame, as_of_date: date
) -> DataFrame:
    """Recompute changed providers in the ``existing`` segmentation and refresh recency for all."""
    changed_keys = KeySet(changed_ids, ["provider_id"])
    # Pre-filtering the facts needs no shuffle. False positives from other providers are dropped
    # when their totals are joined to the dimension.
    changed_star = Star(
        changed_keys.keep(star.providers),
        *map(changed_keys.screen, (star.payments, star.orders)),
    )
    return with_recency(changed_keys.drop(existing), as_of_date).unionByName(
        segmentation(changed_star, as_of_date)
    )


def monthly_payments(payments: DataFrame) -> DataFrame:
    """Return amount totals, distinct payment count and row count per provider and month."""
    payments_with_month = payments.withColumn(
        "month", truncate_to_month("payment_date")
    )
    row_count = F.count("*").alias("payment_rows")
    return _summarise(
        payments_with_month, PAYMENTS, PROVIDER_MONTH, *amount_totals(), row_count
    )


def monthly_orders(orders: DataFrame) -> DataFrame:
    """Return the distinct order count and the latest order's cycle per provider and month."""
    cycle = F.col("subscription_cycle_months")
    return _summarise(
        orders.withColumn("month", truncate_to_month("order_date")),
        ORDERS,
        PROVIDER_MONTH,
        latest_order()["subscription_cycle_months"].alias("cycle_months"),
        (F.min(cycle) != F.max(cycle)).alias("has_several_cycles"),
    )


def monthly_activity(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per provider and month with a payment or an order."""
    provider_months = monthly_payments(payments).join(
        monthly_orders(orders), PROVIDER_MONTH, "full"
    )
    return provider_months.select(
        *PROVIDER_MONTH,
        "revenue_total",
        "cost_total",
        "profit_total",
        coalesce_zero("payments_count").alias("payments_count"),
        coalesce_zero("orders_count").alias("orders_count"),
        "cycle_months",
    )


def roll_up_by_cycle(provider_months: DataFrame) -> DataFrame:
    """Aggregate provider-months that have payments and a mapped cycle by cycle and month."""
    return (
        provider_months.filter(F.col("payments_count") > 0)
        .filter(F.col("cycle_months") > UNMAPPED_CYCLE)
        .groupBy("cycle_months", "month")
        .agg(
            F.count("*").alias("providers_in_cycle_month"),
            total("revenue_total").alias("cycle_revenue_total"),
            total("cost_total").alias("cycle_cost_total"),
            total("profit_total").alias("cycle_profit_total"),
            F.sum("payments_count").alias("payments_count"),
        )
        .withColumn(
            "cycle_profit_margin",
            safe_divide("cycle_profit_total", "cycle_revenue_total"),
        )
        .select(PROVIDER_CYCLE_ANALYSIS.columns)
    )


def cycle_analysis(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate payments by cycle and month, for months in which the provider also ordered."""
    mapped_orders = orders.filter(F.col("subscription_cycle_months") > UNMAPPED_CYCLE)
    order_month_keys = KeySet(
        mapped_orders.withColumn("month", truncate_to_month("order_date")),
        PROVIDER_MONTH,
    )
    # Most payments fall in months with no order, so filter them out before the distinct-id shuffle.
    filtered_payments = order_month_keys.screen(
        payments.withColumn("month", truncate_to_month("payment_date"))
    )
    return roll_up_by_cycle(
        monthly_payments(filtered_payments).join(monthly_orders(orders), PROVIDER_MONTH)
    )
