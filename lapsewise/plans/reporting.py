"""Build the reporting tables, and refresh them incrementally after a load."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.dates import truncate_to_month
from lapsewise.operators import marts
from lapsewise.operators.semantic import Request, explore, get_view
from lapsewise.operators.sketches import build_provider_sketches
from lapsewise.plans.upsert import collect_partition_values
from lapsewise.session import cached, run_concurrently
from lapsewise.sources.tables import (
    CYCLE_PROVIDER_SKETCHES,
    FACT_ORDERS,
    FACT_PAYMENTS,
    PROVIDER_CYCLE_ANALYSIS,
    PROVIDER_SEGMENTATION,
    Staging,
    Star,
)
from lapsewise.sources.warehouse import Warehouse


def rebuild_segmentation(warehouse: Warehouse, star: Star, today: date) -> None:
    """Rebuild the provider segmentation, with recency computed as of ``today``."""
    warehouse.replace(PROVIDER_SEGMENTATION, marts.segmentation(star, today))


def rebuild_cycle_analysis(
    warehouse: Warehouse, payments: DataFrame, orders: DataFrame
) -> None:
    """Rebuild the monthly cycle analysis."""
    warehouse.replace(PROVIDER_CYCLE_ANALYSIS, marts.cycle_analysis(payments, orders))


def rebuild_sketches(
    warehouse: Warehouse, payments: DataFrame, orders: DataFrame
) -> None:
    """Rebuild the monthly sketches used for approximate distinct provider counts."""
    warehouse.replace(
        CYCLE_PROVIDER_SKETCHES, build_provider_sketches(payments, orders)
    )


def rebuild_reports(warehouse: Warehouse, star: Star, today: date) -> None:
    """Rebuild the segmentation and cycle analysis tables concurrently."""
    warehouse.prepare(PROVIDER_SEGMENTATION, PROVIDER_CYCLE_ANALYSIS)
    run_concurrently(
        warehouse.spark,
        [
            lambda: rebuild_segmentation(warehouse, star, today),
            lambda: rebuild_cycle_analysis(warehouse, star.payments, star.orders),
        ],
    )


def refresh_segmentation(warehouse: Warehouse, merged: Staging, today: date) -> None:
    """Incrementally refresh the segmentation after loading the rows in ``merged``.

    Only providers in ``merged`` or missing from the table are recomputed; the rest are rolled
    forward to ``today``. ``merged`` may include rows that the load skipped.
    """
    warehouse.prepare(PROVIDER_SEGMENTATION)
    star = warehouse.star()
    existing = warehouse.read(PROVIDER_SEGMENTATION)
    missing_ids = star.providers.join(existing, "provider_id", "left_anti").select(
        "provider_id"
    )
    staged_ids = merged.payments.select("provider_id").union(
        merged.orders.select("provider_id")
    )
    with cached(staged_ids.union(missing_ids).distinct()) as changed_ids:
        refreshed = marts.restated_segmentation(star, existing, changed_ids, today)
        warehouse.replace(PROVIDER_SEGMENTATION, refreshed)


def refresh_cycle_analysis(warehouse: Warehouse, merged: Staging) -> None:
    """Incrementally refresh the cycle analysis after loading the rows in ``merged``.

    Only the affected months are recomputed, and only their fact partitions are read.
    """
    warehouse.prepare(PROVIDER_CYCLE_ANALYSIS)
    if not warehouse.is_written(PROVIDER_CYCLE_ANALYSIS):
        rebuild_cycle_analysis(
            warehouse, *map(warehouse.scan, (FACT_PAYMENTS, FACT_ORDERS))
        )
        return
    event_dates = merged.payments.select("payment_date").union(
        merged.orders.select("order_date")
    )
    months = collect_partition_values(event_dates, truncate_to_month("payment_date"))
    refreshed = marts.cycle_analysis(
        warehouse.scan(FACT_PAYMENTS, payment_month=months),
        warehouse.scan(FACT_ORDERS, order_month=months),
    )
    restate_cycle_months(warehouse, months, refreshed)


def restate_cycle_months(
    warehouse: Warehouse, months: list[str], rows: DataFrame
) -> None:
    """Replace the cycle analysis for ``months`` with ``rows``, leaving other months unchanged."""
    warehouse.prepare(PROVIDER_CYCLE_ANALYSIS)
    unchanged = warehouse.read(PROVIDER_CYCLE_ANALYSIS).filter(
        ~F.col("month").isin(months)
    )
    warehouse.replace(PROVIDER_CYCLE_ANALYSIS, unchanged.unionByName(rows))


def execute_request(warehouse: Warehouse, request: Request) -> DataFrame:
    """Run a semantic layer query against the view's reporting table."""
    view = get_view(request.view)
    rows = warehouse.read(view.table)
    return explore(view, rows, request.dimensions, request.measures, request.filters)
