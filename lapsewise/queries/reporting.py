"""Reporting tables and the dashboard and analytical queries built on them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from types import MappingProxyType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lapsewise.operators import marts, semantic, sketches
from lapsewise.operators.semantic import (
    CYCLE_ANALYSIS,
    SEGMENTATION,
    Filter,
    Request,
    explore,
)
from lapsewise.operators.tiers import with_tiers
from lapsewise.plans import reporting
from lapsewise.plans.install import create_scratch_warehouse
from lapsewise.plans.load import load_star, merge_facts
from lapsewise.queries.dates import PREVIOUS_RUN_TIME, RUN_TIME, TODAY
from lapsewise.session import checkpoint_to_shared_dir
from lapsewise.sources import tables
from lapsewise.sources.extracts import read_extract, read_facts, read_staging, read_star
from lapsewise.sources.warehouse import Warehouse

QUARTERLY_PLANS = MappingProxyType({"current_cycle_months": 3})

TIER_MEASURES = {
    "revenue_tier": "revenue_total",
    "cost_tier": "total_cost_to_serve",
    "profit_tier": "profit_total",
    "recency_tier": "days_since_last_order",
}

OVERVIEW_REQUESTS = (
    Request(
        "provider_segmentation",
        dimensions=["current_cycle_months"],
        measures=["providers", "kpis"],
        filters=[Filter("days_since_last_payment", "<", 90)],
    ),
    Request(
        "provider_cycle_analysis",
        dimensions=["year", "cycle_months"],
        measures=["cycle_revenue_total", "cycle_profit_margin"],
        filters=[Filter("cycle_revenue_total", ">", 0)],
    ),
)


def _build_segmentation(spark: SparkSession, data_dir: str, today: date) -> DataFrame:
    return marts.segmentation(read_star(spark, data_dir), today)


def provider_segmentation(
    spark: SparkSession, data_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Materialize lifetime revenue, cost, profit, counts, recency and current cycle by provider."""
    warehouse = Warehouse.scratch(spark)
    reporting.rebuild_segmentation(warehouse, read_star(spark, data_dir), today)
    return warehouse.read(tables.PROVIDER_SEGMENTATION)


def provider_cycle_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize provider count, revenue, cost, profit and margin by cycle and month."""
    warehouse = Warehouse.scratch(spark)
    reporting.rebuild_cycle_analysis(warehouse, *read_facts(spark, data_dir))
    return warehouse.read(tables.PROVIDER_CYCLE_ANALYSIS)


def refresh_segmentation_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the segmentation table, load staged data, and refresh only the affected providers."""
    warehouse = create_scratch_warehouse(spark, data_dir, *tables.STAR_TABLES)
    staging = read_staging(spark, data_dir)
    reporting.rebuild_segmentation(
        warehouse, warehouse.star(), PREVIOUS_RUN_TIME.date()
    )
    load_star(warehouse, staging, RUN_TIME)
    reporting.refresh_segmentation(warehouse, staging, TODAY)
    return warehouse.read(tables.PROVIDER_SEGMENTATION)


def refresh_cycle_analysis_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cycle analysis table, merge staged facts, and refresh only the affected months."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, tables.FACT_PAYMENTS, tables.FACT_ORDERS
    )
    staging = read_staging(spark, data_dir)
    _, payments, orders = warehouse.star()
    reporting.rebuild_cycle_analysis(warehouse, payments, orders)
    for entity, staged in zip(tables.ENTITIES, staging, strict=True):
        merge_facts(warehouse, entity, staged)
    reporting.refresh_cycle_analysis(warehouse, staging)
    return warehouse.read(tables.PROVIDER_CYCLE_ANALYSIS)


def segmentation_kpi_tiles(
    spark: SparkSession, data_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Return the KPIs across all providers as raw values and formatted dashboard labels."""
    label_measures = {
        "revenue_label": "revenue_total",
        "cost_label": "total_cost_to_serve",
        "profit_label": "profit_total",
        "margin_label": "profit_margin",
    }
    return explore(
        SEGMENTATION, _build_segmentation(spark, data_dir, today)
    ).withColumns(
        {
            name: semantic.format_measure(SEGMENTATION, measure)
            for name, measure in label_measures.items()
        }
    )


def segmentation_kpis_by_cycle(
    spark: SparkSession, data_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Aggregate provider KPIs by current subscription cycle."""
    return explore(
        SEGMENTATION,
        _build_segmentation(spark, data_dir, today),
        ["current_cycle_months"],
    )


def segmentation_kpis_by_recency(
    spark: SparkSession, data_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Aggregate provider KPIs by order and payment recency, bucketed by churn window length."""
    return explore(
        SEGMENTATION,
        _build_segmentation(spark, data_dir, today),
        ["order_recency_from", "payment_recency_from"],
        ["providers", "kpis"],
    )


def segmentation_drill(
    spark: SparkSession,
    data_dir: str,
    *,
    cell: Mapping[str, Any] = QUARTERLY_PLANS,
    today: date = TODAY,
) -> DataFrame:
    """Drill through from a KPI report cell to its underlying providers."""
    return semantic.drill_through(
        SEGMENTATION, _build_segmentation(spark, data_dir, today), cell
    )


def cycle_kpis_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cycle KPIs by month across all cycles."""
    analysis = marts.cycle_analysis(*read_facts(spark, data_dir))
    return explore(CYCLE_ANALYSIS, analysis, ["year_month"])


def cycle_kpis_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cycle KPIs by calendar year and subscription cycle."""
    analysis = marts.cycle_analysis(*read_facts(spark, data_dir))
    return explore(CYCLE_ANALYSIS, analysis, ["year", "cycle_months"])


def explore_any_measures(
    spark: SparkSession,
    data_dir: str,
    *,
    requests: Sequence[Request] = OVERVIEW_REQUESTS,
    today: date = TODAY,
) -> DataFrame:
    """Build both reporting tables, run the requests, and unpivot to one row per value."""
    warehouse = Warehouse.scratch(spark)
    reporting.rebuild_reports(warehouse, read_star(spark, data_dir), today)
    results = (
        semantic.unpivot_result(
            semantic.get_view(request.view),
            reporting.execute_request(warehouse, request),
        )
        for request in requests
    )
    return reduce(DataFrame.union, results)


def provider_value_segments(
    spark: SparkSession, data_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Return each provider's cycle and exact quartiles for revenue, cost, profit and recency."""
    dimension_columns = ["provider_id", "current_cycle_months"]
    metrics = _build_segmentation(spark, data_dir, today).select(
        *dimension_columns, *TIER_MEASURES.values()
    )
    return with_tiers(checkpoint_to_shared_dir(metrics), TIER_MEASURES).select(
        *dimension_columns, *TIER_MEASURES
    )


def provider_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize payments, orders and cycle per provider for each month with activity."""
    return marts.monthly_activity(*read_facts(spark, data_dir))


def approx_providers_by_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize monthly sketches and estimate distinct providers by cycle and period."""
    warehouse = Warehouse.scratch(spark)
    reporting.rebuild_sketches(warehouse, *read_facts(spark, data_dir))
    return sketches.estimate_providers_by_period(
        warehouse.read(tables.CYCLE_PROVIDER_SKETCHES)
    )


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly median, 90th and 99th percentiles of revenue, cost and profit."""
    return sketches.estimate_payment_quantiles(
        read_extract(spark, data_dir, tables.FACT_PAYMENTS)
    )
