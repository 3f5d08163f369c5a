"""Streaming jobs, each run until all of its input extracts have been processed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapsewise.plans.install import create_scratch_warehouse
from lapsewise.queries.dates import SNAPSHOT
from lapsewise.queries.warehouse import get_inserted_rows
from lapsewise.sources import tables
from lapsewise.sources.extracts import stream_extract
from lapsewise.sources.tables import (
    FACT_ORDERS,
    FACT_PAYMENTS,
    ORDERS,
    PAYMENTS,
    Entity,
)
from lapsewise.sources.warehouse import Warehouse
from lapsewise.streaming import churn, loads, reports


def _run_streaming_merge(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, data_dir, entity.fact)
    staged = stream_extract(spark, data_dir, entity.staging)
    loads.start_fact_merge(warehouse, entity, staged).awaitTermination()
    return get_inserted_rows(warehouse, data_dir, entity)


def stream_merge_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments inserted by the streaming merge: the first staged row per new ID."""
    return _run_streaming_merge(spark, data_dir, PAYMENTS)


def stream_merge_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders inserted by the streaming merge: the first staged row per new ID."""
    return _run_streaming_merge(spark, data_dir, ORDERS)


def stream_new_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the providers added to the dimension from the two staging streams."""
    warehouse = create_scratch_warehouse(spark, data_dir, tables.DIM_PROVIDERS)
    staging = tables.Staging(
        *(stream_extract(spark, data_dir, t) for t in tables.STAGING_TABLES)
    )
    loads.start_provider_registration(warehouse, staging).awaitTermination()
    return warehouse.read(tables.PROVIDER_REGISTRATIONS)


def stream_provider_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each provider's lifetime payment totals from the payment stream."""
    warehouse = Warehouse.scratch(spark)
    payments = stream_extract(spark, data_dir, FACT_PAYMENTS)
    reports.start_payment_totals(warehouse, payments).awaitTermination()
    return warehouse.read(tables.PROVIDER_PAYMENT_TOTALS)


def stream_current_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each provider's latest order and cycle end from the order stream."""
    warehouse = Warehouse.scratch(spark)
    orders = stream_extract(spark, data_dir, FACT_ORDERS)
    reports.start_current_cycle(warehouse, orders).awaitTermination()
    return warehouse.read(tables.PROVIDER_CURRENT_CYCLE)


def stream_cycle_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the monthly cycle analysis from both fact streams."""
    warehouse = Warehouse.scratch(spark)
    payments = stream_extract(spark, data_dir, FACT_PAYMENTS)
    orders = stream_extract(spark, data_dir, FACT_ORDERS)
    reports.start_cycle_analysis(warehouse, payments, orders).awaitTermination()
    return warehouse.read(tables.PROVIDER_CYCLE_ANALYSIS)


def stream_payment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each month end's 90-day payment features from the payment stream."""
    warehouse = Warehouse.scratch(spark)
    payments = stream_extract(spark, data_dir, FACT_PAYMENTS)
    churn.start_payment_features(warehouse, payments).awaitTermination()
    return warehouse.read(tables.PAYMENT_FEATURES)


def stream_churn_alerts(
    spark: SparkSession, data_dir: str, *, through: date = SNAPSHOT
) -> DataFrame:
    """Return the churn alerts that remain after the entire order stream has been processed."""
    warehouse = Warehouse.scratch(spark)
    orders = stream_extract(spark, data_dir, FACT_ORDERS)
    churn.start_churn_alerts(warehouse, orders, through).awaitTermination()
    return warehouse.read(tables.CHURN_ALERTS)
