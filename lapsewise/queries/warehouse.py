"""Queries that create, load and maintain the dimension and fact tables."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.operators.keys import KeySet
from lapsewise.operators.quality import count_rows_by_month
from lapsewise.plans import load
from lapsewise.plans.install import (
    create_tables,
    import_extracts,
    create_scratch_warehouse,
)
from lapsewise.plans.maintenance import apply_corrections, deduplicate_orders
from lapsewise.queries.dates import RUN_TIME
from lapsewise.session import checkpoint_to_shared_dir
from lapsewise.sources import tables
from lapsewise.sources.extracts import read_extract, read_staging
from lapsewise.sources.schema import Table
from lapsewise.sources.tables import ORDERS, PAYMENTS, Entity
from lapsewise.sources.warehouse import Warehouse


def create_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the tables, import the extracts, rerun table creation, and count rows by month."""
    imported_tables = (*tables.STAR_TABLES, *tables.STAGING_TABLES)
    warehouse = Warehouse.scratch(spark)
    create_tables(warehouse)
    import_extracts(warehouse, data_dir, *imported_tables)
    reopened = Warehouse(spark, warehouse.location(), warehouse.prefix)
    create_tables(reopened)
    return reduce(
        DataFrame.union,
        (count_rows_by_month(reopened.scan(t), t) for t in imported_tables),
    )


def merge_dim_providers(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Insert new providers from staging and return the provider dimension."""
    warehouse = create_scratch_warehouse(spark, data_dir, tables.DIM_PROVIDERS)
    load.merge_providers(warehouse, read_staging(spark, data_dir), run_time)
    return warehouse.read(tables.DIM_PROVIDERS)


def _build_merged_warehouse(
    spark: SparkSession, data_dir: str, entity: Entity, first_wins: bool
) -> Warehouse:
    warehouse = create_scratch_warehouse(spark, data_dir, entity.fact)
    load.merge_facts(
        warehouse, entity, read_extract(spark, data_dir, entity.staging), first_wins
    )
    return warehouse


def merge_fact_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert every staged payment with a new ID and return the fact table."""
    return _build_merged_warehouse(spark, data_dir, PAYMENTS, first_wins=False).read(
        PAYMENTS.fact
    )


def merge_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert every staged order with a new ID and a non-null cycle, and return the fact table."""
    return _build_merged_warehouse(spark, data_dir, ORDERS, first_wins=False).read(
        ORDERS.fact
    )


def merge_payments_first_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge only the first staged row per new payment ID and return the inserted rows."""
    return get_inserted_rows(
        _build_merged_warehouse(spark, data_dir, PAYMENTS, first_wins=True),
        data_dir,
        PAYMENTS,
    )


def get_inserted_rows(warehouse: Warehouse, data_dir: str, entity: Entity) -> DataFrame:
    """Return the stored fact rows whose IDs are in staging but not in the fact extract."""
    staged_ids, existing_ids = (
        read_extract(warehouse.spark, data_dir, table).select(entity.id_column)
        for table in (entity.staging, entity.fact)
    )
    new_ids = checkpoint_to_shared_dir(
        KeySet(staged_ids, entity.fact.key).absent_from(existing_ids)
    )
    return KeySet(new_ids, entity.fact.key).keep(warehouse.read(entity.fact))


def load_warehouse(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Interrupt a load after the payments merge, restart it, rerun it, and report row counts."""
    warehouse = create_scratch_warehouse(spark, data_dir, *tables.STAR_TABLES)
    staging = read_staging(spark, data_dir)
    partial_results = list(islice(load.iter_merges(warehouse, staging, run_time), 2))
    restart_results = load.load_star(warehouse, staging, run_time)
    rerun_results = load.load_star(warehouse, staging, run_time)

    def sum_metric(
        table: Table, results: Iterable[load.MergeResult], metric: str
    ) -> Column:
        count = sum(getattr(r, metric) for r in results if r.table_name == table.name)
        return F.lit(count).cast("bigint")

    def build_table_report(table: Table) -> DataFrame:
        initial_count = read_extract(spark, data_dir, table).agg(F.count("*"))
        return warehouse.scan(table).agg(
            F.lit(table.name).alias("table_name"),
            initial_count.scalar().alias("rows_before"),
            sum_metric(table, partial_results + restart_results, "inserted").alias(
                "rows_inserted"
            ),
            sum_metric(table, restart_results, "refused").alias("rows_refused"),
            sum_metric(table, rerun_results, "inserted").alias("rerun_inserted"),
            F.count("*").alias("rows_after"),
            F.count_distinct(*table.key).alias("distinct_keys_after"),
        )

    return reduce(DataFrame.union, map(build_table_report, tables.STAR_TABLES))


def upsert_payment_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each staged payment and return the fact table."""
    warehouse = create_scratch_warehouse(spark, data_dir, PAYMENTS.fact)
    apply_corrections(
        warehouse, PAYMENTS, read_extract(spark, data_dir, PAYMENTS.staging)
    )
    return warehouse.read(PAYMENTS.fact)


def upsert_order_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each staged order's latest version with a non-null cycle and return the fact table."""
    warehouse = create_scratch_warehouse(spark, data_dir, ORDERS.fact)
    apply_corrections(warehouse, ORDERS, read_extract(spark, data_dir, ORDERS.staging))
    return warehouse.read(ORDERS.fact)


def repair_repeated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the order fact table, keeping the first row per order ID."""
    warehouse = create_scratch_warehouse(spark, data_dir, ORDERS.fact)
    deduplicate_orders(warehouse)
    return warehouse.read(ORDERS.fact)


def provider_cycle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 provider dimension, with one version per period on the same cycle."""
    warehouse = Warehouse.scratch(spark)
    load.rebuild_cycle_history(
        warehouse,
        read_extract(spark, data_dir, tables.DIM_PROVIDERS),
        read_extract(spark, data_dir, ORDERS.fact),
    )
    return warehouse.read(tables.PROVIDER_CYCLE_HISTORY)
