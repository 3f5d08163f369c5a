"""Ingestion of landing files into staging, and end-to-end pipeline runs."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from lapsewise.operators import uploads
from lapsewise.plans.full_run import run_stages
from lapsewise.plans.ingest import handle_notifications, ingest_files, quarantine_files
from lapsewise.plans.install import create_scratch_warehouse
from lapsewise.queries.dates import RUN_TIME, SNAPSHOT
from lapsewise.session import checkpoint_to_shared_dir
from lapsewise.sources import tables
from lapsewise.sources.extracts import read_extract
from lapsewise.sources.warehouse import Warehouse


def _read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, tables.LANDING_FILES)


def _ingest_and_read_staging(
    spark: SparkSession, data_dir: str, entity: tables.Entity
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    ingest_files(
        warehouse, uploads.route_files(_read_landing_files(spark, data_dir), entity)
    )
    return warehouse.read(entity.staging)


def ingest_payment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage payment files with two-decimal amounts, rejecting files with any invalid record."""
    return _ingest_and_read_staging(spark, data_dir, tables.PAYMENTS)


def ingest_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage order files with derived cycle lengths, rejecting files with any invalid record."""
    return _ingest_and_read_staging(spark, data_dir, tables.ORDERS)


def handle_landing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the file referenced by each upload notification and return the outcome per event."""
    notifications = read_extract(spark, data_dir, tables.LANDING_EVENTS)
    return handle_notifications(
        Warehouse.scratch(spark), notifications, _read_landing_files(spark, data_dir)
    )


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid records with their line and rejection reason for the sender to fix."""
    return quarantine_files(
        Warehouse.scratch(spark), _read_landing_files(spark, data_dir)
    )


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landing file's header against the expected columns."""
    return uploads.validate_headers(_read_landing_files(spark, data_dir))


def find_repeated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files that duplicate an earlier upload and would load its rows again."""
    return uploads.find_duplicate_uploads(
        checkpoint_to_shared_dir(
            uploads.hash_file_contents(_read_landing_files(spark, data_dir))
        )
    )


def find_unannounced_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment and order files that have no upload notification to trigger ingestion."""
    notifications = read_extract(spark, data_dir, tables.LANDING_EVENTS)
    return uploads.get_unnotified_files(
        notifications, _read_landing_files(spark, data_dir)
    )


def landing_to_segmentation(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run an empty warehouse's initial load, build both reports and return the segmentation."""
    warehouse = Warehouse.scratch(spark)
    run_stages(warehouse, _read_landing_files(spark, data_dir), run_time)
    return warehouse.read(tables.PROVIDER_SEGMENTATION)


def landing_to_training_table(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot: date = SNAPSHOT,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run an incremental load into a populated warehouse and return the new training snapshot."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, *tables.STAR_TABLES, *tables.STAGING_TABLES
    )
    run_stages(warehouse, _read_landing_files(spark, data_dir), run_time, snapshot)
    return warehouse.read(tables.TRAINING_DATA)
