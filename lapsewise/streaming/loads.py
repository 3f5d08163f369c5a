"""Continuous ingestion and warehouse loads."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapsewise.functions.dates import truncate_to_month
from lapsewise.operators import merges
from lapsewise.operators.keys import KeySet
from lapsewise.operators.skew import min_row
from lapsewise.plans.ingest import handle_notifications, ingest_files
from lapsewise.plans.load import (
    read_known_ids,
    snapshot_known_ids,
    record_rejected_rows,
    upsert_fact_rows,
)
from lapsewise.plans.upsert import collect_partition_values, upsert
from lapsewise.sources.extracts import file_stream_reader
from lapsewise.sources.landing import LandingFolder
from lapsewise.sources.tables import (
    DIM_PROVIDERS,
    ENTITIES,
    KNOWN_IDS,
    NOTIFICATION_LOG,
    PROVIDER_REGISTRATIONS,
    Entity,
    Staging,
)
from lapsewise.sources.warehouse import Warehouse
from lapsewise.streaming.runner import create_trigger_stream, start_job, start_table_job

_MERGE_JOB = "merge"
# A state store entry costs far more than a single ID, so each entry holds about this many IDs.
_IDS_PER_BUCKET = 128


def start_ingest(
    warehouse: Warehouse, files: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Stage and audit a stream of files with their content. Replays skip already audited files."""

    def ingest_batch(batch_df: DataFrame, _: int) -> None:
        ingest_files(warehouse, batch_df)

    return start_job(warehouse, "ingest", files, ingest_batch, interval)


def start_watch(
    warehouse: Warehouse, landing: LandingFolder, interval: str | None = None
) -> StreamingQuery:
    """Poll a landing folder, staging and auditing each upload once, including file overwrites.

    Each batch lists the folder once. The audit table is the only record of ingested files.
    """

    def ingest_batch(*_: object) -> None:
        ingest_files(warehouse, landing.files(), landing.record_lines)

    return start_job(
        warehouse,
        "watch",
        create_trigger_stream(warehouse.spark),
        ingest_batch,
        interval,
    )


def start_notice_handling(
    warehouse: Warehouse,
    notifications: DataFrame,
    landing: LandingFolder,
    interval: str | None = None,
) -> StreamingQuery:
    """Read and stage the object referenced by each notification, and log the outcome.

    Every delivery is processed exactly once: each batch is a single load that logs its batch ID.
    """
    warehouse.prepare(NOTIFICATION_LOG)
    batch_log_df = warehouse.finished(NOTIFICATION_LOG).filter(
        F.col("batch_id").isNotNull()
    )
    last_batch_id = batch_log_df.agg(F.max_by("batch_id", "load_id")).first()[0]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id != last_batch_id:
            files = landing.files_at(batch_df)
            handle_notifications(
                warehouse, batch_df, files, landing.record_lines, batch_id
            )

    return start_table_job(warehouse, "notices", notifications, process_batch, interval)


def start_fact_merge(
    warehouse: Warehouse,
    entity: Entity,
    staged_df: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Insert the earliest staged row for each new ID, regardless of batching or arrival order.

    The streaming state holds the fact table's IDs as of the job's first start, plus the earliest
    row seen for each staged ID. A batch therefore reads only the month partitions of its own IDs.
    If an earlier row for an ID arrives late, it replaces the one that this job inserted.
    """
    key = entity.id_column
    columns = entity.fact.columns
    incoming_df = merges.to_fact_schema(staged_df, entity)
    is_valid = merges.has_required_values(entity.fact)
    earliest_df = (
        incoming_df.filter(is_valid)
        .groupBy(key)
        .agg(
            min_row("dw_load_timestamp", *entity.value_columns).alias("first"),
            F.collect_set(truncate_to_month(entity.date_column)).alias("months"),
        )
        .select(key, "first.*", "months")
        .select(*columns, "months")
    )

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        versions_df = batch_df.filter(F.isnull("is_bucket")).select(*columns, "months")
        if not versions_df.filter(~is_valid).isEmpty():
            record_rejected_rows(warehouse, entity, versions_df)
        known_ids = batch_df.select(F.explode("known_ids").alias(key))
        unmatched_df = KeySet(versions_df, [key]).absent_from(known_ids)
        # A row in both the aggregate and the incoming rows became its ID's earliest in this batch.
        flagged_df = unmatched_df.groupBy(columns).agg(
            F.max("months").alias("months"),
            F.bool_or(F.isnull("months")).alias("has_arrived"),
        )
        with warehouse.temporary(
            flagged_df.filter("has_arrived AND months IS NOT NULL")
        ) as updates_df:
            upsert_fact_rows(
                warehouse,
                entity,
                updates_df,
                collect_partition_values(updates_df, F.explode("months")),
            )

    buckets_df = _known_id_buckets(warehouse, entity, incoming_df)
    changes_df = earliest_df.unionByName(incoming_df, True).unionByName(
        buckets_df, True
    )
    return start_table_job(
        warehouse, f"merge_{entity.name}", changes_df, merge_batch, interval
    )


def _known_id_buckets(warehouse: Warehouse, entity: Entity, df: DataFrame) -> DataFrame:
    """Return a stream of the ``known_ids`` in each hash bucket that a batch of ``df`` maps to."""
    key = entity.id_column
    snapshot_path = str(snapshot_known_ids(warehouse, entity, _MERGE_JOB))
    known_ids = (
        file_stream_reader(df.sparkSession, KNOWN_IDS.ddl)
        .parquet(snapshot_path)
        .select("id")
    )
    # The ID snapshot is immutable, so bucket assignments are stable across restarts.
    num_buckets = (
        read_known_ids(warehouse, entity, _MERGE_JOB).count() // _IDS_PER_BUCKET + 1
    )
    return (
        known_ids.unionByName(df.select(key), allowMissingColumns=True)
        .groupBy(F.pmod(F.xxhash64(F.coalesce("id", key)), F.lit(num_buckets)))
        .agg(F.collect_set("id").alias("known_ids"), F.count(key).alias("staged_rows"))
        .filter(F.col("staged_rows") > 0)
        .select("known_ids", F.lit(True).alias("is_bucket"))
    )


def start_provider_registration(
    warehouse: Warehouse, staging: Staging, interval: str | None = None
) -> StreamingQuery:
    """Add each new provider to the dimension, with its earliest load timestamp in either stream.

    If an earlier row arrives late, the provider's timestamp is corrected. Providers added to the
    dimension by any other process are left unchanged.
    """
    payments, orders = (
        df.select(
            "provider_id",
            F.col("load_timestamp").alias("dw_load_timestamp"),
            F.lit(precedence).alias("precedence"),
            F.lit(entity.name).alias("first_source"),
        )
        for precedence, (entity, df) in enumerate(zip(ENTITIES, staging, strict=True))
    )
    first_seen_df = (
        payments.union(orders)
        .groupBy("provider_id")
        .agg(
            F.min(F.struct("dw_load_timestamp", "precedence", "first_source")).alias(
                "first"
            )
        )
        .select("provider_id", "first.dw_load_timestamp", "first.first_source")
    )
    register_providers = partial(_register, warehouse)
    return start_table_job(
        warehouse, "new_providers", first_seen_df, register_providers, interval
    )


def _register(warehouse: Warehouse, sightings: DataFrame, _: int) -> None:
    warehouse.prepare(DIM_PROVIDERS, PROVIDER_REGISTRATIONS)
    batch_keys = KeySet(sightings, DIM_PROVIDERS.key)
    existing_df = batch_keys.keep(warehouse.read(DIM_PROVIDERS))
    registered_df = batch_keys.keep(warehouse.read(PROVIDER_REGISTRATIONS))
    externally_added_df = existing_df.join(registered_df, "provider_id", "left_anti")
    synced_df = registered_df.join(existing_df, DIM_PROVIDERS.columns, "left_semi")
    candidates_df = sightings.join(externally_added_df, "provider_id", "left_anti")
    with warehouse.temporary(candidates_df.subtract(synced_df)) as updates_df:
        # Write registrations first, so a replay does not treat these providers as externally added.
        upsert(warehouse, PROVIDER_REGISTRATIONS, updates_df)
        upsert(warehouse, DIM_PROVIDERS, updates_df)
