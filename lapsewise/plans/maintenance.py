"""Table maintenance jobs: corrections, deduplication, compaction and archiving.

Each job rewrites only the affected partitions and is safe to rerun after a failure at any point.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.operators import merges
from lapsewise.operators.keys import KeySet
from lapsewise.plans.load import record_rejected_rows
from lapsewise.plans.upsert import (
    collect_partition_values,
    get_target_partitions,
    upsert_across_partitions,
)
from lapsewise.session import create_small_dataframe
from lapsewise.sources.tables import FACT_ORDERS, ORDERS, REMOVED_ORDERS, Entity, Star
from lapsewise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SMALL_FILE_BYTES = 32 * 1024**2

# Target file size for compaction, as a multiple of the small-file threshold.
_TARGET_FILE_FACTOR = 4


def apply_corrections(warehouse: Warehouse, entity: Entity, staged: DataFrame) -> None:
    """Upsert the staged IDs, keeping only the latest version of each, whether staged or existing.

    Only the IDs are scanned across the whole table. Full rows are read from the months containing a
    staged ID, and only months with changes are rewritten; new IDs are appended. Staged rows missing
    a required value go to ``REJECTED_ROWS`` and are not applied.
    """
    table = entity.fact
    month_col = entity.month_column
    warehouse.prepare(table)
    record_rejected_rows(warehouse, entity, merges.to_fact_schema(staged, entity))
    staged = merges.to_fact_schema(staged, entity).filter(
        merges.has_required_values(table)
    )
    keys = KeySet(staged, table.key)
    months = collect_partition_values(
        keys.keep(warehouse.scan(table).select(*table.key, month_col)), month_col
    )
    existing = keys.keep(warehouse.read(table, **{month_col: months}))
    with warehouse.temporary(
        merges.find_corrections(staged, existing, entity)
    ) as changes:
        is_new = F.size("stored_months") == 0
        affected_months = collect_partition_values(changes, F.explode("stored_months"))
        upsert_across_partitions(
            warehouse, table, changes.filter(~is_new), affected_months
        )
        warehouse.append(table, changes.filter(is_new))
    log.info("Corrected %s in %d months", table.name, len(affected_months))


def deduplicate_orders(warehouse: Warehouse) -> None:
    """Keep the first row per order ID, and move the duplicates to ``REMOVED_ORDERS``.

    Duplicates are backed up before they are deleted, and a rerun does not back them up twice.
    """
    warehouse.prepare(FACT_ORDERS, REMOVED_ORDERS)
    orders = warehouse.scan(FACT_ORDERS)
    with (
        warehouse.temporary(merges.find_duplicate_ids(orders, ORDERS)) as duplicate_ids,
        warehouse.temporary(
            KeySet(duplicate_ids, FACT_ORDERS.key).keep(orders)
        ) as duplicates,
    ):
        affected_months = collect_partition_values(duplicates, ORDERS.month_column)
        if affected_months:
            deduplicated = merges.deduplicate_keep_first(duplicates, ORDERS)
            removed = merges.get_removed_rows(duplicates, deduplicated)
            warehouse.append(
                REMOVED_ORDERS, removed.subtract(warehouse.read(REMOVED_ORDERS))
            )
            upsert_across_partitions(
                warehouse, FACT_ORDERS, deduplicated, affected_months
            )
    log.info("Repaired %s in %d months", FACT_ORDERS.name, len(affected_months))


def get_monthly_file_stats(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Return the number of ``files`` and their total ``bytes`` per ``month`` of a fact table."""
    warehouse.prepare(entity.fact)
    if not warehouse.is_written(entity.fact):
        return create_small_dataframe(
            warehouse.spark, [], "month string, files bigint, bytes bigint"
        )
    reader = warehouse.spark.read.format("binaryFile").option(
        "recursiveFileLookup", True
    )
    month = F.regexp_extract("path", r"=([^/=]+)/[^/]+$", 1).alias("month")
    files_by_month = reader.load(str(warehouse.folder(entity.fact))).groupBy(month)
    return files_by_month.agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes")
    )


def compact(
    warehouse: Warehouse,
    entity: Entity,
    tolerated_files: int = 1,
    small_file_bytes: int = SMALL_FILE_BYTES,
) -> None:
    """Compact the months with more than ``tolerated_files`` files and a small average file size.

    Data can shrink when files are merged, so sizes are rechecked until no month is fragmented.
    Each pass reduces a month to at most a quarter of its file count, or to a single file.
    """
    table = entity.fact
    target_bytes = _TARGET_FILE_FACTOR * small_file_bytes
    is_fragmented = (
        f"files > {max(tolerated_files, 1)} AND bytes < files * {small_file_bytes}"
    )
    while (
        stats := get_monthly_file_stats(warehouse, entity)
        .filter(is_fragmented)
        .collect()
    ):
        small_months = [row.month for row in stats if row.bytes < 2 * target_bytes]
        large_months = [
            ([row.month], row.bytes // target_bytes)
            for row in stats
            if row.bytes >= 2 * target_bytes
        ]
        for months, max_files in [(small_months, 1), *large_months]:
            partitions = {entity.month_column: months}
            if months:
                rows = warehouse.read(table, **partitions)
                warehouse.replace(table, rows, most_files=max_files, **partitions)
        log.info("Compacted %s in %d months", table.name, len(stats))


def archive_staging(
    warehouse: Warehouse, star: Star, entity: Entity, cutoff: datetime
) -> None:
    """Archive the staged rows from before ``cutoff`` that are already in the star schema.

    Either all rows of an ID are archived or none are, so archiving does not affect later merges.
    Rows are archived before they are deleted from staging, and a rerun does not archive them twice.
    """
    table, key = entity.staging, entity.id_column
    warehouse.prepare(table, entity.archive)
    staged = warehouse.finished(table)
    fact = getattr(star, entity.name)
    providers = star.providers
    with (
        warehouse.temporary(
            merges.get_archivable_ids(staged, fact, providers, entity, cutoff)
        ) as ids,
        warehouse.temporary(KeySet(ids, [key]).keep(staged)) as rows,
    ):
        partitions = get_target_partitions(table, rows)
        if all(partitions.values()):
            to_archive = KeySet(rows, [key, "load_id"])
            archived = warehouse.scan(entity.archive, **partitions)
            warehouse.append(entity.archive, to_archive.absent_from(archived))
            warehouse.replace(
                table,
                to_archive.drop(warehouse.scan(table, **partitions)),
                **partitions,
            )
            log.info("Archived %d rows of %s", rows.count(), table.name)
