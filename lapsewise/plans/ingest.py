"""Ingest landed CSV files into staging, accepting or rejecting each file as a whole.

Each call is one load with its own load ID and partitions. The audit is written last and commits
the load. If a load fails before that, the next one reuses its ID and overwrites its partial output.

Files either include a ``content`` column or come from a ``LandingFolder`` listing. In the latter
case, pass the folder's ``record_lines`` as ``read_lines``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lapsewise.operators.keys import KeySet
from lapsewise.operators.records import (
    audit_files,
    get_bad_records,
    content_lines,
    parse_records,
    to_staging_rows,
)
from lapsewise.operators.uploads import (
    get_notified_files,
    get_notification_outcomes,
    route_files,
)
from lapsewise.session import cached, run_concurrently, create_small_dataframe
from lapsewise.sources.schema import Table
from lapsewise.sources.tables import (
    ENTITIES,
    FILE_AUDIT,
    NOTIFICATION_LOG,
    QUARANTINE,
    STAGING_TABLES,
)
from lapsewise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LineReader = Callable[[DataFrame], DataFrame]


def ingest_files(
    warehouse: Warehouse, files: DataFrame, read_lines: LineReader = content_lines
) -> int:
    """Stage the landed files that have not been ingested yet, and return the latest load ID."""
    if not warehouse.last_load_id():
        return _run_ingest(warehouse, files, read_lines)
    unprocessed = KeySet(files.select("file_id"), FILE_AUDIT.key).absent_from(
        warehouse.scan(FILE_AUDIT)
    )
    with warehouse.temporary(unprocessed) as new_file_ids:
        if new_file_ids.isEmpty():
            return warehouse.last_load_id()
        return _run_ingest(
            warehouse, KeySet(new_file_ids, FILE_AUDIT.key).keep(files), read_lines
        )


def handle_notifications(
    warehouse: Warehouse,
    notifications: DataFrame,
    files: DataFrame,
    read_lines: LineReader = content_lines,
    batch_id: int | None = None,
) -> DataFrame:
    """Stage the file referenced by each upload notification, and return the logged outcomes.

    The log is written as part of the load, so it is always consistent with staging. A redelivered
    notification loads its file again. Use ``ingest_files`` to ingest each file exactly once.
    """

    def build_outcomes(audit: DataFrame) -> DataFrame:
        return get_notification_outcomes(notifications, files, audit).withColumn(
            "batch_id", F.lit(batch_id)
        )

    load_id = _run_ingest(
        warehouse, get_notified_files(notifications, files), read_lines, build_outcomes
    )
    log_entries = warehouse.read(NOTIFICATION_LOG, load_id=[load_id])
    return log_entries.select(
        "event_id", "deliveries", "entity", "outcome", "rows_appended"
    )


def quarantine_files(
    warehouse: Warehouse, files: DataFrame, read_lines: LineReader = content_lines
) -> DataFrame:
    """Validate files without staging them, then quarantine and return their bad records.

    The load ID is not committed, so the next ingest reuses it and overwrites these records.
    """
    load_id = _next_load_id(warehouse)
    # Materialize before filtering, or Spark would re-parse each line for every predicate.
    parsed = parse_records(read_lines(route_files(files))).select(QUARANTINE.columns)
    with warehouse.temporary(parsed) as records:
        _write_load_partition(warehouse, load_id, QUARANTINE, get_bad_records(records))
    return warehouse.read(QUARANTINE, load_id=[load_id])


def _next_load_id(warehouse: Warehouse) -> int:
    return warehouse.last_load_id() + 1


def _write_load_partition(
    warehouse: Warehouse,
    load_id: int,
    table: Table,
    rows: DataFrame,
    row_count: int | None = None,
) -> None:
    rows = rows.withColumn("load_id", F.lit(load_id))
    warehouse.replace(table, rows, row_count, load_id=[load_id])


def _run_ingest(
    warehouse: Warehouse,
    files: DataFrame,
    read_lines: LineReader,
    build_outcomes: Callable[[DataFrame], DataFrame] | None = None,
) -> int:
    warehouse.prepare(*STAGING_TABLES, QUARANTINE, FILE_AUDIT)
    load_id = _next_load_id(warehouse)
    write = partial(_write_load_partition, warehouse, load_id)
    lines = read_lines(route_files(files).drop("bucket", "object_name"))
    with (
        warehouse.temporary(parse_records(lines)) as records,
        cached(audit_files(files, records)) as audit,
    ):
        summary = _summarize_audit(audit)
        accepted = KeySet(
            audit.filter(F.col("status") == "rejected"), FILE_AUDIT.key
        ).drop(records)
        no_rejects = all(stats.status != "rejected" for stats in summary)
        writes = [
            partial(
                write, QUARANTINE, get_bad_records(records), 0 if no_rejects else None
            )
        ]
        for entity in ENTITIES:
            row_count = sum(
                stats.rows for stats in summary if stats.entity == entity.name
            )
            writes.append(
                partial(
                    write, entity.staging, to_staging_rows(accepted, entity), row_count
                )
            )
        if build_outcomes:
            writes.append(lambda: write(NOTIFICATION_LOG, build_outcomes(audit)))
        elif warehouse.folder(NOTIFICATION_LOG, load_id=load_id).exists():
            # Clear the uncommitted log entries left by a failed load with the same ID.
            empty_log = create_small_dataframe(
                warehouse.spark, [], NOTIFICATION_LOG.ddl
            )
            writes.append(partial(write, NOTIFICATION_LOG, empty_log))
        run_concurrently(warehouse.spark, writes)
        if summary:
            write(FILE_AUDIT, audit, sum(stats.files for stats in summary))
        else:
            warehouse.add_partitions(FILE_AUDIT, {"load_id": str(load_id)})
    for stats in summary:
        level = logging.WARNING if stats.status == "rejected" else logging.INFO
        log.log(level, "Load %d: entity=%s status=%s files=%d rows=%d", load_id, *stats)
    return load_id


def _summarize_audit(audit: DataFrame) -> list[Row]:
    counts = F.count("*").alias("files"), F.sum("staged_rows").alias("rows")
    return audit.groupBy("entity", "status").agg(*counts).collect()
