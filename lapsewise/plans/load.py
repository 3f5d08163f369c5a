"""Merge staging into the dimension and fact tables.

Each merge compares staging with the target table and inserts the new rows atomically, so it is
safe to rerun after a failure.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.operators import merges
from lapsewise.operators.keys import KeySet
from lapsewise.operators.terms import build_cycle_history
from lapsewise.plans.upsert import collect_partition_values, upsert_across_partitions
from lapsewise.session import cached, create_small_dataframe
from lapsewise.sources.paths import StoragePath
from lapsewise.sources.tables import (
    DIM_PROVIDERS,
    KNOWN_IDS,
    MERGE_LOG,
    ORDERS,
    PAYMENTS,
    PROVIDER_CYCLE_HISTORY,
    REJECTED_ROWS,
    STAR_TABLES,
    Entity,
    Staging,
)
from lapsewise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeResult:
    """Inserted and rejected row counts for a merge into one table."""

    table_name: str
    inserted: int
    refused: int = 0


def merge_providers(
    warehouse: Warehouse, staging: Staging, run_time: datetime
) -> MergeResult:
    """Insert new staged providers into the dimension, with ``run_time`` as the load timestamp."""
    warehouse.prepare(DIM_PROVIDERS)
    with cached(
        merges.find_new_providers(staging, warehouse.scan(DIM_PROVIDERS), run_time)
    ) as new_rows:
        result = MergeResult(DIM_PROVIDERS.name, new_rows.count())
        if result.inserted:
            warehouse.append(DIM_PROVIDERS, new_rows)
    log.info("%s", result)
    return result


def merge_facts(
    warehouse: Warehouse, entity: Entity, staged: DataFrame, first_wins: bool = False
) -> MergeResult:
    """Insert the staged rows whose ID is not in the fact table; existing rows are never updated.

    Duplicates of a new ID are all inserted, unless ``first_wins`` is set to keep only the first.
    New rows missing a required value go to ``REJECTED_ROWS`` instead.
    """
    table = entity.fact
    warehouse.prepare(table, REJECTED_ROWS)
    with cached(
        merges.find_new_rows(staged, warehouse.scan(table), entity)
    ) as new_rows:
        is_valid = merges.has_required_values(table)
        count_fn = F.count_distinct if first_wins else F.count
        counts = new_rows.agg(
            count_fn(F.when(is_valid, F.col(entity.id_column))), F.count_if(~is_valid)
        )
        result = MergeResult(table.name, *counts.first())
        if result.refused:
            record_rejected_rows(warehouse, entity, new_rows)
        if result.inserted:
            valid_rows = new_rows.filter(is_valid)
            if first_wins:
                valid_rows = merges.deduplicate_keep_first(valid_rows, entity)
            warehouse.append(table, valid_rows, result.inserted)
    log.log(logging.WARNING if result.refused else logging.INFO, "%s", result)
    return result


def record_rejected_rows(warehouse: Warehouse, entity: Entity, rows: DataFrame) -> None:
    """Append rows missing a required value to ``REJECTED_ROWS``, unless already recorded."""
    warehouse.prepare(REJECTED_ROWS)
    rejected = merges.build_rejected_rows_report(rows, entity)
    warehouse.append(REJECTED_ROWS, rejected.subtract(warehouse.read(REJECTED_ROWS)))


def snapshot_known_ids(warehouse: Warehouse, entity: Entity, job: str) -> StoragePath:
    """Snapshot the fact table's IDs on the first call for ``job``, and return the snapshot path."""
    warehouse.prepare(entity.fact, KNOWN_IDS)
    partition = {"job": job, "entity": entity.name}
    snapshot_path = warehouse.folder(KNOWN_IDS, **partition)
    if not snapshot_path.exists():
        partition_cols = (
            F.lit(value).alias(column) for column, value in partition.items()
        )
        ids = warehouse.scan(entity.fact).select(
            F.col(entity.id_column).alias("id"), *partition_cols
        )
        warehouse.append_unarranged(KNOWN_IDS, ids)
        warehouse.add_partitions(KNOWN_IDS, partition)
    return snapshot_path


def read_known_ids(warehouse: Warehouse, entity: Entity, job: str) -> DataFrame:
    """Read the ID snapshot for ``job``, renaming its column to the entity's ID column."""
    return warehouse.read(KNOWN_IDS, job=[job], entity=[entity.name]).toDF(
        entity.id_column
    )


def upsert_fact_rows(
    warehouse: Warehouse, entity: Entity, rows: DataFrame, months: list[str]
) -> MergeResult:
    """Upsert ``rows`` into the fact table by ID. Existing rows of those IDs must be in ``months``.

    No other partition is read. Rows with new IDs are appended, and a month is rewritten only if it
    contains an ID whose rows changed. ``rows`` is evaluated several times, including after the fact
    table is modified, so it should be read from a table.
    """
    table = entity.fact
    warehouse.prepare(table)
    new_rows = incoming = rows.select(table.columns)
    existing = warehouse.read(table, **{entity.month_column: months})
    # Match on IDs first, so that full rows are compared only for the matched IDs.
    matched_ids = KeySet(incoming, table.key).keep(existing.select(entity.id_column))
    with warehouse.temporary(matched_ids) as ids:
        if not ids.isEmpty():
            matched = KeySet(ids, table.key)
            _replace_changed_rows(
                warehouse, entity, matched.keep(incoming), matched.keep(existing)
            )
            new_rows = matched.drop(incoming)
        insert_count = new_rows.count()
        warehouse.append(table, new_rows, insert_count)
    return MergeResult(table.name, insert_count)


def _replace_changed_rows(
    warehouse: Warehouse, entity: Entity, incoming: DataFrame, existing: DataFrame
) -> None:
    with warehouse.temporary(
        merges.find_mismatched_ids(incoming, existing, entity)
    ) as ids:
        if months := collect_partition_values(ids, F.explode("stored_months")):
            upsert_across_partitions(
                warehouse,
                entity.fact,
                KeySet(ids, entity.fact.key).keep(incoming),
                months,
            )


def iter_merges(
    warehouse: Warehouse, staging: Staging, run_time: datetime, first_wins: bool = False
) -> Iterator[MergeResult]:
    """Run the merges of a load lazily, yielding the result of each.

    Providers are merged first, so a fact row never references a missing provider.
    """
    warehouse.prepare(*STAR_TABLES)
    yield merge_providers(warehouse, staging, run_time)
    yield merge_facts(warehouse, PAYMENTS, staging.payments, first_wins)
    yield merge_facts(warehouse, ORDERS, staging.orders, first_wins)


def load_star(
    warehouse: Warehouse, staging: Staging, run_time: datetime, first_wins: bool = False
) -> list[MergeResult]:
    """Load the star schema: merge providers, then payments, then orders."""
    return list(iter_merges(warehouse, staging, run_time, first_wins))


def load_pending(
    warehouse: Warehouse, run_time: datetime, first_wins: bool = False
) -> list[MergeResult]:
    """Incrementally merge the ingests since the last completed load, and log the results.

    Earlier ingests have nothing left to insert, so this is equivalent to merging all of staging,
    but the cost scales with the number of new rows.
    """
    pending_ids = get_pending_load_ids(warehouse)
    if not pending_ids:
        return []
    results = load_star(
        warehouse, warehouse.staging(pending_ids[0]), run_time, first_wins
    )
    log_merges(warehouse, results, run_time, pending_ids[-1])
    return results


def get_pending_load_ids(warehouse: Warehouse) -> range:
    """Return the load IDs of the committed ingests after the latest merge log entry."""
    latest_id = last_merged_id = warehouse.last_load_id()
    while (
        last_merged_id >= 0
        and not warehouse.folder(MERGE_LOG, load_id=last_merged_id).exists()
    ):
        last_merged_id -= 1
    return range(last_merged_id + 1, latest_id + 1)


def log_merges(
    warehouse: Warehouse, results: list[MergeResult], run_time: datetime, load_id: int
) -> None:
    """Write ``results`` to the merge log, marking the ingests up to ``load_id`` as merged."""
    entries = [(*astuple(result), run_time, load_id) for result in results]
    log_rows = create_small_dataframe(warehouse.spark, entries, MERGE_LOG.ddl)
    warehouse.replace(MERGE_LOG, log_rows, load_id=[load_id])


def rebuild_cycle_history(
    warehouse: Warehouse, providers: DataFrame, orders: DataFrame
) -> None:
    """Rebuild the SCD Type 2 provider dimension."""
    warehouse.replace(PROVIDER_CYCLE_HISTORY, build_cycle_history(providers, orders))
