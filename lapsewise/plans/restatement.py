"""Jobs that restate historical data and propagate the changes to downstream tables.

Each step is idempotent, so a failed job is safe to rerun.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapsewise.operators.aliases import provider_aliases, resolve_provider_aliases
from lapsewise.operators.keys import KeySet
from lapsewise.plans.load import MergeResult, load_star
from lapsewise.plans.reporting import rebuild_reports
from lapsewise.plans.training import write_snapshot
from lapsewise.plans.upsert import get_target_partitions
from lapsewise.sources.schema import Table
from lapsewise.sources.tables import DIM_PROVIDERS, ENTITIES, FACT_ORDERS, STAR_TABLES
from lapsewise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def loaded_within(column: str, since: datetime, until: datetime) -> Column:
    """Return a predicate for load timestamps in the half-open interval ``[since, until)``."""
    return (F.col(column) >= since) & (F.col(column) < until)


def roll_back(
    warehouse: Warehouse, since: datetime, until: datetime, run_time: datetime
) -> list[MergeResult]:
    """Roll back the loads in ``[since, until)`` from the staging, fact and reporting tables.

    All remaining staging is then merged again, to insert replacement rows that were previously
    skipped because their IDs already existed. Providers are not deleted.
    """
    for entity in ENTITIES:
        _delete_bad_loads(
            warehouse, entity.staging, loaded_within("load_timestamp", since, until)
        )
        _delete_bad_loads(
            warehouse, entity.fact, loaded_within("dw_load_timestamp", since, until)
        )
    results = load_star(warehouse, warehouse.staging(), run_time)
    rebuild_reports(
        warehouse, warehouse.star(), run_time.astimezone(timezone.utc).date()
    )
    return results


def remap_cycles(
    warehouse: Warehouse,
    cycle_of: Callable[[Column], Column],
    run_time: datetime,
    snapshots: Iterable[date] = (),
) -> None:
    """Recompute each order's subscription cycle by applying ``cycle_of`` to its order type.

    Only the months in which a cycle changes are rewritten. Both reports and the given training
    snapshots are then rebuilt.
    """
    warehouse.prepare(FACT_ORDERS)
    column = "subscription_cycle_months"
    new_cycle = cycle_of(F.col("order_type"))
    changed_orders = warehouse.scan(FACT_ORDERS).filter(
        ~new_cycle.eqNullSafe(F.col(column))
    )
    partitions = get_target_partitions(FACT_ORDERS, changed_orders)
    if all(partitions.values()):
        orders = warehouse.read(FACT_ORDERS, **partitions).withColumn(column, new_cycle)
        warehouse.replace(FACT_ORDERS, orders, **partitions)
    _restate_snapshots(warehouse, run_time, snapshots)


def merge_aliases(
    warehouse: Warehouse, run_time: datetime, snapshots: Iterable[date] = ()
) -> None:
    """Merge provider IDs that differ only in case or surrounding spaces into one canonical ID.

    The canonical ID is the one with the most fact rows. Each group present in the dimension is
    reduced to one row with the earliest load timestamp. Only fact partitions containing an alias
    are rewritten, and no fact rows are dropped. Both reports and the given training snapshots are
    then rebuilt. Staging keeps the raw IDs.
    """
    warehouse.prepare(*STAR_TABLES)
    # A canonical ID only ever gains rows, so a rerun selects the same one.
    id_mapping = provider_aliases(warehouse.star(), run_time.date()).select(
        "provider_id", "main_id"
    )
    with warehouse.temporary(id_mapping.filter("provider_id != main_id")) as aliases:
        alias_keys = KeySet(aliases, DIM_PROVIDERS.key)
        by_provider = resolve_provider_aliases(
            warehouse.read(DIM_PROVIDERS), aliases
        ).groupBy("provider_id")
        first_load_time = F.min("dw_load_timestamp").alias("dw_load_timestamp")
        warehouse.replace(DIM_PROVIDERS, by_provider.agg(first_load_time))
        for table in (entity.fact for entity in ENTITIES):
            partitions = get_target_partitions(
                table, alias_keys.keep(warehouse.scan(table))
            )
            if all(partitions.values()):
                rows = resolve_provider_aliases(
                    warehouse.read(table, **partitions), aliases
                )
                warehouse.replace(table, rows, **partitions)
    _restate_snapshots(warehouse, run_time, snapshots)


def _restate_snapshots(
    warehouse: Warehouse, run_time: datetime, snapshots: Iterable[date]
) -> None:
    rebuild_reports(
        warehouse, warehouse.star(), run_time.astimezone(timezone.utc).date()
    )
    for snapshot in snapshots:
        write_snapshot(warehouse, warehouse.star(), snapshot, run_time)


def _delete_bad_loads(warehouse: Warehouse, table: Table, is_bad_load: Column) -> None:
    warehouse.prepare(table)
    partitions = get_target_partitions(table, warehouse.scan(table).filter(is_bad_load))
    if all(partitions.values()):
        warehouse.replace(
            table,
            warehouse.scan(table, **partitions).filter(~is_bad_load),
            **partitions,
        )
        log.info("Removed bad loads from %s", table.name)
