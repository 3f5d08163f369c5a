"""Upsert rows by key, rewriting only the affected partitions.

The incoming rows are evaluated several times, so they should be cached or read from a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from lapsewise.operators.keys import KeySet
from lapsewise.sources.schema import Table
from lapsewise.sources.warehouse import Warehouse


def upsert(warehouse: Warehouse, table: Table, rows: DataFrame) -> None:
    """Insert ``rows``, replacing any existing rows with the same keys. This is idempotent.

    The key must determine the partition. If all keys are new, no existing data is rewritten.
    """
    warehouse.prepare(table)
    if not warehouse.is_written(table):
        warehouse.replace(table, rows)
    elif not rows.isEmpty():
        keys = KeySet(rows, table.key)
        partitions = get_target_partitions(table, rows)
        if keys.keep(warehouse.scan(table, **partitions).select(*table.key)).isEmpty():
            warehouse.append(table, rows)
        else:
            _rewrite_partitions(warehouse, table, rows, keys, partitions)


def upsert_across_partitions(
    warehouse: Warehouse, table: Table, rows: DataFrame, old_partitions: list[str]
) -> None:
    """Upsert rows whose keys are currently in ``old_partitions`` and may change partition."""
    warehouse.prepare(table)
    ((column, new_partitions),) = get_target_partitions(table, rows).items()
    if new_partitions:
        _rewrite_partitions(
            warehouse,
            table,
            rows,
            KeySet(rows, table.key),
            {column: [*new_partitions, *old_partitions]},
        )


def collect_partition_values(rows: DataFrame, column: Column | str) -> list[str]:
    """Collect the distinct values of a partition column, at most one per partition.

    Values are cast to strings because PySpark cannot create a date literal with a mistyped year
    such as 0202.
    """
    values = rows.select(column).distinct()
    return [row[0] for row in values.select(values[0].cast("string")).collect()]


def get_target_partitions(table: Table, rows: DataFrame) -> dict[str, list[str]]:
    """Map each partition column to the values that ``rows`` would be written under."""
    partitioned = table.with_partitions(rows)
    return {
        column: collect_partition_values(partitioned, column)
        for column in table.partition_columns
    }


def _rewrite_partitions(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    keys: KeySet,
    partitions: dict[str, list[str]],
) -> None:
    unchanged = keys.drop(warehouse.read(table, **partitions))
    warehouse.replace(
        table, unchanged.unionByName(rows.select(table.columns)), **partitions
    )
