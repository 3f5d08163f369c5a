"""Initialize a warehouse and import existing data into it."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.session import run_concurrently
from lapsewise.sources.extracts import read_extract
from lapsewise.sources.schema import Table
from lapsewise.sources.tables import (
    NAMESPACES,
    STAGING_TABLES,
    STAR_TABLES,
    TRAINING_DATA,
)
from lapsewise.sources.warehouse import Warehouse

# Ingest load IDs start at 1, so 0 is reserved for rows staged before the import.
_IMPORT_LOAD_ID = 0


def create_tables(warehouse: Warehouse) -> None:
    """Create the namespaces and the staging, star and training tables if they do not exist."""
    for namespace in NAMESPACES:
        warehouse.create_namespace(namespace)
    warehouse.prepare(*STAGING_TABLES, *STAR_TABLES, TRAINING_DATA)


def import_rows(warehouse: Warehouse, rows_by_table: Mapping[Table, DataFrame]) -> None:
    """Import rows as is into empty tables. Raise ``ValueError`` if any was already written to."""
    warehouse.prepare(*rows_by_table)
    written_tables = [
        table.name for table in rows_by_table if warehouse.is_written(table)
    ]
    if written_tables:
        raise ValueError(
            f"Only empty tables can be imported into, unlike {written_tables}."
        )

    def import_table(table: Table) -> None:
        rows = rows_by_table[table].withColumn("load_id", F.lit(_IMPORT_LOAD_ID))
        warehouse.append(table, rows, rows.count())

    run_concurrently(
        warehouse.spark, (partial(import_table, table) for table in rows_by_table)
    )


def import_extracts(warehouse: Warehouse, data_dir: str, *tables: Table) -> None:
    """Populate empty tables from a directory of Parquet extracts."""
    import_rows(
        warehouse, {t: read_extract(warehouse.spark, data_dir, t) for t in tables}
    )


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a scratch warehouse seeded with the extracts of the given tables."""
    warehouse = Warehouse.scratch(spark)
    import_extracts(warehouse, data_dir, *tables)
    return warehouse
