"""The warehouse: declared Parquet tables in Spark's catalog, stored under one root directory."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.session import get_shared_dir
from lapsewise.sources.drafts import (
    StagedWrite,
    PartitionValues,
    drafted,
    list_pending_writes,
)
from lapsewise.sources.paths import StoragePath, WorkFolder
from lapsewise.sources.schema import COMPRESSION, Table
from lapsewise.sources.tables import (
    FILE_AUDIT,
    STAGING_TABLES,
    STAR_TABLES,
    Staging,
    Star,
)

# Up to this many rows, opening a file in each partition takes longer than writing the data.
# Based on size alone, Spark would run the whole write in a single task.
_SMALL_WRITE_MAX_ROWS = 500_000
_SMALL_WRITE_TASKS = 8


class UnfinishedWriteError(RuntimeError):
    """Raised when a table is partially written, so reading it would give incorrect results."""


class Warehouse:
    """Creates, reads and writes the declared tables. Each table supports one writer at a time.

    ``prefix`` is prepended to every namespace, so that several warehouses can share a catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        if not re.fullmatch(r"[a-z0-9_]*", prefix):
            raise ValueError(
                f"A prefix may hold only a-z, 0-9 and _, unlike {prefix!r}."
            )
        self.spark = spark
        self.root = StoragePath(spark, str(root))
        self.prefix = prefix
        self._namespaces: set[str] = set()
        self._tables: set[Table] = set()

    @staticmethod
    def scratch(spark: SparkSession) -> ScratchWarehouse:
        """Create an empty, temporary warehouse in the cluster's shared directory."""
        return ScratchWarehouse(spark)

    def name(self, table: Table) -> str:
        """Return the table's qualified SQL name."""
        return f"{self.prefix}{table.namespace}.{table.name}"

    def location(self, *parts: str) -> str:
        """Return a path under the warehouse root."""
        return "/".join([str(self.root), *parts])

    def folder(self, table: Table, **partition: object) -> StoragePath:
        """Return the directory of a table, or of one of its partitions."""
        segments = (f"{column}={value}" for column, value in partition.items())
        return self.root / "/".join([table.namespace, table.name, *segments])

    def create_namespace(self, namespace: str) -> None:
        """Create a namespace if it does not exist."""
        if namespace in self._namespaces:
            return
        name = self.prefix + namespace
        location = self.location(namespace)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_quote_sql_string(location)}"
        )
        actual_location = dict(self.spark.sql(f"DESCRIBE DATABASE {name}").collect())[
            "Location"
        ]
        if actual_location != location:
            raise ValueError(
                f"Namespace {name} belongs to {actual_location}; use another prefix."
            )
        self._namespaces.add(namespace)

    def prepare(self, *tables: Table) -> None:
        """Prepare tables for writing: create missing ones and recover interrupted writes."""
        for table in tables:
            self._register(table)
            for staged_write in list_pending_writes(self.spark, self._drafts(table)):
                self._publish(table, staged_write)
                staged_write.mark_published()

    def scan(self, table: Table, **partition_filters: Collection) -> DataFrame:
        """Read a table with its partition columns, optionally pruned by ``partition_filters``."""
        self._register(table)
        if list_pending_writes(self.spark, self._drafts(table)):
            raise UnfinishedWriteError(
                f"{self.name(table)} is being written. If that job has stopped, run it again."
            )
        df = self.spark.table(self.name(table))
        for column, values in partition_filters.items():
            df = df.filter(F.col(column).isin([str(value) for value in values]))
        return df

    def read(self, table: Table, **partition_filters: Collection) -> DataFrame:
        """Like ``scan``, but return the declared columns in order and a journal's current rows."""
        return table.current(self.scan(table, **partition_filters))

    def is_written(self, table: Table) -> bool:
        """Return whether a table has any data files or partitions."""
        return any(self.folder(table).data_names())

    def last_load_id(self) -> int:
        """Return the ID of the last completed load, or 0 if there is none.

        Load IDs are contiguous, so an exponential search needs only a few existence checks.
        """

        def is_complete(load_id: int) -> bool:
            return self.folder(FILE_AUDIT, load_id=load_id).exists()

        bound = 1
        while is_complete(bound):
            bound *= 2
        return bisect_left(
            range(1, bound), True, key=lambda load_id: not is_complete(load_id)
        )

    def finished(self, table: Table, first_load_id: int = 0) -> DataFrame:
        """Return a table's rows from completed loads, starting at ``first_load_id``.

        An incomplete load is excluded, since it may have written only part of a file.
        """
        return self.scan(table).filter(
            F.col("load_id").between(first_load_id, self.last_load_id())
        )

    def staging(self, first_load_id: int = 0) -> Staging:
        """Return the staged rows from completed loads, starting at ``first_load_id``."""
        return Staging(
            *(self.finished(table, first_load_id) for table in STAGING_TABLES)
        )

    def star(self) -> Star:
        """Return scans of the provider dimension and both fact tables."""
        return Star(*map(self.scan, STAR_TABLES))

    def partitions(
        self, table: Table, **partition_filters: Collection
    ) -> list[PartitionValues]:
        """List the existing partitions that match ``partition_filters``.

        An unpartitioned table that was written to counts as one partition without columns.
        """
        self._register(table)
        if not table.partitions:
            return [{}] if self.is_written(table) else []
        allowed = {
            column: set(map(str, values))
            for column, values in partition_filters.items()
        }
        spec = {
            column: min(values)
            for column, values in allowed.items()
            if len(values) == 1
        }
        partitions_df = self.spark.sql(
            f"SHOW PARTITIONS {self.name(table)} {_partition_clause(spec)}"
        )
        candidates = [
            _parse_partition_values(row[0]) for row in partitions_df.collect()
        ]
        return [
            p
            for p in candidates
            if all(p[column] in allowed[column] for column in allowed)
        ]

    def add_partitions(self, table: Table, *partitions: PartitionValues) -> None:
        """Add the given partitions if they do not exist, even if they have no rows."""
        self._register(table)
        if clauses := " ".join(map(_partition_clause, partitions)):
            self.spark.sql(
                f"ALTER TABLE {self.name(table)} ADD IF NOT EXISTS {clauses}"
            )

    def append(
        self, table: Table, rows: DataFrame, row_count: int | None = None
    ) -> None:
        """Append rows to a table atomically. Passing ``row_count`` speeds up small writes.

        Files are written to a staging directory and then moved into the table. If the move is
        interrupted, ``prepare`` moves the remaining files.
        """
        self.prepare(table)
        if row_count != 0:
            self._insert(
                table,
                _repartition_for_write(table, table.conform(rows), row_count),
                overwrite=False,
            )

    def append_unarranged(self, table: Table, rows: DataFrame) -> None:
        """Like ``append``, but skip the shuffle. Use for data that is only ever read in full."""
        self.prepare(table)
        self._insert(table, table.conform(rows), overwrite=False)

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        row_count: int | None = None,
        most_files: int | None = None,
        **partition_filters: Collection,
    ) -> None:
        """Replace a table's data, or the partitions matching ``partition_filters``, with ``rows``.

        ``replace(table, rows, snapshot_date=[day])`` truncates that day if there are no rows, and
        leaves other days unchanged. ``rows`` may be derived from the table itself. A failure at any
        point leaves either the old rows or a staged write from which ``prepare`` recovers the new
        ones. ``most_files`` caps the number of files per partition.
        """
        self.prepare(table)
        rows = table.conform(rows)
        old_partitions = self.partitions(table, **partition_filters)
        if old_partitions:
            with drafted(
                rows, self._drafts(table), old_partitions, most_files=most_files
            ) as staged_write:
                self._publish(table, staged_write)
        elif row_count != 0:
            # There is no existing data to lose. Overwrite commits each partition with one rename.
            repartitioned_df = _repartition_for_write(
                table, rows, row_count, most_files
            )
            self._insert(table, repartitioned_df, overwrite=bool(table.partitions))

    def overwrite(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``. A failure may lose their existing data."""
        self.prepare(table)
        self._insert(
            table, _repartition_for_write(table, table.conform(rows)), overwrite=True
        )

    @contextmanager
    def temporary(self, rows: DataFrame) -> Iterator[DataFrame]:
        """Materialize ``rows`` in the shared directory for the duration of a ``with`` block.

        Unlike a cache, the result survives executor loss and changes to its source tables.
        """
        temp_dir = WorkFolder(
            StoragePath(self.spark, get_shared_dir(self.spark)), "temporary"
        )
        try:
            rows.write.parquet(str(temp_dir), compression=COMPRESSION)
            yield self.spark.read.schema(rows.schema).parquet(str(temp_dir))
        finally:
            temp_dir.remove()

    def _drafts(self, table: Table) -> StoragePath:
        return self.root / f"drafts/{table.name}"

    def _register(self, table: Table) -> None:
        if table in self._tables:
            return
        self.create_namespace(table.namespace)
        table_dir = self.folder(table)
        dir_existed = table_dir.exists()
        self.spark.sql(_build_create_table_sql(table, self.name(table), str(table_dir)))
        if dir_existed and table.partitions:
            self.spark.catalog.recoverPartitions(self.name(table))
        elif dir_existed:
            self.spark.catalog.refreshTable(self.name(table))
        self._tables.add(table)

    def _insert(self, table: Table, rows: DataFrame, overwrite: bool) -> None:
        try:
            if overwrite:
                rows.write.insertInto(self.name(table), overwrite=True)
                self.spark.catalog.refreshTable(self.name(table))
            else:
                with drafted(
                    rows, self._drafts(table), (), table.partition_columns
                ) as staged_write:
                    self._move_in(table, staged_write)
        except Exception:
            # The catalog may be unaware of files already written, so re-register on next use.
            self._tables.discard(table)
            raise

    def _move_in(self, table: Table, staged_write: StagedWrite) -> None:
        source, target, subdirs = staged_write.files, self.folder(table), [""]
        for _ in table.partitions:
            subdirs = [
                f"{parent}{name}/"
                for parent in subdirs
                for name in (source / parent).data_names()
            ]
        self.add_partitions(table, *map(_parse_partition_values, subdirs))
        for subdir in subdirs:
            for name in list((source / subdir).data_names()):
                (source / f"{subdir}{name}").rename(target / f"{subdir}{name}")
        self.spark.catalog.refreshTable(self.name(table))

    def _publish(self, table: Table, staged_write: StagedWrite) -> None:
        if not staged_write.replaces:
            self._move_in(table, staged_write)
            return
        df = staged_write.rows
        self._insert(
            table,
            _repartition_for_write(table, df, most_files=staged_write.most_files),
            overwrite=True,
        )
        if not table.partitions:
            return
        partitions_df = df.select(table.partition_columns).distinct()
        specs_df = partitions_df.select(
            *(F.col(c).cast("string") for c in table.partition_columns)
        )
        written_partitions = [row.asDict() for row in specs_df.collect()]
        for partition in staged_write.replaces:
            if partition not in written_partitions:
                self._empty(table, partition)

    def _empty(self, table: Table, partition: PartitionValues) -> None:
        target = f"{self.name(table)} {_partition_clause(partition)}"
        null_columns = ", ".join(
            f"CAST(NULL AS {f.type}) AS {f.name}" for f in table.file_fields
        )
        self.spark.sql(f"INSERT OVERWRITE {target} SELECT {null_columns} WHERE false")


class ScratchWarehouse(Warehouse):
    """A temporary warehouse, deleted on ``drop``, after its ``with`` block, or at process exit."""

    def __init__(self, spark: SparkSession):
        shared_dir = StoragePath(spark, get_shared_dir(spark))
        self._folder = WorkFolder(shared_dir, "scratch").create_until_exit()
        super().__init__(spark, str(self._folder), prefix=f"{self._folder.name}_")

    def __enter__(self) -> ScratchWarehouse:
        return self

    def __exit__(self, *_: object) -> None:
        self.drop()

    def drop(self) -> None:
        """Drop the namespaces and delete all files, invalidating DataFrames that read them."""
        for namespace in self._namespaces:
            self.spark.sql(f"DROP DATABASE IF EXISTS {self.prefix}{namespace} CASCADE")
        self._namespaces.clear()
        self._tables.clear()
        self._folder.remove()


def _repartition_for_write(
    table: Table,
    rows: DataFrame,
    row_count: int | None = None,
    most_files: int | None = None,
) -> DataFrame:
    """Repartition and sort so each partition's files hold non-overlapping provider ranges."""
    partition_columns = table.partition_columns
    sort_columns = [*table.partition_columns, *table.cluster_columns]
    # The hash and partition ID spread a skewed provider's rows, even duplicates, across tasks.
    range_keys = [*sort_columns, F.xxhash64(*rows.columns), F.spark_partition_id()]
    if most_files:
        one_file_per_partition = most_files == 1 and partition_columns
        rows = (
            rows.repartition(*partition_columns)
            if one_file_per_partition
            else rows.repartitionByRange(most_files, *range_keys)
        )
    elif partition_columns and row_count and row_count <= _SMALL_WRITE_MAX_ROWS:
        rows = rows.repartition(_SMALL_WRITE_TASKS, *partition_columns)
    elif partition_columns and "provider_id" in sort_columns:
        rows = rows.repartitionByRange(*range_keys)
    else:
        rows = rows.hint("rebalance", *partition_columns)
    return rows.sortWithinPartitions(*sort_columns)


def _parse_partition_values(path: str) -> PartitionValues:
    return dict(segment.split("=", 1) for segment in path.split("/") if segment)


def _partition_clause(values: PartitionValues) -> str:
    pairs = ", ".join(
        f"{column} = {_quote_sql_string(value)}" for column, value in values.items()
    )
    return f"PARTITION ({pairs})" if values else ""


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _build_create_table_sql(table: Table, name: str, location: str) -> str:
    column_defs = [
        f"{field.name} {field.type}"
        + (" NOT NULL" if field.required else "")
        + (f" COMMENT {_quote_sql_string(field.comment)}" if field.comment else "")
        for field in table.stored_fields
    ]
    column_defs += [
        f"{p.name} {p.type}" for p in table.partitions if p.name not in table.columns
    ]
    partitioned_by = (
        f"PARTITIONED BY ({', '.join(table.partition_columns)})"
        if table.partitions
        else ""
    )
    return f"""
        CREATE TABLE IF NOT EXISTS {name} ({", ".join(column_defs)})
        USING parquet OPTIONS (partitionOverwriteMode 'dynamic', compression '{COMPRESSION}')
        {partitioned_by}
        LOCATION {_quote_sql_string(location)}
        COMMENT {_quote_sql_string(table.comment)}
        TBLPROPERTIES (
            'grain' = '{",".join(table.key)}',
            'required' = '{",".join(table.required_columns)}',
            'clustered_by' = '{",".join(table.cluster_columns)}'
        )
    """
