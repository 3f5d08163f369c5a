"""Staged writes for recoverable table appends and partition overwrites.

Parquet appends and overwrites are not atomic. An interrupted write could leave partial output or
lose the only copy of existing rows. New rows are therefore first written to a staging directory
and marked as pending, so that a later run can complete the write from the staged copy.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lapsewise.sources.paths import StoragePath, WorkFolder
from lapsewise.sources.schema import COMPRESSION

PartitionValues = dict[str, str]

_PENDING_MANIFEST = "pending.json"


class StagedWrite:
    """Rows staged to be appended to a table or to overwrite some of its partitions."""

    def __init__(self, spark: SparkSession, folder: StoragePath):
        self._spark = spark
        self._folder = folder
        self._manifest = json.loads((folder / _PENDING_MANIFEST).read_text())

    @property
    def files(self) -> StoragePath:
        """The directory containing the staged data files."""
        return self._folder / "rows"

    @property
    def rows(self) -> DataFrame:
        """The staged rows."""
        return self._spark.read.schema(self._manifest["schema"]).parquet(
            str(self.files)
        )

    @property
    def replaces(self) -> list[PartitionValues]:
        """The partitions to overwrite. They must be cleared even if they have no staged rows."""
        return self._manifest["replaces"]

    @property
    def most_files(self) -> int | None:
        """The maximum number of files per overwritten partition, or None for no limit."""
        return self._manifest.get("most_files")

    def mark_published(self) -> None:
        """Record that the staged rows have been written to the table."""
        (self._folder / _PENDING_MANIFEST).rename(self._folder / "published.json")


def list_pending_writes(spark: SparkSession, parent: StoragePath) -> list[StagedWrite]:
    """List the writes under ``parent`` that are fully staged but not marked as published."""
    return [
        StagedWrite(spark, manifest_path.parent)
        for manifest_path in parent.children_holding(_PENDING_MANIFEST)
    ]


@contextmanager
def drafted(
    rows: DataFrame,
    parent: StoragePath,
    replaces: Sequence[PartitionValues] = (),
    partition_by: Sequence[str] = (),
    most_files: int | None = None,
) -> Iterator[StagedWrite]:
    """Stage ``rows`` for the caller to publish. The write stays pending if the block raises."""
    staging_dir = WorkFolder(parent, "draft")
    try:
        writer = rows.write.option("compression", COMPRESSION)
        writer.parquet(
            str(staging_dir / "rows"), partitionBy=list(partition_by) or None
        )
    except Exception:
        staging_dir.remove()
        raise
    manifest_path = staging_dir / "unfinished.json"
    schema = ", ".join(f"{name} {sql_type}" for name, sql_type in rows.dtypes)
    manifest = {"schema": schema, "replaces": replaces, "most_files": most_files}
    manifest_path.write_text(json.dumps(manifest))
    manifest_path.rename(staging_dir / _PENDING_MANIFEST)
    staged_write = StagedWrite(rows.sparkSession, staging_dir)
    yield staged_write
    staged_write.mark_published()
    staging_dir.remove()
