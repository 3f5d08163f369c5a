"""Maintain a merge-on-read table as a changelog of streaming micro-batches.

A batch writes only its own rows, and readers take the latest row per key. Batches are written to a
ring buffer of segments. When a ring is full, its latest rows are compacted into one segment of the
next ring, so a million batches use eighty segments and write each row at most five times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.sources.schema import Table
from lapsewise.sources.warehouse import Warehouse

SEGMENTS_PER_RING = 16


def record(warehouse: Warehouse, table: Table, rows: DataFrame, batch_id: int) -> None:
    """Upsert ``rows`` by key, treating ``withdrawn`` rows as tombstones that delete their key.

    Every batch must be recorded in order, even if it is empty. Replaying the latest batch is
    idempotent.
    """
    if "withdrawn" not in rows.columns:
        rows = rows.withColumn("withdrawn", F.lit(False))
    rows = rows.withColumn("batch_id", F.lit(batch_id))
    ring = range(SEGMENTS_PER_RING)
    write_index = batch_id
    while True:
        write_index, slot = divmod(write_index, SEGMENTS_PER_RING)
        # The segment's old rows were compacted into the next ring, so they are safe to drop or keep.
        warehouse.overwrite(table, rows.withColumn("segment", F.lit(ring[slot])))
        if ring[slot] != ring[-1]:
            return
        rows = table.latest(warehouse.scan(table, segment=ring))
        ring = range(ring.stop, ring.stop + SEGMENTS_PER_RING)


def compute_changes(
    table: Table, changelog: DataFrame, desired: DataFrame, batch_id: int
) -> DataFrame:
    """Return the upserts and tombstones a batch needs for ``changelog`` to read as ``desired``."""
    previous = table.current(changelog.filter(F.col("batch_id") < batch_id))
    combined = previous.withColumn("withdrawn", F.lit(True)).unionByName(
        desired.select(table.columns).withColumn("withdrawn", F.lit(False))
    )
    row = F.struct(*table.columns)
    old, new = (
        F.max(F.when(F.col("withdrawn") == is_old, row)) for is_old in (True, False)
    )
    return (
        combined.groupBy(*table.key)
        .agg(old.alias("old"), new.alias("new"))
        .filter("NOT old <=> new")
        .select(
            F.coalesce("new", "old").alias("row"), F.isnull("new").alias("withdrawn")
        )
        .select("row.*", "withdrawn")
    )
