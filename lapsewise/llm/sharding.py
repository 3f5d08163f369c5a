"""Shard records using fixed virtual slots and a versioned slot-to-shard map.

A record's slot is determined by its hash, or by its group's hash. When the data grows or the number
of shards changes, a few slots are reassigned and the updated map is stored as the next version. The
map has one row per slot, regardless of corpus size. It also lists the oversized groups, whose
records are distributed across all slots by record hash.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.llm.frames import PassthroughColumns, scratch_path, materialize
from lapsewise.llm.records import with_running_total
from lapsewise.sources.paths import StoragePath

MAX_SLOTS = 1 << 18

ASSIGNMENT_COLUMNS = ("virtual_slot", "shard", "position", "map_version")


class SlotMapStore:
    """Versioned storage for a slot map. Each version is a small Parquet table under ``folder``."""

    _SCHEMA = "virtual_slot int, shard int, bytes long, spread array<long>"

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = StoragePath(spark, folder)

    def versions(self) -> list[int]:
        """List the committed versions, oldest first, ignoring incomplete writes."""
        return [
            version
            for version in self._begun()
            if (self._path(version) / "_SUCCESS").exists()
        ]

    def read(self, version: int) -> DataFrame:
        """Read each ``virtual_slot`` with its ``shard``, ``bytes`` and ``spread`` groups."""
        return self._spark.read.schema(self._SCHEMA).parquet(str(self._path(version)))

    def owners(self, version: int) -> list[int]:
        """Return the shard that owns each slot, in slot order."""
        return [row.shard for row in sorted(self.read(version).collect())]

    def spread(self, version: int) -> set[int]:
        """Return the hashes of the oversized groups, which are distributed by record hash."""
        return {
            group_hash
            for (group_hash,) in self.read(version)
            .select(F.explode("spread"))
            .collect()
        }

    def moves(self, from_version: int, to_version: int) -> DataFrame:
        """Return the slots to copy from ``former_shard`` to ``shard`` between two versions.

        Records of a group that is oversized only in ``to_version`` also change slots.
        """
        previous = self.read(from_version).select(
            "virtual_slot", F.col("shard").alias("former_shard")
        )
        return previous.join(self.read(to_version), "virtual_slot").filter(
            "shard != former_shard"
        )

    def publish(
        self,
        owners: Sequence[int],
        sizes: Sequence[int],
        oversized_groups: Collection[int],
    ) -> int:
        """Write a slot map as the next version, leaving earlier versions unchanged."""
        version = max(self._begun(), default=0) + 1
        entries = [
            {"virtual_slot": slot, "shard": shard, "bytes": sizes[slot], "spread": []}
            for slot, shard in enumerate(owners)
        ]
        for group_hash in sorted(oversized_groups):
            entries[group_hash % len(owners)]["spread"].append(group_hash)
        rows = F.inline(
            F.from_json(F.lit(json.dumps(entries)), f"array<struct<{self._SCHEMA}>>")
        )
        self._spark.range(0, 1, 1, 1).select(rows).write.parquet(
            str(self._path(version))
        )
        return version

    def _begun(self) -> list[int]:
        name_parts = (
            child.name.partition("version=") for child in self._folder.children()
        )
        return sorted(int(number) for _, _, number in name_parts if number.isdigit())

    def _path(self, version: int) -> StoragePath:
        return self._folder / f"version={version}"


def assign_shards(
    records: DataFrame,
    shards: int,
    map_store: SlotMapStore | None = None,
    slots: int = 4096,
    tolerance: float = 0.01,
    group: str | None = None,
) -> DataFrame:
    """Assign records to ``shards`` shards of nearly equal byte size.

    ``records`` must have the columns added by :func:`lapsewise.llm.records.measure`. Adds
    ``virtual_slot``, ``shard``, ``position`` (consecutive from 0 per shard) and ``map_version``.
    The latest map in ``map_store`` is rebalanced until shard sizes differ by at most ``tolerance``
    times their mean, as far as slot granularity allows. A new version is published only if the map
    changed. Without ``map_store``, an initial version is kept for the lifetime of the application.
    ``records`` is scanned twice, so it should be backed by a table.

    Records with the same value in the ``group`` column, such as the text, are co-located in one
    shard. Balance takes priority: a group that would overflow its shard is split across all shards.

    Null ids, texts and groups are hashed like any other value. Duplicate rows share a slot but get
    distinct positions. A record is never split, regardless of size. Empty input returns no rows.
    Existing columns named in ``ASSIGNMENT_COLUMNS`` are replaced.
    """
    if not 1 <= shards <= slots <= MAX_SLOTS:
        raise ValueError(f"Expected 1 <= shards <= slots <= {MAX_SLOTS}.")
    map_store = map_store or SlotMapStore(
        records.sparkSession, scratch_path(records.sparkSession)
    )
    version = max(map_store.versions(), default=None)
    previous_owners = map_store.owners(version) if version else [None] * slots
    if len(previous_owners) != slots:
        raise ValueError(
            f"This map has {len(previous_owners)} slots, and that number cannot change."
        )

    passthrough = PassthroughColumns(records, "size", "record_hash")
    group_hash = (
        F.xxhash64(passthrough.column(group)) if group else F.col("record_hash")
    )
    df = passthrough.rows.withColumn("group_hash", group_hash)
    metadata = materialize(df.select("group_hash", "size", "record_hash"))
    known_oversized = map_store.spread(version) if version else set()
    new_oversized = (
        _find_oversized_groups(metadata, known_oversized, shards, slots, tolerance)
        if group
        else set()
    )
    virtual_slot = _virtual_slot(known_oversized | new_oversized, slots)
    df, metadata = (
        table.withColumn("virtual_slot", virtual_slot) for table in (df, metadata)
    )
    bytes_by_slot = dict(metadata.groupBy("virtual_slot").sum("size").collect())
    sizes = [bytes_by_slot.get(slot, 0) for slot in range(slots)]
    owners = rebalance(previous_owners, sizes, shards, tolerance)
    if owners != previous_owners or new_oversized:
        version = map_store.publish(owners, sizes, known_oversized | new_oversized)
    slot_map = F.broadcast(map_store.read(version).select("virtual_slot", "shard"))
    sharded = (table.join(slot_map, "virtual_slot") for table in (df, metadata))
    numbered = with_running_total(*sharded, "shard", F.lit(1), "position")
    return passthrough.restore(
        numbered.withColumn("map_version", F.lit(version)), *ASSIGNMENT_COLUMNS
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write one folder per shard. Reading its files by name yields records in position order."""
    partitioned = sharded.repartitionByRange("shard", "position")
    partitioned.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(folder)


def rebalance(
    previous_owners: Sequence[int | None],
    sizes: Sequence[int],
    shards: int,
    tolerance: float,
) -> list[int]:
    """Return each slot's shard, changing ``previous_owners`` only as needed to balance the load.

    Unassigned slots go to the least loaded shard, largest first. Slots then move from the most
    loaded shard to the least loaded for as long as that narrows the gap between them.
    """
    slots_by_shard: list[set[int]] = [set() for _ in range(shards)]
    loads = [0] * shards
    owners = [0] * len(sizes)

    def assign_slot(slot: int, shard: int) -> None:
        slots_by_shard[shard].add(slot)
        loads[shard] += sizes[slot]
        owners[slot] = shard

    unassigned = []
    for slot, shard in enumerate(previous_owners):
        if shard is None or shard >= shards:
            unassigned.append(slot)
        else:
            assign_slot(slot, shard)
    for slot in sorted(unassigned, key=lambda slot: -sizes[slot]):
        assign_slot(slot, loads.index(min(loads)) if sizes[slot] else slot % shards)

    mean = sum(loads) / shards
    while (gap := max(loads) - min(loads)) > tolerance * mean:
        source, target = loads.index(max(loads)), loads.index(min(loads))
        ideal_size = min(loads[source] - mean, mean - loads[target])
        candidates = [
            (abs(sizes[s] - ideal_size), s)
            for s in slots_by_shard[source]
            if 0 < sizes[s] < gap
        ]
        if not candidates:
            break
        _, slot = min(candidates)
        slots_by_shard[source].remove(slot)
        loads[source] -= sizes[slot]
        assign_slot(slot, target)
    return owners


def _virtual_slot(oversized_groups: Collection[int], slots: int) -> Column:
    is_oversized = F.col("group_hash").isin(sorted(oversized_groups))
    routing_hash = F.when(is_oversized, F.col("record_hash")).otherwise(
        F.col("group_hash")
    )
    return F.pmod(routing_hash, F.lit(slots)).cast("int")


def _find_oversized_groups(
    metadata: DataFrame,
    known_oversized: Collection[int],
    shards: int,
    slots: int,
    tolerance: float,
) -> set[int]:
    """Return the hashes of groups that would overflow a shard, excluding ``known_oversized``.

    Groups are packed greedily, largest first, into the least loaded shard. Only groups above the
    mean slot size are collected, so there are fewer than ``slots`` of them. Smaller groups are no
    harder to place than a slot itself.
    """
    total_bytes = metadata.agg(F.sum("size")).first()[0] or 0
    group_sizes = metadata.groupBy("group_hash").agg(F.sum("size").alias("bytes"))
    large_groups = (
        group_sizes.filter(F.col("bytes") > total_bytes / slots)
        .select("bytes", "group_hash")
        .collect()
    )
    loads, oversized = [0] * shards, set()
    for size, group_hash in sorted(
        (row for row in large_groups if row.group_hash not in known_oversized),
        reverse=True,
    ):
        if loads[0] + size > (1 + tolerance / 2) * total_bytes / shards:
            oversized.add(group_hash)
        else:
            heapq.heapreplace(loads, loads[0] + size)
    return oversized
