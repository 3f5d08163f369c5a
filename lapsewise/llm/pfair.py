"""Proportionate-fair (Pfair) block scheduling, computed in parallel over chunks of time slots.

Block ``j`` (zero-based) of a lane with weight ``w`` is released at slot ``floor(j / w)`` and is due
before slot ``ceil((j + 1) / w)``. Each slot is assigned to the released block with the earliest
deadline, so every lane always stays less than one block from its exact share (Baruah et al., 1996).

The only state a chunk needs from earlier slots is the set of blocks pending at its start, and only
the latest block of each lane can be pending. The backlog (the number of blocks pending after a
slot) depends only on release times. The minimum backlog since a block's release is therefore the
capacity it shares with all older blocks, and the blocks with the latest deadlines occupy that
capacity. The first pass computes the capacities, and the second produces exactly the same schedule
as a sequential run from the first slot.

The ``turn``, ``stretch`` and ``room`` columns hold the time slot, chunk id and capacity.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Number of time slots a task holds in memory at once. Does not affect the result.
STRETCH_TURNS = 1 << 16

# (deadline, lane, index within the lane, release), so that the earliest deadline sorts first.
Block = tuple[int, int, int, int]
# (lane, index of its latest block, that block's capacity).
FreeCapacity = tuple[int, int, int]

_CAPACITY_COLUMNS = ("stretch", "lane", "block", "room")
_SCHEDULE_COLUMNS = ("deadline", "lane", "block", "release", "turn")


class Lanes:
    """Lanes that share time slots in proportion to their positive integer ``quotas``."""

    def __init__(self, quotas: Sequence[int]):
        self._quotas = list(quotas)
        self._period = sum(quotas)

    def block(self, lane: int, index: int) -> Block:
        """Return the lane's block at ``index``, with its deadline and release time."""
        quota, period = self._quotas[lane], self._period
        return -(-(index + 1) * period // quota), lane, index, index * period // quota

    def rooms(self, slots: range) -> Iterator[FreeCapacity]:
        """Yield each lane's latest block after ``slots``, with their minimum backlog since its release."""
        arrivals = self._arrivals(slots)
        initial_backlog = sum(self._released_before(slots.start)) - slots.start
        backlogs = list(
            accumulate(
                (len(arrivals[slot]) - 1 for slot in slots), initial=initial_backlog
            )
        )
        suffix_minima = list(accumulate(reversed(backlogs), min))
        for lane, count in enumerate(self._released_before(slots.stop)):
            *_, release = self.block(lane, count - 1)
            yield lane, count - 1, suffix_minima[
                min(slots.stop - 1 - release, len(slots))
            ]

    def order(
        self, slots: range, capacities: Iterable[FreeCapacity] = ()
    ) -> Iterator[Block]:
        """Yield the block scheduled in each slot, given the ``capacities`` left by all earlier slots."""
        pending, arrivals = [], self._arrivals(slots)
        latest_blocks = [
            (self.block(lane, index), capacity) for lane, index, capacity in capacities
        ]
        for block, capacity in sorted(latest_blocks, key=lambda entry: entry[0][-1]):
            heapq.heappush(pending, block)
            while len(pending) > capacity:
                heapq.heappop(pending)
        for slot in slots:
            for block in arrivals[slot]:
                heapq.heappush(pending, block)
            yield heapq.heappop(pending)

    def _released_before(self, slot: int) -> list[int]:
        return [-(-slot * quota // self._period) for quota in self._quotas]

    def _arrivals(self, slots: range) -> dict[int, list[Block]]:
        index_ranges = map(
            range, self._released_before(slots.start), self._released_before(slots.stop)
        )
        arrivals = defaultdict(list)
        for block in (
            self.block(lane, i)
            for lane, indices in enumerate(index_ranges)
            for i in indices
        ):
            arrivals[block[-1]].append(block)
        return arrivals


def schedule(spark: SparkSession, lanes: Lanes, num_slots: int) -> DataFrame:
    """Return the ``lane``, ``block``, ``release`` and ``deadline`` of each ``turn`` below ``num_slots``."""
    chunk_size = STRETCH_TURNS
    num_chunks = -(-num_slots // chunk_size)
    num_partitions = max(
        min(num_chunks, int(spark.conf.get("spark.sql.shuffle.partitions"))), 1
    )

    def compute_capacities(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk_id in (
            row_id for batch in batches for row_id in batch["id"].to_pylist()
        ):
            previous_slots = range(
                max(chunk_id - 1, 0) * chunk_size, chunk_id * chunk_size
            )
            yield _batch(
                ((chunk_id, *capacity) for capacity in lanes.rooms(previous_slots)),
                _CAPACITY_COLUMNS,
            )

    def schedule_chunk(capacities: pa.Table) -> pa.Table:
        start = capacities["stretch"][0].as_py() * chunk_size
        slots = range(start, min(start + chunk_size, num_slots))
        blocks = lanes.order(
            slots,
            zip(
                *(capacities[n].to_pylist() for n in _CAPACITY_COLUMNS[1:]), strict=True
            ),
        )
        return pa.table(
            _batch(
                ((*block, slot) for slot, block in enumerate(blocks, start)),
                _SCHEDULE_COLUMNS,
            )
        )

    since_release_window = Window.partitionBy("lane", "block").orderBy("stretch")
    return (
        spark.range(num_chunks, numPartitions=num_partitions)
        .mapInArrow(compute_capacities, _build_long_schema(_CAPACITY_COLUMNS))
        .withColumn("room", F.min("room").over(since_release_window))
        .repartition(num_partitions, "stretch")
        .groupBy("stretch")
        .applyInArrow(schedule_chunk, _build_long_schema(_SCHEDULE_COLUMNS))
    )


def _build_long_schema(column_names: Sequence[str]) -> str:
    return ", ".join(f"{name} long" for name in column_names)


def _batch(
    rows: Iterable[tuple[int, ...]], column_names: Sequence[str]
) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.record_batch(
        [pa.array(column, pa.int64()) for column in columns], list(column_names)
    )
