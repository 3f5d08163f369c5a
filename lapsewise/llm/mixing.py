"""Mix sources to target weights by proportionate-fair (Pfair) interleaving.

Each source is shuffled by hash and split into fixed-size blocks, which :mod:`lapsewise.llm.pfair`
schedules. Weights are exact fractions, so each source deviates from its target share by less than
one block, regardless of the length of the mix.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.llm import pfair
from lapsewise.llm.frames import PassthroughColumns, materialize_lookup, materialize
from lapsewise.llm.records import with_running_total
from lapsewise.session import create_small_dataframe

Weights = Mapping[str | None, float]
Weighting = Weights | Callable[[Mapping[str | None, int]], Weights]

# Capped because the weights map has one entry per source and is sent to every task.
MAX_SOURCES = 1 << 16

PLACEMENT_COLUMNS = (
    "weight",
    "epoch",
    "block",
    "release",
    "deadline",
    "turn",
    "offset",
    "start",
    "stop",
)


def tempered_weights(
    blocks: Mapping[str | None, int], exponent: float = 0.5
) -> Weights:
    """Weight sources by block count, downweighting those above the mean with a power law."""
    mean = sum(blocks.values()) / max(len(blocks), 1)
    return {
        source: min(count, math.ceil(mean * (count / mean) ** exponent))
        for source, count in blocks.items()
    }


def mix_sources(
    records: DataFrame,
    weights: Weighting = tempered_weights,
    block_size: int = 8192,
    max_epochs: int = 1,
) -> DataFrame:
    """Build the longest mix in which no source is read more than ``max_epochs`` times.

    ``records`` has ``source`` and the columns of :func:`lapsewise.llm.records.measure`. ``weights``
    maps sources to relative weights, or is a callable that builds that mapping from per-source
    block counts. The records are scanned twice, so they should be materialized.

    Returns one row per chunk, the part of a record within one block: bytes ``start`` to ``stop`` of
    the record are placed at ``offset`` in its source's ``block``, which is scheduled at ``turn``.
    Sort by turn and offset to read the mix. Rows with ``start`` 0 are the selected records, once
    per ``epoch``.

    A null source is treated as a separate source with the key ``None``. Sources without a positive
    weight are excluded, and weights for missing sources are ignored. A source whose share of the
    mix is below one block may not be scheduled. Rows are not deduplicated, long records span
    multiple blocks, and deadline ties are broken by ascending source name. Empty input returns an
    empty mix. Existing columns named in ``PLACEMENT_COLUMNS`` are replaced.
    """
    passthrough = PassthroughColumns(records, "source", "size", "record_hash")
    chunks, schedule = _build_chunks_and_schedule(
        passthrough.rows, weights, block_size, max_epochs
    )
    return passthrough.restore(
        chunks.join(materialize_lookup(schedule), ["lane", "block"]), *PLACEMENT_COLUMNS
    )


def select_mixed_records(
    records: DataFrame,
    weights: Weighting = tempered_weights,
    block_size: int = 8192,
    max_epochs: int = 1,
) -> DataFrame:
    """Return the records that start in the :func:`mix_sources` output, unchanged, once per epoch.

    Only the number of scheduled blocks per source is joined, which saves a shuffle of the records.
    """
    passthrough = PassthroughColumns(records, "source", "size", "record_hash")
    chunks, schedule = _build_chunks_and_schedule(
        passthrough.rows, weights, block_size, max_epochs
    )
    scheduled_counts = materialize_lookup(
        schedule.groupBy("lane").agg(F.count("*").alias("served"))
    )
    return passthrough.restore(
        chunks.join(scheduled_counts, "lane").filter("start = 0 AND block < served")
    )


def _build_chunks_and_schedule(
    records: DataFrame, weights: Weighting, block_size: int, max_epochs: int
) -> tuple[DataFrame, DataFrame]:
    """Return the chunks for all epochs and the schedule, both keyed by ``lane`` and ``block``."""
    if block_size < 1 or max_epochs < 1:
        raise ValueError("block_size and max_epochs must be at least 1.")
    spark = records.sparkSession
    record_metadata = materialize(records.select("source", "size", "record_hash"))
    blocks = _count_blocks_by_source(record_metadata, block_size)
    quotas = _quotas(weights(blocks) if callable(weights) else weights, blocks)
    period = sum(quotas.values())
    num_slots = min(
        (blocks[s] * max_epochs * period // quotas[s] for s in quotas), default=0
    )

    sources = create_small_dataframe(
        spark,
        [
            (s, index, quota / period, blocks[s])
            for index, (s, quota) in enumerate(quotas.items())
        ],
        "name string, lane long, weight double, blocks long",
    )
    join_condition = F.col("source").eqNullSafe(F.col("name"))
    joined_dfs = (
        df.join(F.broadcast(sources), join_condition)
        for df in (records, record_metadata)
    )
    chunks = (
        _split_at_block_boundaries(
            with_running_total(*joined_dfs, "lane", F.col("size"), "before"), block_size
        )
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .withColumn("block", F.expr("epoch * blocks + own_block"))
    )
    return chunks, pfair.schedule(spark, pfair.Lanes([*quotas.values()]), num_slots)


def _count_blocks_by_source(df: DataFrame, block_size: int) -> dict[str | None, int]:
    sizes = df.groupBy("source").sum("size").orderBy("source").take(MAX_SOURCES + 1)
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"A mix has at most {MAX_SOURCES} sources. Group the small ones first."
        )
    return {source: -(-size // block_size) for source, size in sizes}


def _quotas(
    weights: Weights, block_counts: Mapping[str | None, int]
) -> dict[str | None, int]:
    """Scale the positive weights of sources in ``block_counts`` to integers in the exact ratio."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative.")
    exact_weights = {
        source: Fraction(str(weights[source]))
        for source in block_counts
        if weights.get(source)
    }
    scale = math.lcm(*(weight.denominator for weight in exact_weights.values()))
    return {source: int(weight * scale) for source, weight in exact_weights.items()}


def _split_at_block_boundaries(records: DataFrame, block_size: int) -> DataFrame:
    """Split each record at block boundaries. ``before`` is its byte offset within its source."""
    block_range_expr = (
        f"sequence(before div {block_size}, (before + size - 1) div {block_size})"
    )
    boundary_expr = f"(own_block * {block_size} - before)"
    return records.withColumn(
        "own_block", F.explode(F.expr(block_range_expr))
    ).selectExpr(
        "*",
        f"greatest(-{boundary_expr}, 0) AS offset",
        f"greatest({boundary_expr}, 0) AS start",
        f"least({boundary_expr} + {block_size}, size) AS stop",
    )
