"""Hash-partitioned tables of array-valued rows, for data with one entry per corpus token.

Using one Spark row per n-gram costs several times the size of the n-gram in every shuffle. Instead,
the entries a task sends to a partition are packed into one row of arrays, and each partition is
stored as one row. Entries are pre-aggregated by key before the shuffle and partitioned by a hash of
the full key, so frequent words cannot cause skew. Stored tables are bucketed by ``part`` and are
never shuffled again: lookups shuffle the requested keys to the table instead.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.llm.frames import SHUFFLE_CLEANUP_CONF, scratch_path
from lapsewise.session import session_defaults, unique_name
from lapsewise.sources.paths import StoragePath

Entries = Mapping[str, np.ndarray]
Rows = pa.Table | pa.RecordBatch

_LAYOUT_FILE = "_layout.json"

# Rows are megabytes in size, so the writer must check the row group size after every row.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(2 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class PackedTable:
    """Entries with unique ``keys`` in ``parts`` partitions, each stored as one row of arrays."""

    rows: DataFrame
    keys: tuple[str, ...]
    parts: int

    def entries(self) -> DataFrame:
        """Explode the table to one row per entry, for inspection in SQL."""
        return self.rows.select(
            "part", F.inline(F.arrays_zip(*self.rows.drop("part").columns))
        )

    def save(self, folder: StoragePath) -> None:
        """Write the table and its layout metadata to a new folder."""
        write_bucketed(self.rows, str(folder))
        layout = {
            "schema": self.rows.schema.toDDL(),
            "buckets": _get_bucket_limit(self.rows),
        }
        (folder / _LAYOUT_FILE).write_text(
            json.dumps(layout | {"keys": self.keys, "parts": self.parts})
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: StoragePath) -> PackedTable:
        """Load a table written by :meth:`save`."""
        layout = json.loads((folder / _LAYOUT_FILE).read_text())
        table_name = unique_name("packed")
        spark.sql(
            f"""CREATE TABLE {table_name} ({layout["schema"]}) USING parquet
                CLUSTERED BY (part) INTO {layout["buckets"]} BUCKETS LOCATION {{folder}}""",
            folder=str(folder),
        )
        return cls(
            _load_and_unregister_table(spark, table_name),
            tuple(layout["keys"]),
            layout["parts"],
        )


@dataclass(frozen=True)
class Lookup:
    """A lookup of ``values`` in ``table`` for the keys that ``keys_of`` extracts from a packed row.

    Partitions are queried in ``waves`` passes, so only one wave's keys are on disk at a time.
    """

    table: PackedTable
    values: tuple[str, ...]
    keys_of: Callable[[Rows], np.ndarray]
    waves: int = 1

    def part_ranges(self) -> list[range]:
        """Return the range of partition ids queried in each wave."""
        step = math.ceil(self.table.parts / self.waves)
        return [
            range(start, start + step) for start in range(0, self.table.parts, step)
        ]


def flat(rows: Rows, name: str) -> np.ndarray:
    """Flatten an array column into a single NumPy array."""
    return pc.list_flatten(rows[name]).to_numpy()


def iter_single_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each packed row as a single-row batch."""
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def pack(
    partition_ids: Sequence[int], sizes: Sequence[int], entries: Mapping
) -> pa.RecordBatch:
    """Pack consecutive slices of ``entries``, with the given ``sizes``, into one row per partition."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
    arrays = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in entries.items()
    }
    return pa.record_batch({"part": pa.array(partition_ids, pa.int64()), **arrays})


def combine_hashes(*hashes: np.ndarray) -> np.ndarray:
    """Combine several hashes into one order-dependent 64-bit hash."""
    return reduce(lambda acc, x: _splitmix64(_splitmix64(acc) + x), hashes)


def scatter(
    entries: Entries, keys: Sequence[str], num_partitions: int
) -> pa.RecordBatch:
    """Sum the entries by key and pack them into one row per target partition."""
    key_hashes, sums = _sum_by_key(entries, keys)
    partition_ids = _get_partition_ids(key_hashes, num_partitions)
    # Cluster entries by their first key column to improve compression.
    key_bits = 63 - num_partitions.bit_length()
    order = _approximate_argsort(
        (partition_ids << key_bits) | (sums[keys[0]] & ((1 << key_bits) - 1))
    )
    return pack(
        *np.unique(partition_ids, return_counts=True),
        {n: v[order] for n, v in sums.items()},
    )


def gather(
    scattered_df: DataFrame,
    keys: Sequence[str],
    num_partitions: int,
    finalize: Callable[[Entries], Entries] = dict,
    schema: str | None = None,
) -> PackedTable:
    """Merge the partial sums from :func:`scatter` and store them as a packed table.

    ``finalize`` optionally transforms each partition's sums, and ``schema`` describes its output.
    """

    def merge_partition(rows: pa.Table) -> pa.Table:
        columns = [name for name in rows.column_names if name != "part"]
        _, sums = _sum_by_key({name: flat(rows, name) for name in columns}, keys)
        order = _approximate_argsort(sums[keys[0]])
        entries = finalize({name: values[order] for name, values in sums.items()})
        return pa.table(pack([rows["part"][0].as_py()], [len(order)], entries))

    grouped = scattered_df.repartition(_get_bucket_limit(scattered_df), "part").groupBy(
        "part"
    )
    merged_df = grouped.applyInArrow(merge_partition, schema or scattered_df.schema)
    return PackedTable(write_bucketed(merged_df), tuple(keys), num_partitions)


def with_lookups(
    probe_df: DataFrame,
    lookups: Sequence[Lookup],
    finalize: Callable[[Rows, list[Entries]], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``finalize`` to each row of the bucketed ``probe_df`` and its lookup results.

    Each result has one value per requested key, in request order, with 0 for missing keys.
    """
    response_dfs = [
        _run_lookup_wave(probe_df, lookup, wave).withColumn("lookup", F.lit(lookup_id))
        for lookup_id, lookup in enumerate(lookups)
        for wave in lookup.part_ranges()
    ]
    lookup_specs = [(lookup.values, lookup.keys_of) for lookup in lookups]

    def merge_responses(probe_row: pa.Table, responses: pa.Table) -> pa.Table:
        results = []
        for lookup_id, (value_columns, extract_keys) in enumerate(lookup_specs):
            lookup_responses = responses.filter(
                pc.equal(responses["lookup"], lookup_id)
            ).sort_by("sender")
            values = flat(lookup_responses, "values").reshape(-1, len(value_columns))
            key_ranks = _dense_rank(extract_keys(probe_row))
            results.append(
                {name: values[key_ranks, i] for i, name in enumerate(value_columns)}
            )
        return pa.table(finalize(probe_row, results))

    grouped_responses = reduce(DataFrame.unionByName, response_dfs).groupBy("part")
    return (
        probe_df.groupBy("part")
        .cogroup(grouped_responses)
        .applyInArrow(merge_responses, schema)
    )


def write_bucketed(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write packed rows bucketed by ``part``, so that grouping by it needs no shuffle.

    ``path`` defaults to the shared scratch folder, which lasts for the lifetime of the application.
    """
    spark = rows.sparkSession
    table_name = unique_name("packed")
    writer = rows.write.bucketBy(_get_bucket_limit(rows), "part").format("parquet")
    with session_defaults(spark, SHUFFLE_CLEANUP_CONF):
        writer.options(
            path=path or scratch_path(spark), **_LARGE_ROW_WRITE_OPTIONS
        ).saveAsTable(table_name)
    return _load_and_unregister_table(spark, table_name)


def _load_and_unregister_table(spark: SparkSession, name: str) -> DataFrame:
    """Load an external table and drop it from the catalog.

    The DataFrame retains the file locations and bucketing, so it does not need the catalog entry.
    """
    df = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return df


def _get_bucket_limit(rows: DataFrame) -> int:
    conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    return min(int(rows.sparkSession.conf.get(conf_key)) for conf_key in conf_keys)


def _run_lookup_wave(probe_df: DataFrame, lookup: Lookup, wave: range) -> DataFrame:
    """Look up the keys that fall in one wave's partitions.

    Returns one row per table partition (``sender``) and probe row (``part``), with values in key order.
    """
    extract_keys = lookup.keys_of
    value_columns = lookup.values
    keys = lookup.table.keys
    num_partitions = lookup.table.parts

    def build_requests(batches):
        for probe_row in iter_single_rows(batches):
            partition_ids = _get_partition_ids(
                hashes := extract_keys(probe_row), num_partitions
            )
            in_wave = (wave.start <= partition_ids) & (partition_ids < wave.stop)
            hashes, _ = np.unique(hashes[in_wave], return_counts=True)
            rows = pack(
                *np.unique(
                    _get_partition_ids(hashes, num_partitions), return_counts=True
                ),
                {"key": hashes},
            )
            yield rows.append_column(
                "asker", pa.repeat(probe_row["part"][0], len(rows))
            )

    def look_up_values(partition: pa.Table, requests: pa.Table) -> pa.Table:
        table_keys = combine_hashes(*(flat(partition, key) for key in keys))
        indices = _find_key_indices(table_keys, flat(requests, "key"))
        values = np.column_stack(
            [np.append(flat(partition, name), 0.0)[indices] for name in value_columns]
        )
        sizes = pc.list_value_length(requests["key"]).to_numpy() * len(value_columns)
        rows = pack(requests["asker"].to_numpy(), sizes, {"values": values.ravel()})
        return pa.table(rows).append_column("sender", requests["part"])

    grouped_requests = probe_df.mapInArrow(
        build_requests, "part long, key array<long>, asker long"
    ).groupBy("part")
    partitions_df = lookup.table.rows.filter(F.col("part").between(wave[0], wave[-1]))
    cogrouped = (
        partitions_df.select("part", *keys, *value_columns)
        .groupBy("part")
        .cogroup(grouped_requests)
    )
    responses_df = cogrouped.applyInArrow(
        look_up_values, "part long, values array<double>, sender long"
    )
    spark = probe_df.sparkSession
    path = scratch_path(probe_df.sparkSession)
    with session_defaults(spark, SHUFFLE_CLEANUP_CONF):
        responses_df.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(responses_df.schema).parquet(path)


def _sum_by_key(entries: Entries, keys: Sequence[str]) -> tuple[np.ndarray, Entries]:
    """Return the distinct key hashes and the entries with all non-key columns summed by key."""
    key_hashes = combine_hashes(*(entries[name] for name in keys))
    order = _argsort_hashes(key_hashes)
    key_hashes = key_hashes[order]
    group_starts = np.flatnonzero(_differs_from_previous(key_hashes))
    return key_hashes[group_starts], {
        name: (
            values[order[group_starts]]
            if name in keys
            else np.add.reduceat(values[order], group_starts)
        )
        for name, values in entries.items()
    }


def _approximate_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the keys by their high bits.

    Each index is packed into its key's low bits, because NumPy's sort is much faster than argsort.
    """
    index_mask = (1 << len(keys).bit_length()) - 1
    return np.sort((keys & ~index_mask) | np.arange(len(keys))) & index_mask


def _argsort_hashes(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the hashes exactly. Presorting makes the stable sort cheap."""
    approx_order = _approximate_argsort(keys)
    return approx_order[np.argsort(keys[approx_order], kind="stable")]


def _differs_from_previous(sorted_keys: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])


def _dense_rank(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each key."""
    order = _argsort_hashes(keys)
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = np.cumsum(_differs_from_previous(keys[order]), dtype=np.int32) - 1
    return ranks


def _find_key_indices(table_keys: np.ndarray, probe_keys: np.ndarray) -> np.ndarray:
    """Return the index of each probe key in ``table_keys``, or ``len(table_keys)`` if missing."""
    order = _argsort_hashes(table_keys)
    candidates = np.append(order, len(table_keys))[
        np.searchsorted(table_keys[order], probe_keys)
    ]
    return np.where(
        np.append(table_keys, 0)[candidates] == probe_keys, candidates, len(table_keys)
    )


def _get_partition_ids(keys: np.ndarray, num_partitions: int) -> np.ndarray:
    """Assign keys to equal-width hash ranges, so sorted keys are also sorted by partition."""
    return ((keys >> 32) + (1 << 31)) * num_partitions >> 32


def _splitmix64(hashes: np.ndarray) -> np.ndarray:
    """Apply the output function of the SplitMix64 generator."""
    bits = hashes.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> shift
        bits *= np.uint64(factor)
    bits ^= bits >> 31
    return bits.view(np.int64)
