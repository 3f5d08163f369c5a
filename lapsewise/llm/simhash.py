"""Near-duplicate detection using SimHash (Charikar, 2002) and Golay-code fuzzy hashes.

Fingerprints are deduplicated and then bucketed by Golay key. Hamming distances are verified within
each bucket, and each task emits only a spanning forest of the matching pairs. Oversized buckets are
never sent to a single task: their fingerprints are rebucketed by finer keys, with no loss of recall.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.llm.components import connected_components
from lapsewise.llm.frames import PassthroughColumns, materialize_lookup, materialize
from lapsewise.llm.golay import MAX_DISTANCE, fingerprint_keys
from lapsewise.llm.text import iter_utf8_bytes

SEED = 42

# At most 4096 fingerprints can be equal once three hex digits are masked, so the masked-key
# buckets stay within this limit for any input.
MAX_BUCKET = 4096

_SHINGLE_BATCH_SIZE = 1 << 16


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add or replace ``fingerprint``, the 64-bit SimHash of each document's full text.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles,
    after ASCII lowercasing. A text shorter than ``shingle_words`` is a single shingle. A null or
    blank text has fingerprint 0.
    """
    passthrough = PassthroughColumns(docs, "text")
    df = passthrough.rows.withColumn("fingerprint", _fingerprint("text", shingle_words))
    return passthrough.restore(df, "fingerprint")


def with_components(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Add or replace ``component_id`` on the output of :func:`with_fingerprints`.

    The id is the smallest ``doc_id`` in the row's connected component, where edges join
    fingerprints that differ in at most ``max_distance`` bits. Every row is clustered by its own
    fingerprint, even if its id is null or duplicated, so all blank texts form one component. The id
    is null only if every member's ``doc_id`` is null. Empty input returns no rows.
    """
    passthrough = PassthroughColumns(fingerprints, "doc_id", "fingerprint")
    df = _with_roots(materialize(passthrough.rows), max_distance)
    components = df.groupBy("root").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("members")
    )
    df = df.join(materialize_lookup(components.filter("members > 1")), "root", "left")
    labelled = df.withColumn("component_id", F.coalesce("first", "doc_id"))
    return passthrough.restore(labelled, "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep exactly one row per component (see :func:`with_components`), with columns unchanged.

    The row with the smallest id is kept, with null ids ordered last. Ties are broken by text hash,
    and only one copy of a duplicate row is kept.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    doc_key = F.struct(
        F.col("doc_id").isNull().alias("anonymous"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
    df = passthrough.rows.withColumn("document", doc_key)
    fingerprint = _fingerprint("text", shingle_words).alias("fingerprint")
    doc_fingerprints = materialize(df.select("document", fingerprint))
    components = _with_roots(doc_fingerprints, max_distance).groupBy("root")
    representatives = components.agg(F.min("document").alias("document")).drop("root")
    row_number = F.row_number().over(Window.partitionBy("document").orderBy("doc_id"))
    deduplicated = df.withColumn("copy", row_number).filter("copy = 1")
    return passthrough.restore(
        deduplicated.join(materialize(representatives), "document", "left_semi")
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return (``node``, ``root``) edges with the same components as the full similarity graph."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {MAX_DISTANCE}.")
    # Each fingerprint expands to about 50 rows, so the small input must not coalesce into one task.
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    distinct = materialize(fingerprints.select("fingerprint").distinct())
    keyed = distinct.repartition(n_partitions, "fingerprint").mapInArrow(
        _generate_golay_keys, "key long, fingerprint long"
    )
    bucket_sizes = keyed.groupBy("key").count()
    hot_keys = materialize_lookup(
        bucket_sizes.filter(F.col("count") > MAX_BUCKET).select("key")
    )
    if not hot_keys.isEmpty():
        hot_fingerprints = materialize(
            keyed.join(hot_keys, "key", "left_semi").select("fingerprint").distinct()
        )
        rekeyed = _generate_masked_keys(
            hot_fingerprints.repartition(n_partitions, "fingerprint")
        )
        keyed = keyed.join(hot_keys, "key", "left_anti").unionByName(rekeyed)
    buckets = keyed.repartition("key").sortWithinPartitions("key")
    return buckets.mapInArrow(
        partial(_link_bucket_batches, max_distance=max_distance), "node long, root long"
    )


def _with_roots(df: DataFrame, max_distance: int) -> DataFrame:
    """Add ``root``, the smallest fingerprint in each row's component."""
    components = connected_components(link_fingerprints(df, max_distance))
    roots = materialize_lookup(components.withColumnRenamed("node", "fingerprint"))
    joined = df.join(roots, "fingerprint", "left")
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def _fingerprint(text_col: str, shingle_words: int) -> Column:
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1.")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in iter_utf8_bytes(texts)],
            pa.int64(),
        )

    return F.arrow_udf(compute_fingerprints, "long")(text_col)


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _generate_golay_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, fingerprints = fingerprint_keys(batch["fingerprint"].to_numpy())
        yield pa.record_batch({"key": keys, "fingerprint": fingerprints})


def _generate_masked_keys(fingerprints: DataFrame) -> DataFrame:
    """Emit a key for each way to mask three hex digits, so near duplicates share at least one."""
    digits = ", ".join(
        f"array{positions}" for positions in combinations(range(16), MAX_DISTANCE)
    )
    mask = " | ".join(f"shiftleft(15L, 4 * digits[{i}])" for i in range(MAX_DISTANCE))
    return fingerprints.selectExpr(
        "fingerprint", f"explode(array({digits})) AS digits"
    ).selectExpr(f"xxhash64(digits, fingerprint | {mask}) AS key", "fingerprint")


def _link_bucket_batches(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from key-sorted batches, buffering the last bucket as it may be incomplete."""
    keys = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        keys = np.concatenate([keys, batch["key"].to_numpy()])
        fingerprints = np.concatenate([fingerprints, batch["fingerprint"].to_numpy()])
        n_complete = np.count_nonzero(keys != keys[-1:])
        yield _link_within_buckets(
            keys[:n_complete], fingerprints[:n_complete], max_distance
        )
        keys = keys[n_complete:]
        fingerprints = fingerprints[n_complete:]
    yield _link_within_buckets(keys, fingerprints, max_distance)


def _link_within_buckets(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Link each fingerprint to the smallest one reachable from it within these buckets."""
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    bits = fingerprints.view(np.uint64)
    bucket_ends = np.searchsorted(keys, keys, side="right")
    roots = np.arange(len(nodes))
    rows, offset = np.arange(len(keys)), 1
    while len(rows := rows[rows + offset < bucket_ends[rows]]):
        matches = rows[
            np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= max_distance
        ]
        roots = _union_components(
            roots, node_indices[matches], node_indices[matches + offset]
        )
        offset += 1
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "root": nodes[roots[has_parent]]}
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
