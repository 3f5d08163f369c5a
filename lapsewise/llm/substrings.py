"""Deduplicate passages across documents using difference-cover anchors.

A difference cover modulo a period contains a pair of residues for every distance. A passage shared
by two documents therefore reaches, within one period, a position that is in the cover in both
(Burkhardt and Kärkkäinen, 2003). Only the short anchors at cover positions, about a fifth of all
positions, are hashed and shuffled. Duplicate anchors are then expanded to the full windows around
them, and each window is removed from all but the earliest document that contains it.

Documents are never compared pairwise. Duplicate hashes within a batch are resolved locally and
emitted once. This limits skew: even a passage found in a third of all documents sends only one row
per batch to the task for its hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lapsewise.llm.frames import PassthroughColumns, batch_udf, materialize
from lapsewise.llm.text import iter_utf8_bytes

REMOVAL_COLUMNS = ("n_words", "n_removed", "removed_spans", "kept_text")

# The perfect difference sets of the smallest projective planes, keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

_REMOVAL_TYPE = (
    "n_words long, n_removed long, removed_spans array<struct<start: int, stop: int>>, "
    "kept_text string"
)


@dataclass(frozen=True)
class AnchorLayout:
    """Anchor positions and length for a given window size in words."""

    window_words: int

    @property
    def period(self) -> int:
        """The longest period for which an anchor spans at least a third of the window."""
        return max(p for p in DIFFERENCE_COVERS if 3 * (p - 1) <= 2 * self.window_words)

    @property
    def anchor_words(self) -> int:
        return self.window_words - self.period + 1

    def anchors(self, n_words: int) -> np.ndarray:
        """Return the cover positions where a full anchor fits in a text of ``n_words`` words."""
        period_starts = np.arange(
            0, n_words if n_words >= self.window_words else 0, self.period
        )
        starts = np.add.outer(period_starts, DIFFERENCE_COVERS[self.period]).ravel()
        return starts[starts <= n_words - self.anchor_words]

    def windows_around(self, anchors: np.ndarray, n_words: int) -> np.ndarray:
        """Return the start positions of the windows that contain any of ``anchors``."""
        n_windows = max(n_words - self.window_words + 1, 0)
        return np.flatnonzero(
            _build_coverage_mask(anchors - self.period + 1, self.period, n_windows)
        )


def remove_repeated_passages(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Remove every word in a window that also appears in a document with a smaller ``doc_id``.

    A window is ``window_words`` consecutive words. Windows are compared by a 96-bit hash, always on
    the original input and without normalization. Adds ``n_words``, ``n_removed``, ``removed_spans``
    (zero-based word offsets, end exclusive) and ``kept_text``, the remaining words joined by single
    spaces.

    A null or blank text has no words and an empty ``kept_text``. Repeats within a document are
    kept, as are repeats between rows with the same id, since neither is earlier. Rows with a null
    id are not compared with other rows. Empty input returns no rows. Existing columns named in
    ``REMOVAL_COLUMNS`` are replaced.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1.")
    anchoring = AnchorLayout(window_words)
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    df = passthrough.rows.withColumn("row_hash", F.xxhash64("doc_id", "text"))
    texts = df.select("doc_id", "text", "row_hash")

    anchors = texts.mapInArrow(
        partial(_hash_anchors, anchoring=anchoring),
        "hash long, row_hash long, at int, settled boolean",
    )
    duplicate_anchors = _filter_within_hash_groups(
        anchors, ["hash"], lambda w: F.count("*").over(w) > 1
    )
    anchors_by_row = materialize(
        duplicate_anchors.groupBy("row_hash").agg(F.collect_set("at").alias("anchors"))
    )

    windows = texts.join(anchors_by_row, "row_hash").mapInArrow(
        partial(_hash_candidate_windows, anchoring=anchoring),
        "hash long, check int, row_hash long, doc_id long, at int, recurs boolean, settled boolean",
    )
    duplicate_windows = _filter_within_hash_groups(
        windows, ["hash", "check"], lambda w: F.col("doc_id") > F.min("doc_id").over(w)
    )
    removals = duplicate_windows.groupBy("row_hash").agg(
        F.expr("collect_set(struct(doc_id, at, recurs)) AS cuts")
    )

    doc_removals = F.filter("cuts", lambda x: x.doc_id == F.col("doc_id"))
    recurring = F.filter(doc_removals, lambda x: x.recurs)
    remove_udf = batch_udf(
        partial(_remove_windows, window_words=window_words), _REMOVAL_TYPE
    )
    removal_col = remove_udf(
        F.col("text").cast("binary"),
        doc_removals.getField("at"),
        recurring.getField("at"),
    )
    result = df.join(removals, "row_hash", "left").withColumn("removal", removal_col)
    return passthrough.restore(result.select("*", "removal.*"), *REMOVAL_COLUMNS)


def _filter_within_hash_groups(
    df: DataFrame, keys: list[str], condition: Callable[[WindowSpec], Column]
) -> DataFrame:
    """Keep rows that are flagged ``settled`` or meet ``condition`` in their ``keys`` partition."""
    should_keep = F.col("settled") | condition(Window.partitionBy(*keys))
    return df.withColumn("chosen", should_keep).filter("chosen")


def _hash_anchors(
    batches: Iterable[pa.RecordBatch], anchoring: AnchorLayout
) -> Iterator[pa.RecordBatch]:
    """Hash every anchor, flagging those duplicated within their batch as ``settled``."""
    for batch in _rebatch_by_size(batches):
        digests, starts_by_doc = [], []
        for text in iter_utf8_bytes(batch["text"]):
            words = text.split()
            starts_by_doc.append(anchoring.anchors(len(words)))
            ngrams = _iter_ngrams(words, starts_by_doc[-1], anchoring.anchor_words)
            digests.append(b"".join(map(xxhash.xxh3_64_digest, ngrams)))
        hashes = np.frombuffer(b"".join(digests), np.int64)
        row_hash = np.repeat(
            batch["row_hash"].to_numpy(), [len(starts) for starts in starts_by_doc]
        )
        starts = np.concatenate(starts_by_doc).astype(np.int32)
        _, first_indices, inverse, counts = np.unique_all(hashes)
        is_first = first_indices[inverse] == np.arange(len(hashes))
        yield pa.record_batch(
            {
                "hash": np.where(is_first, hashes, row_hash),
                "row_hash": row_hash,
                "at": starts,
                "settled": counts[inverse] > 1,
            }
        )


def _hash_candidate_windows(
    batches: Iterable[pa.RecordBatch], anchoring: AnchorLayout
) -> Iterator[pa.RecordBatch]:
    """Hash every window that contains a duplicate anchor.

    A window is flagged ``settled`` if a document with a smaller id in the same batch contains it.
    If it repeats within its earliest document in the batch, only the first of those occurrences is
    emitted, with ``recurs`` set.
    """
    for batch in _rebatch_by_size(batches):
        digests, starts_by_doc = [], []
        for text, anchors in zip(
            iter_utf8_bytes(batch["text"]), batch["anchors"], strict=True
        ):
            words = text.split()
            starts_by_doc.append(
                anchoring.windows_around(anchors.values.to_numpy(), len(words))
            )
            ngrams = _iter_ngrams(words, starts_by_doc[-1], anchoring.window_words)
            digests.append(b"".join(map(xxhash.xxh3_128_digest, ngrams)))
        hashes, checksums = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        counts = [len(starts) for starts in starts_by_doc]
        row_hash = np.repeat(batch["row_hash"].to_numpy(), counts)
        doc_id = np.repeat(batch["doc_id"].to_numpy(), counts).astype(np.int64)
        id_order = np.argsort(doc_id, kind="stable")
        unique_hashes, first_indices = np.unique(hashes[id_order], return_index=True)
        earliest = id_order[first_indices][np.searchsorted(unique_hashes, hashes)]
        is_duplicate = (checksums == checksums[earliest]) & (
            earliest != np.arange(len(hashes))
        )
        in_earlier_doc = is_duplicate & (doc_id > doc_id[earliest])
        repeats_in_doc = (
            is_duplicate & ~in_earlier_doc & (row_hash == row_hash[earliest])
        )
        yield pa.record_batch(
            {
                "hash": np.where(in_earlier_doc, row_hash, hashes),
                "check": np.where(in_earlier_doc, 0, checksums).astype(np.int32),
                "row_hash": row_hash,
                "doc_id": doc_id,
                "at": np.concatenate(starts_by_doc).astype(np.int32),
                "recurs": np.bincount(earliest[repeats_in_doc], minlength=len(hashes))
                > 0,
                "settled": in_earlier_doc,
            }
        ).filter(pa.array(~repeats_in_doc))


def _rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 4 << 20
) -> Iterator[pa.RecordBatch]:
    """Yield distinct rows with a non-null id and text, batched to about ``target_bytes`` of text."""
    for batch in batches:
        seen, indices, batch_bytes = set(), [], 0
        row_keys = zip(
            batch["doc_id"].to_pylist(), batch["row_hash"].to_pylist(), strict=True
        )
        for index, (row_key, text) in enumerate(
            zip(row_keys, batch["text"], strict=True)
        ):
            if row_key[0] is not None and text.is_valid and row_key not in seen:
                seen.add(row_key)
                indices.append(index)
                batch_bytes += text.as_buffer().size
            if indices and (batch_bytes >= target_bytes or index == len(batch) - 1):
                yield batch.take(indices)
                indices, batch_bytes = [], 0


def _iter_ngrams(
    words: list[bytes], starts: np.ndarray, length: int
) -> Iterator[bytes]:
    """Iterate over the n-grams of ``length`` words at ``starts``, with a space after each word."""
    joined = b" ".join(words) + b" "
    offsets = np.concatenate(
        [[0], np.flatnonzero(np.frombuffer(joined, np.uint8) == 32) + 1]
    )
    slices = map(slice, offsets[starts].tolist(), offsets[starts + length].tolist())
    return map(joined.__getitem__, slices)


def _build_coverage_mask(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Return a mask of ``size`` positions that is true within any ``[start, start + length)``."""
    start_counts = np.bincount(starts.clip(0, size), minlength=size + 1)
    end_counts = np.bincount((starts + length).clip(0, size), minlength=size + 1)
    return np.cumsum(start_counts - end_counts)[:size] > 0


def _find_matching_window_starts(
    words: list[bytes], starts: list[int], length: int
) -> list[int]:
    """Return the start of every window that matches one of the windows at ``starts``."""
    all_starts = np.arange(len(words) - length + 1)
    digests = list(map(xxhash.xxh3_128_digest, _iter_ngrams(words, all_starts, length)))
    target_digests = {digests[start] for start in starts}
    return [start for start, digest in enumerate(digests) if digest in target_digests]


def _remove_windows(
    text: bytes | None,
    starts: list[int] | None,
    recurring: list[int] | None,
    window_words: int,
) -> tuple:
    words = (text or b"").split()
    if recurring:
        starts = starts + _find_matching_window_starts(words, recurring, window_words)
    spans, kept_words, cursor = [], [], 0
    for start in sorted(starts or ()):
        if not spans or start > cursor:
            kept_words += words[cursor:start]
            spans.append({"start": start})
        cursor = spans[-1]["stop"] = start + window_words
    kept_words += words[cursor:]
    return (
        len(words),
        len(words) - len(kept_words),
        spans,
        b" ".join(kept_words).decode(errors="replace"),
    )
