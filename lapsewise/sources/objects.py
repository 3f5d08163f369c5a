"""Executor-side functions for listing, looking up and reading files in an object store.

Spark's file sources skip empty files and names that start with '_' or '.', and a single unreadable
file fails the whole job. A load must account for every object, so its tasks use PyArrow
filesystems instead. The readers return only raw lines; all parsing is done in Spark.
"""

from __future__ import annotations

import codecs
import io
import re
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]

ENTRY_SCHEMA = (
    "bucket string, object_name string, location string, size long, modified_ns long"
)
COMPRESSED_FILE_PATTERN = r"\.(gz|bz2|lz4|zst)$"

# Sentinel line number for a row that holds the error message of an unreadable file.
READ_ERROR_LINE_NUMBER = 0

_CHUNK_BYTES = 4 << 20
_URI_PATTERN = re.compile(r"(?:([a-z][a-z0-9+.-]*):)?(?://([^/]*))?(.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3"}
_filesystem_cache: dict[tuple[str, str], tuple[fs.FileSystem, str]] = {}


def resolve_uri(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI, whose path is not percent-encoded, to a filesystem and path."""
    scheme, authority, path = _URI_PATTERN.fullmatch(location).groups("")
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), path
    if (scheme, authority) not in _filesystem_cache:
        uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
        _filesystem_cache[scheme, authority] = fs.FileSystem.from_uri(uri)
    filesystem, root = _filesystem_cache[scheme, authority]
    return filesystem, root.rstrip("/") + path


def expand_folders(entries: Batches, recursive: bool) -> Batches:
    """Replace each directory entry, identified by a null size, with its contents."""
    for batch in entries:
        yield batch.filter(batch["size"].is_valid())
        for directory in batch.filter(batch["size"].is_null()).to_pylist():
            filesystem, path = resolve_uri(directory["location"])
            children = []
            for info in filesystem.get_file_info(
                fs.FileSelector(path, True, recursive)
            ):
                subpath = info.path.removeprefix(path)
                if info.is_file or (
                    info.type == fs.FileType.Directory and not recursive
                ):
                    paths = {
                        key: directory[key] + subpath
                        for key in ("object_name", "location")
                    }
                    children.append(directory | paths | _get_file_version(info))
            yield pa.RecordBatch.from_pylist(children, batch.schema)


def look_up(entries: Batches) -> Batches:
    """Add file size and modification time to entries, dropping missing or inaccessible files."""
    for batch in entries:
        existing_files = []
        for entry in batch.to_pylist():
            try:
                filesystem, path = resolve_uri(entry["location"])
                if (info := filesystem.get_file_info(path)).is_file:
                    existing_files.append(entry | _get_file_version(info))
            except (OSError, ValueError):
                continue
        yield pa.RecordBatch.from_pylist(existing_files, batch.schema)


def count_lines(splits: Batches) -> Batches:
    """Populate ``counted`` with each split's total and non-blank line counts.

    The last split of a file is not read, since no later offset depends on it.
    """
    for batch in splits:
        split_counts = []
        for split in batch["split"].to_pylist():
            split_counts.append(counts := {"lines": 0, "filled": 0, "error": None})
            try:
                for lines, non_blank_indices in (
                    _iter_line_batches(split) if split["stop"] else ()
                ):
                    counts["lines"] += len(lines)
                    counts["filled"] += len(non_blank_indices)
            except OSError as exc:
                counts["error"] = str(exc)
        field_index = batch.schema.get_field_index("counted")
        field = batch.schema.field("counted")
        yield batch.set_column(field_index, field, pa.array(split_counts, field.type))


def read_records(splits: Batches, passed_on: list[str]) -> Batches:
    """Yield each split's non-blank, non-header lines with line numbers and ``passed_on`` columns."""
    for batch in splits:
        read_plans = batch.select(
            ["split", "lines_before", "filled_before", "error"]
        ).to_pylist()
        for row_index, plan in enumerate(read_plans):
            for line_numbers, lines in _iter_records(**plan):
                metadata = batch.select(passed_on).take(np.full(len(lines), row_index))
                numbered = metadata.append_column(
                    "line_number", pa.array(line_numbers, pa.int64())
                )
                yield numbered.append_column("line", lines)


def _iter_records(
    split: dict, lines_before: int, filled_before: int, error: str | None
) -> Iterator:
    try:
        for lines, non_blank_indices in () if error else _iter_line_batches(split):
            record_indices = (
                non_blank_indices if filled_before else non_blank_indices[1:]
            )
            yield lines_before + record_indices + 1, lines.take(record_indices)
            lines_before, filled_before = lines_before + len(
                lines
            ), filled_before + len(non_blank_indices)
    except OSError as exc:
        error = str(exc)
    if error:
        yield [READ_ERROR_LINE_NUMBER], pa.array([error.encode()])


def _iter_line_batches(split: dict) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield batches of the lines that start within a split, with the indices of non-blank lines."""
    for chunk_index, chunk in enumerate(_iter_chunks(split)):
        if chunk_index == split["start"] == 0:
            chunk = chunk.removeprefix(codecs.BOM_UTF8)
        text = pa.array([chunk.replace(b"\r\n", b"\n").removesuffix(b"\n")])
        lines = pc.split_pattern(text, b"\n").flatten()
        non_blank_mask = pc.match_substring_regex(lines, r"[^ \t]")
        yield lines, np.flatnonzero(non_blank_mask.to_numpy(zero_copy_only=False))


def _iter_chunks(split: dict) -> Iterator[bytes]:
    """Yield line-aligned chunks from a split's ``start`` to its ``stop``, or to EOF if unset."""
    filesystem, path = resolve_uri(split["location"])
    position = split["start"]
    stop = split["stop"] or sys.maxsize
    with (filesystem.open_input_file if position else filesystem.open_input_stream)(
        path
    ) as raw:
        stream = io.BufferedReader(raw)
        if position:
            position = stream.seek(position - 1) + len(stream.readline())
        while position < stop and (
            chunk := stream.read(min(_CHUNK_BYTES, stop - position))
        ):
            if not chunk.endswith(b"\n"):
                chunk += stream.readline()
            position += len(chunk)
            yield chunk
    if not _get_file_version(filesystem.get_file_info(path)).items() <= split.items():
        raise OSError("The file changed after it was listed.")


def _get_file_version(info: fs.FileInfo) -> dict:
    return {"size": info.size if info.is_file else None, "modified_ns": info.mtime_ns}
