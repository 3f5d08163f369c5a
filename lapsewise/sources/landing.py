"""Discover and read CSV files uploaded to a landing directory or bucket."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewise.session import (
    get_conf_bytes,
    checkpoint_to_shared_dir,
    create_small_dataframe,
)
from lapsewise.sources import objects
from lapsewise.sources.paths import StoragePath

# Matches an empty, '.' or '..' path segment, none of which is valid in an object name.
_INVALID_PATH_SEGMENT = r"(\A|/)\.{0,2}(/|\z)"


class LandingFolder:
    """Lists uploaded files without opening them and reads lines from only the selected files.

    All objects are included, regardless of depth, name or size. A re-uploaded object is treated as
    a new file with a new ``file_id``. On stores that expose in-progress uploads, ``settle_seconds``
    sets a minimum file age, deferring newer files to a later listing. If ``holds_buckets`` is set,
    the first segment of each path is the bucket and is excluded from the object name.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settle_seconds: float = 0,
        holds_buckets: bool = False,
    ):
        self._spark = spark
        self._folder = StoragePath(spark, str(folder))
        self._uri = str(self._folder).rstrip("/")
        self._settle_seconds = settle_seconds
        self._holds_buckets = holds_buckets

    def files(self) -> DataFrame:
        """List current files in the ``LANDING_FILES`` schema, with ``source`` replacing content."""
        if not self._folder.exists():
            raise FileNotFoundError(f"There is no landing folder {self._uri}.")
        root = create_small_dataframe(
            self._spark, [(self._uri, "", self._uri, None, None)], objects.ENTRY_SCHEMA
        )
        entries = root.mapInArrow(
            partial(objects.expand_folders, recursive=False), objects.ENTRY_SCHEMA
        )
        # Parallelize the listing by distributing the first two directory levels across tasks.
        for recursive in (False, True):
            expand = partial(objects.expand_folders, recursive=recursive)
            entries = _repartition_across_cores(entries, "location").mapInArrow(
                expand, objects.ENTRY_SCHEMA
            )
        path_parts = F.split("object_name", "/", 3 if self._holds_buckets else 2)
        bucket = F.when(F.size(path_parts) == 3, path_parts[1]).otherwise(self._uri)
        key_columns = {"bucket": bucket, "object_name": F.element_at(path_parts, -1)}
        files = _to_file_metadata(entries.withColumns(key_columns))
        if self._settle_seconds:
            age_micros = F.unix_micros(F.current_timestamp()) - F.unix_micros(
                "landed_at"
            )
            files = files.filter(age_micros >= self._settle_seconds * 1e6)
        return checkpoint_to_shared_dir(files)

    def files_at(self, object_keys: DataFrame) -> DataFrame:
        """Look up existing files by (``bucket``, ``object_name``), in the same schema as ``files``.

        Does not list any directory. A bucket is a URI or the name of an immediate subdirectory.
        """
        bucket = F.col("bucket")
        is_bucket_name = ~bucket.contains("/") & ~bucket.rlike(_INVALID_PATH_SEGMENT)
        bucket_uri = F.when(is_bucket_name, F.concat(F.lit(f"{self._uri}/"), bucket))
        bucket_uri = bucket_uri.when(bucket.rlike(r"\A\w+:/"), bucket)
        entries = (
            object_keys.filter(
                bucket_uri.isNotNull()
                & ~F.col("object_name").rlike(_INVALID_PATH_SEGMENT)
            )
            .select("bucket", "object_name")
            .distinct()
            .withColumn("location", F.concat(bucket_uri, F.lit("/"), "object_name"))
            .withColumns(
                dict.fromkeys(("size", "modified_ns"), F.lit(None).cast("long"))
            )
        )
        existing_files = _repartition_across_cores(entries, "location").mapInArrow(
            objects.look_up, objects.ENTRY_SCHEMA
        )
        return checkpoint_to_shared_dir(_to_file_metadata(existing_files))

    def record_lines(self, files: DataFrame) -> DataFrame:
        """Read each file's non-blank lines after the header as ``line_number`` and ``line``.

        Files are read in splits, so they can be any size. A first pass counts the lines in each
        split to compute line number offsets. If a file cannot be fully read or has changed since it
        was listed, the error message is emitted as a line numbered ``READ_ERROR_LINE_NUMBER``.
        """
        passthrough_columns = files.drop("source").columns
        null_counts = F.lit(None).cast(
            "struct<lines: long, filled: long, error: string>"
        )
        splits = _repartition_across_cores(
            _plan_splits(files), "file_id", "split.start"
        ).withColumn("counted", null_counts)
        file_window = Window.partitionBy("file_id").orderBy("split.start")
        preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
        read_plans = splits.mapInArrow(objects.count_lines, splits.schema).withColumns(
            {
                "lines_before": F.zeroifnull(
                    F.sum("counted.lines").over(preceding_window)
                ),
                "filled_before": F.zeroifnull(
                    F.sum("counted.filled").over(preceding_window)
                ),
                "error": F.col("counted.error"),
            }
        )
        schema = files.selectExpr(
            *passthrough_columns, "0L AS line_number", "X'' AS line"
        ).schema
        read_splits = partial(objects.read_records, passed_on=passthrough_columns)
        lines = _repartition_across_cores(
            read_plans, "file_id", "split.start"
        ).mapInArrow(read_splits, schema)
        return lines.withColumn("line", F.col("line").cast("string"))


def _repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores, since each row represents far more work than its size implies."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def _to_file_metadata(entries: DataFrame) -> DataFrame:
    return entries.select(
        F.xxhash64("bucket", "object_name", "size", "modified_ns").alias("file_id"),
        "bucket",
        "object_name",
        F.timestamp_micros(F.expr("modified_ns DIV 1000")).alias("landed_at"),
        F.struct("location", "size", "modified_ns").alias("source"),
    )


def _plan_splits(files: DataFrame) -> DataFrame:
    """Return one row per byte-range ``split`` of each file. Compressed files are not split."""
    split_size = get_conf_bytes(files.sparkSession, "spark.sql.files.maxPartitionBytes")
    is_compressed = F.col("source.location").rlike(objects.COMPRESSED_FILE_PATTERN)
    last_byte = F.when(is_compressed, 0).otherwise(F.col("source.size") - 1)
    stop = F.when(F.col("start") + split_size <= last_byte, F.col("start") + split_size)
    return (
        files.filter(F.col("source.size") > 0)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), last_byte, F.lit(split_size)))
        )
        .withColumn("split", F.struct("source.*", "start", stop.alias("stop")))
        .drop("source", "start")
    )
