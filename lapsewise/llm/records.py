"""Record sizes, hashes and running totals, shared by the corpus layout operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.llm.frames import PassthroughColumns, materialize_lookup, materialize
from lapsewise.llm.text import coalesce_empty

# A record hash with more rows than this is a hot key and is split across several tasks.
FLOOD_ROWS = 100_000


def measure(docs: DataFrame) -> DataFrame:
    """Add ``size`` (UTF-8 text bytes plus a separator) and ``record_hash`` (of id and text).

    A null or empty text has size 1. Rows that differ in either id or text get different hashes,
    even when their ids are null. Existing columns with these two names are replaced.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    new_columns = {
        "size": F.octet_length(coalesce_empty("text")).cast("long") + 1,
        "record_hash": F.xxhash64("doc_id", "text"),
    }
    return passthrough.restore(passthrough.rows.withColumns(new_columns), *new_columns)


def with_running_total(
    records: DataFrame, metadata: DataFrame, group_col: str, amount: Column, name: str
) -> DataFrame:
    """Add column ``name``, the exclusive running sum of ``amount`` per non-null ``group_col``.

    Records are ordered by ``record_hash``, with hot keys last. To avoid sending a whole group to
    one task, each group is split into buckets, and each bucket's running sum is offset by the total
    of the preceding buckets. The result does not depend on the number of buckets.

    ``metadata`` holds the same rows without the large columns, and is used to find the hot keys
    and bucket offsets.
    """
    bits = (
        int(records.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length()
        + 1
    )
    hash_range = _bucket_key(False, F.shiftright("record_hash", 64 - bits), F.lit(0))
    records, metadata = (
        df.withColumn("cell", hash_range) for df in (records, metadata)
    )
    hash_counts = metadata.groupBy("record_hash").count()
    hot_keys = materialize_lookup(
        hash_counts.filter(F.col("count") > FLOOD_ROWS).drop("count")
    )
    if not hot_keys.isEmpty():
        salted_key = _bucket_key(True, F.col("record_hash"), F.spark_partition_id())
        hot_rows = materialize(
            records.join(hot_keys, "record_hash", "semi").withColumn("cell", salted_key)
        )
        records, metadata = (
            df.join(hot_keys, "record_hash", "anti").unionByName(
                hot_rows.select(df.columns)
            )
            for df in (records, metadata)
        )

    preceding = (Window.unboundedPreceding, -1)
    preceding_buckets = (
        Window.partitionBy(group_col).orderBy("cell").rowsBetween(*preceding)
    )
    preceding_rows = (
        Window.partitionBy(group_col, "cell")
        .orderBy("record_hash")
        .rowsBetween(*preceding)
    )
    totals = metadata.groupBy(group_col, "cell").agg(F.sum(amount).alias("total"))
    offsets = totals.select(
        group_col, "cell", F.sum("total").over(preceding_buckets).alias("cell_start")
    )
    running_total = F.zeroifnull("cell_start") + F.zeroifnull(
        F.sum(amount).over(preceding_rows)
    )
    joined = records.join(materialize_lookup(offsets, F.lit(32)), [group_col, "cell"])
    return joined.withColumn(name, running_total).drop("cell", "cell_start")


def _bucket_key(is_hot_key: bool, hash_key: Column, salt: Column) -> Column:
    """Build a bucket key: either a hash range, or a hot key salted with its input partition id."""
    return F.struct(
        F.lit(is_hot_key).alias("flood"), hash_key.alias("hashes"), salt.alias("split")
    )
