"""Skew-resistant joins and row selection for data with hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Target number of rows per salt bucket of a hot key.
_ROWS_PER_SALT = 20_000
_MAX_SALTS = 4096
# Hot keys are detected by sampling one row in this many. Sampling affects only partitioning, not
# the join result: keys that are missed or exceed the hot key limit are joined unsalted.
_ROWS_PER_SAMPLE = 500
_MAX_HOT_KEYS = 1000

_COPIES_PER_CHUNK = 64


def check_key_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    """Raise TypeError if join key types differ, since equal values would hash differently."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"{key} is both {left_types[key]} and {right_types[key]}; cast one."
            )


def _estimate_salt_counts(df: DataFrame, key_hash: Column) -> dict[int, int]:
    """Estimate the number of salt buckets for each hot key, indexed by key hash."""
    num_salts = F.least(
        F.floor(F.count("*") * _ROWS_PER_SAMPLE / _ROWS_PER_SALT), F.lit(_MAX_SALTS)
    )
    hot_keys = (
        df.select(key_hash.alias("key_hash"))
        .sample(1 / _ROWS_PER_SAMPLE, seed=0)
        .groupBy("key_hash")
        .agg(num_salts.alias("salts"))
        .filter(F.col("salts") > 1)
    )
    return dict(hot_keys.orderBy(F.desc("salts")).take(_MAX_HOT_KEYS))


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Inner or left join to a ``lookup`` with few rows per key, salting hot keys across tasks.

    Each row of a hot key is assigned one salt, and its lookup rows are replicated for every salt.
    The join keys of ``df`` are scanned once up front to detect hot keys.
    """
    check_key_types(df, lookup, keys)
    key_hash = F.xxhash64(*keys)
    salt_counts = _estimate_salt_counts(df, key_hash)
    if not salt_counts:
        return df.join(lookup, list(keys), how)
    salt_count_map = F.expr(
        f"map({', '.join(f'{key}L, {count}' for key, count in salt_counts.items())})"
    )
    num_salts = F.when(
        key_hash.isin(list(salt_counts)), salt_count_map[key_hash]
    ).otherwise(1)
    # The partition ID spreads identical rows across salts. Unlike a random number, it is stable
    # across task retries, so no row can be duplicated or dropped.
    row_salt = F.pmod(F.hash(*df.columns, F.spark_partition_id()), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return (
        df.withColumn("_salt", row_salt)
        .join(lookup.withColumn("_salt", all_salts), [*keys, "_salt"], how)
        .drop("_salt")
    )


def min_row(*columns: str) -> Column:
    """Aggregate a group to its minimum row by ``columns``, nulls last, as a struct of them.

    Unlike a ranking window, this is partially aggregated before the shuffle, so it avoids skew.
    """
    sort_fields = (
        f"{column} IS NULL AS {column}_is_null, {column}" for column in columns
    )
    return F.min(F.expr(f"struct({', '.join(sort_fields)})"))


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Replicate each row by its ``count_column`` value, distributing large counts across tasks."""
    count = F.col(count_column).cast("bigint")
    single_chunk_rows = df.filter(count.between(1, _COPIES_PER_CHUNK))
    chunks = (
        df.filter(count > _COPIES_PER_CHUNK)
        .withColumn(
            "_done",
            F.explode(F.sequence(F.lit(0), count - 1, F.lit(_COPIES_PER_CHUNK))),
        )
        .repartition(*df.columns, "_done")
        .withColumn(
            count_column, F.least(count - F.col("_done"), F.lit(_COPIES_PER_CHUNK))
        )
        .drop("_done")
    )
    copies = single_chunk_rows.unionByName(chunks).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), count))
    )
    return copies.drop("_copy", count_column)
