"""Shared helpers for corpus operators: materialization, broadcasts, UDFs, passthrough columns."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lapsewise.session import session_defaults, get_shared_dir
from lapsewise.sources.paths import StoragePath, WorkFolder

BROADCAST_BYTES = 32 << 20

# Shuffle files are never read again once a table is materialized, so delete them immediately.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def scratch_path(spark: SparkSession) -> str:
    """Return a new temporary path in the shared directory, deleted on application exit."""
    temp_dir = WorkFolder(
        StoragePath(spark, get_shared_dir(spark)), "corpus"
    ).create_until_exit()
    return f"{temp_dir}/rows"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back, so it survives executor loss."""
    spark = df.sparkSession
    path = scratch_path(spark)
    with session_defaults(spark, SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_lookup(df: DataFrame, payload_bytes: Column | None = None) -> DataFrame:
    """Materialize the smaller side of a join and broadcast it if it fits in ``BROADCAST_BYTES``.

    ``payload_bytes`` is the size of a row's strings and arrays, if any. Larger tables use a shuffle
    join, where adaptive query execution handles skewed keys on the other side.
    """
    lookup_df = materialize(df)
    row_bytes = F.lit(8 * (len(lookup_df.columns) + 3))
    if payload_bytes is not None:
        row_bytes += F.coalesce(payload_bytes, F.lit(0))
    estimated_bytes = lookup_df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(lookup_df) if estimated_bytes <= BROADCAST_BYTES else lookup_df


def batch_udf(function: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``function`` to the values of each row in a batch."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in columns), strict=True)
        return pa.array([function(*row) for row in rows], arrow_type)

    return F.arrow_udf(apply, data_type)


class PassthroughColumns:
    """Passes unused columns through an operator, aliasing them to avoid name collisions.

    ``rows`` is the input DataFrame in which only ``used_columns`` keep their original names.
    """

    def __init__(self, df: DataFrame, *used_columns: str):
        self._names = df.columns
        self._aliases = [
            (
                name
                if name in used_columns and self._names.index(name) == index
                else f"passenger_{index}"
            )
            for index, name in enumerate(self._names)
        ]
        self.rows = df.toDF(*self._aliases)

    def column(self, name: str) -> Column:
        """Look up a column of ``rows`` by its original name."""
        return F.col(self._aliases[self._names.index(name)])

    def restore(self, df: DataFrame, *added_columns: str) -> DataFrame:
        """Restore the input columns and append ``added_columns``, replacing same-named ones."""
        original_columns = [
            F.col(alias).alias(name)
            for alias, name in zip(self._aliases, self._names, strict=True)
            if name.lower() not in added_columns
        ]
        return df.select(*original_columns, *added_columns)
