"""Read table extracts from a directory with one ``<table>.parquet`` file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from lapsewise.sources.paths import StoragePath
from lapsewise.sources.schema import Table
from lapsewise.sources.tables import (
    FACT_ORDERS,
    FACT_PAYMENTS,
    STAGING_TABLES,
    STAR_TABLES,
    Staging,
    Star,
)


def read_extract(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table's extract with its declared schema."""
    return spark.read.schema(table.ddl).parquet(f"{data_dir}/{table.name}.parquet")


def file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a streaming reader that picks up new files regardless of their modification time."""
    # By default, Spark ignores files modified more than a week before the newest one.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_extract(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's extract as a stream that also picks up files added later."""
    name = f"{table.name}.parquet"
    if not (StoragePath(spark, str(data_dir)) / name).exists():
        raise FileNotFoundError(f"There is no {name} in {data_dir}.")
    # The file stream source treats a plain path as a directory; a glob can also match a file.
    return file_stream_reader(spark, table.ddl, files_per_batch).parquet(
        f"{data_dir}/{{{name}}}"
    )


def read_staging(spark: SparkSession, data_dir: str) -> Staging:
    """Read the payment and order staging tables."""
    return Staging(*(read_extract(spark, data_dir, table) for table in STAGING_TABLES))


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """Read the star schema: the provider dimension and both fact tables."""
    return Star(*(read_extract(spark, data_dir, table) for table in STAR_TABLES))


def read_facts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the payment and order fact tables, for jobs that do not need the dimension."""
    return read_extract(spark, data_dir, FACT_PAYMENTS), read_extract(
        spark, data_dir, FACT_ORDERS
    )
