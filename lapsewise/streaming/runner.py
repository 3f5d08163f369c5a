"""Start streaming queries that pass their micro-batches to a warehouse job.

With an ``interval`` such as '1 minute' a job keeps running; without one, it processes the available
data and stops. Either way it resumes from the checkpoint for that job name. An interrupted batch is
replayed with the same batch ID, so batch writes must be idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lapsewise.session import session_defaults
from lapsewise.sources.warehouse import Warehouse

# Called with the micro-batch DataFrame and its batch ID.
BatchWriter = Callable[[DataFrame, int], object]

# Late data is never dropped, so there are no watermarks and state is unbounded. Store it on disk
# in RocksDB, and checkpoint each batch's changelog rather than whole files.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the number of state rows costs an extra read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def create_trigger_stream(spark: SparkSession) -> DataFrame:
    """Create a stream with no columns or rows that forces a micro-batch on every trigger."""
    reader = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )
    return reader.load().filter("value < 0").select()


def start_job(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    write_batch: BatchWriter,
    interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``write_batch``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.location("checkpoints", name))
        .foreachBatch(write_batch)
        .trigger(**trigger)
        .start()
    )


def start_table_job(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    write_batch: BatchWriter,
    interval: str | None,
) -> StreamingQuery:
    """Like ``start_job``, but materialize each micro-batch as a temporary table first.

    For an aggregation, the batch holds the changed groups. Materializing lets ``write_batch`` read
    it repeatedly without accessing the state store again, and in the warehouse's session. A
    stateful query's own session disables adaptive query execution, which table writes rely on.
    """

    def materialize_and_write(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.temporary(batch_df) as materialized_df:
            write_batch(materialized_df, batch_id)

    settings = dict(STATE_SETTINGS)
    sc = warehouse.spark.sparkContext
    if sc.master.startswith("local["):
        # State partitions are never coalesced, and Spark's default of 200 overloads one machine.
        settings["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    # A streaming query keeps the settings that it started with.
    with session_defaults(df.sparkSession, settings):
        return start_job(warehouse, name, df, materialize_and_write, interval)
