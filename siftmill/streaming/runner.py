"""Run checkpointed streaming queries that can stop at any time and resume without losing or duplicating input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from siftmill.sources.outputs import JobOutput
from siftmill.streaming.keyed_table import KeyedTable

# State that never expires must not live on the JVM heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_stream(
    writer: DataStreamWriter, output: JobOutput, interval: str | None = None
) -> None:
    """Process all available input and return, or run until stopped if a trigger ``interval`` is given.

    The checkpoint is stored in the job's output folder. Unless the session overrides it, state is kept in RocksDB
    with one partition per core. The partition count is fixed when the query first starts, so size
    ``spark.sql.shuffle.partitions`` for the state you expect.
    """
    spark = output.spark
    defaults = STATE_SETTINGS | {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    missing_settings = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    try:
        for name, value in missing_settings.items():
            spark.conf.set(name, value)
        query = writer.start(checkpointLocation=output.path("progress"))
    finally:
        for name in missing_settings:
            spark.conf.unset(name)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_to_table(
    stream: DataFrame, output: JobOutput, name: str, interval: str | None = None
) -> DataFrame:
    """Append the stream's rows to a Parquet table exactly once, and return the table."""
    run_stream(
        stream.writeStream.format("parquet").option("path", output.path(name)),
        output,
        interval,
    )
    return output.spark.read.schema(stream.schema).parquet(output.path(name))


def upsert_to_table(
    agg_df: DataFrame, output: JobOutput, table: KeyedTable, interval: str | None = None
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregation after each micro-batch, and return the table."""
    run_stream(
        agg_df.writeStream.outputMode("update").foreachBatch(table.upsert),
        output,
        interval,
    )
    return table.read()
