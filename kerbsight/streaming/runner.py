"""Helpers for reading tables as streams and starting queries with a disk-backed state store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbsight import schemas
from kerbsight.session import default_settings
from kerbsight.sinks.upserts import UpsertTable
from kerbsight.storage import join_path

# Without a watermark the state is unbounded, so keep it off the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession, location: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in a folder, using the declared schema of ``table``."""
    reader = spark.readStream.schema(schemas.TABLES[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(location))


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` or, without one, processes all available data and stops."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    # A query copies the session settings at startup. Every state partition is opened and committed in each
    # micro-batch, so use about one partition per core.
    partition_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with default_settings(spark, STATE_SETTINGS | partition_settings):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


class TableMaintainer:
    """Base class for streaming jobs that upsert into an output table. Subclasses declare its schema and keys."""

    SCHEMA: str
    KEYS: tuple[str, ...]

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = str(output)
        self.table = UpsertTable(
            spark, join_path(output, "table"), self.SCHEMA, self.KEYS
        )

    def read(self) -> DataFrame:
        """Return the table as of the last committed micro-batch."""
        return self.table.read()

    def _start(
        self,
        rows: DataFrame,
        sink: Callable[[DataFrame, int], None],
        interval: str | None,
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch's new or updated rows to ``sink``."""

        def write_batch_once(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id >= self.table.next_batch:
                sink(batch_df, batch_id)
            else:
                # This batch is already committed, but it must still be computed for the query's state to advance.
                batch_df.write.format("noop").mode("append").save()

        writer = rows.writeStream.outputMode("update").foreachBatch(write_batch_once)
        return start(self.spark, writer, join_path(self.output, "checkpoint"), interval)
