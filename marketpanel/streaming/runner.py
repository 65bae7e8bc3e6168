"""Helpers for reading a landing directory as a stream and processing all available data."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from marketpanel.operators.skew import target_parallelism
from marketpanel.schemas import Table
from marketpanel.sources.deliveries import FILES
from marketpanel.storage.scratch import scratch_scope
from marketpanel.storage.warehouse import Warehouse

# A backlog is split into micro-batches of this size, which bounds the rows per key in a batch.
BATCH_BYTES_SETTING = "spark.marketpanel.streamBatchBytes"
DEFAULT_BATCH_BYTES = 16 * 1024**3

LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def bundled_listing(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap file listing parallelism to avoid one task per file in a micro-batch.

    A value already set on the session is left unchanged.
    """
    if spark.conf.get(LISTING_TASKS_SETTING, None) is not None:
        yield
        return
    spark.conf.set(LISTING_TASKS_SETTING, target_parallelism(spark))
    try:
        yield
    finally:
        spark.conf.unset(LISTING_TASKS_SETTING)


def _create_stream_reader(spark: SparkSession, table: Table) -> DataStreamReader:
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    return spark.readStream.schema(table.ddl).options(
        recursiveFileLookup="true", maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )


def read_landing_stream(
    spark: SparkSession, landing_dir: str, table: Table
) -> DataFrame:
    """Stream Parquet files from ``<landing_dir>/<table>`` using the declared schema."""
    return _create_stream_reader(spark, table).parquet(f"{landing_dir}/{table.name}")


def read_binary_file_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream files of any format from ``folder``, with one row per non-empty file."""
    return _create_stream_reader(spark, FILES).format("binaryFile").load(folder)


def catch_up(writer: DataStreamWriter, warehouse: Warehouse, name: str) -> None:
    """Resume the stream ``name`` from its checkpoint and process all available data."""
    checkpoint_dir = f"{warehouse.output_dir}/checkpoints/{name}"
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_foreach_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    batch_fn: Callable[[DataFrame, int], object],
) -> None:
    """Call ``batch_fn(batch_df, batch_id)`` on each available micro-batch of new or changed rows.

    Intermediate tables are released at the end of each batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_fn(batch_df, batch_id)

    catch_up(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        warehouse,
        name,
    )


def store_batch(
    warehouse: Warehouse, table: Table, rows: DataFrame, batch_id: int
) -> DataFrame:
    """Upsert a micro-batch's output. Later batches take precedence and replays are idempotent."""
    return warehouse.amend(
        table, rows.withColumn("batch_id", lit(batch_id)), ["batch_id"]
    )


def upsert_streaming_aggregate(
    aggregate_df: DataFrame, warehouse: Warehouse, table: Table
) -> None:
    """Run a streaming aggregation on all available data, upserting each batch's changed groups."""
    run_foreach_batch(
        aggregate_df, warehouse, table.name, partial(store_batch, warehouse, table)
    )
