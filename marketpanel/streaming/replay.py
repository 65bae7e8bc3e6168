"""Backfill a streaming job by replaying archived tables in arrival order."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from marketpanel.schemas import Table
from marketpanel.session import run_concurrently
from marketpanel.storage import files
from marketpanel.storage.warehouse import Warehouse

DEFAULT_NUM_CHUNKS = 3


def _split_pending_rows(
    warehouse: Warehouse, landing: str, count: int, table: Table
) -> list[DataFrame]:
    """Split the archived rows whose IDs haven't landed yet into ``count`` equal ID ranges."""
    spark = warehouse.spark
    folder = f"{landing}/{table.name}"
    arrival_id = col(table.keys[0])
    pending_df = warehouse.read(table)
    if files.exists(spark, folder):
        landed_df = spark.read.schema(table.ddl).parquet(
            folder, recursiveFileLookup=True
        )
        pending_df = pending_df.join(landed_df, table.keys[0], "left_anti")
    min_id, max_id = pending_df.agg(F.min(arrival_id), F.max(arrival_id)).first()
    if min_id is None:
        return [] if files.exists(spark, folder) else [pending_df]
    bounds = [
        min_id + (max_id - min_id + 1) * index // count for index in range(count + 1)
    ]
    return [
        pending_df.filter(arrival_id.between(start, end - 1))
        for start, end in pairwise(bounds)
    ]


def replay(
    warehouse: Warehouse,
    archives: Sequence[Table],
    job: Callable[[Warehouse, str], object],
    num_chunks: int = DEFAULT_NUM_CHUNKS,
) -> None:
    """Land the archives in chunks, running ``job(warehouse, landing_dir)`` after each chunk.

    The job stops and restarts from its checkpoint between chunks, as it does on a schedule.
    Subsequent replays land only new rows, regardless of ID order. The job runs even if there are
    no new rows, because the previous run may have been interrupted.
    """
    spark = warehouse.spark
    landing_dir = f"{warehouse.output_dir}/landing"
    split_archive = partial(_split_pending_rows, warehouse, landing_dir, num_chunks)
    pending_chunks = dict(
        zip(archives, run_concurrently(spark, split_archive, archives))
    )

    def write_next_chunk(table: Table) -> None:
        pending_chunks[table].pop(0).write.parquet(
            f"{landing_dir}/{table.name}/{uuid.uuid4().hex}"
        )

    for _ in range(max([1, *map(len, pending_chunks.values())])):
        run_concurrently(
            spark,
            write_next_chunk,
            [table for table in archives if pending_chunks[table]],
        )
        job(warehouse, landing_dir)
