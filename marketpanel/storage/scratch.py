"""Materialize intermediate tables to shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from marketpanel.storage.files import create_temp_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors.

    If none is configured, fall back to the system temporary folder, but only in local mode.
    """
    configured_folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block."""
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder in shared storage, deleted when its scope ends or the application exits."""
    folder = f"{shared_folder(spark)}/marketpanel-{uuid.uuid4().hex}"
    cleanup = create_temp_folder(spark, folder)
    if (scope := _SCOPE.get()) is not None:
        scope.callback(cleanup)
    return folder


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute ``df`` once, write it to the shared folder as Parquet and read it back.

    This truncates the lineage like ``checkpoint()``, but in one pass. Downstream reads also get
    column pruning and accurate size statistics for join planning.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def store_with_metrics(
    store: Callable[[DataFrame], DataFrame], df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Return the result of ``store(df)`` and the aggregate metrics observed during the write."""
    observation = Observation()
    stored = store(
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return stored, observation.get
