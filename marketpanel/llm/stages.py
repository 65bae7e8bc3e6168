"""Run a pipeline of corpus stages, checkpointing each one so that an interrupted run can resume.

Outputs are keyed by a digest of the input files and the stage names so far. Any change to the
corpus therefore triggers a fresh run, and nothing is ever overwritten. The digest doesn't cover
code: after changing a stage's logic, rename the stage or use a new output directory.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, lit, octet_length, xxhash64

from marketpanel.llm.corpus import read_table, text_or_empty
from marketpanel.operators.reshape import union_by_name
from marketpanel.storage import files

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _input_digest(spark: SparkSession, data_dir: str) -> int:
    """Hash the paths, sizes and modification times of the corpus files without opening them."""
    tables_glob = f"{data_dir}/{{documents,labels,benchmark}}.parquet"
    listing = spark.read.load(tables_glob, "binaryFile", recursiveFileLookup=True)
    return listing.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[
        0
    ]


def _load_or_materialize(
    spark: SparkSession, stage_dir: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read the successful attempt in ``stage_dir``, first writing a new one if there is none."""
    attempts = [
        f"{stage_dir}/{name}" for name in files.list_child_names(spark, stage_dir)
    ]
    if not attempts or not files.exists(spark, f"{attempts[-1]}/_SUCCESS"):
        attempts.append(f"{stage_dir}/attempt-{len(attempts) + 1:04d}")
        writer = build().write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(attempts[-1])
    log.info("finished: %s", attempts[-1])
    return spark.read.parquet(attempts[-1])


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> dict[str, DataFrame]:
    """Run the stages not yet completed; return ``documents`` and each stage's output by name."""
    docs = read_table(spark, data_dir, "documents")
    lineage = str(_input_digest(spark, data_dir))
    results = {"documents": docs}
    for name, stage in stages:
        lineage = hashlib.sha256(f"{lineage}/{name}".encode()).hexdigest()[:16]
        build = partial(stage, spark, docs, data_dir)
        docs = results[name] = _load_or_materialize(
            spark, f"{output_dir}/{name}/{lineage}", build
        )
    return results


def compute_stage_volumes(results: Mapping[str, DataFrame]) -> DataFrame:
    """Count ``documents`` and text ``bytes`` per zero-based ``step``, ``stage`` and ``source``."""
    text_bytes = octet_length(text_or_empty()).alias("size")
    sizes_df = union_by_name(
        docs.select(
            lit(step).alias("step"), lit(name).alias("stage"), "source", text_bytes
        )
        for step, (name, docs) in enumerate(results.items())
    )
    return sizes_df.groupBy("step", "stage", "source").agg(
        count("*").alias("documents"), F.sum("size").alias("bytes")
    )
