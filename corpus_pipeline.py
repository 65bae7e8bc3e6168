"""Five-stage pipeline that turns raw documents into a shuffled training mixture.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
The first four only filter rows and pass every column through unchanged, regardless of its name.
All stages accept nulls in any column, duplicate rows and texts of any length, and return an empty
result for empty input.

When run as a job, ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR`` checkpoints the output
of every stage and resumes from the first incomplete stage after an interruption.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession

from marketpanel.llm.corpus import read_table
from marketpanel.llm.decontamination import drop_contaminated
from marketpanel.llm.exact_dedup import drop_exact_duplicates
from marketpanel.llm.language_id import drop_rejected_languages
from marketpanel.llm.mixing import mix_sources
from marketpanel.llm.simhash import drop_near_duplicates
from marketpanel.llm.stages import run_stages, compute_stage_volumes
from marketpanel.session import build_session
from marketpanel.storage.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no language in ``lang``."""
    return drop_rejected_languages(docs)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, treating null as empty and keeping one row with the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each cluster of similar SimHash fingerprints to one row with the smallest id."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an item from the ``benchmark`` table; keep null and empty texts."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample one shuffled epoch, weighting each source (including null) by sqrt(volume)."""
    return mix_sources(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediates as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


def main() -> None:
    """Write each stage's output, log its path, and print document and byte counts per stage."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mixture."
    )
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="gets a folder for each stage")
    args = parser.parse_args()
    logging.basicConfig(format="%(message)s")
    logging.getLogger("marketpanel").setLevel(logging.INFO)
    with build_session() as spark:
        volumes = compute_stage_volumes(
            run_stages(spark, STAGES, args.data_dir, args.output_dir)
        )
        volumes.groupBy("step", "stage").sum("documents", "bytes").sort("step").show(
            truncate=False
        )


if __name__ == "__main__":
    main()
