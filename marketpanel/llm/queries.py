"""Queries that run each operator with production settings on the corpus in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    format_string,
    sha2,
    size,
    transform,
)

from marketpanel.llm.corpus import in_fold, read_table
from marketpanel.llm.decontamination import with_benchmark_matches
from marketpanel.llm.exact_dedup import exact_duplicate_groups
from marketpanel.llm.language_id import identify_languages
from marketpanel.llm.lm_scoring import score_likelihood
from marketpanel.llm.mixing import mix_sources
from marketpanel.llm.quality import score_quality
from marketpanel.llm.secret_scan import BASE_RULES, with_secrets
from marketpanel.llm.simhash import near_duplicate_groups
from marketpanel.llm.substring_dedup import remove_repeated_passages
from marketpanel.llm.token_counts import load_vocabulary, with_token_counts
from marketpanel.operators.skew import ensure_parallelism

QUALITY_THRESHOLD = 0.7


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_cols
    )
    return ensure_parallelism(docs, "doc_id")


def _with_holdout_flag(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def _format_findings(findings: Column, *fields: str) -> Column:
    """Format an array of structs as a string, with commas between structs and colons within."""
    entries = transform(
        findings, lambda entry: concat_ws(":", *(entry[f] for f in fields))
    )
    return array_join(entries, ",")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one of four folds from training."""
    held_out = in_fold(4, 2)
    trusted = read_table(spark, data_dir, "labels").filter("quality = 1")
    scores = score_quality(_read_documents(spark, data_dir), trusted, ~held_out)
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return _with_holdout_flag(
        scores.select("doc_id", "score", predicted, "class_prior"), held_out
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical document and the size of its exact-duplicate group."""
    return exact_duplicate_groups(read_table(spark, data_dir, "documents"))


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out one of seven folds from training."""
    held_out = in_fold(7, 2)
    return _with_holdout_flag(
        score_likelihood(_read_documents(spark, data_dir), ~held_out), held_out
    )


def token_counts(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Count each document's tokens using unigram tokenisation with a SentencePiece model."""
    return with_token_counts(
        _read_documents(spark, data_dir), load_vocabulary(model_file)
    ).drop("text")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest for the base rules, spans for all rules."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    return with_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(
            _format_findings(filter_by_kind(*base_kinds), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_findings(col("secrets"), "kind", "start", "end").alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its group."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its volume."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matches as ``item:distance``."""
    docs = with_benchmark_matches(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return docs.select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("long").alias("n_items"),
        _format_findings(col("matches"), "item_id", "distance").alias("matches"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and rejection flag, holding out one fold of five."""
    held_out = in_fold(5, 0)
    return _with_holdout_flag(
        identify_languages(_read_documents(spark, data_dir, "lang"), ~held_out),
        held_out,
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages; return each document's removed word count and remaining-text digest."""
    deduplicated_df = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated_df.withColumn("kept_sha256", sha2("kept_text", 256)).drop(
        "kept_text"
    )
