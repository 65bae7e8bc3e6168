"""Two-pass exact deduplication using only built-in SQL functions.

The first pass builds a Bloom filter of hashes that may occur more than once. In the second, rows
that miss the filter are known to be unique and skip the shuffle. The remaining candidates are
shuffled and grouped by SHA-256, so a false positive adds work but never drops a document.

Duplicates are rows with identical text, treating null as empty. The row with the largest ``doc_id``
in each group is kept, with null IDs ranked lowest. Ties keep exactly one row. Empty input returns
an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    xxhash64,
)

from marketpanel.llm.bloom import MAX_FILTER_BYTES, build_bloom_filter
from marketpanel.llm.corpus import pack_rows, get_shuffle_partitions, text_or_empty
from marketpanel.storage.scratch import materialize


def _split_duplicate_candidates(
    rows: DataFrame, filter_bytes: int
) -> tuple[DataFrame, DataFrame]:
    return build_bloom_filter(rows, at_least=2, max_bytes=filter_bytes).split(rows)


def _with_duplicate_groups(candidates: DataFrame) -> DataFrame:
    """Add ``winner`` and ``group_size`` for each text, salting the key to mitigate skew."""
    salt = pmod(xxhash64("place"), lit(get_shuffle_partitions(candidates)))
    salted = candidates.withColumn("salt", salt)
    digest_window = Window.partitionBy("text_sha256")
    groups = salted.groupBy("text_sha256", "salt").agg(
        F.max(F.max("place")).over(digest_window).alias("winner"),
        F.sum(count("*")).over(digest_window).alias("group_size"),
    )
    return salted.join(groups.hint("merge"), ["text_sha256", "salt"]).drop("salt")


def exact_duplicate_groups(
    docs: DataFrame, filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per input row.

    The texts are scanned once, and both passes run on their digests. Other columns are ignored.
    """
    row_id = struct("doc_id", monotonically_increasing_id().alias("number"))
    digests = docs.select(
        row_id.alias("place"), sha2(text_or_empty(), 256).alias("text_sha256")
    )
    rows = materialize(digests).withColumn("hash", xxhash64("text_sha256"))
    candidates, unique_rows = _split_duplicate_candidates(rows, filter_bytes)
    singletons = unique_rows.withColumns(
        {"winner": col("place"), "group_size": lit(1).cast("long")}
    )
    return singletons.unionByName(_with_duplicate_groups(candidates)).select(
        col("place.doc_id").alias("doc_id"),
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        (col("place.number") == col("winner.number")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Deduplicate rows by text, preserving all input columns regardless of their names."""
    rows = pack_rows(docs, hash=xxhash64(text_or_empty()))
    candidates, unique_rows = _split_duplicate_candidates(rows, filter_bytes)
    digest = sha2(coalesce("row.text", lit("")), 256)
    deduplicated = candidates.groupBy(digest).agg(
        max_by("row", struct("row.doc_id")).alias("row")
    )
    return unique_rows.select("row.*").union(deduplicated.select("row.*"))
