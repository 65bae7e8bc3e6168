"""Assign distinct hashes to duplicate rows for hash-based partitioning and sampling.

Duplicate rows have the same content hash, so they would all go to one task or share one random
draw. Row positions would distinguish them, but can change when a task is retried. Duplicates are
therefore counted and regenerated with sequence numbers, which depend only on the count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from marketpanel.llm.bloom import build_bloom_filter
from marketpanel.operators.skew import repartition_for_compute
from marketpanel.storage.scratch import materialize

# Copies of a row are generated in batches, capped by count and bytes and spread across the cluster.
MAX_BATCH_COPIES = 10_000
MAX_BATCH_BYTES = 32 << 20


def split_copies_into_batches(df: DataFrame) -> DataFrame:
    """Split each row's ``copies``, of ``volume`` bytes each, into batches at offset ``earlier``."""
    batch_size = least(
        ceil(MAX_BATCH_BYTES / col("volume")), lit(MAX_BATCH_COPIES)
    ).cast("int")
    batches = df.withColumn("earlier", explode(sequence(lit(0), "copies", batch_size)))
    return batches.withColumn(
        "copies", least(col("copies") - col("earlier"), batch_size)
    )


def rehash_duplicates(df: DataFrame, duplicate_hashes: DataFrame) -> DataFrame:
    """Assign a new, distinct hash to each row of ``df`` whose ``hash`` is in ``duplicate_hashes``.

    Rows must have a positive ``volume`` in bytes. A Bloom filter lets the other rows skip the
    shuffle; its few false positives are rehashed too.
    """
    matched_df, unmatched_df = build_bloom_filter(
        materialize(duplicate_hashes.select("hash"))
    ).split(df)
    # Serialise to JSON so that columns of any type can be hashed.
    content_hash = xxhash64(to_json(struct(*df.columns)))
    counts_df = matched_df.groupBy(*df.columns).agg(count("*").alias("copies"))
    batches = repartition_for_compute(
        split_copies_into_batches(counts_df.withColumn("hash", content_hash)),
        "hash",
        "earlier",
    )
    copies = batches.select(
        "*", posexplode(array_repeat(lit(0), col("copies").cast("int")))
    )
    rehashed_df = copies.withColumn(
        "hash", xxhash64("hash", col("earlier") + col("pos"))
    )
    return unmatched_df.union(rehashed_df.select(*unmatched_df.columns))
