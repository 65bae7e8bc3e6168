"""Mix data sources to target weights using Poisson resampling.

A source's sampling rate is its target volume divided by its actual volume. Each document's copy
count is drawn from a Poisson distribution with that mean, which downsamples large sources and
upsamples small ones without co-locating a source's documents. All randomness is hash-based, so the
output and its order are deterministic across reruns, task retries and input partitionings.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    bool_or,
    coalesce,
    col,
    exp,
    lit,
    log,
    log1p,
    octet_length,
    posexplode,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from marketpanel.llm.corpus import (
    pack_rows,
    row_key,
    get_shuffle_partitions,
    text_or_empty,
    uniform,
)
from marketpanel.llm.lookups import salted_lookup_join
from marketpanel.llm.repeats import split_copies_into_batches, rehash_duplicates
from marketpanel.storage.scratch import materialize

SMOOTHING = 0.5
PARTITION_BYTES = 128 << 20

# A small source may occupy only a few input partitions yet dominate the output. Above this rate,
# its rows are repartitioned before replication, in batches of bounded copy count and volume.
MAX_RATE_IN_PLACE = 8

# At or above this count, two terms of Stirling's series approximate the factorial to 13 digits.
_STIRLING_THRESHOLD = 100


def _log_poisson(mean: Column, count: Column) -> Column:
    """Return the Poisson log PMF. ``count`` must be zero or large enough for Stirling's series."""
    n = count.cast("double")
    correction = log(2 * math.pi * n) / 2 + 1 / (12 * n) - 1 / (360 * n**3)
    return when(n == 0, -mean).otherwise(
        n * log1p((mean - n) / n) - (mean - n) - correction
    )


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count whose Poisson CDF exceeds ``probability``.

    Terms are computed in log space to avoid underflow for large means. The sum covers ten standard
    deviations on each side of the mean; the remaining tail mass is below double precision.
    """

    def make_state(log_term: Column, cdf: Column, count: Column) -> Column:
        return struct(
            log_term.alias("log_term"), cdf.alias("total"), count.alias("count")
        )

    def accumulate_cdf(acc: Column, count: Column) -> Column:
        log_term = acc["log_term"] + log(mean / count)
        next_state = make_state(log_term, acc["total"] + exp(log_term), count)
        return when(acc["total"] <= probability, next_state).otherwise(acc)

    half_width = 10 * sqrt(mean)
    min_count = (
        when(mean - half_width >= _STIRLING_THRESHOLD, mean - half_width)
        .otherwise(0)
        .cast("int")
    )
    log_first = _log_poisson(mean, min_count)
    counts = sequence(min_count + 1, (mean + half_width + 12).cast("int"))
    return aggregate(
        counts, make_state(log_first, exp(log_first), min_count), accumulate_cdf
    )["count"]


def _split_skewed_rows(sampled: DataFrame, partitions: int) -> DataFrame:
    """Batch and repartition the ``copies`` of high-rate rows; ``earlier`` is the batch offset."""
    is_high_rate = col("rate") > MAX_RATE_IN_PLACE
    batches = split_copies_into_batches(sampled.filter(is_high_rate)).repartition(
        partitions, "hash", "earlier"
    )
    return sampled.filter(~is_high_rate).unionByName(batches)


def _source_weight(
    weights: Mapping[str | None, float] | None, smoothing: float
) -> Column:
    if weights is None:
        return F.pow("volume", smoothing)
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    source = col("source.source")
    cases = (
        when(source.eqNullSafe(name), float(weight)) for name, weight in weights.items()
    )
    return coalesce(*cases, lit(0.0))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    epochs: float = 1.0,
    smoothing: float = SMOOTHING,
    seed: int = 0,
) -> DataFrame:
    """Resample whole rows to the target source weights and return them in a global random order.

    Volume is the text size in UTF-8 bytes, plus one end marker per document. The expected output
    volume is ``epochs`` times that of ``docs``, split across each ``source`` in proportion to its
    weight. Sources without a weight are excluded, and weights for absent sources are ignored. If
    ``weights`` is None, each source's weight is ``volume ** smoothing``: 1 preserves the input
    proportions, and 0 weights all sources equally.

    Adds or replaces three columns: the source's sampling ``rate``, the 1-based ``copy`` number, and
    ``shuffle_key``, which orders rows across and within partitions. A null source is treated as its
    own source, and null text counts as empty. Duplicate rows are sampled and ordered independently.
    The result is empty if the input is empty or the total weight of its sources is zero.
    """
    if not 0 <= epochs < math.inf:
        raise ValueError("epochs must be finite and not negative")
    rows = pack_rows(
        docs.drop("rate", "copy", "shuffle_key"),
        source=struct("source"),
        volume=octet_length(text_or_empty()).cast("long") + 1,
        hash=xxhash64(lit(seed), row_key()),
    )
    volume_sum = F.sum("volume").alias("volume")
    hash_stats = rows.groupBy("source", "hash").agg(
        volume_sum, (F.count("*") > 1).alias("repeated")
    )
    volumes = hash_stats.groupBy("source").agg(
        volume_sum, bool_or("repeated").alias("repeated")
    )
    source_stats = materialize(
        volumes.withColumn("weight", _source_weight(weights, smoothing))
    )
    # Sum as decimals for determinism, since floating-point sums depend on the order of addition.
    totals = source_stats.selectExpr(
        "sum(weight::decimal(38, 18))",
        "sum(volume)",
        "max(weight / volume)",
        "count_if(repeated)",
    )
    total_weight, total_bytes, max_weight_per_byte, num_sources_with_dups = (
        float(x or 0) for x in totals.first()
    )
    if num_sources_with_dups:
        rows = rehash_duplicates(rows, hash_stats.filter("repeated"))
    target_bytes = epochs * total_bytes
    partitions = max(
        get_shuffle_partitions(docs), math.ceil(target_bytes / PARTITION_BYTES)
    )
    rate = col("weight") / (total_weight or 1) * target_bytes / col("volume")
    rates = source_stats.select("source", rate.alias("rate"))

    sampled = salted_lookup_join(rows, rates, "source", salt="hash").withColumns(
        {"earlier": lit(0), "copies": poisson_quantile(col("rate"), uniform("hash"))}
    )
    if max_weight_per_byte * target_bytes > MAX_RATE_IN_PLACE * total_weight:
        sampled = _split_skewed_rows(sampled, partitions)
    replicated = sampled.select("*", posexplode(array_repeat(lit(True), "copies")))
    copy_idx = col("earlier") + col("pos")
    shuffle_key = uniform("hash", copy_idx).alias("shuffle_key")
    mixture = replicated.select(
        "row.*", "rate", (copy_idx + 1).alias("copy"), shuffle_key
    )
    # The keys are uniform, so equal-width range partitions need no sampling pass to find boundaries.
    partition_id = (col("shuffle_key") * partitions).cast("int")
    return mixture.repartitionById(partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )
