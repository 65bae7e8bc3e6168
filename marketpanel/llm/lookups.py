"""Skew-tolerant left joins of documents to lookup tables of any size with one row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from marketpanel.llm.bloom import build_bloom_filter
from marketpanel.llm.corpus import get_shuffle_partitions
from marketpanel.operators.skew import fits_broadcast, prepare_for_skew_join
from marketpanel.storage.scratch import materialize


def salted_lookup_join(
    rows: DataFrame, lookup: DataFrame, join_key: str, salt: Column | str
) -> DataFrame:
    """Left join ``rows`` to ``lookup`` on a ``join_key`` that may be heavily skewed.

    The lookup table is counted and broadcast if small enough. Otherwise the join key is salted
    using ``salt``, and each lookup row is replicated only to the salt values present for its key.
    """
    lookup = materialize(lookup)
    if fits_broadcast(lookup, lookup.count()):
        return rows.join(broadcast(lookup), join_key, "left")
    salted = rows.withColumn(
        "salt", pmod(xxhash64(salt), lit(get_shuffle_partitions(rows)))
    )
    salted_lookup = (
        salted.select(join_key, "salt").distinct().join(lookup.hint("merge"), join_key)
    )
    return salted.join(salted_lookup.hint("merge"), [join_key, "salt"], "left").drop(
        "salt"
    )


def sparse_lookup_join(rows: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Left join wide ``rows`` to ``lookup`` when most rows have no match.

    The lookup table is counted and broadcast if small enough. Otherwise a Bloom filter of its keys
    lets unmatched rows, including their text, bypass the shuffle.
    """
    lookup = materialize(lookup)
    if fits_broadcast(lookup, lookup.count()):
        return rows.join(broadcast(lookup), join_key, "left")
    bloom_filter = build_bloom_filter(lookup.select(xxhash64(join_key).alias("hash")))
    candidates, unmatched = bloom_filter.split(
        rows.withColumn("hash", xxhash64(join_key))
    )
    joined = candidates.join(
        prepare_for_skew_join(lookup).hint("merge"), join_key, "left"
    )
    return joined.unionByName(unmatched, allowMissingColumns=True).drop("hash")
