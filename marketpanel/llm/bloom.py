"""Bloom filters built and probed using only built-in SQL functions.

A filter is a table of 4 KB bitmaps. All bits for a hash fall in the same bitmap, so a probe is a
single broadcast join. The build and probe sides both need a 64-bit key column named ``hash``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    explode,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from marketpanel.storage.scratch import materialize

BITMAP_BITS = 32_768
BITS_PER_ROW = 32
NUM_HASHES = 3

# Upper bound on the broadcast size. Overfilling a filter only raises its false positive rate.
MAX_FILTER_BYTES = 64 << 20


def _bitmap_index(num_bitmaps: int) -> Column:
    return pmod(xxhash64("hash"), lit(num_bitmaps))


def _bit_positions() -> list[Column]:
    return [
        pmod(shiftright("hash", 16 * n), lit(BITMAP_BITS)) for n in range(NUM_HASHES)
    ]


def _is_bit_set(position: Column) -> Column:
    byte = substring("bitmap", shiftright(position, 3).cast("int") + 1, 1)
    return (
        bit_get(conv(F.hex(byte), 16, 10).cast("int"), (position % 8).cast("int")) == 1
    )


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter of ``size`` bitmaps, storing only the non-zero ones."""

    bitmaps: DataFrame
    size: int

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` by ``hash`` into possible matches and definite non-matches."""
        conditions = [
            col("number") == _bitmap_index(self.size),
            *map(_is_bit_set, _bit_positions()),
        ]
        bitmaps = broadcast(self.bitmaps)
        return df.join(bitmaps, conditions, "left_semi"), df.join(
            bitmaps, conditions, "left_anti"
        )


def build_bloom_filter(
    df: DataFrame, at_least: int = 1, max_bytes: int = MAX_FILTER_BYTES
) -> BloomFilter:
    """Build a Bloom filter containing every ``hash`` that occurs in ``at_least`` or more rows.

    A distributed counting filter, sized for the row count, is built first. Map-side aggregation
    limits a hot key to three counter updates per task. Counters that reach ``at_least`` become set
    bits, and bitmaps are merged with bitwise OR if the filter would exceed ``max_bytes``. The
    result may have a few false positives.
    """
    target_size = df.count() * BITS_PER_ROW // BITMAP_BITS + 1
    size = max(min(target_size, max_bytes * 8 // BITMAP_BITS), 1)
    increments = df.select(
        _bitmap_index(size * -(-target_size // size)).alias("number"),
        explode(array(*_bit_positions())).alias("position"),
    )
    set_bits = (
        increments.groupBy("number", "position")
        .count()
        .filter(col("count") >= at_least)
    )
    bitmaps = (
        set_bits.withColumn("number", col("number") % size)
        .repartition("number")
        .groupBy("number")
        .agg(bitmap_construct_agg("position").alias("bitmap"))
    )
    return BloomFilter(materialize(bitmaps), size)
