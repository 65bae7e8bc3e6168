"""Corpus table access and column expressions shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table with all its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def sanitize_utf8(text: Column) -> Column:
    """Replace invalid UTF-8 bytes so Python can decode the text. Null becomes an empty string."""
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def row_key() -> Column:
    """Return a composite key of ``doc_id`` and the text hash.

    The key distinguishes documents with null or duplicate IDs; only exact duplicates share it.
    """
    return struct(col("doc_id"), xxhash64(text_or_empty()).alias("text_hash"))


def pack_rows(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct and add helper ``columns`` without name collisions."""
    return docs.select(
        struct("*").alias("row"), *(c.alias(n) for n, c in columns.items())
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the decimal ``doc_id``, modulo ``num_folds``, equals ``fold``.

    The result is false for a null ID.
    """
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def uniform(*seeds: Column | str) -> Column:
    """Hash ``seeds`` to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / float(1 << 53)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
