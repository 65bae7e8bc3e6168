"""Normalize landed API responses and downloaded files to a common delivery schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    input_file_name,
    lit,
    regexp_extract,
    replace,
    timestamp_micros,
    try_url_decode,
    when,
    xxhash64,
)

from marketpanel.operators.skew import coalesce_small_files
from marketpanel.schemas import Table
from marketpanel.storage.files import get_input_files, get_path_and_mtime

HTTP_OK = 200

# A delivery holds text in ``body`` or bytes in ``content``. A file's request key is its name.
DELIVERIES = Table(
    "deliveries",
    {
        "feed": "string",
        "landed_id": "bigint",
        "request_key": "string",
        "http_status": "int",
        "landed_at": "timestamp",
        "body": "string",
        "content": "binary",
    },
    ("feed", "landed_id"),
)

# The schema of Spark's binaryFile source, which returns one row per file.
FILES = Table(
    "files",
    {
        "path": "string",
        "modificationTime": "timestamp",
        "length": "bigint",
        "content": "binary",
    },
)

_LANDING_COLUMN_RENAMES = {
    "payload_id": "landed_id",
    "file_id": "landed_id",
    "file_name": "request_key",
}
_URIS = Table("uris", {"uri": "string"})


def as_deliveries(landing_df: DataFrame, feed: str) -> DataFrame:
    """Conform a table or stream of payloads or files to ``DELIVERIES``, filtered to one feed."""
    defaults = {"feed": feed, "http_status": HTTP_OK, "body": None, "content": None}
    missing_columns = {
        name: lit(value)
        for name, value in defaults.items()
        if name not in landing_df.columns
    }
    deliveries = DELIVERIES.conform(
        landing_df.withColumnsRenamed(_LANDING_COLUMN_RENAMES).withColumns(
            missing_columns
        )
    )
    return deliveries.filter(col("feed") == feed)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one ``FILES`` row for each non-empty file under ``path``."""
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )


def list_empty_files(files: DataFrame) -> DataFrame:
    """Return the empty files that :func:`list_files` omits; Spark lists but never opens them."""
    spark = files.sparkSession
    listed_uris = _URIS.of(spark, list(zip(get_input_files(files))))
    scanned_uris = coalesce_small_files(files.select(input_file_name().alias("uri")))
    skipped_uris = listed_uris.join(scanned_uris, "uri", "left_anti")
    return FILES.of(
        spark,
        [
            (*get_path_and_mtime(spark, uri), 0, b"")
            for (uri,) in skipped_uris.collect()
        ],
    )


def _extract_path_label(name_pattern: str) -> Column:
    pattern = rf"[/;](?:{name_pattern})=([^/;]*)[/;]"
    return when(col("path").rlike(pattern), regexp_extract("path", pattern, 1))


def file_deliveries(files: DataFrame, feed: str, binary: bool = False) -> DataFrame:
    """Build one delivery per file, parsing metadata from ``name=value`` labels in its path.

    A label is a directory name or a semicolon-terminated file name prefix. The URL-encoded request
    key comes from ``series_id``, ``survey_year`` or ``request_key``. ``landed_id`` defaults to a
    hash of the path, and ``landed_at`` (microseconds since the Unix epoch) defaults to the file's
    modification time.
    """
    encoded_key = replace(
        _extract_path_label("request_key|series_id|survey_year"), lit("+"), lit("%2B")
    )
    path_timestamp = timestamp_micros(
        _extract_path_label("landed_at").try_cast("bigint")
    )
    landing_df = files.select(
        coalesce(
            _extract_path_label("landed_id").try_cast("bigint"), xxhash64("path")
        ).alias("landed_id"),
        try_url_decode(encoded_key).alias("request_key"),
        coalesce(path_timestamp, "modificationTime").alias("landed_at"),
        col("content") if binary else col("content").cast("string").alias("body"),
    )
    return coalesce_small_files(as_deliveries(landing_df, feed))
