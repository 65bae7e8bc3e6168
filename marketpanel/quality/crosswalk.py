"""Validate the manually maintained market code crosswalk against landed and stored data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
    zeroifnull,
)

from marketpanel.operators.joins import join_lookup
from marketpanel.operators.reshape import union_by_name
from marketpanel.operators.upsert import keep_last
from marketpanel.sources.crosswalk import market_listings
from marketpanel.sources.decoding import run_decoder
from marketpanel.sources.feeds import FEEDS, Feed
from marketpanel.storage.scratch import materialize

# Feeds whose code is stored in the raw table, and feeds that land as multi-region files.
EXACT_CODE_FEEDS = ("permits", "labor", "rent", "survey")
FILE_FEEDS = ("rent", "sales")


def crosswalk_audit(
    market_codes: DataFrame, raw_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count crosswalk entries, stored rows and markets sharing a code, by market, feed and code."""
    entries = market_codes.filter(
        col("feed").isin(*raw_tables) & col("code").isNotNull()
    )
    stored_codes = (
        df.select(
            "market_id", lit(feed).alias("feed"), col(FEEDS[feed].code).alias("code")
        )
        for feed, df in raw_tables.items()
    )
    counts = (
        union_by_name([entries.withColumn("listing", lit(True)), *stored_codes])
        .filter("code IS NOT NULL")
        .groupBy("market_id", "feed", "code")
        .agg(
            count("listing").alias("listings"),
            count_if(isnull("listing")).alias("stored_rows"),
        )
    )
    markets_per_code = entries.groupBy("feed", "code").agg(
        count_distinct("market_id").alias("markets")
    )
    status = when(col("stored_rows") == 0, "no_data").when(
        col("listings") == 0, "not_listed"
    )
    return join_lookup(counts, markets_per_code, ["feed", "code"], "left").select(
        "market_id",
        "feed",
        "code",
        status.otherwise("matched").alias("status"),
        "listings",
        "stored_rows",
        zeroifnull("markets").alias("markets_listing"),
    )


def suggest_codes(audit: DataFrame) -> DataFrame:
    """Suggest a stored code from the same market and feed for each crosswalk code without data.

    Codes match if they differ only in case, surrounding spaces or leading zeros. If several
    match, the one with the most rows is suggested.
    """
    normalized = audit.withColumn(
        "loose_code", regexp_replace(lower(trim("code")), "^0+", "")
    )
    join_keys = ["market_id", "feed", "loose_code"]
    unmatched = normalized.filter("stored_rows = 0").select(
        *join_keys, col("code").alias("listed_code")
    )
    best_matches = keep_last(
        normalized.filter("stored_rows > 0"), join_keys, ["stored_rows", "code"]
    )
    return unmatched.join(best_matches, join_keys).select(
        "market_id",
        "feed",
        "listed_code",
        col("code").alias("suggested_code"),
        "stored_rows",
        (col("listings") > 0).alias("already_listed"),
    )


def matched_lines(
    feed: Feed, deliveries: DataFrame, market_codes: DataFrame, markets: DataFrame
) -> DataFrame:
    """Count the lines in a file feed's accepted files that match each market, across all dates."""
    records = run_decoder(
        feed.decoder, deliveries, [feed.code, "starts_line", "in_segment"]
    )
    is_line = col("starts_line")
    if "in_segment" in records.columns:
        is_line &= col("in_segment")
    file_counts = materialize(
        records.groupBy("landed_id", feed.code).agg(
            count_if(is_line).alias("lines"), count("fault").alias("faults")
        )
    )
    accepted = file_counts.join(
        file_counts.filter("faults > 0").select("landed_id"), "landed_id", "anti"
    )
    code_counts = accepted.groupBy(feed.code).agg(F.sum("lines").alias("lines"))
    assigned = feed.assign(
        code_counts, market_listings(market_codes, markets, feed.name), feed.code
    )
    line_count = zeroifnull(F.sum("lines"))
    return (
        union_by_name(
            [markets.select("market_id"), assigned.select("market_id", "lines")]
        )
        .groupBy("market_id")
        .agg(
            lit(feed.name).alias("feed"),
            line_count.alias("matched_lines"),
            (line_count > 0).alias("passed"),
        )
    )
