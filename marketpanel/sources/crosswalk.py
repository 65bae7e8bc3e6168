"""Crosswalk from series, counties, ZIPs and metro regions to markets.

The lookup table grows with the number of markets, so its size is checked before broadcasting.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketpanel.operators.joins import join_on_substring
from marketpanel.operators.skew import broadcast_if_small
from marketpanel.storage.scratch import materialize


class Listings(NamedTuple):
    """Distinct ``(market_id, code, market_name)`` rows and an upper bound on the row count."""

    rows: DataFrame
    at_most: int


def market_listings(market_codes: DataFrame, markets: DataFrame, feed: str) -> Listings:
    """Build a feed's code-to-market lookup, restricted to known markets."""
    feed_codes = market_codes.filter((col("feed") == feed) & col("code").isNotNull())
    market_names = markets.select("market_id", "market_name")
    rows = (
        feed_codes.select("market_id", "code")
        .distinct()
        .join(market_names, "market_id")
    )
    return Listings(rows, feed_codes.count())


def assign_market(rows: DataFrame, listings: Listings, code: str) -> DataFrame:
    """Join each row to every market with an exact match on ``code``, dropping unmatched rows."""
    lookup = listings.rows.withColumnRenamed("code", code)
    return rows.join(broadcast_if_small(lookup, listings.at_most), code)


def assign_market_by_name(rows: DataFrame, listings: Listings, name: str) -> DataFrame:
    """Join each row once to every market with a code that is a substring of its ``name`` column."""
    matches = join_on_substring(
        rows.select(name).distinct(), name, listings.rows, "code"
    )
    lookup = materialize(matches.drop("code").distinct())
    return rows.join(broadcast_if_small(lookup, lookup.count()), name)
