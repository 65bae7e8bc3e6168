"""Readers for folders of landed files. Each returns the observations and a receipt per file."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketpanel.operators.filters import filter_members
from marketpanel.quality.checks import check_not_empty
from marketpanel.settings import HISTORY_START, LAST_SURVEY_YEAR
from marketpanel.sources.decoding import DecodeResult, validate_deliveries
from marketpanel.sources.feeds import FEEDS, Feed
from marketpanel.vocabulary import ALL_RESIDENTIAL, SURVEY_VARIABLES


def read_folder(
    spark: SparkSession, path: str, feed: Feed, also: Sequence[str] = (), **options
) -> DecodeResult:
    """Decode the files under ``path`` as ``feed``, forwarding ``options`` to its decoder."""
    configured_feed = replace(feed, decoder=partial(feed.decoder, **options))
    return validate_deliveries(
        feed.name, configured_feed.decode(feed.read_files(spark, path), also)
    )


def read_series_json(
    spark: SparkSession, path: str, feed: str = "cpi", start: date = HISTORY_START
) -> DecodeResult:
    """Read CPI or permit responses from ``series_id=<id>`` folders."""
    return read_folder(spark, path, FEEDS[feed], start=start)


def read_labor_json(
    spark: SparkSession, path: str, start: date = HISTORY_START
) -> DecodeResult:
    """Read county labor responses."""
    return read_folder(spark, path, FEEDS["labor"], start=start)


def read_survey_matrix(
    spark: SparkSession,
    path: str,
    variables: Sequence[str] = tuple(SURVEY_VARIABLES),
    start: date = HISTORY_START,
    end_year: int = LAST_SURVEY_YEAR,
) -> DecodeResult:
    """Read matrices of county estimates from ``survey_year=<year>`` folders."""
    options = {"variables": variables, "start": start, "end_year": end_year}
    return read_folder(spark, path, FEEDS["survey"], **options)


def read_wide_rent_csv(
    spark: SparkSession,
    path: str,
    zips: Collection[str] | DataFrame | None = None,
    start: date = HISTORY_START,
) -> DecodeResult:
    """Read wide-format rent files. If ``zips`` is given, filter to them and raise if none match."""
    decoded = read_folder(spark, path, FEEDS["rent"], start=start)
    if zips is None:
        return decoded
    filtered = replace(
        decoded, records=filter_members(decoded.records, "region_name", zips)
    )
    check_not_empty(
        filtered.accepted, f"no rent file under {path} has any of the listed ZIPs"
    )
    return filtered


def read_market_tsv(
    spark: SparkSession,
    path: str,
    region: str = "",
    property_type: str = ALL_RESIDENTIAL,
    start: date = HISTORY_START,
) -> DecodeResult:
    """Read gzipped sales files.

    If ``region`` is given, filter to region names that contain it and raise if none match.
    """
    options = {"region": region, "property_type": property_type, "start": start}
    decoded = read_folder(spark, path, FEEDS["sales"], also=["in_segment"], **options)
    if region:
        check_not_empty(
            decoded.accepted.filter("in_segment"),
            f"no sales region contains {region!r}",
        )
    return replace(decoded, records=decoded.records.drop("in_segment"))
