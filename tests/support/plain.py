"""Pure Python reference for the Spark jobs that decodes and loads one delivery at a time."""

from __future__ import annotations

import csv
import gzip
import io
import json
import math
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from datetime import date
from functools import cache

import pyarrow as pa

from marketpanel import schemas
from marketpanel.vocabulary import (
    LABOR_METRICS,
    RENT_METADATA_COLUMNS,
    SALES_UNITS,
    SURVEY_VARIABLES,
)
from tests.support.tables import make_arrow_table, read_rows

START_DATE = date(2015, 1, 1)
NULL_MARKERS = ("", "NA", "NaN")
PARSE_ERRORS = (
    ValueError,
    TypeError,
    LookupError,
    AttributeError,
    OSError,
    EOFError,
    zlib.error,
)


def _require(condition: object) -> None:
    if not condition:
        raise ValueError("broken delivery")


def _parse_number(text: str) -> float:
    _require(set(text) <= set("0123456789+-.eE") and math.isfinite(float(text)))
    return float(text)


def _parse_date(text: str) -> date:
    _require(re.fullmatch(r"\d{4}-\d\d-\d\d", text))
    return date.fromisoformat(text)


def _parse_csv(text: str, delimiter: str) -> list[list[str]]:
    return [
        fields
        for fields in csv.reader(io.StringIO(text), delimiter=delimiter)
        if fields
    ]


def _make_observation(
    position: int, day: date, value: float | None, unit: str, **feed_fields
) -> dict:
    return {
        "position": position,
        "observation_date": day,
        "value": value,
        "unit": unit,
        **feed_fields,
    }


def _parse_series(delivery: dict) -> Iterator[dict]:
    records = json.loads(delivery["body"])["observations"]
    series_id = delivery["request_key"]
    _require(isinstance(records, list) and series_id is not None)
    for position, record in enumerate(records):
        if record["value"] != ".":
            day = _parse_date(record["date"])
            value = _parse_number(record["value"])
            yield _make_observation(position, day, value, "index", series_id=series_id)


def _parse_labor(delivery: dict) -> Iterator[dict]:
    response = json.loads(delivery["body"])
    _require(response["status"] == "REQUEST_SUCCEEDED")
    for series in response["Results"]["series"]:
        for position, record in enumerate(series["data"]):
            if record["period"].startswith("M") and record["period"] != "M13":
                day = date(int(record["year"]), int(record["period"][1:]), 1)
                value = (
                    None
                    if record["value"] in ("-", "")
                    else _parse_number(record["value"])
                )
                unit = LABOR_METRICS.get(series["seriesID"][-2:], "unknown")
                yield _make_observation(
                    position, day, value, unit, series_id=series["seriesID"]
                )


def _parse_estimate(text: str | None) -> float | None:
    try:
        return None if text in ("-1", "-666666666") else _parse_number(text)
    except PARSE_ERRORS:
        return None


def _parse_survey(delivery: dict) -> Iterator[dict]:
    matrix = json.loads(delivery["body"])
    year = delivery["request_key"]
    _require(re.fullmatch(r"\d{4}", year) and isinstance(matrix, list))
    for position, fields in enumerate(matrix[1:], start=1):
        row = dict(reversed(list(zip(matrix[0], fields))))
        _require(len(fields) >= len(matrix[0]) and row["NAME"] is not None)
        for code in SURVEY_VARIABLES.keys() & row if int(year) <= 2023 else ():
            feed_fields = {
                "variable_code": code,
                "variable_name": SURVEY_VARIABLES[code],
            }
            feed_fields |= {"survey_year": int(year), "geography": row["NAME"]}
            yield _make_observation(
                position,
                date(int(year), 1, 1),
                _parse_estimate(row[code]),
                "USD",
                **feed_fields,
            )


def read_rent_rows(delivery: dict) -> list[dict]:
    header, *rows = _parse_csv(delivery["body"], ",")
    dates = [
        _parse_date(column) for column in header if column not in RENT_METADATA_COLUMNS
    ]
    _require(
        {"RegionID", "RegionName"} <= set(header) and len(dates) == len(set(dates))
    )
    _require(all(len(fields) <= len(header) for fields in rows))
    return [dict(zip(header, fields)) for fields in rows]


def _parse_rents(delivery: dict) -> Iterator[dict]:
    for position, row in enumerate(read_rent_rows(delivery), start=1):
        _require(row["RegionID"])
        feed_fields = {
            "region_id": row["RegionID"],
            "region_name": row.get("RegionName") or None,
        }
        for column, value in row.items():
            if column not in RENT_METADATA_COLUMNS and value not in NULL_MARKERS:
                yield _make_observation(
                    position,
                    date.fromisoformat(column),
                    _parse_number(value),
                    "USD",
                    **feed_fields,
                )


def read_sales_rows(delivery: dict) -> list[dict]:
    header, *rows = _parse_csv(gzip.decompress(delivery["content"]).decode(), "\t")
    header = [column.lower() for column in header]
    _require({"region", "property_type", "period_begin", "table_id"} <= set(header))
    return [dict.fromkeys(header, "") | dict(zip(header, fields)) for fields in rows]


def _parse_sales(delivery: dict) -> Iterator[dict]:
    for position, row in enumerate(read_sales_rows(delivery), start=1):
        is_residential = row["region"] and row["property_type"] == "All Residential"
        if is_residential and row["period_begin"] >= "2015-01-01":
            day = _parse_date(row["period_begin"])
            _require(row["table_id"])
            for metric in SALES_UNITS.keys() & row:
                value = (
                    None if row[metric] in NULL_MARKERS else _parse_number(row[metric])
                )
                feed_fields = {"region_id": row["table_id"], "geography": row["region"]}
                yield _make_observation(
                    position,
                    day,
                    value,
                    SALES_UNITS[metric],
                    metric_name=metric,
                    **feed_fields,
                )


_FEEDS = {
    "cpi": (schemas.API_PAYLOADS, _parse_series, None),
    "permits": (schemas.API_PAYLOADS, _parse_series, "series_id"),
    "labor": (schemas.API_PAYLOADS, _parse_labor, "series_id"),
    "survey": (schemas.API_PAYLOADS, _parse_survey, "geography"),
    "rent": (schemas.RENT_FILES, _parse_rents, "region_name"),
    "sales": (schemas.SALES_FILES, _parse_sales, "geography"),
}
FEEDS = tuple(_FEEDS)


@cache
def deliveries(data_dir: str, feed: str) -> list[dict]:
    """Return the feed's deliveries, each with its decoded ``rows`` or its failure ``stage``."""
    table, decode, _ = _FEEDS[feed]
    feed_deliveries = [
        row
        for row in read_rows(data_dir, table)
        if row.setdefault("feed", feed) == feed
    ]
    for delivery in feed_deliveries:
        landed_id = delivery[table.keys[0]]
        delivery |= {"landed_id": landed_id, "rows": [], "stage": None}
        metadata = {
            table.keys[0]: landed_id,
            "source": feed,
            "is_seasonally_adjusted": feed in ("cpi", "permits", "rent"),
            "loaded_at": delivery["landed_at"],
        }
        if (
            delivery.get("http_status", 200) != 200
            or delivery.get("body", delivery.get("content")) is None
        ):
            delivery["stage"] = "fetch"
            continue
        try:
            delivery["rows"] = [
                row | metadata
                for row in decode(delivery)
                if row[schemas.DATE] >= START_DATE
            ]
        except PARSE_ERRORS:
            delivery["stage"] = "decode"
    return feed_deliveries


@cache
def _read_market_codes(data_dir: str, feed: str) -> dict[str, dict[int, str]]:
    market_names = {
        row["market_id"]: row["market_name"]
        for row in read_rows(data_dir, schemas.MARKETS)
    }
    markets_by_code = defaultdict(dict)
    for row in read_rows(data_dir, schemas.MARKET_CODES):
        if row["feed"] == feed and row["code"] and row["market_id"] in market_names:
            markets_by_code[row["code"]][row["market_id"]] = market_names[
                row["market_id"]
            ]
    return dict(markets_by_code)


@cache
def markets_of(data_dir: str, feed: str, text: str | None) -> dict[int, str]:
    """Return the names of the markets matching a code or sales region, keyed by market ID."""
    markets_by_code = _read_market_codes(data_dir, feed)
    codes = (
        [code for code in markets_by_code if code in text]
        if feed == "sales"
        else [text]
    )
    return {
        market_id: name
        for code in codes
        for market_id, name in markets_by_code.get(code, {}).items()
    }


@cache
def incoming(data_dir: str, feed: str) -> dict[tuple, dict]:
    """Return the latest incoming row for each upsert key."""
    upsert_keys = schemas.RAW_TABLES[feed].keys
    code_column = _FEEDS[feed][2]
    latest_rows = {}
    sorted_deliveries = sorted(
        deliveries(data_dir, feed),
        key=lambda delivery: (delivery["landed_at"], delivery["landed_id"]),
    )
    for row in (row for delivery in sorted_deliveries for row in delivery["rows"]):
        markets = (
            markets_of(data_dir, feed, row[code_column])
            if code_column
            else {None: "National"}
        )
        for market_id, market_name in markets.items():
            enriched_row = (
                row
                | {"market_id": market_id}
                | ({} if feed == "survey" else {"geography": market_name})
            )
            latest_rows[tuple(enriched_row[key] for key in upsert_keys)] = enriched_row
    return latest_rows


def read_stored_rows_by_key(data_dir: str, feed: str) -> dict[tuple, dict]:
    table = schemas.RAW_TABLES[feed]
    return {
        tuple(row[key] for key in table.keys): row for row in read_rows(data_dir, table)
    }


@cache
def loaded(data_dir: str, feed: str) -> pa.Table:
    """Return the feed's expected raw table after upserting all its deliveries."""
    rows = read_stored_rows_by_key(data_dir, feed) | incoming(data_dir, feed)
    return make_arrow_table(schemas.RAW_TABLES[feed].columns, rows.values())
