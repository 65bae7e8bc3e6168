"""Decoder for CPI and building permits: ``{"observations": [{"date": ..., "value": ...}]}``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode_outer

from marketpanel.functions.parsing import parse_date, parse_json, parse_number
from marketpanel.operators.filters import is_on_or_after
from marketpanel.operators.skew import rebalance_if_skewed
from marketpanel.schemas import DATE
from marketpanel.settings import HISTORY_START
from marketpanel.sources.decoding import (
    format_fault_reason,
    flag_faults,
    to_observations,
)
from marketpanel.vocabulary import SERIES_NULL_MARKER

BODY_SCHEMA = "struct<observations: array<struct<date: string, value: string>>>"


def decode_series_json(deliveries: DataFrame, start: date = HISTORY_START) -> DataFrame:
    """Decode one record per element, dropping missing values. The request key is the series ID."""
    responses = flag_faults(
        rebalance_if_skewed(deliveries, "landed_id").withColumn(
            "elements", parse_json(col("body"), BODY_SCHEMA)["observations"]
        ),
        (col("request_key").isNull(), "the request names no series"),
        (
            col("elements").isNull(),
            "the body isn't a JSON object with a list of observations",
        ),
    )
    raw_date = col("element.date")
    raw_value = col("element.value")
    elements = responses.select(
        "*", posexplode_outer("elements").alias("position", "element")
    )
    parsed = elements.withColumns(
        {
            "series_id": col("request_key"),
            DATE: parse_date(raw_date),
            "value": parse_number(raw_value),
        }
    )
    is_reported = col("position").isNotNull() & ~raw_value.eqNullSafe(
        SERIES_NULL_MARKER
    )
    validated = flag_faults(
        parsed,
        (is_reported & col(DATE).isNull(), format_fault_reason("not a date", raw_date)),
        (
            is_reported & col("value").isNull(),
            format_fault_reason("not a number", raw_value),
        ),
    )
    return to_observations(
        validated, "index", adjusted=True, wanted=is_reported & is_on_or_after(start)
    )
