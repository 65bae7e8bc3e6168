"""Decoder for county labor JSON: a status and a list of series, each with a list of periods."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, format_string, posexplode_outer

from marketpanel.functions.codes import classify_suffix
from marketpanel.functions.dates import period_to_date
from marketpanel.functions.parsing import parse_json, parse_number
from marketpanel.operators.filters import is_on_or_after
from marketpanel.operators.skew import rebalance_if_skewed
from marketpanel.schemas import DATE
from marketpanel.settings import HISTORY_START
from marketpanel.sources.decoding import (
    format_fault_reason,
    flag_faults,
    to_observations,
)
from marketpanel.vocabulary import (
    LABOR_ANNUAL_PERIOD,
    LABOR_NULL_MARKERS,
    LABOR_METRICS,
    LABOR_SUCCESS,
)

BODY_SCHEMA = """struct<
    status: string,
    Results: struct<series: array<struct<
        seriesID: string,
        data: array<struct<year: string, period: string, value: string>>
    >>>
>"""


def is_monthly_period(period: Column) -> Column:
    """Return whether a period code is monthly rather than quarterly or annual."""
    return period.startswith("M") & (period != LABOR_ANNUAL_PERIOD)


def decode_labor_json(deliveries: DataFrame, start: date = HISTORY_START) -> DataFrame:
    """Decode one record per series and period. Months are marked ``wanted`` even with no value."""
    status = col("response.status")
    series = col("response.Results.series")
    responses = flag_faults(
        rebalance_if_skewed(deliveries, "landed_id").withColumn(
            "response", parse_json(col("body"), BODY_SCHEMA)
        ),
        (col("response").isNull(), "the body isn't a complete labor response"),
        (
            ~status.eqNullSafe(LABOR_SUCCESS),
            format_string("the response has status %s", status),
        ),
        (series.isNull(), "the response has no list of series"),
    )
    periods = (
        responses.select(
            "*", posexplode_outer(series).alias("series_position", "series")
        )
        .withColumn("series_id", col("series.seriesID"))
        .withColumn(
            "metric", classify_suffix(col("series_id"), 2, LABOR_METRICS, "unknown")
        )
        .select("*", posexplode_outer("series.data").alias("position", "element"))
    )
    year = col("element.year")
    period = col("element.period")
    raw_value = col("element.value")
    is_monthly = is_monthly_period(period)
    is_invalid_value = raw_value.isNull() | (
        col("value").isNull() & ~raw_value.isin(*LABOR_NULL_MARKERS)
    )
    validated = flag_faults(
        periods.withColumns(
            {DATE: period_to_date(year, period), "value": parse_number(raw_value)}
        ),
        (is_monthly & col("series_id").isNull(), "a series has no id"),
        (
            is_monthly & col(DATE).isNull(),
            format_fault_reason("not a month", concat_ws(" ", year, period)),
        ),
        (is_monthly & is_invalid_value, format_fault_reason("not a number", raw_value)),
    )
    in_scope = is_monthly & is_on_or_after(start, "year")
    return to_observations(validated, col("metric"), adjusted=False, wanted=in_scope)
