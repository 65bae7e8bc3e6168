"""Decoder for annual county estimates: a JSON array with a header row, then one row per county."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    col,
    exists,
    explode_outer,
    get,
    isnull,
    lit,
    posexplode_outer,
    size,
    when,
    year,
)

from marketpanel.functions.codes import classify_suffix, decode_code
from marketpanel.functions.dates import period_to_date
from marketpanel.functions.delimited import get_cell_by_header
from marketpanel.functions.parsing import parse_json, parse_number
from marketpanel.operators.filters import is_on_or_after
from marketpanel.schemas import DATE
from marketpanel.settings import HISTORY_START, LAST_SURVEY_YEAR
from marketpanel.sources.decoding import flag_faults, to_observations
from marketpanel.vocabulary import SURVEY_NULL_MARKERS, SURVEY_VARIABLES

BODY_SCHEMA = "array<array<string>>"


def decode_survey_matrix(
    deliveries: DataFrame,
    variables: Sequence[str] = tuple(SURVEY_VARIABLES),
    start: date = HISTORY_START,
    end_year: int = LAST_SURVEY_YEAR,
) -> DataFrame:
    """Decode one record per county and variable in the header, for the requested year.

    Unlike in the other feeds, a non-numeric cell is treated as null rather than flagged as a fault.
    """
    matrix = col("matrix")
    header = col("header")
    cells = col("cells")
    responses = flag_faults(
        deliveries.withColumns(
            {
                "matrix": parse_json(col("body"), BODY_SCHEMA),
                DATE: period_to_date(col("request_key")),
            }
        ),
        (col(DATE).isNull(), "the request names no four-digit year"),
        (
            matrix.isNull() | exists(matrix, isnull),
            "the body isn't a JSON list of lists",
        ),
    )
    rows = (
        responses.withColumn("header", get(matrix, 0))
        .select("*", posexplode_outer(matrix).alias("position", "cells"))
        .withColumn("geography", get_cell_by_header(header, cells, "NAME"))
    )
    is_county = col("position") > 0
    counties = flag_faults(
        rows,
        (is_county & (size(cells) < size(header)), "a row is shorter than the header"),
        (is_county & col("geography").isNull(), "a row has no NAME"),
    )
    code = col("variable_code")
    available_variables = when(is_county, array_intersect(lit(list(variables)), header))
    estimates = counties.withColumn(
        "variable_code", explode_outer(available_variables)
    ).withColumns(
        {
            "survey_year": year(DATE),
            "variable_name": decode_code(code, SURVEY_VARIABLES),
            "value": parse_number(
                get_cell_by_header(header, cells, code), SURVEY_NULL_MARKERS
            ),
        }
    )
    unit = classify_suffix(code, 1, {"E": "USD"}, "percent")
    in_scope = code.isNotNull() & is_on_or_after(start, "year", end_year)
    return to_observations(estimates, unit, adjusted=False, wanted=in_scope)
