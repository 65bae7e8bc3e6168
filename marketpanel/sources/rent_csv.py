"""Decoder for ZIP-level rents: a wide CSV with one line per region and one column per month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    coalesce,
    col,
    get,
    isnull,
    least,
    lit,
    nullif,
    octet_length,
    posexplode_outer,
    size,
    transform,
)

from marketpanel.functions.delimited import unquote
from marketpanel.functions.parsing import parse_date, parse_number
from marketpanel.operators.filters import is_on_or_after
from marketpanel.operators.skew import is_balanced
from marketpanel.schemas import DATE
from marketpanel.settings import HISTORY_START
from marketpanel.sources.decoding import (
    format_fault_reason,
    flag_faults,
    to_observations,
)
from marketpanel.sources.lines import explode_lines, split_plain_lines
from marketpanel.vocabulary import CELL_NULL_MARKERS, RENT_METADATA_COLUMNS


def _with_header_layout(files: DataFrame) -> DataFrame:
    """Parse and validate each header once, adding the region column indexes and column dates."""
    header = col("header")
    layout = files.withColumns(
        {
            "id_column": array_position(header, "RegionID").cast("int") - 1,
            "zip_column": array_position(header, "RegionName").cast("int") - 1,
            "column_dates": transform(header, parse_date),
        }
    )
    has_region_columns = least("id_column", "zip_column") >= 0
    date_column_count = size(
        F.filter(header, lambda name: ~name.isin(*RENT_METADATA_COLUMNS))
    )
    distinct_date_count = size(array_distinct(array_compact("column_dates")))
    return flag_faults(
        layout,
        (
            header.isNull() | ~has_region_columns,
            "there is no header with RegionID and RegionName",
        ),
        (
            distinct_date_count < date_column_count,
            "a month column is repeated or isn't named by a date",
        ),
    )


def _parse_region_lines(files: DataFrame, balanced: bool) -> DataFrame:
    lines = explode_lines(files, ",", balanced).withColumns(
        {
            name: nullif(unquote(get("cells", col(index_column))), lit(""))
            for name, index_column in (
                ("region_id", "id_column"),
                ("region_name", "zip_column"),
            )
        }
    )
    is_data_line = col("position").isNotNull()
    field_count = size("cells")
    return flag_faults(
        lines,
        (
            is_data_line & (field_count > size("column_dates")),
            format_fault_reason("too many fields", field_count),
        ),
        (
            is_data_line & col("region_id").isNull(),
            format_fault_reason("no RegionID", col("region_name")),
        ),
    )


def unpivot_dates(lines: DataFrame) -> DataFrame:
    """Unpivot to one row per non-missing month cell, plus a ``starts_line`` marker row per line."""
    cells = lines.select(
        "*", posexplode_outer("cells").alias("column", "cell")
    ).withColumns(
        {
            "cell": unquote(col("cell")),
            DATE: get("column_dates", col("column")),
            "starts_line": coalesce("column", lit(0)) == 0,
        }
    )
    is_reported = col(DATE).isNotNull() & ~col("cell").isin(*CELL_NULL_MARKERS)
    return cells.withColumn("reported", is_reported).filter("reported OR starts_line")


def decode_rent_csv(deliveries: DataFrame, start: date = HISTORY_START) -> DataFrame:
    """Decode one record per region and reported month. ZIPs stay strings to keep leading zeros."""
    files = _with_header_layout(split_plain_lines(deliveries, ","))
    lines = _parse_region_lines(files, is_balanced(deliveries, octet_length("body")))
    cells = unpivot_dates(lines).withColumn("value", parse_number(col("cell")))
    is_reported = col("reported")
    validated = flag_faults(
        cells,
        (
            is_reported & isnull("value"),
            format_fault_reason("not a number", col("cell")),
        ),
    )
    return to_observations(
        validated,
        "USD",
        adjusted=True,
        wanted=is_reported & is_on_or_after(start, "month"),
    )
