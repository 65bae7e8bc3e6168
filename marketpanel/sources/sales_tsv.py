"""Decoder for home sales: a gzipped TSV with one line per region, property type and month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    size,
    transform,
    when,
)

from marketpanel.functions.codes import decode_code
from marketpanel.functions.delimited import get_cell_by_header, unquote
from marketpanel.functions.parsing import parse_date, parse_number
from marketpanel.operators.skew import is_balanced, ensure_parallelism
from marketpanel.schemas import DATE
from marketpanel.settings import HISTORY_START
from marketpanel.sources.decoding import (
    format_fault_reason,
    flag_faults,
    to_observations,
)
from marketpanel.sources.lines import explode_lines, split_gzipped_lines
from marketpanel.vocabulary import ALL_RESIDENTIAL, CELL_NULL_MARKERS, SALES_UNITS

# Required source columns, mapped to their output column names.
REQUIRED_COLUMNS = {
    "region": "geography",
    "property_type": "property_type",
    "period_begin": "period_begin",
    "table_id": "region_id",
}


def _cell(name: Column | str) -> Column:
    return unquote(get_cell_by_header(col("header"), col("cells"), name))


def in_region_segment(region: str = "", property_type: str = ALL_RESIDENTIAL) -> Column:
    """Return whether a line matches ``property_type`` and its region name contains ``region``."""
    region_name = col("geography")
    return (
        (region_name != "")
        & region_name.contains(region)
        & (col("property_type") == property_type)
    )


def _parse_sales_lines(deliveries: DataFrame) -> DataFrame:
    balanced = is_balanced(deliveries, octet_length("content"))
    files = split_gzipped_lines(
        deliveries if balanced else ensure_parallelism(deliveries, "landed_id"), "\t"
    )
    missing_columns = array_except(
        lit(list(REQUIRED_COLUMNS)), coalesce("header", array())
    )
    validated_files = flag_faults(
        files.withColumn("header", transform("header", lower)),
        (col("lines").isNull(), "the content isn't complete gzipped UTF-8"),
        (
            size(missing_columns) > 0,
            concat(lit("the header lacks "), array_join(missing_columns, ", ")),
        ),
    )
    output_columns = {
        target: _cell(source) for source, target in REQUIRED_COLUMNS.items()
    }
    return explode_lines(validated_files, "\t", balanced).withColumns(output_columns)


def unpivot_metrics(lines: DataFrame, condition: Column) -> DataFrame:
    """Unpivot lines matching ``condition`` to one row per header metric, including missing cells.

    Other lines yield one row with a null metric. Each line's first row is marked ``starts_line``.
    """
    available_metrics = when(
        condition, array_intersect(lit(list(SALES_UNITS)), "header")
    )
    return (
        lines.select(
            "*",
            posexplode_outer(available_metrics).alias("metric_position", "metric_name"),
        )
        .withColumn("starts_line", coalesce("metric_position", lit(0)) == 0)
        .withColumn("cell", _cell(col("metric_name")))
        .withColumn("value", parse_number(col("cell")))
    )


def decode_sales_tsv(
    deliveries: DataFrame,
    region: str = "",
    property_type: str = ALL_RESIDENTIAL,
    start: date = HISTORY_START,
) -> DataFrame:
    """Decode one record per region, month and metric for ``property_type``, keeping null values."""
    in_scope = col("kept")
    period = col("period_begin")
    lines = (
        _parse_sales_lines(deliveries)
        .withColumn("in_segment", in_region_segment(region, property_type))
        .withColumn("kept", col("in_segment") & (period >= start.isoformat()))
        .withColumn(DATE, parse_date(period))
    )
    validated_lines = flag_faults(
        lines,
        (
            in_scope & (coalesce("region_id", lit("")) == ""),
            format_fault_reason("no table_id", period),
        ),
        (in_scope & col(DATE).isNull(), format_fault_reason("not a date", period)),
    )
    is_invalid_value = col("value").isNull() & ~col("cell").isin(*CELL_NULL_MARKERS)
    metrics = flag_faults(
        unpivot_metrics(validated_lines, in_scope),
        (is_invalid_value, format_fault_reason("not a number", col("cell"))),
    )
    metric = col("metric_name")
    unit = decode_code(metric, SALES_UNITS, "count")
    return to_observations(metrics, unit, adjusted=False, wanted=metric.isNotNull())
