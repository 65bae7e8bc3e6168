"""Audit stored observations for invalid values, duplicates, gaps and outliers."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    get,
    greatest,
    lead,
    least,
    lit,
    max_by,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from marketpanel.functions.dates import month_from_number, month_number
from marketpanel.marts.monthly import LABOR_COLUMNS, SALES_COLUMNS, SURVEY_COLUMNS
from marketpanel.marts.series import SERIES_KEYS
from marketpanel.operators.reshape import union_by_name
from marketpanel.operators.windows import date_ordered_window
from marketpanel.schemas import DATE, RAW_TABLES, ZIP_SERIES
from marketpanel.vocabulary import SURVEY_VARIABLES


def _null_or_not_in(column: str, accepted_values: Collection[str]) -> str:
    return (
        f"{column} IS NULL OR {column} NOT IN ({', '.join(map(repr, accepted_values))})"
    )


@dataclass(frozen=True)
class _FeedRules:
    """A feed's identifying columns and the SQL failure predicate for each validation rule."""

    code: str
    problems: Mapping[str, str]
    metric: str = "CAST(NULL AS string)"
    market: str = "market_id"


_NULL_VALUE = {"null_value": "value IS NULL"}
_OFF_CALENDAR = {"off_calendar": f"day({DATE}) <> 1"}
_RULES = {
    "cpi": _FeedRules(
        "series_id", {**_NULL_VALUE, **_OFF_CALENDAR}, market="CAST(NULL AS bigint)"
    ),
    "permits": _FeedRules("series_id", {**_NULL_VALUE, **_OFF_CALENDAR}),
    "rent": _FeedRules("region_id", {**_NULL_VALUE, "null_zip": "region_name IS NULL"}),
    "labor": _FeedRules(
        "series_id",
        {**_OFF_CALENDAR, "unknown_metric": _null_or_not_in("unit", LABOR_COLUMNS)},
        "unit",
    ),
    "survey": _FeedRules(
        "geography",
        {
            **_NULL_VALUE,
            "unknown_metric": _null_or_not_in("variable_name", SURVEY_COLUMNS),
            "unknown_variable": _null_or_not_in("variable_code", SURVEY_VARIABLES),
        },
        "variable_name",
    ),
    "sales": _FeedRules(
        "region_id",
        {
            **_NULL_VALUE,
            **_OFF_CALENDAR,
            "unknown_metric": _null_or_not_in("metric_name", SALES_COLUMNS),
        },
        "metric_name",
    ),
}


def failing_observations(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per stored observation and violated rule."""

    def find_violations(feed: str, df: DataFrame) -> DataFrame:
        rules = _RULES[feed]
        violations = (
            when(expr(condition), name) for name, condition in rules.problems.items()
        )
        return df.filter(" OR ".join(rules.problems.values())).select(
            lit(RAW_TABLES[feed].name).alias("table_name"),
            expr(rules.market).alias("market_id"),
            col(rules.code).alias("code"),
            expr(rules.metric).alias("metric_name"),
            DATE,
            "value",
            explode(array_compact(array(*violations))).alias("problem"),
        )

    return union_by_name(find_violations(feed, df) for feed, df in raw_tables.items())


def find_grain_duplicates(series: DataFrame) -> DataFrame:
    """Find duplicates per table, market, metric and date. The base mart keeps the maximum value."""
    grain_stats = series.groupBy("table_name", "market_id", "metric_name", DATE).agg(
        F.count("*").alias("row_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return grain_stats.filter("row_count > 1")


def series_gaps(series: DataFrame) -> DataFrame:
    """Return each range of missing months between two non-null observations in a series."""
    # The month set is bounded by the date range and is partially aggregated before the shuffle.
    observed_months = sort_array(collect_set(month_number())).alias("months")
    series_months = (
        series.filter("value IS NOT NULL")
        .groupBy(*SERIES_KEYS)
        .agg(observed_months)
        .select("*", posexplode("months").alias("place", "month"))
    )
    month = col("month")
    next_month = get("months", col("place") + 1)
    return series_months.filter(next_month - month > 1).select(
        *SERIES_KEYS,
        month_from_number(month + 1).alias("gap_start"),
        month_from_number(next_month - 1).alias("gap_end"),
        (next_month - month - 1).alias("missing_months"),
    )


def latest_observations(series: DataFrame) -> DataFrame:
    """Return the latest observation and the latest non-null observation of each series."""
    valid_date = when(col("value").isNotNull(), col(DATE))
    return series.groupBy(*SERIES_KEYS).agg(
        F.max(DATE).alias("latest_date"),
        max_by("value", DATE).alias("latest_value"),
        F.max(valid_date).alias("valid_date"),
        max_by("value", valid_date).alias("valid_value"),
    )


def rent_outliers(
    raw_rent: DataFrame, half_window: int = 3, factor: float = 2.0
) -> DataFrame:
    """Find rents that differ from their neighbours' median by more than a factor of ``factor``.

    The neighbours are the ``half_window`` non-null values on either side of the current row. A
    rent is only evaluated if it has at least ``half_window`` neighbours in total.
    """
    window = date_ordered_window(ZIP_SERIES)
    offsets = [offset for offset in range(-half_window, half_window + 1) if offset]
    neighbours = {
        f"near_{index}": lead("value", offset).over(window)
        for index, offset in enumerate(offsets)
    }
    rents = (
        raw_rent.filter("value IS NOT NULL")
        .select(*ZIP_SERIES, DATE, "value")
        .withColumns(neighbours)
    )

    # Prefilter so that few arrays need sorting: a rent within the factor of every neighbour is
    # also within the factor of their median.
    value = col("value")
    expected = col("expected")
    candidates = rents.filter(
        (value > least(*neighbours) * factor) | (value < greatest(*neighbours) / factor)
    )
    sorted_values = col("ranked")
    count = size("ranked")
    lower, upper = (get(sorted_values, shiftright(n, 1)) for n in (count - 1, count))
    return (
        candidates.withColumn("ranked", sort_array(array_compact(array(*neighbours))))
        .withColumn("expected", when(count >= half_window, (lower + upper) / 2))
        .filter(
            (expected > 0) & ((value > expected * factor) | (value < expected / factor))
        )
        .select(*ZIP_SERIES, DATE, value, expected, (value / expected).alias("ratio"))
    )


def rent_corrections(outliers: DataFrame, tolerance: float = 0.25) -> DataFrame:
    """Return a diagnosis and a corrected value for each outlier.

    A misplaced decimal point is corrected if the result is within the relative ``tolerance`` of
    the expected rent. Non-positive values become null, and unexplained values are unchanged.
    """
    value, ratio = col("value"), col("ratio")
    rules = {
        "not_a_rent": (value <= 0, lit(None).cast("double")),
        "ten_times_too_high": (F.abs(ratio / 10 - 1) <= tolerance, value / 10),
        "ten_times_too_low": (F.abs(ratio * 10 - 1) <= tolerance, value * 10),
        "unexplained": (lit(True), value),
    }
    findings = (
        when(
            condition,
            struct(lit(name).alias("diagnosis"), corrected.alias("corrected_value")),
        )
        for name, (condition, corrected) in rules.items()
    )
    diagnosed = outliers.withColumn("finding", coalesce(*findings))
    return diagnosed.select(*ZIP_SERIES, DATE, "value", "expected", "finding.*")
