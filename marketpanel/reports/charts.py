"""Chart series in long format, as ``(keys, date, series, value)`` rows with nulls dropped.

``years`` is an inclusive range. The filter is applied first, so rebased series start at 100 within
the range, and growth rates computed here have no value for the range's first twelve rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from marketpanel.functions.arithmetic import round_half_even
from marketpanel.marts.derived import SHORT_TERM_GROWTH
from marketpanel.operators.filters import filter_years
from marketpanel.operators.reshape import unpivot_series
from marketpanel.operators.windows import rebase_index, yoy_pct
from marketpanel.schemas import CPI, LABOR_FORCE, MARKET, PERMITS, RENT, UNEMPLOYMENT

YearRange = tuple[int, int]


def rent_vs_cpi(
    monthly: DataFrame, years: YearRange, keys: Sequence[str] = MARKET
) -> DataFrame:
    """Return rent and CPI, each rebased to 100 at its first non-null value."""
    rebased = {
        name: round_half_even(rebase_index(column, keys), 1)
        for name, column in (("rent", RENT), ("cpi", CPI))
    }
    return unpivot_series(filter_years(monthly, *years), keys, rebased)


def rent_trends(
    monthly: DataFrame, years: YearRange, keys: Sequence[str] = MARKET
) -> DataFrame:
    """Return the rent level and year-over-year rent and CPI growth, skipping null months."""
    yoy_columns = {"rent_yoy": RENT, "cpi_yoy": CPI}
    with_yoy = yoy_pct(filter_years(monthly, *years), yoy_columns, keys, nulls="drop")
    return unpivot_series(
        with_yoy, keys, {"rent": col(RENT), **{name: col(name) for name in yoy_columns}}
    )


def supply_report(
    supply: DataFrame, years: YearRange, keys: Sequence[str] = MARKET
) -> DataFrame:
    """Return permits, labor force and the three growth series from the supply and demand mart."""
    series = {name: col(name) for name in (PERMITS, LABOR_FORCE, *SHORT_TERM_GROWTH)}
    return unpivot_series(filter_years(supply, *years), keys, series)


def affordability_report(
    affordability: DataFrame, years: YearRange, keys: Sequence[str] = MARKET
) -> DataFrame:
    """Return rent burden, the affordability index, and income and CPI growth where both exist.

    The affordability mart has a row for every non-null burden, so it is the only input.
    """
    growth_columns = ("income_growth_yoy_pct", "cpi_yoy_growth_pct")
    both_not_null = isnotnull(growth_columns[0]) & isnotnull(growth_columns[1])
    series = {
        **{name: col(name) for name in ("rent_burden_pct", "affordability_index")},
        **{name: when(both_not_null, col(name)) for name in growth_columns},
    }
    return unpivot_series(filter_years(affordability, *years), keys, series)


def with_labor_and_rent_growth(
    monthly: DataFrame, years: YearRange, keys: Sequence[str] = MARKET
) -> DataFrame:
    """Add ``labor_yoy`` and ``rent_yoy``, forward-filling null inputs first."""
    yoy_columns = {"labor_yoy": LABOR_FORCE, "rent_yoy": RENT}
    return yoy_pct(filter_years(monthly, *years), yoy_columns, keys, nulls="pad")


def labor_report(
    monthly: DataFrame, years: YearRange, keys: Sequence[str] = MARKET
) -> DataFrame:
    """Return unemployment, labor force, and year-over-year labor force and rent growth."""
    series = {
        "unemployment_rate": col(UNEMPLOYMENT),
        "labor_force": col(LABOR_FORCE),
        "labor_yoy": col("labor_yoy"),
        "rent_yoy": col("rent_yoy"),
    }
    return unpivot_series(
        with_labor_and_rent_growth(monthly, years, keys), keys, series
    )
