"""Housing cost metrics per market over time, relative to income and prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    expm1,
    expr,
    greatest,
    last_day,
    lit,
    log1p,
    max_by,
    min_by,
    row_number,
    struct,
    try_divide,
    unix_date,
    when,
    year,
)

from marketpanel.functions.arithmetic import pct_change, positive_or_null
from marketpanel.functions.dates import month_number
from marketpanel.marts.derived import burden_pct, is_burdened
from marketpanel.operators.filters import filter_all_not_null
from marketpanel.operators.windows import (
    last_non_null,
    date_ordered_window,
    so_far,
    full_series_window,
)
from marketpanel.schemas import CPI, DATE, INCOME, MARKET, MARKET_MONTH, RENT
from marketpanel.settings import Calendar


def compute_current_burden(monthly: DataFrame) -> DataFrame:
    """Compute rent burden from forward-filled positive income, and that income's staleness."""
    valid_income = positive_or_null(col(INCOME))
    filled = monthly.select(
        *MARKET_MONTH,
        col(RENT).alias("rent"),
        last_non_null(valid_income, MARKET).alias("income"),
        last_non_null(when(valid_income.isNotNull(), year(DATE)), MARKET).alias(
            "income_year"
        ),
    )
    rent, income = col("rent"), col("income")
    return filter_all_not_null(filled, ["rent", "income"]).withColumns(
        {
            "years_stale": year(DATE) - col("income_year"),
            "rent_burden_pct": burden_pct(rent, income),
            "is_above_30_pct_threshold": is_burdened(rent, income),
        }
    )


def burden_spells(burden: DataFrame) -> DataFrame:
    """Return each run of consecutive months in which a market exceeded the burden threshold."""
    # Gaps and islands: month number minus row number is constant across consecutive months.
    spell_id = month_number() - row_number().over(date_ordered_window(MARKET))
    peak_sort_key = struct("rent_burden_pct", -unix_date(DATE))
    return (
        burden.withColumn("newest", F.max(DATE).over(full_series_window(MARKET)))
        .filter("is_above_30_pct_threshold")
        .withColumn("spell", spell_id)
        .groupBy("market_id", "spell")
        .agg(
            F.min(DATE).alias("start_month"),
            F.max(DATE).alias("end_month"),
            count("*").cast("int").alias("months"),
            F.max("rent_burden_pct").alias("peak_burden_pct"),
            max_by(DATE, peak_sort_key).alias("peak_month"),
            (F.max(DATE) == F.max("newest")).alias("is_ongoing"),
        )
        .drop("spell")
    )


def compute_rent_income_gap(monthly: DataFrame) -> DataFrame:
    """Index yearly rent-to-income and rent-to-CPI to 100 in the first year with complete data."""
    yearly = monthly.groupBy("market_id", year(DATE).alias("year")).agg(
        count(RENT).cast("int").alias("months"),
        avg(RENT).alias("rent"),
        avg(INCOME).alias("income"),
        avg(CPI).alias("cpi"),
    )
    market_window = Window.partitionBy("market_id")
    complete_year = when(expr("rent > 0 AND income > 0 AND cpi > 0"), col("year"))

    def rent_ratio_index(divisor: str) -> Column:
        ratio = col("rent") / positive_or_null(col(divisor))
        return try_divide(ratio, min_by(ratio, complete_year).over(market_window)) * 100

    return yearly.filter("months > 0").withColumns(
        {
            "base_year": F.min(complete_year).over(market_window),
            "rent_to_income_index": rent_ratio_index("income"),
            "rent_to_cpi_index": rent_ratio_index("cpi"),
        }
    )


def compute_home_price_ratios(monthly: DataFrame) -> DataFrame:
    """Compute price-to-rent, price-to-income, months of supply and drawdown from the running peak."""
    price = col("metro_median_sale_price")
    running_peak = F.max(price).over(so_far(MARKET))
    return monthly.filter(price > 0).select(
        *MARKET_MONTH,
        price.alias("price"),
        (price / positive_or_null(col(RENT) * 12)).alias("price_to_rent"),
        (price / positive_or_null(col(INCOME))).alias("price_to_income"),
        (col("metro_inventory") / positive_or_null(col("metro_homes_sold"))).alias(
            "months_of_supply"
        ),
        running_peak.alias("peak_price"),
        pct_change(price, running_peak).alias("drawdown_pct"),
    )


def _get_monthly_rates(
    rates: DataFrame, calendar: Calendar, term_years: int
) -> DataFrame:
    """Return the latest positive rate as of each month start, omitting months with no new rate."""
    effective_month = greatest(last_day(col(DATE) - 1) + 1, lit(calendar.first_month))
    valid_rates = rates.filter(
        (col("term_years") == term_years) & (col("rate_pct") > 0)
    )
    latest_rates = valid_rates.groupBy(effective_month.alias("month")).agg(
        max_by("rate_pct", DATE)
    )
    return latest_rates.filter(col("month") < calendar.end).toDF(DATE, "rate_pct")


def buy_vs_rent(
    monthly: DataFrame,
    rates: DataFrame,
    calendar: Calendar,
    loan_share: float,
    term_years: int,
) -> DataFrame:
    """Compare principal and interest on a fixed-rate loan for the median home with rent and income.

    Rates are forward-filled with no age limit. Rate-dependent columns are null before the first rate.
    """
    # Safe to broadcast: there is at most one rate per calendar month.
    with_rates = monthly.join(
        broadcast(_get_monthly_rates(rates, calendar, term_years)), DATE, "left"
    )
    price = col("metro_median_sale_price")
    rent = col(RENT)
    monthly_rate = col("rate_pct") / 1200
    payment = (
        price
        * loan_share
        * monthly_rate
        / -expm1(-12 * term_years * log1p(monthly_rate))
    )
    filled = with_rates.withColumn("rate_pct", last_non_null(col("rate_pct"), MARKET))
    return filled.filter((price > 0) & (rent > 0)).select(
        *MARKET_MONTH,
        price.alias("price"),
        rent.alias("rent"),
        "rate_pct",
        payment.alias("payment"),
        (payment / rent).alias("payment_to_rent"),
        (payment < rent).alias("buying_is_cheaper"),
        try_divide(price * rent, payment).alias("breakeven_price"),
        (payment * 12 / positive_or_null(col(INCOME)) * 100).alias(
            "payment_burden_pct"
        ),
    )
