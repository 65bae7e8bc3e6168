"""Entry points that run each analysis against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import month

from marketpanel import schemas
from marketpanel.analysis import (
    attribution,
    labor,
    links,
    market_costs,
    national,
    rent_spread,
    sketches,
    zip_series,
)
from marketpanel.analysis.seasonal import seasonally_adjust
from marketpanel.marts.access import (
    ALL_FEEDS,
    BURDEN_FEEDS,
    get_mart_calendar,
    load_mart,
    load_monthly,
)
from marketpanel.marts.series import SERIES_KEYS, union_series, zip_rents
from marketpanel.marts.staging import stage_labor
from marketpanel.operators.filters import filter_years
from marketpanel.operators.windows import forward_fill
from marketpanel.reports.charts import YearRange, with_labor_and_rent_growth
from marketpanel.schemas import (
    AFFORDABILITY_INDEX,
    DATE,
    MARKET,
    MARKET_MONTH,
    MARKETS,
    RAW_RENT,
    RENT_BURDEN,
    SUPPLY_DEMAND,
)
from marketpanel.settings import REPORT_YEARS, STORED_CALENDAR, Calendar
from marketpanel.storage.warehouse import TableReader, scan_table

FORWARD_FILL_COLUMNS = (
    schemas.CPI,
    schemas.PERMITS,
    "metro_median_sale_price",
    "metro_inventory",
    schemas.UNEMPLOYMENT,
    schemas.LABOR_FORCE,
    schemas.INCOME,
    "county_median_gross_rent",
    schemas.RENT,
)


def fill_zip_rent_gaps(
    spark: SparkSession, data_dir: str, calendar: Calendar = STORED_CALENDAR
) -> DataFrame:
    """Return each ZIP's rent on a complete calendar, both forward-filled and interpolated."""
    return zip_series.fill_gaps(
        zip_rents(scan_table(spark, data_dir, RAW_RENT)), calendar.uncut
    )


def zip_rent_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ZIP's quarterly and yearly growth, rebased rent and position in its own range."""
    return zip_series.compute_rent_growth(
        zip_rents(scan_table(spark, data_dir, RAW_RENT))
    )


def zip_rent_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify ZIPs whose rent exceeds 30% of their market's income, by year."""
    tables = TableReader(spark, data_dir)
    rents = zip_rents(tables.read(RAW_RENT))
    return zip_series.compute_yearly_burden(rents, tables.read(schemas.RAW_SURVEY))


def fastest_rising_zips(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the ZIPs with the highest rent growth for each state and year."""
    tables = TableReader(spark, data_dir)
    december_rents = zip_rents(tables.read(RAW_RENT).filter(month(DATE) == 12))
    return zip_series.rank_by_rent_growth(december_rents, tables.read(MARKETS), top)


def zip_rent_convergence(
    spark: SparkSession, data_dir: str, years: YearRange | None = None
) -> DataFrame:
    """Measure rent convergence per market; faster growth in cheap ZIPs burdens low-income renters."""
    raw_rent = scan_table(spark, data_dir, RAW_RENT)
    raw_rent = filter_years(raw_rent, *years) if years else raw_rent
    return zip_series.compute_rent_convergence(
        zip_rents(raw_rent), raw_rent.select(*MARKET)
    )


def zip_rent_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ZIP's monthly rent rank within its market and its premium over the median."""
    return rent_spread.compute_rent_premiums(scan_table(spark, data_dir, RAW_RENT))


def rent_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact quantiles and the Gini coefficient of ZIP rents per market and month."""
    return rent_spread.compute_rent_distribution(scan_table(spark, data_dir, RAW_RENT))


def same_zip_rent_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a rent index per market that is unaffected by ZIPs entering or leaving the feed."""
    return rent_spread.compute_chained_index(scan_table(spark, data_dir, RAW_RENT))


def seasonally_adjusted_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonally adjust the labor and sales series, which arrive unadjusted."""
    return seasonally_adjust(
        union_series(TableReader(spark, data_dir), ["labor", "sales"]), SERIES_KEYS
    )


def forward_fill_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the base mart's main metrics within each market."""
    metrics = load_monthly(spark, data_dir, ALL_FEEDS).select(
        *MARKET_MONTH, *FORWARD_FILL_COLUMNS
    )
    return forward_fill(metrics, FORWARD_FILL_COLUMNS, MARKET)


def current_rent_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rent burden with income forward-filled over missing and not-yet-published years."""
    return market_costs.compute_current_burden(
        load_monthly(spark, data_dir, BURDEN_FEEDS)
    )


def burden_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's runs of consecutive months with rent above 30% of income."""
    return market_costs.burden_spells(load_mart(spark, data_dir, RENT_BURDEN))


def rent_income_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each market's rent growth with its income growth and the national CPI, by year."""
    return market_costs.compute_rent_income_gap(
        load_monthly(spark, data_dir, ["cpi", *BURDEN_FEEDS])
    )


def home_price_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price-to-rent, price-to-income, months of supply and drawdown from the peak price."""
    return market_costs.compute_home_price_ratios(
        load_monthly(spark, data_dir, ["sales", *BURDEN_FEEDS])
    )


def buy_vs_rent(
    spark: SparkSession, data_dir: str, loan_share: float = 0.8, term_years: int = 30
) -> DataFrame:
    """Compare the mortgage payment on each market's median home with its median rent and income."""
    tables = TableReader(spark, data_dir)
    monthly = load_monthly(spark, data_dir, ["sales", *BURDEN_FEEDS])
    rates = tables.read(schemas.MORTGAGE_RATES)
    calendar = get_mart_calendar(tables)
    return market_costs.buy_vs_rent(monthly, rates, calendar, loan_share, term_years)


def market_labor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate county data into each market's total labor force and unemployment rate."""
    return labor.aggregate_labor_totals(
        stage_labor(scan_table(spark, data_dir, schemas.RAW_LABOR))
    )


def lead_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate lagged rent, labor force and permit growth with current rent growth."""
    return labor.compute_lead_lag_correlation(load_mart(spark, data_dir, SUPPLY_DEMAND))


def employment_lead_months(
    spark: SparkSession, data_dir: str, years: YearRange = REPORT_YEARS
) -> DataFrame:
    """Estimate whether employment leads rent in each market, and by how many months."""
    monthly = load_monthly(spark, data_dir, ["labor", "rent"])
    return labor.compute_employment_lead_correlation(
        with_labor_and_rent_growth(monthly, years)
    )


def market_burden_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all markets by rent burden each month, nationally and within their state."""
    burden = load_mart(spark, data_dir, RENT_BURDEN)
    return national.rank_markets_by_burden(burden, scan_table(spark, data_dir, MARKETS))


def state_burden_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up rent burden by state and year, with subtotals and a national total."""
    monthly = load_monthly(spark, data_dir, ["labor", *BURDEN_FEEDS])
    return national.rollup_burden(monthly, scan_table(spark, data_dir, MARKETS))


def cross_market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score affordability on a national scale; the mart only compares a market with its history."""
    return national.national_index(load_mart(spark, data_dir, AFFORDABILITY_INDEX))


def index_weight_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of each market's affordability index to the component weights."""
    return national.compare_weight_scenarios(
        load_mart(spark, data_dir, AFFORDABILITY_INDEX)
    )


def index_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each component's contribution, in points, to a market's 12-month index change."""
    return attribution.compute_index_attribution(
        load_mart(spark, data_dir, AFFORDABILITY_INDEX)
    )


def burden_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the 12-month change in burden into rent, income and ZIP mix effects."""
    burden = load_mart(spark, data_dir, RENT_BURDEN)
    row_count = scan_table(spark, data_dir, RAW_RENT).count()
    return attribution.compute_burden_attribution(
        burden, same_zip_rent_index(spark, data_dir), row_count
    )


def approx_market_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each market's monthly median rent in a single pass with bounded memory."""
    return sketches.estimate_market_medians(scan_table(spark, data_dir, RAW_RENT))


def approx_rent_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly ZIP rent quantiles per state and nationally."""
    tables = TableReader(spark, data_dir)
    return sketches.estimate_area_quantiles(tables.read(RAW_RENT), tables.read(MARKETS))


def approx_zip_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct ZIPs in the rent feed, by state and year."""
    tables = TableReader(spark, data_dir)
    return sketches.estimate_zip_coverage(tables.read(RAW_RENT), tables.read(MARKETS))


def linked_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group markets that share feed codes to avoid double counting in regional totals."""
    tables = TableReader(spark, data_dir)
    return links.linked_markets(tables.read(MARKETS), tables.read(schemas.MARKET_CODES))


def linked_region_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly median rent per group of linked markets, deduplicating shared ZIPs."""
    tables = TableReader(spark, data_dir)
    groups = links.group_overlapping_markets(
        tables.read(MARKETS), tables.read(schemas.MARKET_CODES)
    )
    return links.compute_regional_rent(tables.read(RAW_RENT), groups)
