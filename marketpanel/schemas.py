"""Table definitions for inputs, raw observations and marts. Schemas are never inferred on read."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DATE = "observation_date"
MARKET = ("market_id",)
MARKET_MONTH = ("market_id", DATE)
ZIP_SERIES = ("market_id", "region_id")


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, columns with their SQL types, and primary key.

    With ``by_year``, each data file holds a single year, so date filters can skip most files.
    """

    name: str
    columns: Mapping[str, str]
    keys: tuple[str, ...] = ()
    by_year: bool = False

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"`{column}` {dtype}" for column, dtype in self.columns.items()
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select only this table's columns, in order, and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{column}` AS {dtype}) AS `{column}`"
                for column, dtype in self.columns.items()
            )
        )

    def of(self, spark: SparkSession, rows: Sequence[Sequence]) -> DataFrame:
        """Create a DataFrame with this schema from a few driver-side rows, such as a job result."""
        values = {
            name: [row[index] for row in rows]
            for index, name in enumerate(self.columns)
        }
        return spark.createDataFrame(pa.table(values), self.ddl)


MARKETS = Table(
    "markets",
    {"market_id": "bigint", "market_name": "string", "state_code": "string"},
    MARKET,
)
MARKET_CODES = Table(
    "market_codes", {"market_id": "bigint", "feed": "string", "code": "string"}
)

API_PAYLOADS = Table(
    "api_payloads",
    {
        "payload_id": "bigint",
        "feed": "string",
        "request_key": "string",
        "http_status": "int",
        "landed_at": "timestamp",
        "body": "string",
    },
    ("payload_id",),
)
RENT_FILES = Table(
    "rent_files",
    {
        "file_id": "bigint",
        "file_name": "string",
        "landed_at": "timestamp",
        "body": "string",
    },
    ("file_id",),
)
SALES_FILES = Table(
    "sales_files",
    {
        "file_id": "bigint",
        "file_name": "string",
        "landed_at": "timestamp",
        "content": "binary",
    },
    ("file_id",),
)
SURVEY_REQUESTS = Table(
    "survey_requests",
    {"payload_id": "bigint", "county_code": "string", "county_name": "string"},
)
MORTGAGE_RATES = Table(
    "mortgage_rates",
    {DATE: "date", "term_years": "int", "rate_pct": "double"},
    (DATE, "term_years"),
)

# The trailing columns shared by all raw tables, and their non-nullable subset.
OBSERVATION = {
    DATE: "date",
    "value": "double",
    "source": "string",
    "geography": "string",
    "unit": "string",
    "is_seasonally_adjusted": "boolean",
    "loaded_at": "timestamp",
}
OBSERVATION_NOT_NULL = ("source", DATE, "geography", "unit", "loaded_at")

RAW_CPI = Table("raw_cpi", {"series_id": "string", **OBSERVATION}, ("series_id", DATE))
RAW_PERMITS = Table(
    "raw_permits",
    {"market_id": "bigint", "series_id": "string", **OBSERVATION},
    ("market_id", "series_id", DATE),
)
RAW_LABOR = Table(
    "raw_labor",
    {"market_id": "bigint", "series_id": "string", **OBSERVATION},
    ("market_id", "series_id", DATE),
)
RAW_SURVEY = Table(
    "raw_survey",
    {
        "market_id": "bigint",
        "survey_year": "int",
        "variable_code": "string",
        "variable_name": "string",
        **OBSERVATION,
    },
    ("market_id", "survey_year", "geography", "variable_code"),
)
RAW_RENT = Table(
    "raw_rent",
    {
        "market_id": "bigint",
        "region_id": "string",
        "region_name": "string",
        **OBSERVATION,
    },
    ("market_id", "region_id", DATE),
    by_year=True,
)
RAW_SALES = Table(
    "raw_sales",
    {
        "market_id": "bigint",
        "region_id": "string",
        "metric_name": "string",
        **OBSERVATION,
    },
    ("market_id", "region_id", "metric_name", DATE),
)
RAW_TABLES = {
    "cpi": RAW_CPI,
    "permits": RAW_PERMITS,
    "labor": RAW_LABOR,
    "survey": RAW_SURVEY,
    "rent": RAW_RENT,
    "sales": RAW_SALES,
}

RENT_UPDATES = Table(
    "rent_updates",
    {"update_id": "bigint", "load_id": "bigint", **RAW_RENT.columns},
    ("update_id",),
)
# Sort order for updates to the same rent observation; the last takes precedence.
UPDATE_ORDER = ("loaded_at", "update_id")

# Columns of the base mart that many jobs read. The prefix is the geographic level.
CPI = "national_cpi_index"
PERMITS = "metro_permit_count"
UNEMPLOYMENT = "county_unemployment_rate"
LABOR_FORCE = "county_labor_force_count"
INCOME = "county_median_household_income"
RENT = "zip_median_asking_rent_usd"


def _mart_table(name: str, measures: Mapping[str, str]) -> Table:
    return Table(name, {"market_id": "bigint", DATE: "date", **measures}, MARKET_MONTH)


MONTHLY_METRICS = _mart_table(
    "monthly_metrics",
    {
        CPI: "double",
        PERMITS: "double",
        "metro_median_sale_price": "double",
        "metro_median_list_price": "double",
        "metro_homes_sold": "double",
        "metro_inventory": "double",
        "metro_median_days_on_market": "double",
        "metro_avg_sale_to_list_ratio": "double",
        UNEMPLOYMENT: "double",
        "county_unemployment_count": "double",
        LABOR_FORCE: "double",
        INCOME: "double",
        "county_median_gross_rent": "double",
        "county_gross_rent_pct_of_income": "double",
        "county_acs_is_forward_filled": "boolean",
        RENT: "double",
        "zip_count": "bigint",
    },
)
RENT_BURDEN = _mart_table(
    "rent_burden",
    {
        RENT: "double",
        INCOME: "double",
        "income_is_forward_filled": "boolean",
        "rent_burden_pct": "double",
        "is_above_30_pct_threshold": "boolean",
    },
)
SUPPLY_DEMAND = _mart_table(
    "supply_demand",
    {
        PERMITS: "double",
        UNEMPLOYMENT: "double",
        LABOR_FORCE: "double",
        RENT: "double",
        "rent_growth_3m_pct": "double",
        "labor_force_growth_3m_pct": "double",
        "permit_growth_3m_pct": "double",
        "rent_growth_lag_3m": "double",
        "employment_growth_lag_3m": "double",
        "permit_growth_lag_3m": "double",
    },
)
AFFORDABILITY_INDEX = _mart_table(
    "affordability_index",
    {
        "rent_burden_pct": "double",
        "cpi_yoy_growth_pct": "double",
        "income_growth_yoy_pct": "double",
        "supply_response_rate": "double",
        "income_is_forward_filled": "boolean",
        "affordability_index": "double",
    },
)
MARTS = (MONTHLY_METRICS, RENT_BURDEN, SUPPLY_DEMAND, AFFORDABILITY_INDEX)
