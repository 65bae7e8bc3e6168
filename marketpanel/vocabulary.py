"""Codes, metric names and null markers used by the source feeds."""

# Labor: the last two characters of a series ID identify its metric.
LABOR_METRICS = {
    "03": "unemployment_rate",
    "04": "unemployment_count",
    "06": "labor_force",
}
LABOR_SUCCESS = "REQUEST_SUCCEEDED"
LABOR_ANNUAL_PERIOD = "M13"
LABOR_NULL_MARKERS = ("-", "")

# County survey: variable codes and their names.
SURVEY_VARIABLES = {
    "B19013_001E": "median_household_income",
    "B25064_001E": "median_gross_rent",
    "B25070_001E": "gross_rent_pct_of_income",
}
SURVEY_INCOME = "median_household_income"
SURVEY_NULL_MARKERS = ("-1", "-666666666")

# Home sales: metric columns and their units, and the segment that covers all homes.
SALES_UNITS = {
    "median_sale_price": "USD",
    "median_list_price": "USD",
    "homes_sold": "count",
    "inventory": "count",
    "median_dom": "days",
    "avg_sale_to_list": "ratio",
}
ALL_RESIDENTIAL = "All Residential"

# Rent files: the columns that describe a region; every other column is a month.
RENT_METADATA_COLUMNS = (
    "RegionID",
    "SizeRank",
    "RegionName",
    "RegionType",
    "StateName",
    "State",
    "City",
    "Metro",
    "CountyName",
)

# Null markers in CPI and permit responses, and in delimited files.
SERIES_NULL_MARKER = "."
CELL_NULL_MARKERS = ("", "NA", "NaN")
