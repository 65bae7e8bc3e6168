"""Test that more markets increase task count, not task size, even with few shuffle partitions."""

import pytest

from marketpanel.catalog import discover_queries
from marketpanel.operators.skew import HOT_KEY_SETTING, TASK_ROWS_SETTING
from marketpanel.schemas import DATE
from marketpanel.settings import STORED_CALENDAR
from marketpanel.vocabulary import SURVEY_INCOME
from tests.support.compare import assert_same_rows
from tests.support.events import task_totals
from tests.support.tables import month, setting, write_input_tables

QUERIES = discover_queries()
MARKET_IDS, MONTHS = range(30), 120
MARKET_MONTHS = len(MARKET_IDS) * MONTHS
RENTS = [
    {
        "market_id": market,
        "region_id": f"r{region}",
        DATE: month(offset, 2015),
        "value": 900.0 + market + 40 * region + offset * (1 + region),
    }
    for market in MARKET_IDS
    for region in range(2 if market else 3)
    for offset in range(region, MONTHS)
]
INCOMES = [
    {
        "market_id": market,
        "variable_name": SURVEY_INCOME,
        DATE: month(0, year),
        "value": 25 * year,
    }
    for market in MARKET_IDS
    for year in range(2015, 2025)
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    markets = [{"market_id": market} for market in MARKET_IDS]
    tables = {"markets": markets, "raw_rent": RENTS, "raw_survey": INCOMES}
    return write_input_tables(tmp_path_factory.mktemp("markets"), **tables)


@pytest.fixture
def largest_task(spark, tmp_path):
    """Return a helper that measures a job's max rows per task and checks its result is unchanged."""

    def measure_max_task_rows(job):
        with (
            setting(spark, "spark.sql.shuffle.partitions", 1),
            setting(spark, TASK_ROWS_SETTING, 500),
            task_totals(spark, tmp_path / "events") as metrics,
        ):
            small_task_result = job().toArrow()
        assert small_task_result.num_rows
        assert_same_rows(job(), small_task_result)
        return metrics["most_received"]

    return measure_max_task_rows


def test_balanced_market_rent_limits_task_size(spark, folder, largest_task):
    assert (
        largest_task(lambda: QUERIES["balanced_market_rent"](spark, folder))
        < MARKET_MONTHS / 2
    )


@pytest.mark.parametrize("hot_rows", [2 * MONTHS, len(RENTS)])
def test_zip_rent_convergence_limits_task_size(spark, folder, largest_task, hot_rows):
    with setting(spark, HOT_KEY_SETTING, hot_rows):
        max_task_rows = largest_task(
            lambda: QUERIES["zip_rent_convergence"](spark, folder)
        )
    assert max_task_rows < len(RENTS) / 5


def test_burden_change_attribution_limits_task_size(spark, folder, largest_task):
    max_task_rows = largest_task(
        lambda: QUERIES["burden_change_attribution"](spark, folder)
    )
    assert max_task_rows < MARKET_MONTHS / 2


def test_task_sizing_counts_monthly_rows_from_all_feeds(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    markets = [{"market_id": market} for market in range(30 * num_cores)]
    rents, incomes = (
        [row | market for row in rows if row["market_id"] == 1 for market in markets]
        for rows in (RENTS, INCOMES)
    )
    input_dir = write_input_tables(
        tmp_path, markets=markets, raw_rent=rents, raw_survey=incomes
    )
    # The date spine alone fills one task per core.
    rows_per_task = 30 * STORED_CALENDAR.months
    with (
        setting(spark, TASK_ROWS_SETTING, rows_per_task),
        task_totals(spark, tmp_path / "events") as metrics,
    ):
        small_task_result = QUERIES["burden_change_attribution"](
            spark, input_dir
        ).toArrow()
    assert metrics["most_received"] < 2 * rows_per_task
    assert small_task_result.num_rows == len(markets) * (MONTHS - 12)
    assert_same_rows(
        QUERIES["burden_change_attribution"](spark, input_dir), small_task_result
    )
