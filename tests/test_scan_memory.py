"""Scan tasks buffer no rows in memory, even when rents are shuffled to hundreds of tasks."""

import pytest

from marketpanel.catalog import discover_queries
from marketpanel.operators.skew import (
    BROADCAST_SETTING,
    MAX_TASK_ROWS_FACTOR,
    TASK_ROWS_SETTING,
    partition_by_rows,
)
from marketpanel.schemas import DATE
from marketpanel.vocabulary import SURVEY_INCOME
from tests.support.compare import assert_same_rows
from tests.support.events import task_totals
from tests.support.tables import month, setting, write_input_tables

QUERIES = discover_queries()
PER_SERIES_QUERIES = [
    "fill_zip_rent_gaps",
    "zip_rent_growth",
    "zip_rent_convergence",
    "smoothed_rent_forecast",
]
PER_MARKET_QUERIES = [
    "balanced_market_rent",
    "burden_change_attribution",
]
RENTS = [
    {
        "market_id": 1,
        "region_id": f"r{region}",
        DATE: month(offset),
        "value": 9.0 + region + offset,
    }
    for region in range(100)
    for offset in range(24)
]


@pytest.mark.parametrize("name", PER_SERIES_QUERIES)
def test_per_series_queries_do_not_buffer_scanned_rows(spark, tmp_path, name):
    input_dir = write_input_tables(tmp_path, raw_rent=RENTS)
    with (
        setting(spark, TASK_ROWS_SETTING, 10),
        task_totals(spark, tmp_path / "events") as metrics,
    ):
        partitioned_result = QUERIES[name](spark, input_dir).toArrow()
    assert metrics["most_sent"] == len(RENTS)
    assert metrics["scan_memory"] == 0
    assert_same_rows(QUERIES[name](spark, input_dir), partitioned_result)


@pytest.mark.parametrize("name", PER_MARKET_QUERIES)
def test_per_market_queries_do_not_buffer_scanned_rows(spark, tmp_path, name):
    incomes = [
        {
            "market_id": 1,
            "variable_name": SURVEY_INCOME,
            DATE: month(offset),
            "value": 5000.0,
        }
        for offset in (0, 12)
    ]
    # With a single market, the per-state aggregation would not reduce the row count and would be
    # misclassified as a plain scan. These two IDs have the same hash, so they land in the same
    # task and file regardless of the partition count.
    markets = [{"market_id": 1}, {"market_id": 8_280_181_128}]
    input_dir = write_input_tables(
        tmp_path, markets=markets, raw_rent=RENTS, raw_survey=incomes
    )
    # Disable broadcasts: a broadcast table counts toward the memory of the scan tasks that read it.
    with (
        setting(spark, TASK_ROWS_SETTING, 10),
        setting(spark, BROADCAST_SETTING, 0),
        task_totals(spark, tmp_path / "events") as metrics,
    ):
        partitioned_result = QUERIES[name](spark, input_dir).toArrow()
    assert partitioned_result.num_rows
    assert metrics["scan_memory"] == 0
    assert_same_rows(QUERIES[name](spark, input_dir), partitioned_result)


@pytest.mark.parametrize("rows", [1_000, 5_000, 10_000, 100_000])
def test_rows_per_partition_stay_bounded_as_input_grows(spark, rows):
    with setting(spark, TASK_ROWS_SETTING, 10):
        num_partitions = partition_by_rows(
            spark.range(2), ["id"], rows
        ).rdd.getNumPartitions()
    assert rows / num_partitions <= 10 * MAX_TASK_ROWS_FACTOR
