"""Test that loads minimize task count and shuffle volume."""

import pytest

from marketpanel.operators.skew import BROADCAST_SETTING, TASK_ROWS_SETTING
from marketpanel.plans import queries
from marketpanel.schemas import DATE, RAW_CPI, RAW_RENT, RENT_UPDATES, UPDATE_ORDER
from marketpanel.sources.feeds import FEEDS
from marketpanel.storage.warehouse import Warehouse
from tests.support.events import task_totals
from tests.support.payloads import make_series_body
from tests.support.tables import (
    make_timestamp,
    month,
    setting,
    collect_sorted_tuples,
    write_input_tables,
)

ZIPS = [f"{i:07d}" for i in range(400)]
STORED_ROWS = [
    {"market_id": 1, "region_id": zip_code, DATE: month(offset), "value": 900.0}
    for zip_code in ZIPS
    for offset in range(20)
]
# The batch updates the second half of the stored months and inserts as many new months.
BATCH_MONTHS = [month(offset) for offset in range(10, 30)]
BATCH_ROWS = [
    {
        "market_id": 1,
        "region_id": zip_code,
        DATE: month_start,
        "value": 950.0,
        "loaded_at": make_timestamp(),
    }
    for zip_code in ZIPS
    for month_start in BATCH_MONTHS
]
EXPECTED_VALUE_COUNTS = [(900.0, len(STORED_ROWS) // 2), (950.0, len(BATCH_ROWS))]


@pytest.fixture
def warehouse(spark, tmp_path):
    """Yield a warehouse with rents and a batch above the size thresholds, as CSV and as updates."""
    header = ",".join(["RegionID", "RegionName", *map(str, BATCH_MONTHS)])
    lines = (f"{zip_code},{zip_code}" + ",950" * len(BATCH_MONTHS) for zip_code in ZIPS)
    body = "\n".join([header, *lines])
    warehouse_dir = write_input_tables(
        tmp_path,
        markets=[{"market_id": 1, "market_name": "Alder"}],
        market_codes=[
            {"market_id": 1, "feed": "rent", "code": zip_code} for zip_code in ZIPS
        ],
        raw_rent=STORED_ROWS,
        rent_files=[
            {
                "file_id": 1,
                "file_name": "a.csv",
                "landed_at": make_timestamp(),
                "body": body,
            }
        ],
        rent_updates=[row | {"update_id": i} for i, row in enumerate(BATCH_ROWS)],
    )
    with setting(spark, BROADCAST_SETTING, 1000), setting(
        spark, TASK_ROWS_SETTING, 1000
    ):
        yield Warehouse(spark, warehouse_dir, warehouse_dir)


def test_compaction_shuffles_large_streamed_updates_once(spark, warehouse, tmp_path):
    updates_df = warehouse.read(RENT_UPDATES)
    stale_df = updates_df.withColumns(
        {"update_id": -1 - updates_df.update_id, "value": -updates_df.value}
    )
    for changes_df in (updates_df, stale_df):
        warehouse.amend(RAW_RENT, changes_df, UPDATE_ORDER)
    with task_totals(spark, tmp_path / "events") as metrics:
        warehouse.compact(RAW_RENT)
    assert metrics["shuffled"] < len(STORED_ROWS) + 2.5 * len(BATCH_ROWS)
    assert (
        collect_sorted_tuples(warehouse.read(RAW_RENT).groupBy("value").count())
        == EXPECTED_VALUE_COUNTS
    )
