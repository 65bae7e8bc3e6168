"""Tests for streaming jobs with late, duplicate and replayed batches."""

import random
import shutil
from dataclasses import replace

import pytest
from marketpanel.schemas import (
    API_PAYLOADS,
    CPI,
    DATE,
    MONTHLY_METRICS,
    RAW_CPI,
    RAW_RENT,
    RENT_UPDATES,
)
from marketpanel.sources.feeds import FEEDS
from marketpanel.storage.warehouse import Warehouse
from marketpanel.streaming import monitors
from tests.support.compare import run_named_sql
from tests.support.payloads import ERROR_PAGE, make_series_body
from tests.support.tables import (
    make_timestamp,
    month,
    read_rows,
    collect_sorted_tuples,
    write_rows,
)


class FailBeforeCheckpointCommit(Warehouse):
    """Warehouse that fails after writing a batch but before the stream commits its checkpoint."""

    def amend(self, table, rows, order=()):
        result = super().amend(table, rows, order)
        if table.name.endswith("null_keys"):
            return result
        raise RuntimeError("stopped on purpose")


def test_duplicate_updates_do_not_append_duplicate_alerts(spark, awkward_dir, tmp_path):
    warehouse = Warehouse(spark, awkward_dir, tmp_path)
    updates = read_rows(awkward_dir, RENT_UPDATES)
    for batch_id in range(2):
        write_rows(
            tmp_path / "in" / RENT_UPDATES.name / f"{batch_id}.parquet",
            RENT_UPDATES,
            updates,
        )
        monitors.follow_burden_alerts(warehouse, f"{tmp_path}/in")
    alerts_df = spark.read.parquet(f"{tmp_path}/{monitors.BURDEN_ALERTS.name}/*")
    assert (
        alerts_df.count() == run_named_sql(awkward_dir, "stream_burden_alerts").num_rows
    )


def test_disputed_rent_is_emitted_in_batch_that_detects_it(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, tmp_path)
    disputes_by_batch = []
    for batch_id, value in enumerate([100.0, 105.0, 105.5]):
        row = {
            "market_id": 1,
            "region_id": "r",
            DATE: month(0),
            "loaded_at": make_timestamp(),
            "value": value,
        }
        write_rows(
            tmp_path / "in" / RENT_UPDATES.name / f"{batch_id}.parquet",
            RENT_UPDATES,
            [row, row],
        )
        monitors.follow_disputed_rents(warehouse, f"{tmp_path}/in")
        disputes_by_batch.append(
            collect_sorted_tuples(
                warehouse.read(monitors.DISPUTED_RENTS), "versions", "max_value"
            )
        )
    assert disputes_by_batch == [[], [], [(3, 105.5)]]
