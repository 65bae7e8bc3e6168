"""Test that each market's months are ranked in one task unless the market exceeds the row limit."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, spark_partition_id

from marketpanel.operators.ranks import aggregate_ranked, median
from marketpanel.operators.skew import (
    BROADCAST_SETTING,
    HOT_KEY_SETTING,
    TASK_ROWS_SETTING,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import make_dataframe, setting, collect_sorted_tuples

KEYS = ["market", "month"]
ZIP_COUNTS = {None: 30, 1: 30, 2: 2, 3: 3}


@pytest.fixture
def rents(spark):
    rows = [
        (market, month, float(zip_index * zip_index))
        for market, zip_count in ZIP_COUNTS.items()
        for month in (None, *range(11))
        for zip_index in range(zip_count)
    ]
    with setting(spark, TASK_ROWS_SETTING, 200):
        yield make_dataframe(spark, "market int, month int, rent double", rows)


def test_only_large_markets_span_multiple_partitions(rents):
    medians_df = aggregate_ranked(rents, KEYS, "rent", [median("rent")], [])
    partition_ids_df = medians_df.select("market", spark_partition_id().alias("task"))
    spans_partitions_df = partition_ids_df.groupBy("market").agg(
        F.min("task") < F.max("task")
    )
    assert collect_sorted_tuples(spans_partitions_df) == [
        (None, True),
        (1, True),
        (2, False),
        (3, False),
    ]


@pytest.mark.parametrize(
    "broadcast_rows, hot_rows", [(1, 1000), (100, 1000), (100, 10)]
)
def test_medians_are_exact_regardless_of_partitioning(
    spark, rents, broadcast_rows, hot_rows
):
    with (
        setting(spark, BROADCAST_SETTING, broadcast_rows),
        setting(spark, HOT_KEY_SETTING, hot_rows),
    ):
        ranked_aggs = [median("rent").alias("middle")]
        actual_df = aggregate_ranked(
            rents, KEYS, "rent", ranked_aggs, [], distinct={"rents": "rent"}
        )
    expected_aggs = (
        count_distinct("rent").alias("rents"),
        F.median("rent").alias("middle"),
    )
    assert_same_rows(actual_df, rents.groupBy(*KEYS).agg(*expected_aggs))
