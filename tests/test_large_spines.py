"""Test that aligning to a large date spine partitions by market and matches plain left joins."""

from pyspark.sql.functions import spark_partition_id

from marketpanel.operators.joins import align_to_spine
from marketpanel.operators.skew import TASK_ROWS_SETTING
from marketpanel.schemas import DATE
from marketpanel.settings import Calendar
from tests.support.compare import assert_same_rows
from tests.support.tables import make_dataframe, month, setting, collect_sorted_tuples


def test_large_spine_keeps_each_market_in_one_partition(spark):
    calendar = Calendar(month(11), month(0))
    markets_df = make_dataframe(
        spark, "market_id bigint", [(1,), (2,), (2,), (3,), (None,)]
    )
    join_keys = [
        (market, month(offset))
        for market in (1, 2, 9, None)
        for offset in range(-2, 14, 2)
    ]
    key_schema = f"market_id bigint, {DATE} date"
    metric_dfs = [
        make_dataframe(spark, f"{DATE} date, cpi double", [(month(1), 100.0)]),
        make_dataframe(
            spark,
            f"{key_schema}, rent double",
            [(*key, -1.0 * i) for i, key in enumerate(join_keys)],
        ),
        make_dataframe(
            spark,
            f"{key_schema}, filled boolean",
            [(*key, False) for key in join_keys[::3]],
        ),
    ]
    with setting(spark, TASK_ROWS_SETTING, 10):
        aligned_df = align_to_spine(markets_df, calendar, metric_dfs, rows=60)
    assert_same_rows(aligned_df, align_to_spine(markets_df, calendar, metric_dfs))
    assert (
        len(
            set(
                collect_sorted_tuples(
                    aligned_df.select("market_id", spark_partition_id())
                )
            )
        )
        == 4
    )
