"""Test that rent files are parsed without a shuffle unless their text is skewed across tasks."""

import pytest
from pyspark.sql.functions import col, concat, lit, repeat, when

from marketpanel.sources.deliveries import as_deliveries
from marketpanel.sources.feeds import FEEDS
from tests.support.events import task_totals
from tests.support.tables import make_timestamp

LINE_COUNT = 50


@pytest.mark.parametrize("first_file_lines", [LINE_COUNT, 200 * LINE_COUNT])
def test_shuffles_only_when_file_sizes_are_skewed(spark, tmp_path, first_file_lines):
    parallelism = spark.sparkContext.defaultParallelism
    # Generate one synthetic rent file per partition.
    line_count = when(col("id") == 0, first_file_lines).otherwise(LINE_COUNT)
    lines = repeat(lit("r1,A,950\n"), line_count)
    files_df = spark.range(parallelism, numPartitions=parallelism).select(
        col("id").alias("file_id"),
        lit("a.csv").alias("file_name"),
        lit(make_timestamp()).alias("landed_at"),
        concat(lit("RegionID,RegionName,2020-01-31\n"), lines).alias("body"),
    )
    with task_totals(spark, tmp_path / "events") as totals:
        records_df = FEEDS["rent"].decode(as_deliveries(files_df, "rent"))
    expected_count = first_file_lines + (parallelism - 1) * LINE_COUNT
    assert records_df.filter("wanted AND value = 950").count() == expected_count
    assert (totals["shuffled"] >= expected_count) == (
        first_file_lines > LINE_COUNT and parallelism > 1
    )
