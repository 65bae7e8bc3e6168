"""Test that duplicate rows get unique hashes and are otherwise unchanged."""

import pytest

from marketpanel.llm.repeats import MAX_BATCH_COPIES, rehash_duplicates
from tests.support.events import task_totals


@pytest.mark.parametrize("copies", [2, MAX_BATCH_COPIES, 30 * MAX_BATCH_COPIES + 1])
def test_duplicates_get_unique_hashes_without_task_skew(spark, tmp_path, copies):
    df = spark.range(copies + 100).selectExpr(
        "string(least(id, 100)) AS text", "xxhash64(text) AS hash", "3 AS volume"
    )
    rehashed_df = rehash_duplicates(df, df.where("text = '100'").distinct())
    with task_totals(spark, tmp_path / "events") as metrics:
        actual = (
            rehashed_df.repartition("hash")
            .selectExpr("*", "hash = xxhash64(text) AS old")
            .toPandas()
        )
    assert len(actual) == actual["hash"].nunique() == copies + 100
    assert sorted(map(int, actual["text"][actual["old"]])) == list(range(100))
    assert metrics["most_sent"] <= 10 * MAX_BATCH_COPIES
