"""Test the physical plan properties that determine whether a query scales on a large cluster."""

import re
from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from marketpanel.catalog import discover_queries
from marketpanel.marts.access import derive_mart
from marketpanel.operators.skew import BROADCAST_SETTING, prepare_for_skew_join
from marketpanel.operators.upsert import keep_last, merge_batch
from marketpanel.schemas import MARTS, RAW_RENT, RENT_BURDEN, RENT_UPDATES, UPDATE_ORDER
from marketpanel.settings import STORED_CALENDAR
from marketpanel.sources.decoding import run_decoder
from marketpanel.sources.feeds import FEEDS
from marketpanel.sources.intake import read_landed_deliveries
from marketpanel.storage.warehouse import TableReader
from tests.support.tables import setting

QUERIES = discover_queries()
UNSCALABLE_PLAN_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython"
)

# Shuffles each query needs, even when no table is small enough to broadcast.
EXPECTED_SHUFFLES = {
    "failing_observations": 0,
    "publish_staging": 0,
    "dedupe_keep_last": 1,
    "fill_zip_rent_gaps": 1,
    "latest_observations": 1,
    "rent_distribution": 1,
    "rent_outliers": 1,
    "seasonally_adjusted_series": 1,
    "series_gaps": 1,
    "smoothed_rent_forecast": 1,
    "zip_rent_growth": 1,
    "zip_rent_premium": 1,
    "rent_as_known": 2,
    "burden_spells": 4,
    "employment_lead_months": 4,
}


@pytest.fixture
def plan(spark, capsys):
    """Yield a helper that captures physical plans, with auto-broadcast off to mimic large tables."""

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.maxMetadataStringLength", 1000),
    ):
        yield explain


@pytest.fixture
def tables(spark, awkward_dir):
    return TableReader(spark, awkward_dir)


def count_shuffles(plan_text):
    return len(re.findall(r"\bExchange ", plan_text))


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_queries_have_expected_shuffle_count(spark, awkward_dir, plan, name):
    plan_text = plan(QUERIES[name](spark, awkward_dir))
    assert count_shuffles(plan_text) == EXPECTED_SHUFFLES[name]
    assert not UNSCALABLE_PLAN_PATTERN.search(plan_text)


@pytest.mark.parametrize("mart", MARTS, ids=lambda mart: mart.name)
def test_marts_broadcast_only_national_cpi(tables, plan, mart):
    plan_text = plan(derive_mart(tables, mart, STORED_CALENDAR))
    assert plan_text.count("BroadcastExchange") == plan_text.count("raw_cpi.parquet")
    assert not UNSCALABLE_PLAN_PATTERN.search(plan_text)


def test_scan_uses_date_predicate_pushdown_and_column_pruning(tables, plan):
    plan_text = plan(derive_mart(tables, RENT_BURDEN, STORED_CALENDAR))
    (scan,) = (line for line in plan_text.splitlines() if "raw_rent.parquet" in line)
    assert (
        "ReadSchema: struct<market_id:bigint,observation_date:date,value:double>"
        in scan
    )
    assert "GreaterThanOrEqual(observation_date,2015-01-01)" in scan
    assert "raw_labor" not in plan_text


@pytest.mark.parametrize("name", FEEDS)
def test_payload_is_parsed_once_and_only_gzip_uses_python(tables, plan, name):
    feed = FEEDS[name]
    plan_text = plan(
        run_decoder(
            feed.decoder, read_landed_deliveries(tables, feed), list(feed.table.columns)
        )
    )
    assert plan_text.count("from_json(") == (name not in ("rent", "sales"))
    assert plan_text.count("MapInArrow") == (name == "sales")
    assert "EvalPython" not in plan_text


def test_keep_last_deduplicates_map_side_before_shuffle(tables, plan):
    plan_text = plan(keep_last(tables.read(RENT_UPDATES), RAW_RENT.keys, UPDATE_ORDER))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan_text)


def test_merge_broadcasts_only_batches_within_row_threshold(spark, tables, plan):
    stored_df = tables.read(RAW_RENT)
    with setting(spark, BROADCAST_SETTING, 10):
        small_plan, large_plan = (
            plan(merge_batch(stored_df, stored_df, RAW_RENT.keys, row_count))
            for row_count in (10, 11)
        )
    assert count_shuffles(small_plan) == 0
    assert "Broadcast" not in large_plan


def test_aqe_splits_hot_key_in_join_with_aggregate(spark, plan):
    join_key = when(col("id") < 40_000, 0).otherwise(col("id")).alias("key")
    skewed_df = spark.range(0, 50_000, numPartitions=8).select(join_key, "id")
    lookup_df = skewed_df.groupBy("key").count()
    with ExitStack() as stack:
        for name in (
            "skewJoin.skewedPartitionThresholdInBytes",
            "advisoryPartitionSizeInBytes",
        ):
            stack.enter_context(setting(spark, f"spark.sql.adaptive.{name}", "20k"))
        joined_df = skewed_df.join(prepare_for_skew_join(lookup_df), "key").agg(
            F.sum(col("id") * col("count"))
        )
        joined_df.collect()
        assert "skew=true" in plan(joined_df)


@pytest.mark.parametrize(
    "name", ["fill_zip_rent_gaps", "zip_rent_growth", "smoothed_rent_forecast"]
)
def test_zip_rent_queries_use_one_sort_and_no_hash_aggregate(
    spark, awkward_dir, plan, name
):
    plan_text = plan(QUERIES[name](spark, awkward_dir))
    assert re.findall(r"\b(?:Sort|HashAggregate)\b", plan_text) == ["Sort"]


@pytest.mark.parametrize("name", ["rent_distribution", "monthly_median"])
def test_zip_counts_avoid_grouping_by_zip(spark, awkward_dir, plan, name):
    plan_text = plan(QUERIES[name](spark, awkward_dir))
    grouping_keys = re.findall(r"Aggregate\(keys?=\[(.*?)\]", plan_text)
    assert {re.sub(r"#\w+", "", keys) for keys in grouping_keys} == {
        "market_id, observation_date"
    }
