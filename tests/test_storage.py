"""Tests for upserts, amendments, failed writes, the shared scratch folder and JSON export."""

import json
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from marketpanel.operators.skew import BROADCAST_SETTING
from marketpanel.quality.checks import ContractViolation
from marketpanel.schemas import DATE, Table
from marketpanel.storage import files
from marketpanel.storage import warehouse as warehouse_module
from marketpanel.storage.json_export import export_json, to_json_records
from marketpanel.storage.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    shared_folder,
)
from marketpanel.storage.warehouse import Warehouse, scan_table
from tests.support.tables import (
    make_dataframe,
    month,
    setting,
    collect_sorted_tuples,
    write_rows,
)

PAIRS = Table("pairs", {"name": "string", "amount": "int"}, ("name",))
SCORES = Table(
    "scores", {"market_id": "bigint", DATE: "date", "x": "double"}, ("market_id", DATE)
)


@pytest.fixture
def warehouse(spark, tmp_path):
    rows = [{"name": "a", "amount": 1}, {"name": "b", "amount": 2}]
    write_rows(tmp_path / "pairs.parquet", PAIRS, rows)
    return Warehouse(spark, tmp_path, tmp_path)


@pytest.fixture(params=[0, 1000], ids=["shuffled", "broadcast"])
def either_merge(spark, request):
    with setting(spark, BROADCAST_SETTING, request.param):
        yield


def make_batch(spark, *rows):
    return make_dataframe(spark, "name string, amount int, turn int", rows)


def test_failed_write_preserves_previous_table_version(spark, warehouse, tmp_path):
    failing_df = spark.range(4).selectExpr(
        "string(id) AS name", "int(assert_true(id < 3)) AS amount"
    )
    with pytest.raises(Exception, match="is not true"):
        warehouse.replace(PAIRS, failing_df)
    # Simulate a crashed application, which leaves data files without a success marker.
    write_rows(
        tmp_path / "pairs/00000007-whole/part-0.parquet", PAIRS, [{"name": "half"}]
    )
    assert collect_sorted_tuples(warehouse.read(PAIRS)) == [("a", 1), ("b", 2)]

    warehouse.replace(PAIRS, make_batch(spark, ("z", 9, 0)))
    assert collect_sorted_tuples(scan_table(spark, tmp_path, PAIRS)) == [("z", 9)]
    assert f"{tmp_path}/pairs/00000007-whole" in warehouse.superseded(PAIRS)
    assert (tmp_path / "pairs.parquet").exists()


@pytest.mark.parametrize("pending", [1, 2, 16])
def test_amend_result_is_independent_of_compaction_threshold(
    spark, warehouse, monkeypatch, pending, either_merge
):
    monkeypatch.setattr(warehouse_module, "MAX_PENDING_CHANGES", pending)
    first_batch = [("b", None, 5), ("c", 30, 1)]
    second_batch = [("b", 20, 4), ("c", 31, 2)]
    for rows in (first_batch, second_batch, second_batch):
        warehouse.amend(PAIRS, make_batch(spark, *rows), ["turn"])
    assert collect_sorted_tuples(warehouse.read(PAIRS)) == [
        ("a", 1),
        ("b", None),
        ("c", 31),
    ]


def test_amend_requires_numeric_or_temporal_ordering_columns(spark, warehouse):
    with pytest.raises(TypeError, match="name, which is a string"):
        warehouse.amend(PAIRS, make_batch(spark), ["name"])


def test_reading_missing_table_raises_unless_missing_ok(warehouse):
    with pytest.raises(FileNotFoundError, match="no table scores"):
        warehouse.read(SCORES)
    empty_df = warehouse.read(SCORES, missing_ok=True)
    assert dict(empty_df.dtypes) == SCORES.columns and empty_df.isEmpty()


def test_materialize_writes_to_configured_shared_folder(spark):
    shared_uri = Path(spark.conf.get(SHARED_FOLDER_SETTING)).as_uri()
    materialized_df = materialize(spark.range(3))
    assert materialized_df.inputFiles() and all(
        path.startswith(shared_uri) for path in materialized_df.inputFiles()
    )


def test_shared_folder_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_create_temp_folder_rejects_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.create_temp_folder(spark, str(tmp_path))


def test_json_export_includes_null_fields(spark, tmp_path):
    mart_df = make_dataframe(spark, SCORES.ddl.upper(), [(1, month(0), None)])
    ((record,),) = collect_sorted_tuples(
        export_json(mart_df, SCORES, f"{tmp_path}/out")
    )
    assert json.loads(record) == {"market_id": 1, DATE: "2020-01-01", "x": None}


@pytest.mark.parametrize(
    "row", [(1, None, 1.0), (1, month(0), float("nan")), (1, month(0), -1e999)]
)
def test_json_export_fails_on_invalid_records(spark, row):
    with pytest.raises(Exception, match="invalid scores record"):
        to_json_records(make_dataframe(spark, SCORES.ddl, [row]), SCORES).collect()


def test_json_export_rejects_schema_mismatch(spark):
    mart_df = make_dataframe(spark, SCORES.ddl, [])
    with pytest.raises(ContractViolation, match="missing required columns: x"):
        to_json_records(mart_df.drop("x"), SCORES)
    with pytest.raises(ContractViolation, match="another type: x"):
        to_json_records(mart_df.withColumn("x", lit("1")), SCORES)
