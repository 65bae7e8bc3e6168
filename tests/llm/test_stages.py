"""Test that checkpointed stages resume after a failure and rerun when the corpus changes."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col

from marketpanel.llm.stages import run_stages, compute_stage_volumes
from tests.llm.samples import to_documents_table, sort_rows


def write_documents(data_dir, name, rows):
    (data_dir / "documents.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_documents_table(rows), data_dir / "documents.parquet" / f"{name}.parquet"
    )


def test_failed_run_resumes_and_new_input_invalidates_checkpoints(spark, tmp_path):
    input_dir, calls = tmp_path / "data", []

    def make_stage(name, condition):
        def apply_filter(spark, docs, data_dir):
            calls.append(name)
            return docs.filter(condition)

        return name, apply_filter

    def run_pipeline(last_condition):
        calls.clear()
        stages = [
            make_stage("written", "text IS NOT NULL"),
            make_stage("odd", last_condition),
        ]
        return run_stages(spark, stages, str(input_dir), str(tmp_path / "output"))

    write_documents(
        input_dir,
        "first",
        [(1, "é", None, "web"), (2, "two", None, "web"), (3, None, None, None)],
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        run_pipeline(assert_true(col("doc_id") < 2, "stopped on purpose").isNull())

    assert sort_rows(compute_stage_volumes(run_pipeline("doc_id % 2 = 1"))) == [
        (0, "documents", "web", 2, 5),
        (0, "documents", None, 1, 0),
        (1, "written", "web", 2, 5),
        (2, "odd", "web", 1, 2),
    ]
    assert calls == ["odd"]
    assert run_pipeline("doc_id % 2 = 1")["odd"].count() == 1 and calls == []

    write_documents(input_dir, "second", [(5, "five")])
    assert sort_rows(run_pipeline("doc_id % 2 = 1")["odd"].select("doc_id")) == [
        (1,),
        (5,),
    ]
    assert calls == ["written", "odd"]


def test_empty_corpus_preserves_columns(spark, tmp_path):
    write_documents(tmp_path, "none", [])
    results = run_stages(
        spark, [("all", lambda _, docs, __: docs)], str(tmp_path), str(tmp_path)
    )
    assert (
        results["all"].isEmpty()
        and results["all"].columns == results["documents"].columns
    )
