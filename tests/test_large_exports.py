"""Test that large JSON exports are gzipped and read back without a shuffle."""

import gzip

from marketpanel.marts.queries import export_marts_json
from marketpanel.operators.skew import TASK_ROWS_SETTING
from tests.support.events import task_totals
from tests.support.tables import setting, collect_sorted_tuples


def test_gzipped_export_matches_uncompressed_export(spark, awkward_dir, tmp_path):
    with setting(spark, TASK_ROWS_SETTING, 200):
        exported_df = export_marts_json(spark, awkward_dir, tmp_path)
    with (
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7),
        setting(spark, "spark.sql.files.maxPartitionBytes", 4096),
        task_totals(spark, tmp_path / "events") as metrics,
    ):
        rows = collect_sorted_tuples(exported_df)
    assert metrics["shuffled"] == 0
    assert rows == collect_sorted_tuples(export_marts_json(spark, awkward_dir))
    file_contents = (
        gzip.decompress(part.read_bytes()) for part in tmp_path.glob("*_json/*/part-*")
    )
    written_records = [
        line for content in file_contents for line in content.decode().splitlines()
    ]
    assert sorted(written_records) == sorted(record for *_, record in rows)
