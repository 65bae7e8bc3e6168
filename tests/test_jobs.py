"""Tests for warehouse jobs: stages, reruns, failures, additional feeds and the CLI."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from marketpanel import cli, schemas
from marketpanel.catalog import discover_queries
from marketpanel.quality import queries as quality
from marketpanel.quality.checks import ContractViolation, check_contract
from marketpanel.quality.loads import HELD_UPDATES, split_by_verdict
from marketpanel.schemas import DATE, RAW_CPI, RAW_PERMITS, RENT_UPDATES, Table
from marketpanel.settings import Calendar
from marketpanel.sources.decoding import to_observations
from marketpanel.sources.feeds import FEEDS, register
from marketpanel.storage.warehouse import Warehouse, scan_table
from tests.support.payloads import response, make_series_body
from tests.support.tables import (
    make_dataframe,
    month,
    read_rows,
    collect_sorted_tuples,
    write_input_tables,
    write_rows,
)

CALENDAR = Calendar(as_of=month(1), start=month(0))
SERIES_FEEDS = {name: FEEDS[name] for name in ("cpi", "permits")}
RATES = Table("raw_rates", RAW_CPI.columns, RAW_CPI.keys)


@pytest.fixture
def warehouse(spark, tmp_path):
    body = make_series_body(("2020-01-01", "100"), ("2020-02-01", "101"))
    warehouse_dir = write_input_tables(
        tmp_path,
        markets=[{"market_id": 1, "market_name": "Alder"}],
        market_codes=[{"market_id": 1, "feed": "permits", "code": "P1"}],
        api_payloads=[
            response(1, "cpi", "CPI", body),
            response(2, "permits", "P1", body),
            response(3, "rates", "MORTGAGE", "6.5"),
        ],
    )
    return Warehouse(spark, warehouse_dir, warehouse_dir)


def decode_rate(deliveries_df):
    rates_df = deliveries_df.withColumns(
        {"series_id": col("request_key"), DATE: lit(month(0)), "position": lit(0)}
    )
    parsed_df = rates_df.withColumn("value", col("body").cast("double"))
    return to_observations(parsed_df, "percent", adjusted=False, wanted=lit(True))


def fail(*_):
    raise OSError("made to fail")


def test_contract_violation_lists_all_invalid_columns(spark):
    df = make_dataframe(spark, "a int, b int, c int", [(1, None, 1), (1, 1, None)])
    check_contract(df, ["a", "b"], ["a"])
    with pytest.raises(ContractViolation, match="missing required columns: d, e"):
        check_contract(df, ["a", "e"], ["d"])
    with pytest.raises(ContractViolation, match="nulls in non-null columns: b, c"):
        check_contract(df, [], ["a", "b", "c"])


def test_rows_from_failed_loads_are_quarantined(spark, awkward_dir, tmp_path):
    validation_df = quality.validate_loads(spark, awkward_dir, tmp_path)
    accepted_by_load = dict(collect_sorted_tuples(validation_df, "load_id", "accepted"))
    accepted_df, _ = split_by_verdict(
        scan_table(spark, awkward_dir, RENT_UPDATES), validation_df
    )
    updates = read_rows(awkward_dir, RENT_UPDATES)
    for df, is_accepted in (
        (accepted_df, True),
        (scan_table(spark, tmp_path, HELD_UPDATES), False),
    ):
        expected = sorted(
            (row["update_id"],)
            for row in updates
            if accepted_by_load[row["load_id"]] is is_accepted
        )
        assert expected and collect_sorted_tuples(df, "update_id") == expected


def test_loads_missing_required_columns_are_rejected(spark, tmp_path):
    columns = {
        name: dtype
        for name, dtype in RENT_UPDATES.columns.items()
        if "region" not in name
    }
    write_rows(
        tmp_path / "rent_updates.parquet", replace(RENT_UPDATES, columns=columns), []
    )
    with pytest.raises(ContractViolation, match="region_id, region_name"):
        quality.validate_loads(spark, tmp_path)


def test_cli_updates_and_validates_warehouse_in_place(spark, warehouse, tmp_path):
    warehouse_dir = str(tmp_path)
    output_dir = str(tmp_path / "saved")
    assert (
        cli.main(["refresh", warehouse_dir, "--feed", "cpi", "--as-of", "2020-02"]) == 0
    )
    assert (
        cli.main(["query", warehouse_dir, "market_summary", "--save-to", output_dir])
        == 0
    )
    summary = collect_sorted_tuples(
        spark.read.parquet(output_dir), "metrics_as_of", schemas.CPI
    )
    assert summary == [(date(2020, 2, 1), 101.0)]

    warehouse.replace(RAW_CPI, warehouse.read(RAW_CPI).withColumn("value", lit(None)))
    assert cli.main(["transform", warehouse_dir, "test"]) == 1
    assert cli.main(["freshness", warehouse_dir]) == 1


def test_cli_passes_date_options_to_decoders_and_reports(spark, tmp_path):
    def query_chart_values(name, *options):
        cli.main(
            [
                "query",
                warehouse_dir,
                "rent_vs_cpi",
                "--save-to",
                f"{warehouse_dir}/{name}",
                *options,
            ]
        )
        return collect_sorted_tuples(
            spark.read.parquet(f"{warehouse_dir}/{name}"), "value"
        )

    body = make_series_body(
        ("2009-12-01", "1"), ("2010-01-01", "100"), ("2025-05-01", "150")
    )
    payloads = [response(1, "cpi", "CPI", body)]
    warehouse_dir = write_input_tables(
        tmp_path, markets=[{"market_id": 1}], api_payloads=payloads
    )
    cli.main(
        [
            "refresh",
            warehouse_dir,
            "--feed",
            "cpi",
            "--start",
            "2010-01",
            "--as-of",
            "2025-05",
        ]
    )
    assert query_chart_values("all") == [(100.0,), (150.0,)]
    assert query_chart_values("some", "--years", "2020", "2025") == [(100.0,)]
    with pytest.raises(SystemExit):
        cli.main(["query", warehouse_dir, "market_summary", "--years", "2020", "2025"])


def test_cli_list_describes_every_query(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) > 80 and all(line.endswith(".") for line in lines)


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_queries() if f"- `{name}`: " not in readme] == []
