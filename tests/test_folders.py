"""Tests for reading each feed from a landing directory. All file content is synthetic."""

import json
import os
from datetime import date

import pytest
from marketpanel.quality.checks import ContractViolation
from marketpanel.schemas import DATE, MARKET_CODES, MARKETS
from marketpanel.sources import folders
from marketpanel.sources.feeds import FEEDS
from tests.support import payloads
from tests.support.tables import month, collect_sorted_tuples


@pytest.fixture
def land(tmp_path):
    def write_files(files):
        for name, content in files.items():
            (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / name).write_bytes(
                content.encode() if isinstance(content, str) else content
            )
        return str(tmp_path)

    return write_files


def test_series_reader_takes_series_id_from_partition_directory(spark, land):
    body = payloads.make_series_body(
        ("2019-12-01", "99"), ("2020-01-01", "100.5"), ("2020-02-01", ".")
    )
    path = land(
        {
            "series_id=CPI A+/1.json": body,
            "series_id=B/1.json": body[:-1],
            "loose.json": body,
        }
    )
    decoded = folders.read_series_json(spark, path, start=month(0))
    assert collect_sorted_tuples(decoded.observations, "series_id", DATE, "value") == [
        ("CPI A+", month(0), 100.5)
    ]
    assert collect_sorted_tuples(
        decoded.receipts, "request_key", "observations", "stage"
    ) == [
        (None, 0, "decode"),
        ("B", 0, "decode"),
        ("CPI A+", 1, None),
    ]


def test_labor_reader_keeps_null_monthly_values_and_validates_status(spark, land):
    periods = [
        ("2020", "M01", "3.1"),
        ("2020", "M02", "-"),
        ("2020", "M13", "3"),
        ("2020", "Q01", "3"),
    ]
    valid_body = payloads.make_labor_body(("C103", *periods))
    refused_body = payloads.make_labor_body(status="REFUSED")
    decoded = folders.read_labor_json(
        spark, land({"a.json": valid_body, "b.json": refused_body}), month(6)
    )
    assert collect_sorted_tuples(decoded.observations, DATE, "unit", "value") == [
        (month(0), "unemployment_rate", 3.1),
        (month(1), "unemployment_rate", None),
    ]
    assert collect_sorted_tuples(decoded.receipts, "reason") == [
        (None,),
        ("the response has status REFUSED",),
    ]


def test_survey_reader_reports_empty_years_without_failing(spark, land):
    body = '[["B19013_001E", "B25064_001E", "X_M", "NAME"], ["60000", "-666666666", "2", "Alder"]]'
    path = land(
        {"survey_year=2020/a.json": body, "survey_year=2021/a.json": '[["NAME"]]'}
    )
    decoded = folders.read_survey_matrix(
        spark, path, ["B19013_001E", "B25064_001E", "X_M", "Y_E"]
    )
    assert collect_sorted_tuples(
        decoded.observations, "survey_year", "variable_name", "value", "unit"
    ) == [
        (2020, "X_M", 2.0, "percent"),
        (2020, "median_gross_rent", None, "USD"),
        (2020, "median_household_income", 60000.0, "USD"),
    ]
    receipts = collect_sorted_tuples(
        decoded.receipts, "request_key", "observations", "reason"
    )
    assert receipts == [("2020", 3, None), ("2021", 0, None)]


def test_rent_reader_handles_different_month_columns_per_file(spark, land):
    make_line = payloads.rent_line
    make_body = payloads.rent_body
    path = land(
        {
            "old.csv": make_body(
                "2019-12-31,2020-01-31", make_line("1", "01001", "990", "1000")
            ),
            "new.csv": make_body(
                "2020-02-29",
                make_line("1", "01001", "1010"),
                make_line("3", "99999", "720"),
            ),
        }
    )
    decoded = folders.read_wide_rent_csv(spark, path, {"01001"}, date(2020, 1, 31))
    assert collect_sorted_tuples(
        decoded.observations, "region_name", DATE, "value"
    ) == [
        ("01001", date(2020, 1, 31), 1000.0),
        ("01001", date(2020, 2, 29), 1010.0),
    ]
    with pytest.raises(ContractViolation, match="any of the listed ZIPs"):
        folders.read_wide_rent_csv(spark, path, {"1001"})


def test_sales_reader_validates_region_before_date_filter(spark, land):
    lines = [
        payloads.make_sales_line(
            "2020-01-01", "Alder, XA metro area", "7", "300000", "NA"
        ),
        payloads.make_sales_line(
            "2020-01-01", "Birch, XB metro area", "8", "100000", "1"
        ),
    ]
    path = land(
        {
            "a.tsv.gz": payloads.make_sales_content(
                "MEDIAN_SALE_PRICE\tinventory", *lines
            )
        }
    )
    decoded = folders.read_market_tsv(spark, path, "Alder, XA")
    assert collect_sorted_tuples(
        decoded.observations, "region_id", "metric_name", "value", "unit"
    ) == [
        ("7", "inventory", None, "count"),
        ("7", "median_sale_price", 300000.0, "USD"),
    ]
    assert folders.read_market_tsv(
        spark, path, "Alder", start=month(1)
    ).observations.isEmpty()
    with pytest.raises(ContractViolation, match="no sales region contains 'alder'"):
        folders.read_market_tsv(spark, path, "alder")


@pytest.mark.parametrize("feed", FEEDS)
def test_empty_file_is_rejected_at_decode_stage(spark, land, feed):
    path = land(
        {"request_key=a b%25/landed_id=4;x": b"", "landed_id=5;x": payloads.ERROR_PAGE}
    )
    receipts_df = folders.read_folder(spark, path, FEEDS[feed]).receipts
    expected = [(4, "a b%", "decode"), (5, None, "decode")]
    assert (
        collect_sorted_tuples(receipts_df, "landed_id", "request_key", "stage")
        == expected
    )
