"""Query tests on small inputs with hand-calculated expected results."""

import math
from datetime import date

import pytest

from marketpanel.catalog import discover_queries
from marketpanel.schemas import AFFORDABILITY_INDEX, DATE, RENT_BURDEN
from marketpanel.settings import Calendar
from marketpanel.vocabulary import SURVEY_INCOME
from tests.support.payloads import ERROR_PAGE, response, make_series_body
from tests.support.tables import (
    make_timestamp,
    month,
    collect_sorted_tuples,
    write_input_tables,
    write_rows,
)

QUERIES = discover_queries()


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, options=None, markets=(1,), **tables):
        input_dir = write_input_tables(
            tmp_path, markets=[{"market_id": m} for m in markets], **tables
        )
        return collect_sorted_tuples(QUERIES[name](spark, input_dir, **(options or {})))

    return run_query


def rent(zip_code, month_offset, value, market_id=1):
    series_fields = {
        "market_id": market_id,
        "region_id": zip_code,
        "region_name": zip_code,
    }
    return {**series_fields, DATE: month(month_offset), "value": value}


def income(year, value, market_id=1):
    estimate = {"variable_name": SURVEY_INCOME, "survey_year": year, "value": value}
    return {"market_id": market_id, DATE: date(year, 1, 1), **estimate}


def code(market_id, zip_code):
    return {"market_id": market_id, "feed": "rent", "code": zip_code}


def test_coverage_counts_distinct_zips_with_non_null_rent(run):
    rents = [
        rent("a", 0, 1.0),
        rent("b", 0, 1.0),
        rent("b", 1, None),
        rent("c", 1, 1.0),
    ]
    rents += [rent("d", 0, 1.0), rent("a", 0, 2.0) | {"region_id": "a again"}]
    expected = [(1, month(0), 3, 4, 75.0), (1, month(1), 1, 4, 25.0)]
    assert run("distinct_coverage", raw_rent=rents) == expected


def test_readiness_reports_first_failed_check_per_market(run):
    rents = [
        rent("a", n, 1000.0 + n * (m == 5), m) for m in (2, 3, 4, 5) for n in range(24)
    ]
    incomes = [
        income(2018, 6e4, 3),
        *(income(y, 6e4, m) for y in (2020, 2021) for m in (4, 5)),
    ]
    cpi = [{"series_id": "CPI", DATE: month(n), "value": 250.0} for n in range(24)]
    tables = {"raw_rent": rents, "raw_survey": incomes, "raw_cpi": cpi}
    assert run("index_readiness", markets=range(1, 6), **tables) == [
        (1, 0, 0, 0, "no_rent"),
        (2, 24, 0, 0, "no_income"),
        (3, 24, 12, 0, "no_burden"),
        (4, 24, 24, 24, "constant_burden"),
        (5, 24, 24, 24, "constant_cpi"),
    ]


def test_rent_outliers_are_classified_and_corrected(run):
    outliers = {"high": 10_500.0, "low": 95.0, "odd": 3000.0, "zero": 0.0}
    rents = [
        rent(name, n, outliers[name] if n == 3 else 1000.0)
        for name in outliers
        for n in range(7)
    ]
    assert [row[1:] for row in run("rent_corrections", raw_rent=rents)] == [
        ("high", month(3), 10_500.0, 1000.0, "ten_times_too_high", 1050.0),
        ("low", month(3), 95.0, 1000.0, "ten_times_too_low", 950.0),
        ("odd", month(3), 3000.0, 1000.0, "unexplained", 3000.0),
        ("zero", month(3), 0.0, 1000.0, "not_a_rent", None),
    ]


def test_crosswalk_suggests_fixes_for_missing_leading_zeros_and_extra_whitespace(run):
    rents = [rent("0012", 0, 1.0), rent("0012", 1, 1.0), rent("345", 0, 1.0)]
    codes = [code(1, zip_code) for zip_code in ("12", "345", "345 ", "999")]
    assert run("crosswalk_suggestions", raw_rent=rents, market_codes=codes) == [
        (1, "rent", "12", "0012", 2, False),
        (1, "rent", "345 ", "345", 1, True),
    ]


def test_component_contributions_sum_to_index_change(run, tmp_path):
    measures = {
        0: (20.0, 2.0, 1.0, 4.0),
        6: (40.0, 6.0, 3.0, 2.0),
        12: (30.0, 3.0, 5.0, 0.0),
    }
    rows = (
        dict(zip(AFFORDABILITY_INDEX.columns, (1, month(n), *m)))
        for n, m in measures.items()
    )
    write_rows(tmp_path / "affordability_index.parquet", AFFORDABILITY_INDEX, rows)
    # Burden moves by 50% of its range, CPI by 25%, and income and supply by 100% each.
    # Higher income improves affordability, so its contribution is negative.
    contributions = (50 * 0.5, 25 * 0.25, -100 * 0.15, 100 * 0.1)
    assert run("index_change_attribution") == [(1, month(12), 26.25, *contributions)]


def test_burden_change_decomposes_into_rent_mix_and_income_effects(run):
    rents = [rent("a", n, 1000.0) for n in range(12)]
    rents += [rent("a", 12, 1100.0), rent("b", 12, 3300.0)]
    incomes = [income(2020, 40_000.0), income(2021, 50_000.0)]
    ((_, change_date, *log_changes),) = run(
        "burden_change_attribution", raw_rent=rents, raw_survey=incomes
    )
    assert change_date == month(12)
    assert log_changes == pytest.approx(
        [100 * math.log(ratio) for ratio in (1.76, 1.1, 2, 0.8)]
    )


def test_convergence_returns_every_market_with_its_year_range(run):
    rents = [rent("a", 0, 1000.0), rent("b", 0, 4000.0), rent("a", 36, 2000.0)]
    rents += [rent("b", 36, 4000.0), rent("a", -60, 500.0)]
    rents += [rent("c", 0, 800.0, 2), rent("c", 12, 800.0, 2), rent("d", 0, 700.0, 3)]
    half_ln2_pct = 50 * math.log(2)
    assert run("zip_rent_convergence", raw_rent=rents) == [
        pytest.approx(
            (1, 2020, 2023, 2, half_ln2_pct, -0.5, 2 * half_ln2_pct, half_ln2_pct)
        ),
        (2, 2020, 2021, 1, 0.0, None, 0.0, 0.0),
        (3, 2020, 2020, 1, 0.0, None, 0.0, 0.0),
    ]


def test_zip_shared_by_linked_markets_is_deduplicated(run):
    rents = [rent("a", 0, 1000.0), rent("b", 0, 3000.0), rent("b", 0, 3000.0, 2)]
    rents += [rent("c", 0, 1200.0, 2), rent("d", 0, 500.0, 3)]
    tables = {
        "raw_rent": rents,
        "market_codes": [code(1, "b"), code(2, "b"), code(3, "d")],
    }
    assert run("linked_region_rent", markets=(1, 2, 3), **tables) == [
        (1, month(0), 3, 1, 1200.0),
        (3, month(0), 1, 0, 500.0),
    ]


def test_mortgage_payment_uses_latest_valid_rate_for_loan_term(run):
    price = {"market_id": 1, "metric_name": "median_sale_price", "value": 200_000.0}
    quotes = [(date(2020, 1, 2), 15, 6.0), (month(1), 30, 9.0), (month(2), 15, 0.0)]
    rows = run(
        "buy_vs_rent",
        {"loan_share": 0.5, "term_years": 15},
        raw_sales=[price | {DATE: month(n)} for n in range(4)],
        raw_rent=[rent("a", 0, 1000.0), rent("a", 2, 1000.0)],
        raw_survey=[income(2020, 60_000.0)],
        mortgage_rates=[
            dict(zip((DATE, "term_years", "rate_pct"), quote)) for quote in quotes
        ],
    )
    # A 15-year loan of 100,000 at 6% has a monthly payment of 843.857.
    assert [row[4:] for row in rows] == [
        (None,) * 6,
        pytest.approx((6.0, 843.857, 0.843857, True, 237_007.03, 16.87714), rel=1e-6),
    ]


def test_refetch_queue_clears_failure_only_after_same_request_succeeds(run):
    payloads = [
        response(1, "cpi", "mended", ERROR_PAGE, days=1),
        response(2, "cpi", "mended", make_series_body(), days=1),
        response(3, "cpi", "open", ERROR_PAGE, days=0),
        response(4, "cpi", "open", make_series_body(), days=1),
        response(5, "cpi", "open", None, days=3),
        response(6, "cpi", "open", ERROR_PAGE, days=2),
        response(7, "survey", "2020", ERROR_PAGE, days=1),
        response(8, "survey", "2020", "[]", days=2),
        response(9, "survey", "2020", ERROR_PAGE, days=0),
        response(10, "survey", "2020", "[]", days=5),
    ]
    county_requests = [(7, "01"), (7, "02"), (7, "02"), (8, "01"), (5, "09")]
    request_log = [
        {"payload_id": payload_id, "county_code": county}
        for payload_id, county in county_requests
    ]
    assert run("refetch_queue", api_payloads=payloads, survey_requests=request_log) == [
        ("cpi", "open", "", 5, "fetch", 2, make_timestamp(2), make_timestamp(3)),
        ("survey", "2020", "", 9, "decode", 1, make_timestamp(0), make_timestamp(0)),
        ("survey", "2020", "02", 7, "decode", 1, make_timestamp(1), make_timestamp(1)),
    ]


def test_only_marts_are_truncated_to_300_months_with_warning(run, caplog):
    options = {"calendar": Calendar(as_of=month(64), start=month(-300))}
    assert len(run("fill_zip_rent_gaps", options, raw_rent=[rent("a", 64, 1.0)])) == 365
    assert not caplog.records
    assert len(run("monthly_metrics", options)) == 300
    assert "65 months short" in caplog.text


def test_balanced_median_covers_full_rent_date_range(run):
    rents = [rent("a", -330, 500.0), rent("a", 70, 500.0), rent("b", 70, 700.0)]
    rows = run("balanced_market_rent", raw_rent=rents)
    assert [row[1] for row in rows] == [month(offset) for offset in range(-330, 71)]
    assert {row[-1] for row in rows} == {600.0}
