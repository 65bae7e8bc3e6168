"""Example-based tests for filter, calendar and time series operators."""

from datetime import date

import pytest

from marketpanel.functions.arithmetic import round_half_even
from marketpanel.operators.filters import (
    join_pruning_filter,
    filter_members,
    filter_since,
    filter_years,
    filter_all_not_null,
    filter_any_not_null,
)
from marketpanel.operators.latest import (
    get_latest_row,
    get_latest_non_null,
    sort_series,
    trailing_sum,
    latest_yoy_change,
)
from marketpanel.operators.reshape import (
    expand_annual,
    build_month_spine,
    normalize_names,
)
from marketpanel.operators.windows import (
    forward_fill,
    growth_pct,
    lag_features,
    minmax_score,
    lag_months,
    rebase_index,
    yoy_pct,
)
from marketpanel.schemas import DATE
from marketpanel.settings import Calendar
from tests.support.tables import make_dataframe, month, collect_sorted_tuples


def series(spark, values):
    return make_dataframe(
        spark, f"{DATE} date, x double", ((month(i), x) for i, x in enumerate(values))
    )


def collect_values_by_date(df, column):
    return [value for _, value in collect_sorted_tuples(df.select(DATE, column))]


@pytest.fixture
def gapped(spark):
    """Return a monthly series of 100, 101, ..., 114 with a null in place of 113."""
    return series(spark, [None if i == 13 else 100.0 + i for i in range(15)])


def test_yoy_growth_variants_differ_after_null(gapped):
    column_map = {"y": "x"}
    assert collect_values_by_date(growth_pct(gapped, column_map, 12, []), "y")[11:] == [
        None,
        12.0,
        None,
        11.76,
    ]
    assert collect_values_by_date(yoy_pct(gapped, column_map, [], "drop"), "y")[
        11:
    ] == [None, 12.0, None, 12.87]
    assert collect_values_by_date(yoy_pct(gapped, column_map, [], "pad"), "y")[11:] == [
        None,
        12.0,
        10.89,
        11.76,
    ]
    assert collect_sorted_tuples(latest_yoy_change(gapped, "x", [])) == [
        (month(14), 114.0, 11.8)
    ]
    with pytest.raises(ValueError, match="nulls must be"):
        yoy_pct(gapped, column_map, [], "skip")


def test_row_lag_skips_missing_months_but_calendar_lag_returns_null(gapped):
    non_null_df = filter_all_not_null(gapped, ["x"])
    assert (
        collect_values_by_date(lag_features(non_null_df, {"y": "x"}, 1, []), "y")[-1]
        == 112.0
    )
    assert collect_values_by_date(non_null_df, lag_months("x", 1, []))[-2:] == [
        111.0,
        None,
    ]
    assert collect_values_by_date(non_null_df, lag_months("x", -2, []))[-3:] == [
        None,
        114.0,
        None,
    ]


def test_trailing_sum_window_counts_non_null_values_not_months(gapped):
    assert collect_sorted_tuples(trailing_sum(gapped, "x", [])) == [(1291.0,)]


def test_rebase_index_uses_first_value_in_range_as_base(spark, gapped):
    rebased_col = round_half_even(rebase_index("x", []), 1)
    assert collect_values_by_date(filter_years(gapped, 2021, 2021), rebased_col) == [
        100.0,
        None,
        101.8,
    ]
    assert collect_values_by_date(series(spark, [None, 0.0, 5.0]), rebased_col) == [
        None,
        None,
        None,
    ]


def test_filling_nulls_widens_minmax_range(spark):
    df = series(spark, [None, 10.0, 20.0])
    assert collect_values_by_date(df, minmax_score("x", [])) == [None, 0.0, 100.0]
    assert collect_values_by_date(df, minmax_score("x", [], fill=0.0, invert=True)) == [
        100.0,
        50.0,
        0.0,
    ]
    assert collect_values_by_date(series(spark, [4.0, 4.0]), minmax_score("x", [])) == [
        None,
        None,
    ]


def test_latest_row_differs_from_latest_non_null_value(spark):
    df = series(spark, [None, 0.0, None])
    assert collect_sorted_tuples(get_latest_row(df, [])) == [(month(2), None)]
    assert collect_sorted_tuples(get_latest_non_null(df, "x", [])) == [(month(1), 0.0)]
    assert collect_values_by_date(forward_fill(df, ["x"], []), "x") == [None, 0.0, 0.0]


def test_sort_series_orders_by_key_then_date(spark):
    rows = [(key, month(offset)) for offset in (2, 0, 1) for key in (2, 1)]
    sorted_df = sort_series(
        make_dataframe(spark, f"key int, {DATE} date", rows).repartition(3), ["key"]
    )
    assert [tuple(row) for row in sorted_df.collect()] == sorted(rows)


@pytest.mark.parametrize(
    ("as_of", "months"),
    [
        (date(2020, 3, 31), 3),
        (date(2020, 1, 2), 1),
        (date(2019, 6, 1), 0),
        (date(2060, 1, 1), 300),
    ],
)
def test_month_spine_spans_start_to_as_of_month(spark, as_of, months):
    spine_df = build_month_spine(
        spark.range(2), Calendar(as_of, start=date(2020, 1, 15))
    )
    assert collect_sorted_tuples(spine_df) == [
        (entity, month(i)) for entity in (0, 1) for i in range(months)
    ]


def test_annual_row_expands_to_every_month_of_its_year(spark):
    expanded_df = expand_annual(
        make_dataframe(spark, f"{DATE} date", [(date(2020, 7, 4),)])
    )
    assert collect_sorted_tuples(expanded_df) == [(month(i), i > 0) for i in range(12)]


@pytest.mark.parametrize(("grain", "first"), [("day", 6), ("month", 5), ("year", 0)])
def test_filter_since_truncates_start_date_to_grain(gapped, grain, first):
    filtered_df = filter_since(gapped, date(2020, 6, 15), grain, end_year=2020)
    assert collect_sorted_tuples(filtered_df, DATE) == [
        (month(i),) for i in range(first, 12)
    ]


def test_row_filters(spark):
    df = normalize_names(
        make_dataframe(spark, "A int, B int", [(1, 1), (2, None), (3, 3), (None, None)])
    )
    members_df = make_dataframe(spark, "a int", [(1,), (1,), (2,)])
    assert df.columns == ["a", "b"]
    assert collect_sorted_tuples(filter_all_not_null(df, ["a", "b"]), "a") == [
        (1,),
        (3,),
    ]
    assert collect_sorted_tuples(filter_any_not_null(df, ["a", "b"]), "a") == [
        (1,),
        (2,),
        (3,),
    ]
    assert collect_sorted_tuples(filter_members(df, "a", {3}), "a") == [(3,)]
    assert collect_sorted_tuples(filter_members(df, "a", members_df), "a") == [
        (1,),
        (2,),
    ]


def test_join_pruning_filter_uses_batch_keys_or_falls_back_to_range(spark, monkeypatch):
    table_df = spark.range(6)
    batch_df = make_dataframe(spark, "id bigint", zip([1, 1, 4, None]))
    assert collect_sorted_tuples(
        table_df.filter(join_pruning_filter(batch_df, "id"))
    ) == [(1,), (4,)]
    assert (
        collect_sorted_tuples(
            table_df.filter(join_pruning_filter(batch_df.filter("id > 9"), "id"))
        )
        == []
    )
    monkeypatch.setattr("marketpanel.operators.filters.MAX_LISTED_VALUES", 1)
    assert collect_sorted_tuples(
        table_df.filter(join_pruning_filter(batch_df, "id"))
    ) == [(1,), (2,), (3,), (4,)]
