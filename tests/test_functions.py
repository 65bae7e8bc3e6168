"""Unit tests for column expressions."""

import csv
import gzip
import io
import random
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, transform

from marketpanel.functions.arithmetic import (
    clip,
    exceeds_ratio,
    round_half_away,
    round_half_even,
    safe_rate,
    weighted_score,
)
from marketpanel.functions.codes import classify_suffix, decode_code
from marketpanel.functions.dates import (
    month_from_number,
    month_number,
    period_start,
    period_to_date,
)
from marketpanel.functions.delimited import (
    decompress_lines,
    split_fields,
    split_lines,
    unquote,
)
from marketpanel.functions.parsing import parse_date, parse_json, parse_number
from marketpanel.functions.statistics import pearson
from tests.support.tables import make_dataframe, collect_sorted_tuples


def x():
    return col("x")


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression on ``x`` maps each ``cases`` key to its value."""

    def assert_cases(expression, data_type, cases):
        df = make_dataframe(spark, f"place int, x {data_type}", enumerate(cases))
        results = [
            value for _, value in collect_sorted_tuples(df.select("place", expression))
        ]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_rounding_determines_ties_from_binary_value(check):
    check(
        round_half_away(x(), 2),
        "double",
        {0.125: 0.13, -0.125: -0.13, 1.005: 1.0, None: None},
    )
    check(round_half_even(x(), 2), "double", {0.125: 0.12, 0.375: 0.38, -0.125: -0.12})
    check(round_half_away(x(), 2).cast("string"), "double", {-0.001: "0.0"})


def test_division_by_zero_returns_null(check):
    check(
        safe_rate(lit(1.0), x(), 1000, 4),
        "double",
        {3.0: 333.3333, 0.0: None, None: None},
    )
    check(
        exceeds_ratio(lit(18000.0), x()),
        "double",
        {60000.0: False, 59999.0: True, 0.0: None},
    )


def test_weighted_score_and_clip_propagate_nulls(check):
    check(weighted_score({"x": 0.25}), "double", {33.0: 8.3, None: None})
    check(clip(x(), 2), "double", {-5.0: -2.0, 1.5: 1.5, 9.0: 2.0, None: None})


def test_unmapped_codes_fall_back_to_input_or_default(check):
    check(
        decode_code(x(), {"a": "first"}), "string", {"a": "first", "A": "A", None: None}
    )
    cases = {"S103": "rate", "S104": "other", "3": "other", None: "other"}
    check(classify_suffix(x(), 2, {"03": "rate"}, "other"), "string", cases)


def test_parse_number_accepts_only_finite_decimals(check):
    null_cases = dict.fromkeys(
        ["-1", "", "NaN", "Infinity", "1e999", "0x1p3", "1f", " 1", "1,5", None]
    )
    check(
        parse_number(x(), ["-1"]),
        "string",
        {"-1.0": -1.0, ".5": 0.5, "+2E3": 2000.0, **null_cases},
    )


def test_strict_parse_number_allows_null_markers_and_raises_on_invalid_input(check):
    strict_expr = parse_number(x(), ["-"], strict=True)
    check(strict_expr, "string", {"-": None, "4": 4.0, None: None})
    with pytest.raises(Exception, match="not a number: four"):
        check(strict_expr, "string", {"four": None})


def test_parse_date_accepts_only_valid_iso_dates(check):
    null_cases = dict.fromkeys(
        ["2021-02-29", "2020-2-9", "2020-02-09T00", "0000-01-01", "", None]
    )
    check(parse_date(x()), "string", {"2020-02-29": date(2020, 2, 29), **null_cases})


def test_period_and_month_conversions(check):
    periods = {
        "M01": date(2020, 1, 1),
        "M12": date(2020, 12, 1),
        "M13": None,
        "Q01": None,
    }
    check(period_to_date(lit("2020"), x()), "string", periods)
    check(
        period_to_date(x()),
        "string",
        {"2019": date(2019, 1, 1), "19": None, None: None},
    )
    check(period_start(x(), "year", 13), "date", {date(2020, 8, 31): date(2021, 2, 1)})
    check(
        month_from_number(month_number(x()) + 1),
        "date",
        {date(2019, 12, 31): date(2020, 1, 1)},
    )


def test_parse_json_requires_single_complete_value(check):
    null_cases = dict.fromkeys(
        ["[1", "[1]]", "[1] x", "[1],[2]", '["a"]', "{}", "", None]
    )
    null_cases |= dict.fromkeys(['[1]],"x":[1', '[1],[2]],"x":[1', "[1],[2]]}", "[1],"])
    check(
        parse_json(x(), "array<int>"),
        "string",
        {" [1,\n2] ": [1, 2], "[]": [], **null_cases},
    )


def cells(delimiter):
    def parse_fields(line):
        return transform(split_fields(line, delimiter), unquote)

    return transform(split_lines(x(), delimiter), parse_fields)


@pytest.mark.parametrize("delimiter", [",", "\t"])
def test_csv_writer_output_round_trips(check, delimiter):
    rng, cases = random.Random(3), {}
    for _ in range(300):
        rows = [
            ["".join(rng.choices('aé ,\t"\n', k=rng.randrange(4))) for _ in range(3)]
            for _ in range(rng.randrange(4))
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_ending = rng.choice(["\n", "\r\n"])
        csv.writer(
            buffer, delimiter=delimiter, lineterminator=line_ending, quoting=quoting
        ).writerows(rows)
        cases[buffer.getvalue()] = rows
    check(cells(delimiter), "string", cases)


def test_unbalanced_quotes_do_not_span_lines(check):
    text = '\N{ZERO WIDTH NO-BREAK SPACE}5" pipe,x\n  \n"open,y\nlast,'
    check(
        cells(","), "string", {text: [['5" pipe', "x"], ['"open', "y"], ["last", ""]]}
    )


def test_long_lines_and_fields_are_not_truncated(check):
    text = ",".join(["1"] * 50_000) + ',"' + 'a""' * 50_000 + '"'
    check(cells(","), "string", {text: [["1"] * 50_000 + ['a"' * 50_000]]})


def test_pearson_uses_complete_pairs_and_requires_nonzero_variance(spark):
    pairs = {
        "falling": [(1.0, 6.0), (2.0, 4.0), (3.0, 2.0), (50.0, None)],
        "flat": [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0), (7.0, None)],
    }
    rows = [(name, *pair) for name, group in pairs.items() for pair in group]
    grouped = make_dataframe(spark, "name string, x double, y double", rows).groupBy(
        "name"
    )
    actual = collect_sorted_tuples(grouped.agg(pearson(x(), col("y"))))
    assert actual == [("falling", pytest.approx(-1)), ("flat", None)]


@pytest.mark.parametrize("block_chars", [1, 9, 1000])
def test_blockwise_decompression_matches_split_lines(spark, block_chars):
    rng = random.Random(block_chars)
    tokens = ["a", "é", " ", "\t", '"', '\t"', '"\n', "\n", "\n", "\r\n", "\r"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(40))) for _ in range(300)]
    rows = [
        (file_id, text, gzip.compress(text.encode()))
        for file_id, text in enumerate(texts)
    ]
    files_df = make_dataframe(spark, "number int, x string, content binary", rows)
    lines_by_file = {}
    blocks = collect_sorted_tuples(
        decompress_lines(files_df, "\t", block_chars), "number", "lines_before", "lines"
    )
    for file_id, line_offset, lines in blocks:
        file_lines = lines_by_file.setdefault(file_id, lines[:1])
        assert file_lines[:1] == lines[:1] and len(file_lines[1:]) == line_offset
        file_lines += lines[1:]
    assert lines_by_file == dict(
        collect_sorted_tuples(files_df.select("number", split_lines(x(), "\t")))
    )
    assert block_chars > 9 or len(blocks) > 1.3 * len(texts)
