"""Synthetic feed payloads for tests. Many are intentionally malformed."""

from __future__ import annotations

import gzip
import json

from tests.support.tables import make_timestamp

RENT_HEADER = (
    "RegionID,SizeRank,RegionName,RegionType,StateName,State,City,Metro,CountyName"
)
SALES_HEADER = "period_begin\tregion\tproperty_type\ttable_id"
ERROR_PAGE = "<html><body>Try again later.</body></html>"


def make_series_body(*observations: tuple) -> str:
    return json.dumps(
        {"observations": [{"date": day, "value": value} for day, value in observations]}
    )


def make_labor_body(*series: tuple, status: str = "REQUEST_SUCCEEDED") -> str:
    """Build a labor response. Each series is an ID followed by ``(year, period, value)`` tuples."""
    entries = [
        {
            "seriesID": series_id,
            "data": [dict(zip(("year", "period", "value"), row)) for row in data],
        }
        for series_id, *data in series
    ]
    return json.dumps({"status": status, "message": [], "Results": {"series": entries}})


def rent_line(region: str, zip_code: str, *cells: str) -> str:
    metadata = [
        region,
        "1",
        zip_code,
        "zip",
        "XA",
        "XA",
        "Alder",
        '"Alder, ""Old"" XA"',
        "Alder",
    ]
    return ",".join([*metadata, *cells])


def rent_body(months: str, *lines: str, end: str = "\n") -> str:
    return end.join([f"{RENT_HEADER},{months}", *lines]) + end


def make_sales_line(day: str, region: str, table_id: str, *cells: str) -> str:
    return "\t".join([day, region, "All Residential", table_id, *cells])


def make_sales_content(metrics: str, *lines: str) -> bytes:
    return gzip.compress("\n".join([f"{SALES_HEADER}\t{metrics}", *lines]).encode())


def response(
    payload_id: int, feed: str, request_key, body, status=200, days: float = 0
) -> dict:
    columns = ("payload_id", "feed", "request_key", "body", "http_status", "landed_at")
    return dict(
        zip(
            columns, (payload_id, feed, request_key, body, status, make_timestamp(days))
        )
    )


def make_landed_file(file_id: int, days: float = 0, **payload) -> dict:
    return {
        "file_id": file_id,
        "file_name": f"file-{file_id}",
        "landed_at": make_timestamp(days),
        **payload,
    }


_VALID_SERIES_BODY = make_series_body(
    ("2014-12-01", "9"), ("2020-01-01", "100.5"), ("2020-02-01", ".")
)
_SERIES_BODIES = (
    _VALID_SERIES_BODY,
    _VALID_SERIES_BODY,
    make_series_body(("2020-01-01", "1"), ("2020-01-01", "2e1"), ("2025-03-01", "-.5")),
    make_series_body(("no date", "."), ("2021-05-15", "+7.")),
    '\n{ "y": {"a": [1]},\n "observations": [ {"value": "3", "date": "2022-01-01", "x": null} ] }',
    make_series_body(("0001-01-01", "1"), ("1582-10-10", "1"), ("2200-12-31", "1e300")),
    make_series_body(),
    make_series_body(("2020-02-30", "1"), ("2020-03-01", "1")),
    make_series_body(("2020-3-1", "1")),
    make_series_body(("2010-01-01", "junk"), ("2020-03-01", "1")),
    *(
        make_series_body(("2020-03-01", value))
        for value in ("NaN", "1e999", "1d", "", " 1", "1\n", None)
    ),
    _VALID_SERIES_BODY[:-1],
    _VALID_SERIES_BODY[:-2],
    _VALID_SERIES_BODY + " trailing",
    _VALID_SERIES_BODY + _VALID_SERIES_BODY,
    f"[{_VALID_SERIES_BODY}]",
    _VALID_SERIES_BODY.replace('"', "'"),
    '{"observations": [null]}',
    '{"observations": "none"}',
    '{"problem": "unknown series"}',
    "null",
    "",
    ERROR_PAGE,
    None,
)

_PERIODS = (
    ("2020", "M01", "3.1"),
    ("2020", "M02", "-"),
    ("2020", "M03", ""),
    ("2014", "M12", "1"),
)
_LABOR_BODIES = (
    make_labor_body(
        ("C103", *_PERIODS, ("2020", "M13", "junk"), ("x", "Q01", "3")),
        ("C199", *_PERIODS),
    ),
    make_labor_body(
        ("C106", _PERIODS[1], ("2021", "M05", "1")),
        ("C106", ("2021", "M05", "2")),
        ("C104",),
    ),
    make_labor_body(("6", ("2025", "M01", "5")), (None, ("2020", "Q01", "1"))),
    make_labor_body(),
    make_labor_body(status="REQUEST_REFUSED"),
    make_labor_body(("C103", *_PERIODS), status="request_succeeded"),
    make_labor_body(("C103", *_PERIODS, ("2010", "M14", "1"))),
    make_labor_body(("C103", *_PERIODS), ("C104", ("2010", "M01", "4(p)"))),
    make_labor_body(("C103", ("20x0", "M01", "1"))),
    make_labor_body(("C103", ("2020", "M01", None))),
    make_labor_body((None, *_PERIODS)),
    make_labor_body(("C103", *_PERIODS))[:-3],
    '{"status": "REQUEST_SUCCEEDED", "Results": {}}',
    None,
)

_SURVEY_MATRIX = [
    ["B25064_001E", "other", "NAME", "B19013_001E", "B19013_001E"],
    ["-666666666", "x", "County 1", "60000", "1"],
    ["n/a", "x", "Peñal County", "-999999999", "1"],
    [None, "x", "County 1", "61000", "1", "surplus"],
    ["-1", "x", "county 1", "-1.0", "1"],
]
_SURVEY_MATRICES = (
    *(
        (year, _SURVEY_MATRIX)
        for year in ("2020", "2020", "2014", "2023", "2024", "20", "2020 ", None)
    ),
    ("0001", _SURVEY_MATRIX),
    ("2019", _SURVEY_MATRIX[:1]),
    ("2019", []),
    ("2019", [["NAME"], ["County 2"]]),
    ("2014", [*_SURVEY_MATRIX, ["1", "x", "County 2"]]),
    ("2019", [*_SURVEY_MATRIX, ["1", "x", None, "1", "1"]]),
    ("2019", [["B19013_001E"], ["1"]]),
    ("2019", [*_SURVEY_MATRIX, None]),
    ("2019", {"error": "no such year"}),
)


def make_edge_case_responses() -> list[dict]:
    cases = [
        *(("cpi", "CPI", body) for body in _SERIES_BODIES),
        *(
            ("permits", f"P{index % 3 + 1}", body)
            for index, body in enumerate(_SERIES_BODIES)
        ),
        *(("permits", key, _VALID_SERIES_BODY) for key in (None, "p1", "P1 ")),
        *(("permits", "P1", _VALID_SERIES_BODY, status) for status in (503, None)),
        *(("labor", key, body) for body in _LABOR_BODIES for key in ("1", None)),
        *(("survey", year, json.dumps(matrix)) for year, matrix in _SURVEY_MATRICES),
        ("survey", "2019", json.dumps(_SURVEY_MATRIX)[:-1]),
        ("rent", "not an API feed", ERROR_PAGE),
        ("CPI", "CPI", _VALID_SERIES_BODY),
    ]
    return [
        response(index, *case, days=index * 7 % 3) for index, case in enumerate(cases)
    ]


def make_edge_case_rent_files() -> list[dict]:
    months = "2014-12-31,2020-01-31,2020-02-29"
    valid_line = rent_line("r1", "0101", "990", "1000", "")
    bodies = (
        rent_body(
            months,
            valid_line,
            "",
            rent_line("r2", "0102", "NA", "NaN", '"1210"'),
            valid_line,
        ),
        rent_body(
            "2025-03-31,2020-01-31", rent_line("r1", "0101", "1500", "1e3"), end="\r\n"
        ),
        rent_body(
            months,
            rent_line("007", "", "1", "2"),
            rent_line('"r,3"', '"SHARED"', "1", "0"),
        ),
        "\n"
        + rent_body(
            months, valid_line.replace("Alder,", '"Two\nlines",', 1), "r9"
        ).rstrip(),
        '2020-03-31,"RegionName",RegionID\n5,0201,r1\n,0201,r2\n',
        rent_body(months),
        RENT_HEADER,
        rent_body(months, valid_line, rent_line("r2", "0102", "ask agent", "1")),
        rent_body(months, valid_line, rent_line("", "0102", "1", "1")),
        rent_body(months, valid_line + ","),
        rent_body("2020-01-31,2020-01-31", rent_line("r1", "0101", "1", "2")),
        rent_body("2020-01-31,2020-02-30", rent_line("r1", "0101", "1", "2")),
        rent_body("2020-01-31,Notes"),
        rent_body(months, valid_line).replace("RegionID", "regionid"),
        ERROR_PAGE,
        "",
        None,
    )
    return [
        make_landed_file(index, -index % 2, body=body)
        for index, body in enumerate(bodies)
    ]


def make_edge_case_sales_files() -> list[dict]:
    metrics = "MEDIAN_SALE_PRICE\tInventory\tother"
    region = "Town 1, XA metro area"
    valid_line = make_sales_line("2020-01-01", region, "7", "300000", "50", "x")
    valid_content = make_sales_content(
        metrics,
        valid_line,
        "",
        make_sales_line("2020-01-01", f'"{region}"', "7", "290000", "NA"),
        make_sales_line("2020-02-15", f"New {region}", "08", ""),
        make_sales_line("2020-01-01", region.lower(), "9", "1", "1", "x", "surplus"),
        make_sales_line("2020-01-01", "Peñal (East), XB", "10", "1", "NaN"),
        make_sales_line("2014-12-01", "Town 2, XA metro area", "", "junk"),
        make_sales_line("2020-01-01", "", "", "junk"),
        valid_line.replace("All Residential", "Townhouse").replace("300000", "junk"),
    )
    reordered_tsv = (
        "homes_sold\tTABLE_ID\tproperty_type\tregion\tperiod_begin\r\n"
        f"4\t7\tAll Residential\t{region}\t2025-02-01\r\n"
    )
    contents = (
        valid_content,
        gzip.compress(reordered_tsv.encode()),
        make_sales_content("other", valid_line),
        make_sales_content(metrics),
        make_sales_content(
            metrics, valid_line, make_sales_line("2020-13-01", region, "7", "1")
        ),
        make_sales_content(
            metrics, valid_line, make_sales_line("2020-02-01", region, "", "1")
        ),
        make_sales_content(
            metrics, valid_line, make_sales_line("2020-02-01", region, "7", "1.2M")
        ),
        make_sales_content("other", make_sales_line("soon", region, "7")),
        gzip.compress(b"region\tproperty_type\tperiod_begin\n"),
        gzip.compress(b"\xff\xfe"),
        gzip.compress(b""),
        valid_content[:-4],
        ERROR_PAGE.encode(),
        b"",
        None,
    )
    return [
        make_landed_file(index, index % 2, content=data)
        for index, data in enumerate(contents)
    ]
