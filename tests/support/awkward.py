"""Generate a small synthetic dataset that is as dirty as the input table contracts allow.

Values are drawn from short lists, so ties, zeros, negatives and exact halves are common. Market 1
holds about half of the rent rows, market 5 has one year of data, market 6 has none, and market 99
has data but is missing from the markets table.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from datetime import date, timedelta
from pathlib import Path

from marketpanel.vocabulary import LABOR_METRICS, SALES_UNITS, SURVEY_VARIABLES
from tests.support import payloads
from tests.support.tables import make_timestamp, month, write_input_tables

_STATES = {1: "XA", 2: "XA", 3: "XB", 4: None, 5: "unknown", 6: "XB"}
_ZIP_COUNTS = {1: 12, 2: 4, 3: 2, 4: 1, 5: 2, 99: 2}
_MONTHS = range(-3, 123)
_LOAD_DAY_OFFSETS = (-700, -564, -414, -74, -49, -49.5, -28, 10.000001)


class _EdgeCaseDataBuilder:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def value(self, base_value: float) -> float | None:
        if self.sometimes(0.08):
            return self.random.choice([None, None, 0.0, -base_value, base_value * 10])
        return base_value * self.random.choice([0.8, 1, 1, 1.00125, 1.25, 1.5])

    def observation(self, feed: str, day: date, base_value: float, **overrides) -> dict:
        defaults = {"source": feed, "geography": "Somewhere", "unit": "USD"}
        is_adjusted = self.random.choice([True, False, None])
        measurement = {"observation_date": day, "value": self.value(base_value)}
        return {
            **defaults,
            "is_seasonally_adjusted": is_adjusted,
            **measurement,
            **overrides,
        }

    def series(
        self, feed: str, base_value: float, months: Sequence[int], **overrides
    ) -> Iterator[dict]:
        """Yield monthly rows with random gaps and a second row in some months."""
        overrides["loaded_at"] = make_timestamp(self.random.choice(_LOAD_DAY_OFFSETS))
        for offset in months[60:72] if overrides.get("market_id") == 5 else months:
            month_start = month(offset, 2015)
            default_day = (
                month(offset + 1, 2015) - timedelta(days=1)
                if feed == "rent"
                else month_start
            )
            for day, probability in (
                (default_day, 0.97),
                (month_start.replace(day=15), 0.05),
            ):
                if self.sometimes(probability):
                    yield self.observation(feed, day, base_value, **overrides)

    def rents(self, market: int) -> Iterator[dict]:
        for zip_index in range(1, _ZIP_COUNTS[market] + 1):
            # The two ZIPs of market 3 never overlap in time.
            start = (
                70 * (zip_index - 1)
                if market == 3
                else self.random.choice([0, 0, 20, 50])
            )
            months = _MONTHS[start : start + 60] if market == 3 else _MONTHS[start:]
            for row in self.series(
                "rent", 1200, months, market_id=market, region_id=f"r{zip_index}"
            ):
                zip_code = (
                    None
                    if self.sometimes(0.05)
                    else f"{market:02d}{min(zip_index, 9):02d}"
                )
                yield {**row, "region_name": zip_code}

    def labor(self, market: int) -> Iterator[dict]:
        base_values = {"03": 4, "04": 3200, "06": 80000, "99": 1}
        for county in (market, market + 100)[: 1 + market % 2]:
            for suffix, base_value in base_values.items():
                overrides = {
                    "series_id": f"C{county}{suffix}",
                    "unit": LABOR_METRICS.get(suffix, "unknown"),
                }
                yield from self.series(
                    "labor", base_value, _MONTHS, market_id=market, **overrides
                )

    def estimates(self, market: int) -> Iterator[dict]:
        for year in range(2014, 2024):
            for county in (market, market + 100)[: 1 + market % 2]:
                for code, name in {**SURVEY_VARIABLES, "X1": "stray"}.items():
                    if self.sometimes(0.95):
                        yield self.observation(
                            "survey",
                            date(year, 7 if self.sometimes(0.1) else 1, 1),
                            48000,
                            market_id=market,
                            survey_year=year,
                            geography=f"County {county}",
                            variable_code=code,
                            variable_name=None if self.sometimes(0.03) else name,
                            loaded_at=make_timestamp(_LOAD_DAY_OFFSETS[market % 4]),
                        )

    def sales(self, market: int) -> Iterator[dict]:
        for region in ("7", "8")[: market % 3]:
            for metric in (*SALES_UNITS, "stray"):
                overrides = {
                    "market_id": market,
                    "region_id": region,
                    "metric_name": metric,
                }
                yield from self.series("sales", 400, _MONTHS, **overrides)

    def permits(self, market: int) -> Iterator[dict]:
        for series_id in (f"P{market}", "OLD")[: (market + 1) % 3]:
            yield from self.series(
                "permits", 160, _MONTHS, market_id=market, series_id=series_id
            )

    def updates(self) -> Iterator[dict]:
        """Yield updates with duplicate keys and rows; about a third target a single hot key."""
        for update_id in range(600):
            load_id = update_id // 15
            market, region, offset = 1, "r1", 70
            if self.sometimes(0.67):
                market = self.random.choice([1, 2, 3, 6, 99])
                region = self.random.choice(["r1", "r2", "R1", "new", ""])
                offset = self.random.choice([-20, 0, 1, 69, 70, 107, 119, 121])
            row = self.observation(
                "rent",
                month(offset + 1, 2015) - timedelta(days=1),
                1500,
                update_id=update_id,
                load_id=load_id,
                market_id=market,
                region_id=region,
                region_name=self.random.choice(["0101", "0102", ""]),
                loaded_at=make_timestamp(
                    (load_id * 7 % 19 - 7) * 7 + self.random.choice([0, 0, 0.03])
                ),
            )
            for column in (
                "region_id",
                "region_name",
                "observation_date",
                "source",
                "geography",
                "unit",
            ):
                if self.sometimes(0.02):
                    row[column] = None
            yield from [row] * self.random.choice([1, 1, 1, 2])


def _generate_market_codes() -> Iterator[dict]:
    for market, zip_count in _ZIP_COUNTS.items():
        feed_codes = [
            *(
                ("rent", f"{market:02d}{zip_index:02d}")
                for zip_index in range(1, zip_count + 1)
            ),
            *(("labor", f"C{market}{suffix}") for suffix in ("03", "03", "06", "99")),
            *(
                (feed, blank)
                for feed in ("rent", "sales", "labor")
                for blank in (None, "")
            ),
            ("permits", f"P{market}"),
            ("survey", f"County {market}"),
            ("sales", f"Town {market}, XA"),
            ("sales", f"Town {market}"),
        ]
        yield from (
            {"market_id": market, "feed": feed, "code": code}
            for feed, code in feed_codes
        )
    markets_by_code = {
        ("rent", "SHARED"): (2, 3, 3, 99),
        ("rent", "101"): (4,),
        ("rent", "201"): (2,),
        ("labor", "101"): (5,),
        ("labor", "c104 "): (1,),
        ("permits", "P1"): (2,),
        ("survey", "Peñal County"): (4, 99),
        ("sales", "Peñal (East)"): (5, 6),
        ("sales", "Town ., XA"): (4,),
    }
    for (feed, code), markets in markets_by_code.items():
        yield from (
            {"market_id": market, "feed": feed, "code": code} for market in markets
        )


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    builder = _EdgeCaseDataBuilder(seed)
    updates = list(builder.updates())
    builder.random.shuffle(updates)
    return write_input_tables(
        data_dir,
        markets=[
            {"market_id": market, "market_name": f"Town {market}", "state_code": state}
            for market, state in _STATES.items()
        ],
        market_codes=_generate_market_codes(),
        raw_cpi=[
            *builder.series("cpi", 200, _MONTHS, series_id="CPI"),
            *builder.series("cpi", 200, _MONTHS[:20], series_id="OLD"),
        ],
        raw_permits=[row for market in _ZIP_COUNTS for row in builder.permits(market)],
        raw_rent=[row for market in _ZIP_COUNTS for row in builder.rents(market)],
        raw_labor=[row for market in _ZIP_COUNTS for row in builder.labor(market)],
        raw_survey=[row for market in _ZIP_COUNTS for row in builder.estimates(market)],
        raw_sales=[row for market in _ZIP_COUNTS for row in builder.sales(market)],
        rent_updates=updates,
        api_payloads=payloads.make_edge_case_responses(),
        rent_files=payloads.make_edge_case_rent_files(),
        sales_files=payloads.make_edge_case_sales_files(),
        mortgage_rates=[
            {**row, "term_years": term, "rate_pct": row["value"]}
            for term, base_rate in ((30, 5), (15, 4))
            for row in builder.series("rates", base_rate, _MONTHS[term:100])
        ],
    )
