"""Load marts from a data directory.

Marts persisted by a rebuild are read from storage. Otherwise they are derived from the raw tables
on the default calendar, scanning only the feeds that the caller needs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel import schemas
from marketpanel.marts import derived
from marketpanel.marts.monthly import monthly_metrics
from marketpanel.marts.staging import STAGES, stage_feeds
from marketpanel.schemas import DATE, MARKETS, MONTHLY_METRICS, Table
from marketpanel.settings import STORED_CALENDAR, Calendar
from marketpanel.storage.scratch import materialize
from marketpanel.storage.warehouse import TableReader

ALL_FEEDS = tuple(STAGES)
BURDEN_FEEDS = ("survey", "rent")
SUPPLY_FEEDS = ("permits", "labor", "rent")
INDEX_FEEDS = ("cpi", "permits", "labor", "survey", "rent")


class MartDefinition(NamedTuple):
    """The transform that builds a mart from the base mart, and the feeds it depends on."""

    build: Callable[[DataFrame], DataFrame]
    feeds: Sequence[str]


MART_DEFINITIONS = {
    MONTHLY_METRICS: MartDefinition(lambda monthly: monthly, ALL_FEEDS),
    schemas.RENT_BURDEN: MartDefinition(derived.rent_burden, BURDEN_FEEDS),
    schemas.SUPPLY_DEMAND: MartDefinition(derived.supply_demand, SUPPLY_FEEDS),
    schemas.AFFORDABILITY_INDEX: MartDefinition(
        derived.affordability_index, INDEX_FEEDS
    ),
}


def derive_monthly(
    reader: TableReader, feeds: Sequence[str], calendar: Calendar
) -> DataFrame:
    """Compute the base mart's columns for ``feeds`` from the raw tables."""
    return monthly_metrics(stage_feeds(reader, feeds), reader.read(MARKETS), calendar)


def derive_mart(reader: TableReader, mart: Table, calendar: Calendar) -> DataFrame:
    """Compute one mart from the raw tables."""
    build, feeds = MART_DEFINITIONS[mart]
    return build(derive_monthly(reader, feeds, calendar))


def get_mart_calendar(reader: TableReader) -> Calendar:
    """Return the calendar of the stored marts, or the default if they are missing or empty."""
    if not reader.exists(MONTHLY_METRICS):
        return STORED_CALENDAR
    start, as_of = reader.read(MONTHLY_METRICS).agg(F.min(DATE), F.max(DATE)).first()
    return Calendar(as_of, start).uncut if start else STORED_CALENDAR


def load_monthly(spark: SparkSession, data_dir: str, feeds: Sequence[str]) -> DataFrame:
    """Load the base mart with at least the columns of ``feeds``."""
    reader = TableReader(spark, data_dir)
    if reader.exists(MONTHLY_METRICS):
        return reader.read(MONTHLY_METRICS)
    return derive_monthly(reader, feeds, STORED_CALENDAR)


def load_mart(spark: SparkSession, data_dir: str, mart: Table) -> DataFrame:
    """Read a mart from storage, or derive it if it isn't stored."""
    reader = TableReader(spark, data_dir)
    return (
        reader.read(mart)
        if reader.exists(mart)
        else derive_mart(reader, mart, STORED_CALENDAR)
    )


def load_marts(
    spark: SparkSession, data_dir: str, whole: bool = False
) -> dict[Table, DataFrame]:
    """Load all four marts. If they have to be derived, the base mart is computed only once.

    Unless ``whole`` is true, the base mart may omit the sales metrics and the ZIP count, which are
    expensive to compute and unused by the other marts.
    """
    reader = TableReader(spark, data_dir)
    if all(reader.exists(mart) for mart in MART_DEFINITIONS):
        return {mart: reader.read(mart) for mart in MART_DEFINITIONS}
    base = load_monthly(spark, data_dir, ALL_FEEDS if whole else INDEX_FEEDS)
    monthly = materialize(base if whole else base.drop("zip_count"))
    return {
        mart: definition.build(monthly) for mart, definition in MART_DEFINITIONS.items()
    }
