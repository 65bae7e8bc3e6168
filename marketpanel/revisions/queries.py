"""Entry points that run the revision reports against a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketpanel.marts.access import load_mart
from marketpanel.revisions import history, restatement
from marketpanel.schemas import AFFORDABILITY_INDEX, DATE, RAW_RENT, RENT_UPDATES, Table
from marketpanel.storage.warehouse import TableReader, Warehouse, scan_table

SNAPSHOT_DATES = (
    date(2025, 2, 15),
    date(2025, 3, 15),
    date(2025, 4, 15),
    date(2025, 5, 15),
)
EARLIER_AS_OF = date(2021, 12, 1)

RENT_HISTORY = Table(
    "rent_version_history",
    {
        "market_id": "bigint",
        "region_id": "string",
        DATE: "date",
        "version": "int",
        "value": "double",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
    },
    (*RAW_RENT.keys, "version"),
)


def dedupe_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each pending rent load, keeping the last row per key by input order."""
    return history.deduplicate_per_load(scan_table(spark, data_dir, RENT_UPDATES))


def rent_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each revised rent, with its validity interval."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    versions = history.build_version_history(
        warehouse.read(RAW_RENT), warehouse.read(RENT_UPDATES)
    )
    return warehouse.replace(RENT_HISTORY, versions)


def rent_as_known(
    spark: SparkSession, data_dir: str, known_on: Sequence[date] = SNAPSHOT_DATES
) -> DataFrame:
    """Return point-in-time snapshots of each market's monthly median rent."""
    reader = TableReader(spark, data_dir)
    return history.rent_as_known(
        reader.read(RAW_RENT), reader.read(RENT_UPDATES), known_on
    )


def load_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserted, changed and unchanged observations in each rent load."""
    reader = TableReader(spark, data_dir)
    return history.summarize_load_changes(
        reader.read(RAW_RENT), reader.read(RENT_UPDATES)
    )


def index_restatement(
    spark: SparkSession, data_dir: str, earlier_as_of: date = EARLIER_AS_OF
) -> DataFrame:
    """Report how the months added since ``earlier_as_of`` restated past affordability scores."""
    affordability = load_mart(spark, data_dir, AFFORDABILITY_INDEX)
    return restatement.index_restatement(affordability, earlier_as_of)
