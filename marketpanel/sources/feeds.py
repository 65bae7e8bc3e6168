"""Feed registry: the landing table, decoder and raw table for each feed."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException, PythonException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from marketpanel import schemas
from marketpanel.quality.checks import (
    ContractViolation,
    null_counts,
    check_null_counts,
    require_columns,
)
from marketpanel.schemas import OBSERVATION_NOT_NULL, Table
from marketpanel.settings import LAST_SURVEY_YEAR
from marketpanel.sources.crosswalk import Listings, assign_market, assign_market_by_name
from marketpanel.sources.decoding import (
    RECEIPT_COLUMNS,
    Decoder,
    UndecodableFeed,
    run_decoder,
)
from marketpanel.sources.deliveries import (
    DELIVERIES,
    list_empty_files,
    file_deliveries,
    list_files,
)
from marketpanel.sources.labor_json import decode_labor_json
from marketpanel.sources.rent_csv import decode_rent_csv
from marketpanel.sources.sales_tsv import decode_sales_tsv
from marketpanel.sources.series_json import decode_series_json
from marketpanel.sources.survey_matrix import decode_survey_matrix
from marketpanel.storage.scratch import materialize, store_with_metrics
from marketpanel.storage.warehouse import COMPRESSION

# SQLSTATE prefixes for data exceptions and for errors raised explicitly by an expression.
_DATA_ERROR_SQL_STATES = ("22", "P0001")


@dataclass(frozen=True)
class Feed:
    """Ingestion configuration for a single feed.

    Attributes:
        landing: the landing table for its payloads or files.
        table: the target raw table, whose keys form the upsert key.
        code: the decoded column that ``assign`` joins to markets on; None for a national feed.
        body_order: the decoded columns that order observations within a delivery.
    """

    name: str
    landing: Table
    decoder: Decoder
    table: Table
    code: str | None = None
    assign: Callable[[DataFrame, Listings, str], DataFrame] = assign_market
    body_order: tuple[str, ...] = ("position",)

    @property
    def order(self) -> tuple[str, ...]:
        """Sort columns for deduplicating incoming observations; the last row per key is kept."""
        return ("loaded_at", "landed_id", *self.body_order)

    @property
    def incoming(self) -> Table:
        """The staging table for the decoded batch awaiting load."""
        return Table(f"incoming_{self.name}", self.table.columns, self.table.keys)

    @property
    def receipts(self) -> Table:
        """The audit table that records the outcome of each delivery."""
        return Table(f"receipts_{self.name}", RECEIPT_COLUMNS, DELIVERIES.keys)

    @property
    def quarantine(self) -> Table:
        """The quarantine table for rejected deliveries, including their content."""
        columns = {**DELIVERIES.columns, "stage": "string", "reason": "string"}
        return Table(f"quarantine_{self.name}", columns, DELIVERIES.keys)

    @property
    def decoded_columns(self) -> list[str]:
        """Required decoder output: sort columns and raw columns not supplied by the market join."""
        market_columns = {"market_id"}
        if "geography" not in (self.code, *self.table.keys):
            market_columns.add("geography")
        return [
            name
            for name in (*self.order, *self.table.columns)
            if name not in market_columns
        ]

    def deliveries_of(self, files: DataFrame) -> DataFrame:
        """Convert a table or stream of whole files to deliveries for this feed."""
        return file_deliveries(
            files, self.name, binary="content" in self.landing.columns
        )

    def read_files(self, spark: SparkSession, path: str) -> DataFrame:
        """Read all files under ``path``, including empty ones, as deliveries for this feed."""
        files = list_files(spark, path)
        return self.deliveries_of(files.unionByName(list_empty_files(files)))

    def decode(
        self, deliveries: DataFrame, extra_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Parse the deliveries once, materialize the records and validate the observations.

        ``extra_columns`` lists additional decoder columns to keep. Errors caused by the decoder
        are raised as :class:`UndecodableFeed`; all other errors propagate unchanged.
        """
        required = self.decoded_columns
        try:
            records = run_decoder(self.decoder, deliveries, [*required, *extra_columns])
            require_columns(records.columns, required)
        except Py4JError:
            raise
        except Exception as error:
            raise UndecodableFeed(f"{type(error).__name__}: {error}") from error

        non_nullable = [
            name
            for name in (*self.table.keys, *OBSERVATION_NOT_NULL)
            if name in required
        ]
        null_metrics = null_counts(non_nullable, expr("wanted AND fault IS NULL"))
        store = partial(materialize, compression=COMPRESSION)
        try:
            records, counts = store_with_metrics(store, records, **null_metrics)
            check_null_counts(counts)
        except (ContractViolation, PySparkException) as error:
            if not _is_data_error(error):
                raise
            raise UndecodableFeed(f"{type(error).__name__}: {error}") from error
        return records

    def with_options(self, **options) -> Feed:
        """Return a copy with ``options`` bound to the decoder, ignoring unsupported ones."""
        supported = options.keys() & inspect.signature(self.decoder).parameters
        return replace(
            self,
            decoder=partial(self.decoder, **{key: options[key] for key in supported}),
        )


def _is_data_error(error: ContractViolation | PySparkException) -> bool:
    """Return whether bad data caused the failure, based on the error message or SQLSTATE."""
    if isinstance(error, PythonException):
        return not re.search(r"MemoryError|OSError|\[Errno", str(error))
    if isinstance(error, PySparkException):
        return (error.getSqlState() or "").startswith(_DATA_ERROR_SQL_STATES)
    return True


def register(registry: Mapping[str, Feed], *feeds: Feed) -> dict[str, Feed]:
    """Return a copy of ``registry`` with additional feeds, to pass to jobs as ``feeds``."""
    extended = dict(registry)
    for feed in feeds:
        if extended.setdefault(feed.name, feed) is not feed:
            raise ValueError(f"a feed named {feed.name!r} is already registered")
    return extended


FEEDS = register(
    {},
    Feed("cpi", schemas.API_PAYLOADS, decode_series_json, schemas.RAW_CPI),
    Feed(
        "permits",
        schemas.API_PAYLOADS,
        decode_series_json,
        schemas.RAW_PERMITS,
        "series_id",
    ),
    Feed(
        "labor",
        schemas.API_PAYLOADS,
        decode_labor_json,
        schemas.RAW_LABOR,
        "series_id",
        body_order=("series_position", "position"),
    ),
    Feed(
        "survey",
        schemas.API_PAYLOADS,
        decode_survey_matrix,
        schemas.RAW_SURVEY,
        "geography",
    ),
    Feed("rent", schemas.RENT_FILES, decode_rent_csv, schemas.RAW_RENT, "region_name"),
    Feed(
        "sales",
        schemas.SALES_FILES,
        decode_sales_tsv,
        schemas.RAW_SALES,
        "geography",
        assign=assign_market_by_name,
    ),
)


def with_history_start(
    feeds: Mapping[str, Feed], start: date, last_survey_year: int = LAST_SURVEY_YEAR
) -> dict[str, Feed]:
    """Return a registry whose decoders all begin at ``start``, each at its own time grain."""
    return {
        name: feed.with_options(start=start, end_year=last_survey_year)
        for name, feed in feeds.items()
    }


def select_feeds(feeds: Mapping[str, Feed], feed_name: str | None = None) -> list[Feed]:
    """Return all registered feeds, or only ``feed_name`` if given."""
    if feed_name is None:
        return list(feeds.values())
    if feed_name not in feeds:
        raise ValueError(f"unknown feed {feed_name!r}; choose from {', '.join(feeds)}")
    return [feeds[feed_name]]
