"""Shared decoder logic: fault flagging, receipts and all-or-nothing delivery validation.

A decoder turns deliveries into *records*, at least one per delivery. It must not raise or drop
input columns. A record is marked ``wanted`` if it is an observation, and has a ``fault`` if it
fails validation. A single fault rejects the entire delivery.

To implement a decoder, parse the body, explode it with an ``_outer`` function to get a
``position``, add the date, value and feed-specific columns, mark invalid records with
:func:`flag_faults`, and finish with :func:`to_observations`.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    expr,
    format_string,
    lit,
    when,
    zeroifnull,
)

from marketpanel.operators.skew import broadcast_if_small
from marketpanel.sources.deliveries import HTTP_OK
from marketpanel.storage.scratch import materialize, store_with_metrics

log = logging.getLogger(__name__)

Decoder = Callable[[DataFrame], DataFrame]

RECEIPT_COLUMNS = {
    "feed": "string",
    "landed_id": "bigint",
    "request_key": "string",
    "landed_at": "timestamp",
    "observations": "bigint",
    "stage": "string",
    "reason": "string",
}
_DELIVERY_ID_COLUMNS = ("feed", "landed_id", "request_key", "landed_at")
_VALIDATION_COLUMNS = ("fetched", "fault", "wanted")


class UndecodableFeed(RuntimeError):
    """Raised when an entire feed is missing, or its decoder fails or violates the contract.

    Not raised for malformed payloads, or for storage or cluster failures.
    """


def flag_faults(records: DataFrame, *faults: tuple[Column, str | Column]) -> DataFrame:
    """Set ``fault`` from the first matching ``(condition, reason)``, keeping existing faults."""
    reasons = (when(condition, reason) for condition, reason in faults)
    return records.withColumn("fault", coalesce("fault", *reasons))


def format_fault_reason(message: str, text: Column) -> Column:
    """Format a fault reason with the position and first 80 characters of the invalid text."""
    return format_string(f"{message} at position %s: %.80s", "position", text)


def to_observations(
    records: DataFrame, unit: Column | str, adjusted: bool, wanted: Column
) -> DataFrame:
    """Add the provenance columns shared by all feeds and flag which records are observations."""
    return records.withColumns(
        {
            "source": col("feed"),
            "unit": lit(unit),
            "is_seasonally_adjusted": lit(adjusted),
            "loaded_at": col("landed_at"),
            "wanted": coalesce(wanted, lit(False)),
        }
    )


def run_decoder(
    decoder: Decoder, deliveries: DataFrame, output_columns: Sequence[str] = ()
) -> DataFrame:
    """Flag fetch failures and run the decoder.

    Returns the delivery ID and validation columns, plus any ``output_columns`` the decoder emits.
    """
    status = col("http_status")
    flagged = flag_faults(
        deliveries.withColumn("fault", lit(None).cast("string")),
        (status.isNull(), "the request got no response"),
        (
            status != HTTP_OK,
            format_string("the request ended with HTTP status %d", status),
        ),
        (col("body").isNull() & col("content").isNull(), "nothing was delivered"),
    )
    records = decoder(flagged.withColumn("fetched", col("fault").isNull()))
    available_columns = (
        column for column in output_columns if column in records.columns
    )
    return records.select(
        *dict.fromkeys(
            [*_DELIVERY_ID_COLUMNS, *_VALIDATION_COLUMNS, *available_columns]
        )
    )


def build_receipts(records: DataFrame) -> DataFrame:
    """Return one row per delivery with its observation count, or its rejection stage and reason."""
    # Pre-aggregate so the pass over all records stays a hash aggregate; taking the minimum of a
    # string column would force a sort aggregate.
    counts = records.groupBy(*_DELIVERY_ID_COLUMNS, "fetched", "fault").agg(
        count_if("wanted").alias("rows")
    )
    is_rejected = F.min("fault").isNotNull()
    return counts.groupBy(*_DELIVERY_ID_COLUMNS).agg(
        when(is_rejected, 0).otherwise(F.sum("rows")).alias("observations"),
        when(~bool_and("fetched"), "fetch").when(is_rejected, "decode").alias("stage"),
        F.min("fault").alias("reason"),
    )


@dataclass(frozen=True)
class DecodeResult:
    """The result of decoding a set of deliveries. ``rows`` counts the accepted observations."""

    records: DataFrame
    receipts: DataFrame
    payloads: int
    rejected: int
    rows: int

    @property
    def wanted(self) -> DataFrame:
        """All observation records, including those from rejected deliveries."""
        return self.records.filter("wanted")

    @property
    def accepted(self) -> DataFrame:
        """Records from deliveries that passed validation."""
        rejected_ids = self.receipts.filter("reason IS NOT NULL").select("landed_id")
        rejected_ids = broadcast_if_small(rejected_ids, self.rejected)
        return self.records.join(rejected_ids, "landed_id", "left_anti")

    @property
    def observations(self) -> DataFrame:
        """Observations from accepted deliveries, including duplicates."""
        return self.accepted.filter("wanted").drop(
            "feed", "request_key", "landed_at", *_VALIDATION_COLUMNS
        )


def validate_deliveries(
    feed: str, records: DataFrame, store: Callable[[DataFrame], DataFrame] = materialize
) -> DecodeResult:
    """Validate each delivery in materialized ``records`` and write the receipts with ``store``."""
    receipts, counts = store_with_metrics(
        store,
        build_receipts(records),
        payloads=count("*"),
        rejected=count("reason"),
        empty=expr("count_if(reason IS NULL AND observations = 0)"),
        rows=zeroifnull(F.sum("observations")),
    )
    num_payloads = counts["payloads"]
    num_rejected = counts["rejected"]
    num_empty = counts["empty"]
    level = logging.WARNING if num_rejected else logging.INFO
    log.log(
        level,
        "%s: %d deliveries, %d rejected, %d empty",
        feed,
        num_payloads,
        num_rejected,
        num_empty,
    )
    return DecodeResult(records, receipts, num_payloads, num_rejected, counts["rows"])
