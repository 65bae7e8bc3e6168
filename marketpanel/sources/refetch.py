"""Find requests to retry because no delivery has been accepted since their last rejection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, max_by, struct, when

from marketpanel.operators.joins import join_lookup
from marketpanel.schemas import Table

REFETCH_QUEUE = Table(
    "refetch_queue",
    {
        "feed": "string",
        "request_key": "string",
        "county_code": "string",
        "landed_id": "bigint",
        "stage": "string",
        "attempts": "bigint",
        "first_failed_at": "timestamp",
        "last_failed_at": "timestamp",
    },
    ("feed", "landed_id", "county_code"),
)


def find_requests_to_refetch(
    receipts: DataFrame, survey_requests: DataFrame
) -> DataFrame:
    """Return still-failing requests with their latest rejection and consecutive failure count.

    A request is identified by feed, request key and, for the survey feed, each county in the fetch
    log. A delivery that can't be traced to a request forms its own group, so no later delivery
    can resolve it.
    """
    counties = survey_requests.selectExpr(
        "'survey' AS feed", "payload_id AS landed_id", "county_code"
    ).distinct()
    is_unmatched = expr(
        "request_key IS NULL OR feed = 'survey' AND county_code IS NULL"
    )
    request = struct(
        "feed",
        "request_key",
        coalesce("county_code", lit("")).alias("county_code"),
        when(is_unmatched, col("landed_id")).alias("alone"),
    )
    attempts = receipts.join(counties, ["feed", "landed_id"], "left").select(
        request.alias("request"),
        struct("landed_at", "landed_id").alias("turn"),
        "stage",
    )
    latest_accepted = (
        attempts.filter("stage IS NULL")
        .groupBy("request")
        .agg(F.max("turn").alias("mended"))
    )
    unresolved = (
        join_lookup(
            attempts.filter("stage IS NOT NULL"), latest_accepted, ["request"], "left"
        )
        .filter("mended IS NULL OR turn > mended")
        .groupBy("request")
        .agg(
            max_by(struct("turn.landed_id", "stage"), "turn").alias("last"),
            count("*").alias("attempts"),
            F.min("turn.landed_at").alias("first_failed_at"),
            F.max("turn.landed_at").alias("last_failed_at"),
        )
    )
    return REFETCH_QUEUE.conform(unresolved.select("*", "request.*", "last.*"))
