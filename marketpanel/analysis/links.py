"""Detection and grouping of overlapping markets that share a ZIP, county, series or region."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from marketpanel.functions.dates import period_start
from marketpanel.operators.components import (
    connected_components,
    count_neighbours,
    find_shared_groups,
)
from marketpanel.operators.joins import join_lookup
from marketpanel.operators.ranks import aggregate_ranked, median
from marketpanel.schemas import DATE
from marketpanel.storage.scratch import materialize


def _find_shared_codes(markets: DataFrame, market_codes: DataFrame) -> DataFrame:
    valid_codes = market_codes.filter("code <> ''").join(
        markets, "market_id", "left_semi"
    )
    return find_shared_groups(
        valid_codes.selectExpr(
            "market_id AS member", "struct(feed, code) AS group"
        ).distinct()
    )


def _assign_groups(markets: DataFrame, shared_codes: DataFrame) -> DataFrame:
    components = materialize(
        connected_components(shared_codes).toDF("market_id", "component")
    )
    component_stats = components.groupBy("component").agg(
        F.min("market_id").alias("smallest"), count("*").alias("members")
    )
    memberships = join_lookup(components, component_stats, ["component"])
    return markets.join(memberships, "market_id", "left").select(
        "market_id",
        coalesce("smallest", "market_id").alias("group_id"),
        coalesce("members", lit(1)).alias("group_size"),
    )


def group_overlapping_markets(markets: DataFrame, market_codes: DataFrame) -> DataFrame:
    """Group overlapping markets into connected components, each keyed by its smallest market id."""
    return _assign_groups(markets, _find_shared_codes(markets, market_codes))


def linked_markets(markets: DataFrame, market_codes: DataFrame) -> DataFrame:
    """Extend :func:`group_overlapping_markets` with a count of markets directly sharing a code."""
    shared_codes = _find_shared_codes(markets, market_codes)
    link_counts = count_neighbours(shared_codes).toDF("market_id", "direct_links")
    return (
        _assign_groups(markets, shared_codes)
        .join(link_counts, "market_id", "left")
        .fillna({"direct_links": 0})
    )


def compute_regional_rent(raw_rent: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute the exact monthly median rent per group of linked markets, deduplicated by ZIP.

    ``repeated_rows`` counts the duplicate rows that a plain union of the markets would include.
    """
    valid_rents = raw_rent.filter("value > 0 AND region_name IS NOT NULL")
    valid_rents = valid_rents.select("market_id", "region_name", DATE, "value")
    group_rents = join_lookup(
        valid_rents, groups.select("market_id", "group_id"), ["market_id"]
    )
    deduplicated_rents = group_rents.groupBy(
        "group_id", period_start().alias(DATE), "region_name"
    ).agg(F.max("value").alias("rent"), (count("*") - 1).alias("repeats"))
    return aggregate_ranked(
        materialize(deduplicated_rents),
        ["group_id", DATE],
        "rent",
        ranked=[median("rent").alias("median_rent")],
        plain=[count("*").alias("zip_count"), F.sum("repeats").alias("repeated_rows")],
    )
