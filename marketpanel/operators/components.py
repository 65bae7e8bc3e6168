"""Graph algorithms on group memberships, where two members are adjacent if they share a group.

Input is a table of distinct ``(member, group)`` rows. Only small groups are expanded into all
member pairs, so groups can be arbitrarily large.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
    sort_array,
    xxhash64,
)

from marketpanel.operators.joins import join_skewed, join_lookup
from marketpanel.storage.scratch import materialize

# Groups up to this size are self-joined into pairs; larger groups are counted with bitmaps.
MAX_SMALL_GROUP_SIZE = 32


def find_shared_groups(memberships: DataFrame) -> DataFrame:
    """Return memberships of multi-member groups, with group ``size`` and ``anchor`` (min member)."""
    group_stats = memberships.groupBy("group").agg(
        F.count("*").alias("size"), F.min("member").alias("anchor")
    )
    return materialize(
        join_lookup(memberships, group_stats.filter("size > 1"), ["group"])
    )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader from itself and its neighbours by lowest seeded hash."""
    pairs = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, near)")
    leader = min_by("near", xxhash64("near", lit(seed)))
    return pairs.groupBy("node").agg(leader.alias("leader"))


def _relabel_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    joined = df.join(leaders.toDF(column, "next"), column, "left")
    return joined.withColumn(column, coalesce("next", column)).select(df.columns)


def connected_components(memberships: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each member returned by :func:`find_shared_groups`.

    Each iteration contracts nodes into their leaders and keeps only the edges between the remaining
    nodes (Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via Local Contractions").
    The graph shrinks by a constant factor per iteration, so long chains converge quickly. Each hash
    seed is used for two iterations: the first relabels a hub with the lowest-hash node in its
    neighbourhood, and the second merges all its neighbours into it, regardless of its degree.
    """
    edges = memberships.selectExpr("member AS a", "anchor AS b").filter("a <> b")
    contractions = []
    for iteration in count():
        leaders = materialize(_select_leaders(edges, iteration // 2))
        contractions.append(leaders)
        relabeled = _relabel_with_leaders(
            _relabel_with_leaders(edges, "a", leaders), "b", leaders
        ).filter("a <> b")
        edges = materialize(
            relabeled.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )
        if edges.isEmpty():
            break
    # Resolve labels backwards from the last (smallest) mapping so each table is joined only once.
    labels = contractions.pop()
    while contractions:
        labels = _relabel_with_leaders(contractions.pop(), "leader", labels)
    return labels.toDF("member", "component")


def _count_large_group_members(signatures: DataFrame) -> DataFrame:
    """Count the distinct members in the union of each set of large groups.

    Each group is encoded as bitmaps of its member IDs, with 32,768 IDs per bitmap. Each distinct
    set is counted once, however many members share it, by OR-ing the bitmaps of its groups. This
    avoids generating member pairs.
    """
    bitmaps = (
        signatures.select("number", explode("large").alias("group"))
        .groupBy("group", bitmap_bucket_number("number").alias("bucket"))
        .agg(bitmap_construct_agg(bitmap_bit_position("number")).alias("bitmap"))
    )
    group_sets = (
        signatures.select("large").distinct().withColumn("group", explode("large"))
    )
    return (
        group_sets.join(bitmaps, "group")
        .groupBy("large", "bucket")
        .agg(bitmap_count(bitmap_or_agg("bitmap")).alias("members"))
        .groupBy("large")
        .agg(F.sum("members").alias("reach"))
    )


def count_neighbours(
    memberships: DataFrame, size_threshold: int = MAX_SMALL_GROUP_SIZE
) -> DataFrame:
    """Return the exact count of distinct ``neighbours`` per member of :func:`find_shared_groups`."""
    small_groups = memberships.filter(col("size") <= size_threshold).select(
        "member", "group"
    )
    large_groups = memberships.filter(col("size") > size_threshold)
    pairs = small_groups.join(small_groups.toDF("other", "group"), "group").filter(
        "member <> other"
    )
    pairs = pairs.select("member", "other").distinct()
    if large_groups.isEmpty():
        return pairs.groupBy("member").agg(F.count("*").alias("neighbours"))

    group_sets = large_groups.groupBy("member").agg(
        sort_array(collect_list("group")).alias("large")
    )
    # Sort before assigning IDs so each group's members fall into few bitmap buckets.
    with_ids = group_sets.orderBy("large").withColumn(
        "number", monotonically_increasing_id() + 1
    )
    signatures = materialize(with_ids)
    large_group_counts = join_skewed(
        signatures, _count_large_group_members(signatures), ["large"]
    )
    small_group_only_pairs = (
        pairs.join(signatures, "member", "left")
        .join(
            signatures.selectExpr("member AS other", "large AS other_large"),
            "other",
            "left",
        )
        .filter("arrays_overlap(large, other_large) IS NOT TRUE")
    )
    return (
        large_group_counts.selectExpr("member", "reach - 1 AS found")
        .unionByName(small_group_only_pairs.selectExpr("member", "1L AS found"))
        .groupBy("member")
        .agg(F.sum("found").alias("neighbours"))
    )
