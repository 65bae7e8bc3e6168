"""Link 64-bit fingerprints by Hamming distance using a Gray-order hierarchical index.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries
Over MapReduce". Neighbours in Gray order share most of their leading bits. Each internal node
stores the bits common to all its descendants as two masks: ``ones`` and ``zeros``. Deeper nodes fix
more bits, which tightens the lower bound on the distance between two nodes. Once that bound exceeds
the maximum distance, the pair of subtrees is pruned.

To distribute the search, fingerprints are replicated to buckets so that every near-duplicate pair
shares at least one. Each bucket is indexed in a single task unless it is skewed. Spark sorts skewed
buckets into pages and traverses the upper index levels, and tasks compare two pages at a time.
There are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_and,
    col,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from marketpanel.llm.corpus import get_shuffle_partitions
from marketpanel.operators.skew import broadcast_if_small, repartition_for_compute
from marketpanel.storage.scratch import materialize

PAGE_SIZE = 50_000
TARGET_BUCKET_SIZE = 512
FAN_OUT = 16

_PREFIX_SHIFTS = (1, 2, 4, 8, 16, 32)
_PAIR_BATCH_SIZE = 100_000


def gray_rank(fingerprint: Column) -> Column:
    """Return the fingerprint's reflected Gray code rank, offset to sort as a signed integer."""
    for shift in _PREFIX_SHIFTS:
        fingerprint = fingerprint.bitwiseXOR(shiftrightunsigned(fingerprint, shift))
    return fingerprint.bitwiseXOR(lit(-(1 << 63)))


def build_bucket_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Build signed bitmasks so that fingerprints within ``max_distance`` match under at least one.

    If the bits are split into ``max_distance + n`` blocks, at least ``n`` match exactly. Larger
    inputs use a larger ``n``, giving more and wider masks, which keeps the typical bucket small.
    """
    num_matching = 1
    while num_fingerprints > TARGET_BUCKET_SIZE * 2 ** (
        64 * num_matching / (max_distance + num_matching)
    ):
        num_matching += 1
    blocks = np.array_split(np.int64(1) << np.arange(64), max_distance + num_matching)
    return [
        int(np.bitwise_or.reduce(np.concatenate(c)))
        for c in combinations(blocks, num_matching)
    ]


def _find_near_duplicate_pairs(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for near-duplicate fingerprints in the same bucket.

    The input must be sorted by bucket and Gray rank. The search uses a binary tree over the input,
    padded to a power of two by repeating the last element.
    """
    count = len(fingerprints)
    padded_indices = np.minimum(np.arange(1 << (count - 1).bit_length()), count - 1)
    min_bucket = max_bucket = buckets[padded_indices]
    ones = fingerprints[padded_indices]
    zeros = ~fingerprints[padded_indices]
    levels, stack = [], []
    while len(ones) > 1:
        left_nodes = np.arange(0, len(ones), 2)
        stack.append((len(levels), left_nodes, left_nodes + 1))
        levels.append((min_bucket, max_bucket, ones, zeros))
        min_bucket = min_bucket[::2]
        max_bucket = max_bucket[1::2]
        ones = ones[::2] & ones[1::2]
        zeros = zeros[::2] & zeros[1::2]
    while stack:
        height, left, right = stack.pop()
        min_bucket, max_bucket, ones, zeros = levels[height]
        min_distance = np.bitwise_count(
            ones[left] & zeros[right] | zeros[left] & ones[right]
        )
        is_candidate = (min_distance <= max_distance) & (
            max_bucket[left] == min_bucket[right]
        )
        is_candidate &= right << height < count
        left, right = left[is_candidate], right[is_candidate]
        if not height:
            yield left, right
            continue
        for start in range(0, len(left), _PAIR_BATCH_SIZE):
            a, b = (
                2 * side[start : start + _PAIR_BATCH_SIZE, None]
                for side in (left, right)
            )
            stack.append(
                (height - 1, (a + [0, 0, 1, 1]).ravel(), (b + [0, 1, 0, 1]).ravel())
            )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's sets in place in a union-find forest with full path compression."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents


def _link_buckets(members: DataFrame, max_distance: int) -> DataFrame:
    """Find near duplicates in each ``task``'s buckets and link each to its component's root."""

    def build_edges(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("bucket", "ascending"), ("rank", "ascending")])
        buckets = rows["bucket"].to_numpy()
        fingerprints = rows["fingerprint"].to_numpy()
        roots = np.arange(len(rows))
        for pairs in _find_near_duplicate_pairs(
            buckets, fingerprints.view(np.uint64), max_distance
        ):
            _union_pairs(roots, *pairs)
        is_non_root = fingerprints != fingerprints[roots]
        return pa.table(
            {
                "member": fingerprints[is_non_root],
                "anchor": fingerprints[roots[is_non_root]],
            }
        )

    ranked = repartition_for_compute(members, "task").withColumn(
        "rank", gray_rank(col("fingerprint"))
    )
    return ranked.groupBy("task").applyInArrow(build_edges, "member long, anchor long")


def _find_candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Traverse each bucket's page index top-down and return the page pairs that can't be pruned."""
    widths = [1]
    last_page = pages.agg(F.max("number")).first()[0]
    while widths[-1] * FAN_OUT <= last_page:
        widths.append(widths[-1] * FAN_OUT)
    pairs = pages.selectExpr("bucket", "0L AS a", "0L AS b").distinct()
    for width in reversed(widths):
        nodes = (
            pages.groupBy("bucket", expr(f"number DIV {width} AS node"))
            .agg(bit_and("ones"), bit_and("zeros"))
            .withColumn("parent", expr(f"node DIV {FAN_OUT}"))
        )
        for side in "ab":
            children = nodes.toDF(
                "bucket", f"{side}_child", f"{side}_ones", f"{side}_zeros", side
            )
            pairs = pairs.join(children, ["bucket", side])
        min_distance = expr("bit_count(a_ones & b_zeros | a_zeros & b_ones)")
        candidates = pairs.filter("a_child <= b_child").filter(
            min_distance <= max_distance
        )
        pairs = candidates.selectExpr("bucket", "a_child AS a", "b_child AS b")
    return pairs


def _split_skewed_buckets(
    members: DataFrame, max_distance: int, page_size: int
) -> DataFrame:
    """Split skewed buckets into buckets of one or two pages, each with its own ``task``."""
    sorted_members = members.orderBy("bucket", gray_rank(col("fingerprint")))
    page = expr(f"monotonically_increasing_id() DIV {page_size}")
    paged = materialize(sorted_members.withColumn("page", page))
    pages = materialize(
        paged.groupBy("bucket", "page")
        .agg(
            expr("bit_and(fingerprint) AS ones"), expr("bit_and(~fingerprint) AS zeros")
        )
        .withColumn(
            "number",
            row_number().over(Window.partitionBy("bucket").orderBy("page")) - 1,
        )
    )
    task_pages = _find_candidate_page_pairs(pages, max_distance).select(
        "bucket",
        xxhash64("bucket", "a", "b").alias("task"),
        explode(array_distinct(array("a", "b"))).alias("number"),
    )
    task_rows = paged.join(
        task_pages.join(pages, ["bucket", "number"]).hint("merge"), ["bucket", "page"]
    )
    return task_rows.select("fingerprint", col("task").alias("bucket"), "task")


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return ``member`` to ``anchor`` edges with the near-duplicate graph's connected components.

    The input must be a materialized table of distinct ``fingerprint`` values. A near-duplicate
    cluster produces about one edge per member per bucket, rather than all pairwise edges.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    num_fingerprints = fingerprints.count()
    masks = build_bucket_masks(num_fingerprints, max_distance)
    bucket_keys = (
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    )
    members = fingerprints.select(
        "fingerprint", explode(array(*bucket_keys)).alias("bucket")
    )
    num_tasks = max(
        num_fingerprints * len(masks) // page_size, 4 * get_shuffle_partitions(members)
    )
    task_rows = members.withColumn("task", pmod("bucket", lit(num_tasks)))

    skewed_buckets = materialize(
        members.groupBy("bucket").count().filter(col("count") > page_size)
    )
    if num_skewed := skewed_buckets.count():
        skewed_buckets = broadcast_if_small(skewed_buckets.select("bucket"), num_skewed)
        skewed_members = members.join(skewed_buckets, "bucket", "left_semi")
        split_rows = _split_skewed_buckets(skewed_members, max_distance, page_size)
        task_rows = task_rows.join(skewed_buckets, "bucket", "left_anti").unionByName(
            split_rows
        )
    return materialize(_link_buckets(task_rows, max_distance).distinct())
