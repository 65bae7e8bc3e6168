"""Approximate nearest neighbours in near-linear time.

Points that are close in space tend to be close along a Z-order curve (Zhang, Li and Jestes,
"Efficient Parallel kNN Joins for Large Data in MapReduce"). The points are sorted along several
randomly rotated curves, and each is compared only within its block of consecutive points. Blocks
are assigned by rank, so their size is independent of cluster density. Curves are added until the
result converges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, row_number, sqrt, struct

from marketpanel.operators.ranks import rank_large_groups
from marketpanel.session import task_function
from marketpanel.storage.scratch import materialize

BLOCK_POINTS = 256
CURVES_PER_PASS = 8

# Stop when the second half of a pass contributes at most this fraction of the result.
CONVERGENCE_THRESHOLD = 0.02

_BITS = 32


def z_order(vectors: np.ndarray, radius: float, curve: int) -> list[bytes]:
    """Compute Z-order keys by interleaving the bits of the rotated and shifted coordinates."""
    num_points, num_dims = vectors.shape
    rng = np.random.default_rng(curve)
    rotation, _ = np.linalg.qr(rng.normal(size=(num_dims, num_dims)))
    normalized = (vectors @ rotation / radius + 1 + rng.random(num_dims)) / 3
    quantized = np.ascontiguousarray(
        np.clip(normalized, 0, 1) * (2**_BITS - 1)
    ).astype(">u4")
    bits = np.unpackbits(quantized.view(np.uint8), axis=1).reshape(
        num_points, num_dims, _BITS
    )
    interleaved = bits.transpose(0, 2, 1).reshape(num_points, -1)
    return [key.tobytes() for key in np.packbits(interleaved, axis=1)]


@task_function
def _assign_z_order(
    curves: range, radius: float, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        vectors = np.stack(batch["vector"])
        for curve in curves:
            yield batch.assign(curve=curve, z=z_order(vectors, radius, curve))


@task_function
def _nearest_in_block(k: int, block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values("id")
    ids = block["id"].to_numpy()
    vectors = np.stack(block["vector"])
    squared_distances = sum(
        np.subtract.outer(coords, coords) ** 2 for coords in vectors.T
    )
    np.fill_diagonal(squared_distances, np.inf)
    nearest = np.argsort(squared_distances, axis=1, kind="stable")[
        :, : min(k, len(ids) - 1)
    ]
    return pd.DataFrame(
        {
            "id": np.repeat(ids, nearest.shape[1]),
            "neighbour": ids[nearest].ravel(),
            "distance": np.sqrt(
                np.take_along_axis(squared_distances, nearest, axis=1)
            ).ravel(),
            "curve": block["curve"].iloc[0],
        }
    )


def _find_candidate_pairs(
    points: DataFrame, curves: range, radius: float, k: int, num_blocks: int
) -> DataFrame:
    with_z_order = points.mapInPandas(
        partial(_assign_z_order, curves, radius),
        "id bigint, vector array<double>, curve int, z binary",
    )
    with_sort_key = materialize(with_z_order).withColumn("place", struct("z", "id"))
    ranked = rank_large_groups(with_sort_key, ["curve"], "place")
    blocked = ranked.selectExpr(
        "id", "vector", "curve", f"smaller * {num_blocks} DIV peers AS block"
    )
    return blocked.groupBy("curve", "block").applyInPandas(
        lambda block: _nearest_in_block(k, block),
        "id bigint, neighbour bigint, distance double, curve int",
    )


def _top_k_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    """Return each point's ``k`` nearest distinct neighbours and the first curve that found each."""
    window = Window.partitionBy("id").orderBy("distance", "curve", "neighbour")
    distinct_pairs = pairs.groupBy("id", "neighbour").agg(
        F.min("distance").alias("distance"), F.min("curve").alias("curve")
    )
    ranked = distinct_pairs.withColumn("rank", row_number().over(window))
    return ranked.where(col("rank") <= k).drop("rank")


def nearest_neighbours(
    points: DataFrame, k: int, block_points: int = BLOCK_POINTS
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours per ``(id, vector)``, or all others if fewer exist.

    Returns ``(id, position, neighbour, distance)`` with exact Euclidean distances. The result is
    deterministic.
    """
    points = materialize(points.select("id", "vector"))
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))
    num_points, radius = points.agg(F.count("*"), F.max(norm)).first()
    num_blocks = max(1, num_points // max(block_points, k + 1))

    top_k = None
    for first_curve in count(step=CURVES_PER_PASS):
        candidates = _find_candidate_pairs(
            points,
            range(first_curve, first_curve + CURVES_PER_PASS),
            radius or 1.0,
            k,
            num_blocks,
        )
        top_k = materialize(
            _top_k_neighbours(
                candidates if top_k is None else top_k.unionByName(candidates), k
            )
        )
        second_half_count = top_k.where(
            col("curve") >= first_curve + CURVES_PER_PASS // 2
        ).count()
        if second_half_count <= CONVERGENCE_THRESHOLD * num_points * k:
            break
    position = row_number().over(
        Window.partitionBy("id").orderBy("distance", "neighbour")
    )
    return top_k.select("id", position.alias("position"), "neighbour", "distance")
