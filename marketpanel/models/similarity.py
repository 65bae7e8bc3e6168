"""Which markets are alike, and which parts of the index move together."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    expr,
    get,
    lit,
    map_from_arrays,
    median,
    sqrt,
    stddev_pop,
    when,
)

from marketpanel.functions.statistics import pearson, is_non_constant
from marketpanel.marts.derived import COMPONENTS, with_scores
from marketpanel.operators.filters import filter_years, filter_all_not_null
from marketpanel.operators.neighbours import nearest_neighbours
from marketpanel.schemas import DATE, UNEMPLOYMENT, Table
from marketpanel.storage.scratch import materialize

INDEX_FEATURES = ("rent_burden_pct", "supply_response_rate")
SUPPLY_FEATURES = ("rent_growth_3m_pct", "labor_force_growth_3m_pct", UNEMPLOYMENT)
SEGMENT_FEATURES = (*INDEX_FEATURES, *SUPPLY_FEATURES)

# K-means draws its start per partition, so the layout is fixed by the data and not by the cluster.
MARKETS_PER_PARTITION = 500_000
MIN_PARTITIONS = 4
MAX_STARTS = 5
# Sums differ in their last digits with the order of tasks; fewer digits make results repeatable.
MOMENT_DIGITS = 12

PRINCIPAL_COMPONENTS = Table(
    "index_principal_components",
    {
        "component": "int",
        "variance_share": "double",
        **{f"{name}_loading": "double" for name in COMPONENTS},
    },
    ("component",),
)


def find_peer_markets(
    burden: DataFrame, years: tuple[int, int], peers: int = 5
) -> DataFrame:
    """For each market with a burden in all the years, the others with the closest yearly means."""
    first, last = years
    means = {
        f"mean_{year}": avg(when(F.year(DATE) == year, col("rent_burden_pct")))
        for year in range(first, last + 1)
    }
    # One market's months are added in date order, so that its profile is the same on every run.
    ordered = (
        filter_years(burden, *years).repartition("market_id").sortWithinPartitions(DATE)
    )
    yearly = ordered.groupBy("market_id").agg(
        *(mean.alias(name) for name, mean in means.items())
    )
    profiles = filter_all_not_null(yearly, list(means)).select(
        "market_id", array(*means)
    )
    found = nearest_neighbours(profiles.toDF("id", "vector"), peers)
    return found.toDF("market_id", "position", "peer_market_id", "distance")


def _median_by_market(mart: DataFrame, traits: Sequence[str]) -> DataFrame:
    """Each market's medians. A group is one market's months, which the calendar bounds."""
    medians = mart.groupBy("market_id").agg(
        *(median(trait).alias(trait) for trait in traits)
    )
    return filter_all_not_null(medians, traits)


def _round_significant(value: float) -> float:
    return float(f"{value:.{MOMENT_DIGITS}g}")


def _standardize_features(traits: DataFrame, markets: int) -> DataFrame:
    """Add ``point``: the traits in standard deviations from their mean; 0 for a constant one."""
    moments = traits.agg(
        *(
            array(avg(trait), when(is_non_constant(trait), stddev_pop(trait)))
            for trait in SEGMENT_FEATURES
        )
    ).first()
    scores = (
        (
            (col(trait) - _round_significant(mean)) / _round_significant(spread)
            if spread
            else lit(0.0)
        )
        for trait, (mean, spread) in zip(SEGMENT_FEATURES, moments)
    )
    partitions = max(MIN_PARTITIONS, markets // MARKETS_PER_PARTITION)
    laid_out = traits.repartition(partitions, "market_id").sortWithinPartitions(
        "market_id"
    )
    return laid_out.withColumn("point", array(*scores))


def _distances(centres: Iterable[Sequence[float]]) -> Column:
    """An array with the distance from ``point`` to each centre."""

    def to(centre: Sequence[float]) -> Column:
        squares = (
            f"pow(point[{axis}] - ({value!r}D), 2)" for axis, value in enumerate(centre)
        )
        return sqrt(expr(" + ".join(squares)))

    return array(*map(to, centres))


def _fit_centroids(points: DataFrame, segments: int) -> list[list[float]]:
    """The centres that k-means finds, or the distinct points if there are no more than that."""
    distinct = points.select("point").distinct().take(segments + 1)
    if len(distinct) <= segments:
        return sorted(row.point for row in distinct)
    vectors = points.select(array_to_vector("point").alias("features"))
    # A start can leave a segment empty; the next seed gets another try.
    for seed in range(MAX_STARTS):
        fit = KMeans(k=segments, seed=seed, initSteps=segments, maxIter=100).fit(
            vectors
        )
        if all(fit.summary.clusterSizes):
            break
    return sorted(
        [_round_significant(value) for value in centre]
        for centre in fit.clusterCenters()
    )


def market_segments(
    affordability: DataFrame, supply: DataFrame, segments: int = 5
) -> DataFrame:
    """Sort markets into types by k-means on their five typical traits, standardized.

    Segments are numbered by rising rent burden. ``distance`` is that to the segment's mean.
    """
    traits = materialize(
        _median_by_market(affordability, INDEX_FEATURES).join(
            _median_by_market(supply, SUPPLY_FEATURES), "market_id"
        )
    )
    markets = traits.count()
    if not markets:
        return traits.withColumns({"segment": lit(0), "distance": lit(0.0)})
    points = _standardize_features(traits, markets)
    nearest = array_position("distances", array_min("distances")).cast("int") - 1
    measured = points.withColumn(
        "distances", _distances(_fit_centroids(points, segments))
    )
    assigned = measured.withColumn("segment", nearest)

    # The fit stops just short of convergence, so its centres aren't quite the segments' means.
    mean = array(*(avg(get("point", axis)) for axis in range(len(SEGMENT_FEATURES))))
    used, means = zip(*sorted(assigned.groupBy("segment").agg(mean).collect()))
    to_means = _distances(
        [_round_significant(value) for value in centre] for centre in means
    )
    distance = map_from_arrays(lit(list(used)), to_means)[col("segment")]
    return assigned.select(
        "market_id", *SEGMENT_FEATURES, "segment", distance.alias("distance")
    )


def principal_components(affordability: DataFrame) -> DataFrame:
    """The principal components of the four scores' correlations over all markets and months."""
    names = list(COMPONENTS)
    pairs = list(combinations(range(len(names)), 2))
    scores = filter_all_not_null(with_scores(affordability), names)
    rows, *correlations = scores.agg(
        count("*"), *(pearson(col(names[i]), col(names[j])) for i, j in pairs)
    ).first()
    if not rows:
        return PRINCIPAL_COMPONENTS.of(affordability.sparkSession, [])

    matrix = np.eye(len(names))
    for (i, j), correlation in zip(pairs, correlations):
        matrix[i, j] = matrix[j, i] = correlation
    variances, vectors = np.linalg.eigh(matrix)
    components = []
    for number, (variance, vector) in enumerate(
        zip(variances[::-1], vectors.T[::-1]), start=1
    ):
        loadings = vector * np.sign(vector[np.abs(vector).argmax()])
        components.append(
            (number, max(float(variance), 0.0) / len(names), *loadings.tolist())
        )
    return PRINCIPAL_COMPONENTS.of(affordability.sparkSession, components)
