"""Test the error bounds of sketches and approximate nearest neighbours against exact results."""

import numpy as np
import pandas as pd
import pytest

from marketpanel.analysis import queries as analysis
from marketpanel.models import queries as models
from marketpanel.operators.neighbours import nearest_neighbours
from tests.support.compare import run_sql, run_named_sql
from tests.support.tables import make_dataframe, collect_sorted_tuples

RENTS_WITH_STATE_SQL = """
    SELECT coalesce(state_code, 'unknown') AS state, region_name, value,
           CAST(date_trunc('month', observation_date) AS DATE) AS month
    FROM raw_rent JOIN markets USING (market_id)
    WHERE value IS NOT NULL
"""


def rank_error(values, estimate, quantile):
    values = np.asarray(values)
    return max(
        quantile - np.mean(values <= estimate), np.mean(values < estimate) - quantile
    )


def run_grouped_sql(data_dir, sql, width):
    rows = [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]
    return {row[:width]: row[width:] for row in rows}


def test_market_median_rank_error_is_within_one_percent(spark, data_dir):
    groups = run_grouped_sql(
        data_dir,
        """SELECT market_id, CAST(date_trunc('month', observation_date) AS DATE), list(value)
           FROM raw_rent WHERE value IS NOT NULL GROUP BY ALL""",
        width=2,
    )
    for market_id, month, count, estimate in collect_sorted_tuples(
        analysis.approx_market_median(spark, data_dir)
    ):
        (values,) = groups.pop((market_id, month))
        assert count == len(values)
        assert rank_error(values, estimate, 0.5) <= 0.01
    assert not groups


def test_area_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    groups = run_grouped_sql(
        data_dir,
        f"""SELECT if(state IS NULL, 'nation', 'state'), coalesce(state, 'all'), month, list(value)
            FROM ({RENTS_WITH_STATE_SQL}) GROUP BY month, ROLLUP (state)""",
        width=3,
    )
    for row in collect_sorted_tuples(analysis.approx_rent_quantiles(spark, data_dir)):
        (values,), (count, *estimates) = groups.pop(row[:3]), row[3:]
        assert count == len(values)
        assert estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, (0.1, 0.5, 0.9, 0.99), strict=True):
            assert rank_error(values, estimate, quantile) <= 0.005
    assert not groups


def test_zip_coverage_is_within_five_percent(spark, data_dir):
    groups = run_grouped_sql(
        data_dir,
        f"""SELECT ['state_year', 'state', 'year', 'total'][grouping(state, year) + 1],
                   coalesce(state, 'all'), coalesce(year, 0), count(*), count(DISTINCT region_name)
            FROM (SELECT *, year(month) AS year FROM ({RENTS_WITH_STATE_SQL}))
            WHERE region_name IS NOT NULL GROUP BY CUBE (state, year)""",
        width=3,
    )
    for *group_key, row_count, zip_count in collect_sorted_tuples(
        analysis.approx_zip_coverage(spark, data_dir)
    ):
        exact_row_count, exact_zip_count = groups.pop(tuple(group_key))
        assert row_count == exact_row_count
        assert abs(zip_count - exact_zip_count) <= max(2, 0.05 * exact_zip_count)
    assert not groups


def recall(neighbours_df, vectors: pd.DataFrame, k: int) -> float:
    """Validate the shape and distances of a nearest-neighbour result and return recall@k."""
    expected_count = min(k, len(vectors) - 1)
    result = pd.DataFrame(
        collect_sorted_tuples(neighbours_df),
        columns=["id", "position", "neighbour", "distance"],
    )
    assert sorted(result["id"]) == sorted(list(vectors.index) * expected_count)
    matrix, hits = vectors.to_numpy(), 0
    for point_id, rows in result.groupby("id"):
        distances = np.linalg.norm(
            matrix - matrix[vectors.index.get_loc(point_id)], axis=1
        )
        pairs = list(zip(rows["distance"], rows["neighbour"]))
        assert list(rows["position"]) == list(range(1, expected_count + 1))
        assert pairs == sorted(set(pairs)) and point_id not in set(rows["neighbour"])
        assert np.allclose(
            rows["distance"], distances[vectors.index.get_indexer(rows["neighbour"])]
        )
        hits += (
            rows["distance"]
            <= np.partition(distances, expected_count)[expected_count] + 1e-9
        ).sum()
    return hits / len(result) if expected_count else 1.0


def test_peer_markets_meet_recall_threshold(spark, data_dir):
    burden = run_named_sql(data_dir, "rent_burden").to_pandas(date_as_object=False)
    yearly_burden = burden.pivot_table(
        "rent_burden_pct", "market_id", burden["observation_date"].dt.year
    )
    profiles = yearly_burden[list(range(2015, 2024))].dropna()
    assert recall(models.approx_peer_markets(spark, data_dir), profiles, 5) >= 0.9


def points(spark, vectors):
    return make_dataframe(
        spark,
        "id bigint, vector array<double>",
        enumerate(np.asarray(vectors).tolist()),
    )


def test_neighbour_recall_across_blocks_with_duplicates_and_outlier(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 9)) * [20, 4, 2, 1.5, 1, 1, 1, 1, 1]
    vectors[::3] = vectors[0]
    vectors[1] *= 1e4
    neighbours_df = nearest_neighbours(points(spark, vectors), 5, block_points=64)
    assert recall(neighbours_df, pd.DataFrame(vectors), 5) >= 0.95


def test_returns_all_other_points_when_k_exceeds_point_count(spark):
    vectors = [[0.0, 0.0], [3.0, 4.0], [-3.0, 4.0]]
    assert (
        recall(nearest_neighbours(points(spark, vectors), 5), pd.DataFrame(vectors), 5)
        == 1
    )


@pytest.mark.parametrize("size", [0, 1])
def test_returns_no_neighbours_for_fewer_than_two_points(spark, size):
    assert nearest_neighbours(points(spark, np.zeros((size, 2))), 5).isEmpty()
