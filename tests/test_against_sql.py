"""Check that every query with a reference SQL statement matches DuckDB's result for it."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from marketpanel.catalog import discover_queries
from marketpanel.operators.skew import BROADCAST_SETTING
from marketpanel.sqltext import statement_files
from tests.support.compare import assert_same_rows, run_sql, run_named_sql
from tests.support.tables import make_dataframe, setting

QUERIES = discover_queries()
SQL_QUERY_NAMES = sorted(QUERIES.keys() & statement_files())

# Queries with skew handling, each with a row threshold at which only some keys are hot.
HOT_KEY_CASES = [
    ("monthly_metrics", 800),
    ("rent_as_known", 800),
    ("rent_distribution", 800),
    ("same_zip_rent_index", 800),
    ("zip_rent_premium", 800),
    ("load_change_audit", 100),
    ("rent_version_history", 100),
]


@pytest.fixture(scope="module")
def comparisons(spark, data_dir, request):
    """Run the selected comparisons concurrently, since they mostly wait when the data is small."""

    def compare(name):
        assert_same_rows(QUERIES[name](spark, data_dir), run_named_sql(data_dir, name))

    tests = (
        item
        for item in request.session.items
        if item.obj is test_query_matches_its_statement
    )
    selected = sorted({item.callspec.params["name"] for item in tests})
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(compare, name) for name in selected}


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_its_statement(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    ("name", "hot_key_rows"), HOT_KEY_CASES, indirect=["hot_key_rows"]
)
def test_hot_key_splitting_preserves_results(spark, awkward_dir, name, hot_key_rows):
    assert_same_rows(
        QUERIES[name](spark, awkward_dir), run_named_sql(awkward_dir, name)
    )


@pytest.mark.parametrize("hot_key_rows", [2], indirect=True)
@pytest.mark.parametrize(
    "name", ["crosswalk_audit", "linked_markets", "zip_rent_burden"]
)
def test_lookups_above_broadcast_threshold_preserve_results(
    spark, awkward_dir, name, hot_key_rows
):
    with setting(spark, BROADCAST_SETTING, 1):
        assert_same_rows(
            QUERIES[name](spark, awkward_dir), run_named_sql(awkward_dir, name)
        )


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_reference_sql_returns_rows_on_edge_case_data(awkward_dir, name):
    assert run_named_sql(awkward_dir, name).num_rows > 0


@pytest.mark.parametrize(
    "other",
    [
        "VALUES (1, 0.5), (2, 0.0)",
        "VALUES (1, 0.5000001), (2, NULL)",
        "VALUES (1, NULL), (2, 0.5)",
        "VALUES (1, 0.5), (2, NULL), (2, NULL)",
        "VALUES (CAST(1 AS BIGINT), 0.5), (2, NULL)",
    ],
)
def test_assert_same_rows_detects_mismatches(spark, awkward_dir, other):
    def make_expected(values):
        sql = f"SELECT k, CAST(x AS DOUBLE) AS x FROM ({values}) AS given (k, x)"
        return run_sql(awkward_dir, sql)

    actual = make_dataframe(spark, "k int, x double", [(2, None), (1, 0.5)])
    assert_same_rows(actual, make_expected("VALUES (1, 0.5), (2, NULL)"))
    with pytest.raises(AssertionError):
        assert_same_rows(actual, make_expected(other))
