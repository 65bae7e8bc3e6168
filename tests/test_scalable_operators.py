"""Check operators that avoid large groups and pairwise comparisons against brute-force results."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import count

from marketpanel.operators.components import (
    connected_components,
    count_neighbours,
    find_shared_groups,
)
from marketpanel.operators.joins import (
    join_null_safe,
    join_on_substring,
    join_skewed,
    join_lookup,
)
from marketpanel.operators.ranks import (
    aggregate_ranked,
    gini,
    median,
    quantile,
    rank_large_groups,
)
from marketpanel.operators.sequences import apply_with_sequencer
from marketpanel.operators.skew import BROADCAST_SETTING, split_hot_keys
from tests.support.events import task_totals
from tests.support.tables import make_dataframe, setting, collect_sorted_tuples

PARAMETRIZE_HOT_KEY_THRESHOLDS = pytest.mark.parametrize(
    "hot_key_rows", [10_000, 50, 0], indirect=True
)


@pytest.fixture(scope="module")
def groups():
    """Return values by composite key, with null keys, null values and one heavily tied group."""
    rng = random.Random(5)
    return {
        ("big", 1): [
            rng.choice([7.0, 7.0, None, rng.uniform(-5, 50)]) for _ in range(900)
        ],
        ("big", 2): [1.0, 2.0, 4.0, 10.0],
        (None, None): [float(rng.randrange(20)) for _ in range(101)],
        ("lone", 1): [3.0],
        ("void", 1): [None, None],
    }


@pytest.fixture
def values(spark, groups):
    rows = (
        (*key, position, x)
        for key, xs in groups.items()
        for position, x in enumerate(xs)
    )
    return make_dataframe(
        spark, "name string, part int, place int, x double", rows
    ).repartition(5)


@PARAMETRIZE_HOT_KEY_THRESHOLDS
def test_quantiles_and_gini_are_exact(values, groups, hot_key_rows):
    ranked_aggs = [
        median("x").alias("middle"),
        quantile("x", 0.9).alias("high"),
        gini("x").alias("gini"),
    ]
    result_df = aggregate_ranked(
        values, ["name", "part"], "x", ranked_aggs, [count("*").alias("rows")]
    )
    stats_by_key = {row[:2]: row[2:] for row in collect_sorted_tuples(result_df)}
    assert stats_by_key.keys() == groups.keys()
    assert stats_by_key.pop(("void", 1)) == (2, None, None, None)
    for key, stats in stats_by_key.items():
        xs = np.array([x for x in groups[key] if x is not None])
        expected_gini = np.abs(np.subtract.outer(xs, xs)).sum() / (
            2 * len(xs) * xs.sum()
        )
        assert stats == pytest.approx(
            (len(groups[key]), *np.quantile(xs, [0.5, 0.9]), expected_gini)
        )


@PARAMETRIZE_HOT_KEY_THRESHOLDS
def test_ranking_handles_ties_across_partitions(spark, values, groups, hot_key_rows):
    xs = [x for group in groups.values() for x in group if x is not None]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        ranked_df = rank_large_groups(values, [], "x").filter("x IS NOT NULL")
    expected = [
        (x, sum(y < x for y in xs), sum(y > x for y in xs), len(xs)) for x in sorted(xs)
    ]
    assert (
        collect_sorted_tuples(ranked_df, "x", "smaller", "larger", "peers") == expected
    )


@pytest.mark.parametrize("hot_key_rows", [50], indirect=True)
def test_hot_key_threshold_applies_to_full_composite_key(spark, values, hot_key_rows):
    keys_df = values.select("name", "part")
    regular_df, hot_df = split_hot_keys(values, keys_df)
    assert set(collect_sorted_tuples(hot_df, "name", "part")) == {
        ("big", 1),
        (None, None),
    }
    assert set(collect_sorted_tuples(regular_df, "name", "part")) == {
        ("big", 2),
        ("lone", 1),
        ("void", 1),
    }
    with setting(spark, BROADCAST_SETTING, 1):
        assert split_hot_keys(values, keys_df) == (None, values)
    assert split_hot_keys(values, values.select()) == (None, values)


@PARAMETRIZE_HOT_KEY_THRESHOLDS
@pytest.mark.parametrize(("how", "null_safe"), [("inner", True), ("left", False)])
def test_salted_join_matches_unsalted_join(spark, values, hot_key_rows, how, null_safe):
    labels = [
        ("big", 1, "a"),
        ("big", 1, "b"),
        (None, None, "c"),
        ("lone", 1, "d"),
        ("x", 1, "e"),
    ]
    lookup_df = make_dataframe(spark, "name string, part int, label string", labels)
    join_keys = ["name", "part"]
    expected_df = (
        join_null_safe(values, lookup_df, join_keys)
        if null_safe
        else values.join(lookup_df, join_keys, how)
    )
    assert collect_sorted_tuples(
        join_skewed(values, lookup_df, join_keys, how, null_safe)
    ) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize("hot_key_rows", [1000], indirect=True)
@pytest.mark.parametrize(("broadcast_rows", "most_received"), [(50, 0), (49, 9999)])
def test_lookup_join_broadcasts_within_threshold_and_salts_otherwise(
    spark, tmp_path, hot_key_rows, broadcast_rows, most_received
):
    skewed_df = spark.range(20_000).selectExpr(
        "if(id < 100, nullif(id, 7), 0) AS key", "id"
    )
    lookup_df = spark.range(50).selectExpr("id AS key", "id + 1 AS factor")
    with (
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, BROADCAST_SETTING, broadcast_rows),
        task_totals(spark, tmp_path / "events") as metrics,
    ):
        actual = collect_sorted_tuples(
            join_lookup(skewed_df, lookup_df, ["key"], "left")
        )
    assert actual == collect_sorted_tuples(skewed_df.join(lookup_df, "key", "left"))
    assert metrics["most_received"] <= most_received


@pytest.mark.parametrize("hot_key_rows", [1000], indirect=True)
def test_hot_join_key_is_split_across_tasks_without_aqe(spark, tmp_path, hot_key_rows):
    skewed_df = spark.range(20_000).selectExpr("if(id < 100, id, 0) AS key", "id")
    lookup_df = spark.range(100).selectExpr("id AS key", "id + 1 AS factor")
    with (
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        task_totals(spark, tmp_path / "events") as metrics,
    ):
        assert len(join_skewed(skewed_df, lookup_df, ["key"]).toArrow()) == 20_000
    assert metrics["most_received"] < 10_000


@PARAMETRIZE_HOT_KEY_THRESHOLDS
def test_sequencer_adds_row_number_lag_and_lead(values, groups, hot_key_rows):
    def add_lag_and_lead(df, sequencer):
        return sequencer(df, {"before": ("x", -1), "after": ("x", 1)})

    result_df = apply_with_sequencer(
        values, ["name", "part"], ["place"], add_lag_and_lead, sized_by=values
    )
    assert set(
        collect_sorted_tuples(
            result_df, "name", "part", "sequence", "before", "x", "after"
        )
    ) == {
        (*key, row_number, *window_values)
        for key, xs in groups.items()
        for row_number, window_values in enumerate(
            zip([None, *xs], xs, [*xs[1:], None]), start=1
        )
    }


@pytest.fixture(scope="module")
def members_by_group():
    """Return member sets: a long shuffled chain, three large overlapping groups, many small ones."""
    rng = random.Random(2)
    chain = rng.sample(range(1000, 1400), 400)
    large_groups = [range(0, 150), range(100, 220), range(90, 130)]
    small_groups = [rng.sample(range(500), rng.randrange(1, 4)) for _ in range(150)]
    return [
        set(group) for group in (*zip(chain, chain[1:]), *large_groups, *small_groups)
    ]


@pytest.fixture(scope="module")
def shared(spark, members_by_group):
    rows = (
        (member, group_id)
        for group_id, members in enumerate(members_by_group)
        for member in members
    )
    return find_shared_groups(make_dataframe(spark, "member bigint, group int", rows))


def test_connected_components_handles_long_chains(shared, members_by_group):
    expected = []
    for group in (members for members in members_by_group if len(members) > 1):
        overlapping = [component for component in expected if component & group]
        expected = [other for other in expected if other not in overlapping] + [
            group.union(*overlapping)
        ]
    actual = defaultdict(set)
    for member, component in collect_sorted_tuples(connected_components(shared)):
        actual[component].add(member)
    assert sorted(actual.values(), key=min) == sorted(expected, key=min)


@pytest.mark.parametrize("small_group", [1, 32, 1000])
def test_neighbours_are_counted_once_for_any_small_group_threshold(
    shared, members_by_group, small_group
):
    adjacency = defaultdict(set)
    for members in members_by_group:
        for member in members:
            adjacency[member] |= members - {member}
    expected = sorted(
        (member, len(neighbours))
        for member, neighbours in adjacency.items()
        if neighbours
    )
    assert collect_sorted_tuples(count_neighbours(shared, small_group)) == expected


def test_substring_join_matches_brute_force(spark):
    rng = random.Random(4)

    def generate_strings(length_limit):
        return {
            "".join(rng.choices("aA.é😀", k=rng.randrange(length_limit)))
            for _ in range(150)
        }

    texts = generate_strings(12)
    substrings = generate_strings(5)
    matches_df = join_on_substring(
        make_dataframe(spark, "text string", zip([*texts, None])),
        "text",
        make_dataframe(spark, "needle string", zip([*substrings, None])),
        "needle",
    )
    expected = [
        (text, substring)
        for text in texts
        for substring in substrings
        if substring and substring in text
    ]
    assert collect_sorted_tuples(matches_df, "text", "needle") == sorted(expected)


@pytest.mark.parametrize("hot_key_rows", [1, 3, 100], indirect=True)
def test_distinct_counts_exclude_nulls_and_duplicates(spark, hot_key_rows):
    labels_by_key = {1: ["b", None, "a", "b", ""], 2: [None, None], None: ["a", "a"]}
    rows = [
        (key, label, 1.0) for key, labels in labels_by_key.items() for label in labels
    ]
    labels_df = make_dataframe(spark, "key bigint, label string, x double", rows)
    ranked_aggs = [median("x").alias("middle")]
    counts_df = aggregate_ranked(
        labels_df, ["key"], "x", ranked_aggs, [], distinct={"labels": "label"}
    )
    assert collect_sorted_tuples(counts_df) == [
        (None, 1, 1.0),
        (1, 3, 1.0),
        (2, 0, 1.0),
    ]
