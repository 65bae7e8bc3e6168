"""Tests for source mixing: Poisson quantiles, output proportions and shuffling."""

import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql.functions import col

from marketpanel.llm import mixing
from marketpanel.llm.mixing import mix_sources, poisson_quantile
from tests.llm.samples import documents
from tests.support.events import task_totals


@pytest.fixture
def skewed(spark):
    """Return sources of 8,100, 1,600 and 400 equal-length documents; the last source is null."""
    source_expr = (
        "CASE WHEN id < 8100 THEN 'web' WHEN id < 9700 THEN 'books' END AS source"
    )
    return spark.range(10_100).selectExpr(
        "id AS doc_id", "lpad(id, 9, '0') AS text", source_expr
    )


def count_by_source(mixed_df):
    return dict(mixed_df.groupBy("source").count().collect())


def test_poisson_quantile_matches_reference_inverse_cdf(spark):
    def reference_quantile(mean, probability):
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return (
            next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)
            if mean
            else 0
        )

    means = (0.0, 0.01, 1.0, 7.5, 261.0, 262.0, 2000.0, 250_000.5)
    cases = [
        (mean, probability)
        for mean in means
        for probability in (1e-9, 0.3, 0.5, 0.999999)
    ]
    cases_df = spark.createDataFrame(cases, "mean double, chance double")
    actual = cases_df.select(poisson_quantile(col("mean"), col("chance"))).collect()
    assert [row[0] for row in actual] == [reference_quantile(*case) for case in cases]


def test_source_counts_match_target_weights(skewed, either_join):
    mixed_df = mix_sources(skewed, {"web": 1, None: 3, "absent": 50}, epochs=2)
    assert count_by_source(mixed_df) == pytest.approx(
        {"web": 5050, None: 15_150}, rel=0.04
    )


def test_default_weight_is_square_root_of_volume(skewed):
    expected = {"web": 10_100 * 9, "books": 10_100 * 4, None: 10_100 * 2}
    assert count_by_source(mix_sources(skewed, epochs=15)) == pytest.approx(
        expected, rel=0.03
    )


def test_volume_is_measured_in_bytes_and_copies_are_numbered(spark):
    docs = documents(
        spark, [(1, "é" * 49 + "x", None, "long"), (2, None, None, "short")]
    )
    rows = mix_sources(docs, smoothing=0).collect()
    copies = sorted(row["copy"] for row in rows if row.doc_id == 2)
    assert {row.rate for row in rows if row.doc_id == 2} == {101 / 2}
    assert copies == list(range(1, len(copies) + 1)) and 25 < len(copies) < 80


def test_order_is_global_and_depends_only_on_seed(skewed):
    rows = mix_sources(skewed).collect()
    keys = [row.shuffle_key for row in rows]
    assert keys == sorted(keys) and len({row.source for row in rows[:60]}) == 3
    assert mix_sources(skewed.repartition(5)).collect() == rows
    assert mix_sources(skewed, seed=1).head(5) != rows[:5]


def test_duplicate_rows_are_sampled_independently_regardless_of_partitioning(spark):
    docs = spark.range(36_000).selectExpr(
        "if(id < 12000, NULL, id) AS doc_id",
        "lpad(ifnull(doc_id, 0), 9, '0') AS text",
        "if(id < 12000, 'repeats', 'web') AS source",
        "map('half', id % 2) AS notes",
    )
    weights = {"repeats": 1, "web": 1}
    rows = mix_sources(docs, weights).collect()
    sample_counts = Counter((row.source, row.notes["half"]) for row in rows)
    assert list(sample_counts.values()) == pytest.approx([9000] * 4, rel=0.05)
    assert len({row.shuffle_key for row in rows}) == len(rows)
    assert mix_sources(docs.repartition(3), weights).collect() == rows


def test_upsampling_small_source_is_distributed_across_tasks(
    spark, tmp_path, monkeypatch, either_join
):
    source_expr = "if(id = 0, 'rare', 'web') AS source"
    docs = spark.range(0, 1000, 1, 1).selectExpr(
        "id AS doc_id", "lpad(id, 9, '0') AS text", source_expr
    )

    def collect_mixture():
        return mix_sources(docs, {"rare": 299, "web": 1}, epochs=300).toArrow()

    with task_totals(spark, tmp_path / "events") as metrics:
        distributed_result = collect_mixture()
    assert len(distributed_result) == pytest.approx(300_000, rel=0.01)
    assert metrics["most_sent"] < len(distributed_result) / 3
    monkeypatch.setattr(mixing, "MAX_RATE_IN_PLACE", math.inf)
    assert collect_mixture().to_pydict() == distributed_result.to_pydict()


def test_empty_weights_return_no_rows_and_negative_weight_raises(skewed):
    assert mix_sources(skewed, {}).isEmpty()
    with pytest.raises(ValueError):
        mix_sources(skewed, {"web": -1})
