"""Tests for exact deduplication and its underlying Bloom filter."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, sha2

from marketpanel.llm.bloom import MAX_FILTER_BYTES, build_bloom_filter
from marketpanel.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups
from tests.llm.samples import EDGE_CASE_ROWS, documents, get_executed_plan, sort_rows

ROWS = [
    *(
        (n, "a third of all rows" if n % 3 == 0 else f"text {n % 170}")
        for n in range(300)
    ),
    (400, "Text 1"),
    (401, "text 1 "),
    (None, "text 1"),
    *EDGE_CASE_ROWS,
]


def reference_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, ids[0], len(ids), n == 0, digest) for n, doc_id in enumerate(ids)
        )


def test_duplicate_groups_match_reference_without_python_udfs(spark):
    groups_df = exact_duplicate_groups(documents(spark, ROWS))
    assert sort_rows(groups_df) == sort_rows(reference_exact_dedup(ROWS))
    assert "Python" not in get_executed_plan(
        groups_df
    ) and "Arrow" not in get_executed_plan(groups_df)


def test_deduplicated_rows_match_reference(spark):
    deduped_df = drop_exact_duplicates(documents(spark, ROWS))
    digest = sha2(coalesce("text", lit("")), 256)
    expected = [
        (doc_id, sha)
        for doc_id, _, _, is_kept, sha in reference_exact_dedup(ROWS)
        if is_kept
    ]
    assert sort_rows(deduped_df.select("doc_id", digest)) == sort_rows(expected)


@pytest.mark.parametrize(
    ("max_bytes", "false_positives"), [(MAX_FILTER_BYTES, 200), (1, 6000)]
)
def test_bloom_filter_finds_all_duplicates_with_few_false_positives(
    spark, max_bytes, false_positives
):
    df = spark.range(61_000).selectExpr(
        "id % 60000 AS value", "xxhash64(id % 60000) AS hash"
    )
    bloom_filter = build_bloom_filter(df, at_least=2, max_bytes=max_bytes)
    candidates_df, unique_df = bloom_filter.split(df)
    assert bloom_filter.size * 4096 <= max(max_bytes, 4096)
    assert candidates_df.filter("value < 1000").count() == 2000
    assert 61_000 - unique_df.count() == candidates_df.count() < 2000 + false_positives


def test_saturated_bloom_filter_does_not_affect_results(spark):
    docs_df = spark.range(90_000).selectExpr(
        "id AS doc_id", "string(id % 60000) AS text"
    )
    deduped_df = drop_exact_duplicates(docs_df, filter_bytes=1)
    assert tuple(deduped_df.agg(count("*"), F.min("doc_id")).first()) == (
        60_000,
        30_000,
    )
