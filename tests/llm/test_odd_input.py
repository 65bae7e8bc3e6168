"""Test all operators and stages on nulls, duplicates, long texts, name conflicts and empty input."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from corpus_pipeline import STAGES
from marketpanel.llm.decontamination import with_benchmark_matches
from marketpanel.llm.exact_dedup import exact_duplicate_groups
from marketpanel.llm.language_id import identify_languages
from marketpanel.llm.lm_scoring import score_likelihood
from marketpanel.llm.quality import score_quality
from marketpanel.llm.secret_scan import with_secrets
from marketpanel.llm.simhash import near_duplicate_groups
from marketpanel.llm.substring_dedup import remove_repeated_passages
from marketpanel.llm.token_counts import with_token_counts
from marketpanel.storage.scratch import materialize
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text("item", 20)
LONG_TEXT_WORD_COUNT = 400_000

# Over two megabytes, with a benchmark item and a fake credential at the very end.
LONG_TEXT = (
    f"{generate_text('long', LONG_TEXT_WORD_COUNT)} {BENCHMARK_ITEM} token=abcdef"
)
ROWS = [
    (1, BENCHMARK_ITEM, "north", "web"),
    (2, LONG_TEXT, "north", "web"),
    (3, "a" * 300_000, "south", "web"),
    (4, generate_text(4, 50), "north", None),
    *EDGE_CASE_ROWS,
]


def items(docs):
    return docs.sparkSession.createDataFrame(
        [(7, BENCHMARK_ITEM)], "item_id long, text string"
    )


# Pair each operator with a SQL predicate that holds only if the long text was processed in full.
OPERATORS = {
    "quality": (
        lambda docs: score_quality(docs, docs.filter("doc_id < 3")),
        "NOT isnan(score)",
    ),
    "exact": (exact_duplicate_groups, "kept AND group_size = 1"),
    "likelihood": (
        lambda docs: score_likelihood(docs, lit(True)),
        f"n_known = {LONG_TEXT_WORD_COUNT + 22}",
    ),
    "tokens": (
        lambda docs: with_token_counts(docs, {"or": -1.0}),
        f"n_pretokens = {LONG_TEXT_WORD_COUNT + 21}",
    ),
    "secrets": (with_secrets, f"secrets[0].end = {len(LONG_TEXT)}"),
    "simhash": (near_duplicate_groups, "component_id = 2"),
    "benchmark": (
        lambda docs: with_benchmark_matches(docs, items(docs)),
        "size(matches) = 1",
    ),
    "language": (identify_languages, "lang_pred = 'north' AND NOT rejected"),
    "passages": (
        remove_repeated_passages,
        f"n_words = {LONG_TEXT_WORD_COUNT + 21} AND n_removed = 20",
    ),
}


@pytest.fixture(scope="module")
def odd_docs(spark):
    # Deliberately corrupt one text by appending a truncated UTF-8 sequence.
    corrupted_text = expr("if(doc_id = 4, concat(text, string(x'C3')), text)")
    return materialize(
        with_conflicting_columns(
            documents(spark, ROWS).withColumn("text", corrupted_text)
        )
    )


@pytest.fixture(scope="module")
def benchmark_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("benchmark")
    pq.write_table(
        pa.table({"item_id": [7], "text": [BENCHMARK_ITEM]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_row_count_and_processes_full_text(odd_docs, name):
    operator, full_text_predicate = OPERATORS[name]
    result = materialize(operator(odd_docs))
    assert result.count() == len(ROWS)
    assert result.filter("doc_id = 2").selectExpr(full_text_predicate).first()[0]


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_no_rows_for_empty_input(spark, name):
    assert OPERATORS[name][0](documents(spark, [])).collect() == []


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_leaves_retained_rows_unchanged(
    spark, odd_docs, benchmark_dir, name, stage
):
    result = materialize(stage(spark, odd_docs, benchmark_dir))
    added_columns = ["rate", "copy", "shuffle_key"] if name == "source_mixing" else []
    assert result.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        *CONFLICTING_COLUMNS,
        *added_columns,
    ]
    assert (
        not result.isEmpty()
        and result.drop(*added_columns).subtract(odd_docs).isEmpty()
    )


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, benchmark_dir, name, stage):
    assert stage(spark, documents(spark, []), benchmark_dir).collect() == []


def test_output_columns_overwrite_same_named_input_columns(spark):
    stale_columns = {name: lit("stale") for name in ("n_tokens", "secrets", "matches")}
    docs = documents(spark, [(1, "or")]).withColumns(stale_columns)
    token_counts_df = with_token_counts(docs, {"or": -1.0})
    annotated_df = with_benchmark_matches(with_secrets(token_counts_df), items(docs))
    assert tuple(annotated_df.select(*stale_columns).first()) == (2, [], [])
