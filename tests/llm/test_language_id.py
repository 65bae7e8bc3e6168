"""Tests for language identification: Kneser-Ney smoothing, held-out accuracy and rejection."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from marketpanel.llm.kneser_ney import NormalisedTexts, compute_code_lengths
from marketpanel.llm.language_id import (
    drop_rejected_languages,
    fit_language_models,
    identify_languages,
)
from tests.llm.samples import EDGE_CASE_ROWS, documents, sort_rows, generate_text

KNOWN_LANGUAGES = ("north", "south", "east")
LABELLED_ROWS = [
    (n, generate_text(n, 40, KNOWN_LANGUAGES[n % 3]), KNOWN_LANGUAGES[n % 3])
    for n in range(150)
]


def kneser_ney_probability(counts, ngram, alphabet_size):
    """Return the conditional probability of ``ngram``'s last character from same-order counts."""
    if not ngram:
        return 1 / alphabet_size
    lower_order_prob = kneser_ney_probability(
        Counter(seen[1:] for seen in counts), ngram[1:], alphabet_size
    )
    context_counts = [
        count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    ]
    n1, n2 = (list(counts.values()).count(frequency) + 1 for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    discounted_count = max(counts[ngram] - discount, 0)
    return (
        (discounted_count + discount * len(context_counts) * lower_order_prob)
        / sum(context_counts)
        if context_counts
        else lower_order_prob
    )


def test_normalises_text_to_lowercase_words():
    normalised = NormalisedTexts.of(pa.array(["Ab, 12 É́!", "", "7"]), order=3)
    assert "".join(map(chr, normalised.symbols)) == "  ab é́ " + "  " + "  "
    assert normalised.has_letter.tolist() == [True, False, False]


def test_model_probabilities_match_reference_and_sum_to_one(spark):
    text = "abab cab abc bca bab a"
    (model,) = fit_language_models(documents(spark, [(1, text, "x")]), order=3).values()
    counts = Counter(f"  {text} "[n : n + 3] for n in range(len(text) + 1))
    for context in ("ab", "  ", "cc", "?a", "??"):
        ngrams = [context + next_char for next_char in "abc ?"]
        (bits,) = compute_code_lengths(
            [model], np.array([list(map(ord, g)) for g in ngrams], np.uint32)
        )
        assert bits == pytest.approx(
            [-math.log2(kneser_ney_probability(counts, g, 5)) for g in ngrams]
        )
        assert np.exp2(-bits).sum() == pytest.approx(1)


def test_classifies_held_out_texts_and_rejects_unknown_languages(spark, either_join):
    mislabelled_rows = [
        (200 + n, generate_text(-n, 6, KNOWN_LANGUAGES[n % 3]), "island")
        for n in range(60)
    ]
    unknown_rows = [
        (300, generate_text(0, 40, "island")),
        (301, "これは作り話の文章です" * 5),
    ]
    docs_df = documents(spark, LABELLED_ROWS + mislabelled_rows + unknown_rows)
    predictions = {
        r.doc_id: r for r in identify_languages(docs_df, col("doc_id") < 200).collect()
    }
    assert [predictions[200 + n].lang_pred for n in range(60)] == [
        KNOWN_LANGUAGES[n % 3] for n in range(60)
    ]
    assert {doc_id for doc_id, row in predictions.items() if row.rejected} == {300, 301}
    assert all(
        row.lang_pred in KNOWN_LANGUAGES and 0 < row.score <= 1
        for row in predictions.values()
    )


def test_drops_rejected_rows_by_text_not_id(spark, either_join):
    extra_rows = [
        (0, None),
        (1, "1 + 1"),
        (None, generate_text(1, 30)),
        (None, generate_text(1, 30, "island")),
    ]
    filtered_df = drop_rejected_languages(
        documents(spark, LABELLED_ROWS + extra_rows)
    ).select("doc_id", "text")
    assert sort_rows(filtered_df) == sort_rows(
        row[:2] for row in [*LABELLED_ROWS, extra_rows[2]]
    )


def test_texts_without_letters_are_undetermined(spark):
    undetermined_df = identify_languages(
        documents(spark, LABELLED_ROWS + EDGE_CASE_ROWS)
    ).filter("lang_pred = 'und'")
    expected = [
        (doc_id, "und", 0.0, None, True) for doc_id in (9001, 9002, 9003, 9004, None)
    ]
    assert sort_rows(undetermined_df) == sort_rows(expected)


def test_unlabelled_corpus_rejects_only_texts_without_letters(spark):
    predictions_df = identify_languages(
        documents(spark, [(1, "some words"), (2, "...")])
    )
    assert sort_rows(predictions_df) == [
        (1, "und", 0.0, None, False),
        (2, "und", 0.0, None, True),
    ]


def test_breaks_ties_alphabetically(spark):
    predictions_df = identify_languages(
        documents(spark, [(1, "same text", "b"), (2, "same text", "a")])
    )
    assert {(row.lang_pred, row.score) for row in predictions_df.collect()} == {
        ("a", 0.5)
    }


def test_training_byte_limit_keeps_a_text_per_language(spark):
    models = fit_language_models(documents(spark, LABELLED_ROWS), max_training_bytes=3)
    assert sorted(models) == sorted(KNOWN_LANGUAGES)
    assert all(len(model.shares[-1].hashes) < 300 for model in models.values())
