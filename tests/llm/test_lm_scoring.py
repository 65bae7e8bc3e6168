"""Compare likelihood scores with the textbook definitions, computed with exact fractions."""

import math
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from marketpanel.llm import context_tree
from marketpanel.llm.lm_scoring import score_likelihood
from marketpanel.llm.texts import BATCH_BYTES_SETTING
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    lower_ascii,
    generate_text,
    split_words,
)
from tests.support.events import task_totals
from tests.support.tables import setting

ROWS = [
    (1, "Abab abab ba"),
    (2, "abba BAB"),
    (3, "abab ba"),
    (4, "abc ba"),
    *EDGE_CASE_ROWS,
]
HELD_OUT_IDS = (3, 4, 9005, None)


def iter_bit_contexts(text, depth):
    """Yield (bit prefix within the byte, context bytes nearest first, bit) for each text bit."""
    data = b"\xff" * depth + lower_ascii(text).encode() + b"\xff"
    for end in range(depth, len(data)):
        bits = f"{data[end]:08b}"
        yield from (
            (bits[:n], data[end - depth : end][::-1], int(bits[n])) for n in range(8)
        )


def weighted_probability(events):
    """Return the context tree's weighted root probability for a sequence of (context, bit)."""
    kt_prob = Fraction(1)
    counts = [0, 0]
    children = defaultdict(list)
    for context, bit in events:
        kt_prob *= Fraction(2 * counts[bit] + 1, 2 * sum(counts) + 2)
        counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    return (
        (kt_prob + math.prod(map(weighted_probability, children.values()))) / 2
        if children
        else kt_prob
    )


def reference_lm_scores(rows, depth):
    train_texts = [text for doc_id, text, *_ in rows if doc_id not in HELD_OUT_IDS]
    counts = Counter(
        token
        for text in train_texts
        for token in [*split_words(lower_ascii(text)), None]
    )
    trees = defaultdict(list)
    for prefix, context, bit in (
        entry for text in train_texts for entry in iter_bit_contexts(text, depth)
    ):
        trees[prefix].append((context, bit))
    for doc_id, text, *_ in rows:
        frequencies = [
            counts[token] for token in [*split_words(lower_ascii(text)), None]
        ]
        base_score = sum(
            math.log10((c + 1) / (counts.total() + len(counts) + 1))
            for c in frequencies
        )
        score = sum(
            math.log10(
                weighted_probability([*trees[p], event])
                / weighted_probability(trees[p])
            )
            for p, *event in iter_bit_contexts(text, depth)
        )
        yield doc_id, len(frequencies), sum(
            map(bool, frequencies)
        ), counts.total(), base_score, score


@pytest.mark.parametrize(("depth", "common_tokens"), [(4, 500_000), (3, 5), (2, 0)])
def test_scores_match_reference_for_any_common_token_limit(spark, depth, common_tokens):
    is_training = ~col("doc_id").isin(3, 4, 9005)
    scores = score_likelihood(
        documents(spark, ROWS), is_training, depth, common_tokens
    ).collect()
    actual, expected = (
        sorted(rows, key=lambda row: repr(tuple(row[:2])))
        for rows in (scores, reference_lm_scores(ROWS, depth))
    )
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4:6] for row in actual] == [
        pytest.approx(row[4:], rel=1e-9) for row in expected
    ]


@pytest.mark.parametrize("at_once", [1, 3, 7, 1000])
def test_ngrams_per_text_are_independent_of_batch_size(monkeypatch, at_once):
    monkeypatch.setattr(context_tree, "_GRAMS_AT_ONCE", at_once)
    texts = ["", "a", "Zwölf Wörter", "", "abcdefgh"]
    actual = [[] for _ in texts]
    for offsets, ngrams in context_tree.make_byte_ngram_tokenizer(4).split(
        pa.array(texts)
    ):
        for text_ngrams, chunk in zip(
            actual, np.split(ngrams.to_numpy(), offsets[1:-1])
        ):
            text_ngrams += [ngram.to_bytes(5, "little") for ngram in chunk.tolist()]
    padded = [b"\xff" * 4 + lower_ascii(text).encode() + b"\xff" for text in texts]
    assert actual == [
        [data[n : n + 5] for n in range(len(data) - 4)] for data in padded
    ]


def test_preserves_session_batch_size(spark):
    with setting(spark, BATCH_BYTES_SETTING, "33m"):
        score_likelihood(documents(spark, ROWS), lit(True))
        assert spark.conf.get(BATCH_BYTES_SETTING) == "33m"


def test_frequent_long_word_is_counted_exactly_without_task_skew(spark, tmp_path):
    text_expr = (
        "concat(repeat(repeat('x', 200) || ' ', 50), repeat('x', 200), id % 2) AS text"
    )
    docs = spark.range(400).selectExpr("id AS doc_id", text_expr)
    with task_totals(spark, tmp_path / "events") as metrics:
        scores = score_likelihood(docs, col("doc_id") % 2 == 0).collect()
    denominator = 200 * 52 + 3 + 1
    for row in scores:
        last_word_count = 0 if row.doc_id % 2 else 200
        expected = sum(
            math.log10((c + 1) / denominator)
            for c in [*[10_000] * 50, last_word_count, 200]
        )
        assert (row.n_known, row.base_score) == (
            51 + bool(last_word_count),
            pytest.approx(expected),
        )
    assert metrics["most_received"] < 2000


def test_held_out_text_has_fewer_bits_per_byte_than_foreign_text(spark):
    rows = [
        *((n, generate_text(n, 200)) for n in range(40)),
        (40, generate_text(0, 200, "island")),
    ]
    scores = score_likelihood(documents(spark, rows), col("doc_id") < 39)
    bits_per_byte = dict(scores.select("doc_id", "bits_per_byte").collect())
    assert bits_per_byte[39] < 2 and bits_per_byte[40] > 8


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    scores = score_likelihood(documents(spark, ROWS), lit(False)).collect()
    assert [row.bits_per_byte for row in scores] == pytest.approx([8.0] * len(ROWS))
    assert {(row.n_known, row.train_tokens, row.base_score) for row in scores} == {
        (0, 0, 0.0)
    }
