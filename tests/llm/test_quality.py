"""Test the positive-unlabelled classifier on clean and synthetically corrupted text."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from marketpanel.llm.quality import MAX_TRAINING_ROWS, minimise_risk, score_quality
from marketpanel.operators.skew import BROADCAST_SETTING
from marketpanel.storage.scratch import materialize
from tests.llm.samples import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from tests.support.tables import setting

TEXT_CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " <*> "),
    lambda text: text[:20] * 20,
)


def generate_corpus(junk_in_ten):
    texts = ((n, generate_text(n, 40 + n % 90) + ".") for n in range(1500))
    return [
        (n, TEXT_CORRUPTIONS[n % 3](text) if n % 10 < junk_in_ten else text)
        for n, text in texts
    ]


def trusted(spark, condition):
    return spark.range(1500).filter(condition).toDF("doc_id")


@pytest.mark.parametrize(
    ("junk_in_ten", "max_rows"), [(2, MAX_TRAINING_ROWS), (6, 400)]
)
def test_detects_held_out_corrupted_text_without_negative_labels(
    spark, junk_in_ten, max_rows
):
    positives = trusted(spark, f"id % 10 >= {junk_in_ten} AND id % 7 < 3")
    docs = documents(spark, generate_corpus(junk_in_ten))
    scores = score_quality(docs, positives, col("doc_id") < 1000, max_rows)
    held_out = scores.filter("doc_id >= 1000").collect()
    is_correct = [
        (row.score >= 0.7) == (row.doc_id % 10 >= junk_in_ten) for row in held_out
    ]
    assert np.mean(is_correct) > 0.97
    assert held_out[0].class_prior == pytest.approx(1 - junk_in_ten / 10, abs=0.05)


def test_scores_are_independent_of_held_out_labels_and_partitioning(spark):
    scores = [
        sort_rows(
            score_quality(
                documents(spark, generate_corpus(2), n),
                trusted(spark, id_filter),
                is_training,
            )
        )
        for is_training in [col("doc_id") < 600]
        for n, id_filter in (
            (2, "id % 10 > 6 AND id < 600"),
            (5, "id % 10 > 6 OR id >= 600"),
        )
    ]
    assert scores[0] == scores[1]


def test_trusted_ids_of_different_type_match_without_broadcast(spark):
    docs = materialize(documents(spark, generate_corpus(2)))
    trusted_ids = trusted(spark, "id % 10 > 6").selectExpr("int(doc_id) AS doc_id")
    with setting(spark, BROADCAST_SETTING, -1):
        shuffle_join_scores = sort_rows(score_quality(docs, trusted_ids))
    assert shuffle_join_scores == sort_rows(score_quality(docs, trusted_ids))
    assert shuffle_join_scores[0][2] == pytest.approx(0.8, abs=0.05)


def test_estimated_negative_class_risk_does_not_fall_far_below_zero():
    rng = np.random.default_rng(0)
    positives = rng.normal(size=(20, 60))
    unlabelled = rng.normal(size=(30, 60))
    weights = minimise_risk(positives, unlabelled, 0.5, np.zeros(60))
    positive_mean, unlabelled_mean = (
        np.mean(1 / (1 + np.exp(-x @ weights))) for x in (positives, unlabelled)
    )
    assert positive_mean > 0.9 and unlabelled_mean - 0.5 * positive_mean > -0.2


def test_blank_texts_score_zero_and_others_one_half_without_positives(spark):
    scores = score_quality(documents(spark, EDGE_CASE_ROWS), trusted(spark, "false"))
    expected = [
        (n, 0.5 if (text or "").split() else 0.0, None)
        for n, text, *_ in EDGE_CASE_ROWS
    ]
    assert sort_rows(scores) == sort_rows(expected)
