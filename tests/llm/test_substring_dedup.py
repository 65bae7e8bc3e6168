"""Compare substring deduplication with a brute-force reference that hashes every window."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from marketpanel.llm.substring_dedup import (
    find_difference_cover,
    remove_repeated_passages,
)
from marketpanel.storage.scratch import materialize
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    get_executed_plan,
    sort_rows,
    generate_text,
    split_words,
)
from tests.support.events import task_totals


def reference_substring_dedup(rows, window_size):
    tokenized_docs = [(row[0], split_words(row[1])) for row in rows]
    min_id_by_window = {}
    for doc_id, words in sorted(doc for doc in tokenized_docs if doc[0] is not None):
        for start in range(len(words) - window_size + 1):
            min_id_by_window.setdefault(
                tuple(words[start : start + window_size]), doc_id
            )
    for doc_id, words in tokenized_docs:
        starts = range(len(words) - window_size + 1) if doc_id is not None else ()
        duplicate_starts = (
            s
            for s in starts
            if min_id_by_window[tuple(words[s : s + window_size])] < doc_id
        )
        removed_positions = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        retained_words = (
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), " ".join(retained_words)


@pytest.mark.parametrize(("period", "size"), [(1, 1), (3, 2), (7, 3), (13, 4), (16, 5)])
def test_difference_cover_covers_every_shift(period, size):
    cover = find_difference_cover(period)
    assert len(cover) == size
    for shift in range(period):
        assert any((position + shift) % period in cover for position in cover)


def test_removes_full_window_at_any_alignment_and_keeps_shorter_matches(spark):
    rows = []
    for case in range(2 * 49):
        passage = generate_text(case, 13 if case < 49 else 12, "east")
        rows.append((2 * case, f"{generate_text(case, case % 7)} {passage}"))
        rows.append(
            (
                2 * case + 1,
                f"{generate_text(case, case // 7 % 7, 'south')}\n{passage}\tend",
            )
        )
    deduped_df = remove_repeated_passages(documents(spark, rows))
    removed_counts = dict(deduped_df.select("doc_id", "n_removed").collect())
    assert removed_counts == {n: 13 if n % 2 and n < 98 else 0 for n in range(196)}


@pytest.mark.parametrize(
    ("size", "period", "partitions", "plan"),
    [(13, 7, 1, {}), (13, 7, 16, {}), (4, 7, 3, {}), (13, 7, 3, {"max_fan_out": 1})],
)
def test_results_match_reference(spark, size, period, partitions, plan):
    rng = random.Random(size)
    shared_passage = generate_text("common", 55)
    rows = [
        (n, " ".join(rng.choices("abA"[: 2 + n % 2], k=n * 7 % 71))) for n in range(150)
    ]
    rows += [
        (200 + n, f"{generate_text(n, n % 9)} {shared_passage} {generate_text(-n, 20)}")
        for n in range(75)
    ]
    rows += [
        (None, shared_passage),
        (-5, f"{generate_text(1, 20, 'south')} " * 3),
        *[(-4, generate_text(2, 20))] * 2,
    ]
    docs = documents(spark, rows + EDGE_CASE_ROWS, partitions)
    deduped_df = remove_repeated_passages(docs, size, period, **plan)
    assert sort_rows(deduped_df) == sort_rows(
        reference_substring_dedup(rows + EDGE_CASE_ROWS, size)
    )


def test_hot_key_rows_span_partitions_but_count_as_one_document(spark):
    earlier_passage = generate_text("early", 15)
    hot_key_passage = generate_text("own", 15)
    rows = [
        (1, earlier_passage),
        (9, hot_key_passage),
        *(
            (5, f"{earlier_passage} {generate_text(n, 3)} {hot_key_passage}")
            for n in range(400)
        ),
    ]
    deduped_df = remove_repeated_passages(documents(spark, rows))
    assert sort_rows(deduped_df) == sort_rows(reference_substring_dedup(rows, 13))
    assert (
        max(
            row["count"]
            for row in deduped_df.groupBy(spark_partition_id()).count().collect()
        )
        < 90
    )


@pytest.mark.parametrize("repeated", [(5, generate_text("hot", 15)), (None, None)])
def test_duplicate_rows_are_all_returned_without_partition_skew(spark, repeated):
    rows = [
        (1, generate_text("hot", 14)),
        (9, generate_text("hot", 15)),
        *[repeated] * 400,
    ]
    deduped_df = remove_repeated_passages(documents(spark, rows), part_bytes=4000)
    actual = deduped_df.withColumn("partition", spark_partition_id()).collect()
    assert sort_rows(row[:-1] for row in actual) == sort_rows(
        reference_substring_dedup(rows, 13)
    )
    assert max(Counter(row.partition for row in actual).values()) < 90


def test_limiting_fan_out_reduces_shuffle_volume(spark, tmp_path):
    rows = [(n, generate_text(n % 200, 400)) for n in range(400)]
    docs = materialize(documents(spark, rows))
    expected = sort_rows(reference_substring_dedup(rows, 13))

    def measure_shuffle(max_fan_out):
        deduped_df = remove_repeated_passages(
            docs, part_bytes=10_000, max_fan_out=max_fan_out
        )
        with task_totals(spark, tmp_path / str(max_fan_out)) as metrics:
            assert sort_rows(deduped_df) == expected
        return metrics["shuffled"]

    assert measure_shuffle(10) < measure_shuffle(1000) / 2


def test_text_shuffle_is_reused_across_all_three_steps(spark):
    docs = materialize(
        documents(spark, [(n, generate_text(n % 2, 30)) for n in range(9)])
    )
    plan = get_executed_plan(remove_repeated_passages(docs))
    assert plan.count("ReusedExchange") == 2 and plan.count("- Exchange ") == 5
