"""Tests for benchmark matching against a reference edit distance, using synthetic edits."""

import random

import numpy as np
import pytest

from marketpanel.llm.decontamination import (
    BLOCK_CHARS,
    drop_contaminated,
    normalise,
    substring_distance,
    with_benchmark_matches,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.events import task_totals

BENCHMARK_ITEMS = [
    *(
        (n, generate_text(f"item {n}", num_words))
        for n, num_words in enumerate((2, 4, 9, 14, 25, 45))
    ),
    (6, generate_text("item 2", 9)),
    (6, generate_text("item 2", 9)),
    (None, "ababababababababababababab"),
    (8, None),
    (9, " "),
]


def reference_edit_distance(pattern, text):
    code_points = np.array(list(map(ord, text)), int)
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for character in pattern:
        costs = np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(character)))
        row = np.minimum.accumulate(np.append(row[0] + 1, costs) - offsets) + offsets
    return row.min()


def apply_random_edits(rng, text, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "q", "😀" + text[pos]]) + text[pos + 1 :]
    return text


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


def test_bit_parallel_distance_matches_reference():
    rng = random.Random(0)
    for _ in range(300):
        pattern, text = (
            "".join(rng.choices("abc", k=rng.randint(n, 150))) for n in (1, 0)
        )
        assert substring_distance(pattern, text) == reference_edit_distance(
            pattern, text
        )


@pytest.mark.parametrize(
    ("rate", "block_chars"), [(0.1, BLOCK_CHARS), (0.25, 300), (0, 500)]
)
def test_matches_equal_brute_force_near_edit_threshold(spark, rate, block_chars):
    rng = random.Random(1)
    valid_items = {(n, normalise(t)) for n, t in BENCHMARK_ITEMS if normalise(t or "")}
    rows = list(EDGE_CASE_ROWS)
    for n in range(240):
        item = BENCHMARK_ITEMS[n % 9][1]
        passage = apply_random_edits(
            rng, item, rng.randint(0, int(1.5 * rate * len(item)) + 1)
        )
        rows.append(
            (
                n,
                generate_text(n, rng.randint(0, 5))
                + passage
                + generate_text(-n, rng.randint(0, 5)),
            )
        )
    matches_df = with_benchmark_matches(
        documents(spark, rows), benchmark(spark), rate, block_chars
    )
    matched_count = 0
    for row in matches_df.collect():
        distances = (
            (n, reference_edit_distance(t, normalise(row.text or "")), len(t))
            for n, t in valid_items
        )
        expected = [
            (n, int(d)) for n, d, length in distances if d <= int(rate * length)
        ]
        assert sort_rows(row.matches) == sort_rows(expected), row.text
        matched_count += bool(expected)
    assert 90 < matched_count < 235


def test_ignores_case_and_whitespace_but_keeps_partial_matches(spark):
    item = "Straße " + generate_text("item", 30)
    rows = [
        (1, item.upper().replace(" ", " \n")),
        (2, item[:90]),
        (3, item[90:]),
        (4, None),
    ]
    docs_df = documents(spark, rows, partitions=1).sortWithinPartitions("doc_id")
    clean_df = drop_contaminated(docs_df, benchmark(spark, [(1, item)]))
    assert sort_rows(clean_df.select("doc_id")) == [(2,), (3,), (4,)]


def test_multi_block_benchmark_materializes_only_matches(spark, tmp_path, either_join):
    items = [(n, generate_text(f"item {n}", 20)) for n in range(6)]
    clean_rows = [
        *((n, generate_text(n, 12, "south")) for n in range(500)),
        *EDGE_CASE_ROWS,
    ]
    contaminated_rows = [
        (3, f"{items[0][1]} {items[5][1]}"),
        (None, items[2][1]),
        *[(600, items[4][1])] * 2,
    ]
    docs_df = with_conflicting_columns(documents(spark, clean_rows + contaminated_rows))
    with task_totals(spark, tmp_path / "events") as totals:
        actual = sort_rows(
            drop_contaminated(docs_df, benchmark(spark, items), block_chars=200)
        )
    assert actual == sort_rows(with_conflicting_columns(documents(spark, clean_rows)))
    assert totals["written"] < 20


def test_empty_benchmark_keeps_all_rows(spark):
    assert (
        drop_contaminated(
            documents(spark, EDGE_CASE_ROWS), benchmark(spark, [])
        ).count()
        == 12
    )
