"""Compare token counts with a reference Viterbi search over the whole text."""

import math

import pyarrow as pa
import pytest

from marketpanel.llm.token_counts import (
    FALLBACK_PENALTY,
    Trie,
    load_vocabulary,
    with_token_counts,
)
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text

SMALL_VOCABULARY = {
    " ": -3.0,
    "a": -2.0,
    "b": -2.0,
    "ab": -4.0,
    " ab": -3.0,
    "bb": -1.0,
    "  ": -1.5,
    " a": -4,
}


def make_viterbi_counter(vocabulary):
    costs = {
        bytes([b]): FALLBACK_PENALTY - min(vocabulary.values()) for b in range(256)
    }
    costs |= {piece.encode(): -score for piece, score in vocabulary.items()}
    max_piece_length = max(map(len, costs))

    def count_tokens(text):
        data = f" {text}".encode() if text else b""
        best = [(0, 0)]
        for end in range(1, len(data) + 1):
            starts = (
                s
                for s in range(max(end - max_piece_length, 0), end)
                if data[s:end] in costs
            )
            candidates = ((best[s], round(costs[data[s:end]] * 1000)) for s in starts)
            best.append(
                min(
                    (cost + piece_cost, n_tokens + 1)
                    for (cost, n_tokens), piece_cost in candidates
                )
            )
        return best[-1][1]

    return count_tokens


def test_trie_has_one_node_per_distinct_prefix():
    keys = [b"banana", b"b", b"band", b"ban", b"a", b"cab", b"bandana"]
    trie = Trie.of(pa.array(keys))
    assert len(trie.labels) == len(
        {key[: n + 1] for key in keys for n in range(len(key))}
    )
    assert trie.depths[trie.terminals].tolist() == [len(key) for key in keys]
    assert bytes(trie.labels[trie.terminals]) == bytes(key[-1] for key in keys)


def test_prefers_most_likely_segmentation_over_greedy(spark):
    docs = documents(spark, [(1, "abb"), (2, "abbb ab"), (3, "é"), (4, None), (5, "")])
    counts = (
        with_token_counts(docs, SMALL_VOCABULARY)
        .orderBy("doc_id")
        .select("n_pretokens", "n_tokens")
    )
    assert [tuple(row) for row in counts.collect()] == [
        (1, 2),
        (2, 3),
        (1, 3),
        (0, 0),
        (0, 0),
    ]


@pytest.mark.parametrize("published", [False, True])
def test_counts_match_reference_viterbi_search(spark, published):
    vocabulary = load_vocabulary() if published else SMALL_VOCABULARY
    rows = [
        *(
            (n, generate_text(n, 60, language))
            for n, language in enumerate(("north", "south", "east"))
        ),
        (
            10,
            "The quick brown fox;\r\n        jumps over  the lazy dog's 1,024 abbabab",
        ),
        (11, "ab" * 3000),
        *EDGE_CASE_ROWS,
    ]
    count_tokens = make_viterbi_counter(vocabulary)
    actual = with_token_counts(documents(spark, rows), vocabulary).collect()
    assert len(actual) == len(rows)
    assert [row.n_tokens for row in actual] == [
        count_tokens(row.text) for row in actual
    ]


def test_loaded_vocabulary_is_a_probability_distribution():
    vocabulary = load_vocabulary()
    assert sum(map(math.exp, vocabulary.values())) == pytest.approx(1)
    assert make_viterbi_counter(vocabulary)("the house of the people") == 5
