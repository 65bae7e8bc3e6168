"""Extract a compact vector of language- and topic-independent features from each text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from marketpanel.llm.texts import (
    Words,
    flatten_bytes,
    list_array,
    get_parent_indices,
    make_text_udf,
    find_run_starts,
    hash_windows,
    iter_windows,
)

# ASCII character classes, each producing one ratio feature. The last covers all other punctuation.
CHARACTER_KINDS = (
    string.ascii_uppercase,
    string.digits,
    "\n",
    ".,",
    "!?",
    "".join(sorted(set(string.punctuation) - set(".,!?"))),
)

# Inclusive upper bounds of the word length buckets, in bytes. Longer words go in an extra bucket.
WORD_LENGTHS = (1, 3, 6, 12, 24)

# Word n-gram sizes used for the repetition features.
PHRASE_LENGTHS = (1, 2, 5)

NUM_FEATURES = len(CHARACTER_KINDS) + len(WORD_LENGTHS) + len(PHRASE_LENGTHS) + 4


def _count_by_category(
    text_idx: np.ndarray, category: np.ndarray, texts: int, num_categories: int
) -> np.ndarray:
    return np.bincount(
        text_idx * num_categories + category, minlength=texts * num_categories
    ).reshape(texts, num_categories)


def _compute_character_ratios(texts: pa.Array) -> np.ndarray:
    category_by_byte = np.zeros(256, np.uint8)
    for category, characters in enumerate(CHARACTER_KINDS, 1):
        category_by_byte[list(characters.encode())] = category
    data, offsets = flatten_bytes(texts)
    categories = category_by_byte[data]
    positions = np.flatnonzero(categories)
    text_idx = get_parent_indices(np.searchsorted(positions, offsets))
    counts = _count_by_category(
        text_idx, categories[positions] - 1, len(texts), len(CHARACTER_KINDS)
    )
    return counts / np.maximum(np.diff(offsets), 1)[:, None]


def _count_phrases(
    words: Words, hashes: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text, word n-gram) pair."""
    index_bits = len(words.bounds).bit_length()
    keys = [
        text_idx.astype(np.uint64) << 64 - index_bits
        | hash_windows(hashes, positions, n) >> index_bits
        for text_idx, positions in iter_windows(words.bounds, n)
    ]
    keys = np.sort(np.concatenate([hashes[:0], *keys]))
    starts = find_run_starts(keys)
    return (keys[starts] >> 64 - index_bits).astype(np.int64), np.diff(
        starts, append=len(keys)
    )


def _compute_word_stats(words: Words) -> np.ndarray:
    """Count words by length, repeated n-grams, top-word repeats and adjacent repeats per text."""
    text_idx = get_parent_indices(words.bounds)
    hashes = words.hashes()
    num_texts = len(words.bounds) - 1
    length_bucket = np.searchsorted(WORD_LENGTHS, np.diff(words.starts) - 1)
    ngram_counts = [_count_phrases(words, hashes, n) for n in PHRASE_LENGTHS]
    top_word_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(top_word_repeats, ngram_counts[0][0], ngram_counts[0][1] - 1)
    is_adjacent_repeat = (hashes[1:] == hashes[:-1]) & (text_idx[1:] == text_idx[:-1])
    return np.column_stack(
        [
            _count_by_category(
                text_idx, length_bucket, num_texts, len(WORD_LENGTHS) + 1
            ),
            *(
                np.bincount(indices, counts - 1, num_texts)
                for indices, counts in ngram_counts
            ),
            top_word_repeats,
            np.bincount(text_idx[1:][is_adjacent_repeat], minlength=num_texts),
        ]
    )


def _extract_features(texts: pa.Array) -> pa.Array:
    words = Words.of(texts, lower=True)
    word_counts = np.diff(words.bounds)
    word_ratios = _compute_word_stats(words) / np.maximum(word_counts, 1)[:, None]
    features = np.column_stack(
        [np.log1p(word_counts), _compute_character_ratios(texts), word_ratios]
    )
    return list_array(
        np.arange(len(texts) + 1) * NUM_FEATURES, features.astype(np.float32).ravel()
    )


def text_features(text: Column) -> Column:
    """Return ``NUM_FEATURES`` floats per text: log1p of the word count, then ratios in [0, 1]."""
    return make_text_udf(_extract_features, "array<float>")(text)
