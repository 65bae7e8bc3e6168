"""Property-based tests comparing flat-array text operations with plain string handling."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marketpanel.llm.texts import Words, sizes_to_offsets, iter_chunks, iter_windows
from tests.llm.samples import lower_ascii, split_words

ALPHABET = "aZ É😀\t\n\r\x0b\x0c\x00\x1c\x85\xa0"
TEXTS_STRATEGY = st.lists(st.none() | st.text(ALPHABET, max_size=12), max_size=6)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY, st.booleans())
def test_words_are_split_on_ascii_whitespace(texts, lowercase):
    words = Words.of(pa.array(["sliced off", *texts])[1:], lowercase)
    flat_words = [word.decode()[:-1] for word in words.array().to_pylist()]
    actual = [
        flat_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert actual == [
        split_words(lower_ascii(text) if lowercase else text) for text in texts
    ]


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY, st.integers(1, 30))
def test_chunks_cover_every_text_once(texts, limit):
    column = pa.array(texts, pa.string())
    assert [
        text for chunk in iter_chunks(column, limit) for text in texts[chunk]
    ] == texts


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 9), max_size=6), st.integers(1, 4), st.integers(1, 5))
def test_windows_respect_text_boundaries_for_any_batch_size(sizes, width, batch_size):
    offsets = sizes_to_offsets(np.array(sizes, np.int64))
    batches = list(iter_windows(offsets, width, batch_size))
    expected = [
        (i, offsets[i] + start)
        for i, n in enumerate(sizes)
        for start in range(n - width + 1)
    ]
    assert [pair for batch in batches for pair in zip(*batch)] == expected
    assert all(0 < len(text_indices) <= batch_size for text_indices, _ in batches)
