"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998) using sorted hash arrays."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from marketpanel.llm.texts import (
    HASH_MULTIPLIERS,
    sizes_to_offsets,
    hash_windows,
    iter_windows,
)

_SPACE = ord(" ")


@dataclass(frozen=True)
class NormalisedTexts:
    """Texts as lowercase letters and marks, with runs of other characters collapsed to one space.

    Each text is left-padded with ``order - 1`` spaces to provide context for its first letter.
    """

    symbols: np.ndarray
    bounds: np.ndarray
    has_letter: np.ndarray
    order: int

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> NormalisedTexts:
        """Normalise an array of non-null texts."""
        padded = [
            f"{' ' * (order - 1)}{text} "
            for text in texts.to_numpy(zero_copy_only=False)
        ]
        starts = sizes_to_offsets([len(text) for text in padded])[:-1]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        char_map = np.full(code_points.max() + 1, _SPACE, np.uint32)
        is_letter = np.zeros(len(char_map), bool)
        for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
            category = unicodedata.category(chr(code_point))[0]
            if category in "LM":
                char_map[code_point], is_letter[code_point] = (
                    ord(chr(code_point).lower()[0]),
                    category == "L",
                )
        symbols = char_map[code_points]
        keep_mask = symbols != _SPACE
        keep_mask[1:] |= symbols[:-1] != _SPACE
        keep_mask[starts[:, None] + np.arange(order - 1)] = True
        offsets = sizes_to_offsets(np.add.reduceat(keep_mask, starts, dtype=np.int64))
        return cls(
            symbols[keep_mask],
            offsets,
            np.logical_or.reduceat(is_letter[code_points], starts),
            order,
        )

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield n-gram batches as (text indices, indices into unique n-grams, unique n-grams)."""
        for text_indices, starts in iter_windows(self.bounds, self.order):
            codes, unique_hashes = pd.factorize(
                hash_windows(self.symbols, starts, self.order)
            )
            ngram_starts = np.empty(len(unique_hashes), np.int64)
            ngram_starts[codes] = starts
            yield text_indices, codes, self.symbols[
                ngram_starts[:, None] + np.arange(self.order)
            ]


def _hash_rows(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes = (hashes + column) * HASH_MULTIPLIERS[0]
    return hashes


@dataclass(frozen=True)
class _HashArray:
    """Lookup table keyed by sorted hashes of character sequences."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self.hashes, keys), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == keys, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted probabilities (``shares``) and backoff weights (``leftovers``), unigrams first."""

    shares: tuple[_HashArray, ...]
    leftovers: tuple[_HashArray, ...]
    alphabet: int

    @classmethod
    def fit(
        cls, ngrams: np.ndarray, counts: np.ndarray, alphabet_size: int
    ) -> CharacterModel:
        """Fit a model on distinct n-grams, one per row. Lower orders use continuation counts."""
        discounted_probs, backoff_weights = [], []
        for _ in range(ngrams.shape[1]):
            hashes, first_idx, inverse_idx = np.unique(_hash_rows(ngrams), True, True)
            ngrams = ngrams[first_idx]
            counts = np.bincount(inverse_idx, counts)
            n1 = np.sum(counts == 1) + 1
            n2 = np.sum(counts == 2) + 1
            discount = n1 / (n1 + 2 * n2)
            contexts, context_idx = np.unique(
                _hash_rows(ngrams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_idx, counts)
            discounted_probs.append(
                _HashArray(hashes, (counts - discount) / totals[context_idx])
            )
            backoff_weights.append(
                _HashArray(contexts, discount * np.bincount(context_idx) / totals)
            )
            ngrams, counts = ngrams[:, 1:], np.ones(len(ngrams))
        return cls(
            tuple(reversed(discounted_probs)),
            tuple(reversed(backoff_weights)),
            alphabet_size,
        )


def compute_code_lengths(
    models: list[CharacterModel], ngrams: np.ndarray
) -> np.ndarray:
    """Return ``-log2 P(last character | context)`` for each model and n-gram."""
    probs = np.array([np.full(len(ngrams), 1 / model.alphabet) for model in models])
    for level in range(ngrams.shape[1]):
        hashes, first_idx, inverse_idx = np.unique(
            _hash_rows(ngrams[:, -level - 1 :]), True, True
        )
        contexts, context_idx = np.unique(
            _hash_rows(ngrams[first_idx, -level - 1 : -1]), False, True
        )
        for model, model_probs in zip(models, probs):
            model_probs *= model.leftovers[level].get(contexts, 1.0)[
                context_idx[inverse_idx]
            ]
            model_probs += model.shares[level].get(hashes, 0.0)[inverse_idx]
    return -np.log2(probs)
