"""Count tokens under a unigram tokenizer, using a trie to share Viterbi scores across prefixes.

The lowest-cost segmentation of a prefix doesn't depend on what follows it. Each task therefore
builds a trie of the distinct pre-tokens in a chunk of text and computes one forward score per node.
Each pre-token's terminal node stores its token count, and these counts are summed per document.
No shuffle is required.
"""

from __future__ import annotations

import math
import os
from array import array
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, nullif
from sentencepiece import SentencePieceProcessor

from marketpanel.llm.corpus import text_or_empty
from marketpanel.llm.texts import (
    binary_array,
    sizes_to_offsets,
    flatten_bytes,
    get_parent_indices,
    make_text_udf,
    struct_array,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

# An out-of-vocabulary byte becomes one token, with the lowest log probability minus this penalty.
FALLBACK_PENALTY = 10.0

_CHUNK_BYTES = 8 << 20
_TRANSITION_CACHE_SIZE = 200_000

# A forward score packs the cost (high bits, thousandths of a nat) and the token count (low bits).
_COST_SCALE = 1000
_COUNT_BITS = 32


def load_vocabulary(model_file: str | None = None) -> dict[str, float]:
    """Load piece log probabilities from a SentencePiece model, decoding space markers to spaces.

    Unigram models provide log probabilities directly. BPE models only rank their pieces, so their
    probabilities are derived from Zipf's law. The default model is read from ``$TOKENIZER_DIR``.
    """
    model = SentencePieceProcessor(
        model_file=model_file
        or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    special_piece_checks = (
        model.is_unknown,
        model.is_control,
        model.is_unused,
        model.is_byte,
    )
    scores = {
        model.id_to_piece(piece_id).replace("▁", " "): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(check(piece_id) for check in special_piece_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {piece: -math.log(rank * harmonic) for rank, piece in enumerate(scores, 1)}


class _PieceAutomaton(dict):
    """Lazy transition table from (state, byte) to the next state and its (length, cost) matches.

    A state is the longest suffix of the input so far that is a prefix of some piece. Its matches
    are the pieces that end at the current byte.
    """

    def __init__(self, vocabulary: Mapping[str, float]) -> None:
        fallback = min(vocabulary.values(), default=0.0) - FALLBACK_PENALTY
        scores = {bytes([byte]): fallback for byte in range(256)}
        scores.update((piece.encode(), score) for piece, score in vocabulary.items())
        self.costs = {
            p: (round(-s * _COST_SCALE) << _COUNT_BITS) + 1 for p, s in scores.items()
        }
        self.prefixes = {
            piece[:end] for piece in scores for end in range(1, len(piece) + 1)
        }

    def __missing__(
        self, step: tuple[bytes, int]
    ) -> tuple[bytes, tuple[tuple[int, int], ...]]:
        if len(self) >= _TRANSITION_CACHE_SIZE:
            self.clear()
        state = step[0] + bytes(step[1:])
        while state not in self.prefixes:
            state = state[1:]
        suffixes = (state[start:] for start in range(len(state)))
        self[step] = state, tuple(
            (len(p), self.costs[p]) for p in suffixes if p in self.costs
        )
        return self[step]


@dataclass(frozen=True)
class Trie:
    """A trie stored as node depths and byte labels in DFS order, plus each key's terminal node."""

    depths: np.ndarray
    labels: np.ndarray
    terminals: np.ndarray

    @classmethod
    def of(cls, keys: pa.Array) -> Trie:
        """Build a trie from distinct, non-empty keys.

        In sorted order, each key adds the bytes after its common prefix with the previous key.
        """
        order = pc.sort_indices(keys).to_numpy()
        data, offsets = flatten_bytes(keys.take(order))
        key_idx = get_parent_indices(offsets)
        position = np.arange(len(data))
        depths = position - offsets[key_idx] + 1
        previous_length = np.diff(offsets, prepend=0)[key_idx]
        is_mismatch = (depths > previous_length) | (
            data != data[position - previous_length]
        )
        cumulative_mismatches = sizes_to_offsets(is_mismatch)
        is_new = cumulative_mismatches[1:] > cumulative_mismatches[offsets[key_idx]]
        terminals = np.empty(len(keys), np.int64)
        terminals[order] = sizes_to_offsets(is_new)[offsets[1:]] - 1
        return cls(depths[is_new], data[is_new], terminals)

    def terminal_counts(self, automaton: _PieceAutomaton) -> np.ndarray:
        """Count the tokens in each key's most likely segmentation, preferring fewer on ties."""
        height = int(self.depths.max(initial=0)) + 1
        forward_scores = [0] * height
        states = [b""] * height
        counts = array("q")
        count_mask = (1 << _COUNT_BITS) - 1
        for depth, byte in zip(self.depths.data, self.labels.data):
            states[depth], matches = automaton[states[depth - 1], byte]
            best = None
            for length, cost in matches:
                score = forward_scores[depth - length] + cost
                if best is None or score < best:
                    best = score
            forward_scores[depth] = best
            counts.append(best & count_mask)
        return np.asarray(counts)[self.terminals]


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each run of spaces, returning the pre-tokens and per-text offsets."""
    data, offsets = flatten_bytes(texts)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(boundaries, data), np.searchsorted(boundaries, offsets)


def with_token_counts(docs: DataFrame, vocabulary: Mapping[str, float]) -> DataFrame:
    """Add ``n_pretokens`` and ``n_tokens`` to every row, replacing columns of those names.

    ``vocabulary`` maps each piece to its log probability. As in SentencePiece, a leading space is
    added and pieces never cross word boundaries; no other normalisation is applied. Null and empty
    texts have zero tokens. Long texts and words are never truncated. Rows are processed
    independently, so ids are ignored and duplicate texts get the same counts.
    """
    automaton = _PieceAutomaton(vocabulary)

    def count_chunk_tokens(texts: pa.Array) -> pa.Array:
        pre_tokens, offsets = _pretokenize(texts)
        encoded = pre_tokens.dictionary_encode()
        counts = Trie.of(encoded.dictionary).terminal_counts(automaton)[
            encoded.indices.to_numpy()
        ]
        totals = np.diff(sizes_to_offsets(counts)[offsets])
        return struct_array(n_pretokens=np.diff(offsets), n_tokens=totals)

    prefixed_text = concat(lit(" "), nullif(text_or_empty(), lit("")))
    counts_col = make_text_udf(
        count_chunk_tokens, "n_pretokens long, n_tokens long", _CHUNK_BYTES
    )(prefixed_text)
    return docs.withColumns(
        {name: counts_col[name] for name in ("n_pretokens", "n_tokens")}
    )
