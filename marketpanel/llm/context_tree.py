"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995).

A byte is encoded as eight binary decisions. Each of the 255 possible decisions has its own tree,
whose nodes are contexts of 0 to ``depth`` preceding bytes. A node gives equal weight to its
Krichevsky-Trofimov (KT) estimate of the training bits and the product of its children's mixtures.
The root therefore averages over all prunings of the tree. Texts are scored against the fully
trained trees, so scores don't depend on document order.

An *n-gram* is a byte and its context packed into a little-endian integer: the predicted byte is
most significant, followed by the nearest context byte, and so on. A *node* packs a decision and
its context in the same way, so dropping its least significant byte gives its parent.

Subtrees, keyed by the two nearest context bytes, are independent and are weighted on executors;
each has at most 256 ** 3 n-grams. Only the top two levels, at most 65,535 nodes, are collected to
the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, shiftright, xxhash64

from marketpanel.llm.corpus import get_shuffle_partitions
from marketpanel.llm.texts import sizes_to_offsets, flatten_bytes, lower_ascii
from marketpanel.llm.token_tables import Tokenizer, TokenTable, count_tokens
from marketpanel.storage.scratch import materialize

DEPTH = 4
SUBTREE_DEPTH = 2
GRAMS_PER_GROUP = 200_000

# This byte never occurs in UTF-8. It terminates each text and pads the context of its first bytes.
BOUNDARY = b"\xff"

_GRAMS_AT_ONCE = 9 << 18


def make_byte_ngram_tokenizer(depth: int) -> Tokenizer:
    """Build a tokenizer that lowercases ASCII and emits an n-gram per byte and for end of text."""

    def tokenize(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
        data, offsets = flatten_bytes(texts, BOUNDARY * depth, BOUNDARY)
        padded = np.concatenate([lower_ascii(data), np.zeros(8, np.uint8)])
        byte_windows = np.ndarray(len(data), "<i8", padded, strides=1)
        starts, ends = offsets[:-1], offsets[1:] - depth
        is_ngram_start = np.ones(len(data), bool)
        is_ngram_start[ends[:, None] + np.arange(depth)] = False
        for low in range(0, len(data), _GRAMS_AT_ONCE):
            high = low + _GRAMS_AT_ONCE
            ngrams = byte_windows[low:high][is_ngram_start[low:high]]
            ngrams &= 256 ** (depth + 1) - 1
            yield sizes_to_offsets(
                ends.clip(low, high) - starts.clip(low, high)
            ), pa.array(ngrams)

    return Tokenizer(tokenize, "long")


def _log_gamma(values: np.ndarray) -> np.ndarray:
    codes, distinct = pd.factorize(values)
    return np.fromiter(map(math.lgamma, distinct), float, len(distinct))[codes]


@dataclass(frozen=True)
class _TreeLevel:
    """The nodes at one tree depth, with their counts of zero and one bits in the training data.

    ``weighted`` is a node's log mixture probability; ``trust`` is the posterior weight of its own
    KT estimate in that mixture.
    """

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    weighted: np.ndarray
    trust: np.ndarray

    @classmethod
    def of(
        cls,
        nodes: np.ndarray,
        zeros: np.ndarray,
        ones: np.ndarray,
        weighted: np.ndarray | None,
    ) -> tuple[_TreeLevel, np.ndarray]:
        """Aggregate rows by node, returning the level and each row's node index.

        ``weighted`` is ``None`` for leaves.
        """
        nodes, node_idx = np.unique(nodes, return_inverse=True)
        zeros = np.bincount(node_idx, zeros)
        ones = np.bincount(node_idx, ones)
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
        )
        log_kt -= math.log(math.pi)
        log_sum = (
            log_kt
            if weighted is None
            else np.logaddexp(log_kt, np.bincount(node_idx, weighted))
        )
        log_mixture = log_kt if weighted is None else log_sum - math.log(2)
        return cls(nodes, zeros, ones, log_mixture, np.exp(log_kt - log_sum)), node_idx

    def parents(self) -> tuple[_TreeLevel, np.ndarray]:
        """Return the parent level and the index of each node's parent in it."""
        return self.of(self.nodes >> 8, self.zeros, self.ones, self.weighted)

    def mix(
        self, node_idx: np.ndarray, bit: np.ndarray, child_prob: np.ndarray | float
    ) -> np.ndarray:
        """Return the probability of ``bit`` at ``node_idx``, given its probability at the children."""
        zeros = self.zeros[node_idx]
        ones = self.ones[node_idx]
        kt_weight = self.trust[node_idx]
        kt_estimate = (np.where(bit, ones, zeros) + 0.5) / (zeros + ones + 1)
        return kt_weight * kt_estimate + (1 - kt_weight) * child_prob


def _compute_subtree_weights(
    ngrams: pa.Table, depth: int
) -> Iterator[tuple[_TreeLevel, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, per bit position, the subtree roots and each n-gram's root index, bit and probability."""
    counts = ngrams["count"].to_numpy()
    byte, context = np.divmod(ngrams["token"].to_numpy(), 256**depth)
    for position in range(8):
        decision = (byte | 256) >> (position + 1)
        bit = (byte >> position) & 1
        leaves = decision * 256**depth + context
        level, node_idx = _TreeLevel.of(leaves, counts * (1 - bit), counts * bit, None)
        prob = level.mix(node_idx, bit, 0.0)
        for _ in range(depth - SUBTREE_DEPTH):
            level, parent_idx = level.parents()
            node_idx = parent_idx[node_idx]
            prob = level.mix(node_idx, bit, prob)
        yield level, node_idx, bit, prob


def build_context_tree_table(
    docs: DataFrame, is_training: Column, depth: int = DEPTH
) -> TokenTable:
    """Fit context trees on the training documents and score every n-gram in ``docs``.

    ``log10_chance`` holds each n-gram's base-10 log probability.
    """
    if not SUBTREE_DEPTH <= depth <= DEPTH:
        raise ValueError(f"depth must be from {SUBTREE_DEPTH} to {DEPTH} bytes")
    tokenizer = make_byte_ngram_tokenizer(depth)
    counts = count_tokens(docs, tokenizer, is_training)
    num_groups = max(counts.count() // GRAMS_PER_GROUP, get_shuffle_partitions(docs))
    subtree_key = shiftright(col("token") % 256**depth, 8 * (depth - SUBTREE_DEPTH))
    grouped = counts.withColumn(
        "part", pmod(xxhash64(subtree_key), lit(num_groups))
    ).groupBy("part")

    def compute_subtree_roots(ngrams: pa.Table) -> pa.Table:
        return pa.concat_tables(
            pa.table([r.nodes >> 8, r.zeros, r.ones, r.weighted], ["parent", *sum_cols])
            for r, *_ in _compute_subtree_weights(ngrams, depth)
        )

    sum_cols = ("zeros", "ones", "weighted")
    roots = grouped.applyInArrow(
        compute_subtree_roots,
        "parent long" + "".join(f", {c} double" for c in sum_cols),
    )
    parent_totals = roots.groupBy("parent").sum(*sum_cols).toArrow()
    order1, _ = _TreeLevel.of(*(column.to_numpy() for column in parent_totals.columns))
    order0, parent_idx = order1.parents()

    def compute_log_probs(ngrams: pa.Table) -> pa.Table:
        log_probs = np.zeros(len(ngrams))
        for level, node_idx, bit, prob in _compute_subtree_weights(ngrams, depth):
            node_idx = np.searchsorted(order1.nodes, level.nodes >> 8)[node_idx]
            log_probs += np.log10(
                order0.mix(parent_idx[node_idx], bit, order1.mix(node_idx, bit, prob))
            )
        return ngrams.select(["token", "uses"]).append_column(
            "log10_chance", pa.array(log_probs)
        )

    scores = grouped.applyInArrow(
        compute_log_probs, "token long, uses long, log10_chance double"
    )
    return TokenTable(tokenizer, materialize(scores))
