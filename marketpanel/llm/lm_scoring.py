"""Score document likelihood under a byte-level language model and a word unigram baseline."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10

from marketpanel.llm.context_tree import BOUNDARY, DEPTH, build_context_tree_table
from marketpanel.llm.texts import Words
from marketpanel.llm.token_tables import (
    MAX_COMMON_TOKENS,
    MAX_TOKEN_BYTES,
    Tokenizer,
    TokenTable,
    count_tokens,
    sum_over_tokens,
)


def _tokenize_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Tokenize texts into words, replacing long words with their SHA-256 digests.

    Words end in a space and digests don't, so the two can't collide.
    """
    words = Words.of(texts, lower=True, last_word=BOUNDARY)
    tokens, is_long = words.array(), np.diff(words.starts) > MAX_TOKEN_BYTES
    if is_long.any():
        digests = [
            hashlib.sha256(word).hexdigest()
            for word in tokens.filter(is_long).to_pylist()
        ]
        tokens = pc.replace_with_mask(tokens, is_long, pa.array(digests, pa.binary()))
    yield words.bounds, tokens


def _build_word_table(docs: DataFrame, training: Column) -> tuple[TokenTable, int]:
    """Return Laplace-smoothed word probabilities and the number of training tokens.

    Out-of-vocabulary words are treated as one extra vocabulary entry.
    """
    tokenizer = Tokenizer(_tokenize_words, "binary")
    counts = count_tokens(docs, tokenizer, training)
    in_vocab = col("count") > 0
    train_tokens, vocab_size = counts.agg(
        coalesce(F.sum("count"), lit(0)), count_if(in_vocab)
    ).first()
    word_probs = counts.select(
        "token",
        "uses",
        in_vocab.cast("double").alias("known"),
        log10((col("count") + 1) / (train_tokens + vocab_size + 1)).alias(
            "log10_chance"
        ),
    )
    return TokenTable(tokenizer, word_probs), train_tokens


def score_likelihood(
    docs: DataFrame,
    training: Column,
    depth: int = DEPTH,
    max_common_tokens: int = MAX_COMMON_TOKENS,
) -> DataFrame:
    """Train on all documents where ``training`` is true, then score every row.

    ASCII letters are lowercased first. The result contains ``doc_id`` and:

    - ``score``: log10 probability of the text and its end marker under context-tree weighting with
      ``depth`` bytes of context.
    - ``bits_per_byte``: the same probability expressed as a code length per byte.
    - ``base_score``: log10 probability of the words and one end token under a Laplace-smoothed
      unigram model.
    - ``n_tokens`` and ``n_known``: the number of those tokens, and how many were seen in training.
    - ``train_tokens``: the number of tokens in the training set.

    Null or empty texts are scored on the end marker alone, and texts are never truncated. Duplicate
    rows each count in training and each get a result. IDs may be null, and other columns are
    ignored. Without training rows, every byte costs eight bits. Empty input returns an empty result.
    """
    word_table, train_tokens = _build_word_table(docs, training)
    tables = {
        "words": word_table,
        "bytes": build_context_tree_table(docs, training, depth),
    }
    score = col("bytes.log10_chance")
    return sum_over_tokens(docs, tables, max_common_tokens).select(
        "doc_id",
        col("words.tokens").alias("n_tokens"),
        col("words.known").cast("long").alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        col("words.log10_chance").alias("base_score"),
        score.alias("score"),
        (-score * math.log2(10) / col("bytes.tokens")).alias("bits_per_byte"),
    )
