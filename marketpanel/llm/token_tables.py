"""Count token frequencies in a corpus and sum per-token values for each document.

The token table grows with the corpus and stays distributed. A bounded set of its most frequent
tokens is sent to every task, resolving nearly all occurrences with a map-side lookup. The rest are
joined, and because they are rare the join has no hot keys. No tokens are dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    struct,
)

from marketpanel.llm.corpus import text_or_empty
from marketpanel.llm.texts import (
    batches_of,
    sizes_to_offsets,
    iter_chunks,
    list_array,
    make_text_udf,
    struct_array,
)
from marketpanel.storage.scratch import materialize

# Maximum number of tokens in the map-side lookup, and maximum token size a tokenizer may emit.
MAX_COMMON_TOKENS = 500_000
MAX_TOKEN_BYTES = 64

_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer whose ``split`` yields tokens in order, as batches of (offsets, tokens)."""

    split: Callable[[pa.Array], Iterator[tuple[np.ndarray, pa.Array]]]
    token_type: str


@dataclass(frozen=True)
class TokenTable:
    """Lookup table with each ``token``, its corpus frequency (``uses``) and double measures."""

    tokenizer: Tokenizer
    rows: DataFrame

    @property
    def measures(self) -> list[str]:
        """The names of the columns to sum."""
        return [name for name in self.rows.columns if name not in ("token", "uses")]


def _materialize_text_pass(df: DataFrame) -> DataFrame:
    """Materialize a text scan using small Arrow batches, since tasks also hold large tables."""
    with batches_of(df.sparkSession, _CHUNK_BYTES):
        return materialize(df)


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, is_training: Column
) -> DataFrame:
    """Count each ``token`` across all documents (``uses``) and training documents (``count``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"], _CHUNK_BYTES):
                training_mask = batch["training"][chunk].to_numpy(zero_copy_only=False)
                for offsets, tokens in tokenizer.split(batch["text"][chunk]):
                    encoded = tokens.dictionary_encode()
                    codes = encoded.indices.to_numpy()
                    distinct = encoded.dictionary
                    totals = np.bincount(codes)
                    held_out = np.repeat(~training_mask, np.diff(offsets))
                    training_counts = totals - np.bincount(
                        codes[held_out], minlength=len(totals)
                    )
                    yield pa.record_batch(
                        {"token": distinct, "uses": totals, "count": training_counts}
                    )

    texts = docs.select(
        text_or_empty().alias("text"), is_training.eqNullSafe(True).alias("training")
    )
    partial_counts = texts.mapInArrow(
        count_partition, f"token {tokenizer.token_type}, uses long, count long"
    )
    return _materialize_text_pass(
        partial_counts.groupBy("token").agg(
            F.sum("uses").alias("uses"), F.sum("count").alias("count")
        )
    )


def _is_common(table: TokenTable, limit: int) -> Column:
    """Build a filter for up to ``limit`` most frequent tokens; a histogram avoids a global sort."""
    bucket = floor(8 * log2("uses"))
    histogram = table.rows.groupBy(bucket.alias("band")).count().collect()
    for bucket_id, num_tokens in sorted(histogram, reverse=True):
        limit -= num_tokens
        if limit < 0:
            return bucket > bucket_id
    return lit(True)


def _sum_common_tokens(table: TokenTable, is_common: Column) -> Column:
    """Return each text's token count (``tokens``), sums over common tokens and ``rare`` tokens."""
    lookup = table.rows.filter(is_common).drop("uses").toArrow()
    common_tokens = lookup["token"].combine_chunks()
    split = table.tokenizer.split
    values = {name: np.append(lookup[name].to_numpy(), 0.0) for name in table.measures}

    def aggregate_chunk(texts: pa.Array) -> pa.Array:
        sums = {name: np.zeros(len(texts)) for name in values}
        counts, rare_counts = np.zeros((2, len(texts)), np.int64)
        rare_tokens = [common_tokens[:0]]
        for offsets, tokens in split(texts):
            lookup_idx = (
                pc.index_in(tokens, common_tokens)
                .fill_null(len(common_tokens))
                .to_numpy()
            )
            nonempty = np.flatnonzero(np.diff(offsets))
            for name, column in values.items():
                sums[name][nonempty] += np.add.reduceat(
                    column[lookup_idx], offsets[nonempty]
                )
            rare_positions = np.flatnonzero(lookup_idx == len(common_tokens))
            rare_tokens.append(tokens.take(rare_positions))
            counts += np.diff(offsets)
            rare_counts += np.diff(np.searchsorted(rare_positions, offsets))
        rare_tokens = list_array(
            sizes_to_offsets(rare_counts), pa.concat_arrays(rare_tokens)
        )
        return struct_array(tokens=counts, rare=rare_tokens, **sums)

    measure_fields = "".join(f", {name} double" for name in values)
    return_type = (
        f"tokens long, rare array<{table.tokenizer.token_type}>{measure_fields}"
    )
    return make_text_udf(aggregate_chunk, return_type, _CHUNK_BYTES)(text_or_empty())


def sum_over_tokens(
    docs: DataFrame,
    tables: Mapping[str, TokenTable],
    max_common_tokens: int = MAX_COMMON_TOKENS,
) -> DataFrame:
    """Return each row's ``doc_id`` and, per table, a struct of ``tokens`` and summed measures.

    Texts are scanned once for all tables. ``max_common_tokens`` affects the plan, not the result.
    """
    is_common = {
        name: _is_common(table, max_common_tokens) for name, table in tables.items()
    }
    partial_sums = _materialize_text_pass(
        docs.select(
            monotonically_increasing_id().alias("number"),
            "doc_id",
            *(
                _sum_common_tokens(table, is_common[name]).alias(name)
                for name, table in tables.items()
            ),
        )
    )
    totals = partial_sums.withColumns(
        {name: col(name).dropFields("rare") for name in tables}
    )
    for name, table in tables.items():
        rare_sums = (
            partial_sums.select("number", explode(f"{name}.rare").alias("token"))
            .join(table.rows.filter(~is_common[name]).hint("merge"), "token")
            .groupBy("number")
            .agg(struct(*(F.sum(m).alias(m) for m in table.measures)).alias("rest"))
        )
        sums = (
            (col(name)[m] + coalesce(col("rest")[m], lit(0.0))).alias(m)
            for m in table.measures
        )
        joined = totals.join(rare_sums.hint("merge"), "number", "left")
        totals = joined.withColumn(name, struct(f"{name}.tokens", *sums)).drop("rest")
    return totals.drop("number")
