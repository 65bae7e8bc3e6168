"""Near-duplicate detection with SimHash (Charikar, 2002).

Documents are linked if their fingerprints are within a small Hamming distance, and each connected
component forms a group. Fingerprints are deduplicated before the search.

A text shorter than a shingle is treated as one shingle. A null, empty or blank text has fingerprint
zero and is linked like any other. Texts are never truncated. Duplicate rows belong to the same
group, and empty input gives an empty result.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    monotonically_increasing_id,
    struct,
)

from marketpanel.llm.corpus import pack_rows, row_key, text_or_empty
from marketpanel.llm.gray_index import link_fingerprints
from marketpanel.llm.lookups import salted_lookup_join, sparse_lookup_join
from marketpanel.llm.texts import (
    Words,
    sizes_to_offsets,
    make_text_udf,
    find_run_starts,
    iter_windows,
)
from marketpanel.operators.components import connected_components
from marketpanel.storage.scratch import materialize, store_with_metrics

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 30_000


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.of(texts, lower=True)
    data = words.data.tobytes()
    word_counts = np.diff(words.bounds)
    shingle_widths = np.clip(word_counts, 1, shingle_words)
    shingle_counts = word_counts - shingle_widths + 1
    shingle_offsets = sizes_to_offsets(shingle_counts)
    bit_counts = np.zeros((len(texts), 64), np.uint64)
    for doc_indices, shingle_indices in iter_windows(
        shingle_offsets, 1, _SHINGLE_BATCH_SIZE
    ):
        first_words = shingle_indices + (words.bounds - shingle_offsets)[doc_indices]
        starts, ends = (
            words.starts[first_words],
            words.starts[first_words + shingle_widths[doc_indices]] - 1,
        )
        shingles = [
            data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        run_starts = find_run_starts(doc_indices)
        set_bits = [np.add.reduceat(hashes >> bit & 1, run_starts) for bit in range(64)]
        bit_counts[doc_indices[run_starts]] += np.column_stack(set_bits)
    majority_bits = np.packbits(
        2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
    )
    return pa.array(majority_bits.view("<i8").ravel())


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of ``text`` after lowercasing ASCII letters.

    A bit is set if it is set in the XXH64 hashes of more than half of the text's shingles.
    """
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )(text)


def _cluster_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and group's ``first`` key (null for singletons)."""
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    row_id = monotonically_increasing_id().alias("number")
    fingerprints_df = materialize(
        docs.select(row_key().alias("key"), fingerprint, row_id)
    )
    min_sort_key = F.min(struct(isnull("key.doc_id").alias("without_id"), "key")).alias(
        "place"
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            min_sort_key, count("*").alias("rows")
        )
    )
    components = connected_components(link_fingerprints(distinct_df, max_distance))
    duplicates_df = materialize(
        distinct_df.join(
            components.toDF("fingerprint", "group").hint("merge"), "fingerprint", "left"
        )
        .filter("rows > 1 OR group IS NOT NULL")
        .select("fingerprint", "place", coalesce("group", "fingerprint").alias("group"))
    )
    canonical_keys = duplicates_df.groupBy("group").agg(
        F.min("place")["key"].alias("first")
    )
    groups = salted_lookup_join(
        duplicates_df.drop("place"), canonical_keys, "group", salt="fingerprint"
    )
    return salted_lookup_join(fingerprints_df, groups, "fingerprint", salt="number")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    ``component_id`` is the smallest id in the row's group, and is null only if every id in the
    group is null. Other columns are ignored.
    """
    return _cluster_near_duplicates(docs, shingle_words, max_distance).select(
        "key.doc_id",
        "fingerprint",
        coalesce("first.doc_id", "key.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, one with the smallest id, leaving its columns unchanged.

    The lookup table only holds keys that have rows to drop. A retained row bypasses the lookup
    unless another row has the same id and text.
    """
    clustered_df = _cluster_near_duplicates(docs, shingle_words, max_distance).filter(
        "group IS NOT NULL"
    )
    key_counts = clustered_df.groupBy(
        "key", (col("key") == col("first")).alias("leads")
    ).count()
    duplicate_keys = key_counts.filter("NOT leads OR count > 1").drop("count")
    lookup_df, metrics = store_with_metrics(
        materialize, duplicate_keys, repeats=count_if("leads")
    )
    joined_df = sparse_lookup_join(pack_rows(docs, key=row_key()), lookup_df, "key")
    deduplicated_df = joined_df.filter("leads IS NULL")
    if metrics["repeats"]:
        deduplicated_df = deduplicated_df.unionByName(
            joined_df.filter("leads").dropDuplicates(["key"])
        )
    return deduplicated_df.select("row.*")
