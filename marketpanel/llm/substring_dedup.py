"""Remove passages that already occur in an earlier document, using difference-cover anchors.

A difference cover is a set of residues modulo a period such that any two positions can be shifted
into it by the same small offset (Burkhardt and Kärkkäinen, 2003). Short n-grams, the *anchors*, are
hashed only at those positions. Two equal windows always contain an anchor at the same offset,
regardless of their alignment.

Anchors shared by several documents are then extended to the full windows around them, and only
those windows are compared. Equal windows are grouped rather than compared pairwise, so the cost is
linear in the number of copies. Windows are considered equal if they have the same 64-bit hash and
a second hash assigns them to the same bucket. The bucket count grows with the corpus, so the false
positive rate stays near 1e-13 per window at any scale.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations, count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, octet_length, pmod, xxhash64

from marketpanel.llm.corpus import text_or_empty
from marketpanel.llm.repeats import rehash_duplicates
from marketpanel.llm.shared_hashes import (
    MAX_FAN_OUT,
    HashOccurrences,
    Routing,
    packet_schema,
    get_partition_id,
    find_shared_hashes,
    route_to_buckets,
    unpack_packets,
)
from marketpanel.llm.texts import (
    HASH_MULTIPLIERS,
    Words,
    binary_array,
    sizes_to_offsets,
    get_parent_indices,
    hash_windows,
)

WINDOW_WORDS = 13
PERIOD = 7

# Target text size of a document block. A bucket holds about as many hashes as one block produces.
PARTITION_BYTES = 8 << 20

# Per-row overhead in a task, so that empty texts also count towards the block size.
_ROW_BYTES = 16

_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, kept_text string"


def find_difference_cover(period: int) -> tuple[int, ...]:
    """Find a smallest set of residues whose differences cover every residue modulo ``period``."""
    candidates = (
        (0, *rest) for size in count() for rest in combinations(range(1, period), size)
    )
    return next(
        c for c in candidates if len({(a - b) % period for a in c for b in c}) == period
    )


def _build_membership_test(
    packets: pa.Table,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a vectorised predicate for whether (document id, hash) pairs occur in ``packets``."""

    def make_composite_keys(doc_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return doc_ids * HASH_MULTIPLIERS[0].astype(np.int64) + hashes

    key_index = pd.Index(make_composite_keys(*unpack_packets(packets))).unique()
    return (
        lambda doc_ids, hashes: key_index.get_indexer(
            make_composite_keys(doc_ids, hashes)
        )
        >= 0
    )


def _is_in_packets(docs: pa.Table, packets: pa.Table) -> np.ndarray:
    return pc.is_in(
        docs["doc_id"], pc.list_flatten(packets["doc_ids"]).unique()
    ).to_numpy()


def _find_full_windows(
    words: Words, start_mask: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and start of each masked ``length``-word window within its text."""
    starts = np.flatnonzero(start_mask)
    doc_indices = get_parent_indices(np.searchsorted(starts, words.bounds))
    in_bounds = starts + length <= words.bounds[doc_indices + 1]
    return doc_indices[in_bounds], starts[in_bounds]


def _dilate_mask(mask: np.ndarray, width: int) -> np.ndarray:
    """Extend each true position in ``mask`` over the next ``width - 1`` positions."""
    dilated = mask.copy()
    for shift in range(1, width):
        dilated[shift:] |= mask[:-shift]
    return dilated


@dataclass(frozen=True)
class _PassageDeduplicator:
    """The three per-block deduplication steps, for one window length and difference cover."""

    window: int
    period: int
    cover: tuple[int, ...]
    routing: Routing

    def _anchors(self, words: Words, word_hashes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each anchor's document index, start, full hash and 32-bit hash.

        Anchor hash collisions only cost time and don't affect the result.
        """
        anchor_length = self.window - self.period + 1
        in_cover = np.isin(range(self.period), self.cover)
        positions = (
            np.arange(len(word_hashes)) - words.bounds[get_parent_indices(words.bounds)]
        )
        doc_indices, starts = _find_full_windows(
            words, in_cover[positions % self.period], anchor_length
        )
        full_hashes = hash_windows(word_hashes, starts, anchor_length)
        return doc_indices, starts, full_hashes, full_hashes.astype(np.int32)

    def anchors(self, docs: pa.Table) -> pa.Table:
        """Build packets of a block's anchor hashes."""
        block_id = get_partition_id(docs)
        docs = docs.filter(docs["doc_id"].is_valid())
        doc_ids = docs["doc_id"].to_numpy()
        words = Words.of(docs["text"].combine_chunks())
        doc_indices, _, full_hashes, short_hashes = self._anchors(words, words.hashes())
        return route_to_buckets(
            block_id,
            HashOccurrences(doc_ids[doc_indices], full_hashes, short_hashes),
            self.routing,
        )

    def extend(self, docs: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Build packets of hashes for a block's windows that contain one of ``shared_anchors``."""
        block_id = get_partition_id(docs)
        is_shared_anchor = _build_membership_test(shared_anchors)
        docs = docs.filter(_is_in_packets(docs, shared_anchors))
        doc_ids = docs["doc_id"].to_numpy()
        words = Words.of(docs["text"].combine_chunks())
        word_hashes = words.hashes()
        doc_indices, starts, _, short_hashes = self._anchors(words, word_hashes)
        shared_mask = np.zeros(len(word_hashes), bool)
        shared_mask[starts] = is_shared_anchor(doc_ids[doc_indices], short_hashes)
        precedes_anchor = _dilate_mask(shared_mask[::-1], self.period)[::-1]
        doc_indices, starts = _find_full_windows(words, precedes_anchor, self.window)
        window_hashes, routing_keys = (
            hash_windows(word_hashes, starts, self.window, m) for m in HASH_MULTIPLIERS
        )
        return route_to_buckets(
            block_id,
            HashOccurrences(
                doc_ids[doc_indices], routing_keys, window_hashes.view(np.int64)
            ),
            self.routing,
        )

    def remove(self, docs: pa.Table, duplicate_windows: pa.Table) -> pa.Table:
        """Remove the words covered by ``duplicate_windows`` from a block's texts."""
        has_duplicates = _is_in_packets(docs, duplicate_windows)
        is_duplicate_window = _build_membership_test(duplicate_windows)
        doc_ids = docs["doc_id"].fill_null(0).to_numpy()
        words = Words.of(docs["text"].combine_chunks())
        word_hashes = words.hashes()
        doc_indices, starts = _find_full_windows(
            words, np.repeat(has_duplicates, np.diff(words.bounds)), self.window
        )
        window_hashes = hash_windows(word_hashes, starts, self.window).view(np.int64)
        is_duplicate_start = np.zeros(len(word_hashes), bool)
        is_duplicate_start[starts] = is_duplicate_window(
            doc_ids[doc_indices], window_hashes
        )
        keep_mask = ~_dilate_mask(is_duplicate_start, self.window)
        word_sizes = np.diff(words.starts)
        kept_bytes = words.data[np.repeat(keep_mask, word_sizes)]
        kept_texts = binary_array(
            sizes_to_offsets(word_sizes * keep_mask)[words.bounds], kept_bytes
        )
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "n_words": np.diff(words.bounds),
                "n_removed": np.diff(sizes_to_offsets(~keep_mask)[words.bounds]),
                "kept_text": pc.ascii_rtrim(kept_texts.view(pa.string()), " "),
            }
        )


def _partition_texts(texts: DataFrame, part_bytes: int) -> tuple[DataFrame, int]:
    """Return the texts with their block id in a ``part`` column, and the number of blocks.

    Rows are partitioned by a hash of both id and text, so neither duplicate ids nor duplicate texts
    cause skew. Rows that match on both and would overflow a block are rehashed first.
    """
    hashed_df = texts.withColumns(
        {
            "hash": xxhash64("doc_id", "text"),
            "volume": octet_length("text") + _ROW_BYTES,
        }
    )
    hash_stats = hashed_df.groupBy("hash").agg(
        F.count("*").alias("rows"), F.sum("volume").alias("volume")
    )
    is_hot_key = (col("rows") > 1) & (col("volume") > part_bytes)
    total_bytes, num_hot_keys = hash_stats.agg(
        F.sum("volume"), count_if(is_hot_key)
    ).first()
    if num_hot_keys:
        hashed_df = rehash_duplicates(hashed_df, hash_stats.where(is_hot_key))
    # More partitions mean smaller packets, so use only as many as memory and parallelism require.
    num_partitions = max(
        (total_bytes or 0) // part_bytes,
        4 * texts.sparkSession.sparkContext.defaultParallelism,
    )
    partition_id = pmod("hash", lit(num_partitions)).cast("int").alias("part")
    return hashed_df.select("doc_id", "text", partition_id), num_partitions


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    period: int = PERIOD,
    part_bytes: int = PARTITION_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Deduplicate passages across documents, keeping those in the document with the smallest id.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` for each input row. A word is
    removed if it is among ``window_words`` consecutive words that also occur in the input text of a
    document with a smaller id. ``kept_text`` is the remaining words, joined by single spaces. A
    longer ``period`` uses fewer but shorter anchors. Like ``part_bytes`` and ``max_fan_out``, it
    never changes the result.

    Null and empty texts have no words, and texts are never truncated. Passages repeated within a
    document or between rows with the same id are kept, and duplicate rows each get a result. Rows
    with a null id neither lose words nor cause removals elsewhere. Other columns are ignored, and
    empty input gives an empty result.
    """
    if min(window_words, period) < 1:
        raise ValueError("window_words and period must be positive")
    period = min(period, window_words)
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    texts, num_partitions = _partition_texts(texts, part_bytes)
    routing = Routing(num_partitions, max_fan_out)
    deduplicator = _PassageDeduplicator(
        window_words, period, find_difference_cover(period), routing
    )

    # All three steps use the same grouping, so Spark shuffles the texts only once. What a step sends
    # to each partition doesn't depend on row order, so task retries are deterministic.
    blocks = routing.by_part(texts)

    def apply_cogrouped(packets: DataFrame, step: Callable, schema: str) -> DataFrame:
        cogrouped = blocks.cogroup(routing.deliver(packets))
        return cogrouped.applyInArrow(
            lambda block, block_packets: step(block, block_packets), schema
        )

    anchors = blocks.applyInArrow(
        lambda block: deduplicator.anchors(block), packet_schema("int")
    )
    shared_anchors = find_shared_hashes(anchors, routing, earlier_only=False)
    candidate_windows = apply_cogrouped(
        shared_anchors, deduplicator.extend, packet_schema("long")
    )
    return apply_cogrouped(
        find_shared_hashes(candidate_windows, routing, earlier_only=True),
        deduplicator.remove,
        _RESULT_SCHEMA,
    )
