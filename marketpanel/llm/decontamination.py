"""Detect benchmark contamination in documents using approximate substring matching.

An item that allows ``k`` edits is split into ``k + 1`` seeds. By the pigeonhole principle, any
occurrence contains at least one seed unchanged. An Aho-Corasick automaton finds exact seed hits,
and Myers' bit-parallel algorithm (1999) computes the edit distance around them.

Most hits are false positives, so they are verified in two stages (Navarro and Baeza-Yates, 1999).
Adjacent seeds are grouped into segments that fit in a machine word. By the same principle, some
segment of an occurrence has fewer edits than seeds, and so contains an exact seed hit. Segments are
verified in vectorized batches, and the full item is compared only where a segment matches. There
are no false negatives.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from marketpanel.llm.corpus import sanitize_utf8, pack_rows, row_key
from marketpanel.llm.lookups import sparse_lookup_join
from marketpanel.llm.texts import sizes_to_offsets, make_text_udf
from marketpanel.operators.reshape import union_by_name
from marketpanel.storage.scratch import materialize

MAX_EDIT_RATE = 0.1

# The benchmark is sent to the tasks in blocks of about this many characters, one per pass.
BLOCK_CHARS = 2_000_000

_WORD_BITS = 64
_SECTION_CHARS = 48
_HIT_BATCH_SIZE = 4096
_MATCHES_TYPE = pa.list_(pa.struct({"item_id": pa.int64(), "distance": pa.int32()}))


def normalise(text: str) -> str:
    """Case-fold the text and collapse whitespace for comparison."""
    return " ".join(text.casefold().split())


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _iter_edit_distances(match_masks: Iterable, pattern_length, high_bit) -> Iterator:
    """Yield the minimum edit distance from the pattern to a substring ending at each character.

    ``match_masks`` has one bitmask per text character, marking the pattern positions it matches.
    ``high_bit`` is the bit of the last position. Accepts Python integers or 64-bit integer arrays.
    """
    full_mask = high_bit | (high_bit - 1)
    v_pos = full_mask
    v_neg = 0
    distance = pattern_length
    for match_mask in match_masks:
        diagonal = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diagonal | v_pos)
        h_neg = v_pos & diagonal
        distance = distance + (h_pos & high_bit != 0) - (h_neg & high_bit != 0)
        h_pos = h_pos << 1 & full_mask
        v_pos = (h_neg << 1 | ~(diagonal | h_pos)) & full_mask
        v_neg = h_pos & diagonal
        yield distance


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum Levenshtein distance between ``pattern`` and any substring of ``text``."""
    char_masks: dict[str, int] = defaultdict(int)
    for position, character in enumerate(pattern):
        char_masks[character] |= 1 << position
    match_masks = map(char_masks.__getitem__, text)
    return min(
        _iter_edit_distances(match_masks, len(pattern), 1 << len(pattern) - 1),
        default=len(pattern),
    )


class _BenchmarkMatcher:
    """Match texts against a seed and segment index of one block of benchmark items."""

    def __init__(
        self, items: Iterable[tuple[int | None, str]], edit_rate: float
    ) -> None:
        ids_by_text = defaultdict(set)
        for item_id, text in items:
            ids_by_text[normalise(text)].add(item_id)
        self.items = [
            (text, int(edit_rate * len(text)), ids_by_text[text])
            for text in ids_by_text
            if text
        ]
        self.item_bounds = sizes_to_offsets([len(text) for text, _, _ in self.items])
        self.characters = _to_code_points("".join(text for text, _, _ in self.items))
        indices_by_seed, seeds = defaultdict(list), []
        for item_idx, (text, max_edits, _) in enumerate(self.items):
            offsets = [len(text) * i // (max_edits + 1) for i in range(max_edits + 2)]
            seeds_per_segment = max(
                _SECTION_CHARS // -(-len(text) // (max_edits + 1)), 1
            )
            for segment in np.array_split(
                list(pairwise(offsets)), -(-(max_edits + 1) // seeds_per_segment)
            ):
                start = segment[0, 0]
                end = min(segment[-1, 1], segment[0, 0] + _WORD_BITS)
                for low, high in segment.tolist():
                    indices_by_seed[text[low:high]].append(len(seeds))
                    seeds.append(
                        (item_idx, high - 1, start, end - start, len(segment) - 1)
                    )
        # One row per seed: item index, last position, and its segment's start, length and max edits.
        self.pieces = np.array(seeds, np.int64)
        self.automaton = ahocorasick.Automaton()
        for seed, seed_indices in indices_by_seed.items():
            self.automaton.add_word(seed, seed_indices)
        self.automaton.make_automaton()

    def _passing(
        self, code_points: np.ndarray, hits: Sequence[tuple[int, int]]
    ) -> np.ndarray:
        """Return (item index, implied item start, hit position) for hits whose segment matches."""
        hit_pos, seed_idx = np.array(hits).T
        item_idx, seed_last, segment_start, length, max_edits = self.pieces[seed_idx].T
        char_indices = (self.item_bounds[item_idx] + segment_start)[
            :, None
        ] + np.arange(_WORD_BITS)
        segments = self.characters.take(char_indices, mode="clip")
        scan_start = (hit_pos - seed_last + segment_start - max_edits)[:, None]
        columns = (
            code_points.take(scan_start + i, mode="clip")
            for i in range(max(length + 2 * max_edits))
        )
        match_masks = (
            np.packbits(segments == c, bitorder="little").view("<u8") for c in columns
        )
        high_bit = np.uint64(1) << (length - 1).astype(np.uint64)
        min_distance = reduce(
            np.minimum, _iter_edit_distances(match_masks, length, high_bit)
        )
        return np.column_stack([item_idx, hit_pos - seed_last, hit_pos])[
            min_distance <= max_edits
        ]

    def _regions(
        self, joined_text: str, offsets: np.ndarray
    ) -> dict[tuple[int, int], list[list[int]]]:
        """Return candidate match spans in ``joined_text``, keyed by (document, item) index."""
        code_points = _to_code_points(joined_text)
        regions = defaultdict(list)
        hits = (
            (end, seed_idx)
            for end, indices in self.automaton.iter(joined_text)
            for seed_idx in indices
        )
        while batch := list(islice(hits, _HIT_BATCH_SIZE)):
            candidates = self._passing(code_points, batch)
            candidates[:, 2] = np.searchsorted(offsets, candidates[:, 2], "right") - 1
            for item_idx, start, doc_idx in np.unique(candidates, axis=0).tolist():
                pattern, max_edits, _ = self.items[item_idx]
                low = max(start - max_edits, offsets[doc_idx])
                high = min(start + len(pattern) + max_edits, offsets[doc_idx + 1] - 1)
                spans = regions[doc_idx, item_idx]
                if spans and low <= spans[-1][1]:
                    spans[-1] = [min(low, spans[-1][0]), max(high, spans[-1][1])]
                else:
                    spans.append([low, high])
        return regions

    def __call__(self, texts: pa.Array) -> pa.Array:
        if not self.items:
            return pa.array([[]] * len(texts), _MATCHES_TYPE)
        lines = [
            normalise(text) + "\n" for text in texts.to_numpy(zero_copy_only=False)
        ]
        joined_text = "".join(lines)
        matches = [[] for _ in lines]
        regions = self._regions(
            joined_text, sizes_to_offsets([len(line) for line in lines])
        )
        for (doc_idx, item_idx), spans in regions.items():
            pattern, max_edits, item_ids = self.items[item_idx]
            distance = min(
                substring_distance(pattern, joined_text[low:high])
                for low, high in spans
            )
            if distance <= max_edits:
                matches[doc_idx] += [(item_id, distance) for item_id in item_ids]
        return pa.array(matches, _MATCHES_TYPE)


def _match_documents(
    docs: DataFrame, items: DataFrame, edit_rate: float, block_chars: int
) -> DataFrame:
    """Return each document as a ``row`` struct with its benchmark ``matches``."""
    if not 0 <= edit_rate < 1:
        raise ValueError("edit_rate must be at least 0 and below 1")
    items = items.select(
        col("item_id").cast("long"), sanitize_utf8(col("text")).alias("text")
    )
    num_blocks = (
        items.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    ) // block_chars + 1
    matches_type = "array<struct<item_id: long, distance: int>>"

    def match_block(block: int) -> Column:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        )
        match_udf = make_text_udf(
            _BenchmarkMatcher(block_items.distinct().collect(), edit_rate), matches_type
        )
        return match_udf(sanitize_utf8(col("text")))

    if num_blocks == 1:
        return pack_rows(docs, matches=match_block(0))
    # Materialize each pass so only one block is in memory at a time. Only hits are stored, not text.
    hits = union_by_name(
        materialize(
            docs.select(
                row_key().alias("key"), explode(match_block(block)).alias("hit")
            )
        )
        for block in range(num_blocks)
    )
    matches_by_key = hits.groupBy("key").agg(collect_set("hit").alias("matches"))
    rows = sparse_lookup_join(pack_rows(docs, key=row_key()), matches_by_key, "key")
    return rows.select(
        "row", coalesce("matches", array().cast(matches_type)).alias("matches")
    )


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_rate: float = MAX_EDIT_RATE,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add a ``matches`` column, replacing any existing column of that name.

    ``matches`` is a sorted array with the ``item_id`` and minimum edit ``distance`` of each
    ``benchmark`` item found in the text, allowing ``floor(edit_rate * item length)`` edits. Case and
    whitespace are normalised before matching. The documents are scanned once per ``block_chars``
    of benchmark text; with multiple blocks, one extra scan joins the hits back.

    Null, empty and blank documents or items never match. Neither is truncated. Duplicate items are
    listed once, IDs may be null, and each row is matched independently. An empty benchmark matches
    nothing, and empty input returns an empty result.
    """
    rows = _match_documents(docs.drop("matches"), benchmark, edit_rate, block_chars)
    return rows.select("row.*", sort_array(array_distinct("matches")).alias("matches"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_rate: float = MAX_EDIT_RATE,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Drop rows matched by :func:`with_benchmark_matches`, preserving all input columns."""
    rows = _match_documents(docs, benchmark, edit_rate, block_chars)
    return rows.filter(size("matches") == 0).select("row.*")
