"""Executor-side helpers to process Arrow text as flat NumPy arrays of bytes, words and windows.

Each flat array is paired with offsets: text ``i`` spans the items ``offsets[i]:offsets[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Bytes of text that a task processes at a time, regardless of Spark's batch size.
CHUNK_BYTES = 2 << 20

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Odd 64-bit multipliers for two independent polynomial hashes.
HASH_MULTIPLIERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def iter_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices covering ``texts``; only a slice's last text can push it over the limit."""
    starts = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = [*find_run_starts(starts // max_bytes).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries))


@contextmanager
def batches_of(spark: SparkSession, max_bytes: int) -> Iterator[None]:
    """Limit the Arrow batch size for jobs that run inside the ``with`` block.

    Executors hold several copies of each batch in off-heap memory, which cannot spill to disk.
    """
    previous_limit = spark.conf.get(BATCH_BYTES_SETTING)
    spark.conf.set(BATCH_BYTES_SETTING, str(max_bytes))
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES_SETTING, previous_limit)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, max_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on chunks of a text column and any extra columns."""

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = iter_chunks(columns[0], max_bytes)
        return pa.concat_arrays(
            [func(*(c[chunk] for c in columns)) for chunk in chunks]
        )

    return arrow_udf(apply, return_type)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array, with one list per text, from offsets and flat values."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build a binary array from offsets and flat bytes, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to cumulative offsets starting at zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the text that each item of a flat array belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal ``keys``."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_start)


def flatten_bytes(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each text in ``before`` and ``after``, and return the flat bytes and their offsets."""
    wrapped = pc.binary_join_element_wise(
        before, texts.cast(pa.binary()).fill_null(b""), after, b""
    )
    _, offsets_buffer, data_buffer = wrapped.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(wrapped) + 1).astype(np.int64)
    return np.frombuffer(data_buffer or b"", np.uint8, offsets[-1]), offsets


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase A-Z in UTF-8 bytes, leaving all other bytes unchanged."""
    return data + (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(32)


def iter_windows(
    offsets: np.ndarray, width: int, batch_size: int = CHUNK_BYTES // 2
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and start of each sliding window of ``width`` items within a text.

    Windows are yielded in order and in batches, which bounds memory use for very long texts.
    """
    window_offsets = sizes_to_offsets(np.maximum(np.diff(offsets) - width + 1, 0))
    num_batches = -(-window_offsets[-1] // batch_size)
    for start, end in pairwise(
        np.linspace(0, window_offsets[-1], num_batches + 1, dtype=np.int64)
    ):
        text_idx = get_parent_indices(np.clip(window_offsets, start, end))
        yield text_idx, np.arange(start, end) + (offsets - window_offsets)[text_idx]


def hash_windows(
    values: np.ndarray,
    starts: np.ndarray,
    width: int,
    multiplier: np.uint64 = HASH_MULTIPLIERS[0],
) -> np.ndarray:
    """Compute a 64-bit polynomial hash of the ``width`` unsigned values at each of ``starts``."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        hashes += values[offset:][starts]
        hashes *= multiplier
    return hashes


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words on ASCII whitespace (space, tab, CR, LF, VT and FF).

    ``data`` holds every word followed by one space, and word ``w`` begins at byte ``starts[w]``.
    ``bounds`` holds the offsets of the texts, measured in words.
    """

    data: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False, last_word: bytes = b"") -> Words:
        """Append ``last_word`` to each text and split into words; ``lower`` lowercases A-Z."""
        data, offsets = flatten_bytes(texts, after=b" " + last_word + b" ")
        is_whitespace = (data == ord(" ")) | (
            data - np.uint8(ord("\t")) <= ord("\r") - ord("\t")
        )
        keep_mask = ~is_whitespace
        keep_mask[1:] |= ~is_whitespace[:-1]
        word_offsets = np.searchsorted(
            np.flatnonzero(is_whitespace & keep_mask), offsets
        )
        space_positions = np.flatnonzero(is_whitespace[keep_mask])
        data = lower_ascii(data[keep_mask]) if lower else data[keep_mask]
        data[space_positions] = ord(" ")
        return cls(data, np.concatenate([[0], space_positions + 1]), word_offsets)

    def array(self) -> pa.Array:
        """Return all words as a binary array, each with its trailing space."""
        return binary_array(self.starts, self.data)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        encoded = self.array().dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, distinct), np.uint64, len(distinct)
        )
        return hashes[encoded.indices.to_numpy()]
