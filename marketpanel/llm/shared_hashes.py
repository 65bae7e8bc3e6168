"""Find hashes that occur in more than one document, at the scale of trillions of hashes.

With one row per hash, row headers would dominate the shuffle. Hashes are therefore batched into
*packets*: arrays of everything one task sends to one logical partition (``part``) of the next step.
In the outbound shuffle, a partition is a bucket of the hash range, sorted by one task. In the
return shuffle, it is the block of documents that the hash came from.

With enough partitions, an all-to-all exchange degrades to one row per hash again. In that case the
partitions are arranged in a square grid and hashes are repacked at one intermediate hop, in the row
of their target and the column of their origin. This cuts the fan-out to the square root of the
partition count.

A block sends each distinct hash to that hash's bucket only once, with its smallest document id.
Hashes that repeat within a block also have all their occurrences sent to a salted bucket, where
they match each other. Even a passage found in a third of all documents causes no bucket skew.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from marketpanel.llm.corpus import get_shuffle_partitions
from marketpanel.llm.texts import list_array, find_run_starts

# Up to this many partitions, packets are large enough that a second shuffle isn't worthwhile.
MAX_FAN_OUT = 32_768


class HashOccurrences(NamedTuple):
    """Hash occurrences in documents, as parallel arrays.

    ``routes`` holds unsigned 64-bit routing keys, which select the bucket and are not shuffled.
    """

    doc_ids: np.ndarray
    routes: np.ndarray
    values: np.ndarray

    def take(self, indices: np.ndarray) -> HashOccurrences:
        """Return the occurrences selected by ``indices``, an index array or boolean mask."""
        return HashOccurrences(*(column[indices] for column in self))


def get_partition_id(group: pa.Table) -> int:
    """Return the id of the block or bucket that these rows belong to."""
    return group["part"][0].as_py()


def packet_schema(hash_type: str) -> str:
    """Return the packet schema for hashes of this SQL type. Addresses are run-length encoded."""
    address_fields = "origins array<int>, targets array<int>, runs array<int>"
    return f"part int, doc_ids array<long>, hashes array<{hash_type}>, {address_fields}"


def _build_packets(
    partition_ids: np.ndarray,
    origins: np.ndarray,
    targets: np.ndarray,
    doc_ids: np.ndarray,
    hashes: np.ndarray,
) -> pa.Table:
    offsets = np.append(find_run_starts(partition_ids), len(partition_ids))
    run_starts = find_run_starts(origins, targets)
    run_offsets = np.searchsorted(run_starts, offsets)
    return pa.table(
        {
            "part": partition_ids[offsets[:-1]].astype(np.int32),
            "doc_ids": list_array(offsets, doc_ids),
            "hashes": list_array(offsets, hashes),
            "origins": list_array(run_offsets, origins[run_starts].astype(np.int32)),
            "targets": list_array(run_offsets, targets[run_starts].astype(np.int32)),
            "runs": list_array(
                run_offsets,
                np.diff(run_starts, append=len(partition_ids)).astype(np.int32),
            ),
        }
    )


def _flatten_column(packets: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(packets[name]).to_numpy()


def _decode_addresses(packets: pa.Table, name: str) -> np.ndarray:
    return np.repeat(_flatten_column(packets, name), _flatten_column(packets, "runs"))


def unpack_packets(packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Flatten ``packets`` into parallel arrays of document ids and hashes."""
    return _flatten_column(packets, "doc_ids"), _flatten_column(packets, "hashes")


def _forward_packets(packets: pa.Table) -> pa.Table:
    origins = _decode_addresses(packets, "origins")
    targets = _decode_addresses(packets, "targets")
    order = np.argsort(targets, kind="stable")
    return _build_packets(
        *(
            column[order]
            for column in (targets, origins, targets, *unpack_packets(packets))
        )
    )


@dataclass(frozen=True)
class Routing:
    """Routes packets between ``parts`` logical partitions, directly or via one intermediate hop."""

    parts: int
    max_fan_out: int = MAX_FAN_OUT

    @property
    def columns(self) -> int:
        """The width of the routing grid, or 1 if packets go directly to their targets."""
        return math.isqrt(self.parts) if self.parts > self.max_fan_out else 1

    def send(
        self, origin: int, targets: np.ndarray, doc_ids: np.ndarray, hashes: np.ndarray
    ) -> pa.Table:
        """Build one partition's outgoing packets. Hashes must already be grouped by ``targets``."""
        next_hops = targets - targets % self.columns + origin % self.columns
        return _build_packets(
            next_hops, np.broadcast_to(origin, targets.shape), targets, doc_ids, hashes
        )

    def by_part(self, df: DataFrame) -> GroupedData:
        """Group by ``part``. Groups are large, so they are distributed round-robin, not by hash."""
        num_partitions = min(self.parts, get_shuffle_partitions(df))
        return df.repartitionById(num_partitions, "part").groupBy("part")

    def deliver(self, packets: DataFrame) -> GroupedData:
        """Group the packets from :meth:`send` by target partition, forwarding them if needed."""
        if self.columns > 1:
            packets = self.by_part(packets).applyInArrow(
                _forward_packets, packets.schema
            )
        return self.by_part(packets)


def route_to_buckets(
    block_id: int, occurrences: HashOccurrences, routing: Routing
) -> pa.Table:
    """Build the packets that send one document block's hashes to their buckets."""

    def build_salted_packets(subset: HashOccurrences, salt: int) -> pa.Table:
        bucket_ids = ((subset.routes >> 32) * np.uint64(routing.parts) >> 32).astype(
            np.int32
        )
        return routing.send(
            block_id, (bucket_ids + salt) % routing.parts, subset.doc_ids, subset.values
        )

    occurrences = occurrences.take(np.argsort(occurrences.routes))
    run_starts = find_run_starts(occurrences.routes, occurrences.values)
    run_lengths = np.diff(run_starts, append=len(occurrences.values))
    earliest = occurrences.take(run_starts)._replace(
        doc_ids=np.minimum.reduceat(occurrences.doc_ids, run_starts)
    )
    duplicates = occurrences.take(np.repeat(run_lengths > 1, run_lengths))
    return pa.concat_tables(
        [build_salted_packets(earliest, 0), build_salted_packets(duplicates, block_id)]
    )


def find_shared_hashes(
    packets: DataFrame, routing: Routing, earlier_only: bool
) -> DataFrame:
    """Return packets of the hashes also found in another document, addressed to their origin block.

    With ``earlier_only``, the other document must have a smaller id.
    """

    def find_shared_in_bucket(bucket: pa.Table) -> pa.Table:
        doc_ids, hashes = unpack_packets(bucket)
        order = np.argsort(hashes)
        block_ids = _decode_addresses(bucket, "origins")[order]
        doc_ids = doc_ids[order]
        hashes = hashes[order]
        run_starts = find_run_starts(hashes)
        run_lengths = np.diff(run_starts, append=len(hashes))
        is_shared = doc_ids > np.repeat(
            np.minimum.reduceat(doc_ids, run_starts), run_lengths
        )
        if not earlier_only:
            is_shared = np.repeat(
                np.logical_or.reduceat(is_shared, run_starts), run_lengths
            )
        block_ids = block_ids[is_shared]
        doc_ids = doc_ids[is_shared]
        hashes = hashes[is_shared]
        # Sort by id within each block, since runs of equal ids compress well in the shuffle.
        order = np.lexsort([doc_ids, block_ids])
        return routing.send(
            get_partition_id(bucket), block_ids[order], doc_ids[order], hashes[order]
        )

    return routing.deliver(packets).applyInArrow(find_shared_in_bucket, packets.schema)
