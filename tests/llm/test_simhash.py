"""Compare SimHash fingerprints and groups with a brute-force pairwise reference."""

import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import shiftleft

from marketpanel.llm.gray_index import (
    PAGE_SIZE,
    build_bucket_masks,
    gray_rank,
    link_fingerprints,
)
from marketpanel.llm.simhash import drop_near_duplicates, near_duplicate_groups
from marketpanel.storage.scratch import materialize
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    get_executed_plan,
    sort_rows,
    lower_ascii,
    generate_text,
    split_words,
)


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    majority_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(sum(1 << bit for bit in majority_bits))


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_fingerprint_clusters(fingerprints, max_distance=4):
    pairs = combinations(set(fingerprints), 2)
    edges = ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance)
    return find_connected_components(fingerprints, edges)


def flip_random_bits(rng, bits, max_flips):
    return to_signed_int64(
        bits ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, max_flips)))
    )


ROWS = [
    *(
        (n, generate_text(n % 6, 300) + " " + generate_text(n, n // 6, "south"))
        for n in range(90)
    ),
    *(
        (100 + n, generate_text(7, 30).upper() if n % 2 else generate_text(7, 30))
        for n in range(45)
    ),
    *EDGE_CASE_ROWS,
]


def expected_groups():
    fingerprints = [(row[0], fingerprint(row[1])) for row in ROWS]
    groups = reference_fingerprint_clusters([bits for _, bits in fingerprints])
    for doc_id, bits in fingerprints:
        ids = (
            other_id
            for other_id, other_bits in fingerprints
            if other_bits in groups[bits] and other_id is not None
        )
        yield doc_id, bits, min(ids, default=None), groups[bits]


def test_groups_match_reference(spark, either_join):
    expected = list(expected_groups())
    assert max(len(group) for *_, group in expected) > 5
    actual = near_duplicate_groups(documents(spark, ROWS))
    assert sort_rows(actual) == sort_rows(row[:3] for row in expected)


def test_dedup_keeps_one_row_per_group(spark, either_join):
    min_id_by_group = {group: (min_id,) for *_, min_id, group in expected_groups()}
    deduped_df = drop_near_duplicates(documents(spark, ROWS))
    assert sort_rows(deduped_df.select("doc_id")) == sort_rows(min_id_by_group.values())


def test_retained_texts_are_scanned_once_without_shuffle(spark):
    rows = [
        (None, generate_text(0, 30)),
        *((n, generate_text(n % 3, 30) + " " * n) for n in range(9)),
    ]
    deduped_df = drop_near_duplicates(materialize(documents(spark, rows)))
    plan = get_executed_plan(deduped_df)
    assert "- Exchange " not in plan and "Union" not in plan
    assert sort_rows(deduped_df.select("doc_id", "text")) == rows[1:4]


@pytest.mark.parametrize(
    ("distance", "page_size"), [(4, PAGE_SIZE), (4, 7), (7, 60), (0, 60)]
)
def test_index_preserves_connectivity_in_chains_and_dense_clusters(
    spark, distance, page_size
):
    rng = random.Random(distance)
    chain = [rng.getrandbits(63)]
    for _ in range(250):
        chain.append(flip_random_bits(rng, chain[-1], distance + 1))
    dense_cluster = [flip_random_bits(rng, -12345, 6) for _ in range(400)]
    same_low_bits = [to_signed_int64(rng.getrandbits(24) << 40) for _ in range(250)]
    fingerprints = sorted({*chain, *dense_cluster, *same_low_bits, 0, -1})
    df = spark.createDataFrame([(bits,) for bits in fingerprints], "fingerprint long")
    edges = link_fingerprints(df, distance, page_size).collect()
    assert find_connected_components(
        fingerprints, edges
    ) == reference_fingerprint_clusters(fingerprints, distance)


def test_dense_cluster_yields_few_edges(spark):
    fingerprints = {
        to_signed_int64(1 << a | 1 << b) for a in range(64) for b in range(64)
    }
    df = spark.createDataFrame([(bits,) for bits in fingerprints], "fingerprint long")
    edges = link_fingerprints(df, 4).collect()
    assert len(edges) < 5 * len(fingerprints) and len(
        find_connected_components(fingerprints, edges)[1]
    ) == len(fingerprints)


@pytest.mark.parametrize(
    ("fingerprints", "masks"), [(1000, 5), (10**8, 15), (3 * 10**10, 35)]
)
def test_near_duplicate_fingerprints_share_a_bucket_at_any_corpus_size(
    fingerprints, masks
):
    rng = random.Random(0)
    bucket_masks = build_bucket_masks(fingerprints, 4)
    assert len(bucket_masks) == masks
    for differing_bits in (flip_random_bits(rng, 0, 4) for _ in range(3000)):
        assert any(differing_bits & mask == 0 for mask in bucket_masks)


def test_neighbours_in_gray_order_differ_in_one_bit(spark):
    codes = [
        row.id
        for row in spark.range(64).orderBy(gray_rank(shiftleft("id", 58))).collect()
    ]
    assert codes == [rank ^ rank >> 1 for rank in range(64)]
