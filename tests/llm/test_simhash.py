"""Test SimHash fingerprints, bit-sliced search and near-duplicate groups against brute force."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from earshot.llm import hamming, queries
from earshot.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import make_df, rows, settings


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def close(values, radius: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def expected_groups(input_rows: list[tuple]) -> list[tuple]:
    """Return the expected (doc_id, fingerprint, component_id, group_size) for each row."""
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in input_rows]
    distinct = {value for _, value in fingerprints}
    groups = find_connected_components(distinct, close(distinct, 3))
    members = {
        group: [doc_id for doc_id, fp in fingerprints if fp in group]
        for group in set(groups.values())
    }
    return [
        (
            doc_id,
            fp,
            min(set(members[groups[fp]]) - {None}, default=None),
            len(members[groups[fp]]),
        )
        for doc_id, fp in fingerprints
    ]


def generate_similar_fingerprints(rng: random.Random, count: int) -> np.ndarray:
    """Generate signed fingerprints, mostly by flipping a few bits of an earlier one."""
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    while len(values) < count:
        bits_to_flip = rng.sample(range(64), rng.randint(1, 5))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in bits_to_flip))
    return np.array(list(dict.fromkeys(values)), np.uint64).view(np.int64)


@pytest.fixture(scope="module")
def near_copies():
    original = generate_text(random.Random(3), 3000)
    return EDGE_CASE_ROWS + [
        (70, original),
        (60, original + " more"),
        (80, original.replace("\n", " ")),
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 12])
def test_bit_sliced_search_matches_brute_force_in_each_range(radius):
    rng = random.Random(radius)
    values = generate_similar_fingerprints(rng, 300)
    starts, stops = (
        np.array([rng.randint(0, len(values)) for _ in values]) for _ in range(2)
    )
    batches = hamming.find_close_pairs(values, starts, stops, radius)
    assert sorted(pair for batch in batches for pair in zip(*batch)) == [
        (i, j)
        for i in range(len(values))
        for j in range(starts[i], stops[i])
        if (int(values[i] ^ values[j]) % 2**64).bit_count() <= radius
    ]


@pytest.mark.parametrize(("count", "masks"), [(10**6, 4), (10**9, 10), (10**12, 20)])
def test_close_fingerprints_share_a_bucket_at_any_corpus_size(count, masks):
    rng = random.Random(count)
    bucket_masks = hamming.build_bucket_masks(count, 3)
    differences = [
        sum(1 << bit for bit in rng.sample(range(64), 3)) for _ in range(3000)
    ]
    assert len(bucket_masks) == masks
    assert all(
        any(not difference & mask for mask in bucket_masks)
        for difference in differences
    )


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("tile_rows", [5, 4096])
def test_preserves_components_across_tile_and_batch_boundaries(spark, tile_rows):
    values = generate_similar_fingerprints(random.Random(5), 600).tolist()
    fingerprints = make_df(spark, "fingerprint bigint", [(value,) for value in values])
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "23"}):
        edges = rows(hamming.find_spanning_edges(fingerprints, 3, tile_rows))
    assert find_connected_components(values, edges) == find_connected_components(
        values, close(values, 3)
    )


@pytest.mark.usefixtures("either_plan")
def test_splits_oversized_bucket_without_separating_close_pairs(spark):
    """Both clusters share every fourth bit; one is uniform over 20 bits, the other is near zero."""
    rng = random.Random(6)
    free_bits = [1 << bit for bit in range(64) if bit % 4]
    uniform = {
        sum(bit for bit in free_bits[-20:] if rng.random() < 0.5) for _ in range(2000)
    }
    sparse = {sum(rng.sample(free_bits, rng.randint(3, 6))) for _ in range(2000)}
    values = np.array([*uniform | sparse], np.uint64)
    signed = values.view(np.int64).tolist()
    fingerprints = make_df(spark, "fingerprint bigint", [(value,) for value in signed])

    buckets_by_value, n_replicas = defaultdict(set), 0
    for bucket, value, n_tiles in hamming.assign_tiled_buckets(
        fingerprints, 3, tile_rows=64
    ).collect():
        assert n_tiles <= 4
        buckets_by_value[value].add(bucket)
        n_replicas += n_tiles
    pairs = np.argwhere(np.triu(np.bitwise_count(values[:, None] ^ values) <= 3, 1))
    assert len(pairs) > 3000 and n_replicas < 20 * len(values)
    assert all(
        buckets_by_value[signed[i]] & buckets_by_value[signed[j]] for i, j in pairs
    )


@pytest.mark.parametrize("radius", [0, 3, 31])
def test_bucket_splitting_terminates_with_duplicate_fingerprints(spark, radius):
    fingerprints = spark.range(600).selectExpr("id % 2 AS fingerprint")
    edges = rows(hamming.find_spanning_edges(fingerprints, radius, tile_rows=50))
    assert len(find_connected_components([0, 1], edges)[0]) == (2 if radius else 1)


def test_dense_cluster_produces_few_edges(spark):
    edges = hamming.find_spanning_edges(
        spark.range(4096).toDF("fingerprint"), 3
    ).collect()
    assert (
        len(edges) < 4 * 4096
        and len({value for edge in edges for value in edge}) == 4096
    )


@pytest.mark.usefixtures("either_plan")
def test_edge_case_groups_match_brute_force(spark, near_copies):
    groups = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, near_copies))
    ).collect()
    unsigned = [(doc_id, value % 2**64, *rest) for doc_id, value, *rest in groups]
    assert rows(unsigned) == rows(expected_groups(near_copies))
    assert {row.component_id for row in groups if row.doc_id in (60, 70, 80)} == {60}


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark, near_copies):
    docs = with_conflicting_columns(documents(spark, near_copies))
    deduplicated = drop_near_duplicates(docs)
    rows_per_group = Counter(row[2:] for row in expected_groups(near_copies))
    expected_ids = [
        (doc_id,)
        for (doc_id, size), count in rows_per_group.items()
        for _ in range(count // size)
    ]
    assert rows(deduplicated.select("doc_id")) == rows(expected_ids)
    assert deduplicated.dtypes == docs.dtypes and set(rows(deduplicated)) <= set(
        rows(docs)
    )


def test_sample_corpus_groups_match_brute_force(spark, data_dir):
    expected = expected_groups(
        [(doc["doc_id"], doc["text"]) for doc in read_sample_rows(data_dir)]
    )
    assert rows(queries.near_duplicates(spark, data_dir)) == rows(
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id, _ in expected
    )
