"""Tests SimHash fingerprints, bit-sliced comparison and connected components against reference implementations."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from duecast.llm import queries
from duecast.llm.components import connected_components, union_components
from duecast.llm.simhash import (
    to_bit_planes,
    find_close_pairs,
    drop_near_duplicates,
    compute_simhash,
    cluster_fingerprints,
    near_duplicate_groups,
)
from duecast.sources.metadata import create_small_df
from tests.helpers import collect_sorted, settings
from tests.llm.samples import (
    LARGE_DATA_CONF,
    prose,
    connected_component_ids,
    read_lake_table,
)


def reference_fingerprint(text: str) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def make_fingerprint_cluster(seed: int, size: int) -> np.ndarray:
    """Return distinct fingerprints within Hamming distance 5 of a random center."""
    rng = random.Random(seed)
    center = rng.getrandbits(64)
    masks = {
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        for _ in range(size)
    }
    return np.array([center ^ mask for mask in sorted(masks)], np.uint64).view(np.int64)


def labels_to_clusters(labels) -> set[frozenset]:
    labels = dict(labels)
    clusters = {
        frozenset(node for node in labels if labels[node] == label)
        for label in set(labels.values())
    }
    return {cluster for cluster in clusters if len(cluster) > 1}


@pytest.mark.parametrize(
    "text",
    ["", " \n", "One", "a\vB", "a b c d", "É\xa0x\x1cy Z z\r\nq", "a b " * 70_000],
    ids=lambda text: text[:9],
)
def test_simhash_matches_reference(text):
    assert compute_simhash(text, 3) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("radius", range(8))
def test_bit_sliced_comparison_finds_close_pairs_within_each_bucket(radius):
    fingerprints = make_fingerprint_cluster(radius, 500)[:330]
    bucket_sizes = [1, 63, 2, 64, 200]
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    actual = find_close_pairs(
        fingerprints, to_bit_planes(fingerprints), np.arange(330), bucket_ends, radius
    )
    distances = np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
    expected = [
        (i, j)
        for i in range(330)
        for j in range(i + 1, bucket_ends[i])
        if distances[i, j] <= radius
    ]
    assert sorted(zip(*actual)) == expected


@pytest.mark.parametrize("max_bucket", [16_384, 64])
def test_splitting_oversized_buckets_preserves_clusters(spark, max_bucket):
    fingerprints = np.concatenate(
        [
            make_fingerprint_cluster(1, 400),
            make_fingerprint_cluster(2, 40),
            make_fingerprint_cluster(3, 3),
        ]
    ).tolist()
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 2
    ]
    labels_df = cluster_fingerprints(
        create_small_df(spark, zip(fingerprints), "bits bigint"), 2, max_bucket
    )
    assert labels_to_clusters(collect_sorted(labels_df)) == labels_to_clusters(
        connected_component_ids(fingerprints, edges)
    )


def test_long_chain_and_star_graph_each_form_one_component(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1400)]
        + [(-5, -6), (-6, -5), (7, 7)]
    )
    expected = labels_to_clusters(
        connected_component_ids({node for edge in edges for node in edge}, edges)
    )
    assert (
        labels_to_clusters(
            collect_sorted(
                connected_components(
                    create_small_df(spark, edges, "a bigint, b bigint")
                )
            )
        )
        == expected
    )


def test_union_components_labels_nodes_with_smallest_member():
    left, right = np.random.default_rng(1).integers(0, 500, (2, 400))
    assert dict(
        enumerate(union_components(np.arange(500), left, right))
    ) == connected_component_ids(range(500), zip(left, right))


@pytest.mark.parametrize("options", [{}, LARGE_DATA_CONF], ids=["small", "as_if_large"])
def test_handles_null_blank_near_duplicate_and_duplicate_rows_and_conflicting_columns(
    spark, options
):
    long_text = prose(1, 30_000)
    records = [
        (9, None),
        (3, " "),
        (5, long_text),
        (4, long_text.upper() + " more"),
        (None, long_text),
        (None, "no id"),
    ]
    records += (
        [(7, "said twice")] * 2
        + [(7, "another text under that id")]
        + [(n, "copy") for n in range(100, 400)]
    )
    docs = create_small_df(spark, records, "doc_id bigint, text string").selectExpr(
        "*", "1 AS bits", "2 AS member"
    )
    with settings(spark, options):
        groups = collect_sorted(near_duplicate_groups(docs), "doc_id", "component_id")
        deduplicated = collect_sorted(drop_near_duplicates(docs))
    assert groups[:9] == [
        (None, None),
        (None, 4),
        (3, 3),
        (4, 4),
        (5, 4),
        (7, 7),
        (7, 7),
        (7, 7),
        (9, 3),
    ]
    assert groups[9:] == [(n, 100) for n in range(100, 400)]
    assert deduplicated == [(*records[n], 1, 2) for n in (5, 1, 3, 8, 6, 9)]


def test_empty_input_returns_empty_output(spark):
    docs = create_small_df(spark, [], "doc_id bigint, text string")
    assert (
        near_duplicate_groups(docs).count() == drop_near_duplicates(docs).count() == 0
    )


def test_query_matches_brute_force_pairwise_comparison(spark, medium_dir):
    fingerprints = {
        doc["doc_id"]: reference_fingerprint(doc["text"])
        for doc in read_lake_table(medium_dir, "documents")
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in connected_component_ids(fingerprints, edges).items()
    ]
    assert (
        collect_sorted(queries.near_duplicates(spark, medium_dir)) == sorted(expected)
        and edges
    )
