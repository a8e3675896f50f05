import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from stockflow.llm.bit_planes import find_close_pairs
from stockflow.llm.components import connected_components
from stockflow.llm.queries import duplicate_report
from stockflow.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    link_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_filter_preserves_rows,
    to_multiset,
    make_documents_df,
    prose,
)
from tests.support import get_physical_plan


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_close_pairs(fingerprints, radius):
    values = np.array(fingerprints, np.uint64)
    within_radius = np.triu(np.bitwise_count(values[:, None] ^ values) <= radius, 1)
    return set(map(tuple, np.argwhere(within_radius).tolist()))


def groups_of(edges):
    component_by_node = {}
    for edge in edges:
        left, right = (component_by_node.setdefault(node, {node}) for node in edge)
        if left is not right:
            left |= right
            component_by_node.update(dict.fromkeys(right, left))
    return {frozenset(members) for members in component_by_node.values()}


def generate_clustered_fingerprints(count):
    """Generate chains and clusters of fingerprints, mostly by flipping bits of an earlier one."""
    rng = random.Random(7)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(
            rng.choice(fingerprints[: rng.choice([1, count])]) ^ flip_mask
        )
    return list(dict.fromkeys(fingerprints))


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8, 31])
def test_find_close_pairs_matches_brute_force_within_each_bucket(radius):
    fingerprints = generate_clustered_fingerprints(400) * 2
    buckets = np.repeat(np.arange(5), [1, 63, 64, 2, len(fingerprints) - 130])
    bucket_ends = np.searchsorted(buckets, buckets, "right")
    batches = find_close_pairs(np.array(fingerprints, np.uint64), bucket_ends, radius)
    actual = [
        pair for left, right in batches for pair in zip(left.tolist(), right.tolist())
    ]
    expected = [
        (i, j)
        for i, j in brute_force_close_pairs(fingerprints, radius)
        if j < bucket_ends[i]
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize(("radius", "tile_size"), [(3, 4096), (3, 20), (5, 3)])
def test_linked_components_match_brute_force_for_any_tile_size(
    spark, configure, as_on_a_cluster, radius, tile_size
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 300)
    fingerprints = generate_clustered_fingerprints(1500 if radius == 3 else 1400)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(zip(signed), "fingerprint long")
    edges = link_fingerprints(
        fingerprints_df, SimHashSettings(3, radius, tile_size)
    ).collect()
    expected = groups_of(
        (signed[i], signed[j]) for i, j in brute_force_close_pairs(fingerprints, radius)
    )
    assert groups_of(edges) == expected


def test_connected_components_handles_chains_stars_and_pairs(spark):
    edges = [(n, n + 1) for n in range(150)] + [(-1, -n) for n in range(2, 300)]
    edges += [(1000, 1001), (1001, 1000), (2000, 2000)]
    edges_df = spark.createDataFrame(edges, "a long, b long")
    components = defaultdict(set)
    for node, component_id in connected_components(edges_df).collect():
        components[component_id].add(node)
    assert set(map(frozenset, components.values())) == groups_of(edges)


def test_duplicate_report_matches_brute_force(spark, folder_with, sample_rows):
    rows = [
        *sample_rows,
        *EDGE_CASE_ROWS,
        (3, " One\x0btwo "),
        (4, "one two three"),
        (5, "a b c d\n"),
    ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    expected = Counter()
    for cluster in groups_of(
        [*brute_force_close_pairs(fingerprints, 3), *enumerate(range(len(rows)))]
    ):
        min_doc_id = min(
            (rows[i][0] for i in cluster if rows[i][0] is not None), default=None
        )
        expected.update(
            (rows[i][0], f"{fingerprints[i]:016x}", min_doc_id) for i in cluster
        )
    assert (
        to_multiset(
            duplicate_report(
                spark, folder_with(documents=make_documents_df(spark, rows))
            )
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_cluster_and_shuffles_text_once(
    spark, as_on_a_cluster
):
    original = prose(1, 2000)
    duplicates = [
        (None, original),
        (2, original.upper()),
        (3, original + " more"),
        (1, original),
    ]
    docs_df = make_documents_df(spark, [*EDGE_CASE_ROWS, *duplicates * 3])
    non_blank_rows = dict.fromkeys(
        row for row in EDGE_CASE_ROWS if (row[1] or "").strip()
    )
    expected_rows = [*non_blank_rows, (901, None), (1, original)]
    result_df = drop_near_duplicates(docs_df)
    assert_filter_preserves_rows(result_df, docs_df, expected_rows)
    assert get_physical_plan(result_df).count("Exchange hashpartitioning(document") == 2
