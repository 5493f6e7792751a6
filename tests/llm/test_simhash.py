import random
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from clickwise.llm import plans
from clickwise.llm.components import connected_components
from clickwise.llm.hamming import generate_candidate_pairs, build_spanning_forest
from clickwise.llm.simhash import (
    SimHashSpec,
    close_links,
    drop_near_duplicates,
    find_near_duplicates,
)
from clickwise.sources.tables import create_small_df
from tests.llm.corpus import fold, smallest, read_table_rows, words
from tests.support import assert_rows_equal, broadcast_plans


def fingerprint(text, shingle_size=4):
    tokens = words(fold(text))
    starts = range(max(len(tokens) - shingle_size + 1, 1) if tokens else 0)
    hashes = [
        xxhash.xxh64_intdigest(
            " ".join(tokens[start : start + shingle_size]).encode(), 42
        )
        for start in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes), strict=True)
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in bit_columns),
        2,
    )


def groups(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            component_by_node[left] |= component_by_node[right]
            component_by_node.update(
                dict.fromkeys(component_by_node[right], component_by_node[left])
            )
    return {frozenset(members) for members in component_by_node.values()}


def find_hamming_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force_near_dedup(rows):
    ids_by_fingerprint = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_fingerprint[fingerprint(text)].append(doc_id)
    for component in groups(
        ids_by_fingerprint, find_hamming_pairs(ids_by_fingerprint, 4)
    ):
        members = [
            (doc_id, f"{value:016x}")
            for value in component
            for doc_id in ids_by_fingerprint[value]
        ]
        canonical_id = smallest(doc_id for doc_id, _ in members)
        yield from (
            (doc_id, hex_hash, canonical_id, len(members), doc_id == canonical_id)
            for doc_id, hex_hash in members
        )


def test_edge_case_rows_match_brute_force(odd, odd_docs):
    assert_rows_equal(find_near_duplicates(odd_docs), brute_force_near_dedup(odd))


def test_near_copy_components_match_brute_force(spark, medium_dir):
    assert_rows_equal(
        plans.near_copy_components(spark, medium_dir),
        brute_force_near_dedup(read_table_rows(medium_dir)),
    )


def test_drop_near_duplicates_keeps_one_full_row_per_component(odd, odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [row[:1] for row in set(brute_force_near_dedup(odd)) if row[-1]],
    )


@pytest.mark.parametrize(
    "spec",
    [
        SimHashSpec(max_joined=10**6),
        SimHashSpec(max_joined=3, tile_size=20),
        SimHashSpec(max_distance=1),
        SimHashSpec(max_distance=7),
    ],
    ids=["joined", "tiled", "one segment", "four segments"],
)
def test_signature_blocking_matches_brute_force_components(spark, spec):
    rng, fingerprints = random.Random(0), set()
    for cluster_size in [300, *[2] * 300]:
        centre = rng.getrandbits(64)
        flip_masks = (
            sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
            for _ in range(cluster_size)
        )
        fingerprints |= {(centre ^ mask) - 2**63 for mask in flip_masks}
    edges = close_links(
        create_small_df(
            spark, [(value,) for value in fingerprints], "fingerprint long"
        ),
        spec,
    ).collect()
    expected = find_hamming_pairs(fingerprints, spec.max_distance)
    assert {(root, node) for node, root in edges} <= set(
        expected
    ) or spec.max_joined < len(fingerprints)
    assert groups(fingerprints, edges) == groups(fingerprints, expected)


@pytest.mark.parametrize(
    "limit", [0, 10**5], ids=["many crowded signatures", "few crowded signatures"]
)
def test_signature_index_is_never_broadcast(spark, setting, monkeypatch, limit):
    setting("spark.sql.autoBroadcastJoinThreshold", "10m")
    monkeypatch.setattr(
        "clickwise.llm.simhash.MAX_BROADCAST_SIGNATURES", limit, raising=False
    )
    edges_df = close_links(spark.range(100).toDF("fingerprint"))
    assert not any("posexplode" in plan for plan in broadcast_plans(edges_df))
    assert groups(range(100), edges_df.collect()) == groups(
        range(100), find_hamming_pairs(range(100), 4)
    )


def test_dense_cluster_is_not_expanded_into_all_pairs(spark):
    cluster = [((1 << a) | (1 << b),) for a, b in combinations(range(63), 2)]
    edges = close_links(create_small_df(spark, cluster, "fingerprint long")).collect()
    assert len(groups([value for (value,) in cluster], edges)) == 1 and len(
        edges
    ) < 64 * len(cluster)


@pytest.mark.parametrize("segment", [0, -1 << 43], ids=["positive", "negative"])
def test_signature_collisions_are_pruned_without_losing_matches(segment):
    rng = random.Random(0)
    originals = [segment | rng.getrandbits(43) for _ in range(1200)]
    perturbed = [
        value ^ sum(1 << bit for bit in rng.sample(range(43), rng.randint(0, 6)))
        for value in originals
    ]
    left = np.array(originals)
    right = np.array(perturbed)
    expected = [
        (a, b) for a in originals for b in perturbed if (a ^ b).bit_count() <= 4
    ]
    edges = zip(
        *(endpoints.tolist() for endpoints in build_spanning_forest(left, right, 4)),
        strict=True,
    )
    assert groups(originals + perturbed, edges) == groups(
        originals + perturbed, expected
    )
    assert (
        sum(
            np.broadcast(*pairs).size
            for pairs in generate_candidate_pairs(left, right, 4)
        )
        < left.size * right.size / 40
    )


def test_connected_components_converge_across_tasks_on_path_and_star_graphs(
    spark, setting
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    nodes = random.Random(0).sample(range(-1000, 1000), 600)
    edges = [
        *pairwise(nodes[:200]),
        *pairwise(nodes[200:300]),
        *((nodes[300], leaf) for leaf in nodes[301:]),
    ]
    expected = [
        (node, min(component))
        for component in groups(nodes, edges)
        for node in component - {min(component)}
    ]
    edges_df = create_small_df(
        spark, random.Random(1).sample(edges, len(edges)), "a long, b long"
    )
    assert_rows_equal(connected_components(edges_df), expected)


def test_empty_input_returns_no_rows(no_docs):
    assert (
        find_near_duplicates(no_docs).collect()
        == drop_near_duplicates(no_docs).collect()
        == []
    )
