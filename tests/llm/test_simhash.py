"""Tests that the SimHash byte index gives the same components as an all-pairs comparison."""

import random
from itertools import pairwise

import pytest

from orderloom.llm.components import connected_components
from orderloom.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from tests.comparing import sort_rows, collect_sorted
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    with_ids,
    random_text,
    create_partitioned_df,
    with_conflicting_columns,
)


def clustered_fingerprints(seed, num_clusters, samples_per_cluster, max_flips):
    rng, fingerprints = random.Random(seed), set()
    for _ in range(num_clusters):
        centre = rng.getrandbits(64)
        for _ in range(samples_per_cluster):
            flipped_bits = rng.sample(range(64), rng.randint(0, max_flips))
            fingerprints.add((centre ^ sum(1 << bit for bit in flipped_bits)) - 2**63)
    return fingerprints


@pytest.mark.parametrize(
    ("distance", "tile_side"), [(3, 256), (3, 8), (0, 8), (1, 8), (6, 32)]
)
def test_spanning_edges_match_brute_force_components(spark, distance, tile_side):
    fingerprints = clustered_fingerprints(
        1, 150, 3, distance + 1
    ) | clustered_fingerprints(2, 1, 250, 5)
    df = create_partitioned_df(
        spark, [(fp,) for fp in fingerprints], "fingerprint long"
    )
    edges = collect_sorted(find_spanning_edges(df, distance, tile_side))
    close_pairs = brute_force.hamming_pairs(fingerprints, distance)
    assert brute_force.components(fingerprints, edges) == brute_force.components(
        fingerprints, close_pairs
    )


@pytest.mark.parametrize(("distance", "max_section"), [(3, 100), (1, 4)])
def test_splitting_oversized_buckets_preserves_components(spark, distance, max_section):
    rng = random.Random(3)
    # Sparse enough that most edges are the only path between their nodes. Also vary the sign bit.
    bit_positions = [*rng.sample(range(32, 63), 10 + 3 * distance), 63]
    fingerprints = {
        sum(rng.getrandbits(1) << bit for bit in bit_positions) - 2**63
        for _ in range(1500)
    }
    fingerprints |= clustered_fingerprints(4, 1, 300, 4) if distance == 3 else set()
    df = create_partitioned_df(
        spark, [(fp,) for fp in fingerprints], "fingerprint long"
    )
    edges = collect_sorted(find_spanning_edges(df, distance, 32, max_section))
    close_pairs = brute_force.hamming_pairs(fingerprints, distance)
    assert len(close_pairs) > 100
    assert brute_force.components(fingerprints, edges) == brute_force.components(
        fingerprints, close_pairs
    )


def test_dense_cluster_has_bounded_edge_count(spark):
    fingerprints = {1 << a | 1 << b for a in range(60) for b in range(60)}
    edges_df = find_spanning_edges(
        create_partitioned_df(spark, [(fp,) for fp in fingerprints], "fingerprint long")
    )
    # One spanning forest per tile. Each fingerprint is in 8 buckets and at most 3 tiles per bucket.
    assert (
        edges_df.count()
        < 8 * 3 * len(fingerprints)
        < len(brute_force.hamming_pairs(fingerprints, 3)) / 4
    )


def test_connected_components_on_path_and_star_graphs(spark):
    edges = [
        *pairwise(range(60)),
        *((100, leaf) for leaf in range(101, 400)),
        (-1, -2),
        (-2, -1),
    ]
    labels = dict(
        collect_sorted(
            connected_components(
                create_partitioned_df(spark, edges, "one long, other long")
            )
        )
    )
    actual = {
        node: {other for other in labels if labels[other] == labels[node]}
        for node in labels
    }
    assert actual == brute_force.components(
        {node for edge in edges for node in edge}, edges
    )


def test_groups_and_drops_near_duplicates_with_edge_cases(spark):
    base_words = random_text(1, 600).split()
    variants = [
        " ".join([*base_words[:pos], "edit", *base_words[pos + 1 :]])
        for pos in range(0, 600, 50)
    ]
    texts = [
        *variants,
        *[random_text(2, 40)] * 20,
        random_text(2, 40).upper(),
        *EDGE_CASE_TEXTS,
        "la " * 70_000 + "lo",
    ]
    texts += [random_text(seed, seed) for seed in range(3, 20)]
    rows = with_ids(texts)[::-1] + [
        (None, variants[0]),
        (None, "alone"),
        (5, "same id, other text"),
    ]
    rows += [(500, "a repeated row")] * 3
    docs_df = with_conflicting_columns(create_partitioned_df(spark, rows))

    fingerprints = {text: brute_force.simhash(text) for _, text in rows}
    distinct = set(fingerprints.values())
    components = brute_force.components(
        distinct, brute_force.hamming_pairs(distinct, 3)
    )
    expected = []
    for doc_id, text in rows:
        member_ids = [
            other_id
            for other_id, other_text in rows
            if fingerprints[other_text] in components[fingerprints[text]]
        ]
        expected.append(
            (
                doc_id,
                fingerprints[text],
                min(set(member_ids) - {None}, default=None),
                len(member_ids),
            )
        )
    actual = collect_sorted(find_near_duplicate_groups(docs_df))
    assert sort_rows(
        (doc_id, fp % 2**64, *rest) for doc_id, fp, *rest in actual
    ) == sort_rows(expected)
    assert len(components[fingerprints[variants[0]]]) > 1

    deduplicated_df = drop_near_duplicates(docs_df)
    canonical_rows = {
        row for row, group in zip(rows, expected, strict=True) if row[0] == group[2]
    }
    assert collect_sorted(deduplicated_df, "doc_id", "text") == sort_rows(
        canonical_rows
    )
    assert preserves_conflicting_columns(deduplicated_df)


def test_empty_input(spark):
    assert drop_near_duplicates(create_partitioned_df(spark, [])).isEmpty()
