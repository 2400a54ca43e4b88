"""Tests for connected components and SimHash/embedding deduplication against all-pairs results."""

import math
import random
import re

import numpy as np
import pytest
import xxhash

from ledgersift.llm import embedding_dedup, queries, simhash
from ledgersift.llm.components import connected_components
from ledgersift.llm.cover_tree import CoverTree, DualTreeJoin
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    fail_first_task_attempts,
    create_df,
    collect_dicts,
    collect_tuples,
    values,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def label_connected_components(adjacency):
    """Label each node of a symmetric adjacency matrix with the lowest index in its component."""
    labels = np.arange(len(adjacency))
    while True:
        next_labels = np.minimum(
            labels, np.where(adjacency, labels, len(adjacency)).min(axis=1)
        )
        if (next_labels == labels).all():
            return labels.tolist()
        labels = next_labels


def fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def group_by_hamming_distance(fingerprints, radius):
    fingerprints = np.array(fingerprints, np.uint64)
    return label_connected_components(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    )


def generate_clustered_vectors(count, seed, dimensions=6):
    """Generate clustered, unnormalized vectors with similarities above and below the threshold."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, dimensions))[rng.integers(12, size=count)]
    noise = rng.normal(size=centres.shape) * rng.choice(
        [0, 1e-9, 0.01, 0.2, 1], (count, 1)
    )
    return (centres + noise) * rng.choice([1, 1, 3], (count, 1))


def compute_cosine_similarities(left, right):
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


@pytest.mark.parametrize("links_per_task", [40, 10_000])
def test_components_of_chain_and_star_graphs(spark, links_per_task):
    chain = random.Random(1).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((500, node) for node in range(400, 600)),
        (7, None),
    ]
    components_df = connected_components(
        create_df(spark, "a long, b long", edges * 2), links_per_task
    )
    expected = [(node, -100) for node in chain] + [
        (node, 400) for node in range(400, 600)
    ]
    assert_same_rows(collect_tuples(components_df), expected)


def test_components_of_star_graphs_spanning_multiple_partitions(spark):
    edges_df = spark.range(2, 20_000).selectExpr("id % 2 AS a", "id AS b")
    components_df = connected_components(
        edges_df.union(edges_df.select("b", "a")), links_per_task=5_000
    )
    assert sorted(collect_tuples(components_df)) == [
        (node, node % 2) for node in range(20_000)
    ]


def test_simhash_groups_match_reference_on_sample_corpus(spark, tiny_data):
    fingerprints = list(
        map(
            fingerprint,
            collect_by_doc_id(queries.read_documents(spark, tiny_data), "text"),
        )
    )
    rows = collect_by_doc_id(queries.find_simhash_duplicates(spark, tiny_data))
    assert [row["fingerprint"] for row in rows] == [
        f"{value:016x}" for value in fingerprints
    ]
    assert [row["component_id"] for row in rows] == group_by_hamming_distance(
        fingerprints, 4
    )


def test_simhash_handles_edge_case_texts_and_task_retries(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "A\x0bB c",
        "a b\rC",
        "É",
        "é",
        "one two three four five",
        "a\xa0b c",
    ]
    docs = add_conflicting_columns(
        documents(spark, texts), "fingerprint", "component_id"
    ).drop("a.b")
    rows = collect_by_doc_id(
        simhash.group_near_duplicates(fail_first_task_attempts(docs))
    )
    fingerprints = []
    for row, text in zip(rows, texts, strict=True):
        fingerprints.append(fingerprint(text))
        assert row["fingerprint"] % 2**64 == fingerprints[-1]
    assert [row["component_id"] for row in rows] == group_by_hamming_distance(
        fingerprints, 4
    )
    assert simhash.drop_near_duplicates(docs.limit(0)).isEmpty()


@pytest.mark.parametrize(
    ("radius", "slice_size"), [(4, 4096), (4, 70), (0, 70), (7, 200)]
)
def test_simhash_groups_match_reference_with_skewed_buckets(spark, radius, slice_size):
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flipped_bits = [rng.sample(range(64), rng.randrange(9)) for _ in range(1500)]
    fingerprints = [
        rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in flipped_bits
    ]
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = create_df(
        spark, "doc_id long, fingerprint long", list(enumerate(signed))
    )
    grouped_df = simhash.group_fingerprints(fingerprints_df, radius, slice_size)
    assert collect_by_doc_id(grouped_df, "component_id") == group_by_hamming_distance(
        fingerprints, radius
    )


@pytest.mark.parametrize("radius", range(10))
def test_bit_planes_find_exactly_the_matches_within_radius(radius):
    fingerprints = np.array([(1 << n_bits) - 1 << 50 for n_bits in range(13)])
    zero = np.zeros(1, np.int64)
    assert simhash.BitPlanes(fingerprints).within(zero, zero, zero + 0x1FFF, radius)[
        1
    ].tolist() == list(range(radius + 1))


@pytest.mark.parametrize(("count", "n_masks"), [(10**6, 5), (10**9, 15), (10**11, 35)])
def test_four_bit_flips_leave_at_least_one_key_unchanged(count, n_masks):
    masks = simhash.build_key_masks(4, count, 2048)
    rng = random.Random(1)
    flips = [sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(2000)]
    assert len(masks) == n_masks and all(
        any(not m & flip for m in masks) for flip in flips
    )


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    text_a, text_b, text_c = (generate_prose(3000, seed) for seed in range(3))
    rows = [
        (1, text_a),
        (1, text_a),
        (2, text_a + " more"),
        (2, text_b),
        (3, text_b),
        (None, text_c),
        (None, text_a),
    ]
    docs = add_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows), "fingerprint", "key", "row"
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        collect_tuples(deduplicated_df, "doc_id", "text"),
        [(1, text_a), (2, text_b), (None, text_c)],
    )


def test_deduplicates_similar_fingerprints_with_same_or_null_id(spark):
    rows = [(1, 0), (1, 1), (None, 2), (None, -1), (None, -2)]
    grouped_df = simhash.group_fingerprints(
        create_df(spark, "doc_id long, fingerprint long", rows)
    )
    assert_same_rows(
        collect_tuples(grouped_df.filter("kept"), "doc_id", "fingerprint"),
        [(1, 0), (None, -2)],
    )


def test_cover_tree_levels_are_nested_and_halve_their_radii():
    tree = CoverTree(generate_clustered_vectors(800, seed=1))
    for depth, (parent, level) in enumerate(zip(tree.levels, tree.levels[1:]), 1):
        assert (
            set(parent.starts) <= set(level.starts)
            and level.radii.max() <= 2 / 2**depth + 1e-7
        )
    assert sorted(tree.order) == list(tree.levels[-1].starts) == list(range(800))


@pytest.mark.parametrize("threshold", [-0.5, 0.8, 0.98, 0.9999])
def test_dual_tree_join_matches_brute_force(threshold):
    vectors = generate_clustered_vectors(700, seed=2)
    weights = np.arange(700) % 3 + 1
    tree_join = DualTreeJoin(
        CoverTree(vectors[:300]), CoverTree(vectors[300:]), weights, threshold
    )
    is_left = np.arange(700) < 300
    adjacency = (compute_cosine_similarities(vectors, vectors) >= threshold) & (
        is_left[:, None] != is_left
    )
    assert tree_join.partners.tolist() == (adjacency @ weights).tolist()
    expected = label_connected_components(adjacency)
    assert (
        len(set(zip(tree_join.roots, expected)))
        == len(set(tree_join.roots))
        == len(set(expected))
    )


@pytest.mark.parametrize("cell_size", [120, 10_000])
def test_vector_groups_are_independent_of_cell_size(spark, cell_size):
    vectors = generate_clustered_vectors(900, seed=3)
    labels = (np.arange(900) % 10 == 0).astype(int)
    vectors_df = create_df(
        spark, VECTOR_SCHEMA, list(zip(range(900), vectors.tolist(), labels.tolist()))
    )
    adjacency = (compute_cosine_similarities(vectors, vectors) >= 0.98) & (
        labels[:, None] == labels
    )
    expected = [
        (vec_id, int(adjacency[vec_id].sum()) - 1, component_id, vec_id == component_id)
        for vec_id, component_id in enumerate(label_connected_components(adjacency))
    ]
    grouped_df = embedding_dedup.group_similar_vectors(vectors_df, cell_size=cell_size)
    assert sorted(collect_tuples(grouped_df)) == expected


def test_edge_case_vectors_are_isolated_and_threshold_is_inclusive(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0], 2)]
    rows += [(23, [1.0, 1.0, 0.0], 2), (None, [1.0, -1.0], 2)]
    isolated = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (30, [1e300, 1e300], 1),
        (31, [1e-300, 1e-300], 1),
        (31, [1e-300, 1e-300], 1),
    ]
    rows += [(40, [7.0, 1.0, 0.0], 1), (41, [7.0, 0.0, 1.0], 1)]
    connected = [
        (30, 2, 30, True),
        *[(31, 2, 30, False)] * 2,
        (40, 1, 40, True),
        (41, 1, 40, False),
    ]
    vectors_df = add_conflicting_columns(
        create_df(spark, VECTOR_SCHEMA, rows), "n_links", "cell", "identity"
    )
    assert_same_rows(
        collect_tuples(embedding_dedup.group_similar_vectors(vectors_df)),
        isolated + connected,
    )
    assert embedding_dedup.group_similar_vectors(vectors_df.limit(0)).isEmpty()


def test_null_and_duplicate_ids_do_not_affect_vector_matching(spark):
    east = [1.0, 0.0]
    north = [0.0, 1.0]
    west = [-1.0, 0.0]
    rows = [
        (1, east, 0),
        (1, north, 0),
        (1, east, 1),
        (2, [1.0, 0.01], 0),
        (0, north, 0),
    ]
    rows += [(None, east, 1), (None, west, 0), (None, [-1.0, 0.01], 0)]
    grouped_df = embedding_dedup.group_similar_vectors(
        fail_first_task_attempts(create_df(spark, VECTOR_SCHEMA, rows))
    )
    expected = [(1, 1, 1), (1, 1, 0), (1, 1, 1), (2, 1, 1), (0, 1, 0)]
    expected += [(None, 1, 1), (None, 1, None), (None, 1, None)]
    assert_same_rows(
        collect_tuples(grouped_df, "vec_id", "n_links", "component_id"), expected
    )


def test_link_counts_match_reference_on_sample_embeddings(spark, tiny_data):
    rows = collect_dicts(
        spark.read.parquet(f"{tiny_data}/embeddings.parquet").orderBy("vec_id")
    )
    vectors, labels = (
        np.array([row[name] for row in rows]) for name in ("embedding", "label")
    )
    adjacency = (compute_cosine_similarities(vectors, vectors) >= 0.98) & (
        labels[:, None] == labels
    )
    grouped_df = queries.find_embedding_duplicates(spark, tiny_data).orderBy("vec_id")
    assert grouped_df.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert values(grouped_df, "n_links") == (adjacency.sum(axis=1) - 1).tolist()
