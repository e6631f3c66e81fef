import math

import numpy as np
import pytest

from emberline.llm import queries
from emberline.llm.cross_polytope import CrossPolytopeHash, hadamard
from emberline.llm.embedding_dedup import group_similar_embeddings
from emberline.sources.constants import create_dataframe
from tests.llm.support import (
    many_partitions,
    find_connected_components,
    with_clashing_columns,
)
from tests.support import assert_rows, read_table_rows


def embeddings(rows):
    df = create_dataframe(
        rows, "vec_id long, embedding array<double>, label int"
    ).repartition(3)
    return with_clashing_columns(
        df, ["id", "node", "vector", "digest", "scope", "n_links", "component_id"]
    )


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    """For each unit vector, return a random unit vector with exactly the given cosine similarity to it."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit(noise - vectors * (noise * vectors).sum(axis=1, keepdims=True))
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_duplicate_groups(rows):
    ids, vectors, labels = (np.array(column) for column in zip(*rows))
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.98) & (labels[:, None] == labels)
    components = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return [
        (vec_id, num_matches - 1, components[vec_id])
        for vec_id, num_matches in zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    ]


def test_fast_transform_matches_hadamard_matrix():
    matrix = (
        np.array(
            [
                [(-1) ** (row & column).bit_count() for column in range(16)]
                for row in range(16)
            ]
        )
        / 4
    )
    columns = np.random.default_rng(0).normal(size=(16, 5))
    np.testing.assert_allclose(hadamard(columns), matrix @ columns)


def test_query_matches_brute_force(spark, data_dir):
    expected = brute_force_duplicate_groups(
        [tuple(row.values()) for row in read_table_rows(data_dir, "embeddings")]
    )
    assert_rows(
        queries.embedding_duplicates(spark, data_dir),
        [(*row, row[0] == row[2]) for row in expected],
    )


@pytest.mark.parametrize("slice_size", [768, 25])
def test_counts_each_edge_once_in_clusters_chains_and_duplicates(spark, slice_size):
    rng = np.random.default_rng(1)
    base_vectors = unit(rng.normal(size=(200, 50)))
    chain = [base_vectors[1:2]]
    for _ in range(30):
        chain.append(make_vectors_at_cosine(chain[-1], 0.988, rng))
    cluster = make_vectors_at_cosine(base_vectors[[0] * 150], 0.994, rng)
    near_misses = make_vectors_at_cosine(base_vectors, 0.9799, rng)
    cliques = make_vectors_at_cosine(
        np.repeat([base_vectors[0], chain[3][0], chain[4][0], chain[9][0]], 90, axis=0),
        0.9995,
        rng,
    )
    vectors = np.concatenate(
        [
            base_vectors,
            cluster,
            cluster[:40],
            3 * cluster[:9],
            near_misses[2:],
            *chain,
            cliques,
            cliques[::7],
        ]
    )
    rows = [(n, vector.tolist(), int(n % 50 == 0)) for n, vector in enumerate(vectors)]
    with many_partitions(spark):
        assert_rows(
            group_similar_embeddings(
                embeddings(rows), within="label", slice_size=slice_size
            ),
            brute_force_duplicate_groups(rows),
        )


def test_counts_large_near_duplicate_cluster_without_materialising_pairs(spark):
    rng = np.random.default_rng(3)
    centre = unit(rng.normal(size=(1, 16)))
    vectors = np.concatenate(
        [
            make_vectors_at_cosine(centre, 0.98, rng),
            make_vectors_at_cosine(centre[[0] * 60_000], 0.9999, rng),
        ]
    )
    matches_outlier = (vectors[1:] @ vectors[0] >= 0.98).tolist()
    groups_df = group_similar_embeddings(
        embeddings((n, vector.tolist(), 1) for n, vector in enumerate(vectors))
    )
    assert_rows(
        groups_df,
        [
            (0, sum(matches_outlier), 0),
            *(
                (n, 59_999 + is_match, 0)
                for n, is_match in enumerate(matches_outlier, start=1)
            ),
        ],
    )


def test_recall_at_threshold_is_high_and_improves_with_multiprobe(spark):
    rng = np.random.default_rng(2)
    originals = unit(rng.normal(size=(1000, 64)))
    vectors = np.concatenate(
        [originals, make_vectors_at_cosine(originals, 0.980001, rng)]
    )
    df = embeddings((n, vector.tolist(), None) for n, vector in enumerate(vectors))
    default_recall, multiprobe_recall, single_probe_recall = (
        group_similar_embeddings(df, hashing=hashing).toPandas().n_links.mean()
        for hashing in (
            CrossPolytopeHash(),
            CrossPolytopeHash(tables=1),
            CrossPolytopeHash(tables=1, probes=1),
        )
    )
    assert (
        0.995 <= default_recall <= 1 and multiprobe_recall > single_probe_recall + 0.2
    )


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *((n, vector, 1) for n, vector in enumerate(invalid_vectors)),
        *[
            (20, [1.0, 2.0], None),
            (21, [1.0, 2.0], None),
            (22, [1.0, 2.0], 2),
            (23, [1.0, 2.0, 0.0], 1),
        ],
        *[
            (30, [1.0, 2.0], 1),
            (30, [1.0, 2.0], 1),
            (31, [1e300, 2e300], 1),
            (None, [1e-300, 2e-300], 1),
        ],
        *[(40, [5.0], 1), (41, [-5.0], 1), (None, [-1.0, 2.0], 1)],
    ]
    expected = [
        (n, 0, n) for n in (*range(len(invalid_vectors)), 20, 21, 22, 23, 40, 41, None)
    ]
    expected += [(vec_id, 3, 30) for vec_id in (30, 30, 31, None)]
    assert_rows(group_similar_embeddings(embeddings(rows), within="label"), expected)


def test_empty_table(spark):
    assert group_similar_embeddings(embeddings([])).isEmpty()
