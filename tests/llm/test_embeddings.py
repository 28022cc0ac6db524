from collections import Counter
from dataclasses import replace

import numpy as np

from meterhouse.llm.embeddings import link_near_duplicates
from meterhouse.llm.multi_index import MultiIndex, normalize_rows
from tests.builders import create_df
from tests.llm.corpus import (
    assert_passed_through,
    reference_connected_components,
    with_clashing_columns,
)

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"
NAN, INFINITY = float("nan"), float("inf")


def make_vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosines: np.ndarray
) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def collect_near_duplicate_links(spark, vectors: np.ndarray, **options) -> list:
    df = create_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    return link_near_duplicates(df, **options).orderBy("vec_id").collect()


def brute_force_adjacency(vectors: np.ndarray) -> np.ndarray:
    return (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )


def test_traversal_visits_all_cells_within_search_radius_nearest_first():
    vectors = normalize_rows(np.random.default_rng(0).standard_normal((300, 9)))
    index = replace(MultiIndex.fit(vectors, 6, 0.95, 0.99, seed=0), reach=0.5)
    centroids = np.array(
        [
            [*first, *second]
            for first in index.codebooks[0]
            for second in index.codebooks[1]
        ]
    )
    rows, cells = index.traverse(vectors)
    for row, distances in enumerate(((vectors[:, None] - centroids) ** 2).sum(axis=2)):
        num_cells_in_range = (distances <= distances.min() + index.reach).sum()
        assert (
            cells[rows == row].tolist()
            == np.argsort(distances)[:num_cells_in_range].tolist()
        )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    originals = normalize_rows(rng.standard_normal((1500, 64)))
    vectors = np.vstack(
        [
            originals,
            3 * make_vectors_at_cosine(rng, originals, rng.uniform(0.945, 0.96, 1500)),
        ]
    )
    actual = np.array(
        [
            row.n_links
            for row in collect_near_duplicate_links(spark, vectors, cell_size=4)
        ]
    )
    expected = brute_force_adjacency(vectors).sum(1)
    assert (actual <= expected).all() and actual.sum() >= 0.97 * expected.sum() > 1500


def test_tiled_search_matches_brute_force_on_skewed_data(spark, no_broadcasts):
    rng = np.random.default_rng(2)
    background = normalize_rows(rng.standard_normal((400, 32)))
    dense_cluster = make_vectors_at_cosine(
        rng, np.repeat(background[:1], 150, axis=0), rng.uniform(0.995, 1, 150)
    )
    vectors = rng.permutation(
        np.vstack([background, dense_cluster, dense_cluster[:5].repeat(10, axis=0)])
    )
    rows = collect_near_duplicate_links(spark, vectors, block_size=40)
    expected = brute_force_adjacency(vectors)
    assert [row.n_links for row in rows] == expected.sum(axis=1).tolist()
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(expected).tolist()
    )
    assert {row.vec_id: row.component_id for row in rows} == components
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, NAN],
        [INFINITY, 0.0],
        [1.0, -INFINITY],
    ] * 2
    near_duplicates = [
        (30, [1.0, 0.0]),
        (30, [1.0, 0.0]),
        (None, [1e-300, 0.0]),
        (31, [1e300, 1.0]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 0.0, 0.0]),
        (21, [-1.0, 0.0]),
        (22, [1.0] * 10**6),
        *near_duplicates,
    ]
    actual = link_near_duplicates(
        with_clashing_columns(create_df(spark, EMBEDDINGS_SCHEMA, rows), "kept")
    ).collect()
    expected = Counter(
        [
            *[(vec_id, 0, True) for vec_id, _ in rows[:-4]],
            (30, 3, True),
            *[(30, 3, False)] * 3,
        ]
    )
    assert (
        Counter((row.component_id, row.n_links, row.kept) for row in actual) == expected
    )
    assert_passed_through(actual)


def test_empty_input_returns_no_rows(spark):
    assert collect_near_duplicate_links(spark, np.empty((0, 4))) == []
