import math

import numpy as np
import pytest

from starloom.llm.embeddings import (
    find_embedding_duplicates,
    fit_quantiser,
    learn_rotation,
)
from starloom.llm.queries import duplicate_embeddings
from tests.comparing import rows_of
from tests.llm.builders import (
    make_df,
    read_sample_rows,
    reference_connected_components,
    with_colliding_columns,
)


def make_embeddings_df(spark, rows):
    return with_colliding_columns(
        make_df(spark, rows, "vec_id long, embedding array<float>, label int")
    )


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_duplicates(rows) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    vectors = normalize_vectors(vectors.astype(np.float32).astype(float))
    adjacency = (
        (vectors @ vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    roots = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return sorted(
        (vec_id, int(degree), roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, degree in zip(ids.tolist(), adjacency.sum(axis=1))
    )


def test_sample_duplicates_match_brute_force(spark, sample_dir):
    data_dir = sample_dir / "sf0.01"
    expected = brute_force_duplicates(
        read_sample_rows(data_dir, "embeddings", "vec_id", "embedding", "label")
    )
    assert rows_of(duplicate_embeddings(spark, str(data_dir))) == expected


@pytest.mark.parametrize("block_vectors", [1000, 40])
def test_counts_each_edge_once_for_dense_clusters_exact_duplicates_and_chains(
    spark, block_vectors
):
    rng = np.random.default_rng(1)
    vectors = [*normalize_vectors(rng.normal(size=(100, 64)))]
    vectors += [
        *rotate_vectors(np.tile(vectors[0], (200, 1)), 0.991, rng),
        *[vectors[1]] * 20,
        3 * vectors[2],
    ]
    vectors += vectors[100:110]
    for _ in range(30):
        vectors.append(rotate_vectors(vectors[-1][None], 0.985, rng)[0])
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (vec_id, vector.tolist(), int(i % 50 == 7))
        for i, (vec_id, vector) in enumerate(zip(ids, vectors))
    ]
    actual = find_embedding_duplicates(
        make_embeddings_df(spark, rows), miss=1e-9, block_vectors=block_vectors
    )
    assert rows_of(actual) == brute_force_duplicates(rows)


@pytest.mark.parametrize("shared_direction", [0, 1.5])
def test_recall_just_above_threshold_with_small_sample(spark, shared_direction):
    rng = np.random.default_rng(2)
    originals = normalize_vectors(
        rng.normal(size=(500, 96)) * np.linspace(0.2, 1.5, 96) + shared_direction
    )
    vectors = [
        *originals,
        *rotate_vectors(originals[:400], 0.9801, rng),
        *rotate_vectors(originals[400:], 0.9799, rng),
    ]
    rows = [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)]
    actual = rows_of(
        find_embedding_duplicates(make_embeddings_df(spark, rows), sample_size=300)
    )
    expected = brute_force_duplicates(rows)
    assert all(
        row[1] <= expected_row[1]
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert (
        sum(row[1] for row in actual)
        >= 0.98 * sum(expected_row[1] for expected_row in expected)
        > 0
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (1, [1.0, 2.0], 1),
        (1, [1.0, 2.0], 1),
        (2, [1e30, 2e30], 1),
        (3, [1.0, 2.0, 0.0], 1),
        (4, [1.0, 2.0], 2),
    ]
    rows += [(5, [1.0, 2.0], None), (6, [1.0, 2.0], None), (None, [1.0, 2.0], 1)]
    assert rows_of(find_embedding_duplicates(make_embeddings_df(spark, rows))) == [
        (None, 0, None, True),
        *[(1, 2, 1, True)] * 2,
        (2, 2, 1, False),
        *((vec_id, 0, vec_id, True) for vec_id in (3, 4, 5, 6, *range(10, 24))),
    ]


def test_handles_empty_table_and_single_one_dimensional_vector(spark):
    assert find_embedding_duplicates(make_embeddings_df(spark, [])).collect() == []
    assert rows_of(
        find_embedding_duplicates(make_embeddings_df(spark, [(1, [2.0], 1)]))
    ) == [(1, 0, 1, True)]


def test_learned_rotation_improves_quantisation_and_bits_are_balanced():
    vectors = np.random.default_rng(3).normal(size=(2000, 16)) * np.linspace(0.1, 2, 16)
    initial, learned = (
        learn_rotation(vectors, np.random.default_rng(0), iterations)
        for iterations in (0, 30)
    )
    assert np.allclose(learned @ learned.T, np.eye(16))
    assert np.abs(vectors @ learned).sum() > np.abs(vectors @ initial).sum()

    shifted = normalize_vectors(vectors + 1)
    quantiser = fit_quantiser(shifted, len(shifted), 0.98, 1e-3)
    bits = quantiser.codes(shifted)[:, :, None] >> np.arange(quantiser.bits) & 1
    assert np.abs(bits.mean(axis=0) - 0.5).max() < 0.1
