"""Test approximate nearest neighbour search against brute force."""

import numpy as np
import pytest

from adtally.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from adtally.llm.neighbours import nearest_neighbours
from tests.llm.corpus import table
from tests.support.compare import assert_same_rows, collect_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def test_hadamard_transform_matches_matrix_multiplication():
    h2 = np.array([[1, 1], [1, -1]])
    columns = np.random.default_rng(0).normal(size=(8, 3))
    expected = np.kron(h2, np.kron(h2, h2)) @ columns / np.sqrt(8)
    assert hadamard_transform(columns) == pytest.approx(expected)


def test_probes_include_primary_bucket_and_favour_similar_vectors():
    rng = np.random.default_rng(0)
    hasher = CrossPolytopeHash(24, bits=9, tables=4)
    vectors = rng.normal(size=(300, 24))
    probe_sets = [*map(set, hasher.buckets(vectors, probes=6))]

    def count_collisions(other_vectors):
        primary_buckets = hasher.buckets(other_vectors)
        return [
            len(probes & set(row))
            for probes, row in zip(probe_sets, primary_buckets, strict=True)
        ]

    assert set(count_collisions(vectors)) == {4} and set(map(len, probe_sets)) == {24}
    assert (
        np.count_nonzero(
            count_collisions(vectors + 0.4 * rng.normal(size=vectors.shape))
        )
        > 280
    )
    assert np.count_nonzero(count_collisions(vectors[::-1])) < 35


def test_maintains_recall_outside_tuning_sample_and_with_skewed_bucket(spark):
    matrix = np.random.default_rng(0).normal(size=(3000, 20))
    matrix[2000:] = matrix[2000]
    vectors_df = table(spark, enumerate(matrix.tolist()), VECTOR_SCHEMA)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    result_df = nearest_neighbours(
        vectors_df, queries_df, 5, sample_size=80, bucket_rows=16
    )
    rows = np.array(sorted(collect_rows(result_df))).reshape(300, 5, 4)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    recalls = []
    for query_id, neighbours in zip(range(0, 3000, 10), rows, strict=True):
        cosines = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        ids = neighbours[:, 2].astype(int)
        cosines[query_id] = -2
        expected_ids = np.argsort(-cosines, kind="stable")[:5]
        assert neighbours[:, 3] == pytest.approx(cosines[ids], abs=1e-12)
        assert (
            neighbours[:, 1].tolist() == [1, 2, 3, 4, 5]
            and (np.diff(neighbours[:, 3]) <= 0).all()
        )
        assert query_id < 2000 or (ids == expected_ids).all()
        recalls.append(np.isin(expected_ids, ids).mean())
    assert np.mean(recalls[:200]) >= 0.9


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [-1e300, 0.0]),
        (2, [0.0, 1e-300]),
        (3, [2.0]),
    ]
    rows += [(4, [3.0, 4.0]), (4, [0.0, -1.0]), (None, [1.0, 0.0])]
    rows += enumerate([None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [-inf, 1.0]], 50)
    vectors_df = table(spark, rows, VECTOR_SCHEMA)
    result_df = nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 50 = 0"), 5)
    expected = [(0, 1, 3, 1.0), (0, 2, 4, 0.6), (0, 3, 2, 0.0), (0, 4, 1, -1.0)]
    assert_same_rows(collect_rows(result_df), expected)
