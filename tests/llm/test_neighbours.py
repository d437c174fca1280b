"""Tests for approximate nearest neighbour search with cross-polytope LSH."""

import numpy as np
import pytest

from ratebook.llm import jobs
from ratebook.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from ratebook.llm.neighbours import choose_table_count, find_nearest_neighbours
from tests.llm.support import embeddings, with_clashing_columns
from tests.support.compare import query, collect_sorted_tuples


def compute_recall(
    results: list[tuple], vectors: np.ndarray, query_ids: range
) -> float:
    """Return recall@10, asserting that each query has ten correctly ordered neighbours with exact distances."""
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        ranks, ids, scores = zip(
            *(row[1:] for row in results if row[0] == query_id), strict=True
        )
        assert ranks == tuple(range(1, 11))
        assert scores == pytest.approx(distances[list(ids)], abs=1e-12)
        assert np.lexsort((ids, scores)).tolist() == list(range(10))
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:10]))
    return hits / 10 / len(query_ids)


def test_hadamard_transform_matches_matrix_product():
    matrix = (-1.0) ** np.bitwise_count(np.arange(16)[:, None] & np.arange(16)) / 4
    values = np.random.default_rng(0).random((16, 5))
    assert np.allclose(hadamard_transform(values), matrix @ values)


def test_multi_probe_starts_at_primary_bucket_and_has_no_duplicates():
    vectors = np.random.default_rng(0).normal(size=(50, 6))
    hasher = CrossPolytopeHash(vectors, tables=3, bits=9, seed=0)
    probed_buckets = hasher.buckets(vectors, 20)
    assert np.array_equal(probed_buckets[:, :, :1], hasher.buckets(vectors))
    assert all(len(set(buckets.ravel())) == 60 for buckets in probed_buckets)


def test_first_tables_preserves_bucket_assignments():
    vectors = np.random.default_rng(0).normal(size=(50, 6))
    hasher = CrossPolytopeHash(vectors, tables=5, bits=9, seed=0)
    assert np.array_equal(
        hasher.first_tables(2).buckets(vectors, 4), hasher.buckets(vectors, 4)[:, :2]
    )


def test_candidate_fractions_match_brute_force_count():
    vectors = np.random.default_rng(0).normal(size=(70, 6))
    hasher = CrossPolytopeHash(vectors, tables=3, bits=5, seed=0)
    probed_buckets = hasher.first_tables(2).buckets(vectors[:5], 4)
    indexed_buckets = hasher.buckets(vectors)
    candidate_counts = [
        np.isin(indexed_buckets, buckets).sum() for buckets in probed_buckets
    ]
    assert hasher.shares_met(vectors[:5], vectors, 8)[1, 3] == pytest.approx(
        np.mean(candidate_counts) / 70
    )


def test_large_search_uses_more_tables_to_reduce_candidate_pairs():
    probes_by_table_count = {1: 40, 2: 10, 4: 2}
    candidate_fractions = np.outer(np.arange(1, 5), np.arange(1, 41)) / 100
    assert [
        choose_table_count(
            probes_by_table_count, candidate_fractions, num_rows, num_rows // 100
        )
        for num_rows in (10**4, 10**9)
    ] == [1, 4]


def test_job_meets_recall_target(spark, sample_dir):
    rows = query(sample_dir, "SELECT embedding FROM embeddings ORDER BY vec_id")
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        compute_recall(
            collect_sorted_tuples(jobs.find_neighbours(spark, sample_dir)),
            vectors,
            range(0, len(vectors), 100),
        )
        >= 0.9
    )


def test_recall_generalizes_beyond_calibration_queries_with_varied_norms_and_skew(
    spark,
):
    rng = np.random.default_rng(1)
    vectors = 40 + rng.normal(size=(4000, 20)) * rng.uniform(1, 5, (4000, 1))
    vectors[::3] = vectors[0] + rng.normal(size=(1334, 20)) * 1e-9 * (
        rng.random((1334, 1)) < 0.5
    )
    embeddings_df = embeddings(spark, range(4000), vectors.tolist())
    results = collect_sorted_tuples(
        find_nearest_neighbours(
            embeddings_df,
            embeddings_df.filter("vec_id % 20 = 0"),
            calibration_queries=50,
            block_rows=32,
        )
    )
    assert compute_recall(results, vectors, range(0, 4000, 20)) >= 0.9
    assert compute_recall(results, vectors, range(0, 4000, 60)) == 1


def test_breaks_ties_by_smallest_id_regardless_of_row_order(spark):
    ids = np.random.default_rng(2).permutation(90).tolist()
    embeddings_df = embeddings(spark, ids, [[1.0, vec_id % 3] for vec_id in ids])
    neighbours_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id IN (0, 88)"), k=3, block_rows=4
    )
    assert collect_sorted_tuples(neighbours_df, "query_id", "vec_id") == [
        (0, 3),
        (0, 6),
        (0, 9),
        (88, 1),
        (88, 4),
        (88, 7),
    ]


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1, 0]),
        (1, [1, 0]),
        (1, [1, 0]),
        (3, [1, -2]),
        (2, [1, 2]),
        (2, [9, 9]),
    ]
    unmatchable_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [-float("inf"), 1],
        [1, 0, 0],
    ]
    ids, vectors = zip(
        *valid_rows, *enumerate(unmatchable_vectors, 10), (None, [1, 0]), strict=True
    )
    embeddings_df = with_clashing_columns(embeddings(spark, ids, vectors))
    neighbours_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert collect_sorted_tuples(neighbours_df) == [
        (0, 1, 1, 0.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, 2.0),
    ]


def test_finds_neighbours_within_each_embedding_dimension(spark):
    embeddings_df = embeddings(
        spark, range(5), [[1, 0], [1, 1], [1, 3], [1, 0, 0], [1, 0, 5]]
    )
    assert collect_sorted_tuples(
        find_nearest_neighbours(
            embeddings_df, embeddings_df.filter("vec_id IN (0, 3)"), k=1
        )
    ) == [(0, 1, 1, 1.0), (3, 1, 4, 5.0)]


def test_query_with_mismatched_dimension_returns_no_neighbours(spark):
    assert (
        find_nearest_neighbours(
            embeddings(spark, [1], [[1, 0]]), embeddings(spark, [2], [[1, 0, 0]])
        ).collect()
        == []
    )


@pytest.mark.parametrize("count", [0, 1])
def test_handles_no_candidates(spark, count):
    embeddings_df = embeddings(spark, [0] * count, [[1.0]] * count)
    assert find_nearest_neighbours(embeddings_df, embeddings_df).collect() == []
