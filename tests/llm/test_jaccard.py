"""Tests for the Jaccard similarity join against a brute-force pairwise reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from ratebook.llm import corpus, jaccard, jobs
from ratebook.llm.incidence import compute_overlap_counts
from ratebook.llm.jaccard import (
    JaccardConfig,
    find_jaccard_components,
    find_jaccard_edges,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import (
    assert_same_rows,
    run_reference_sql,
    collect_sorted_tuples,
)


def get_shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def meets_jaccard_threshold(left: frozenset, right: frozenset, percent: int) -> bool:
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def reference_groups(rows: list[tuple], config: JaccardConfig) -> list[dict]:
    shingle_sets, components = [
        get_shingles(row[1], config.shingle_words) for row in rows
    ], list(range(len(rows)))
    for left, right in combinations(range(len(rows)), 2):
        if components[left] != components[right] and meets_jaccard_threshold(
            shingle_sets[left], shingle_sets[right], config.percent
        ):
            components = [
                components[left] if component == components[right] else component
                for component in components
            ]
    doc_components = (
        (row[0], component)
        for row, component in zip(rows, components, strict=True)
        if row[0] is not None
    )
    min_doc_ids = {
        component: doc_id for doc_id, component in sorted(doc_components, reverse=True)
    }
    return [
        {
            "doc_id": row[0],
            "n_shingles": len(shingles),
            "component_id": min_doc_ids.get(component),
        }
        for row, shingles, component in zip(rows, shingle_sets, components, strict=True)
    ]


def generate_near_duplicates(seed: int, count: int) -> list[tuple]:
    """Generate short texts, mostly small edits of earlier ones, so that many pairs fall near any similarity threshold."""
    rng, texts = random.Random(seed), []
    vocabulary = [f"w{i}" for i in range(60)]
    for _ in range(count):
        words = (
            rng.choice(texts).split()
            if texts and rng.random() < 0.85
            else rng.choices(vocabulary, k=30)
        )
        for _ in range(rng.randint(0, 3)):
            position = rng.randint(0, len(words))
            words[position : position + rng.randint(0, 2)] = rng.choices(
                vocabulary, k=rng.randint(0, 2)
            )
        texts.append(" ".join(words))
    return list(zip(rng.sample(range(count), count), texts, strict=True))


@pytest.mark.parametrize("density", [0.002, 0.3])
def test_overlap_counts_match_dense_matrix_product(density):
    rng = np.random.default_rng(0)
    left, right = (
        rng.random((num_rows, 6000)) < np.where(np.arange(6000) < 500, 0.5, density)
        for num_rows in (150, 90)
    )
    actual = compute_overlap_counts(
        *([np.flatnonzero(row) for row in matrix] for matrix in (left, right))
    )
    assert np.array_equal(actual, left.astype(float) @ right.T)


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(sample_dir, "group_by_jaccard")
    assert any(row["doc_id"] != row["component_id"] for row in expected)
    assert_same_rows(jobs.group_by_jaccard(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "similarity", [JaccardConfig(1, 85, 2_000), JaccardConfig(4, 50, 1_000)]
)
def test_components_match_reference_with_small_blocks(spark, monkeypatch, similarity):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_KEYS", 0)
    rows = generate_near_duplicates(similarity.percent, 400)
    assert_same_rows(
        find_jaccard_components(documents(spark, rows), similarity),
        reference_groups(rows, similarity),
    )


def test_returns_each_edge_between_distinct_sets_once(spark):
    rows = generate_near_duplicates(3, 300)
    config = JaccardConfig(2, 75, 1_500)
    min_doc_ids = {
        get_shingles(text, 2): doc_id for doc_id, text in sorted(rows, reverse=True)
    }
    expected = sorted(
        (
            *sorted((min_doc_ids[left], min_doc_ids[right])),
            len(left & right),
            len(left & right) / len(left | right),
        )
        for left, right in combinations(min_doc_ids, 2)
        if meets_jaccard_threshold(left, right, 75)
    )
    edges_df, members_df = find_jaccard_edges(documents(spark, rows), config)
    assert 0.75 in {edge[-1] for edge in expected}
    assert collect_sorted_tuples(edges_df) == expected
    assert collect_sorted_tuples(members_df) == sorted(
        (doc_id, min_doc_ids[get_shingles(text, 2)]) for doc_id, text in rows
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    shared_prefix = generate_text(1, 40)
    original_products = jaccard._IncidenceMatrix._products
    input_row_counts = []
    rows = [(doc_id, f"{generate_text(0, 150)} edit{doc_id}") for doc_id in range(600)]
    rows += [
        (doc_id, f"{shared_prefix} {generate_text(doc_id, 15)}")
        for doc_id in range(600, 900)
    ]

    def spy_products(matrix, sides, spanning):
        input_row_counts.append(sides.count())
        return original_products(matrix, sides, spanning)

    monkeypatch.setattr(jaccard._IncidenceMatrix, "_products", spy_products)
    components_df = find_jaccard_components(
        documents(spark, rows), JaccardConfig(block_entries=10_000)
    )
    assert collect_sorted_tuples(components_df, "doc_id", "component_id") == [
        (doc_id, doc_id * (doc_id >= 600)) for doc_id in range(900)
    ]
    assert sum(input_row_counts) < 1.1 * len(rows)


def test_handles_edge_case_rows(spark):
    short_rows = [
        (20, "Two\tWORDS"),
        (21, "two words\n"),
        (22, "two"),
        (23, "two words more"),
        (24, "É"),
        (25, "é"),
    ]
    rows = [*EDGE_CASE_ROWS, *short_rows, (26, ""), (27, generate_text(7, 59_000))]
    components_df = find_jaccard_components(
        with_clashing_columns(documents(spark, rows))
    )
    assert_same_rows(components_df, reference_groups(rows, JaccardConfig()))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_or_no_shingles(spark, rows):
    assert_same_rows(
        find_jaccard_components(documents(spark, rows)),
        reference_groups(rows, JaccardConfig()),
    )


def test_rejects_invalid_config():
    with pytest.raises(ValueError):
        JaccardConfig(percent=0)
