"""Tests for SimHash near-duplicate detection and the underlying pigeonhole Hamming search."""

import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from ratebook.llm import jobs, pigeonhole
from ratebook.llm.simhash import find_near_duplicates, simhash, drop_near_duplicates
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import query, collect_sorted_tuples


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def reference_component_labels(adjacency: np.ndarray, labels: np.ndarray) -> np.ndarray:
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1), labels
    ):
        labels = new_labels
    return labels


def within_hamming_distance(fingerprints: np.ndarray, distance: int) -> np.ndarray:
    return (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= distance
    )


def generate_skewed_fingerprints() -> np.ndarray:
    """Generate random values, a dense Hamming ball, a chain of neighbors and many values sharing their low 26 bits."""
    rng = random.Random(3)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(200))]
    values += [rng.getrandbits(38) << 26 | 12345 for _ in range(700)]
    values += [flip_random_bits(value, rng.randint(3, 7)) for value in values[::2]]
    values += [flip_random_bits(values[5], rng.randint(1, 4)) for _ in range(200)]
    for _ in range(60):
        values.append(flip_random_bits(values[-1], 4))
    return np.unique(np.array(values, np.uint64).view(np.int64))


@pytest.mark.parametrize(
    "text",
    [row[1] for row in EDGE_CASE_ROWS] + ["A b", "É É\x0b\x1cz", "a b c d e"],
    ids=range(16),
)
def test_simhash_matches_reference(text):
    assert simhash((text or "").encode()) % 2**64 == reference_simhash(text)


def test_job_matches_brute_force(spark, sample_dir):
    rows = query(sample_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id")
    doc_ids = np.array([row["doc_id"] for row in rows])
    fingerprints = np.array([reference_simhash(row["text"]) for row in rows], np.uint64)
    component_ids = reference_component_labels(
        within_hamming_distance(fingerprints, 4), doc_ids
    )
    assert len(set(component_ids)) < len(set(fingerprints))
    actual = collect_sorted_tuples(
        jobs.group_near_copies(spark, sample_dir),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert actual == list(
        zip(
            doc_ids,
            (f"{value:016x}" for value in fingerprints),
            component_ids,
            strict=True,
        )
    )


@pytest.mark.parametrize(("distance", "parts"), [(4, 5), (4, 3), (6, 4), (0, 1)])
def test_skewed_buckets_preserve_connected_components(
    spark, monkeypatch, distance, parts
):
    monkeypatch.setattr(
        pigeonhole, "cheapest_part_count", lambda total, max_distance: parts
    )
    fingerprints = generate_skewed_fingerprints()
    edges = pigeonhole.find_hamming_edges(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})), distance, 50
    ).toArrow()
    adjacency = np.zeros((len(fingerprints), len(fingerprints)), bool)
    expected_adjacency = within_hamming_distance(fingerprints, distance)
    adjacency[*(np.searchsorted(fingerprints, column) for column in edges.columns)] = (
        True
    )
    assert np.array_equal(
        reference_component_labels(adjacency | adjacency.T, fingerprints),
        reference_component_labels(expected_adjacency, fingerprints),
    )
    assert len(edges) < 3 * len(fingerprints)


def test_threshold_allocation_skips_skewed_bit_partition(spark):
    fingerprints = generate_skewed_fingerprints()
    bit_partitions = pigeonhole.partition_bits_by_correlation(fingerprints, 5)
    assert sorted(np.concatenate(bit_partitions)) == list(range(64))
    assert bit_partitions[0].max() < 26
    estimator = pigeonhole.CandidateEstimator(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})),
        bit_partitions,
        4,
    )
    thresholds = pigeonhole.allocate_thresholds(estimator.costs(fingerprints))
    assert (thresholds.sum(axis=0) == 0).all()
    assert (thresholds[0, fingerprints % 2**26 == 12345] == -1).all()


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(0).random((3, 40, 6)).cumsum(axis=2)
    actual_costs = np.take_along_axis(
        costs, pigeonhole.allocate_thresholds(costs)[..., None] + 1, axis=2
    ).sum(axis=(0, 2))
    allocations = [
        allocation for allocation in product(range(6), repeat=3) if sum(allocation) == 5
    ]
    assert np.allclose(
        actual_costs,
        np.min(
            [costs[range(3), :, allocation].sum(axis=0) for allocation in allocations],
            axis=0,
        ),
    )


def test_bit_partition_count_decreases_with_corpus_size():
    assert [
        pigeonhole.cheapest_part_count(corpus_size, 4)
        for corpus_size in (10**4, 10**7, 10**10)
    ] == [5, 3, 2]


def test_edge_case_rows(spark):
    near_duplicate = (10, generate_text(7, 60_000) + " one more word")
    docs_df = with_clashing_columns(documents(spark, [*EDGE_CASE_ROWS, near_duplicate]))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in collect_sorted_tuples(deduped_df, "doc_id")] == [
        None,
        1,
        4,
        5,
        6,
        6,
        7,
        8,
        9,
    ]
    component_ids = [
        component_id
        for _, component_id in collect_sorted_tuples(
            find_near_duplicates(docs_df), "doc_id", "component_id"
        )
    ]
    assert component_ids == [None, 5, 1, 1, 1, 4, 5, 5, 6, 6, 7, 8, 9, 7]


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0
