"""Tests for k-nearest-neighbor toxicity scoring. The insults are made up for the tests."""

import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratebook.llm import jobs
from ratebook.llm.block_max import PostingBlock, BlockMaxIndex, SparseRows
from ratebook.llm.corpus import is_held_out
from ratebook.llm.toxicity import compute_term_boosts, compute_toxicity_scores
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import query, collect_dicts, collect_sorted_tuples

INSULTS = ["blorgface", "snivelwit", "grubbins", "muckspout", "dunderpate"]


def generate_comment(seed: int, toxic: bool) -> str:
    return (
        generate_text(seed, 60)
        + toxic * f" {' '.join(random.Random(seed).sample(INSULTS, 2)).upper()}!"
    )


def to_sparse_rows(dense: np.ndarray) -> SparseRows:
    return SparseRows(
        np.count_nonzero(dense, axis=1), np.nonzero(dense)[1], dense[dense > 0]
    )


def test_index_returns_exact_top_k_and_prunes_blocks(monkeypatch):
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 5, (2000, 60)) * (rng.random((2000, 60)) < 0.04)
    dense = dense[np.argsort(dense.argmax(axis=1))].astype(float)
    index = BlockMaxIndex(to_sparse_rows(dense), 60, block_size=8)
    block_scans = []
    original_scores = PostingBlock.scores
    monkeypatch.setattr(
        PostingBlock,
        "scores",
        lambda block, queries: block_scans.extend(queries.sizes)
        or original_scores(block, queries),
    )
    for query_vector, actual_rows, actual_scores in zip(
        dense[::10], *index.nearest(to_sparse_rows(dense[::10]), 7), strict=True
    ):
        scores = dense @ query_vector
        expected_rows = [
            row for row in np.argsort(-scores, kind="stable")[:7] if scores[row] > 0
        ]
        assert (
            actual_rows[actual_scores > 0].tolist(),
            actual_scores[actual_scores > 0].tolist(),
        ) == (expected_rows, scores[expected_rows].tolist())
    assert len(block_scans) < 0.5 * 200 * len(index.blocks)


def test_evidence_and_votes_match_brute_force_knn(spark):
    texts = {
        doc_id: generate_comment(doc_id, doc_id % 4 == 0)
        + " Ñandú—ÑANDÚ" * (doc_id % 7 == 0)
        for doc_id in range(700)
    }
    docs_df = documents(spark, texts.items())
    examples_df = docs_df.filter("doc_id < 600").selectExpr(
        "doc_id", "binary(text) AS text", "doc_id % 4 = 0 AS toxic"
    )
    term_boosts = dict(collect_sorted_tuples(compute_term_boosts(examples_df)))
    tokenized_docs = [re.findall(r"[^\W_]+", text.lower()) for text in texts.values()]
    term_counts = [
        Counter(
            words
            + [
                word[:prefix_len] + "*"
                for word in words
                for prefix_len in (5, 7)
                if len(word) >= prefix_len
            ]
        )
        for words in tokenized_docs
    ]
    doc_freqs = Counter(term for counts in term_counts for term in counts)
    vocabulary = sorted(set().union(*term_counts[:600]))
    term_weights = [
        (1 + np.log(701 / (1 + doc_freqs[term]))) * term_boosts.get(term, 1)
        for term in vocabulary
    ]
    term_freqs = np.array(
        [[counts.get(term, 0) for term in vocabulary] for counts in term_counts]
    )
    vectors = (
        np.where(term_freqs > 0, 1 + np.log(np.maximum(term_freqs, 1)), 0)
        * term_weights
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = vectors @ vectors[:600].T
    for doc_id, row in collect_by_doc_id(
        compute_toxicity_scores(docs_df, examples_df)
    ).items():
        neighbor_ids = np.argsort(-similarities[doc_id])[:15]
        vote_weights = (
            similarities[doc_id, neighbor_ids]
            / (1.05 - similarities[doc_id, neighbor_ids])
        ) ** 2
        assert [entry["doc_id"] for entry in row["evidence"]] == neighbor_ids.tolist()
        assert [entry["similarity"] for entry in row["evidence"]] == pytest.approx(
            similarities[doc_id, neighbor_ids], abs=1e-9
        )
        assert row["vote"] == pytest.approx(
            vote_weights @ (neighbor_ids % 4 == 0) / vote_weights.sum()
        )


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    docs_df = documents(
        spark,
        [(doc_id, generate_comment(doc_id, doc_id % 3 == 0)) for doc_id in range(90)],
    )
    results = []
    for flip_held_out in (False, True):
        toxic_col = (
            (F.col("doc_id") % 3 == 0) != (is_held_out() & F.lit(flip_held_out))
        ).cast("int")
        for table_name, df in {
            "documents": docs_df,
            "labels": docs_df.select("doc_id", toxic_col.alias("toxic")),
        }.items():
            df.write.parquet(f"{tmp_path}/{flip_held_out}/{table_name}.parquet")
        results.append(
            collect_sorted_tuples(
                jobs.score_toxicity(spark, f"{tmp_path}/{flip_held_out}"),
                "doc_id",
                "score",
            )
        )
    assert results[0] == results[1]


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_dir):
    predictions = collect_by_doc_id(jobs.score_toxicity(spark, sample_dir))
    assert (
        len(predictions)
        == query(sample_dir, "SELECT count(*) AS n FROM documents")[0]["n"]
    )
    assert all(
        row["held_out"] == (crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    assert all(
        row["predicted"] == (row["score"] >= 0.3) for row in predictions.values()
    )
    held_out_labels = [
        row
        for row in query(sample_dir, "SELECT * FROM labels")
        if predictions[row["doc_id"]]["held_out"]
    ]
    y_true, y_score = np.array(
        [(row["toxic"], predictions[row["doc_id"]]["score"]) for row in held_out_labels]
    ).T
    assert (y_score[y_true == 1] >= 0.3).mean() >= 0.9
    assert (y_score[y_true == 0] >= 0.3).mean() <= 0.03
    assert ((y_score - y_true) ** 2).mean() < 0.5 * y_true.var()


def test_edge_case_rows_get_scores_and_evidence_with_max_examples(spark):
    labeled_rows = [
        (doc_id, generate_comment(doc_id, doc_id % 4 == 0))
        for doc_id in range(100, 300)
    ]
    unlabeled_rows = [
        (300, generate_comment(300, True)),
        (301, generate_comment(301, False)),
        (302, generate_text(7, 3000) + " grubbins muckspout" * 30),
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(100, 300)] + [
        (100, 1),
        (5, None),
        (None, 1),
        (999, 1),
    ]
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    docs_df = with_clashing_columns(
        documents(spark, [*EDGE_CASE_ROWS, *labeled_rows, *unlabeled_rows])
    )
    rows = collect_dicts(compute_toxicity_scores(docs_df, labels_df, max_examples=150))
    predictions = {row["doc_id"]: row for row in rows}
    assert len(rows) == docs_df.count()
    assert {doc_id for doc_id, row in predictions.items() if row["score"] >= 0.3} == {
        *range(100, 301, 4),
        302,
    }
    assert 0 < predictions[1]["score"] == predictions[2]["score"] < 0.05
    assert set(predictions[300]["terms"]) >= set(random.Random(300).sample(INSULTS, 2))
    assert len(predictions[300]["evidence"]) == 15
    assert predictions[300]["evidence"][0]["doc_id"] % 4 == 0


def test_prefix_terms_generalize_to_unseen_inflections(spark):
    inflections = [
        f" blorg{suffix}"
        for suffix in "s ed ing er ers ish ly y ness dom ful like".split()
    ]
    labeled_rows = [
        (doc_id, generate_text(doc_id, 60) + "".join(inflections[3 * doc_id :][:3]))
        for doc_id in range(80)
    ]
    unlabeled_rows = [
        (80, generate_text(80, 60) + " blorgest blorgery blorgism"),
        (81, generate_text(81, 60)),
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id < 4)) for doc_id in range(80)], "doc_id long, toxic int"
    )
    predictions = collect_by_doc_id(
        compute_toxicity_scores(
            documents(spark, [*labeled_rows, *unlabeled_rows]), labels_df
        )
    )
    assert predictions[80]["terms"] == ["blorg*"]
    assert predictions[81]["score"] < 0.3 <= predictions[80]["score"]


@pytest.mark.parametrize(
    ("marks", "low", "high"),
    [([], 0, 0), ([(5, 0), (6, 0)], 0, 0.3), ([(5, 1)], 0.5, 1)],
)
def test_empty_or_single_class_labels_give_constant_score(spark, marks, low, high):
    labels_df = spark.createDataFrame(marks, "doc_id long, toxic int")
    (score,) = {
        row["score"]
        for row in collect_dicts(
            compute_toxicity_scores(documents(spark, EDGE_CASE_ROWS), labels_df)
        )
    }
    assert low <= score <= high


def test_empty_input(spark):
    labels_df = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    assert compute_toxicity_scores(documents(spark, []), labels_df).collect() == []
