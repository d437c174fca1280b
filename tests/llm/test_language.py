"""Tests for language identification with a byte-level CNN."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratebook.llm import jobs
from ratebook.llm.byte_cnn import FILTER_WIDTHS, ByteCnn
from ratebook.llm.corpus import is_held_out
from ratebook.llm.language import (
    filter_known_languages,
    predict_languages,
    train_language_model,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    collect_by_doc_id,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import query, collect_sorted_tuples


@pytest.fixture(scope="module")
def model(spark):
    languages = ["aa"] * 200 + ["bb"] * 20 + ["cc"] * 20
    rows = [
        (doc_id, generate_text(100 + doc_id, 50, lang), lang)
        for doc_id, lang in enumerate(languages)
    ]
    return train_language_model(
        with_clashing_columns(documents(spark, [*rows, *EDGE_CASE_ROWS])),
        max_examples=90,
        steps=200,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteCnn(3, 2, seed=0)
    network.weights = {
        name: values.astype(float) for name, values in network.weights.items()
    }
    windows = rng.integers(0, 256, (5, 20), np.uint8)
    labels = rng.integers(0, 3, 5)

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[range(5), labels]).mean()

    for name, gradient in network.gradients(windows, labels).items():
        max_gradient_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        initial_loss = compute_loss()
        network.weights[name][max_gradient_index] += 1e-7
        assert (compute_loss() - initial_loss) / 1e-7 == pytest.approx(
            gradient[max_gradient_index], rel=1e-3
        )


def test_network_matches_reference_forward_pass():
    network = ByteCnn(3, 2, seed=1)
    windows = np.random.default_rng(1).integers(0, 256, (70, 12), np.uint8)
    weights, expected = network.weights, []
    for window in windows:
        features = [
            max(
                weights["embeddings"][window[start : start + width]].ravel()
                @ kernel[: width * len(kernel) // 4]
                for start in range(len(window) - 3)
            )
            for kernel, width in zip(
                weights["filters"].T, np.repeat(FILTER_WIDTHS, 2), strict=True
            )
        ]
        exp_logits = np.exp(
            np.maximum(features + weights["filter_bias"], 0) @ weights["output"]
            + weights["output_bias"]
        )
        expected.append(exp_logits / exp_logits.sum())
    assert network.probabilities(windows) == pytest.approx(np.array(expected), abs=1e-5)


def test_learns_language_from_few_heavily_duplicated_texts(spark):
    rows = [(doc_id, generate_text(doc_id, 40), "aa") for doc_id in range(300)]
    rows += [
        (doc_id, generate_text(doc_id % 5, 40, "bb"), "bb")
        for doc_id in range(300, 6000)
    ]
    model = train_language_model(documents(spark, rows), max_examples=40, steps=100)
    assert [
        language for language, _ in model.predict([generate_text(9, 40, "bb").encode()])
    ] == ["bb"]


def test_held_out_labels_do_not_affect_predictions(spark, tmp_path):
    docs_df = documents(
        spark,
        [
            (doc_id, generate_text(doc_id, 30, lang), lang)
            for doc_id, lang in enumerate(["aa", "bb"] * 20)
        ],
    )
    relabelled_df = docs_df.withColumn(
        "lang", F.when(is_held_out(), "zz").otherwise(F.col("lang"))
    )
    results = []
    for name, df in {"given": docs_df, "relabelled": relabelled_df}.items():
        df.write.parquet(str(tmp_path / name / "documents.parquet"))
        results.append(
            collect_sorted_tuples(jobs.identify_languages(spark, str(tmp_path / name)))
        )
    assert results[0] == results[1]


def test_job_meets_accuracy_target_on_held_out_documents(spark, sample_dir):
    predictions = collect_by_doc_id(jobs.identify_languages(spark, sample_dir))
    rows = query(sample_dir, "SELECT doc_id, lang FROM documents")
    held_out_rows = [row for row in rows if predictions[row["doc_id"]]["held_out"]]
    is_correct = [
        predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out_rows
    ]
    assert len(predictions) == len(rows)
    assert np.mean(is_correct) >= 0.98


def test_prediction_uses_full_text_and_is_independent_of_batch(model):
    mixed_text = (
        generate_text(1, 300, "aa") + " " + generate_text(2, 600, "bb")
    ).encode()
    ((language, score),) = model.predict([mixed_text])
    assert (language, score) == ("bb", pytest.approx(0.72, abs=0.05))
    assert list(model.predict([b"", b"x" * 128, mixed_text, b"y"]))[2] == (
        "bb",
        pytest.approx(score, abs=2e-4),
    )


def test_handles_edge_case_rows(spark, model):
    predictions = collect_sorted_tuples(
        predict_languages(
            with_clashing_columns(documents(spark, EDGE_CASE_ROWS)), model
        )
    )
    assert len(predictions) == len(EDGE_CASE_ROWS)
    assert [row for row in predictions if row[1] == "und"] == [
        (doc_id, "und", 0.0) for doc_id in (1, 2, 3, 4)
    ]
    assert {row[:2] for row in predictions} >= {
        (None, "aa"),
        (None, "cc"),
        (5, "aa"),
        (6, "bb"),
        (7, "aa"),
    }
    assert all(0 <= score <= 1 for *_, score in predictions)


def test_filters_out_texts_without_dominant_language(spark, model):
    multilingual_text = " ".join(
        generate_text(1, 2000, lang).encode()[:6000].decode(errors="ignore")
        for lang in SYLLABLES
    )
    docs_df = with_clashing_columns(
        documents(
            spark,
            [
                (1, None),
                (2, "1 2 3"),
                (3, multilingual_text),
                (4, generate_text(4, 40, "cc")),
            ],
        )
    )
    filtered_df = filter_known_languages(docs_df, model)
    assert (filtered_df.columns, collect_sorted_tuples(filtered_df, "doc_id")) == (
        docs_df.columns,
        [(4,)],
    )


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, ("und", 0.0)), ("aa", ("aa", 1.0))]
)
def test_handles_single_language_or_unlabelled_corpus(spark, lang, expected):
    docs_df = documents(spark, [(1, generate_text(1, 10), lang)])
    model = train_language_model(docs_df)
    assert collect_sorted_tuples(
        predict_languages(docs_df, model), "lang_pred", "score"
    ) == [expected]
    assert filter_known_languages(docs_df, model).count() == 1


def test_handles_empty_input(spark, model):
    docs_df = documents(spark, [])
    assert predict_languages(docs_df, model).collect() == []
    assert predict_languages(docs_df, train_language_model(docs_df)).collect() == []
