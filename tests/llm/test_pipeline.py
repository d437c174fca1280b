"""End-to-end tests for the five-stage corpus pipeline."""

from pathlib import Path

import corpus_pipeline
from ratebook.llm.corpus import is_held_out
from ratebook.llm.language import predict_languages, train_language_model
from ratebook.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import collect_sorted_tuples


def test_each_stage_processes_previous_stage_output(spark, tmp_path, tokenizer_file):
    clean_rows = [
        (doc_id, generate_text(doc_id, 90, lang), lang, "web")
        for doc_id, lang in enumerate(["aa", "bb"] * 30, 100)
    ]
    exact_duplicate = (200, *clean_rows[0][1:])
    near_duplicate = (201, generate_text(7, 60_000) + " and more", "aa", "web")
    input_df = with_clashing_columns(
        documents(
            spark, [*EDGE_CASE_ROWS, *clean_rows, exact_duplicate, near_duplicate]
        )
    )
    docs_df, ids_by_stage = input_df, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        ids_by_stage[name] = {
            doc_id for (doc_id,) in collect_sorted_tuples(docs_df, "doc_id")
        }
    scores_df = predict_languages(
        input_df, train_language_model(input_df.filter(~is_held_out()))
    )
    confident_ids = {
        doc_id
        for (doc_id,) in collect_sorted_tuples(
            scores_df.filter("doc_id IN (8, 9) AND score >= 0.5"), "doc_id"
        )
    }
    assert ids_by_stage["language_id"] == {
        None,
        5,
        6,
        7,
        *confident_ids,
        *range(100, 160),
        200,
        201,
    }
    assert ids_by_stage["language_id"] - ids_by_stage["exact_dedup"] == {100}
    assert ids_by_stage["exact_dedup"] - ids_by_stage["near_dedup"] == {201}
    assert (
        ids_by_stage["near_dedup"]
        > ids_by_stage["mixing"]
        == ids_by_stage["packing"]
        != set()
    )


def test_intermediate_output_is_deleted_after_next_stage_is_written(
    spark, tmp_path, monkeypatch
):
    documents(spark, [(1, "a")]).write.parquet(str(tmp_path / "documents.parquet"))
    input_files, exists_history = [], []

    def passthrough_stage(spark, docs, sf_dir):
        input_files.append(Path(docs.inputFiles()[0].removeprefix("file:")))
        exists_history.append([file.exists() for file in input_files])
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("same", passthrough_stage)] * 4)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 1
    assert (exists_history[-1], [file.exists() for file in input_files]) == (
        [True, False, False, True],
        [True, False, False, False],
    )


def test_empty_input(spark, tmp_path, tokenizer_file):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.collect() == []
    assert {"doc_id", "ids", "sequence_id", "offset"} <= set(packed_df.columns)
