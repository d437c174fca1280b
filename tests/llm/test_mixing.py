"""Tests for sampling a corpus to target source, language and topic proportions."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratebook.llm import jobs
from ratebook.llm.corpus import deterministic_uniform
from ratebook.llm.mixing import (
    CELLS_PER_TASK_SETTING,
    DIMENSIONS,
    MixtureConfig,
    fit_cell_probabilities,
    sample_mixture,
    compute_sampling_decisions,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import (
    get_executed_plan,
    collect_dicts,
    settings,
    collect_sorted_tuples,
)


def probabilities(spark, cells: list[tuple], config: MixtureConfig) -> list[float]:
    profiles_df = spark.createDataFrame(
        pa.table(list(map(list, zip(*cells, strict=True))), [*DIMENSIONS, "tokens"])
    )
    return [
        row[-1]
        for row in collect_sorted_tuples(
            fit_cell_probabilities(profiles_df, config), *DIMENSIONS, "probability"
        )
    ]


@pytest.mark.parametrize("cells_per_task", ["1000", "1"])
def test_probabilities_match_reference_iterative_proportional_fitting(
    spark, cells_per_task
):
    tokens = np.random.default_rng(0).integers(500, 2000, (3, 2, 2))
    target_weights = [
        np.array([1, 1, 2]) / 4,
        np.array([3, 1]) / 4,
        np.sqrt(tokens.sum(axis=(0, 1))),
    ]
    fitted = tokens.astype(float)
    for axis in [0, 1, 2] * 100:
        other_axes = tuple({0, 1, 2} - {axis})
        target = 0.1 * tokens.sum() * target_weights[axis] / target_weights[axis].sum()
        fitted *= np.expand_dims(target / fitted.sum(axis=other_axes), other_axes)
    cells = [
        (*cell_key, count)
        for cell_key, count in zip(
            product("abc", "xy", "pq"), tokens.ravel().tolist(), strict=True
        )
    ]
    config = MixtureConfig(
        {"source": {"a": 1, "b": 1, "c": 2}, "lang": {"x": 3, "y": 1.0}}, budget=0.1
    )
    with settings(spark, {CELLS_PER_TASK_SETTING: cells_per_task}):
        assert probabilities(spark, cells, config) == pytest.approx(
            (fitted / tokens).ravel(), rel=1e-3
        )


def test_fully_samples_small_source_and_excludes_unlisted_source(spark):
    cells = [
        (None, "x", "p", 1000),
        ("big", "x", "p", 2000),
        ("small", "x", "p", 100),
        ("unlisted", "x", "p", 900),
    ]
    config = MixtureConfig(
        {"source": {None: 1, "big": 2, "small": 5, "absent": 1}}, budget=0.25
    )
    assert probabilities(spark, cells, config) == pytest.approx([0.3, 0.3, 1], rel=1e-3)


def test_source_weights_take_precedence_when_targets_conflict(spark, caplog):
    config = MixtureConfig(
        {"source": {"a": 1, "b": 3}, "lang": {"x": 3, "y": 1}}, budget=0.2
    )
    assert probabilities(
        spark, [("a", "x", "p", 100), ("b", "y", "p", 100)], config
    ) == pytest.approx([0.1, 0.3])
    assert "cannot all be met" in caplog.text


def test_job_meets_budget_and_upweights_small_languages_without_python_udfs(
    spark, sample_dir
):
    decisions_df = jobs.mix_sources(spark, sample_dir)
    available_tokens = Counter()
    expected_tokens = Counter()
    sampled_tokens = Counter()
    for row in collect_dicts(decisions_df):
        available_tokens[row["lang"]] += row["tokens"]
        expected_tokens[row["lang"]] += row["tokens"] * row["probability"]
        sampled_tokens[row["lang"]] += row["tokens"] * row["sampled"]
    assert expected_tokens.total() == pytest.approx(
        0.5 * available_tokens.total(), rel=1e-3
    )
    assert sampled_tokens.total() == pytest.approx(expected_tokens.total(), rel=0.1)
    (top_lang, _), (second_lang, _) = available_tokens.most_common(2)
    assert expected_tokens[top_lang] / expected_tokens[second_lang] == pytest.approx(
        (available_tokens[top_lang] / available_tokens[second_lang]) ** 0.5, rel=0.01
    )
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(decisions_df))
    for dimension in DIMENSIONS:
        marginals_df = decisions_df.groupBy(dimension).agg(
            F.sum("tokens"), F.expr("sum(tokens * probability)")
        )
        scale_factors = [
            expected / tokens**0.5
            for _, tokens, expected in marginals_df.collect()
            if expected < 0.999 * tokens
        ]
        assert len(scale_factors) > 1 and scale_factors == pytest.approx(
            [scale_factors[0]] * len(scale_factors), rel=0.01
        )


def test_topics_cluster_by_subject_not_language(spark):
    def make_text(doc_id: int) -> str:
        topic_terms = random.Random(doc_id).sample(
            [f"{'xy'[doc_id % 2]}{i}" for i in range(30)], 15
        )
        return " ".join(
            [
                generate_text(doc_id, 30, get_language(doc_id)),
                *SYLLABLES[get_language(doc_id)] * 2,
                *topic_terms,
            ]
        )

    def get_language(doc_id: int) -> str:
        return "aa" if doc_id % 3 else "cc"

    docs_df = documents(
        spark,
        [
            (doc_id, make_text(doc_id), get_language(doc_id), "web")
            for doc_id in range(240)
        ],
    )
    topics = [
        topic
        for _, topic in collect_sorted_tuples(
            compute_sampling_decisions(docs_df, MixtureConfig(topics=2)),
            "doc_id",
            "topic",
        )
    ]
    assert topics[0] != topics[1] and topics == topics[:2] * 120


def test_rare_subject_gets_its_own_topic(spark):
    """The three rare documents have the highest `deterministic_uniform` values, so sampling by ID would select them last."""
    ids_df = spark.range(6000).toDF("doc_id")
    rare_ids = sorted(
        row.doc_id
        for row in ids_df.orderBy(deterministic_uniform("doc_id").desc()).take(3)
    )
    text_col = F.when(
        F.col("doc_id").isin(rare_ids), "court judge verdict appeal"
    ).otherwise("goal league match coach")
    docs_df = ids_df.withColumns(
        {"text": text_col, "lang": F.lit("aa"), "source": F.lit("web")}
    )
    topics = dict(
        collect_sorted_tuples(
            compute_sampling_decisions(docs_df, MixtureConfig(topics=2)),
            "doc_id",
            "topic",
        )
    )
    assert (
        sorted(
            doc_id for doc_id, topic in topics.items() if topic == topics[rare_ids[0]]
        )
        == rare_ids
    )


def test_topics_are_independent_of_partitioning(spark):
    docs_df = documents(
        spark,
        [
            (doc_id, generate_text(doc_id, 30, "aa"), "aa", "web")
            for doc_id in range(100)
        ],
    )
    single_partition_topics, multi_partition_topics = (
        collect_sorted_tuples(
            compute_sampling_decisions(docs_df.repartition(num_partitions)),
            "doc_id",
            "topic",
        )
        for num_partitions in (1, 5)
    )
    assert single_partition_topics == multi_partition_topics


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (10, "The COURT, a judge; one goal of the league", "aa", "web"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    decisions = collect_sorted_tuples(
        compute_sampling_decisions(docs_df),
        "doc_id",
        "topic",
        "tokens",
        "probability",
        "sampled",
    )
    assert len(decisions) == len(rows)
    assert (1, None, 0, 0.0, False) in decisions
    assert (decisions[-1][0], decisions[-1][1].isdigit(), decisions[-1][2]) == (
        10,
        True,
        9,
    )
    assert all(0 <= probability <= 1 for *_, probability, _ in decisions)
    sample_df = sample_mixture(docs_df)
    assert sample_df.columns == docs_df.columns
    assert collect_sorted_tuples(sample_df, "doc_id") == [
        row[:1] for row in decisions if row[-1]
    ]


def test_uses_configured_topic_column(spark):
    docs_df = documents(
        spark, [(1, "a b", "x", "web"), (2, "c d", "x", "web")]
    ).selectExpr("*", "doc_id AS subject")
    config = MixtureConfig({"topic": {"2": 1}}, budget=1, topic_column="subject")
    assert collect_sorted_tuples(sample_mixture(docs_df, config), "doc_id") == [(2,)]


def test_handles_empty_input(spark):
    assert compute_sampling_decisions(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "arguments", [{"weights": {"colour": {}}}, {"budget": 0}, {"temperature": 0}]
)
def test_rejects_invalid_config(arguments):
    with pytest.raises(ValueError):
        MixtureConfig(**arguments)
