"""Tests for passage-level deduplication."""

import random
import re
import unicodedata
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from ratebook.llm import jobs
from ratebook.llm.passages import split_text_units, deduplicate_passages
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import query, settings, collect_sorted_tuples


def reference_phrase_bounds(text: str, words: tuple[str, ...]) -> list[int]:
    """Return phrase boundaries as word offsets.

    A phrase ends at every line end and at the top-ranked word of each 15-word sliding window.
    Line ends rank first, then sentence ends, then the lowest hash.
    """
    line_end_flags = [
        "\n" in separator for separator in re.findall(r"\S+(\s+)", f"{text}\n")
    ]
    sort_keys = [
        (not is_line_end, word[-1] not in ".!?…。", xxh32_intdigest(word.encode()), end)
        for end, (word, is_line_end) in enumerate(
            zip(words, line_end_flags, strict=True), 1
        )
    ]
    window_bounds = {
        min(sort_keys[start : start + 15])[-1] for start in range(len(words) - 14)
    }
    return sorted(
        {
            0,
            *window_bounds,
            *(end for end, is_line_end in enumerate(line_end_flags, 1) if is_line_end),
        }
    )


def reference_spans(texts: list[str], min_words: int) -> list[list[dict]]:
    seen, spans = set(), []
    for text in texts:
        words = tuple(unicodedata.normalize("NFC", text).lower().split())
        segments = [
            (" ".join(words[start:end]), start, end)
            for start, end in pairwise(reference_phrase_bounds(text, words))
        ]
        segments += [
            (words[end - min_words : end], end - min_words, end)
            for end in range(min_words, len(words) + 1)
        ]
        duplicate_positions = set()
        for segment, start, end in segments:
            if segment in seen:
                duplicate_positions.update(range(start, end))
            seen.add(segment)
        char_offsets = [
            *(match.start() for match in re.finditer(r"\S+", text)),
            len(text),
        ]
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(words)), key=duplicate_positions.__contains__
            )
            if is_duplicate
        ]
        spans.append(
            [
                {"start": char_offsets[run[0]], "end": char_offsets[run[-1] + 1]}
                for run in runs
                if len(run) >= min_words
            ]
        )
    return spans


def test_job_matches_sequential_reference_and_spans_restore_text(spark, sample_dir):
    rows = query(sample_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "90"}):
        actual = collect_by_doc_id(jobs.remove_repeated_passages(spark, sample_dir))
    expected = reference_spans([row["text"] for row in rows], 20)
    assert any(expected)
    assert [actual[row["doc_id"]]["removed_spans"] for row in rows] == expected
    for row in rows:
        restored = actual[row["doc_id"]]["text"]
        for span in actual[row["doc_id"]]["removed_spans"]:
            restored = (
                restored[: span["start"]]
                + row["text"][span["start"] : span["end"]]
                + restored[span["start"] :]
            )
        assert restored == row["text"]


@pytest.mark.parametrize("full_stops", [True, False])
def test_detects_duplicate_passages_over_fifty_words_within_a_line(spark, full_stops):
    rng = random.Random(0)

    def surround_with_random_text(passage_seed: int) -> str:
        prefix, suffix = (
            generate_text(rng.getrandbits(30), rng.randint(0, 40), "aa", full_stops)
            for _ in range(2)
        )
        return f"{prefix} {generate_text(passage_seed, 51, 'aa', full_stops)} {suffix}"

    docs_df = documents(
        spark,
        [(doc_id, surround_with_random_text(doc_id % 150)) for doc_id in range(300)],
    )
    actual = collect_by_doc_id(deduplicate_passages(docs_df))
    assert all(actual[doc_id]["removed_words"] == 0 for doc_id in range(150))
    assert all(actual[doc_id]["removed_words"] >= 21 for doc_id in range(150, 300))


@pytest.mark.parametrize("batch_rows", ["1", "100"])
def test_detects_repeated_word_runs_of_different_lengths(spark, batch_rows):
    lengths = [55, 70, 296]
    rows = [
        (
            length,
            f"{generate_text(length, 30)} {'buy ' * length}{generate_text(length + 1, 30)}",
        )
        for length in lengths
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        actual = collect_by_doc_id(deduplicate_passages(documents(spark, rows)))
    assert all(actual[length]["removed_words"] >= length - 30 for length in lengths[1:])
    assert [actual[length]["removed_spans"] for length in lengths] == reference_spans(
        [text for _, text in rows], 20
    )
    assert all(
        len(unit.split()) <= 15
        for _, text in rows
        for unit in split_text_units(text, "phrase")[0]
    )


@pytest.mark.parametrize("batch_rows", ["1", "100"])
def test_removes_entire_duplicate_passage_of_at_least_twenty_words(spark, batch_rows):
    rows, expected = [], []
    for doc_id, length in enumerate([19, 20, 21, 29, 35, 49, 55, 120] * 3):
        prefix, suffix = (
            " ".join(f"{side}{doc_id}x{i}" for i in range(5 + doc_id)) for side in "ab"
        )
        rows.append((doc_id, f"{prefix} {generate_text(length, length)} {suffix}"))
        expected.append(
            (doc_id, f"{prefix} {suffix}") if doc_id >= 8 and length >= 20 else rows[-1]
        )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        assert (
            collect_sorted_tuples(
                deduplicate_passages(documents(spark, rows)), "doc_id", "text"
            )
            == expected
        )


def test_line_dedup_normalizes_text_and_keeps_lowest_rank(spark):
    rows = [
        (1, "😀 own\nCafé  AU lait\nend", "b"),
        (2, "café au lait\r\nsame\nsame", "a"),
    ]
    deduped_df = deduplicate_passages(
        documents(spark, rows), "line", 1, F.ascii("lang")
    )
    assert collect_sorted_tuples(deduped_df, "doc_id", "text", "removed_spans") == [
        (1, "😀 own\nend", [{"start": 6, "end": 20}]),
        (2, "café au lait\r\nsame\n", [{"start": 20, "end": 24}]),
    ]


def test_paragraphs_end_at_blank_lines(spark):
    docs_df = documents(spark, [(1, "a\nb\n\nc"), (2, "a\nb\n \nc\nd")])
    assert collect_sorted_tuples(
        deduplicate_passages(docs_df, "paragraph", 1), "text"
    ) == [("a\nb\n\nc",), ("c\nd",)]


@pytest.mark.parametrize("batch_rows", ["1", "100"])
def test_edge_case_rows(spark, batch_rows):
    expected = [
        (doc_id, "" if (doc_id, text) == (None, generate_text(5, 80)) else text)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        deduped_df = deduplicate_passages(
            with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
        )
        assert collect_sorted_tuples(
            deduped_df, "doc_id", "text"
        ) == collect_sorted_tuples(documents(spark, expected), "doc_id", "text")


def test_empty_input(spark):
    assert deduplicate_passages(documents(spark, [])).collect() == []


@pytest.mark.parametrize("min_words", [1, 4, 20])
def test_matches_reference_with_small_vocabulary_and_unusual_whitespace(
    spark, min_words
):
    rng = random.Random(min_words)
    words = ["a", "B", "é.", "é.", "İ", "😀", "ΟΣ", "end。"]
    separators = [" "] * 9 + ["\n", "　", "\x1c", " \r\n\n"]
    texts = [
        "".join(
            rng.choice(separators) + rng.choice(words) for _ in range(rng.randrange(90))
        )
        for _ in range(30)
    ]
    texts += [
        "".join(text[rng.randrange(30) :] for text in rng.sample(texts, 3))
        for _ in range(30)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = collect_by_doc_id(
            deduplicate_passages(
                documents(spark, list(enumerate(texts))), min_words=min_words
            )
        )
    assert [actual[doc_id]["removed_spans"] for doc_id in range(60)] == reference_spans(
        texts, min_words
    )


def test_joins_reuse_text_exchange_when_broadcast_is_disabled(spark, sample_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = jobs.remove_repeated_passages(spark, sample_dir)
        deduped_df.collect()
    assert re.search(
        r"ReusedExchange \[key#\d+, text#",
        deduped_df._jdf.queryExecution().executedPlan().toString(),
    )
