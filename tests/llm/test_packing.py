"""Tests for document tokenization and sequence packing."""

import json
from collections import Counter, defaultdict
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ratebook.llm import jobs
from ratebook.llm.packing import (
    assemble_sequences,
    pack_chunks,
    shortest_pack_first,
    tokenize_into_chunks,
)
from ratebook.llm.tokenizing import BatchEncoder
from tests.llm.support import EDGE_CASE_ROWS, documents, with_clashing_columns
from tests.support.compare import query, collect_dicts

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'!-1éßĀ数😀\x00\x1c\x85\xa0 ᠎   　́",
    "the",
    "s",
    "ll",
    "<|endoftext|>",
]


@pytest.mark.parametrize("normalizer", [None, {"type": "Lowercase"}])
def test_batch_encoder_matches_tokenizers_library(tokenizer_file, normalizer):
    tokenizer_json = json.dumps(
        json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        | {"normalizer": normalizer}
    )
    rng = np.random.default_rng(0)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    texts = [
        "".join(
            EDGE_CASE_FRAGMENTS[i]
            for i in rng.integers(len(EDGE_CASE_FRAGMENTS), size=size)
        )
        for size in [*range(25)] * 200
    ]
    texts += [
        f"a{chr(code_point)} b {chr(code_point)}\n" for code_point in range(0x3100)
    ]
    encoder = BatchEncoder(tokenizer_json)
    assert bool(encoder.ranks) == (normalizer is None)
    token_ids, end_offsets = encoder.encode([text.encode() for text in texts])
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [
        text_token_ids.tolist()
        for text_token_ids in np.split(token_ids, end_offsets[:-1])
    ] == expected
    assert [len(array) for array in encoder.encode([b"", b""])] == [0, 2]


@pytest.mark.parametrize("space", [" ", "\n"])
def test_batch_encoder_handles_long_whitespace_runs(tokenizer_file, space):
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    text = f"a{space * 2_000_000}b c"
    token_ids, _ = BatchEncoder(tokenizer_json).encode([text.encode()])
    assert (
        token_ids.tolist()
        == Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
    )


@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
@settings(deadline=None, database=None)
def test_shortest_pack_first_matches_worst_fit_decreasing(histogram):
    pack_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if pack_lengths and min(pack_lengths) + length <= 24:
            pack_lengths[pack_lengths.index(min(pack_lengths))] += length
        else:
            pack_lengths.append(length)
    patterns = shortest_pack_first(histogram, 24)
    assert sorted(
        pattern.tokens for pattern in patterns for _ in range(pattern.sequences)
    ) == sorted(pack_lengths)
    assert (
        Counter(
            length
            for pattern in patterns
            for length in pattern.lengths * pattern.sequences
        )
        == histogram
    )
    assert len(patterns) <= 3 * len(histogram)


def test_job_packs_each_token_once_with_low_padding(spark, sample_dir, tokenizer_file):
    chunks = collect_dicts(jobs.pack_documents(spark, sample_dir))
    tokenizer = Tokenizer.from_file(tokenizer_file)
    token_ids_by_doc = {
        row["doc_id"]: np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 0], "<u4"
        )
        for row in query(sample_dir, "SELECT doc_id, text FROM documents")
    }
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        token_ids, start = token_ids_by_doc[chunk["doc_id"]], chunk["start"]
        assert (start, chunk["doc_tokens"]) == (
            doc_lengths[chunk["doc_id"]],
            len(token_ids),
        )
        assert chunk["ids_crc32"] == crc32(token_ids[start : start + chunk["length"]])
        doc_lengths[chunk["doc_id"]] += chunk["length"]
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert (sorted(sequence_lengths), max(sequence_lengths.values())) == (
        list(range(len(sequence_lengths))),
        1024,
    )
    assert sum(sequence_lengths.values()) > 0.99 * 1024 * len(sequence_lengths)


def test_edge_case_rows_round_trip_through_sequences(spark, tokenizer_file):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    tokenizer = Tokenizer.from_file(tokenizer_file)
    chunks_df = tokenize_into_chunks(docs_df, tokenizer_file, 100).selectExpr(
        "*", "0 AS rank", "0 AS piece", "7 AS offset"
    )
    actual, expected = Counter(), Counter()
    for sequence in collect_dicts(
        assemble_sequences(pack_chunks(chunks_df, 100), 100, pad_id=70_000)
    ):
        token_ids, num_tokens = (
            np.frombuffer(sequence["ids"], "<u4"),
            sequence["tokens"],
        )
        assert token_ids[num_tokens:].tolist() == (
            [] if num_tokens.bit_count() == 1 else [70_000] * (100 - num_tokens)
        )
        actual.update(
            zip(
                sequence["doc_ids"],
                map(tuple, np.split(token_ids[:num_tokens], sequence["offsets"][1:])),
                strict=True,
            )
        )
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        token_ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)
        expected.update(
            (doc_id, token_ids[start : start + 100])
            for start in range(0, len(token_ids), 100)
        )
    assert actual == expected


def test_rejects_chunk_longer_than_sequence_length():
    with pytest.raises(ValueError):
        shortest_pack_first({25: 1}, 24)


def test_empty_input(spark, tokenizer_file):
    assert (
        pack_chunks(
            tokenize_into_chunks(documents(spark, []), tokenizer_file)
        ).collect()
        == []
    )
