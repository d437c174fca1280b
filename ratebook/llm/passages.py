"""Passage-level deduplication: hash units of text and keep only the first occurrence of each."""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.llm.batches import Batches, concat_aranges, map_batches, find_run_starts
from ratebook.llm.corpus import document_key, text_bytes
from ratebook.llm.pieces import NormalizedWords, Segments, TextUnit, word_offsets
from ratebook.operators.keyed import lookup_join
from ratebook.sources.scratch import materialize

_OWNER_COLUMNS = ["rank", "doc_id", "hash"]
# Columns that repeat across adjacent rows are grouped together, as are the hashes, to improve shuffle compression.
_SEGMENT_SCHEMA = (
    "seen boolean, varies boolean, rank double, doc_id long, hash long, words int, first_word int, "
    "context long, digest long, part long"
)
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

# Splits the words of a record batch into segments.
_Segmenter = Callable[[NormalizedWords, pa.RecordBatch], Iterator[Segments]]


def deduplicate_passages(
    docs: DataFrame,
    unit: TextUnit = "phrase",
    min_words: int = 20,
    rank: Column | None = None,
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, `removed_spans`, `removed_words` and `removed_chars` for each row.

    Texts are split into units, which are compared by a 128-bit digest after normalising case, whitespace and
    Unicode composition. The first occurrence of a unit is kept, ordered by `rank` (numeric, optional), then id,
    then position in the text. Later occurrences are removed if they are part of a contiguous run of at least
    `min_words` repeated words, which preserves common phrases; `min_words=1` removes every duplicate. A span's
    `start` and `end` are zero-based character offsets into the original text and include trailing whitespace.

    A `unit` is a paragraph (ended by a blank line), a line, or a phrase (a line, split further if over 15 words).
    Phrase boundaries depend only on nearby words and prefer sentence ends. Since a passage may not align with these
    boundaries, phrase mode also treats every sliding window of `min_words` words as a unit. A repeated passage of at
    least that length is therefore removed in full, even if it is pasted into the middle of a line. A long run of a
    single word duplicates itself, so it is also removed from the first text that contains it.

    Null and blank texts are returned unchanged. Rows with the same id and text count as one document and get the
    same result. Null ranks and ids sort last. Texts are never truncated, and other columns are ignored.
    Empty input produces empty output.
    """
    rank = (F.lit(0) if rank is None else rank).cast("double").alias("rank")
    size = max(min_words, 1)
    flagged = _flag_repeated_segments(
        docs.select(document_key(), "text", rank),
        partial(_segment_units_and_anchored_spans, unit, size),
    )
    segments = materialize(flagged.filter("repeated OR varies"))
    texts = docs.select(document_key(), "text")
    if unit == "phrase":
        # Both joins against the texts are in the same plan, so they reuse a single shuffle.
        unresolved = lookup_join(
            texts,
            _merge_into_runs(segments.filter("NOT repeated"), size),
            ["key"],
            "inner",
        )
        segments = segments.unionByName(
            _flag_repeated_segments(
                unresolved, partial(_segment_sliding_windows, size), "runs"
            )
        )
    with_spans = lookup_join(
        texts, _merge_into_runs(segments.filter("repeated"), min_words), ["key"]
    ).withColumn("spans", _runs_to_char_spans())
    return with_spans.select(
        "key.doc_id",
        F.when(F.col("runs").isNull(), F.col("text"))
        .otherwise(_remove_spans())
        .alias("text"),
        F.col("spans").alias("removed_spans"),
        _total_length("runs").alias("removed_words"),
        _total_length("spans").alias("removed_chars"),
    )


def split_text_units(text: str, unit: TextUnit) -> tuple[list[bytes], np.ndarray]:
    """Return a text's normalised units and a (start char, end char, start word, exclusive end word) row for each."""
    words = NormalizedWords([text])
    offsets = word_offsets(text)
    starts, ends, *_ = words.units(unit)
    return list(words.joined(starts, ends)), np.column_stack(
        [offsets[starts], offsets[ends], starts, ends]
    )


def _segment_units_and_anchored_spans(
    unit: TextUnit, size: int, words: NormalizedWords, _: pa.RecordBatch
) -> Iterator[Segments]:
    """Yield the units and, in phrase mode, the anchored spans that cover all sliding windows of `size` words.

    Identical windows share an anchor. If all spans with the same anchor are identical, they are resolved as a whole,
    at well under one row per word. Individual windows are hashed only where the spans differ, such as at the edges
    of a copied passage.
    """
    yield words.units(unit)
    if unit == "phrase":
        yield words.stretches(size)


def _segment_sliding_windows(
    size: int, words: NormalizedWords, rows: pa.RecordBatch
) -> Iterator[Segments]:
    """Yield every sliding window of `size` words within each row's `runs`."""
    starts, ends = (bound.to_numpy() for bound in rows["runs"].flatten().flatten())
    counts = ends - starts - size + 1
    text_starts = words.bounds[pc.list_parent_indices(rows["runs"]).to_numpy()]
    window_starts = np.repeat(text_starts + starts, counts) + concat_aranges(counts)
    yield words.pieces(window_starts, window_starts + size)


def _flag_repeated_segments(
    texts: DataFrame, cut: _Segmenter, *extra_columns: str
) -> DataFrame:
    """Segment the texts with `cut` and return each segment's `key`, `rank`, `first_word`, `end_word` and flags.

    `repeated` is true if an earlier occurrence was found, and `varies` if the digest has more than one context.
    Only segments flagged `varies` can have an earlier occurrence that went undetected.
    """
    inputs = texts.select("rank", "key.*", text_bytes(), *extra_columns)
    segments = map_batches(inputs, partial(_hash_segments, cut), _SEGMENT_SCHEMA)
    digest_window = (
        Window.partitionBy("digest", "part")
        .orderBy(
            F.asc_nulls_last("rank"), F.asc_nulls_last("doc_id"), "hash", "first_word"
        )
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    differs_from_first = [
        ~F.col(name).eqNullSafe(F.first(name).over(digest_window))
        for name in ("doc_id", "hash", "first_word")
    ]
    is_duplicate = reduce(or_, differs_from_first) & (
        F.col("context") == F.first("context").over(digest_window)
    )
    contexts_differ = F.min("context").over(digest_window) != F.max("context").over(
        digest_window
    )
    flags = {
        "repeated": F.col("seen") | is_duplicate,
        "varies": F.max("varies").over(digest_window) | contexts_differ,
    }
    # If selected together with the flags, the derived columns would be computed before the window and be shuffled.
    return segments.withColumns(flags).selectExpr(
        "struct(doc_id, hash) AS key",
        "rank",
        "first_word",
        "first_word + words AS end_word",
        *flags
    )


def _hash_segments(cut: _Segmenter, batches: Batches) -> Batches:
    """Yield the segment rows of each batch, after sorting its documents by rank and key and deduplicating them."""
    for batch in batches:
        keys = list(
            zip(batch["doc_id"].to_pylist(), batch["hash"].to_pylist(), strict=True)
        )
        first_row_by_key = {}
        for row in pc.sort_indices(
            batch, [(name, "ascending") for name in _OWNER_COLUMNS]
        ).to_pylist():
            first_row_by_key.setdefault(keys[row], row)
        rows = batch.take(list(first_row_by_key.values()))
        words = NormalizedWords(
            text.as_py().decode(errors="replace") for text in rows["text"]
        )
        for segments in cut(words, rows):
            if len(segments.firsts):
                yield _build_segment_rows(
                    segments, words.bounds, rows.select(_OWNER_COLUMNS)
                )


def _build_segment_rows(
    segments: Segments, bounds: np.ndarray, docs: pa.RecordBatch
) -> pa.RecordBatch:
    """Build one row per segment, marked `seen` if it occurs earlier in the batch. Adjacent seen segments are merged.

    Rows are compared within each (`digest`, `part`) group. To avoid skew, all but the batch's first row for a digest
    are salted with their document hash as `part`, so even the most frequent digest collects only one row per batch.
    """
    starts, ends, hashes, anchored = segments
    positions = np.arange(len(starts))
    first_match = _first_occurrence_indices(hashes)
    group_first = _first_occurrence_indices(hashes[:, :1]) if anchored else first_match
    seen = first_match < positions
    varies = np.bincount(group_first[~seen])[group_first] > 1
    doc_idx = np.repeat(np.arange(len(docs)), np.diff(np.searchsorted(starts, bounds)))
    adjacent = (doc_idx == np.roll(doc_idx, 1)) & (starts <= np.roll(ends, 1))
    row_idx = np.flatnonzero(~(seen & np.roll(seen, 1) & adjacent))
    docs, (digest, second_hash), zeros = (
        docs.take(doc_idx[row_idx]),
        hashes[row_idx].T,
        np.zeros(len(row_idx), np.int64),
    )
    context, part = (second_hash, zeros) if anchored else (zeros, second_hash)
    return pa.record_batch(
        {
            "seen": seen[row_idx],
            "varies": varies[row_idx],
            **{name: docs[name] for name in _OWNER_COLUMNS},
            "words": (np.maximum.reduceat(ends, row_idx) - starts[row_idx]).astype(
                np.int32
            ),
            "first_word": (starts - bounds[doc_idx])[row_idx].astype(np.int32),
            "context": context,
            "digest": digest,
            "part": np.where(
                group_first[row_idx] == row_idx, part, docs["hash"].to_numpy()
            ),
        }
    )


def _first_occurrence_indices(rows: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each row of a matrix."""
    values = pa.Array.from_buffers(
        pa.binary(rows[0].nbytes), len(rows), [None, pa.py_buffer(rows.tobytes())]
    )
    codes = values.dictionary_encode().indices.to_numpy()
    return find_run_starts(np.maximum.accumulate(codes))[codes]


def _merge_into_runs(segments: DataFrame, min_words: int) -> DataFrame:
    """Merge overlapping or adjacent segments into `runs` of at least `min_words` words per `key`, with its `rank`."""
    doc_window = Window.partitionBy("key").orderBy("first_word")
    prev_max_end = F.max("end_word").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        segments.withColumn("opens", F.col("first_word") > prev_max_end)
        .withColumn("run", F.count_if("opens").over(doc_window))
        .groupBy("key", "run")
        .agg(
            F.min("rank").alias("rank"),
            F.min("first_word").alias("start"),
            F.max("end_word").alias("end"),
        )
        .filter(F.col("end") - F.col("start") >= min_words)
        .groupBy("key")
        .agg(
            F.min("rank").alias("rank"),
            F.expr("sort_array(collect_list(struct(start, end))) AS runs"),
        )
    )


def _runs_to_char_spans() -> Column:
    """Convert `runs` from word ranges to character spans. Texts without runs are not sent to the Python worker."""

    def to_char_spans(text: bytes, runs: list[dict[str, int]]) -> list[tuple[int, int]]:
        offsets = word_offsets(text.decode(errors="replace"))
        return [(offsets[run["start"]], offsets[run["end"]]) for run in runs]

    @F.arrow_udf("array<struct<start: int, end: int>>")
    def char_spans_udf(texts: pa.Array, runs: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), runs.to_pylist(), strict=True)
        return pa.array(
            [
                to_char_spans(text, text_runs) if text_runs else []
                for text, text_runs in rows
            ],
            _SPANS_TYPE,
        )

    return char_spans_udf(
        F.when(F.col("runs").isNotNull(), F.col("text").cast("binary")), "runs"
    )


def _total_length(ranges_col: str) -> Column:
    zero = F.lit(0).cast("long")
    return F.coalesce(
        F.aggregate(
            ranges_col, zero, lambda acc, span: acc + span["end"] - span["start"]
        ),
        zero,
    )


def _remove_spans() -> Column:
    """Return `text` with its `spans` removed."""
    starts = F.array_prepend("spans.end", 0)
    ends = F.array_append("spans.start", F.length("text"))
    return F.array_join(
        F.zip_with(
            starts, ends, lambda start, end: F.substring("text", start + 1, end - start)
        ),
        "",
    )
