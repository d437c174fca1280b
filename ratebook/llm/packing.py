"""Pack tokenized documents into training sequences using shortest-pack-first (Krell et al., 2021).

The packing is computed on the length histogram, whose size is independent of the corpus size. Token ids are
encoded as binary values of little-endian unsigned 32-bit integers, which `numpy.frombuffer` reads directly.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.llm.batches import to_binary_array, concat_aranges, map_batches
from ratebook.llm.corpus import text_bytes
from ratebook.llm.tokenizing import TOKEN_ID_BYTES, BatchEncoder
from ratebook.operators.numbering import with_row_numbers
from ratebook.sources.scratch import materialize

DEFAULT_SEQUENCE_LENGTH = 1_024

_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "repeats",
    "first_sequence",
    "first_offset",
]


class PackingPattern(NamedTuple):
    """A combination of chunk `lengths` packed into one sequence, and the number of `sequences` that use it."""

    tokens: int
    lengths: tuple[int, ...]
    sequences: int


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int = DEFAULT_SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each row, append `eos_id`, and split the ids into as few chunks of at most `max_tokens` as possible.

    Returns `doc_id`, `start` (the chunk's token offset in the document), `length`, `doc_tokens` and `ids`. A null or
    empty text yields only `eos_id`. Duplicate rows and rows with a null id are all tokenized. The tokenizer file is
    in the `tokenizers` library format and only needs to be readable on the driver. Texts are never
    truncated, and other columns are ignored. Empty input returns an empty DataFrame.
    """
    encoder = BatchEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, doc_ends = encoder.encode(batch["text"].to_pylist())
            doc_tokens = np.diff(doc_ends, prepend=0) + 1
            chunk_counts = -(-doc_tokens // max_tokens)
            doc_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
            starts = concat_aranges(chunk_counts) * max_tokens
            lengths = np.minimum(doc_tokens[doc_idx] - starts, max_tokens)
            chunks = to_binary_array(
                np.insert(ids, doc_ends, eos_id),
                np.append(0, np.cumsum(lengths)) * TOKEN_ID_BYTES,
            )
            columns = [
                batch["doc_id"].take(doc_idx),
                starts,
                lengths,
                doc_tokens[doc_idx],
                chunks.cast(pa.binary()),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
            )

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), text_bytes()), tokenize, _CHUNK_SCHEMA
    )


def pack_chunks(
    chunks: DataFrame, max_tokens: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each chunk (`doc_id`, `start`, `length` and any other columns).

    Sequences are numbered from 0 and filled without gaps. Chunks are ranked by length, id and start with a
    range-partitioned sort, so common lengths do not cause skew, and each rank is joined to a pattern slot.
    The slots are broadcast: there are at most 3 patterns per length, each with fewer than sqrt(2 * max_tokens) slots.
    """
    spark = chunks.sparkSession
    input_df = chunks.drop("sequence_id", "offset")
    keyed_chunks = materialize(
        input_df.select(
            F.monotonically_increasing_id().alias("piece"), F.struct("*").alias("row")
        )
    )
    chunk_sizes = keyed_chunks.select("piece", "row.doc_id", "row.start", "row.length")
    patterns = shortest_pack_first(
        dict(chunk_sizes.groupBy("length").count().take(max_tokens + 1)), max_tokens
    )
    slots = np.array(list(_generate_slots(patterns)), np.int64).reshape(
        -1, len(_SLOT_COLUMNS)
    )
    assignments = (
        with_row_numbers(chunk_sizes, "rank", ["length", "doc_id", "start", "piece"])
        .join(
            F.broadcast(spark.createDataFrame(pa.table(list(slots.T), _SLOT_COLUMNS))),
            "length",
        )
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "piece",
            "first_sequence + (rank - first_rank) DIV repeats AS sequence_id",
            "first_offset + (rank - first_rank) % repeats * length AS offset",
        )
    )
    return keyed_chunks.join(assignments, "piece").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(
    packed: DataFrame, max_tokens: int = DEFAULT_SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, unpadded `tokens` count, chunk `doc_ids` and `offsets`, and `ids`.

    The ids are padded to `max_tokens`, unless the token count is a power of two.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_size = (
        F.when(F.bit_count("tokens") == 1, F.col("tokens"))
        .otherwise(max_tokens)
        .cast("int")
        * TOKEN_ID_BYTES
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("tokens"), sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            "tokens",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.call_function(
                "rpad",
                concatenated_ids,
                padded_size,
                F.lit(pad_id.to_bytes(TOKEN_ID_BYTES, "little")),
            ).alias("ids"),
        )
    )


def shortest_pack_first(
    histogram: Mapping[int, int], max_tokens: int
) -> list[PackingPattern]:
    """Return packing patterns that cover exactly the chunk counts in the length histogram.

    Lengths are processed in descending order and added to the currently shortest sequences, updating all sequences
    of a pattern at once. Only chunks that fit in no existing sequence open new ones, using as few as possible.
    """
    if not all(0 < length <= max_tokens for length in histogram):
        raise ValueError(f"pieces must have 1 to {max_tokens} tokens")
    patterns: list[PackingPattern] = []

    def push_pattern(lengths: tuple[int, ...], sequence_count: int) -> None:
        if lengths and sequence_count:
            heapq.heappush(
                patterns, PackingPattern(sum(lengths), lengths, sequence_count)
            )

    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].tokens + length <= max_tokens:
            shortest = heapq.heappop(patterns)
            assigned = min(remaining, shortest.sequences)
            push_pattern((*shortest.lengths, length), assigned)
            push_pattern(shortest.lengths, shortest.sequences - assigned)
            remaining -= assigned
        chunks_per_sequence = max_tokens // length
        push_pattern((length,) * chunks_per_sequence, remaining // chunks_per_sequence)
        push_pattern((length,) * (remaining % chunks_per_sequence), 1)
    return sorted(patterns, reverse=True)


def _generate_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one slot per pattern and distinct length: its range of chunk ranks and the position of its first chunk."""
    slots, sequence_id = [], 0
    for pattern in patterns:
        offset = 0
        for length, repeats in Counter(pattern.lengths).items():
            slots.append(
                (length, sequence_id, offset, repeats, repeats * pattern.sequences)
            )
            offset += length * repeats
        sequence_id += pattern.sequences
    rank = 1
    for length, sequence_id, offset, repeats, chunk_count in sorted(slots):
        yield length, rank, rank + chunk_count, repeats, sequence_id, offset
        rank += chunk_count
