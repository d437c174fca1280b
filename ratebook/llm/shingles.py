"""Word shingle sets, and a cheap, lossless prefilter for sets with too many shingles that no other set shares."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratebook.llm.batches import (
    Batches,
    to_binary_array,
    concat_aranges,
    map_batches,
    find_run_starts,
)
from ratebook.llm.words import WHITE_SPACE, split_words

HASH_BYTES = 8

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ENTRIES_PER_BLOCK = 2_000_000


def compute_shingle_sets(texts: list[bytes], shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text.

    Text is tokenised on ASCII whitespace, and A-Z is lowercased. A text with fewer than `shingle_words` words
    produces a single shingle, and a text with no words produces none.
    """
    words = split_words(texts, WHITE_SPACE)
    widths = np.minimum(words.counts, shingle_words)
    word_hashes = words.hashes()
    counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    starts = np.repeat(np.cumsum(words.counts) - words.counts, counts) + concat_aranges(
        counts
    )
    widths = widths.repeat(counts)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_words):
        hashes = (
            hashes + word_hashes.take(starts + offset, mode="clip") * (offset < widths)
        ) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return [
        shingles[find_run_starts(shingles)]
        for shingles in map(np.sort, np.split(hashes, np.cumsum(counts)[:-1]))
    ]


def count_shared_hashes(samples: DataFrame, num_entries: int) -> DataFrame:
    """Return `shared` per `owner`: a close upper bound on the number of its `sample` hashes that other owners have.

    Owners with a count of 0 are omitted. Each sample is a binary value of packed hashes, and `num_entries` is the
    total across all samples. Rows with the same owner are duplicates. Entries are shuffled as packed arrays, one per
    hash block, at 12 bytes per entry. To avoid skew, entries that a task already knows are shared are partitioned by
    owner instead, so a hash common to most owners sends only one entry to its block per two million processed.
    """
    blocks = num_entries // _ENTRIES_PER_BLOCK + 1
    packs = map_batches(
        samples,
        partial(_pack_hashes, blocks),
        "block long, hashes binary, owners binary",
    )
    by_block = packs.repartition(blocks, "block").groupBy("block")
    by_block = by_block.applyInArrow(
        lambda group: _find_shared_entries(group, blocks), "block long, owners binary"
    )
    return by_block.groupBy("block").applyInArrow(
        _count_by_owner, "owner long, shared long"
    )


def _buffer_samples(batches: Batches) -> Iterator[dict[int, bytes]]:
    """Buffer samples by owner and yield them in chunks of about one block."""
    samples, buffered_bytes = {}, 0
    for batch in batches:
        samples.update(
            zip(batch["owner"].to_pylist(), batch["sample"].to_pylist(), strict=True)
        )
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _ENTRIES_PER_BLOCK * HASH_BYTES:
            yield samples
            samples, buffered_bytes = {}, 0
    if samples:
        yield samples


def _pack_hashes(blocks: int, batches: Batches) -> Batches:
    """Pack hashes by block, truncated to 31 bits plus a low bit that flags hashes already known to be shared.

    Truncation can only cause false positives, never false negatives.
    """
    for samples in _buffer_samples(batches):
        hashes = np.frombuffer(b"".join(samples.values()), np.int64)
        owners = np.repeat(
            list(samples), [len(sample) // HASH_BYTES for sample in samples.values()]
        )
        order = np.argsort(hashes)
        hashes, owners = hashes[order], owners[order]
        is_duplicate = np.ones(len(hashes), bool)
        is_duplicate[find_run_starts(hashes)] = False
        flagged_hashes = (
            hashes.astype(np.uint32) << 1 | is_duplicate | np.roll(is_duplicate, -1)
        )
        block_ids = np.where(is_duplicate, owners, hashes >> 31) % blocks
        order = np.argsort(block_ids << 32 | owners & 0xFFFFFFFF)
        yield _pack_by_block(
            block_ids[order], hashes=flagged_hashes[order], owners=owners[order]
        )


def _find_shared_entries(packs: pa.Table, blocks: int) -> pa.Table:
    """Return the owner of every shared entry in a block, repacked into blocks by owner."""
    flagged_hashes = _unpack_array(packs["hashes"], np.uint32)
    order = np.argsort(flagged_hashes)
    flagged_hashes = flagged_hashes[order]
    owners = _unpack_array(packs["owners"], np.int64)[order]
    starts = find_run_starts(flagged_hashes >> 1)
    has_multiple_owners = np.minimum.reduceat(owners, starts) != np.maximum.reduceat(
        owners, starts
    )
    is_shared = np.repeat(
        has_multiple_owners, np.diff(starts, append=len(flagged_hashes))
    ) | (flagged_hashes & 1 == 1)
    owners = np.sort(owners[is_shared])
    owners = owners[np.argsort(owners % blocks, kind="stable")]
    return pa.table(_pack_by_block(owners % blocks, owners=owners))


def _count_by_owner(packs: pa.Table) -> pa.Table:
    return pa.table(
        list(np.unique(_unpack_array(packs["owners"], np.int64), return_counts=True)),
        ["owner", "shared"],
    )


def _pack_by_block(block_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack entries into one row per block. The entries must be sorted by block."""
    bounds = np.append(find_run_starts(block_ids), len(block_ids))
    packs = {
        name: to_binary_array(arr, bounds * arr.itemsize).cast(pa.binary())
        for name, arr in columns.items()
    }
    return pa.record_batch({"block": block_ids[bounds[:-1]]} | packs)


def _unpack_array(packs: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packs.to_pylist()), dtype)
