"""Block-compressed posting lists with block-max headers, so blocks can be skipped without decompressing them.

A posting is a document's ordinal within its shard and the term frequency in that document. A block stores
delta-encoded ordinals and frequencies as varints. Its header records where the block ends and the statistics that
give an upper bound on its scores, independent of the rest of the corpus.
"""

import numpy as np
import pyarrow as pa

from ratebook.llm.batches import to_binary_array, concat_aranges

POSTINGS_PER_BLOCK = 32

# `words_per_hit` is the block's minimum ratio of document length to term frequency, rounded down.
BLOCK_HEADER_DTYPE = np.dtype(
    [
        ("last_place", "<i4"),
        ("bytes", "<i4"),
        ("top_frequency", "<i4"),
        ("words_per_hit", "<i4"),
    ]
)


def compress_postings(
    list_sizes: np.ndarray,
    ordinals: np.ndarray,
    frequencies: np.ndarray,
    doc_lengths: np.ndarray,
) -> tuple[pa.Array, pa.Array]:
    """Return each list's headers and blocks. Postings must be grouped by list; `doc_lengths` is indexed by ordinal."""
    index_in_list = concat_aranges(list_sizes)
    gaps = np.where(index_in_list == 0, ordinals, np.diff(ordinals, prepend=0))
    data, sizes = encode_varints(
        np.column_stack([gaps, frequencies]).astype(np.uint32).ravel()
    )
    block_starts = np.flatnonzero(index_in_list % POSTINGS_PER_BLOCK == 0)
    headers = np.empty(len(block_starts), BLOCK_HEADER_DTYPE)
    headers["last_place"] = np.maximum.reduceat(ordinals, block_starts)
    headers["bytes"] = np.add.reduceat(sizes, 2 * block_starts, dtype=np.int32)
    headers["top_frequency"] = np.maximum.reduceat(frequencies, block_starts)
    headers["words_per_hit"] = np.minimum.reduceat(
        doc_lengths[ordinals] // frequencies, block_starts
    )
    bounds = np.append(
        np.flatnonzero(index_in_list[block_starts] == 0), len(block_starts)
    )
    byte_bounds = np.append(0, np.cumsum(headers["bytes"]))[bounds]
    return to_binary_array(
        headers.tobytes(), bounds * BLOCK_HEADER_DTYPE.itemsize
    ), to_binary_array(data, byte_bounds)


class PostingLists:
    """A set of compressed posting lists from one shard. Blocks are indexed consecutively across the lists."""

    def __init__(self, headers: list[bytes], blocks: list[bytes]):
        self.headers = np.frombuffer(b"".join(headers), BLOCK_HEADER_DTYPE)
        self._data = np.frombuffer(b"".join(blocks), np.uint8)
        block_counts = np.array(
            [
                len(list_headers) // BLOCK_HEADER_DTYPE.itemsize
                for list_headers in headers
            ]
        )
        self.first_blocks = np.cumsum(block_counts) - block_counts
        self.list_of = np.repeat(np.arange(len(headers)), block_counts)
        self._ends = self.list_of << 32 | self.headers["last_place"]
        self._sizes = self.headers["bytes"].astype(np.int64)
        self._offsets = np.cumsum(self._sizes) - self._sizes
        self._place_before = np.roll(self.headers["last_place"], 1)
        self._place_before[self.first_blocks] = 0

    def block_at(self, list_ids: np.ndarray, ordinals: np.ndarray | int) -> np.ndarray:
        """Return the block of each list that would contain the ordinal, or -1 if the list ends before it."""
        block_ids = np.searchsorted(self._ends, list_ids << 32 | ordinals)
        return np.where(
            block_ids < np.searchsorted(self._ends, (list_ids + 1) << 32), block_ids, -1
        )

    def blocks_between(
        self, list_ids: np.ndarray, first_ordinal: int, last_ordinal: int
    ) -> np.ndarray:
        """Return all blocks of the given lists that may contain an ordinal in the inclusive range."""
        starts = np.searchsorted(self._ends, list_ids << 32 | first_ordinal)
        ends = np.searchsorted(self._ends, list_ids << 32 | last_ordinal) + (
            self.block_at(list_ids, last_ordinal) >= 0
        )
        return np.repeat(starts, ends - starts) + concat_aranges(ends - starts)

    def decompress(
        self, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the list id, document ordinal and term frequency of every posting in the blocks."""
        sizes = self._sizes[blocks]
        data = self._data[
            np.repeat(self._offsets[blocks], sizes) + concat_aranges(sizes)
        ]
        gaps, frequencies = decode_varints(data).reshape(-1, 2).T
        counts = np.add.reduceat(data < 0x80, np.cumsum(sizes) - sizes) // 2
        starts = np.cumsum(counts) - counts
        prefix_sums = np.cumsum(gaps)
        ordinals = prefix_sums + np.repeat(
            self._place_before[blocks] - prefix_sums[starts] + gaps[starts], counts
        )
        return np.repeat(self.list_of[blocks], counts), ordinals, frequencies


def encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode 32-bit values as unsigned LEB128 varints. Return the bytes and the encoded size of each value."""
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, 32, 7):
        sizes += values >= 1 << bits
    data = np.empty(sizes.sum(dtype=np.int64), np.uint8)
    positions = np.cumsum(sizes, dtype=np.int64) - sizes
    while len(values):
        has_more = values >= 0x80
        data[positions] = values.astype(np.uint8) & 0x7F | has_more * np.uint8(0x80)
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return data, sizes


def decode_varints(data: np.ndarray) -> np.ndarray:
    """Decode the values written by `encode_varints`."""
    sizes = np.diff(np.flatnonzero(data < 0x80), prepend=-1)
    return np.add.reduceat(
        (data & 0x7F).astype(np.int64) << 7 * concat_aranges(sizes),
        np.cumsum(sizes) - sizes,
    )
