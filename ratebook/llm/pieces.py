"""Vectorised segmentation and hashing of a batch of texts, by text unit or sliding window of words."""

import unicodedata
from collections.abc import Iterable, Iterator
from functools import cached_property
from typing import Literal, NamedTuple

import numpy as np
import pyarrow.compute as pc
from xxhash import xxh3_128_digest, xxh32_intdigest

from ratebook.llm.batches import to_binary_array, concat_aranges, find_run_starts

TextUnit = Literal["paragraph", "line", "phrase"]

_PHRASE_WORDS = 15
_LINE_BREAKS_BETWEEN = {"paragraph": 2, "line": 1, "phrase": 1}
_SENTENCE_TERMINATORS = ".!?…。"
# Lookup table by code point. Higher code points are never whitespace, so they are clipped to the last entry.
_IS_SPACE = np.array([chr(code).isspace() for code in range(0x3002)])
# Odd multipliers that combine up to six word hashes into an anchor hash.
_ANCHOR_WEIGHTS = np.array(
    [pow(0x9E3779B97F4A7C15, power, 2**64) for power in range(1, 7)], np.uint64
)
# A text is smaller than 2**31 bytes, so it has at most 2**30 words.
_POSITION_BITS = 30


class Segments(NamedTuple):
    """Word ranges in ascending order, each with two 64-bit hashes. Segments are equal if both hashes match.

    If `anchored` is true, the first hash covers only a few anchor words, so different segments may share it.
    """

    firsts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    anchored: bool = False


class NormalizedWords:
    """The lowercased, NFC-normalised words of one or more texts, indexed consecutively across the texts.

    `bounds` holds the index of each text's first word, followed by the total word count.
    """

    def __init__(self, texts: Iterable[str]):
        lines = []
        words_per_line = []
        last_line_indices = []
        for text in texts:
            for words in map(
                str.split, unicodedata.normalize("NFC", text).lower().split("\n")
            ):
                words_per_line.append(len(words))
                if words:
                    lines.append(" ".join(words).encode())
            last_line_indices.append(len(words_per_line) - 1)
        self._data = b" ".join([*lines, b""])
        self._offsets = np.append(
            0, np.flatnonzero(np.frombuffer(self._data, np.uint8) == ord(" ")) + 1
        )
        self._line_ends = np.cumsum(words_per_line)
        self.bounds = np.append(0, self._line_ends[last_line_indices])

    def joined(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Return the words of each range, joined by single spaces."""
        return map(
            self._data.__getitem__,
            map(slice, self._offsets[starts].data, (self._offsets[ends] - 1).data),
        )

    def pieces(self, starts: np.ndarray, ends: np.ndarray) -> Segments:
        """Return the given word ranges as segments with 128-bit digests."""
        digests = b"".join(map(xxh3_128_digest, self.joined(starts, ends)))
        return Segments(starts, ends, np.frombuffer(digests, np.int64).reshape(-1, 2))

    def units(self, unit: TextUnit) -> Segments:
        """Split all words into units. Phrases use content-defined chunking over a sliding window of 15 words.

        Each window selects one boundary: line ends first, then sentence ends, with ties broken by lowest word hash.
        """
        is_boundary = np.bincount(self._line_ends) >= _LINE_BREAKS_BETWEEN[unit]
        is_boundary[self.bounds] = True
        if unit == "phrase":
            priorities = self._merits | (~is_boundary[1:]).astype(np.uint64) << 33
            is_boundary[
                _sliding_argmin(priorities, _PHRASE_WORDS)[
                    self._window_firsts(_PHRASE_WORDS)
                ]
                + 1
            ] = True
        boundaries = np.flatnonzero(is_boundary)
        return self.pieces(boundaries[:-1], boundaries[1:])

    def stretches(self, size: int) -> Segments:
        """Merge sliding windows that share an anchor (their lowest-hash n-gram, or minimizer) into anchored spans."""
        window_starts = self._window_firsts(size)
        weights = _ANCHOR_WEIGHTS[:size]
        if not len(window_starts):
            return self.pieces(window_starts, window_starts)
        ngram_hashes = np.correlate(self._merits, weights)
        anchor_idx = _sliding_argmin(
            ngram_hashes >> _POSITION_BITS, size - len(weights) + 1
        )[window_starts]
        run_starts = find_run_starts(anchor_idx)
        starts, ends, hashes, _ = self.pieces(
            window_starts[run_starts],
            np.maximum.reduceat(window_starts, run_starts) + size,
        )
        return Segments(
            starts,
            ends,
            np.column_stack(
                [ngram_hashes[anchor_idx[run_starts]].view(np.int64), hashes[:, 1]]
            ),
            True,
        )

    def _window_firsts(self, size: int) -> np.ndarray:
        """Return the start index of every window of `size` words that fits within a single text."""
        counts = np.maximum(np.diff(self.bounds) - size + 1, 0)
        return np.repeat(self.bounds[:-1], counts) + concat_aranges(counts)

    @cached_property
    def _merits(self) -> np.ndarray:
        """Each word's 32-bit hash, with bit 32 set unless it ends a sentence. Each distinct word is hashed once."""
        encoded = to_binary_array(self._data, self._offsets).dictionary_encode()
        vocab = pc.binary_slice(encoded.dictionary, 0, -1)
        hashes = np.fromiter(
            map(xxh32_intdigest, vocab.to_numpy(zero_copy_only=False)),
            np.uint64,
            len(vocab),
        )
        ends_sentence = np.any(
            [np.asarray(pc.ends_with(vocab, mark)) for mark in _SENTENCE_TERMINATORS],
            axis=0,
        )
        return (hashes | (~ends_sentence).astype(np.uint64) << 32)[
            encoded.indices.to_numpy()
        ]


def word_offsets(text: str) -> np.ndarray:
    """Return the starting character offset of each word, followed by the length of the text."""
    is_space = _IS_SPACE.take(
        np.frombuffer(f" {text}".encode("utf-32-le"), "<u4"), mode="clip"
    )
    return np.append(np.flatnonzero(is_space[:-1] > is_space[1:]), len(text))


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of `width` 34-bit values. Ties go to the lowest index."""
    minima = values << _POSITION_BITS | np.arange(len(values), dtype=np.uint64)
    covered = 1
    while step := min(covered, width - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & 2**_POSITION_BITS - 1).view(np.int64)
