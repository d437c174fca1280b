"""Vectorized word tokenization for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

WHITE_SPACE = b" \t\n\v\f\r"
# Every ASCII character that is neither a letter nor a digit.
PUNCTUATION = bytes(code for code in range(0x80) if not chr(code).isalnum())


class TokenizedTexts(NamedTuple):
    """The concatenated words of a batch, dictionary-encoded as `codes` into `vocabulary`, with word `counts` per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Each distinct word is hashed only once."""
        vocabulary_hashes = np.fromiter(
            map(xxh3_64_intdigest, self.vocabulary.to_pylist()),
            np.uint64,
            len(self.vocabulary),
        )
        return vocabulary_hashes[self.codes]

    def frequencies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word code and term frequency of each distinct (text, word) pair."""
        text_indices = np.repeat(np.arange(len(self.counts)), self.counts)
        pairs, term_freqs = np.unique(
            text_indices << 32 | self.codes, return_counts=True
        )
        return pairs >> 32, pairs & 0xFFFFFFFF, term_freqs


def split_words(texts: list[bytes], separators: bytes) -> TokenizedTexts:
    """Split texts into words on the bytes in `separators`, lowercasing A-Z. `separators` must include the space."""
    data = b" ".join([b"", *texts, b""])
    in_word = np.frombuffer(
        data.translate(bytes(code not in separators for code in range(256))), bool
    )
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    offsets = np.append(0, np.cumsum(ends - starts))
    word_bytes = data.translate(None, separators).lower()
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(starts),
        [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)],
    )
    encoded = words.dictionary_encode()
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.diff(np.searchsorted(starts, text_ends), prepend=0),
    )
