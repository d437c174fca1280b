"""Batch tokenization that produces the same token ids as encoding each text with the `tokenizers` library."""

import json
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding
from tokenizers import Tokenizer

from ratebook.llm.batches import to_binary_array

TOKEN_ID_BYTES = 4

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and these bytes to code points from U+0100 up.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
# Pre-tokenization pattern that byte-level tokenizers apply before BPE merges.
_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Whitespace followed by printable ASCII or Latin letters, which all regex engines classify the same way.
# "<" is excluded because added tokens contain it.
_PLAIN_CHUNK_PATTERN = r"^[ \n]+(?:[!-;=-~]|[\xc3-\xc8][\x80-\xbf])+$"
# `tiktoken` backtracks through whitespace and overflows the stack on very long runs of it.
_MAX_PLAIN_CHUNK_LENGTH = 1_000

_OTHER, _LETTER, _MARK, _VISIBLE, _SPACE, _BEYOND_ASCII = range(6)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[0x21:0x7F] = _VISIBLE
_BYTE_CLASSES[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = (
    _LETTER
)
_BYTE_CLASSES[list(b".,;:!?")] = _MARK
_BYTE_CLASSES[list(b" \n")] = _SPACE
_BYTE_CLASSES[0x80:] = _BEYOND_ASCII
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_PENULTIMATE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]


class BatchEncoder:
    """Encodes texts with a JSON-serialized tokenizer, without special tokens, padding or truncation.

    A plain byte-level BPE tokenizer never merges across word boundaries. For such tokenizers, texts are split into
    chunks at those boundaries, each distinct chunk is encoded once, and plain chunks take a `tiktoken` fast path with
    the same vocabulary. This is about eight times as fast. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self.ranks = _extract_merge_ranks(json.loads(tokenizer_json))

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's end offset in that array."""
        data = b"".join(texts)
        text_ends = np.cumsum([len(text) for text in texts])
        is_boundary = (
            _find_word_boundaries(data) if self.ranks else np.zeros(len(data) + 1, bool)
        )
        is_boundary[0] = is_boundary[text_ends] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, boundaries).dictionary_encode()
        encoded = (
            self._encode_words(chunks.dictionary)
            if self.ranks
            else self._encode_each(chunks.dictionary)
        )
        _, offsets, ids = encoded.take(chunks.indices).buffers()
        id_ends = (
            np.frombuffer(offsets, np.int64)[np.searchsorted(boundaries, text_ends)]
            // TOKEN_ID_BYTES
        )
        return np.frombuffer(ids, "<u4", id_ends[-1]), id_ends

    def _encode_words(self, chunks: pa.Array) -> pa.Array:
        """Encode chunks. Plain chunks are concatenated, encoded in one call and split again by token byte length."""
        is_short = pc.less_equal(pc.binary_length(chunks), _MAX_PLAIN_CHUNK_LENGTH)
        is_plain = pc.and_(
            is_short, pc.match_substring_regex(chunks, _PLAIN_CHUNK_PATTERN)
        )
        plain_chunks = chunks.filter(is_plain)
        other_chunks = chunks.filter(pc.invert(is_plain))
        byte_offsets = np.frombuffer(
            plain_chunks.buffers()[1], np.int64, len(plain_chunks) + 1
        )
        ids = self._merger.encode_to_numpy(
            str(plain_chunks.buffers()[2][: byte_offsets[-1]], "utf-8")
        ).astype("<u4")
        id_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), byte_offsets, "right"
        )
        encoded = pa.concat_arrays(
            [
                self._encode_each(other_chunks),
                to_binary_array(ids, id_offsets * TOKEN_ID_BYTES),
            ]
        )
        return encoded.take(
            pc.inverse_permutation(pc.sort_indices(is_plain).cast(pa.int64()))
        )

    def _encode_each(self, chunks: pa.Array) -> pa.Array:
        texts = (chunk.decode(errors="replace") for chunk in chunks.to_pylist())
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        return pa.array(
            [np.array(encoding.ids, "<u4").tobytes() for encoding in encodings],
            pa.large_binary(),
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    @cached_property
    def _merger(self) -> Encoding:
        return Encoding(
            "words",
            pat_str=_WORD_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        return np.bincount(
            list(self.ranks.values()), list(map(len, self.ranks))
        ).astype(int)


def _extract_merge_ranks(config: dict) -> dict[bytes, int]:
    """Map token bytes to ids for a plain byte-level BPE tokenizer with ids in merge order; otherwise return {}."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_plain = (
        (model.get("type"), pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and all(
            set(token["content"]) & set("< \n.,;:!?") == {"<"} for token in added_tokens
        )
    )
    if not is_plain:
        return {}
    vocabulary = model["vocab"]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    alphabet = [token for token in vocabulary if len(token) == 1]
    byte_decoder = dict(enumerate(_NON_PRINTABLE_BYTES, 0x100))
    if (
        len(alphabet) != 256
        or not (np.diff([vocabulary[token] for token in merged_tokens]) > 0).all()
    ):
        return {}
    return {
        token.translate(byte_decoder).encode("latin-1"): vocabulary[token]
        for token in [*alphabet, *merged_tokens]
    }


def _find_word_boundaries(data: bytes) -> np.ndarray:
    """Return a mask of the byte offsets where whitespace starts or a punctuation mark follows a letter."""
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
    before = byte_classes[:-1]
    after = byte_classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (after == _SPACE) & (before != _SPACE) & (before != _OTHER) | (
        after == _MARK
    ) & (before == _LETTER)
    ambiguous_offsets = (
        np.flatnonzero(is_boundary[1:-1] & (before == _BEYOND_ASCII)) + 1
    )
    is_boundary[ambiguous_offsets] = ~np.isin(
        np.frombuffer(data, np.uint8)[ambiguous_offsets - 2],
        _UNICODE_SPACE_PENULTIMATE_BYTES,
    )
    return is_boundary
