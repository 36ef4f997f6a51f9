"""Vectorized word tokenization of text batches into arrays of offsets and 64-bit hashes."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from waybill.llm.batches import to_binary_array, lists, to_byte_buffers, spread

# Lookup tables for `bytes.translate`: 1 for word bytes, 0 for delimiters.
ALPHANUMERIC = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
NON_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64)
# Maximum word length for vectorized hashing; longer words are hashed individually.
VECTOR_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span of `data`, mixing in its length and then its content in 8-byte blocks."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    first_block = uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_block + lengths.astype(np.uint64) * GOLDEN_GAMMA)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, VECTOR_BYTES, 8):
        remaining = lengths[pending] - offset
        block = (
            uint64_view[starts[pending] + offset]
            & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ block)
        pending = pending[remaining > 8]
    hashes[pending] = [xxh3_64_intdigest(data[starts[i] : ends[i]]) for i in pending]
    return hashes


def count_pairs(first: np.ndarray, second: np.ndarray) -> tuple:
    """Return the sorted distinct pairs from two arrays of 31-bit integers, with their counts."""
    keys = first.astype(np.int64)
    keys <<= 32
    keys |= second
    keys.sort()
    is_boundary = np.ones(len(keys) + 1, np.bool_)
    np.not_equal(keys[1:], keys[:-1], out=is_boundary[1:-1])
    keys = keys[is_boundary[:-1]]
    counts = np.diff(np.flatnonzero(is_boundary))
    return (keys >> 32).astype(np.int32), keys.astype(np.int32), counts.astype(np.int32)


class TokenizedTexts:
    """A batch of texts split into words: maximal runs of `alphabet` bytes, with A-Z lower-cased.

    Words are indexed across the whole batch. Text `i` has the words in `[first[i], first[i + 1])`.
    `starts` and `ends` are byte offsets into `data`, in which text `i` begins at `offsets[i]`.
    """

    def __init__(self, texts: pa.Array, alphabet: bytes = ALPHANUMERIC) -> None:
        raw, self.offsets = to_byte_buffers(texts)
        self.data = raw.tobytes().lower()
        is_word_byte = np.frombuffer(self.data.translate(alphabet), np.bool_)
        continues_word = np.zeros(len(is_word_byte) + 1, np.bool_)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def word(self, index: int) -> bytes:
        return self.data[self.starts[index] : self.ends[index]]

    def phrases(self, start_indices: np.ndarray, word_counts: np.ndarray) -> pa.Array:
        """Join `word_counts[i]` words from `start_indices[i]` with spaces to form each phrase."""
        word_indices = spread(start_indices, word_counts)
        lengths = self.ends[word_indices] - self.starts[word_indices]
        word_bytes = np.frombuffer(self.data, np.uint8)[
            spread(self.starts[word_indices], lengths)
        ]
        words = to_binary_array(word_bytes, np.append(0, lengths.cumsum()))
        return pc.binary_join(lists(words, word_counts), b" ")

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every word n-gram that lies within a single text."""
        count = max(len(self.hashes) - n + 1, 0)
        hashes = self.hashes[:count].copy()
        for shift in range(1, n):
            hashes *= GOLDEN_GAMMA
            hashes += self.hashes[shift : shift + count]
        start_indices = np.flatnonzero(
            self.text_of[:count] == self.text_of[n - 1 : n - 1 + count]
        )
        return start_indices, hashes[start_indices]

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return `grams`, plus a whole-text shingle for each non-empty text under `n` words."""
        start_indices, hashes = self.grams(n)
        short_idx = np.flatnonzero((self.counts > 0) & (self.counts < n))
        text_hashes = np.zeros(len(short_idx), np.uint64)
        for shift in range(n - 1):
            has_word = self.counts[short_idx] > shift
            text_hashes[has_word] = (
                text_hashes[has_word] * GOLDEN_GAMMA
                + self.hashes[self.first[short_idx[has_word]] + shift]
            )
        insert_at = np.searchsorted(start_indices, self.first[short_idx])
        return np.insert(start_indices, insert_at, self.first[short_idx]), np.insert(
            hashes, insert_at, text_hashes
        )
