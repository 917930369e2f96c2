"""Vectorized word tokenization and hashing, without allocating a Python object per word."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from stridelake.llm.arrays import lengths_to_offsets, concat_ranges, splitmix64

# Lookup tables of the bytes that count as part of a word. Non-ASCII bytes always do.
NON_SPACE = np.array([chr(byte) not in string.whitespace for byte in range(256)])
ALPHANUMERIC = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sanitize_text(column: str = "text") -> Column:
    """Make a text column safe to pass to Python: null becomes empty, and invalid UTF-8 bytes become U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias(column)


def cast_id_to_long(column: str = "doc_id") -> Column:
    return col(column).cast("long").alias(column)


class TokenizedTexts:
    """Lowercased words of a batch of non-null texts. Text `i` spans words `offsets[i]` to `offsets[i + 1]`."""

    def __init__(self, texts: pa.Array, is_word_byte: np.ndarray) -> None:
        space_prefixed = pc.binary_join_element_wise(
            "", pc.utf8_lower(texts.cast(pa.string())), " "
        )
        text_starts = lengths_to_offsets(pc.binary_length(space_prefixed).to_numpy())
        self.content = np.full(text_starts[-1] + 8, ord(" "), np.uint8)
        self.content[:-8] = np.frombuffer(
            space_prefixed.buffers()[2], np.uint8, text_starts[-1]
        )
        in_word = is_word_byte.take(self.content)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.offsets = np.searchsorted(self.starts, text_starts)

    def _hash_eight(self, starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.content) - 7, "<u8", self.content, strides=1)
        return splitmix64(
            (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64) * _HASH_MULTIPLIER
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        hashes = self._hash_eight(self.starts, self.lengths)
        long_word_indices = np.flatnonzero(self.lengths > 8)
        extra_chunks = (self.lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, extra_chunks)
        byte_offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
        np.add.at(
            hashes,
            word_indices,
            self._hash_eight(
                self.starts[word_indices] + byte_offsets,
                self.lengths[word_indices] - byte_offsets,
            ),
        )
        return hashes

    def stems(self, prefix_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of words longer than `prefix_length` bytes (max 8), and their prefixes hashed as words."""
        word_indices = np.flatnonzero(self.lengths > prefix_length)
        return word_indices, self._hash_eight(
            self.starts[word_indices], np.array([prefix_length])
        )


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles of `shingle_size` whitespace-delimited words, and each text's offset into them.

    A text with fewer words, or none, produces a single shingle containing all its words.
    """
    tokens = TokenizedTexts(texts, NON_SPACE)
    word_counts = np.diff(tokens.offsets)
    padded_offsets = lengths_to_offsets(np.maximum(word_counts, shingle_size))
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = tokens.hashes()
    rolling_hashes = np.zeros(len(padded_hashes) - shingle_size + 1, np.uint64)
    for step in range(shingle_size):
        rolling_hashes = (
            rolling_hashes * _HASH_MULTIPLIER
            + padded_hashes[step : step + len(rolling_hashes)]
        )
    shingle_counts = np.diff(padded_offsets) - shingle_size + 1
    return splitmix64(
        rolling_hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]
    ), lengths_to_offsets(shingle_counts)
