"""Map texts onto a Hilbert curve, so that texts with similar words get nearby keys."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from stridelake.llm.arrays import owners, splitmix64
from stridelake.llm.words import ALPHANUMERIC, TokenizedTexts

_BUCKETS = 1024
_DIMENSIONS = 4
_BITS = 15


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of integer coordinates below 2^bits (Skilling, 2004)."""
    axes = list(coords.T.astype(np.int64))
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for dim in range(len(axes)):
            is_bit_set = (axes[dim] >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axes[dim]) & low_mask)
            axes[0] = axes[0] ^ np.where(is_bit_set, low_mask, swap_mask)
            axes[dim] = axes[dim] ^ swap_mask
    keys = np.zeros(len(coords), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = (keys << 1) | ((keys ^ (axis >> level)) & 1)
    return keys


def compute_text_keys(texts: pa.Array, seed: int) -> np.ndarray:
    """Compute each text's Hilbert key from its hashed, sqrt-scaled word counts, L2-normalized and projected to 4D.

    All sums are over integer values, so keys are deterministic across batches and machines.
    """
    words = TokenizedTexts(texts, ALPHANUMERIC)
    flat_indices = owners(words.offsets) * _BUCKETS + (
        words.hashes() & np.uint64(_BUCKETS - 1)
    ).astype(np.int64)
    vectors = np.rint(
        8 * np.sqrt(np.bincount(flat_indices, minlength=len(texts) * _BUCKETS))
    ).reshape(-1, _BUCKETS)
    random_bits = splitmix64(
        np.arange(_BUCKETS * _DIMENSIONS, dtype=np.uint64)
        + splitmix64(np.array([seed + 1], np.uint64))
    )
    projection = np.where(random_bits & np.uint64(1), 1.0, -1.0).reshape(
        _BUCKETS, _DIMENSIONS
    )
    points = (
        vectors
        @ projection
        / np.sqrt(np.maximum((vectors * vectors).sum(axis=1, keepdims=True), 1))
    )
    unit_cube_points = (1 + points / np.sqrt(1 + points * points)) / 2
    return hilbert_keys(np.floor(unit_cube_points * (1 << _BITS)), _BITS)
