"""Bloom filtering to avoid shuffling a large table when only a few of its rows are needed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, coalesce, col, expr, lit

from stridelake.sources.scratch import Store, materialize

_CELL_BITS = 20


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], store: Store = materialize
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into possible matches and definite non-matches with `lookup_df` on `keys`.

    The blocked Bloom filter holds at most 2^20 longs regardless of input size, so it is safe to broadcast. The false
    positive rate grows beyond roughly ten million keys; callers must check the possible matches exactly. Matching
    is null-safe, and the keys must have the same types on both sides.
    """
    hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    block_index = expr(f"shiftrightunsigned({hash_sql}, {64 - _CELL_BITS})")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {6 * bit}) & 63))"
            for bit in range(3)
        )
    )
    bloom_filter = lookup_df.groupBy(block_index.alias("_cell")).agg(
        bit_or(bitmask).alias("_bits")
    )
    probed_df = df.join(
        broadcast(store(bloom_filter)), block_index == col("_cell"), "left"
    )
    might_match = coalesce("_bits", lit(0)).bitwiseAND(bitmask) == bitmask
    return probed_df.filter(might_match).drop("_cell", "_bits"), probed_df.filter(
        ~might_match
    ).drop("_cell", "_bits")
