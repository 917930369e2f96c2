"""Compute exact Jaccard links within candidate neighbourhoods, as link counts and spanning edges instead of pairs.

A small neighbourhood is processed as one tile. A large one is partitioned into blocks, and each tile compares two
blocks. Its sets are shuffled as symmetric differences from a centroid. These deltas are small for near-duplicates
and preserve the symmetric difference between any two sets.

Sets are also assigned to zones by Jaccard distance from the centroid, so tiles can be pruned using the triangle
inequality. With d = 1 - threshold, all sets within d / 2 (CORE) are linked to each other, and no set beyond 3 d / 2
(FAR) is linked to the core. Those tiles are skipped, so a large cluster of near-identical sets takes linear time.
Only the sets in between (RIM) are compared with all others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    greatest,
    least,
    length,
    lit,
    nullif,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from stridelake.llm.arrays import Batches, lengths_to_offsets, owners, slice_batches
from stridelake.llm.components import find_component_roots
from stridelake.operators.joins import lookup_join
from stridelake.operators.rows import union_all
from stridelake.sources.scratch import Store

FAR, RIM, CORE = range(3)

_SETS_PER_BLOCK = 1024
_CENTRE_SAMPLE_SIZE = 9
_MATRIX_CELLS = 1 << 20
_ROUNDING_TOLERANCE = 1e-9
_LINK_SCHEMA = "node long, parent long, links long"


def _decode_token_sets(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(tokens, np.uint64) for tokens in column.to_pylist()]


def compute_intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return pairwise intersection sizes for the sets indexed by `left` and `right`. Not valid for self-pairs."""
    _, token_ids, frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_informative = (frequencies > 1) & (frequencies < len(sets))
    rows = owners(lengths_to_offsets([len(tokens) for tokens in sets]))[
        is_informative[token_ids]
    ]
    columns = (np.cumsum(is_informative) - 1)[token_ids[is_informative[token_ids]]]
    intersection_sizes = np.full(
        (len(left), len(right)), np.count_nonzero(frequencies == len(sets)), np.float64
    )
    n_columns = np.count_nonzero(is_informative)
    chunk_size = _MATRIX_CELLS // len(sets) + 1
    for start in range(0, n_columns, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros(
            (len(sets), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersection_sizes += incidence[left] @ incidence[right].T
    return intersection_sizes


def _compare(tile: pa.Table, threshold: float) -> pa.Table:
    nodes, copies, sizes, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "size", "block")
    )
    _, low, high = tile["tile"][0].as_py().values()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    sets = _decode_token_sets(tile["tokens"])
    lengths = np.array([len(tokens) for tokens in sets])
    diff_sizes = (
        lengths[left, None]
        + lengths[right]
        - 2 * compute_intersection_sizes(sets, left, right)
    )
    is_similar = (
        diff_sizes
        <= (1 - threshold) * (sizes[left, None] + sizes[right] + diff_sizes) / 2
        + _ROUNDING_TOLERANCE
    )
    src, dst = np.nonzero(np.triu(is_similar, 1) if low == high else is_similar)
    src, dst = left[src], right[dst]
    link_counts = np.bincount(src, copies[dst], len(nodes)) + np.bincount(
        dst, copies[src], len(nodes)
    )
    parents = nodes[find_component_roots(len(nodes), src, dst)]
    link_columns = {
        "node": nodes,
        "parent": pa.array(parents, mask=parents == nodes),
        "links": link_counts.astype(np.int64),
    }
    return pa.table(link_columns).filter(link_counts > 0)


def _assign_zones(members: DataFrame, threshold: float, store: Store) -> DataFrame:
    """Add each set's `zone` and replace its tokens with their symmetric difference from the centroid.

    The centroid contains the tokens found in a majority of a small sample of members. The choice of centroid
    affects only performance, not the resulting links.
    """

    def compute_centroid(sample: pa.Table) -> pa.Table:
        tokens, frequencies = np.unique(
            np.concatenate(_decode_token_sets(sample["tokens"])), return_counts=True
        )
        return pa.table(
            {
                "root": sample["root"][:1],
                "centre": [tokens[2 * frequencies > len(sample)].tobytes()],
            }
        )

    def compute_zones(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "centre"):
            centroids = _decode_token_sets(batch["centre"])
            diffs = [
                np.setxor1d(*pair, assume_unique=True)
                for pair in zip(_decode_token_sets(batch["tokens"]), centroids)
            ]
            diff_sizes = np.array([len(tokens) for tokens in diffs])
            union_sizes = (
                batch["size"].to_numpy()
                + [len(tokens) for tokens in centroids]
                + diff_sizes
            ) / 2
            radius = (1 - threshold) / 2 * union_sizes
            distance = diff_sizes - _ROUNDING_TOLERANCE
            zones = np.where(
                distance <= radius, CORE, np.where(distance <= 3 * radius, RIM, FAR)
            )
            zone_columns = {
                "tokens": [tokens.tobytes() for tokens in diffs],
                "zone": zones.astype(np.int32),
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("root", "node", "copies", "size")}
                | zone_columns
            )

    sample_rank = row_number().over(
        Window.partitionBy("root").orderBy(xxhash64("node"))
    )
    sample = members.withColumn("turn", sample_rank).filter(
        col("turn") <= _CENTRE_SAMPLE_SIZE
    )
    centroids = store(
        sample.select("root", "tokens")
        .groupBy("root")
        .applyInArrow(compute_centroid, "root long, centre binary")
    )
    schema = "root long, node long, copies long, size long, tokens binary, zone int"
    return store(
        lookup_join(members, centroids, ["root"]).mapInArrow(compute_zones, schema)
    )


def _select_by_zone(far: Column | int, rim: Column | int, core: Column | int) -> Column:
    return array(lit(far), lit(rim), lit(core))[col("zone")]


def _assign_to_tile(
    members: DataFrame, block: Column, other_block: Column
) -> DataFrame:
    """Assign the sets in `block` to the tile that compares it with `other_block`."""
    tile = struct(
        "root",
        least(block, other_block).alias("low"),
        greatest(block, other_block).alias("high"),
    )
    return members.select(
        tile.alias("tile"), block.alias("block"), "node", "copies", "size", "tokens"
    )


def _plan_tiles(
    zoned: DataFrame, load: Column, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the tile assignments for large neighbourhoods and the links within their cores."""
    in_core = col("zone") == CORE
    block_counts = [
        ceil(F.sum(when(col("zone") == zone, load).otherwise(0))).alias(name)
        for zone, name in ((FAR, "far"), (RIM, "rim"), (CORE, "core"))
    ]
    layouts = zoned.groupBy("root").agg(
        *block_counts,
        F.min(when(in_core, col("node"))).alias("core_node"),
        F.sum(when(in_core, col("copies"))).alias("core_copies"),
    )
    with_layout = lookup_join(zoned, store(layouts), ["root"])
    core_links = with_layout.filter(in_core).select(
        "node",
        nullif("core_node", "node").alias("parent"),
        (col("core_copies") - col("copies")).alias("links"),
    )

    # Number blocks in far, rim, core order so that each zone is compared with a contiguous range of blocks.
    far = col("far")
    rim = col("rim")
    core = col("core")
    block = _select_by_zone(0, far, far + rim) + pmod(
        xxhash64("node"), _select_by_zone(far, rim, core)
    )
    start = _select_by_zone(0, 0, far)
    end = _select_by_zone(far + rim, far + rim + core, far + rim)
    comparisons = with_layout.withColumn(
        "other", explode(when(start < end, sequence(start, end - 1)))
    )
    return _assign_to_tile(comparisons, block, col("other")), core_links


def find_exact_links(
    members: DataFrame, threshold: float, block_tokens: int, store: Store
) -> DataFrame:
    """Return (node, parent, links) rows for `members`, a materialized table with each set's `node`, neighbourhood
    `root`, number of `copies`, `size` and distinct `tokens` encoded as 64-bit integers.

    Summing `links` per node gives the total copies of all other sets similar to it. Rows with a non-null `parent`
    are edges that span the connected components of the similarity graph. Each block holds about `block_tokens`
    tokens and at most about 1,024 sets.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _compare(tile.sort_by("node"), threshold)

    load = least(
        greatest(length("tokens") / (8 * block_tokens), lit(1 / _SETS_PER_BLOCK)),
        lit(0.5),
    )
    large_roots = store(
        members.groupBy("root")
        .agg(F.sum(load).alias("load"))
        .filter("load > 1")
        .select("root")
    )
    single_block = lit(0).cast("long")
    tiles = _assign_to_tile(
        lookup_join(members, large_roots, ["root"], "left_anti"),
        single_block,
        single_block,
    )
    link_dfs = []
    if not large_roots.isEmpty():
        zoned_tiles, core_links = _plan_tiles(
            _assign_zones(
                lookup_join(members, large_roots, ["root"]), threshold, store
            ),
            load,
            store,
        )
        tiles = tiles.unionByName(zoned_tiles)
        link_dfs = [core_links]
    return store(
        union_all(
            [tiles.groupBy("tile").applyInArrow(compare_tile, _LINK_SCHEMA), *link_dfs]
        )
    )
