"""Connected components and greedy matching. Both run to completion, materializing each iteration to scratch space."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    row_number,
    struct,
    xxhash64,
)

from stridelake.operators.joins import lookup_join
from stridelake.operators.rows import explode_records, union_all
from stridelake.sources.scratch import materialize, materialized

# Maximum number of pairs scanned sequentially per matching iteration. Affects only the number of iterations.
VISITED_AT_ONCE = 250_000


def _contract_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Add each endpoint's representative: the minimum of the node and its neighbours, ordered by a seeded hash."""

    def hash_priority(node: str) -> Column:
        return struct(xxhash64(node, lit(seed)).alias("lot"), col(node).alias("node"))

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        least(hash_priority("a"), hash_priority("b")).alias("least"),
    )
    representatives = endpoints.groupBy("node").agg(F.min("least")["node"])
    with_a = lookup_join(edges, representatives.toDF("a", "new_a"), ["a"])
    return lookup_join(with_a, representatives.toDF("b", "new_b"), ["b"], like=edges)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the two-column `edges` with its connected `component`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration merges nodes into neighbours and
    removes a roughly constant fraction of them, so even a long chain takes O(log n) iterations on a shrinking graph.
    """
    remaining = edges.toDF("a", "b")
    mappings = []
    while not mappings or not remaining.isEmpty():
        contracted = materialize(
            _contract_edges(remaining.distinct(), seed=len(mappings))
        )
        endpoint_labels = explode_records(
            {"node": col(end), "component": col(f"new_{end}")} for end in ("a", "b")
        )
        mappings.append(contracted.select(endpoint_labels).distinct())
        remaining = contracted.filter(col("new_a") != col("new_b")).select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        resolved = lookup_join(
            mapping, labels.toDF("component", "final"), ["component"], "left"
        )
        labels = materialize(
            resolved.select("node", coalesce("final", "component").alias("component"))
        )
    return labels


def _leading_pairs(pairs: DataFrame) -> DataFrame:
    """Return the pairs (l, r, w) that have the maximum weight at both endpoints.

    For each endpoint, add the number of pairs tied at that weight and the smallest partner among them.
    """
    leading = pairs
    for side, other_side in (("l", "r"), ("r", "l")):
        by_weight = pairs.groupBy(side, "w").agg(
            count("*").alias(f"{side}_ties"),
            F.min(other_side).alias(f"least_{other_side}"),
        )
        max_weights = (
            by_weight.groupBy(side)
            .agg(F.max(struct(*by_weight.columns[1:])).alias("top"))
            .select(side, "top.*")
        )
        leading = lookup_join(leading, max_weights, [side, "w"], like=pairs)
    return leading


def _find_guaranteed_matches(leading: DataFrame) -> DataFrame:
    """Return the leading pairs that greedy matching accepts regardless of the rest of the graph.

    Pairs with the same smallest partners form a block. The pair of those two partners sorts first at both endpoints.
    If the block contains all tied pairs of its nodes and is a complete bipartite graph, greedy matching follows its
    diagonal: the n-th left node matches the n-th right node.
    """
    block_keys = ["least_l", "least_r", "w"]
    in_first_row = col("l") == col("least_l")
    in_first_column = col("r") == col("least_r")
    blocks = leading.filter("l_ties > 1 AND r_ties > 1").groupBy(*block_keys)
    is_complete = bool_or(in_first_row & in_first_column) & (
        count("*") == F.max("l_ties") * F.max("r_ties")
    )
    complete_blocks = blocks.agg(is_complete.alias("complete")).filter("complete")

    def rank_nodes(side: str, dedup_filter: Column) -> DataFrame:
        nodes = leading.filter(dedup_filter).join(
            complete_blocks, block_keys, "left_semi"
        )
        return nodes.select(
            *block_keys,
            side,
            row_number()
            .over(Window.partitionBy(*block_keys).orderBy(side))
            .alias("place"),
        )

    diagonal = (
        rank_nodes("l", in_first_column)
        .join(rank_nodes("r", in_first_row), [*block_keys, "place"])
        .filter("place > 1")
    )
    return union_all(
        pairs.select("l", "r", "w")
        for pairs in (leading.filter(in_first_row & in_first_column), diagonal)
    )


def _match_top_pairs(pairs: DataFrame) -> DataFrame:
    """Greedily match the top `VISITED_AT_ONCE` pairs in order. Later pairs cannot affect these matches."""

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matched_left, matched_right = set(), set()
        for batch in batches:
            endpoints = (
                (
                    batch[side].cast(pa.binary())
                    if batch[side].type == pa.string()
                    else batch[side]
                )
                for side in "lr"
            )
            accepted = []
            for index, (left, right) in enumerate(
                zip(*(values.to_pylist() for values in endpoints))
            ):
                if left not in matched_left and right not in matched_right:
                    matched_left.add(left)
                    matched_right.add(right)
                    accepted.append(index)
            yield batch.take(pa.array(accepted, pa.int64()))

    order_by = [desc("w"), "l", "r"]
    top_pairs = pairs.orderBy(*order_by).limit(VISITED_AT_ONCE)
    return (
        top_pairs.coalesce(1)
        .sortWithinPartitions(*order_by)
        .mapInArrow(match_batches, pairs.schema)
    )


def greedy_matching(pairs: DataFrame, left: str, right: str, weight: str) -> DataFrame:
    """Compute a greedy matching of the distinct `pairs`: order by descending `weight`, then `left`, then `right`,
    and accept each pair whose endpoints are both still unmatched.

    Each iteration accepts all guaranteed matches, resolving whole blocks of ties at once, and drops conflicting pairs.
    That usually removes most remaining pairs. In a chain or a block of near ties, each match depends on the previous
    one, so the iteration then scans a bounded number of the top remaining pairs in order and drops their conflicts too.
    """
    remaining = materialize(pairs.select(left, right, weight).toDF("l", "r", "w"))
    accepted = [remaining.limit(0)]

    def drop_conflicting_pairs(candidates: DataFrame, matches: DataFrame) -> DataFrame:
        unmatched_left = lookup_join(
            candidates, matches.select("l"), ["l"], "left_anti"
        )
        return materialize(
            lookup_join(
                unmatched_left, matches.select("r"), ["r"], "left_anti", like=candidates
            )
        )

    while not remaining.isEmpty():
        with materialized(_leading_pairs(remaining)) as leading:
            accepted.append(materialize(_find_guaranteed_matches(leading)))
        remaining = drop_conflicting_pairs(remaining, accepted[-1])
        if not remaining.isEmpty():
            accepted.append(materialize(_match_top_pairs(remaining)))
            remaining = drop_conflicting_pairs(remaining, accepted[-1])
    return union_all(accepted).toDF(left, right, weight)
