"""Connected components for graphs with long node ids that are mostly small cliques and stars, as in deduplication."""

from __future__ import annotations

from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, coalesce, explode, expr

from stridelake.llm.arrays import Batches
from stridelake.operators.joins import lookup_join
from stridelake.sources.scratch import Store

EDGE_SCHEMA = "node long, parent long"

_BATCHES_PER_CHUNK = 100


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map each node below `num_nodes` to the smallest node in its component, given edges from `left` to `right`."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def contract_to_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Contract each component to a star rooted at its smallest node. Return the non-root nodes and their roots."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = find_component_roots(
        len(nodes), endpoints[: len(left)], endpoints[len(left) :]
    )
    children = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[children], nodes[roots[children]]


def _contract_edges(batches: Batches) -> Batches:
    batches = iter(batches)
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        nodes, parents = contract_to_stars(
            edges["node"].to_numpy(), edges["parent"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "parent": parents})


def find_connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Label every `node` in `edges` (node, parent) with `root`, the smallest node in its component.

    In each iteration, tasks contract their local edges to stars. Nodes with conflicting labels then link to their
    smallest parent, and edges jump to their grandparents. This repeats until only stars remain, which takes two or
    three iterations for cliques and O(log n) for chains. A star's members are never collected at its root.
    """
    while True:
        edges = store(edges.mapInArrow(_contract_edges, EDGE_SCHEMA))
        endpoints = edges.select(
            expr("stack(2, node, parent, parent, parent)").alias("node", "root")
        )
        labels = endpoints.groupBy("node").agg(
            F.min("root").alias("root"), F.max("root").alias("worst")
        )
        conflicts = store(labels.filter("root != worst").drop("worst"))
        if conflicts.isEmpty():
            return labels.drop("worst")
        with_grandparents = lookup_join(
            edges, conflicts.toDF("parent", "above"), ["parent"], "left"
        )
        parents = array_compact(array(coalesce("above", "parent"), "root"))
        edges = with_grandparents.join(conflicts, "node", "left").select(
            "node", explode(parents).alias("parent")
        )
