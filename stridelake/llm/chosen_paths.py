"""Set similarity search with the Chosen Path algorithm (Christiani, Pagh and Sivertsen, 2018).

Each set is represented by 128 MinHash samples; two sets match on a sample with probability equal to their Jaccard
similarity. A run starts with all sets in one bucket and splits it on an average of 1 / threshold randomly chosen
samples, so a similar pair is expected to share at least one child bucket. Oversized buckets are split again, and
small ones are searched by brute force using one byte per sample. As many independent runs as the target recall
requires execute in parallel.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    forall,
    get,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from stridelake.llm.arrays import Batches, as_binary
from stridelake.llm.components import EDGE_SCHEMA, contract_to_stars
from stridelake.operators.joins import fits_broadcast, lookup_join
from stridelake.operators.rows import union_all
from stridelake.sources.scratch import Store

NUM_SAMPLES = 128

_DENSITY_PROBES = 12
_COMPARISONS_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class ChosenPathSearch:
    """Search parameters that find a pair of similarity `threshold` with probability `recall`, even at `max_depth`.

    Recall is much higher for more similar pairs, and for typical pairs that share a small bucket after one split.
    """

    threshold: float = 0.8
    recall: float = 0.999
    bucket_size: int = 512
    max_depth: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1 - (1 - self.threshold) ** NUM_SAMPLES
        ):
            raise ValueError(
                "threshold must lie in (0, 1], and recall in (0, 1) and within reach of the samples"
            )

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial PMF of the number of matching samples for a pair exactly at the threshold."""
        p, q = self.threshold, 1 - self.threshold
        return np.array(
            [
                math.comb(NUM_SAMPLES, k) * p**k * q ** (NUM_SAMPLES - k)
                for k in range(NUM_SAMPLES + 1)
            ]
        )

    def min_agreement(self) -> int:
        """Return how many matching samples a candidate pair needs. This uses 1% of the false negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_odds()), (1 - self.recall) / 100)
        )

    def runs(self) -> int:
        """Return the fewest runs that reach `recall`, from the survival probability of a pair's branching process."""
        frac_part, int_part = math.modf(1 / self.threshold)
        match_counts, p_survival = np.arange(NUM_SAMPLES + 1), np.ones(NUM_SAMPLES + 1)
        for _ in range(self.max_depth):
            p_extinction = 1 - p_survival * match_counts / NUM_SAMPLES
            p_survival = 1 - p_extinction**int_part * (
                1 - frac_part + frac_part * p_extinction
            )
        weights = self._agreement_odds() * (match_counts >= self.min_agreement())
        return next(
            num_runs
            for num_runs in count(1)
            if weights @ (1 - (1 - p_survival) ** num_runs) >= self.recall
        )


def sample_tokens(
    tokens: np.ndarray, offsets: np.ndarray, seed: int
) -> dict[str, pa.Array]:
    """Compute the MinHash `samples` (four bytes each) and `signature` (one byte each) per segment of hashed tokens."""
    multipliers = np.random.default_rng(seed).integers(
        1 << 64, size=NUM_SAMPLES, dtype=np.uint64
    ) | np.uint64(1)
    minhashes = np.empty((len(offsets) - 1, NUM_SAMPLES), np.uint64)
    permuted = np.empty_like(tokens)
    for column, multiplier in enumerate(multipliers):
        minhashes[:, column] = np.minimum.reduceat(
            np.multiply(tokens, multiplier, out=permuted), offsets[:-1]
        )
    row_offsets = np.arange(len(offsets)) * NUM_SAMPLES
    return {
        "samples": as_binary(minhashes.astype("<u4"), row_offsets),
        "signature": as_binary(minhashes.astype("u1"), row_offsets),
    }


def _get_sample(samples: Column, index: Column) -> Column:
    return substring(samples, index * 4 + 1, 4)


def _split_buckets(members: DataFrame, threshold: float) -> DataFrame:
    """Assign each member to its child buckets. The samples that a bucket splits on depend only on its path."""
    frac_part, int_part = math.modf(1 / threshold)
    num_branches = (pmod(xxhash64("path"), lit(1 << 20)) < frac_part * (1 << 20)).cast(
        "int"
    ) + int(int_part)
    sample_index = pmod(xxhash64("path", "branch"), lit(NUM_SAMPLES)).cast("int")
    exploded = members.withColumn("branch", explode(sequence(lit(1), num_branches)))
    child_path = xxhash64("path", "branch", _get_sample(col("samples"), sample_index))
    return exploded.select("node", "samples", "probed", child_path.alias("path"))


def _crowded(members: DataFrame, search: ChosenPathSearch, probing: bool) -> DataFrame:
    """Return the buckets that are too large for brute force, with their minimum node id and a `dense` flag.

    In a dense bucket all probed members are similar to the first probe, so splitting would barely shrink it.
    """

    def matches_first_probe(probe: Column) -> Column:
        indices = sequence(lit(0), lit(NUM_SAMPLES - 1))
        matches = F.filter(
            indices,
            lambda index: _get_sample(probe, index)
            == _get_sample(get("probes", 0), index),
        )
        return size(matches) >= search.min_agreement()

    probes = sort_array(collect_list(when(col("probed"), col("samples")))).alias(
        "probes"
    )
    is_dense = (size("probes") >= _DENSITY_PROBES // 2) & forall(
        "probes", matches_first_probe
    )
    buckets = members.groupBy("path").agg(
        F.count("*").alias("members"), F.min("node").alias("parent"), probes
    )
    oversized = buckets.filter(col("members") > search.bucket_size)
    return oversized.withColumn("dense", is_dense if probing else lit(False)).drop(
        "probes"
    )


def _count_matching_samples(signatures: np.ndarray) -> np.ndarray:
    """Count the matching samples for every pair of signatures. Large buckets are compared in chunks of samples."""
    by_sample = np.ascontiguousarray(signatures.T)
    chunk_size = _COMPARISONS_PER_CHUNK // len(signatures) ** 2 + 1
    chunks = (
        by_sample[start : start + chunk_size]
        for start in range(0, NUM_SAMPLES, chunk_size)
    )
    return sum(
        (chunk[:, :, None] == chunk[:, None, :]).view("u1").sum(axis=0, dtype="u1")
        for chunk in chunks
    )


def _brute_force_edges(
    members: DataFrame, sets: DataFrame, min_agreement: int
) -> DataFrame:
    """Return edges that connect members of a small bucket whose signatures share at least `min_agreement` samples."""

    def find_edges(batches: Batches) -> Batches:
        for batch in batches:
            flattened = batch["bucket"].flatten()
            nodes = flattened.field("node").to_numpy()
            signatures = np.frombuffer(
                b"".join(flattened.field("signature").to_pylist()), "u1"
            ).reshape(-1, NUM_SAMPLES)
            edges = [np.empty((2, 0), np.int64)]
            for start, end in pairwise(batch["bucket"].offsets.to_pylist()):
                left, right = np.nonzero(
                    _count_matching_samples(signatures[start:end]) >= min_agreement
                )
                if len(left) > end - start:
                    edges.append(
                        contract_to_stars(nodes[start + left], nodes[start + right])
                    )
            yield pa.record_batch(
                list(contract_to_stars(*np.concatenate(edges, axis=1))),
                names=["node", "parent"],
            )

    # Different runs often produce identical buckets, so deduplicate them before searching.
    buckets = members.groupBy("path").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    distinct_buckets = (
        buckets.filter(size("nodes") > 1)
        .groupBy("nodes")
        .agg(F.min("path").alias("path"))
    )
    with_signatures = distinct_buckets.select(
        "path", explode("nodes").alias("node")
    ).join(sets, "node")
    grouped = with_signatures.groupBy("path").agg(
        collect_list(struct("node", "signature")).alias("bucket")
    )
    return grouped.select("bucket").mapInArrow(find_edges, EDGE_SCHEMA)


def find_candidate_edges(
    sets: DataFrame, search: ChosenPathSearch, store: Store
) -> DataFrame:
    """Return edges that connect all candidate pairs in the materialized `sets` (node, samples, signature).

    Each bucket produces fewer edges than it has members. If a bucket stays oversized, because it is dense or
    `max_depth` is reached, all its members are connected, so the size limit never drops a pair.
    """
    roots = array(
        *(xxhash64(lit(search.seed), lit(run)) for run in range(search.runs()))
    )
    samples = sets.select("node", "samples")
    frontier = samples.select(
        "*", lit(False).alias("probed"), explode(roots).alias("path")
    )
    small_dfs = []
    unsplit_dfs = []
    for depth in range(1, search.max_depth + 1):
        children = _split_buckets(frontier, search.threshold)
        oversized = store(_crowded(children, search, probing=depth > 1))
        if oversized.isEmpty():
            small_dfs.append(children.select("node", "path"))
            break
        joined = lookup_join(children, oversized, ["path"], "left")
        small_dfs.append(joined.filter(isnull("members")).select("node", "path"))
        if depth == search.max_depth or oversized.filter("NOT dense").isEmpty():
            unsplit_dfs.append(joined)
            break
        unsplit_dfs.append(joined.filter("dense"))
        sparse_members = joined.filter("NOT dense")
        if depth == 1 and not fits_broadcast(oversized):
            # The join shuffles every set once per path. Few need their samples, so drop them and join them back after.
            sparse_members = sparse_members.drop("samples").join(samples, "node")
        is_probe = pmod(xxhash64("node", "path"), col("members")) < _DENSITY_PROBES
        frontier = store(
            sparse_members.select("node", "samples", is_probe.alias("probed"), "path")
        )
    star_edges = [
        members.select("node", "parent").filter("node != parent")
        for members in unsplit_dfs
    ]
    return store(
        union_all(
            [
                _brute_force_edges(union_all(small_dfs), sets, search.min_agreement()),
                *star_edges,
            ]
        )
    )
