"""Sample sources according to target weights and partition the resulting mix into shuffled shards.

Each document gets a seeded sampling hash (`lot`), which orders each source randomly. A source contributes full
epochs plus a partial epoch that ends at its word quota. Hash ranges form blocks. A binary tree over the shards
splits the per-source block quotas by multivariate hypergeometric sampling, so shards get equal block counts with
the source proportions of a full shuffle. Each split is deterministic given the seed, so tasks assign shards to their
rows independently and the text is shuffled only once. No step collects an entire source into a single task.

A document's size is its word count, split on ASCII whitespace. Documents with no words are never sampled. Null is
treated as a separate source. Duplicate rows count as separate documents, but share a hash and are sampled together.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    explode_outer,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from stridelake.sources.scratch import materialize

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Sequence[float]]

# One row per source is collected to the driver and broadcast, so inputs with more sources are rejected.
MAX_SOURCES = 200_000

_SAMPLING_HASH_BITS = 62
_STEP_BITS = 8
_MAX_BLOCKS = 500_000_000
_MAX_DEFAULT_SHARDS = 1 << 16
_DEFAULT_SHARD_WORDS = 4_000_000
_QUOTA_SCHEMA = pa.schema(
    {"source": pa.string(), "target": pa.float64()}
    | dict.fromkeys(
        ["number", "source_size", "epochs", "rest", "cut_lot", "cut_taken", "cut_size"],
        pa.int64(),
    )
    | dict.fromkeys(
        ["lots_per_block", "epoch_blocks", "blocks", "stride", "shift"], pa.int64()
    )
)


def allocate_by_weight(
    total: Fraction, weights: Sequence[float], limits: Sequence[Fraction]
) -> list[Fraction]:
    """Allocate `total` in proportion to `weights`, capping each allocation at its limit and redistributing the excess."""
    weights = [Fraction(weight) for weight in weights]
    allocations = [Fraction(0)] * len(limits)
    remaining_weight = sum(weights)
    for i in sorted(np.flatnonzero(weights), key=lambda i: limits[i] / weights[i]):
        allocations[i] = min(limits[i], total * weights[i] / remaining_weight)
        total = total - allocations[i]
        remaining_weight = remaining_weight - weights[i]
    return allocations


def assign_blocks_to_shards(
    quotas: np.ndarray,
    shards: int,
    seed: int,
    sources: np.ndarray,
    block_ids: np.ndarray,
) -> np.ndarray:
    """Return the shard for each block, identified by its source and its index within that source's quota."""
    total_blocks = int(quotas.sum())
    shard_ids = np.zeros(len(block_ids), np.int32)
    stack = [(0, shards, quotas, np.arange(len(block_ids)), block_ids)]
    while stack:
        low, high, node_quotas, rows, block_ids = stack.pop()
        if high - low == 1 or not len(rows):
            shard_ids[rows] = low
            continue
        middle = (low + high) // 2
        n_left_blocks = total_blocks * middle // shards - total_blocks * low // shards
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(node_quotas, n_left_blocks)
        right_offsets = block_ids - left_quotas[sources[rows]]
        stack.append(
            (
                low,
                middle,
                left_quotas,
                rows[right_offsets < 0],
                block_ids[right_offsets < 0],
            )
        )
        stack.append(
            (
                middle,
                high,
                node_quotas - left_quotas,
                rows[right_offsets >= 0],
                right_offsets[right_offsets >= 0],
            )
        )
    return shard_ids


def _measure_and_hash_docs(
    docs: DataFrame, seed: int, *columns: Column | str
) -> DataFrame:
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(
        col("source").cast("string").alias("source"),
        regexp_count(text, lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("size"),
        shiftrightunsigned(
            xxhash64(lit(seed), "doc_id", text), 64 - _SAMPLING_HASH_BITS
        ).alias("lot"),
        *columns,
    )


def _join_quotas(df: DataFrame, quotas: list[dict]) -> DataFrame:
    quotas_df = df.sparkSession.createDataFrame(
        pa.Table.from_pylist(quotas, _QUOTA_SCHEMA)
    ).withColumnRenamed("source", "of")
    return df.join(broadcast(quotas_df), col("source").eqNullSafe(col("of"))).drop("of")


def _find_sampling_cutoffs(sizes: DataFrame, quotas: list[dict]) -> list[dict]:
    """Add the cutoff hash that ends each source's partial epoch, and the number of words sampled at that hash.

    Each radix selection pass resolves eight more bits among the rows matching the current prefix, until a single
    hash remains per source. A billion documents take about five passes over the narrow `sizes` table.
    """
    quotas = [
        quota | {"cut_lot": 0, "cut_taken": quota["rest"], "cut_size": 1}
        for quota in quotas
    ]
    for remaining_bits in range(_SAMPLING_HASH_BITS, 0, -_STEP_BITS):
        matches_prefix = shiftright("lot", remaining_bits) == shiftright(
            "cut_lot", remaining_bits
        )
        bucket = shiftright("lot", max(remaining_bits - _STEP_BITS, 0)).alias("part")
        buckets = (
            _join_quotas(sizes, quotas)
            .filter(matches_prefix & (col("rest") > 0))
            .groupBy("number", "cut_taken", bucket)
        )
        stats = buckets.agg(
            F.sum("size").alias("words"),
            F.min("lot").alias("least"),
            F.max("lot").alias("greatest"),
        )
        words_before = F.sum("words").over(
            Window.partitionBy("number").orderBy("part")
        ) - col("words")
        cutoffs = (
            stats.withColumn("missing", col("cut_taken") - words_before)
            .filter("missing BETWEEN 1 AND words")
            .collect()
        )
        for cutoff in cutoffs:
            quotas[cutoff.number] |= {
                "cut_lot": cutoff.least,
                "cut_taken": cutoff.missing,
                "cut_size": cutoff.words,
            }
        if all(cutoff.least == cutoff.greatest for cutoff in cutoffs):
            break
    return quotas


def _plan_blocks(quota: dict, block_words: int, seed: int) -> dict:
    """Compute a source's exact block count and an affine permutation of its blocks."""
    epoch_blocks = max(1, math.ceil(quota["source_size"] / block_words))
    hashes_per_block = -(-(1 << _SAMPLING_HASH_BITS) // epoch_blocks)
    n_blocks = quota["epochs"] * epoch_blocks + (
        quota["cut_lot"] // hashes_per_block + 1 if quota["rest"] else 0
    )
    start, shift = (
        np.random.default_rng([seed, quota["number"]])
        .integers(n_blocks + 1, size=2)
        .tolist()
    )
    stride = next(stride for stride in count(start) if math.gcd(stride, n_blocks) == 1)
    return dict(
        lots_per_block=hashes_per_block,
        epoch_blocks=epoch_blocks,
        blocks=n_blocks,
        stride=stride,
        shift=shift,
    )


@dataclass(frozen=True)
class MixPlan:
    """A sampling and sharding plan. Results are deterministic for the same rows and seed, regardless of partitioning."""

    docs: DataFrame
    sizes: DataFrame
    quotas: list[dict]
    shards: int
    seed: int

    def _draw(self, df: DataFrame) -> DataFrame:
        """Explode each row by sampled epoch, adding words `taken` and `shard`. Unsampled rows appear once, with nulls."""
        block_quotas = np.array([quota["blocks"] for quota in self.quotas], np.int64)
        shards, seed = self.shards, self.seed

        @arrow_udf("int")
        def assign_shard(sources: pa.Array, block_ids: pa.Array) -> pa.Array:
            shard_ids = assign_blocks_to_shards(
                block_quotas,
                shards,
                seed,
                sources.to_numpy(),
                block_ids.fill_null(0).to_numpy(),
            )
            return pa.array(
                shard_ids, mask=block_ids.is_null().to_numpy(zero_copy_only=False)
            )

        in_partial_epoch = (col("rest") > 0) & (col("lot") <= col("cut_lot"))
        epochs = col("epochs") + in_partial_epoch.cast("long")
        epoch = explode_outer(when(epochs > 0, sequence(lit(0), epochs - 1)))
        at_cutoff = (col("epoch") == col("epochs")) & (col("lot") == col("cut_lot"))
        sampled_words = when(at_cutoff, expr("size * cut_taken div cut_size")).when(
            col("epoch") >= 0, col("size")
        )
        block_id = expr(
            "((epoch * epoch_blocks + lot div lots_per_block) * stride + shift) % greatest(blocks, 1)"
        )
        exploded = _join_quotas(df, self.quotas).withColumn("epoch", epoch)
        return exploded.withColumns(
            {"taken": sampled_words, "shard": assign_shard("number", block_id)}
        )

    def report(self) -> DataFrame:
        """Return one row per input row: `doc_id`, `size`, the source's `source_size` and `target`, the words `taken`
        across all epochs, `source`, and the `first_shard` and `last_shard` containing the document.

        In this report, a source's last document is counted only up to the word quota.
        """
        shard = when(col("taken") > 0, col("shard"))
        columns = ["doc_id", "size", "source_size", "target"]
        totals = (
            self._draw(self.sizes)
            .groupBy("row", "source", *columns)
            .agg(
                coalesce(F.sum("taken"), lit(0)).alias("taken"),
                F.min(shard).alias("first_shard"),
                F.max(shard).alias("last_shard"),
            )
        )
        return totals.select(*columns, "taken", "source", "first_shard", "last_shard")

    def documents(self, with_places: bool = True) -> DataFrame:
        """Return the upsampled or downsampled input rows, with one randomly ordered partition per shard.

        Texts are never truncated: a source's last document is included if at least half of it fits the quota.
        `with_places` adds `shard`, `sort_key` (the order within the shard) and `epoch`, overwriting any input
        columns with those names.
        """
        exploded = self._draw(
            _measure_and_hash_docs(self.docs, self.seed, struct("*").alias("doc"))
        )
        before_cutoff = (col("epoch") < col("epochs")) | (col("lot") < col("cut_lot"))
        fits_quota = col("epoch").isNotNull() & (
            before_cutoff | (2 * col("cut_taken") >= col("cut_size"))
        )
        sampled = exploded.filter(
            fits_quota & col("doc.text").cast("string").rlike(r"[^\x20\x09-\x0D]")
        )
        with_sort_key = sampled.select(
            "doc", "shard", xxhash64("lot", "epoch").alias("sort_key"), "epoch"
        )
        sharded = with_sort_key.repartitionById(
            self.shards, "shard"
        ).sortWithinPartitions("sort_key")
        doc = col("doc")
        for name in ("shard", "sort_key", "epoch") if with_places else ():
            doc = doc.withField(name, col(name))
        return sharded.select(doc.alias("doc")).select("doc.*")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_epochs: float = 4.0,
    shards: int | None = None,
    block_words: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix with `scale` times the total word count of `docs`, which must also have a `source` column.

    `weights` is either a mapping from source to weight (missing sources get 0) or a function that takes all sources,
    sorted by code point with null last, and returns their weights. Each source is capped at `max_epochs` times its
    word count. By default, shards hold about four million words each, growing larger once the count reaches 65,536.
    Empty input produces an empty mix.
    """
    sizes = materialize(
        _measure_and_hash_docs(
            docs, seed, "doc_id", monotonically_increasing_id().alias("row")
        )
    )
    totals = (
        sizes.groupBy("source")
        .agg(F.sum("size"))
        .orderBy(asc_nulls_last("source"))
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"there are more than {MAX_SOURCES} sources; group them before mixing"
        )
    sources = [row[0] for row in totals]
    word_counts = [row[1] for row in totals]
    source_weights = (
        list(weights(sources))
        if callable(weights)
        else [weights.get(source, 0) for source in sources]
    )
    if (
        len(source_weights) != len(sources)
        or min([scale, max_epochs, *source_weights]) < 0
    ):
        raise ValueError(
            "every source needs a weight, and no weight, scale or number of epochs may be negative"
        )

    limits = [Fraction(max_epochs) * size for size in word_counts]
    targets = allocate_by_weight(
        Fraction(scale) * sum(word_counts), source_weights, limits
    )
    quotas = []
    for source_idx, (source, size, target, limit) in enumerate(
        zip(sources, word_counts, targets, limits)
    ):
        epochs, remainder = divmod(min(round(target), math.floor(limit)), max(size, 1))
        quotas.append(
            dict(
                number=source_idx, source=source, source_size=size, target=float(target)
            )
        )
        quotas[-1] |= {"epochs": epochs, "rest": remainder}

    block_words = max(block_words, math.ceil(sum(targets) / _MAX_BLOCKS))
    quotas = [
        quota | _plan_blocks(quota, block_words, seed)
        for quota in _find_sampling_cutoffs(sizes, quotas)
    ]
    shards = shards or min(
        sum(targets) // _DEFAULT_SHARD_WORDS + 1, _MAX_DEFAULT_SHARDS
    )
    return MixPlan(docs, sizes, quotas, shards, seed)
