"""Self-join documents on the Jaccard similarity of their word n-grams, and remove near-duplicates.

Identical texts are deduplicated first. Chosen Path search then groups candidate texts into neighbourhoods. Within
each neighbourhood, every link is verified against the full shingle sets, so there are no false positives.

Text is lower-cased and tokenized on whitespace. A text shorter than the shingle width forms a single shingle, so it
only matches texts with the same words. Null, empty and blank texts all match each other. Duplicate rows are linked
like any other exact duplicates.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    first,
    isnull,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from stridelake.llm.arrays import Batches, run_starts, slice_batches
from stridelake.llm.chosen_paths import (
    ChosenPathSearch,
    find_candidate_edges,
    sample_tokens,
)
from stridelake.llm.components import find_connected_components
from stridelake.llm.neighbourhoods import find_exact_links
from stridelake.llm.words import cast_id_to_long, sanitize_text, hash_shingles
from stridelake.operators.joins import lookup_join
from stridelake.operators.rows import keep_first_per_key
from stridelake.operators.sieve import split_by_bloom_filter
from stridelake.sources.scratch import materialize, working_tables

BLOCK_SHINGLES = 500_000

_SKETCH_SLICE_BYTES = 1 << 18


def _text_digest() -> Column:
    return unhex(substring(sha2(sanitize_text(), 256), 1, 32)).alias("digest")


def _deduplicate_texts(docs: DataFrame, width: int, seed: int) -> DataFrame:
    def compute_sketches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, max_bytes=_SKETCH_SLICE_BYTES):
            samples = sample_tokens(*hash_shingles(batch["text"], width), seed)
            yield pa.record_batch(
                {"digest": batch["digest"], "doc_id": batch["doc_id"]} | samples
            )

    schema = "digest binary, doc_id long, samples binary, signature binary"
    sketches = docs.select(
        _text_digest(), cast_id_to_long(), sanitize_text()
    ).mapInArrow(compute_sketches, schema)
    sketch_aggs = [first(name).alias(name) for name in ("samples", "signature")]
    texts = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies"), *sketch_aggs
    )
    return texts.withColumn("node", monotonically_increasing_id())


def _build_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    def to_shingle_sets(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            tokens, offsets = hash_shingles(batch["text"], width)
            sorted_hashes = (
                np.sort(tokens[start:end]) for start, end in pairwise(offsets)
            )
            sets = [hashes[run_starts(hashes)] for hashes in sorted_hashes]
            set_columns = {
                "size": [len(hashes) for hashes in sets],
                "tokens": [hashes.tobytes() for hashes in sets],
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("root", "node", "copies")} | set_columns
            )

    schema = "root long, node long, copies long, size long, tokens binary"
    return texts.select("root", "node", "copies", "text").mapInArrow(
        to_shingle_sets, schema
    )


def _cluster_similar_texts(
    docs: DataFrame, width: int, search: ChosenPathSearch, block_shingles: int
) -> DataFrame:
    """Return `digest`, `class_id`, `n_links` and `first` for each text with an exact or near duplicate.

    `first` marks the representative text of each cluster.
    """
    with working_tables() as store:
        texts = store(_deduplicate_texts(docs, width, search.seed))
        nodes = texts.drop("samples", "signature")
        candidates = store(
            nodes.join(
                find_connected_components(
                    find_candidate_edges(texts, search, store), store
                ),
                "node",
            )
        )
        prefiltered, _ = split_by_bloom_filter(
            docs.select(_text_digest(), sanitize_text()), candidates, ["digest"], store
        )
        shingle_sets = store(
            _build_shingle_sets(
                prefiltered.dropDuplicates(["digest"]).join(candidates, "digest"), width
            )
        )

        links = find_exact_links(shingle_sets, search.threshold, block_shingles, store)
        roots = find_connected_components(
            links.filter(col("parent").isNotNull()).select("node", "parent"), store
        )
        link_counts = nodes.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        members = link_counts.join(roots, "node", "left").select(
            "digest",
            "doc_id",
            coalesce("root", "node").alias("root"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
        members = store(members.filter("n_links > 0"))
        representative = F.min(struct(isnull("doc_id"), "doc_id", "digest")).alias(
            "first"
        )
        clusters = lookup_join(
            members, store(members.groupBy("root").agg(representative)), ["root"]
        )
        is_first = (col("digest") == col("first.digest")).alias("first")
        return materialize(
            clusters.select(
                "digest", col("first.doc_id").alias("class_id"), "n_links", is_first
            )
        )


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    search: ChosenPathSearch = ChosenPathSearch(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `class_id` and `n_links` (the number of other similar rows) for every input row.

    Two rows are similar if their sets of `width`-word shingles have a Jaccard similarity of at least
    `search.threshold`. Clusters are the connected components of the similarity graph. `class_id` is the smallest id
    in the cluster, and is null only if all its ids are null. Other columns are ignored, and empty input produces
    empty output. `block_shingles` bounds per-task memory without affecting the result.
    """
    clusters = _cluster_similar_texts(docs, width, search, block_shingles)
    joined = lookup_join(
        materialize(docs.select(cast_id_to_long(), _text_digest())),
        clusters,
        ["digest"],
        "left",
    )
    return joined.select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, search: ChosenPathSearch = ChosenPathSearch()
) -> DataFrame:
    """Keep the row with the smallest id in each `jaccard_join` cluster, preserving all columns regardless of name."""
    clusters = _cluster_similar_texts(docs, width, search, BLOCK_SHINGLES)
    candidates, unique_docs = split_by_bloom_filter(
        docs.select(_text_digest(), struct("*").alias("doc")), clusters, ["digest"]
    )
    order = [asc_nulls_last("doc.doc_id"), xxhash64(col("doc").cast("string"))]
    deduplicated = keep_first_per_key(candidates, ["digest"], order).join(
        clusters.filter(~col("first")), "digest", "left_anti"
    )
    return unique_docs.unionByName(deduplicated).select("doc.*")
