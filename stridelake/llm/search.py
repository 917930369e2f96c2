"""Exact BM25 top-k search over a sharded inverted index, pruned by block-max WAND (Ding and Suel, 2011).

All posting lists in a shard share the same block boundaries, at 128 documents per block. This lets the WAND check,
whether a score upper bound can beat a query's k-th best score, be vectorized across queries: a block's postings are
scored only for queries whose block-max bound passes. Shards score with corpus-wide statistics, so merging their
results gives the exact top k. Blocks and query batches are both grouped by topic, so the bounds prune most blocks in
other languages, and the terms shared by a block and a batch are dense. The leading blocks, which hold each topic's
longest documents, are searched first. Their hits set the initial score thresholds for every shard.

Terms are lower-cased runs of ASCII letters, digits and non-ASCII characters. A document's score is the sum, over a
query's words, of ln(1 + (N - df + 0.5) / (df + 0.5)) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * length / mean)).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    get,
    lit,
    log1p,
    pmod,
    xxhash64,
)

from stridelake.llm.arrays import (
    Batches,
    as_binary,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_starts,
    slice_batches,
)
from stridelake.llm.topics import Topics, fit_topics
from stridelake.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    cast_id_to_long,
    sanitize_text,
)
from stridelake.operators.joins import lookup_join
from stridelake.sources import files
from stridelake.sources.scratch import (
    materialize,
    materialized,
    scratch_folder,
    working_tables,
)

Saturation = Callable[[np.ndarray, np.ndarray], np.ndarray]

RESULT_SCHEMA = "query_id long, rank int, doc_id long, score double"

_BLOCK_SCHEMA = (
    "doc_ids array<long>, lengths array<long>, terms binary, df binary, max_tf binary, slots binary, tf binary,"
    " leads boolean"
)
_HIT_SCHEMA = "query_id long, doc_ids array<long>, scores array<double>"
_QUERY_TERM_SCHEMA = "query_id long, topic long, term long, uses long, load double"
_BLOCK_DOCUMENTS = 128
_BLOCK_BYTES = 4 << 20
_SCORE_DECIMALS = 6
_SCORE_TOLERANCE = 10.0**-_SCORE_DECIMALS

# The cost of adding one posting to one query's score, in matrix product cells. Each block uses it to choose how
# many of a batch's most frequent terms to score with a dense matrix product.
_POSTING_COST = 150
_MAX_COMMON_TERMS = 768

_QUERY_POSTING_DTYPE = np.dtype([("query", np.int64), ("weight", np.float64)])


def _build_postings(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each posting's term, text index and term frequency, sorted by term, and the length of each text."""
    words = TokenizedTexts(texts, ALPHANUMERIC)
    terms, term_indices = np.unique(words.hashes().view(np.int64), return_inverse=True)
    posting_keys, frequencies = np.unique(
        term_indices * len(texts) + owners(words.offsets), return_counts=True
    )
    return (
        terms[posting_keys // len(texts)],
        posting_keys % len(texts),
        frequencies,
        np.diff(words.offsets),
    )


def _pack_ints(values: np.ndarray) -> bytes:
    return values.astype(np.min_scalar_type(values.max(initial=0))).tobytes()


def _unpack_ints(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // count if count else 1}").astype(
        np.int64
    )


def _group_into_blocks(
    batch: pa.RecordBatch, topics: Topics
) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Yield each block of documents and whether it is a leading block, holding its topic's longest documents."""
    topic_ids = topics.of(batch["text"])
    order = np.lexsort((-pc.binary_length(batch["text"]).to_numpy(), topic_ids))
    for rows in np.split(order, run_starts(topic_ids[order])[1:]):
        for start in range(0, len(rows), _BLOCK_DOCUMENTS):
            for block in slice_batches(
                [batch.take(rows[start : start + _BLOCK_DOCUMENTS])],
                max_bytes=_BLOCK_BYTES,
            ):
                yield block, start == 0


def _build_inverted_blocks(batches: Batches, topics: Topics) -> Batches:
    """Build index blocks, grouping documents by topic and similar length to keep the block-max bounds tight."""
    for batch in batches:
        for block, is_leading in _group_into_blocks(batch, topics):
            terms, slots, frequencies, lengths = _build_postings(block["text"])
            list_starts = run_starts(terms)
            yield pa.record_batch(
                {
                    "doc_ids": [block["doc_id"].to_numpy()],
                    "lengths": [lengths],
                    "terms": [terms[list_starts].tobytes()],
                    "df": [_pack_ints(np.diff(list_starts, append=len(terms)))],
                    "max_tf": [
                        _pack_ints(np.maximum.reduceat(frequencies, list_starts))
                    ],
                    "slots": [_pack_ints(slots)],
                    "tf": [_pack_ints(frequencies)],
                    "leads": [is_leading],
                }
            )


def _compute_posting_list_lengths(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "terms", 8 << 20):
        terms = np.frombuffer(b"".join(batch["terms"].to_pylist()), np.int64)
        list_lengths = pa.table(
            {
                "term": terms,
                "df": _unpack_ints(b"".join(batch["df"].to_pylist()), len(terms)),
            }
        )
        sums = list_lengths.group_by("term", use_threads=False).aggregate(
            [("df", "sum")]
        )
        yield from sums.rename_columns({"df_sum": "df"}).to_batches()


@dataclass(frozen=True)
class InvertedIndex:
    """Materialized index `blocks`, with one shard per partition, and corpus-wide statistics."""

    blocks: DataFrame
    frequencies: DataFrame
    documents: int
    mean_length: float
    topics: Topics


def build_index(docs: DataFrame) -> InvertedIndex:
    """Index all rows with non-null ids. Empty texts and duplicates count as documents; extra columns are ignored."""
    valid_docs = docs.select(cast_id_to_long(), sanitize_text()).filter(
        col("doc_id").isNotNull()
    )
    topics = fit_topics(valid_docs)
    blocks = materialize(
        valid_docs.mapInArrow(
            lambda batches: _build_inverted_blocks(batches, topics), _BLOCK_SCHEMA
        )
    )
    partial_freqs = blocks.select("terms", "df").mapInArrow(
        _compute_posting_list_lengths, "term long, df long"
    )
    doc_freqs = materialize(partial_freqs.groupBy("term").agg(F.sum("df").alias("df")))
    num_docs, num_words = (
        blocks.select(explode("lengths").alias("words"))
        .agg(F.count("*"), F.sum("words"))
        .first()
    )
    return InvertedIndex(
        blocks, doc_freqs, num_docs, num_words / num_docs if num_words else 1.0, topics
    )


class TopK:
    """Accumulate the top `k` hits for each query, breaking ties by the smaller document id."""

    def __init__(self, k: int) -> None:
        self.k, self.kept, self.waiting = k, 0, 0
        self.parts = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]

    def add(self, queries: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray) -> bool:
        """Buffer hits and return whether the buffer is large enough to be compacted with `settle`."""
        self.parts.append((queries, doc_ids, scores))
        self.waiting += len(queries)
        return 4 * self.waiting > self.kept

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Keep each query's top k hits and return their query, document, score and rank, sorted by query and rank."""
        queries, doc_ids, scores = map(np.concatenate, zip(*self.parts))
        order = np.lexsort((doc_ids, -scores, queries))
        counts = np.diff(run_starts(queries[order]), append=len(order))
        ranks = concat_ranges(np.ones_like(counts), counts)
        top = order[ranks <= self.k]
        self.parts, self.kept, self.waiting = (
            [(queries[top], doc_ids[top], scores[top])],
            len(top),
            0,
        )
        return *self.parts[0], ranks[ranks <= self.k]


@dataclass(frozen=True)
class QueryPostings:
    """Per-term lists of (query, weight) `entries` in CSR layout, with each term's offset in `starts`."""

    starts: np.ndarray
    entries: np.ndarray

    @cached_property
    def _pieces(self) -> np.ndarray:
        """Each term's entries as bytes, so that they can be copied in a single operation."""
        return as_binary(self.entries, self.starts).to_numpy(zero_copy_only=False)

    def _gathered(self, terms: np.ndarray) -> np.ndarray:
        return np.frombuffer(
            bytearray().join(self._pieces[terms].tolist()), _QUERY_POSTING_DTYPE
        )

    def counts(self, terms: np.ndarray) -> np.ndarray:
        return self.starts[terms + 1] - self.starts[terms]

    def of_terms(self, terms: np.ndarray) -> QueryPostings:
        return QueryPostings(
            lengths_to_offsets(self.counts(terms)), self._gathered(terms)
        )

    def of_queries(self, query_mask: np.ndarray) -> QueryPostings:
        """Return the postings of the queries selected by `query_mask`, with those queries reindexed."""
        selected = np.flatnonzero(query_mask[self.entries["query"]])
        entries = self.entries.take(selected)
        entries["query"] = (np.cumsum(query_mask) - 1)[entries["query"]]
        return QueryPostings(np.searchsorted(selected, self.starts), entries)

    def add_to(
        self,
        scores: np.ndarray,
        terms: np.ndarray,
        slots: np.ndarray,
        impacts: np.ndarray,
    ) -> None:
        """Accumulate postings into `scores`, which has one row per document slot and one column per query.

        Processing one slot at a time keeps its row in the CPU cache. Most terms occur once in a document and so
        share its minimum impact, which is factored out and applied once to their sum.
        """
        num_docs = len(scores)
        min_impacts = np.full(num_docs, np.inf)
        np.minimum.at(min_impacts, slots, impacts)
        factors = impacts / min_impacts[slots]
        buckets = (2 * slots + (factors > 1)).astype(np.uint16)
        order = np.argsort(buckets, kind="stable")
        offsets = lengths_to_offsets(
            np.bincount(buckets, minlength=2 * num_docs)
        ).tolist()
        terms, factors = terms[order], factors[order]
        counts = self.counts(terms)
        for slot in np.flatnonzero(np.isfinite(min_impacts)).tolist():
            start, middle, end = offsets[2 * slot : 2 * slot + 3]
            entries = self._gathered(terms[start:end])
            tail_factors = factors[middle:end].repeat(counts[middle:end])
            entries["weight"][len(entries) - len(tail_factors) :] *= tail_factors
            scores[slot] += min_impacts[slot] * np.bincount(
                entries["query"], entries["weight"], scores.shape[1]
            )


@dataclass(frozen=True)
class QueryBatch:
    """Queries inverted by term. `rank` orders terms by frequency; the most frequent have a row in `common_weights`."""

    ids: np.ndarray
    terms: np.ndarray
    uses: QueryPostings
    rank: np.ndarray
    common_weights: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> QueryBatch:
        """Build a batch from (query_id, term, weight) rows."""
        rows = rows.sort_by([("term", "ascending"), ("query_id", "ascending")])
        query_ids, query_indices = np.unique(
            rows["query_id"].to_numpy(), return_inverse=True
        )
        terms, counts = np.unique(rows["term"].to_numpy(), return_counts=True)
        entries = np.empty(len(rows), _QUERY_POSTING_DTYPE)
        entries["query"], entries["weight"] = query_indices, rows["weight"].to_numpy()
        term_ranks = np.argsort(np.argsort(-counts, kind="stable"))
        entry_ranks = term_ranks.repeat(counts)
        common_weights = np.zeros((min(len(terms), _MAX_COMMON_TERMS), len(query_ids)))
        is_common = entry_ranks < len(common_weights)
        np.add.at(
            common_weights,
            (entry_ranks[is_common], query_indices[is_common]),
            entries["weight"][is_common],
        )
        return cls(
            query_ids,
            terms,
            QueryPostings(lengths_to_offsets(counts), entries),
            term_ranks,
            common_weights,
        )

    def _cheapest_matrix(
        self, term_indices: np.ndarray, doc_freqs: np.ndarray, num_docs: int
    ) -> np.ndarray:
        """Return the prefix of `common_weights` that minimizes the cost of scoring a block with these terms."""
        pair_counts = doc_freqs * self.uses.counts(term_indices)
        max_rows = len(self.common_weights)
        saved_updates = np.bincount(
            np.minimum(self.rank[term_indices], max_rows), pair_counts, max_rows
        )[:max_rows]
        gains = np.append(0, saved_updates * _POSTING_COST - num_docs * len(self.ids))
        return self.common_weights[: gains.cumsum().argmax()]

    def score(
        self, block: dict, thresholds: np.ndarray, saturate: Saturation
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and per-document scores of queries whose threshold is met by a document in `block`."""
        terms = np.frombuffer(block["terms"], np.int64)
        lengths = np.array(block["lengths"])
        term_indices = np.minimum(
            np.searchsorted(self.terms, terms), len(self.terms) - 1
        )
        matched_lists = np.flatnonzero(self.terms[term_indices] == terms)
        term_indices = term_indices[matched_lists]
        num_docs = len(lengths)
        doc_freqs = _unpack_ints(block["df"], len(terms))
        max_impacts = saturate(
            _unpack_ints(block["max_tf"], len(terms))[matched_lists], lengths.min()
        )

        weights = self._cheapest_matrix(
            term_indices, doc_freqs[matched_lists], num_docs
        )
        ranks = self.rank[term_indices]
        is_common = ranks < len(weights)
        rare_postings = self.uses.of_terms(term_indices[~is_common])
        upper_bounds = (
            np.bincount(ranks[is_common], max_impacts[is_common], len(weights))
            @ weights
        )
        contributions = (
            max_impacts[~is_common].repeat(np.diff(rare_postings.starts))
            * rare_postings.entries["weight"]
        )
        np.add.at(upper_bounds, rare_postings.entries["query"], contributions)
        is_candidate = (upper_bounds > 0) & (
            upper_bounds + _SCORE_TOLERANCE >= thresholds
        )
        active_queries = np.flatnonzero(is_candidate)
        if not len(active_queries):
            return active_queries, np.empty((0, num_docs))
        # Unless most queries are pruned, filtering them out of the postings costs more than scoring them.
        if 2 * len(active_queries) > len(thresholds):
            active_queries = np.arange(len(thresholds))
            query_postings = self.uses
            rare_terms = term_indices[~is_common]
        else:
            weights = weights.take(active_queries, axis=1)
            query_postings = rare_postings.of_queries(is_candidate)
            rare_terms = np.arange((~is_common).sum())

        starts = lengths_to_offsets(doc_freqs)
        slots = _unpack_ints(block["slots"], starts[-1])
        term_freqs = _unpack_ints(block["tf"], starts[-1])

        def read_postings(
            list_indices: np.ndarray, counts: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            positions = concat_ranges(starts[list_indices], counts)
            return slots[positions], saturate(
                term_freqs[positions], lengths[slots[positions]]
            )

        counts, common_impacts = doc_freqs[matched_lists[is_common]], np.zeros(
            (num_docs, len(weights))
        )
        rows, impacts = read_postings(matched_lists[is_common], counts)
        common_impacts[rows, ranks[is_common].repeat(counts)] = impacts
        scores = common_impacts @ weights
        counts = doc_freqs[matched_lists[~is_common]] * (
            query_postings.counts(rare_terms) > 0
        )
        query_postings.add_to(
            scores,
            rare_terms.repeat(counts),
            *read_postings(matched_lists[~is_common], counts),
        )
        is_competitive = is_candidate[active_queries] & (
            scores.max(axis=0) + _SCORE_TOLERANCE >= thresholds[active_queries]
        )
        return active_queries[is_competitive], scores.T[is_competitive]


def search_shard(
    blocks: Batches,
    batch: QueryBatch,
    k: int,
    saturate: Saturation,
    thresholds: np.ndarray,
) -> Batches:
    """Yield one row per query with the `doc_ids` and `scores` of its top hits in `blocks` that meet its threshold."""
    top_k, thresholds = TopK(k), thresholds.copy()
    for block in (
        block for chunk in slice_batches(blocks, "terms") for block in chunk.to_pylist()
    ):
        active_queries, scores = batch.score(block, thresholds, saturate)
        min_scores = np.maximum(
            thresholds[active_queries],
            np.partition(scores, -k)[:, -k] if k <= scores.shape[1] else 0,
        )
        rows, slots = np.nonzero(
            (scores + _SCORE_TOLERANCE >= min_scores[:, None]) & (scores > 0)
        )
        if top_k.add(
            active_queries[rows],
            np.array(block["doc_ids"])[slots],
            scores[rows, slots].round(_SCORE_DECIMALS),
        ):
            queries, _, top_scores, ranks = top_k.settle()
            np.maximum.at(thresholds, queries[ranks == k], top_scores[ranks == k])
    queries, doc_ids, scores, _ = top_k.settle()
    offsets = np.append(run_starts(queries), len(queries))
    hits = {
        "doc_ids": pa.ListArray.from_arrays(offsets, doc_ids),
        "scores": pa.ListArray.from_arrays(offsets, scores),
    }
    yield pa.record_batch({"query_id": batch.ids[queries[offsets[:-1]]]} | hits)


def _merge_top_k(batches: Batches, k: int) -> Batches:
    top_k = TopK(k)
    for hits in batches:
        queries = hits["query_id"].take(pc.list_parent_indices(hits["doc_ids"]))
        if top_k.add(
            queries.to_numpy(),
            hits["doc_ids"].flatten().to_numpy(),
            hits["scores"].flatten().to_numpy(),
        ):
            top_k.settle()
    queries, doc_ids, scores, ranks = top_k.settle()
    yield pa.record_batch(
        {
            "query_id": queries,
            "rank": ranks.astype(np.int32),
            "doc_id": doc_ids,
            "score": scores,
        }
    )


def _extract_query_terms(batches: Batches, topics: Topics) -> Batches:
    """Yield one row per query term. A query's total `load` is its term count plus its share of each score matrix."""
    for batch in slice_batches(batches):
        terms, rows, counts, _ = _build_postings(batch["text"])
        load = 1 + 2 * _BLOCK_DOCUMENTS / np.bincount(rows)[rows]
        query_columns = {
            "query_id": batch["query_id"].take(rows),
            "topic": topics.of(batch["text"])[rows],
        }
        yield pa.record_batch(
            query_columns | {"term": terms, "uses": counts, "load": load}
        )


def _build_batch_predicates(terms: DataFrame, batch_load: int) -> list[Column]:
    """Return predicates that split the queries, ordered by topic, into batches of roughly equal load."""
    loads = dict(terms.groupBy("topic").agg(ceil(F.sum("load"))).collect())
    starts = lengths_to_offsets(
        [loads.get(topic, 0) for topic in range(max(loads, default=0) + 1)]
    ).tolist()
    start, end = (
        get(lit(starts), col("topic").cast("int") + step) for step in range(2)
    )
    position = start + pmod(xxhash64("query_id"), end - start)
    num_batches = -(-starts[-1] // batch_load)
    return [
        floor(position * num_batches / starts[-1]) == batch_index
        for batch_index in range(num_batches)
    ]


def _search_batch(
    index: InvertedIndex, terms: pa.Table, k: int, saturate: Saturation, output_dir: str
) -> None:
    batch = QueryBatch.of(terms)
    batch_broadcast = index.blocks.sparkSession.sparkContext.broadcast(
        vars(batch) | {"uses": vars(batch.uses)}
    )

    def search_blocks(blocks: DataFrame, thresholds: np.ndarray) -> DataFrame:
        def search_partition(shard: Batches) -> Batches:
            fields = batch_broadcast.value | {
                "uses": QueryPostings(**batch_broadcast.value["uses"])
            }
            return search_shard(shard, QueryBatch(**fields), k, saturate, thresholds)

        return blocks.mapInArrow(search_partition, _HIT_SCHEMA)

    def merge_hits(hits: DataFrame) -> DataFrame:
        return hits.repartition("query_id").mapInArrow(
            lambda batches: _merge_top_k(batches, k), RESULT_SCHEMA
        )

    with materialized(
        search_blocks(index.blocks.filter("leads"), np.zeros(len(batch.ids)))
    ) as leading_hits:
        kth_scores = dict(
            merge_hits(leading_hits)
            .filter(col("rank") == k)
            .select("query_id", "score")
            .collect()
        )
        remaining_hits = search_blocks(
            index.blocks.filter("NOT leads"),
            np.array([kth_scores.get(query_id, 0.0) for query_id in batch.ids]),
        )
        merge_hits(leading_hits.unionByName(remaining_hits)).write.parquet(
            output_dir, mode="append"
        )
    batch_broadcast.destroy()


def search_top_k(
    index: InvertedIndex,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    batch_load: int = 5_000_000,
) -> DataFrame:
    """Return the top `k` documents for each of `queries` (query_id, text) as `query_id`, `rank`, `doc_id`, `score`.

    Scores are rounded to six decimals, and ties go to the smaller `doc_id`. Only documents that share a term with a
    query are hits, so an empty query returns no rows. Queries with null ids are skipped, duplicate rows are dropped,
    and different texts with the same id form one query. Queries are split into batches of about `batch_load` terms
    (roughly 100 MB by default). One batch at a time is broadcast to all shards; the index is never shuffled.
    """
    if k < 1 or k1 < 0 or not 0 <= b <= 1:
        raise ValueError("k must be positive, k1 not negative, and b between 0 and 1")
    spark = queries.sparkSession
    mean_length = index.mean_length
    topics = index.topics

    def saturate(tf: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return tf * (k1 + 1) / (tf + k1 * (1 - b + b * lengths / mean_length))

    output_dir = scratch_folder(spark, "hits")
    files.make_folder(spark, output_dir)
    with working_tables() as materialize_temp:
        valid_queries = (
            queries.select(cast_id_to_long("query_id"), sanitize_text())
            .filter(col("query_id").isNotNull())
            .distinct()
        )
        terms = materialize_temp(
            valid_queries.mapInArrow(
                lambda batches: _extract_query_terms(batches, topics),
                _QUERY_TERM_SCHEMA,
            )
        )
        idf = log1p((index.documents - col("df") + 0.5) / (col("df") + 0.5))
        derived_columns = {
            "weight": col("uses") * idf,
            "topic": F.min("topic").over(Window.partitionBy("query_id")),
        }
        weighted_terms = materialize_temp(
            lookup_join(terms, index.frequencies, ["term"]).withColumns(derived_columns)
        )
        for predicate in _build_batch_predicates(weighted_terms, batch_load):
            if len(
                batch := weighted_terms.filter(predicate)
                .select("query_id", "term", "weight")
                .toArrow()
            ):
                _search_batch(index, batch, k, saturate, output_dir)
    return spark.read.schema(RESULT_SCHEMA).parquet(output_dir)
