import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from stridelake.llm.search import QueryBatch, build_index, search_top_k
from stridelake.llm.words import ALPHANUMERIC, TokenizedTexts
from tests.llm.corpus import EDGE_CASE_ROWS, make_df, generate_text, collect_tuples

ROWS = [
    (i, generate_text(i, 3 + i % 150) if i % 3 else generate_text("hot", 20))
    for i in range(1500)
]
ROWS += EDGE_CASE_ROWS


def bag_of_words(text):
    return Counter(re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").lower()))


def brute_force_bm25(rows, queries, k):
    doc_bags = [(row[0], bag_of_words(row[1])) for row in rows if row[0] is not None]
    doc_freq = Counter(term for _, terms in doc_bags for term in terms)
    lengths = [terms.total() for _, terms in doc_bags]
    norms = 1.2 * (0.25 + 0.75 * np.array(lengths) / np.mean(lengths))
    for query_id, query_terms in queries.items():
        idf = {
            term: math.log1p(
                (len(doc_bags) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            for term in query_terms
        }
        hits = []
        for (doc_id, terms), norm in zip(doc_bags, norms.tolist()):
            if matched_terms := query_terms.keys() & terms.keys():
                term_scores = (
                    query_terms[term]
                    * idf[term]
                    * terms[term]
                    * 2.2
                    / (terms[term] + norm)
                    for term in matched_terms
                )
                hits.append((-round(math.fsum(term_scores), 6), doc_id))
        yield from (
            (query_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(sorted(hits)[:k], 1)
        )


def make_queries_df(spark, rows):
    return make_df(spark, rows).withColumn("query_id", col("doc_id"))


@pytest.fixture(scope="module")
def index(spark):
    return build_index(make_df(spark, ROWS, partitions=2))


@pytest.mark.parametrize("k, batch_load", [(5, 10_000), (200, 2_000_000)])
def test_top_k_matches_brute_force(spark, index, k, batch_load):
    queries = (
        ROWS[:1500:50]
        + EDGE_CASE_ROWS
        + [(-i, generate_text(i, i % 3)) for i in range(1, 30)]
    )
    queries += [(-99, "unheard"), (-98, "ba"), (-98, "de")]
    query_bags = {}
    for query_id, text in {row[:2] for row in queries if row[0] is not None}:
        query_bags[query_id] = query_bags.get(query_id, Counter()) + bag_of_words(text)
    actual = sorted(
        collect_tuples(
            search_top_k(
                index, make_queries_df(spark, queries), k, batch_load=batch_load
            )
        )
    )
    expected = sorted(brute_force_bm25(ROWS, query_bags, k))
    assert [hit[:3] for hit in actual] == [hit[:3] for hit in expected]
    assert [hit[3] for hit in actual] == pytest.approx(
        [hit[3] for hit in expected], abs=2e-6
    )


def test_prunes_blocks_that_cannot_reach_score_threshold(index):
    def saturate(tf, lengths):
        return tf / (tf + lengths / 50)

    term = TokenizedTexts(pa.array(["ba"]), ALPHANUMERIC).hashes().view(np.int64)
    batch = QueryBatch.of(pa.table({"query_id": [1], "term": term, "weight": [1.0]}))
    blocks = index.blocks.toArrow().to_pylist()
    max_scores = [
        batch.score(block, np.zeros(1), saturate)[1].max(initial=0) for block in blocks
    ]
    scored_counts = [
        len(batch.score(block, np.array([max(max_scores)]), saturate)[0])
        for block in blocks
    ]
    assert (
        scored_counts[np.argmax(max_scores)]
        and sum(scored_counts) < np.count_nonzero(max_scores) / 2
    )


def test_returns_no_hits_for_empty_documents_or_queries(spark, index):
    assert search_top_k(
        build_index(make_df(spark, [])), make_queries_df(spark, ROWS[:2])
    ).isEmpty()
    assert search_top_k(
        build_index(make_df(spark, EDGE_CASE_ROWS[:3])),
        make_queries_df(spark, ROWS[:2]),
    ).isEmpty()
    assert search_top_k(index, make_queries_df(spark, [])).isEmpty()


def test_index_clusters_by_language_with_longest_documents_in_leading_blocks(spark):
    # Two synthetic languages with disjoint vocabularies.
    rows = [
        (n, " ".join(f"{'ab'[n % 2]}{word % 20}" for word in range(20 + n // 2)))
        for n in range(600)
    ]
    index = build_index(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    )
    blocks = index.blocks.collect()
    assert all(len({doc_id % 2 for doc_id in block.doc_ids}) == 1 for block in blocks)
    assert {
        doc_id for block in blocks if block.leads for doc_id in block.doc_ids
    } == set(range(600 - 256, 600))
    hits_df = search_top_k(
        index,
        spark.createDataFrame(rows[::45], "query_id long, text string"),
        3,
        batch_load=2000,
    )
    expected = brute_force_bm25(
        rows, {query_id: bag_of_words(text) for query_id, text in rows[::45]}, 3
    )
    assert sorted(hit[:3] for hit in collect_tuples(hits_df)) == sorted(
        hit[:3] for hit in expected
    )
