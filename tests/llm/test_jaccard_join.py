from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from stridelake.llm import neighbourhoods
from stridelake.llm.chosen_paths import (
    ChosenPathSearch,
    find_candidate_edges,
    sample_tokens,
)
from stridelake.llm.jaccard_join import drop_near_duplicates, jaccard_join
from stridelake.llm.neighbourhoods import compute_intersection_sizes
from stridelake.sources.scratch import working_tables
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    make_df,
    generate_text,
    collect_tuples,
)


def brute_force_jaccard_join(rows):
    """Return (doc_id, class_id, n_links) for each row by comparing all pairs."""
    texts = [(text or "").lower().encode().split() for _, text, *_ in rows]
    shingle_sets = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        for words in texts
    ]
    clusters = [{i} for i in range(len(rows))]
    link_counts = Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if 5 * overlap >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap):
            link_counts.update([a, b])
            if clusters[a] is not clusters[b]:
                for member in (merged := clusters[a] | clusters[b]):
                    clusters[member] = merged
    class_ids = [
        min((rows[m][0] for m in members if rows[m][0] is not None), default=None)
        for members in clusters
    ]
    return [(row[0], class_ids[i], link_counts[i]) for i, row in enumerate(rows)]


def make_similarity_rows():
    """Build copies with varying edit counts, a transitive chain, pairs at and just below the threshold, and edge cases."""
    texts = [
        apply_random_edits(generate_text(base, 120), 10 * base + edits, edits)
        for base in range(25)
        for edits in (0, 0, 1, 2, 3, 9)
    ]
    words = [f"w{i}" for i in range(900)]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 200, 8)]
    texts += [
        " ".join(words[start:end])
        for start, end in ((400, 504), (400, 484), (600, 704), (600, 683))
    ]
    texts += [
        texts[0].upper(),
        texts[0].replace(" ", "\n"),
        "two words",
        "Two  words",
        "words two",
    ]
    return list(enumerate(texts)) + EDGE_CASE_ROWS


def test_jaccard_join_matches_brute_force(spark):
    rows = make_similarity_rows()
    assert Counter(collect_tuples(jaccard_join(make_df(spark, rows)))) == Counter(
        brute_force_jaccard_join(rows)
    )


def test_finds_all_links_with_skewed_buckets_and_large_groups(spark):
    hot_text = generate_text("hot", 200)
    passage = generate_text("passage", 70)
    texts = [
        apply_random_edits(hot_text, i, (1, 1, 1, 2, 3, 4, 8)[i % 7])
        for i in range(210)
    ] + [hot_text] * 30
    texts += [
        f"{passage} {apply_random_edits(generate_text(i // 2, 50), i, i % 3)}"
        for i in range(200)
    ]
    rows = list(enumerate(texts))
    joined_df = jaccard_join(
        make_df(spark, rows),
        search=ChosenPathSearch(bucket_size=24, max_depth=3),
        block_shingles=1000,
    )
    assert Counter(collect_tuples(joined_df)) == Counter(brute_force_jaccard_join(rows))


def test_links_large_near_duplicate_cluster_without_pairwise_comparison(
    spark, monkeypatch
):
    rows = [
        (doc_id, apply_random_edits(generate_text("hot", 200), doc_id, 1))
        for doc_id in range(3000)
    ]
    monkeypatch.setattr(neighbourhoods, "_compare", None)
    assert set(collect_tuples(jaccard_join(make_df(spark, rows)))) == {
        (doc_id, 0, 2999) for doc_id in range(3000)
    }


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    rows = make_similarity_rows()
    docs_df = make_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        {row[1] for row in brute_force_jaccard_join(rows)}
    )


def test_meets_target_recall_for_pairs_at_threshold(spark):
    num_pairs = 2000
    tokens = np.random.default_rng(0).integers(
        1 << 64, size=(num_pairs, 100), dtype=np.uint64
    )
    pair_tokens = np.concatenate([tokens[:, :90], tokens[:, 10:]], axis=1).ravel()
    samples = pa.table(
        {"node": np.arange(2 * num_pairs)}
        | sample_tokens(pair_tokens, np.arange(2 * num_pairs + 1) * 90, seed=0)
    )
    with working_tables() as store:
        edges = set(
            collect_tuples(
                find_candidate_edges(
                    store(spark.createDataFrame(samples)), ChosenPathSearch(), store
                )
            )
        )
    assert (
        edges <= {(node + 1, node) for node in range(0, 2 * num_pairs, 2)}
        and len(edges) >= 0.999 * num_pairs
    )


def test_higher_recall_requires_more_runs():
    assert (
        ChosenPathSearch(recall=0.9).runs() < ChosenPathSearch(recall=0.99999).runs()
        and ChosenPathSearch(threshold=1).runs() == 1
    )
    with pytest.raises(ValueError):
        ChosenPathSearch(recall=1)


def test_intersection_sizes_accumulate_across_matrices():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.integers(60_000, size=2000)) for _ in range(200)]
    intersection_sizes = compute_intersection_sizes(
        sets, np.arange(3), np.arange(3, 200)
    )
    assert intersection_sizes.tolist() == [
        [len(np.intersect1d(a, b)) for b in sets[3:]] for a in sets[:3]
    ]


def test_handles_empty_input(spark):
    assert jaccard_join(make_df(spark, [])).isEmpty()
