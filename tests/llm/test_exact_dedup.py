import hashlib
from collections import Counter, defaultdict

import duckdb
import pytest

from stridelake.llm import queries
from stridelake.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.corpus import EDGE_CASE_ROWS, make_df, collect_tuples

# A published MD5 collision: two different texts with the same hash.
MD5_COLLISION_TEXTS = [
    "TEXTCOLLBYfGiJUETHQ4hAcKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak",
    "TEXTCOLLBYfGiJUETHQ4hEcKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak",
]
ROWS = [
    (doc_id, "hot" if doc_id % 3 else f"text {doc_id % 40}", "a")
    for doc_id in range(-30, 300)
] + EDGE_CASE_ROWS
ROWS += [(500, "Hot", "a"), (501, "hot ", "a")]
ROWS_WITH_COLLISION = ROWS + [
    (600 + index, MD5_COLLISION_TEXTS[index % 2], "a") for index in range(5)
]


def expected_dedup_results(rows, choose):
    ids_by_text = defaultdict(list)
    for doc_id, text, _ in rows:
        ids_by_text[text or ""].append(doc_id)
    expected = Counter()
    for ids in ids_by_text.values():
        keep_id = choose((doc_id for doc_id in ids if doc_id is not None), default=None)
        expected.update(
            (doc_id, keep_id, len(ids), index == ids.index(keep_id))
            for index, doc_id in enumerate(ids)
        )
    return expected


def test_marks_duplicates_in_skewed_groups_with_salting(spark, salted):
    assert Counter(
        collect_tuples(mark_exact_duplicates(make_df(spark, ROWS)))
    ) == expected_dedup_results(ROWS, min)


def test_hash_collisions_are_not_marked_as_duplicates(spark):
    assert (
        len({hashlib.md5(text.encode()).digest() for text in MD5_COLLISION_TEXTS}) == 1
    )
    marked_df = mark_exact_duplicates(make_df(spark, ROWS_WITH_COLLISION), "largest")
    assert Counter(collect_tuples(marked_df)) == expected_dedup_results(
        ROWS_WITH_COLLISION, max
    )


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_drop_duplicates_keeps_one_full_row_per_text(spark, keep, choose):
    docs_df = make_df(spark, ROWS_WITH_COLLISION)
    deduplicated_df = drop_exact_duplicates(docs_df, keep)
    rows = collect_tuples(deduplicated_df, "doc_id", "text", "source")
    assert deduplicated_df.dtypes == docs_df.dtypes and set(rows) <= set(
        ROWS_WITH_COLLISION
    )
    assert Counter(row[0] for row in rows) == Counter(
        result[0]
        for result in expected_dedup_results(ROWS_WITH_COLLISION, choose)
        if result[3]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        mark_exact_duplicates(make_df(spark, [])).isEmpty()
        and drop_exact_duplicates(make_df(spark, [])).isEmpty()
    )


def test_query_matches_reference_sql_and_uses_no_python_udfs(spark, sample_dir):
    result_df = queries.exact_duplicates(spark, sample_dir)
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        assert Counter(collect_tuples(result_df)) == Counter(
            connection.execute(queries.EXACT_DUPLICATES_SQL).fetchall()
        )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
