from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from stridelake.llm.mixing import assign_blocks_to_shards, plan_mix, allocate_by_weight
from stridelake.llm.queries import plan_standard_mix
from tests.llm.corpus import EDGE_CASE_ROWS, make_df, generate_text, collect_tuples

ROWS = [
    (i, generate_text(i, 5 + i % 60), "hot" if i % 2 else "abc"[i % 3])
    for i in range(1500)
]
WEIGHTS = {"hot": 1, "a": 5, "b": 1}


def test_redistributes_excess_until_allocations_are_within_limits():
    assert allocate_by_weight(
        Fraction(100), [5, 2, 1, 1, 0], [10, 30, 100, 100, 100]
    ) == [10, 30, 30, 30, 0]
    assert allocate_by_weight(Fraction(100), [1, 1], [10, 0]) == [10, 0]


def test_shard_assignment_is_balanced_and_matches_full_shuffle_variance():
    quotas = np.array([30_000, 9_000, 0, 1_001])
    sources = np.repeat(np.arange(4), quotas)
    block_indices = np.concatenate([np.arange(quota) for quota in quotas])
    shards = assign_blocks_to_shards(quotas, 400, 1, sources, block_indices)
    assert set(np.bincount(shards)) == {100, 101}
    assert np.bincount(shards[sources == 0]).var() == pytest.approx(
        100 * 0.75 * 0.25, rel=0.25
    )
    assert np.array_equal(
        assign_blocks_to_shards(quotas, 400, 1, sources[::97], block_indices[::97]),
        shards[::97],
    )


def test_each_source_meets_target_word_count(spark):
    rows = ROWS + EDGE_CASE_ROWS
    report = plan_standard_mix(make_df(spark, rows)).report().collect()
    expected_sizes = Counter(
        (doc_id, len((text or "").encode().split())) for doc_id, text, _ in rows
    )
    assert Counter((row.doc_id, row.size) for row in report) == expected_sizes
    assert all(0 <= row.taken <= 2 * row.size for row in report)
    targets = {row.source: row.target for row in report}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in report))
    for source, target in targets.items():
        source_rows = [row for row in report if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert (
            abs(sum(row.taken for row in source_rows) - target) <= 1.5
            and target <= 2 * source_rows[0].source_size
        )
    assert Counter(
        plan_standard_mix(make_df(spark, rows[::-1], partitions=5)).report().collect()
    ) == Counter(report)


def test_mix_matches_report_and_is_shuffled_across_shards(spark):
    docs_df = make_df(spark, ROWS + EDGE_CASE_ROWS[:3])
    mix = plan_mix(docs_df, WEIGHTS, max_epochs=3, shards=4, block_words=200)
    mixed_rows = (
        mix.documents().select("*", spark_partition_id().alias("task")).collect()
    )
    copy_counts = Counter(
        {
            row.doc_id: int(row.taken / row.size + 0.5)
            for row in mix.report().collect()
            if row.size
        }
    )
    assert (
        Counter(row.doc_id for row in mixed_rows) == +copy_counts
        and max(copy_counts.values()) == 3
    )
    assert {(row.doc_id, row.text, row.source) for row in mixed_rows} <= set(ROWS)
    assert len({(row.doc_id, row.epoch) for row in mixed_rows}) == len(mixed_rows)
    for shard in range(4):
        shard_rows = [row for row in mixed_rows if row.shard == shard]
        assert {row.task for row in shard_rows} == {shard} and {
            row.source for row in shard_rows
        } == set(WEIGHTS)
        assert len(shard_rows) == pytest.approx(len(mixed_rows) / 4, rel=0.15)
        assert [row.sort_key for row in shard_rows] == sorted(
            row.sort_key for row in shard_rows
        )
    assert mix.documents(with_places=False).dtypes == docs_df.dtypes


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:3]])
def test_mix_is_empty_when_input_has_no_words(spark, rows):
    mix = plan_standard_mix(make_df(spark, rows))
    assert mix.documents().isEmpty() and collect_tuples(
        mix.report(), "target", "taken"
    ) == [(0.0, 0)] * len(rows)


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        plan_mix(make_df(spark, ROWS[:9]), {"a": -1})
