"""Tests for the generic operators, compared with brute-force results on small random tables."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_and, col, explode, lit

from stridelake.functions.instants import (
    DAY,
    HOUR,
    is_elapsed_within,
    period_index,
    period_start,
    utc_day,
)
from stridelake.operators import coincidence, graphs, joins
from stridelake.operators.coincidence import best_partners, frequent_partners
from stridelake.operators.graphs import connected_components, greedy_matching
from stridelake.operators.ordered import BlockedWindow, as_of_join, lag_within
from stridelake.operators.percentiles import exact_percentiles
from stridelake.operators.proximity import join_nearest, join_within_tolerance
from stridelake.operators.sieve import split_by_bloom_filter
from stridelake.operators.spans import merge_spans, preaggregate_spans, split_at_blocks
from tests.support import assert_same_rows, make_df, get_executed_plan, match_greedily

SMALLEST, LARGEST = -(2**63), 2**63 - 1


@pytest.fixture
def draw():
    return random.Random(11)


def sample_times_near_hour_boundaries(rng, count, max_offset):
    return sorted(
        {
            rng.randint(-3, 3) * HOUR + rng.randint(-max_offset, max_offset)
            for _ in range(count)
        }
    )


def test_periods_round_down_across_full_long_range(spark):
    timestamps = [SMALLEST, -DAY - 1, -DAY, -1, 0, DAY - 1, 2**53 + 1, LARGEST]
    df = make_df(spark, [(ts,) for ts in timestamps], "t long")
    assert_same_rows(
        df.select("t", period_index("t", DAY)), [(ts, ts // DAY) for ts in timestamps]
    )
    expected_starts = [(ts, max(ts // DAY * DAY, SMALLEST)) for ts in timestamps]
    assert_same_rows(df.select("t", period_start("t", DAY)), expected_starts)
    days = dict(df.select("t", utc_day("t").cast("string")).collect())
    assert (days[-1], days[DAY - 1], days[LARGEST]) == (
        "1969-12-31",
        "1970-01-01",
        None,
    )


def test_is_elapsed_within_does_not_overflow(spark):
    pairs = [(LARGEST, SMALLEST), (SMALLEST, LARGEST), (15, 5), (16, 5), (None, 5)]
    df = make_df(spark, pairs, "a long, b long").select(
        "*", is_elapsed_within(col("a"), col("b"), 10)
    )
    assert_same_rows(
        df,
        [
            (*pair, is_within)
            for pair, is_within in zip(pairs, [False, True, True, False, None])
        ],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, salted, draw, how):
    keys = ["hot"] * 9 + ["hot stranger"] * 3 + ["a", "b", None, None]
    fact_rows = [(n % 5, draw.choice(keys), n % 2) for n in range(200)] + [
        (0, "rare", 0)
    ]
    lookup_rows = [
        ("hot", 0, 1),
        ("hot", 0, 2),
        ("a", 1, 3),
        ("rare", 0, 4),
        (None, 0, 5),
    ]
    fact_df = make_df(spark, fact_rows, "v int, k string, n long")
    lookup_df = make_df(spark, lookup_rows, "k string, n int, w int")
    result = joins.lookup_join(fact_df.repartition(6), lookup_df, ["k", "n"], how)
    assert result.columns[:3] == fact_df.columns
    assert_same_rows(
        result, fact_df.join(lookup_df, ["k", "n"], how).select(*result.columns)
    )


def test_salting_distributes_identical_hot_key_rows_evenly(spark, salted):
    fact_df = spark.range(0, 8000, numPartitions=8).select(lit("hot").alias("k"))
    salted_df, lookup_df, join_keys = joins.salt_hot_keys(
        fact_df, make_df(spark, [("hot",), ("cold",)], "k string"), ["k"]
    )
    assert [
        row["count"] for row in salted_df.groupBy(*join_keys).count().collect()
    ] == [1000] * 8
    assert dict(lookup_df.groupBy("k").count().collect()) == {"hot": 8, "cold": 1}


def test_lookup_is_broadcast_only_within_threshold(spark, awkward, request):
    def get_plan():
        serials_df = awkward.customers.select("serialnumber")
        joined_df = joins.lookup_join(
            awkward.trainer, serials_df, ["serialnumber"], "left_semi"
        )
        return joined_df._jdf.queryExecution().executedPlan().toString()

    assert (
        "BroadcastHashJoin" in get_plan()
        and "Exchange hashpartitioning" not in get_plan()
    )
    request.getfixturevalue("salted")
    assert "Broadcast" not in get_plan() and joins.SALT in get_plan()


def test_null_safe_semi_and_anti_joins_match_null_keys(spark):
    df = make_df(spark, [("a", 1), (None, 2), ("b", 3)], "k string, v int")
    keys_df = make_df(spark, [(None,), ("b",), ("b",)], "k string")
    assert_same_rows(joins.semi_join_null_safe(df, keys_df), [(None, 2), ("b", 3)])
    assert_same_rows(joins.anti_join_null_safe(df, keys_df), [("a", 1)])


def test_blocked_window_matches_sequential_scan_per_key(spark, draw):
    series = {
        key: [
            (t, draw.choice([None, -2, 1, 5]))
            for t in sample_times_near_hour_boundaries(draw, 40, 3)
        ]
        for key in "ab"
    }
    window = BlockedWindow.in_time(["k"], "t")
    df = make_df(
        spark,
        [(key, *row) for key, values in series.items() for row in values],
        "k string, t long, v long",
    )

    def get_expected(aggregate, following=False):
        return [
            (
                key,
                *row,
                aggregate(
                    [
                        v
                        for _, v in (values[i + 1 :] if following else values[:i])
                        if v is not None
                    ]
                ),
            )
            for key, values in series.items()
            for i, row in enumerate(values)
        ]

    assert_same_rows(window.sum_before(df, col("v"), "r"), get_expected(sum))
    assert_same_rows(
        window.max_before(df, col("v"), "r"),
        get_expected(lambda values: max(values, default=None)),
    )
    assert_same_rows(
        window.min_after(df, col("v"), "r"),
        get_expected(lambda values: min(values, default=None), True),
    )
    numbered_rows = [
        (key, *row, i + 1)
        for key, values in series.items()
        for i, row in enumerate(values)
    ]
    assert_same_rows(window.row_number(df, "r"), numbered_rows)


def test_lag_within_crosses_block_boundaries(spark, draw):
    rows = [
        (key, t, draw.choice([None, 1, 2]))
        for key in "ab"
        for t in sample_times_near_hour_boundaries(draw, 60, 12)
    ]
    result = lag_within(
        make_df(spark, rows, "k string, t long, v int"), "k", "t", col("v"), 5, "lag"
    )

    def get_expected_lag(key, ts):
        return next(
            (
                v
                for k, t, v in reversed(rows)
                if k == key and v is not None and 0 < ts - t <= 5
            ),
            None,
        )

    assert_same_rows(result, [(*row, get_expected_lag(*row[:2])) for row in rows])


@pytest.mark.parametrize("hot_key_rows", [3, 10_000])
def test_as_of_join_returns_version_effective_at_event_time(
    spark, draw, monkeypatch, hot_key_rows
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", hot_key_rows)
    events = [
        (key, t)
        for key in "abc"
        for t in sample_times_near_hour_boundaries(draw, 40, 3)
    ] * 2
    versions = [
        (key, valid_from, draw.choice([None, "x", "y"]))
        for key, count in (("a", 20), ("b", 2), ("d", 2))
        for valid_from in sample_times_near_hour_boundaries(draw, count, 3)
    ]
    dfs = make_df(spark, events, "k string, t long"), make_df(
        spark, versions, "k string, since long, v string"
    )
    result = as_of_join(*dfs, "k", "t", "since")

    def get_version_as_of(key, ts):
        return next(
            (
                (valid_from, v)
                for k, valid_from, v in reversed(versions)
                if k == key and valid_from <= ts
            ),
            (None, None),
        )

    assert_same_rows(result, [(*event, *get_version_as_of(*event)) for event in events])


@pytest.mark.parametrize("gap", [0, 7_001, HOUR // 2, 3 * HOUR])
def test_sessionization_handles_any_session_length(spark, draw, gap):
    deltas = [draw.choice([0, 1, gap // 2, gap, gap, gap, gap + 1]) for _ in range(300)]
    timestamps = list(accumulate(deltas, initial=-9 * gap - 9))
    expected = []
    for ts in timestamps:
        if expected and ts - expected[-1][2] <= gap:
            expected[-1][2:] = [ts, expected[-1][3] + 1]
        else:
            expected.append(["k", ts, ts, 1])
    readings_df = make_df(spark, [("k", ts) for ts in timestamps], "k string, t long")
    sessions_df = merge_spans(
        preaggregate_spans(readings_df, "k", "t", gap, [F.count("*").alias("n")]),
        "k",
        gap,
        {"n": F.sum},
    )
    assert_same_rows(sessions_df, expected)


def test_merge_spans_merges_nested_spans(spark):
    timestamps = [2 * HOUR, 2 * HOUR + 500, 2 * HOUR + 1000, 5 * HOUR + 3]
    spans = [("k", -5, 5 * HOUR, 10), *(("k", ts, ts, 1) for ts in timestamps)]
    split_df = split_at_blocks(
        make_df(spark, spans, "k string, start long, end long, n long"), {"n": F.sum}
    )
    assert_same_rows(
        merge_spans(split_df, "k", 2, {"n": F.sum}),
        [("k", -5, 5 * HOUR, 13), spans[-1]],
    )


@pytest.mark.parametrize("tolerance", [0, 3])
def test_proximity_joins(spark, draw, tolerance):
    left = [("k", draw.randint(-40, 40)) for _ in range(90)]
    left += [("k", LARGEST), ("k", SMALLEST), ("other", 0), (None, 0)]
    right = sorted(
        {("k", draw.choice("pq"), draw.randint(-40, 40)) for _ in range(50)}
        | {("k", "p", LARGEST - 1)}
    )
    dfs = make_df(spark, left, "k string, a long"), make_df(
        spark, right, "k string, s string, b long"
    )
    matches_per_row = [
        [(k, a, s, b) for key, s, b in right if key == k and abs(a - b) <= tolerance]
        for k, a in left
    ]
    assert_same_rows(
        join_within_tolerance(*dfs, "k", "a", "b", tolerance), sum(matches_per_row, [])
    )
    nearest = [
        min(candidates, key=lambda pair: (abs(pair[1] - pair[3]), pair[3]))
        for pairs in matches_per_row
        for series in "pq"
        if (candidates := [pair for pair in pairs if pair[2] == series])
    ]
    assert_same_rows(join_nearest(*dfs, "k", "a", "b", tolerance, "s"), nearest)


def test_percentiles_are_exact(spark, draw):
    wide_range_values = [draw.randint(-90, 90) for _ in range(501)]
    groups = {
        "one": [5],
        "equal": [3] * 7,
        "hundred": list(range(100)),
        "wide": wide_range_values,
    }
    df = make_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "k string, v long",
    )
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    expected = [
        (
            key,
            len(values),
            *(
                sorted(values)[math.ceil(len(values) * pct / 100) - 1]
                for pct in percentiles.values()
            ),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(
        exact_percentiles(df, ["k"], "v", percentiles, bucket_width=8), expected
    )


def test_connected_components_handles_long_chains_and_large_stars(spark, draw):
    nodes = draw.sample(range(10_000), 904)
    chain = nodes[:600]
    star = nodes[600:901]
    pair = nodes[901:903]
    self_loop = nodes[903:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star[1:]),
        pair,
        pair[::-1],
        self_loop * 2,
    ]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        make_df(spark, edges, "a long, b long")
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, pair, self_loop])
    )


def test_greedy_matching_equals_sequential_reference(spark, draw):
    random_edges = [
        (f"n{a}", f"n{b}", draw.randint(1, 3))
        for a in range(12)
        for b in range(12)
        if draw.random() < 0.3
    ]
    for block in range(150):
        pairs = [
            (a, b)
            for a in range(1 + block % 4)
            for b in range(1 + block % 5)
            if draw.random() < 0.93
        ]
        random_edges += [
            (f"b{block}.{a}", f"b{block}.{b}", draw.choice([1, 3, *[2] * 20]))
            for a, b in pairs
        ]
    chain_edges = [(f"s{i // 2}", f"s{(i + 1) // 2}", 100 - i) for i in range(9)]
    result = greedy_matching(
        make_df(spark, random_edges + chain_edges, "l string, r string, w long"),
        "l",
        "r",
        "w",
    )
    assert_same_rows(result, match_greedily(random_edges + chain_edges))


def test_greedy_matching_resolves_ties_without_a_pass_per_match(spark):
    tied_edges = [(f"l{a:03}", f"r{b:03}", 3) for a in range(300) for b in range(200)]
    with mock.patch.object(
        graphs, "materialize", wraps=graphs.materialize
    ) as materialize_spy:
        result = greedy_matching(
            make_df(spark, tied_edges, "l string, r string, w long"), "l", "r", "w"
        )
    assert_same_rows(result, match_greedily(tied_edges))
    assert materialize_spy.call_count == 3
    assert not any(
        "SinglePartition" in get_executed_plan(call.args[0])
        for call in materialize_spy.call_args_list
    )


@pytest.mark.parametrize("crowd", [0, 3, 1000])
def test_cooccurrence_results_are_independent_of_hot_timestamp_threshold(
    spark, draw, crowd
):
    def make_events(prefix):
        timestamps = [0, 0, 0, 1, 1, 2, 2, 3, *range(4, 30)]
        return {
            (f"{prefix}{n:02}", draw.choice(timestamps))
            for n in range(20)
            for _ in range(draw.randint(1, 16))
        }

    left, right = make_events("l"), make_events("r")
    left_with_duplicates = [*left, *sorted(left)[::3]]
    dfs = make_df(spark, left_with_duplicates, "l string, instant long"), make_df(
        spark, right, "r string, instant long"
    )
    pair_counts = Counter((a, b) for a, s in left for b, t in right if s == t)
    assert_same_rows(
        frequent_partners(*dfs, 3, crowd),
        [(*pair, n) for pair, n in pair_counts.items() if n >= 3],
    )
    expected_best = [
        (left_id, b, -neg_count, rank)
        for left_id in {a for a, _ in pair_counts}
        for rank, (neg_count, b) in enumerate(
            sorted((-n, b) for (a, b), n in pair_counts.items() if a == left_id)[:2],
            start=1,
        )
    ]
    assert_same_rows(best_partners(*dfs, 2, crowd), expected_best)


def test_timestamp_shared_by_all_keys_does_not_cause_join_explosion(spark):
    def make_events_df(id_col):
        unique_timestamps = [col("id") * 3 + offset for offset in (1, 2)]
        return spark.range(100_000).select(
            col("id").alias(id_col),
            explode(array(lit(0), *unique_timestamps)).alias("instant"),
        )

    frequent_df = frequent_partners(make_events_df("l"), make_events_df("r"), 3)
    assert tuple(
        frequent_df.agg(F.count("*"), bool_and(col("l") == col("r"))).first()
    ) == (100_000, True)
    best_df = best_partners(make_events_df("l"), make_events_df("r"), 2)
    assert dict(best_df.groupBy("shared").count().collect()) == {3: 100_000, 1: 100_000}


@pytest.mark.parametrize("partners", [frequent_partners, best_partners])
def test_uniformly_hot_timestamps_produce_no_more_rows_than_plain_join(
    spark, draw, monkeypatch, partners
):
    inputs = [
        [(key, ts) for key in range(800) for ts in draw.sample(range(4000), 100)]
        for _ in "lr"
    ]
    left_df, right_df = (
        make_df(spark, rows, f"{name} long, instant long")
        for name, rows in zip("lr", inputs)
    )
    join_row_counts = []

    def record_row_counts(join_fn):
        def wrapper(*args, **kwargs):
            joined_df = join_fn(*args, **kwargs)
            if {"l", "r", "instant"} <= set(joined_df.columns):
                join_row_counts.append(joined_df.count())
            return joined_df

        return wrapper

    for name in ("join_readings", "lookup_join"):
        monkeypatch.setattr(
            coincidence, name, record_row_counts(getattr(coincidence, name))
        )
    result = partners(left_df, right_df, 3)
    plain_join_df = left_df.join(right_df, "instant")
    assert 0 < sum(join_row_counts) <= plain_join_df.count()
    assert (
        result.select("l", "r", "shared")
        .exceptAll(plain_join_df.groupBy("l", "r").count())
        .isEmpty()
    )


def test_hot_key_detection_is_cached_per_input(awkward, salted):
    hot_key_hashes = joins.find_hot_key_hashes(awkward.motion, ["user_"])
    with mock.patch.object(type(awkward.motion), "take", side_effect=AssertionError):
        assert (
            hot_key_hashes
            and joins.find_hot_key_hashes(
                awkward.motion.select("x", "user_"), ["user_"]
            )
            == hot_key_hashes
        )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(20_000), spark.range(0, 20_000, 10), ["id"]
    )
    passed_ids = {row.id for row in candidates_df.collect()}
    assert (
        passed_ids >= set(range(0, 20_000, 10))
        and len(passed_ids) < 2020
        and unmatched_df.count() == 20_000 - len(passed_ids)
    )
