"""Tests for shuffle, sort and memory behavior when the customer table is too large to broadcast."""

from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from stridelake.alignment import clocks, owners
from stridelake.audits import joins as join_audit
from stridelake.audits import readings, tables
from stridelake.consent.funnel import funnel_by_month
from stridelake.maintenance import zone_updates
from stridelake.operators import coincidence, graphs, joins, sieve, stretches
from stridelake.plans import zones
from stridelake.schemas import TRAINING
from stridelake.session import session_settings
from stridelake.sources.landing import LandingData
from stridelake.sources.scratch import materialize
from stridelake.streaming.runner import replay_landing_tables
from tests.support import (
    assert_same_rows,
    customer,
    make_df,
    get_executed_plan,
    match_greedily,
    write_tables,
)

USERS, TICKS = 20, 300
READING_COUNT = USERS * TICKS


@pytest.fixture(scope="module")
def bouts_dir(tmp_path_factory):
    """Write synthetic landing tables with one activity session per user. Every second user consents."""
    events = [
        (user, user * 10**6 + i * 200) for user in range(USERS) for i in range(TICKS)
    ]
    return write_tables(
        tmp_path_factory.mktemp("bouts"),
        customer_landing=[
            customer(f"u{user}", f"s{user}", consent=user % 2 or None)
            for user in range(USERS)
        ],
        accelerometer_landing=[
            (f"u{user}", ts, 1.0, 2.0, 3.0, ts) for user, ts in events + events[:2]
        ],
        step_trainer_landing=[(ts, f"s{user}", 5, ts) for user, ts in events],
    )


@pytest.fixture
def data(spark, bouts_dir):
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        yield LandingData(spark, bouts_dir)


def get_shuffle_partitionings(df):
    """Execute `df` and return the partitioning of each shuffle that writes over 10% of `READING_COUNT` records."""
    df.collect()
    partitionings = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if (
            node.nodeName() == "Exchange"
            and node.metrics().apply("shuffleRecordsWritten").value()
            > READING_COUNT / 10
        ):
            partitionings.append(node.outputPartitioning().toString())
    return partitionings


def get_timestamp_keyed_shuffles(df):
    """Return the partitionings of large shuffles keyed on exact timestamp, which split a session across partitions."""
    timestamp_cols = ("timestamp_#", "sensorreadingtime#", "accelerometer_timestamp#")
    return [
        keys
        for keys in get_shuffle_partitionings(df)
        if any(column in keys for column in timestamp_cols)
    ]


@pytest.mark.parametrize("at_once, most_passes", [(250_000, 1), (500, 3)])
def test_greedy_matching_resolves_near_ties_without_a_pass_per_match(
    spark, monkeypatch, at_once, most_passes
):
    monkeypatch.setattr(graphs, "VISITED_AT_ONCE", at_once)
    edges = [(f"l{a}", f"r{b}", a + b) for a in range(40) for b in range(40)]
    with mock.patch.object(
        graphs, "_leading_pairs", wraps=graphs._leading_pairs
    ) as leading_pairs_spy:
        result = graphs.greedy_matching(
            make_df(spark, edges, "l string, r string, w long"), "l", "r", "w"
        )
    assert_same_rows(result, match_greedily(edges))
    assert leading_pairs_spy.call_count <= most_passes


def test_partition_count_scales_with_input_size(data, monkeypatch):
    monkeypatch.setattr(stretches, "TASK_BYTES", 500)
    single_input = [data.motion]
    double_input = [data.motion] * 2
    single_count, double_count = (
        stretches.copartition_by_time(dfs, "timestamp_")[0].rdd.getNumPartitions()
        for dfs in (single_input, double_input)
    )
    assert single_count > 50 and double_count >= 2 * single_count - 1


def test_duplicate_detection_shuffles_only_hashes(data):
    report_df = readings.repeated_readings(data.motion, data.trainer)
    assert not get_shuffle_partitionings(report_df)
    assert_same_rows(
        report_df, [("accelerometer", "u0", ts, 2, 1, ts, ts) for ts in (0, 200)]
    )


def test_match_coverage_avoids_timestamp_keyed_shuffles(data, monkeypatch):
    monkeypatch.setattr(clocks, "materialize", lambda df: df)
    assert not get_timestamp_keyed_shuffles(
        clocks.match_coverage(
            data.trainer, data.motion, zones.trusted_serials(data.customers)
        )
    )


def test_corrected_matches_avoid_timestamp_keyed_shuffles(data):
    matches_df = clocks.corrected_matches(
        data.trainer, data.motion, zones.trusted_serials(data.customers)
    )
    assert (
        not get_timestamp_keyed_shuffles(matches_df)
        and matches_df.count() == READING_COUNT / 2
    )


def test_training_row_counts_avoid_timestamp_keyed_shuffles(data, lake):
    matches_df = zones.matches_per_holder(
        data.trainer, data.motion, zones.with_holder_counts(data.customers)
    )
    lake.growing("machine_learning_curated", TRAINING).append(matches_df)
    assert not get_timestamp_keyed_shuffles(
        matches_df
    ) and not get_timestamp_keyed_shuffles(
        zone_updates.compare_training_row_counts(lake, None)
    )


def test_join_multiplicities_avoid_timestamp_keyed_shuffles(data):
    assert not get_timestamp_keyed_shuffles(
        join_audit.join_multiplicities(data.customers, data.motion, data.trainer)
    )


def test_row_counts_avoid_timestamp_keyed_shuffles(data):
    counts_df = tables.row_counts({"accelerometer_landing": data.motion})
    assert not get_timestamp_keyed_shuffles(counts_df)
    assert_same_rows(
        counts_df,
        [("accelerometer_landing", "landing", READING_COUNT + 2, READING_COUNT, USERS)],
    )


def test_nearest_matches_shuffle_once_per_side_and_once_for_serials(data):
    matches_df = clocks.nearest_matches(
        data.trainer, data.motion, zones.trusted_serials(data.customers)
    )
    assert len(get_shuffle_partitionings(matches_df)) == 3


def test_replay_staging_avoids_partitioned_write_sort(data, lake):
    start_query = mock.Mock()
    with mock.patch.object(DataFrameWriter, "partitionBy", side_effect=AssertionError):
        replay_landing_tables(lake, [data.motion], start_query)
    assert start_query.call_count == 3
    staged_df = lake.spark.read.parquet(
        lake.path("_replay", "*", "inbox"), recursiveFileLookup=True
    )
    assert_same_rows(staged_df, data.motion)


def test_training_count_deltas_shuffle_only_rows_of_changed_users(data, lake):
    table = lake.growing("machine_learning_curated", TRAINING)
    table.append(
        zones.matched_readings(data.trainer, data.motion, data.customers), "all"
    )
    changed_users_df = make_df(lake.spark, [("u1",)], "accelerometer_user string")
    deltas_df = zone_updates._get_training_count_deltas(table, changed_users_df, "all")
    assert not get_shuffle_partitionings(deltas_df) and deltas_df.count() == TICKS


def test_zone_jobs_shuffle_readings_only_for_training_table(data):
    trusted_df = zones.trusted_motion(data.motion, data.customers)
    assert (
        not get_shuffle_partitionings(trusted_df)
        and trusted_df.count() == READING_COUNT / 2
    )
    assert not get_timestamp_keyed_shuffles(
        zones.matched_readings(data.trainer, materialize(trusted_df), data.customers)
    )


def test_consent_semi_join_is_exact_with_saturated_bloom_filters(
    spark, salted, monkeypatch
):
    monkeypatch.setattr(sieve, "_CELL_BITS", 2)
    rows = [(f"u{i}", value) for i in range(400) for value in (0, 0, 1)] + [(None, 0)]
    keys = [(f"u{i}",) for i in range(0, 500, 2)] * 2 + [(None,)]
    result = joins.semi_join_readings(
        make_df(spark, rows, "k string, v int"), make_df(spark, keys, "k string"), "k"
    )
    assert_same_rows(result, [row for row in rows[:-1] if row[:1] in keys])


def test_funnel_avoids_timestamp_keyed_shuffles(data):
    assert not get_timestamp_keyed_shuffles(
        funnel_by_month(data.customers, data.motion, data.trainer)
    )


def test_drop_reasons_avoid_timestamp_keyed_shuffles(data):
    assert not get_timestamp_keyed_shuffles(
        readings.drop_reasons(data.customers, data.motion, data.trainer)
    )


def test_clock_offsets_avoid_timestamp_keyed_shuffles(data, salted):
    offsets_df = clocks.clock_offsets(
        data.trainer, data.motion, zones.trusted_serials(data.customers)
    )
    assert not get_timestamp_keyed_shuffles(offsets_df)
    assert_same_rows(
        offsets_df.select("offset_ms", "support"), [(0, TICKS)] * (USERS // 2)
    )


def test_assign_owners_applies_consent_filter_once(data):
    with mock.patch.object(
        owners, "frequent_partners", wraps=owners.frequent_partners
    ) as frequent_partners_spy:
        assigned_df = owners.assign_owners(data.trainer, data.motion, data.customers)
    assert not any(
        "Join" in get_executed_plan(df)
        for df in frequent_partners_spy.call_args.args[:2]
    )
    assert_same_rows(
        assigned_df,
        [(f"s{user}", f"u{user}", TICKS, True) for user in range(1, USERS, 2)],
    )


def test_cold_timestamps_are_deduplicated_only_after_join(data):
    left_df = make_df(
        data.spark, [("a", 1), ("a", 1), ("a", 2), ("a", 3)], "l string, instant long"
    )
    right_df = make_df(
        data.spark, [("b", 1), ("b", 1), ("b", 2), ("c", 2)], "r string, instant long"
    )
    pairs_df = coincidence._join_cold_timestamps(left_df, right_df)
    assert "Aggregate" not in get_executed_plan(pairs_df).partition("SortMergeJoin")[2]
    assert_same_rows(pairs_df, [("a", "b"), ("a", "b"), ("a", "c")])


def test_accelerometer_readings_are_not_shuffled_for_idle_trainer_periods(data):
    matches_df = zones.matched_readings(
        data.trainer.filter("serialnumber = 's1'"), data.motion, data.customers
    )
    assert not get_shuffle_partitionings(matches_df) and matches_df.count() == TICKS


@pytest.mark.parametrize("copies_in_place", [1, 64])
def test_pruning_idle_periods_preserves_all_matches(
    spark, salted, monkeypatch, copies_in_place
):
    monkeypatch.setattr(zones, "COPIES_IN_PLACE", copies_in_place)
    user_serials = [
        ("p", "S"),
        ("q", "S"),
        ("q", "T"),
        ("r", "U"),
        ("s", None),
        (None, "V"),
    ]
    timestamps = [None, -65537, -1, 0, 0, 65535, 65536]
    trainer_rows = [
        (ts, serial, 5, 0) for ts in timestamps for serial in ("S", "T", "U", "V", None)
    ]
    motion_rows = [
        (user, ts, 1.0, 2.0, 3.0, 0)
        for ts in [*timestamps, 10**9]
        for user in ("p", "q", "r", "s", None)
    ]
    matches_df = zones.matched_readings(
        make_df(spark, trainer_rows, "step_trainer_landing"),
        make_df(spark, motion_rows, "accelerometer_landing"),
        make_df(spark, user_serials, "email string, serialnumber string"),
    )
    expected = [
        (serial, user, trainer_ts)
        for trainer_ts, serial, *_ in trainer_rows
        for user, motion_ts, *_ in motion_rows
        if trainer_ts == motion_ts
        and (user, serial) in user_serials
        and None not in (trainer_ts, user, serial)
    ]
    result = matches_df.select(
        "step_trainer_serialnumber", "accelerometer_user", "accelerometer_timestamp"
    )
    assert_same_rows(result, expected)


def test_deleting_few_accounts_does_not_shuffle_remaining_rows(data):
    closed_df = make_df(
        data.spark, [("u1",), ("u1",), ("unknown",), (None,)], "user_ string"
    )
    deleted_df = joins.semi_join_null_safe(data.motion, closed_df)
    retained_df = joins.anti_join_null_safe(data.motion, closed_df)
    assert not get_shuffle_partitionings(deleted_df) and not get_shuffle_partitionings(
        retained_df
    )
    assert_same_rows(deleted_df, data.motion.filter("user_ = 'u1'"))
    assert_same_rows(retained_df, data.motion.filter("user_ <> 'u1'"))


def test_delete_by_key_is_exact_with_saturated_bloom_filter(spark, salted, monkeypatch):
    monkeypatch.setattr(sieve, "_CELL_BITS", 2)
    rows = [
        (user, value)
        for user in [None, *(f"u{i}" for i in range(200))]
        for value in (0, 0, 1, None)
    ]
    keys = rows[::7] + [(None, None)]
    dfs = [make_df(spark, values, "k string, v int") for values in (rows, keys)]
    assert_same_rows(
        joins.semi_join_null_safe(*dfs), [row for row in rows if row in keys]
    )
    assert_same_rows(
        joins.anti_join_null_safe(*dfs), [row for row in rows if row not in keys]
    )
