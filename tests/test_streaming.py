"""Tests for the streaming jobs: mid-batch failure recovery, reruns with no new files, and specific arrival orders."""

import pytest
from pyspark.errors import StreamingQueryException

from stridelake.functions.instants import DAY, HOUR, MINUTE
from stridelake.models import steps
from stridelake.plans.zones import (
    curated_serials,
    trusted_customers,
    with_holder_counts,
)
from stridelake.schemas import FEEDS
from stridelake.sources.landing import CUTOFF, LANDING_SCHEMAS
from stridelake.sql_definitions import load_sql_definition
from stridelake.streaming import consent, landing, matching, readings, runner, zones
from stridelake.streaming.runner import read_deliveries, replay_landing_tables
from tests import line_rules
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    customer,
    get_parquet_mtimes,
    make_df,
    read_rows,
    count_rows_in_files,
    stop_at_commit,
)


def replay_with_interruptions(lake, source_dfs, start_query, table_name):
    """Replay two deliveries, injecting failures in the second just before and after the commit to `table_name`."""
    runs = []

    def start_with_failures(*streams):
        if runs:
            for after_commit in (False, True):
                with stop_at_commit(table_name, after_commit, StreamingQueryException):
                    start_query(*streams).awaitTermination()
        runs.append(streams)
        return start_query(*streams)

    replay_landing_tables(lake, source_dfs, start_with_failures, deliveries=2)
    assert len(runs) == 2
    mtimes_before = get_parquet_mtimes(lake.root)
    start_query(*runs[-1]).awaitTermination()
    assert get_parquet_mtimes(lake.root) == mtimes_before


class InputDirectory:
    """A streaming source directory that tests write rows to, one Parquet file at a time."""

    def __init__(self, spark, base_dir, table):
        self.spark = spark
        self.folder = base_dir / table
        self.table = table
        self.folder.mkdir()

    def deliver(self, *rows):
        make_df(self.spark, rows, self.table).coalesce(1).write.mode("append").parquet(
            str(self.folder)
        )

    def stream(self):
        return read_deliveries(
            self.spark, str(self.folder), LANDING_SCHEMAS[self.table], files_per_batch=1
        )


def test_landing_ingest_recovers_from_failures(lake, awkward, awkward_dir):
    replay_with_interruptions(
        lake,
        [awkward.lines],
        lambda lines_df: landing.ingest_lines(lake, lines_df),
        "customer_landing",
    )
    lines = read_rows(awkward_dir, "landing_lines")
    for feed in FEEDS.values():
        assert_same_rows(lake.table(feed.table), line_rules.records(lines, feed))
    assert_same_rows(lake.table("landing_quarantine"), line_rules.quarantine(lines))
    assert_same_rows(landing.read_ledger(lake), line_rules.ledger(lines))


def curated(data):
    return curated_serials(data.customers, data.motion)


JOBS = {
    "customer_trusted": lambda lake, data: (
        [data.customers],
        lambda customers_df: zones.trust_customers(lake, customers_df),
        ("plans", "customer_trusted"),
    ),
    "accelerometer_trusted": lambda lake, data: (
        [data.motion],
        lambda motion_df: zones.trust_motion(lake, motion_df, data.customers),
        ("plans", "accelerometer_trusted"),
    ),
    "customers_curated": lambda lake, data: (
        [data.motion],
        lambda motion_df: zones.promote_customers(
            lake, motion_df, trusted_customers(data.customers)
        ),
        ("streaming", "promoted_customers"),
    ),
    "step_trainer_trusted": lambda lake, data: (
        [data.trainer],
        lambda trainer_df: zones.trust_trainer_readings(
            lake, trainer_df, curated(data), once=True
        ),
        ("plans", "step_trainer_trusted_once"),
    ),
    "machine_learning_curated": lambda lake, data: (
        [data.trainer, data.motion],
        lambda trainer_df, motion_df: matching.match_readings(
            lake, trainer_df, motion_df, with_holder_counts(curated(data))
        ),
        ("streaming", "matches_landed_within_a_day"),
    ),
    "accelerometer_deduplicated": lambda lake, data: (
        [data.motion],
        lambda motion_df: readings.drop_resends(lake, motion_df, data.customers),
        ("streaming", "first_deliveries"),
    ),
    "trainer_sessions": lambda lake, data: (
        [data.trainer],
        lambda trainer_df: readings.track_sessions(lake, trainer_df),
        ("streaming", "trainer_sessions"),
    ),
}


@pytest.mark.parametrize("table", JOBS)
def test_jobs_write_exactly_once_across_failures(lake, awkward, awkward_dir, table):
    source_dfs, start_query, sql_definition = JOBS[table](lake, awkward)
    replay_with_interruptions(lake, source_dfs, start_query, table)
    assert_matches_sql(
        lake.table(table), load_sql_definition(*sql_definition), awkward_dir
    )


def test_consent_stream_recovers_from_failures(lake, awkward, awkward_dir):
    source_dfs = [awkward.customers.union(awkward.export), awkward.motion]
    replay_with_interruptions(
        lake,
        source_dfs,
        lambda *streams: consent.follow_consent(lake, *streams),
        "accelerometer_trusted",
    )
    expected_sql = load_sql_definition("streaming", "motion_under_newest_consent")
    assert_matches_sql(lake.table("accelerometer_trusted"), expected_sql, awkward_dir)


def test_hourly_totals_recover_from_failures_and_quarantine_late_readings(
    lake, awkward, awkward_dir
):
    def start_query(motion_df):
        return readings.total_by_hour(lake, motion_df, awkward.customers)

    replay_with_interruptions(lake, [awkward.motion], start_query, "hourly_motion")
    assert_matches_sql(
        readings.read_hourly_motion(lake),
        load_sql_definition("streaming", "hourly_motion"),
        awkward_dir,
    )
    assert_matches_sql(
        lake.table("accelerometer_late"),
        load_sql_definition("streaming", "late_motion"),
        awkward_dir,
    )


def test_consent_stream_backfills_on_grant_deletes_on_withdrawal_and_ignores_stale_updates(
    spark, lake, tmp_path
):
    customer_input = InputDirectory(spark, tmp_path, "customer_landing")
    motion_input = InputDirectory(spark, tmp_path, "accelerometer_landing")
    motion_input.deliver(("a", 1), ("a", 1))
    for consented_at, updated_at, expected_count in [
        (None, 1, 0),
        (5, 5, 2),
        (None, 4, 2),
        (None, 5, 0),
    ]:
        customer_input.deliver(
            customer("a", consent=consented_at, lastupdatedate=updated_at)
        )
        consent.follow_consent(
            lake, customer_input.stream(), motion_input.stream()
        ).awaitTermination()
        assert lake.table("accelerometer_trusted").count() == expected_count
    assert not get_parquet_mtimes(lake.path("accelerometer_trusted"))


def test_late_reading_merges_two_sessions_across_midnight(spark, lake, tmp_path):
    trainer_input = InputDirectory(spark, tmp_path, "step_trainer_landing")
    trainer_input.deliver((DAY - MINUTE, "S", 5, DAY), (DAY + MINUTE, "S", None, DAY))
    trainer_input.deliver((DAY, "S", -1, 2 * DAY))
    trainer_input.deliver((DAY, "S", 9, 2 * DAY + 1))
    readings.track_sessions(lake, trainer_input.stream()).awaitTermination()
    assert_same_rows(
        lake.table("trainer_sessions"), [("S", DAY - MINUTE, DAY + MINUTE, 3, -1, 5)]
    )


def test_deduplication_breaks_landing_time_ties_by_smallest_reading_across_batches(
    spark, lake, tmp_path
):
    motion_input = InputDirectory(spark, tmp_path, "accelerometer_landing")
    for x, landed_at in [(2.0, 5), (1.0, 5), (0.0, 900 * DAY)]:
        motion_input.deliver(("a", 1, x, 0.0, 0.0, landed_at))
    readings.drop_resends(
        lake, motion_input.stream(), make_df(spark, [customer("a")], "customer_landing")
    ).awaitTermination()
    assert_same_rows(
        lake.table("accelerometer_deduplicated"), [("a", 1, 1.0, 0.0, 0.0, 5)]
    )


def test_stream_join_matches_within_exactly_one_day_then_evicts_state(
    spark, lake, tmp_path
):
    trainer_input = InputDirectory(spark, tmp_path, "step_trainer_landing")
    motion_input = InputDirectory(spark, tmp_path, "accelerometer_landing")
    owners_df = make_df(
        spark, [("a", "S", 1)], "email string, serialnumber string, holders long"
    )
    trainer_input.deliver((1, "S", 0, 0), (2, "S", 0, 0))
    motion_input.deliver(("a", 1, 0.0, 0.0, 0.0, DAY), ("a", 2, 0.0, 0.0, 0.0, DAY + 1))
    for landed_at in (5 * DAY, 5 * DAY + HOUR):
        trainer_input.deliver((3, "S", 0, landed_at))
        motion_input.deliver(("a", 4, 0.0, 0.0, 0.0, landed_at))
    matching.match_readings(
        lake, trainer_input.stream(), motion_input.stream(), owners_df
    ).awaitTermination()
    assert_same_rows(
        lake.table("machine_learning_curated").select("sensorreadingtime"), [(1,)]
    )
    assert (
        lake.table("step_trainer_waiting").count()
        == lake.table("accelerometer_waiting").count()
        == 2
    )


def test_readings_in_out_of_order_file_are_matched_or_quarantined(
    spark, lake, tmp_path, salted, caplog
):
    trainer_input = InputDirectory(spark, tmp_path, "step_trainer_landing")
    motion_input = InputDirectory(spark, tmp_path, "accelerometer_landing")
    owners_df = make_df(
        spark, [("a", "S", 1)], "email string, serialnumber string, holders long"
    )
    trainer_input.deliver(
        (1, "S", 0, 0),
        (2, "S", 0, 5 * DAY),
        (3, "S", 0, 5 * DAY + 2 * HOUR),
        (2, "other", 0, 5 * DAY),
    )
    motion_input.deliver(("a", 4, 0.0, 0.0, 0.0, 5 * DAY + 2 * HOUR))
    motion_input.deliver(("a", 1, 0.0, 0.0, 0.0, 0), ("a", 2, 0.0, 0.0, 0.0, 5 * DAY))
    matching.match_readings(
        lake, trainer_input.stream(), motion_input.stream(), owners_df
    ).awaitTermination()
    assert_same_rows(
        lake.table("machine_learning_curated").select("sensorreadingtime"), [(2,)]
    )
    assert_same_rows(
        lake.table("accelerometer_out_of_turn").select("timestamp_"), [(1,)]
    )
    assert (
        lake.table("step_trainer_waiting").count() == 2
        and "1 readings of batch 1" in caplog.text
    )


def test_scoring_recovers_from_failures(lake, awkward):
    scorable_df = steps.filter_scorable_motion(awkward.motion, awkward.customers)
    model_path = steps.train_step_model(
        lake, scorable_df, awkward.labels, steps.PHONE_FEATURES, CUTOFF
    )

    def start_query(motion_df):
        return readings.detect_steps(lake, motion_df, awkward.customers, model_path)

    replay_with_interruptions(
        lake, [awkward.motion], start_query, "accelerometer_scored"
    )
    batch_scored_df = steps.score_steps(
        scorable_df, steps.load_step_model(lake.spark, model_path)
    )
    assert_same_rows(
        lake.table("accelerometer_scored"), batch_scored_df.drop("step_probability")
    )


def test_single_row_change_has_minimal_write_amplification(spark, lake, tmp_path):
    customer_input = InputDirectory(spark, tmp_path, "customer_landing")
    motion_input = InputDirectory(spark, tmp_path, "accelerometer_landing")
    all_customers = [customer(f"u{i}", lastupdatedate=1) for i in range(50)]
    customers_df = make_df(spark, all_customers, "customer_landing")
    jobs = {
        "customer_trusted": lambda: zones.trust_customers(
            lake, customer_input.stream()
        ),
        "accelerometer_trusted": lambda: consent.follow_consent(
            lake, customer_input.stream(), motion_input.stream(), purge=False
        ),
        "accelerometer_deduplicated": lambda: readings.drop_resends(
            lake, motion_input.stream(), customers_df
        ),
    }
    deliveries = [
        (
            all_customers,
            [(record["email"], 1, 0.0, 0.0, 0.0, 5) for record in all_customers],
        ),
        (
            [
                customer("u1", registered=1),
                customer("u2", consent=None, lastupdatedate=2),
            ],
            [("u3", 1, 1.0, 0.0, 0.0, 4)],
        ),
    ]
    for customer_rows, motion_rows in deliveries:
        customer_input.deliver(*customer_rows)
        motion_input.deliver(*motion_rows)
        mtimes_before = get_parquet_mtimes(lake.root)
        for start_query in jobs.values():
            start_query().awaitTermination()
    for table_name in jobs:
        assert (
            count_rows_in_files(
                get_parquet_mtimes(lake.path(table_name)).keys() - mtimes_before.keys()
            )
            == 2
        )
        assert lake.table(table_name).count() == 50


def test_long_running_stream_compacts_its_table(spark, lake, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "UPKEEP_BATCHES", 2)
    motion_input = InputDirectory(spark, tmp_path, "accelerometer_landing")
    for ts in range(6):
        motion_input.deliver(("a", ts))
    zones.trust_motion(
        lake, motion_input.stream(), make_df(spark, [customer("a")], "customer_landing")
    ).awaitTermination()
    assert_same_rows(
        lake.table("accelerometer_trusted").select("timestamp_"),
        [(ts,) for ts in range(6)],
    )
    table = lake.open("accelerometer_trusted")
    assert (len(table.version().folders), len(table.version().loads)) == (1, 1)
    assert (
        len(get_parquet_mtimes(table.path))
        == lake.sql("SHOW PARTITIONS accelerometer_trusted_segments").count()
        == 4
    )
