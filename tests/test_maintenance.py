"""Tests for upserts, backfills, compaction and incremental updates: I/O scope, failure recovery and idempotency."""

import datetime
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql.functions import col, xxhash64

from stridelake.functions.instants import DAY
from stridelake.maintenance import by_day, zone_updates
from stridelake.maintenance.compaction import compact
from stridelake.maintenance.periods import build_period_filter, period_of, read_periods
from stridelake.maintenance.upsert import merge_customers
from stridelake.plans.queries import build_scratch_lake, create_scratch_lake
from stridelake.plans.zones import trusted_customers
from stridelake.schemas import CUSTOMER, READING_TIMES, TRUSTED_MOTION, ZONE_SCHEMAS
from stridelake.sources.landing import CUTOFF, LANDING_SCHEMAS
from stridelake.sources.tables import partition_by_period
from stridelake.sql_definitions import load_sql_definition
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    customer,
    get_parquet_mtimes,
    make_df,
    local_path,
    read_rows,
    count_rows_in_files,
    stop_at_commit,
    write_tables,
)


def assert_zones_match_sql(lake, input_dir):
    for name in ZONE_SCHEMAS:
        assert_matches_sql(
            lake.table(name), load_sql_definition("plans", name), input_dir
        )


def test_customer_upsert_is_idempotent(lake, awkward):
    table = lake.growing("customer_trusted", CUSTOMER)
    late_df = awkward.customers.filter(col("landedat") >= CUTOFF)
    merge_customers(table, awkward.customers.exceptAll(late_df))
    merge_customers(table, late_df)
    merged_version = table.version()
    merge_customers(table, late_df)
    assert table.version() == merged_version
    assert_same_rows(
        lake.table("customer_trusted"), trusted_customers(awkward.customers)
    )


def test_day_filter_prunes_partitions(spark, lake):
    customers_df = make_df(spark, [customer("a")], "customer_landing")
    motion_df = make_df(
        spark,
        [("a", -1), ("a", 0), ("a", DAY - 1), ("a", DAY), ("a", None)],
        "accelerometer_landing",
    )
    for _ in range(2):
        by_day.write_daily_partitions(lake, motion_df, customers_df, day_column="day")
    assert (
        by_day.read_daily_partitions(lake, "", "day").count()
        == count_rows_in_files(get_parquet_mtimes(lake.root))
        == 5
    )
    assert lake.sql(f"SHOW PARTITIONS {by_day.TABLE}").count() == 4

    for path in get_parquet_mtimes(lake.root):
        if path.parent.name != "day=1970-01-01":
            path.write_bytes(b"ruined on purpose for this test")
    assert_same_rows(
        by_day.read_daily_partitions(lake, "day = DATE'1970-01-01'", "day").select(
            "timestamp_"
        ),
        [(0,), (DAY - 1,)],
    )


def test_backfill_preserves_existing_files_and_is_idempotent(spark, lake):
    customers_df = make_df(spark, [customer("a")], "customer_landing")
    initial_df = make_df(spark, [("a", 0), ("a", DAY)], "accelerometer_landing")
    backfill_df = make_df(
        spark, [("a", 0), ("a", 2 * DAY), ("a", None)], "accelerometer_landing"
    )
    by_day.write_daily_partitions(lake, initial_df, customers_df)
    mtimes_before = get_parquet_mtimes(lake.root)
    folders_before = set(lake.open(by_day.TABLE).version().folders)
    with stop_at_commit(by_day.TABLE):
        by_day.append_delivery(lake, backfill_df, customers_df, "second")
    assert by_day.read_daily_partitions(lake).count() == 2

    for _ in range(2):
        by_day.append_delivery(lake, backfill_df, customers_df, "second")
    assert mtimes_before.items() <= get_parquet_mtimes(lake.root).items()
    assert folders_before <= set(lake.open(by_day.TABLE).version().folders)
    assert (
        by_day.read_daily_partitions(lake, "reading_day = DATE'1970-01-03'").count()
        == 1
    )
    assert lake.sql(f"SHOW PARTITIONS {by_day.TABLE}").count() == 4
    assert_same_rows(
        spark.read.parquet(lake.path(by_day.TABLE)), by_day.read_daily_partitions(lake)
    )
    assert (
        count_rows_in_files(
            map(local_path, by_day.read_daily_partitions(lake).inputFiles())
        )
        == 5
    )
    days = [datetime.date(1970, 1, day) for day in (1, 2, 3)]
    expected = [
        (days[0], 1, 1, 2),
        (days[1], 1, 0, 1),
        (days[2], 0, 1, 1),
        (None, 0, 1, 1),
    ]
    assert_same_rows(by_day.delivery_report(lake, "second"), expected)


@pytest.mark.parametrize("partition_by", [(), {"parity": "timestamp_ % 2"}])
def test_compaction_preserves_rows_and_reduces_file_count(lake, awkward, partition_by):
    motion_df = awkward.motion.select(*TRUSTED_MOTION.names)
    table = lake.growing("motion", TRUSTED_MOTION, partition_by)
    for _ in range(3):
        table.append(motion_df)
    expected = motion_df.collect() * 3
    file_count = len(table.read().inputFiles())
    assert not compact(table, target_file_bytes=10)
    with stop_at_commit("motion"):
        compact(table)
    assert len(lake.table("motion").inputFiles()) == file_count

    assert compact(table)
    assert len(lake.table("motion").inputFiles()) == (4 if partition_by else 1)
    assert_same_rows(lake.table("motion"), expected)
    assert not compact(table)


def test_compaction_writes_files_near_target_size(spark, lake):
    df = spark.range(0, 60_000, numPartitions=30).select(xxhash64("id").alias("noise"))
    table = lake.growing("noise", df.schema)
    table.append(df)
    assert compact(table, target_file_bytes=120_000)
    table.vacuum()
    assert all(
        60_000 <= path.stat().st_size <= 150_000
        for path in get_parquet_mtimes(table.path)
    )
    assert not compact(table, target_file_bytes=120_000)


def test_compaction_is_not_committed_on_row_count_mismatch(spark, lake, monkeypatch):
    df = spark.range(0, 10, numPartitions=5)
    table = lake.growing("numbers", df.schema)
    table.append(df)
    original_write = table._write
    monkeypatch.setattr(
        table,
        "_write",
        lambda compacted_df, check: original_write(
            compacted_df.filter("id > 0"), check
        ),
    )
    with pytest.raises(RuntimeError, match="10 rows into 9"):
        compact(table)
    assert lake.table("numbers").count() == 10


def test_incremental_updates_match_full_build_after_failed_commit_on_each_table(
    spark, awkward, awkward_dir
):
    lake = create_scratch_lake(spark, awkward_dir)
    with stop_at_commit("step_trainer_trusted"):
        zone_updates.update_zones(lake, landed_before=CUTOFF - DAY)
    zone_updates.update_zones(lake, landed_before=CUTOFF - DAY)
    for name in list(ZONE_SCHEMAS)[:-1]:
        with stop_at_commit(name):
            zone_updates.update_zones(lake, landed_before=CUTOFF + 4 * DAY)
    # The last two tables are written concurrently, so failing the last table's commit requires another update.
    with stop_at_commit("machine_learning_curated"):
        zone_updates.update_zones(lake, landed_before=CUTOFF + 9 * DAY)
    with pytest.raises(RuntimeError, match="run again first"):
        zone_updates.refresh_zones(lake, awkward.export, "too early")
    zone_updates.update_zones(lake)
    assert_zones_match_sql(lake, awkward_dir)

    mtimes_before = get_parquet_mtimes(lake.root)
    assert zone_updates.update_zones(lake) is None
    assert get_parquet_mtimes(lake.root) == mtimes_before


def test_update_with_only_new_readings_is_append_only(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        customer_landing=[customer("a")],
        accelerometer_landing=[
            ("a", 1, 0.0, 0.0, 0.0, 0),
            ("a", 2, 0.0, 0.0, 0.0, 0),
            ("a", 3, 0.0, 0.0, 0.0, 9),
        ],
        step_trainer_landing=[(1, "S", 0, 0), (2, "S", 0, 9), (3, "S", 0, 0)],
    )
    lake = create_scratch_lake(spark, input_dir)
    zone_updates.update_zones(lake, landed_before=5)
    reading_tables = list(
        map(
            lake.open,
            [
                "accelerometer_trusted",
                "step_trainer_trusted",
                "machine_learning_curated",
            ],
        )
    )
    folders_before = [set(table.version().folders) for table in reading_tables]
    zone_updates.update_zones(lake)
    assert all(
        folders < set(table.version().folders)
        for folders, table in zip(folders_before, reading_tables)
    )
    assert_same_rows(
        lake.table("machine_learning_curated").select("sensorreadingtime"),
        [(1,), (2,), (3,)],
    )


def write_landing_tables(lake, **deliveries):
    for name, rows in deliveries.items():
        partition_by = (
            partition_by_period(READING_TIMES[name], DAY)
            if name in READING_TIMES
            else ()
        )
        lake.growing(name, LANDING_SCHEMAS[name], partition_by).append(
            make_df(lake.spark, rows, name)
        )


def test_update_reads_and_writes_only_data_affected_by_ownership_change(lake, tmp_path):
    readings = [
        (f"u{n}", f"s{n}", (1 + n % 10) * DAY + offset)
        for n in range(100)
        for offset in range(10)
    ]
    tables = {
        "customer_landing": [customer(f"u{n}", f"s{n}") for n in range(100)],
        "accelerometer_landing": [
            (user, timestamp, 0.0, 0.0, 0.0, 0) for user, _, timestamp in readings
        ],
        "step_trainer_landing": [
            (timestamp, serial, 0, 0) for _, serial, timestamp in readings
        ],
    }
    write_landing_tables(lake, **tables)
    zone_updates.update_zones(lake)

    changed_customer = customer("u0", "s10", registered=1, landedat=5)
    write_landing_tables(lake, customer_landing=[changed_customer])
    mtimes_before = get_parquet_mtimes(lake.root)
    with mock.patch.object(
        zone_updates, "read_periods", wraps=read_periods
    ) as read_periods_spy:
        zone_updates.update_zones(lake)
    assert set().union(
        *(call.args[-1] for call in read_periods_spy.call_args_list)
    ) == {1}
    rows_written = {
        name: count_rows_in_files(
            get_parquet_mtimes(lake.path(name)).keys() - mtimes_before.keys()
        )
        for name in ZONE_SCHEMAS
    }
    assert list(rows_written.values()) == [1 + 1, 0, 1 + 1, 20 + 2, 40 + 2]
    tables["customer_landing"].append(changed_customer)
    assert_zones_match_sql(lake, write_tables(tmp_path, **tables))

    for path in get_parquet_mtimes(lake.path("accelerometer_landing")):
        if path.parent.name != "period=1":
            path.write_bytes(b"ruined on purpose for this test")
    assert (
        len(
            read_periods(
                lake.open("accelerometer_landing"), "timestamp_", DAY, {1}
            ).collect()
        )
        == 100
    )


def test_update_ingests_records_from_lagging_feed(lake):
    motion_rows = [("a", 1, 0.0, 0.0, 0.0, 100)]
    write_landing_tables(
        lake,
        customer_landing=[customer("a")],
        accelerometer_landing=motion_rows,
        step_trainer_landing=[(7, "S", 0, 10)],
    )
    zone_updates.update_zones(lake)
    write_landing_tables(lake, step_trainer_landing=[(1, "S", 0, 20)])
    zone_updates.update_zones(lake)
    assert lake.table("machine_learning_curated").count() == 1


@pytest.mark.parametrize(
    "periods", [set(), {None, -3, 0, 2, 3}, set(range(-90, 90, 2))]
)
def test_period_filter_covers_requested_periods(spark, periods):
    df = make_df(
        spark, [(None,), *((timestamp,) for timestamp in range(-400, 400))], "t long"
    )
    actual = Counter(
        row.period
        for row in df.filter(build_period_filter("t", 4, periods))
        .select(period_of("t", 4))
        .collect()
    )
    expected = Counter(
        row.period
        for row in df.select(period_of("t", 4)).collect()
        if row.period in periods
    )
    assert actual == expected if len(periods) < 10 else actual >= expected


def test_refresh_matches_full_build_from_export_and_is_idempotent(
    spark, awkward, awkward_dir, tmp_path
):
    lake = build_scratch_lake(spark, awkward_dir)
    with stop_at_commit("machine_learning_curated"):
        zone_updates.refresh_zones(lake, awkward.export, "april")
    changes_df = zone_updates.refresh_zones(lake, awkward.export, "april")
    assert_matches_sql(
        changes_df,
        load_sql_definition("maintenance", "training_changes_from_export"),
        awkward_dir,
    )
    readings = {
        name: read_rows(awkward_dir, name)
        for name in ("accelerometer_landing", "step_trainer_landing")
    }
    export_dir = write_tables(
        tmp_path,
        customer_landing=read_rows(awkward_dir, "customer_refresh"),
        **readings,
    )
    assert_zones_match_sql(lake, export_dir)

    mtimes_before = get_parquet_mtimes(lake.root)
    assert_same_rows(
        zone_updates.refresh_zones(lake, awkward.export, "april"), changes_df
    )
    assert get_parquet_mtimes(lake.root) == mtimes_before
    assert zone_updates.refresh_zones(lake, awkward.export, "the same again").isEmpty()
