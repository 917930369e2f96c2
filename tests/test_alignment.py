"""Test device owner reassignment and clock offset correction using brute-force references and injected faults."""

import random
from collections import defaultdict

from stridelake.alignment import queries
from stridelake.sql_definitions import load_sql_definition, with_zone_ctes
from tests.support import (
    assert_same_rows,
    customer,
    read_rows,
    run_sql,
    match_greedily,
    write_tables,
)


def compute_expected_assignments(data_dir):
    return match_greedily(
        run_sql(load_sql_definition("alignment", "owner_candidates"), data_dir)[1]
    )


def test_owner_assignment_matches_sequential_greedy_matching(spark, any_dir):
    recorded_owners = {
        (row["serialnumber"], row["email"])
        for row in read_rows(any_dir, "customer_landing")
    }
    expected = [
        (*assignment, assignment[:2] in recorded_owners)
        for assignment in compute_expected_assignments(any_dir)
    ]
    assert_same_rows(queries.device_owner_assignment(spark, any_dir), expected)


def test_reassigned_training_rows_include_recorded_and_assigned_owners(spark, any_dir):
    recorded_owners = run_sql(
        with_zone_ctes("SELECT serialnumber, email FROM customers_curated"), any_dir
    )[1]
    owners = {
        *recorded_owners,
        *(assignment[:2] for assignment in compute_expected_assignments(any_dir)),
    }
    axes_by_user_time = defaultdict(list)
    for user, timestamp, *axes, _ in map(
        dict.values, read_rows(any_dir, "accelerometer_landing")
    ):
        axes_by_user_time[user, timestamp].append(axes)
    expected = [
        (timestamp, serial, distance, timestamp, email, *axes)
        for timestamp, serial, distance, _ in map(
            dict.values, read_rows(any_dir, "step_trainer_landing")
        )
        for owned_serial, email in owners
        if owned_serial == serial and None not in (serial, timestamp)
        for axes in axes_by_user_time[email, timestamp]
    ]
    assert_same_rows(
        queries.machine_learning_curated_reassigned(spark, any_dir), expected
    )


def test_long_uncorrelated_series_get_zero_offset(spark, tmp_path):
    rng = random.Random(3)
    phone_times, trainer_times = (
        sorted(rng.sample(range(600_000), 3000)) for _ in range(2)
    )
    data_dir = write_tables(
        tmp_path,
        customer_landing=[customer("unrelated", "U"), customer("shifted", "S")],
        accelerometer_landing=[
            (name, timestamp)
            for name in ("unrelated", "shifted")
            for timestamp in phone_times
        ],
        step_trainer_landing=[
            *((timestamp, "U") for timestamp in trainer_times),
            *((timestamp + 400, "S") for timestamp in phone_times),
        ],
    )
    corrected_df = queries.machine_learning_curated_clock_corrected(spark, data_dir)
    assert_same_rows(
        corrected_df.select("accelerometer_user", "offset_ms").distinct(),
        [("unrelated", 0), ("shifted", 400)],
    )


def test_clock_correction_requires_sufficient_evidence(spark, tmp_path):
    times_by_user = {
        "proven": [i * 200 + i**2 for i in range(10)],
        "doubtful": [i * 5_000 for i in range(9)],
    }
    data_dir = write_tables(
        tmp_path,
        customer_landing=[customer(name, name) for name in times_by_user],
        accelerometer_landing=[
            (name, timestamp)
            for name, times in times_by_user.items()
            for timestamp in times
        ],
        step_trainer_landing=[
            (timestamp - 730, name)
            for name, times in times_by_user.items()
            for timestamp in times
        ],
    )
    corrected_df = queries.machine_learning_curated_clock_corrected(spark, data_dir)
    assert_same_rows(
        corrected_df.groupBy("accelerometer_user", "offset_ms").count(),
        [("proven", -730, 10)],
    )
