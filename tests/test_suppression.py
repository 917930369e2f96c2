"""Tests that erased accounts stay out of the lake when their raw records are reprocessed or arrive late."""

import json
import time

import pytest

from stridelake.consent.erasure import erase_closed_accounts
from stridelake.consent.suppression import (
    erased_keys,
    record_erased_keys,
    exclude_erased,
)
from stridelake.functions.instants import DAY, HOUR
from stridelake.landing.ingest import ingest_feed
from stridelake.landing.json_tables import register_json_feeds
from stridelake.plans.build import build_lake
from stridelake.schemas import CUSTOMER_FEED, MOTION, MOTION_FEED
from stridelake.sources.scratch import materialize
from stridelake.streaming.landing import ingest_lines, read_delivered_lines, read_ledger
from tests.support import (
    assert_same_rows,
    customer,
    make_df,
    stop_at_commit,
    read_data_files_as_text,
)

# Synthetic accounts and serial numbers.
SERIALS_BY_OWNER = {
    "closed-alone": "lone-serial",
    "closed-sharing": "shared-serial",
    "staying": "shared-serial",
}


@pytest.fixture
def landing_folder(tmp_path):
    """Write one valid JSON record and one deliberately truncated copy for each feed and owner."""
    for email, serial in SERIALS_BY_OWNER.items():
        records = {
            "customer": {
                "email": email,
                "serialNumber": serial,
                "shareWithResearchAsOfDate": 1,
            },
            "accelerometer": {"user": email, "timestamp": 1},
            "step_trainer": {"serialNumber": serial, "sensorReadingTime": 1},
        }
        for feed, record in records.items():
            (tmp_path / feed).mkdir(exist_ok=True)
            line = json.dumps(record)
            file_index = list(SERIALS_BY_OWNER).index(email)
            (tmp_path / feed / f"{file_index}.json").write_text(
                f"{line}\n{line[:-1]}\n"
            )
    return str(tmp_path)


@pytest.fixture
def lake_after_erasure(spark, lake):
    keys = [("closed-alone", None), ("closed-sharing", None), (None, "lone-serial")]
    record_erased_keys(
        lake, make_df(spark, keys, "email string, serialnumber string"), "erasure"
    )
    return lake


def assert_closed_accounts_erased(lake):
    assert_same_rows(lake.table("customer_landing").select("email"), [("staying",)])
    assert_same_rows(
        lake.table("accelerometer_landing").select("user_"), [("staying",)]
    )
    assert_same_rows(
        lake.table("step_trainer_landing").select("serialnumber"),
        [("shared-serial",)] * 2,
    )
    file_contents = read_data_files_as_text(lake.root)
    assert "closed-" not in file_contents and "lone-serial" not in file_contents


def test_rebuild_from_old_files_does_not_restore_erased_accounts(
    spark, lake, landing_folder
):
    assert ingest_feed(lake, landing_folder, CUSTOMER_FEED).count() == 3
    erase_closed_accounts(
        lake, make_df(spark, [customer("staying")], "customer_refresh"), "april"
    )
    training_df = build_lake(spark, lake.database, landing_folder, lake.root)
    assert_same_rows(training_df.select("accelerometer_user"), [("staying",)] * 2)
    assert lake.table("customer_quarantine").count() == 1
    assert_closed_accounts_erased(lake)


def test_interrupted_ingest_leaves_no_erased_rows_on_disk(
    lake_after_erasure, landing_folder
):
    with stop_at_commit("accelerometer_landing"):
        ingest_feed(lake_after_erasure, landing_folder, MOTION_FEED)
    assert "closed-" not in read_data_files_as_text(lake_after_erasure.root)


def test_late_records_of_erased_accounts_are_counted_but_not_stored(
    spark, lake_after_erasure, landing_folder
):
    ingest_lines(
        lake_after_erasure, read_delivered_lines(spark, landing_folder), ["landedat"]
    ).awaitTermination()
    assert_closed_accounts_erased(lake_after_erasure)
    assert lake_after_erasure.table("landing_quarantine").count() == 4
    assert_same_rows(
        read_ledger(lake_after_erasure).select("good_lines", "bad_lines"), [(1, 1)] * 9
    )


def test_json_views_exclude_erased_accounts(lake_after_erasure, landing_folder):
    register_json_feeds(lake_after_erasure, landing_folder)
    assert_closed_accounts_erased(lake_after_erasure)


def test_only_plausible_post_erasure_timestamp_counts_as_new_account(
    spark, lake_after_erasure, salted
):
    future_ts = int(time.time() * 1000) + HOUR
    retained_rows = [("closed-alone", future_ts), ("lone-serial", 1), *[(None, 1)] * 3]
    suppressed_rows = [
        ("closed-alone", ts) for ts in (None, 1, future_ts - DAY, future_ts + 365 * DAY)
    ]
    motion_df = make_df(spark, retained_rows + suppressed_rows, MOTION)
    erased_df = erased_keys(lake_after_erasure)
    assert_same_rows(
        exclude_erased(MOTION_FEED.table, motion_df, erased_df, materialize).select(
            "user_", "timestamp_"
        ),
        retained_rows,
    )
