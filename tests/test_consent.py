"""Tests for consent withdrawal, erasure, history and exports, including file contents after failures and reruns."""

import pyarrow.parquet as pq
import pytest

from stridelake.consent import erasure, exposure, history, reconcile
from stridelake.landing.ingest import quarantine_lines
from stridelake.maintenance import by_day
from stridelake.plans import zones
from stridelake.plans.build import LANDING_TABLES, build_zones
from stridelake.plans.jobs import build_customer_trusted
from stridelake.schemas import TRUSTED_MOTION
from stridelake.sources import files
from stridelake.sources.landing import LandingData
from stridelake.sources.tables import SHARDS
from tests.support import (
    assert_same_rows,
    customer,
    get_parquet_mtimes,
    make_df,
    local_path,
    stop_at_commit,
    read_data_files_as_text,
    write_tables,
)


@pytest.fixture
def small_lake(spark, lake, tmp_path):
    """Three synthetic customers. The two closed-* accounts are absent from the export; one shares the third's serial."""
    serial_by_email = {
        "closed-alone": "lone-serial",
        "closed-sharing": "shared-serial",
        "staying": "shared-serial",
    }
    input_dir = write_tables(
        tmp_path,
        customer_landing=[
            customer(email, serial) for email, serial in serial_by_email.items()
        ],
        accelerometer_landing=[
            (email, 1, 0.0, 0.0, 0.0, 0) for email in serial_by_email
        ],
        step_trainer_landing=[
            (1, "lone-serial", 5, 0),
            (1, "shared-serial", 5, 0),
            (1, None, 5, 0),
        ],
        step_labels=[("closed-alone", 1, 1)],
    )
    for name in [*LANDING_TABLES, "step_labels"]:
        lake.save(name, LandingData(spark, input_dir).read(name))
    build_zones(lake)
    return lake


@pytest.fixture
def export(spark):
    return make_df(spark, [customer("staying", "shared-serial")], "customer_refresh")


def test_erasure_removes_rows_from_all_files_after_failed_commit(small_lake, export):
    with stop_at_commit("machine_learning_curated"):
        erasure.erase_closed_accounts(small_lake, export, "april")
    result = erasure.erase_closed_accounts(small_lake, export, "april")
    counts = {row.table_name: tuple(row)[1:] for row in result.report.collect()}
    assert counts["customer_landing"] == (3, 2, 1)
    assert counts["step_trainer_landing"] == counts["step_trainer_trusted"] == (3, 1, 2)
    assert counts["machine_learning_curated"] == (5, 3, 2)
    assert result.folders_to_purge == []
    text = read_data_files_as_text(small_lake.root)
    assert "staying" in text and "closed-" not in text and "lone-serial" not in text

    mtimes_before = get_parquet_mtimes(small_lake.root)
    assert_same_rows(
        erasure.erase_closed_accounts(small_lake, export, "april").report, result.report
    )
    assert get_parquet_mtimes(small_lake.root) == mtimes_before
    assert (
        erasure.erase_closed_accounts(small_lake, export, "may")
        .report.filter("rows_deleted > 0")
        .isEmpty()
    )


def test_erasure_reports_previous_run_directories_without_deleting_them(
    small_lake, export, monkeypatch
):
    monkeypatch.setattr(files, "_made_in_this_run", set())
    result = erasure.erase_closed_accounts(small_lake, export, "april")
    to_purge = [local_path(folder) for folder in result.folders_to_purge]
    assert len(to_purge) == 9 and all(folder.exists() for folder in to_purge)
    for path in get_parquet_mtimes(small_lake.root):
        assert path.parent in to_purge or "closed-" not in str(
            pq.ParquetFile(path).read().to_pylist()
        )


def test_erasure_covers_derived_tables_with_customer_identifiers(small_lake, export):
    history.merge_into_history(
        small_lake, small_lake.table("customer_landing").fillna({"lastupdatedate": 1})
    )
    by_day.append_delivery(
        small_lake,
        *map(small_lake.table, ["accelerometer_landing", "customer_trusted"]),
        "first",
    )
    erasure.erase_closed_accounts(small_lake, export, "april")
    assert (
        small_lake.table("consent_history").count()
        == small_lake.table(by_day.TABLE).count()
        == 1
    )
    assert "closed-" not in read_data_files_as_text(small_lake.root)


def test_erasure_covers_external_outputs_quarantine_and_leak_table(
    spark, small_lake, export, tmp_path
):
    external_dir = str(tmp_path / "elsewhere")
    build_customer_trusted(spark, small_lake.database, external_dir)
    exposure.audit_leaks(small_lake, {"now": export})
    # These lines are intentionally malformed.
    raw_lines = [
        '{"user":"closed-alone","x":',
        '{"user":"closed\\u002dsharing"}{}',
        "id=lone-serial",
        '{"user":"staying"',
    ]
    quarantine_lines(
        small_lake,
        make_df(
            spark,
            [("f", 1, "accelerometer", line, 0) for line in raw_lines],
            "landing_lines",
        ),
    )

    assert (
        erasure.erase_closed_accounts(small_lake, export, "april").folders_to_purge
        == []
    )
    text = read_data_files_as_text(small_lake.root) + read_data_files_as_text(
        external_dir
    )
    assert "closed" not in text and "lone-serial" not in text
    assert_same_rows(
        small_lake.table("landing_quarantine").select("rawline"), [(raw_lines[-1],)]
    )
    assert small_lake.catalog_paths()["customer_trusted"] == f"file:{external_dir}"
    assert_same_rows(spark.read.parquet(external_dir).select("email"), [("staying",)])


def test_leak_audit_stores_leaked_keys(small_lake, export):
    exposure.audit_leaks(
        small_lake, {"then": small_lake.table("customer_landing"), "now": export}
    )
    leaks_df = small_lake.table("consent_leaks")
    assert leaks_df.filter("basis = 'then'").isEmpty()
    trainer_leaks_df = leaks_df.filter("table_name = 'step_trainer_trusted'")
    assert_same_rows(
        trainer_leaks_df, [("step_trainer_trusted", "now", "lone-serial", 1)]
    )
    training_leaks_df = leaks_df.filter(
        "table_name = 'machine_learning_curated'"
    ).select("key_value", "row_count")
    assert_same_rows(training_leaks_df, [("closed-alone", 1), ("closed-sharing", 2)])


def test_pseudonymized_export_contains_no_emails_or_salt(lake, awkward):
    matches_df = zones.matched_readings(
        awkward.trainer, awkward.motion, zones.trusted_serials(awkward.customers)
    )
    # The salt is a dummy value for this test.
    assert (
        lake.save(
            "export", exposure.pseudonymize(matches_df, "pepper-and-salt")
        ).count()
        > 0
    )
    exported_text = read_data_files_as_text(lake.root) + "".join(
        path.read_bytes().decode("latin-1")
        for path in local_path(lake.root).rglob("*")
        if path.is_file()
    )
    assert (
        "example.test" not in exported_text and "pepper-and-salt" not in exported_text
    )
    with pytest.raises(ValueError, match="salt"):
        exposure.pseudonymize(matches_df, "")


def test_reconciliation_handles_failed_commits_reruns_and_restored_consent(
    lake, awkward
):
    table = lake.growing("accelerometer_trusted", TRUSTED_MOTION, SHARDS)
    table.append(zones.trusted_motion(awkward.motion, awkward.customers))
    with stop_at_commit(table.name):
        reconcile.reconcile_motion(table, awkward.motion, awkward.export)
    for customers_df in (awkward.export, awkward.export, awkward.customers):
        assert reconcile.reconcile_motion(table, awkward.motion, customers_df) == []
        expected = zones.trusted_motion(awkward.motion, customers_df).collect()
        assert_same_rows(lake.table(table.name), expected)
        assert sum(
            pq.read_metadata(path).num_rows for path in get_parquet_mtimes(table.path)
        ) == len(expected)


def test_late_record_splits_consent_period_and_merge_is_idempotent(spark, lake):
    initial_df = make_df(
        spark,
        [customer("a", lastupdatedate=10), customer("a", lastupdatedate=30)],
        "customer_landing",
    )
    late_df = make_df(
        spark, [customer("a", consent=None, lastupdatedate=20)], "customer_landing"
    )
    assert_same_rows(
        history.merge_into_history(lake, initial_df), [("a", 10, None, True)]
    )
    with stop_at_commit("consent_statements"):
        history.merge_into_history(lake, late_df)
    for _ in range(2):
        periods_df = history.merge_into_history(lake, late_df)
        assert_same_rows(
            periods_df,
            [("a", 10, 20, True), ("a", 20, 30, False), ("a", 30, None, True)],
        )
    assert lake.table("consent_statements").count() == 3
