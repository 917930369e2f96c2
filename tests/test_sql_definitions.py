"""Tests that each query expressible in SQL returns exactly the rows, columns and types of its SQL definition."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from stridelake.activity import queries as activity
from stridelake.alignment import queries as alignment
from stridelake.audits import queries as audits
from stridelake.consent import queries as consent
from stridelake.landing import queries as landing
from stridelake.maintenance import queries as maintenance
from stridelake.models import queries as models
from stridelake.plans import queries as plans
from stridelake.sql_definitions import load_sql_definition
from stridelake.streaming import queries as streaming
from tests.support import as_if_huge, assert_matches_sql

SQL_DEFINITIONS = {
    plans.customer_landing_to_trusted: ("plans", "customer_trusted"),
    plans.accelerometer_landing_to_trusted: ("plans", "accelerometer_trusted"),
    plans.customer_trusted_to_curated: ("plans", "customers_curated"),
    plans.step_trainer_landing_to_trusted: ("plans", "step_trainer_trusted"),
    plans.machine_learning_curated: ("plans", "machine_learning_curated"),
    plans.step_trainer_trusted_once: ("plans", "step_trainer_trusted_once"),
    plans.machine_learning_curated_once: ("plans", "machine_learning_curated_once"),
    plans.machine_learning_curated_direct: ("plans", "machine_learning_curated"),
    plans.lake_build_resume: ("plans", "resumed_build"),
    landing.landing_table_statistics: ("landing", "feed_statistics"),
    landing.landing_redelivered_files: ("landing", "redelivered_files"),
    maintenance.customer_trusted_upsert: ("maintenance", "merged_customers"),
    maintenance.accelerometer_trusted_by_day: ("maintenance", "trusted_motion_by_day"),
    maintenance.accelerometer_day_backfill: ("maintenance", "day_backfill"),
    maintenance.zone_compaction: ("maintenance", "readings_per_user"),
    maintenance.machine_learning_curated_incremental: (
        "maintenance",
        "training_copies_around_cutoff",
    ),
    maintenance.machine_learning_curated_refresh: (
        "maintenance",
        "training_changes_from_export",
    ),
    consent.consent_leak_audit: ("consent", "leak_counts"),
    consent.customer_trusted_diff: ("consent", "trusted_diff"),
    consent.consent_reconciliation: ("consent", "reconciled_motion"),
    consent.closed_account_erasure: ("consent", "erasure_counts"),
    consent.consent_history: ("consent", "consent_periods"),
    consent.accelerometer_since_consent: ("consent", "motion_since_consent"),
    consent.accelerometer_consent_as_of: ("consent", "consent_at_reading_time"),
    consent.stale_trusted_customers: ("consent", "stale_customers"),
    consent.machine_learning_curated_pseudonymized: (
        "consent",
        "pseudonymized_training_rows",
    ),
    consent.shared_serial_exposure: ("consent", "exposed_decliners"),
    consent.consent_funnel: ("consent", "funnel_by_month"),
    audits.zone_schema_check: ("audits", "zone_columns"),
    audits.zone_row_counts: ("audits", "row_counts"),
    audits.landing_column_profile: ("audits", "column_profiles"),
    audits.duplicate_email_report: ("audits", "duplicate_emails"),
    audits.shared_serial_report: ("audits", "shared_serials"),
    audits.near_miss_keys: ("audits", "near_misses"),
    audits.approx_hot_join_keys: ("audits", "hot_join_keys"),
    audits.join_multiplicity_report: ("audits", "join_multiplicities"),
    audits.reading_drop_reasons: ("audits", "drop_reasons"),
    audits.repeated_reading_report: ("audits", "repeated_readings"),
    audits.landing_lateness_report: ("audits", "lateness"),
    alignment.nearest_reading_match: ("alignment", "nearest_matches"),
    alignment.device_clock_offset: ("alignment", "clock_offsets"),
    alignment.machine_learning_curated_clock_corrected: (
        "alignment",
        "corrected_matches",
    ),
    alignment.customer_match_coverage: ("alignment", "match_coverage"),
    alignment.step_trainer_reading_owner: ("alignment", "reading_owners"),
    alignment.orphan_serial_recovery: ("alignment", "orphan_owners"),
    alignment.customer_identity_clusters: ("alignment", "identity_clusters"),
    activity.motion_sessions: ("activity", "motion_sessions"),
    activity.daily_activity_rollup: ("activity", "daily_rollup"),
    activity.motion_outliers: ("activity", "motion_outliers"),
    activity.trainer_step_counts: ("activity", "daily_steps"),
    activity.stuck_sensor_runs: ("activity", "stuck_runs"),
    models.training_column_correlations: ("models", "correlations"),
    streaming.stream_customer_trusted: ("plans", "customer_trusted"),
    streaming.stream_accelerometer_trusted: ("plans", "accelerometer_trusted"),
    streaming.stream_customers_curated: ("streaming", "promoted_customers"),
    streaming.stream_step_trainer_trusted: ("plans", "step_trainer_trusted"),
    streaming.stream_machine_learning_curated: (
        "streaming",
        "matches_landed_within_a_day",
    ),
    streaming.stream_consent_changes: ("streaming", "motion_under_newest_consent"),
    streaming.stream_reading_dedupe: ("streaming", "first_deliveries"),
    streaming.stream_hourly_motion: ("streaming", "hourly_motion"),
    streaming.stream_trainer_sessions: ("streaming", "trainer_sessions"),
}


@pytest.fixture(
    scope="module",
    params=[
        pytest.param(("awkward_dir", nullcontext), id="awkward"),
        pytest.param(
            ("awkward_dir", as_if_huge), id="salted", marks=pytest.mark.thorough
        ),
        pytest.param(
            ("sample_dir", nullcontext), id="sample", marks=pytest.mark.thorough
        ),
        pytest.param(
            ("empty_dir", nullcontext), id="empty", marks=pytest.mark.thorough
        ),
    ],
)
def comparisons(request, spark):
    """Return a future for each selected query's SQL comparison. Run concurrently, as small jobs leave most cores idle."""
    dataset_fixture, settings_context = request.param
    data_dir = request.getfixturevalue(dataset_fixture)
    selected_queries = {
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    }

    def compare_with_sql(query):
        assert_matches_sql(
            query(spark, data_dir),
            load_sql_definition(*SQL_DEFINITIONS[query]),
            data_dir,
        )

    with settings_context(spark), ThreadPoolExecutor(max_workers=5) as pool:
        return {
            query: pool.submit(compare_with_sql, query)
            for query in SQL_DEFINITIONS
            if query in selected_queries
        }


@pytest.mark.parametrize("query", SQL_DEFINITIONS, ids=lambda query: query.__name__)
def test_query_matches_sql_definition(comparisons, query):
    comparisons[query].result()
