"""Each job equals its reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import importlib

import pytest

from tests.compare import assert_same_rows

# (plan module, job) pairs whose result a reference statement states.
JOBS = [
    ("telemetry", n) for n in [
        "decode_feed", "navigation_rollup_arrival", "navigation_rollup_event_time",
        "navigation_rollup_validated", "race_rollup", "race_rollup_event_time",
        "feed_passthrough", "decoded_feed_landing", "clean_telemetry"]
] + [
    ("race", n) for n in [
        "race_summary", "foiling_time_by_leg", "leg_transitions", "maneuver_counts",
        "wind_by_minute", "head_to_head", "leg_split_gaps", "maneuver_loss", "match_standings",
        "close_encounters", "match_lead"]
] + [
    ("feed_quality", n) for n in [
        "sensor_validity_counts", "silent_boats", "boat_sessions", "active_boats_approx",
        "arrival_delay_profile", "late_row_audit", "feed_redelivery_audit"]
] + [
    ("tracks", n) for n in [
        "profile_row_counts", "leg_distribution", "profile_column_types",
        "profile_numeric_stats", "profile_quartiles", "profile_string_stats",
        "top_string_values", "profile_boolean_counts", "track_dataset_profile",
        "track_clock_check", "track_navigation_backfill", "track_race_backfill", "track_resample",
        "track_derived_fields"]
] + [
    ("metrics", n) for n in [
        "metric_align", "metric_series_aggregate", "counter_rate", "counter_resets",
        "health_signals", "health_alerts", "consumer_lag_by_topic", "topic_message_rates",
        "load_response"]
] + [
    ("topics", n) for n in ["rollup_topic_points", "points_archive"]
] + [
    ("dashboards", n) for n in [
        "rollup_points_store", "points_downsample_last", "race_points_pivot",
        "latest_point_values", "boat_selector_values", "rollup_labels", "navigation_snapshot",
        "match_snapshot", "match_track", "speed_history"]
]


def _run(spark, tables_dir, module, name):
    plan = importlib.import_module(f"foilwatch.plans.{module}")
    sql = importlib.import_module(f"foilwatch.plans.{module}_sql")
    return assert_same_rows(getattr(plan, name)(spark, tables_dir),
                            getattr(sql, f"{name.upper()}_SQL"), tables_dir)


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_matches_reference_on_odd_tables(spark, odd, module, name):
    _run(spark, odd, module, name)


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_matches_reference_on_small_tables(spark, sf001, module, name):
    _run(spark, sf001, module, name)


def test_rejected_records_match_reference(spark, odd):
    from foilwatch.plans import telemetry, telemetry_sql
    assert_same_rows(telemetry.rejected_feed(spark, odd), telemetry_sql.FEED_REJECTS_SQL, odd)


def test_series_aggregate_by_job_matches_reference(spark, odd):
    from foilwatch.plans import metrics, metrics_sql
    assert_same_rows(metrics.metric_series_aggregate_by_job(spark, odd),
                     metrics_sql.METRIC_SERIES_AGGREGATE_BY_JOB_SQL, odd)
