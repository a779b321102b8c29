"""Every job with a plain-SQL statement of its result is compared with DuckDB.

The SQL runs over the raw tables and states the rule directly (recursive walks for
the sequential rules, window functions for the rest); the jobs compute the same
result with bucketed, de-duplicated and pre-filtered Spark plans.
"""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows
from vigil.plans import counts, history, ingest, lateness, missing_test, reports, signal_excess, tables

CASES = [
    ("tumbling_count", counts.tumbling_count, counts.HOURLY_COUNTS_SQL),
    ("hopping_count", counts.hopping_count, counts.HOPPING_COUNTS_SQL),
    ("counts_at_least", counts.counts_at_least, counts.HOURLY_COUNTS_AT_LEAST_20_SQL),
    ("counts_below", counts.counts_below, counts.EMPTY_HOURS_SQL),
    ("counts_multiple_of", counts.counts_multiple_of, counts.HOPPING_COUNTS_MULTIPLE_OF_5_SQL),
    ("running_window_count", counts.running_window_count, counts.HOPPING_CHANGE_LOG_SQL),
    ("unwindow_counts", counts.unwindow_counts, counts.HOPPING_STEP_UPDATES_SQL),
    ("max_per_key", counts.max_per_key, counts.HOURLY_PEAK_SQL),
    ("format_window_label", counts.format_window_label, counts.HOURLY_WINDOW_LABELS_SQL),
    ("format_count_values", counts.format_count_values, counts.HOURLY_COUNT_TEXT_SQL),
    ("trailing_count", counts.trailing_count, counts.TRAILING_DISTINCT_TIMES_SQL),
    ("trailing_count_capped", counts.trailing_count_capped, counts.TRAILING_DISTINCT_TIMES_CAPPED_SQL),
    ("installation_skew", counts.installation_skew, counts.INSTALLATION_SKEW_SQL),
    ("drop_late", lateness.drop_late, lateness.ACCEPTED_RECORDS_SQL),
    ("final_window_counts", lateness.final_window_counts, lateness.CLOSED_MINUTE_COUNTS_SQL),
    ("late_rows_by_partition", lateness.late_rows_by_partition, lateness.LATE_ROWS_PER_PARTITION_SQL),
    ("signal_excess_hopping", signal_excess.signal_excess_hopping, signal_excess.HOPPING_PEAK_SQL),
    ("hopping_peak_rises", signal_excess.hopping_peak_rises, signal_excess.HOPPING_PEAK_RISES_SQL),
    ("window_threshold_alerts", signal_excess.window_threshold_alerts,
     signal_excess.HOURLY_TWENTIETH_RECORD_SQL),
    ("burst_alerts", signal_excess.burst_alerts, signal_excess.BURST_ALERTS_SQL),
    ("signal_excess_sliding", signal_excess.signal_excess_sliding, signal_excess.SLIDING_EXCESS_SQL),
    ("burst_alert_counts_by_threshold", signal_excess.burst_alert_counts_by_threshold,
     signal_excess.BURST_ALERT_COUNTS_BY_THRESHOLD_SQL),
    ("escalate_repeats", signal_excess.escalate_repeats, signal_excess.DELIVERED_ESCALATION_SQL),
    ("tag_first_repeat", signal_excess.tag_first_repeat, signal_excess.DELIVERED_FIRST_OR_REPEAT_SQL),
    ("signal_excess_tumbling", signal_excess.signal_excess_tumbling, signal_excess.TUMBLING_EXCESS_SQL),
    ("last_seen", missing_test.last_seen, missing_test.LATEST_EVENT_PER_INSTALLATION_SQL),
    ("liveness_summary", missing_test.liveness_summary, missing_test.LIVENESS_SUMMARY_SQL),
    ("overdue_installations", missing_test.overdue_installations, missing_test.OVERDUE_INSTALLATIONS_SQL),
    ("silence_alerts", missing_test.silence_alerts, missing_test.ARRIVAL_SILENCE_ALERTS_SQL),
    ("missing_test_timer", missing_test.missing_test_timer, missing_test.MISSING_TEST_TIMER_SQL),
    ("missing_test_payload", missing_test.missing_test_payload, missing_test.MISSING_TEST_PAYLOAD_SQL),
    ("missing_test_windows", missing_test.missing_test_windows, missing_test.SILENT_MINUTES_SQL),
    ("placeholder_events", missing_test.placeholder_events, missing_test.PLACEHOLDER_EVENTS_SQL),
    ("events_with_placeholders", missing_test.events_with_placeholders,
     missing_test.EVENTS_WITH_PLACEHOLDERS_SQL),
    ("key_by_installation", tables.key_by_installation, tables.INSTALLATION_KEYS_SQL),
    ("drop_null_keys", tables.drop_null_keys, tables.KEYED_EVENT_ROWS_SQL),
    ("stage_metrics", tables.stage_metrics, tables.EVENT_STAGE_METRICS_SQL),
    ("read_panel_records", tables.read_panel_record_table, tables.RAW_RECORDS_SQL),
    ("copy_demo_orders", tables.copy_demo_orders, tables.DEMO_ORDERS_SQL),
    ("fan_out_demo_orders", tables.fan_out_demo_orders, tables.DEMO_ORDERS_SQL),
    ("write_text_alerts", ingest.write_text_alerts, ingest.TEXT_ALERT_RECORDS_SQL),
    ("silent_installations_hourly", reports.silent_installations_hourly, reports.SILENT_INSTALLATIONS_HOURLY_SQL),
    ("burst_alert_causes", reports.burst_alert_causes, reports.BURST_ALERT_CAUSES_SQL),
    ("compare_excess_rules", reports.compare_excess_rules, reports.COMPARE_EXCESS_RULES_SQL),
    ("escalated_installations_daily", reports.escalated_installations_daily, reports.ESCALATED_INSTALLATIONS_DAILY_SQL),
    ("deduplicated_events", history.deduplicated_events, history.CLEAN_EVENTS_SQL),
    ("alert_incidents", reports.alert_incidents, reports.ALERT_INCIDENTS_SQL),
    ("unusual_signal_hours", reports.unusual_signal_hours, reports.UNUSUAL_SIGNAL_HOURS_SQL),
    ("write_count_alerts", ingest.write_count_alerts, ingest.COUNT_ALERT_RECORDS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_result_sql_small(spark, small, name, job, sql):
    assert_same_rows(job(spark, small), small, sql)
