"""What the reports promise beyond their result statements, on odd and repeated rows."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir, spark_rows, write_events
from vigil.plans import history, missing_test, reports, signal_excess
from vigil.sources import read_panel_events

JOBS = [(reports.silent_installations_hourly, reports.SILENT_INSTALLATIONS_HOURLY_SQL), (reports.burst_alert_causes, reports.BURST_ALERT_CAUSES_SQL),
        (reports.compare_excess_rules, reports.COMPARE_EXCESS_RULES_SQL), (history.deduplicated_events, history.CLEAN_EVENTS_SQL),
        (reports.alert_incidents, reports.ALERT_INCIDENTS_SQL), (reports.unusual_signal_hours, reports.UNUSUAL_SIGNAL_HOURS_SQL)]


@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_reports_equal_their_statement_on_odd_rows(spark, job, sql):
    assert assert_same_rows(job(spark, data_dir("odd")), data_dir("odd"), sql) > 0


def test_last_hour_equals_the_liveness_summary(spark, medium):
    summary = missing_test.liveness_summary(spark, medium).first()
    last = reports.silent_installations_hourly(spark, medium).where(F.col("hour") == F.lit(summary.as_of))
    assert tuple(last.agg(F.sum("tracked"), F.sum("overdue")).first()) == (summary.tracked, summary.overdue)


def test_delay_percentiles_stand_near_their_rank(spark, medium):
    found = {r.channel: r for r in reports.delivery_delay_by_channel(spark, medium).collect()}
    rows = read_panel_events(spark, medium).dropDuplicates(["partition", "offset"]).where(
        "panelEvent.sdKey.timestampEvent between 1767225600000 and 1771200000000").selectExpr(
        "panelEvent.channelComm as channel", "unix_millis(timestamp) - panelEvent.sdKey.timestampEvent as delay").collect()
    delays = {}
    for row in rows:
        delays.setdefault(row.channel, []).append(row.delay)
    assert found.keys() == delays.keys() and len(delays) > 2
    for channel, values in delays.items():
        values.sort()
        n, r = len(values), found[channel]
        assert (r.records, r.max_ms) == (n, values[-1])
        for p, value in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            error = max(1, 0.001 * n)
            assert bisect_left(values, value) + 1 <= p * n + error and bisect_right(values, value) >= p * n - error


def test_history_is_replaced_and_counts_every_record(spark, small):
    first = history.deduplicated_events(spark, small, "clean_events_test")
    rows = spark_rows(first)
    again = history.deduplicated_events(spark, small, "clean_events_test")
    assert spark_rows(again) == rows
    records = read_panel_events(spark, small).select("partition", "offset").distinct().count()
    assert again.agg(F.sum("copies")).first()[0] == records > len(list(rows.elements()))
    history.replace_table(again.limit(0), "clean_events_test", by="day")
    assert spark.table("clean_events_test").count() == 0


def test_unusual_hours_compare_with_the_past_week(spark, tmp_path):
    start = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    hours = {("steady", h): 20 for h in range(200)} | {(key, h): 20 + h % 2 for key in ("above", "equal") for h in range(168)}
    hours |= {("above", 168): 23, ("equal", 168): 22, ("seldom", 0): 1, ("seldom", 500): 20, ("A", 3): 20, ("a ", 3): 19}
    rows = [(key, start + dt.timedelta(hours=hour, seconds=i // 2)) for (key, hour), n in hours.items() for i in range(n)]
    rows = [(key, 0, offset, at) for offset, (key, at) in enumerate(rows)]
    write_events(spark, tmp_path, rows + rows[:50])
    found = {(r.key, round((r.hour - start.replace(tzinfo=None)).total_seconds() / 3600)): r
             for r in reports.unusual_signal_hours(spark, str(tmp_path)).withColumn("hour", F.col("hour").cast("timestamp_ntz")).collect()}
    assert {hour: r.n for hour, r in found.items()} == {hour: n for hour, n in hours.items() if n >= 20}
    assert {hour for hour, r in found.items() if r.unusual} == {
        ("steady", 0), ("above", 0), ("above", 1), ("above", 168), ("equal", 0), ("equal", 1), ("seldom", 500), ("A", 3)}
    assert (found["steady", 0].usual, found["seldom", 500].usual, found["equal", 168].usual) == (None, 0, 20.5)


def test_an_incident_ends_after_more_than_a_day_without_alerts(spark, medium):
    incidents = reports.alert_incidents(spark, medium).cache()
    alerts = signal_excess.burst_alerts(spark, medium).where("ts <= '2026-02-16 08:00:00'").count(), missing_test.silence_alerts(spark, medium).count()
    assert tuple(incidents.agg(F.sum("burst_alerts"), F.sum("silence_alerts")).first()) == alerts
    before = F.lag("ended").over(Window.partitionBy("key").orderBy("started"))
    assert incidents.withColumn("before", before).where("started <= before + interval 24 hours").isEmpty()
