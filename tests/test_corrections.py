"""Corrections of silence alerts, against a plain walk through the records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import spark_rows, write_events
from vigil.functions.keys import DAY_MS, HOUR_MS, ms_to_ts
from vigil.plans import corrections
from vigil.plans.missing_test import missing_test_alerts
from vigil.sources import read_panel_events

START = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
START_MS = int(START.timestamp() * 1000)


def alerts_of(times, as_of_ms):
    """``{alert: last time}`` of one key."""
    times = sorted(set(times))
    found = {}
    for t, following in zip(times, [*times[1:], as_of_ms + 1]):
        found |= {alert: t for alert in range(t + DAY_MS, min(following, as_of_ms + 1), DAY_MS)}
    return found


def test_corrections_equal_a_walk_through_the_records(spark, small):
    events = read_panel_events(spark, small)
    # Every third record is taken to have come too late for the published alerts.
    timely = events.where("offset % 3 <> 0")
    as_of = START_MS + 40 * DAY_MS
    published = missing_test_alerts(timely, as_of).select("key", ms_to_ts("alert_ms").alias("ts"), ms_to_ts("last_ms").alias("last_seen"))
    got = corrections.silence_corrections(published.union(published), events, as_of)
    got = {(r.key, r.ts): (r.last_seen, r.correction, r.late) for r in got.select(
        "key", F.unix_millis("ts").alias("ts"), F.unix_millis("last_seen").alias("last_seen"), "correction",
        F.unix_micros("late_record_at").alias("late")).collect()}

    rows = events.where("key is not null and panelEvent.sdKey.timestampEvent >= 1767225600000").selectExpr(
        "format_string('%s_%s', panelEvent.sdKey.idCountry, panelEvent.sdKey.idInstallation) as key",
        "panelEvent.sdKey.timestampEvent as ms", "unix_micros(timestamp) as arrived", "offset").where(F.col("ms") <= as_of).collect()
    by_key = {}
    for row in rows:
        by_key.setdefault(row.key, []).append(row)
    expected = {}
    for key, records in by_key.items():
        before = alerts_of([r.ms for r in records if r.offset % 3], as_of)
        true = alerts_of([r.ms for r in records], as_of)
        for alert in before.keys() - true.keys():
            expected[key, alert] = (before[alert], "withdrawn", min(r.arrived for r in records if before[alert] < r.ms <= alert))
        for alert in true.keys() - before.keys():
            expected[key, alert] = (true[alert], "added", None)
    assert got == expected and {correction for _, correction, _ in got.values()} == {"withdrawn", "added"}


def test_corrections_are_published_once(spark, tmp_path):
    at = lambda hours: START + dt.timedelta(hours=hours)
    ms = lambda hours: START_MS + hours * HOUR_MS
    # An event of hour 30 arrives in hour 400, long after the silence before hour 60 was published.
    times = [(0, 0), (60, 60), (90, 90), (150, 150), (250, 250), (400, 30), (401, 401)]
    write_events(spark, tmp_path, [("ES", 0, i, at(arrival), ms(event)) for i, (arrival, event) in enumerate(times)])
    as_of = ms(402)
    whole, rest = ({"format": "parquet", "path": str(tmp_path / name)} for name in ("whole", "rest"))
    found = corrections.correct_silence_alerts(spark, str(tmp_path), as_of, sink=whole)
    hours = found.select((F.unix_seconds("ts") / 3600 - START_MS // HOUR_MS).cast("int"), "correction")
    assert dict(spark_rows(hours)) == {(48, "withdrawn"): 1, (54, "added"): 1}
    assert found.select(F.unix_seconds("late_record_at") * 1000 - START_MS).dropna().first()[0] == 400 * HOUR_MS

    # As if a run had stopped after it wrote a part.
    sent = spark.read.parquet(whole["path"])
    sent.orderBy("alert_id").limit(1).write.parquet(rest["path"])
    corrections.correct_silence_alerts(spark, str(tmp_path), as_of, sink=rest)
    assert spark_rows(spark.read.parquet(rest["path"])) == spark_rows(sent)
