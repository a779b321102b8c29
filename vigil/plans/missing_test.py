"""Missing-test jobs: is an installation silent?

* last seen / liveness / overdue: the latest event of each installation (by the
  payload's event time) and who has been quiet for a day at `as_of`;
* silence alerts on arrival time, repeating every 24 hours of continued silence;
* the missing-test timer on event time, carrying the silence alert record built
  from the installation's last event;
* silent one-minute windows, their empty placeholder events and the write-back of
  those placeholders next to the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.formats import utf8_bytes
from vigil.functions.keys import DAY_MS, MINUTE_MS, arrival_ms, epoch_ms, installation_key, ms_to_ts
from vigil.operators import lateness, silence
from vigil.operators.codec import encode_alerts
from vigil.operators.records import (
    distinct_records,
    drop_null_keys,
    flatten_payload,
    payload_columns,
    with_event_time,
)
from vigil.operators.sinks import publish
from vigil.plans.result_sql import (
    ACCEPTED_MINUTE_RECORDS,
    ARRIVAL_AS_OF_MS,
    AS_OF_MS,
    EVENT_RECORDS,
    ts,
)
from vigil.schemas import PANEL_EVENT_FIELDS
from vigil.session import cut_lineage
from vigil.sources import read_panel_events

AS_OF = "2026-02-16T00:00:00Z"
ARRIVAL_AS_OF = "2026-02-16T08:00:00Z"
TIMEOUT_MS = DAY_MS
WINDOW_MS = MINUTE_MS
GRACE_MS = 10_000


def installation_records(events: DataFrame, as_of=AS_OF) -> DataFrame:
    """Event-time records keyed by installation: ``key, ms, partition, offset, panelEvent``.

    Copies of a record are kept: every consumer takes a maximum (``max_by``), which
    copies cannot change, so no de-duplication shuffle of the payload is needed.
    """
    e = with_event_time(drop_null_keys(events), as_of)
    return e.select(installation_key().alias("key"), "ms", "partition", "offset", "panelEvent")


def last_seen_events(events: DataFrame, as_of=AS_OF) -> DataFrame:
    """``key, ms, partition, offset, panelEvent`` of each installation's latest event."""
    return silence.last_seen(installation_records(events, as_of))


def last_seen(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Latest event per installation: ``key, ts, partition, offset`` and the 27 payload columns."""
    ls = last_seen_events(read_panel_events(spark, folder), as_of)
    return ls.select("key", ms_to_ts("ms").alias("ts"), "partition", "offset", *payload_columns())


def _last_times(spark: SparkSession, folder: str, as_of) -> DataFrame:
    e = with_event_time(drop_null_keys(read_panel_events(spark, folder)), as_of)
    return e.groupBy(installation_key().alias("key")).agg(F.max("ms").alias("ms"))


def liveness_summary(spark: SparkSession, folder: str, as_of=AS_OF,
                     timeout_ms: int = TIMEOUT_MS) -> DataFrame:
    """One row: ``as_of, tracked, overdue`` (overdue: last seen at least a timeout ago)."""
    hi = epoch_ms(as_of)
    lt = _last_times(spark, folder, as_of)
    return lt.agg(F.count(F.lit(1)).alias("tracked"),
                  F.count_if(F.col("ms") <= hi - timeout_ms).alias("overdue")).select(
        ms_to_ts(F.lit(hi)).alias("as_of"), "tracked", "overdue")


def overdue_installations(spark: SparkSession, folder: str, as_of=AS_OF,
                          timeout_ms: int = TIMEOUT_MS) -> DataFrame:
    """Installations quiet for at least the timeout: ``key, last_seen, silent_ms``."""
    hi = epoch_ms(as_of)
    lt = _last_times(spark, folder, as_of).filter(F.col("ms") <= hi - timeout_ms)
    return lt.select("key", ms_to_ts("ms").alias("last_seen"),
                     (F.lit(hi) - F.col("ms")).alias("silent_ms"))


def silence_alerts(spark: SparkSession, folder: str, as_of=ARRIVAL_AS_OF,
                   timeout_ms: int = TIMEOUT_MS) -> DataFrame:
    """Arrival-time silence alerts on the record key: ``key, ts, last_seen``."""
    e = drop_null_keys(read_panel_events(spark, folder))
    hi = epoch_ms(as_of)
    times = e.select("key", arrival_ms("timestamp").alias("ms")).filter(F.col("ms") <= hi)
    a = silence.silence_alerts(times, timeout_ms, as_of)
    return a.select("key", ms_to_ts("alert_ms").alias("ts"), ms_to_ts("last_ms").alias("last_seen"))


def missing_test_alerts(events: DataFrame, as_of=AS_OF, timeout_ms: int = TIMEOUT_MS) -> DataFrame:
    """``key, alert_ms, last_ms, alert``: the timer's alerts with the alert record
    built from the last record before each silence."""
    r = installation_records(events, as_of)
    last = F.max_by(silence.missing_test_payload(), F.struct("ms", "partition", "offset"))
    return silence.silence_alerts(r, timeout_ms, as_of, last.alias("alert")).select("key", "alert_ms", "last_ms", "alert")


def missing_test_timer(spark: SparkSession, folder: str, as_of=AS_OF,
                       timeout_ms: int = TIMEOUT_MS, sink: dict | None = None) -> DataFrame:
    """``key, ts, last_seen, alert`` per alert of the 24-hour missing-test timer.

    Each alert is also written to ``sink`` (by default a new folder) as a framed schema-2
    Avro record keyed by the installation key.
    """
    a = missing_test_alerts(read_panel_events(spark, folder), as_of, timeout_ms)
    out = a.select("key", ms_to_ts("alert_ms").alias("ts"), ms_to_ts("last_ms").alias("last_seen"),
                   "alert")
    return publish(out, lambda alerts: encode_alerts(
        alerts.select(utf8_bytes("key").alias("key"), "alert", "alert_id")).drop("alert"), sink, "missing-test-alerts")


def missing_test_payload(spark: SparkSession, folder: str) -> DataFrame:
    """The silence alert record built from each record's payload: ``partition, offset, alert``."""
    e = read_panel_events(spark, folder)
    e = e.filter(F.col("panelEvent").isNotNull() & F.col("panelEvent.sdKey").isNotNull())
    return distinct_records(e.select("partition", "offset", silence.missing_test_payload().alias("alert")))


def silent_window_starts(events: DataFrame, size_ms: int = WINDOW_MS, grace_ms: int = GRACE_MS,
                         as_of=AS_OF) -> DataFrame:
    """``key, window_start_ms`` of closed windows with no accepted record."""
    from vigil.plans.lateness import event_time_records

    r = lateness.mark_late(event_time_records(events, as_of), size_ms, grace_ms).filter("accepted")
    occupied = r.select("key", (F.col("ms") - F.pmod("ms", F.lit(size_ms))).alias("window_start_ms")).distinct()
    return silence.silent_windows(cut_lineage(occupied, "occupied-windows"), size_ms, grace_ms, as_of)


def missing_test_windows(spark: SparkSession, folder: str, size_ms: int = WINDOW_MS,
                         grace_ms: int = GRACE_MS, as_of=AS_OF) -> DataFrame:
    """Closed one-minute windows in which an already-reporting installation sent
    nothing: ``key, window_start, window_end, n`` (``n = 0``).

    One placeholder event per window is written first; the windows are read from those.
    """
    s = cut_lineage(placeholder_events(spark, folder, size_ms, grace_ms, as_of), "placeholder-events")
    end = F.timestamp_millis(F.unix_millis("timestamp") + size_ms)
    return s.select("key", F.col("timestamp").alias("window_start"), end.alias("window_end"),
                    F.lit(0).cast("bigint").alias("n"))


def placeholder_events(spark: SparkSession, folder: str, size_ms: int = WINDOW_MS,
                       grace_ms: int = GRACE_MS, as_of=AS_OF) -> DataFrame:
    """One empty event per silent window: ``key, timestamp`` (= window start)."""
    s = silent_window_starts(read_panel_events(spark, folder), size_ms, grace_ms, as_of)
    return s.select("key", ms_to_ts("window_start_ms").alias("timestamp"))


def events_with_placeholders(spark: SparkSession, folder: str, size_ms: int = WINDOW_MS,
                             grace_ms: int = GRACE_MS, as_of=AS_OF) -> DataFrame:
    """Write-back: every event record (null keys included) plus one empty placeholder
    event per silent window, flagged by ``placeholder``.

    Both are appended to a new table, which the silent windows are not computed from, so
    placeholders never count as events.
    """
    events = read_panel_events(spark, folder)
    recs = distinct_records(events)
    real = flatten_payload(recs, ["key", "timestamp"], [F.lit(False).alias("placeholder")])
    s = silent_window_starts(events, size_ms, grace_ms, as_of)
    fake = s.select("key", ms_to_ts("window_start_ms").alias("timestamp"),
                    *silence.placeholder_payload_columns(), F.lit(False).alias("has_payload"),
                    F.lit(True).alias("placeholder"))
    return cut_lineage(real.unionByName(fake), "events-with-placeholders")


# --- Result statements (DuckDB) -------------------------------------------------------

_PAYLOAD = ", ".join(f'panelEvent."{name}" AS "{name}"' for name in PANEL_EVENT_FIELDS)
_NULL_PAYLOAD = ", ".join(f'NULL AS "{name}"' for name in PANEL_EVENT_FIELDS)
_INSTALLATION_KEY = ("coalesce(panelEvent.sdKey.idCountry, 'null') || '_' || "
                     "coalesce(panelEvent.sdKey.idInstallation::VARCHAR, 'null')")
_KEYED = f"""WITH {EVENT_RECORDS},
keyed AS (SELECT {_INSTALLATION_KEY} AS ikey, * FROM erec)"""

LATEST_EVENT_PER_INSTALLATION_SQL = f"""{_KEYED},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ikey ORDER BY ms DESC, "partition" DESC, "offset" DESC) AS rn
  FROM keyed
)
SELECT ikey AS key, {ts('ms')} AS ts, "partition", "offset", {_PAYLOAD} FROM ranked WHERE rn = 1"""

LIVENESS_SUMMARY_SQL = f"""{_KEYED}
SELECT {ts(str(AS_OF_MS))} AS as_of, count(*) AS tracked,
       count(*) FILTER (WHERE last_ms <= {AS_OF_MS} - 86400000) AS overdue
FROM (SELECT ikey, max(ms) AS last_ms FROM keyed GROUP BY ikey)"""

OVERDUE_INSTALLATIONS_SQL = f"""{_KEYED}
SELECT ikey AS key, {ts('last_ms')} AS last_seen, {AS_OF_MS} - last_ms AS silent_ms
FROM (SELECT ikey, max(ms) AS last_ms FROM keyed GROUP BY ikey)
WHERE last_ms <= {AS_OF_MS} - 86400000"""

ARRIVAL_SILENCE_ALERTS_SQL = f"""WITH
times AS (
  SELECT DISTINCT key, epoch_us("timestamp") // 1000 AS ms FROM panel_events
  WHERE key IS NOT NULL AND epoch_us("timestamp") // 1000 <= {ARRIVAL_AS_OF_MS}
),
gaps AS (SELECT key, ms, lead(ms) OVER (PARTITION BY key ORDER BY ms) AS next_ms FROM times),
alerts AS (
  SELECT key, ms, unnest(generate_series(ms + 86400000,
                                         least(coalesce(next_ms - 1, {ARRIVAL_AS_OF_MS}), {ARRIVAL_AS_OF_MS}),
                                         86400000)) AS alert_ms
  FROM gaps
)
SELECT key, {ts('alert_ms')} AS ts, {ts('ms')} AS last_seen FROM alerts"""

_ALERT_RECORD = """{'flowName': 'WRMMCL', 'parameters': {'channel': panelEvent.channelComm,
  'country': panelEvent.sdKey.idCountry, 'eventType': panelEvent.devType,
  'installationId': coalesce(panelEvent.sdKey.idInstallation::VARCHAR, 'null'),
  'medium': panelEvent.channelComm, 'timeInSeconds': '90000', 'version': '1.01.01'}}"""

MISSING_TEST_TIMER_SQL = f"""{_KEYED},
ordered AS (
  SELECT *, lead(ms) OVER (PARTITION BY ikey ORDER BY ms, "partition", "offset") AS next_ms FROM keyed
),
alerts AS (
  SELECT ikey, ms, panelEvent,
         unnest(generate_series(ms + 86400000, least(coalesce(next_ms - 1, {AS_OF_MS}), {AS_OF_MS}),
                                86400000)) AS alert_ms
  FROM ordered
)
SELECT ikey AS key, {ts('alert_ms')} AS ts, {ts('ms')} AS last_seen, {_ALERT_RECORD} AS alert
FROM alerts"""

MISSING_TEST_PAYLOAD_SQL = f"""SELECT DISTINCT ON ("partition", "offset") "partition", "offset", {_ALERT_RECORD} AS alert
FROM panel_events WHERE panelEvent IS NOT NULL AND panelEvent.sdKey IS NOT NULL"""

_SILENT = f"""WITH {ACCEPTED_MINUTE_RECORDS},
occupied AS (SELECT DISTINCT key, ws FROM judged WHERE accepted),
gaps AS (SELECT key, ws, lead(ws) OVER (PARTITION BY key ORDER BY ws) AS next_ws FROM occupied),
silent AS (
  SELECT key, unnest(generate_series(ws + 60000,
           least(coalesce(next_ws - 60000, {AS_OF_MS} - 70000 - ({AS_OF_MS} - 70000) % 60000),
                 {AS_OF_MS} - 70000 - ({AS_OF_MS} - 70000) % 60000), 60000)) AS ws
  FROM gaps
)"""

SILENT_MINUTES_SQL = f"""{_SILENT}
SELECT key, {ts('ws')} AS window_start, {ts('ws + 60000')} AS window_end, 0::BIGINT AS n FROM silent"""

PLACEHOLDER_EVENTS_SQL = f"""{_SILENT}
SELECT key, {ts('ws')} AS "timestamp" FROM silent"""

EVENTS_WITH_PLACEHOLDERS_SQL = f"""{_SILENT}
SELECT key, make_timestamp(epoch_us("timestamp")) AS "timestamp", {_PAYLOAD},
       panelEvent IS NOT NULL AS has_payload, false AS placeholder
FROM (SELECT DISTINCT ON ("partition", "offset") * FROM panel_events)
UNION ALL
SELECT key, {ts('ws')}, {_NULL_PAYLOAD}, false, true FROM silent"""
