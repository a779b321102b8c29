"""Reports for operations: outages, incidents, unusual hours, causes of alerts, delivery delays, and how the rules compare."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.keys import DAY_MS, EVENT_TIME_FLOOR, HOUR_MS, MINUTE_MS, arrival_ms, epoch_ms, floor_to, ms_to_ts
from vigil.operators import excess, silence
from vigil.operators.blocked import BUCKET, gap_segments, with_halo
from vigil.operators.records import distinct_records, with_event_time
from vigil.operators.windows import WIN, window_counts
from vigil.plans.missing_test import ARRIVAL_AS_OF, ARRIVAL_SILENCE_ALERTS_SQL, AS_OF, TIMEOUT_MS, installation_records
from vigil.plans.result_sql import ARRIVAL_AS_OF_MS, ARRIVAL_RECORDS, AS_OF_MS, EVENT_RECORDS, ts
from vigil.plans.signal_excess import SLIDING_EXCESS_SQL, arrival_records, burst_rule_sql, sliding_alerts
from vigil.session import cut_lineage
from vigil.sources import read_panel_events

# Percentiles of delays are off by at most this share of the ranks.
RANK_ERROR = 0.0001


def hour_from(ms) -> F.Column:
    """Start of the first clock hour that is not before ``ms``."""
    return floor_to(ms + F.lit(HOUR_MS - 1), HOUR_MS)


def silent_installations_hourly(spark: SparkSession, folder: str, as_of=AS_OF, timeout_ms: int = TIMEOUT_MS) -> DataFrame:
    """Tracked installations, and those silent for at least a day, per hour and channel:
    ``hour, channel, tracked, overdue``.

    A sweep over time: an installation's last record before an hour adds one to its channel's
    counts where it begins to count and takes one away where the next begins, so work grows
    with the records and not with installations times hours.
    """
    records = installation_records(read_panel_events(spark, folder), as_of).select(
        "key", "ms", "partition", "offset", F.col("panelEvent.channelComm").alias("channel"))
    last = F.max_by(F.struct("ms", "channel"), F.struct("ms", "partition", "offset"))
    hours = records.groupBy("key", hour_from(F.col("ms")).alias("begin")).agg(last.alias("last")).select("key", "begin", "last.*")
    end = F.lead("begin").over(Window.partitionBy("key").orderBy("begin"))
    silent_from = hour_from(F.col("ms") + timeout_ms)
    change = lambda at, tracked, overdue: F.struct(
        at.alias("at"), F.lit(tracked).cast("long").alias("tracked"), F.lit(overdue).cast("long").alias("overdue"))
    is_silent = F.col("end").isNull() | (silent_from < F.col("end"))
    changes = hours.withColumn("end", end).select("channel", F.explode(F.array(
        change(F.col("begin"), 1, 0), change(F.col("end"), -1, 0),
        change(F.when(is_silent, silent_from), 0, 1), change(F.when(is_silent, F.col("end")), 0, -1))).alias("change"))
    limit = F.lit(epoch_ms(as_of))
    changes = changes.where(F.col("change.at") <= limit).groupBy("channel", "change.at").agg(
        F.sum("change.tracked").alias("tracked"), F.sum("change.overdue").alias("overdue"))
    # One row for each channel and hour in which something changes.
    over_time = Window.partitionBy("channel").orderBy("at")
    so_far = over_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = changes.select("channel", "at", F.sum("tracked").over(so_far).alias("tracked"), F.sum("overdue").over(so_far).alias("overdue"),
                           F.coalesce(F.lead("at").over(over_time) - HOUR_MS, floor_to(limit, HOUR_MS)).alias("until"))
    return spans.where("tracked > 0").select(
        F.explode(F.sequence("at", "until", F.lit(HOUR_MS))).alias("hour"), "channel", "tracked", "overdue").withColumn("hour", ms_to_ts("hour"))


def burst_alert_causes(spark: SparkSession, folder: str, window_ms: int = HOUR_MS, threshold: int = 20) -> DataFrame:
    """How many of the signals behind each burst alert had each event code: ``key, ts, event_code, signals``.

    A record belongs to its key's next alert, if that is at most ``window_ms`` away.  It is
    looked up within slices of a key's time that also hold the first alerts of the next
    slice, so a busy key is spread over many tasks, and no record meets more than one alert.
    """
    events = read_panel_events(spark, folder)
    alerts = excess.burst_alerts(arrival_records(events), window_ms, threshold)
    bucket = 4 * window_ms
    order = ("ms", "partition", "offset")
    alerts = with_halo(alerts.select("key", *order), "ms", bucket, after_ms=window_ms).select(
        "key", *order, BUCKET, F.lit(None).cast("string").alias("event_code"), F.col("ms").alias("alert"))
    records = events.where("key is not null").select(
        "key", arrival_ms("timestamp").alias("ms"), "partition", "offset", F.col("panelEvent.eventCode").alias("event_code"))
    records = distinct_records(records.withColumn(BUCKET, F.floor(F.col("ms") / bucket)), cluster=("key", BUCKET))
    both = records.withColumn("alert", F.lit(None).cast("long")).unionByName(alerts)
    # Backwards in time, an alert comes before the record that raised it.
    backwards = Window.partitionBy("key", BUCKET).orderBy(*(F.desc(c) for c in order), F.desc_nulls_last("alert"))
    following = F.last("alert", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    signals = both.withColumn("following", following).where(F.col("alert").isNull() & (F.col("ms") >= F.col("following") - window_ms))
    counts = signals.groupBy("key", "following", "event_code").agg(F.count(F.lit(1)).alias("signals"))
    return counts.select("key", ms_to_ts("following").alias("ts"), "event_code", "signals")


def delivery_delay_by_channel(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """How long after their time events arrive, per channel: ``channel, records, p50_ms, p95_ms, p99_ms, max_ms``.

    Percentiles come from summaries that tasks build and merge, with a bounded error in rank,
    so no task holds a channel's delays.
    """
    timed = with_event_time(read_panel_events(spark, folder), as_of, EVENT_TIME_FLOOR)
    delays = distinct_records(timed.select(
        "partition", "offset", F.col("panelEvent.channelComm").alias("channel"), (arrival_ms("timestamp") - F.col("ms")).alias("delay")))
    percentiles = F.percentile_approx("delay", [0.5, 0.95, 0.99], int(1 / RANK_ERROR))
    found = delays.groupBy("channel").agg(F.count(F.lit(1)).alias("records"), percentiles.alias("p"), F.max("delay").alias("max_ms"))
    return found.select("channel", "records", *(F.col("p")[i].alias(f"p{n}_ms") for i, n in enumerate((50, 95, 99))), "max_ms")


def compare_excess_rules(spark: SparkSession, folder: str, threshold: int = 20, step: int = 5) -> DataFrame:
    """What each signal-excess rule reports per day and key: ``day, key, sliding_alerts, hourly_alerts, hopping_peak``.

    The events are read once; all three rules run on the records kept from that.
    """
    records = cut_lineage(distinct_records(arrival_records(read_panel_events(spark, folder))), "compared-records")
    hops = window_counts(records, 5 * MINUTE_MS, MINUTE_MS).where(F.col("n") >= step)
    nothing = F.lit(0).cast("long")
    reports = [
        excess.burst_alerts(records, HOUR_MS, threshold).select("key", "ms", F.lit(1).alias("sliding"), nothing.alias("hourly"), nothing.alias("peak")),
        excess.window_threshold_alerts(records, HOUR_MS, threshold).select("key", "ms", nothing, F.lit(1), nothing),
        hops.select("key", F.col(WIN), nothing, nothing, F.floor(F.col("n") / step) * step),
    ]
    reports = reduce(DataFrame.union, reports)
    return reports.groupBy(F.to_date(ms_to_ts(floor_to("ms", DAY_MS))).alias("day"), "key").agg(
        F.sum("sliding").alias("sliding_alerts"), F.sum("hourly").alias("hourly_alerts"), F.max("peak").alias("hopping_peak"))


def escalated_installations_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Installations with an escalated burst alert, per day: ``day, key, escalated_alerts``."""
    alerts = sliding_alerts(read_panel_events(spark, folder)).where("escalated")
    return alerts.groupBy(F.to_date(ms_to_ts("ms")).alias("day"), "key").agg(F.count(F.lit(1)).alias("escalated_alerts"))


def alert_incidents(spark: SparkSession, folder: str, as_of=ARRIVAL_AS_OF, pause_ms: int = DAY_MS) -> DataFrame:
    """Burst and silence alerts of a key that follow each other within a day, as one case:
    ``key, started, ended, burst_alerts, silence_alerts, open``.

    An incident is open while its next alert may still come, one pause after its last.  Pauses
    are looked for in slices of a key's time, so a busy key's alerts are spread over many tasks.
    """
    records = arrival_records(read_panel_events(spark, folder))
    limit = F.lit(epoch_ms(as_of))
    bursts = excess.burst_alerts(records).select("key", "ms", F.lit(False).alias("silent")).where(F.col("ms") <= limit)
    silences = silence.silence_alerts(records.where(F.col("ms") <= limit), TIMEOUT_MS, as_of)
    alerts = cut_lineage(bursts.union(silences.select("key", "alert_ms", F.lit(True))), "incident-alerts")
    cases = gap_segments(alerts, ["key"], "ms", pause_ms, "started", 7 * pause_ms, order=["silent"]).groupBy("key", "started").agg(
        F.max("ms").alias("ended"), F.count_if(~F.col("silent")).alias("burst_alerts"), F.count_if("silent").alias("silence_alerts"))
    return cases.select("key", ms_to_ts("started").alias("started"), ms_to_ts("ended").alias("ended"),
                        "burst_alerts", "silence_alerts", (F.col("ended") + pause_ms > limit).alias("open"))


def unusual_signal_hours(spark: SparkSession, folder: str, threshold: int = 20, history_hours: int = 168,
                         deviations: int = 3) -> DataFrame:
    """Hours with many signals, against the installation's own past week: ``key, hour, n, usual, unusual``.

    An hour is unusual above its history's mean plus three standard deviations.  Hours without
    records have no rows; the mean counts them by the length of the history.  Sums and the
    comparison, multiplied out to have no root or fraction, are exact.
    """
    hours = window_counts(arrival_records(read_panel_events(spark, folder)), HOUR_MS)
    n = F.col("n").cast("decimal(12,0)")
    by_time = Window.partitionBy("key").orderBy(WIN)
    past = by_time.rangeBetween(-history_hours * HOUR_MS, -HOUR_MS)
    known = (F.col(WIN) - F.min(WIN).over(by_time)) / HOUR_MS
    hours = hours.select("key", WIN, "n", F.least(known, F.lit(history_hours)).cast("decimal(6,0)").alias("length"),
                         F.coalesce(F.sum(n).over(past), F.lit(0)).cast("decimal(15,0)").alias("total"),
                         F.coalesce(F.sum(n * n).over(past), F.lit(0)).cast("decimal(28,0)").alias("squares"))
    above = n * F.col("length") - F.col("total")
    spread = F.col("squares") * F.col("length") - F.col("total") * F.col("total")
    unusual = (F.col("length") == 0) | ((above > 0) & (above * above > spread * deviations ** 2))
    usual = F.when(F.col("length") > 0, F.col("total").cast("double") / F.col("length").cast("double"))
    return hours.where(F.col("n") >= threshold).select("key", ms_to_ts(WIN).alias("hour"), "n", usual.alias("usual"), unusual.alias("unusual"))


# --- Result statements (DuckDB) -------------------------------------------------------

SILENT_INSTALLATIONS_HOURLY_SQL = f"""WITH {EVENT_RECORDS},
keyed AS (
  SELECT coalesce(panelEvent.sdKey.idCountry, 'null') || '_' || coalesce(panelEvent.sdKey.idInstallation::VARCHAR, 'null') AS ikey,
         ms, "partition", "offset", panelEvent.channelComm AS channel
  FROM erec
),
spans AS (
  SELECT *, lead(ms) OVER (PARTITION BY ikey ORDER BY ms, "partition", "offset") AS next_ms FROM keyed
),
hours AS (SELECT unnest(generate_series((SELECT min(ms) // 3600000 * 3600000 FROM keyed), {AS_OF_MS}, 3600000)) AS hour)
SELECT {ts('hour')} AS hour, channel, count(*) AS tracked, count(*) FILTER (WHERE ms <= hour - 86400000) AS overdue
FROM hours JOIN spans ON ms <= hour AND (next_ms IS NULL OR next_ms > hour)
GROUP BY hour, channel"""

BURST_ALERT_CAUSES_SQL = f"""WITH {ARRIVAL_RECORDS},
coded AS (
  SELECT rec.*, row_number() OVER (PARTITION BY rec.key ORDER BY ms, rec."partition", rec."offset") AS rn, e.code
  FROM rec JOIN (SELECT DISTINCT "partition", "offset", panelEvent.eventCode AS code FROM panel_events) e
    ON e."partition" = rec."partition" AND e."offset" = rec."offset"
),
alerts AS (
  SELECT a.key, a.ms, min(rn) AS raised FROM ({burst_rule_sql(ARRIVAL_RECORDS.strip(), 3_600_000, 20)}) a
  JOIN coded ON coded.key = a.key AND coded.ms = a.ms GROUP BY a.key, a.ms
),
spans AS (SELECT *, coalesce(lag(raised) OVER (PARTITION BY key ORDER BY ms), 0) AS before FROM alerts)
SELECT s.key, {ts('s.ms')} AS ts, code AS event_code, count(*) AS signals
FROM spans s JOIN coded c ON c.key = s.key AND c.rn > s.before AND c.rn <= s.raised AND c.ms >= s.ms - 3600000
GROUP BY s.key, s.ms, code"""

COMPARE_EXCESS_RULES_SQL = f"""WITH {ARRIVAL_RECORDS},
hours AS (SELECT key, ms - ms % 3600000 AS ms, count(*) AS n FROM rec GROUP BY ALL),
hops AS (
  SELECT key, ws AS ms, count(*) AS n
  FROM (SELECT key, unnest(generate_series(ms - ms % 60000 - 240000, ms - ms % 60000, 60000)) AS ws FROM rec) GROUP BY ALL
),
reports AS (
  SELECT key, ms, 1 AS sliding, 0 AS hourly, 0 AS peak FROM ({burst_rule_sql(ARRIVAL_RECORDS.strip(), 3_600_000, 20)})
  UNION ALL SELECT key, ms, 0, 1, 0 FROM hours WHERE n >= 20
  UNION ALL SELECT key, ms, 0, 0, n // 5 * 5 FROM hops WHERE n >= 5
)
SELECT {ts('ms')}::DATE AS day, key, sum(sliding) AS sliding_alerts, sum(hourly) AS hourly_alerts, max(peak) AS hopping_peak
FROM reports GROUP BY ALL"""

ESCALATED_INSTALLATIONS_DAILY_SQL = f"""SELECT ts::DATE AS day, key, count(*) AS escalated_alerts
FROM ({SLIDING_EXCESS_SQL}) WHERE escalated GROUP BY ALL"""

ALERT_INCIDENTS_SQL = f"""WITH alerts AS (
  SELECT key, {ts('ms')} AS ts, 1 AS burst FROM ({burst_rule_sql(ARRIVAL_RECORDS.strip(), 3_600_000, 20)})
  UNION ALL SELECT key, ts, 0 FROM ({ARRIVAL_SILENCE_ALERTS_SQL})
),
marked AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY key ORDER BY ts, burst) > INTERVAL 24 HOUR, true) AS opens
  FROM alerts WHERE ts <= {ts(str(ARRIVAL_AS_OF_MS))}
),
cases AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY key ORDER BY ts, burst ROWS UNBOUNDED PRECEDING) AS incident FROM marked)
SELECT key, min(ts) AS started, max(ts) AS ended, sum(burst) AS burst_alerts, sum(1 - burst) AS silence_alerts,
       max(ts) + INTERVAL 24 HOUR > {ts(str(ARRIVAL_AS_OF_MS))} AS open
FROM cases GROUP BY key, incident"""

UNUSUAL_SIGNAL_HOURS_SQL = f"""WITH {ARRIVAL_RECORDS},
counts AS (SELECT key, ms // 3600000 AS h, count(*)::HUGEINT AS n FROM rec GROUP BY ALL),
spans AS (SELECT key, min(h) AS first_h, max(h) AS last_h FROM counts GROUP BY key),
every_hour AS (
  SELECT s.key, s.h, coalesce(n, 0) AS n FROM (SELECT key, unnest(generate_series(first_h, last_h)) AS h FROM spans) s
  LEFT JOIN counts c ON c.key = s.key AND c.h = s.h
),
judged AS (
  SELECT *, count(*) OVER past AS length, sum(n) OVER past AS total, sum(n * n) OVER past AS squares FROM every_hour
  WINDOW past AS (PARTITION BY key ORDER BY h ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)
)
SELECT key, {ts('h * 3600000')} AS hour, n, total / length AS usual,
       length = 0 OR (n * length > total AND (n * length - total) * (n * length - total) > 9 * (squares * length - total * total)) AS unusual
FROM judged WHERE n >= 20"""
