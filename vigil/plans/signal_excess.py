"""Signal-excess jobs: is an installation sending too many signals?

* sliding: 20 distinct signal times within 60 minutes raise a burst alert (the count
  starts afresh after each alert); a second alert within 7 days is escalated;
* tumbling: the 20th signal of a clock hour raises that hour's only alert, tagged
  FIRST or OTHER by a one-day cooldown;
* hopping: per installation, the highest multiple of 5 its count reached in any
  5-minute window advancing by 1 minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.formats import first_repeat_message, flag_message, long_bytes_be, utf8_bytes
from vigil.functions.keys import DAY_MS, HOUR_MS, MINUTE_MS, arrival_ms, installation_key, ms_to_ts
from vigil.operators import excess
from vigil.operators.records import drop_null_keys
from vigil.operators.sinks import publish, text_records
from vigil.plans.result_sql import EVENT_RECORDS
from vigil.plans.result_sql import ts as _ts
from vigil.sources import read_excess_alerts, read_panel_events

SLIDING_WINDOW_MS = HOUR_MS
SLIDING_THRESHOLD = 20
REPEAT_WINDOW_MS = 7 * DAY_MS
REPEAT_THRESHOLD = 2
TUMBLING_SIZE_MS = HOUR_MS
TUMBLING_THRESHOLD = 20
COOLDOWN_MS = DAY_MS
HOPPING_SIZE_MS = 5 * MINUTE_MS
HOPPING_ADVANCE_MS = MINUTE_MS
HOPPING_STEP = 5


def arrival_records(events: DataFrame) -> DataFrame:
    """Canonical records keyed by the record key and timed by arrival (ms)."""
    return drop_null_keys(events).select("key", arrival_ms("timestamp").alias("ms"),
                                         "partition", "offset")


def sliding_alerts(events: DataFrame, window_ms: int = SLIDING_WINDOW_MS,
                   threshold: int = SLIDING_THRESHOLD, repeat_window_ms: int = REPEAT_WINDOW_MS,
                   repeat_threshold: int = REPEAT_THRESHOLD) -> DataFrame:
    """Burst alerts with their escalation flag: ``key, ms, partition, offset, n, escalated``."""
    alerts = excess.burst_alerts(arrival_records(events), window_ms, threshold)
    return excess.escalate_repeats(alerts, repeat_window_ms, repeat_threshold)


def signal_excess_sliding(spark: SparkSession, folder: str, sink: dict | None = None,
                          **params) -> DataFrame:
    """Burst alerts on arrival time with 7-day escalation, one row per alert.

    Columns ``key, ts, n, escalated, message``.  Each alert's message is also
    written to ``sink`` (by default a new folder) as UTF-8 text keyed by its installation key.
    """
    a = sliding_alerts(read_panel_events(spark, folder), **params)
    out = a.select("key", ms_to_ts("ms").alias("ts"), F.col("n").cast("int").alias("n"),
                   "escalated", flag_message("escalated").alias("message"))
    return publish(out, lambda alerts: text_records(alerts, "key", "message", "alert_id"), sink, "sliding-alerts")


def burst_alerts(spark: SparkSession, folder: str, window_ms: int = SLIDING_WINDOW_MS,
                 threshold: int = SLIDING_THRESHOLD) -> DataFrame:
    """The sliding burst rule alone: ``key, ts, n``."""
    a = excess.burst_alerts(arrival_records(read_panel_events(spark, folder)), window_ms, threshold)
    return a.select("key", ms_to_ts("ms").alias("ts"), F.col("n").cast("int").alias("n"))


def burst_alert_counts_by_threshold(spark: SparkSession, folder: str,
                                    thresholds=(2, 5, 10, 20),
                                    window_ms: int = SLIDING_WINDOW_MS) -> DataFrame:
    """Tuning sweep: alerts and alerting installations per threshold of the sliding rule.

    All thresholds run in one pass over the candidate records.
    """
    a = excess.burst_alerts_sweep(arrival_records(read_panel_events(spark, folder)),
                                  window_ms, thresholds)
    counts = a.groupBy("threshold").agg(F.count(F.lit(1)).alias("alerts"),
                                        F.count_distinct("key").alias("installations"))
    sweep = F.explode(F.array(*[F.lit(int(n)) for n in sorted(set(thresholds))]))
    grid = a.sparkSession.range(1).select(sweep.alias("threshold"))
    return (grid.join(counts, "threshold", "left")
                .select(F.col("threshold").cast("int"),
                        F.coalesce("alerts", F.lit(0)).cast("bigint").alias("alerts"),
                        F.coalesce("installations", F.lit(0)).cast("bigint").alias("installations")))


def delivered_alerts(alerts: DataFrame) -> DataFrame:
    """Delivered excess alerts as canonical records (record key, arrival ms)."""
    return drop_null_keys(alerts).select("key", arrival_ms("timestamp").alias("ms"),
                                         "partition", "offset")


def escalate_repeats(spark: SparkSession, folder: str, window_ms: int = REPEAT_WINDOW_MS,
                     threshold: int = REPEAT_THRESHOLD) -> DataFrame:
    """Escalation of delivered alerts: ``key, partition, offset, ts, escalated``."""
    from vigil.operators.records import distinct_records

    a = distinct_records(delivered_alerts(read_excess_alerts(spark, folder)))
    e = excess.escalate_repeats(a, window_ms, threshold)
    return e.select("key", "partition", "offset", ms_to_ts("ms").alias("ts"), "escalated")


def tag_first_repeat(spark: SparkSession, folder: str, cooldown_ms: int = COOLDOWN_MS) -> DataFrame:
    """FIRST/OTHER tagging of delivered alerts: ``key, partition, offset, ts, is_first, message``."""
    from vigil.operators.records import distinct_records

    a = distinct_records(delivered_alerts(read_excess_alerts(spark, folder)))
    t = excess.tag_first_repeat(a, cooldown_ms)
    return t.select("key", "partition", "offset", ms_to_ts("ms").alias("ts"), "is_first",
                    first_repeat_message("key", "is_first").alias("message"))


def window_threshold_alerts(spark: SparkSession, folder: str, size_ms: int = TUMBLING_SIZE_MS,
                            threshold: int = TUMBLING_THRESHOLD) -> DataFrame:
    """The hourly N-th record alert on the record key:
    ``key, window_start, window_end, ts, partition, offset``."""
    r = arrival_records(read_panel_events(spark, folder))
    a = excess.window_threshold_alerts(r, size_ms, threshold)
    return a.select("key", ms_to_ts("window_start_ms").alias("window_start"),
                    ms_to_ts(F.col("window_start_ms") + size_ms).alias("window_end"),
                    ms_to_ts("ms").alias("ts"), "partition", "offset")


def tumbling_alerts(events: DataFrame, size_ms: int = TUMBLING_SIZE_MS,
                    threshold: int = TUMBLING_THRESHOLD, cooldown_ms: int = COOLDOWN_MS) -> DataFrame:
    """Hourly threshold alerts on the payload-built key, tagged by cooldown."""
    r = (events.filter(F.col("panelEvent").isNotNull() & F.col("panelEvent.sdKey").isNotNull())
               .select(installation_key().alias("key"), arrival_ms("timestamp").alias("ms"),
                       "partition", "offset"))
    a = excess.window_threshold_alerts(r, size_ms, threshold)
    return excess.tag_first_repeat(a, cooldown_ms)


def signal_excess_tumbling(spark: SparkSession, folder: str, size_ms: int = TUMBLING_SIZE_MS,
                           threshold: int = TUMBLING_THRESHOLD, cooldown_ms: int = COOLDOWN_MS,
                           sink: dict | None = None) -> DataFrame:
    """``key, window_start, window_end, ts, is_first, message`` per hourly alert.

    Each message is also written to ``sink`` (by default a new folder) as unkeyed UTF-8 text.
    """
    t = tumbling_alerts(read_panel_events(spark, folder), size_ms, threshold, cooldown_ms)
    out = t.select("key", ms_to_ts("window_start_ms").alias("window_start"),
                   ms_to_ts(F.col("window_start_ms") + size_ms).alias("window_end"),
                   ms_to_ts("ms").alias("ts"), "is_first",
                   first_repeat_message("key", "is_first").alias("message"))
    return publish(out, lambda alerts: text_records(alerts, None, "message", "alert_id"), sink, "tumbling-alerts")


HOPPING_AS_OF = "2026-02-16T00:00:00Z"


def hopping_window_records(events: DataFrame, size_ms: int = HOPPING_SIZE_MS,
                           advance_ms: int = HOPPING_ADVANCE_MS, grace_ms: int = 0,
                           as_of=HOPPING_AS_OF) -> DataFrame:
    """Accepted (record, window) pairs on event time, after the lateness rule."""
    from vigil.operators.lateness import accepted_windows
    from vigil.plans.lateness import event_time_records

    r = event_time_records(events, as_of)
    return accepted_windows(r, size_ms, advance_ms, grace_ms)


def hopping_peaks(events: DataFrame, size_ms: int = HOPPING_SIZE_MS,
                  advance_ms: int = HOPPING_ADVANCE_MS, step: int = HOPPING_STEP,
                  as_of=HOPPING_AS_OF) -> DataFrame:
    """Per key, the greatest ``floor(n / step) * step`` over accepted window counts ``n >= step``."""
    from vigil.operators.windows import WIN

    w = hopping_window_records(events, size_ms, advance_ms, 0, as_of)
    counts = w.groupBy("key", WIN).agg(F.count(F.lit(1)).alias("n"))
    return (counts.filter(F.col("n") >= step)
                  .groupBy("key")
                  .agg(F.max(F.floor(F.col("n") / step) * step).cast("bigint").alias("peak")))


def signal_excess_hopping(spark: SparkSession, folder: str, size_ms: int = HOPPING_SIZE_MS,
                          advance_ms: int = HOPPING_ADVANCE_MS, step: int = HOPPING_STEP,
                          as_of=HOPPING_AS_OF, sink: dict | None = None) -> DataFrame:
    """Highest multiple of ``step`` reached in any hopping window: ``key, peak``.

    Each peak is also written to ``sink`` (by default a new folder) as a UTF-8 key and an
    8-byte big-endian count.
    """
    out = hopping_peaks(read_panel_events(spark, folder), size_ms, advance_ms, step, as_of)
    return publish(out, lambda peaks: peaks.select(
        utf8_bytes("key").alias("key"), long_bytes_be("peak").alias("value"), "alert_id"), sink, "hopping-peaks")


def hopping_peak_rises(spark: SparkSession, folder: str, size_ms: int = HOPPING_SIZE_MS,
                       advance_ms: int = HOPPING_ADVANCE_MS, step: int = HOPPING_STEP,
                       as_of=HOPPING_AS_OF) -> DataFrame:
    """Each record at which a key's running hopping peak rises:
    ``key, ts, partition, offset, peak``.

    The running count of every (key, window) comes from ``row_number`` per window; a
    record's level is the best multiple of ``step`` among its windows.  A record raises
    the peak exactly when it is the first to reach its level and every higher level is
    first reached later, which a small per-(key, level) table decides -- no window
    over a whole key's records is needed.
    """
    from pyspark.sql import Window

    from vigil.operators.windows import WIN

    w = hopping_window_records(read_panel_events(spark, folder), size_ms, advance_ms, 0, as_of)
    w = w.repartition("key", WIN)
    n = F.row_number().over(Window.partitionBy("key", WIN).orderBy("ms", "partition", "offset"))
    levels = (w.withColumn("n", n).filter(F.col("n") >= step)
               .withColumn("level", (F.floor(F.col("n") / step) * step).cast("bigint"))
               .groupBy("key", "ms", "partition", "offset").agg(F.max("level").alias("level")))
    firsts = levels.groupBy("key", "level").agg(
        F.min(F.struct("ms", "partition", "offset")).alias("first"))
    higher = Window.partitionBy("key").orderBy(F.col("level").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    rises = (firsts.withColumn("_later", F.min("first").over(higher))
                   .filter(F.col("_later").isNull() | (F.col("first") < F.col("_later"))))
    return rises.select("key", ms_to_ts("first.ms").alias("ts"), F.col("first.partition").alias("partition"),
                        F.col("first.offset").alias("offset"), F.col("level").alias("peak"))


# --- Result statements (DuckDB) -------------------------------------------------------

_ACCEPTED_HOPS = f"""WITH {EVENT_RECORDS},
streamed AS (
  SELECT *, max(ms) OVER (PARTITION BY "partition" ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_ms
  FROM erec
),
hops AS (
  SELECT key, "partition", "offset", ms, stream_ms,
         unnest(generate_series(ms - ms % 60000 - 240000, ms - ms % 60000, 60000)) AS ws
  FROM streamed
),
accepted AS (SELECT * FROM hops WHERE ws + 300000 > stream_ms)"""

HOPPING_PEAK_SQL = f"""{_ACCEPTED_HOPS}
SELECT key, max((n // 5) * 5)::BIGINT AS peak
FROM (SELECT key, ws, count(*) AS n FROM accepted GROUP BY key, ws)
WHERE n >= 5 GROUP BY key"""

HOPPING_PEAK_RISES_SQL = f"""{_ACCEPTED_HOPS},
running AS (
  SELECT *, row_number() OVER (PARTITION BY key, ws ORDER BY ms, "partition", "offset") AS n
  FROM accepted
),
levels AS (
  SELECT key, ms, "partition", "offset", max(CASE WHEN n >= 5 THEN (n // 5) * 5 ELSE 0 END) AS level
  FROM running GROUP BY key, ms, "partition", "offset"
),
peaks AS (
  SELECT *, max(level) OVER (PARTITION BY key ORDER BY ms, "partition", "offset"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM levels
)
SELECT key, {_ts('ms')} AS ts, "partition", "offset", level::BIGINT AS peak
FROM peaks WHERE level > 0 AND level > coalesce(before, 0)"""

HOURLY_TWENTIETH_RECORD_SQL = f"""WITH
rec AS (
  SELECT DISTINCT ON ("partition", "offset") key, "partition", "offset", epoch_us("timestamp") // 1000 AS ms
  FROM panel_events WHERE key IS NOT NULL
),
numbered AS (
  SELECT *, ms - ms % 3600000 AS ws,
         row_number() OVER (PARTITION BY key, ms - ms % 3600000 ORDER BY ms, "partition", "offset") AS rn
  FROM rec
)
SELECT key, {_ts('ws')} AS window_start, {_ts('ws + 3600000')} AS window_end, {_ts('ms')} AS ts,
       "partition", "offset"
FROM numbered WHERE rn = 20"""


def burst_rule_sql(records_cte: str, window_ms: int, threshold: int, tiebreak: str = '"partition", "offset"') -> str:
    """Reference query for the sliding burst rule over a CTE named ``rec`` (``key, ms``
    plus the tie-break columns): a recursive walk through each key's records carrying
    the list of live times, emptied after an alert.  Returns ``key, ms`` of alerts."""
    return f"""WITH RECURSIVE {records_cte},
ev AS (SELECT key, ms, row_number() OVER (PARTITION BY key ORDER BY ms, {tiebreak}) AS rn FROM rec),
walk AS (
  SELECT key, rn, ms, [ms]::BIGINT[] AS live, 1 >= {threshold} AS alert FROM ev WHERE rn = 1
  UNION ALL
  SELECT key, rn, ms, live, len(live) >= {threshold} FROM (
    SELECT e.key, e.rn, e.ms,
           list_append(list_filter(CASE WHEN w.alert THEN []::BIGINT[] ELSE w.live END,
                                   lambda x: x >= e.ms - {window_ms} AND x <> e.ms), e.ms) AS live
    FROM walk w JOIN ev e ON e.key = w.key AND e.rn = w.rn + 1)
)
SELECT key, ms FROM walk WHERE alert"""


def escalation_rule_sql(alerts_sql: str, window_ms: int, threshold: int,
                        tiebreak: str = "ms") -> str:
    """Reference query for the escalation rule over alerts ``key, ms, ...``: returns the
    alert columns plus ``escalated``."""
    return f"""WITH RECURSIVE al AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY ms, {tiebreak}) AS rn FROM ({alerts_sql})
),
walk AS (
  SELECT key, rn, [ms]::BIGINT[] AS live, 1 AS cnt FROM al WHERE rn = 1
  UNION ALL
  SELECT key, rn, live, len(live) FROM (
    SELECT a.key, a.rn,
           list_append(list_filter(CASE WHEN w.cnt > {threshold} THEN []::BIGINT[] ELSE w.live END,
                                   lambda x: x >= a.ms - {window_ms} AND x <> a.ms), a.ms) AS live
    FROM walk w JOIN al a ON a.key = w.key AND a.rn = w.rn + 1)
)
SELECT al.* EXCLUDE (rn), walk.cnt >= {threshold} AS escalated
FROM al JOIN walk ON al.key = walk.key AND al.rn = walk.rn"""


def cooldown_rule_sql(alerts_sql: str, cooldown_ms: int, tiebreak: str) -> str:
    """Reference query for the first-or-repeat rule over alerts ``key, ms, ...``: adds
    ``is_first``."""
    return f"""WITH RECURSIVE al AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY ms, {tiebreak}) AS rn FROM ({alerts_sql})
),
walk AS (
  SELECT key, rn, true AS is_first, ms + {cooldown_ms} AS until FROM al WHERE rn = 1
  UNION ALL
  SELECT a.key, a.rn, a.ms >= w.until,
         CASE WHEN a.ms >= w.until THEN a.ms + {cooldown_ms} ELSE w.until END
  FROM walk w JOIN al a ON a.key = w.key AND a.rn = w.rn + 1
)
SELECT al.* EXCLUDE (rn), walk.is_first FROM al JOIN walk ON al.key = walk.key AND al.rn = walk.rn"""


_ARRIVAL_REC = """rec AS (
  SELECT DISTINCT ON ("partition", "offset") key, "partition", "offset", epoch_us("timestamp") // 1000 AS ms
  FROM panel_events WHERE key IS NOT NULL
)"""

BURST_ALERTS_SQL = f"""SELECT key, {_ts('ms')} AS ts, 20 AS n
FROM ({burst_rule_sql(_ARRIVAL_REC, 3_600_000, 20)})"""

SLIDING_EXCESS_SQL = f"""SELECT key, {_ts('ms')} AS ts, 20 AS n, escalated,
       CASE WHEN escalated THEN 'true' ELSE 'false' END AS message
FROM ({escalation_rule_sql(burst_rule_sql(_ARRIVAL_REC, 3_600_000, 20), 7 * 86_400_000, 2)})"""

BURST_ALERT_COUNTS_BY_THRESHOLD_SQL = "\nUNION ALL\n".join(
    f"SELECT {n} AS threshold, count(*) AS alerts, count(DISTINCT key) AS installations "
    f"FROM ({burst_rule_sql(_ARRIVAL_REC, 3_600_000, n)})"
    for n in (2, 5, 10, 20))

_DELIVERED = """SELECT DISTINCT ON ("partition", "offset") key, "partition", "offset",
       epoch_us("timestamp") // 1000 AS ms
FROM excess_alerts WHERE key IS NOT NULL"""

DELIVERED_ESCALATION_SQL = f"""SELECT key, "partition", "offset", {_ts('ms')} AS ts, escalated
FROM ({escalation_rule_sql(_DELIVERED, 7 * 86_400_000, 2, '"partition", "offset"')})"""

DELIVERED_FIRST_OR_REPEAT_SQL = f"""SELECT key, "partition", "offset", {_ts('ms')} AS ts, is_first,
       CASE WHEN is_first THEN 'FIRST event: ' || key ELSE 'OTHER event: (' || key || ',' || key || ')' END
         AS message
FROM ({cooldown_rule_sql(_DELIVERED, 86_400_000, '"partition", "offset"')})"""

_HOURLY_TWENTIETH_BY_INSTALLATION = """SELECT key, ms, "partition", "offset", ws FROM (
  SELECT *, row_number() OVER (PARTITION BY key, ws ORDER BY ms, "partition", "offset") AS rn
  FROM (
    SELECT DISTINCT ON ("partition", "offset")
           coalesce(panelEvent.sdKey.idCountry, 'null') || '_' ||
             coalesce(panelEvent.sdKey.idInstallation::VARCHAR, 'null') AS key,
           "partition", "offset", epoch_us("timestamp") // 1000 AS ms,
           (epoch_us("timestamp") // 1000) - (epoch_us("timestamp") // 1000) % 3600000 AS ws
    FROM panel_events WHERE panelEvent IS NOT NULL AND panelEvent.sdKey IS NOT NULL))
WHERE rn = 20"""

TUMBLING_EXCESS_SQL = f"""SELECT key, {_ts('ws')} AS window_start, {_ts('ws + 3600000')} AS window_end,
       {_ts('ms')} AS ts, is_first,
       CASE WHEN is_first THEN 'FIRST event: ' || key ELSE 'OTHER event: (' || key || ',' || key || ')' END
         AS message
FROM ({cooldown_rule_sql(_HOURLY_TWENTIETH_BY_INSTALLATION, 86_400_000, '"partition", "offset"')})"""
