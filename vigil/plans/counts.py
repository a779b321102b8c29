"""Windowed count jobs over the record key and arrival time.

These are the building blocks of the excess rules, published on their own for
dashboards and threshold tuning: hourly and hopping counts, their filters, the
per-record change log, peaks, trailing distinct-time counts, and the text forms the
count sink publishes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.formats import count_text, window_label
from vigil.functions.keys import HOUR_MS, MINUTE_MS, ms_to_ts
from vigil.operators import excess, windows
from vigil.operators.records import distinct_records
from vigil.plans.result_sql import ARRIVAL_RECORDS as _REC
from vigil.plans.result_sql import ts as _ts
from vigil.plans.signal_excess import arrival_records
from vigil.sources import read_panel_events

HOPPING_SIZE_MS = 5 * MINUTE_MS
HOPPING_ADVANCE_MS = MINUTE_MS


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return arrival_records(read_panel_events(spark, folder))


def _windowed(df: DataFrame, size_ms: int, *cols) -> DataFrame:
    return df.select("key", ms_to_ts(windows.WIN).alias("window_start"),
                     ms_to_ts(F.col(windows.WIN) + size_ms).alias("window_end"), *cols)


def tumbling_count(spark: SparkSession, folder: str, size_ms: int = HOUR_MS) -> DataFrame:
    """Records per key and clock hour: ``key, window_start, window_end, n``."""
    return _windowed(windows.window_counts(_records(spark, folder), size_ms), size_ms, "n")


def hopping_count(spark: SparkSession, folder: str, size_ms: int = HOPPING_SIZE_MS,
                  advance_ms: int = HOPPING_ADVANCE_MS) -> DataFrame:
    """Records per key and 5-minute window advancing by 1 minute."""
    c = windows.window_counts(_records(spark, folder), size_ms, advance_ms)
    return _windowed(c, size_ms, "n")


def counts_at_least(spark: SparkSession, folder: str, threshold: int = 20,
                    size_ms: int = HOUR_MS) -> DataFrame:
    """Hourly counts that reach the alert threshold."""
    c = windows.filter_counts(windows.window_counts(_records(spark, folder), size_ms),
                              at_least=threshold)
    return _windowed(c, size_ms, "n")


def counts_below(spark: SparkSession, folder: str, below: int = 1,
                 size_ms: int = HOUR_MS) -> DataFrame:
    """Hours with fewer than ``below`` records between a key's first and last active hour.

    With ``below = 1`` these are the empty hours, which no aggregate produces by
    itself: they are expanded from the gaps between occupied hours.
    """
    c = windows.window_counts(_records(spark, folder), size_ms)
    if below <= 1:
        out = windows.empty_windows(c, size_ms)
    else:
        out = windows.filter_counts(c, below=below).unionByName(windows.empty_windows(c, size_ms))
    return _windowed(out, size_ms, "n")


def counts_multiple_of(spark: SparkSession, folder: str, step: int = 5,
                       size_ms: int = HOPPING_SIZE_MS, advance_ms: int = HOPPING_ADVANCE_MS) -> DataFrame:
    """Hopping counts whose final value is a positive multiple of ``step``."""
    c = windows.window_counts(_records(spark, folder), size_ms, advance_ms)
    c = windows.filter_counts(c, at_least=step, multiple_of=step)
    return _windowed(c, size_ms, "n")


def running_window_count(spark: SparkSession, folder: str, size_ms: int = HOPPING_SIZE_MS,
                         advance_ms: int = HOPPING_ADVANCE_MS) -> DataFrame:
    """Change log of hopping counts, one row per record and window it lies in."""
    r = windows.running_window_count(_records(spark, folder), size_ms, advance_ms)
    return _windowed(r, size_ms, "partition", "offset", ms_to_ts("ms").alias("ts"), "n")


def unwindow_counts(spark: SparkSession, folder: str, step: int = 5,
                    size_ms: int = HOPPING_SIZE_MS, advance_ms: int = HOPPING_ADVANCE_MS) -> DataFrame:
    """Change-log updates that passed the step filter, as plain ``key, n`` records."""
    r = windows.running_window_count(_records(spark, folder), size_ms, advance_ms)
    return windows.unwindow(windows.filter_counts(r, multiple_of=step))


def max_per_key(spark: SparkSession, folder: str, size_ms: int = HOUR_MS) -> DataFrame:
    """All-time highest hourly count per key: ``key, peak``."""
    return windows.max_per_key(windows.window_counts(_records(spark, folder), size_ms))


def format_window_label(spark: SparkSession, folder: str, size_ms: int = HOUR_MS) -> DataFrame:
    """Hourly windows as their text label ``[K@startMs/endMs]``."""
    c = windows.window_counts(_records(spark, folder), size_ms)
    return c.select("key", ms_to_ts(windows.WIN).alias("window_start"),
                    window_label("key", windows.WIN, F.col(windows.WIN) + size_ms).alias("label"))


def format_count_values(spark: SparkSession, folder: str, size_ms: int = HOUR_MS) -> DataFrame:
    """Hourly counts as the decimal text values the count sink publishes."""
    c = windows.window_counts(_records(spark, folder), size_ms)
    return c.select("key", ms_to_ts(windows.WIN).alias("window_start"),
                    count_text("n").alias("value"))


def trailing_count(spark: SparkSession, folder: str, window_ms: int = HOUR_MS,
                   cap: int | None = None) -> DataFrame:
    """Per record, distinct milliseconds of its key in the preceding hour (inclusive)."""
    t = excess.trailing_count(_records(spark, folder), window_ms, cap)
    return t.select("key", "partition", "offset", ms_to_ts("ms").alias("ts"), "n")


def trailing_count_capped(spark: SparkSession, folder: str, window_ms: int = HOUR_MS,
                          threshold: int = 20) -> DataFrame:
    """The trailing count capped at ``threshold + 1``, enough to decide any alert."""
    return trailing_count(spark, folder, window_ms, cap=threshold + 1)


def approx_tracked_installations(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct installations per UTC day (HyperLogLog++, ``rsd`` relative error).

    Sketches merge map-side, so the shuffle carries one small sketch per day and task
    regardless of how many rows or keys there are.
    """
    e = read_panel_events(spark, folder)
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / F.lit(86_400_000_000)).cast("int"))
    return (e.groupBy(utc_day.alias("day"))
             .agg(F.approx_count_distinct("key", rsd).cast("double").alias("installations")))


def installation_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Hot-key report: records per record key and its share of all keyed records.

    ``key, records, share``, largest first.  The total comes from a one-row aggregate cross-applied
    to the per-key counts (a broadcast of a single row) before the sort.
    """
    r = distinct_records(_records(spark, folder))
    per_key = r.groupBy("key").agg(F.count(F.lit(1)).alias("records"))
    total = per_key.agg(F.sum("records").alias("_total"))
    return (per_key.crossJoin(F.broadcast(total))
                   .select("key", "records", (F.col("records") / F.col("_total")).alias("share"))
                   .orderBy(F.desc("records"), "key"))


# --- Result statements (DuckDB) -------------------------------------------------------

_HOURS = f"WITH {_REC}, hours AS (SELECT key, ms - ms % 3600000 AS ws FROM rec)"
_HOPS = (f"WITH {_REC}, hops AS (SELECT key, \"partition\", \"offset\", ms, "
         f"unnest(generate_series(ms - ms % 60000 - 240000, ms - ms % 60000, 60000)) AS ws FROM rec)")

HOURLY_COUNTS_SQL = f"""{_HOURS}
SELECT key, {_ts('ws')} AS window_start, {_ts('ws + 3600000')} AS window_end, count(*) AS n
FROM hours GROUP BY key, ws"""

HOPPING_COUNTS_SQL = f"""{_HOPS}
SELECT key, {_ts('ws')} AS window_start, {_ts('ws + 300000')} AS window_end, count(*) AS n
FROM hops GROUP BY key, ws"""

HOURLY_COUNTS_AT_LEAST_20_SQL = HOURLY_COUNTS_SQL + "\nHAVING count(*) >= 20"

HOPPING_COUNTS_MULTIPLE_OF_5_SQL = HOPPING_COUNTS_SQL + "\nHAVING count(*) >= 5 AND count(*) % 5 = 0"

EMPTY_HOURS_SQL = f"""{_HOURS},
span AS (SELECT key, min(ws) AS lo, max(ws) AS hi FROM hours GROUP BY key),
grid AS (SELECT key, unnest(generate_series(lo, hi, 3600000)) AS ws FROM span)
SELECT g.key, {_ts('g.ws')} AS window_start, {_ts('g.ws + 3600000')} AS window_end, 0::BIGINT AS n
FROM grid g ANTI JOIN (SELECT DISTINCT key, ws FROM hours) h ON g.key = h.key AND g.ws = h.ws"""

HOPPING_CHANGE_LOG_SQL = f"""{_HOPS}
SELECT key, {_ts('ws')} AS window_start, {_ts('ws + 300000')} AS window_end, "partition", "offset",
       {_ts('ms')} AS ts,
       row_number() OVER (PARTITION BY key, ws ORDER BY ms, "partition", "offset") AS n
FROM hops"""

HOPPING_STEP_UPDATES_SQL = f"""SELECT key, n FROM ({HOPPING_CHANGE_LOG_SQL}) WHERE n % 5 = 0"""

HOURLY_PEAK_SQL = f"""{_HOURS}
SELECT key, max(n) AS peak FROM (SELECT key, ws, count(*) AS n FROM hours GROUP BY key, ws) GROUP BY key"""

HOURLY_WINDOW_LABELS_SQL = f"""{_HOURS}
SELECT DISTINCT key, {_ts('ws')} AS window_start,
       '[' || key || '@' || ws::VARCHAR || '/' || (ws + 3600000)::VARCHAR || ']' AS label
FROM hours"""

HOURLY_COUNT_TEXT_SQL = f"""{_HOURS}
SELECT key, {_ts('ws')} AS window_start, count(*)::VARCHAR AS value FROM hours GROUP BY key, ws"""

TRAILING_DISTINCT_TIMES_SQL = f"""WITH {_REC},
flagged AS (
  SELECT *, CASE WHEN lag(ms) OVER (PARTITION BY key ORDER BY ms) = ms THEN 0 ELSE 1 END AS first_of_ms
  FROM rec
)
SELECT key, "partition", "offset", {_ts('ms')} AS ts,
       sum(first_of_ms) OVER (PARTITION BY key ORDER BY ms
                              RANGE BETWEEN 3600000 PRECEDING AND CURRENT ROW)::BIGINT AS n
FROM flagged"""

TRAILING_DISTINCT_TIMES_CAPPED_SQL = f"""SELECT key, "partition", "offset", ts, least(n, 21)::BIGINT AS n
FROM ({TRAILING_DISTINCT_TIMES_SQL})"""

INSTALLATION_SKEW_SQL = f"""WITH {_REC}
SELECT key, count(*) AS records, count(*) / sum(count(*)) OVER () AS share FROM rec GROUP BY key"""
