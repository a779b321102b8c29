"""Silence detection: has an installation gone quiet?

* :func:`last_seen` keeps each key's latest record by ``(ms, partition, offset)``
  (``max_by`` merges map-side, so a hot key costs one small buffer per task);
* :func:`silence_alerts` alerts at ``t + j * timeout`` (``j >= 1``) for every time
  ``t`` of a key, while that moment is before the key's next time and not after
  ``as_of``; an event exactly on the deadline wins;
* :func:`silent_windows` lists closed windows without an accepted record after a
  key's first occupied window.

Both find the key's next time from summaries of time slices and then
``explode(sequence(...))`` only the gaps that are long enough, so quiet keys cost
output rows, never a scan of a key's whole history in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.keys import epoch_ms
from vigil.operators.blocked import next_value
from vigil.schemas import PANEL_EVENT_FIELDS

# Time slice used to split a key's history across tasks when looking up each time's
# successor; edges are repaired exactly, so this only trades task size for summary size.
SPLIT_MS = 3_600_000
# Silent windows that one row stands for until they are spelled out.
PIECE_WINDOWS = 1440

# Constant parameters of the silence ("missing test") alert record.
MISSING_TEST_FLOW = "WRMMCL"
MISSING_TEST_TIME_IN_SECONDS = "90000"
MISSING_TEST_VERSION = "1.01.01"


def last_seen(records: DataFrame, payload: str | None = "panelEvent") -> DataFrame:
    """One row per key: the record with the greatest ``(ms, partition, offset)``.

    ``records`` has ``key, ms, partition, offset`` and optionally ``payload``.
    """
    cols = ["ms", "partition", "offset"] + ([payload] if payload else [])
    best = F.max_by(F.struct(*cols), F.struct("ms", "partition", "offset"))
    return records.groupBy("key").agg(best.alias("_last")).select("key", "_last.*")


def missing_test_payload(event: str | Column = "panelEvent", flow_name: str = MISSING_TEST_FLOW,
                         time_in_seconds: str = MISSING_TEST_TIME_IN_SECONDS,
                         version: str = MISSING_TEST_VERSION):
    """The nested silence alert record built from a panel event column."""
    e = F.col(event) if isinstance(event, str) else event
    sd = e["sdKey"]
    return F.struct(
        F.lit(flow_name).alias("flowName"),
        F.struct(
            e["channelComm"].alias("channel"),
            sd["idCountry"].alias("country"),
            e["devType"].alias("eventType"),
            F.coalesce(sd["idInstallation"].cast("string"), F.lit("null")).alias("installationId"),
            e["channelComm"].alias("medium"),
            F.lit(time_in_seconds).alias("timeInSeconds"),
            F.lit(version).alias("version"),
        ).alias("parameters"),
    )


def silence_alerts(records: DataFrame, timeout_ms: int, as_of, *carried: Column) -> DataFrame:
    """Silence alerts ``key, alert_ms, last_ms`` and ``carried`` from records with ``key, ms``.

    Two times in one slice as long as the timeout are never a timeout apart, so each key
    needs only the first and last time of a slice.  ``carried`` are aggregates over a
    slice's records (for example the last payload) that travel with its last time.
    """
    hi = epoch_ms(as_of)
    slices = records.groupBy("key", F.floor(F.col("ms") / F.lit(timeout_ms)).alias("_slice")).agg(
        F.min("ms").alias("_first"), F.max("ms").alias("last_ms"), *carried)
    following = F.lead("_first").over(Window.partitionBy("key").orderBy("_slice"))
    limit = F.least(F.coalesce(following - 1, F.lit(hi)), F.lit(hi))
    first = F.col("last_ms") + F.lit(timeout_ms)
    gaps = slices.withColumn("_limit", limit).filter(F.col("_limit") >= first)
    return gaps.withColumn("alert_ms", F.explode(F.sequence(first, F.col("_limit"), F.lit(timeout_ms)))).drop(
        "_slice", "_first", "_limit")


def last_closed_window(size_ms: int, grace_ms: int, as_of) -> int:
    """Start of the last window whose end and grace are not after ``as_of``."""
    return (epoch_ms(as_of) - grace_ms - size_ms) // size_ms * size_ms


def window_starts(spans: DataFrame, first: str, last: str, size_ms: int) -> DataFrame:
    """``key, window_start_ms`` of every window of each span.

    A few spans can hold nearly all windows, so they are cut in pieces and dealt to all
    tasks before they are spelled out.
    """
    piece = PIECE_WINDOWS * size_ms
    tasks = int(spans.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = spans.select("key", F.col(last).alias("_last"), F.explode(F.sequence(F.col(first), F.col(last), F.lit(piece))).alias("_first"))
    pieces = pieces.repartition(tasks, "key", "_first")
    stop = F.least(F.col("_last"), F.col("_first") + F.lit(piece - size_ms))
    return pieces.select("key", F.explode(F.sequence("_first", stop, F.lit(size_ms))).alias("window_start_ms"))


def silent_windows(occupied: DataFrame, size_ms: int, grace_ms: int, as_of,
                   bucket_ms: int | None = None) -> DataFrame:
    """Closed, empty windows after each key's first occupied one: ``key, window_start_ms``.

    ``occupied`` holds distinct ``key, window_start_ms``.  A window is closed when
    ``end + grace <= as_of``.
    """
    last_closed = F.lit(last_closed_window(size_ms, grace_ms, as_of))
    occ = occupied.withColumnRenamed("window_start_ms", "ms")
    nxt = next_value(occ, ["key"], "ms", "_next", bucket_ms or max(SPLIT_MS, size_ms))
    first = F.col("ms") + F.lit(size_ms)
    stop = F.least(F.coalesce(F.col("_next") - F.lit(size_ms), last_closed), last_closed)
    gaps = nxt.select("key", first.alias("first"), stop.alias("stop")).where("stop >= first")
    return window_starts(gaps, "first", "stop", size_ms)


def placeholder_payload_columns() -> list:
    """All 27 payload columns as nulls of their types (an empty panel event)."""
    from vigil.schemas import PANEL_EVENT

    return [F.lit(None).cast(f.dataType).alias(f.name) for f in PANEL_EVENT.fields
            if f.name in PANEL_EVENT_FIELDS]
