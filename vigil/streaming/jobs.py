"""The streaming jobs, each runnable on a live source or on a staged replay.

Every ``*_stream(spark, folder)`` function replays the table from ``folder``, runs
the stream to completion through a checkpointed sink and returns what the sink
holds, which equals the batch job's result where the rule is order-exact.  The
``build_*`` functions take any streaming frame (for example from
:func:`vigil.sources.stream_records` on Kafka) and return the streaming result.
``place`` is ``out`` and ``checkpoint``, the sink and the progress of an earlier run to go on from.
"""

from __future__ import annotations

import math
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vigil.functions.formats import first_repeat_message, flag_message
from vigil.functions.keys import DAY_MS, EVENT_TIME_FLOOR, HOUR_MS, MINUTE_MS, arrival_ms, epoch_ms, floor_to, installation_key, ms_to_ts
from vigil.operators import codec
from vigil.operators.metrics import stage_metric_columns
from vigil.operators.records import flatten_payload
from vigil.operators.silence import last_closed_window, missing_test_payload, window_starts
from vigil.plans.lateness import AS_OF as EVENT_AS_OF
from vigil.plans.lateness import GRACE_MS
from vigil.plans.missing_test import ARRIVAL_AS_OF
from vigil.schemas import ARRIVALS, EVENT_TIMES, TABLE_SCHEMAS
from vigil.session import new_work_dir
from vigil.sources import read_panel_events, read_table, stream_table
from vigil.streaming import processors as P
from vigil.streaming.runner import follow, latest_updates, read_appended, replay, run

WATERMARK_DELAY = "10 minutes"
RECORD_COLS = ["key", "ms", "partition", "offset"]


def _ship_processors() -> None:
    """Serialise the processor and rule modules by value: the driver-side Python
    runner that validates stateful processors does not see files added with
    ``addPyFile``."""
    from pyspark import cloudpickle

    from vigil.functions import rules

    for module in (P, rules):
        cloudpickle.register_pickle_by_value(module)


# Groups that the keys of a stateful stream, and a day's windows of a counting one, are dealt into.
# Checkpoints keep state by them, so they must stay as they are.
KEY_BUCKETS = 256
WINDOW_BUCKETS = 32


def stateful(df: DataFrame, processor, schema: str, time_mode: str = "None", by: tuple = ("bucket",),
             hashed: tuple = ("key",), buckets: int = KEY_BUCKETS) -> DataFrame:
    """The output of a processor on ``df``, grouped ``by`` columns; ``bucket`` is a hash of the columns ``hashed``."""
    _ship_processors()
    if "bucket" in by:
        df = df.withColumn("bucket", F.pmod(F.hash(*hashed), F.lit(buckets)))
    return df.groupBy(*by).transformWithStateInPandas(
        statefulProcessor=processor, outputStructType=schema, outputMode="Append",
        timeMode=time_mode)


def _arrival(stream: DataFrame) -> DataFrame:
    return (stream.filter(F.col("key").isNotNull())
                  .select("key", arrival_ms("timestamp").alias("ms"), "partition", "offset"))


def _heartbeats(watermark_col: str, as_of_ms: int):
    """Key-less heartbeat rows past ``as_of``.  The condition names the watermark
    column, so the optimiser cannot push it (or the filter holding it) below the
    watermark operator, which must see the heartbeat to advance event time."""
    return F.col("key").isNull() & (F.col(watermark_col) > ms_to_ts(F.lit(as_of_ms)))


def _event_time(stream: DataFrame, as_of=EVENT_AS_OF, payload_key: bool = False,
                keep: tuple = (), heartbeat_col: str | None = None) -> DataFrame:
    lo, hi = epoch_ms(EVENT_TIME_FLOOR), epoch_ms(as_of)
    ms = F.col("panelEvent.sdKey.timestampEvent")
    valid = F.col("key").isNotNull() & ms.isNotNull() & (ms >= lo) & (ms <= hi)
    if heartbeat_col:
        valid = valid | _heartbeats(heartbeat_col, hi)
    s = stream.filter(valid)
    key = F.when(F.col("key").isNotNull(), installation_key() if payload_key else F.col("key"))
    return s.select(key.alias("key"), ms.alias("ms"), "partition", "offset", "panelEvent", *keep)


def held_records(stream: DataFrame, partitions: list[int], key: Column | None = None) -> DataFrame:
    """Arrival-time records for a rule that waits for the slowest partition, with the clock's ticks."""
    s = slowest_partition_time(stream, partitions)
    # Naming the watermark column keeps the filter above the watermarks, which must see the ticks.
    tick = (F.col("partition") < 0) & F.col("event_time").isNotNull()
    s = s.select((F.col("key") if key is None else key).alias("key"), arrival_ms("timestamp").alias("ms"), "partition", "offset", "event_time")
    return s.where(F.col("key").isNotNull() | tick)


def held_replay(spark: SparkSession, folder: str, table: str, place: dict, schema=ARRIVALS) -> tuple[DataFrame, list[int]]:
    """A replay that ends with a clock tick an hour after the last record, and its topic's partitions."""
    found = read_table(spark, folder, table).agg(F.max(arrival_ms("timestamp")).alias("last"), F.collect_set("partition").alias("partitions")).first()
    stream = replay(spark, folder, table, heartbeat_ms=(found["last"] or 0) + HOUR_MS, schema=schema, **place)
    return stream, sorted(found["partitions"]) or [0]


# --- sliding, tumbling and hopping excess ---------------------------------------------

SLIDING_OUT = "key string, ms bigint, n int, escalated boolean"


def build_sliding_excess(stream: DataFrame, window_ms=HOUR_MS, threshold=20,
                         repeat_window_ms=7 * DAY_MS, repeat_threshold=2) -> DataFrame:
    proc = P.SlidingExcessProcessor(window_ms, threshold, repeat_window_ms, repeat_threshold)
    return stateful(_arrival(stream), proc, SLIDING_OUT)


def signal_excess_sliding_stream(spark: SparkSession, folder: str, **place) -> DataFrame:
    """Burst alerts with escalation; the sink holds each alert's message under its installation key."""
    alerts = build_sliding_excess(replay(spark, folder, "panel_events", schema=ARRIVALS, **place))
    r = read_appended(spark, run(alerts.withColumn("message", flag_message("escalated")), "sliding-stream", **place))
    return r.select("key", ms_to_ts("ms").alias("ts"), "n", "escalated", "message")


def burst_alerts_stream(spark: SparkSession, folder: str, **place) -> DataFrame:
    proc = P.SlidingExcessProcessor(HOUR_MS, 20)
    records = _arrival(replay(spark, folder, "panel_events", schema=ARRIVALS, **place))
    out = run(stateful(records, proc, SLIDING_OUT), "burst-stream", **place)
    return read_appended(spark, out).select("key", ms_to_ts("ms").alias("ts"), "n")


THRESHOLD_OUT = ("key string, window_start_ms bigint, ms bigint, partition int, offset bigint, "
                 "is_first boolean")


def build_window_threshold(stream: DataFrame, partitions: list[int], size_ms=HOUR_MS, threshold=20, cooldown_ms=None,
                           payload_key: bool = False) -> DataFrame:
    """Alerts at the ``threshold``-th record of a key and window, once every partition has passed its time.

    Run it with :func:`run_by_slowest_partition`.
    """
    key = F.when(F.col("panelEvent.sdKey").isNotNull(), installation_key()) if payload_key else None
    rule = P.HeldProcessor(P.WindowThresholdProcessor(size_ms, threshold, cooldown_ms))
    return stateful(held_records(stream, partitions, key), rule, THRESHOLD_OUT, "EventTime")


def _hour(start: str = "window_start_ms") -> list[Column]:
    return [ms_to_ts(start).alias("window_start"), ms_to_ts(F.col(start) + HOUR_MS).alias("window_end")]


def window_threshold_alerts_stream(spark: SparkSession, folder: str, **place) -> DataFrame:
    alerts = build_window_threshold(*held_replay(spark, folder, "panel_events", place))
    r = read_appended(spark, run_by_slowest_partition(alerts, "threshold-stream", **place))
    return r.select("key", *_hour(), ms_to_ts("ms").alias("ts"), "partition", "offset")


def signal_excess_tumbling_stream(spark: SparkSession, folder: str, **place) -> DataFrame:
    """Hourly alerts tagged by cooldown; the sink holds each alert's message."""
    alerts = build_window_threshold(*held_replay(spark, folder, "panel_events", place, EVENT_TIMES), HOUR_MS, 20, DAY_MS, True)
    alerts = alerts.withColumn("message", first_repeat_message("key", "is_first"))
    r = read_appended(spark, run_by_slowest_partition(alerts, "tumbling-stream", **place))
    return r.select("key", *_hour(), ms_to_ts("ms").alias("ts"), "is_first", "message")


WINDOW_COUNTS_OUT = "key string, window_start_ms bigint, n bigint"


def count_windows(records: DataFrame, size_ms: int, advance_ms: int | None, forget: bool = False) -> DataFrame:
    """Run the counting rule on records grouped by day, so that new ones leave the state of other days alone, and by hash.

    Each record goes to the spans of window starts that its windows lie in: mostly one, however many windows there are.
    """
    step_ms = advance_ms or size_ms
    if size_ms % step_ms:
        raise ValueError("window size must be a multiple of the advance")
    span_ms = math.ceil(HOUR_MS / size_ms) * size_ms
    span_of = lambda start: F.floor(start / F.lit(span_ms))
    first = floor_to("ms", step_ms) - (size_ms - step_ms)
    spans = records.withColumn("span", F.explode(F.sequence(span_of(first), span_of(F.col("ms")))))
    spans = spans.withColumn("day", F.floor(F.col("span") * span_ms / DAY_MS))
    rule = P.WindowCountProcessor(size_ms, step_ms, span_ms, forget)
    return stateful(spans, rule, WINDOW_COUNTS_OUT, "EventTime" if forget else "None", ("day", "bucket"), ("key", "span"), WINDOW_BUCKETS)


def build_window_counts(records: DataFrame, size_ms: int, advance_ms: int | None = None) -> DataFrame:
    """Growing counts ``key, window_start_ms, n`` of canonical records per key and window.

    Re-delivered records are known by their offsets, whatever the order in which the
    partitions arrive; each micro-batch emits the windows that it touched.
    """
    return count_windows(records, size_ms, advance_ms)


def build_arrival_counts(stream: DataFrame, partitions: list[int], size_ms: int, advance_ms: int | None = None) -> DataFrame:
    """Growing counts as in :func:`build_window_counts`, on arrival time.

    A window's state goes once every partition has passed its end.  Run it with
    :func:`run_by_slowest_partition`.
    """
    return count_windows(held_records(stream, partitions), size_ms, advance_ms, forget=True)


def _final_counts(spark: SparkSession, out: str) -> DataFrame:
    """The last, which is the largest, of the growing counts of each window in a sink."""
    r = read_appended(spark, out)
    return r.groupBy("key", "window_start_ms").agg(F.max("n").alias("n"))


def signal_excess_hopping_stream(spark: SparkSession, folder: str, **place) -> DataFrame:
    """Highest multiple of 5 that a key's count reached in any hopping window on event
    time: ``key, peak``.  The sink holds the counts of 5 and more."""
    s = _event_time(replay(spark, folder, "panel_events", schema=EVENT_TIMES, **place)).select(*RECORD_COLS)
    reached = build_window_counts(s, 5 * MINUTE_MS, MINUTE_MS).where("n >= 5")
    # Counts only grow, so each key's greatest is the last one of its window.
    peak = F.max(F.floor(F.col("n") / 5) * 5).cast("bigint")
    return read_appended(spark, run(reached, "hopping-stream", **place)).groupBy("key").agg(peak.alias("peak"))


def build_peaks(stream: DataFrame, partitions: list[int], size_ms: int = HOUR_MS) -> DataFrame:
    """Each rise of a key's greatest count per window: ``key, peak``.  Run it with :func:`run_by_slowest_partition`."""
    rule = P.HeldProcessor(P.PeakProcessor(size_ms))
    return stateful(held_records(stream, partitions), rule, "key string, peak bigint", "EventTime")


def max_per_key_stream(spark: SparkSession, folder: str, **place) -> DataFrame:
    """Each key's greatest hourly count, the last and largest of its rises: ``key, peak``."""
    peaks = build_peaks(*held_replay(spark, folder, "panel_events", place))
    r = read_appended(spark, run_by_slowest_partition(peaks, "max-per-key-stream", **place))
    return r.groupBy("key").agg(F.max("peak").alias("peak"))


# --- delivered alerts -----------------------------------------------------------------

DELIVERED_OUT = "key string, partition int, offset bigint, ms bigint, flag boolean"


def build_delivered(stream: DataFrame, partitions: list[int], rule: str, window_ms: int) -> DataFrame:
    """Delivered alerts with the ``flag`` of a rule, ``escalate`` or ``cooldown``.

    A key's state is cleared when its window or cooldown is over.  Run it with
    :func:`run_by_slowest_partition`.
    """
    held = P.HeldProcessor(P.DeliveredAlertProcessor(rule, window_ms, 2))
    return stateful(held_records(stream, partitions), held, DELIVERED_OUT, "EventTime")


def escalate_repeats_stream(spark: SparkSession, folder: str, **place) -> DataFrame:
    alerts = build_delivered(*held_replay(spark, folder, "excess_alerts", place), "escalate", 7 * DAY_MS)
    r = read_appended(spark, run_by_slowest_partition(alerts, "escalate-stream", **place))
    return r.select("key", "partition", "offset", ms_to_ts("ms").alias("ts"), F.col("flag").alias("escalated"))


def tag_first_repeat_stream(spark: SparkSession, folder: str, **place) -> DataFrame:
    alerts = build_delivered(*held_replay(spark, folder, "excess_alerts", place), "cooldown", DAY_MS)
    r = read_appended(spark, run_by_slowest_partition(alerts, "cooldown-stream", **place))
    return r.select("key", "partition", "offset", ms_to_ts("ms").alias("ts"), F.col("flag").alias("is_first"),
                    first_repeat_message("key", "flag").alias("message"))


# --- silence --------------------------------------------------------------------------

SILENCE_OUT = "key string, alert_ms bigint, last_ms bigint"


def slowest_partition_time(stream: DataFrame, partitions: list[int], time: Column | None = None,
                            delay: str = WATERMARK_DELAY) -> DataFrame:
    """Add ``event_time`` (``timestamp``, or ``time``), whose watermark follows the topic partition that is furthest behind.

    Each partition has a watermark of its own, which heartbeats (``partition < 0``) move too,
    and Spark goes by the lowest.  A partition without a record yet holds event time back.
    """
    # Each watermark copies all columns of a row, which takes less time while they are one.
    stream = stream.select(F.struct("*").alias("record"), "partition", (F.col("timestamp") if time is None else time).alias("time"))
    for partition in partitions:
        own = F.col("partition").isin(partition) | (F.col("partition") < 0)
        stream = stream.withColumn("event_time", F.when(own, F.col("time"))).withWatermark("event_time", delay)
    return stream.select("record.*", "event_time")


def build_silence_alerts(stream: DataFrame, partitions: list[int], as_of=ARRIVAL_AS_OF) -> DataFrame:
    """Arrival-time silence alerts ``key, alert_ms, last_ms`` of a stream of all ``partitions``.

    An alert is raised once every partition has passed its time, so partitions may lag
    behind each other by any time.  Run it with :func:`run_by_slowest_partition`.
    """
    hi = epoch_ms(as_of)
    s = slowest_partition_time(stream, partitions)
    real = F.col("key").isNotNull() & (F.col("timestamp") <= ms_to_ts(F.lit(hi)))
    s = (s.filter(real | _heartbeats("event_time", hi))
          .select("key", arrival_ms("timestamp").alias("ms"), "partition", "offset", "event_time"))
    return stateful(s, P.SilenceProcessor(DAY_MS, hi), SILENCE_OUT, "EventTime")


def topic_partitions(table: DataFrame) -> list[int]:
    """The partitions of a topic that a table holds records of."""
    found = table.select("partition").where("partition is not null").distinct().collect()
    return sorted(row["partition"] for row in found) or [0]


@contextmanager
def slowest_partition_settings(spark: SparkSession):
    """Settings that a stream with a watermark for each partition must be started with.

    Spark allows several watermarks in a row only to queries with one stateful operator.
    """
    settings = {"spark.sql.streaming.statefulOperator.allowMultiple": "false",
                "spark.sql.streaming.multipleWatermarkPolicy": "min"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def run_by_slowest_partition(stream: DataFrame, name: str, **options) -> str:
    """:func:`~vigil.streaming.runner.run` a stream with a watermark for each partition."""
    with slowest_partition_settings(stream.sparkSession):
        return run(stream, name, **options)


def silence_alerts_stream(spark: SparkSession, folder: str, as_of=ARRIVAL_AS_OF, **place) -> DataFrame:
    """Arrival-time silence alerts; a heartbeat at ``as_of`` plus the watermark delay
    drives event time to ``as_of`` after the last record so pending timers fire."""
    s = replay(spark, folder, "panel_events", heartbeat_ms=epoch_ms(as_of) + 10 * MINUTE_MS, schema=ARRIVALS, **place)
    alerts = build_silence_alerts(s, topic_partitions(read_panel_events(spark, folder)), as_of)
    r = read_appended(spark, run_by_slowest_partition(alerts, "silence-stream", **place))
    return r.select("key", ms_to_ts("alert_ms").alias("ts"), ms_to_ts("last_ms").alias("last_seen"))


# Events arrive up to about 8 hours after their time.
EVENT_TIME_LATENESS_MS = 9 * HOUR_MS
ALERT_FIELDS = ("channel", "country", "eventType", "installationId")


def alert_fields(event: str = "panelEvent") -> list[Column]:
    """The fields of the silence alert record that a panel event fills, as in ``ALERT_FIELDS``."""
    parameters = missing_test_payload(event)["parameters"]
    return [parameters[name].alias(name) for name in ALERT_FIELDS]


def alert_record() -> Column:
    """The silence alert record made of the columns ``ALERT_FIELDS``."""
    event = F.struct(F.col("channel").alias("channelComm"), F.col("eventType").alias("devType"), F.struct(
        F.col("country").alias("idCountry"), F.col("installationId").alias("idInstallation")).alias("sdKey"))
    return missing_test_payload(event)


def build_missing_test_alerts(stream: DataFrame, partitions: list[int], as_of=EVENT_AS_OF,
                              lateness_ms: int = EVENT_TIME_LATENESS_MS) -> DataFrame:
    """Event-time silence alerts ``key, alert_ms, last_ms`` with the fields of their record.

    An alert is raised once every partition has passed its time by ``lateness_ms`` on arrival
    time, as panels stamp events themselves and some arrive hours late.  Run it with
    :func:`run_by_slowest_partition`.
    """
    hi = epoch_ms(as_of)
    ms = F.col("panelEvent.sdKey.timestampEvent")
    # Watermarks copy each row once for every partition, so the wide payload ends below them.
    s = stream.select(F.when(F.col("key").isNotNull(), installation_key()).alias("key"), ms.alias("ms"), "partition", "offset",
                      "timestamp", *alert_fields())
    s = slowest_partition_time(s, partitions)
    real = F.col("key").isNotNull() & F.col("ms").between(epoch_ms(EVENT_TIME_FLOOR), hi)
    s = s.where(real | _heartbeats("event_time", hi)).select(*RECORD_COLS, "event_time", *ALERT_FIELDS)
    out = SILENCE_OUT + "".join(f", {name} string" for name in ALERT_FIELDS)
    return stateful(s, P.SilenceProcessor(DAY_MS, hi, ALERT_FIELDS, lateness_ms), out, "EventTime")


def missing_test_timer_stream(spark: SparkSession, folder: str, as_of=EVENT_AS_OF,
                              lateness_ms: int = EVENT_TIME_LATENESS_MS, **place) -> DataFrame:
    """Event-time missing-test alerts with the alert record of the last event."""
    s = replay(spark, folder, "panel_events", heartbeat_ms=epoch_ms(as_of) + lateness_ms + HOUR_MS, schema=EVENT_TIMES, **place)
    alerts = build_missing_test_alerts(s, topic_partitions(read_panel_events(spark, folder)), as_of, lateness_ms)
    r = read_appended(spark, run_by_slowest_partition(alerts, "missing-test-stream", **place))
    return r.select("key", ms_to_ts("alert_ms").alias("ts"), ms_to_ts("last_ms").alias("last_seen"), alert_record().alias("alert"))


def build_accepted_records(stream: DataFrame, size_ms: int = MINUTE_MS, grace_ms: int = GRACE_MS) -> DataFrame:
    """Event-time records that arrive before their window closes: ``key, ms, partition, offset, stream_ms``.

    ``stream_ms`` is the greatest event time that the record's topic partition has had.  Each
    partition goes by its own, so partitions may lag behind each other by any time.
    """
    s = _event_time(stream, keep=("timestamp",), heartbeat_col="timestamp").where("key is not null or partition < 0")
    ms = F.when(F.col("partition") < 0, arrival_ms("timestamp")).otherwise(F.col("ms"))
    return stateful(s.select("key", ms.alias("ms"), "partition", "offset"), P.StreamTimeProcessor(size_ms, grace_ms),
                "key string, ms bigint, partition int, offset bigint, stream_ms bigint", by=("partition",))


def _accepted(spark: SparkSession, folder: str, name: str, heartbeat_ms: int | None = None) -> DataFrame:
    """Run the lateness rule over the event table and stream what it accepts."""
    records = replay(spark, folder, "panel_events", heartbeat_ms=heartbeat_ms, schema=EVENT_TIMES)
    out = run(build_accepted_records(records), name)
    return follow(spark, out, "key string, ms bigint, partition int, offset bigint, stream_ms bigint")


def build_silent_windows(accepted: DataFrame, partitions: list[int], size_ms: int = MINUTE_MS, grace_ms: int = GRACE_MS,
                         as_of=EVENT_AS_OF) -> DataFrame:
    """Spans of silent windows ``key, first_start_ms, last_start_ms`` of a stream of accepted records.

    Run it with :func:`run_by_slowest_partition`.
    """
    s = slowest_partition_time(accepted, partitions, ms_to_ts("stream_ms"), f"{grace_ms} milliseconds")
    return stateful(s.select(*RECORD_COLS, "event_time"), P.SilentWindowProcessor(size_ms, last_closed_window(size_ms, grace_ms, as_of)),
                "key string, first_start_ms bigint, last_start_ms bigint", "EventTime")


def missing_test_windows_stream(spark: SparkSession, folder: str, as_of=EVENT_AS_OF) -> DataFrame:
    """Silent one-minute windows on event time, closed when the slowest partition has passed them."""
    accepted = _accepted(spark, folder, "accepted-for-silence", epoch_ms(as_of) + HOUR_MS)
    spans = build_silent_windows(accepted, topic_partitions(read_panel_events(spark, folder)), as_of=as_of)
    r = read_appended(spark, run_by_slowest_partition(spans, "silent-windows-stream"))
    r = window_starts(r, "first_start_ms", "last_start_ms", MINUTE_MS)
    return r.select("key", ms_to_ts("window_start_ms").alias("window_start"),
                    ms_to_ts(F.col("window_start_ms") + MINUTE_MS).alias("window_end"),
                    F.lit(0).cast("bigint").alias("n"))


# --- aggregations ---------------------------------------------------------------------

def _windows(counts: DataFrame, size_ms: int) -> DataFrame:
    return counts.select("key", ms_to_ts("window_start_ms").alias("window_start"),
                         ms_to_ts(F.col("window_start_ms") + size_ms).alias("window_end"), "n")


def tumbling_count_stream(spark: SparkSession, folder: str, **place) -> DataFrame:
    """Records per key and clock hour of arrival: ``key, window_start, window_end, n``."""
    s = build_arrival_counts(*held_replay(spark, folder, "panel_events", place), HOUR_MS)
    return _windows(_final_counts(spark, run_by_slowest_partition(s, "tumbling-count-stream", **place)), HOUR_MS)


def hopping_count_stream(spark: SparkSession, folder: str, **place) -> DataFrame:
    """Records per key and 5-minute window, one beginning each minute: ``key, window_start, window_end, n``."""
    s = build_arrival_counts(*held_replay(spark, folder, "panel_events", place), 5 * MINUTE_MS, MINUTE_MS)
    return _windows(_final_counts(spark, run_by_slowest_partition(s, "hopping-count-stream", **place)), 5 * MINUTE_MS)


def last_seen_stream(spark: SparkSession, folder: str, as_of=EVENT_AS_OF, **place) -> DataFrame:
    """Latest event per installation, maintained by a streaming ``max_by`` aggregate."""
    from vigil.operators.records import payload_columns

    s = _event_time(replay(spark, folder, "panel_events", **place), as_of, payload_key=True)
    best = F.max_by(F.struct("ms", "partition", "offset", "panelEvent"),
                    F.struct("ms", "partition", "offset"))
    agg = s.groupBy("key").agg(best.alias("_last")).select("key", "_last.*")
    out = run(agg, "last-seen-stream", mode="update", **place)
    r = latest_updates(spark, out, ["key"])
    return r.select("key", ms_to_ts("ms").alias("ts"), "partition", "offset", *payload_columns())


def drop_late_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Records that arrive before their one-minute window closes (10 s grace)."""
    records = replay(spark, folder, "panel_events", schema=EVENT_TIMES)
    return _accepted_rows(run(build_accepted_records(records), "drop-late-stream"), spark)


def _accepted_rows(out: str, spark: SparkSession) -> DataFrame:
    return read_appended(spark, out).select("key", "partition", "offset", ms_to_ts("ms").alias("ts"))


def build_final_counts(accepted: DataFrame, partitions: list[int], size_ms: int = MINUTE_MS, grace_ms: int = GRACE_MS) -> DataFrame:
    """Counts of accepted records per key and window, emitted once, when every partition has passed
    the window's end by the grace.  Run it with :func:`run_by_slowest_partition`."""
    s = slowest_partition_time(accepted, partitions, ms_to_ts("stream_ms"), f"{grace_ms} milliseconds")
    # This watermark follows the fastest partition, so it never is the lowest; it names the column of the windows.
    s = s.withColumn("ts", ms_to_ts("ms")).withWatermark("ts", f"{grace_ms} milliseconds")
    counts = s.groupBy("key", F.window("ts", f"{size_ms} milliseconds").alias("window")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select("key", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "n")


def final_window_counts_stream(spark: SparkSession, folder: str, as_of=EVENT_AS_OF) -> DataFrame:
    """One-minute counts emitted once, when their window is closed (10 s grace) by ``as_of``."""
    accepted = _accepted(spark, folder, "accepted-for-counts", epoch_ms(as_of) + HOUR_MS)
    counts = build_final_counts(accepted, topic_partitions(read_panel_events(spark, folder)))
    closed = F.col("window_end") <= ms_to_ts(F.lit(epoch_ms(as_of) - GRACE_MS))
    return read_appended(spark, run_by_slowest_partition(counts, "final-counts-stream")).where(F.col("key").isNotNull() & closed)


# --- ingest, copies and metrics -------------------------------------------------------

def ingest_stream(records: DataFrame, out_dir: str, checkpoint: str | None = None):
    """Continuously decode records into ``events``, ``alerts`` and ``quarantine`` folders.

    Each micro-batch is decoded once (persisted) and written to per-batch folders, so
    a batch re-run after a restart overwrites its own output instead of repeating it.
    Partitions deliver in offset order, so a record that is not beyond the last offset of
    its partition in earlier batches is a re-delivery; those offsets are kept in ``offsets``.
    """
    import os

    record = ["topic", "partition", "offset"]
    offsets = os.path.join(out_dir, "offsets")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.dropDuplicates(record)
        if batch_id > 0:
            done = (spark.read.schema("topic string, partition int, last bigint, _batch bigint").parquet(offsets)
                         .where(F.col("_batch") < batch_id).groupBy("topic", "partition").agg(F.max("last").alias("last")))
            batch = batch.join(done, ["topic", "partition"], "left").where(
                F.col("last").isNull() | (F.col("offset") > F.col("last"))).drop("last")
        d = codec.decode_records(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            ev = flatten_payload(codec.good_events(d), [F.col("key").cast("string").alias("key"),
                                                        "topic", "partition", "offset", "timestamp"])
            ev.write.mode("overwrite").parquet(os.path.join(out_dir, "events", f"_batch={batch_id}"))
            (codec.good_alerts(d).select(F.col("key").cast("string").alias("key"), "topic", "partition",
                                         "offset", "timestamp", "alert")
                .write.mode("overwrite").parquet(os.path.join(out_dir, "alerts", f"_batch={batch_id}")))
            (codec.split_corrupt(d)[1].select("topic", "partition", "offset", "timestamp", "key", "value",
                                              "reason")
                .write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine", f"_batch={batch_id}")))
            (d.groupBy("topic", "partition").agg(F.max("offset").alias("last"))
                .write.mode("overwrite").parquet(os.path.join(offsets, f"_batch={batch_id}")))
        finally:
            d.unpersist()

    writer = records.writeStream.option("checkpointLocation", checkpoint or out_dir + "-checkpoint")
    return writer.trigger(availableNow=True).foreachBatch(write_batch).start()


def ingest_panel_records_stream(spark: SparkSession, folder: str) -> DataFrame:
    out_dir = new_work_dir(spark, "ingest-stream")
    q = ingest_stream(replay(spark, folder, "panel_records"), out_dir)
    q.awaitTermination()
    return spark.read.parquet(out_dir + "/events").drop("_batch")


def copy_stream(source: DataFrame, table: str, location: str) -> None:
    """Insert what ``source`` has, and has not given before, into ``table``, which is made at ``location`` if missing."""
    spark = source.sparkSession
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, path=location, source="parquet", schema=source.schema)
    writer = source.writeStream.option("checkpointLocation", location + "-checkpoint").trigger(availableNow=True)
    writer.toTable(table).awaitTermination()


def copy_demo_orders_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Create a table with the demo orders' schema and stream every row into it."""
    location, stage = new_work_dir(spark, "demo-orders-stream"), new_work_dir(spark, "demo-orders-replay")
    name = "demo_orders_stream_" + location.rsplit("-", 1)[-1]
    read_table(spark, folder, "demo_orders").write.parquet(stage)
    copy_stream(stream_table(spark, stage, TABLE_SCHEMAS["demo_orders"], files_per_batch=1), name, location)
    return spark.table(name)


def tap_stream(stream: DataFrame, out: str) -> None:
    """Pass all rows on to ``rows`` under ``out``, unchanged, with the metrics of each micro-batch in ``metrics``.

    Both are written in one pass, and a micro-batch that is repeated after a stop replaces its own output.
    """
    def pass_on(batch: DataFrame, batch_id: int) -> None:
        seen = Observation()
        batch.observe(seen, *stage_metric_columns()).write.mode("overwrite").parquet(f"{out}/rows/_batch={batch_id}")
        metrics = batch.sparkSession.createDataFrame([seen.get], "rows long, min_ts timestamp, max_ts timestamp")
        metrics.write.mode("overwrite").parquet(f"{out}/metrics/_batch={batch_id}")

    writer = stream.writeStream.option("checkpointLocation", out + "-checkpoint").trigger(availableNow=True)
    writer.foreachBatch(pass_on).start().awaitTermination()


def stage_metrics_stream(spark: SparkSession, folder: str, stage: str = "panel_events", out: str | None = None) -> DataFrame:
    """Tap the event stream: rows passed and their time range, summed over micro-batches."""
    out = out or new_work_dir(spark, "stage-metrics-stream")
    tap_stream(replay(spark, folder, "panel_events"), out)
    return spark.read.parquet(f"{out}/metrics").agg(
        F.lit(stage).alias("stage"), F.sum("rows").alias("rows"), F.min("min_ts").alias("min_ts"), F.max("max_ts").alias("max_ts"))


def fan_out_stream(stream: DataFrame, sinks: dict, checkpoint: str, trigger: dict | None = None):
    """Deliver every micro-batch of ``stream`` to several sinks, reading it once.

    ``sinks`` maps names to ``"print"``, ``"discard"`` or record-sink dicts, as in
    :func:`vigil.operators.sinks.fan_out`; each batch is persisted while it is
    delivered.  Returns the started query; per-batch sink counts are published as
    observed metrics under ``fan_out``.
    """
    from vigil.operators.sinks import fan_out

    def deliver(batch: DataFrame, batch_id: int) -> None:
        fan_out(batch, sinks)

    seen = stream.observe("fan_out", F.count(F.lit(1)).alias("rows"))
    writer = seen.writeStream.option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).foreachBatch(deliver).start()
