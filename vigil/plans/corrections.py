"""Put published silence alerts right once late records are in.

The live timer alerts without the records that come later than it waits.  The batch timer
counts every record, so what differs between the two is to be withdrawn or added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.keys import installation_key, ms_to_ts
from vigil.operators.records import drop_null_keys, with_event_time
from vigil.operators.sinks import publish, text_records
from vigil.plans.missing_test import AS_OF, TIMEOUT_MS, missing_test_alerts
from vigil.sources import read_panel_events
from vigil.streaming.jobs import EVENT_TIME_LATENESS_MS, missing_test_timer_stream


def silence_corrections(published: DataFrame, events: DataFrame, as_of=AS_OF, timeout_ms: int = TIMEOUT_MS) -> DataFrame:
    """Alerts to withdraw and to add: ``key, ts, last_seen, correction, late_record_at``.

    ``published`` has ``key, ts, last_seen``.  ``late_record_at`` is when the first record
    arrived that proves a withdrawn alert false; it is null for an added one.
    """
    held = published.select("key", F.unix_millis("ts").alias("ms"), F.unix_millis("last_seen").alias("held_last"))
    true = missing_test_alerts(events, as_of, timeout_ms).select("key", F.col("alert_ms").alias("ms"), F.col("last_ms").alias("true_last"))
    differing = held.join(true, ["key", "ms"], "full").where("held_last is null or true_last is null")
    wrong = differing.select("key", "ms", F.coalesce("held_last", "true_last").alias("last_ms"), F.col("true_last").isNull().alias("withdrawn"))

    # An alert with a record in the timeout before it is false.  So records are looked for in
    # the timeouts of alerts to withdraw alone, which hardly overlap, by the one or two slices
    # of time that each touches; that spreads busy keys.
    slice_of = lambda ms: F.floor(ms / F.lit(timeout_ms))
    silent_from = F.col("ms") - timeout_ms
    silences = wrong.where("withdrawn").select(
        "key", "ms", F.explode(F.array_distinct(F.array(slice_of(silent_from + 1), slice_of(F.col("ms"))))).alias("slice"))
    records = with_event_time(drop_null_keys(events), as_of).select(
        installation_key().alias("key"), slice_of(F.col("ms")).alias("slice"), F.col("ms").alias("record_ms"), "timestamp")
    found = records.join(silences, ["key", "slice"]).where((F.col("record_ms") > silent_from) & (F.col("record_ms") <= F.col("ms")))
    found = found.groupBy("key", "ms").agg(F.min("timestamp").alias("late_record_at"))

    # A record proves all later alerts of the same silence false too.
    same_silence = Window.partitionBy("key", "last_ms", "withdrawn").orderBy("ms")
    proved = wrong.join(found, ["key", "ms"], "left").withColumn("late_record_at", F.min("late_record_at").over(same_silence))
    # A late record can make the timer publish the same moment again, with another last event.
    once = proved.groupBy("key", "ms", "withdrawn").agg(F.min(F.struct("last_ms", "late_record_at")).alias("alert"))
    return once.select("key", ms_to_ts("ms").alias("ts"), ms_to_ts("alert.last_ms").alias("last_seen"),
                       F.when(F.col("withdrawn"), F.lit("withdrawn")).otherwise("added").alias("correction"), "alert.late_record_at")


def correct_silence_alerts(spark: SparkSession, folder: str, as_of=AS_OF, lateness_ms: int = EVENT_TIME_LATENESS_MS,
                           sink: dict | None = None) -> DataFrame:
    """Corrections of the live timer's alerts, which waits ``lateness_ms`` for late records.

    Each is also written to ``sink`` (by default a new folder) as JSON keyed by its
    installation.  A folder keeps the ids of what it got, so a repeated run adds nothing and
    one after a stop adds the rest.
    """
    published = missing_test_timer_stream(spark, folder, as_of, lateness_ms)
    out = silence_corrections(published, read_panel_events(spark, folder), as_of)
    message = F.to_json(F.struct("correction", "ts", "last_seen", "late_record_at"), {"timeZone": "UTC"})
    return publish(out, lambda rows: text_records(rows.withColumn("message", message), "key", "message", "alert_id"),
                   sink, "silence-corrections")
