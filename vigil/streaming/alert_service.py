"""The live alerting service: one stream of raw records, two rules, a topic for each kind of alert.

Each record is decoded once and handed to the rules that it concerns: signal bursts, by record
key and arrival time, and silence, by installation and event time.  Both wait until the slowest
topic partition has passed a time before they judge it, so alerts are right however far
partitions lie apart.  Records that cannot be decoded go to a topic of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigil.functions.formats import utf8_bytes
from vigil.functions.keys import DAY_MS, EVENT_TIME_FLOOR, HOUR_MS, arrival_ms, epoch_ms, event_ms, installation_key, ms_to_ts
from vigil.operators import codec
from vigil.plans.missing_test import AS_OF
from vigil.sources import read_panel_records
from vigil.streaming import processors as P
from vigil.streaming.jobs import (
    ALERT_FIELDS,
    EVENT_TIME_LATENESS_MS,
    WATERMARK_DELAY,
    alert_fields,
    alert_record,
    run_by_slowest_partition,
    slowest_partition_settings,
    slowest_partition_time,
    stateful,
)
from vigil.streaming.runner import read_appended, replay

EXCESS_TOPIC, SILENCE_TOPIC, DEAD_LETTER_TOPIC = "excess-alerts", "silence-alerts", "undecodable-records"

# Topic partitions are numbered across topics: so many numbers for each.
PARTITIONS_PER_TOPIC = 100_000

_RAW = ("raw_key", "raw_value")
_OUTPUT = ("rule string, key string, ms bigint, alert_ms bigint, escalated boolean, raw_key binary, raw_value binary, reason string, "
           + ", ".join(f"{name} string" for name in ALERT_FIELDS))
_COLUMNS = [column.split()[0] for column in _OUTPUT.split(", ")]


def partition_number(topics: list[str]) -> Column:
    """One number for each partition of ``topics``, in order of topic and partition."""
    index = F.array_position(F.lit(sorted(topics)), F.col("topic")) - 1
    return F.when(F.col("partition") < 0, F.col("partition")).otherwise(
        index * PARTITIONS_PER_TOPIC + F.col("partition")).cast("int")


def clock_ticks(spark: SparkSession, every_seconds: int = 60) -> DataFrame:
    """A stream of records that only tell the time, to be united with a live topic.

    They let due silence alerts fire while no record arrives.  A topic that is read in limited
    batches must be caught up with before its clock is added, as ticks say that all earlier
    records have been read.
    """
    ticks = spark.readStream.format("rate").load().where(F.col("value") % every_seconds == 0)
    return ticks.select(F.lit(None).cast("binary").alias("key"), F.lit(None).cast("binary").alias("value"),
                        F.lit(None).cast("string").alias("topic"), F.lit(-1).alias("partition"),
                        F.lit(-1).cast("bigint").alias("offset"), "timestamp", F.lit(0).alias("timestampType"))


def rule_rows(as_of=None) -> Column:
    """What a decoded record means to each rule, as an array of rows.

    Event times after ``as_of``, or more than a day ahead of their arrival, are clock errors.
    """
    def row(rule: str, key: Column, ms: Column, **values: Column) -> Column:
        others = (values.get(name, F.lit(None)).cast("binary" if name in _RAW else "string").alias(name)
                  for name in (*_RAW, "reason", *ALERT_FIELDS))
        return F.struct(F.lit(rule).alias("rule"), key.cast("string").alias("key"), ms.alias("ms"), *others)

    arrival, event_time, reason = arrival_ms("timestamp"), F.col("event_ms"), F.col("reason")
    tick = F.col("partition") < 0
    known = ~tick & reason.isNull() & (F.col("schema_id") == codec.EVENT_SCHEMA_ID) & F.col("key").isNotNull()
    latest = F.lit(epoch_ms(as_of)) if as_of else arrival + DAY_MS
    rows = F.array(
        # No rule listens to the clock; its rows keep ticks from being filtered out before they move the time.
        F.when(tick, row("clock", F.lit(None), arrival)),
        F.when(~tick & reason.isNotNull(), row(
            "undecodable", F.col("partition"), arrival, raw_key=F.col("key"), raw_value=F.col("value"), reason=reason)),
        F.when(known, row("burst", F.col("key"), arrival)),
        F.when(known & event_time.between(epoch_ms(EVENT_TIME_FLOOR), latest), row(
            "silence", F.col("installation"), event_time, **{name: F.col(name) for name in ALERT_FIELDS})))
    return F.filter(rows, lambda r: r.isNotNull())


def build_alert_service(records: DataFrame, topics: list[str], partitions: list[int], as_of=None, timeout_ms: int = DAY_MS,
                        lateness_ms: int = EVENT_TIME_LATENESS_MS, window_ms: int = HOUR_MS, threshold: int = 20,
                        repeat_window_ms: int = 7 * DAY_MS, repeat_threshold: int = 2,
                        delay: str = WATERMARK_DELAY) -> DataFrame:
    """Alerts of a stream of raw records, as records ``topic, key, value, timestamp, reason``.

    ``partitions`` lists the :func:`partition_number` of all topic partitions.  Silence is
    reported up to ``as_of``, or for ever.  Start it with :func:`serve`.
    """
    # Watermarks copy each row once for every partition, so only undecodable values go on with theirs.
    decoded = codec.decode_records(records).select(
        "key", F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        partition_number(topics).alias("partition"), "offset", "timestamp", "schema_id", "reason", event_ms().alias("event_ms"), installation_key().alias("installation"), *alert_fields())
    timed = slowest_partition_time(decoded, partitions, delay=delay)
    rows = timed.select("partition", "offset", "event_time", F.explode(rule_rows(as_of)).alias("row")).select(
        "partition", "offset", "event_time", "row.*")
    rules = {
        "burst": P.HeldProcessor(P.SlidingExcessProcessor(window_ms, threshold, repeat_window_ms, repeat_threshold), "burst"),
        "silence": P.SilenceProcessor(timeout_ms, epoch_ms(as_of) if as_of else None, ALERT_FIELDS, lateness_ms),
        "undecodable": P.DeadLetterProcessor(),
    }
    found = stateful(rows, P.RulesProcessor(rules, _COLUMNS), _OUTPUT, "EventTime", by=("rule", "bucket"))
    silence = F.col("rule") == "silence"
    alerts = codec.encode_alerts(found.withColumn("alert", F.when(silence, alert_record())), out="encoded")
    topic = F.when(silence, SILENCE_TOPIC).when(F.col("rule") == "burst", EXCESS_TOPIC).otherwise(DEAD_LETTER_TOPIC)
    dead = F.col("rule") == "undecodable"
    return alerts.select(
        topic.alias("topic"), F.when(dead, F.col("raw_key")).otherwise(utf8_bytes("key")).alias("key"),
        F.coalesce("encoded", "raw_value", F.col("escalated").cast("string").cast("binary")).alias("value"),
        ms_to_ts(F.coalesce("alert_ms", "ms")).alias("timestamp"), "reason")


def serve(alerts: DataFrame, out: str, checkpoint: str, every: str = "1 minute") -> StreamingQuery:
    """Start the service for good: a micro-batch ``every`` so often, a folder under ``out`` for each topic.

    Started again with the same folders, it goes on where it stopped, and no alert is lost or
    repeated.
    """
    with slowest_partition_settings(alerts.sparkSession):
        writer = alerts.writeStream.option("checkpointLocation", checkpoint).trigger(processingTime=every)
        return writer.partitionBy("topic").format("parquet").start(out)


def numbered_partitions(records: DataFrame) -> tuple[list[str], list[int]]:
    """The topics that a table of records holds, and the numbers of their partitions."""
    found = records.where("topic is not null and partition is not null").select("topic", "partition").distinct().collect()
    topics = sorted({row["topic"] for row in found})
    numbers = sorted(topics.index(row["topic"]) * PARTITIONS_PER_TOPIC + row["partition"] for row in found)
    return topics, numbers or [0]


def publish_alerts_stream(spark: SparkSession, folder: str, as_of=AS_OF, out: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Run the service over the raw record table and return the alert records it publishes.

    Each topic is a folder under ``out``.  With the ``out`` and ``checkpoint`` of an earlier
    run the service goes on where that stopped.
    """
    topics, partitions = numbered_partitions(read_panel_records(spark, folder))
    records = replay(spark, folder, "panel_records", heartbeat_ms=epoch_ms(as_of) + EVENT_TIME_LATENESS_MS + HOUR_MS,
                     checkpoint=checkpoint)
    alerts = build_alert_service(records, topics, partitions, as_of)
    out = run_by_slowest_partition(alerts, "published-alerts", out=out, checkpoint=checkpoint, folders="topic")
    return read_appended(spark, out).where(F.col("topic") != DEAD_LETTER_TOPIC).select("topic", "key", "value", "timestamp")
