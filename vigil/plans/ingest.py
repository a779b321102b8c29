"""Topic ingest and export jobs.

* ingest: read raw records from the earliest offset, decode framed Avro values by
  schema id, and write typed events, decoded alert records and quarantined records
  (with their reason) to three tables;
* export: encode typed events (schema 1) or silence alerts (schema 2) as framed
  values for a topic or folder;
* backfill: run the sliding burst alert on decoded raw records.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.formats import utf8_bytes
from vigil.functions.keys import arrival_ms, ms_to_ts
from vigil.operators import codec, excess
from vigil.operators.records import RAW_RECORD_ID, distinct_records, flatten_payload, parallel_by
from vigil.operators.sinks import append_new, read_back, write_records
from vigil.session import cut_lineage, new_work_dir
from vigil.sources import read_panel_events, read_panel_records

RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def read_panel_record_table(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records exactly as the topic reader hands them over (declared columns)."""
    return read_panel_records(spark, folder).select(*RECORD_COLUMNS)


def decoded_records(records: DataFrame) -> DataFrame:
    """One decoded row per distinct (topic, partition, offset).

    Copies are removed under an explicit hash partitioning of the record id, so the
    Python decoder runs with the cluster's full parallelism.
    """
    spark = records.sparkSession
    return codec.decode_records(distinct_records(records, RAW_RECORD_ID,
                                                 cluster=parallel_by(spark, *RAW_RECORD_ID)))


def _event_rows(decoded: DataFrame, leading) -> DataFrame:
    return flatten_payload(codec.good_events(decoded), leading)


def decode_panel_events(spark: SparkSession, folder: str) -> DataFrame:
    """Schema-1 records as typed events: ``topic, partition, offset, key``, 27 payload
    columns and ``has_payload``."""
    d = decoded_records(read_panel_records(spark, folder))
    return _event_rows(d, ["topic", "partition", "offset", F.col("key").cast("string").alias("key")])


def decode_alert_records(spark: SparkSession, folder: str) -> DataFrame:
    """Schema-2 records as silence alerts: ``topic, partition, offset, key, alert``."""
    d = decoded_records(read_panel_records(spark, folder))
    return codec.good_alerts(d).select("topic", "partition", "offset",
                                       F.col("key").cast("string").alias("key"), "alert")


def split_corrupt_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records that cannot be decoded, with the first reason that applies, as written to
    the quarantine table."""
    d = decoded_records(read_panel_records(spark, folder))
    _, bad = codec.split_corrupt(d)
    return cut_lineage(bad.select("topic", "partition", "offset", "key", "value", "reason"), "quarantine")


def ingest(records: DataFrame, out_dir: str) -> dict:
    """Decode ``records`` once and write ``events``, ``alerts`` and ``quarantine`` tables
    under ``out_dir``; the decoded frame is checkpointed first so a lost executor does
    not redo the decode for every output.  Each table gets only records that it does not
    hold yet, so a job can be repeated after a stop or on more records.  Returns the table
    paths."""
    d = cut_lineage(decoded_records(records), "decoded")
    paths = {name: os.path.join(out_dir, name) for name in ("events", "alerts", "quarantine")}
    record = [F.col("key").cast("string").alias("key"), "topic", "partition", "offset", "timestamp"]
    tables = {
        "events": _event_rows(d, record),
        "alerts": codec.good_alerts(d).select(*record, "alert"),
        "quarantine": codec.split_corrupt(d)[1].select("topic", "partition", "offset", "timestamp", "key", "value", "reason"),
    }
    for name, rows in tables.items():
        append_new(rows, {"format": "parquet", "path": paths[name]}, list(RAW_RECORD_ID))
    return paths


def ingest_panel_records(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Run the ingest job on the raw record table and return the typed events table."""
    out_dir = out_dir or new_work_dir(spark, "ingest")
    paths = ingest(read_panel_records(spark, folder), out_dir)
    return spark.read.parquet(paths["events"])


def records_to_sliding_alerts(spark: SparkSession, folder: str, **params) -> DataFrame:
    """Backfill the sliding burst alert with escalation from raw records:
    ``key, ts, escalated``."""
    from vigil.plans.signal_excess import (
        REPEAT_THRESHOLD,
        REPEAT_WINDOW_MS,
        SLIDING_THRESHOLD,
        SLIDING_WINDOW_MS,
    )

    d = codec.good_events(decoded_records(read_panel_records(spark, folder)))
    r = cut_lineage(d.filter(F.col("key").isNotNull())
                     .select(F.col("key").cast("string").alias("key"), arrival_ms("timestamp").alias("ms"),
                             "topic", "partition", "offset"), "decoded-records")
    tie = ("topic", "partition", "offset")
    alerts = excess.burst_alerts(r, params.get("window_ms", SLIDING_WINDOW_MS),
                                 params.get("threshold", SLIDING_THRESHOLD), tiebreak=tie)
    esc = excess.escalate_repeats(alerts, params.get("repeat_window_ms", REPEAT_WINDOW_MS),
                                  params.get("repeat_threshold", REPEAT_THRESHOLD), tiebreak=tie)
    return esc.select("key", ms_to_ts("ms").alias("ts"), "escalated")


def export_event_records(spark: SparkSession, folder: str, sink: dict | None = None) -> DataFrame:
    """Typed events as framed schema-1 records: ``partition, offset, key, value``.

    With ``sink`` the records are also written there.
    """
    e = distinct_records(read_panel_events(spark, folder), cluster=parallel_by(spark, "partition", "offset"))
    out = codec.encode_events(e.select("partition", "offset", utf8_bytes("key").alias("key"), "panelEvent"))
    out = out.drop("panelEvent")
    if sink:
        write_records(out, sink)
    return out


def encode_alert_records(spark: SparkSession, folder: str, sink: dict | None = None) -> DataFrame:
    """Missing-test timer alerts as framed schema-2 records keyed by installation:
    ``key, ts, value``."""
    from vigil.plans.missing_test import missing_test_alerts

    a = missing_test_alerts(read_panel_events(spark, folder))
    a = a.select(utf8_bytes("key").alias("key"), ms_to_ts("alert_ms").alias("ts"), "alert")
    out = codec.encode_alerts(a).drop("alert")
    if sink:
        write_records(out, sink)
    return out


def _folder_sink(spark: SparkSession, name: str) -> dict:
    return {"format": "parquet", "path": new_work_dir(spark, name)}


def write_text_alerts(spark: SparkSession, folder: str, sink: dict | None = None) -> DataFrame:
    """Delivered excess alerts written as UTF-8 key/value records; returns the sink's
    content read back (folder sinks) or the written records (topic sinks)."""
    from vigil.operators.sinks import text_records
    from vigil.sources import read_excess_alerts

    recs = text_records(read_excess_alerts(spark, folder))
    sink = sink or _folder_sink(spark, "text-alerts")
    write_records(recs, sink)
    return read_back(spark, sink) if sink.get("format", "parquet") != "kafka" else recs


def write_count_alerts(spark: SparkSession, folder: str, sink: dict | None = None) -> DataFrame:
    """Delivered excess alerts written as UTF-8 key and 8-byte big-endian count records."""
    from vigil.operators.sinks import count_records
    from vigil.sources import read_excess_alerts

    recs = count_records(read_excess_alerts(spark, folder))
    sink = sink or _folder_sink(spark, "count-alerts")
    write_records(recs, sink)
    return read_back(spark, sink) if sink.get("format", "parquet") != "kafka" else recs


# --- Result statements (DuckDB) -------------------------------------------------------

TEXT_ALERT_RECORDS_SQL = "SELECT encode(key) AS key, encode(value) AS value FROM excess_alerts"

COUNT_ALERT_RECORDS_SQL = """SELECT encode(key) AS key,
       unhex(lpad(hex(CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN try_cast(value AS BIGINT) END),
                  16, '0')) AS value
FROM excess_alerts"""
