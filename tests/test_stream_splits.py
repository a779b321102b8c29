"""Streams give their batch result however the topic partitions are cut into micro-batches."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import spark_rows
from vigil.functions.keys import HOUR_MS, MINUTE_MS, epoch_ms, ms_to_ts
from vigil.plans import ingest
from vigil.plans.missing_test import ARRIVAL_AS_OF, silence_alerts
from vigil.plans.signal_excess import arrival_records
from vigil.operators.windows import window_counts
from vigil.schemas import PANEL_EVENTS_TABLE, RECORDS_TABLE
from vigil.sources import read_panel_events, read_panel_records, stream_table
from vigil.streaming import jobs
from vigil.streaming.runner import read_appended, run, stage_heartbeats

# Which micro-batch a record is part of.
SPLITS = {
    "partition by partition": "partition % 3",
    "one lagging partition": "if(partition = 1, 2, if(timestamp < timestamp'2026-02-09', 0, 1))",
}


def staged(table, split):
    folder = tempfile.mkdtemp(prefix="vigil-split-")
    for batch in range(3):
        table.where(f"{split} = {batch}").repartition(1).write.mode("append").parquet(folder)
    return folder


@pytest.mark.parametrize("split", SPLITS)
def test_window_counts_equal_batch_counts(spark, small, split):
    events = read_panel_events(spark, small)
    stream = stream_table(spark, staged(events, SPLITS[split]), PANEL_EVENTS_TABLE, files_per_batch=1)
    out = run(jobs.build_window_counts(jobs._arrival(stream), HOUR_MS), "split-counts")
    got = read_appended(spark, out).groupBy("key", "window_start_ms").agg(F.max("n").alias("n"))
    want = window_counts(arrival_records(events), HOUR_MS)
    assert want.count() > 100
    assert spark_rows(got) == spark_rows(want.select(*got.columns))


@pytest.mark.parametrize("split", SPLITS)
def test_hopping_counts_equal_batch_counts(spark, small, split):
    events = read_panel_events(spark, small)
    # The second delivery of each record must not count.
    stream = stream_table(spark, staged(events.union(events), SPLITS[split]), PANEL_EVENTS_TABLE, files_per_batch=1)
    out = run(jobs.build_window_counts(jobs._arrival(stream), 5 * MINUTE_MS, MINUTE_MS), "split-hopping-counts")
    got = read_appended(spark, out).groupBy("key", "window_start_ms").agg(F.max("n").alias("n"))
    want = window_counts(arrival_records(events), 5 * MINUTE_MS, MINUTE_MS)
    assert spark_rows(got) == spark_rows(want.select(*got.columns))


@pytest.mark.parametrize("split", SPLITS)
def test_arrival_counts_equal_batch_counts_and_leave_no_state(spark, small, split):
    events = read_panel_events(spark, small)
    stream = split_events(spark, events, split, epoch_ms(ARRIVAL_AS_OF) + 2 * HOUR_MS)
    work = tempfile.mkdtemp(prefix="vigil-counts-")
    out = jobs.run_by_slowest_partition(jobs.build_arrival_counts(stream, list(range(12)), HOUR_MS), "split-arrival-counts",
                                        checkpoint=f"{work}/checkpoint")
    got = read_appended(spark, out).groupBy("key", "window_start_ms").agg(F.max("n").alias("n"))
    want = window_counts(arrival_records(events), HOUR_MS)
    assert spark_rows(got) == spark_rows(want.select(*got.columns))
    state = spark.read.format("statestore").option("stateVarName", "state").load(f"{work}/checkpoint")
    assert state.count() == 0


@pytest.mark.parametrize("split", SPLITS)
def test_ingest_keeps_each_record_once(spark, small, split):
    records = read_panel_records(spark, small)
    out = tempfile.mkdtemp(prefix="vigil-split-ingest-")
    stream = stream_table(spark, staged(records, SPLITS[split]), RECORDS_TABLE, files_per_batch=1)
    jobs.ingest_stream(stream, out).awaitTermination()
    want = ingest.decode_panel_events(spark, small).select("topic", "partition", "offset")
    got = spark.read.parquet(os.path.join(out, "events")).select("topic", "partition", "offset")
    assert want.count() > 50
    assert spark_rows(got) == spark_rows(want)


@pytest.mark.parametrize("split", SPLITS)
def test_silence_alerts_equal_batch_alerts(spark, small, split):
    events = read_panel_events(spark, small)
    folder = staged(events, SPLITS[split])
    stage_heartbeats(events, folder, epoch_ms(ARRIVAL_AS_OF) + 10 * MINUTE_MS)
    stream = stream_table(spark, folder, PANEL_EVENTS_TABLE, files_per_batch=1)
    out = jobs.run_by_slowest_partition(jobs.build_silence_alerts(stream, list(range(12))), "split-silence")
    got = read_appended(spark, out).select("key", ms_to_ts("alert_ms").alias("ts"), ms_to_ts("last_ms").alias("last_seen"))
    want = silence_alerts(spark, small)
    assert want.count() > 100
    assert spark_rows(got) == spark_rows(want.select(*got.columns))


def test_repeating_a_job_repeats_no_output(spark, small):
    from vigil.plans.signal_excess import signal_excess_hopping

    sink = {"format": "parquet", "path": os.path.join(tempfile.mkdtemp(prefix="vigil-sink-"), "peaks")}
    peaks = signal_excess_hopping(spark, small, sink=sink).count()
    signal_excess_hopping(spark, small, sink=sink)
    assert peaks > 0 and spark.read.parquet(sink["path"]).count() == peaks


def test_a_job_adds_the_alerts_of_a_grown_table(spark):
    from vigil.operators.sinks import publish, text_records

    sink = {"format": "parquet", "path": os.path.join(tempfile.mkdtemp(prefix="vigil-sink-"), "alerts")}
    alerts = spark.range(6).selectExpr("'k' as key", "timestamp_millis(id) as ts", "'true' as message")
    for n in (2, 6, 6):
        publish(alerts.where(f"ts < timestamp_millis({n})"),
                lambda rows: text_records(rows, "key", "message", "alert_id"), sink, "grown")
    assert spark.read.parquet(sink["path"]).count() == 6


def test_ingest_adds_the_records_of_a_grown_table(spark, small):
    records = read_panel_records(spark, small)
    out, whole = (tempfile.mkdtemp(prefix="vigil-grown-") for _ in range(2))
    ingest.ingest(records.where("offset % 2 = 0"), out)
    grown, want = ingest.ingest(records, out), ingest.ingest(records, whole)
    for name, path in want.items():
        ids = [spark.read.parquet(p).select("topic", "partition", "offset") for p in (grown[name], path)]
        assert ids[1].count() > 0 and spark_rows(ids[0]) == spark_rows(ids[1])


def test_count_text_with_a_line_feed_is_no_count(spark):
    from vigil.functions.formats import parse_count

    rows = spark.createDataFrame([("20",), ("20\n",), ("+7",)], "n string")
    assert [r[0] for r in rows.select(parse_count("n")).collect()] == [20, None, 7]


def split_events(spark, events, split, beat):
    """A replay of ``events`` in three micro-batches, then a clock tick at ``beat``."""
    folder = staged(events, SPLITS[split])
    stage_heartbeats(events, folder, beat)
    return stream_table(spark, folder, PANEL_EVENTS_TABLE, files_per_batch=1)


@pytest.mark.parametrize("split", SPLITS)
def test_lateness_streams_equal_batch(spark, small, split):
    from vigil.plans import lateness
    from vigil.streaming.runner import follow

    events = read_panel_events(spark, small)
    accepted = run(jobs.build_accepted_records(split_events(spark, events, split, epoch_ms(lateness.AS_OF) + HOUR_MS)), "split-accepted")
    rows = read_appended(spark, accepted).where("key is not null")
    want = lateness.drop_late(spark, small)
    assert want.count() > 100
    assert spark_rows(rows.select("key", "partition", "offset", ms_to_ts("ms").alias("ts"))) == spark_rows(want)

    stream = lambda: follow(spark, accepted, rows.schema)
    counts = jobs.run_by_slowest_partition(jobs.build_final_counts(stream(), list(range(12))), "split-final-counts")
    got = read_appended(spark, counts).where(f"key is not null and window_end <= timestamp_millis({epoch_ms(lateness.AS_OF)} - 10000)")
    assert spark_rows(got) == spark_rows(lateness.final_window_counts(spark, small))

    from vigil.plans.missing_test import silent_window_starts
    from vigil.operators.silence import window_starts
    spans = jobs.run_by_slowest_partition(jobs.build_silent_windows(stream(), list(range(12))), "split-silent-windows")
    got = window_starts(read_appended(spark, spans), "first_start_ms", "last_start_ms", MINUTE_MS)
    want = silent_window_starts(events)
    assert got.count() == want.count() and got.exceptAll(want).isEmpty()


@pytest.mark.parametrize("split", SPLITS)
def test_missing_test_alerts_equal_batch(spark, small, split):
    from vigil.plans.missing_test import AS_OF, missing_test_alerts

    events = read_panel_events(spark, small)
    stream = split_events(spark, events, split, epoch_ms(AS_OF) + jobs.EVENT_TIME_LATENESS_MS + HOUR_MS)
    out = jobs.run_by_slowest_partition(jobs.build_missing_test_alerts(stream, list(range(12))), "split-missing-test")
    got = read_appended(spark, out).select("key", "alert_ms", "last_ms", jobs.alert_record().alias("alert"))
    want = missing_test_alerts(events)
    assert want.count() > 100
    assert spark_rows(got) == spark_rows(want)


@pytest.mark.parametrize("split", SPLITS)
def test_held_rules_equal_batch(spark, small, split):
    from vigil.plans import counts, signal_excess

    events, beat = read_panel_events(spark, small), epoch_ms(ARRIVAL_AS_OF) + HOUR_MS
    stream, partitions = lambda: split_events(spark, events, split, beat), list(range(12))
    alerts = jobs.build_window_threshold(stream(), partitions, 24 * HOUR_MS, 5, 48 * HOUR_MS, True)
    got = read_appended(spark, jobs.run_by_slowest_partition(alerts, "split-threshold"))
    want = signal_excess.tumbling_alerts(events, 24 * HOUR_MS, 5, 48 * HOUR_MS)
    assert want.count() > 20 and spark_rows(got) == spark_rows(want.select(*got.columns))
    peaks = read_appended(spark, jobs.run_by_slowest_partition(jobs.build_peaks(stream(), partitions), "split-peaks"))
    assert peaks.count() == peaks.distinct().count()
    assert spark_rows(peaks.groupBy("key").agg(F.max("peak"))) == spark_rows(counts.max_per_key(spark, small))


def test_streams_go_on_from_their_checkpoint(spark, small):
    from vigil.plans import counts, missing_test, signal_excess

    pairs = [(jobs.escalate_repeats_stream, signal_excess.escalate_repeats), (jobs.tag_first_repeat_stream, signal_excess.tag_first_repeat),
             (jobs.last_seen_stream, missing_test.last_seen), (jobs.silence_alerts_stream, missing_test.silence_alerts),
             (jobs.tumbling_count_stream, counts.tumbling_count), (jobs.hopping_count_stream, counts.hopping_count)]
    for stream, batch in pairs:
        work = tempfile.mkdtemp(prefix="vigil-again-")
        place = {"out": f"{work}/out", "checkpoint": f"{work}/checkpoint"}
        stream(spark, small, **place)
        # Nothing is left for the second run, so it must add nothing.
        assert spark_rows(stream(spark, small, **place)) == spark_rows(batch(spark, small)), stream.__name__


def test_copies_and_taps_go_on_and_pass_rows_unchanged(spark, small):
    from vigil.sources import read_demo_orders

    work, orders = tempfile.mkdtemp(prefix="vigil-copy-"), read_demo_orders(spark, small)
    for part in orders.randomSplit([1.0, 1.0], 3):
        part.write.mode("append").parquet(f"{work}/orders")
        jobs.copy_stream(stream_table(spark, f"{work}/orders", orders.schema), "copied_orders_test", f"{work}/table")
    assert spark_rows(spark.table("copied_orders_test")) == spark_rows(orders)
    jobs.stage_metrics_stream(spark, small, out=f"{work}/tap")
    assert spark_rows(spark.read.parquet(f"{work}/tap/rows").drop("_batch")) == spark_rows(read_panel_events(spark, small))
