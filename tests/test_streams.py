"""Stream jobs equal their batch jobs, including across a stop and restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tests.conftest import spark_rows
from vigil.functions.keys import DAY_MS, MINUTE_MS
from vigil.plans import signal_excess
from vigil.schemas import PANEL_EVENTS_TABLE
from vigil.sources import read_panel_events, stage_replay, stream_table
from vigil.streaming import jobs
from vigil.streaming.runner import read_appended, run


def test_sliding_stream_survives_restart(spark, small):
    events = read_panel_events(spark, small)
    params = dict(window_ms=DAY_MS, threshold=4, repeat_window_ms=7 * DAY_MS, repeat_threshold=2)
    want = signal_excess.sliding_alerts(events, **params).select("key", "ms", "escalated")

    work = tempfile.mkdtemp(prefix="vigil-restart-")
    stage, out, ckpt = (os.path.join(work, x) for x in ("stage", "out", "ckpt"))
    mid = events.agg(F.percentile_approx(F.unix_micros("timestamp"), 0.5)).first()[0]
    first = events.filter(F.unix_micros("timestamp") < mid)
    second = events.filter(F.unix_micros("timestamp") >= mid)

    # First run sees half of the replay, then stops; the second resumes from the checkpoint.
    stage_replay(first, stage, 3)
    run(jobs.build_sliding_excess(stream_table(spark, stage, PANEL_EVENTS_TABLE, files_per_batch=1),
                                  **params), "restart", out=out, checkpoint=ckpt)
    stage_replay(second, stage, 3)
    run(jobs.build_sliding_excess(stream_table(spark, stage, PANEL_EVENTS_TABLE, files_per_batch=1),
                                  **params), "restart", out=out, checkpoint=ckpt)
    got = read_appended(spark, out).select("key", "ms", "escalated")
    assert spark_rows(got) == spark_rows(want)
    assert want.count() > 50


def test_cooldown_stream_equals_batch(spark, small):
    got = jobs.tag_first_repeat_stream(spark, small)
    want = signal_excess.tag_first_repeat(spark, small)
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)


def test_silence_stream_fires_pending_timers(spark, small):
    from vigil.plans.missing_test import silence_alerts

    got = jobs.silence_alerts_stream(spark, small)
    want = silence_alerts(spark, small)
    assert spark_rows(got) == spark_rows(want)


def test_hourly_threshold_stream_equals_batch(spark, small):
    got = jobs.signal_excess_tumbling_stream(spark, small)
    assert spark_rows(got) == spark_rows(signal_excess.signal_excess_tumbling(spark, small))


def test_stream_fan_out_reaches_every_sink(spark, small):
    from vigil.schemas import DEMO_ORDERS_TABLE
    from vigil.sources import read_demo_orders

    work = tempfile.mkdtemp(prefix="vigil-fanout-")
    stage = os.path.join(work, "stage")
    read_demo_orders(spark, small).write.parquet(stage)
    sink = {"format": "parquet", "path": os.path.join(work, "copy")}
    q = jobs.fan_out_stream(stream_table(spark, stage, DEMO_ORDERS_TABLE),
                            {"discard": "discard", "copy": sink}, os.path.join(work, "ckpt"))
    q.awaitTermination()
    assert spark_rows(spark.read.parquet(sink["path"])) == spark_rows(read_demo_orders(spark, small))


def test_event_time_timer_stream_equals_batch(spark, small):
    from vigil.plans.missing_test import missing_test_timer

    got = jobs.missing_test_timer_stream(spark, small)
    assert spark_rows(got) == spark_rows(missing_test_timer(spark, small))


def test_silence_waiting_rows_are_compacted():
    from vigil.streaming.processors import SilenceProcessor

    proc = SilenceProcessor(timeout_ms=10)
    rows = [(t, 0, i) for i, t in enumerate([0, 1, 2, 3, 30, 31, 32, 60])]
    assert [r[0] for r in proc._compact(rows)] == [0, 3, 30, 32, 60]


def test_replay_slices_have_equal_numbers_of_small_files_in_order(spark, small):
    events = read_panel_events(spark, small)
    stage = os.path.join(tempfile.mkdtemp(prefix="vigil-stage-"), "events")
    files = stage_replay(events, stage, 4, rows_per_file=200)
    assert files > 1
    by_age = sorted((p for p in os.listdir(stage) if p.endswith(".parquet")), key=lambda p: os.stat(f"{stage}/{p}").st_mtime_ns)
    assert len(by_age) == 4 * files
    latest = None
    for first in range(0, len(by_age), files):
        part = spark.read.schema(events.schema).parquet(*(f"{stage}/{p}" for p in by_age[first:first + files]))
        low, high = part.agg(F.min("timestamp"), F.max("timestamp")).first()
        assert latest is None or low > latest
        latest = high
    staged = spark.read.schema(events.schema).parquet(stage)
    assert spark_rows(staged.select("partition", "offset")) == spark_rows(events.select("partition", "offset"))
    largest = staged.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert largest < 400


def test_a_rule_keeps_one_state_row_for_many_keys(spark):
    rows = spark.range(3000).selectExpr("concat('k', id) as key", "id as ms", "0 as partition", "id as offset")
    work = tempfile.mkdtemp(prefix="vigil-buckets-")
    rows.write.parquet(f"{work}/rows")
    stream = spark.readStream.schema(rows.schema).parquet(f"{work}/rows")
    run(jobs.build_window_counts(stream, DAY_MS), "many-windows", out=f"{work}/out", checkpoint=f"{work}/checkpoint")
    assert read_appended(spark, f"{work}/out").agg(F.count("key"), F.sum("n")).first() == (3000, 3000)
    state = spark.read.format("statestore").option("stateVarName", "state").load(f"{work}/checkpoint")
    assert 0 < state.count() <= jobs.WINDOW_BUCKETS


def test_replays_leave_out_payloads_that_the_rule_does_not_use(spark, small):
    from vigil.plans.missing_test import silence_alerts
    from vigil.streaming.jobs import silence_alerts_stream

    work = tempfile.mkdtemp(prefix="vigil-narrow-")
    alerts = silence_alerts_stream(spark, small, out=f"{work}/out", checkpoint=f"{work}/checkpoint")
    assert spark_rows(alerts) == spark_rows(silence_alerts(spark, small))
    assert spark.read.parquet(f"{work}/checkpoint-replay").columns == ["key", "partition", "offset", "timestamp"]
    state = spark.read.format("statestore").option("stateVarName", "silence").load(f"{work}/checkpoint")
    assert state.schema["value"].dataType["keys"].dataType.typeName() == "binary"


def test_hopping_counts_copy_few_records(spark, small, monkeypatch):
    records = jobs._arrival(read_panel_events(spark, small))
    monkeypatch.setattr(jobs, "stateful", lambda df, *_: df)
    # Nearly all of a record's five windows begin in the same hour.
    assert records.count() <= jobs.build_window_counts(records, 5 * MINUTE_MS, MINUTE_MS).count() < 1.2 * records.count()


def test_hopping_peaks_keep_only_counts_that_can_be_reported(spark, small):
    from vigil.plans.signal_excess import signal_excess_hopping

    work = tempfile.mkdtemp(prefix="vigil-peaks-")
    place = {"out": f"{work}/out", "checkpoint": f"{work}/checkpoint"}
    peaks = spark_rows(jobs.signal_excess_hopping_stream(spark, small, **place))
    assert peaks and peaks == spark_rows(signal_excess_hopping(spark, small))
    assert read_appended(spark, place["out"]).agg(F.min("n")).first()[0] >= 5


def test_watermarks_copy_few_columns(spark, monkeypatch):
    stream = spark.readStream.format("rate").load().selectExpr("timestamp", "0 as partition", *(f"value as v{i}" for i in range(9)))
    widths, mark = [], type(stream).withWatermark
    monkeypatch.setattr(type(stream), "withWatermark", lambda df, *to: widths.append(len(df.columns)) or mark(df, *to))
    marked = jobs.slowest_partition_time(stream, [0, 1, 2])
    assert marked.columns == [*stream.columns, "event_time"]
    assert len(widths) == 3 and max(widths) <= 4
