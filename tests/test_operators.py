"""Operator boundary cases on small frames built here, including ties and gaps.

Times are milliseconds; keys and offsets are made up for the tests.
"""

from __future__ import annotations

import random
import time

from pyspark.sql import Window
from pyspark.sql import functions as F

from vigil.functions.rules import Cooldown, RepeatEscalation, SlidingBurst
from vigil.operators import excess, lateness, silence, windows
from vigil.operators.blocked import gap_segments, next_value, running_max_by_block
from vigil.operators.records import distinct_records

SCHEMA = "key string, ms bigint, partition int, offset bigint"


def records(spark, times, key="K", partition=0):
    rows = [(key, t, partition, i) for i, t in enumerate(times)]
    return spark.createDataFrame(rows, SCHEMA)


def test_burst_alerts_on_frames(spark):
    for times, window, n, want in [
        ([0, 5, 10], 10, 3, [10]),
        ([0, 5, 11], 10, 3, []),
        ([0, 8, 12, 15], 10, 3, [15]),
        (list(range(7)), 10, 3, [2, 5]),
        ([0, 0, 0, 1], 10, 3, []),
        ([0, 1, 2, 2, 3, 4], 10, 3, [2, 4]),
    ]:
        got = excess.burst_alerts(records(spark, times), window, n, bucket_ms=window)
        assert sorted(r.ms for r in got.collect()) == want, (times, want)


def test_burst_alerts_do_not_depend_on_the_blocks(spark):
    draw = random.Random(3)
    rows, want = [], []
    for key in "ABCD":
        rules = {n: SlidingBurst(50, n) for n in (1, 2, 3, 7)}
        for offset, ms in enumerate(sorted(draw.randrange(4000) for _ in range(900))):
            rows.append((key, ms, 0, offset))
            want += [(n, key, ms, 0, offset) for n, rule in rules.items() if rule.push(ms)]
    frame = spark.createDataFrame(rows + rows[:50], SCHEMA)
    for bucket in (50, 5000):
        got = excess.burst_alerts_sweep(frame, 50, [1, 2, 3, 7], bucket_ms=bucket).collect()
        assert sorted(map(tuple, got)) == sorted(want)


def test_repeats_of_a_busy_key_do_not_depend_on_the_blocks(spark):
    draw = random.Random(5)
    rows, escalated, first = [], [], []
    for key, count in (("BUSY", 3000), ("A", 40), ("B", 1)):
        rule, cooldown = RepeatEscalation(50, 2), Cooldown(50)
        for offset, ms in enumerate(sorted(draw.randrange(4000) for _ in range(count))):
            rows.append((key, ms, 0, offset))
            escalated.append((*rows[-1], rule.push(ms)))
            first.append((*rows[-1], cooldown.push(ms)))
    frame = spark.createDataFrame(rows, SCHEMA)
    for bucket in (50, 170, 5000):
        assert sorted(map(tuple, excess.escalate_repeats(frame, 50, 2, bucket).collect())) == sorted(escalated)
        assert sorted(map(tuple, excess.tag_first_repeat(frame, 50, bucket).collect())) == sorted(first)
    assert excess.escalate_repeats(frame.limit(0), 50).count() == excess.tag_first_repeat(frame.limit(0), 50).count() == 0


def test_window_threshold_one_alert_per_window(spark):
    cases = [(list(range(7)), 3, [2]), ([8, 9, 10, 11], 3, []), ([4, 4, 4], 3, [4]),
             ([0, 1, 2], 1, [0, 1, 2])]
    for times, n, want in cases:
        got = excess.window_threshold_alerts(records(spark, times), 10, n)
        assert sorted(r.ms for r in got.collect()) == want


def test_hopping_peak_uses_running_counts(spark):
    times = list(range(1000, 1012))
    counts = windows.window_counts(records(spark, times), 300, 60)
    peak = counts.filter("n >= 5").agg(F.max(F.floor(F.col("n") / 5) * 5)).first()[0]
    assert peak == 10
    log = windows.running_window_count(records(spark, times), 300, 60)
    assert log.filter("n = 5").count() == 5 and log.filter("n = 10").count() == 5


def test_lateness_closes_at_end_plus_grace(spark):
    r = records(spark, [1, 11, 5, 12, 6])
    got = {row.ms: row.accepted for row in lateness.mark_late(r, 10, 2).collect()}
    assert got == {1: True, 11: True, 5: True, 12: True, 6: False}


def test_silence_repeats_and_rearms(spark):
    times = spark.createDataFrame([("K", 0), ("K", 25)], "key string, ms bigint")
    got = silence.silence_alerts(times, 10, 45)
    assert sorted(r.alert_ms for r in got.collect()) == [10, 20, 35, 45]
    times = spark.createDataFrame([("K", 0), ("K", 10)], "key string, ms bigint")
    assert silence.silence_alerts(times, 10, 19).count() == 0


def test_silent_windows_wait_for_close(spark):
    occupied = spark.createDataFrame([("K", 0), ("K", 30)], "key string, window_start_ms bigint")
    got = silence.silent_windows(occupied, 10, 2, 61)
    assert sorted(r.window_start_ms for r in got.collect()) == [10, 20, 40]


def test_blocked_helpers_match_whole_key_windows(spark):
    rng = random.Random(7)
    rows = []
    for key in ("A", "B", "HOT"):
        n = 400 if key == "HOT" else 40
        t = 0
        for i in range(n):
            t += rng.choice([0, 1, 3, 8, 40, 200])
            rows.append((key, t, rng.randint(0, 2), i))
    df = spark.createDataFrame(rows, SCHEMA)
    w = Window.partitionBy("key").orderBy("ms", "partition", "offset")

    segs = gap_segments(df, ["key"], "ms", 50, "seg", bucket_ms=100, order=("partition", "offset"))
    prev = F.lag("ms").over(w)
    start = F.when(prev.isNull() | (F.col("ms") - prev > 50), F.col("ms"))
    plain = df.withColumn("s", start).withColumn(
        "seg", F.max("s").over(w.rowsBetween(Window.unboundedPreceding, 0))).drop("s")
    assert segs.exceptAll(plain).count() == 0 and plain.exceptAll(segs).count() == 0

    times = df.select("key", "ms").distinct()
    nxt = next_value(times, ["key"], "ms", "nxt", bucket_ms=64)
    plain = times.withColumn("nxt", F.lead("ms").over(Window.partitionBy("key").orderBy("ms")))
    assert nxt.exceptAll(plain).count() == 0 and plain.exceptAll(nxt).count() == 0

    run = running_max_by_block(df, "partition", "offset", "ms", "rm", block=16)
    plain = df.withColumn("rm", F.max("ms").over(
        Window.partitionBy("partition").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)))
    assert run.exceptAll(plain).count() == 0 and plain.exceptAll(run).count() == 0


def test_trailing_count_across_bucket_edges(spark):
    times = [0, 3, 3, 9, 10, 11, 19, 20, 21, 21, 35]
    got = excess.trailing_count(records(spark, times), 10, bucket_ms=10)
    want = [len({x for x in times if t - 10 <= x <= t}) for t in times]
    assert sorted(r.n for r in got.collect()) == sorted(want)


def test_trailing_count_of_a_busy_key(spark):
    times = spark.range(100_000).select(F.lit("K").alias("key"), F.col("id").alias("ms"), F.lit(0).alias("partition"), F.col("id").alias("offset"))
    started = time.monotonic()
    got = excess.trailing_count(times, 50_000, bucket_ms=100_000)
    assert got.where(F.col("n") != F.least(F.col("ms"), F.lit(50_000)) + 1).count() == 0
    assert got.count() == 100_000
    assert time.monotonic() - started < 30


def test_trailing_count_of_many_keys_and_batches(spark):
    draw = random.Random(5)
    rows = [(draw.choice("ABC"), draw.randrange(60), 0, i) for i in range(400)]
    want = {(k, o): len({t for key, t, _, _ in rows if key == k and ms - 10 <= t <= ms}) for k, ms, _, o in rows}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        got = excess.trailing_count(spark.createDataFrame(rows, SCHEMA), 10, bucket_ms=20).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {(r.key, r.offset): r.n for r in got} == want and len(got) == len(rows)


def test_tasks_of_a_grouping_stay_small_as_records_grow(spark):
    rows = spark.range(2_000_000).select(F.sha2(F.col("id").cast("string"), 512).alias("key"), F.lit(0).alias("partition"), F.col("id").alias("offset"))
    tasks = distinct_records(rows, cluster=("key",)).groupBy(F.spark_partition_id()).count().collect()
    assert max(task["count"] for task in tasks) < 200_000


def test_burst_rule_has_more_tasks_on_more_times(spark):
    from vigil.operators.burst_blocks import in_blocks

    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k"}
    before = {name: spark.conf.get(name) for name in small}
    try:
        for name, size in small.items():
            spark.conf.set(name, size)
        tasks = [in_blocks(spark.range(rows).selectExpr("string(id % 500) as key", "id % 7 as block", "id as ms")).rdd.getNumPartitions()
                 for rows in (20_000, 400_000)]
    finally:
        for name, size in before.items():
            spark.conf.set(name, size)
    assert tasks[1] > 2 * tasks[0]
