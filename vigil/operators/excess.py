"""Signal-excess operators: sliding bursts, escalation, hourly thresholds, cooldown tags.

Input frames are canonical records ``key, ms, partition, offset`` (one row per
record, ``ms`` epoch milliseconds); order within a key is ``(ms, partition, offset)``.

The sliding burst rule is sequential (an alert resets the count), but only a small
part of a key's history can matter: an alert at ``a`` needs at least ``threshold``
distinct times in ``[a - window, a]`` even without resets.  So the JVM first finds
those candidate times, keeps only the times that lie within one window before one, and only then runs the Python scan, on blocks of
time in parallel (:mod:`vigil.operators.burst_blocks`).
All windows of time are judged per (key, time bucket) with halo copies, so a key that
holds a third of the data is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from vigil.functions.keys import DAY_MS, HOUR_MS
from vigil.operators.blocked import BUCKET, OWNER, with_halo
from vigil.operators.burst_blocks import block_alerts
from vigil.operators.records import distinct_records
from vigil.operators.repeat_blocks import cooldown_starts, escalated_times
from vigil.session import cut_lineage, ship_package

TIEBREAK = ("partition", "offset")
ORDER = ("ms", *TIEBREAK)


def _bucket_for(window_ms: int, bucket_ms: int | None) -> int:
    return max(bucket_ms or 4 * window_ms, window_ms)


def count_times(batches: Iterator[pa.RecordBatch], window_ms: int, bucket_ms: int) -> Iterator[pa.RecordBatch]:
    """Add ``n``, the distinct times in the window that ends at each row, to rows in order of key, bucket and ``ms``.

    ``_new`` marks the first row of each time.
    Each key and bucket gets a stretch of one time line, so one binary search serves a whole batch.
    """
    stretch = bucket_ms + 2 * window_ms
    last, held = None, np.empty(0, "int64")
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, buckets = batch.column("key"), batch.column(BUCKET).to_numpy()
        codes = keys.dictionary_encode("encode").indices.to_numpy()
        group = np.cumsum(np.r_[False, (codes[1:] != codes[:-1]) | (buckets[1:] != buckets[:-1])])
        places = group * stretch + batch.column("ms").to_numpy() - buckets * bucket_ms + window_ms
        if last != (keys[0].as_py(), buckets[0]):
            held = held[:0]
        times = np.concatenate([held, places[batch.column("_new").to_numpy(zero_copy_only=False)]])
        n = np.searchsorted(times, places, "right") - np.searchsorted(times, places - window_ms)
        last = keys[-1].as_py(), buckets[-1]
        held = times[np.searchsorted(times, places[-1] - window_ms):] - group[-1] * stretch
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(n, "int64")], [*batch.schema.names, "n"])


def trailing_count(records: DataFrame, window_ms: int = HOUR_MS, cap: int | None = None,
                   bucket_ms: int | None = None, tiebreak=TIEBREAK) -> DataFrame:
    """Add ``n``: distinct milliseconds of the key's records in ``[ms - window, ms]``.

    ``cap`` bounds ``n`` (threshold + 1 is enough to decide any alert).  Copies of a
    record are removed under the same exchange that feeds the count.  A range frame would
    count the window anew for each row, which takes as long as the window is full.
    """
    ship_package(records.sparkSession)
    bucket = _bucket_for(window_ms, bucket_ms)
    h = with_halo(records, "ms", bucket, before_ms=window_ms)
    h = distinct_records(h, ids=(*tiebreak, OWNER), cluster=("key", BUCKET))
    # This window also brings each bucket's rows together and in order.
    before = F.lag("ms").over(Window.partitionBy("key", BUCKET).orderBy("ms"))
    h = h.withColumn("_new", before.isNull() | (before != F.col("ms")))
    counted = h.mapInArrow(lambda batches: count_times(batches, window_ms, bucket), StructType([*h.schema, StructField("n", LongType())]))
    if cap is not None:
        counted = counted.withColumn("n", F.least("n", F.lit(cap).cast("bigint")))
    return counted.filter(F.col(OWNER)).drop("_new", BUCKET, OWNER)


def reached_times(records: DataFrame, window_ms: int, thresholds: Sequence[int], bucket: int,
                  after_ms: int, tiebreak=TIEBREAK) -> DataFrame:
    """Distinct times of each key and bucket, with halo copies from the window before it and ``after_ms`` after it.

    ``first`` is the first record of a time, ``repeated`` whether there are more, and ``n`` the
    largest of ``thresholds`` that the window ending there reaches (0 for none).  The window is
    judged by the time so many places before, as counting it anew for each row would take
    as long as the window is full.
    """
    h = with_halo(records, "ms", bucket, before_ms=window_ms, after_ms=after_ms)
    h = distinct_records(h, ids=(*tiebreak, OWNER), cluster=("key", BUCKET))
    times = h.groupBy("key", BUCKET, "ms").agg(
        F.min(F.struct(*tiebreak)).alias("first"), (F.count(F.lit(1)) > 1).alias("repeated"), F.max(OWNER).alias(OWNER))
    w = Window.partitionBy("key", BUCKET).orderBy("ms")
    reached = [F.when(F.col("ms") - F.lag("ms", n - 1).over(w) <= window_ms, n) for n in thresholds]
    return times.withColumn("n", F.greatest(F.lit(0), *reached))


def burst_times(records: DataFrame, window_ms: int, thresholds: Sequence[int],
                bucket_ms: int | None = None, tiebreak=TIEBREAK) -> DataFrame:
    """Distinct times that the burst rule can use: those within ``window_ms`` before some
    time whose window holds the smallest of ``thresholds`` (2 or more) distinct times.

    ``key, block, ms``, ``first``, ``repeated`` and ``n`` as in :func:`reached_times`.
    """
    times = reached_times(records, window_ms, thresholds, _bucket_for(window_ms, bucket_ms), window_ms, tiebreak)
    later = Window.partitionBy("key", BUCKET).orderBy(F.desc("ms")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    times = times.withColumn("_next", F.min(F.when(F.col("n") > 0, F.col("ms"))).over(later))
    return times.where(F.col(OWNER) & (F.col("_next") <= F.col("ms") + window_ms)).drop("_next", OWNER).withColumnRenamed(
        BUCKET, "block")


def burst_alerts(records: DataFrame, window_ms: int = HOUR_MS, threshold: int = 20,
                 bucket_ms: int | None = None, tiebreak=TIEBREAK) -> DataFrame:
    """Sliding burst alerts ``key, ms, partition, offset, n`` (``n`` = threshold).

    Per key, each record adds its time to a set of distinct times; when the members in
    ``[ms - window, ms]`` reach ``threshold`` the record alerts and those members go.
    """
    out = burst_alerts_sweep(records, window_ms, [threshold], bucket_ms, tiebreak)
    return out.drop("threshold").withColumn("n", F.lit(threshold))


def burst_alerts_sweep(records: DataFrame, window_ms: int, thresholds: Sequence[int],
                       bucket_ms: int | None = None, tiebreak=TIEBREAK) -> DataFrame:
    """Burst alerts for several thresholds at once: ``threshold, key, ms, partition, offset``.

    Each threshold is a rule of its own; the candidate filter uses the smallest.  With a
    threshold of 1 every record alerts.
    """
    records = records.select("key", "ms", *tiebreak)
    columns = ["threshold", *records.columns]
    several = sorted({n for n in thresholds if n > 1})
    parts = [distinct_records(records, ids=("key", *tiebreak)).withColumn("threshold", F.lit(n))
             for n in sorted(set(thresholds) - set(several))]
    if several:
        times = cut_lineage(burst_times(records, window_ms, several, bucket_ms, tiebreak), "burst-times")
        alerts = block_alerts(times, several)
        parts.append(alerts.join(times.select("key", "ms", "first.*"), ["key", "ms"]))
    return reduce(DataFrame.unionByName, (part.select(*columns) for part in parts))


def _is_first(tiebreak: Sequence[str]) -> Column:
    """Whether a record is the first of its key and time."""
    return F.row_number().over(Window.partitionBy("key", "ms").orderBy(*tiebreak)) == 1


def escalate_repeats(alerts: DataFrame, window_ms: int = 7 * DAY_MS, threshold: int = 2,
                     bucket_ms: int | None = None, tiebreak=TIEBREAK) -> DataFrame:
    """Add ``escalated`` to each alert: at least the ``threshold``-th distinct alert time
    of its key within ``[ms - window, ms]``, the window emptied only above the threshold.

    Keys are not null and ``tiebreak`` is unique.  A key's history is judged in blocks of
    ``bucket_ms`` (a window by default, and at least that) in parallel.
    """
    alerts = cut_lineage(alerts, "alerts")
    times = reached_times(alerts.select("key", "ms", *tiebreak), window_ms, [threshold, threshold + 1],
                          _bucket_for(window_ms, bucket_ms or window_ms), 0, tiebreak)
    times = times.where(OWNER).select("key", F.col(BUCKET).alias("block"), "ms", "repeated", "n")
    flags = escalated_times(cut_lineage(times, "alert-times"), threshold)
    return (alerts.join(flags, ["key", "ms"])
            .withColumn("escalated", F.when(_is_first(tiebreak), F.col("first")).otherwise(F.col("further")))
            .select(*alerts.columns, "escalated"))


def tag_first_repeat(alerts: DataFrame, cooldown_ms: int = DAY_MS,
                     bucket_ms: int | None = None) -> DataFrame:
    """Add ``is_first``: no cooldown of the key was running; a first alert opens one
    over ``[ms, ms + cooldown)`` that later alerts do not extend.

    Keys are not null.  A key's history is judged in blocks of ``bucket_ms`` (4 cooldowns by
    default, and at least one) in parallel.
    """
    bucket = _bucket_for(cooldown_ms, bucket_ms)
    alerts = cut_lineage(alerts, "alerts")
    times = alerts.select("key", F.floor(F.col("ms") / bucket).alias("block"), "ms").distinct()
    starts = cooldown_starts(times, cooldown_ms, bucket).withColumn("_opens", F.lit(True))
    return (alerts.join(starts, ["key", "ms"], "left")
            .withColumn("is_first", F.col("_opens").isNotNull() & _is_first(TIEBREAK))
            .select(*alerts.columns, "is_first"))


def window_threshold_alerts(records: DataFrame, size_ms: int = HOUR_MS,
                            threshold: int = 20) -> DataFrame:
    """One alert per key and epoch-aligned window, at the ``threshold``-th record.

    ``key, window_start_ms, ms, partition, offset``.  Partitioned by (key, window), so
    a busy key spreads over its windows; the ``row_number`` filter lets Spark keep at
    most ``threshold`` rows per window while sorting.
    """
    r = records.withColumn("window_start_ms", F.col("ms") - F.pmod("ms", F.lit(size_ms)))
    r = distinct_records(r, cluster=("key", "window_start_ms"))
    w = Window.partitionBy("key", "window_start_ms").orderBy(*ORDER)
    rn = F.row_number().over(w)
    if threshold <= 1:
        return r
    return (r.withColumn("_rn", rn).filter(F.col("_rn") <= threshold)
             .filter(F.col("_rn") == threshold).drop("_rn"))
