"""Windowed counts per key: tumbling, hopping, their change log, filters and peaks.

Windows are epoch-aligned and half-open, ``[start, start + size)``; a hopping window
of ``size`` advancing by ``advance`` puts each record in ``size / advance`` windows.
Inputs are canonical records ``key, ms, partition, offset``.  Aggregations group by
(key, window), so a busy key spreads over its windows, and removing re-delivered
copies shares the exchange of the aggregation that follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.keys import floor_to
from vigil.operators.blocked import next_value
from vigil.operators.records import distinct_records

WIN = "window_start_ms"


def assign_windows(records: DataFrame, size_ms: int, advance_ms: int | None = None) -> DataFrame:
    """Add ``window_start_ms``; with ``advance_ms`` one row per hopping window."""
    if not advance_ms or advance_ms == size_ms:
        return records.withColumn(WIN, floor_to("ms", size_ms))
    if size_ms % advance_ms:
        raise ValueError("window size must be a multiple of the advance")
    hops = size_ms // advance_ms
    last = floor_to("ms", advance_ms)
    starts = F.sequence(last - F.lit((hops - 1) * advance_ms), last, F.lit(advance_ms))
    return records.withColumn(WIN, F.explode(starts))


def window_counts(records: DataFrame, size_ms: int, advance_ms: int | None = None) -> DataFrame:
    """``key, window_start_ms, n``: records per key and window (equal times each count).

    Hopping windows add up counts of their steps, so records are not copied into each window.
    """
    w = distinct_records(assign_windows(records, advance_ms or size_ms), cluster=("key", WIN))
    counts = w.groupBy("key", WIN).agg(F.count(F.lit(1)).alias("n"))
    if not advance_ms or advance_ms == size_ms:
        return counts
    steps = counts.select("key", F.col(WIN).alias("ms"), "n")
    return assign_windows(steps, size_ms, advance_ms).groupBy("key", WIN).agg(F.sum("n").alias("n"))


def running_window_count(records: DataFrame, size_ms: int, advance_ms: int | None = None) -> DataFrame:
    """Change log of window counts: per record and window, the count after that record
    in ``(ms, partition, offset)`` order (``n`` runs 1, 2, 3, ...)."""
    w = assign_windows(records, size_ms, advance_ms)
    w = distinct_records(w, cluster=("key", WIN))
    order = Window.partitionBy("key", WIN).orderBy("ms", "partition", "offset")
    return w.withColumn("n", F.row_number().over(order).cast("bigint"))


def filter_counts(counts: DataFrame, at_least: int | None = None, below: int | None = None,
                  multiple_of: int | None = None, col: str = "n") -> DataFrame:
    """Keep counts with ``n >= at_least``, ``n < below`` and/or ``n % multiple_of == 0``."""
    cond = F.lit(True)
    if at_least is not None:
        cond = cond & (F.col(col) >= at_least)
    if below is not None:
        cond = cond & (F.col(col) < below)
    if multiple_of is not None:
        cond = cond & (F.pmod(F.col(col), F.lit(multiple_of)) == 0)
    return counts.filter(cond)


def unwindow(counts: DataFrame, col: str = "n") -> DataFrame:
    """Drop the window from windowed count updates and drop null counts."""
    return counts.select("key", col).dropna(subset=[col])


def max_per_key(counts: DataFrame, col: str = "n", out: str = "peak") -> DataFrame:
    """All-time greatest count per key (partial aggregation keeps hot keys cheap)."""
    return counts.groupBy("key").agg(F.max(col).alias(out))


def empty_windows(counts: DataFrame, size_ms: int, bucket_ms: int | None = None) -> DataFrame:
    """Windows with no record between each key's first and last occupied window.

    ``key, window_start_ms, n`` with ``n = 0``.  Each occupied window finds the key's
    next occupied one (a blocked ``lead``), and the gap between them is expanded.
    """
    occupied = counts.select("key", WIN).distinct()
    nxt = next_value(occupied, ["key"], WIN, "_next", bucket_ms or max(24 * size_ms, 86_400_000))
    gaps = nxt.filter(F.col("_next") - F.col(WIN) > size_ms)
    starts = F.sequence(F.col(WIN) + size_ms, F.col("_next") - size_ms, F.lit(size_ms))
    return gaps.select("key", F.explode(starts).alias(WIN), F.lit(0).cast("bigint").alias("n"))
