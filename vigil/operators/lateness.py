"""Lateness: which records arrive after their window has closed.

A topic partition's stream time is the greatest event time seen so far in that
partition, taking its records in offset order (the current one included).  A window
``[s, s + size)`` accepts a record while ``s + size + grace > stream time``; afterwards
it is final.  The running maximum is computed in offset blocks
(:func:`vigil.operators.blocked.running_max_by_block`), so a partition is spread
over many tasks instead of being sorted whole in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.keys import floor_to
from vigil.operators.blocked import running_max_by_block

DEFAULT_BLOCK = 1 << 16


def with_stream_time(records: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``stream_ms``: per partition, the running maximum of ``ms`` in offset order."""
    return running_max_by_block(records, "partition", "offset", "ms", "stream_ms", block)


def mark_late(records: DataFrame, size_ms: int, grace_ms: int,
              block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``accepted``: the record's own window (``floor(ms / size)``) was still open."""
    r = with_stream_time(records, block)
    end = floor_to("ms", size_ms) + F.lit(size_ms)
    return r.withColumn("accepted", end + F.lit(grace_ms) > F.col("stream_ms"))


def accepted_windows(records: DataFrame, size_ms: int, advance_ms: int | None, grace_ms: int,
                     block: int = DEFAULT_BLOCK) -> DataFrame:
    """One row per record and hopping window that still accepted it:
    ``key, ms, partition, offset, window_start_ms``."""
    from vigil.operators.windows import WIN, assign_windows

    r = with_stream_time(records, block)
    w = assign_windows(r, size_ms, advance_ms)
    return (w.filter(F.col(WIN) + F.lit(size_ms + grace_ms) > F.col("stream_ms"))
             .drop("stream_ms"))
