"""Lateness jobs on panel event time: late records, final window counts, late rates.

Event time is ``sdKey.timestampEvent``; records without it, or outside
``[2026-01-01, as_of]``, are skipped as clock errors before stream time is taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.keys import MINUTE_MS, epoch_ms, ms_to_ts
from vigil.operators import lateness, windows
from vigil.operators.records import distinct_records, drop_null_keys, with_event_time
from vigil.plans.result_sql import ACCEPTED_MINUTE_RECORDS, AS_OF_MS, ts
from vigil.sources import read_panel_events

AS_OF = "2026-02-16T00:00:00Z"
SIZE_MS = MINUTE_MS
GRACE_MS = 10_000


def event_time_records(events: DataFrame, as_of=AS_OF) -> DataFrame:
    """Canonical records on event time: ``key, ms, partition, offset`` (one per record)."""
    e = with_event_time(drop_null_keys(events), as_of)
    return distinct_records(e.select("key", "ms", "partition", "offset"))


def drop_late(spark: SparkSession, folder: str, size_ms: int = SIZE_MS,
              grace_ms: int = GRACE_MS, as_of=AS_OF) -> DataFrame:
    """Records accepted by their one-minute window: ``key, partition, offset, ts``."""
    r = lateness.mark_late(event_time_records(read_panel_events(spark, folder), as_of),
                           size_ms, grace_ms)
    return r.filter("accepted").select("key", "partition", "offset", ms_to_ts("ms").alias("ts"))


def final_window_counts(spark: SparkSession, folder: str, size_ms: int = SIZE_MS,
                        grace_ms: int = GRACE_MS, as_of=AS_OF) -> DataFrame:
    """Each key's accepted count per closed window: ``key, window_start, window_end, n``."""
    r = lateness.mark_late(event_time_records(read_panel_events(spark, folder), as_of),
                           size_ms, grace_ms).filter("accepted")
    c = windows.window_counts(r.select("key", "ms", "partition", "offset"), size_ms)
    c = c.filter(F.col(windows.WIN) + F.lit(size_ms + grace_ms) <= F.lit(epoch_ms(as_of)))
    return c.select("key", ms_to_ts(windows.WIN).alias("window_start"),
                    ms_to_ts(F.col(windows.WIN) + size_ms).alias("window_end"), "n")


def late_rows_by_partition(spark: SparkSession, folder: str, size_ms: int = SIZE_MS,
                           grace_ms: int = GRACE_MS, as_of=AS_OF) -> DataFrame:
    """Per topic partition, records considered and records dropped as late."""
    r = lateness.mark_late(event_time_records(read_panel_events(spark, folder), as_of),
                           size_ms, grace_ms)
    return r.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(~F.col("accepted")).alias("dropped"),
    )


# --- Result statements (DuckDB) -------------------------------------------------------

ACCEPTED_RECORDS_SQL = f"""WITH {ACCEPTED_MINUTE_RECORDS}
SELECT key, "partition", "offset", {ts('ms')} AS ts FROM judged WHERE accepted"""

CLOSED_MINUTE_COUNTS_SQL = f"""WITH {ACCEPTED_MINUTE_RECORDS}
SELECT key, {ts('ws')} AS window_start, {ts('ws + 60000')} AS window_end, count(*) AS n
FROM judged WHERE accepted AND ws + 60000 + 10000 <= {AS_OF_MS}
GROUP BY key, ws"""

LATE_ROWS_PER_PARTITION_SQL = f"""WITH {ACCEPTED_MINUTE_RECORDS}
SELECT "partition", count(*) AS records, count(*) FILTER (WHERE NOT accepted) AS dropped
FROM judged GROUP BY "partition"
"""
