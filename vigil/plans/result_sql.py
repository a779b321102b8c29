"""Shared pieces of the DuckDB result statements that test the jobs.

Each job module states, next to its code, a plain SQL query over the tables
(registered as views under their own names) that computes the same result without
any of the job's optimisations.  The tests run both and compare.  These fragments
are the record definitions all of them share.
"""

# 2026-01-01T00:00Z, 2026-02-16T00:00Z and 2026-02-16T08:00Z in epoch milliseconds.
FLOOR_MS = 1767225600000
AS_OF_MS = 1771200000000
ARRIVAL_AS_OF_MS = 1771228800000

# One row per (partition, offset) with a record key, timed by arrival (ms).
ARRIVAL_RECORDS = """
rec AS (
  SELECT DISTINCT ON ("partition", "offset")
         key, "partition", "offset", "timestamp", epoch_us("timestamp") // 1000 AS ms
  FROM panel_events
  WHERE key IS NOT NULL
)"""

# One row per (partition, offset) with a record key and a usable event time.
EVENT_RECORDS = f"""
erec AS (
  SELECT DISTINCT ON ("partition", "offset")
         key, "partition", "offset", panelEvent, panelEvent.sdKey.timestampEvent AS ms
  FROM panel_events
  WHERE key IS NOT NULL
    AND panelEvent.sdKey.timestampEvent BETWEEN {FLOOR_MS} AND {AS_OF_MS}
)"""

# Event-time records with the one-minute, 10-second-grace acceptance flag.
ACCEPTED_MINUTE_RECORDS = EVENT_RECORDS + """,
streamed AS (
  SELECT *, max(ms) OVER (PARTITION BY "partition" ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_ms
  FROM erec
),
judged AS (
  SELECT *, ms - ms % 60000 AS ws, (ms - ms % 60000) + 60000 + 10000 > stream_ms AS accepted
  FROM streamed
)"""


def ts(ms_expr: str) -> str:
    """A naive UTC timestamp from epoch milliseconds."""
    return f"make_timestamp(({ms_expr}) * 1000)"
