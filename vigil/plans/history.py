"""The clean event history: one row per event, in a table partitioned by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.records import distinct_records, payload_columns
from vigil.operators.sinks import replace_table
from vigil.schemas import PANEL_EVENT_FIELDS
from vigil.sources import read_panel_events

HISTORY_TABLE = "clean_events"
RECORD_COLUMNS = ["day", "key", "partition", "offset", "timestamp", "copies"]


def one_row_per_event(events: DataFrame) -> DataFrame:
    """``RECORD_COLUMNS`` and the 27 payload columns of each event's first record.

    Senders repeat events under new offsets, so records with equal payloads are copies, nulls
    included.  Without installation number or event time a payload says too little to tell, and
    each such record is an event of its own.  Records are shuffled once, by content.
    """
    sender = F.col("panelEvent.sdKey")
    own = F.when(sender["idInstallation"].isNull() | sender["timestampEvent"].isNull(), F.struct("partition", "offset"))
    records = events.withColumn("_own", own).withColumn("_content", F.xxhash64("panelEvent", "_own"))
    records = distinct_records(records, cluster=("_content",))
    first = F.min(F.struct("timestamp", "partition", "offset", "key"))
    found = records.groupBy("_content", "_own", "panelEvent").agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
    return found.select(F.to_date("_first.timestamp").alias("day"), "_first.key", "_first.partition", "_first.offset",
                        "_first.timestamp", "copies", *payload_columns())


def deduplicated_events(spark: SparkSession, folder: str, table: str = HISTORY_TABLE) -> DataFrame:
    """Write the clean event history to ``table`` and return it; a rerun replaces what the table holds."""
    replace_table(one_row_per_event(read_panel_events(spark, folder)), table, by="day")
    return spark.table(table).select(*RECORD_COLUMNS, *PANEL_EVENT_FIELDS)


# --- Result statement (DuckDB) --------------------------------------------------------

CLEAN_EVENTS_SQL = f"""WITH records AS (
  SELECT DISTINCT ON ("partition", "offset") *,
         CASE WHEN panelEvent.sdKey.idInstallation IS NULL OR panelEvent.sdKey.timestampEvent IS NULL
              THEN "partition" || ':' || "offset" END AS own
  FROM panel_events
),
ranked AS (
  SELECT *, count(*) OVER same AS copies, row_number() OVER (same ORDER BY "timestamp", "partition", "offset") AS place
  FROM records WINDOW same AS (PARTITION BY own, panelEvent)
)
SELECT make_timestamp(epoch_us("timestamp"))::DATE AS day, key, "partition", "offset", make_timestamp(epoch_us("timestamp")) AS "timestamp", copies,
       {', '.join(f'panelEvent.{name}' for name in PANEL_EVENT_FIELDS)}
FROM ranked WHERE place = 1"""
