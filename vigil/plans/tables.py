"""Table jobs: copies, fan-out, generators, stage metrics and record projections."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import generate
from vigil.operators.metrics import observe_stage
from vigil.operators.records import distinct_records, flatten_payload
from vigil.operators.sinks import fan_out
from vigil.schemas import PANEL_EVENT_FIELDS
from vigil.session import cut_lineage, new_work_dir
from vigil.sources import read_demo_orders, read_panel_events, read_panel_records


def copy_table(source: DataFrame, name: str, location: str) -> DataFrame:
    """Create table ``name`` with ``source``'s schema at ``location`` and insert every row.

    The table is created first (empty, same columns, types and nesting) and then filled
    with ``INSERT INTO ... SELECT``, the way a catalog copy is declared.
    """
    spark = source.sparkSession
    spark.catalog.createTable(name, path=location, source="parquet", schema=source.schema)
    source.write.insertInto(name)
    return spark.table(name)


def copy_demo_orders(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Copy the demo order table into a new table and return the new table."""
    location = new_work_dir(spark, "demo-orders-copy")
    name = name or "demo_orders_copy_" + location.rsplit("-", 1)[-1]
    return copy_table(read_demo_orders(spark, folder), name, location)


def fan_out_demo_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Send the demo orders to a print sink and a discard sink in one pass over the
    source; returns the rows that both received.  Each sink's row count is logged."""
    delivered = cut_lineage(read_demo_orders(spark, folder), "demo-orders")
    counts = fan_out(delivered, {"print": "print", "discard": "discard"})
    logging.getLogger(__name__).info("rows delivered: %s", counts)
    if counts["print"] != counts["discard"]:
        raise RuntimeError(f"sinks disagree: {counts}")
    return delivered


def generate_panel_events(spark: SparkSession, folder: str, rows: int = 10_000_000,
                          rate: float = 50.0, id_min: int = 1, id_max: int = 5_000_000,
                          start="2026-02-02T00:00:00Z", seed: int = 42) -> DataFrame:
    """Synthetic panel events with the declared payload schema of the event table."""
    read_panel_events(spark, folder).schema  # the declared schema must match the table
    return generate.generate_panel_events(spark, rows, rate, id_min, id_max, start, seed)


def generate_demo_rows(spark: SparkSession, folder: str, rows: int = 1_000_000,
                       seed: int = 42) -> DataFrame:
    """Random rows for the demo order table's declared schema."""
    schema = read_demo_orders(spark, folder).schema
    return generate.generate_table(spark, schema, rows, seed)


def stage_metrics(spark: SparkSession, folder: str, stage: str = "panel_events") -> DataFrame:
    """Pass every event row through a tap into the next stage (here a discarding
    sink) and return the tap's report: ``stage, rows, min_ts, max_ts``."""
    passed, obs = observe_stage(read_panel_events(spark, folder), stage)
    passed.write.format("noop").mode("overwrite").save()
    m = obs.get
    return spark.createDataFrame(
        [(stage, m["rows"], m["min_ts"], m["max_ts"])],
        "stage string, rows bigint, min_ts timestamp, max_ts timestamp")


def read_panel_record_table(spark: SparkSession, folder: str) -> DataFrame:
    """Raw topic records with their declared columns, unchanged."""
    from vigil.plans.ingest import read_panel_record_table as read

    return read(spark, folder)


def key_by_installation(spark: SparkSession, folder: str) -> DataFrame:
    """The payload-built installation key per record: ``partition, offset, installation_key``."""
    from vigil.operators.records import key_by_installation as key_by

    keyed = key_by(read_panel_events(spark, folder)).select("partition", "offset", "installation_key")
    return distinct_records(keyed)


def drop_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Event rows with a record key, flattened: key, payload, has_payload, partition,
    offset, timestamp (repeats kept)."""
    e = read_panel_events(spark, folder).filter(F.col("key").isNotNull())
    return flatten_payload(e, ["key"], ["partition", "offset", "timestamp"])


# --- Result statements (DuckDB) -------------------------------------------------------

INSTALLATION_KEYS_SQL = """SELECT DISTINCT ON ("partition", "offset") "partition", "offset",
       coalesce(panelEvent.sdKey.idCountry, 'null') || '_' ||
         coalesce(panelEvent.sdKey.idInstallation::VARCHAR, 'null') AS installation_key
FROM panel_events WHERE panelEvent IS NOT NULL AND panelEvent.sdKey IS NOT NULL"""

KEYED_EVENT_ROWS_SQL = """SELECT key, {payload}, panelEvent IS NOT NULL AS has_payload,
       "partition", "offset", make_timestamp(epoch_us("timestamp")) AS "timestamp"
FROM panel_events WHERE key IS NOT NULL""".format(
    payload=", ".join(f'panelEvent."{n}" AS "{n}"' for n in PANEL_EVENT_FIELDS))

EVENT_STAGE_METRICS_SQL = """SELECT 'panel_events' AS stage, count(*) AS rows,
       make_timestamp(epoch_us(min("timestamp"))) AS min_ts,
       make_timestamp(epoch_us(max("timestamp"))) AS max_ts
FROM panel_events"""

RAW_RECORDS_SQL = """SELECT key, value, topic, "partition", "offset",
       make_timestamp(epoch_us("timestamp")) AS "timestamp", timestampType
FROM panel_records"""

DEMO_ORDERS_SQL = "SELECT order_number, price, buyer, order_time FROM demo_orders"
