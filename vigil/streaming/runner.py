"""Run a streaming job to completion over a staged replay and read its sink back.

Live deployments point the same jobs at Spark's Kafka source with a long-running
trigger; backfills and checks replay a table: :func:`replay` stages it as
arrival-ordered files and streams them one slice per micro-batch, and
:func:`run` drives the query with ``availableNow`` into a checkpointed sink.

Sinks are exactly-once: append output goes to Spark's file sink (its metadata log
makes a replayed batch invisible), and update output goes through ``foreachBatch``
into one folder per batch id, overwritten if a batch is re-run after a restart.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.operators.sinks import exists
from vigil.session import configure, new_work_dir, ship_package
from vigil.sources import read_table, stage_replay, stream_table
from vigil.sources.replay import count_files
from vigil.schemas import TABLE_SCHEMAS

BATCH = "_batch"


def replay(spark: SparkSession, folder: str, table: str, chunks: int = 4,
           heartbeat_ms: int | None = None, time_col: str = "timestamp", checkpoint: str | None = None,
           schema=None, **place) -> DataFrame:
    """Stream ``table`` from ``folder`` as ``chunks`` arrival-ordered micro-batches.

    With ``heartbeat_ms`` a key-less heartbeat record stamped at that time is
    appended to the replay, twice, as two micro-batches: the first moves the
    watermark past the last real record, the second runs with that watermark so
    pending event-time timers fire -- what a live heartbeat source does.

    ``schema`` is the part of the table's schema that the stream uses, if not all: each record
    is staged with those columns alone, which spares copying wide payloads.

    A stream that goes on from a ``checkpoint`` needs the files that it began with, so they are
    kept beside it and staged once.
    """
    configure(spark)
    ship_package(spark)
    schema = schema or TABLE_SCHEMAS[table]
    src = read_table(spark, folder, table, schema)
    if checkpoint and exists(spark, checkpoint):
        stage = checkpoint + "-replay"
        files = count_files(src, stage) // (chunks + (2 if heartbeat_ms is not None else 0))
        return stream_table(spark, stage, schema, files_per_batch=max(files, 1))
    stage = checkpoint + "-replay" if checkpoint else new_work_dir(spark, f"{table}-replay")
    files = stage_replay(src, stage, chunks, time_col)
    if heartbeat_ms is not None:
        stage_heartbeats(src, stage, heartbeat_ms, time_col, files)
    return stream_table(spark, stage, schema, files_per_batch=files)


def stage_heartbeats(src: DataFrame, stage: str, heartbeat_ms: int, time_col: str = "timestamp", files: int = 1) -> None:
    """Append two heartbeats with the columns of ``src`` to a staged replay, each a record in so many ``files``."""
    beat = src.sparkSession.range(0, files, 1, files).select(*[
        (F.timestamp_millis(F.lit(heartbeat_ms)) if c == time_col
         else F.lit(-1).cast(src.schema[c].dataType) if c in ("partition", "offset")
         else F.lit(None).cast(src.schema[c].dataType)).alias(c)
        for c in src.columns])
    beat.write.mode("append").parquet(stage)
    beat.write.mode("append").parquet(stage)


def run(stream: DataFrame, name: str, mode: str = "append", checkpoint: str | None = None,
        out: str | None = None, folders: str | None = None) -> str:
    """Run ``stream`` until its input is exhausted; return the sink folder.

    With the same ``out`` and ``checkpoint`` as an earlier run it resumes where that stopped.
    ``mode="append"`` uses the file sink, with a folder for each value of the column ``folders``; ``mode="update"`` writes each micro-batch's
    updates (tagged with ``_batch``) to its own folder.
    """
    spark = stream.sparkSession
    out = out or new_work_dir(spark, name)
    checkpoint = checkpoint or out + "-checkpoint"
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if mode == "append":
        writer = writer.partitionBy(folders) if folders else writer
        query = writer.outputMode("append").format("parquet").start(out)
    else:
        def write_batch(batch: DataFrame, batch_id: int) -> None:
            (batch.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
                  .write.mode("overwrite").parquet(os.path.join(out, f"{BATCH}={batch_id}")))

        query = writer.outputMode("update").foreachBatch(write_batch).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return out


def read_appended(spark: SparkSession, out: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(out)


def follow(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """Stream what another stream's file sink holds and still gets."""
    return spark.readStream.schema(schema).parquet(out)


def latest_updates(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """The last update per ``keys`` across all micro-batches of an update-mode sink."""
    updates = spark.read.parquet(out)
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
    return updates.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", BATCH)
