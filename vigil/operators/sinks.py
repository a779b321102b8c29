"""Record sinks: topics (Spark's Kafka sink) or folders, batch and streaming.

A sink is a small dict: ``{"format": "kafka", "topic": ..., **kafka_options}`` or
``{"format": "parquet", "path": ...}`` (any file format works).  Records are
``key binary, value binary`` (plus any extra columns a folder sink keeps).  A topic cannot
be asked what it holds, so a folder lists the ids of the alerts sent to it: ``sent`` in the
sink, or one in the shared working folder for each job and topic.
"""

from __future__ import annotations

import json
import os
from functools import reduce
from hashlib import sha256
from operator import and_

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vigil.functions.formats import long_bytes_be, parse_count, utf8_bytes
from vigil.session import cut_lineage, new_work_dir, work_root


def text_records(df: DataFrame, key: str | None = "key", value: str = "value", *keep: str) -> DataFrame:
    """UTF-8 key and value bytes and the columns ``keep``; an absent or null key gives an unkeyed record."""
    k = utf8_bytes(key) if key else F.lit(None).cast("binary")
    return df.select(k.alias("key"), utf8_bytes(value).alias("value"), *keep)


def count_records(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """UTF-8 key and the count as 8 big-endian bytes (null when the text is no integer)."""
    return df.select(utf8_bytes(key).alias("key"), long_bytes_be(parse_count(value)).alias("value"))


def write_records(df: DataFrame, sink: dict, mode: str = "append") -> None:
    """Write a batch of records to a topic or folder sink."""
    opts = dict(sink)
    fmt = opts.pop("format", "parquet")
    if "path" not in opts:
        df.select("key", "value").write.mode("append").format(fmt).options(**opts).save()
        return
    path = opts.pop("path")
    df.write.mode(mode).format(fmt).options(**opts).save(path)


def publish(alerts: DataFrame, records, sink: dict | None, name: str) -> DataFrame:
    """Compute ``alerts`` once, write ``records(alerts)`` to ``sink`` and return the alerts.

    Without ``sink`` the records go to a new folder of the job.  ``records`` keeps the column
    ``alert_id``, a digest of the job's name and the whole alert.  A sink gets only alerts
    that it did not get before, so a job can be repeated, also on more events.
    """
    spark = alerts.sparkSession
    alerts = cut_lineage(alerts, name)
    sink = sink or {"format": "parquet", "path": new_work_dir(spark, f"{name}-records")}
    alert = F.to_json(F.struct(F.lit(name).alias("job"), F.struct(*alerts.columns).alias("alert")), {"timeZone": "UTC"})
    rows = records(alerts.withColumn("alert_id", F.sha2(alert, 256)))
    if "path" in sink:
        append_new(rows, sink, ["alert_id"])
    else:
        send_new(rows, sink, name)
    return alerts


def send_new(rows: DataFrame, sink: dict, name: str) -> None:
    """Send those rows to a topic whose ``alert_id`` is not listed as sent, then list them.

    A run that is stopped between the two sends its new rows again when it is repeated.
    """
    topic = {option: value for option, value in sink.items() if option != "sent"}
    own = sha256(json.dumps([name, topic.get("topic"), topic.get("kafka.bootstrap.servers")]).encode()).hexdigest()
    sent = {"path": sink.get("sent") or os.path.join(work_root(rows.sparkSession), "sent-alerts", own)}
    rows = cut_lineage(not_held(rows, sent, ["alert_id"], rows.select("alert_id").schema), "new-alerts")
    write_records(rows, topic)
    write_records(rows.select("alert_id"), sent)


def not_held(rows: DataFrame, sink: dict, keys: list[str], schema=None) -> DataFrame:
    """Those rows whose ``keys`` a folder sink does not hold; its ``schema`` is that of the rows by default."""
    spark = rows.sparkSession
    if not exists(spark, sink["path"]):
        return rows
    held = read_back(spark, sink, schema or rows.schema).select(*(F.col(k).alias(f"held_{k}") for k in keys))
    return rows.join(held, reduce(and_, (F.col(k).eqNullSafe(F.col(f"held_{k}")) for k in keys)), "left_anti")


def append_new(rows: DataFrame, sink: dict, keys: list[str]) -> None:
    """Write those rows to a folder sink whose ``keys`` it does not hold yet."""
    write_records(not_held(rows, sink, keys), sink)


def replace_table(rows: DataFrame, name: str, by: str) -> None:
    """Make ``rows`` the content of the table ``name``, with a folder for each value of ``by``.

    They are written to a new folder, to which the view ``name`` then turns.  So readers see
    the old content or the new one, and a run that stops halfway changes nothing.  The folders
    of earlier runs stay.
    """
    spark = rows.sparkSession
    path = new_work_dir(spark, name)
    rows.write.partitionBy(by).parquet(path)
    source = f"SELECT * FROM parquet.`{path}`"
    if spark.read.schema(rows.schema).parquet(path).isEmpty():
        columns = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in rows.schema.fields)
        source = f"SELECT {columns} WHERE false"
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {source}")


def exists(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def read_back(spark: SparkSession, sink: dict, schema=None) -> DataFrame:
    """Read what a folder sink holds."""
    opts = dict(sink)
    fmt = opts.pop("format", "parquet")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(opts["path"])


def print_rows(df: DataFrame) -> int:
    """A print sink: every executor prints its rows to its own standard output.

    Returns the number of rows printed, counted by an accumulator in the same job.
    """
    printed = df.sparkSession.sparkContext.accumulator(0)

    def show(rows):
        n = 0
        for row in rows:
            print(row)
            n += 1
        printed.add(n)

    df.foreachPartition(show)
    return int(printed.value)


def discard_rows(df: DataFrame) -> int:
    """A discard sink: accepts every row and keeps none (Spark's ``noop`` format)."""
    obs = Observation("discard_sink")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format("noop").mode("overwrite").save()
    return int(obs.get["rows"])


def fan_out(df: DataFrame, sinks: dict) -> dict:
    """Deliver ``df`` to several sinks while reading its source once.

    ``sinks`` maps a name to ``"print"``, ``"discard"`` or a record-sink dict.  The
    input is persisted (memory, spilling to disk) for the duration of the fan-out,
    so each sink reuses the single scan; returns the row count each sink accepted.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    counts = {}
    try:
        for name, sink in sinks.items():
            if sink == "print":
                counts[name] = print_rows(cached)
            elif sink == "discard":
                counts[name] = discard_rows(cached)
            else:
                obs = Observation(f"sink_{name}")
                write_records(cached.observe(obs, F.count(F.lit(1)).alias("rows")), sink)
                counts[name] = int(obs.get["rows"])
    finally:
        cached.unpersist()
    return counts
