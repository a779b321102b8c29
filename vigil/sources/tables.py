"""Declared-schema readers.

Tables are read with the schemas of :mod:`vigil.schemas`, never inferred.  Parquet
scans keep predicate pushdown and column pruning (including nested fields), so the
operators select only what they use and Catalyst trims the scan.

Topic access goes through :func:`read_records` / :func:`stream_records`, which take
either Spark's Kafka source (broker, topic and security settings are caller options)
or a parquet replay of the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vigil.schemas import (
    DEMO_ORDERS_TABLE,
    EXCESS_ALERTS_TABLE,
    PANEL_EVENTS_TABLE,
    RECORDS_TABLE,
    TABLE_SCHEMAS,
)


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    """Read one of the known tables from ``folder`` with its declared schema, or the part of it given."""
    return spark.read.schema(schema or TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_panel_events(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(PANEL_EVENTS_TABLE).parquet(table_path(folder, "panel_events"))


def read_panel_records(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(RECORDS_TABLE).parquet(table_path(folder, "panel_records"))


def read_excess_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(EXCESS_ALERTS_TABLE).parquet(table_path(folder, "excess_alerts"))


def read_demo_orders(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(DEMO_ORDERS_TABLE).parquet(table_path(folder, "demo_orders"))


def read_records(spark: SparkSession, fmt: str = "kafka", **options: str) -> DataFrame:
    """Read topic records as a batch, from the earliest offset.

    ``fmt="kafka"`` uses Spark's Kafka source; pass ``kafka.bootstrap.servers``,
    ``subscribe`` and any ``kafka.security.*`` / ``kafka.sasl.*`` settings as options.
    ``fmt="parquet"`` reads a replay of the same columns from ``path``.
    """
    if fmt == "kafka":
        opts = {"startingOffsets": "earliest", **options}
        return spark.read.format("kafka").options(**opts).load()
    path = options.pop("path")
    return spark.read.schema(RECORDS_TABLE).options(**options).parquet(path)


def stream_records(spark: SparkSession, fmt: str = "kafka", **options: str) -> DataFrame:
    """Read topic records as a stream, from the earliest offset on first start."""
    if fmt == "kafka":
        opts = {"startingOffsets": "earliest", **options}
        return spark.readStream.format("kafka").options(**opts).load()
    return stream_table(spark, options.pop("path"), RECORDS_TABLE, **options)


def stream_table(spark: SparkSession, folder: str, schema, glob: str | None = None,
                 files_per_batch: int | None = None, **options: str) -> DataFrame:
    """Stream the parquet files of ``folder`` with a declared schema.

    ``glob`` restricts the files (a folder may hold several tables);
    ``files_per_batch`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(schema).options(**options)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)
