"""Shared fixtures: one local Spark session, the table folders, and a DuckDB oracle.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
import sys
import tempfile
from collections import Counter

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from vigil.session import build_session


def data_dir(sf: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="vigil-tests-")
    session = build_session("local[*]", 8, **{"spark.checkpoint.dir": scratch})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return data_dir("sf0.01")


TABLES = ("panel_events", "panel_records", "excess_alerts", "demo_orders")


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def write_events(spark, folder, rows):
    """Write made-up panel events of key, partition, offset, arrival and, if given, event time (ms)."""
    from pyspark.sql import functions as F
    from vigil.schemas import PANEL_EVENTS_TABLE

    given = "key string, partition int, offset bigint, timestamp timestamp, panelEvent struct<sdKey: struct<idCountry: string, " \
            "idInstallation: bigint, timestampEvent: bigint>>"
    rows = [(*row[:4], {"sdKey": {"idCountry": row[0], "idInstallation": 1, "timestampEvent": row[4]}} if row[4:] else None) for row in rows]
    payload = F.from_json(F.to_json("panelEvent"), PANEL_EVENTS_TABLE["panelEvent"].dataType)
    events = spark.createDataFrame(rows, given).withColumn("panelEvent", payload)
    columns = [(F.col(f.name) if f.name in events.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in PANEL_EVENTS_TABLE.fields]
    events.select(*columns).write.parquet(f"{folder}/panel_events.parquet")


def norm(value):
    """Comparable form of a collected value (Spark or DuckDB)."""
    if hasattr(value, "asDict"):
        return tuple(sorted((k, norm(v)) for k, v in value.asDict(recursive=False).items()))
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return value
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def spark_rows(df):
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def duck_rows(folder: str, sql: str):
    con = duck(folder)
    return Counter(tuple(norm(v) for v in row) for row in con.execute(sql).fetchall())


def nullable(data_type):
    """``data_type`` with every nested field nullable (a valid cast target)."""
    from pyspark.sql import types as T

    if isinstance(data_type, T.StructType):
        return T.StructType([T.StructField(f.name, nullable(f.dataType), True) for f in data_type.fields])
    if isinstance(data_type, T.ArrayType):
        return T.ArrayType(nullable(data_type.elementType), True)
    return data_type


def assert_same_rows(df, folder: str, sql: str):
    """Compare ``df`` with the DuckDB result of ``sql`` as multisets of rows.

    DuckDB writes its result to parquet and Spark compares the two with ``exceptAll``
    in both directions, columns matched by position and cast to ``df``'s types, so
    large results are never collected into Python.
    """
    from pyspark.sql import functions as F

    spark = df.sparkSession
    path = os.path.join(tempfile.mkdtemp(prefix="vigil-ref-"), "ref.parquet")
    duck(folder).execute(f"COPY ({sql}) TO '{path}' (FORMAT parquet)")
    ref = spark.read.parquet(path)
    assert len(ref.columns) == len(df.columns), (ref.columns, df.columns)
    ref = ref.select([F.col(f"`{c}`").cast(nullable(f.dataType)).alias(f.name)
                      for c, f in zip(ref.columns, df.schema.fields)])
    got = df.cache()
    missing = ref.exceptAll(got)
    extra = got.exceptAll(ref)
    n_missing, n_extra = missing.count(), extra.count()
    assert n_missing == 0 and n_extra == 0, (
        f"{n_missing} missing, {n_extra} extra; missing e.g. {missing.take(3)}, "
        f"extra e.g. {extra.take(3)}")
    n = got.count()
    got.unpersist()
    return n
