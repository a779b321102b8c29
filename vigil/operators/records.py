"""Record-level projections and filters over the panel event topic tables.

A topic can re-deliver a record whole; copies share their identity columns
(``partition``/``offset``, plus ``topic`` for raw records).  Every job that counts or
orders records first keeps one row per identity.  When a job then groups by other
columns, :func:`distinct_records` can hash-partition by those grouping columns first,
so that removing copies and the grouping that follows share one exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.keys import (
    EVENT_TIME_FLOOR,
    arrival_ms,
    epoch_ms,
    event_ms,
    installation_key,
)
from vigil.schemas import PANEL_EVENT_FIELDS

RECORD_ID = ("partition", "offset")
RAW_RECORD_ID = ("topic", "partition", "offset")


class parallel_by(tuple):
    """Cluster columns with an explicit partition count (``spark.sql.shuffle.partitions``).

    Passed as ``cluster`` to :func:`distinct_records` before CPU-heavy per-row stages
    (codecs, Python scans): an explicit count keeps AQE from coalescing a small but
    expensive stage into a few tasks.
    """

    def __new__(cls, spark, *cols):
        obj = super().__new__(cls, cols)
        obj.partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return obj


def distinct_records(df: DataFrame, ids: Sequence[str] = RECORD_ID,
                     cluster: Sequence[str] | None = None) -> DataFrame:
    """One row per record identity.

    With ``cluster``, rows are first hash-partitioned by those columns (which must be
    equal on copies, e.g. the key and a window start); the de-duplication and any later
    grouping or window on the same columns then run without another shuffle.
    """
    if cluster:
        n = getattr(cluster, "partitions", None)
        df = df.repartition(n, *cluster) if n else df.repartition(*cluster)
        return df.dropDuplicates(list(dict.fromkeys([*cluster, *ids])))
    return df.dropDuplicates(list(ids))


def drop_null_keys(df: DataFrame, key: str = "key") -> DataFrame:
    """Ignore records without a record key."""
    return df.filter(F.col(key).isNotNull())


def key_by_installation(df: DataFrame, out: str = "installation_key") -> DataFrame:
    """Add the payload-built installation key; records without payload or sdKey go."""
    return (df.filter(F.col("panelEvent").isNotNull() & F.col("panelEvent.sdKey").isNotNull())
              .withColumn(out, installation_key()))


def with_event_time(df: DataFrame, as_of, floor=EVENT_TIME_FLOOR) -> DataFrame:
    """Add ``ms`` from ``sdKey.timestampEvent`` and keep records with a usable event time.

    Records without payload, sdKey or time, or with a time outside ``[floor, as_of]``
    (clock errors: second-based or future-dated stamps) are skipped.
    """
    lo, hi = epoch_ms(floor), epoch_ms(as_of)
    ms = event_ms()
    return (df.filter(F.col("panelEvent.sdKey").isNotNull() & ms.isNotNull()
                      & (ms >= lo) & (ms <= hi))
              .withColumn("ms", ms))


def payload_columns(event: str = "panelEvent") -> list:
    """The 27 payload fields as top-level columns, in wire order."""
    return [F.col(f"{event}.{name}").alias(name) for name in PANEL_EVENT_FIELDS]


def flatten_payload(df: DataFrame, leading: Sequence[str], trailing: Sequence[str] = (),
                    event: str = "panelEvent") -> DataFrame:
    """Select ``leading`` columns, the 27 payload fields, ``has_payload``, then ``trailing``."""
    return df.select(
        *leading,
        *payload_columns(event),
        F.col(event).isNotNull().alias("has_payload"),
        *trailing,
    )
