"""Distributed synthetic data: panel events and random rows for a declared schema.

Rows come from ``spark.range`` and every value is a hash of ``(seed, row id, leaf)``,
so generation is parallel, needs no driver-side state and is reproducible: the same
parameters give the same rows on any cluster size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.keys import epoch_ms
from vigil.schemas import PANEL_EVENT

# Constant payload of generated panel events (every field except the sdKey ids and times).
GENERATED_PAYLOAD = {
    "armedType": "N",
    "channelComm": "GPRS",
    "devManufacturer": 101,
    "devType": "VECU",
    "deviceId": "QR",
    "dhpEnable": 0,
    "evNumber": "MAN",
    "evSource": "panel",
    "evTTCU": False,
    "eventCode": "RPI",
    "inOrOut": "INPUT",
    "protocolType": "IPLABEL",
    "sei": "TEST0001",
    "serviceType": "MAN",
    "sidPhoto": 2,
    "signal": "RPI",
    "simCarrier": "ORAN",
    "simNumber": 1000001,
    "sintetic": False,
    "sourceType": "PANEL",
    "targetType": "MACHINE",
    "timestampPhoto": 164263,
    "totalPhotos": 3,
    "transmissionType": "EVENT",
    "utcTime": "UTC+01:00",
    "zone": "QR01",
}
GENERATED_COUNTRY = "ESP"


def uniform_int(seed: int, row: Column, lo: int, hi: int, salt: int = 0) -> Column:
    """A deterministic draw from ``[lo, hi)`` per row (64-bit hash, negligible bias)."""
    return F.lit(lo) + F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), row), F.lit(hi - lo))


def generate_panel_events(spark: SparkSession, rows: int, rate: float = 50.0, id_min: int = 1,
                          id_max: int = 5_000_000, start="2026-02-02T00:00:00Z", seed: int = 0,
                          partitions: int | None = None) -> DataFrame:
    """Synthetic panel events paced at ``rate`` per second with uniform installation ids.

    Columns ``seq, ts, key`` and the 27 payload columns.  A hot-key run sets
    ``id_max = id_min + 1``.
    """
    base = epoch_ms(start)
    r = spark.range(0, rows, numPartitions=partitions) if partitions else spark.range(0, rows)
    seq = F.col("id")
    inst = uniform_int(seed, seq, id_min, id_max).cast("int")
    ms = F.lit(base) + F.floor(seq * F.lit(1000.0) / F.lit(float(rate))).cast("bigint")
    cols = []
    for f in PANEL_EVENT.fields:
        if f.name == "sdKey":
            cols.append(F.struct(F.lit(GENERATED_COUNTRY).alias("idCountry"),
                                 inst.alias("idInstallation"), ms.alias("timestampEvent"),
                                 ms.alias("timestampEventDevice")).alias("sdKey"))
        else:
            cols.append(F.lit(GENERATED_PAYLOAD[f.name]).cast(f.dataType).alias(f.name))
    out = r.select(seq.alias("seq"), F.timestamp_millis(ms).alias("ts"), *cols)
    key = F.concat(F.lit(GENERATED_COUNTRY + "_"), F.col("sdKey.idInstallation").cast("string"))
    return out.select("seq", "ts", key.alias("key"), *[f.name for f in PANEL_EVENT.fields])


_LETTERS = "abcdefghijklmnopqrstuvwxyz"


def _random_leaf(dtype: T.DataType, seed: int, row: Column, salt: int) -> Column:
    h = F.xxhash64(F.lit(seed), F.lit(salt), row)
    if isinstance(dtype, T.LongType):
        return h
    if isinstance(dtype, T.IntegerType):
        return F.pmod(h, F.lit(1 << 31)).cast("int")
    if isinstance(dtype, T.BooleanType):
        return F.pmod(h, F.lit(2)) == 1
    if isinstance(dtype, T.DecimalType):
        digits = dtype.precision - dtype.scale
        cap = 10 ** min(digits, 15)
        whole = F.pmod(h, F.lit(cap))
        cents = F.pmod(F.xxhash64(F.lit(seed), F.lit(salt + 7919), row), F.lit(10 ** dtype.scale))
        return (whole + cents / F.lit(10 ** dtype.scale)).cast(dtype)
    if isinstance(dtype, T.StringType):
        letters = [F.substring(F.lit(_LETTERS), (F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), F.lit(i), row),
                                                        F.lit(26)) + 1).cast("int"), 1) for i in range(8)]
        return F.initcap(F.concat(*letters))
    if isinstance(dtype, T.TimestampNTZType):
        span = 10 * 365 * 86_400_000_000
        micros = F.lit(1_600_000_000_000_000) + F.pmod(h, F.lit(span))
        return F.timestamp_micros(micros).cast("timestamp_ntz")
    if isinstance(dtype, T.TimestampType):
        return F.timestamp_micros(F.lit(1_600_000_000_000_000) + F.pmod(h, F.lit(10 ** 14)))
    if isinstance(dtype, T.DateType):
        return F.date_add(F.lit("2020-01-01").cast("date"), F.pmod(h, F.lit(3650)).cast("int"))
    if isinstance(dtype, T.DoubleType):
        return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
    raise TypeError(f"cannot generate {dtype}")


def generate_table(spark: SparkSession, schema: T.StructType, rows: int, seed: int = 0) -> DataFrame:
    """``rows`` random, non-null rows of ``schema`` (nested structs included)."""
    counter = [0]

    def build(dtype: T.DataType, row: Column) -> Column:
        if isinstance(dtype, T.StructType):
            return F.struct(*[build(f.dataType, row).alias(f.name) for f in dtype.fields])
        counter[0] += 1
        return _random_leaf(dtype, seed, row, counter[0])

    row = F.col("id")
    return spark.range(0, rows).select(*[build(f.dataType, row).alias(f.name) for f in schema.fields])
