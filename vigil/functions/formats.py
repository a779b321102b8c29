"""Text and byte renderings of alerts, as the alert sinks publish them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def first_repeat_message(key: Column | str, is_first: Column | str) -> Column:
    """``FIRST event: K`` for the alert that opens a cooldown, else ``OTHER event: (K,K)``."""
    k = _c(key)
    return F.when(_c(is_first), F.concat(F.lit("FIRST event: "), k)).otherwise(
        F.concat(F.lit("OTHER event: ("), k, F.lit(","), k, F.lit(")"))
    )


def flag_message(flag: Column | str) -> Column:
    """``true`` / ``false`` text of an escalation flag."""
    return F.when(_c(flag), F.lit("true")).when(~_c(flag), F.lit("false"))


def window_label(key: Column | str, start_ms: Column | str, end_ms: Column | str) -> Column:
    """Window label ``[K@startMs/endMs]`` of a keyed window."""
    return F.concat(
        F.lit("["), _c(key), F.lit("@"), _c(start_ms).cast("string"), F.lit("/"),
        _c(end_ms).cast("string"), F.lit("]"),
    )


def count_text(n: Column | str) -> Column:
    """A count as plain decimal text."""
    return _c(n).cast("string")


def utf8_bytes(col: Column | str) -> Column:
    """UTF-8 bytes of a string column; null stays null."""
    return _c(col).cast("binary")


def parse_count(text: Column | str) -> Column:
    """Base-10 signed 64-bit integer of untrimmed text, else null."""
    t = _c(text)
    return F.when(t.rlike(r"\A[+-]?[0-9]+\z"), t.try_cast("bigint"))


def long_bytes_be(n: Column | str) -> Column:
    """8-byte big-endian two's complement of a bigint; null stays null."""
    return F.unhex(F.lpad(F.hex(_c(n).cast("bigint")), 16, "0"))
