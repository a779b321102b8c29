"""Stage taps: pass rows through and report how many passed and their time range."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def stage_metric_columns(time_col: str = "timestamp") -> list:
    return [F.count(F.lit(1)).alias("rows"), F.min(time_col).alias("min_ts"),
            F.max(time_col).alias("max_ts")]


def observe_stage(df: DataFrame, name: str, time_col: str = "timestamp"):
    """``(passed, observation)``: ``passed`` is ``df`` unchanged; once an action has run
    on it, ``observation.get`` holds ``rows, min_ts, max_ts`` of the rows that passed."""
    obs = Observation(name)
    return df.observe(obs, *stage_metric_columns(time_col)), obs
