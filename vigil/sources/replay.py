"""Stage a historical table as an ordered file replay for Structured Streaming.

A backfill runs the same streaming job that serves live traffic over files laid out
in arrival order: chunk ``i`` holds the ``i``-th part of the rows by arrival time, so each topic partition's rows still arrive in
offset order (offsets rise with arrival).  The file source reads the chunks oldest
first, one micro-batch per chunk, so all chunks have the same number of files, which exercises state carried across batches.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators.records import RECORD_ID

# A file of a chunk is written by one task, so it holds about so many rows at most.
ROWS_PER_FILE = 100_000


def stage_replay(df: DataFrame, folder: str, chunks: int = 4, time_col: str = "timestamp",
                 rows_per_file: int = ROWS_PER_FILE) -> int:
    """Write ``df`` into ``folder`` as ``chunks`` arrival-ordered slices of about equal size.

    Returns the number of files per chunk, to use as ``maxFilesPerTrigger`` so that
    one micro-batch reads one slice.  Slice bounds come from one aggregate,
    not from collecting rows.
    """
    time = F.unix_micros(time_col)
    shares = [i / chunks for i in range(1, chunks)] or [1.0]
    found = df.agg(F.count(time).alias("rows"), F.percentile_approx(time, shares).alias("bounds")).first()
    if not found["rows"]:
        df.limit(0).write.mode("append").parquet(folder)
        return 1
    ids = [c for c in RECORD_ID if c in df.columns] or [time_col]
    bounds = [None, *found["bounds"][:chunks - 1], None]
    files = math.ceil(found["rows"] / chunks / rows_per_file)
    for low, high in zip(bounds, bounds[1:]):
        part = df if low is None else df.where(time >= low)
        part = part if high is None else part.where(time < high)
        before = count_files(df, folder) if files > 1 and low is not None else 0
        # Dealing rows out in turn would sort them first.
        part.repartition(files, *ids).write.mode("append").parquet(folder)
        # Tasks without rows write no file, which a slice of few rows can have.
        missing = files - (count_files(df, folder) - before) if files > 1 else 0
        for _ in range(missing):
            df.limit(0).write.mode("append").parquet(folder)
    return files


def count_files(df: DataFrame, folder: str) -> int:
    return len(df.sparkSession.read.schema(df.schema).parquet(folder).inputFiles())
