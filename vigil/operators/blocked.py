"""Per-key ordered computations that stay parallel when one key dominates.

A window partitioned only by key sends all of a key's rows to one task, so a key
holding a third of the data would serialise the job.  The helpers here partition by
key *and* a time bucket instead:

* :func:`with_halo` copies the rows near a bucket edge into the neighbouring bucket
  as read-only context, so range frames of bounded width are exact per bucket;
* :func:`next_value` and :func:`gap_segments` compute a per-bucket answer and repair
  the bucket edges from a small per-(key, bucket) summary (a blocked prefix scan);
* :func:`running_max_by_block` does the same for a running maximum along a long,
  ordered sequence (a topic partition in offset order).

Summary tables have one row per (key, bucket) or (partition, block), so they are
orders of magnitude smaller than the data; their joins are left to the planner, and
AQE broadcasts them only when their measured size is under the broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"
OWNER = "_owner"


def with_halo(df: DataFrame, t: str, bucket_ms: int, before_ms: int = 0,
              after_ms: int = 0) -> DataFrame:
    """Assign each row its bucket ``floor(t / bucket_ms)`` (``_owner`` true) and copy
    rows within ``before_ms`` of the next bucket's start, or within ``after_ms`` of
    their own bucket's start, into that neighbour as context (``_owner`` false)."""
    if before_ms > bucket_ms or after_ms > bucket_ms:
        raise ValueError("halo wider than a bucket")
    b = F.floor(F.col(t) / F.lit(bucket_ms)).cast("bigint")
    start = b * F.lit(bucket_ms)
    copies = F.array(
        F.struct(b.alias("b"), F.lit(True).alias("o")),
        F.when(F.lit(before_ms > 0) & (F.col(t) >= start + F.lit(bucket_ms - before_ms)),
               F.struct((b + 1).alias("b"), F.lit(False).alias("o"))),
        F.when(F.lit(after_ms > 0) & (F.col(t) < start + F.lit(after_ms)),
               F.struct((b - 1).alias("b"), F.lit(False).alias("o"))),
    )
    return (df.withColumn("_copy", F.explode(F.filter(copies, lambda c: c.isNotNull())))
              .withColumn(BUCKET, F.col("_copy.b"))
              .withColumn(OWNER, F.col("_copy.o"))
              .drop("_copy"))


def next_value(df: DataFrame, keys: Sequence[str], t: str, out: str, bucket_ms: int) -> DataFrame:
    """Add ``out``: the key's next greater value of ``t`` (null for the last).

    ``df`` must hold distinct ``(keys, t)``.  Within a bucket this is ``lead``; the last
    row of a bucket takes the minimum of the key's next non-empty bucket.
    """
    columns = [*df.columns, out]
    b = F.floor(F.col(t) / F.lit(bucket_ms)).cast("bigint")
    df = df.withColumn(BUCKET, b)
    inner = Window.partitionBy(*keys, BUCKET).orderBy(t)
    df = df.withColumn(out, F.lead(t).over(inner))
    firsts = df.groupBy(*keys, BUCKET).agg(F.min(t).alias("_first"))
    following = firsts.withColumn(
        "_next_first", F.lead("_first").over(Window.partitionBy(*keys).orderBy(BUCKET))
    ).select(*keys, BUCKET, "_next_first")
    return (df.join(following, [*keys, BUCKET], "left")
              .withColumn(out, F.coalesce(F.col(out), F.col("_next_first")))
              .select(*columns))


def gap_segments(df: DataFrame, keys: Sequence[str], t: str, gap_ms: int, out: str,
                 bucket_ms: int, order: Sequence[str] = ()) -> DataFrame:
    """Add ``out``: the start time of the row's segment, where a segment ends wherever
    consecutive times of a key are more than ``gap_ms`` apart.

    Rows of different segments never fall within ``gap_ms`` of each other, so a rule
    whose memory is at most ``gap_ms`` long can run on each segment independently.
    """
    columns = [*df.columns, out]
    halo = with_halo(df, t, max(bucket_ms, gap_ms), before_ms=gap_ms)
    w = Window.partitionBy(*keys, BUCKET).orderBy(t, OWNER, *order)
    prev = F.lag(t).over(w)
    starts = (halo.withColumn("_start", F.when(prev.isNull() | (F.col(t) - prev > gap_ms), F.col(t)))
                  .filter(F.col(OWNER)))
    running = Window.partitionBy(*keys, BUCKET).orderBy(t, *order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    starts = starts.withColumn("_running_start", F.max("_start").over(running))
    carry = (starts.groupBy(*keys, BUCKET).agg(F.max("_start").alias("_last_start"))
                   .withColumn("_carry", F.max("_last_start").over(
                       Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(
                           Window.unboundedPreceding, -1)))
                   .select(*keys, BUCKET, "_carry"))
    return (starts.join(carry, [*keys, BUCKET], "left")
                  .withColumn(out, F.coalesce("_running_start", "_carry"))
                  .select(*columns))


def running_max_by_block(df: DataFrame, part: str, order: str, value: str, out: str,
                         block: int = 1 << 16) -> DataFrame:
    """Add ``out``: the greatest ``value`` over rows of the same ``part`` with
    ``order`` up to and including this row's.

    Rows are cut into blocks of ``block`` consecutive ``order`` values; each block
    takes its own running maximum and the maximum of all earlier blocks from a
    per-(part, block) summary, so no task holds a whole partition.
    """
    columns = [*df.columns, out]
    blk = F.floor(F.col(order) / F.lit(block)).cast("bigint")
    df = df.withColumn(BUCKET, blk)
    inner = Window.partitionBy(part, BUCKET).orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    df = df.withColumn(out, F.max(value).over(inner))
    prior = (df.groupBy(part, BUCKET).agg(F.max(value).alias("_blk_max"))
               .withColumn("_prior", F.max("_blk_max").over(
                   Window.partitionBy(part).orderBy(BUCKET).rowsBetween(
                       Window.unboundedPreceding, -1)))
               .select(part, BUCKET, "_prior"))
    return (df.join(prior, [part, BUCKET], "left")
              .withColumn(out, F.greatest(F.col(out), F.col("_prior")))
              .select(*columns))
