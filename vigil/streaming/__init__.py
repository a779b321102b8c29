"""Structured Streaming forms of the jobs.

Stateful rules run in ``transformWithStateInPandas`` processors keyed by
installation, using the same rule classes as the batch scans; aggregations use
Spark's own streaming aggregation with watermarks.  Every query writes through a
checkpointed, exactly-once sink, so a stop and restart neither loses nor repeats
output.
"""
