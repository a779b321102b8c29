"""vigil: Spark jobs that watch fleets of alarm panels through their event streams.

The library answers two questions about every installation, on historical tables and
on Structured Streaming alike: is it sending too many signals (sliding, tumbling and
hopping burst rules, with escalation and first/repeat tagging), and has it gone
quiet (silence timers and silent windows)?  Around those sit the ingest and export
jobs for framed binary Avro topic records, and a few table utilities.

Every operator is a plain ``DataFrame -> DataFrame`` function; the ``plans`` package
wires them into the end-to-end jobs.
"""

__all__ = ["schemas", "session"]
