"""Escalation and cooldown of repeated alerts, run on blocks of one key's alerts in parallel.

Both rules remember earlier alerts, so a block of alerts depends on all blocks before it, but
only through a small state.  As for bursts (:mod:`vigil.operators.burst_blocks`), a first pass
finds what each block makes of every state, these tables are chained key by key, and a second
pass applies the rule to the blocks.

* Escalation empties its window when more than ``threshold`` alert times are in it.  That is
  the burst rule with a threshold one higher, so its state is the length of the current run.
* A cooldown's state is its end.  The next first alert is the earliest one from then on, so
  jumps from each alert to the next first one lead to the last first alert of the block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from vigil.operators.burst_blocks import burst_block, in_blocks, pieces, reached_in, states_before
from vigil.session import cut_lineage, ship_package

# The end of a cooldown before a key's first alert.
NEVER = -(1 << 63)


def escalations(reached: list[int], near: np.ndarray, repeated: np.ndarray, threshold: int,
                before: int) -> tuple[np.ndarray, np.ndarray, int]:
    """For consecutive distinct alert times: whether the first alert of each is escalated,
    whether further alerts of the same time are, and the state after them.

    ``near`` marks times whose window holds ``threshold`` distinct times, ``reached`` lists the
    positions whose window holds one more, ``repeated`` marks times of several alerts.
    ``before`` and the state returned are the number of times in the current run, at most
    ``threshold``.
    """
    emptied, after = burst_block(reached, repeated, threshold + 1, before)
    emptied = np.array(emptied, np.int64)
    run_start = np.full(len(near) + 1, -before)
    run_start[emptied + 1] = emptied + ~repeated[emptied]
    run_start = np.maximum.accumulate(run_start)[:-1]
    first = near & (np.arange(len(near)) - run_start + 1 >= threshold)
    further = first.copy()
    further[emptied] = threshold <= 1
    return first, further, after


def escalated_times(times: DataFrame, threshold: int) -> DataFrame:
    """``key, ms, first, further``: whether the first and the further alerts of a time are escalated.

    ``times`` has one row per ``key`` and distinct ``ms`` with its ``block``, ``repeated``, and
    ``n``: ``threshold``, or one more, if the window ending there holds so many distinct times.
    """
    ship_package(times.sparkSession)

    def flags(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, 0
        for frame in frames:
            first, further = np.zeros(len(frame), bool), np.zeros(len(frame), bool)
            start = 0
            for name, piece in pieces(frame):
                if name != current:
                    current, state = name, int(piece["before"].iloc[0][0])
                end = start + len(piece)
                first[start:end], further[start:end], state = escalations(
                    reached_in(piece, threshold + 1), piece["n"].to_numpy() >= threshold,
                    piece["repeated"].to_numpy(), threshold, state)
                start = end
            yield pd.DataFrame({"key": frame["key"], "ms": frame["ms"], "first": first, "further": further})

    before = cut_lineage(states_before(times, [threshold + 1]), "escalation-states")
    return in_blocks(times.join(before, ["key", "block"])).mapInPandas(
        flags, "key string, ms long, first boolean, further boolean")


def cooldown_table(ms: np.ndarray, cooldown_ms: int, entries_end: int) -> tuple[np.ndarray, np.ndarray]:
    """What a block of ordered alert times makes of every cooldown that reaches into it.

    A cooldown that ends at or before ``ends[i]``, and after ``ends[i - 1]``, is followed by
    others, the last of which ends at ``after[i]``.  Cooldowns from earlier blocks end before
    ``entries_end``, so only times up to the first one from there on are listed.
    """
    places = np.arange(len(ms))
    jump = np.searchsorted(ms, ms + cooldown_ms)
    last = np.where(jump == len(ms), places, jump)
    while (last[last] != last).any():
        last = last[last]
    entries = np.searchsorted(ms, entries_end) + 1
    ends, after = ms[:entries], ms[last[:entries]] + cooldown_ms
    kept = np.append(after[1:] != after[:-1], True)
    return ends[kept], after[kept]


def cooldown_after(ends: np.ndarray, after: np.ndarray, until: int) -> int:
    """The end of the last cooldown after a block, given the end of the last one before it."""
    i = np.searchsorted(ends, until)
    return int(after[i]) if i < len(ends) else until


def first_alerts(ms: np.ndarray, cooldown_ms: int, until: int) -> list[int]:
    """The ordered alert times at which no cooldown runs, the last one before them ending at ``until``."""
    found = []
    while (i := np.searchsorted(ms, until)) < len(ms):
        found.append(int(ms[i]))
        until = found[-1] + cooldown_ms
    return found


def whole_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[list[tuple[tuple, list[pd.DataFrame]]]]:
    """The blocks that end in each frame, as their key and number and their rows in pieces."""
    current, parts = None, []
    for frame in frames:
        done = []
        for name, piece in pieces(frame):
            if name != current and parts:
                done.append((current, parts))
                parts = []
            current = name
            parts.append(piece)
        yield done
    yield [(current, parts)] if parts else []


def times_of(parts: list[pd.DataFrame]) -> np.ndarray:
    return np.concatenate([part["ms"].to_numpy() for part in parts])


def cooldown_starts(times: DataFrame, cooldown_ms: int, block_ms: int) -> DataFrame:
    """``key, ms`` of the alerts that open a cooldown.

    ``times`` has the columns ``key``, ``ms`` and ``block``, the number of the ``block_ms`` that
    ``ms`` is in.  A block is at least as long as the cooldown.
    """
    ship_package(times.sparkSession)

    def tables(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for blocks in whole_blocks(frames):
            rows = []
            for (key, block), parts in blocks:
                ends, after = cooldown_table(times_of(parts), cooldown_ms, int(block) * block_ms + cooldown_ms)
                rows.append((key, block, ends, after))
            yield pd.DataFrame(rows, columns=["key", "block", "ends", "after"])

    def chain(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, until = None, NEVER
        for frame in frames:
            before = []
            for key, ends, after in zip(frame["key"], frame["ends"], frame["after"]):
                if key != current:
                    current, until = key, NEVER
                before.append(until)
                until = cooldown_after(ends, after, until)
            yield pd.DataFrame({"key": frame["key"], "block": frame["block"], "before": before})

    def starts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for blocks in whole_blocks(frames):
            rows = [(key, ms) for (key, _), parts in blocks
                    for ms in first_alerts(times_of(parts), cooldown_ms, int(parts[0]["before"].iloc[0]))]
            yield pd.DataFrame(rows, columns=["key", "ms"])

    summaries = in_blocks(times).mapInPandas(tables, "key string, block long, ends array<long>, after array<long>")
    before = cut_lineage(summaries.repartition("key").sortWithinPartitions("key", "block").mapInPandas(
        chain, "key string, block long, before long"), "cooldown-states")
    return in_blocks(times.join(before, ["key", "block"])).mapInPandas(starts, "key string, ms long")
