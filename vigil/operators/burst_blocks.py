"""The sliding burst rule, run on blocks of one key's history in parallel.

An alert starts the count anew, so whether a time alerts depends on all alerts before it.
But all that a block of times needs to know of its past is how many times the current run
has had, and beyond ``threshold - 1`` the number makes no difference.  So the first pass
finds, for each block and each such number, the number that the block leaves behind.  These
small tables are chained key by key, and a second pass over the blocks emits the alerts.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from vigil.session import cut_lineage, ship_package


def burst_block(reached: list[int], repeated: np.ndarray, threshold: int, before: int) -> tuple[list[int], int]:
    """Positions of the alerts among consecutive distinct times, and the state after them.

    ``reached`` lists the positions whose window holds ``threshold`` (2 or more) distinct
    times, ``repeated`` marks times of several records: after an alert, the next of them
    starts the new run.  ``before`` and the state returned are the number of times that the
    current run has had, at most ``threshold - 1``.
    """
    alerts, start = [], -before
    while True:
        i = bisect_left(reached, start + threshold - 1)
        if i == len(reached):
            return alerts, min(len(repeated) - start, threshold - 1)
        at = reached[i]
        alerts.append(at)
        start = at if repeated[at] else at + 1


def pieces(frame: pd.DataFrame) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """Runs of consecutive rows of the same key and block."""
    if not len(frame):
        return
    keys, blocks = frame["key"].to_numpy(), frame["block"].to_numpy()
    edges = np.flatnonzero((keys[1:] != keys[:-1]) | (blocks[1:] != blocks[:-1])) + 1
    for start, end in zip([0, *edges], [*edges, len(frame)]):
        yield (keys[start], blocks[start]), frame.iloc[start:end]


def reached_in(piece: pd.DataFrame, threshold: int) -> list[int]:
    return np.flatnonzero(piece["n"].to_numpy() >= threshold).tolist()


def in_blocks(df: DataFrame) -> DataFrame:
    """Each block's times in order, in one partition; their number grows with the data, so that tasks do not."""
    return df.repartition("key", "block").sortWithinPartitions("key", "block", "ms")


def states_before(times: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """``key``, ``block`` and ``before``: the state of each threshold's rule as the block begins."""
    def tables(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, after = None, []
        for frame in frames:
            done = []
            for name, piece in pieces(frame):
                if name != current:
                    if current is not None:
                        done.append((*current, [table.tolist() for table in after]))
                    current, after = name, [np.arange(n) for n in thresholds]
                repeated = piece["repeated"].to_numpy()
                for i, n in enumerate(thresholds):
                    reached = reached_in(piece, n)
                    after[i] = np.array([burst_block(reached, repeated, n, k)[1] for k in range(n)])[after[i]]
            yield pd.DataFrame(done, columns=["key", "block", "after"])
        if current is not None:
            yield pd.DataFrame([(*current, [table.tolist() for table in after])], columns=["key", "block", "after"])

    def chain(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, []
        for frame in frames:
            before = []
            for key, after in zip(frame["key"], frame["after"]):
                if key != current:
                    current, state = key, [0] * len(thresholds)
                before.append(state)
                state = [int(table[k]) for table, k in zip(after, state)]
            yield pd.DataFrame({"key": frame["key"], "block": frame["block"], "before": before})

    blocks = in_blocks(times.select("key", "block", "ms", "repeated", "n")).mapInPandas(
        tables, "key string, block long, after array<array<int>>")
    return blocks.repartition("key").sortWithinPartitions("key", "block").mapInPandas(
        chain, "key string, block long, before array<int>")


def block_alerts(times: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """``threshold``, ``key`` and ``ms`` of all alerts, for thresholds of 2 or more.

    ``times`` has one row per ``key`` and distinct ``ms``, with its ``block`` (which rises
    with the time), ``repeated`` (several records have this time) and ``n`` (the largest
    threshold that the window ending there reaches).  Times that are in no window of an alert may be missing.
    """
    ship_package(times.sparkSession)

    def alerts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, []
        for frame in frames:
            found = []
            for name, piece in pieces(frame):
                if name != current:
                    current, state = name, [int(k) for k in piece["before"].iloc[0]]
                repeated, ms = piece["repeated"].to_numpy(), piece["ms"].to_numpy()
                for i, n in enumerate(thresholds):
                    places, state[i] = burst_block(reached_in(piece, n), repeated, n, state[i])
                    found += [(n, name[0], ms[place]) for place in places]
            yield pd.DataFrame(found, columns=["threshold", "key", "ms"])

    before = cut_lineage(states_before(times, thresholds), "burst-states")
    placed = times.select("key", "block", "ms", "repeated", "n").join(before, ["key", "block"])
    return in_blocks(placed).mapInPandas(alerts, "threshold int, key string, ms long")
