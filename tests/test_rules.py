"""Boundary cases of the sequential rules, and a randomised check against naive models."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from vigil.functions.rules import Cooldown, RepeatEscalation, SlidingBurst
from vigil.operators.burst_blocks import burst_block
from vigil.operators.repeat_blocks import NEVER, cooldown_after, cooldown_table, escalations, first_alerts


def burst_times(times, window, n):
    rule = SlidingBurst(window, n)
    return [t for t in times if rule.push(t)]


def escalation_flags(times, window, m):
    rule = RepeatEscalation(window, m)
    return [rule.push(t) for t in times]


def first_flags(times, cooldown):
    rule = Cooldown(cooldown)
    return [rule.push(t) for t in times]


def test_burst_lower_bound_is_inclusive():
    assert burst_times([0, 5, 10], 10, 3) == [10]


def test_burst_expiry():
    assert burst_times([0, 5, 11], 10, 3) == []


def test_burst_window_slides():
    assert burst_times([0, 8, 12, 15], 10, 3) == [15]


def test_burst_resets_after_alert():
    assert burst_times(list(range(7)), 10, 3) == [2, 5]


def test_burst_equal_times_count_once():
    assert burst_times([0, 0, 0, 1], 10, 3) == []


def test_burst_equal_time_counts_again_after_reset():
    assert burst_times([0, 1, 2, 2, 3, 4], 10, 3) == [2, 4]


def test_escalation_resets_above_threshold():
    assert escalation_flags(list(range(7)), 100, 2) == [False, True, True, False, True, True, False]


def test_escalation_inclusive_bound_then_expiry():
    assert escalation_flags([0, 100, 201], 100, 2) == [False, True, False]


def test_escalation_no_reset_at_threshold():
    assert escalation_flags([0, 60, 120, 180], 100, 2) == [False, True, True, True]


def test_cooldown_not_extended_by_repeats():
    flags = first_flags([0, 6, 9, 10, 19, 25], 10)
    assert [t for t, f in zip([0, 6, 9, 10, 19, 25], flags) if f] == [0, 10, 25]


def naive_burst(times, window, n):
    live, out = set(), []
    for t in times:
        live.add(t)
        inside = {x for x in live if t - window <= x <= t}
        if len(inside) >= n:
            out.append(t)
            live -= inside
    return out


def naive_escalation(times, window, m):
    live, out = set(), []
    for a in times:
        live.add(a)
        inside = {x for x in live if a - window <= x <= a}
        out.append(len(inside) >= m)
        if len(inside) > m:
            live -= inside
    return out


sorted_times = st.lists(st.integers(0, 200), max_size=60).map(sorted)


@settings(max_examples=300, deadline=None)
@given(sorted_times, st.integers(1, 30), st.integers(1, 6))
def test_burst_matches_set_model(times, window, n):
    assert burst_times(times, window, n) == naive_burst(times, window, n)


@settings(max_examples=300, deadline=None)
@given(sorted_times, st.integers(1, 30), st.integers(2, 6), st.integers(1, 20))
def test_burst_in_blocks_matches_the_sequential_rule(times, window, n, size):
    distinct = sorted(set(times))
    alerts, state = [], 0
    for start in range(0, len(distinct), size):
        block = distinct[start:start + size]
        reached = [i for i, t in enumerate(block) if sum(t - window <= x <= t for x in distinct) >= n]
        found, state = burst_block(reached, [times.count(t) > 1 for t in block], n, state)
        alerts += [block[i] for i in found]
    assert alerts == burst_times(times, window, n)


@settings(max_examples=300, deadline=None)
@given(sorted_times, st.integers(1, 50), st.integers(1, 4))
def test_escalation_matches_set_model(times, window, m):
    assert escalation_flags(times, window, m) == naive_escalation(times, window, m)


@settings(max_examples=200, deadline=None)
@given(sorted_times, st.integers(1, 40))
def test_cooldown_matches_model(times, cooldown):
    until, want = None, []
    for a in times:
        first = until is None or a >= until
        want.append(first)
        if first:
            until = a + cooldown
    assert first_flags(times, cooldown) == want


@settings(max_examples=300, deadline=None)
@given(sorted_times, st.integers(1, 50), st.integers(1, 4), st.integers(1, 20))
def test_escalation_in_blocks_matches_the_sequential_rule(times, window, m, size):
    distinct = sorted(set(times))
    flags, state = [], 0
    for start in range(0, len(distinct), size):
        block = distinct[start:start + size]
        held = np.array([sum(t - window <= x <= t for x in distinct) for t in block])
        copies = np.array([times.count(t) for t in block])
        first, further, state = escalations(np.flatnonzero(held > m).tolist(), held >= m, copies > 1, m, state)
        for a, b, n in zip(first, further, copies):
            flags += [a] + [b] * (n - 1)
    assert flags == escalation_flags(times, window, m)


@settings(max_examples=300, deadline=None)
@given(sorted_times, st.integers(1, 40), st.integers(0, 60))
def test_cooldown_in_blocks_matches_the_sequential_rule(times, cooldown, longer):
    size = cooldown + longer
    found, until = [], NEVER
    for block in sorted({t // size for t in times}):
        ms = np.array([t for t in times if t // size == block])
        found += first_alerts(ms, cooldown, until)
        until = cooldown_after(*cooldown_table(ms, cooldown, block * size + cooldown), until)
        assert until == found[-1] + cooldown
    assert found == [t for t, first in zip(times, first_flags(times, cooldown)) if first]
