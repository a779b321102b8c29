"""The sequential alert rules, as small pure state machines.

Each rule consumes one key's events in order and keeps bounded state.  The same
classes drive the stateful stream processors (:mod:`vigil.streaming`); the batch jobs
run the same rules on blocks of time and are tested against these classes.  State is
exported and restored as plain lists, which Spark's state store keeps.
"""

from __future__ import annotations

from collections import deque


class SlidingBurst:
    """Burst rule: alert when the distinct times in ``[t - window, t]`` reach ``threshold``.

    Times are kept as a set of distinct values; on an alert the members in the window
    are deleted, so the next alert needs ``threshold`` fresh times.  Events in the same
    millisecond count once, except that an event with the time of an alert starts the
    next run.  The kept state never exceeds ``threshold - 1`` times.
    """

    def __init__(self, window_ms: int, threshold: int, times=()):
        self.window_ms = window_ms
        self.threshold = threshold
        self.times: deque[int] = deque(times)

    def push(self, t: int) -> bool:
        times = self.times
        if not times or times[-1] != t:
            times.append(t)
        low = t - self.window_ms
        while times and times[0] < low:
            times.popleft()
        if len(times) >= self.threshold:
            times.clear()
            return True
        return False

    def state(self) -> list[int]:
        return list(self.times)


class RepeatEscalation:
    """Escalation rule: an alert is escalated when it is at least the ``threshold``-th
    distinct alert time in ``[a - window, a]``; the window is emptied only when the
    count exceeds the threshold, so close alerts cycle false, true, true."""

    def __init__(self, window_ms: int, threshold: int, times=()):
        self.window_ms = window_ms
        self.threshold = threshold
        self.times: deque[int] = deque(times)

    def push(self, a: int) -> bool:
        times = self.times
        if not times or times[-1] != a:
            times.append(a)
        low = a - self.window_ms
        while times and times[0] < low:
            times.popleft()
        count = len(times)
        if count > self.threshold:
            times.clear()
        return count >= self.threshold

    def state(self) -> list[int]:
        return list(self.times)


class Cooldown:
    """First-or-repeat rule: an alert with no running cooldown is first and opens one
    over ``[a, a + cooldown)``; other alerts neither open nor extend it."""

    def __init__(self, cooldown_ms: int, until: int | None = None):
        self.cooldown_ms = cooldown_ms
        self.until = until

    def push(self, a: int) -> bool:
        if self.until is None or a >= self.until:
            self.until = a + self.cooldown_ms
            return True
        return False

    def expired(self, now: int) -> bool:
        return self.until is None or now >= self.until
