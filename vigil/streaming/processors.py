"""Stateful processors for the alert rules.

Each rule goes by installation key.  Within a micro-batch a key's rows are sorted by
``(ms, partition, offset)``; across micro-batches the topic delivers each partition in
offset order, so a row whose offset is not above the greatest one of an earlier batch for
its partition is a re-delivery, and so is a second copy of the same ``(partition, offset)``
within a batch.  Event-time processors additionally hold rows in state until the watermark
passes them.

Spark groups the rows by bucket, a hash of the key, and the state of a bucket -- per key the
last offset of each partition and the rule's bounded state from :mod:`vigil.functions.rules`
-- is one value-state row, pickled, as Spark converts nested rows value by value.  So state is
read and written once per bucket and micro-batch, however many installations there are.
"""

from __future__ import annotations

import pickle
from bisect import bisect_right
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from vigil.functions.rules import Cooldown, RepeatEscalation, SlidingBurst

IN_ORDER = itemgetter(0, 1, 2)


class _OrderedProcessor(StatefulProcessor):
    """Base: ordered, de-duplicated delivery of each key's rows to :meth:`process`.

    Subclasses declare ``fields`` (DDL of their own state columns per key) and implement
    ``process(key, rows, fields, now) -> (output rows, fields)``.  ``rows`` are tuples of the
    columns ``inputs``, ``fields`` is the tuple of the key's state columns (``None`` for a new
    key) and ``now`` the watermark.
    """

    fields = ""
    inputs = ("ms", "partition", "offset")
    columns: list[str] = []
    state_name = "state"

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState(self.state_name, "timer bigint, keys binary")

    def load(self) -> tuple[int | None, dict]:
        """The bucket's timer, and of each key the last offset per partition and the state columns."""
        if not self.state.exists():
            return None, {}
        timer, keys = self.state.get()
        return timer, pickle.loads(bytes(keys))

    def save(self, before: int | None, keys: dict) -> None:
        """Keep the state, with one timer for the key that is the first to need a call without rows."""
        wakes = (self.wake(fields) for _, fields in keys.values() if fields)
        timer = min((wake for wake in wakes if wake is not None), default=None)
        if timer != before:
            if before is not None:
                self.handle.deleteTimer(before)
            if timer is not None:
                self.handle.registerTimer(timer)
        self.state.update((timer, pickle.dumps(keys, pickle.HIGHEST_PROTOCOL)))

    def advance(self, rows: dict, now: int):
        """Hand each key its new rows, and call the keys that are due."""
        timer, keys = self.load()
        due = []
        if timer is not None and timer <= now:
            wakes = ((key, self.wake(fields)) for key, (_, fields) in keys.items() if key not in rows)
            due = [key for key, wake in wakes if wake is not None and wake <= now]
        out = []
        for key in [*rows, *due]:
            seen, fields = keys.get(key, ({}, None))
            found, fields = self.process(key, self.unseen(rows.get(key, []), seen), fields, now)
            keys[key] = seen, fields
            out += found
        self.save(timer, keys)
        if out:
            yield pd.DataFrame(out, columns=self.columns)

    def unseen(self, rows: list, seen: dict) -> list:
        """The rows in order, without re-deliveries; ``seen`` learns their offsets."""
        done, ids, kept = dict(seen), set(), []
        for row in sorted(rows, key=IN_ORDER):
            partition, offset = row[1], row[2]
            if offset <= done.get(partition, offset - 1) or (partition, offset) in ids:
                continue
            ids.add((partition, offset))
            seen[partition] = max(offset, seen.get(partition, offset))
            kept.append(row)
        return kept

    def handleInputRows(self, key, rows, timerValues):
        by_key: dict = {}
        for frame in rows:
            frame = frame[frame["key"].notna()]
            for name, *row in zip(frame["key"].tolist(), *(frame[column].tolist() for column in self.inputs)):
                by_key.setdefault(name, []).append(tuple(row))
        if by_key:
            yield from self.advance(by_key, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        yield from self.advance({}, timerValues.getCurrentWatermarkInMs())

    def process(self, key, rows: list, fields, now: int):
        raise NotImplementedError

    def wake(self, fields) -> int | None:
        """The watermark at which a key is due even without rows, if ever."""
        return None

    def expiry(self, fields) -> int | None:
        """When the state columns no longer matter, if ever; :class:`HeldProcessor` then clears them."""
        return None

    def close(self) -> None:
        pass


class SlidingExcessProcessor(_OrderedProcessor):
    """Sliding burst alerts, optionally with escalation: ``key, ms, n, escalated``."""

    fields = "burst array<bigint>, repeats array<bigint>"
    columns = ["key", "ms", "n", "escalated"]

    def __init__(self, window_ms: int, threshold: int, repeat_window_ms: int | None = None,
                 repeat_threshold: int | None = None):
        self.window_ms = window_ms
        self.threshold = threshold
        self.repeat_window_ms = repeat_window_ms
        self.repeat_threshold = repeat_threshold

    def process(self, key, rows, fields, now):
        burst_times, repeat_times = fields or ([], [])
        burst = SlidingBurst(self.window_ms, self.threshold, burst_times or [])
        esc = None
        if self.repeat_window_ms is not None:
            esc = RepeatEscalation(self.repeat_window_ms, self.repeat_threshold, repeat_times or [])
        out = []
        for ms, *_ in rows:
            if burst.push(ms):
                out.append((key, ms, self.threshold, esc.push(ms) if esc else None))
        return out, (burst.state(), esc.state() if esc else [])


class WindowThresholdProcessor(_OrderedProcessor):
    """Hourly N-th record alerts, optionally tagged by cooldown:
    ``key, window_start_ms, ms, partition, offset, is_first``.

    Needs its rows in order of time (:class:`HeldProcessor`), so only the latest hour is open.
    """

    fields = "start bigint, n bigint, until bigint"
    columns = ["key", "window_start_ms", "ms", "partition", "offset", "is_first"]

    def __init__(self, size_ms: int, threshold: int, cooldown_ms: int | None = None):
        self.size_ms = size_ms
        self.threshold = threshold
        self.cooldown_ms = cooldown_ms

    def process(self, key, rows, fields, now):
        start, n, until = fields or (None, 0, None)
        tagger = Cooldown(self.cooldown_ms, until) if self.cooldown_ms else None
        out = []
        for ms, p, o in rows:
            window = ms - ms % self.size_ms
            start, n = window, n + 1 if window == start else 1
            if n == self.threshold or self.threshold <= 1:
                out.append((key, window, ms, p, o, tagger.push(ms) if tagger else None))
        return out, (start, n, tagger.until if tagger else None)

    def expiry(self, fields):
        start, _, until = fields
        return max(start + self.size_ms, until or 0)


class DeliveredAlertProcessor(_OrderedProcessor):
    """Escalation or cooldown tagging of delivered alerts: ``key, partition, offset, ms, flag``.

    The state is the end of the running cooldown, or the times within the window.
    """

    fields = "times array<bigint>, until bigint"
    columns = ["key", "partition", "offset", "ms", "flag"]

    def __init__(self, rule: str, window_ms: int, threshold: int = 2):
        self.rule = rule
        self.window_ms = window_ms
        self.threshold = threshold

    def process(self, key, rows, fields, now):
        times, until = fields or ([], None)
        if self.rule == "escalate":
            rule = RepeatEscalation(self.window_ms, self.threshold, times or [])
        else:
            rule = Cooldown(self.window_ms, until)
        out = [(key, p, o, ms, rule.push(ms)) for ms, p, o in rows]
        if self.rule == "escalate":
            return out, (rule.state(), None)
        return out, ([], rule.until)

    def expiry(self, fields):
        times, until = fields
        return until if self.rule == "cooldown" else max(times, default=0) + self.window_ms + 1


class SilenceProcessor(_OrderedProcessor):
    """Silence alerts on event time: ``key, alert_ms, last_ms`` plus ``carry`` columns
    (for example the fields of the alert record) taken from the key's last record.

    Rows wait in state until the watermark passes them and are then applied in
    ``(ms, partition, offset)`` order, so records that arrive late -- within the
    watermark delay -- still cancel the alerts they would have prevented.  An alert
    at ``last + j * timeout`` is final once the watermark reaches it; a quiet key is due
    at the earlier of its next alert, up to ``as_of``, and its oldest waiting row.

    With ``lateness_ms`` the watermark is taken to run so far ahead of the rows' times, as
    arrival time does of event time.
    """

    state_name = "silence"

    def __init__(self, timeout_ms: int, as_of_ms: int | None = None, carry: tuple = (), lateness_ms: int = 0):
        self.timeout_ms = timeout_ms
        self.lateness_ms = lateness_ms
        self.as_of_ms = as_of_ms
        self.carry = tuple(carry)
        self.inputs = (*_OrderedProcessor.inputs, *self.carry)
        self.columns = ["key", "alert_ms", "last_ms", *self.carry]
        info = "".join(f", {c} string" for c in self.carry)
        waiting = "".join(f", w_{c} array<string>" for c in self.carry)
        self.fields = (f"last bigint, next bigint{info}, "
                       f"w_ms array<bigint>, w_p array<int>, w_o array<bigint>{waiting}")

    def _unpack(self, fields):
        k = len(self.carry)
        if not fields:
            return None, None, (None,) * k, []
        return fields[0], fields[1], fields[2:2 + k], list(zip(*fields[2 + k:]))

    def _pack(self, last, pending, info, waiting):
        cols = [list(c) for c in zip(*waiting)] if waiting else [[] for _ in self.inputs]
        return (last, pending, *info, *cols)

    def process(self, key, rows, fields, now):
        watermark = now - self.lateness_ms
        last, pending, info, waiting = self._unpack(fields)
        waiting = self._compact(sorted(waiting + rows, key=IN_ORDER))
        cut = 0
        while cut < len(waiting) and waiting[cut][0] <= watermark:
            cut += 1
        ready, waiting = waiting[:cut], waiting[cut:]
        out = []
        for row in ready:
            ms = row[0]
            if last is not None and ms < last:
                continue
            if last is not None and ms > last:
                t = pending
                while t is not None and t < ms:
                    out.append((key, t, last, *info))
                    t += self.timeout_ms
            if last is None or ms > last:
                pending = ms + self.timeout_ms
            last = ms
            info = tuple(row[3:])
        limit = watermark if self.as_of_ms is None else min(watermark, self.as_of_ms)
        while pending is not None and pending <= limit:
            out.append((key, pending, last, *info))
            pending += self.timeout_ms
        return out, self._pack(last, pending, info, waiting)

    def wake(self, fields):
        pending, waiting = fields[1], fields[2 + len(self.carry)]
        times = waiting[:1]
        if pending is not None and (self.as_of_ms is None or pending <= self.as_of_ms):
            times = [*times, pending]
        return min(times) + self.lateness_ms if times else None

    def _compact(self, waiting):
        """Drop waiting rows that cannot start or end an alert: a row whose neighbours
        are less than a timeout apart leaves no alert between them either way.  A
        busy key then keeps only the rows around its long gaps."""
        if len(waiting) <= 2:
            return waiting
        kept = [waiting[0]]
        for i in range(1, len(waiting) - 1):
            if waiting[i + 1][0] - kept[-1][0] >= self.timeout_ms:
                kept.append(waiting[i])
        kept.append(waiting[-1])
        return kept


class WindowCountProcessor(StatefulProcessor):
    """Records per key and window so far: ``key, window_start_ms, n``.

    A window of ``size_ms`` begins at every step of ``step_ms``.  Records are counted once per
    step, and the windows add up the counts of their steps.  Groups are a hash of key and span,
    ``span_ms`` of window starts, so a busy installation spreads over its spans; a record that
    windows of two spans hold comes once for each.  The state of a group is one table of the
    counts of its steps, with the last offset of each partition.
    With ``forget``, a step goes when the watermark has passed its last window; records of that
    time can only be re-deliveries if the watermark follows the slowest partition.
    """

    columns = ["key", "window_start_ms", "n"]
    step = ["code", "span", "start_ms"]

    def __init__(self, size_ms: int, step_ms: int, span_ms: int, forget: bool = False):
        self.size_ms = size_ms
        self.step_ms = step_ms
        self.span_ms = span_ms
        self.forget = forget

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("state", "timer bigint, steps binary")

    def handleInputRows(self, key, rows, timerValues):
        new = pd.concat(list(rows), ignore_index=True).dropna(subset=["key"])
        timer, known = self.load()
        before = 0 if known is None else len(known)
        # Keys are compared by number, as there are many rows for each.
        codes, names = pd.factorize(new["key"] if known is None else pd.concat([known["key"], new["key"]]))
        source = [*self.step, "partition"]
        new = new.assign(code=codes[before:], start_ms=new["ms"] - new["ms"] % self.step_ms).drop_duplicates([*source, "offset"])
        if known is not None:
            known = known.assign(code=codes[:before])
            new = new.merge(known[[*source, "last"]].astype({"last": "Int64"}), "left", source)
            new = new[(new["offset"] > new["last"]).fillna(True).astype(bool)]
        if new.empty:
            return
        counts = new.groupby(source, sort=False)["offset"].agg(last="max", n="size").reset_index().assign(touched=True)
        if known is not None:
            counts = pd.concat([known.drop(columns="key").assign(touched=False), counts])
            counts = counts.groupby(source, sort=False).agg({"last": "max", "n": "sum", "touched": "max"}).reset_index()
        windows = self.windows(counts)
        counts = counts.assign(key=names.take(counts["code"])).drop(columns=["code", "touched"])
        self.save(timer, counts, timerValues.getCurrentWatermarkInMs())
        yield windows.assign(key=names.take(windows["code"]))[self.columns]

    def windows(self, counts: pd.DataFrame) -> pd.DataFrame:
        """``code, window_start_ms, n`` of the windows that hold a touched step."""
        steps = counts.groupby(self.step, sort=False).agg({"n": "sum", "touched": "max"}).reset_index()
        windows = pd.concat([steps.assign(window_start_ms=steps["start_ms"] - back) for back in range(0, self.size_ms, self.step_ms)])
        windows = windows[windows["window_start_ms"] // self.span_ms == windows["span"]]
        windows = windows.groupby(["code", "window_start_ms"], sort=False).agg({"n": "sum", "touched": "max"}).reset_index()
        return windows[windows["touched"]]

    def load(self) -> tuple[int | None, pd.DataFrame | None]:
        if not self.state.exists():
            return None, None
        timer, steps = self.state.get()
        return timer, pa.ipc.open_stream(bytes(steps)).read_pandas()

    def save(self, before: int | None, counts: pd.DataFrame, now: int) -> None:
        timer = None
        if self.forget:
            counts = counts[counts["start_ms"] + self.size_ms > now]
            timer = int(counts["start_ms"].max()) + self.size_ms if len(counts) else None
        if timer != before:
            if before is not None:
                self.handle.deleteTimer(before)
            if timer is not None:
                self.handle.registerTimer(timer)
        if counts.empty:
            self.state.clear()
            return
        table, sink = pa.Table.from_pandas(counts, preserve_index=False), pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as writer:
            writer.write_table(table)
        self.state.update((timer, sink.getvalue().to_pybytes()))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        # The timer stands at the end of the latest window.
        if self.state.exists() and self.state.get()[0] <= timerValues.getCurrentWatermarkInMs():
            self.state.clear()
        yield from ()

    def close(self) -> None:
        pass


class StreamTimeProcessor(StatefulProcessor):
    """Records whose window was still open when they arrived, with their partition's stream time:
    ``key, ms, partition, offset, stream_ms``.

    Keyed by topic partition; the state is the partition's last offset and the greatest time
    so far.  Clock ticks (``partition < 0``) pass with their own time.
    """

    def __init__(self, size_ms: int, grace_ms: int):
        self.size_ms = size_ms
        self.grace_ms = grace_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("state", "last bigint, stream_ms bigint")

    def handleInputRows(self, key, rows, timerValues):
        pdf = pd.concat(list(rows), ignore_index=True)
        if key[0] < 0:
            yield pdf.assign(stream_ms=pdf["ms"])[["key", "ms", "partition", "offset", "stream_ms"]]
            return
        last, stream_ms = self.state.get() if self.state.exists() else (-1, 0)
        pdf = pdf[pdf["offset"] > last].drop_duplicates("offset").sort_values("offset")
        if len(pdf):
            pdf["stream_ms"] = np.maximum(np.maximum.accumulate(pdf["ms"].to_numpy()), stream_ms)
            self.state.update((int(pdf["offset"].iloc[-1]), int(pdf["stream_ms"].iloc[-1])))
            end = pdf["ms"] - pdf["ms"] % self.size_ms + self.size_ms
            yield pdf[end + self.grace_ms > pdf["stream_ms"]][["key", "ms", "partition", "offset", "stream_ms"]]

    def close(self) -> None:
        pass


class SilentWindowProcessor(_OrderedProcessor):
    """Closed windows without a record after a key's first one, as spans:
    ``key, first_start_ms, last_start_ms`` (expanded to windows by the caller on the
    JVM, so a long silence costs one row here).

    Occupied windows wait in state until the watermark passes their end, so windows of
    partitions that lag behind still count.  A silent key is due whenever a window closes, up
    to ``last_closed_ms``.
    """

    fields = "next bigint, waiting array<bigint>"
    columns = ["key", "first_start_ms", "last_start_ms"]

    def __init__(self, size_ms: int, last_closed_ms: int):
        self.size_ms = size_ms
        self.last_closed_ms = last_closed_ms

    def process(self, key, rows, fields, now):
        pending, waiting = fields or (None, [])
        waiting = sorted({*waiting, *(ms - ms % self.size_ms for ms, *_ in rows)})
        closed = min(now - self.size_ms, self.last_closed_ms)
        closed -= closed % self.size_ms
        out = []
        for start in [w for w in waiting if w <= closed]:
            if pending is not None and pending < start:
                out.append((key, pending, start - self.size_ms))
            pending = max(pending or 0, start + self.size_ms)
        waiting = [w for w in waiting if w > closed]
        if pending is not None and pending <= closed:
            out.append((key, pending, closed))
            pending = closed + self.size_ms
        return out, (pending, waiting)

    def wake(self, fields):
        pending, waiting = fields
        start = min(waiting[:1] + ([pending] if pending is not None else []), default=None)
        return start + self.size_ms if start is not None and start <= self.last_closed_ms else None


class HeldProcessor(_OrderedProcessor):
    """Runs another processor's rule on keys whose records come from several partitions.

    Rows wait in state until the watermark, which follows the slowest partition, has passed
    them, so the rule sees them in order however far partitions lie apart.  A key is due for its
    oldest waiting row, or to clear the rule's state when that has expired.
    """

    def __init__(self, rule: _OrderedProcessor, state_name: str = "state"):
        self.rule = rule
        self.state_name = state_name
        self.columns = rule.columns
        self.fields = rule.fields + ", w_ms array<bigint>, w_p array<int>, w_o array<bigint>"

    def own_state(self, fields):
        """The rule's own state columns, if it has any state."""
        own = fields[:-3]
        return own if any(value is not None for value in own) else None

    def process(self, key, rows, fields, now):
        own, waiting = None, rows
        if fields:
            own, waiting = self.own_state(fields), sorted([*zip(*fields[-3:]), *rows])
        ready = bisect_right(waiting, now, key=itemgetter(0))
        out = []
        if ready:
            out, own = self.rule.process(key, waiting[:ready], own, now)
        expiry = self.rule.expiry(own) if own else None
        if own is None or expiry is not None and expiry <= now:
            own = (None,) * (self.rule.fields.count(",") + 1)
        return out, (*own, *([row[i] for row in waiting[ready:]] for i in range(3)))

    def wake(self, fields):
        own = self.own_state(fields)
        expiry = self.rule.expiry(own) if own else None
        return min(fields[-3][:1] + ([expiry] if expiry is not None else []), default=None)


class PeakProcessor(_OrderedProcessor):
    """A key's greatest count in one window so far, each time that it rises: ``key, peak``.

    Needs its rows in order of time, so only the latest window is open.
    """

    fields = "start bigint, n bigint, peak bigint"
    columns = ["key", "peak"]

    def __init__(self, size_ms: int):
        self.size_ms = size_ms

    def process(self, key, rows, fields, now):
        start, n, peak = fields or (None, 0, 0)
        before = peak
        for ms, *_ in rows:
            window = ms - ms % self.size_ms
            start, n = window, n + 1 if window == start else 1
            peak = max(peak, n)
        return ([(key, peak)] if peak > before else []), (start, n, peak)


class DeadLetterProcessor(_OrderedProcessor):
    """Each record that cannot be decoded, once: ``ms, raw_key, raw_value, reason``."""

    columns = ["ms", "raw_key", "raw_value", "reason"]
    inputs = (*_OrderedProcessor.inputs, *columns[1:])
    state_name = "dead_letters"

    def process(self, key, rows, fields, now):
        return [(row[0], *row[3:]) for row in rows], fields


class RulesProcessor(StatefulProcessor):
    """Several rules on one stream, grouped by ``rule`` and bucket; rows name the rule they are for.

    ``columns`` are those of the output; a rule leaves null what it does not report.
    """

    def __init__(self, rules: dict[str, _OrderedProcessor], columns: list[str]):
        self.rules = rules
        self.columns = columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        for rule in self.rules.values():
            rule.init(handle)

    def named(self, name, frames):
        for frame in frames:
            yield pd.DataFrame({c: name if c == "rule" else frame[c] if c in frame else None for c in self.columns}, index=frame.index)

    def handleInputRows(self, key, rows, timerValues):
        if key[0] in self.rules:
            yield from self.named(key[0], self.rules[key[0]].handleInputRows(key[1:], rows, timerValues))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        yield from self.named(key[0], self.rules[key[0]].handleExpiredTimer(key[1:], timerValues, expiredTimerInfo))

    def close(self) -> None:
        pass
