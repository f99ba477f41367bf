"""Keyed, event-time ordered state for live alarms, anomaly scores and container minutes.

Rows of a key arrive out of order. They wait in stretches of event time until the
watermark has passed the end of their stretch. A timer for the first stretch that waits
then feeds all that have been passed, in (time, partition, offset) order, to a small
per-key processor (rates and damping, a rolling baseline, or sums by minute). Every result is final and emitted once.

New rows touch their own stretch only, so the work for a row does not grow with the
lateness allowance. What outlasts the rows is small: last counters, alarm states and
recent values. It is kept for KEEP_DAYS after a key's last row, so that an alarm raised
before a long silence is still cleared. Rows of a stretch that has been passed are late
and are dropped.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

#: Milliseconds of event time in a stretch; a whole number of minutes.
STRETCH_MS = 300_000
#: A key without rows for so long starts anew when it returns.
KEEP_DAYS = 30
#: Results of a key that are passed on together.
OUTPUT_ROWS = 10_000


def _plain(values: pd.Series, kind: str) -> list:
    """Values of a column of this kind; missing values become None, and whole numbers are no longer fractions."""
    missing = values.isna()
    if kind in ("int", "bigint"):
        return [None if gone else int(v) for v, gone in zip(values, missing)] if missing.any() else values.astype("int64").tolist()
    return values.astype(object).where(~missing, None).tolist()


class _InOrder(StatefulProcessor):
    """Feeds the rows of a key to its processor, stretch by stretch."""

    def __init__(self, processor: Callable[[], Processor], columns: dict[str, str], ties: int, names: list[str], stretch_ms: int, keep_days: float) -> None:
        self.processor, self.columns, self.ties, self.names = processor, columns, ties, names
        self.stretch_ms, self.keep_ms = stretch_ms, int(keep_days * 86_400_000)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        # a line of JSON for each batch that had rows of the stretch: far quicker to pass on than typed rows
        self.waiting = handle.getMapState("waiting", "stretch bigint", "rows string")
        self.progress = handle.getValueState("progress", "processor string, forget_at bigint")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        watermark, new = timerValues.getCurrentWatermarkInMs(), defaultdict(list)
        for pdf in rows:
            for row in zip(*[_plain(pdf[name], kind) for name, kind in self.columns.items()]):
                if row[0] is not None:
                    new[row[0] // 1000 // self.stretch_ms].append(row)
        new = {stretch: some for stretch, some in new.items() if self._end(stretch) > watermark}
        held = {stretch for (stretch,) in self.waiting.keys()} if new else set()
        for stretch, some in new.items():
            before = self.waiting.getValue((stretch,))[0] + "\n" if stretch in held else ""
            self.waiting.updateValue((stretch,), (before + json.dumps(some),))
        if new and (not held or min(new) < min(held)):
            self.handle.registerTimer(self._end(min(new)))
        if new:
            state, forget_at = self.progress.get() or (None, None)
            later = self._end(max(new)) + self.keep_ms
            if forget_at is None or later > forget_at:
                if forget_at is not None:
                    self.handle.deleteTimer(forget_at)
                self.handle.registerTimer(later)
                self.progress.update((state, later))
        yield pd.DataFrame([], columns=self.names)

    def _end(self, stretch: int) -> int:
        return (stretch + 1) * self.stretch_ms

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        now, out = expiredTimerInfo.getExpiryTimeInMs(), []
        passed = max(now, timerValues.getCurrentWatermarkInMs())
        state, forget_at = self.progress.get()
        waiting = sorted(stretch for (stretch,) in self.waiting.keys())
        due = [stretch for stretch in waiting if self._end(stretch) <= passed]
        if due:
            proc = self.processor()
            if state:
                proc.load(state)
            for stretch in due:
                rows = [row for line in self.waiting.getValue((stretch,))[0].split("\n") for row in json.loads(line)]
                rows.sort(key=lambda r: tuple((x is None, x) for x in r[: 1 + self.ties]))
                out += [[*key, *result] for result in proc.feed_all(rows)]
                self.waiting.removeKey((stretch,))
                if len(out) >= OUTPUT_ROWS:
                    yield pd.DataFrame(out, columns=self.names)
                    out = []
            self.progress.update((proc.dump(), forget_at))
            if len(due) < len(waiting):
                self.handle.registerTimer(self._end(waiting[len(due)]))
        if now >= forget_at:
            self.progress.clear()
        yield pd.DataFrame(out, columns=self.names)

    def close(self) -> None:
        pass


def keyed_ordered(
    df: DataFrame,
    keys: list[str],
    ts_col: str,
    tie_cols: list[str],
    value_cols: list[str],
    processor: Callable[[], Processor],
    out_schema: str,
    stretch_ms: int = STRETCH_MS,
    keep_days: float = KEEP_DAYS,
) -> DataFrame:
    """Run ``processor`` per key over rows released in event-time order.
    ``out_schema`` lists the processor's output columns after the keys. The other
    columns hold numbers or text, as waiting rows are kept as JSON. The query
    needs the RocksDB state store (see ``sinks.run_to_end``)."""
    # Event time travels as epoch microseconds, independent of time zones; the
    # watermarked column itself stays in place for the timers.
    df = df.select(*dict.fromkeys([*keys, ts_col, *tie_cols, *value_cols]), F.unix_micros(F.col(ts_col)).alias("event_us"))
    kinds = dict(df.dtypes)
    columns = {c: kinds[c] for c in ["event_us", *tie_cols, *value_cols]}
    names = keys + [c.strip().split(" ")[0] for c in out_schema.split(",")]
    in_order = _InOrder(processor, columns, len(tie_cols), names, stretch_ms, keep_days)
    key_schema = ", ".join(f"{k} {kinds[k]}" for k in keys)
    return df.groupBy(*keys).transformWithStateInPandas(in_order, f"{key_schema}, {out_schema}", "Append", "eventTime")


# ---------------------------------------------------------------------------
# Processors: feed(row) -> list of output rows, or feed_all(rows of whole minutes)
# ---------------------------------------------------------------------------


class Processor:
    def feed_all(self, rows: list) -> list:
        return [out for row in rows for out in self.feed(row)]

    def dump(self) -> str:
        return json.dumps(self.__dict__)

    def load(self, text: str):
        self.__dict__.update(json.loads(text))
        return self


def _delta(cur, prev):
    if cur is None or prev is None:
        return None
    return cur if cur < prev else cur - prev


def _rate(delta, dt, scale=1.0):
    if delta is None or dt is None or dt <= 0:
        return None
    return (delta / scale) / dt


class AlarmProcessor(Processor):
    """Rates, threshold checks and damping of one container's samples.

    Row: [ts_us, partition, offset, load_average, mem_usage, cpu, rx_err,
    tx_err, rx_drop, throttled, failcnt]."""

    rules: dict = {}
    hold_us: int = 60_000_000

    def __init__(self):
        self.prev = None
        self.alarm = {}

    def values(self, r):
        ts, _, _, load, mem, cpu, rxe, txe, rxd, thr, fail = r
        p = self.prev
        dt = (ts - p[0]) / 1e6 if p else None
        d = (lambda i, cur: _delta(cur, p[i]) if p else None)
        vals = {
            "load_average": None if load is None else float(load),
            "memory_usage": None if mem is None else float(mem),
            "cpu_cores": _rate(d(1, cpu), dt, 1e9),
            "rx_errors_per_s": _rate(d(2, rxe), dt),
            "tx_errors_per_s": _rate(d(3, txe), dt),
            "rx_dropped_per_s": _rate(d(4, rxd), dt),
            "throttled_seconds_per_s": _rate(d(5, thr), dt, 1e9),
            "memory_failures_per_s": _rate(d(6, fail), dt),
        }
        self.prev = [ts, cpu, rxe, txe, rxd, thr, fail]
        return vals

    def feed(self, r):
        ts = r[0]
        out = []
        for metric, value in self.values(r).items():
            if metric not in self.rules:
                continue
            limit = self.rules[metric]
            if value is None or limit is None:
                continue
            breached = value > limit
            state, run_value, run_start = self.alarm.get(metric, [False, None, None])
            if run_value is None or breached != run_value:
                run_value, run_start = breached, ts
            if run_value != state and ts - run_start >= self.hold_us:
                state = run_value
                out.append([metric, ts, "raise" if state else "clear", value])
            self.alarm[metric] = [state, run_value, run_start]
        return out


class AnomalyProcessor(Processor):
    """CPU rate per sample scored against the previous ``lookback`` rates.

    Row: [ts_us, partition, offset, topic, cpu]."""

    lookback: int = 60
    z: float = 3.0

    def __init__(self):
        self.prev = None
        self.history = []

    def feed(self, r):
        ts, partition, offset, topic, cpu = r
        p = self.prev
        self.prev = [ts, cpu]
        if p is None:
            return []
        value = _rate(_delta(cpu, p[1]), (ts - p[0]) / 1e6, 1e9)
        if value is None:
            return []
        h = self.history
        score = None
        if len(h) >= self.lookback:
            mean = sum(h) / len(h)
            sd = math.sqrt(sum((x - mean) ** 2 for x in h) / len(h))
            if sd > 0:
                score = (value - mean) / sd
        self.history = (h + [value])[-self.lookback:]
        flagged = score is not None and abs(score) > self.z
        return [[topic, partition, offset, ts, value, score, flagged]]


class MinuteProcessor(Processor):
    """Load, memory, traffic and errors of one container by minute, as
    ``timeseries.examples_per_minute`` computes them.

    Row: [ts_us, partition, offset, cpu, mem_usage, rx_bytes, rx_errors]."""

    def __init__(self):
        self.prev = None

    def feed_all(self, rows):
        minutes = {}
        for ts, _, _, cpu, mem, rx, errors in rows:
            sums = minutes.setdefault(ts // 60_000_000 * 60, {"cpu": [0, 0.0], "rx": [0, 0.0], "errors": [0, 0.0], "mem": []})
            now = {"cpu": cpu, "rx": rx, "errors": errors}
            if self.prev:
                dt = (ts - self.prev[0]) / 1e6
                for name, value in now.items():
                    delta = _delta(value, self.prev[1][name])
                    if delta is not None and dt > 0:
                        sums[name][0] += delta
                        sums[name][1] += dt
            if mem is not None:
                sums["mem"].append(mem)
            self.prev = [ts, now]
        return [
            [start, s["cpu"][0] / 1e9 / s["cpu"][1], sum(s["mem"]) / len(s["mem"]) / 1e6 if s["mem"] else None,
             8 * s["rx"][0] / s["rx"][1] / 1e6 if s["rx"][1] else None, s["errors"][0]]
            for start, s in minutes.items() if s["cpu"][1]
        ]
