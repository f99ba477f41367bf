"""One timer releases every stretch of a key that has been passed, in order of time."""

from types import SimpleNamespace

import pandas as pd

from corescope.streaming import stateful


class Handle:
    """Keeps state and timers in memory."""

    def __init__(self):
        self.timers, self.deleted = [], []
        self.registerTimer, self.deleteTimer = self.timers.append, self.deleted.append

    def getMapState(self, name, key, value):
        held = {}
        return SimpleNamespace(keys=lambda: iter(list(held)), getValue=held.get, updateValue=held.__setitem__, removeKey=held.pop)

    def getValueState(self, name, value):
        box = [None]
        return SimpleNamespace(get=lambda: box[0], update=lambda v: box.__setitem__(0, v), clear=lambda: box.__setitem__(0, None))


class Seen(stateful.Processor):
    def feed(self, row):
        return [row]


def times(watermark):
    return SimpleNamespace(getCurrentWatermarkInMs=lambda: watermark)


def test_one_timer_for_many_stretches():
    handle = Handle()
    work = stateful._InOrder(Seen, {"event_us": "bigint", "n": "bigint", "text": "string"}, 1, ["key", "event_us", "n", "text"], 1000, 1)
    work.init(handle)
    rows = [(second * 10**6, 2**60 + second if second % 3 else None, [None, "ä\n"][second % 2]) for second in range(50)]
    for some in (rows[::-2], rows[::2]):
        pdf = pd.DataFrame({"event_us": [r[0] for r in some], "n": pd.array([r[1] for r in some], "Int64"), "text": [r[2] for r in some]})
        assert sum(map(len, work.handleInputRows(("a",), iter([pdf]), times(0)))) == 0
    stretches = [t for t in handle.timers if t <= 50_000]
    assert stretches == [2000, 1000]

    def fire(at, watermark):
        frames = work.handleExpiredTimer(("a",), times(watermark), SimpleNamespace(getExpiryTimeInMs=lambda: at))
        return [r for frame in frames for r in frame.astype(object).where(frame.notna(), None).itertuples(index=False, name=None)]

    first = fire(1000, 30_000)
    assert [r[1] for r in first] == [r[0] for r in rows[:30]] and [r[3] for r in first] == [r[2] for r in rows[:30]]
    assert handle.timers[-1] == 31_000 and fire(2000, 30_000) == []
    assert len(fire(31_000, 60_000)) == 20
