"""Time grid arithmetic on ``timestamp_ntz`` columns.

Timestamps are local wall-clock times without a zone. All grid arithmetic is
done on microseconds since 1970-01-01 00:00 (computed with ``timestamp_diff``,
which accepts zone-less timestamps), so results do not depend on the session
time zone and stay exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = dt.datetime(1970, 1, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", ts_lit(EPOCH), _col(ts))


def from_micros(us: Column | str) -> Column:
    return F.timestamp_add("MICROSECOND", _col(us), ts_lit(EPOCH))


def floor_bucket(ts: Column | str, step_minutes: int = 15) -> Column:
    """Start of the grid bucket holding ``ts``: 00:14:59.999999 goes to 00:00."""
    step = step_minutes * 60_000_000
    us = micros(ts)
    return from_micros(us - F.pmod(us, F.lit(step)))


def round_bucket(ts: Column | str, step_minutes: int = 15) -> Column:
    """Nearest grid bucket; a time exactly halfway goes to the even multiple of the step."""
    step = step_minutes * 60_000_000
    # Half a step later, flooring rounds halves up; an odd multiple reached exactly was such a half.
    # Few mentions of the time keep a filter on the bucket cheap where the time is still text.
    later = micros(ts) + F.lit(step // 2)
    odd_half = F.when(F.pmod(later, F.lit(2 * step)) == step, F.lit(step)).otherwise(F.lit(0))
    return from_micros(later - F.pmod(later, F.lit(step)) - odd_half)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Signed fractional minutes from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(60_000_000.0)


def clamp_min(c: Column | str, lo: float = 0.0) -> Column:
    """Values below ``lo`` become ``lo``; null stays null."""
    c = _col(c)
    return F.when(c < lo, F.lit(lo)).otherwise(c)


def in_window(ts: Column | str, window) -> Column:
    """True for readings whose floored bucket is a grid bucket of ``window``."""
    ts = _col(ts)
    return (ts >= ts_lit(window.start)) & (ts < ts_lit(window.read_end))


def on_grid(bucket: Column | str, window) -> Column:
    """True for bucket starts that are grid buckets of ``window``."""
    b = _col(bucket)
    return (b >= ts_lit(window.start)) & (b <= ts_lit(window.end))
