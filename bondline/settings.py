"""Plant-wide defaults: the study window, grid step and quality limits.

Operators take these as parameters; the values here are only the defaults
used by the plant jobs in :mod:`bondline.plans`.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class StudyWindow:
    """A gapless grid from ``start`` to ``end`` (both included) every ``step_minutes``.

    Readings belong to the window when ``start <= ts < end + step``: exactly the
    readings whose floored bucket is a grid bucket.
    """

    start: dt.datetime = dt.datetime(2022, 1, 1, 0, 0)
    end: dt.datetime = dt.datetime(2023, 7, 20, 0, 0)
    step_minutes: int = 15

    @property
    def step_micros(self) -> int:
        return self.step_minutes * 60 * 1_000_000

    @property
    def read_end(self) -> dt.datetime:
        """Exclusive upper bound for readings: one step past the last bucket."""
        return self.end + dt.timedelta(minutes=self.step_minutes)

    @property
    def n_buckets(self) -> int:
        span = int((self.end - self.start).total_seconds() * 1_000_000)
        return span // self.step_micros + 1


DEFAULT_WINDOW = StudyWindow()

# The converting line and the paper machines that feed it.
CONVERTING_LINE = "CV1"
PAPER_MACHINES = ("PM1", "PM2", "PM3", "PM4", "PM5")

# Lot records on the converting line that name no lot.
NO_LOT_SENTINEL = "No Running PR"

# A bond test at or below this strength is bad.
QUALITY_LIMIT = 11.0

# Borderline tests dropped before confusion shares.
BAND_LO, BAND_HI = 9.0, 13.0

# Development ends and validation starts at this bucket.
VALIDATION_CUTOFF = dt.datetime(2023, 6, 1, 0, 0)

# Humidity exposure counts grid points of days whose average humidity exceeds this.
HUMID_AVG_LIMIT = 64.0

# The five model features, in model order.
MODEL_FEATURES = (
    "storage_minutes",
    "pct_unrefined",
    "viscosity",
    "average_emboss",
    "minutes_since_clean",
)
