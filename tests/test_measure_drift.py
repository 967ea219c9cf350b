import datetime as dt
import math
import random
from types import SimpleNamespace

import pytest

from bondline.plans import measure_drift as md

READING = "reading_id long, result_on timestamp_ntz, site string, pl_desc string, var_id long, result string"
START = dt.datetime(2022, 3, 1)


@pytest.fixture(scope="module")
def rows():
    """Made-up readings: a busy tag, a constant one, one with readings in one period only, and texts."""
    draw = random.Random(5)
    made = []
    for i in range(12_000):
        made.append((i, START + dt.timedelta(minutes=10 * i), "S1", "PM1", 1, f" {draw.gauss(i // 6000, 1):.6f} "))
    made += [(20_000 + i, START + dt.timedelta(days=i), "S1", "PM1", 2, "4") for i in range(80)]
    made += [(30_000 + i, START + dt.timedelta(hours=i), "S2", "PM1", 2, str(i)) for i in range(30)]
    odd = ["NaN", "n/a", "", None, "1,5"]
    made += [(40_000 + i, START, "S2", "PM2", 3, text) for i, text in enumerate(odd)]
    made += [(50_000, None, "S2", "PM2", 3, "1"), (50_001, START, None, None, None, "7")]
    return made + made[:50]


def test_quartiles_lie_near_their_ranks(spark, rows):
    process, lab = (spark.createDataFrame([r for r in rows if r[0] % 2 == side], READING) for side in (0, 1))
    summaries = md.daily_summaries(SimpleNamespace(process_readings=process, lab_readings=lab)).checkpoint()
    day = START.date()
    assert summaries.where(f"var_id = 1 AND day = '{day}'").first().rows == 144
    periods = {"base": (day, day + dt.timedelta(days=39)), "recent": (day + dt.timedelta(days=45), day + dt.timedelta(days=79))}
    found = {(r.site, r.pl_desc, r.var_id): r for r in md.measure_drift(summaries, **periods).collect()}
    assert set(found) == {("S1", "PM1", 1), ("S1", "PM1", 2), ("S2", "PM1", 2), (None, None, None)}
    for tag, row in found.items():
        for name, (first, last) in periods.items():
            values = sorted(float(r[5]) for r in {r[0]: r for r in rows if r[2:5] == tag}.values() if first <= r[1].date() <= last)
            assert row[f"{name}_rows"] == len(values)
            for p, q in md.QUARTILES.items():
                got = row[f"{name}_{p}"]
                if not values:
                    assert got is None
                    continue
                ranks = [i + 1 for i, v in enumerate(values) if v == got]
                assert min(abs(r - math.ceil(q * len(values))) for r in ranks) <= 0.02 * len(values)
    assert found["S1", "PM1", 1].shift == pytest.approx(1 / 1.349, abs=0.1)
    assert found["S1", "PM1", 2].shift is None and found["S2", "PM1", 2].shift is None


def test_periods_without_readings(spark, rows):
    empty = spark.createDataFrame([], READING)
    assert md.measure_drift(md.daily_summaries(SimpleNamespace(process_readings=empty, lab_readings=empty))).count() == 0


def test_other_periods_read_no_readings(spark, sf0001):
    assert md.measure_drift_report_job(spark, sf0001).count() > 0
    again = md.measure_drift_report_job(spark, sf0001, recent=(dt.date(2022, 5, 1), dt.date(2022, 5, 31)))
    assert not any("readings" in f for f in again.inputFiles())
