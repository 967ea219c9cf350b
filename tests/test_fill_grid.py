import datetime as dt

from bondline.operators.timeseries import fill_grid
from bondline.settings import StudyWindow

START = dt.datetime(2022, 1, 1)
STEP = dt.timedelta(minutes=15)


def test_known_values_are_spread_over_the_grid(spark):
    window = StudyWindow(START, START + 4 * STEP)
    known = spark.createDataFrame(
        [("a", START - STEP, 1.0, 5.0), ("a", START + 2 * STEP, None, 6.0), ("a", START + 3 * STEP, 2.0, None),
         ("a", START + 9 * STEP, 3.0, 7.0), ("other", START, 9.0, 9.0)],
        "site string, bucket timestamp_ntz, x double, test double",
    )
    sites = spark.createDataFrame([("a",), ("silent",)], "site string")
    rows = fill_grid([known], sites, ["x"], window, momentary=["test"])
    got = {(r.site, (r.bucket - START) // STEP): (r.x, r.test) for r in rows.collect()}
    assert rows.count() == len(got) == 10
    assert [got["a", i] for i in range(5)] == [(1.0, None), (1.0, None), (1.0, 6.0), (2.0, None), (2.0, None)]
    assert all(got["silent", i] == (None, None) for i in range(5))
