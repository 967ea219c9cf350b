import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from bondline.plans import model_jobs, revisions
from bondline.plans import traced_measures as tm
from bondline.sources.tables import TablesKnownAt

DAY = dt.datetime(2022, 3, 1)


@pytest.fixture(scope="module")
def rows():
    """Made-up tests: measures with nulls, one that is constant, one never read, two that are equal."""
    draw = random.Random(3)
    made = []
    for i in range(60):
        target = None if i % 20 == 7 else draw.uniform(5, 20)
        values = {m: None if draw.random() < 0.3 else draw.gauss(len(m), 2) - (target or 0) * (len(m) % 3) for m in tm.MEASURES}
        values |= {"cmc": 4.0, "stretch": None, "kymene": values["emulsion"], "pm1": float(i % 2)}
        made.append({"site": f"S{i % 3}", "bucket": DAY + dt.timedelta(minutes=15 * i), "target": target, **values})
    return made


@pytest.fixture(scope="module")
def table(spark, rows):
    types = ", ".join(f"{m} double" for m in tm.MEASURES)
    return spark.createDataFrame(rows, f"site string, bucket timestamp_ntz, target double, {types}")


def test_ranking_equals_numpy(table, rows):
    found = {r.measure: r for r in tm.measure_target_ranking(table).collect()}
    assert sorted(r.rank for r in found.values()) == list(range(1, 59))
    strengths = {}
    for measure, row in found.items():
        pairs = [(r[measure], r["target"]) for r in rows if r[measure] is not None and r["target"] is not None]
        assert row.rows == len(pairs)
        for name, bad in (("mean_bad", True), ("mean_good", False)):
            side = [x for x, t in pairs if (t <= 11) == bad]
            assert getattr(row, name) == (pytest.approx(sum(side) / len(side)) if side else None)
        if measure in ("cmc", "stretch"):
            assert row.corr is None
        else:
            assert row.corr == pytest.approx(np.corrcoef(*zip(*pairs))[0, 1], abs=1e-12)
        strengths[measure] = -1 if row.corr is None else round(abs(row.corr), 9)
    assert sorted(found, key=lambda m: found[m].rank) == sorted(found, key=lambda m: (-strengths[m], m))
    assert tm.measure_target_ranking(table.limit(0)).where("rows = 0 AND corr IS NULL").count() == 58


def test_setting_pairs_equal_brute_force(table, rows):
    known = [r for r in rows if r["target"] is not None]
    edges = {}
    for m in tm.MEASURES:
        values = [round(r[m], 6) for r in known if r[m] is not None]
        edges[m] = np.percentile(values, [25, 50, 75]) if values else []
    bins = [{m: sum(e < round(r[m], 6) for e in edges[m]) for m in tm.MEASURES if r[m] is not None} | {"": r["target"] <= 11} for r in known]
    expected = {}
    for a, b in itertools.combinations(tm.MEASURES, 2):
        both = [(r[a], r[b], r[""]) for r in bins if a in r and b in r]
        share = lambda side: sum(x[2] for x in side) / len(side)
        for bin_a, bin_b in {x[:2] for x in both}:
            cell = [x for x in both if x[:2] == (bin_a, bin_b)]
            alone = share([x for x in both if x[0] == bin_a]), share([x for x in both if x[1] == bin_b])
            expected[a, bin_a, b, bin_b] = (len(cell), sum(x[2] for x in cell), share(cell), *alone, share(cell) - max(alone))
    found = {tuple(r[:4]): tuple(r[4:]) for r in tm.setting_pair_risk(table.where("target IS NOT NULL")).collect()}
    assert found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(v) for k, v in expected.items())


def test_table_agrees_with_the_feature_table(spark, sf0001):
    from bondline.plans.features import bond_feature_table
    from bondline.sources.tables import PlantTables

    tables = PlantTables(spark, sf0001)
    wide = {(r.site, r.bucket): r for r in tm.traced_measure_table(tables).collect()}
    features = bond_feature_table(tables).collect()
    assert features and all(len(r) == 63 for r in wide.values())
    for row in features:
        other = wide[row.site, row.bucket]
        assert other.target == row.target and other.pairs >= row.pairs
        if other.pairs == row.pairs:
            for name in ("storage_minutes", "pct_unrefined", "viscosity", "average_emboss", "humidity_exposure"):
                assert other[name] == pytest.approx(row[name])
        assert sum(other[f"pm{i}"] for i in range(1, 6)) == pytest.approx(1)


def test_compare_versions(spark):
    schema = "k int, a double, b string, c double"
    known = spark.createDataFrame([(1, 1.0, "x", None), (2, 1.0, "x", 5.0), (3, 0.0, None, 1e9), (4, 1.0, "x", 1.0), (6, math.nan, None, 0.0)], schema)
    final = spark.createDataFrame([(1, 1.0, "x", 0.0), (2, 1.5, "y", 5.0), (3, 0.0, None, 1e9 + 0.1), (5, 1.0, None, 1.0), (6, math.nan, None, 0.0)], schema)
    found = {tuple(r[:4]): r.changed_columns for r in revisions.compare_versions(known, final, ["k"], ["a"]).collect()}
    assert found == {
        (1, "changed", 1.0, 1.0): ["c"], (2, "changed", 1.0, 1.5): ["a", "b"], (4, "removed", 1.0, None): None, (5, "added", None, 1.0): None
    }


def test_revisions_by_entry_time(spark, sf0001):
    late = dt.datetime(2024, 1, 1)
    assert revisions.feature_revision_log_job(spark, sf0001, late).count() == 0
    cutoff = dt.datetime(2023, 1, 1)
    known = TablesKnownAt(spark, sf0001, cutoff)
    assert known.lab_readings.agg({"entry_on": "max"}).first()[0] < cutoff and known.side_readings.count() > 0


def test_predictions_by_month_and_day(spark):
    # Made-up scored tests at and around the limits.
    targets = [6.9, 7.0, 9.0, 11.0, 11.1, 13.0, 13.1, 14.0]
    rows = [("validation", dt.datetime(2023, 6 + i % 2, 3 + i), t, int(t > 11), i % 3 % 2) for i, t in enumerate(targets)]
    scored = spark.createDataFrame(rows, "set_name string, bucket timestamp_ntz, target double, label int, prediction int")
    bands = model_jobs.predicted_limit_bands(scored).collect()
    assert len(bands) == 10 and all(r.rows == r.predicted_bad + r.predicted_good for r in bands)
    total = {b: sum(r.rows for r in bands if r.band == b) for b in {r.band for r in bands}}
    assert total == {"below_7": 1, "7_to_9": 1, "9_to_11": 2, "11_to_13": 2, "above_13": 2}
    days = model_jobs.confusion_to_date(scored, dt.date(2023, 6, 2), dt.date(2023, 7, 21)).orderBy("before_day").collect()
    assert len(days) == 50 and tuple(days[0])[1:] == (0, 0, None, None, None, None)
    assert tuple(days[1])[1:] == (0, 0, None, None, None, None) and tuple(days[2])[1:] == (1, 0, 1.0, 0.0, None, None)
    assert tuple(days[-1])[1:] == (2, 2, 0.5, 0.5, 0.5, 0.5)
