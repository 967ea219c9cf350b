import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from bondline.operators import evaluation as ev
from bondline.operators import profiling as pr
from bondline.operators import sampling as sa
from bondline.operators.neighbours import exact_knn
from bondline.operators.timeseries import events_per_bucket, forward_fill, minutes_since_events, time_spine
from bondline.plans.converting import nearest_bucket_mean, unify_target
from bondline.plans.features import run_counter
from bondline.plans.feature_jobs import find_cases, row_at
from bondline.plans.weather import exposure_prefix, interval_exposure, parse_daily_weather, upsample_daily
from bondline.settings import StudyWindow
from bondline.sources.store import commit

DAY = dt.datetime(2022, 1, 1)


def at(minutes, seconds=0):
    return DAY + dt.timedelta(minutes=minutes, seconds=seconds)


def test_time_spine_includes_both_ends(spark):
    sites = spark.createDataFrame([("S1",), ("S2",)], "site string")
    spine = time_spine(sites, StudyWindow(DAY, at(60)))
    assert spine.count() == 10
    assert StudyWindow().n_buckets == 54241


def test_forward_fill_carries_last_value(spark):
    rows = [("S", at(15 * i), v) for i, v in enumerate([None, 1.0, None, 2.0, None])]
    df = spark.createDataFrame(rows, "site string, bucket timestamp_ntz, x double")
    got = [r.x for r in forward_fill(df, ["site"], "bucket", ["x"]).orderBy("bucket").collect()]
    assert got == [None, 1.0, 1.0, 2.0, 2.0]


def test_clock_since_pass_rounds_and_clamps(spark):
    grid = time_spine(spark.createDataFrame([("S",)], "site string"), StudyWindow(DAY, at(45)))
    passes = spark.createDataFrame([("S", at(10))], "site string, ts timestamp_ntz")
    got = minutes_since_events(grid, events_per_bucket(passes, ["site"], "ts"), ["site"])
    got = {r.bucket: r.minutes for r in got.collect()}
    assert got == {at(0): None, at(15): 5.0, at(30): 20.0, at(45): 35.0}
    passes = spark.createDataFrame([("S", at(20))], "site string, ts timestamp_ntz")
    got = {r.bucket: r.minutes for r in minutes_since_events(grid, events_per_bucket(passes, ["site"], "ts"), ["site"]).collect()}
    assert got == {at(0): None, at(15): 0.0, at(30): 10.0, at(45): 25.0}


def test_clock_since_floored_reading(spark):
    grid = time_spine(spark.createDataFrame([("S",)], "site string"), StudyWindow(DAY, at(60)))
    marks = spark.createDataFrame([("S", at(15)), ("S", at(45))], "site string, bucket timestamp_ntz").withColumn("event_ts", F.col("bucket"))
    got = minutes_since_events(grid, marks, ["site"], clamp=False).orderBy("bucket").collect()
    assert [r.minutes for r in got] == [None, 0.0, 15.0, 0.0, 15.0]


def test_run_counter_example_and_chunks(spark):
    scores = [5, 5, 0, 3, None, 2, 0, 0, 1]
    rows = [("S", at(15 * (i // 2)), at(i), "PM1", f"L{i}", None if s is None else float(s)) for i, s in enumerate(scores)]
    df = spark.createDataFrame(rows, "site string, bucket timestamp_ntz, made_bucket timestamp_ntz, machine string, lot string, score double")
    got = run_counter(df).orderBy("made_bucket").collect()
    assert [r.built for r in got] == [0, 1, 0, 1, 2, 3, 0, 0, 1]


def test_unify_target_protocols(spark):
    cols = ["bond_test_average", "bond_sheet_1", "bond_sheet_2", "bond_sheet_3", "bond_sheet_4",
            "pos_a_bond_average", "pos_b_bond_average", "pos_c_bond_average"]
    rows = [("S", at(0), 13.0, 10.0, 12.0, 14.0, 16.0, None, None, None),
            ("S", at(15), None, None, None, None, None, 9.0, 12.0, 15.0),
            ("S", at(30), 13.0, 10.0, None, 14.0, 16.0, 9.0, None, 15.0)]
    df = spark.createDataFrame(rows, "site string, bucket timestamp_ntz, " + ", ".join(f"{c} double" for c in cols))
    got = {(r.bucket, r.protocol): (r.target, r.target_stddev) for r in unify_target(df).collect()}
    assert set(got) == {(at(0), "old"), (at(15), "new")}
    assert got[(at(0), "old")][0] == 13.0 and abs(got[(at(0), "old")][1] - 2.581989) < 1e-6
    assert got[(at(15), "new")] == (9.0, 3.0)


def test_mean_of_means_per_nearest_bucket(spark):
    wide = spark.createDataFrame([("S", at(1), 1.0), ("S", at(1), 3.0), ("S", at(2), 8.0)], "site string, ts timestamp_ntz, glue_solids double")
    per_ts = wide.groupBy("site", "ts").agg(F.avg("glue_solids").alias("glue_solids"))
    assert nearest_bucket_mean(per_ts, ["glue_solids"]).collect()[0].glue_solids == 5.0


def test_humid_exposure_example(spark):
    days = spark.createDataFrame([(dt.date(2022, 1, 1), 90.0, 70.0, 50.0), (dt.date(2022, 1, 2), 80.0, 64.0, 50.0)],
                                 "day date, max_rh double, avg_rh double, min_rh double")
    window = StudyWindow(DAY, DAY + dt.timedelta(days=2))
    grid = upsample_daily(days, window)
    assert grid.count() == 2 * 96 + 1
    pairs = spark.createDataFrame([(at(23 * 60 + 30), at(24 * 60 + 15)), (at(60), at(30))], "made_bucket timestamp_ntz, bucket timestamp_ntz")
    got = interval_exposure(pairs, exposure_prefix(grid)).orderBy("made_bucket").collect()
    assert [r.exposure for r in got] == [0.0, 180.0]


def test_upsample_inherits_missing_day(spark):
    days = spark.createDataFrame([(dt.date(2022, 1, 1), 90.0, 70.0, None), (dt.date(2022, 1, 3), None, 60.0, 40.0)],
                                 "day date, max_rh double, avg_rh double, min_rh double")
    grid = upsample_daily(days, StudyWindow(DAY, DAY + dt.timedelta(days=2))).orderBy("bucket").collect()
    day2 = [r for r in grid if r.bucket.date() == dt.date(2022, 1, 2)]
    assert {(r.max_rh, r.avg_rh, r.min_rh) for r in day2} == {(90.0, 70.0, None)}
    assert (grid[-1].max_rh, grid[-1].avg_rh, grid[-1].min_rh) == (90.0, 60.0, 40.0)


def test_a_day_written_in_two_ways_is_one_day(spark):
    raw = spark.createDataFrame([("2022-01-01", "90", "70", "50"), (" 2022-01-01 ", "90", "70", "50"), ("soon", "1", "1", "1")], "Date string, Max string, Avg string, Min string")
    assert [(r.day, r.max_rh) for r in parse_daily_weather(raw).collect()] == [(DAY.date(), 90.0)]


def test_find_cases_and_row_at(spark):
    # Made-up training rows: the first meets every condition, each other one misses one by its edge.
    good = {"site": "S", "bucket": DAY, "position": 0, "target": 12.0, "label": 1, "target_stddev": 1.9, "viscosity": 0.23, "minutes_since_clean": 359.0, "storage_minutes": 11566.0, "pct_unrefined": 1.0, "average_emboss": 2.0}
    edges = {"viscosity": 0.22, "minutes_since_clean": 360.0, "target_stddev": 2.0, "storage_minutes": 11565.0}
    rows = [good] + [good | {"position": i + 1, name: edge} for i, (name, edge) in enumerate(edges.items())] + [good | {"position": 5, "viscosity": None}]
    train = spark.createDataFrame(rows, ", ".join(f"{c} {'string' if c == 'site' else 'timestamp_ntz' if c == 'bucket' else 'int' if c in ('position', 'label') else 'double'}" for c in good))
    assert [tuple(r) for r in find_cases(train).collect()] == [("S", DAY, 12.0, 1.9, 0.23, 359.0, 11566.0)]
    assert [r.viscosity for r in row_at(train, 1).collect()] == [0.22] and row_at(train, 6).count() == 0


def test_histogram_and_cumulative_percent(spark):
    df = spark.createDataFrame([("a", v) for v in [-1.0, 0.0, 5.0, 39.9, 40.0, 41.0]], "s string, target double")
    got = pr.histogram(df, "target", list(range(0, 45, 5)), "s").orderBy("edge").collect()
    assert [r["count"] for r in got] == [0, 1, 1, 0, 0, 0, 0, 0, 2]
    assert [r.cumulative_percent for r in got] == [0, 25, 50, 50, 50, 50, 50, 50, 100]
    assert got[1].share == pytest.approx(1 / 6)


def test_confusion_and_roc_example(spark):
    df = spark.createDataFrame([("v", lab, pred) for lab, pred in zip([0, 0, 1, 1, 1], [0, 1, 1, 1, 0])],
                               "split string, label int, prediction int")
    cells = {(r.label, r.prediction): r.share for r in ev.confusion_cells(df, by=["split"]).collect()}
    assert cells == {(0, 0): 0.5, (0, 1): 0.5, (1, 0): 0.33, (1, 1): 0.67}
    auc = ev.roc_area(df, "prediction", by=["split"]).collect()[0].auc
    assert auc == pytest.approx(0.583333, abs=1e-6)
    points = ev.roc_points(df, "prediction", by=["split"]).collect()
    assert len(points) == 3 and {r.auc for r in points} == {auc}


def test_roc_area_matches_pairwise_count(spark):
    pdf = pd.DataFrame({"label": [0, 1, 1, 0, 1, 0, 1, 1], "score": [0.1, 0.4, 0.4, 0.4, 0.9, 0.3, 0.2, 0.8]})
    pos, neg = pdf[pdf.label == 1].score, pdf[pdf.label == 0].score
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    got = ev.roc_area(spark.createDataFrame(pdf), "score").collect()[0].auc
    assert got == pytest.approx(brute)


def test_roc_running_sums_over_many_distinct_scores(spark):
    scores = spark.range(4000).selectExpr("(id * 2654435761) % 4001 / 4001 AS score", "IF(id % 2 = 0, 'a', NULL) AS part", "CAST(id % 3 = 0 AS int) AS label")
    rows = scores.toPandas()
    got = {r.part: r.auc for r in ev.roc_area(scores, "score", by=["part"]).collect()}
    for part, own in (("a", rows[rows.part == "a"]), (None, rows[rows.part.isna()])):
        ranks, good = own.score.rank(), own.label == 1
        area = (ranks[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
        assert got[part] == pytest.approx(area)
    points = ev.roc_points(scores.where("part = 'a'"), "score", by=["part"]).orderBy("fpr", "tpr").collect()
    assert len(points) == 2001 and (points[-1].fpr, points[-1].tpr) == (1, 1)


def test_resampling_strategies(spark):
    df = spark.range(10).selectExpr("id", "CAST(id < 3 AS int) AS label")
    sizes = {s: sa.undersample(df, ["id"], 1, strategy=s).count() for s in ("majority", "not minority", "not majority", "all")}
    assert sizes == {"majority": 6, "not minority": 6, "not majority": 10, "all": 6}
    sizes = {s: sa.oversample(df, ["id"], 1, strategy=s).count() for s in ("minority", "not minority", "not majority", "all")}
    assert sizes == {"minority": 14, "not minority": 10, "not majority": 14, "all": 14}
    with pytest.raises(ValueError):
        sa.undersample(df, ["id"], 1, strategy="most")


def test_partitioned_writes_make_few_files(spark, tmp_path):
    rows = spark.range(0, 3000, 1, 30).selectExpr("id", "concat('S', id % 3) AS site")
    path = commit(rows, str(tmp_path / "table"), ("site",))
    assert spark.read.parquet(path).count() == 3000
    assert all(len(list(folder.glob("*.parquet"))) <= 2 for folder in (tmp_path / "table").glob("v=*/site=*"))


def test_ordered_split_last_tenth(spark):
    df = spark.createDataFrame([("S", at(15 * i)) for i in range(11)], "site string, bucket timestamp_ntz")
    got = pr.ordered_positions(df, ["bucket", "site"]).orderBy("position").collect()
    assert [r.set_name for r in got].count("test") == 2 and got[-1].set_name == "test" and got[0].position == 0


def _classes(spark, n_major=8, n_minor=3):
    rows = [("S", at(15 * i), 1 if i < n_major else 0, float(i), float(i % 3)) for i in range(n_major + n_minor)]
    return spark.createDataFrame(rows, "site string, bucket timestamp_ntz, label int, a double, b double")


def test_under_and_oversample_counts(spark):
    df = _classes(spark)
    under = sa.undersample(df, ["site", "bucket"], 7)
    assert sa.class_counts(under) == {0: 3, 1: 3}
    assert sorted(r.bucket for r in under.collect()) == sorted(r.bucket for r in sa.undersample(df, ["site", "bucket"], 7).collect())
    over = sa.oversample(df, ["site", "bucket"], 7)
    assert sa.class_counts(over) == {0: 8, 1: 8}
    drawn = over.where("draw > 0").join(df.where("label = 0"), ["site", "bucket", "label"], "left_anti")
    assert drawn.count() == 0


def test_smote_rows_lie_on_segments(spark):
    df = _classes(spark)
    out = sa.smote(df, ["site", "bucket"], ["a", "b"], 3, k=5)
    assert sa.class_counts(out) == {0: 8, 1: 8}
    minority = [(r.a, r.b) for r in df.where("label = 0").collect()]
    for r in out.where("synthetic").collect():
        on_segment = any(
            abs((r.a - x[0]) * (y[1] - x[1]) - (r.b - x[1]) * (y[0] - x[0])) < 1e-9
            and min(x[0], y[0]) - 1e-9 <= r.a <= max(x[0], y[0]) + 1e-9
            for x in minority for y in minority if x != y
        )
        assert on_segment


def test_tomek_link_removal_example(spark):
    rows = [("S", at(15 * i), lab, x) for i, (lab, x) in enumerate([(1, 0.0), (1, 1.0), (1, 5.0), (0, 5.1), (0, 9.0)])]
    df = spark.createDataFrame(rows, "site string, bucket timestamp_ntz, label int, a double")
    kept = sa.remove_tomek_links(df, ["site", "bucket"], ["a"])
    assert sorted(r.a for r in kept.join(df, ["site", "bucket", "label"]).collect()) == [0.0, 1.0, 5.1, 9.0]


def test_exact_knn_matches_brute_force(spark):
    import random

    rnd = random.Random(3)
    pts = [(f"S{i % 2}", at(i), rnd.choice([0, 1]), rnd.gauss(0, 100), rnd.gauss(0, 1), round(rnd.random(), 1)) for i in range(120)]
    pts += [("S0", at(500), 0, 0.0, 0.0, 0.0), ("S1", at(501), 0, 0.0, 0.0, 0.0)]  # exact duplicates in space
    df = spark.createDataFrame(pts, "site string, bucket timestamp_ntz, label int, a double, b double, c double")
    got = exact_knn(df, ["site", "bucket"], ["a", "b", "c"], 5, group=["label"], tie=["bucket", "site"]).collect()
    got = {(r.site, r.bucket, r["rank"]): (r.n_site, r.n_bucket) for r in got}
    for p in pts:
        others = [q for q in pts if q[2] == p[2] and q[:2] != p[:2]]
        others.sort(key=lambda q: (math.dist(p[3:], q[3:]), q[1], q[0]))
        for rank, q in enumerate(others[:5], start=1):
            assert got[(p[0], p[1], rank)] == (q[0], q[1])


def test_shuffle_keeps_class_counts_and_is_repeatable(spark):
    df = _classes(spark)
    one = sa.shuffle_labels(df, ["site", "bucket"], 11)
    two = sa.shuffle_labels(df.repartition(5), ["site", "bucket"], 11)
    assert sorted(r.shuffled_label for r in one.collect()) == sorted(r.label for r in df.collect())
    assert sorted((r.bucket, r.shuffled_label) for r in one.collect()) == sorted((r.bucket, r.shuffled_label) for r in two.collect())


def test_correlation_guards_constant_columns(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.1, 5.0), (3.0, 5.9, 5.0)], "x double, y double, k double")
    got = {(r.col_a, r.col_b): r.corr for r in pr.correlation_matrix(df, ["x", "y", "k"]).collect()}
    assert got[("x", "x")] == pytest.approx(1.0) and got[("x", "y")] == pytest.approx(got[("y", "x")])
    assert got[("x", "k")] is None and len(got) == 9


def test_exact_quantiles_match_numpy(spark):
    import numpy as np

    from bondline.operators.ranking import exact_quantiles

    rnd = np.random.default_rng(5)
    values = {"a": rnd.exponential(size=997), "b": np.round(rnd.normal(size=40), 1), "c": np.array([3.0]),
              "d": np.array([0.0] * 700 + [5.0] * 233 + [7.0, 8.0])}
    rows = [(g, float(v)) for g, vs in values.items() for v in vs] + [("a", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.q1, r.q2, r.q3) for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], ["q1", "q2", "q3"]).collect()}
    for g, vs in values.items():
        assert got[g] == pytest.approx(tuple(np.quantile(vs, [0.25, 0.5, 0.75])))
