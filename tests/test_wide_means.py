from pyspark.sql import functions as F

from bondline.operators.timeseries import asof_latest, pivot_means


def test_readings_move_before_they_are_spread_over_columns(spark):
    measures = {f"m{i}": f"Measure {i}" for i in range(20)}
    rows = spark.range(400).select(
        (F.col("id") % 7).alias("bucket"), F.format_string("Measure %d", F.col("id") % 21).alias("name"), F.col("id").cast("double").alias("value"),
    )
    wide = pivot_means(rows, ["bucket"], "name", "value", measures)
    plan = wide._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Aggregate" not in plan[plan.index("Exchange"):]
    means = {(b, f"m{n}"): [i for i in range(400) if i % 7 == b and i % 21 == n] for b in range(7) for n in range(20)}
    for row in wide.collect():
        for name in measures:
            values = means[row.bucket, name]
            assert row[name] == (sum(values) / len(values) if values else None)


def test_columns_known_in_separate_rows_of_a_bucket_are_carried_together(spark):
    series = spark.createDataFrame(
        [("A", 1, 5.0, None), ("A", 1, None, 7.0), ("A", 3, None, 8.0)], "site string, bucket int, speed double, clock double"
    )
    probes = spark.createDataFrame([("A", 1), ("A", 2), ("A", 4), ("A", 4)], "site string, bucket int")
    found = asof_latest(probes, series, ["site"], ["speed", "clock"]).orderBy("bucket").collect()
    assert [(r.bucket, r.speed, r.clock) for r in found] == [(1, 5.0, 7.0), (2, 5.0, 7.0), (4, 5.0, 8.0)]
