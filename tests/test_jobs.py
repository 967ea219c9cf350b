import os

import pytest
from pyspark.sql import functions as F

from bondline.functions.timegrid import floor_bucket
from bondline.functions.values import strip_text, to_number
from bondline.operators.readings import distinct_readings, typed_readings
from bondline.plans import converting as cv
from bondline.plans import feature_jobs, state_jobs
from bondline.sources.catalogue import tag_names
from bondline.sources.tables import PlantTables
from bondline.streaming import jobs as stream_jobs


def keyed(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_converting_state_rows_and_fill_law(spark, sf0001):
    t = PlantTables(spark, sf0001)
    state = cv.converting_line_state(t).cache()
    n_sites = t.process_readings.select("site").distinct().count()
    assert state.count() == 54241 * n_sites
    means = cv.process_means(t).select("site", "bucket", F.col("glue_flow").alias("read"))
    joined = means.join(state, ["site", "bucket"]).where(F.col("read").isNotNull())
    assert joined.where(F.col("read") != F.col("glue_flow")).count() == 0


def test_feature_table_reads_back(spark, sf0001):
    written = feature_jobs.bond_feature_table_job(spark, sf0001)
    fresh = feature_jobs.feature_rows(spark, sf0001)
    cols = ["site", "bucket", "split", "label", "pairs"]
    assert keyed(written, cols) == keyed(fresh, cols)
    assert written.where(F.col("storage_minutes") < 0).count() == 0


def test_upsert_is_idempotent(spark, sf0001):
    first = feature_jobs.upsert_feature_table_job(spark, sf0001)
    second = feature_jobs.upsert_feature_table_job(spark, sf0001)
    cols = ["site", "bucket", "target", "pairs"]
    assert keyed(first, cols) == keyed(second, cols)
    assert second.groupBy("site", "bucket").count().where("count > 1").count() == 0


def test_upsert_merge_rule(spark):
    stored = spark.createDataFrame([("S", 1, "old"), ("S", 2, "old")], "site string, bucket int, v string")
    fresh = spark.createDataFrame([("S", 2, "new"), ("S", 3, "new")], "site string, bucket int, v string")
    merged = feature_jobs.upsert(stored, fresh)
    assert keyed(merged, ["bucket", "v"]) == [(1, "old"), (2, "new"), (3, "new")]
    assert keyed(feature_jobs.upsert(None, fresh), ["bucket", "v"]) == [(2, "new"), (3, "new")]


def test_stream_bucket_averages_equal_batch(spark, sf0001):
    t = PlantTables(spark, sf0001)
    streamed = stream_jobs.stream_bucket_averages_job(spark, sf0001)
    lots = tag_names(t.tag_catalogue, "process").where("name = 'Lot'").select("pl_desc", "var_id")
    readings = distinct_readings(t.process_readings, ["site", "pl_desc", "var_id", "result_on", "result"])
    batch = readings.join(lots, ["pl_desc", "var_id"], "left_anti").withColumn("value", to_number("result")).where("value is not null")
    batch = batch.groupBy("site", "pl_desc", "var_id", floor_bucket("result_on").alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("avg_value"))
    cols = ["site", "pl_desc", "var_id", "bucket", "n"]
    assert keyed(streamed, cols) == keyed(batch, cols)
    again = stream_jobs.stream_bucket_averages_job(spark, sf0001)
    assert keyed(again, cols) == keyed(streamed, cols)


def test_stream_alerts_match_final_targets(spark, sf0001):
    t = PlantTables(spark, sf0001)
    alerts = stream_jobs.stream_test_alerts_job(spark, sf0001)
    targets = cv.bucket_target(cv.lab_bucket_summary(t)).where("target <= 11")
    assert keyed(alerts, ["site", "bucket"]) == keyed(targets, ["site", "bucket"])
    assert alerts.where(F.col("first_alert_entry_on").isNull()).count() == 0


def test_stream_genealogy_matches_static_join(spark, sf0001):
    t = PlantTables(spark, sf0001)
    pairs = stream_jobs.stream_lot_genealogy_job(spark, sf0001)
    used = cv.used_lot_records(t).select("site", "lot", F.col("reading_id").alias("used_reading_id"))
    made = typed_readings(t.process_readings, t.tag_catalogue, "process", lines=["PM1", "PM2", "PM3", "PM4", "PM5"]).where("is_lot")
    made = made.select("site", strip_text("result").alias("lot"), F.col("reading_id").alias("made_reading_id"))
    static = used.join(made, ["site", "lot"])
    cols = ["used_reading_id", "made_reading_id"]
    assert keyed(pairs, cols) == keyed(static, cols)


def test_spine_has_no_gaps(spark, sf0001):
    spine = state_jobs.time_spine_job(spark, sf0001)
    assert spine.groupBy("site").count().where("count != 54241").count() == 0
    assert os.path.isdir(sf0001)
