"""Jobs see their present input: renamed tags, rows added to a streamed table, grown data sets."""

from pyspark.sql import functions as F

from bondline.plans.machines import lot_log
from bondline.sources.catalogue import tag_names
from bondline.sources.store import content_identity
from bondline.sources.tables import PlantTables
from bondline.streaming.landing import replay_into_landing

CATALOGUE = "line string, source string, tag string, name string"


def test_renamed_tag_takes_effect(spark, tmp_path):
    path = str(tmp_path / "catalogue")
    spark.createDataFrame([("CV1", "process", "1", "Speed")], CATALOGUE).write.parquet(path)
    assert [r.name for r in tag_names(spark.read.parquet(path), "process").collect()] == ["Speed"]
    spark.createDataFrame([("CV1", "process", "1", "Line Speed")], CATALOGUE).write.mode("overwrite").parquet(path)
    assert [r.name for r in tag_names(spark.read.parquet(path), "process").collect()] == ["Line Speed"]


def test_landing_adds_only_new_readings(spark, tmp_path):
    folder = str(tmp_path / "landing")
    rows = spark.range(10).select(F.col("id").alias("reading_id"), F.expr("timestamp_ntz'2022-01-15' + make_interval(0, id)").alias("entry_on"))
    for size in (6, 6, 10):
        replay_into_landing(rows.where(F.col("reading_id") < size), folder)
        assert sorted(r.reading_id for r in spark.read.parquet(folder).collect()) == list(range(size))


def test_identity_follows_content(spark, tmp_path):
    path = str(tmp_path)
    spark.range(5).write.parquet(f"{path}/historian.parquet")
    before = content_identity(spark, path)
    spark.range(5).write.parquet(f"{path}/documents.parquet")
    assert content_identity(spark, path) == before
    spark.range(6).write.mode("append").parquet(f"{path}/historian.parquet")
    assert content_identity(spark, path) != before


def test_lot_scan_filters_tags(spark, sf0001):
    plan = lot_log(PlantTables(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert any("var_id" in line for line in plan.splitlines() if "PushedFilters" in line or "DataFilters" in line)
